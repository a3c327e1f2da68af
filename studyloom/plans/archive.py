"""Archive jobs: verify backup copies, reconcile the ledger with the disks, and assign sessions to archive volumes."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.operators.skew_safe import add_row_numbers
from studyloom.plans.ledger import (
    STUDY_STORAGE,
    UNTRACKED_EXTENSIONS,
    Storage,
    fingerprint,
    is_video,
)
from studyloom.sources.folders import (
    ensure_checkpoint_dir,
    next_version_path,
    table_paths,
)
from studyloom.sources.schemas import DISK_FILES, LOG_FILE

SEARCH_BLOCKS = 4_096


def copy_verification(
    spark: SparkSession, data_dir: str, storage: Storage = STUDY_STORAGE
) -> DataFrame:
    """Compare each file on primary storage with each of its archive copies: 'match', 'mismatch' or 'absent'.

    Videos are compared by size and modification time, other files by the SHA-1 of their content. The disk scan is
    read once, and each file's window partition has one row per volume.
    """
    disk_df = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", data_dir)
    )

    volume = F.col("volume")
    file_fingerprint = F.col("seen")
    source = F.col("source")
    on_primary = volume == storage.primary
    file_window = Window.partitionBy("file_name", "folder")
    primary_fingerprint = F.when(on_primary, F.struct(file_fingerprint))

    # Keep the primary row only if the file has no archive copy, so it can be reported as 'absent'.
    copies_df = (
        disk_df.where(
            volume.isin(storage.primary, *storage.archives)
            & (F.col("folder") != storage.dump_folder)
        )
        .select("folder", "file_name", "volume", fingerprint().alias("seen"))
        .withColumns(
            {
                "source": F.max(primary_fingerprint).over(file_window),
                "places": F.count("*").over(file_window),
            }
        )
        .where(source.isNotNull() & (~on_primary | (F.col("places") == 1)))
    )
    return copies_df.select(
        "folder",
        "file_name",
        F.when(~on_primary, volume).alias("archive_volume"),
        F.when(~is_video(), source["seen"]).alias("source_sha1"),
        F.when(~is_video() & ~on_primary, file_fingerprint).alias("copy_sha1"),
        F.when(on_primary, "absent")
        .when(source["seen"] == file_fingerprint, "match")
        .otherwise("mismatch")
        .alias("verdict"),
    )


def session_backup_status(
    spark: SparkSession, data_dir: str, storage: Storage = STUDY_STORAGE
) -> DataFrame:
    """Report the count, bytes and oldest modification time of primary files with no valid archive copy, per session."""
    disk_df = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", data_dir)
    )

    # Group by fingerprint as well as name, so each file is grouped only with its matching copies.
    on_primary = F.col("volume") == storage.primary
    files_df = (
        disk_df.where(
            F.col("volume").isin(storage.primary, *storage.archives)
            & (F.col("folder") != storage.dump_folder)
        )
        .groupBy("folder", "file_name", fingerprint().alias("seen"))
        .agg(
            F.max(F.when(on_primary, F.col("size_bytes"))).alias("size_bytes"),
            F.max(F.when(on_primary, F.col("modified_at"))).alias("modified_at"),
            F.bool_or(~on_primary).alias("has_copy"),
        )
        .where(F.col("size_bytes").isNotNull())
    )
    is_unprotected = F.col("seen").isNull() | ~F.col("has_copy")
    return files_df.groupBy("folder").agg(
        F.count("*").alias("files"),
        F.count_if(is_unprotected).alias("unprotected_files"),
        F.sum(F.when(is_unprotected, F.col("size_bytes")).otherwise(0)).alias(
            "unprotected_bytes"
        ),
        F.min(F.when(is_unprotected, F.col("modified_at"))).alias("oldest_unprotected"),
    )


def ledger_disk_audit(
    spark: SparkSession, data_dir: str, storage: Storage = STUDY_STORAGE
) -> DataFrame:
    """Reconcile the ledger with the disk scan, returning files that are 'lost', 'not_deleted' or 'unlogged'."""
    ledger_df = spark.read.schema(LOG_FILE).parquet(
        *table_paths(spark, "log_file", data_dir)
    )
    disk_df = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", data_dir)
    )

    is_deleted = F.col("is_deleted").eqNullSafe(True)
    logged_df = (
        ledger_df.where(F.col("dest_dirname").isNotNull() & F.col("fname").isNotNull())
        .groupBy(
            F.substring_index("fname", "/", -1).alias("file_name"),
            F.regexp_replace("dest_dirname", r"/\z", "").alias("dirname"),
        )
        .agg(
            F.count("*").alias("ledger_rows"),
            F.bool_or(~is_deleted & ~F.col("is_finished").eqNullSafe(False)).alias(
                "should_exist"
            ),
            F.bool_and(is_deleted).alias("should_be_gone"),
        )
    )
    files_df = disk_df.select(
        "file_name",
        F.concat_ws("/", "volume", "folder").alias("dirname"),
        "folder",
        "size_bytes",
    )

    exists_on_disk = F.col("folder").isNotNull()
    is_tracked = (F.col("folder") != storage.dump_folder) & ~F.col("file_name").rlike(
        UNTRACKED_EXTENSIONS
    )
    problem = (
        F.when(~exists_on_disk & F.col("should_exist"), "lost")
        .when(exists_on_disk & F.col("should_be_gone"), "not_deleted")
        .when(F.col("ledger_rows").isNull() & is_tracked, "unlogged")
    )
    return (
        logged_df.join(files_df, ["file_name", "dirname"], "full")
        .select(
            "dirname",
            "file_name",
            problem.alias("problem"),
            "ledger_rows",
            "size_bytes",
        )
        .where(F.col("problem").isNotNull())
        .fillna({"ledger_rows": 0})
    )


def approx_copy_delay(
    spark: SparkSession, data_dir: str, storage: Storage = STUDY_STORAGE
) -> DataFrame:
    """Estimate percentiles of the seconds from a file's first registration to its verified copy, per archive volume."""
    ledger_df = spark.read.schema(LOG_FILE).parquet(
        *table_paths(spark, "log_file", data_dir)
    )
    verified_df = ledger_df.where(F.col("time_verified").isNotNull()).withColumn(
        "name", F.substring_index("fname", "/", -1)
    )

    registered_df = (
        verified_df.where(F.col("src_dirname").isNull())
        .groupBy("name")
        .agg(F.min("time_verified").alias("since"))
    )
    volume = F.coalesce(
        *(
            F.when(F.col("dest_dirname").startswith(f"{name}/"), name)
            for name in storage.archives
        )
    )
    delay_seconds = F.floor(
        (F.col("time_verified") - F.col("since")).cast("decimal(20, 6)")
    ).cast("bigint")
    percentiles = F.percentile_approx(delay_seconds, [0.5, 0.9, 0.99], accuracy=1_000)
    return (
        verified_df.where(
            F.col("src_dirname").isNotNull() & F.col("is_finished") & volume.isNotNull()
        )
        .select("name", "time_verified", volume.alias("archive_volume"))
        .join(registered_df.hint("rebalance"), "name")
        .groupBy("archive_volume")
        .agg(
            F.count("*").alias("copies"),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p90_seconds"),
            percentiles[2].alias("p99_seconds"),
        )
    )


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate files, folders and bytes added per volume and modification month, with a running total of bytes."""
    disk_df = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", data_dir)
    )
    is_video = F.col("file_name").endswith(".bag") | F.col("file_name").endswith(".avi")
    return (
        disk_df.groupBy(
            "volume",
            F.trunc(F.col("modified_at").cast("date"), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("files"),
            F.count_distinct("folder").alias("folders"),
            F.sum("size_bytes").alias("added_bytes"),
            F.sum(F.when(is_video, F.col("size_bytes")).otherwise(0)).alias(
                "video_bytes"
            ),
        )
        .withColumn(
            "total_bytes",
            F.sum("added_bytes").over(
                Window.partitionBy("volume").orderBy("month_start")
            ),
        )
    )


def get_available_volumes(
    free_bytes: Mapping[str, int], reserve_bytes: int, keep_spare: int = 0
) -> list[str]:
    """Return the volumes with more than `reserve_bytes` free. Raise ValueError if there are `keep_spare` or fewer."""
    available = sorted(
        volume for volume, free in free_bytes.items() if free > reserve_bytes
    )
    if len(available) <= keep_spare:
        raise ValueError(
            f"only {len(available)} archive volumes have room; add volumes before copying more"
        )
    return available


def assign_archive_volumes(
    spark: SparkSession,
    data_dir: str,
    storage: Storage = STUDY_STORAGE,
    open_volumes: Sequence[str] | None = None,
) -> DataFrame:
    """Assign an archive volume to every session folder. Sessions that are already archived keep their volume.

    New sessions are assigned greedily, in ascending size order, to the least loaded of `open_volumes` (default: all).
    This does not require sequential processing. When loads differ by less than the next folder's size, the least
    loaded volume becomes the most loaded, so assignment is round-robin. The rotation changes only when its volumes
    catch up with a fuller volume, which then joins it, so only those few ranks need to be found.
    """
    open_volumes = storage.archives if open_volumes is None else open_volumes
    if not open_volumes:
        raise ValueError("there must be at least one open archive volume")
    ensure_checkpoint_dir(spark)
    disk_df = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", data_dir)
    )

    volume, rank = F.col("volume"), F.col("rank")
    usage_df = (
        disk_df.where(volume.isin(*open_volumes))
        .groupBy("volume")
        .agg(F.sum("size_bytes"))
    )
    loads = dict.fromkeys(open_volumes, 0) | dict(usage_df.collect())
    sessions_df = (
        disk_df.where(F.col("folder") != storage.dump_folder)
        .groupBy("folder")
        .agg(
            F.sum(F.when(volume == storage.primary, F.col("size_bytes"))).alias(
                "folder_bytes"
            ),
            F.bool_and(~volume.isin(*storage.archives)).alias("is_new"),
            F.min(F.when(volume.isin(*storage.archives), volume)).alias(
                "archive_volume"
            ),
        )
        .where(F.col("folder_bytes").isNotNull())
        .checkpoint()
    )
    new_df = add_row_numbers(
        sessions_df.where(F.col("is_new")), ["folder_bytes", "folder"], "rank", first=0
    )

    rotation, start, new_count = [], 0, new_df.count()
    volume_queue = sorted(loads, key=lambda name: (loads[name], name))
    while volume_queue and start < new_count:
        rotation = sorted(
            [*rotation, volume_queue.pop(0)], key=lambda name: (loads[name], name)
        )
        target_volume = F.lit(rotation)[F.pmod(rank - start, len(rotation)).cast("int")]
        new_df = new_df.withColumn(
            "archive_volume",
            F.when(rank >= start, target_volume).otherwise(F.col("archive_volume")),
        )
        if volume_queue:
            start, updated_loads = _find_balance_rank(
                new_df,
                start,
                new_count,
                {name: loads[name] for name in rotation},
                loads[volume_queue[0]],
            )
            loads |= updated_loads
    return sessions_df.where(~F.col("is_new")).unionByName(new_df.drop("rank"))


def _find_balance_rank(
    assigned_df: DataFrame, start: int, stop: int, loads: dict[str, int], threshold: int
) -> tuple[int, dict[str, int]]:
    """Return the first rank at which every volume in `loads` exceeds `threshold`, and the loads at that rank.

    Each iteration aggregates the remaining ranks into a fixed number of blocks, then narrows the search to the
    block in which the threshold is crossed.
    """
    folder_bytes = F.col("folder_bytes")
    target_volume = F.col("archive_volume")
    while start < stop:
        block_size = (stop - start - 1) // SEARCH_BLOCKS + 1
        block_sums_df = (
            assigned_df.where(F.col("rank").between(start, stop - 1))
            .groupBy(F.floor((F.col("rank") - start) / block_size))
            .agg(
                *(
                    F.sum(F.when(target_volume == name, folder_bytes).otherwise(0))
                    for name in loads
                )
            )
        )
        for _, *added_bytes in sorted(block_sums_df.collect()):
            next_loads = {
                name: load + delta
                for (name, load), delta in zip(loads.items(), added_bytes)
            }
            exceeds_threshold = min(next_loads.values()) > threshold
            if exceeds_threshold and block_size > 1:
                stop = min(stop, start + block_size)
                break
            start, loads = start + block_size, next_loads
            if exceeds_threshold:
                return start, loads
    return stop, loads


def pending_transfers(
    spark: SparkSession,
    data_dir: str,
    storage: Storage = STUDY_STORAGE,
    open_volumes: Sequence[str] | None = None,
) -> DataFrame:
    """Return files missing from their session's archive volume (`is_new`) or differing in size or modification time.

    This reproduces the copy tool's quick check for all sessions at once, using the disk scan.
    """
    disk_df = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", data_dir)
    )
    assigned_df = assign_archive_volumes(spark, data_dir, storage, open_volumes).select(
        "folder", "archive_volume"
    )

    file_metadata = F.struct("size_bytes", "modified_at")
    copies_df = disk_df.where(F.col("volume").isin(*storage.archives)).select(
        "folder",
        "file_name",
        F.col("volume").alias("archive_volume"),
        file_metadata.alias("copy"),
    )
    return (
        disk_df.where(F.col("volume") == storage.primary)
        .join(assigned_df, "folder")
        .join(copies_df, ["folder", "file_name", "archive_volume"], "left")
        .where(~file_metadata.eqNullSafe(F.col("copy")))
        .select(
            "folder",
            "file_name",
            "archive_volume",
            "size_bytes",
            F.col("copy").isNull().alias("is_new"),
        )
    )


def list_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    now: datetime,
    storage: Storage = STUDY_STORAGE,
    open_volumes: Sequence[str] | None = None,
) -> None:
    """Replace `transfer_listing` with the `pending_transfers`, avoiding a dry run of the copy tool per session."""
    pending_df = pending_transfers(spark, data_dir, storage, open_volumes)
    operation = F.when(F.col("is_new"), ">f+++++++++").otherwise(">f.st......")
    line_text = F.concat_ws(
        " ",
        operation,
        F.concat_ws("/", "folder", "file_name"),
        F.lit(f"{now:%Y/%m/%d %H:%M:%S}"),
    )
    listing_df = add_row_numbers(pending_df, ["folder", "file_name"], "line_id").select(
        "line_id",
        F.concat_ws("/", F.lit(storage.primary), "folder").alias("src_dirname"),
        F.concat_ws("/", "archive_volume", "folder").alias("dest_dirname"),
        line_text.alias("line_text"),
    )
    listing_df.write.parquet(next_version_path(spark, "transfer_listing", output_dir))
