"""File ledger jobs: track which sensor files are registered, archived, verified and eligible for deletion.

A *registration* is a `log_file` row with no source directory; it records that a file was found on primary storage.
A *copy row* records a transfer and stays unfinished until the copy is verified. A logged path is considered to exist
in a directory if the `disk_files` scan has a file with the same base name there.

These jobs only update the ledger and write lists of files to copy or delete; they never move or remove a recording.
Each job writes its lists first and commits the ledger last, so an interrupted job is safe to rerun. Jobs may run
concurrently: on a commit conflict, a job retries or fails without losing data.

A rebalance hint separates joins and aggregations that share a key, because adaptive query execution (AQE) can split
a skewed file name only when every side of the join has its own shuffle.

Jobs read tables from `data_dir` and write new versions to `output_dir`, which is normally the same directory.
Without `output_dir`, a job is a trial run that writes to a scratch directory. Only trial runs may omit `now` and
`fill_level`.
"""

import logging
import sys
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators.skew_safe import add_row_numbers
from studyloom.sources.folders import (
    ensure_checkpoint_dir,
    has_version,
    next_version_path,
    create_scratch_dir,
    staged,
    table_paths,
)
from studyloom.sources.schemas import (
    DISK_FILES,
    LOG_FILE,
    LOG_SENSOR_FILE,
    LOG_TASK,
    TRANSFER_LISTING,
)
from studyloom.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Storage:
    """Volume paths, without trailing slashes. Each holds session folders and an optional dump folder of other data."""

    primary: str = "/nas"
    archives: tuple[str, ...] = ("/archive/a", "/archive/b", "/archive/c", "/archive/d")
    dump_folder: str = "old"


@dataclass(frozen=True)
class Retention:
    """Deletion thresholds: the minimum fill level of primary storage and the minimum ages of a file and its copy."""

    fill_threshold: float = 0.85
    registered_for: timedelta = timedelta(days=60)
    archived_for: timedelta = timedelta(days=45)


STUDY_STORAGE = Storage()
STUDY_RETENTION = Retention()

# Defaults for trial runs: the night after the study closed, and the fill level of primary storage at that time.
DEFAULT_AS_OF = datetime(2025, 1, 15)
DEFAULT_FILL_LEVEL = 0.9

# File name patterns that the sensor log does not track. A missing file that matches is not an error.
UNTRACKED_LOGGED_EXTENSIONS = "xdf|txt|csv|jittered"
UNTRACKED_EXTENSIONS = "xdf|txt|csv|jittered|asc|log"

MAX_FOLDER_RANGES = 64
FILES_TO_DELETE_SCHEMA = "dirname string, file_name string, modified_at timestamp_ntz, listed_at timestamp_ntz"


def resolve_run_parameter(
    name: str, value: datetime | float | None, output_dir: str | None
) -> datetime | float:
    """The `now` or `fill_level` of a run. A trial may assume them, but a run that writes real tables must not."""
    if value is None and output_dir:
        raise ValueError(f"a run that writes into {output_dir} must be given `{name}`")
    return (
        {"now": DEFAULT_AS_OF, "fill_level": DEFAULT_FILL_LEVEL}[name]
        if value is None
        else value
    )


def is_video() -> Column:
    """Return whether a scanned file is a video."""
    return F.col("file_name").endswith(".bag") | F.col("file_name").endswith(".avi")


def fingerprint() -> Column:
    """Return the fingerprint used to verify a copy of a scanned file, or null if the file is unreadable.

    Videos are large and immutable, so size and modification time are sufficient. Other files use the SHA-1 of their
    content, computed at read time so that the content is never shuffled.
    """
    size_and_time = F.concat_ws(
        " ", F.col("size_bytes").cast("string"), F.col("modified_at").cast("string")
    )
    return F.when(is_video(), size_and_time).otherwise(
        F.coalesce(F.sha1("file_bytes"), "sha1")
    )


def compute_folder_ranges(df: DataFrame) -> list[tuple[str, str]]:
    """Return at most MAX_FOLDER_RANGES string ranges that cover every string prefixed by a `folder` in `df`.

    Unlike a join, a range filter is pushed down to the Parquet reader, which can then skip the rest of a sorted table.
    """
    folders = (
        df.select("folder")
        .dropna()
        .distinct()
        .repartitionByRange(MAX_FOLDER_RANGES, "folder")
    )
    upper_bound = F.concat("folder", F.lit(chr(sys.maxunicode)))
    return [
        row[1:]
        for row in folders.groupBy(F.spark_partition_id())
        .agg(F.min("folder"), F.max(upper_bound))
        .collect()
    ]


def in_ranges(column: Column, ranges: list[tuple[str, str]]) -> Column:
    """Return whether a string column falls in any of the ranges, which are inclusive and may overlap.

    The predicate is structured as a binary search, so each row is checked against only a few ranges. It uses only
    simple comparisons, so Parquet predicate pushdown still applies.
    """
    if len(ranges) < 2:
        return column.between(*ranges[0]) if ranges else F.lit(False)
    ranges, middle = sorted(ranges), len(ranges) // 2
    lower, upper = ranges[:middle], ranges[middle:]
    in_lower = (column <= max(end for _, end in lower)) & in_ranges(column, lower)
    return in_lower | ((column >= upper[0][0]) & in_ranges(column, upper))


def folder_key() -> Column:
    """Return the partition key of a scanned file: its folder name, hashed to be a valid name on any file system."""
    return F.xxhash64("folder").alias("folder_key")


def prefilter_by_folders(disk_files: DataFrame, target_folders: DataFrame) -> DataFrame:
    """Prune the disk scan to a superset of the files in `target_folders`, as tightly as its layout allows.

    A scan partitioned by folder is semi-joined to the target folders, so dynamic partition pruning reads only their
    files, however scattered they are. Spark applies it only if the folder list is small enough to broadcast and has a
    filter on it. For any other scan, the reader can only skip data outside a few folder name ranges.
    """
    if "folder_key" in disk_files.columns:
        folder_keys = staged(target_folders.groupBy(folder_key()).count()).where(
            F.col("count") > 0
        )
        return disk_files.join(folder_keys, "folder_key", "left_semi")
    return disk_files.where(
        reduce(
            or_,
            (
                F.col("folder").between(*bounds)
                for bounds in compute_folder_ranges(target_folders)
            ),
            F.lit(False),
        )
    )


def get_max_operation_id(ledger: DataFrame) -> int:
    """Return the maximum `operation_id`, or 0 if the ledger is empty."""
    return ledger.agg(F.max("operation_id")).first()[0] or 0


def validate_ledger(ledger: DataFrame, last_stored_id: int) -> DataFrame:
    """Raise on duplicate operation IDs, then add `stored_operation_id` (null for rows after `last_stored_id`)."""
    operation_id = F.col("operation_id")
    if not ledger.groupBy(operation_id).count().where(F.col("count") > 1).isEmpty():
        raise ValueError("the ledger holds an operation_id twice")
    return ledger.withColumn(
        "stored_operation_id", F.when(operation_id <= last_stored_id, operation_id)
    )


def explode_paths_by_folder(sensor_files: DataFrame, folders: DataFrame) -> DataFrame:
    """Return each logged path (`fname`) and its sensor file ID, with one row per candidate `folder` prefix.

    A prefix match is not an equi-join. However, the names in `folders` have few distinct lengths (at most 255 on any
    file system), so each path is truncated to each length and the resulting prefixes serve as equi-join keys.
    """
    lengths = sorted(
        row[0] for row in folders.select(F.length("folder")).distinct().collect()
    )
    return (
        sensor_files.select(
            "log_sensor_file_id", F.explode("sensor_file_path").alias("fname")
        )
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .select(
            "log_sensor_file_id",
            "fname",
            F.left("fname", F.col("length")).alias("folder"),
        )
    )


def find_unregistered_paths(
    sensor_files: DataFrame,
    ledger: DataFrame,
    disk_files: DataFrame,
    storage: Storage = STUDY_STORAGE,
) -> DataFrame:
    """Return the logged paths that have no ledger row for their session folder, with an `on_disk` flag."""
    spark = disk_files.sparkSession
    session_files = disk_files.where(
        (F.col("volume") == storage.primary) & (F.col("folder") != storage.dump_folder)
    )

    # Materialize the folder names so that Spark has accurate size statistics and broadcasts them only if they are small.
    folders_path = f"{create_scratch_dir(spark)}/folders"
    session_files.select("folder").distinct().write.parquet(folders_path)
    folders = spark.read.schema("folder string").parquet(folders_path)

    registered = (
        ledger.where(F.col("dest_dirname").startswith(storage.primary))
        .select("fname", "dest_dirname")
        .distinct()
    )
    directory = F.concat(F.lit(f"{storage.primary}/"), "folder", F.lit("/")).alias(
        "dest_dirname"
    )
    return (
        explode_paths_by_folder(sensor_files, folders)
        .join(folders, "folder", "left_semi")
        .groupBy("fname", directory)
        .agg(F.min("log_sensor_file_id").alias("log_sensor_file_id"))
        .join(registered, ["fname", "dest_dirname"], "left_anti")
        .withColumn("file_name", F.substring_index("fname", "/", -1))
        .join(
            session_files.select("file_name", directory, F.lit(True).alias("found")),
            ["file_name", "dest_dirname"],
            "left",
        )
        .select(
            "dest_dirname",
            "fname",
            "log_sensor_file_id",
            F.col("found").isNotNull().alias("on_disk"),
        )
    )


def absent_sensor_files(
    spark: SparkSession, data_dir: str, storage: Storage = STUDY_STORAGE
) -> DataFrame:
    """Return the sensor files that were logged but are missing from both primary storage and the ledger."""
    sensor_files = spark.read.schema(LOG_SENSOR_FILE).parquet(
        *table_paths(spark, "log_sensor_file", data_dir)
    )
    ledger = spark.read.schema(LOG_FILE).parquet(
        *table_paths(spark, "log_file", data_dir)
    )
    disk_files = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", data_dir)
    )
    unregistered = find_unregistered_paths(sensor_files, ledger, disk_files, storage)
    return unregistered.where(
        ~F.col("on_disk") & ~F.col("fname").rlike(UNTRACKED_LOGGED_EXTENSIONS)
    ).drop("on_disk")


def register_files(
    ledger_table: StoredTable,
    files: DataFrame,
    now: datetime,
    last_id: int | None = None,
    label: str | None = None,
) -> DataFrame:
    """Append and return a registration for each (`fname`, `dest_dirname`, `log_sensor_file_id`) row in `files`.

    IDs are assigned sequentially after `last_id`, which defaults to the maximum ID in the ledger.
    """
    first_id = 1 + (
        get_max_operation_id(ledger_table.rows) if last_id is None else last_id
    )
    registrations = (
        add_row_numbers(files, ["fname", "dest_dirname"], "operation_id", first_id)
        .withColumns(
            {
                "time_verified": F.lit(now.isoformat()).cast("timestamp_ntz"),
                "is_deleted": F.lit(False),
            }
        )
        .to(ledger_table.rows.schema)
    )
    return ledger_table.append(registrations, label)


def register_new_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    storage: Storage = STUDY_STORAGE,
    ledger_name: str = "log_file",
    label: str | None = None,
) -> DataFrame:
    """Append a registration for each logged file that is new on primary storage, and return the new rows.

    The ledger is created if it does not exist; existing rows are not rewritten. Logged files that are missing from
    storage are written to `absent_sensor_files`.
    """
    ensure_checkpoint_dir(spark)
    now = resolve_run_parameter("now", now, output_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    sensor_files = spark.read.schema(LOG_SENSOR_FILE).parquet(
        *table_paths(spark, "log_sensor_file", output_dir, data_dir)
    )
    disk_files = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", output_dir, data_dir)
    )

    def append_registrations(table: StoredTable) -> DataFrame:
        unregistered = find_unregistered_paths(
            sensor_files, table.rows, disk_files, storage
        ).checkpoint()
        absent = unregistered.where(
            ~F.col("on_disk") & ~F.col("fname").rlike(UNTRACKED_LOGGED_EXTENSIONS)
        ).drop("on_disk")
        absent.write.parquet(
            next_version_path(spark, "absent_sensor_files", output_dir)
        )
        return register_files(
            table, unregistered.where(F.col("on_disk")), now, label=label
        )

    ledger_table = StoredTable(
        spark, ledger_name, output_dir, data_dir, schema=LOG_FILE, missing_ok=True
    )
    return ledger_table.until_committed(append_registrations)


def _resolve_listing(
    listing: DataFrame, sensor_files: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Parse the listing's file transfer lines and match each to its lowest sensor file ID from a completed task.

    The line format is `<operation> <path> <day> <time>`, where the path may contain spaces.
    """
    tokens = F.split("line_text", " ")
    is_well_formed = F.size(tokens) >= 4
    lines = listing.where(F.col("line_text").startswith(">f")).select(
        "line_id",
        "src_dirname",
        "dest_dirname",
        F.when(is_well_formed, tokens[0]).alias("operation"),
        F.when(
            is_well_formed, F.array_join(F.slice(tokens, 2, F.size(tokens) - 3), " ")
        ).alias("fname"),
    )
    sensor_file_ids = (
        sensor_files.select(
            "log_sensor_file_id",
            "log_task_id",
            F.explode("sensor_file_path").alias("fname"),
        )
        .join(lines.select("fname").distinct().hint("rebalance"), "fname")
        .join(
            tasks.where(F.col("task_id").isNotNull()).select("log_task_id"),
            "log_task_id",
        )
        .groupBy("fname")
        .agg(F.min("log_sensor_file_id").alias("log_sensor_file_id"))
    )
    outcome = (
        F.when(F.col("fname").isNull(), "malformed")
        .when(F.col("log_sensor_file_id").isNotNull(), "resolved")
        .when(F.col("fname").rlike(UNTRACKED_EXTENSIONS), "untracked")
        .otherwise("unresolved")
    )
    return lines.join(sensor_file_ids.hint("rebalance"), "fname", "left").withColumn(
        "outcome", outcome
    )


def resolve_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the transfer listing: 'resolved' to a sensor row, 'untracked', 'unresolved' or 'malformed'."""
    listing = spark.read.schema(TRANSFER_LISTING).parquet(
        *table_paths(spark, "transfer_listing", data_dir)
    )
    sensor_files = spark.read.schema(LOG_SENSOR_FILE).parquet(
        *table_paths(spark, "log_sensor_file", data_dir)
    )
    tasks = spark.read.schema(LOG_TASK).parquet(
        *table_paths(spark, "log_task", data_dir)
    )
    resolved = _resolve_listing(listing, sensor_files, tasks)
    return resolved.select(
        "line_id", "operation", "fname", "log_sensor_file_id", "outcome"
    )


def compare_source_and_dest(transfers: DataFrame, disk_files: DataFrame) -> DataFrame:
    """Add a `matches` column: whether `fname` exists in both directories with the same fingerprint.

    Transfers must be distinct. Each is exploded into a source row and a destination row, so that a single pass over
    the disk scan finds both.
    """
    join_keys = ["file_name", "directory"]
    endpoints = (
        transfers.withColumn(
            "directory", F.explode(F.array("src_dirname", "dest_dirname"))
        )
        .withColumn("directory", F.regexp_replace("directory", r"/\z", ""))
        .withColumn("file_name", F.substring_index("fname", "/", -1))
    )

    # Nightly transfers are small relative to the scan. Materializing their join key hashes gives Spark accurate size
    # statistics, so it broadcasts them when they are small and the rest of the scan is neither fingerprinted nor shuffled.
    folder = F.substring_index("directory", "/", -1).alias("folder")
    lookup_keys = staged(
        endpoints.select(F.xxhash64(*join_keys).alias("wanted"), folder).distinct()
    )
    directory = F.concat_ws("/", "volume", "folder")
    files = prefilter_by_folders(disk_files, lookup_keys).select(
        "file_name", directory.alias("directory"), fingerprint().alias("seen")
    )
    files = files.join(
        lookup_keys, F.xxhash64(*join_keys) == F.col("wanted"), "left_semi"
    )

    return (
        endpoints.join(files, join_keys, "left")
        .groupBy(*transfers.columns)
        .agg(
            ((F.count("seen") == 2) & (F.min("seen") == F.max("seen"))).alias("matches")
        )
    )


def close_transfers(
    ledger_table: StoredTable, disk_files: DataFrame, now: datetime
) -> DataFrame:
    """Mark open transfers as finished where source and destination match, and commit. Return all that were open."""
    is_open = F.col("is_finished").eqNullSafe(False)
    matches = F.col("matches")
    verified_at = F.when(
        matches, F.lit(now.isoformat()).cast("timestamp_ntz")
    ).otherwise(F.col("time_verified"))
    reconciled = staged(
        compare_source_and_dest(ledger_table.rows.where(is_open), disk_files)
        .withColumns({"time_verified": verified_at, "is_finished": matches})
        .drop("matches")
    )
    ledger_table.replace(ledger_table.rows.where(~is_open).unionByName(reconciled))
    return reconciled.select("operation_id", "fname", "time_verified", "is_finished")


def close_finished_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    ledger_name: str = "log_file",
) -> DataFrame:
    """After a copy, mark open transfers as finished where source and destination match. Return all that were open."""
    now = resolve_run_parameter("now", now, output_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    ledger_table = StoredTable(
        spark, ledger_name, output_dir, data_dir, schema=LOG_FILE
    )
    disk_files = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", output_dir, data_dir)
    )
    return ledger_table.until_committed(
        lambda table: close_transfers(table, disk_files, now)
    )


def copy_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    listing_name: str = "transfer_listing",
    ledger_name: str = "log_file",
    label: str | None = None,
) -> DataFrame:
    """Update the ledger before an archive copy. Return the affected ledger rows, each with its `action`.

    Transfers left open by an interrupted run are reconciled first: 'close' if the copy matches, otherwise 'drop'.
    Resolved files in the listing are then deduplicated, keeping the first line for each. A file with exactly one
    finished row has already been copied, and that row is set to 'reopen' if the file has since been modified. Any other
    file gets a new open row ('insert'). Also writes `files_to_copy`, `dropped_transfers` and `unresolved_files`.
    """
    ensure_checkpoint_dir(spark)
    now = resolve_run_parameter("now", now, output_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    listing = spark.read.schema(TRANSFER_LISTING).parquet(
        *table_paths(spark, listing_name, output_dir, data_dir)
    )
    ledger_table = StoredTable(
        spark, ledger_name, output_dir, data_dir, schema=LOG_FILE
    )
    ledger = ledger_table.rows
    sensor_files = spark.read.schema(LOG_SENSOR_FILE).parquet(
        *table_paths(spark, "log_sensor_file", output_dir, data_dir)
    )
    tasks = spark.read.schema(LOG_TASK).parquet(
        *table_paths(spark, "log_task", output_dir, data_dir)
    )
    disk_files = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", output_dir, data_dir)
    )
    action = F.col("action")
    matches = F.col("matches")

    lines = _resolve_listing(listing, sensor_files, tasks).checkpoint()
    unresolved = lines.where(F.col("outcome").isin("unresolved", "malformed"))
    unresolved.write.parquet(next_version_path(spark, "unresolved_files", output_dir))
    line_struct = F.struct(
        "line_id", "log_sensor_file_id", "src_dirname", "dest_dirname", "operation"
    )
    listed_files = (
        lines.where(F.col("outcome") == "resolved")
        .groupBy("fname")
        .agg(F.min_by(line_struct, "line_id").alias("first_line"))
        .select("fname", "first_line.*")
        .withColumnRenamed("operation", "rsync_operation")
    )

    # Compare open transfers and listed files in a single pass over the disk scan. Materialize the results so that Spark
    # has accurate size statistics and can apply the few nightly changes without shuffling the ledger.
    scratch_dir = create_scratch_dir(spark)
    open_transfers = ledger.where(~F.col("is_finished"))
    compared = compare_source_and_dest(
        open_transfers.unionByName(listed_files, allowMissingColumns=True), disk_files
    )
    compared.write.parquet(f"{scratch_dir}/compared")
    compared = spark.read.schema(compared.schema).parquet(f"{scratch_dir}/compared")

    verified_at = F.when(
        matches, F.lit(now.isoformat()).cast("timestamp_ntz")
    ).otherwise(F.col("time_verified"))
    reconciled = (
        compared.where(F.col("line_id").isNull())
        .withColumns({"time_verified": verified_at, "is_finished": matches})
        .select(
            *ledger.columns, F.when(matches, "close").otherwise("drop").alias("action")
        )
    )

    listed_files = compared.where(F.col("line_id").isNotNull())
    previous_copies = (
        ledger.unionByName(reconciled.drop("action"))
        .where(F.col("is_finished"))
        .join(listed_files, "fname", "left_semi")
        .hint("rebalance")
        .groupBy("fname")
        .agg(
            F.when(F.count("*") == 1, F.first(F.struct(*ledger.columns))).alias(
                "earlier_copy"
            )
        )
    )
    listed_files = listed_files.join(previous_copies, "fname", "left")
    listed_files.write.parquet(f"{scratch_dir}/listed")
    listed_files = spark.read.schema(listed_files.schema).parquet(
        f"{scratch_dir}/listed"
    )

    reopened = (
        listed_files.where(F.col("earlier_copy").isNotNull() & ~matches)
        .select("earlier_copy.*", F.lit("reopen").alias("action"))
        .withColumn("is_finished", F.lit(False))
    )
    last_id = get_max_operation_id(ledger)
    inserted = (
        add_row_numbers(
            listed_files.where(F.col("earlier_copy").isNull()),
            ["line_id"],
            "operation_id",
            last_id + 1,
        )
        .withColumns(
            {
                name: F.regexp_replace(name, r"(?<!/)\z", "/")
                for name in ("src_dirname", "dest_dirname")
            }
        )
        .withColumns({"is_deleted": F.lit(False), "is_finished": F.lit(False)})
        .select(*ledger.columns, F.lit("insert").alias("action"))
    )
    actions = (
        reconciled.join(reopened, "operation_id", "left_anti")
        .unionByName(reopened)
        .unionByName(inserted)
    )

    to_copy = reopened.unionByName(inserted).select(
        "operation_id", "src_dirname", "dest_dirname", "fname"
    )
    to_copy.write.parquet(next_version_path(spark, "files_to_copy", output_dir))
    reconciled.where(action == "drop").drop("action").write.parquet(
        next_version_path(spark, "dropped_transfers", output_dir)
    )
    unchanged = ledger.where(~F.col("is_finished").eqNullSafe(False)).join(
        reopened, "operation_id", "left_anti"
    )
    updated_ledger = unchanged.unionByName(
        actions.where(action != "drop").drop("action")
    )
    ledger_table.replace(updated_ledger, label)
    return actions


def delete_copied_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    fill_level: float | None = None,
    storage: Storage = STUDY_STORAGE,
    retention: Retention = STUDY_RETENTION,
    dry_run: bool = False,
    ledger_name: str = "log_file",
    label: str | None = None,
) -> DataFrame:
    """List expired primary files with an old enough verified copy in `files_to_delete`, and mark them as deleted.

    Return the candidates, also written to `deletion_candidates`, with the `outcome` of a final check: 'not_found' if
    the file no longer exists, 'check_failed' if its directory contains the primary storage path but does not start
    with it (e.g. a mirror), and 'delete' otherwise. There are no candidates below the fill threshold. A dry run writes
    only the candidates.

    A file stays in the list with its original `listed_at` until a scan shows that it was removed or modified. Every
    run rewrites the list with its own `run_at`, so a stale list cannot be mistaken for the current one.
    """
    if not storage.archives:
        raise ValueError(
            "no file is safe to delete without at least one archive volume"
        )
    now = resolve_run_parameter("now", now, output_dir)
    fill_level = resolve_run_parameter("fill_level", fill_level, output_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    ledger_table = StoredTable(
        spark, ledger_name, output_dir, data_dir, schema=LOG_FILE
    )
    ledger = ledger_table.rows
    disk_files = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", output_dir, data_dir)
    )

    primary_prefix = f"{storage.primary}/"
    destination = F.col("dest_dirname")
    verified_at = F.col("time_verified")
    active_files = ledger.where(~F.col("is_deleted")).withColumn(
        "base_name", F.substring_index("fname", "/", -1)
    )
    eligible_copies = active_files.where(
        F.col("src_dirname").isNotNull()
        & F.col("is_finished")
        & reduce(
            or_, (destination.contains(f"{volume}/") for volume in storage.archives)
        )
        & (
            verified_at
            < F.lit((now - retention.archived_for).isoformat()).cast("timestamp_ntz")
        )
    )
    expired_files = active_files.where(
        F.col("is_finished").isNull()
        & destination.contains(primary_prefix)
        & (
            verified_at
            < F.lit((now - retention.registered_for).isoformat()).cast("timestamp_ntz")
        )
    )
    on_disk = disk_files.select(
        F.concat_ws("/", "volume", "folder").alias("dirname"),
        "file_name",
        "modified_at",
    )
    on_disk = on_disk.where(F.concat("dirname", F.lit("/")).contains(primary_prefix))
    existing_files = on_disk.select(
        "dirname", F.col("file_name").alias("base_name"), F.lit(True).alias("found")
    )

    dirname = F.regexp_replace(destination, r"/\z", "")
    outcome = (
        F.when(F.col("found").isNull(), "not_found")
        .when(destination.startswith(primary_prefix), "delete")
        .otherwise("check_failed")
    )
    candidates = (
        expired_files.join(
            eligible_copies.select("base_name").distinct().hint("rebalance"),
            "base_name",
            "left_semi",
        )
        .withColumn("dirname", dirname)
        .join(existing_files, ["base_name", "dirname"], "left")
        .select("operation_id", "dest_dirname", "base_name", outcome.alias("outcome"))
        .withColumn("is_deleted", (F.col("outcome") == "delete") & F.lit(not dry_run))
    )
    threshold_reached = fill_level >= retention.fill_threshold
    if threshold_reached:
        path = next_version_path(spark, "deletion_candidates", output_dir)
        candidates.write.parquet(path)
        candidates = spark.read.schema(candidates.schema).parquet(path)
    else:
        log.info(
            "primary storage is %.0f%% full, which is below the threshold",
            100 * fill_level,
        )
        candidates = candidates.limit(0)
    if dry_run:
        return candidates

    deletions = candidates.where(F.col("is_deleted"))
    run_at = F.lit(now.isoformat()).cast("timestamp_ntz")
    pending_paths = table_paths(
        spark, "files_to_delete", output_dir, data_dir, missing_ok=True
    )
    if threshold_reached or pending_paths:
        pending = spark.read.schema(FILES_TO_DELETE_SCHEMA).parquet(*pending_paths)
        to_delete = (
            deletions.select(
                dirname.alias("dirname"),
                F.col("base_name").alias("file_name"),
                run_at.alias("listed_at"),
            )
            .unionByName(
                pending.withColumnRenamed("modified_at", "listed_as"),
                allowMissingColumns=True,
            )
            .join(on_disk, ["dirname", "file_name"])
            .where(
                F.col("listed_as").isNull()
                | (F.col("listed_as") == F.col("modified_at"))
            )
            .groupBy("dirname", "file_name", "modified_at")
            .agg(F.min("listed_at").alias("listed_at"), run_at.alias("run_at"))
        )
        to_delete.write.parquet(next_version_path(spark, "files_to_delete", output_dir))
    if threshold_reached:
        updated_ledger = (
            ledger.join(
                deletions.select("operation_id", F.col("is_deleted").alias("marked")),
                "operation_id",
                "left",
            )
            .withColumn("is_deleted", F.coalesce("marked", "is_deleted"))
            .drop("marked")
        )
        ledger_table.replace(updated_ledger, label)
    return candidates


def nightly_file_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    fill_level: float | None = None,
    storage: Storage = STUDY_STORAGE,
    retention: Retention = STUDY_RETENTION,
) -> DataFrame:
    """Run the registration, copy preparation and deletion stages in sequence, and return the final ledger.

    Each stage commits a labeled ledger version, so an interrupted cycle resumes when rerun with the same `now`.
    `stored_operation_id` is null for rows added during the cycle.
    """
    now = resolve_run_parameter("now", now, output_dir)
    fill_level = resolve_run_parameter("fill_level", fill_level, output_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    cycle_label = f"cycle-{now:%Y%m%dT%H%M%S}"

    if not has_version(spark, "file_cycle_start", output_dir, cycle_label):
        paths = table_paths(spark, "log_file", output_dir, data_dir, missing_ok=True)
        high_water_mark = (
            spark.read.schema(LOG_FILE)
            .parquet(*paths)
            .agg(F.max("operation_id").alias("last_stored_id"))
        )
        high_water_mark.write.parquet(
            next_version_path(spark, "file_cycle_start", output_dir, label=cycle_label)
        )
    if not has_version(spark, "log_file", output_dir, f"{cycle_label}-register"):
        register_new_files(
            spark, data_dir, output_dir, now, storage, label=f"{cycle_label}-register"
        )
    if not has_version(spark, "log_file", output_dir, f"{cycle_label}-copy"):
        copy_sessions(spark, data_dir, output_dir, now, label=f"{cycle_label}-copy")
    if not has_version(spark, "log_file", output_dir, f"{cycle_label}-delete"):
        # Check uniqueness here: all inserts are complete, and the deletion stage marks rows by ID.
        ledger = spark.read.schema(LOG_FILE).parquet(
            *table_paths(spark, "log_file", output_dir)
        )
        if (
            not ledger.groupBy("operation_id")
            .count()
            .where(F.col("count") > 1)
            .isEmpty()
        ):
            raise ValueError(
                "the ledger holds an operation_id twice, so nothing is marked for deletion"
            )
        delete_copied_files(
            spark,
            data_dir,
            output_dir,
            now,
            fill_level,
            storage,
            retention,
            label=f"{cycle_label}-delete",
        )

    high_water_mark = spark.read.schema("last_stored_id bigint").parquet(
        *table_paths(spark, "file_cycle_start", output_dir)
    )
    is_preexisting = F.col("operation_id") <= F.lit(
        high_water_mark.first().last_stored_id
    )
    ledger = spark.read.schema(LOG_FILE).parquet(
        *table_paths(spark, "log_file", output_dir)
    )
    return ledger.withColumn(
        "stored_operation_id", F.when(is_preexisting, F.col("operation_id"))
    )


def repair_ledger_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize legacy ledger paths to the current format. Return every row's paths with a `changed` flag.

    Directories in copy rows get a trailing slash. Registered names like `<subject>_<day>_rest` are prefixed with their
    session folder `<subject>_<day>/`, except for `.json` and `.asc` files, which never had one.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    ledger_table = StoredTable(spark, "log_file", output_dir, data_dir, schema=LOG_FILE)

    is_copy = F.col("src_dirname").isNotNull()
    fname = F.col("fname")
    needs_prefix = (
        ~fname.contains("/")
        & fname.contains("_")
        & ~fname.endswith(".json")
        & ~fname.endswith(".asc")
    )
    prefixed_fname = F.concat(F.substring_index(fname, "_", 2), F.lit("/"), fname)
    path_updates = {}
    for column in ("src_dirname", "dest_dirname"):
        directory = F.col(column)
        path_updates[column] = F.when(
            is_copy & ~directory.endswith("/"), F.concat(directory, F.lit("/"))
        ).otherwise(directory)
    path_updates["fname"] = F.when(~is_copy & needs_prefix, prefixed_fname).otherwise(
        fname
    )

    repaired = ledger_table.rows.withColumn(
        "before", F.array(*path_updates)
    ).withColumns(path_updates)
    ledger_table.replace(repaired.select(*ledger_table.rows.columns))
    return repaired.select(
        "operation_id",
        *path_updates,
        (F.array(*path_updates) != F.col("before")).alias("changed"),
    )
