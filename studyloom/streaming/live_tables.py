"""Streaming jobs that incrementally maintain tables from Parquet landing directories.

Late data must never be dropped: a response can be edited a year later, and a copy can be verified months after its
file was registered. The keyed streams are therefore aggregations without a watermark. Rows are partially aggregated
before the shuffle, which also mitigates key skew. Spark's state store keeps one row per key, and each batch's changed
keys are published as described in `partitions`. Derived tables are recomputed only for the affected partitions.

The other streams are append-only. Each write is either labelled with its batch ID or skips rows that already exist, so
retrying a batch after a restart creates no duplicates.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.functions.answers import export_validation_error, parse_answer
from studyloom.operators.skew_safe import prefilter_by_keys
from studyloom.plans.dictionary import SUBJECT_FORM
from studyloom.plans.ledger import (
    DEFAULT_AS_OF,
    STUDY_STORAGE,
    Storage,
    compute_folder_ranges,
    get_max_operation_id,
    in_ranges,
    explode_paths_by_folder,
    register_files,
    validate_ledger,
)
from studyloom.plans.refresh import SOURCE_TABLE_BY_FORM
from studyloom.plans.surveys import MAIN
from studyloom.sources.folders import (
    has_version,
    next_version_path,
    create_scratch_dir,
    staged,
    table_paths,
)
from studyloom.sources.schemas import (
    COMPLETE,
    DISK_FILES,
    FORM_KEY,
    LOG_FILE,
    LOG_SENSOR_FILE,
    LOG_TASK,
    RESPONSE_KEY,
    STUDY_FORMS,
    SURVEY_EXPORT,
)
from studyloom.sources.stored_table import StoredTable
from studyloom.streaming.feeds import Feed, replay
from studyloom.streaming.live_forms import LiveForms
from studyloom.streaming.partitions import (
    ChangeSet,
    KeyedTable,
    range_partitioner,
    hash_partitioner,
    null_safe_semi_join,
    get_partition_ids,
)

LONGEST_PAUSE = timedelta(minutes=30)

FORM_COMPLETION = """
    project string, report string, responses bigint, completed bigint, unfinished bigint, no_status bigint,
    last_fetched_at timestamp_ntz
"""
FILE_REGISTRATIONS = """
    dest_dirname string, fname string, log_sensor_file_id string, size_bytes bigint, modified_at timestamp_ntz
"""
COPY_BACKLOG = "dest_dirname string, registered bigint, waiting bigint, oldest_waiting timestamp_ntz"
RECORDING_RUNS = """
    subject_id string, first_start timestamp_ntz, last_start timestamp_ntz, tasks bigint, cancelled_tasks bigint
"""

PreviousRowsLoader = Callable[[], DataFrame]


def _stored(spark: SparkSession, output_dir: str, table: str, schema: str) -> DataFrame:
    """Read a stream's output table, which is empty if no batch has been processed yet."""
    return spark.read.schema(schema).parquet(
        *table_paths(spark, table, output_dir, missing_ok=True)
    )


def _append_batch(df: DataFrame, output_dir: str, table: str, batch_id: int) -> None:
    """Append a batch to a table exactly once. Empty batches create no version, except for the first batch."""
    spark = df.sparkSession
    label = f"batch-{batch_id}"
    if not has_version(spark, table, output_dir, label) and (
        batch_id == 0 or not df.isEmpty()
    ):
        target_table = StoredTable(
            spark, table, output_dir, schema=df.schema, missing_ok=True
        )
        target_table.until_committed(lambda snapshot: snapshot.append(df, label))


def _aggregate_latest_fetches(
    export_df: DataFrame, *value_cols: Column | str, apart: tuple[Column, ...] = ()
) -> DataFrame:
    """Aggregate the stream to each response's latest row (`newest`) and first-arriving row (`first`).

    Unlike the minimum `row_id`, the first arrival's `row_id` is unaffected by late data, so it is a stable partition key.
    """
    by_response = export_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        *RESPONSE_KEY, *apart
    )
    return by_response.agg(
        F.max(F.struct("row_id", "fetched_at", *value_cols)).alias("newest"),
        F.min(F.struct("batch_time", "row_id")).alias("first"),
    )


def _to_response_rows(latest_df: DataFrame) -> DataFrame:
    """Flatten the output of `_aggregate_latest_fetches` to the stored schema."""
    return latest_df.select(
        *RESPONSE_KEY, "newest.*", F.col("first.row_id").alias("first_row_id")
    )


def _upsert_responses(
    export_df: DataFrame,
    feed: Feed,
    responses: KeyedTable,
    then: Callable[[ChangeSet], None] = lambda changes: None,
) -> None:
    """Upsert a stream's valid rows into `responses`, and quarantine invalid rows with their error in `fault`."""
    validation_error = F.col("fault")

    def select_valid(df: DataFrame) -> DataFrame:
        return _to_response_rows(df.where(validation_error.isNull()))

    def process_batch(
        updated_df: DataFrame, load_previous: PreviousRowsLoader, batch_id: int
    ) -> None:
        invalid_df = updated_df.where(validation_error.isNotNull()).select(
            *RESPONSE_KEY, "newest.*", validation_error
        )
        _append_batch(
            invalid_df, responses.folder, f"{responses.name}_quarantine", batch_id
        )
        then(
            responses.upsert(
                select_valid(updated_df), lambda: select_valid(load_previous())
            )
        )

    # Give each invalid row its own group so that it passes through the aggregation.
    extra_keys = validation_error, F.when(
        validation_error.isNotNull(), F.col("row_id")
    ).alias("unusable_row")
    latest_df = _aggregate_latest_fetches(
        export_df.withColumn("fault", export_validation_error()),
        "payload",
        apart=extra_keys,
    )
    feed.follow_aggregate(
        latest_df,
        feed.position(responses.spark, responses.folder, responses.name),
        process_batch,
    )


def stream_survey_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Upsert fetched report rows into `responses`; a late-arriving older row never overwrites a newer one.

    Invalid rows are appended to `responses_quarantine` with their validation error. Returns the responses when the
    stream ends. Without a `feed`, the stored export is replayed.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    feed = feed or replay(spark, data_dir, output_dir, "survey_export")
    responses = KeyedTable(
        spark, output_dir, "responses", RESPONSE_KEY, range_partitioner("first_row_id")
    )
    _upsert_responses(feed.rows(spark, SURVEY_EXPORT), feed, responses)
    responses_df = _stored(spark, output_dir, "responses", SURVEY_EXPORT)
    return responses_df.select(*RESPONSE_KEY, "row_id", "fetched_at", "payload")


def stream_study_forms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    sources: Mapping[str, str] = SOURCE_TABLE_BY_FORM,
) -> DataFrame:
    """Stream the main study's fetched rows into its typed tables and `study_forms`, so the views reflect every edit.

    Each batch is upserted into `main_responses`, and only changed partitions are propagated. `sources` maps each
    maintained form to its typed table; while its report is rejected, a form has its pre-stream contents. Invalid rows
    go to `main_responses_quarantine`, and rows with type errors go to `main_quarantine`.

    Returns each subject and event with its self-report and the names of its other forms. Without a `feed`, the stored
    export is replayed.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    feed = feed or replay(spark, data_dir, output_dir, "survey_export")
    live_forms = LiveForms(spark, data_dir, output_dir, sources)
    export_df = feed.rows(spark, SURVEY_EXPORT).where(
        (F.col("project") == MAIN.name) & (F.col("report") != SUBJECT_FORM)
    )
    _upsert_responses(export_df, feed, live_forms.responses, then=live_forms.carry_on)

    forms_df = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", output_dir, data_dir)
    )
    form_names = sorted(forms_df.drop(*FORM_KEY).columns)
    other_forms = F.array(
        *(
            F.when(F.col(name).isNotNull(), name)
            for name in form_names
            if name != "prom"
        )
    )
    prom_cols = [
        F.col(f"prom.{field}").alias(f"prom_{field}")
        for field in forms_df.schema["prom"].dataType.names
    ]
    return forms_df.dropna("all", subset=form_names).select(
        *FORM_KEY, *prom_cols, F.array_compact(other_forms).alias("other_forms")
    )


def stream_form_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain `form_completion`: per-report counts of responses that are completed, unfinished or missing a status.

    `response_states` stores each response's status. A batch recounts the partitions it changes there and sums the
    subtotals of all partitions, so no retractions are needed. Without a `feed`, the stored export is replayed.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    feed = feed or replay(spark, data_dir, output_dir, "survey_export")
    states_table = KeyedTable(
        spark,
        output_dir,
        "response_states",
        RESPONSE_KEY,
        range_partitioner("first_row_id"),
    )
    completion_table, subtotals_df, status = (
        states_table.derive("form_completion"),
        None,
        F.col("status"),
    )
    count_conditions = {
        "responses": F.lit(True),
        "completed": status == str(COMPLETE),
        "unfinished": status != str(COMPLETE),
        "no_status": status.isNull(),
    }

    def process_batch(
        updated_df: DataFrame, load_previous: PreviousRowsLoader, batch_id: int
    ) -> None:
        nonlocal subtotals_df
        parts = states_table.upsert(
            _to_response_rows(updated_df), lambda: _to_response_rows(load_previous())
        ).parts
        count_exprs = (
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
        counts_df = (
            states_table.read(parts)
            .groupBy("part", "project", "report")
            .agg(*count_exprs, F.max("fetched_at").alias("last"))
        )
        if parts is not None:
            counts_df = counts_df.unionByName(
                subtotals_df.where(~F.col("part").isin(parts))
            )
        subtotals_df = counts_df.hint("rebalance").checkpoint()

        sum_exprs = (F.sum(name).alias(name) for name in count_conditions)
        totals_df = subtotals_df.groupBy("project", "report").agg(
            *sum_exprs, F.max("last").alias("last_fetched_at")
        )
        completion_table.write(totals_df.withColumn("part", F.lit(0)), parts and {0})

    raw_status = F.from_json("payload", "map<string,string>")[
        F.concat("report", F.lit("_complete"))
    ]
    valid_df = (
        feed.rows(spark, SURVEY_EXPORT)
        .where(export_validation_error().isNull())
        .withColumn("status", parse_answer(raw_status))
    )
    feed.follow_aggregate(
        _aggregate_latest_fetches(valid_df, status),
        feed.position(spark, output_dir, completion_table.name),
        process_batch,
    )
    return _stored(spark, output_dir, completion_table.name, FORM_COMPLETION)


def _make_path_index_provider(spark: SparkSession, data_dir: str) -> Callable[[], str]:
    """Return a function that gives the location of an index from logged file paths to sensor log IDs.

    Each index file is sorted by path, so a batch can use data skipping to read only its folders and the full log is
    never shuffled. The index is rebuilt whenever the log changes.
    """
    index_path = f"{create_scratch_dir(spark)}/logged_paths"

    @lru_cache(maxsize=1)
    def build_index(*sensor_paths: str) -> str:
        sensors_df = spark.read.schema(LOG_SENSOR_FILE).parquet(*sensor_paths)
        paths_df = sensors_df.select(
            "log_sensor_file_id", F.explode("sensor_file_path").alias("fname")
        )
        paths_df.sortWithinPartitions("fname").write.mode("overwrite").parquet(
            index_path
        )
        return index_path

    return lambda: build_index(*table_paths(spark, "log_sensor_file", data_dir))


def _new_registrations(
    scanned: DataFrame, index_path: str, known: DataFrame, storage: Storage
) -> DataFrame:
    """Return the scanned files' logged paths that are not in `known` for their directory, as FILE_REGISTRATIONS."""
    spark = scanned.sparkSession
    directory = F.concat(F.lit(f"{storage.primary}/"), "folder", F.lit("/"))
    base_name = F.substring_index("fname", "/", -1)

    ranges = compute_folder_ranges(scanned)
    root = f"{storage.primary}/"
    known = known.where(
        in_ranges(
            F.col("dest_dirname"),
            [(root + first, root + last) for first, last in ranges],
        )
    )
    sensors_df = (
        spark.read.schema("fname string, log_sensor_file_id string")
        .parquet(index_path)
        .where(in_ranges(F.col("fname"), ranges))
        .select("log_sensor_file_id", F.array("fname").alias("sensor_file_path"))
    )

    file_key = ["file_name", "dest_dirname"]
    ledger_key = ["fname", "dest_dirname"]
    scanned = scanned.withColumn("dest_dirname", directory)

    def prefilter_to_scanned(paths_df: DataFrame) -> DataFrame:
        """Prefilter by directory, then by file. Directories are far fewer, so their filter stays selective at scale."""
        candidates_df = prefilter_by_keys(paths_df, scanned, ["dest_dirname"])
        return prefilter_by_keys(
            candidates_df.withColumn("file_name", base_name), scanned, file_key
        )

    # Prefilter each table before it is shuffled: the log and the ledger to the scanned files, and the scan to the
    # unregistered paths.
    logged_df = prefilter_to_scanned(
        explode_paths_by_folder(sensors_df, scanned).withColumn(
            "dest_dirname", directory
        )
    )
    logged_df = logged_df.groupBy(*ledger_key).agg(
        F.min("log_sensor_file_id").alias("log_sensor_file_id")
    )
    known = prefilter_to_scanned(known).select(*ledger_key).distinct()

    # Use a sort-merge join: broadcast paths take many times their on-disk size, and both sides are already co-partitioned.
    unregistered_df = staged(
        logged_df.join(known.hint("merge"), ledger_key, "left_anti")
    ).withColumn("file_name", base_name)
    latest_metadata = F.max(F.struct("modified_at", "size_bytes")).alias("seen")
    files_df = (
        prefilter_by_keys(scanned, unregistered_df, file_key)
        .groupBy(*file_key)
        .agg(latest_metadata)
    )
    return unregistered_df.join(
        files_df.hint("rebalance").hint("merge"), file_key
    ).select(
        "dest_dirname",
        "fname",
        "log_sensor_file_id",
        "seen.size_bytes",
        "seen.modified_at",
    )


def _read_scanned_files_stream(
    spark: SparkSession, feed: Feed, storage: Storage
) -> DataFrame:
    """Return a stream of the scanned files in the session folders of primary storage."""
    in_session_folder = (F.col("volume") == storage.primary) & (
        F.col("folder") != storage.dump_folder
    )
    return (
        feed.rows(spark, DISK_FILES)
        .where(in_session_folder)
        .select("folder", "file_name", "size_bytes", "modified_at")
    )


def stream_file_registration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    storage: Storage = STUDY_STORAGE,
) -> DataFrame:
    """Append each logged path to `file_registrations` when its file appears in a scan of primary storage.

    Paths already in the ledger for that directory are skipped, as are rescanned files. Without a `feed`, the stored
    scan is replayed.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    feed = feed or replay(spark, data_dir, output_dir, "disk_files")
    get_index_path = _make_path_index_provider(spark, data_dir)

    def register_batch(scanned_df: DataFrame, batch_id: int) -> None:
        batch_spark = scanned_df.sparkSession
        index_path = get_index_path()
        registry_paths = table_paths(batch_spark, "log_file", data_dir, missing_ok=True)
        registry_paths += table_paths(
            batch_spark, "file_registrations", output_dir, missing_ok=True
        )
        registered_df = batch_spark.read.schema(
            "dest_dirname string, fname string"
        ).parquet(*registry_paths)
        new_files_df = _new_registrations(
            scanned_df, index_path, registered_df, storage
        ).checkpoint()
        _append_batch(new_files_df, output_dir, "file_registrations", batch_id)

    checkpoint_path = feed.position(spark, output_dir, "file_registrations")
    feed.follow(
        _read_scanned_files_stream(spark, feed, storage),
        checkpoint_path,
        register_batch,
    )
    return _stored(spark, output_dir, "file_registrations", FILE_REGISTRATIONS)


def stream_file_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    now: datetime | None = None,
    storage: Storage = STUDY_STORAGE,
    ledger_name: str = "log_file",
) -> DataFrame:
    """Append a registration directly to the ledger whenever a logged file appears in a scan of primary storage.

    Every batch rereads the ledger, so concurrent changes by the copy and delete jobs are preserved and retrying a
    batch after a restart is idempotent. Rows are timestamped with `now`, or with their batch's processing time.

    Returns the full ledger, with `stored_operation_id` null for rows added since the stream first started. Without a
    `feed`, the stored scan is replayed.
    """
    now = now if output_dir else now or DEFAULT_AS_OF
    output_dir = output_dir or create_scratch_dir(spark)
    feed = feed or replay(spark, data_dir, output_dir, "disk_files")
    operation_id, baseline_table = F.col("operation_id"), f"{ledger_name}_before_stream"
    if not table_paths(spark, baseline_table, output_dir, missing_ok=True):
        paths = table_paths(spark, ledger_name, output_dir, data_dir, missing_ok=True)
        baseline_df = (
            spark.read.schema(LOG_FILE)
            .parquet(*paths)
            .agg(F.max(operation_id).alias("last_stored_id"))
        )
        baseline_df.write.parquet(next_version_path(spark, baseline_table, output_dir))
    last_stored_id = (
        spark.read.parquet(*table_paths(spark, baseline_table, output_dir))
        .first()
        .last_stored_id
        or 0
    )
    get_index_path = _make_path_index_provider(spark, data_dir)
    max_id, seen_versions = last_stored_id, set()

    def register_batch(scanned_df: DataFrame, batch_id: int) -> None:
        batch_spark, index_path = scanned_df.sparkSession, get_index_path()

        def append_registrations(ledger: StoredTable) -> None:
            # Versions are immutable, so only those added since the last batch can contain a higher ID.
            nonlocal max_id, seen_versions
            new_versions_df = batch_spark.read.schema(LOG_FILE).parquet(
                *set(ledger.paths) - seen_versions
            )
            max_id, seen_versions = max(
                max_id, get_max_operation_id(new_versions_df)
            ), set(ledger.paths)
            new_files_df = _new_registrations(
                scanned_df, index_path, ledger.rows, storage
            ).checkpoint()
            if not new_files_df.isEmpty():
                register_files(
                    ledger,
                    new_files_df,
                    now or datetime.now(),
                    max_id,
                    f"batch-{batch_id}",
                )

        ledger_table = StoredTable(
            batch_spark,
            ledger_name,
            output_dir,
            data_dir,
            schema=LOG_FILE,
            missing_ok=True,
        )
        ledger_table.until_committed(append_registrations)

    checkpoint_path = feed.position(spark, output_dir, f"{ledger_name}_feed")
    feed.follow(
        _read_scanned_files_stream(spark, feed, storage),
        checkpoint_path,
        register_batch,
    )
    paths = table_paths(spark, ledger_name, output_dir, data_dir, missing_ok=True)
    return validate_ledger(spark.read.schema(LOG_FILE).parquet(*paths), last_stored_id)


def stream_copy_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain `copy_backlog`: per session directory, counts of registered files and of those without a verified copy.

    A copy may be logged before or long after the registration, so `known_files` stores each file's earliest
    registration per directory, plus a row with a null directory once it has been copied. Both are partitioned by file
    name, so `waiting_files` can be derived per partition. Metrics are recomputed only for directories that contain a
    file name from the batch. Without a `feed`, the stored ledger is replayed.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    feed = feed or replay(spark, data_dir, output_dir, "log_file")
    key_cols = ["file_name", "dest_dirname"]
    directory = F.col("dest_dirname")
    files_table = KeyedTable(
        spark, output_dir, "known_files", key_cols, hash_partitioner("file_name")
    )
    backlog_table = KeyedTable(
        spark,
        output_dir,
        "copy_backlog",
        ["dest_dirname"],
        hash_partitioner("dest_dirname"),
    )
    waiting_table = files_table.derive("waiting_files")
    files_table.derived.append(backlog_table)

    def compute_backlog(counts_df: DataFrame) -> DataFrame:
        """Compute backlog metrics for the directories in `counts_df`, which holds partial `registered` counts."""
        waiting_df = waiting_table.read().join(
            counts_df.select(directory).distinct(), "dest_dirname", "left_semi"
        )
        return (
            counts_df.unionByName(waiting_df, allowMissingColumns=True)
            .groupBy(directory)
            .agg(
                F.sum("registered").alias("registered"),
                F.count("file_name").alias("waiting"),
                F.min("registered_at").alias("oldest_waiting"),
            )
        )

    def to_deltas(files_df: DataFrame, delta: int) -> DataFrame:
        return files_df.where(directory.isNotNull()).select(
            directory, F.lit(delta).alias("registered")
        )

    def process_batch(
        updated_df: DataFrame, load_previous: PreviousRowsLoader, batch_id: int
    ) -> None:
        parts, before_df, after_df = files_table.upsert(updated_df, load_previous)
        files_df = files_table.read(parts)
        copied_df = files_df.where(directory.isNull()).select("file_name")
        waiting_table.write(
            files_df.where(directory.isNotNull()).join(
                copied_df, "file_name", "left_anti"
            ),
            parts,
        )
        if parts is None:
            backlog_table.lay_out(compute_backlog(to_deltas(files_df, 1)))
        elif parts:
            deltas_df = (
                to_deltas(null_safe_semi_join(files_df, after_df, ["file_name"]), 0)
                .union(to_deltas(after_df, 1))
                .union(to_deltas(before_df, -1))
            )
            existing_df = backlog_table.read(
                get_partition_ids(deltas_df.withColumn("part", backlog_table.part))
            )
            previous_counts_df = null_safe_semi_join(
                existing_df, deltas_df, ["dest_dirname"]
            ).select(directory, "registered")
            backlog_table.upsert(
                compute_backlog(previous_counts_df.union(deltas_df)).checkpoint(),
                lambda: backlog_table.read().drop("part"),
            )

    has_source = F.col("src_dirname").isNotNull()
    is_verified_copy = has_source & F.col("is_finished") & ~F.col("is_deleted")
    earliest_df = (
        feed.rows(spark, LOG_FILE)
        .where(
            F.col("fname").isNotNull()
            & (is_verified_copy | (~has_source & directory.isNotNull()))
        )
        .withColumns(
            {
                "file_name": F.substring_index("fname", "/", -1),
                "dest_dirname": F.when(~has_source, directory),
            }
        )
        .groupBy(*key_cols)
        .agg(F.min(F.when(~has_source, F.col("time_verified"))).alias("registered_at"))
    )
    feed.follow_aggregate(
        earliest_df, feed.position(spark, output_dir, backlog_table.name), process_batch
    )
    return _stored(spark, output_dir, backlog_table.name, COPY_BACKLOG)


def sessionize_tasks(
    slots_df: DataFrame, max_gap: timedelta = LONGEST_PAUSE
) -> DataFrame:
    """Merge each subject's task intervals into runs when they overlap or are at most `max_gap` apart."""
    subject_window = Window.partitionBy("subject_id").orderBy("first_start")
    previous_end = F.max("last_start").over(
        subject_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots_df.withColumn(
            "after_pause", F.col("first_start") - previous_end > F.lit(max_gap)
        )
        .withColumn("run", F.count_if("after_pause").over(subject_window))
        .groupBy("subject_id", "run")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("tasks").alias("tasks"),
            F.sum("cancelled_tasks").alias("cancelled_tasks"),
        )
        .drop("run")
    )


def stream_recording_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Sessionize the task log into per-subject runs, split at gaps longer than 30 minutes.

    Tasks that start in the same 30-minute tumbling window always share a run, so they are pre-aggregated into
    `recording_slots`. A subject's `recording_runs` are then merged from at most one row per window, regardless of task
    count, and recomputed when a late task arrives. Without a `feed`, the stored log is replayed.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    feed = feed or replay(spark, data_dir, output_dir, "log_task")
    slots_table = KeyedTable(
        spark,
        output_dir,
        "recording_slots",
        ["subject_id", "slot"],
        hash_partitioner("subject_id"),
    )
    runs_table = slots_table.derive("recording_runs")

    def process_batch(
        updated_df: DataFrame, load_previous: PreviousRowsLoader, batch_id: int
    ) -> None:
        parts = slots_table.upsert(updated_df, load_previous).parts
        runs_table.write(
            sessionize_tasks(slots_table.read(parts)).withColumn(
                "part", slots_table.part
            ),
            parts,
        )

    start_time = F.get("date_times", 0)
    epoch_seconds = (start_time - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(20, 6)"
    )
    slots_df = (
        feed.rows(spark, LOG_TASK)
        .where(F.col("subject_id").isNotNull() & start_time.isNotNull())
        .groupBy(
            "subject_id",
            F.floor(epoch_seconds / int(LONGEST_PAUSE.total_seconds()))
            .cast("bigint")
            .alias("slot"),
        )
        .agg(
            F.min(start_time).alias("first_start"),
            F.max(start_time).alias("last_start"),
            F.count("*").alias("tasks"),
            F.sum(F.col("task_id").isNull().cast("bigint")).alias("cancelled_tasks"),
        )
    )
    feed.follow_aggregate(
        slots_df, feed.position(spark, output_dir, runs_table.name), process_batch
    )
    return _stored(spark, output_dir, runs_table.name, RECORDING_RUNS)
