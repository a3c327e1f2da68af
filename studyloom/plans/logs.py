"""Recording log jobs: repair the session, task and sensor tables, and summarize recordings by device.

A task's *start time* is the first element of its `date_times`. Every repair is idempotent and updates only the
columns it specifies.

Jobs read tables from `data_dir` and write new versions to `output_dir`, which is normally the same directory.
Without `output_dir`, a job is a trial run that writes to a scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators.row_changes import update_rows
from studyloom.operators.skew_safe import add_row_numbers
from studyloom.plans.ledger import STUDY_STORAGE, Storage
from studyloom.sources.folders import (
    has_version,
    next_version_path,
    create_scratch_dir,
    table_paths,
)
from studyloom.sources.schemas import DISK_FILES, LOG_SENSOR_FILE, LOG_SESSION, LOG_TASK
from studyloom.sources.stored_table import StoredTable

# The two-day window in which the recorder logged paths without their session folder.
INCIDENT_START = datetime(2024, 7, 1)
INCIDENT_END = datetime(2024, 7, 3)

BACKFILL_PLAN_SCHEMA = "log_task_id string, " + LOG_SESSION


def backfill_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    application: str = "recorder",
) -> DataFrame:
    """Create one session per subject and day for tasks that have none, link the tasks, and return the assignments.

    Two tables are updated, so the plan is first persisted as `session_backfill` and both commits are labeled with its
    version. If an earlier plan has not been applied to the task table, the run resumes it instead of creating a new one.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    task_table = StoredTable(spark, "log_task", output_dir, data_dir, schema=LOG_TASK)
    session_table = StoredTable(
        spark, "log_session", output_dir, data_dir, schema=LOG_SESSION
    )
    tasks = task_table.rows
    sessions = session_table.rows

    def get_commit_label(plan_path: str) -> str:
        return "backfill-" + plan_path.rpartition("/")[2]

    path = next(
        iter(table_paths(spark, "session_backfill", output_dir, missing_ok=True)), None
    )
    if path is None or has_version(
        spark, "log_task", output_dir, get_commit_label(path)
    ):
        orphan_tasks = (
            tasks.where(
                F.col("log_session_id").isNull() & F.col("subject_id").isNotNull()
            )
            .select(
                "log_task_id",
                "subject_id",
                F.get("date_times", 0).cast("date").alias("session_date"),
            )
            .where(F.col("session_date").isNotNull())
        )
        session_keys = ["subject_id", "session_date"]
        last_id = sessions.agg(F.max("log_session_id")).first()[0] or 0
        new_sessions = add_row_numbers(
            orphan_tasks.select(*session_keys).distinct(),
            session_keys,
            "log_session_id",
            last_id + 1,
        )
        path = next_version_path(spark, "session_backfill", output_dir)
        orphan_tasks.join(new_sessions, session_keys).withColumn(
            "application_id", F.lit(application)
        ).write.parquet(path)

    plan = spark.read.schema(BACKFILL_PLAN_SCHEMA).parquet(path)
    label = get_commit_label(path)
    if not has_version(spark, "log_session", output_dir, label):
        session_table.append(plan.select(*sessions.columns).distinct(), label)
    updated_tasks = (
        tasks.join(
            plan.select("log_task_id", F.col("log_session_id").alias("new_id")),
            "log_task_id",
            "left",
        )
        .withColumn("log_session_id", F.coalesce("log_session_id", "new_id"))
        .drop("new_id")
    )
    task_table.replace(updated_tasks, label)
    return plan


def update_task_subjects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each task's subject to that of its session, if not null. Return all tasks with an `updated` flag."""
    output_dir = output_dir or create_scratch_dir(spark)
    task_table = StoredTable(spark, "log_task", output_dir, data_dir, schema=LOG_TASK)
    tasks = task_table.rows
    sessions = spark.read.schema(LOG_SESSION).parquet(
        *table_paths(spark, "log_session", output_dir, data_dir)
    )

    changes = (
        tasks.select(
            "log_task_id", "log_session_id", F.col("subject_id").alias("logged_subject")
        )
        .join(sessions.where(F.col("subject_id").isNotNull()), "log_session_id")
        .where(~F.col("logged_subject").eqNullSafe(F.col("subject_id")))
        .select("log_task_id", "subject_id")
    )
    changes_path = f"{create_scratch_dir(spark)}/changes"
    changes.write.parquet(changes_path)

    updated_tasks = update_rows(
        tasks, spark.read.schema(changes.schema).parquet(changes_path), "log_task_id"
    )
    task_table.replace(updated_tasks.drop("updated"))
    return updated_tasks.select(
        "log_task_id", "log_session_id", "subject_id", "task_id", "updated"
    )


def attach_task_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    storage: Storage = STUDY_STORAGE,
) -> DataFrame:
    """Link each task to its notes and result files on primary storage. Return the file paths of all tasks.

    File names are derived from the subject, stimulus and start time. Only DSC and MOT tasks have result files, which
    are linked only if both the results and outcomes files exist. If no file is found, the existing value is kept.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    task_table = StoredTable(spark, "log_task", output_dir, data_dir, schema=LOG_TASK)
    tasks = task_table.rows
    disk_files = spark.read.schema(DISK_FILES).parquet(
        *table_paths(spark, "disk_files", output_dir, data_dir)
    )

    # Extract the time fields individually, because formatting the timestamp would apply the Spark session time zone.
    start_time = F.get("date_times", 0)
    stimulus = F.col("stimulus_id")
    folder = F.col("folder")
    time_str = F.format_string(
        "%02dh-%02dm-%02ds",
        F.hour(start_time),
        F.minute(start_time),
        F.second(start_time),
    )
    task_type = F.when(stimulus.contains("DSC"), "DSC").when(
        stimulus.contains("MOT"), "MOT"
    )
    suffixes = {
        "notes": F.concat(F.lit("-"), stimulus, F.lit("-notes.txt")),
        "results": F.when(
            task_type.isNotNull(),
            F.concat(
                F.lit("_"), time_str, F.lit("_"), task_type, F.lit("_results.csv")
            ),
        ),
        "outcomes": F.when(
            task_type.isNotNull(),
            F.concat(
                F.lit("_"), time_str, F.lit("_"), task_type, F.lit("_outcomes.csv")
            ),
        ),
    }
    expected_files = (
        tasks.withColumn(
            "folder",
            F.concat("subject_id", F.lit("_"), start_time.cast("date").cast("string")),
        )
        .withColumns(
            {
                role: F.concat(folder, F.lit("/"), folder, suffix)
                for role, suffix in suffixes.items()
            }
        )
        .unpivot(["log_task_id", "folder"], list(suffixes), "role", "path")
        .withColumn("file_name", F.substring_index("path", "/", -1))
    )
    file_name = F.col("file_name")
    files = disk_files.where(
        (F.col("volume") == storage.primary)
        & (file_name.endswith("-notes.txt") | file_name.endswith(".csv"))
    )
    matched_files = (
        expected_files.join(files, ["folder", "file_name"], "left_semi")
        .groupBy("log_task_id")
        .agg(
            *(
                F.max(F.when(F.col("role") == role, F.col("path"))).alias(role)
                for role in suffixes
            )
        )
    )
    matched_files_path = f"{create_scratch_dir(spark)}/found"
    matched_files.write.parquet(matched_files_path)
    matched_files = spark.read.schema(matched_files.schema).parquet(matched_files_path)

    has_both_outputs = F.col("results").isNotNull() & F.col("outcomes").isNotNull()
    updates = {
        "task_notes_file": F.coalesce("notes", "task_notes_file"),
        "task_output_files": F.when(
            has_both_outputs, F.array("results", "outcomes")
        ).otherwise(F.col("task_output_files")),
    }
    updated_tasks = (
        tasks.join(matched_files, "log_task_id", "left")
        .withColumn("before", F.struct(*updates))
        .withColumns(updates)
    )
    task_table.replace(updated_tasks.select(*tasks.columns))
    return updated_tasks.select(
        "log_task_id",
        *updates,
        (F.struct(*updates) != F.col("before")).alias("changed"),
    )


def repair_sensor_paths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = INCIDENT_START,
    until: datetime = INCIDENT_END,
) -> DataFrame:
    """Prepend the session folder to bare file names like `<subject>_<day>_rest` recorded within [`since`, `until`).

    Return the paths of all sensor rows with a `changed` flag.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    sensor_table = StoredTable(
        spark, "log_sensor_file", output_dir, data_dir, schema=LOG_SENSOR_FILE
    )

    starts_in_window = F.col("file_start_time") >= F.lit(since.isoformat()).cast(
        "timestamp_ntz"
    )
    ends_in_window = F.col("file_end_time") < F.lit(until.isoformat()).cast(
        "timestamp_ntz"
    )
    paths = F.col("sensor_file_path")
    prefixed_paths = F.transform(
        paths,
        lambda path: F.regexp_replace(path, r"\A([0-9]+_[0-9-]+)_[^/]*\z", "$1/$0"),
    )
    repaired = sensor_table.rows.withColumn("before", paths).withColumn(
        "sensor_file_path",
        F.when(starts_in_window & ends_in_window, prefixed_paths).otherwise(paths),
    )
    sensor_table.replace(repaired.select(*sensor_table.rows.columns))
    return repaired.select(
        "log_sensor_file_id",
        paths,
        (~paths.eqNullSafe(F.col("before"))).alias("changed"),
    )


def device_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sensor log by file list, since all sensors on a device log the same list."""
    sensor_files = spark.read.schema(LOG_SENSOR_FILE).parquet(
        *table_paths(spark, "log_sensor_file", data_dir)
    )
    recording = F.struct(
        "log_sensor_file_id",
        "log_task_id",
        "device_id",
        "file_start_time",
        "file_end_time",
    )
    return (
        sensor_files.where(F.size("sensor_file_path") > 0)
        .groupBy("sensor_file_path")
        .agg(
            F.min_by(recording, "log_sensor_file_id").alias("first_sensor"),
            F.count("*").alias("sensor_rows"),
        )
        .select("first_sensor.*", "sensor_file_path", "sensor_rows")
    )


def approx_subjects_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct subject and file counts for each device, per quarter and overall (period 'all').

    The log is scanned once. The quarterly HyperLogLog sketches (about 0.5% relative error) are merged for the total.
    """
    sensor_files = spark.read.schema(LOG_SENSOR_FILE).parquet(
        *table_paths(spark, "log_sensor_file", data_dir)
    )
    tasks = spark.read.schema(LOG_TASK).parquet(
        *table_paths(spark, "log_task", data_dir)
    )

    quarterly_sketches = (
        sensor_files.where(F.col("file_start_time").isNotNull())
        .select(
            "log_task_id",
            "device_id",
            F.trunc(F.col("file_start_time").cast("date"), "quarter").alias("quarter"),
            F.transform(
                F.array_compact("sensor_file_path"), lambda path: F.xxhash64(path)
            ).alias("path_hashes"),
        )
        .join(tasks.where(F.col("subject_id").isNotNull()), "log_task_id")
        .select(
            "device_id",
            "quarter",
            "subject_id",
            F.posexplode_outer("path_hashes").alias("place", "path_hash"),
        )
        .groupBy("device_id", "quarter")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("sensor_rows"),
            F.hll_sketch_agg(F.xxhash64("subject_id"), 15).alias("subjects"),
            F.hll_sketch_agg("path_hash", 15).alias("files"),
        )
    )
    quarter_name = F.format_string("%d-Q%d", F.year("quarter"), F.quarter("quarter"))
    return (
        quarterly_sketches.withColumn(
            "period", F.explode(F.array(quarter_name, F.lit("all")))
        )
        .groupBy("device_id", "period")
        .agg(
            F.sum("sensor_rows").alias("sensor_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("subjects")).alias("approx_subjects"),
            F.hll_sketch_estimate(F.hll_union_agg("files")).alias("approx_files"),
        )
    )
