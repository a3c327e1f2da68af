"""Referential integrity jobs: a cleanup under foreign key constraints, and a snapshot that excludes given subjects.

Jobs read tables from `data_dir` and write new versions to `output_dir`, which is normally the same directory.
If `output_dir` is omitted, the job is a dry run that writes to a scratch directory.
"""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.plans.subjects import subject_id_lineage
from studyloom.plans.tables import FOREIGN_KEYS, declare_references
from studyloom.sources.folders import (
    mark_finished,
    next_version_path,
    create_scratch_dir,
    staged,
    table_paths,
)
from studyloom.sources.stored_table import ConstraintViolationError, StoredTable

log = logging.getLogger(__name__)

# Snapshot tables in dependency order (parents first), each mapped to its subject ID column, if it has one.
SNAPSHOT_TABLE_KEYS = {
    "subjects": "subject_id",
    "study_forms": "subject_id",
    "rating_scales": "subject_id",
    "survey_export": "record_id",
    "log_session": "subject_id",
    "log_task": "subject_id",
    "log_sensor_file": None,
    "log_file": None,
}
EVENT_LEVEL_TABLES = ("study_forms", "rating_scales")


def protect_referenced_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Declare the study's foreign keys and run four cleanup statements under those constraints, each atomically.

    In order, the statements delete sensor rows without paths, cancelled tasks and sessions without tasks, then update
    renamed subjects to their current ID. A statement is rejected if any target row is referenced, or if it would create
    a duplicate key. Changes never cascade. Rejection reasons, which name the referencing tables, are written to
    `refused_statements`.

    Returns each statement's target rows by original key (`parent_key`), with the number of rows referencing them when
    it ran (`child_rows`), whether it was rejected (`refused`), and whether the key is still in its table after all
    statements have run (`key_remains`).
    """
    output_dir = output_dir or create_scratch_dir(spark)
    declare_references(spark, data_dir, output_dir)
    outcomes, violations = [], []

    def load_table(name: str) -> StoredTable:
        return StoredTable(spark, name, output_dir, data_dir)

    def run_statement(
        name: str,
        key: str,
        select_targets: Callable[[DataFrame], DataFrame],
        new_key: str | None = None,
    ) -> None:
        """Delete the selected rows or, if `new_key` is given, update their key to the value of that column."""
        statement_number = len(outcomes) + 1

        def apply_statement(table: StoredTable) -> DataFrame:
            targets_df = staged(
                select_targets(table.rows)
                .select(key, new_key or key)
                .toDF("value", key)
            )
            is_rejected = False
            try:
                if new_key:
                    table.update(targets_df.distinct(), key, match="value")
                else:
                    table.delete(targets_df.select(key))
            except ConstraintViolationError as exc:
                log.warning("statement %d is refused: %s", statement_number, exc)
                violations.append((statement_number, name, str(exc)))
                is_rejected = True
            references_df = table.referring_rows(
                key, targets_df.select(F.col("value").alias(key))
            )
            child_counts_df = references_df.groupBy("value").agg(
                F.sum("child_rows").alias("child_rows")
            )
            return targets_df.join(child_counts_df, "value", "left").select(
                "value", "child_rows", F.lit(is_rejected).alias("refused")
            )

        outcomes.append((name, key, load_table(name).until_committed(apply_statement)))

    renames_df = subject_id_lineage(spark, [output_dir, data_dir]).where(
        F.col("current_id").isNotNull()
    )
    run_statement(
        "log_sensor_file",
        "log_sensor_file_id",
        lambda df: df.where("(size(sensor_file_path) > 0) IS NOT TRUE"),
    )
    run_statement(
        "log_task", "log_task_id", lambda df: df.where(F.col("task_id").isNull())
    )
    referenced_sessions_df = (
        load_table("log_task").rows.select("log_session_id").distinct()
    )
    run_statement(
        "log_session",
        "log_session_id",
        lambda df: df.join(referenced_sessions_df, "log_session_id", "left_anti"),
    )
    run_statement(
        "subjects",
        "subject_id",
        lambda df: df.join(renames_df, F.col("subject_id") == F.col("old_id")),
        "current_id",
    )

    violations_df = spark.createDataFrame(
        violations, "statement_number int, table_name string, reason string"
    )
    violations_df.coalesce(1).write.parquet(
        next_version_path(spark, "refused_statements", output_dir)
    )

    result_dfs = []
    for statement_number, (name, key, targets_df) in enumerate(outcomes, 1):
        remaining_keys_df = (
            load_table(name)
            .rows.select(F.col(key).alias("value"), F.lit(True).alias("is_held"))
            .distinct()
        )
        result_dfs.append(
            targets_df.join(remaining_keys_df, "value", "left").select(
                F.lit(statement_number).alias("statement_number"),
                F.col("value").cast("string").alias("parent_key"),
                F.coalesce("child_rows", F.lit(0)).alias("child_rows"),
                "refused",
                F.col("is_held").isNotNull().alias("key_remains"),
            )
        )
    return reduce(DataFrame.unionByName, result_dfs)


def find_test_subjects(forms_df: DataFrame) -> DataFrame:
    """Return the `subject_id`s flagged as a test subject on at least one baseline form and as real on none."""
    flags_df = forms_df.groupBy("subject_id").agg(
        F.bool_and("baseline.test_subject_boolean").alias("is_test")
    )
    return flags_df.where(F.col("is_test")).select("subject_id")


def get_latest_snapshot_path(
    spark: SparkSession, base_dir: str, target: str = "research_snapshot"
) -> str:
    """Return the path of the latest completed snapshot, which other jobs can use as their `data_dir`."""
    return table_paths(spark, target, base_dir)[0]


def research_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    leave_out: DataFrame | Sequence[str] | None = None,
    target: str = "research_snapshot",
) -> DataFrame:
    """Snapshot the study, excluding the given subjects and all rows that reference them directly or transitively.

    `leave_out` is a sequence of subject IDs or a DataFrame with a `subject_id` column, and defaults to the test
    subjects. All other rows are copied unchanged, even with null or dangling foreign keys, so the snapshot introduces
    no new orphans. The tables and `snapshot_counts` are written to a single version of `target`, so they are published
    atomically; see `get_latest_snapshot_path`.

    Returns the `table_name` and first column (`row_key`) of every snapshot row, plus `redcap_event_name` for forms and
    rating scales.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    source_dfs = {
        name: StoredTable(spark, name, output_dir, data_dir).rows
        for name in SNAPSHOT_TABLE_KEYS
    }
    if leave_out is None:
        leave_out = find_test_subjects(source_dfs["study_forms"])
    elif not isinstance(leave_out, DataFrame):
        leave_out = spark.createDataFrame(list(zip(leave_out)), "subject_id string")

    # Propagate only the excluded keys between tables. Staging them lets Spark broadcast them when they are small.
    subject_ids_df = staged(leave_out.select("subject_id").distinct())
    excluded_by_table = {"subjects": subject_ids_df}
    snapshot_dfs = {}
    row_counts = []
    path = next_version_path(spark, target, output_dir)
    for name, subject_column in SNAPSHOT_TABLE_KEYS.items():
        df = source_dfs[name]
        excluded_by_column = {
            column: excluded_by_table[parent]
            for child, column, _, parent in FOREIGN_KEYS
            if child == name
        }
        if subject_column:
            excluded_by_column[subject_column] = subject_ids_df.toDF(subject_column)

        retained_df = reduce(
            lambda acc, column: acc.join(
                excluded_by_column[column], column, "left_anti"
            ),
            excluded_by_column,
            df,
        )
        retained_df.to(df.schema).write.parquet(f"{path}/{name}.parquet")
        snapshot_dfs[name] = spark.read.schema(df.schema).parquet(
            f"{path}/{name}.parquet"
        )
        row_counts.append(
            (
                name,
                retained_count := snapshot_dfs[name].count(),
                df.count() - retained_count,
            )
        )
        for key in {
            column
            for _, column, _, parent in FOREIGN_KEYS
            if parent == name and name not in excluded_by_table
        }:
            excluded_key_dfs = (
                df.join(keys_df, column, "left_semi").select(key)
                for column, keys_df in excluded_by_column.items()
            )
            excluded_by_table[name] = staged(
                reduce(DataFrame.unionByName, excluded_key_dfs).distinct()
            )

    counts_df = spark.createDataFrame(
        row_counts, "table_name string, kept_rows bigint, left_out_rows bigint"
    )
    counts_df.coalesce(1).write.parquet(f"{path}/snapshot_counts.parquet")
    mark_finished(spark, path)

    result_dfs = []
    for name, df in snapshot_dfs.items():
        event_columns = ["redcap_event_name"] if name in EVENT_LEVEL_TABLES else []
        result_dfs.append(
            df.select(
                F.lit(name).alias("table_name"),
                df[0].cast("string").alias("row_key"),
                *event_columns,
            )
        )
    return reduce(
        lambda acc, next_df: acc.unionByName(next_df, allowMissingColumns=True),
        result_dfs,
    )
