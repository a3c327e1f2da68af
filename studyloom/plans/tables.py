"""Table maintenance: DDL, DML, scans, copies, and key and referential integrity checks.

Parquet does not enforce constraints, so all table modifications go through `StoredTable`, which does. A write that
conflicts with a concurrent job is retried against the latest committed version of the table.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.operators.row_changes import (
    RowFunction,
    conform_batch,
    quoted,
    skip_conflicting_rows,
    upsert,
    upsert_where,
)
from studyloom.operators.skew_safe import add_row_numbers
from studyloom.sources.folders import (
    ensure_checkpoint_dir,
    list_tables,
    next_version_path,
    create_scratch_dir,
    table_paths,
)
from studyloom.sources.schemas import LOG_FILE, LOG_SESSION, SUBJECTS
from studyloom.sources.stored_table import (
    REFERENCE_COLUMNS,
    REFERENCES_TABLE,
    ConstraintViolationError,
    StoredTable,
    find_key_violations,
)

log = logging.getLogger(__name__)

TEXT_COLUMN_WIDTH = 255

# Foreign keys between the study tables, as (child table, column, Spark type, parent table).
FOREIGN_KEYS = [
    ("study_forms", "subject_id", "string", "subjects"),
    ("log_session", "subject_id", "string", "subjects"),
    ("log_task", "subject_id", "string", "subjects"),
    ("log_task", "log_session_id", "bigint", "log_session"),
    ("log_sensor_file", "log_task_id", "string", "log_task"),
    ("log_file", "log_sensor_file_id", "string", "log_sensor_file"),
]

# Formats of generated IDs, as (table, column, prefix before the digits).
ID_FORMATS = [
    ("subjects", "subject_id", ""),
    ("log_task", "log_task_id", "task_log_"),
    ("log_sensor_file", "log_sensor_file_id", "sens_log_"),
]

TASKS_PER_MONTH = """
SELECT application_id, trunc(session_date, 'month'), count(*), sum(tasks), sum(cancelled)
FROM log_session
JOIN (
    SELECT log_session_id, count(*) AS tasks, count_if(task_id IS NULL) AS cancelled
    FROM log_task GROUP BY log_session_id
) USING (log_session_id)
GROUP BY 1, 2
"""


def create_table(
    spark: SparkSession,
    folder: str,
    table: str,
    columns: str,
    primary_key: Sequence[str] = (),
    unique_keys: Mapping[str, Sequence[str]] | None = None,
    references: Mapping[str, str] | None = None,
    serial: Mapping[str, str] | None = None,
) -> None:
    """Create an empty table from a DDL schema string such as `id string, age int`.

    `references` maps foreign key columns to their parent tables. `serial` maps auto-increment columns to a prefix,
    which may be empty. Rows that omit such a column get the prefix followed by the next sequence number. Sequence
    numbers are never reused, even after a row is deleted.
    """
    new_table = StoredTable(spark, table, folder, schema=columns, missing_ok=True)
    if new_table.paths:
        raise FileExistsError(f"table {table} already exists")
    schema = StructType.fromDDL(columns)
    for key_name, key_columns in {
        "primary": primary_key,
        **(unique_keys or {}),
    }.items():
        for name in key_columns:
            schema[name].metadata.setdefault("keys", []).append(key_name)
    for name, prefix in (serial or {}).items():
        schema[name].metadata.update(serial=prefix, reached=0)
    for name, parent in (references or {}).items():
        if name not in schema.names or (
            parent != table and name not in scan_table(spark, folder, parent).columns
        ):
            raise ValueError(
                f"tables {table} and {parent} must both have the column {name}"
            )
    new_table.replace(spark.createDataFrame([], schema).limit(0))
    if references:
        declare_references(
            spark,
            folder,
            folder,
            [(table, name, parent) for name, parent in references.items()],
        )


def declare_references(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    references: Sequence[tuple[str, str, str]] | None = None,
) -> None:
    """Register foreign key constraints given as (child table, column, parent table), defaulting to `FOREIGN_KEYS`.

    Subsequent writes cannot insert an orphan row, delete a referenced parent row or change its key. Existing orphans
    are left in place, and no data table is rewritten.
    """
    if references is None:
        references = [
            (child, column, parent) for child, column, _, parent in FOREIGN_KEYS
        ]
    for table in {name for child, _, parent in references for name in (child, parent)}:
        required_columns = [
            column for child, column, parent in references if table in (child, parent)
        ]
        scan_table(spark, [output_dir, data_dir], table, required_columns)
    new_fks_df = spark.createDataFrame(references, REFERENCE_COLUMNS).coalesce(1)
    fk_table = StoredTable(
        spark,
        REFERENCES_TABLE,
        output_dir,
        data_dir,
        schema=REFERENCE_COLUMNS,
        missing_ok=True,
    )
    fk_table.until_committed(
        lambda stored: stored.replace(stored.rows.unionByName(new_fks_df).distinct())
    )


def drop_table(
    spark: SparkSession, folder: str, table: str, cascade: bool = False
) -> None:
    """Drop a table if it exists, without deleting its data files.

    Dropping a table referenced by other tables requires `cascade`, which removes those foreign key constraints but
    does not delete child rows.
    """
    if not table_paths(spark, table, folder, missing_ok=True):
        return
    fk_table = StoredTable(
        spark, REFERENCES_TABLE, folder, schema=REFERENCE_COLUMNS, missing_ok=True
    )
    involves_table = (F.col("child") == table) | (F.col("parent") == table)
    if children := {fk.child for fk in fk_table.rows.where(involves_table).collect()}:
        if children != {table} and not cascade:
            raise ConstraintViolationError(
                f"table {table} is referred to by {', '.join(sorted(children - {table}))}"
            )
        fk_table.delete(involves_table)
    spark.range(0).write.parquet(next_version_path(spark, table, folder, "dropped"))


def alter_table(
    spark: SparkSession,
    folder: str,
    table: str,
    drop: Sequence[str] = (),
    add: Mapping[str, str] | None = None,
    defaults: Mapping[str, Any] | None = None,
    serial: Mapping[str, str] | None = None,
) -> None:
    """Drop columns, add columns and set default values for future inserts.

    `add` maps new column names to types; these columns are null in existing rows. `serial` maps auto-increment columns
    to a prefix, and each sequence continues from the highest number the column has ever held.
    """

    def apply_schema_changes(stored: StoredTable) -> None:
        df = stored.rows
        for name in drop:
            is_key = stored.rules[name].get("keys") or any(
                fk.column_name == name for fk in stored.references
            )
            if name not in df.columns or is_key:
                raise ValueError(
                    f"column {name} of table {table} does not exist or is part of a key or reference"
                )
            df = df.drop(name)
            del stored.rules[name]
        for name, spark_type in (add or {}).items():
            if name.lower() in map(str.lower, df.columns):
                raise ValueError(f"table {table} already has a column {name}")
            df = df.withColumn(name, F.lit(None).cast(spark_type))
        for metadata_key, values in (("default", defaults), ("serial", serial)):
            for name, value in (values or {}).items():
                if name not in df.columns:
                    raise ValueError(f"table {table} has no column {name}")
                stored.rules[name][metadata_key] = value
        stored.replace(df)

    StoredTable(spark, table, folder).until_committed(apply_schema_changes)


def compact_table(
    spark: SparkSession, data_dir: str, output_dir: str, table: str
) -> None:
    """Compact a table's small files into a single version with well-sized files, leaving the data unchanged."""
    stored_table = StoredTable(spark, table, output_dir, data_dir)
    stored_table.until_committed(
        lambda stored: stored.replace(stored.rows.hint("rebalance"))
    )


def insert_rows(
    spark: SparkSession,
    folder: str,
    table: str,
    batch_df: DataFrame,
    order: str,
    on_conflict: str = "error",
    key: Sequence[str] | None = None,
    update: Sequence[str] | None = None,
    where: RowFunction | Sequence[str] | None = None,
) -> None:
    """Insert a batch atomically, as if row by row sorted by the `order` column, whose values must be unique.

    On a key conflict, `on_conflict` selects whether to raise ('error'), ignore the row ('skip') or upsert ('update').
    An upsert matches on `key` (default: the primary key), sets the `update` columns (default: all supplied columns)
    and can be restricted by `where`, as in `upsert_where`. Only an upsert rewrites the table; the other modes append.
    """
    if on_conflict not in ("error", "skip", "update"):
        raise ValueError(
            f"on_conflict must be 'error', 'skip' or 'update', not {on_conflict!r}"
        )
    ensure_checkpoint_dir(spark)

    def write_batch(stored: StoredTable) -> None:
        df = stored.with_serial_keys(batch_df, order)
        keys = stored.unique_keys()
        if on_conflict == "update":
            conflict_key = key or keys.get("primary")
            if not conflict_key:
                raise ValueError(f"table {table} has no primary key to update by")
            if where is None:
                merged_df = upsert(stored.rows, df, conflict_key, order, update)
            else:
                merged_df = upsert_where(
                    stored.rows, df, conflict_key, order, where, update
                ).drop("applied", "refused")
            stored.replace(conform_batch(stored.rows, merged_df).checkpoint())
        else:
            df = conform_batch(stored.rows, df, order)
            if on_conflict == "skip" and keys:
                df = skip_conflicting_rows(stored.rows, df, keys, order)
            stored.append(df.select(*map(quoted, stored.rows.columns)).checkpoint())

    StoredTable(spark, table, folder).until_committed(write_batch)


def update_table(
    spark: SparkSession,
    folder: str,
    table: str,
    updates_df: DataFrame,
    key: str,
    match: str | None = None,
) -> None:
    """Update matching rows with the column values in `updates_df`.

    The table's `key` column is joined to the `match` column of `updates_df`, which defaults to `key`.
    """
    StoredTable(spark, table, folder).until_committed(
        lambda stored: stored.update(updates_df, key, match)
    )


def delete_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: str,
    condition: Column | None = None,
) -> DataFrame:
    """Delete the rows matching `condition` (default: all rows) and return the remaining rows.

    Rows for which the condition evaluates to null are kept.
    """
    condition = F.lit(True) if condition is None else condition
    return StoredTable(spark, table, output_dir, data_dir).until_committed(
        lambda stored: stored.delete(condition)
    )


def is_purgeable() -> Column:
    """Return a predicate matching ledger rows verified before 2024 whose files were deleted from primary storage."""
    is_before_cutoff = F.col("time_verified") < F.lit("2024-01-01").cast(
        "timestamp_ntz"
    )
    return (
        F.col("is_deleted")
        & F.col("dest_dirname").startswith("/nas/")
        & is_before_cutoff
    )


def purge_ledger_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete pre-2024 ledger rows for files deleted from primary storage and return the remaining rows."""
    return delete_rows(
        spark,
        data_dir,
        output_dir or create_scratch_dir(spark),
        "log_file",
        is_purgeable(),
    )


def scan_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Read `columns` (default: all) of the rows matching `condition`, with column pruning and predicate pushdown."""
    df = spark.read.parquet(*table_paths(spark, table, data_dir))
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise ValueError(f"table {table} has no columns {missing_columns}")
    if condition is not None:
        df = df.where(condition)
    return df.select(*map(quoted, columns or df.columns))


def table_scan_where(
    spark: SparkSession, data_dir: str, device: str = "eye_tracker", year: int = 2024
) -> DataFrame:
    """Return the recordings from `device` that started in `year`."""
    start_time = F.col("file_start_time")
    condition = (
        (F.col("device_id") == device)
        & (start_time >= F.lit(f"{year}-01-01").cast("timestamp_ntz"))
        & (start_time < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz"))
    )
    columns = [
        "log_sensor_file_id",
        "log_task_id",
        "file_start_time",
        "sensor_file_path",
    ]
    return scan_table(spark, data_dir, "log_sensor_file", columns, condition)


def named_sql_report(
    spark: SparkSession,
    data_dir: str,
    query: str = TASKS_PER_MONTH,
    names: Sequence[str] | None = (
        "application",
        "month_start",
        "sessions",
        "tasks",
        "cancelled_tasks",
    ),
) -> DataFrame:
    """Run a SQL query against the stored tables and rename the result columns to `names`.

    Tables named in the query are registered as temp views. The default query counts sessions, tasks and cancelled
    tasks per application and month.
    """
    query_tokens = set(re.findall(r"\w+", query.lower()))
    for table in list_tables(spark, data_dir):
        if table.lower() in query_tokens:
            spark.read.parquet(
                *table_paths(spark, table, data_dir)
            ).createOrReplaceTempView(table)
    result_df = spark.sql(query)
    if names is not None and len(names) != len(result_df.columns):
        raise ValueError(
            f"{len(names)} names were given for {len(result_df.columns)} columns"
        )
    return result_df if names is None else result_df.toDF(*names)


def ledger_backup_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "log_file",
    target: str = "log_file_copy",
) -> DataFrame:
    """Write a deep copy of a table, e.g. to back up the ledger before a trial run. Fails if `target` already exists."""
    output_dir = output_dir or create_scratch_dir(spark)
    if table_paths(spark, target, output_dir, data_dir, missing_ok=True):
        raise FileExistsError(f"table {target} already exists")
    source_df = StoredTable(spark, table, output_dir, data_dir).rows
    path = next_version_path(spark, target, output_dir)
    source_df.write.parquet(path)
    return spark.read.schema(source_df.schema).parquet(path)


def compare_tables(
    spark: SparkSession, data_dir: str, table: str, target: str, key: Sequence[str]
) -> DataFrame:
    """Diff `table` against `target` (e.g. its backup) and return the keys of 'added', 'removed' and 'changed' rows.

    Only shared columns are compared, after casting to the types in `target`. Other columns are logged as a warning.
    """
    source_df = spark.read.parquet(*table_paths(spark, table, data_dir))
    target_df = spark.read.parquet(*table_paths(spark, target, data_dir))
    if unshared_columns := sorted(set(source_df.columns) ^ set(target_df.columns)):
        log.warning(
            "only one of %s and %s has the columns %s", table, target, unshared_columns
        )

    value_columns = sorted((set(source_df.columns) & set(target_df.columns)) - set(key))
    values = F.struct(*map(quoted, value_columns))
    old_df = target_df.select(*map(quoted, key), values.alias("_old"))
    new_df = conform_batch(target_df, source_df.drop(*unshared_columns)).select(
        *map(quoted, key), values.alias("_new")
    )
    old, new = F.col("_old"), F.col("_new")
    changed_columns = F.array(
        *(
            F.when((old != new) & ~old[name].eqNullSafe(new[name]), name)
            for name in value_columns
        )
    )
    return (
        old_df.join(new_df, list(key), "full")
        .where(~old.eqNullSafe(new))
        .select(
            *map(quoted, key),
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.array_compact(changed_columns).alias("changed_columns"),
        )
    )


def export_as_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "log_file",
) -> DataFrame:
    """Export a table as `<table>_text` with all columns cast to string, for systems that only accept text.

    Nulls are preserved and values are never truncated. Values too long for a varchar(255) are reported in
    `<table>_long_values`, keyed by the table's first column.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    source_df = spark.read.parquet(*table_paths(spark, table, output_dir, data_dir))
    columns = [quoted(name) for name in source_df.columns]
    text_df = source_df.select(*(F.col(name).cast("string") for name in columns))
    path = next_version_path(spark, f"{table}_text", output_dir)
    text_df.write.parquet(path)
    text_df = spark.read.schema(text_df.schema).parquet(path)

    # Pre-filter on byte length, which is O(1), so characters are only counted in rows that could exceed the limit.
    long_values_df = (
        text_df.where(
            F.greatest(F.lit(0), *map(F.octet_length, columns)) > TEXT_COLUMN_WIDTH
        )
        .unpivot(F.col(columns[0]).alias("row_key"), columns, "column_name", "value")
        .select("row_key", "column_name", F.length("value").alias("characters"))
        .where(F.col("characters") > TEXT_COLUMN_WIDTH)
    )
    long_values_df.write.parquet(
        next_version_path(spark, f"{table}_long_values", output_dir)
    )
    return text_df


def assign_serial_keys(
    spark: SparkSession, data_dir: str, prefix: str = "SUBJ"
) -> DataFrame:
    """Assign each subject a gapless surrogate key (SUBJ1, SUBJ2, ...) in numeric order of `subject_id`."""
    subjects_df = spark.read.schema(SUBJECTS).parquet(
        *table_paths(spark, "subjects", data_dir)
    )
    numbered_df = add_row_numbers(
        subjects_df.select("subject_id"),
        [F.length("subject_id"), "subject_id"],
        "number",
    )
    keys_df = numbered_df.select(
        "subject_id",
        F.concat(F.lit(prefix), F.col("number").cast("string")).alias("serial_key"),
    )

    is_well_formed = F.col("serial_key").rlike(rf"\A{re.escape(prefix)}[0-9]+\z")
    if (
        not keys_df.groupBy("serial_key")
        .count()
        .where((F.col("count") > 1) | ~is_well_formed)
        .isEmpty()
    ):
        raise ValueError(
            "the new keys are not unique, or not the prefix followed by digits"
        )
    return keys_df


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of two candidate keys: one session per subject and date, and one ledger row per file path."""
    sessions_df = spark.read.schema(LOG_SESSION).parquet(
        *table_paths(spark, "log_session", data_dir)
    )
    ledger_df = spark.read.schema(LOG_FILE).parquet(
        *table_paths(spark, "log_file", data_dir)
    )
    candidate_keys = [
        ("session_day", sessions_df, ["subject_id", "session_date"], True),
        ("ledger_place", ledger_df, ["dest_dirname", "fname"], False),
    ]
    violation_dfs = [
        find_key_violations(df, key_columns, is_primary).select(
            F.lit(key_name).alias("key_name"),
            F.col(key_columns[0]).cast("string").alias("first_value"),
            F.col(key_columns[1]).cast("string").alias("second_value"),
            "problem",
            "row_count",
        )
        for key_name, df, key_columns, is_primary in candidate_keys
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key values missing from their parent table. Row counts are aggregated before the anti join."""
    orphan_dfs = []
    for child, column, spark_type, parent in FOREIGN_KEYS:
        child_df = spark.read.schema(f"{column} {spark_type}").parquet(
            *table_paths(spark, child, data_dir)
        )
        parent_df = spark.read.schema(f"{column} {spark_type}").parquet(
            *table_paths(spark, parent, data_dir)
        )
        orphan_dfs.append(
            child_df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count("*").alias("row_count"))
            .join(parent_df, column, "left_anti")
            .select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.col(column).cast("string").alias("orphan_value"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, orphan_dfs)


def id_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subject, task and sensor file IDs that do not fully match the expected prefix followed by digits."""
    violation_dfs = []
    for table, column, prefix in ID_FORMATS:
        ids_df = spark.read.schema(f"{column} string").parquet(
            *table_paths(spark, table, data_dir)
        )
        invalid_df = ids_df.where(
            ~F.col(column).rlike(rf"\A{re.escape(prefix)}[0-9]+\z")
        )
        violation_dfs.append(
            invalid_df.select(
                F.lit(table).alias("table_name"), F.col(column).alias("bad_id")
            )
        )
    return reduce(DataFrame.unionByName, violation_dfs)
