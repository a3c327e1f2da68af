"""Ingest CSV files: reports exported from the survey server, and warehouse tables described by a JSON schema.

Columns are matched by header name, values may span multiple lines, and files of any size are read in parallel.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions.answers import parse_answer
from studyloom.operators.row_changes import conform_batch, quoted
from studyloom.operators.skew_safe import add_row_numbers
from studyloom.plans.surveys import PROJECTS, ProjectConfig, refresh_project
from studyloom.plans.tables import drop_table
from studyloom.sources.csv_records import POSITION_COLUMN, read_csv
from studyloom.sources.folders import next_version_path, staged, table_paths
from studyloom.sources.schemas import SURVEY_EXPORT
from studyloom.sources.stored_table import StoredTable, find_key_violations

REPORT_KEY = ["record_id", "redcap_event_name"]

# Maps each JSON schema type to the database type used to parse its values.
SCHEMA_TYPES = {
    "string": "text",
    "integer": "bigint",
    "float": "double precision",
    "boolean": "boolean",
    "date": "date",
    "datetime": "timestamp",
}


class ReportLoadError(ValueError):
    """Raised when a report's files cannot be loaded. The report's table is left unchanged."""


def import_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    project: str,
    report: str,
    source: str,
    now: datetime,
    table: str = "survey_export",
) -> DataFrame:
    """Append a report's CSV rows to the export table as its newest rows, and return them.

    Answers are stored as raw strings until a refresh casts them using the data dictionary. Rows are ordered by file
    name and line. An export that contains a server error message is rejected.
    """
    try:
        raw_df = read_csv(spark, source, required=REPORT_KEY)
    except ValueError as error:
        raise ReportLoadError(
            f"the export of report {report} may be an error message, because {error}"
        ) from error
    if "error" in raw_df.columns:
        raise ReportLoadError(f"the export of report {report} holds an error message")

    answers = F.struct(
        *(
            quoted(name)
            for name in raw_df.columns
            if name not in (*REPORT_KEY, POSITION_COLUMN)
        )
    )
    payload = F.to_json(answers, {"ignoreNullFields": "false"}).alias("payload")
    batch_df = add_row_numbers(
        staged(
            raw_df.select(*REPORT_KEY, payload, F.col(POSITION_COLUMN).alias("place"))
        ),
        ["place"],
        "row_id",
    )
    fetched_at = F.lit(now.isoformat()).cast("timestamp_ntz")

    def append_batch(snapshot: StoredTable) -> DataFrame:
        row_id = F.col("row_id") + (snapshot.rows.agg(F.max("row_id")).first()[0] or 0)
        metadata_cols = {
            "row_id": row_id,
            "fetched_at": fetched_at,
            "project": F.lit(project),
            "report": F.lit(report),
        }
        return snapshot.append(
            batch_df.withColumns(metadata_cols).select(*snapshot.rows.columns)
        )

    export_table = StoredTable(
        spark, table, output_dir, data_dir, schema=SURVEY_EXPORT, missing_ok=True
    )
    return export_table.until_committed(append_batch)


def load_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    project: str,
    report: str,
    source: str,
    now: datetime,
) -> DataFrame:
    """Rebuild a report's typed table in `output_dir` from its CSV files and the data dictionary, and return it.

    The files must contain the full report, with one row per subject and event. Raises ReportLoadError if they contain
    duplicate keys, an error message, an unknown column or no records. Records that fail type validation go to
    `<project>_quarantine`, identified by their `row_id` in `<project>_<report>_delivery`. The tables and validation
    results of other reports are not affected.
    """
    delivery_table = f"{project}_{report}_delivery"
    spark.createDataFrame([], SURVEY_EXPORT).limit(0).write.parquet(
        next_version_path(spark, delivery_table, output_dir)
    )
    imported_df = import_report(
        spark, data_dir, output_dir, project, report, source, now, delivery_table
    )
    if not find_key_violations(imported_df, REPORT_KEY, primary=False).isEmpty():
        raise ReportLoadError(
            f"the export of report {report} holds a subject and event twice"
        )

    config = PROJECTS.get(project, ProjectConfig(project))
    loaded_tables = refresh_project(
        spark,
        data_dir,
        output_dir,
        config,
        [report],
        delivery_table,
        never_skipped=[report],
    )
    if not loaded_tables:
        raise ReportLoadError(
            f"report {report} has no records, or unknown columns: see {project}_report_columns"
        )
    return loaded_tables[config.table_prefix + report]


def load_csv(
    spark: SparkSession,
    folder: str,
    operation: str,
    table: str,
    source: str,
    schema_path: str,
) -> None:
    """'create' a table from CSV files, 'append' files to it or 'delete' it. Columns are matched by name, in any order.

    The schema is a JSON Lines file or directory with one line per column::

        {"table": "falls", "name": "n_falls", "type": "float", "mode": "NULLABLE", "pattern": "[0-9.]+"}

    `mode` may also be REQUIRED, and the optional `pattern` is a regex that values must match. Empty strings become null
    and whitespace is not trimmed. Rows with an invalid value are written to `<table>_rejected` instead of being loaded;
    that table always reflects the latest load.
    """
    if operation not in ("create", "append", "delete"):
        raise ValueError(
            f"the operation must be 'create', 'append' or 'delete', not {operation!r}"
        )
    schema_reader = spark.read.schema(
        "table string, name string, type string, mode string, pattern string"
    )
    schema_df = schema_reader.json(schema_path, mode="FAILFAST").where(
        F.col("table") == table
    )
    column_specs = {spec.name: spec for spec in schema_df.collect()}
    if not column_specs:
        raise ValueError(f"the schema has no table {table}")
    if any(spec.type not in SCHEMA_TYPES for spec in column_specs.values()):
        raise ValueError(
            f"the columns of table {table} must be of the types {list(SCHEMA_TYPES)}"
        )
    if operation == "delete":
        drop_table(spark, folder, table)
        return
    if (
        table_paths(spark, table, folder, missing_ok=operation == "create")
        and operation == "create"
    ):
        raise FileExistsError(f"table {table} already exists")

    raw_df = read_csv(
        spark,
        source,
        [name for name, spec in column_specs.items() if spec.mode == "REQUIRED"],
    ).drop(POSITION_COLUMN)
    if unknown_columns := [name for name in raw_df.columns if name not in column_specs]:
        raise ValueError(f"the header has the unknown columns {unknown_columns}")
    raw_df = staged(raw_df)

    parsed_cols, error_cols = [], []
    for name in raw_df.columns:
        spec, raw_value = column_specs[name], F.nullif(quoted(name), F.lit(""))
        value = (
            raw_value
            if spec.type == "string"
            else parse_answer(raw_value, SCHEMA_TYPES[spec.type])
        )
        if spec.type == "datetime":
            value = F.coalesce(
                value, parse_answer(raw_value, "date").cast("timestamp_ntz")
            )
        if spec.pattern:
            value = F.when(raw_value.rlike(rf"\A(?:{spec.pattern})\z"), value)
        parsed_cols.append(value.alias(name))
        error_cols.append(
            F.when(
                value.isNull()
                & (raw_value.isNotNull() | F.lit(spec.mode == "REQUIRED")),
                name,
            )
        )
    bad_columns = F.array_compact(F.array(*error_cols))

    raw_row = F.to_json(F.struct(*map(quoted, raw_df.columns)))
    rejected_df = raw_df.where(F.size(bad_columns) > 0).select(
        bad_columns.alias("bad_columns"), raw_row.alias("raw_row")
    )
    rejected_df.write.parquet(next_version_path(spark, f"{table}_rejected", folder))

    valid_df = raw_df.where(F.size(bad_columns) == 0).select(*parsed_cols)
    if operation == "create":
        valid_df.write.parquet(next_version_path(spark, table, folder))
    else:
        StoredTable(spark, table, folder).until_committed(
            lambda snapshot: snapshot.append(conform_batch(snapshot.rows, valid_df))
        )
