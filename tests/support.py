"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyloom.sources import schemas
from studyloom.sources.folders import next_version_path, table_paths

TABLE_SCHEMAS = {
    "data_dictionary": schemas.DATA_DICTIONARY,
    "disease_categories": schemas.DISEASE_CATEGORIES,
    "survey_export": schemas.SURVEY_EXPORT,
    "subjects": schemas.SUBJECTS,
    "study_forms": schemas.STUDY_FORMS,
    "rating_scales": schemas.RATING_SCALES,
    "log_session": schemas.LOG_SESSION,
    "log_task": schemas.LOG_TASK,
    "log_sensor_file": schemas.LOG_SENSOR_FILE,
    "log_file": schemas.LOG_FILE,
    "disk_files": schemas.DISK_FILES,
    "transfer_listing": schemas.TRANSFER_LISTING,
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@dataclass
class Study:
    """Read-only source tables and the output directory where jobs write new table versions."""

    spark: SparkSession
    data_dir: str
    output_dir: str

    def run(self, job, *args, **options):
        return job(self.spark, self.data_dir, self.output_dir, *args, **options)

    def paths(self, table):
        return table_paths(
            self.spark, table, self.output_dir, self.data_dir, missing_ok=True
        )

    def read(self, table):
        return self.spark.read.parquet(*self.paths(table))

    def write(self, table, df, kind="whole"):
        df.write.parquet(next_version_path(self.spark, table, self.output_dir, kind))

    def versions(self, table):
        """Return the names of a table's committed versions."""
        return sorted(
            marker.parent.name
            for marker in Path(self.output_dir, table).glob("*/_SUCCESS")
        )


def make_arrow_table(schema, rows):
    """Build an Arrow table from a Spark DDL schema and rows given as tuples or dicts (missing keys become null)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, schema, rows):
    """Build a DataFrame with the rows spread across multiple partitions."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    ).repartition(3)


def write_tables(data_dir, **tables):
    """Write the given study tables as Parquet files in `data_dir` and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_duckdb(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def to_records(result):
    """Convert a DataFrame or Arrow table to a list of dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def bag(result):
    """Convert a result, or a list of tuples or dicts, to a multiset of rows. Round floats to nine significant digits."""

    def normalise(value):
        if isinstance(value, float):
            return float(f"{round(value, 11):.9g}")
        if isinstance(value, dict):
            return normalise(list(value.values()))
        return (
            tuple(map(normalise, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalise, result if isinstance(result, list) else to_records(result))
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same columns and rows as the SQL result, and return the row count."""
    expected = run_duckdb(sql, data_dir)
    assert df.columns == expected.column_names
    assert bag(df) == bag(expected)
    return expected.num_rows


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df, column):
    """Execute the DataFrame and return the number of rows read by file scans that include `column`."""
    df.collect()
    counts = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            stack.append(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        elif node_type == "FileSourceScanExec" and column in node.schema().fieldNames():
            counts[node.id()] = node.metrics().apply("numOutputRows").value()
    return sum(counts.values())


def count_exchanged_rows(df, exchange_type):
    """Execute the DataFrame and return the row count of each exchange of the given type ('Broadcast' or 'Shuffle')."""
    df.collect()
    counts = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            stack.append(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        elif node_type == f"{exchange_type}ExchangeExec":
            metric = (
                "numOutputRows"
                if exchange_type == "Broadcast"
                else "shuffleRecordsWritten"
            )
            counts[node.id()] = node.metrics().apply(metric).value()
    return list(counts.values())


@contextmanager
def first_arguments(module, function):
    """Spy on `function` in `module` and record the first argument of each call made within the block."""
    original, captured = getattr(module, function), []

    def spy(first_arg, *args):
        captured.append(first_arg)
        return original(first_arg, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, function, spy)
        yield captured


@contextmanager
def overlapped(table, other_job):
    """Simulate concurrency by running `other_job` between the block's first write to `table` and its commit."""
    original_write = DataFrameWriter.parquet
    pending = [other_job]

    def write_then_run_other_job(writer, path):
        original_write(writer, path)
        if pending and Path(path).parent.name == table:
            pending.pop()()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_then_run_other_job)
        yield
    assert not pending


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_commit(table, after=0, raises=SimulatedJobFailure):
    """Inject a failure after the files for `table` are written but before commit, and expect the block to raise.

    The first `after` writes to that table succeed.
    """
    original_write = DataFrameWriter.parquet
    written_tables = []

    def write_or_fail(writer, path):
        written_tables.append(Path(path).parent.name)
        if written_tables[-1] == table and written_tables.count(table) > after:
            original_write(
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
                ),
                path,
            )
            raise SimulatedJobFailure(table)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raises):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield
