"""Shared fixtures for the Spark session and the study datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_study import generate_edge_case_tables
from tests.support import TABLE_SCHEMAS, Study, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def study():
    """Return the path to the medium study dataset (scale factor 0.01)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_study():
    """Return the path to the smallest study dataset (scale factor 0.001)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_study(spark, tmp_path_factory):
    """Write a small dataset in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_study(spark, tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(params=["study", "awkward_study", "empty_study"])
def any_study(request):
    """Parametrize a test over the medium, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def blank(spark, tmp_path):
    """Return a Study with no tables that uses the same directory for input and output."""
    return Study(spark, str(tmp_path / "study"), str(tmp_path / "study"))


@pytest.fixture
def trial(spark, tmp_path, small_study):
    """Return a Study that reads the smallest dataset and writes to a temporary directory."""
    return Study(spark, small_study, str(tmp_path / "output"))
