"""Tests for table versioning and scratch directories."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from studyloom.plans.tables import drop_table
from studyloom.sources.folders import (
    has_version,
    list_tables,
    next_version_path,
    create_scratch_dir,
    short_lived_scratch,
    table_paths,
)
from tests.support import TABLE_SCHEMAS, bag, stopped_before_commit


def numbers(df):
    return sorted(row.id for row in df.collect())


def test_declared_schemas_match_file_schemas(spark, trial):
    for name, schema in TABLE_SCHEMAS.items():
        assert (
            spark.createDataFrame([], schema).drop("sha1").dtypes
            == trial.read(name).dtypes
        )


def test_table_can_be_overwritten_while_reading_from_it(spark, blank):
    blank.write("t", spark.range(3))
    blank.write("t", blank.read("t").withColumn("id", F.col("id") * 2))
    assert numbers(blank.read("t")) == [0, 2, 4]


def test_concurrent_writers_cannot_commit_same_version(spark, blank):
    first_path, second_path = (
        next_version_path(spark, "t", blank.output_dir) for _ in range(2)
    )
    spark.range(1).write.parquet(first_path)
    with pytest.raises(AnalysisException, match="already exists"):
        spark.range(2).write.parquet(second_path)


def test_read_returns_latest_snapshot_and_subsequent_appends(spark, blank):
    blank.write("t", spark.range(2), "added")
    blank.write("t", spark.range(2, 3), "added")
    before_df = blank.read("t")
    blank.write("t", spark.range(7, 8))
    blank.write("t", spark.range(8, 9), "added")
    assert (numbers(before_df), numbers(blank.read("t"))) == ([0, 1, 2], [7, 8])


def test_output_dir_overlays_source_tables(spark, trial, small_study):
    sessions_df = trial.read("log_session")
    trial.write("log_session", sessions_df, "added")
    assert bag(trial.read("log_session")) == bag(sessions_df) + bag(sessions_df)
    drop_table(spark, trial.output_dir, "log_session")
    assert (
        not trial.paths("log_session")
        and len(table_paths(spark, "log_session", small_study)) == 1
    )


def test_uncommitted_write_is_not_visible(spark, blank):
    blank.write("t", spark.range(1))
    with stopped_before_commit("t"):
        spark.range(5).write.parquet(
            next_version_path(spark, "t", blank.output_dir, label="first-try")
        )
    assert numbers(blank.read("t")) == [0] and not has_version(
        spark, "t", blank.output_dir, "first-try"
    )

    spark.range(2).write.parquet(
        next_version_path(spark, "t", blank.output_dir, label="first-try")
    )
    assert numbers(blank.read("t")) == [0, 1] and has_version(
        spark, "t", blank.output_dir, "first-try"
    )


def test_dropped_table_does_not_exist_until_recreated(spark, blank):
    for name in ("kept", "t"):
        blank.write(name, spark.range(1))
    drop_table(spark, blank.output_dir, "t")
    assert list_tables(spark, blank.output_dir) == ["kept"]
    with pytest.raises(FileNotFoundError):
        table_paths(spark, "t", blank.output_dir)
    blank.write("t", spark.range(5, 6), "added")
    assert numbers(blank.read("t")) == [5]


@pytest.mark.parametrize("name", ["", "..", "../up", "a/b", "_hidden", "any*", "a\n"])
def test_rejects_path_traversal_and_invalid_table_names(spark, blank, name):
    with pytest.raises(ValueError):
        next_version_path(spark, name, blank.output_dir)


def test_scratch_dir_is_unique_empty_and_under_checkpoint_dir(spark):
    first, second = (
        Path(create_scratch_dir(spark).removeprefix("file:")) for _ in range(2)
    )
    assert (
        first != second
        and first.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and not any(first.iterdir())
    )


def test_short_lived_scratch_removes_only_dirs_created_in_context(spark):
    outer_dir = create_scratch_dir(spark)
    with short_lived_scratch():
        inner_dir = create_scratch_dir(spark)
    scratch_dirs = outer_dir, inner_dir, create_scratch_dir(spark)
    assert [Path(path.removeprefix("file:")).exists() for path in scratch_dirs] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch, master):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(spark)
