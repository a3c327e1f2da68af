"""Test physical plan properties that query results on small tables would not reveal."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from studyloom.cli import JOBS
from studyloom.operators.row_changes import upsert
from studyloom.operators.skew_safe import combine_per_key
from studyloom.plans.ledger import compare_source_and_dest
from studyloom.sources.schemas import DISK_FILES
from tests.support import TABLE_SCHEMAS, get_executed_plan, settings

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONFIG = NO_BROADCAST_CONFIG | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def lopsided_study(spark, study, tmp_path_factory):
    """Write a copy of the study skewed toward one subject and one file name, with several files per table."""
    data_dir = tmp_path_factory.mktemp("lopsided")
    row_id = F.monotonically_increasing_id()
    skew_overrides = {
        "study_forms": {
            "subject_id": F.lit("7"),
            "redcap_event_name": F.sha1(row_id.cast("string")),
        },
        "log_session": {
            "subject_id": F.lit("7"),
            "session_date": F.lit(date(2024, 1, 1)),
            "log_session_id": -1 - row_id,
        },
        "log_file": {"fname": F.lit("notes.hdf5"), "operation_id": -1 - row_id},
        "transfer_listing": {
            "line_text": F.lit(">f notes.hdf5 day time"),
            "line_id": -1 - row_id,
        },
    }
    for name in TABLE_SCHEMAS:
        df = spark.read.parquet(f"{study}/{name}.parquet")
        if name in skew_overrides:
            df = df.union(df.union(df).withColumns(skew_overrides[name]))
        df.repartition(8).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    """clinical_clean demographic_lookups nearest_assessments cohort_by_short_name approx_score_norms approx_copy_delay
    resolve_listed_files""".split(),
)
def test_skew_join_applies_when_other_side_is_aggregated(spark, lopsided_study, name):
    with settings(spark, LOW_SKEW_THRESHOLD_CONFIG):
        assert "skew=true" in get_executed_plan(JOBS[name](spark, lopsided_study))


def test_combine_per_key_spreads_hot_key_across_partitions(spark):
    dfs = [
        spark.range(300, numPartitions=1).toDF(name).withColumn("key", F.lit(1))
        for name in "ab"
    ]
    partition_counts = (
        combine_per_key(dfs, "key", per_cell=900)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 90_000
    assert max(row["count"] for row in partition_counts) < 90_000 / 3


@pytest.mark.parametrize(
    "name",
    """visit_context nearest_assessments demographic_clean rater_agreement cohort_recordings absent_sensor_files
    answer_change_history invalid_answers ledger_disk_audit foreign_key_orphans""".split(),
)
def test_plan_has_no_nested_loop_python_udf_single_partition_or_forced_broadcast(
    spark, small_study, name
):
    with settings(spark, NO_BROADCAST_CONFIG):
        plan = get_executed_plan(JOBS[name](spark, small_study))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Exchange SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("scale_bars", "sara_|updrs_"),
        ("storage_growth", "file_bytes"),
        ("ledger_disk_audit", "file_bytes"),
        ("nearest_assessments", "answers|diagnosis_notes|bars_"),
        ("longitudinal_summary", "answers|health_history|neurologist"),
        ("missing_forms_report", "answers|health_history|diagnosis_notes"),
        ("demographic_lookups", "health_history|race"),
        ("cohort_pair", "diagnosis_notes|demographic"),
    ],
)
def test_scans_prune_unused_columns(spark, small_study, name, unread):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        schemas = re.findall(
            "ReadSchema: .*", get_executed_plan(JOBS[name](spark, small_study))
        )
    assert schemas and not re.search(unread, " ".join(schemas))


def test_predicates_are_pushed_down_to_file_scan(spark, small_study):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(JOBS["table_scan_where"](spark, small_study))
    assert (
        "EqualTo(device_id,eye_tracker)" in plan and "LessThan(file_start_time," in plan
    )


def test_file_contents_are_hashed_before_any_shuffle(spark, small_study):
    ledger_df = spark.read.parquet(f"{small_study}/log_file.parquet")
    disk_df = spark.read.schema(DISK_FILES).parquet(f"{small_study}/disk_files.parquet")
    with settings(spark, NO_BROADCAST_CONFIG):
        plan = get_executed_plan(compare_source_and_dest(ledger_df, disk_df))
    plan_lines = plan.splitlines()
    hash_index = next(i for i, line in enumerate(plan_lines) if "sha1(" in line)
    scan_index = next(
        i for i in range(hash_index, len(plan_lines)) if "FileScan" in plan_lines[i]
    )
    assert "Exchange" not in " ".join(plan_lines[hash_index:scan_index])


def test_transfer_folder_filter_is_pushed_down_to_disk_files_scan(spark, small_study):
    ledger_df = spark.read.parquet(f"{small_study}/log_file.parquet").where(
        ~F.col("is_finished")
    )
    disk_df = spark.read.schema(DISK_FILES).parquet(f"{small_study}/disk_files.parquet")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(folder,",
            get_executed_plan(compare_source_and_dest(ledger_df, disk_df)),
        )


def test_nearest_assessments_reads_all_forms_in_one_scan(spark, small_study):
    plan = (
        JOBS["nearest_assessments"](spark, small_study)
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*(?:demographic|anxiety)", plan)) == 1
    )


def test_upsert_reads_each_input_once(spark):
    target_df, batch_df = (
        spark.range(size).withColumn("key", F.nullif("id", F.lit(1))) for size in (5, 9)
    )
    assert (
        upsert(target_df, batch_df, ["key"], "id")
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("Range (")
        == 2
    )
