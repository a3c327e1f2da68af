"""Streaming jobs match the batch result regardless of micro-batch boundaries and recover from interruptions."""

import json
import random
import threading
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from studyloom.plans.ledger import DEFAULT_AS_OF, in_ranges, register_new_files
from studyloom.plans.refresh import refresh_to_views
from studyloom.plans.surveys import MAIN, refresh_project
from studyloom.plans.surveys_sql import VALID_EXPORT_ROWS
from studyloom.plans.tables import scan_table
from studyloom.plans.views import visit_context
from studyloom.sources.schemas import DISK_FILES, LOG_TASK, SURVEY_EXPORT
from studyloom.streaming import live_tables, live_tables_sql, partitions
from studyloom.streaming.feeds import Feed, replay
from studyloom.streaming.live_tables import (
    stream_copy_backlog,
    stream_file_ledger,
    stream_file_registration,
    stream_form_completion,
    stream_recording_runs,
    stream_study_forms,
    stream_survey_upsert,
)
from tests.support import (
    Study,
    make_arrow_table,
    assert_matches_sql,
    bag,
    count_exchanged_rows,
    first_arguments,
    settings,
    stopped_before_commit,
    write_tables,
)

# Each case is (streaming job, source table, one of its output tables).
STREAMS = [
    (stream_survey_upsert, "survey_export", "responses"),
    (stream_survey_upsert, "survey_export", "responses_quarantine"),
    (stream_form_completion, "survey_export", "form_completion"),
    (stream_form_completion, "survey_export", "response_states"),
    (stream_file_registration, "disk_files", "file_registrations"),
    (stream_copy_backlog, "log_file", "copy_backlog"),
    (stream_copy_backlog, "log_file", "known_files"),
    (stream_recording_runs, "log_task", "recording_runs"),
]


@pytest.fixture
def drop(tmp_path):
    """Return a function that atomically adds an Arrow table to `drop.folder` as a new Parquet file."""

    def drop_file(table):
        pq.write_table(table, tmp_path / "next")
        (tmp_path / "next").rename(folder / f"{len(list(folder.iterdir()))}.parquet")

    folder = tmp_path / "drop"
    folder.mkdir()
    drop_file.folder = str(folder)
    return drop_file


def split_into_shrinking_batches(rows):
    """Split a table into one large batch and three that are small enough to overwrite individual partitions."""
    offsets = [0, len(rows) - 90, len(rows) - 40, len(rows) - 6, len(rows)]
    return [rows[start:stop] for start, stop in zip(offsets, offsets[1:])]


def get_file_row_counts(study, table):
    """Return the row count of each Parquet file in the latest version of a table."""
    version_dir = Path(study.output_dir, table, study.versions(table)[-1])
    return {
        file: pq.read_metadata(file).num_rows
        for file in version_dir.glob("part=*/*.parquet")
    }


@pytest.fixture
def after_each_upsert(monkeypatch):
    """Return a function that registers a callback to run after every `KeyedTable.upsert`."""

    def register_callback(callback):
        def upsert_with_callback(table, *args):
            change = original_upsert(table, *args)
            callback()
            return change

        original_upsert = partitions.KeyedTable.upsert
        monkeypatch.setattr(partitions.KeyedTable, "upsert", upsert_with_callback)

    return register_callback


@pytest.mark.parametrize(
    ("stream", "table", "kept"), STREAMS, ids=[case[2] for case in STREAMS]
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, awkward_study, tmp_path, drop, monkeypatch, stream, table, kept
):
    monkeypatch.setattr(partitions, "LEAST_ROWS_BY_HASH", 20)
    study = Study(spark, awkward_study, str(tmp_path / "output"))
    rows = pq.read_table(f"{awkward_study}/{table}.parquet")
    batches = split_into_shrinking_batches(rows)
    feed = Feed(drop.folder, poll_seconds=None, files_per_batch=1)

    for batch in batches[:3]:
        drop(batch)
    with stopped_before_commit(kept, after=1, raises=StreamingQueryException):
        study.run(stream, feed)
    assert len(study.versions(kept)) == 1
    drop(batches[3])
    study.run(stream, feed)
    result_df = study.run(stream, feed)

    assert_matches_sql(
        result_df, getattr(live_tables_sql, stream.__name__.upper()), awkward_study
    )
    if stream is stream_survey_upsert:
        invalid_sql = f"SELECT row_id FROM survey_export EXCEPT SELECT row_id FROM ({VALID_EXPORT_ROWS})"
        assert_matches_sql(
            study.read("responses_quarantine").select("row_id"),
            invalid_sql,
            awkward_study,
        )


def make_export_rows(*rows):
    """Build a survey export Arrow table from (row_id, record_id) pairs."""
    export_rows = [
        (row_id, DEFAULT_AS_OF, "main", "falls", str(record), "v1", "{}")
        for row_id, record in rows
    ]
    return make_arrow_table(SURVEY_EXPORT, export_rows)


def test_upsert_stores_one_row_per_key_and_limits_write_amplification(
    blank, drop, after_each_upsert
):
    """90% of the 200 edits hit the newest responses and 10% older ones. The last batch is all late or duplicate rows."""
    num_rows = 40_000
    rng = random.Random(1)
    snapshots = []
    edited_ids = rng.sample(range(num_rows - 1_000, num_rows), 180) + rng.sample(
        range(num_rows - 1_000), 20
    )
    drop(make_export_rows(*enumerate(range(num_rows))))
    drop(make_export_rows(*enumerate(edited_ids, num_rows)))
    drop(
        make_export_rows(*enumerate(edited_ids, -200), *enumerate(edited_ids, num_rows))
    )
    after_each_upsert(lambda: snapshots.append(get_file_row_counts(blank, "responses")))
    responses_df = blank.run(
        stream_survey_upsert, Feed(drop.folder, poll_seconds=None, files_per_batch=1)
    )

    after_load, after_edits, after_late_rows = snapshots
    assert sum(after_load.values()) == sum(after_edits.values()) == num_rows
    assert (
        200
        <= sum(after_edits[file] for file in after_edits.keys() - after_load.keys())
        < 0.13 * num_rows
    )
    assert after_late_rows == after_edits
    latest_row_ids = {
        record: row_id for row_id, record in enumerate([*range(num_rows), *edited_ids])
    }
    assert bag(responses_df.select(F.col("record_id").cast("int"), "row_id")) == bag(
        list(latest_row_ids.items())
    )


def test_restart_recovers_from_partial_overwrite_and_preserves_existing_files(
    blank, drop
):
    feed = Feed(drop.folder, poll_seconds=None, files_per_batch=1)
    drop(make_export_rows(*enumerate(range(300))))
    drop(make_export_rows((900, 7)))
    with stopped_before_commit("responses", after=1, raises=StreamingQueryException):
        blank.run(stream_survey_upsert, feed)
    # Simulate a crash between deleting a partition and writing its replacement file.
    min(get_file_row_counts(blank, "responses")).unlink()
    remaining_files = get_file_row_counts(blank, "responses")

    responses_df = blank.run(stream_survey_upsert, feed)
    assert sorted(row.row_id for row in responses_df.collect()) == [
        *range(7),
        *range(8, 300),
        900,
    ]
    assert sum(remaining_files.values()) < 300 and all(
        file.exists() for file in remaining_files
    )


def test_incremental_tables_and_diagnostics_match_full_refresh(
    spark, small_study, tmp_path, drop, monkeypatch
):
    monkeypatch.setattr(partitions, "LEAST_ROWS_BY_HASH", 20)
    live, full = (
        Study(spark, small_study, str(tmp_path / name)) for name in ("live", "full")
    )
    rows = pq.read_table(f"{small_study}/survey_export.parquet").sort_by("row_id")
    for batch in (rows[: len(rows) - 30], rows[len(rows) - 30 :]):
        drop(batch)
    forms_df = live.run(
        stream_study_forms, Feed(drop.folder, poll_seconds=None, files_per_batch=1)
    )

    assert_matches_sql(forms_df, live_tables_sql.STREAM_STUDY_FORMS, small_study)
    for name in [*full.run(refresh_project, MAIN), "main_report_columns"]:
        assert live.read(name).dtypes == full.read(name).dtypes and bag(
            live.read(name)
        ) == bag(full.read(name))
        assert len(live.versions(name)) == 1
    assert bag(live.read("main_quarantine")) == bag(
        full.read("main_quarantine").dropna(subset="column_name")
    )


def test_file_registration_deduplicates_rescanned_files(spark, awkward_study, drop):
    for _ in range(3):
        drop(pq.read_table(f"{awkward_study}/disk_files.parquet"))
    feed = Feed(drop.folder, poll_seconds=None, files_per_batch=2)
    registered_df = stream_file_registration(spark, awkward_study, feed=feed)
    assert_matches_sql(
        registered_df, live_tables_sql.STREAM_FILE_REGISTRATION, awkward_study
    )


def register_thirty_files(stream, study, drop):
    """Stream one file from each of 30 folders with auto-broadcast off; return the result and max shuffle row count."""
    folders = [f"{i**2}_2024" for i in range(30)]
    paths = [
        (folder, f"{folder}/{name}.csv") for folder in folders for name in range(20)
    ]
    sensor_rows = [
        {"log_sensor_file_id": str(i), "sensor_file_path": [path]}
        for i, (_, path) in enumerate(paths)
    ]
    ledger_rows = [
        {"operation_id": i, "dest_dirname": f"/nas/{folder}/", "fname": path}
        for i, (folder, path) in enumerate(paths[:400])
    ]
    write_tables(study.data_dir, log_sensor_file=sensor_rows, log_file=ledger_rows)
    drop(
        make_arrow_table(
            DISK_FILES,
            [(folder, "/nas", "7.csv", 1, DEFAULT_AS_OF) for folder in folders],
        )
    )
    original_new_registrations = live_tables._new_registrations
    shuffle_counts = []

    def record_shuffle_counts(*args):
        with first_arguments(live_tables, "staged") as staged_dfs:
            new_files_df = original_new_registrations(*args)
        shuffle_counts.extend(
            count
            for df in (*staged_dfs, new_files_df)
            for count in count_exchanged_rows(df, "Shuffle")
        )
        return new_files_df

    with pytest.MonkeyPatch.context() as patch, settings(
        study.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(live_tables, "_new_registrations", record_shuffle_counts)
        return study.run(stream, Feed(drop.folder, poll_seconds=None)), max(
            shuffle_counts
        )


def test_file_registration_shuffles_only_scanned_paths(blank, drop):
    registered_df, max_shuffle_rows = register_thirty_files(
        stream_file_registration, blank, drop
    )
    assert sorted(row.fname for row in registered_df.collect()) == [
        f"{i**2}_2024/7.csv" for i in range(20, 30)
    ]
    assert max_shuffle_rows <= 30


def test_form_completion_applies_edits_and_ignores_stale_rows(blank, drop):
    def ingest_and_get_metrics(row_id, day, status):
        payload = f'{{"falls_complete":"{status}"}}'
        drop(
            make_arrow_table(
                SURVEY_EXPORT,
                [(row_id, datetime(2024, 1, day), "main", "falls", "1", "v1", payload)],
            )
        )
        row = blank.run(
            stream_form_completion, Feed(drop.folder, poll_seconds=None)
        ).first()
        return (
            row.responses,
            row.completed,
            row.unfinished,
            row.no_status,
            row.last_fetched_at.day,
        )

    assert ingest_and_get_metrics(5, 10, "2") == (1, 1, 0, 0, 10)
    assert ingest_and_get_metrics(4, 20, "") == (1, 1, 0, 0, 10)
    assert ingest_and_get_metrics(6, 3, "0") == (1, 0, 1, 0, 3)


def test_readers_see_one_row_per_response_after_every_restart(spark, blank, drop):
    def ingest_and_get_row_ids(*rows):
        drop(make_export_rows(*rows))
        blank.run(stream_survey_upsert, Feed(drop.folder, poll_seconds=None))
        return sorted(
            row.row_id
            for row in scan_table(spark, blank.data_dir, "responses").collect()
        )

    assert ingest_and_get_row_ids(*enumerate(range(40))) == [*range(40)]
    assert (
        ingest_and_get_row_ids((99, 0))
        == ingest_and_get_row_ids((98, 0))
        == [*range(1, 40), 99]
    )


def test_edit_propagates_to_views_and_preserves_other_forms(spark, blank, drop):
    """The subject and answers are synthetic."""
    visit_date = date(2024, 1, 1)
    end_time = datetime(2024, 1, 2)
    field_types = {
        "prom_ataxia_10": "radio",
        "prom_ataxia_2": "radio",
        "end_time_prom_ataxia": "text",
    }
    existing_forms = {
        "visit": {"visit_date": visit_date},
        "prom": {"end_time": end_time, "answers": [4]},
    }
    write_tables(
        blank.data_dir,
        data_dictionary=[
            (
                name,
                "main",
                DEFAULT_AS_OF,
                1,
                "prom_ataxia",
                None,
                field_type,
                None,
                None,
                "datetime_mdy",
            )
            for name, field_type in field_types.items()
        ],
        study_forms=[{"subject_id": "7", "redcap_event_name": "v1"} | existing_forms],
        subjects=[{"subject_id": "7"}],
        log_session=[(1, "7", visit_date)],
        rating_scales=[],
    )
    feed = Feed(drop.folder, poll_seconds=None)

    def ingest_and_get_answers(row_id, **edits):
        payload = {
            "prom_ataxia_10": "1",
            "end_time_prom_ataxia": str(end_time),
            "prom_ataxia_complete": "2",
        } | edits
        drop(
            make_arrow_table(
                SURVEY_EXPORT,
                [
                    (
                        row_id,
                        DEFAULT_AS_OF,
                        "main",
                        "prom_ataxia",
                        "7",
                        "v2",
                        json.dumps(payload),
                    )
                ],
            )
        )
        blank.run(stream_study_forms, feed)
        return visit_context(spark, blank.data_dir).first().prom_answers

    assert ingest_and_get_answers(5, prom_ataxia_2="2.5") == [23, 1]
    assert ingest_and_get_answers(6, stray_column="1") == [4]
    assert ingest_and_get_answers(8, prom_ataxia_2="often") is None
    assert ingest_and_get_answers(7, prom_ataxia_2="0") is None
    assert blank.read("main_quarantine").first().reason == "not a smallint"

    blank.run(stream_survey_upsert, feed)
    corrected_payload = F.replace("payload", F.lit("often"), F.lit("3"))
    blank.write(
        "responses", blank.read("responses").withColumn("payload", corrected_payload)
    )
    assert blank.run(refresh_to_views, source="responses").first().prom_answers == [
        3,
        1,
    ]


def test_ledger_stream_recovers_from_failure_and_preserves_external_updates(
    spark, awkward_study, tmp_path
):
    study = Study(spark, awkward_study, str(tmp_path))
    with stopped_before_commit("log_file", raises=StreamingQueryException):
        study.run(stream_file_ledger, now=DEFAULT_AS_OF)
    study.write(
        "log_file",
        study.read("log_file").withColumn("rsync_operation", F.lit("changed")),
    )
    ledger_df = study.run(stream_file_ledger, now=DEFAULT_AS_OF)

    rsync_operation_expr = "CASE WHEN stored_operation_id IS NOT NULL THEN 'changed' END AS rsync_operation"
    expected_sql = f"SELECT * REPLACE ({rsync_operation_expr}) FROM ({live_tables_sql.STREAMED_LEDGER_WITHOUT_IDS})"
    row_count = assert_matches_sql(
        ledger_df.drop("operation_id"), expected_sql, awkward_study
    )
    assert ledger_df.select("operation_id").distinct().count() == row_count
    assert study.run(register_new_files, DEFAULT_AS_OF).isEmpty()


def test_ledger_stream_shuffles_only_scanned_paths(blank, drop):
    ledger_df, max_shuffle_rows = register_thirty_files(stream_file_ledger, blank, drop)
    added_df = (
        ledger_df.where(F.col("stored_operation_id").isNull())
        .orderBy("operation_id")
        .select("operation_id", "fname")
    )
    assert added_df.collect() == [
        (380 + i, f"{i**2}_2024/7.csv") for i in range(20, 30)
    ]
    assert ledger_df.count() == 410 and max_shuffle_rows <= 30


def test_sensor_log_is_indexed_without_shuffle(spark, blank):
    sensor_rows = [
        {"log_sensor_file_id": str(i), "sensor_file_path": [f"day/{i}.csv"]}
        for i in range(50)
    ]
    write_tables(blank.data_dir, log_sensor_file=sensor_rows)
    with first_arguments(DataFrameWriter, "parquet") as writers:
        index_path = live_tables._make_path_index_provider(spark, blank.data_dir)()
    assert [count_exchanged_rows(writer._df, "Shuffle") for writer in writers] == [[]]
    assert [row.fname for row in spark.read.parquet(index_path).collect()] == sorted(
        f"day/{i}.csv" for i in range(50)
    )


def test_new_path_gets_min_sensor_file_id_without_broadcasting_ledger(spark, blank):
    """All paths end in the one scanned file name, so the filters hold one word each and prune no ledger rows."""
    paths = [f"day/{i}/a.csv" for i in range(50)]
    sensor_rows = [
        {"log_sensor_file_id": file_id, "sensor_file_path": paths}
        for file_id in ("8", None, "3", "3")
    ]
    ledger_rows = [
        {"operation_id": i, "dest_dirname": "/nas/day/", "fname": path}
        for i, path in enumerate(paths[1:])
    ]
    scan_rows = [("day", "/nas", "a.csv", size, DEFAULT_AS_OF) for size in (1, 2)]
    write_tables(
        blank.data_dir,
        log_sensor_file=sensor_rows,
        log_file=ledger_rows,
        disk_files=scan_rows,
    )
    index_path = live_tables._make_path_index_provider(spark, blank.data_dir)()
    scanned_df = blank.read("disk_files")
    ledger_df = blank.read("log_file")
    with first_arguments(live_tables, "staged") as staged_dfs:
        new_files_df = live_tables._new_registrations(
            scanned_df, index_path, ledger_df, live_tables.STUDY_STORAGE
        )
    assert new_files_df.collect() == [("/nas/day/", paths[0], "3", 2, DEFAULT_AS_OF)]
    assert max(count_exchanged_rows(staged_dfs[0], "Broadcast")) == 1


@pytest.mark.parametrize(
    "ranges",
    [[], [("b", "d")], [("m", "n"), ("a", "k"), ("b", "c"), ("é", "😀"), ("d", "d")]],
)
def test_in_ranges_handles_overlapping_ranges(spark, ranges):
    texts = ["", *"abcdejklmnoé\uffff😀😁"]
    df = spark.createDataFrame([(text,) for text in [None, *texts]], "text string")
    matches = [row.text for row in df.where(in_ranges(F.col("text"), ranges)).collect()]
    assert matches == [
        text for text in texts if any(lower <= text <= upper for lower, upper in ranges)
    ]


def test_in_ranges_is_pushed_down_to_parquet_scan(spark, tmp_path):
    ranges = [(f"{i:03d}", f"{i:03d}~") for i in range(0, 128, 2)]
    paths_df = spark.range(500, numPartitions=1).select(
        F.format_string("%03d/a.csv", "id").alias("fname")
    )
    paths_df.write.option("maxRecordsPerFile", 128).parquet(str(tmp_path / "paths"))
    filtered_df = spark.read.parquet(str(tmp_path / "paths")).where(
        in_ranges(F.col("fname"), ranges)
    )
    assert sorted(row.fname for row in filtered_df.collect()) == [
        f"{lower}/a.csv" for lower, _ in ranges
    ]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 128


def test_batch_folder_filter_uses_binary_search(spark, blank):
    """A linear OR chain, evaluated term by term for each row, would be as deep as the number of ranges."""
    folders = [f"{i:03d}" for i in range(64)]
    sensor_rows = [
        {"log_sensor_file_id": folder, "sensor_file_path": [f"{folder}/a.csv"]}
        for folder in folders
    ]
    scan_rows = [(folder, "/nas", "a.csv", 1, DEFAULT_AS_OF) for folder in folders]
    write_tables(
        blank.data_dir, log_sensor_file=sensor_rows, log_file=[], disk_files=scan_rows
    )
    index_path = live_tables._make_path_index_provider(spark, blank.data_dir)()
    scanned_df = blank.read("disk_files")
    ledger_df = blank.read("log_file")
    with first_arguments(live_tables, "staged") as staged_dfs:
        new_files_df = live_tables._new_registrations(
            scanned_df, index_path, ledger_df, live_tables.STUDY_STORAGE
        )
    assert sorted(row.log_sensor_file_id for row in new_files_df.collect()) == folders
    scan_nodes = staged_dfs[0]._jdf.queryExecution().sparkPlan().collectLeaves()
    filters_per_scan = [
        scan_nodes.apply(i).dataFilters() for i in range(scan_nodes.size())
    ]
    assert (
        max(
            filters.apply(i).height()
            for filters in filters_per_scan
            for i in range(filters.size())
        )
        < 20
    )


def make_task_table(hour, minute):
    return make_arrow_table(
        LOG_TASK,
        [("task", None, "1", "walk", None, [datetime(2024, 1, 1, hour, minute)])],
    )


def test_late_task_merges_two_recording_runs(blank, drop):
    feed = Feed(drop.folder, poll_seconds=None)
    drop(make_task_table(9, 0))
    drop(make_task_table(10, 0))
    assert blank.run(stream_recording_runs, feed).count() == 2
    drop(make_task_table(9, 30))
    runs_df = blank.run(stream_recording_runs, feed)
    assert bag(runs_df) == bag(
        [("1", datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 10), 3, 0)]
    )
    assert bag(blank.read("recording_runs")) == bag(runs_df)


def test_new_stream_does_not_resume_from_another_streams_tables(
    spark, blank, trial, drop
):
    feed = Feed(drop.folder, poll_seconds=None)
    drop(make_task_table(9, 0))
    live_df = blank.run(stream_recording_runs, feed)
    drop(make_task_table(9, 10))
    rebuilt_df = stream_recording_runs(spark, blank.data_dir, feed=feed)
    assert (live_df.first().tasks, rebuilt_df.first().tasks) == (1, 2)

    trial.write("recording_runs", live_df)
    with pytest.raises(FileExistsError, match="no stream position"):
        trial.run(stream_recording_runs, feed)


def test_interrupted_replay_resumes_but_changed_source_is_not_double_counted(
    trial, small_study
):
    with stopped_before_commit(
        "recording_runs", after=1, raises=StreamingQueryException
    ):
        trial.run(stream_recording_runs)
    for _ in range(2):
        assert_matches_sql(
            trial.run(stream_recording_runs),
            live_tables_sql.STREAM_RECORDING_RUNS,
            small_study,
        )

    trial.write("log_task", trial.read("log_task"))
    with pytest.raises(FileExistsError, match="no stream position"):
        stream_recording_runs(trial.spark, trial.output_dir, trial.output_dir)


def test_polling_starts_immediately_and_stops_at_time_limit(spark, blank, drop):
    drop(make_task_table(9, 0))
    feed = Feed(drop.folder, time_limit=10)
    start_time = time.monotonic()
    assert (
        feed.poll_seconds == 60 and blank.run(stream_recording_runs, feed).count() == 1
    )
    assert 10 <= time.monotonic() - start_time < 50 and not spark.streams.active


def test_polling_picks_up_files_added_after_start(blank, drop):
    threading.Timer(2, drop, [make_task_table(9, 0)]).start()
    assert (
        blank.run(
            stream_recording_runs, Feed(drop.folder, poll_seconds=0.2, time_limit=10)
        ).count()
        == 1
    )


def test_replay_runs_multiple_batches_with_aqe_enabled_for_skew(spark, trial):
    feed = trial.run(replay, "log_task")
    batch_stats = []

    def record_batch_stats(batch_df, batch_id):
        batch_stats.append(
            (
                batch_df.count(),
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    tasks_df = (
        spark.readStream.schema(LOG_TASK)
        .option("maxFilesPerTrigger", feed.files_per_batch)
        .parquet(feed.folder)
    )
    writer = tasks_df.writeStream.foreachBatch(record_batch_stats).option(
        "checkpointLocation", trial.output_dir
    )
    writer.trigger(**feed.trigger).start().awaitTermination()
    assert [aqe_enabled for _, aqe_enabled in batch_stats] == ["true"] * 3
    assert (
        sum(row_count for row_count, _ in batch_stats) == trial.read("log_task").count()
    )
