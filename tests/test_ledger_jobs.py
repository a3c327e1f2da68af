"""Tests for the ledger and log jobs: outputs, failure recovery and idempotency."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from studyloom.plans import archive_sql, ledger_sql
from studyloom.plans.archive import (
    assign_archive_volumes,
    copy_verification,
    pending_transfers,
    session_backup_status,
    get_available_volumes,
)
from studyloom.plans.ledger import (
    DEFAULT_AS_OF,
    STUDY_STORAGE,
    Storage,
    close_finished_transfers,
    copy_sessions,
    delete_copied_files,
    nightly_file_cycle,
    register_new_files,
    repair_ledger_paths,
)
from studyloom.plans.logs import (
    attach_task_files,
    backfill_sessions,
    repair_sensor_paths,
    update_task_subjects,
)
from studyloom.plans.logs_sql import BACKFILL_SESSIONS
from tests.support import (
    Study,
    assert_matches_sql,
    bag,
    run_duckdb,
    stopped_before_commit,
    write_tables,
)


@pytest.fixture
def books(spark, tmp_path, awkward_study):
    return Study(spark, awkward_study, str(tmp_path))


def test_register_new_files_is_idempotent_across_retries(books, awkward_study):
    before_df = books.read("log_file")
    with stopped_before_commit("log_file"):
        books.run(register_new_files, DEFAULT_AS_OF)
    added_df = books.run(register_new_files, DEFAULT_AS_OF)
    assert books.run(register_new_files, DEFAULT_AS_OF).isEmpty()
    assert_matches_sql(added_df, ledger_sql.REGISTER_NEW_FILES, awkward_study)
    assert_matches_sql(
        books.read("absent_sensor_files"), ledger_sql.ABSENT_SENSOR_FILES, awkward_study
    )
    assert bag(books.read("log_file")) == bag(before_df) + bag(added_df)


def test_new_ledger_ids_are_sequential_from_one(books):
    books.run(register_new_files, DEFAULT_AS_OF, ledger_name="new_ledger")
    ids = sorted(row.operation_id for row in books.read("new_ledger").collect())
    assert ids and ids == list(range(1, len(ids) + 1))


def test_copy_sessions_writes_output_tables_before_ledger(books, awkward_study):
    before_df = books.read("log_file")
    with stopped_before_commit("log_file"):
        books.run(copy_sessions, DEFAULT_AS_OF)
    assert bag(books.read("log_file")) == bag(before_df)

    action_counts = Counter(
        row.action for row in books.run(copy_sessions, DEFAULT_AS_OF).collect()
    )
    assert set(action_counts) == {"close", "drop", "reopen", "insert"}
    assert (
        books.read("log_file").count()
        == before_df.count() + action_counts["insert"] - action_counts["drop"]
    )
    assert books.read("dropped_transfers").count() == action_counts["drop"]
    to_copy_df = books.read("files_to_copy").select("operation_id", "fname")
    assert bag(to_copy_df) == bag(
        books.read("log_file").where(~F.col("is_finished")).select(to_copy_df.columns)
    )
    resolve_sql = ledger_sql.RESOLVE_LISTED_FILES
    unresolved_sql = f"SELECT line_id FROM ({resolve_sql}) WHERE outcome IN ('unresolved', 'malformed')"
    assert_matches_sql(
        books.read("unresolved_files").select("line_id"), unresolved_sql, awkward_study
    )


def test_closing_transfers_preserves_row_count_and_is_idempotent(books):
    initial_count = books.read("log_file").count()
    books.run(close_finished_transfers, DEFAULT_AS_OF)
    first_run_df = books.read("log_file")
    assert (
        books.run(close_finished_transfers, DEFAULT_AS_OF.replace(year=2026))
        .where(F.col("is_finished"))
        .isEmpty()
    )
    assert first_run_df.count() == initial_count and bag(books.read("log_file")) == bag(
        first_run_df
    )


def test_delete_copied_files_safeguards(books):
    with pytest.raises(ValueError):
        books.run(delete_copied_files, DEFAULT_AS_OF, 0.9, storage=Storage(archives=()))
    assert books.run(delete_copied_files, DEFAULT_AS_OF, 0.84).isEmpty()
    dry_run_df = books.run(delete_copied_files, DEFAULT_AS_OF, 0.9, dry_run=True)
    assert dry_run_df.where(F.col("is_deleted")).isEmpty()
    assert not books.versions("log_file") and not books.paths("files_to_delete")

    initial_deleted_count = books.read("log_file").where(F.col("is_deleted")).count()
    marked_df = books.run(delete_copied_files, DEFAULT_AS_OF, 0.9).where(
        F.col("is_deleted")
    )
    assert (
        marked_df.count() == dry_run_df.where(F.col("outcome") == "delete").count() > 0
    )
    assert (
        books.read("log_file").where(F.col("is_deleted")).count()
        == initial_deleted_count + marked_df.count()
    )
    file_keys = {
        (row.dest_dirname.removesuffix("/"), row.base_name)
        for row in marked_df.collect()
    }
    assert bag(books.read("files_to_delete").select("dirname", "file_name")) == bag(
        list(file_keys)
    )
    assert (
        books.run(delete_copied_files, DEFAULT_AS_OF, 0.9)
        .where(F.col("is_deleted"))
        .isEmpty()
    )
    assert bag(books.read("files_to_delete").select("dirname", "file_name")) == bag(
        list(file_keys)
    )

    # A later run below the threshold still refreshes the deletion list, dropping the file missing from the scan.
    removed_file = min(file_keys)[1]
    next_run_at = DEFAULT_AS_OF.replace(day=20)
    books.write(
        "disk_files", books.read("disk_files").where(F.col("file_name") != removed_file)
    )
    books.run(delete_copied_files, next_run_at, 0.5)
    expected_pending = [
        (*key, DEFAULT_AS_OF, next_run_at)
        for key in file_keys
        if key[1] != removed_file
    ]
    assert bag(books.read("files_to_delete").drop("modified_at")) == bag(
        expected_pending
    )


@pytest.mark.parametrize(
    "job", [register_new_files, copy_sessions, delete_copied_files, nightly_file_cycle]
)
def test_writing_output_requires_explicit_now_and_fill_level(books, job):
    with pytest.raises(ValueError, match="`now`"):
        books.run(job)
    if job in (delete_copied_files, nightly_file_cycle):
        with pytest.raises(ValueError, match="`fill_level`"):
            books.run(job, DEFAULT_AS_OF)


def test_raw_content_matches_precomputed_hash(spark, tmp_path):
    primary_row = ("1_2024-01-01", "/nas", "eye.hdf5", 4, DEFAULT_AS_OF, b"data", None)
    archive_row = (
        "1_2024-01-01",
        "/archive/a",
        "eye.hdf5",
        4,
        DEFAULT_AS_OF,
        None,
        hashlib.sha1(b"data").hexdigest(),
    )
    data_dir = write_tables(tmp_path, disk_files=[primary_row, archive_row])
    assert copy_verification(spark, data_dir).first().verdict == "match"
    assert session_backup_status(spark, data_dir).first().unprotected_files == 0


def test_nightly_cycle_resumes_after_failure_in_each_stage(books, awkward_study):
    for completed_stages in (0, 1, 1):
        with stopped_before_commit("log_file", after=completed_stages):
            books.run(nightly_file_cycle, DEFAULT_AS_OF, 0.9)
    for _ in range(2):
        assert_matches_sql(
            books.run(nightly_file_cycle, DEFAULT_AS_OF, 0.9),
            ledger_sql.NIGHTLY_FILE_CYCLE,
            awkward_study,
        )
        assert len(books.versions("log_file")) == 3
    assert (
        not books.read("files_to_copy").isEmpty()
        and not books.read("files_to_delete").isEmpty()
    )


def test_nightly_cycle_rejects_duplicate_operation_ids(books):
    books.write(
        "log_file",
        books.read("log_file").where(F.isnull("is_finished")).limit(1),
        "added",
    )
    with pytest.raises(ValueError, match="operation_id"):
        books.run(nightly_file_cycle, DEFAULT_AS_OF, 0.9)
    assert not books.paths("files_to_delete")


def test_backfill_retry_after_partial_write_creates_no_duplicate_sessions(
    books, awkward_study
):
    sessions_df = books.read("log_session")
    for table in ("log_session", "log_task"):
        with stopped_before_commit(table):
            books.run(backfill_sessions)
    backfill_df = books.run(backfill_sessions)
    assert books.run(backfill_sessions).isEmpty()
    assert_matches_sql(backfill_df, BACKFILL_SESSIONS, awkward_study)
    assert bag(books.read("log_session")) == bag(sessions_df) + bag(
        backfill_df.drop("log_task_id").distinct()
    )
    assert (
        books.read("log_task")
        .join(backfill_df, ["log_task_id", "log_session_id"])
        .count()
        == backfill_df.count()
    )


@pytest.mark.parametrize(
    ("repair", "table", "columns", "flag"),
    [
        (
            repair_ledger_paths,
            "log_file",
            ["src_dirname", "dest_dirname", "fname"],
            "changed",
        ),
        (repair_sensor_paths, "log_sensor_file", ["sensor_file_path"], "changed"),
        (
            attach_task_files,
            "log_task",
            ["task_notes_file", "task_output_files"],
            "changed",
        ),
        (update_task_subjects, "log_task", ["subject_id"], "updated"),
    ],
    ids=["ledger paths", "sensor paths", "task files", "task subjects"],
)
def test_repair_updates_only_target_columns_and_is_idempotent(
    books, repair, table, columns, flag
):
    before_df = books.read(table)
    assert not books.run(repair).where(F.col(flag)).isEmpty()
    after_df = books.read(table)
    assert after_df.dtypes == before_df.dtypes
    assert bag(after_df.drop(*columns)) == bag(before_df.drop(*columns))
    assert books.run(repair).where(F.col(flag)).isEmpty()
    assert bag(books.read(table)) == bag(after_df)


def test_archive_volumes_stay_balanced(spark, any_study):
    assignments = {
        row.folder: row for row in assign_archive_volumes(spark, any_study).collect()
    }
    folder_rows = [
        (row.folder, row.folder_bytes, None if row.is_new else row.archive_volume)
        for row in assignments.values()
    ]
    assert bag(folder_rows) == bag(run_duckdb(archive_sql.SESSION_FOLDERS, any_study))

    used_bytes = dict(list(bag(run_duckdb(archive_sql.ARCHIVE_LOADS, any_study))))
    new_sizes = {volume: [] for volume in STUDY_STORAGE.archives}
    for row in assignments.values():
        new_sizes[row.archive_volume] += [row.folder_bytes] if row.is_new else []
    loads = {
        volume: used_bytes.get(volume, 0) + sum(sizes)
        for volume, sizes in new_sizes.items()
    }
    assert all(
        loads[volume] - max(sizes) <= min(loads.values())
        for volume, sizes in new_sizes.items()
        if sizes
    )


def test_pending_transfers_match_file_by_file_comparison(spark, any_study):
    volume_by_folder = {
        row.folder: row.archive_volume
        for row in assign_archive_volumes(spark, any_study).collect()
    }
    scan_rows = bag(
        run_duckdb(
            "SELECT volume, folder, file_name, size_bytes, modified_at FROM disk_files",
            any_study,
        )
    )
    file_stats = {row[:3]: row[3:] for row in scan_rows}
    expected = []
    for (volume, folder, name), stats in file_stats.items():
        archive_stats = file_stats.get((volume_by_folder.get(folder), folder, name))
        if volume == "/nas" and folder != "old" and archive_stats != stats:
            expected.append(
                (
                    folder,
                    name,
                    volume_by_folder[folder],
                    stats[0],
                    archive_stats is None,
                )
            )
    assert bag(pending_transfers(spark, any_study)) == bag(expected)


def test_available_volumes_exclude_full_volumes():
    assert get_available_volumes(
        {"a": 10, "b": 11, "c": 50}, reserve_bytes=10, keep_spare=1
    ) == ["b", "c"]
    with pytest.raises(ValueError):
        get_available_volumes({"a": 10, "b": 11}, reserve_bytes=10, keep_spare=1)
