"""Test concurrent writes, ID sequences and foreign keys. All people in these tests are fictional."""

import pytest
from pyspark.sql import functions as F

from studyloom.plans.integrity import (
    SNAPSHOT_TABLE_KEYS,
    protect_referenced_rows,
    research_snapshot,
    get_latest_snapshot_path,
)
from studyloom.plans.tables import (
    alter_table,
    compact_table,
    create_table,
    declare_references,
    delete_rows,
    drop_table,
    foreign_key_orphans,
    insert_rows,
    update_table,
)
from studyloom.sources import stored_table
from studyloom.sources.stored_table import (
    ConstraintViolationError,
    StoredTable,
    ConcurrentModificationError,
)
from tests.support import (
    TABLE_SCHEMAS,
    bag,
    make_dataframe,
    overlapped,
    stopped_before_commit,
    write_tables,
)
from tests.test_survey_jobs import entry


@pytest.fixture
def people(spark, blank):
    """Create a table with the generated IDs S1 and S2 and return its (Spark session, data directory, name)."""
    table_ref = spark, blank.data_dir, "people"
    create_table(*table_ref, "id string, name string", ["id"], serial={"id": "S"})
    insert_names(table_ref, "Ana", "Bo")
    return table_ref


def insert_names(table_ref, *names):
    insert_rows(
        *table_ref,
        make_dataframe(table_ref[0], "turn int, name string", list(enumerate(names))),
        "turn",
    )


def read_sorted_rows(table_ref):
    return sorted(StoredTable(table_ref[0], table_ref[2], table_ref[1]).rows.collect())


def test_stale_writer_fails_and_leaves_table_unchanged(spark, blank, people):
    deleter, inserter = (StoredTable(spark, "people", blank.data_dir) for _ in range(2))
    insert_names(people, "Cy")
    with pytest.raises(ConcurrentModificationError):
        deleter.delete(F.lit(True))
    with pytest.raises(ConcurrentModificationError):
        inserter.append(make_dataframe(spark, "id string, name string", [("S3", "Di")]))
    assert read_sorted_rows(people) == [("S1", "Ana"), ("S2", "Bo"), ("S3", "Cy")]


def test_insert_survives_concurrent_update_delete_or_insert(spark, blank, people):
    with overlapped("people", lambda: insert_names(people, "Cy")):
        update_table(
            *people,
            make_dataframe(spark, "id string, name string", [("S1", "Ann")]),
            "id",
        )
    with overlapped("people", lambda: insert_names(people, "Di")):
        blank.run(delete_rows, "people", F.col("name") == "Bo")
    with overlapped("people", lambda: insert_names(people, "Ed")):
        insert_names(people, "Flo")
    assert read_sorted_rows(people) == [
        ("S1", "Ann"),
        ("S3", "Cy"),
        ("S4", "Di"),
        ("S5", "Ed"),
        ("S6", "Flo"),
    ]


def test_slow_insert_survives_concurrent_compaction(blank, people):
    with overlapped("people", lambda: blank.run(compact_table, "people")):
        insert_names(people, "Cy")
    assert (
        read_sorted_rows(people)[-1] == ("S3", "Cy") and len(blank.paths("people")) == 2
    )


def test_writer_rolls_back_after_losing_commit_race(spark, blank, monkeypatch):
    def mark_finished_after_concurrent_write(*args, **kwargs):
        blank.write("t", spark.range(1, 2), "added")
        original_mark_finished(*args, **kwargs)

    blank.write("t", spark.range(1))
    original_mark_finished = stored_table.mark_finished
    monkeypatch.setattr(
        stored_table, "mark_finished", mark_finished_after_concurrent_write
    )
    with pytest.raises(ConcurrentModificationError):
        StoredTable(spark, "t", blank.data_dir).until_committed(
            lambda table: table.delete(F.lit(True)), attempts=2
        )
    assert bag(blank.read("t")) == bag([(0,), (1,), (1,)])


def test_serial_ids_are_not_reused_after_delete_aborted_write_or_alter_table(
    blank, people
):
    blank.run(delete_rows, "people", F.col("id") == "S2")
    insert_names(people, "Cy")
    assert read_sorted_rows(people) == [("S1", "Ana"), ("S3", "Cy")]

    blank.run(delete_rows, "people")
    with stopped_before_commit("people"):
        insert_names(people, "Di")
    alter_table(*people, defaults={"name": "unknown"})
    insert_names(people, "Ed")
    assert read_sorted_rows(people) == [("S4", "Ed")]


def test_existing_column_can_be_altered_to_serial(spark, blank):
    blank.write(
        "raters", make_dataframe(spark, "id string, name string", [("R7", "Ana")])
    )
    raters = spark, blank.data_dir, "raters"
    with pytest.raises(ConstraintViolationError, match="the format of id"):
        alter_table(*raters, serial={"id": "X"})
    alter_table(*raters, serial={"id": "R"})
    blank.run(delete_rows, "raters")
    insert_names(raters, "Bo")
    assert read_sorted_rows(raters) == [("R8", "Bo")]


def test_foreign_keys_block_parent_delete_key_update_and_drop(spark, blank, people):
    blank.write(
        "visits",
        make_dataframe(
            spark, "id string, day int", [("S1", 1), (None, 2), ("orphan", 3)]
        ),
    )
    blank.write("notes", make_dataframe(spark, "id string", [("S1",)]))
    blank.run(
        declare_references, [("visits", "id", "people"), ("notes", "id", "people")]
    )
    versions = blank.versions("people")
    visits = (spark, blank.data_dir, "visits")

    def update_ids(*id_pairs):
        update_table(
            *people,
            make_dataframe(spark, "was string, id string", id_pairs),
            "id",
            match="was",
        )

    with pytest.raises(ConstraintViolationError, match="notes, visits") as exc_info:
        blank.run(delete_rows, "people")
    with pytest.raises(ConstraintViolationError, match="notes, visits"):
        update_ids(("S1", "S2"), ("S2", "S1"))
    with pytest.raises(ConstraintViolationError, match="notes, visits"):
        drop_table(*people)
    with pytest.raises(ConstraintViolationError, match="the reference of id"):
        insert_rows(
            *visits, make_dataframe(spark, "id string, day int", [("orphan", 4)]), "day"
        )
    assert blank.versions("people") == versions and "S1" not in str(exc_info.value)

    update_ids(("S2", "S8"))
    update_table(
        *visits, make_dataframe(spark, "day int, id string", [(1, "S8")]), "day"
    )
    drop_table(spark, blank.data_dir, "notes")
    assert bag(blank.run(delete_rows, "people", F.col("id") == "S1")) == bag(
        [("S8", "Bo")]
    )


def test_concurrent_child_insert_blocks_parent_delete(spark, blank, people):
    visits = spark, blank.data_dir, "visits"
    create_table(*visits, "id string, day int", references={"id": "people"})
    visit_df = make_dataframe(spark, "id string, day int", [("S2", 1)])
    with overlapped(
        "people", lambda: insert_rows(*visits, visit_df, "day")
    ), pytest.raises(ConstraintViolationError, match="visits"):
        blank.run(delete_rows, "people", F.col("id") == "S2")
    assert len(read_sorted_rows(people)) == 2 and read_sorted_rows(visits) == [
        ("S2", 1)
    ]


def test_cleanup_statements_are_applied_sequentially(blank):
    tables = {
        "subjects": [{"subject_id": "1"}, {"subject_id": "2"}],
        "survey_export": [entry(1, "2", "Ana", old_record_id="1")],
        "log_session": [(7, "1")],
        "log_task": [("cancelled", 7, "1")],
        "log_sensor_file": [("pathless", "cancelled")],
    }
    write_tables(blank.data_dir, **dict.fromkeys(TABLE_SCHEMAS, []) | tables)
    assert sorted(blank.run(protect_referenced_rows).collect()) == [
        (1, "pathless", 0, False, False),
        (2, "cancelled", 0, False, False),
        (3, "7", 0, False, False),
        (4, "1", 0, True, True),
    ]
    assert blank.read("refused_statements").collect() == [
        (4, "subjects", "the change would break the key subject_id")
    ]


def test_snapshot_is_complete_consistent_and_published_atomically(
    spark, trial, small_study
):
    result_df = trial.run(research_snapshot)
    snapshot_dir = get_latest_snapshot_path(spark, trial.output_dir)
    with stopped_before_commit("00000002-whole", after=2):
        trial.run(research_snapshot, leave_out=["100002"])
    assert get_latest_snapshot_path(spark, trial.output_dir) == snapshot_dir

    counts = spark.read.parquet(f"{snapshot_dir}/snapshot_counts.parquet").collect()
    assert [row.table_name for row in counts] == list(SNAPSHOT_TABLE_KEYS)
    for name, included_count, excluded_count in counts:
        snapshot_rows = bag(spark.read.parquet(f"{snapshot_dir}/{name}.parquet"))
        source_rows = bag(trial.read(name))
        assert snapshot_rows < source_rows and (included_count, excluded_count) == (
            snapshot_rows.total(),
            (source_rows - snapshot_rows).total(),
        )
        assert not trial.versions(name)
    source_orphans, snapshot_orphans = (
        bag(foreign_key_orphans(spark, data_dir).drop("row_count"))
        for data_dir in (small_study, snapshot_dir)
    )
    assert snapshot_orphans <= source_orphans and bag(
        research_snapshot(spark, snapshot_dir)
    ) == bag(result_df)
