"""Tests for table constraints, schema changes, SQL queries and CSV loads. All people are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from studyloom.plans.tables import (
    alter_table,
    compare_tables,
    create_table,
    delete_rows,
    export_as_text,
    insert_rows,
    ledger_backup_copy,
    named_sql_report,
    scan_table,
    update_table,
)
from studyloom.sources.csv_files import load_csv
from studyloom.sources.csv_records import CSV_OPTIONS
from tests.support import bag, make_dataframe, stopped_before_commit

PERSON_SCHEMA = "id string, first string, last string, Age int"
BATCH_SCHEMA = f"{PERSON_SCHEMA}, seq int"
ANA = ("SUBJ1", "Ana", "Ode", 21)
BO = ("SUBJ9", "Bo", "Ulm", 25)


@pytest.fixture
def people(spark, blank):
    """Create a table of two people and return the (session, directory, name) arguments that table jobs take."""
    table_args = spark, blank.data_dir, "people"
    create_table(
        *table_args,
        PERSON_SCHEMA,
        ["id"],
        unique_keys={"name": ["first", "last"]},
        serial={"id": "SUBJ"},
    )
    insert_rows(
        *table_args, make_dataframe(spark, BATCH_SCHEMA, [(*ANA, 1), (*BO, 2)]), "seq"
    )
    return table_args


def test_insert_is_atomic(spark, people):
    new_row = ("SUBJ2", "Cy", "Ode", 30)
    with pytest.raises(ValueError, match="the name key") as exc_info:
        insert_rows(
            *people,
            make_dataframe(
                spark, BATCH_SCHEMA, [(*new_row, 1), ("SUBJ3", "Ana", "Ode", 9, 2)]
            ),
            "seq",
        )
    assert "Ana" not in str(exc_info.value)
    assert bag(scan_table(*people)) == bag([ANA, BO])

    insert_rows(*people, make_dataframe(spark, BATCH_SCHEMA, [(*new_row, 1)]), "seq")
    assert bag(scan_table(*people, ["first"], F.col("Age") > 21)) == bag(
        [("Bo",), ("Cy",)]
    )


def test_rejects_unknown_columns_and_conflict_modes(spark, people):
    unknown_column_df = make_dataframe(
        spark, "id string, age int, seq int", [("SUBJ1", 1, 1)]
    )
    for on_conflict in ("error", "skip", "update"):
        with pytest.raises(ValueError, match="age"):
            insert_rows(*people, unknown_column_df, "seq", on_conflict)
    with pytest.raises(ValueError, match="merge"):
        insert_rows(*people, unknown_column_df.drop("age"), "seq", "merge")
    with pytest.raises(ValueError, match="age"):
        update_table(*people, unknown_column_df.drop("seq"), "id")
    with pytest.raises(ValueError, match="height"):
        scan_table(*people, ["id", "height"])
    with pytest.raises(FileExistsError):
        create_table(*people, PERSON_SCHEMA)


def test_skipping_conflicts_is_idempotent(spark, people):
    batch_df = make_dataframe(
        spark,
        BATCH_SCHEMA,
        [("SUBJ1", "Other", "Name", 1, 1), ("SUBJ2", "Other", "Name", 2, 2)],
    )
    for _ in range(2):
        insert_rows(*people, batch_df, "seq", "skip")
        assert bag(scan_table(*people)) == bag([ANA, BO, ("SUBJ2", "Other", "Name", 2)])


def test_upsert_on_unique_key_can_update_but_not_violate_primary_key(spark, people):
    upsert_opts = {"on_conflict": "update", "key": ["first", "last"], "update": ["id"]}
    insert_rows(
        *people,
        make_dataframe(spark, BATCH_SCHEMA, [("SUBJ5", "Ana", "Ode", 99, 1)]),
        "seq",
        **upsert_opts,
    )
    with pytest.raises(ValueError, match="the primary key"):
        insert_rows(
            *people,
            make_dataframe(spark, BATCH_SCHEMA, [("SUBJ9", "Ana", "Ode", 99, 1)]),
            "seq",
            **upsert_opts,
        )
    with stopped_before_commit("people"):
        insert_rows(
            *people,
            make_dataframe(spark, BATCH_SCHEMA, [("SUBJ6", "Ana", "Ode", 99, 1)]),
            "seq",
            **upsert_opts,
        )
    assert bag(scan_table(*people)) == bag([("SUBJ5", "Ana", "Ode", 21), BO])


def test_conditional_upsert(spark, people):
    batch_df = make_dataframe(
        spark,
        BATCH_SCHEMA,
        [("SUBJ5", "Ana", "Ode", 21, 1), ("SUBJ6", "Ana", "Ode", 22, 2)],
    )
    insert_rows(
        *people,
        batch_df,
        "seq",
        "update",
        ["first", "last"],
        ["id"],
        lambda old, new: old["Age"] == new["Age"],
    )
    assert bag(scan_table(*people)) == bag([("SUBJ5", "Ana", "Ode", 21), BO])
    assert scan_table(*people).columns == ["id", "first", "last", "Age"]


def test_update_and_delete(spark, blank, people):
    updates_df = make_dataframe(
        spark,
        "was string, id string, Age int",
        [("SUBJ1", "SUBJ2", None), ("SUBJ7", "SUBJ8", 1)],
    )
    update_table(*people, updates_df, "id", match="was")
    assert bag(scan_table(*people)) == bag([("SUBJ2", "Ana", "Ode", None), BO])
    with pytest.raises(ValueError, match="twice"):
        update_table(
            *people,
            make_dataframe(spark, "id string, Age int", [("SUBJ2", 1), ("SUBJ2", 2)]),
            "id",
        )
    assert bag(blank.run(delete_rows, "people", F.col("Age") < 30)) == bag(
        [("SUBJ2", "Ana", "Ode", None)]
    )
    assert blank.run(delete_rows, "people").isEmpty()


def test_omitted_ids_auto_increment_and_explicit_ids_are_validated(spark, people):
    insert_rows(
        *people,
        make_dataframe(spark, "first string, seq int", [("Di", 2), ("Cy", 1)]),
        "seq",
    )
    assert bag(scan_table(*people, ["id", "first"], F.isnull("last"))) == bag(
        [("SUBJ10", "Cy"), ("SUBJ11", "Di")]
    )
    for invalid_id, constraint in (
        ("x12", "the format of id"),
        (None, "the primary key"),
    ):
        with pytest.raises(ValueError, match=constraint):
            insert_rows(
                *people,
                make_dataframe(spark, "id string, seq int", [(invalid_id, 1)]),
                "seq",
            )


def test_child_table_with_serial_key_foreign_key_string_dates_and_json(
    spark, blank, people
):
    table_args = spark, blank.data_dir, "consent"
    table_schema = "number bigint, id string, signed date, extras string"
    create_table(
        *table_args,
        table_schema,
        ["number"],
        references={"id": "people"},
        serial={"number": ""},
    )
    batch_schema = "id string, signed string, extras map<string,int>, seq int"
    insert_rows(
        *table_args,
        make_dataframe(
            spark, batch_schema, [("SUBJ1", "2020-01-02", {"pages": 3}, 1), {"seq": 2}]
        ),
        "seq",
    )
    with pytest.raises(ValueError, match="the reference of id"):
        insert_rows(
            *table_args,
            make_dataframe(spark, batch_schema, [("SUBJ404", None, None, 1)]),
            "seq",
        )
    assert bag(scan_table(*table_args)) == bag(
        [(1, "SUBJ1", date(2020, 1, 2), '{"pages":3}'), (2, None, None, None)]
    )


def test_table_without_keys_allows_duplicates(spark, blank):
    blank.write("notes", make_dataframe(spark, "text string", [("a",)]))
    table_args = (spark, blank.data_dir, "notes")
    batch_df = make_dataframe(spark, "text string, seq int", [("a", 1), ("a", 2)])
    insert_rows(*table_args, batch_df, "seq")
    insert_rows(*table_args, batch_df, "seq", "skip")
    assert bag(scan_table(*table_args)) == bag([("a",)] * 5)
    with pytest.raises(ValueError, match="no primary key"):
        insert_rows(*table_args, batch_df, "seq", "update")


def test_composite_key_with_special_column_names(spark, blank):
    table_args = (spark, blank.data_dir, "odd")
    schema = "`first name` string, `a.b` int, key string, `row` int"
    create_table(*table_args, schema, ["first name", "a.b"])
    rows = [("x", 1, "a", 1, 1), ("x", 1, "b", 2, 2), ("x", 2, "c", 3, 3)]
    batch_df = make_dataframe(spark, f"{schema}, `in order` int", rows)
    insert_rows(*table_args, batch_df, "in order", "skip")
    assert bag(scan_table(*table_args, ["key"])) == bag([("a",), ("c",)])
    insert_rows(*table_args, batch_df, "in order", "update", update=["key"])
    assert bag(scan_table(*table_args)) == bag([("x", 1, "b", 1), ("x", 2, "c", 3)])
    insert_rows(
        *table_args,
        batch_df,
        "in order",
        "update",
        where=lambda old, new: new["row"] > old["row"],
    )
    assert bag(scan_table(*table_args)) == bag([("x", 1, "b", 2), ("x", 2, "c", 3)])
    with pytest.raises(ValueError, match="the primary key"):
        insert_rows(*table_args, batch_df, "in order")


def test_column_default_applies_only_to_omitted_values(spark, people):
    alter_table(*people, drop=["Age"], add={"Age": "string"}, defaults={"Age": "adult"})
    insert_rows(
        *people, make_dataframe(spark, "id string, seq int", [("SUBJ2", 1)]), "seq"
    )
    insert_rows(
        *people,
        make_dataframe(spark, "id string, Age string, seq int", [("SUBJ3", None, 1)]),
        "seq",
    )
    insert_rows(
        *people,
        make_dataframe(spark, "id string, seq int", [("SUBJ1", 1), ("SUBJ4", 2)]),
        "seq",
        "update",
    )
    assert bag(scan_table(*people, ["id"], F.isnotnull("Age"))) == bag(
        [("SUBJ2",), ("SUBJ4",)]
    )

    alter_table(*people, defaults={"Age": "child"})
    insert_rows(
        *people, make_dataframe(spark, "id string, seq int", [("SUBJ5", 1)]), "seq"
    )
    assert bag(scan_table(*people, ["id"], F.col("Age") == "child")) == bag(
        [("SUBJ5",)]
    )
    with pytest.raises(ValueError, match="part of a key"):
        alter_table(*people, drop=["last"])
    with pytest.raises(ValueError, match="already has"):
        alter_table(*people, add={"age": "int"})


def test_backup_copy_is_independent_preserves_constraints_and_never_overwrites(
    spark, blank, people
):
    blank.run(ledger_backup_copy, "people", "backup")
    blank.run(delete_rows, "people")
    assert bag(blank.read("backup")) == bag([ANA, BO])
    with pytest.raises(ValueError, match="the primary key"):
        insert_rows(
            spark,
            blank.data_dir,
            "backup",
            make_dataframe(spark, BATCH_SCHEMA, [(*ANA, 1)]),
            "seq",
        )
    with pytest.raises(FileExistsError):
        blank.run(ledger_backup_copy, "people", "backup")


def test_compare_tables_casts_to_target_schema(spark, blank, caplog):
    blank.write(
        "old",
        make_dataframe(
            spark, "id int, b int, a string", [(1, 1, None), (2, 2, "x"), (3, 3, "x")]
        ),
    )
    blank.write(
        "new",
        make_dataframe(
            spark,
            "id int, b string, a string, c int",
            [(1, "01"), (2, "5"), (4, "4", "x")],
        ),
    )
    assert bag(compare_tables(spark, blank.data_dir, "new", "old", ["id"])) == bag(
        [(2, "changed", ["a", "b"]), (3, "removed", []), (4, "added", [])]
    )
    assert "the columns ['c']" in caplog.text


def test_sql_with_named_columns(spark, blank, people):
    result_df = named_sql_report(
        spark, blank.data_dir, "SELECT count(*), max(Age) FROM People", ["n", "oldest"]
    )
    assert result_df.first().asDict() == {"n": 2, "oldest": 25}
    with pytest.raises(ValueError, match="1 names"):
        named_sql_report(spark, blank.data_dir, "SELECT * FROM people", ["only_one"])


def test_long_values_are_reported_not_truncated(spark, blank):
    blank.write(
        "notes",
        make_dataframe(
            spark, "id int, note string", [(1, "x" * 255), (2, "é" * 256), (3, None)]
        ),
    )
    assert bag(blank.run(export_as_text, "notes")) == bag(
        [("1", "x" * 255), ("2", "é" * 256), ("3", None)]
    )
    assert bag(blank.read("notes_long_values")) == bag([("2", "note", 256)])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = ["a,b", '"', '""', 'a"', "\\", '\\"', "a\nb", "a\r\nb", "\r", "\n"]
    texts += [" ", " a ", "\t", "#a", "null", "é😀", "\x00a"]
    rows = [(first, second) for first in texts for second in texts] + [
        ("x" * 100_000, "end")
    ]
    make_dataframe(spark, "a string, b string", rows).write.options(**CSV_OPTIONS).csv(
        str(tmp_path / "out")
    )
    assert bag(spark.read.options(**CSV_OPTIONS).csv(str(tmp_path / "out"))) == bag(
        rows
    )


@pytest.fixture
def load(spark, blank, tmp_path):
    columns = [
        ("id", "string", "REQUIRED"),
        ("count", "integer", "NULLABLE"),
        ("day", "date", "NULLABLE"),
    ]
    lines = [
        json.dumps({"table": "falls", "name": name, "type": dtype, "mode": mode})
        for name, dtype, mode in columns
    ]
    (tmp_path / "schema.json").write_text("\n".join(lines))

    def load_csv_text(operation, text, table="falls"):
        csv_path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        csv_path.write_bytes(text.encode())
        load_csv(
            spark,
            blank.data_dir,
            operation,
            table,
            str(csv_path),
            str(tmp_path / "schema.json"),
        )

    return load_csv_text


def test_load_csv_maps_columns_by_header_and_reports_invalid_rows(blank, load):
    load("create", "id,count,day\r\na,3.0,2024-02-29\r\nb,,\r\n")
    load("append", "day,id\n2024-01-01,c\n2023-02-29,d\n2024-01-01,\n")
    assert bag(blank.read("falls")) == bag(
        [("a", 3, date(2024, 2, 29)), ("b", None, None), ("c", None, date(2024, 1, 1))]
    )
    assert bag(blank.read("falls_rejected").select("bad_columns")) == bag(
        [(["day"],), (["id"],)]
    )
    with pytest.raises(FileExistsError):
        load("create", "id\na\n")
    load("delete", "")
    assert not blank.paths("falls")


def test_load_csv_rejects_invalid_operations_tables_and_headers(blank, load):
    with pytest.raises(ValueError, match="merge"):
        load("merge", "id\na\n")
    with pytest.raises(ValueError, match="no table unknown"):
        load("create", "id\na\n", table="unknown")
    with pytest.raises(FileNotFoundError):
        load("append", "id\na\n")
    with pytest.raises(ValueError, match="height"):
        load("create", "id,height\na,1\n")
    with pytest.raises(ValueError, match="'id'"):
        load("create", "count\n1\n")
    assert not blank.paths("falls")
