"""Tests for the data dictionary, survey and subject jobs. All answers and people are synthetic."""

import json
import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from studyloom.plans.dictionary import dictionary_refresh, form_schemas
from studyloom.plans.dictionary_sql import DICTIONARY_PROBLEMS
from studyloom.plans.subjects import (
    insert_skip_conflicts,
    insert_strict,
    subject_export_diff,
    subject_load,
    upsert_by_identity,
    upsert_by_key,
    upsert_conditional,
)
from studyloom.plans.subjects_sql import SUBJECT_ENTRIES
from studyloom.plans.surveys import (
    MAIN,
    WEARABLES,
    infer_report_schema,
    refresh_project,
)
from studyloom.sources.csv_files import (
    ReportLoadError,
    import_report,
    load_csv,
    load_report,
)
from studyloom.sources.csv_records import CSV_OPTIONS
from studyloom.sources.schemas import IDENTITY_COLUMNS, SURVEY_EXPORT
from tests.support import (
    Study,
    assert_matches_sql,
    bag,
    make_dataframe,
    to_records,
    run_duckdb,
    stopped_before_commit,
    write_tables,
)

EARLIER = datetime(2023, 1, 1)
LATER = datetime(2024, 1, 1)


def field(name, form, field_type, exported_at=LATER, project="main", **overrides):
    base_row = {"field_name": name, "form_name": form, "field_type": field_type}
    return (
        base_row
        | {"project": project, "exported_at": exported_at, "field_order": 1}
        | overrides
    )


def make_export_row(row_id, report, record_id, project="main", **answers):
    return row_id, LATER, project, report, record_id, "v1_arm_1", json.dumps(answers)


DICTIONARY = [
    field("retired", "falls", "text", EARLIER),
    field("fear", "falls", "radio", EARLIER, select_choices_or_calculations="1, Some"),
    field(
        "fear",
        "falls",
        "radio",
        select_choices_or_calculations="1, A little, at times | 2, Much | 3",
    ),
    field(
        "places",
        "falls",
        "checkbox",
        select_choices_or_calculations="1, Home",
        field_annotation="FOI-upper-limb",
    ),
    field("hurt", "falls", "yesno"),
    field("site", "falls", "sql"),
    field("mood", "mood", "slider"),
    field("remark", "feedback", "notes"),
    field("size", "setup", "radio", project="wearables"),
    field("hours", "diary", "calc", project="wearables"),
]
EXPORT = [
    make_export_row(1, "falls", "a", fear="1", falls_complete="2"),
    make_export_row(
        2,
        "falls",
        "a",
        fear="2.0",
        places___10="1",
        places___2="1",
        places___1="0",
        falls_complete="2",
    ),
    make_export_row(3, "falls", "a", error="try again"),
    make_export_row(4, "falls", "b", fear="much", falls_complete="2"),
    make_export_row(5, "falls", "c", fear="1", falls_complete="0"),
    make_export_row(6, "mood", "a", mood="5", stray="", mood_complete="2"),
    make_export_row(7, "feedback", "a", remark="fine"),
    make_export_row(
        8, "week", "a", "wearables", size="3", hours="7.5", week_complete="1"
    ),
]


@pytest.fixture
def surveys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", data_dictionary=DICTIONARY, survey_export=EXPORT
    )
    return Study(spark, data_dir, data_dir)


def test_dictionary_refresh_keeps_retired_fields_and_reports_problems(spark, surveys):
    dictionary_df = surveys.run(dictionary_refresh)
    fields = {
        row["field_name"]: row for row in to_records(surveys.read("rc_data_dictionary"))
    }
    assert fields["retired"]["last_updated"] == EARLIER
    assert json.loads(fields["fear"]["response_array"]) == {
        "1": "A little, at times",
        "2": "Much",
    }
    assert bag(
        surveys.read("dictionary_problems").select("field_name", "problem")
    ) == bag(
        [
            ("fear", "malformed_choices"),
            ("places", "malformed_annotation"),
            ("site", "unknown_field_type"),
        ]
    )
    for name in ("raw_dictionary_csv", "enriched_dictionary_csv"):
        exported_df = spark.read.options(**CSV_OPTIONS).csv(surveys.paths(name))
        assert exported_df.where(F.col("field_name") == "fear").count() == 2

    assert bag(surveys.run(dictionary_refresh)) == bag(dictionary_df)
    surveys.write(
        "data_dictionary",
        surveys.read("data_dictionary").where(F.year("exported_at") == 2023),
    )
    assert bag(surveys.run(dictionary_refresh)) == bag(dictionary_df)


def test_dictionary_problems_match_reference_sql(spark, any_study, tmp_path):
    study = Study(spark, any_study, str(tmp_path))
    study.run(dictionary_refresh, ["main", "satellite", "wearables"])
    assert_matches_sql(
        study.read("dictionary_problems"), DICTIONARY_PROBLEMS, any_study
    )


def test_unknown_field_type_logs_warning(spark, surveys, caplog):
    assert (
        form_schemas(spark, surveys.data_dir)
        .where(F.col("column_name") == "site")
        .isEmpty()
    )
    assert "field site of project main has the unknown type 'sql'" in caplog.text


def test_refresh_casts_types_collapses_checkboxes_quarantines_rows_and_skips_invalid_reports(
    spark, surveys, caplog
):
    surveys.write("rc_mood", spark.range(4))
    assert list(surveys.run(refresh_project, MAIN)) == ["rc_falls"]
    assert surveys.read("rc_falls").schema.simpleString() == (
        "struct<fear:smallint,hurt:boolean,subject_id:string,redcap_repeat_instance:int,redcap_event_name:string,"
        "redcap_repeat_instrument:string,falls_complete:int,places:array<smallint>>"
    )
    assert bag(surveys.read("rc_falls")) == bag(
        [(2, None, "a", None, "v1_arm_1", None, 2, [2, 10])]
    )
    assert bag(surveys.read("main_quarantine").select("row_id", "reason")) == bag(
        [(3, "the server answered with an error"), (4, "not a smallint")]
    )
    assert "mood of project main is not loaded: it has unknown columns" in caplog.text
    assert (
        "feedback of project main is not loaded: it has no status column" in caplog.text
    )
    assert (
        surveys.read("main_report_columns")
        .where(F.isnull("database_type"))
        .first()
        .column_name
        == "stray"
    )
    assert surveys.read("rc_mood").count() == 4


def test_interrupted_refresh_preserves_old_table_and_can_be_retried(
    spark, surveys, caplog
):
    surveys.write("rc_falls", spark.range(4))
    with stopped_before_commit("rc_falls"):
        surveys.run(refresh_project, MAIN, ["falls"])
    assert surveys.read("rc_falls").count() == 4
    assert list(surveys.run(refresh_project, MAIN, ["falls", "sleep"])) == ["rc_falls"]
    assert "sleep of project main is not loaded: it has no responses" in caplog.text
    assert surveys.read("rc_falls").count() == 1


def test_partial_refresh_preserves_diagnostics_of_other_reports(surveys):
    surveys.run(refresh_project, MAIN)
    diagnostics = {
        name: bag(surveys.read(name))
        for name in ("main_report_columns", "main_quarantine")
    }
    for report in ("falls", "mood"):
        surveys.run(refresh_project, MAIN, [report])
        assert {name: bag(surveys.read(name)) for name in diagnostics} == diagnostics


def test_refresh_parses_each_payload_once(surveys, monkeypatch):
    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toJSON())
        original_write(writer, path)

    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    surveys.run(refresh_project, MAIN)
    parse_exprs = re.findall(
        "parseJson|JsonToStructs|JsonObjectKeys|GetJsonObject|JsonTuple",
        " ".join(plans),
        re.I,
    )
    assert len(plans) == 4 and parse_exprs == ["parseJson"]


def test_load_report_overwrites_only_its_own_table(surveys, tmp_path):
    def load_csv_texts(*texts):
        source_dir = tmp_path / f"delivery-{len(list(tmp_path.iterdir()))}"
        source_dir.mkdir()
        for i, text in enumerate(texts):
            (source_dir / f"{i}.csv").write_text(text)
        return surveys.run(load_report, "main", "falls", str(source_dir), LATER)

    surveys.run(refresh_project, MAIN)
    header = "record_id,redcap_event_name,fear,places___2,falls_complete"
    reordered_header = "falls_complete,redcap_event_name,record_id,fear,places___2"
    falls_df = load_csv_texts(
        f"{header}\n007,v1,3.0,1,2\nx,v1,often,0,2\n",
        f"{reordered_header}\n2,v1, y,,0\n0,v1,z,1,1\n",
    )
    assert bag(falls_df.select("subject_id", "fear", "places")) == bag(
        [("007", 3, [2]), (" y", None, [])]
    )
    assert (
        surveys.read("main_quarantine")
        .join(surveys.read("main_falls_delivery"), "row_id")
        .first()
        .record_id
        == "x"
    )
    assert (
        surveys.read("main_report_columns")
        .where(F.isnull("database_type"))
        .first()
        .report
        == "mood"
    )

    invalid_csvs = {
        "error message": '{"error":"busy"}',
        "twice": f"{header}\na,v1,1,1,2\na,v1,2,1,2",
    }
    for expected_error, text in (
        invalid_csvs | {"unknown columns": f"{header},stray\na,v1,1,1,2,"}
    ).items():
        with pytest.raises(ReportLoadError, match=expected_error):
            load_csv_texts(text)
    assert bag(surveys.read("rc_falls")) == bag(falls_df) and not surveys.versions(
        "survey_export"
    )


def test_report_spanning_all_forms_does_not_write_dictionary(surveys):
    week_df = surveys.run(refresh_project, WEARABLES)["wear_week"]
    assert bag(week_df.select("size", "hours", "week_complete")) == bag([(3, 7.5, 1)])
    assert not surveys.paths("rc_data_dictionary")


def test_imported_report_rows_become_latest_responses(surveys, tmp_path):
    header = "record_id,redcap_event_name,fear,hurt,falls_complete"
    (tmp_path / "falls.csv").write_text(
        f"{header}\na,v1_arm_1,1,,2\n007,v1_arm_1,1,0,2\n007,v1_arm_1,3,1,2"
    )
    imported_df = surveys.run(
        import_report, "main", "falls", str(tmp_path / "falls.csv"), LATER
    )
    assert bag(imported_df.select("row_id", "record_id")) == bag(
        [(9, "a"), (10, "007"), (11, "007")]
    )
    falls_df = surveys.run(refresh_project, MAIN, ["falls"])["rc_falls"]
    assert bag(falls_df.select("subject_id", "fear", "hurt")) == bag(
        [("a", 1, None), ("007", 3, True)]
    )

    (tmp_path / "failed.csv").write_text("error\nThe report is being rebuilt\n")
    with pytest.raises(ValueError):
        surveys.run(import_report, "main", "falls", str(tmp_path / "failed.csv"), LATER)


def test_load_csv_accepts_inferred_schemas(spark, surveys, tmp_path):
    surveys.run(infer_report_schema)
    (schemas_path,) = surveys.paths("report_schemas_json")
    fear_field = spark.read.json(schemas_path).where(F.col("name") == "fear").first()
    assert (fear_field.mode, fear_field.choices["2"]) == ("NULLABLE", "Much")

    (tmp_path / "week.csv").write_text("hours,size\n1.5,2\n")
    load_csv(
        spark,
        surveys.data_dir,
        "create",
        "wearables_week",
        str(tmp_path / "week.csv"),
        schemas_path,
    )
    assert surveys.read("wearables_week").dtypes == [
        ("hours", "double"),
        ("size", "bigint"),
    ]


def entry(row_id, record_id, first_name, project="main", **answers):
    identity = {
        "first_name_birth": first_name,
        "last_name_birth": "Ode",
        "date_of_birth": "2000-02-29",
    }
    completion = {"subject_complete": "2", "end_time_subject": "2024-01-01 10:00"}
    return make_export_row(
        row_id, "subject", record_id, project, **identity | completion | answers
    )


@pytest.fixture
def subjects(spark, tmp_path):
    names = {"1": "Ana", "2": "Bo"}
    existing_rows = [
        (record_id, "v1_arm_1", name, None, "Ode", date(2000, 2, 29))
        for record_id, name in names.items()
    ]
    export_rows = [
        entry(1, "1", "Ana"),
        entry(2, "11", "Ana", old_record_id="1"),
        entry(3, "3", "Bo", "satellite", old_record_id="404"),
        entry(4, "4", "Cy", subject_complete="0"),
        entry(5, "5", "nan"),
        entry(6, "6", "Di", date_of_birth="2001-02-29"),
    ]
    data_dir = write_tables(
        tmp_path / "data", subjects=existing_rows, survey_export=export_rows
    )
    return Study(spark, data_dir, data_dir)


def test_subject_load_remaps_ids_before_upsert(subjects):
    with stopped_before_commit("subjects"):
        subjects.run(subject_load)
    assert bag(subjects.read("subjects").select("subject_id")) == bag([("1",), ("2",)])

    for _ in range(2):
        loaded_df = subjects.run(subject_load)
        assert bag(loaded_df.select("subject_id", "old_subject_id")) == bag(
            [("11", "1"), ("2", None), ("3", None)]
        )
    assert bag(subjects.read("satellite_subjects").select("subject_id")) == bag(
        [("3",)]
    )
    assert bag(subjects.read("subjects_shared_identities").select("subject_id")) == bag(
        [("2",), ("3",)]
    )
    assert bag(subjects.read("subject_quarantine").select("row_id", "reason")) == bag(
        [(5, "a name is missing"), (6, "no valid day of birth")]
    )


def test_export_diff_reports_columns_missing_from_table(subjects):
    assert bag(subjects.run(subject_export_diff)) == bag(
        [(record_id, "new", []) for record_id in ("11", "3", "4")]
    )
    assert bag(subjects.read("subjects_extra_columns")) == bag(
        [("subject_complete",), ("end_time_subject",)]
    )


def test_insert_strict_commits_only_without_key_violations(subjects):
    assert bag(subjects.run(insert_strict).select("row_id", "key_name")) == bag(
        [(1, "subject_id"), (1, "identity"), (2, "identity"), (3, "identity")]
    )
    assert not subjects.versions("subjects")

    subjects.write(
        "survey_export", subjects.read("survey_export").where(F.col("row_id") > 3)
    )
    assert subjects.run(insert_strict).isEmpty()
    assert bag(subjects.read("subjects").select("subject_id")) == bag(
        [("1",), ("2",), ("4",)]
    )


def test_upsert_by_identity_commits_only_without_id_conflicts(spark, subjects):
    assert subjects.run(upsert_by_identity).where(F.col("key_clash")).isEmpty()
    assert bag(subjects.read("subjects").select("subject_id")) == bag(
        [("11",), ("3",), ("4",)]
    )

    subjects.write(
        "survey_export",
        make_dataframe(spark, SURVEY_EXPORT, [entry(7, "3", "Cy")]),
        "added",
    )
    assert subjects.run(upsert_by_identity).where(F.col("key_clash")).count() == 2
    assert len(subjects.versions("subjects")) == 1


@pytest.mark.parametrize(
    "job", [insert_skip_conflicts, upsert_by_key, upsert_conditional]
)
def test_batch_write_is_atomic_and_idempotent(subjects, job):
    initial_rows = bag(subjects.read("subjects"))
    with stopped_before_commit("subjects"):
        subjects.run(job)
    assert bag(subjects.read("subjects")) == initial_rows
    subjects.run(job)
    rows_after_first_run = bag(subjects.read("subjects"))
    subjects.run(job)
    assert bag(subjects.read("subjects")) == rows_after_first_run != initial_rows


def test_insert_skip_conflicts_matches_row_by_row_inserts(spark, any_study):
    def get_unique_keys(row):
        return {row["subject_id"], tuple(row[name] for name in IDENTITY_COLUMNS)}

    expected_rows = to_records(run_duckdb("FROM subjects", any_study))
    seen_keys = set().union(*map(get_unique_keys, expected_rows))
    batch_sql = (
        f"SELECT * EXCLUDE (row_id, completed) FROM ({SUBJECT_ENTRIES}) ORDER BY row_id"
    )
    for row in to_records(run_duckdb(batch_sql, any_study)):
        if not seen_keys & get_unique_keys(row):
            seen_keys |= get_unique_keys(row)
            expected_rows.append(row)
    assert bag(insert_skip_conflicts(spark, any_study)) == bag(expected_rows)
