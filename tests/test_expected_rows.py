"""Tests for ties, nulls and boundary values against hand-computed results. All subjects and files are synthetic."""

import json
from datetime import date, datetime

from studyloom.plans import archive, dictionary, logs, research, surveys, views
from tests.support import bag, write_tables

EARLIER = datetime(2023, 1, 1)
LATER = datetime(2024, 1, 1)
DIAGNOSES = [
    (
        "primary_diagnosis",
        "main",
        LATER,
        1,
        "clinical",
        None,
        "checkbox",
        None,
        "1, Ataxia",
    )
]
CATEGORIES = [("Ataxia", "ATX", ["ataxia", None, "ataxia"], None)]


def make_event_row(name, subject_id="1", **values):
    return {"subject_id": subject_id, "redcap_event_name": name} | values


def make_patient_row(subject_id, is_test=False):
    return make_event_row(
        "v1",
        subject_id,
        baseline={"test_subject_boolean": is_test},
        clinical={"primary_diagnosis": [1]},
    )


def field(name, field_type, choices=None, exported_at=LATER, order=1):
    return name, "main", exported_at, order, "falls", None, field_type, None, choices


def make_export_row(row_id, record_id, **answers):
    return row_id, LATER, "main", "falls", record_id, "v1", json.dumps(answers)


def test_score_95_is_valid_and_96_becomes_null(spark, tmp_path):
    rating = make_event_row(
        "v12_arm_2",
        bars_gait=95,
        sara_gait_1=96,
        rater=4,
        other_rater="Guest",
        assessments_performed=[1],
    )
    data_dir = write_tables(
        tmp_path,
        rating_scales=[rating, make_event_row("screening")],
        data_dictionary=[],
    )
    columns = [
        "sequence_num",
        "complete",
        "rater_name",
        "bars_performed",
        "sara_performed",
        "bars_gait",
        "sara_gait",
    ]
    assert bag(views.rating_scales_clean(spark, data_dir).select(*columns)) == bag(
        [
            (12, False, "Guest", True, False, 9.5, None),
            (None, False, None, None, None, None, None),
        ]
    )


def test_coverage_and_frequencies_use_latest_export_per_record(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        data_dictionary=[
            field("fear", "radio", "1, Some"),
            field("places", "checkbox", "1, Home | 2, Street"),
        ],
        survey_export=[
            make_export_row(1, "a", fear="2"),
            make_export_row(2, "a", fear="1.0", places___1="1", places___2="1"),
            make_export_row(3, "b", fear="7", places___1="0", stray="x"),
            make_export_row(4, "c", fear="None"),
        ],
    )
    assert bag(
        surveys.report_column_coverage(spark, data_dir).drop("project", "report")
    ) == bag([("fear", 3, "smallint"), ("places", 2, "smallint[]")])
    assert bag(
        surveys.answer_frequencies(spark, data_dir).select(
            "code", "label", "responses", "share"
        )
    ) == bag(
        [
            ("1", "Some", 1, 0.5),
            ("7", None, 1, 0.5),
            ("1", "Home", 1, 1.0),
            ("2", "Street", 1, 1.0),
        ]
    )


def test_dictionary_changes_ignore_reordering_but_detect_removed_choices(
    spark, tmp_path
):
    before = [
        field(name, "radio", "1, Yes", EARLIER) for name in ("moved", "emptied", "old")
    ]
    after = [
        field("moved", "radio", "1, Yes", order=9),
        field("emptied", "radio"),
        field("new", "text"),
    ]
    changes_df = dictionary.dictionary_changes(
        spark, write_tables(tmp_path, data_dictionary=before + after)
    )
    assert bag(changes_df.drop("project", "exported_at")) == bag(
        [
            ("emptied", "changed", ["select_choices_or_calculations"]),
            ("old", "retired", []),
            ("new", "added", []),
        ]
    )


def test_recordings_are_deduplicated_by_full_file_list(spark, tmp_path):
    paths_by_id = {
        "s2": ["a", "b"],
        "s1": ["a", "b"],
        "s3": ["ab"],
        "s4": [],
        "s5": None,
    }
    sensor_rows = [
        {"log_sensor_file_id": file_id, "sensor_file_path": paths}
        for file_id, paths in paths_by_id.items()
    ]
    recordings_df = logs.device_recordings(
        spark, write_tables(tmp_path, log_sensor_file=sensor_rows)
    )
    assert bag(recordings_df.select("log_sensor_file_id", "sensor_rows")) == bag(
        [("s1", 2), ("s3", 1)]
    )


def test_unmatched_session_uses_earlier_visit_on_tie(spark, tmp_path):
    first, middle, last = (date(2024, 1, day) for day in (1, 3, 5))
    data_dir = write_tables(
        tmp_path,
        log_session=[(1, "1", middle), (2, "1", last), (3, "2", first), (4, "1", None)],
        study_forms=[
            make_event_row("v1", visit={"visit_date": first}),
            make_event_row("v2", visit={"visit_date": last}),
        ],
    )
    assert bag(views.session_visit_reconciliation(spark, data_dir)) == bag(
        [
            ("1", first, "visit_without_session", middle, -2),
            ("1", middle, "session_without_visit", first, 2),
            ("2", first, "session_without_visit", None, None),
        ]
    )


def test_totals_and_rater_agreement_exclude_unrated_items(spark, tmp_path):
    common_fields = {"visit_date": date(2024, 1, 1), "assessments_performed": [2]}
    ratings = [
        make_event_row(
            "a", **common_fields, sara_gait_1=1, sara_stance_2=99, sara_total=1.0005
        ),
        make_event_row("b", **common_fields, sara_gait_1=1, sara_total=1.002),
        make_event_row("c", **common_fields, sara_gait_1=4),
        make_event_row("d", **common_fields, sara_gait_1=96, sara_total=5.0),
        make_event_row("e", sara_gait_1=2, sara_total=9.0),
    ]
    data_dir = write_tables(
        tmp_path, rating_scales=ratings, study_forms=[make_patient_row("1")]
    )
    assert bag(research.scale_total_audit(spark, data_dir)) == bag(
        [
            ("1", "b", "sara", 1.002, 1.0, 1),
            ("1", "c", "sara", None, 4.0, 1),
            ("1", "d", "sara", 5.0, 0.0, 0),
        ]
    )
    assert bag(research.rater_agreement(spark, data_dir)) == bag(
        [("sara_gait_1", 3, 1, 2.0)]
    )


def test_slopes_require_two_dates_and_rating_lookback_is_60_days(spark, tmp_path):
    totals = [
        ("1", 2020, 0.0),
        ("1", 2024, 8.0),
        ("2", 2024, 1.0),
        ("3", 2020, 0.0),
        ("3", 2024, 40.0),
    ]
    start_times = {"t60": datetime(2024, 3, 1, 23), "t61": datetime(2024, 3, 2)}
    data_dir = write_tables(
        tmp_path,
        data_dictionary=DIAGNOSES,
        disease_categories=CATEGORIES,
        study_forms=[
            make_patient_row("1"),
            make_patient_row("2"),
            make_patient_row("3", is_test=True),
        ],
        rating_scales=[
            make_event_row(
                str(year),
                subject_id,
                visit_date=date(year, 1, 1),
                sara_total=total,
                assessments_performed=[2],
            )
            for subject_id, year, total in totals
        ],
        log_task=[
            (task_id, None, "1", "walk", None, [start_time])
            for task_id, start_time in start_times.items()
        ],
        log_sensor_file=[
            {"log_task_id": task_id, "sensor_file_path": [task_id, task_id, None]}
            for task_id in start_times
        ],
        log_file=[
            (i, None, "/nas/", f"/{i}/", "t60", None, None, False, i < 3)
            for i in (1, 2, 3)
        ],
    )
    assert bag(research.cohort_progression(spark, data_dir)) == bag(
        [("ataxia", 1, 2, 2.0)]
    )
    recordings_df = research.cohort_recordings(spark, data_dir).select(
        "file_path", "archive_dirname", "sara_total"
    )
    assert bag(recordings_df) == bag([("t60", "/2/", 8.0), ("t61", None, None)])


def test_ledger_disk_audit_ignores_open_transfers_and_note_files(spark, tmp_path):
    file_states = [
        ("lost", None, None),
        ("open", False, False),
        ("kept", True, None),
        ("both", True, None),
    ]
    data_dir = write_tables(
        tmp_path,
        log_file=[
            (
                operation_id,
                None,
                None,
                "/nas/f/",
                f"f/{name}",
                None,
                None,
                is_deleted,
                is_finished,
            )
            for operation_id, (name, is_deleted, is_finished) in enumerate(
                [*file_states, ("both", False, None)]
            )
        ],
        disk_files=[
            ("f", "/nas", name, 5, LATER)
            for name in ("kept", "both", "stray", "note.txt")
        ],
    )
    assert bag(archive.ledger_disk_audit(spark, data_dir).drop("dirname")) == bag(
        [
            ("lost", "lost", 1, None),
            ("kept", "not_deleted", 1, 5),
            ("stray", "unlogged", 0, 5),
        ]
    )
