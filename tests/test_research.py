"""Test views, the wide table and cohorts. All subjects in these tests are synthetic."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from studyloom.plans import research_sql, views_sql
from studyloom.plans.refresh import assemble_study_forms
from studyloom.plans.research import clinical_wide, cohort_condition
from studyloom.plans.views import (
    demographic_clean,
    export_sorted_views,
    export_view,
    views_rebuild,
    visit_context,
)
from studyloom.sources.schemas import DISEASE_CATEGORIES, FORM_KEY
from tests.support import (
    assert_matches_sql,
    bag,
    make_dataframe,
    to_records,
    settings,
    stopped_before_commit,
    write_tables,
)


@pytest.mark.parametrize(
    ("stored_id", "remote_id"), [("12.0", "12"), ("389", "389"), ("7", "7")]
)
def test_visit_context_returns_one_row_per_visit_with_nearest_forms(
    spark, tmp_path, stored_id, remote_id
):
    visit_date = date(2021, 2, 28)
    two_days_after = {"end_time": datetime(2021, 3, 2), "handedness": 2}
    two_days_before = {"end_time": datetime(2021, 2, 26, 23), "handedness": 1}
    diagnosis = {
        "date_enrolled": date(2020, 12, 29),
        "primary_diagnosis": [23, 0],
        "other_ataxia": "Own",
    }
    rating = {
        "end_time": datetime(2020, 12, 30),
        "bars_finger_nose_left": 15,
        "bars_finger_nose_right": 99,
    }

    def make_event(name, **forms):
        return {"subject_id": "7", "redcap_event_name": name} | forms

    def make_field(name, choices):
        return (
            name,
            "main",
            datetime(2020, 1, 1),
            1,
            "form",
            None,
            "radio",
            None,
            choices,
        )

    data_dir = write_tables(
        tmp_path,
        data_dictionary=[
            make_field("handedness", "1, Right | 2, Left"),
            make_field("primary_diagnosis", "0, Control"),
        ],
        subjects=[
            {
                "subject_id": "7",
                "date_of_birth_subject": date(2000, 2, 29),
                "gender_at_birth": "2.0",
            }
        ],
        log_session=[
            (5, "7", visit_date),
            (4, "7", visit_date),
            (6, "7", date(2021, 3, 1)),
            (7, "unknown", visit_date),
        ],
        study_forms=[
            make_event(
                "a",
                consent={},
                baseline={"adult_remote_id": stored_id},
                clinical={"date_enrolled": None},
            ),
            make_event(
                "b",
                consent={},
                visit={"visit_date": visit_date},
                demographic=two_days_after,
            ),
            make_event(
                "c", visit={"visit_date": visit_date}, demographic=two_days_before
            ),
            make_event("d", clinical=diagnosis),
        ],
        rating_scales=[make_event("b", **rating)],
    )
    (row,) = to_records(visit_context(spark, data_dir))
    assert {name: value for name, value in row.items() if value is not None} == {
        "subject_id": "7",
        "log_session_id": 4,
        "visit_date": visit_date,
        "test_subject_boolean": True,
        "demographic_date": date(2021, 3, 2),
        "demographic_offset_days": -2,
        "recent_demographic": True,
        "clinical_date": date(2020, 12, 29),
        "clinical_offset_days": 61,
        "recent_clinical": False,
        "scales_date": date(2020, 12, 30),
        "scales_offset_days": 60,
        "recent_scales": True,
        "recent_prom": False,
        "age": 20,
        "gender_at_birth": "Female",
        "handedness": "Left",
        "diagnosis_ids": [23, 0],
        "diagnoses": ["Own", "Control"],
        "is_control": True,
        "remote_id": remote_id,
        "bars_dominant_arm": 1.5,
        "bars_finger_nose_left": 1.5,
    }


def test_study_forms_round_trip_through_per_form_tables(spark, awkward_study, blank):
    forms_df = spark.read.parquet(f"{awkward_study}/study_forms.parquet")
    form_names = forms_df.columns[2:]
    for name in form_names:
        blank.write(
            f"rc_{name}",
            forms_df.where(F.col(name).isNotNull()).select(*FORM_KEY, f"{name}.*"),
        )
    blank.run(assemble_study_forms, {name: f"rc_{name}" for name in form_names})
    assert bag(blank.read("study_forms")) == bag(
        forms_df.dropna("all", subset=form_names)
    )

    blank.write("rc_visit", blank.read("rc_visit").drop("complete"))
    blank.run(assemble_study_forms, {"visit": "rc_visit"})
    updated_df = blank.read("study_forms")
    assert updated_df.dtypes == forms_df.dtypes
    assert updated_df.where(F.col("visit.complete").isNotNull()).isEmpty()
    assert bag(updated_df.drop("visit")) == bag(
        forms_df.dropna("all", subset=form_names).drop("visit")
    )
    with pytest.raises(ValueError, match="none of the columns"):
        blank.run(assemble_study_forms, {"prom": "rc_visit"})


def test_row_positions_are_consecutive_across_exported_files(
    spark, awkward_study, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index_df = export_sorted_views(
            spark, awkward_study, str(tmp_path), ["visit_dates_clean"]
        )
    assert len(list(tmp_path.glob("visit_dates_clean_export/*/*.parquet"))) > 1
    expected_sql = (
        f"FROM ({views_sql.EXPORT_SORTED_VIEWS}) WHERE view_name = 'visit_dates_clean'"
    )
    assert_matches_sql(index_df, expected_sql, awkward_study)


def test_demographic_clean_can_exclude_anonymous_rows(spark, awkward_study):
    all_df, identified_df = (
        demographic_clean(spark, awkward_study, keep_anonymous)
        for keep_anonymous in (True, False)
    )
    assert bag(identified_df) == bag(all_df.dropna(subset="subject_id")) != bag(all_df)


def test_exported_view_is_sorted_numerically_by_subject_id(
    spark, awkward_study, tmp_path
):
    export_view(spark, awkward_study, str(tmp_path), "demographic_clean")
    subject_ids = (
        pq.read_table(tmp_path / "demographic_clean")["subject_id"]
        .drop_null()
        .to_pylist()
    )
    numeric_ids = [
        int(subject_id) for subject_id in subject_ids if subject_id.isdigit()
    ]
    assert numeric_ids and numeric_ids == sorted(numeric_ids)


def test_views_rebuild_restores_dropped_and_stale_views(spark, awkward_study, blank):
    shutil.copytree(awkward_study, blank.data_dir)
    views_rebuild(spark, blank.data_dir)
    assert (
        spark.sql(
            "SELECT * FROM scale_sara JOIN longitudinal_summary USING (subject_id)"
        ).count()
        > 0
    )

    spark.catalog.dropTempView("clinical_clean")
    blank.write("rating_scales", blank.read("rating_scales").limit(0))
    views_rebuild(spark, blank.data_dir)
    assert (
        spark.table("scale_sara").isEmpty()
        and not spark.table("clinical_clean").isEmpty()
    )


def test_wide_table_is_atomically_overwritten_with_selected_assessments(
    trial, small_study
):
    trial.run(clinical_wide, target="wide")
    assert_matches_sql(
        trial.read("wide_missing_forms"), research_sql.MISSING_FORMS_REPORT, small_study
    )
    with stopped_before_commit("wide"):
        trial.run(clinical_wide, [], "wide")
    assert_matches_sql(trial.read("wide"), research_sql.CLINICAL_WIDE, small_study)

    speech_df = trial.run(clinical_wide, ["speech"], "wide")
    assert speech_df.columns[-4:] == [
        "latest_diagnosis",
        "speech_gap_days",
        "speech_total",
        "speech_answers",
    ]
    assert_matches_sql(
        speech_df,
        f"SELECT {', '.join(speech_df.columns)} FROM ({research_sql.CLINICAL_WIDE})",
        small_study,
    )
    with pytest.raises(ValueError, match="assessments"):
        trial.run(clinical_wide, ["sleep"])


@pytest.mark.parametrize(
    ("wishes", "diseases"),
    [
        ({}, ""),
        ({"subgroups": ["x", "y", "x"]}, "a"),
        ({"subgroups": ["x", "y"], "subgroup_rule": "or"}, "ab"),
        ({"phenotypes": ["gait"]}, "bc"),
        ({"subgroups": ["x"], "phenotypes": ["gait"]}, "b"),
        ({"subgroups": ["x"], "short_names": ["C"]}, "c"),
    ],
)
def test_cohort_condition_selects_matching_diseases(spark, wishes, diseases):
    categories = [
        ("a", "A", ["x", "y"], None),
        ("b", None, ["x", None, "x"], ["gait"]),
        ("c", "C", None, [None, "gait"]),
    ]
    matched_df = make_dataframe(spark, DISEASE_CATEGORIES, categories).where(
        cohort_condition({"name": "trial", **wishes})
    )
    assert sorted(row.disease for row in matched_df.collect()) == list(diseases)


def test_cohort_condition_rejects_unsupported_operator():
    with pytest.raises(ValueError, match="xor"):
        cohort_condition({"name": "trial", "subgroups": ["x"], "phenotype_rule": "xor"})
