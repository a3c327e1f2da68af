"""Tests for the error bounds of approximate aggregations and the accuracy and reproducibility of models."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from studyloom.plans import models, models_sql
from studyloom.plans.archive import approx_copy_delay
from studyloom.plans.archive_sql import COPY_DELAYS
from studyloom.plans.logs import approx_subjects_per_device
from studyloom.plans.logs_sql import EXACT_DEVICE_USE
from studyloom.plans.research import approx_score_norms
from studyloom.plans.research_sql import QUESTIONNAIRE_TOTALS_BY_AGE
from studyloom.sources.schemas import FORM_KEY, SARA
from tests.support import (
    assert_matches_sql,
    bag,
    make_dataframe,
    to_records,
    run_duckdb,
    write_tables,
)

MODEL_INPUTS = ("rating_scales", "study_forms", "disease_categories", "data_dictionary")


def assert_percentiles(result_df, exact_sql, data_dir, quantiles):
    values_by_group = {
        row[:-1]: np.array(row[-1]) for row in bag(run_duckdb(exact_sql, data_dir))
    }
    actual = {
        row[: -len(quantiles) - 1]: row[-len(quantiles) - 1 :] for row in bag(result_df)
    }
    assert actual.keys() == values_by_group.keys()
    for key, (count, *estimates) in actual.items():
        values = values_by_group[key]
        assert count == len(values)
        for q, estimate in zip(quantiles, estimates):
            assert (
                estimate in values
                and np.mean(values < estimate) <= q + 0.01
                and np.mean(values <= estimate) >= q - 0.01
            )


def test_copy_delay_percentiles(spark, any_study):
    assert_percentiles(
        approx_copy_delay(spark, any_study), COPY_DELAYS, any_study, [0.5, 0.9, 0.99]
    )


def test_score_norm_percentiles(spark, any_study):
    assert_percentiles(
        approx_score_norms(spark, any_study),
        QUESTIONNAIRE_TOTALS_BY_AGE,
        any_study,
        [0.1, 0.5, 0.9],
    )


def test_device_usage_estimates_are_within_tolerance(spark, any_study):
    expected = {
        row[:2]: row[2:] for row in bag(run_duckdb(EXACT_DEVICE_USE, any_study))
    }
    actual = {
        row[:2]: row[2:] for row in bag(approx_subjects_per_device(spark, any_study))
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, *estimates) in actual.items():
        assert row_count == expected[key][0]
        assert estimates == pytest.approx(expected[key][1:], rel=0.05, abs=2)


def test_diagnosis_group_classifier(spark, any_study, study, tmp_path, caplog):
    result_df = models.learn_diagnosis_group(spark, any_study, str(tmp_path))
    assert "has not converged" not in caplog.text
    assert_matches_sql(
        result_df.drop("predicted_group"), models_sql.LABELLED_RATINGS, any_study
    )
    rows = result_df.collect()
    assert {row.predicted_group for row in rows} <= set(models.DIAGNOSIS_GROUPS)
    metrics = spark.read.parquet(f"{tmp_path}/quality").collect()
    assert sum(row.ratings for row in metrics) == sum(row.held_out for row in rows)
    if any_study == study:
        assert np.mean([row.predicted_group == row.actual_group for row in rows]) >= 0.7
        assert (
            np.mean(
                [
                    row.predicted_group == row.actual_group
                    for row in rows
                    if row.held_out
                ]
            )
            >= 0.65
        )
    if not rows:
        assert "no rating to learn" in caplog.text and not (tmp_path / "model").exists()
        return

    ratings_df = spark.read.parquet(f"{any_study}/rating_scales.parquet")
    predictions_df = models.predict_diagnosis_group(
        LogisticRegressionModel.load(f"{tmp_path}/model"), ratings_df
    )
    assert result_df.join(
        predictions_df, [*FORM_KEY, "predicted_group"]
    ).count() == len(rows)


def test_severity_regression(spark, any_study, study, tmp_path):
    result_df = models.learn_severity_from_survey(spark, any_study, str(tmp_path))
    assert_matches_sql(
        result_df.drop("predicted_sara_total"), models_sql.SELF_REPORTS, any_study
    )
    predictions = result_df.toArrow().to_pandas()
    assert np.isfinite(predictions.predicted_sara_total).all()
    if any_study == study:
        labelled = predictions.dropna(subset="sara_total")
        baseline = labelled[~labelled.held_out].sara_total.mean()
        for subset in (labelled, labelled[labelled.held_out]):
            rmse = np.sqrt(
                np.mean((subset.predicted_sara_total - subset.sara_total) ** 2)
            )
            assert rmse <= 0.7 * np.sqrt(np.mean((baseline - subset.sara_total) ** 2))
        assert spark.read.parquet(f"{tmp_path}/quality").where(
            F.col("held_out")
        ).first().error == pytest.approx(rmse)


@pytest.mark.parametrize(
    ("learn", "weights"),
    [
        (
            models.learn_diagnosis_group,
            lambda path: LogisticRegressionModel.load(path).coefficientMatrix,
        ),
        (
            models.learn_severity_from_survey,
            lambda path: LinearRegressionModel.load(path).coefficients,
        ),
    ],
    ids=["diagnosis", "severity"],
)
def test_held_out_subjects_do_not_leak_into_training(
    spark, study, tmp_path, learn, weights
):
    for name in MODEL_INPUTS:
        df = spark.read.parquet(f"{study}/{name}.parquet")
        if "subject_id" in df.columns:
            df = df.where(~F.col("subject_id").rlike(models.HELD_OUT_SUBJECT_PATTERN))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    learn(spark, study, f"{tmp_path}/whole")
    learn(spark, str(tmp_path), f"{tmp_path}/without")
    full_weights, train_weights = (
        weights(f"{tmp_path}/{name}/model").toArray() for name in ("whole", "without")
    )
    assert full_weights == pytest.approx(train_weights, abs=1e-6)


def test_severity_model_uses_all_answers_of_longer_questionnaire(spark, tmp_path):
    keys = [{"subject_id": str(i), "redcap_event_name": "v1"} for i in range(600)]
    responses = np.random.default_rng(1).integers(5, size=(len(keys), 71)).tolist()
    non_test_subject = {"baseline": {"test_subject_boolean": False}}
    forms = [
        key | non_test_subject | {"prom": {"answers": answers}}
        for key, answers in zip(keys, responses)
    ]
    ratings = [
        key | {"sara_total": 10.0 * answers[70]}
        for key, answers in zip(keys, responses)
    ]
    df = models.learn_severity_from_survey(
        spark, write_tables(tmp_path, study_forms=forms, rating_scales=ratings)
    )
    assert df.corr("sara_total", "predicted_sara_total") > 0.95


def test_motor_profile_clustering(spark, any_study, study, tmp_path):
    rows = models.learn_motor_profiles(spark, any_study, str(tmp_path)).collect()
    points_by_key = {
        row[:2]: row[2] for row in bag(run_duckdb(models_sql.SARA_POINTS, any_study))
    }
    assert sorted(row[:2] for row in rows) == sorted(points_by_key)
    if not rows:
        return

    points = np.array([points_by_key[row[:2]] for row in rows])
    profiles = np.array([row.profile for row in rows])
    assert set(profiles) == {1, 2, 3, 4}
    assert len({(*point, profile) for point, profile in zip(points, profiles)}) == len(
        set(points_by_key.values())
    )
    centroids = np.array(
        [points[profiles == profile].mean(axis=0) for profile in (1, 2, 3, 4)]
    )
    assert (np.diff(centroids.sum(axis=1)) >= 0).all()
    assert np.array(sorted(spark.read.parquet(f"{tmp_path}/means").collect()))[
        :, 1:
    ] == pytest.approx(centroids)
    squared_distances = ((points - centroids[profiles - 1]) ** 2).sum(axis=1)
    assert [row.squared_distance for row in rows] == pytest.approx(squared_distances)
    if any_study == study:
        assert (
            squared_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
        )


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_cluster_count_is_preserved_on_skewed_data(spark, distinct):
    rows = [(0,) * 12] * 5_000 + [(n,) + (0,) * 11 for n in range(distinct)]
    profiles = models.fit_severity_profiles(
        make_dataframe(
            spark, ", ".join(f"{item} smallint" for item in SARA.items), rows
        ),
        4,
    )
    assert len(profiles) == min(distinct, 4)


@pytest.mark.parametrize(
    "learn",
    [
        models.learn_diagnosis_group,
        models.learn_severity_from_survey,
        models.learn_motor_profiles,
    ],
)
def test_models_are_independent_of_row_order_and_partitioning(
    spark, study, tmp_path, learn
):
    for name in MODEL_INPUTS:
        table = pq.read_table(f"{study}/{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        for part, indices in enumerate(
            np.array_split(np.random.default_rng(1).permutation(len(table)), 5)
        ):
            pq.write_table(
                table.take(indices), tmp_path / f"{name}.parquet" / f"{part}.parquet"
            )

    def train_and_collect(data_dir):
        return {tuple(row.values()) for row in to_records(learn(spark, data_dir))}

    assert train_and_collect(str(tmp_path)) == train_and_collect(study)
