"""Spark MLlib models trained on ratings and questionnaires.

Each job writes its model, predictions and evaluation metrics to a new `model_dir`. Subjects whose ID ends in 0 or 5
are held out of training with all their visits, so that models are evaluated on unseen subjects.
"""

import logging
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.plans.research import get_subject_diseases
from studyloom.plans.surveys import HALF_STEP, HALF_STEP_CODE
from studyloom.sources.folders import (
    ensure_checkpoint_dir,
    create_scratch_dir,
    table_paths,
)
from studyloom.sources.schemas import (
    ALL_ITEMS,
    DATA_DICTIONARY,
    DISEASE_CATEGORIES,
    FORM_KEY,
    MAX_VALID_SCORE,
    RATING_SCALES,
    SARA,
    STUDY_FORMS,
)

log = logging.getLogger(__name__)

HELD_OUT_SUBJECT_PATTERN = r"[05]\z"

DIAGNOSIS_GROUPS = ["ataxia", "control", "parkinsonian"]

MAX_ANSWER_VALUE = 4

# Training normally converges well before this limit. A warning is logged if the classifier reaches it.
MAX_ITERATIONS = 1_000

# Ridge penalty as an equivalent row count: it stabilizes the fit on small datasets and is negligible on large ones.
RIDGE_ROWS = 100

POINTS_PER_TASK = 250_000

Point = Sequence[float]


def _rating_features() -> Column:
    """Build a vector of item scores (0 if missing), then is-rated flags that distinguish missing from normal scores."""
    items = F.array(*ALL_ITEMS)
    scores = F.transform(
        items, lambda item: F.when(item <= MAX_VALID_SCORE, item).otherwise(0.0)
    )
    is_rated = F.transform(
        items, lambda item: F.when(item <= MAX_VALID_SCORE, 1.0).otherwise(0.0)
    )
    return array_to_vector(F.concat(scores, is_rated))


def predict_diagnosis_group(
    model: LogisticRegressionModel, ratings: DataFrame
) -> DataFrame:
    """Add `predicted_group` to rows with the 96 rating items. Load a saved model with `LogisticRegressionModel.load`."""
    predicted_group = F.lit(DIAGNOSIS_GROUPS)[F.col("prediction").cast("int")]
    scored = model.transform(ratings.withColumn("features", _rating_features()))
    return scored.select(*ratings.columns, predicted_group.alias("predicted_group"))


def learn_diagnosis_group(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a classifier that predicts control, ataxia or parkinsonism from the rating items.

    Returns each rating with its actual and predicted group; a mismatch suggests the diagnosis should be reviewed.
    `quality` holds the confusion matrix for the held-out ratings. If the training set is empty, no model is saved and
    every prediction defaults to the first group.
    """
    ensure_checkpoint_dir(spark)
    model_dir = model_dir or create_scratch_dir(spark)
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    categories = spark.read.schema(DISEASE_CATEGORIES).parquet(
        *table_paths(spark, "disease_categories", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )

    single_group_subjects = (
        get_subject_diseases(forms, categories, dictionary)
        .select("subject_id", F.explode("subgroups").alias("subgroup"))
        .where(F.col("subgroup").isin(DIAGNOSIS_GROUPS))
        .groupBy("subject_id")
        .agg(
            F.when(F.min("subgroup") == F.max("subgroup"), F.min("subgroup")).alias(
                "actual_group"
            )
        )
        .where(F.col("actual_group").isNotNull())
    )
    # Ratings are small on disk but expensive to train on, so repartition the examples across all cores.
    is_held_out = F.col("subject_id").rlike(HELD_OUT_SUBJECT_PATTERN)
    examples = (
        ratings.where(F.least(*ALL_ITEMS) <= MAX_VALID_SCORE)
        .join(single_group_subjects.hint("rebalance"), "subject_id")
        .repartition(spark.sparkContext.defaultParallelism, *FORM_KEY)
        .select(
            *FORM_KEY,
            is_held_out.alias("held_out"),
            "actual_group",
            _rating_features().alias("features"),
        )
        .checkpoint()
    )

    # The label metadata declares every class, including those with no subjects in the study yet.
    label = (F.array_position(F.lit(DIAGNOSIS_GROUPS), F.col("actual_group")) - 1).cast(
        "double"
    )
    nominal_label = label.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "vals": DIAGNOSIS_GROUPS}}
    )
    training = examples.where(~F.col("held_out")).select(nominal_label, "features")
    if training.isEmpty():
        log.warning("there is no rating to learn the diagnosis groups from")
        scored = examples.withColumn("predicted_group", F.lit(DIAGNOSIS_GROUPS[0]))
    else:
        model = LogisticRegression(
            family="multinomial", regParam=0.1, maxIter=MAX_ITERATIONS, tol=1e-4
        ).fit(training)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            log.warning(
                "the diagnosis model has not converged after %d iterations",
                MAX_ITERATIONS,
            )
        model.save(f"{model_dir}/model")
        scored = model.transform(examples).withColumn(
            "predicted_group", F.lit(DIAGNOSIS_GROUPS)[F.col("prediction").cast("int")]
        )

    scored.select(
        *FORM_KEY, "held_out", "actual_group", "predicted_group"
    ).write.parquet(f"{model_dir}/predictions")
    predictions = spark.read.parquet(f"{model_dir}/predictions")
    confusion = predictions.where(F.col("held_out")).groupBy(
        "actual_group", "predicted_group"
    )
    confusion.agg(F.count("*").alias("ratings")).write.parquet(f"{model_dir}/quality")
    return predictions


def _with_answer_features(reports: DataFrame, num_questions: int) -> DataFrame:
    """Add a feature vector of each question's answer, the mean answer and a flag for reports with no valid answers.

    Missing answers are imputed with the mean of the patient's other answers, as is standard for such questionnaires.
    Answers to questions not seen in training still contribute through the mean.
    """

    def to_score(answer: Column) -> Column:
        return F.when(answer == int(HALF_STEP_CODE), float(HALF_STEP)).when(
            answer.between(0, MAX_ANSWER_VALUE), answer
        )

    valid_scores = F.array_compact("points")
    mean = F.col("mean_answer")
    indices = F.sequence(F.lit(0), F.lit(num_questions - 1))
    imputed_scores = F.transform(
        indices, lambda index: F.coalesce(F.get("points", index), mean, F.lit(0.0))
    )
    summary_features = F.array(
        F.coalesce(mean, F.lit(0.0)), mean.isNull().cast("double")
    )
    return (
        reports.withColumn("points", F.transform("answers", to_score))
        .withColumn(
            "mean_answer",
            F.try_divide(
                F.aggregate(valid_scores, F.lit(0.0), lambda acc, x: acc + x),
                F.size(valid_scores),
            ),
        )
        .withColumn(
            "features", array_to_vector(F.concat(imputed_scores, summary_features))
        )
    )


def predict_severity(model: LinearRegressionModel, reports: DataFrame) -> DataFrame:
    """Add `predicted_sara_total` to rows with `answers`. Load a saved model with `LinearRegressionModel.load`.

    The prediction is rounded because its last digits depend on the floating-point summation order during training.
    """
    scored = model.transform(_with_answer_features(reports, model.numFeatures - 2))
    return scored.select(
        *reports.columns, F.round("prediction", 3).alias("predicted_sara_total")
    )


def learn_severity_from_survey(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a regression that predicts the clinician's ataxia score from self-reported answers, for unrated visits.

    Returns a prediction for every self-report. `quality` holds the RMSE for the training and held-out subjects, along
    with the standard deviation of their totals, which is the RMSE of the best constant baseline.
    """
    ensure_checkpoint_dir(spark)
    model_dir = model_dir or create_scratch_dir(spark)
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )

    non_test_subjects = (
        forms.where(~F.col("baseline.test_subject_boolean"))
        .select("subject_id")
        .distinct()
    )
    reports = (
        forms.where(F.col("prom.answers").isNotNull())
        .select(
            *FORM_KEY,
            F.col("subject_id").rlike(HELD_OUT_SUBJECT_PATTERN).alias("held_out"),
            "prom.answers",
        )
        .join(non_test_subjects.hint("rebalance"), "subject_id", "left_semi")
        .join(ratings.select(*FORM_KEY, "sara_total"), FORM_KEY, "left")
        .repartition(spark.sparkContext.defaultParallelism, *FORM_KEY)
        .checkpoint()
    )

    sara_total = F.col("sara_total")
    training = reports.where(~F.col("held_out") & sara_total.isNotNull())
    summary = training.agg(
        F.count("*"),
        F.avg(sara_total),
        F.stddev_pop(sara_total),
        F.max(F.size("answers")),
    )
    count, mean, stddev, num_questions = summary.first()
    if not stddev:
        # The training set is empty or its labels are constant. Fit on one empty report to get a constant model.
        empty_answers = F.array().cast("array<smallint>").alias("answers")
        training = spark.range(1).select(
            empty_answers, F.lit(mean or 0.0).alias("sara_total")
        )
    reg_param = stddev * RIDGE_ROWS / count if stddev else 0.0
    regression = LinearRegression(
        labelCol="sara_total", solver="normal", regParam=reg_param
    )
    model = regression.fit(_with_answer_features(training, num_questions or 1))
    model.save(f"{model_dir}/model")

    predict_severity(model, reports).drop("answers").write.parquet(
        f"{model_dir}/predictions"
    )
    predictions = spark.read.parquet(f"{model_dir}/predictions")
    rmse = F.sqrt(F.avg((F.col("predicted_sara_total") - sara_total) ** 2))
    metrics = (
        predictions.where(sara_total.isNotNull())
        .groupBy("held_out")
        .agg(
            F.count("*").alias("reports"),
            rmse.alias("error"),
            F.stddev_pop(sara_total).alias("spread"),
        )
    )
    metrics.write.parquet(f"{model_dir}/quality")
    return predictions


def _squared_distances(centroids: Sequence[Point]) -> Column:
    """Return an array of squared Euclidean distances from a row's SARA items to each centroid."""
    items = [F.col(item) for item in SARA.items]
    return F.array(
        *(
            sum((item - float(coord)) ** 2 for item, coord in zip(items, centroid))
            for centroid in centroids
        )
    )


def fit_severity_profiles(
    ratings: DataFrame, profiles: int
) -> list[tuple[Point, Point]]:
    """Cluster complete SARA ratings and return each cluster's centroid and mean, from mildest to most severe.

    Runs k-means on the distinct points, weighted by frequency. Points are partitioned and sorted by value, so the
    seeded initialization does not depend on input order or partitioning. If a cluster ends up empty, the point
    farthest from its nearest centroid is added as a new centroid.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    points = ratings.groupBy(*SARA.items).agg(F.count("*").alias("weight")).checkpoint()
    num_points = points.count()
    if num_points <= profiles:
        centroids = sorted(
            (tuple(row) for row in points.drop("weight").collect()),
            key=lambda point: (sum(point), point),
        )
        return list(zip(centroids, centroids))

    sorted_points = points.repartition(
        math.ceil(num_points / POINTS_PER_TASK), *SARA.items
    ).sortWithinPartitions(*SARA.items)
    k_means = KMeans(
        k=profiles,
        initSteps=profiles + 1,
        seed=1,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
    )
    centroids = k_means.fit(
        sorted_points.withColumn("features", array_to_vector(F.array(*SARA.items)))
    ).clusterCenters()

    weight = F.col("weight")
    while True:
        with_distances = points.withColumn("distances", _squared_distances(centroids))
        clusters = with_distances.groupBy(
            F.array_position("distances", F.array_min("distances")) - 1
        )
        means = clusters.agg(
            F.array(
                *(F.sum(weight * F.col(item)) / F.sum(weight) for item in SARA.items)
            )
        ).collect()
        if len(means) == profiles:
            return sorted(
                ((centroids[index], mean) for index, mean in means),
                key=lambda pair: (sum(pair[1]), pair[1]),
            )
        farthest = F.max(
            F.struct(F.array_min("distances"), F.array(*SARA.items).alias("point"))
        )
        centroids.append(with_distances.agg(farthest["point"]).first()[0])


def learn_motor_profiles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, profiles: int = 4
) -> DataFrame:
    """Cluster the complete SARA assessments into motor profiles, numbered from mild to severe.

    Returns each rating's profile and its squared distance to that profile's mean. The means are written to `means`.
    """
    model_dir = model_dir or create_scratch_dir(spark)
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )

    non_test_subjects = (
        forms.where(~F.col("baseline.test_subject_boolean"))
        .select("subject_id")
        .distinct()
    )
    complete_ratings = (
        ratings.where(
            F.array_contains("assessments_performed", SARA.code)
            & (F.greatest(*SARA.items) <= MAX_VALID_SCORE)
        )
        .select(*FORM_KEY, *SARA.items)
        .dropna()
        .join(non_test_subjects.hint("rebalance"), "subject_id", "left_semi")
    )
    clusters = fit_severity_profiles(complete_ratings, profiles)
    if not clusters:
        return complete_ratings.select(
            *FORM_KEY, F.lit(1).alias("profile"), F.lit(0.0).alias("squared_distance")
        )
    centroids, means = zip(*clusters)

    columns = {
        item: pa.array(values, pa.float64())
        for item, values in zip(SARA.items, zip(*means))
    }
    means_table = pa.table(
        {"profile": pa.array(range(1, len(means) + 1), pa.int32()), **columns}
    )
    spark.createDataFrame(means_table).write.parquet(f"{model_dir}/means")

    profile = F.array_position("distances", F.array_min("distances")).cast("int")
    squared_distance = F.element_at(_squared_distances(means), profile)
    return complete_ratings.withColumn(
        "distances", _squared_distances(centroids)
    ).select(
        *FORM_KEY, profile.alias("profile"), squared_distance.alias("squared_distance")
    )
