"""Text quality filters that adapt to each language and source, using only built-in Spark functions.

Two fixed rules reject texts that are too short or too repetitive. The remaining texts are summarised by a few features
and rejected if they are outliers for their language and source. Low-quality texts would inflate the sample covariance
and mask themselves, so location and scatter come from the minimum covariance determinant (MCD) estimator, computed
with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) and then reweighted.

The texts are read once and never shuffled. Every later step partially aggregates the features before its shuffle, so
large groups are spread over all tasks. The estimates stay in a DataFrame, so the number of groups is unbounded.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.operators.row_changes import quoted
from studyloom.sources.folders import staged

WORD = r"[^\x20\x09-\x0D]+"
CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": "[A-Z]",
    "n_digits": "[0-9]",
}
REPEAT_WINDOW = 8

# Minimum standard deviation of each transformed feature. Most clean texts have no symbols, digits or repeats, so
# without this floor a single occurrence would give an infinite distance.
LEAST_SPREADS = {
    "word_length": 0.06,
    "symbols": 0.04,
    "capitals": 0.05,
    "digits": 0.08,
    "duplicate_lines": 0.16,
    "repeated_words": 0.12,
}

# Squared distances are ranked in log-scale histogram bins with a relative width of about 0.25%.
BINS_PER_DOUBLING = 256
REWEIGHTING_LEVEL = 0.975
STARTS = 3

# Broadcast the estimates if they hold at most this many values (eight bytes each).
BROADCAST_NUMBERS = 2_000_000


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every array element."""
    return F.transform(F.array(value), func)[0]


def repeated_word_count(words: Column, ngram_size: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by n-grams that occur more than once, including their first occurrence."""

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == F.get(ngrams, i - 1)["text"]) | (
                ngram["text"] == F.get(ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_repeated_words(texts: Column) -> Column:
        """Sort the n-grams to find duplicates. Most texts have none, so run a cheaper hash-based check first."""
        ngrams = F.sort_array(
            F.transform(
                texts,
                lambda text, start: F.struct(text.alias("text"), start.alias("start")),
            )
        )
        return F.when(
            F.size(F.array_distinct(texts)) < F.size(texts),
            evaluate_once(
                evaluate_once(ngrams, find_duplicate_starts), count_covered_words
            ),
        )

    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)
    texts = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(ngram_size))
        ),
    )
    return F.coalesce(
        F.when(F.size(words) > ngram_size, evaluate_once(texts, count_repeated_words)),
        F.lit(0),
    )


def compute_text_counts(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return `passthrough_cols` plus word, character and line counts for each full `text` (all zero if it is null).

    Words are split on ASCII whitespace, and `word_chars` counts the code points in words. Lines are split on line
    feeds and counted only if they contain a word; `n_dup_lines` counts lines that duplicate an earlier one.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    letters = F.col("letters")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(letters),
        **{
            name: F.regexp_count(letters, F.lit(pattern))
            for name, pattern in CHARACTER_CLASSES.items()
        },
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_word_count(words),
    }
    return (
        docs.select(
            F.struct(*passthrough_cols).alias("kept"),
            F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        )
        .withColumn("letters", F.concat_ws("", words))
        .select(
            "kept.*",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def variance_stabilized_statistics() -> dict[str, Column]:
    """Derive features from the text counts with variance-stabilising transforms (log and arcsine square root)."""

    def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / F.greatest(denominator, F.lit(1))))

    return {
        "word_length": F.log(
            F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))
        ),
        "symbols": arcsine_sqrt_ratio("n_symbols", "word_chars"),
        "capitals": arcsine_sqrt_ratio("n_capitals", "word_chars"),
        "digits": arcsine_sqrt_ratio("n_digits", "word_chars"),
        "duplicate_lines": arcsine_sqrt_ratio("n_dup_lines", "n_lines"),
        "repeated_words": arcsine_sqrt_ratio("n_repeat_words", "n_words"),
    }


def chi_square_cdf(x: float, dof: int) -> float:
    """Return the chi-square CDF at `x` for `dof` degrees of freedom, using the incomplete gamma function series."""
    powers = (dof / 2 + term for term in range(100 + 2 * int(x)))
    return sum(
        math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(level: float, dof: int) -> float:
    """Return the chi-square quantile at probability `level` for `dof` degrees of freedom, using bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < level else (low, middle)
        )
    return high


def mcd_consistency_factor(level: float, dof: int) -> float:
    """Return the factor that corrects the covariance of a normal sample trimmed to its central fraction `level`."""
    return level / chi_square_cdf(chi_square_quantile(level, dof), dof + 2)


def invert_matrix(matrix: Column, size: int) -> Column:
    """Return the `precision` (inverse) and `log_det` of a positive definite matrix.

    Uses in-place Gauss-Jordan elimination on a flat row-major array. The determinant is the product of the pivots.
    """

    def eliminate(state: Column, pivot_idx: Column) -> Column:
        entries = state["precision"]
        pivot = entries[pivot_idx * size + pivot_idx]

        def update_entry(entry: Column, idx: Column) -> Column:
            row = F.floor(idx / size).cast("int")
            column = idx % size
            return (
                F.when((row == pivot_idx) & (column == pivot_idx), 1 / pivot)
                .when(row == pivot_idx, entry / pivot)
                .when(column == pivot_idx, -entry / pivot)
                .otherwise(
                    entry
                    - entries[row * size + pivot_idx]
                    * entries[pivot_idx * size + column]
                    / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(matrix, F.lit(0.0)).cast(
        "struct<precision array<double>, log_det double>"
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), initial_state, eliminate)


class RobustCovariance:
    """Minimum covariance determinant (MCD) estimator, fitted separately for each `group` of a DataFrame of points.

    The keys of `min_stddevs` name the feature columns. Its squared values are added to the diagonal of every
    covariance, as in the regularised estimator of Boudt et al. (2020), so groups with identical points or with fewer
    points than features still get an estimate. `points` is scanned several times and should be materialised.
    """

    def __init__(self, points: DataFrame, min_stddevs: Mapping[str, float]):
        if not min_stddevs or min(min_stddevs.values()) <= 0:
            raise ValueError("every coordinate needs a positive least spread")
        self.points, self.size = points, len(min_stddevs)
        features = list(map(F.col, min_stddevs))
        stddevs = list(min_stddevs.values())
        size = self.size
        pairs = list(combinations_with_replacement(range(size), 2))
        cells = list(product(range(size), repeat=2))
        centre, weight = F.col("centre"), F.col("weight")

        self.offsets = [feature - centre[i] for i, feature in enumerate(features)]
        self.squared_distance = sum(
            F.col("precision")[i * size + j]
            * self.offsets[i]
            * self.offsets[j]
            * (1 + (i != j))
            for i, j in pairs
        )
        self.moments = [
            F.array(
                *(F.sum(weight * feature) / F.sum(weight) for feature in features)
            ).alias("centre"),
            F.array(
                *(F.sum(weight * features[i] * features[j]) for i, j in pairs)
            ).alias("products"),
            F.sum(weight).alias("weight"),
        ]

        def covariance_entry(pair_idx: Column, cell_idx: Column) -> Column:
            ridge = F.lit([stddevs[i] ** 2 * (i == j) for i, j in cells])
            mean_product = (
                centre[F.floor(cell_idx / size).cast("int")] * centre[cell_idx % size]
            )
            return (
                F.col("factor") * (F.col("products")[pair_idx] / weight - mean_product)
                + ridge[cell_idx]
            )

        cell_to_pair = F.lit([pairs.index((min(cell), max(cell))) for cell in cells])
        self.inverse = F.inline(
            F.array(invert_matrix(F.transform(cell_to_pair, covariance_entry), size))
        )

        # Round each feature to a tenth of its minimum stddev: with few distinct values, the median uses little memory.
        medians = [
            F.median(F.rint(10 * feature / stddev)) * stddev / 10
            for feature, stddev in zip(features, stddevs)
        ]
        diagonal = F.lit([(i == j) / stddevs[i] ** 2 for i, j in cells])
        by_group = points.groupBy("group", F.lit("medians").alias("start"))
        self.medians = staged(
            by_group.agg(F.array(*medians).alias("centre"), diagonal.alias("precision"))
        )
        self.is_small = (
            STARTS * self.medians.count() * (size + 2) ** 2 <= BROADCAST_NUMBERS
        )

    def measured(
        self, points: DataFrame, estimates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join each point to every estimate for its group and add its Mahalanobis `squared_distance`.

        Estimates too large to broadcast use a shuffle join, where adaptive query execution splits skewed groups.
        """
        hinted_estimates = (
            F.broadcast(estimates) if self.is_small else estimates.hint("rebalance")
        )
        return points.join(hinted_estimates, "group", how).withColumn(
            "squared_distance", self.squared_distance
        )

    def estimated(self, weighted_points: DataFrame, factor: float = 1.0) -> DataFrame:
        """Estimate `centre`, `precision` and `log_det` per `group` and `start` from points with a `weight`."""
        moments = weighted_points.groupBy("group", "start").agg(
            *self.moments, F.lit(factor).alias("factor")
        )
        return moments.select("group", "start", "centre", self.inverse)

    def nearest_half(self, estimates: DataFrame) -> DataFrame:
        """Assign a `weight` to the (rows + features + 1) / 2 points nearest to each estimate; the rest get null.

        A histogram of the distances locates the cutoff bin without sorting the group. Points in that bin split the
        remaining weight equally, so ties are treated alike.
        """
        bin_count = F.col("count")
        bin_id = F.col("bin")
        last_bin = F.col("last_bin")
        bin_expr = F.floor(
            BINS_PER_DOUBLING * F.log2(F.greatest("squared_distance", F.lit(1e-6)))
        )
        window = Window.partitionBy("group", "start")
        subset_size = F.least(
            F.floor((F.sum(bin_count).over(window) + self.size + 1) / 2),
            F.sum(bin_count).over(window),
        )
        cutoffs = (
            self.measured(self.points, estimates)
            .groupBy("group", "start", bin_expr.alias("bin"))
            .count()
            .withColumn(
                "free",
                subset_size
                - (F.sum(bin_count).over(window.orderBy(bin_id)) - bin_count),
            )
            .where(F.col("free").between(1, bin_count))
            .select(
                "group",
                "start",
                bin_id.alias("last_bin"),
                (F.col("free") / bin_count).alias("last_weight"),
            )
        )
        return (
            self.measured(self.points, estimates.join(cutoffs, ["group", "start"]))
            .withColumn("bin", bin_expr)
            .withColumn(
                "weight",
                F.when(bin_id < last_bin, 1.0).when(
                    bin_id == last_bin, F.col("last_weight")
                ),
            )
        )

    def first_estimates(self) -> DataFrame:
        """Return three deterministic initial estimates per group: medians, sample moments and spatial signs.

        Spatial signs weight a point by its inverse squared distance from the medians, so only its direction matters.
        """
        median_distances = self.measured(self.points, self.medians)
        sign_weight = 1 / (1 + F.col("squared_distance"))
        weights = F.create_map(
            F.lit("moments"), F.lit(1.0), F.lit("signs"), sign_weight
        )
        estimates = self.estimated(
            median_distances.drop("start").select(
                "*", F.explode(weights).alias("start", "weight")
            )
        )
        return estimates.drop("log_det").unionByName(self.medians)

    def concentrate(self, tolerance: float) -> DataFrame:
        """Run C-steps from every initial estimate and return the estimate with the lowest determinant per group.

        A C-step refits an estimate on the nearest half of the points, which never increases the determinant. An
        estimate has converged once a step lowers its `log_det` by less than `tolerance`.
        """
        log_det = F.col("log_det")
        active = candidates = staged(
            self.first_estimates().withColumn("log_det", F.lit(math.inf))
        )
        while not active.isEmpty():
            previous = active.select("group", "start", log_det.alias("before"))
            updated = staged(
                self.estimated(self.nearest_half(active)).join(
                    previous, ["group", "start"]
                )
            )
            candidates = candidates.unionByName(updated.drop("before"))
            active = updated.where(log_det < F.col("before") - tolerance).drop("before")
        best = F.min_by(
            F.struct(*candidates.columns), F.struct(F.round(log_det, 9), "start")
        )
        return staged(
            candidates.groupBy("group").agg(best.alias("best")).select("best.*")
        )

    def fit(self, tolerance: float = 0.01) -> DataFrame:
        """Return the reweighted estimate for each group, refitted on the inliers of its raw MCD estimate."""
        raw = self.estimated(
            self.nearest_half(self.concentrate(tolerance)),
            mcd_consistency_factor(0.5, self.size),
        )
        is_inlier = F.col("squared_distance") <= chi_square_quantile(
            REWEIGHTING_LEVEL, self.size
        )
        reweighted = self.measured(self.points, staged(raw)).withColumn(
            "weight", is_inlier.cast("double")
        )
        return staged(
            self.estimated(
                reweighted, mcd_consistency_factor(REWEIGHTING_LEVEL, self.size)
            )
        )


def evaluate_quality_rules(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 20,
    max_repeat_percent: int = 30,
    level: float = 0.9999,
    min_stddevs: Mapping[str, float] = LEAST_SPREADS,
) -> DataFrame:
    """Return one row per input row with its `doc_id`, text counts and `kept` flag.

    `base_failed` flags texts with fewer than `min_words` words or with over `max_repeat_percent` of their words in
    repeated n-grams. The remaining texts are grouped by `group_cols` to fit one estimate per group, and each gets its
    Mahalanobis `distance` from that estimate. A text is rejected if its squared distance exceeds the chi-square
    quantile at `level`. `reason` names the failed rule, or the feature that contributes most to the distance.

    Null texts have no words, long texts are not truncated, and null is a valid group key. Duplicate rows are counted
    each time, and identical texts in a group get the same result. Groups too small for outlier detection keep every
    text that passes the fixed rules. Empty input returns no rows, and extra columns are ignored regardless of name.
    """
    group_key = F.to_json(F.struct(*map(quoted, group_cols))).alias("group")
    is_short = F.col("n_words") < min_words
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    counts_df = staged(compute_text_counts(docs, "doc_id", group_key))
    features_df = counts_df.withColumns(
        variance_stabilized_statistics() | {"base_failed": is_short | is_repetitive}
    )

    base_failed = F.col("base_failed")
    feature_names = list(min_stddevs)
    size = len(min_stddevs)
    estimator = RobustCovariance(
        features_df.where(~base_failed).select("group", *feature_names), min_stddevs
    )
    is_outlier = F.col("squared_distance") > chi_square_quantile(level, size)
    offsets = estimator.offsets
    weighted_offsets = (
        sum(F.col("precision")[i * size + j] * offsets[j] for j in range(size))
        for i in range(size)
    )
    contributions = [
        F.struct(offset * weighted, F.lit(name).alias("name"))
        for name, offset, weighted in zip(feature_names, offsets, weighted_offsets)
    ]
    reason = (
        F.when(is_short, "too_few_words")
        .when(is_repetitive, "too_repetitive")
        .when(is_outlier, F.array_max(F.array(*contributions))["name"])
    )
    return estimator.measured(features_df, estimator.fit(), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed,
        (~base_failed & ~is_outlier).alias("kept"),
        F.when(
            ~base_failed, F.round(F.sqrt(F.greatest("squared_distance", F.lit(0.0))), 4)
        ).alias("distance"),
        reason.alias("reason"),
    )


def apply_quality_rules(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Evaluate the quality rules on all documents and return the results, writing them to `output_path` if given."""
    results_df = evaluate_quality_rules(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    if output_path is None:
        return results_df
    results_df.write.parquet(output_path)
    return spark.read.parquet(output_path)
