"""Fit sampling rates that reweight a corpus to target domain and source proportions.

Each document has exactly one source but soft domain membership: a classifier trained on labelled documents predicts a
posterior for each domain. A per-document sampling rate is then fitted so that the expected token count of every domain
and source matches its target. Token counts are word counts plus one end-of-document token.
"""

import logging
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.batches import (
    split_words,
    sum_vectors,
    slice_text_batch,
    get_utf8_buffers,
)
from studyloom.llm.classifiers import sample_labelled_docs, normalize_rows
from studyloom.sources.folders import create_scratch_dir

logger = logging.getLogger(__name__)

FEATURE_BITS = 10
# Domain and source totals both sum to the corpus total, so their Gram matrix is singular without this ridge term.
RIDGE_PENALTY = 1e-5


class DomainModel(NamedTuple):
    """Softmax regression model that predicts `domains` from byte-pair features."""

    domains: list[str]
    weights: np.ndarray


def extract_byte_pair_features(texts: pa.LargeStringArray) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed adjacent byte pairs, one row per text."""
    data, offsets = get_utf8_buffers(texts)
    # Fibonacci hashing: 40503 is 2^16 divided by the golden ratio.
    buckets = (data[:-1].astype(np.uint16) << 8 | data[1:]) * np.uint16(
        40503
    ) >> 16 - FEATURE_BITS
    counts = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for row in np.flatnonzero(np.diff(offsets) > 1):
        counts[row] = np.bincount(
            buckets[offsets[row] : offsets[row + 1] - 1], minlength=counts.shape[1]
        )
    return normalize_rows(np.sqrt(counts))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4096, penalty: float = 1e-4
) -> DomainModel:
    """Fit the domain classifier on at most `max_examples` documents, using `label` as the domain.

    Runs accelerated gradient descent until the gradient norm is near zero. Every distinct label in the sample becomes
    a domain, with no limit on their number. If there are no labels, the model has the single domain 'unknown'.
    """

    @F.arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for chunk in slice_text_batch(texts)
                for row in extract_byte_pair_features(chunk)
            ],
            pa.binary(),
        )

    sample = sample_labelled_docs(
        docs, labels.select("doc_id", F.col("label").cast("string")), max_examples
    )
    sample = (
        sample.select(
            "doc_id", "label", extract_packed_features("text").alias("profile")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return DomainModel(["unknown"], np.zeros((1 << FEATURE_BITS, 1)))
    domains, label_indices = np.unique(sample["label"].to_numpy(), return_inverse=True)

    features = np.frombuffer(
        b"".join(sample["profile"].to_pylist()), np.float32
    ).reshape(len(sample), -1)
    targets = np.eye(len(domains), dtype=np.float32)[label_indices]

    # Mixup-style augmentation: blend pairs of examples so that mixed-domain texts get split posteriors.
    left_idx, right_idx = np.random.default_rng(0).integers(
        len(sample), size=(2, len(sample) // 4)
    )
    features = np.concatenate(
        [features, normalize_rows(np.hypot(features[left_idx], features[right_idx]))]
    )
    targets = np.concatenate([targets, (targets[left_idx] + targets[right_idx]) / 2])

    weights = lookahead = np.zeros((features.shape[1], len(domains)), np.float32)
    # Feature vectors have unit norm, so the curvature of the unregularised loss is at most 0.5.
    curvature = 0.5 + penalty
    momentum = (curvature**0.5 - penalty**0.5) / (curvature**0.5 + penalty**0.5)
    while True:
        gradient = (
            features.T @ (softmax(features @ lookahead) - targets) / len(targets)
            + penalty * lookahead
        )
        if np.linalg.norm(gradient) < 1e-3:
            return DomainModel(domains.tolist(), lookahead.astype(float))
        new_weights = lookahead - gradient / curvature
        weights, lookahead = new_weights, new_weights + momentum * (
            new_weights - weights
        )


def predict_domain_profile(model: DomainModel, text: Column | str) -> Column:
    """Return a struct of `n_tokens` and `posteriors`, ordered like `model.domains` and uniform for an empty text."""

    @F.arrow_udf("n_tokens bigint, posteriors array<double>")
    def predict_profile(texts: pa.Array) -> pa.Array:
        token_counts, posteriors = [], []
        for chunk in slice_text_batch(texts, 2 << 20):
            token_counts.append(
                1 + np.bincount(split_words(chunk)[1], minlength=len(chunk))
            )
            posteriors.append(
                softmax(extract_byte_pair_features(chunk) @ model.weights).ravel()
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(model.domains)
        columns = [
            pa.array(np.concatenate(token_counts)),
            pa.ListArray.from_arrays(offsets, np.concatenate(posteriors)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "posteriors"])

    return predict_profile(text)


def aggregate_domain_weights(
    df: DataFrame, weight: Column, total_col: str, by_domain_col: str
) -> DataFrame:
    """Sum `weight` per `source`, in total and by domain. The query plan does not grow with the number of domains."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("domain", "part")))
    return (
        df.select("source", weight.cast("double").alias("weight"), "posteriors")
        .select("source", "weight", F.posexplode("posteriors").alias("domain", "share"))
        .groupBy("source", "domain")
        .agg(
            F.sum("weight").alias("whole"),
            F.sum(F.col("weight") * F.col("share")).alias("part"),
        )
        .groupBy("source")
        .agg(F.max("whole").alias(total_col), sorted_parts["part"].alias(by_domain_col))
    )


def sum_by_domain(sources: DataFrame, *exprs: Column) -> np.ndarray:
    """Sum each expression over all sources, returning one row per expression and one column per domain.

    Expressions can reference `domain` (the domain index) and `overlap` (the source's token count in that domain).
    """
    by_domain = sources.select(
        "*", F.posexplode("overlaps").alias("domain", "overlap")
    ).groupBy("domain")
    return np.array(sorted(by_domain.agg(*map(F.sum, exprs)).collect()))[:, 1:].T


def replay_rate_updates(
    initial_rate: float, steps: list[tuple[float, np.ndarray]], max_rate: float
) -> Column:
    """Return each document's rate after the (momentum, domain gradient) steps, each clipped to [0, max_rate].

    A step consists of a few values shared by all documents plus one value per source in the `gradients` column, so
    rates are recomputed from these and the document's `posteriors` instead of being stored.
    """

    @F.arrow_udf("double")
    def compute_rates(posteriors: pa.Array, gradients: pa.Array) -> pa.Array:
        shares = posteriors.flatten().to_numpy().reshape(len(posteriors), -1)
        source_steps = gradients.flatten().to_numpy().reshape(len(shares), len(steps)).T
        rates = prev_rates = np.full(len(shares), initial_rate)
        for (momentum, gradient), source_step in zip(steps, source_steps):
            lookahead = rates + momentum * (rates - prev_rates)
            rates, prev_rates = (
                np.clip(lookahead - shares @ gradient - source_step, 0, max_rate),
                rates,
            )
        return pa.array(rates)

    return compute_rates("posteriors", "gradients")


def compute_target_shares(
    names: list[str], tokens: np.ndarray, weights: Mapping[str, float] | None
) -> np.ndarray:
    """Return each group's target share, proportional to `weights` or else to sqrt(tokens). Empty groups get zero."""
    raw_weights = (
        np.sqrt(tokens)
        if weights is None
        else np.array([weights.get(name, 0.0) for name in names]) * (tokens > 0)
    )
    if (
        not np.isfinite(raw_weights).all()
        or raw_weights.min() < 0
        or not raw_weights.any()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one group with documents must have weight"
        )
    return raw_weights / raw_weights.sum()


def fit_sampling_rates(
    profiles: DataFrame,
    sources: DataFrame,
    domain_targets: np.ndarray,
    initial_rate: float,
    max_rate: float,
    tolerance: float,
) -> DataFrame:
    """Add a `rate` column to `profiles`, fitted so that expected token counts match the domain and source targets.

    `sources` holds each source's `name`, `tokens`, `target` and `overlaps` (its token count per domain). Each document
    has exactly one source, so the source block of the Gram matrix is diagonal. Eliminating it leaves a small linear
    system for the domains (the Schur complement), and each source's step follows by back-substitution.
    """
    spark = profiles.sparkSession
    scratch_dir = create_scratch_dir(profiles.sparkSession)
    n_domains = len(domain_targets)
    target_tokens = domain_targets.sum()

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            shares = batch["shares"].flatten().to_numpy().reshape(-1, n_domains)
            yield ((shares.T * batch["scale"].to_numpy()) @ shares).ravel()

    overlaps = F.col("overlaps")
    pivot = (1 + RIDGE_PENALTY) * F.col("tokens")
    doc_vectors = profiles.select(
        F.col("posteriors").alias("shares"), F.col("n_tokens").alias("scale")
    )
    source_vectors = sources.select(
        overlaps.alias("shares"), (1 / pivot).alias("scale")
    )
    gram = sum_vectors(
        doc_vectors, compute_partial_grams, n_domains * n_domains
    ).reshape(n_domains, n_domains)
    correction = sum_vectors(
        source_vectors, compute_partial_grams, n_domains * n_domains
    ).reshape(n_domains, n_domains)
    schur_inverse = np.linalg.inv(
        gram + np.diag(RIDGE_PENALTY * gram.sum(axis=1) + 1e-9) - correction
    )

    expected = F.col("expected")
    prev_expected = F.col("earlier")
    target = F.col("target")
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    sources = sources.withColumns(
        {
            "gradients": F.array().cast("array<double>"),
            "expected": initial_rate * F.col("tokens"),
            "earlier": initial_rate * F.col("tokens"),
            "by_domain": F.transform(overlaps, lambda overlap: initial_rate * overlap),
        }
    )
    steps = []
    domain_totals = initial_rate * gram.sum(axis=1)
    while True:
        momentum = max(len(steps) - 1, 0) / (len(steps) + 2)
        residual = expected + momentum * (expected - prev_expected) - target
        new_totals, residuals, source_errors, source_deltas = sum_by_domain(
            sources,
            F.col("by_domain")[F.col("domain")],
            F.col("overlap") * residual / pivot,
            F.abs(expected - target),
            F.abs(expected - prev_expected),
        )
        domain_totals, domain_deltas = new_totals, new_totals - domain_totals
        max_error = max(source_errors[0], np.abs(domain_totals - domain_targets).max())
        max_delta = (
            max(source_deltas[0], np.abs(domain_deltas).max()) if steps else np.inf
        )
        if min(max_error, max_delta) <= tolerance * target_tokens:
            break

        gradient = schur_inverse @ (
            domain_totals + momentum * domain_deltas - domain_targets - residuals
        )
        steps = [*steps, (momentum, gradient)]
        products = F.zip_with(
            overlaps, F.lit(gradient.tolist()), lambda overlap, grad: overlap * grad
        )
        source_step = (
            residual - F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        ) / pivot
        updated_sources = sources.withColumns(
            {"gradients": F.array_append("gradients", source_step), "earlier": expected}
        )
        joined_profiles = profiles.join(
            updated_sources.select("name", "gradients"), join_condition
        )
        expected_tokens = replay_rate_updates(initial_rate, steps, max_rate) * F.col(
            "n_tokens"
        )
        source_totals = aggregate_domain_weights(
            joined_profiles, expected_tokens, "expected", "by_domain"
        )
        sources = (
            updated_sources.drop("expected", "by_domain")
            .join(source_totals, join_condition)
            .drop("source")
        )
        sources.write.parquet(f"{scratch_dir}/step-{len(steps)}")
        sources = spark.read.schema(sources.schema).parquet(
            f"{scratch_dir}/step-{len(steps)}"
        )

    if max_error > 0.01 * target_tokens:
        logger.warning(
            "the targets cannot all be met: they are missed by %.0f of %.0f tokens",
            max_error,
            target_tokens,
        )
    joined_profiles_final = profiles.join(
        sources.select("name", "gradients"), join_condition
    )
    return joined_profiles_final.select(
        *profiles.columns,
        replay_rate_updates(initial_rate, steps, max_rate).alias("rate"),
    )


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    domain_weights: Mapping[str, float] | None = None,
    source_weights: Mapping[str, float] | None = None,
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Fit a sampling `rate` in [0, max_rate] per document and sample its number of `copies` with that expected value.

    The target mixture size is `budget` times the corpus token count, split across domains and across sources by their
    weights. Groups missing from the weights get a target of zero. Without weights, shares are proportional to the
    square root of group size, which downweights dominant groups. Each source has its own target, and null sources form
    one group. If `budget` is None, the largest mixture is used in which no group's target exceeds `max_rate` times its
    token count.

    Accelerated projected gradient descent minimises the squared error of the expected totals, with one pass over the
    document memberships per step. It stops when either the error or the change since the last step is within
    `tolerance` times the mixture size, both for each domain and summed over all sources. Errors are weighted by the
    inverse Gram matrix of the memberships, which makes 1 the correct step size. If the targets are infeasible, the
    least-squares solution is returned and a warning is logged.

    Returns one row per input row with `doc_id`, `source`, `n_tokens`, the most likely `domain`, a `posteriors` map,
    `rate` and `copies`. Null text is treated as empty, text is never truncated, and ties between domains go to the
    first. Duplicate rows are counted separately and get the same random draw. Empty input returns no rows, and other
    columns are ignored regardless of their names.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_dir(spark)
    profiles = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        predict_domain_profile(model, "text").alias("profile"),
    )
    profiles = profiles.select("doc_id", "source", "profile.*")
    profiles.write.parquet(f"{scratch_dir}/profiles")
    profiles = spark.read.schema(profiles.schema).parquet(f"{scratch_dir}/profiles")

    # Per-source state stays in a DataFrame with one row per source; only aggregates are collected to the driver.
    n_tokens = F.col("n_tokens")
    tokens = F.col("tokens")
    sources = aggregate_domain_weights(
        profiles, n_tokens, "tokens", "overlaps"
    ).withColumnRenamed("source", "name")
    if source_weights is None:
        sources = sources.withColumn("weight", F.sqrt(tokens))
    else:
        weight_rows = [(name, float(weight)) for name, weight in source_weights.items()]
        if not all(0 <= weight < np.inf for _, weight in weight_rows):
            raise ValueError("weights must be finite and not negative")
        weights_df = spark.createDataFrame(weight_rows, "name string, weight double")
        sources = sources.join(weights_df, "name", "left").fillna(0.0, "weight")
    sources.write.parquet(f"{scratch_dir}/sources")
    sources = spark.read.schema(sources.schema).parquet(f"{scratch_dir}/sources")
    max_weight_per_token = F.max(F.col("weight") / tokens)
    total_tokens, total_weight, max_source_ratio = sources.agg(
        F.sum(tokens), F.sum("weight"), max_weight_per_token
    ).first()
    if total_weight == 0:
        raise ValueError("one source with documents must have weight")

    rates_df = profiles.withColumn("rate", F.lit(0.0))
    if total_tokens:
        domain_tokens = sum_by_domain(sources, F.col("overlap"))[0]
        domain_shares = compute_target_shares(
            model.domains, domain_tokens, domain_weights
        )
        if budget is None:
            max_domain_ratio = (
                domain_shares[domain_tokens > 0] / domain_tokens[domain_tokens > 0]
            ).max()
            budget = max_rate / (
                total_tokens
                * max(float(max_domain_ratio), max_source_ratio / total_weight)
            )
        target_tokens = budget * total_tokens
        initial_rate = float(min(budget, max_rate))
        sources = sources.withColumn(
            "target", target_tokens * F.col("weight") / total_weight
        )
        rates_df = fit_sampling_rates(
            profiles,
            sources,
            target_tokens * domain_shares,
            initial_rate,
            max_rate,
            tolerance,
        )

    domain_names = F.lit(model.domains)
    uniform_draw = F.pmod(
        F.xxhash64("doc_id", F.lit("mixture"), F.lit(seed)), F.lit(1 << 32)
    ) / (1 << 32)
    return rates_df.select(
        "doc_id",
        "source",
        "n_tokens",
        domain_names[
            (F.array_position("posteriors", F.array_max("posteriors")) - 1).cast("int")
        ].alias("domain"),
        F.map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        F.round("rate", 9).alias("rate"),
    ).withColumn("copies", F.floor(F.col("rate") + uniform_draw).cast("int"))


def mix_documents(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Plan a corpus-sized mixture that weights languages and sources by the square root of their size.

    Languages are predicted from the text; `lang` is only used as the training label. If `output_path` is set, each
    document is written there once per sampled copy, numbered in a `copy` column. If the input already has that column,
    it is preserved and the new column's name is prefixed with underscores until it is unique.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = fit_mixture(
        docs,
        fit_domain_model(docs, docs.select("doc_id", F.col("lang").alias("label"))),
    )
    if output_path is not None:
        copy_col = "copy"
        while copy_col in map(str.lower, docs.columns):
            copy_col = f"_{copy_col}"
        copy_counts = (
            plan.groupBy("doc_id")
            .agg(F.max("copies").alias(copy_col))
            .where(F.col(copy_col) > 0)
        )
        docs.join(copy_counts, "doc_id").withColumn(
            copy_col, F.explode(F.sequence(F.lit(1), copy_col))
        ).write.parquet(output_path)
    return plan
