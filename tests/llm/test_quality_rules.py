"""Test counts against pure Python and robust estimates against exhaustive search. Low-quality texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyloom.llm import quality_rules as rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_vocabulary,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"
SPREADS = {"x": 0.01, "y": 0.01}


def reference_counts(text):
    words = re.findall(rules.WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(rules.WORD, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def build_robust_scatter(spark, groups):
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    return rules.RobustCovariance(
        spark.createDataFrame(rows, "group string, x double, y double").checkpoint(),
        SPREADS,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A\n", "a\r\n", "\n", " \n", "<é>\t", "🙂\x85#"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 9)], k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        " ".join(map(str, [*range(30), *range(9), *range(100, 121)])),
    ]
    rows = [
        (i or None, text, rng.choice(["en", None]), None)
        for i, text in enumerate(texts)
    ] * 2

    actual = rules.evaluate_quality_rules(documents(spark, rows, SCHEMA)).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (row[0], *reference_counts(row[1])) for row in rows
    )
    assert set(Counter(actual).values()) == {2}
    assert all(
        row.kept == (row.reason is None) and not (row.kept and row.base_failed)
        for row in actual
    )


def test_handles_empty_input(spark):
    assert rules.evaluate_quality_rules(documents(spark, [], SCHEMA)).isEmpty()


def test_chi_square_quantiles_match_tabulated_values():
    quantiles = [
        rules.chi_square_quantile(level, dof)
        for level, dof in ((0.95, 1), (0.5, 2), (0.975, 6))
    ]
    assert quantiles == pytest.approx([3.8415, 1.3863, 14.4494], abs=1e-4)


def test_inverse_and_log_determinant_match_numpy(spark):
    matrix = np.cov(np.random.default_rng(2).normal(size=(5, 9)))
    actual = (
        spark.range(1)
        .select(rules.invert_matrix(F.lit(matrix.ravel().tolist()), 5))
        .first()[0]
    )
    np.testing.assert_allclose(actual.precision, np.linalg.inv(matrix).ravel())
    assert actual.log_det == pytest.approx(np.linalg.slogdet(matrix)[1])


def test_concentration_finds_minimum_covariance_determinant_subset(spark):
    """Each group has eight inliers along a line and five outliers, either scattered or clustered."""
    rng, groups = np.random.default_rng(3), {}
    for name, outliers in (
        ("scattered", rng.normal(0, 9, (5, 2))),
        ("clump", rng.normal((9, -9), 0.1, (5, 2))),
    ):
        groups[name] = np.vstack(
            [
                np.outer(rng.normal(size=8), [1, 2]) + rng.normal(0, 0.1, (8, 2)),
                outliers,
            ]
        )

    for estimate in (
        build_robust_scatter(spark, groups).concentrate(tolerance=1e-6).collect()
    ):
        subsets = [
            np.array(subset) for subset in combinations(groups[estimate.group], 8)
        ]
        covariances = np.array(
            [np.cov(subset.T, bias=True) + 1e-4 * np.eye(2) for subset in subsets]
        )
        best = np.linalg.det(covariances).argmin()
        np.testing.assert_allclose(estimate.centre, subsets[best].mean(axis=0))
        np.testing.assert_allclose(
            estimate.precision, np.linalg.inv(covariances[best]).ravel()
        )


def test_estimate_is_robust_to_one_third_outliers_without_broadcast(spark, monkeypatch):
    """The outliers are within the normal range of each coordinate and only violate the correlation."""
    monkeypatch.setattr(rules, "BROADCAST_NUMBERS", 0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = np.random.default_rng(4).multivariate_normal([5, 5], covariance, 4000)
    groups = {
        "mixed": np.vstack([inliers, np.tile([7.5, 2.5], (2000, 1))]),
        "equal": np.ones((50, 2)),
        "one": inliers[:1],
    }

    estimates = {
        row.group: row for row in build_robust_scatter(spark, groups).fit().collect()
    }
    np.testing.assert_allclose(estimates["mixed"].centre, [5, 5], atol=0.06)
    np.testing.assert_allclose(
        np.linalg.inv(np.reshape(estimates["mixed"].precision, (2, 2))),
        covariance,
        atol=0.15,
    )
    for name in ("equal", "one"):
        np.testing.assert_allclose(
            estimates[name].precision, [1e4, 0, 0, 1e4], atol=1e-3
        )


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(5)
    words = generate_vocabulary(5, 3000)

    def make_text(style):
        plain = generate_text(rng, words, rng.randint(40, 400))
        return {
            "plain": plain,
            "symbols": plain.replace(" ", "# "),
            "capitals": plain.upper(),
        }[style]

    styles = {
        "books": ["plain"] * 8 + ["symbols", "capitals"],
        "code": ["symbols"] * 9 + ["plain"],
    }
    cases = [(source, style) for source in styles for style in styles[source] * 10]
    rows = [
        (doc_id, make_text(style), "en", source)
        for doc_id, (source, style) in enumerate(cases)
    ]
    results = rules.evaluate_quality_rules(documents(spark, rows, SCHEMA)).collect()
    assert {(*cases[row.doc_id], row.reason) for row in results} == {
        ("books", "plain", None),
        ("books", "symbols", "symbols"),
        ("books", "capitals", "capitals"),
        ("code", "symbols", None),
        ("code", "plain", "symbols"),
    }


def test_filters_low_quality_and_keeps_high_quality_documents(spark, study):
    labelled_df = rules.apply_quality_rules(spark, study).join(
        spark.read.parquet(f"{study}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.where(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.35
