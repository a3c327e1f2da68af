"""Test that fitted sampling rates meet their targets, or get as close as the bounds allow."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyloom.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_vocabulary,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, label string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return an 80/20 two-language corpus with unlabelled bilingual texts and edge cases, and its domain model."""
    rng = random.Random(1)
    words = {
        "big": generate_vocabulary(1),
        "small": generate_vocabulary(2, letters="qrstuvwxyzäöü"),
    }
    rows = []
    for doc_id in range(500):
        language = "big" if doc_id % 5 else "small"
        source = "hot" if doc_id % 3 else "cold"
        rows.append(
            (
                doc_id,
                generate_text(rng, words[language], rng.randint(20, 80)),
                language,
                source,
            )
        )
    for doc_id in range(500, 520):
        rows.append(
            (
                doc_id,
                " ".join(generate_text(rng, words[name], 30) for name in words),
                None,
                "cold",
            )
        )
    rows += [
        (600 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ] + [rows[0]]
    docs = documents(spark, rows, SCHEMA)
    return docs, mixing.fit_domain_model(docs, docs.select("doc_id", "label"))


def expected_tokens(plan, domain=None, source=None):
    memberships = [
        row.posteriors[domain] if domain else source in (None, row.source)
        for row in plan
    ]
    return sum(
        row.rate * row.n_tokens * membership
        for row, membership in zip(plan, memberships)
    )


def test_expected_token_totals_match_targets(corpus):
    docs, model = corpus
    weights = {"big": 1, "small": 1}, {"hot": 1, "cold": 1}
    plan, uncapped = (
        mixing.fit_mixture(docs, model, *weights, 0.8, max_rate=cap).collect()
        for cap in (2.1, 100)
    )
    token_budget = 0.8 * sum(row.n_tokens for row in plan)

    assert len(plan) == docs.count() and min(row.rate for row in plan) >= 0
    assert max(row.rate for row in plan) <= 2.1 < max(row.rate for row in uncapped)
    for group in (
        {"domain": "big"},
        {"domain": "small"},
        {"source": "hot"},
        {"source": "cold"},
    ):
        assert expected_tokens(plan, **group) == pytest.approx(
            token_budget / 2, rel=0.005
        )
    assert all(abs(row.copies - row.rate) < 1 for row in plan)
    assert sum(row.copies * row.n_tokens for row in plan) == pytest.approx(
        token_budget, rel=0.1
    )


def test_rates_match_least_squares_solution_closest_to_budget(corpus):
    """When no bound is active, the pseudo-inverse of the membership matrix gives the rates in closed form."""
    weights = {"big": 2, "small": 1}, {"hot": 1, "cold": 1}
    plan = mixing.fit_mixture(
        corpus[0].dropna(subset="source"), corpus[1], *weights, tolerance=1e-6
    ).collect()
    tokens = np.array([row.n_tokens for row in plan])
    memberships = np.array(
        [
            [*map(row.posteriors.get, weights[0]), *map(row.source.__eq__, weights[1])]
            for row in plan
        ]
    )
    residuals = (
        tokens.sum() * np.array([2 / 3, 1 / 3, 1 / 2, 1 / 2]) - tokens @ memberships
    )
    rates = 1 + np.linalg.pinv(
        memberships.T * np.sqrt(tokens), 1e-9
    ) @ residuals / np.sqrt(tokens)
    assert [row.rate for row in plan] == pytest.approx(rates, abs=1e-3)


def test_handles_hundreds_of_domains(spark):
    docs = documents(
        spark,
        [(i, " ".join(generate_vocabulary(i, 20)), i, "web") for i in range(300)],
        SCHEMA,
    )
    plan = mixing.fit_mixture(
        docs,
        mixing.fit_domain_model(docs, docs.select("doc_id", "label")),
        tolerance=0.01,
    ).collect()
    assert (
        all(
            len(row.posteriors) == 300 and row.domain == str(row.doc_id) for row in plan
        )
        and len(plan) == 300
    )


def test_handles_long_text_and_existing_copy_column(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, copy string"
    documents(
        spark, [(1, EDGE_CASE_TEXTS[-1], "en", "web", "own")], schema
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        mixing.mix_documents(spark, str(tmp_path), str(tmp_path / "mixture"))
        .first()
        .n_tokens
        == 40_001
    )
    assert spark.read.parquet(str(tmp_path / "mixture")).select(
        "copy", "_copy"
    ).collect() == [("own", 1)]


def test_domain_memberships_are_soft(corpus):
    plan = {row.doc_id: row for row in mixing.fit_mixture(*corpus).collect()}
    assert all(
        plan[doc_id].domain == ("big" if doc_id % 5 else "small")
        for doc_id in range(500)
    )
    assert all(0.1 < plan[doc_id].posteriors["big"] < 0.9 for doc_id in range(500, 520))
    assert (plan[600].n_tokens, plan[600].posteriors) == (1, {"big": 0.5, "small": 0.5})


def test_infeasible_targets_cap_rates_and_log_warning(corpus, caplog):
    plan = mixing.fit_mixture(*corpus, {"small": 1}, max_rate=1.5).collect()
    assert {row.rate for row in plan if row.doc_id < 500 and row.domain == "small"} == {
        1.5
    }
    assert "cannot all be met" in caplog.text
    with pytest.raises(ValueError, match="weight"):
        mixing.fit_mixture(*corpus, {"absent": 1})


@pytest.mark.parametrize("sizes", [[4] * 1000, [4, 9, 25] * 400])
def test_each_long_tail_source_meets_its_target_share(spark, sizes):
    rows = [
        (i, "a " * (size - 1), None, f"site{i}" if i else None)
        for i, size in enumerate(sizes)
    ]
    docs = documents(spark, rows, SCHEMA)
    plan = mixing.fit_mixture(
        docs, mixing.fit_domain_model(docs, docs.select("doc_id", "label"))
    ).orderBy("doc_id")
    scale = sum(sizes) / sum(size**0.5 for size in sizes)
    assert [row.rate for row in plan.collect()] == pytest.approx(
        [scale / size**0.5 for size in sizes], rel=1e-3
    )


def test_handles_empty_and_unlabelled_input(spark):
    for rows in ([], [(None, None, None, None), (1, "a b", None, None)]):
        docs = documents(spark, rows, SCHEMA)
        plan = mixing.fit_mixture(
            docs, mixing.fit_domain_model(docs, docs.select("doc_id", "label"))
        )
        assert plan.select("domain", "rate", "copies").collect() == [
            ("unknown", 1.0, 1)
        ] * len(rows)


def test_job_writes_sampled_copies(spark, small_study, tmp_path):
    plan = mixing.mix_documents(spark, small_study, str(tmp_path / "mixture"))
    written_counts = (
        spark.read.parquet(str(tmp_path / "mixture")).groupBy("doc_id").count()
    )
    assert dict(written_counts.collect()) == dict(
        plan.where(F.col("copies") > 0).select("doc_id", "copies").collect()
    )
