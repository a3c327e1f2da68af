"""Test the language model against finite differences, probability invariants and reference word counts."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyloom.llm import language_model as lm
from studyloom.llm.subwords import load_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_vocabulary,
    generate_text,
    reference_tokenize,
)

PARAMETER_COUNT = (lm.LAYER_ROWS + 1024) * lm.WIDTH


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    params = rng.normal(0, 0.3, PARAMETER_COUNT)
    inputs = rng.integers(20, size=(3, lm.CONTEXT))
    classes = rng.integers(lm.CLASSES, size=inputs.shape)
    mask = rng.random(inputs.shape) < 0.8

    def loss(weights):
        exp_logits = lm.forward(lm.unflatten_weights(weights), inputs)[0]
        return -np.log(
            exp_logits[np.arange(len(exp_logits)), classes.ravel()]
            / exp_logits.sum(axis=1)
        )[mask.ravel()].sum()

    gradient = lm.backward(lm.unflatten_weights(params), inputs, classes, mask)
    for name, matrix in lm.unflatten_weights(params).items():
        step = np.zeros(PARAMETER_COUNT)
        lm.unflatten_weights(step)[name][:] = rng.normal(0, 1e-6, matrix.shape)
        assert gradient @ step == pytest.approx(
            (loss(params + step) - loss(params - step)) / 2, rel=1e-4
        ), name


def test_attention_is_causal():
    rng = np.random.default_rng(2)
    inputs = np.repeat(rng.integers(100, size=(1, lm.CONTEXT)), 2, axis=0)
    inputs[1, 6] += 1
    original, perturbed = np.split(
        lm.forward(lm.unflatten_weights(rng.normal(0, 0.3, PARAMETER_COUNT)), inputs)[
            0
        ],
        2,
    )
    assert np.isclose(original, perturbed, rtol=1e-12).all(axis=1).tolist() == [
        pos < 6 for pos in range(lm.CONTEXT)
    ]


@pytest.mark.parametrize("overlap", [0, lm.OVERLAP])
def test_windows_predict_every_token_once(overlap):
    bounds = np.cumsum(range(100))
    starts, masks = lm.build_context_windows(bounds, overlap)
    assert (starts[:, None] + np.arange(lm.CONTEXT))[masks].tolist() == list(
        range(bounds[-1])
    )


def test_baseline_matches_reference_unigram_counts(spark):
    rng = random.Random(3)
    words = generate_vocabulary(3, 3000)
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS * 2 + [generate_text(rng, words, 40) for _ in range(100)]
        ),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id % 3
        for token in [*reference_tokenize(text), None]
    )

    scores = lm.fit_and_score_docs(
        documents(spark, rows), F.col("doc_id") % 3 == 0
    ).collect()
    assert len(scores) == len(rows)
    for row in scores:
        tokens = [*reference_tokenize(rows[row.doc_id][1]), None]
        baseline = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert row[1:6] == (
            row.doc_id % 3 == 0,
            len(tokens),
            n_known,
            counts.total(),
            pytest.approx(baseline),
        )
        assert -math.inf < row.score < 0
    score_by_id = {row.doc_id: row.score for row in scores}
    assert [score_by_id[i] for i in range(10)] == pytest.approx(
        [score_by_id[10 + i] for i in range(10)]
    )


def test_attention_learns_dependencies_beyond_bigrams(spark):
    """Each name repeats two words later, so predicting it requires context from before the 'and'."""
    rng = random.Random(4)
    names = ["cat", "dog", "fish", "bird", "tree", "house"]
    texts = [
        " ".join(f"{name} and {name} so" for name in rng.choices(names, k=400))
        for _ in range(400)
    ]
    corrupted = " ".join(
        f"{rng.choice(names)} and {rng.choice(names)} so" for _ in range(400)
    )
    encoded = lm.encode_corpus(
        documents(spark, enumerate([corrupted, *texts])).coalesce(1),
        F.col("doc_id") < 2,
    )
    bigrams = lm.count_bigrams(encoded)
    model = lm.fit_language_model(encoded, bigrams, epochs=2)

    scores = lm.score_encoded_docs(
        encoded.where(F.col("held_out")), model, bigrams, lm.PAIRS_PER_PASS
    )
    corrupted_score, regular_score = (
        row.score for row in scores.orderBy("doc_id").collect()
    )
    assert corrupted_score < -2 * 400 * math.log10(len(names)) < regular_score - 100

    token_weights = model.share_of_class.astype(float)
    for bigram in bigrams.where(F.col("previous") == lm.END).collect():
        token_weights[bigram.token] += bigram["count"] / lm.BACKOFF_COUNT
    class_sums = np.bincount(model.class_of, token_weights) * np.exp(
        model.log_backoff[lm.END]
    )
    assert class_sums == pytest.approx(np.ones(lm.CLASSES), rel=1e-4)


def class_probabilities(network, context):
    """Return the class distribution of the token following `context`, using an unbatched forward pass."""
    vectors = network["embedding"][context].astype(float)
    attention = np.exp(
        vectors @ (vectors[-1] @ network["query"])
        + network["distance"][: len(context)][::-1]
    )
    hidden = np.tanh(
        vectors[-1] @ network["own"]
        + attention @ vectors / attention.sum() @ network["attended"]
    )
    exp_logits = np.exp(hidden @ network["output"])
    return exp_logits / exp_logits.sum()


def test_large_vocabulary_scores_match_per_token_reference(spark):
    """Words are single tokens in fixed pairs, which only a model covering the full vocabulary can learn."""
    rng = random.Random(5)
    vocabulary = load_encoder()[0].get_vocab()
    words = sorted(
        token[1:] for token in vocabulary if re.fullmatch("\u0120[a-z]{4,}", token)
    )[:6000]
    seen_pairs = [
        f"{first} {second}" for first, second in zip(words[:3000], words[3000:])
    ]
    unseen_pairs = [
        f"{first} {second}" for first, second in zip(words[:3000], words[3001:])
    ]
    texts = [" ".join(seen_pairs[-40:]), " ".join(unseen_pairs[-40:]), None]
    texts += [" ".join(rng.sample(seen_pairs, len(seen_pairs))) for _ in range(20)]
    encoded = lm.encode_corpus(documents(spark, enumerate(texts)), F.col("doc_id") < 3)
    bigrams = lm.count_bigrams(encoded)
    model = lm.fit_language_model(encoded, bigrams)

    rows = encoded.where(F.col("place").isNotNull()).orderBy("doc_id").collect()
    sequences = [
        [lm.END, *np.frombuffer(row.subwords, np.uint16).tolist()] for row in rows
    ]
    counts = Counter(
        bigram for sequence in sequences[3:] for bigram in pairwise(sequence)
    )
    class_counts = Counter(
        (previous, model.class_of[token]) for previous, token in counts.elements()
    )
    network = lm.unflatten_weights(model.weights)
    expected = [0, 0, 0]
    stride = lm.CONTEXT - lm.OVERLAP
    for doc_id, sequence in enumerate(sequences[:3]):
        for pos, (previous, token) in enumerate(pairwise(sequence)):
            start = max(pos - lm.OVERLAP, 0) // stride * stride
            class_id = model.class_of[token]
            in_class_prob = (
                counts[previous, token] + lm.BACKOFF_COUNT * model.share_of_class[token]
            )
            in_class_prob /= class_counts[previous, class_id] + lm.BACKOFF_COUNT
            expected[doc_id] += math.log10(
                class_probabilities(network, sequence[start : pos + 1])[class_id]
                * in_class_prob
            )
    assert expected[0] > expected[1] + 40

    for pairs_per_pass in (lm.PAIRS_PER_PASS, len(counts) // 2):
        scores = lm.score_encoded_docs(
            encoded.where(F.col("held_out")), model, bigrams, pairs_per_pass
        )
        assert [
            row.score for row in scores.orderBy("doc_id").collect()
        ] == pytest.approx(expected, rel=1e-4)


def test_handles_empty_input_and_empty_training_set(spark):
    assert lm.fit_and_score_docs(documents(spark, []), F.lit(False)).count() == 0
    row = lm.fit_and_score_docs(documents(spark, [(None, None)]), F.lit(True)).first()
    assert row[:6] == (None, True, 1, 0, 0, 0.0) and row.score < 0
