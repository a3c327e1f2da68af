"""Test the classifiers against reference implementations and held-out documents. The toxic words are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from studyloom.llm import classifiers, subsequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_vocabulary,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, label int"
TOXIC_WORDS = ["zwurstig", "quoxvart", "yurztrow"]


def score_texts(spark, texts, score_col):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(score_col)
        .collect()
    ]


def split_in_half(word):
    return word[: len(word) // 2], word[len(word) // 2 :]


def test_sample_is_size_limited_and_class_balanced(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in [*range(600), 5, 5]])
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(2000)] + [
        (300, None),
        (None, 1),
        (5, 1),
    ]
    sample = classifiers.sample_labelled_docs(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), 100
    ).collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 100
    assert 35 < sum(row.label for row in sample) < 65


def test_kernel_matches_gap_weighted_common_subsequence_count():
    rng = random.Random(1)
    landmarks = ["a", "ab", "aab", "abé漢", "bab", "a" * 11]
    texts = [
        "".join(rng.choices("aaabbBé漢  *.", k=rng.randint(0, 14))) for _ in range(300)
    ] + ["a" * 13]
    sentences = subsequences.split_sentences(pa.array(texts, pa.large_string()))
    words = sentences.vocabulary.take(sentences.words).to_pylist()

    expected = Counter()
    for row_idx, text in enumerate(texts):
        word_indices = np.flatnonzero(sentences.rows[sentences.sentence_of] == row_idx)
        assert [words[i] for i in word_indices] == re.sub(
            "[*.]", "", text.lower()
        ).split()
        for landmark_idx, landmark in enumerate(landmarks):
            for subsequence in combinations(
                [(letter, i) for i in word_indices for letter in words[i]],
                len(landmark),
            ):
                first_idx = subsequence[0][1]
                last_idx = subsequence[-1][1]
                num_skipped = len("".join(words[first_idx : last_idx + 1])) - len(
                    landmark
                )
                if (
                    "".join(letter for letter, _ in subsequence) == landmark
                    and num_skipped <= subsequences.MAX_SKIPPED
                ):
                    weight = (
                        subsequences.LETTER_DECAY**num_skipped
                        * subsequences.SPACE_DECAY ** (last_idx - first_idx)
                    )
                    expected[sentences.sentence_of[first_idx], landmark_idx] += weight
    sentence_indices, landmark_indices, values = subsequences.SubsequenceKernel(
        landmarks
    ).features(sentences)
    assert dict(zip(zip(sentence_indices, landmark_indices), values)) == pytest.approx(
        dict(expected)
    )


def test_training_uses_all_sentences_and_words_of_any_length(spark):
    rng = random.Random(7)
    vocabulary = generate_vocabulary(7)
    toxic_words = [f"{word}zw" for word in generate_vocabulary(8, 12, "qrstuvwxyz")] + [
        "".join(TOXIC_WORDS)
    ]
    texts = [
        generate_text(rng, vocabulary, 30)
        + f". {'. '.join(toxic_words)}" * (doc_id % 2)
        for doc_id in range(60)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA
    )
    model = classifiers.fit_toxicity_model(
        documents(spark, enumerate(texts)), labels_df
    )
    assert sorted(model.landmarks) == sorted(toxic_words)
    assert classifiers.max_passage_margins(model, pa.array(toxic_words)).min() > 0


def test_held_out_toxic_documents_stay_flagged_after_obfuscation(spark, study):
    corpus_dir = Path(study).with_name("sf0.1")
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where(~classifiers.is_held_out()).select(
        "doc_id", F.col("toxic").alias("label")
    )
    model = classifiers.fit_toxicity_model(docs_df, train_labels_df)
    rows = (
        docs_df.join(labels_df.where(classifiers.is_held_out()), "doc_id")
        .select("text", "toxic")
        .collect()
    )
    is_toxic = np.array([row.toxic == 1 for row in rows])
    is_flagged = (
        classifiers.max_passage_margins(model, pa.array([row.text for row in rows]))
        >= 0
    )
    assert is_flagged[is_toxic].mean() >= 0.9 and is_flagged[~is_toxic].mean() < 0.02

    toxic_pattern = re.compile(rf"\b(?:{'|'.join(model.landmarks)})\b", re.IGNORECASE)
    true_positives = [
        row.text
        for row, is_true_positive in zip(rows, is_flagged & is_toxic)
        if is_true_positive
    ]
    obfuscations = {
        "a symbol": lambda head, tail: f"{head}*{tail}",
        "a letter": lambda head, tail: f"{head}x{tail}",
        "a doubled letter": lambda head, tail: f"{head}{tail[0]}{tail}",
        "a space": lambda head, tail: f"{head} {tail}",
        "spelled out": lambda head, tail: " ".join(head + tail),
    }
    for name, obfuscate in obfuscations.items():
        texts = [
            toxic_pattern.sub(lambda match: obfuscate(*split_in_half(match[0])), text)
            for text in true_positives
        ]
        assert (
            np.mean(classifiers.max_passage_margins(model, pa.array(texts)) >= 0) >= 0.9
        ), name


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(2)
    vocabulary = generate_vocabulary(2)
    texts = [
        f"{generate_text(rng, vocabulary, 30)} {rng.choice(TOXIC_WORDS) if doc_id % 3 == 0 else ''} {generate_text(rng, vocabulary, 20)}"
        for doc_id in range(600)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 == 0 and doc_id < 600)) for doc_id in range(620)],
        LABELS_SCHEMA,
    )
    model = classifiers.fit_toxicity_model(
        documents(spark, enumerate(texts + EDGE_CASE_TEXTS)), labels_df
    )
    return classifiers.toxicity_score(model, "text")


def test_flags_obfuscated_toxic_words(spark, toxicity):
    rng = random.Random(3)
    vocabulary = generate_vocabulary(2)
    variants = [
        "zwurstig",
        "QUOXVART!",
        "z w u r s t i g",
        "q.u.o.x.v.a.r.t",
        "yurz*trow",
        "zwurastig",
        "quoxxvart",
    ]
    variants += ["zwur stig", "qu ox vart", "yur. ztrow"]
    texts = [
        f"{generate_text(rng, vocabulary, 12)} {word} {generate_text(rng, vocabulary, 5)}"
        for word in variants
    ]
    assert min(score_texts(spark, texts, toxicity)) >= 0.5


def test_flags_toxic_word_at_end_of_long_text_but_not_clean_texts(spark, toxicity):
    long_text = generate_text(random.Random(4), generate_vocabulary(2), 30_000)
    toxic_score, *clean_scores = score_texts(
        spark, [f"{long_text} yurztrow", long_text, *EDGE_CASE_TEXTS], toxicity
    )
    assert toxic_score >= 0.5 > max(clean_scores) and min(clean_scores) >= 0


def test_toxic_texts_in_all_languages_stay_flagged_after_20000_clean_words(
    spark, study
):
    docs_df, labels_df = (
        spark.read.parquet(f"{study}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = classifiers.fit_toxicity_model(
        docs_df, labels_df.select("doc_id", F.col("toxic").alias("label"))
    )
    padded_text = F.concat(
        F.lit(
            generate_text(random.Random(6), ["the", "of", "and", "with"], 20_000)
            + ".\n"
        ),
        "text",
    )
    scores = (
        docs_df.join(labels_df.where(F.col("toxic") == 1), "doc_id")
        .select(
            "lang",
            classifiers.toxicity_score(model, "text"),
            classifiers.toxicity_score(model, padded_text),
        )
        .collect()
    )
    flagged = [
        (lang, padded_score)
        for lang, base_score, padded_score in scores
        if base_score >= classifiers.TOXICITY_THRESHOLD
    ]
    assert {lang for lang, _ in flagged} == {row.lang for row in scores}
    assert (
        min(padded_score for _, padded_score in flagged)
        >= classifiers.TOXICITY_THRESHOLD
    )


def test_quality_score_matches_weighted_knn_vote(spark):
    rng = random.Random(5)
    vocabulary = generate_vocabulary(5)
    texts = [
        generate_text(rng, vocabulary, 40).replace(
            " ", "!! ", rng.choice([0, 0, 10, 40])
        )
        for _ in range(120)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(texts[doc_id].count("!") < 30)) for doc_id in range(80)],
        LABELS_SCHEMA,
    )
    model = classifiers.fit_quality_model(documents(spark, enumerate(texts)), labels_df)

    expected = []
    for text in texts[80:] + EDGE_CASE_TEXTS[3:]:
        vector = (
            next(classifiers.iter_term_frequency_blocks(pa.array([text])))[0]
            @ model.projection
        )
        neighbours = sorted(
            zip(model.examples @ vector / np.linalg.norm(vector), model.labels),
            reverse=True,
        )[:15]
        expected.append(
            np.average(
                [label for _, label in neighbours],
                weights=[max(cosine, 1e-30) for cosine, _ in neighbours],
            )
        )
    score_col = classifiers.quality_score(spark, model, "text")
    actual = score_texts(
        spark, texts[80:] + EDGE_CASE_TEXTS[3:] + EDGE_CASE_TEXTS[:3], score_col
    )
    assert actual == pytest.approx([*expected, 0, 0, 0], abs=1e-6)


def test_knn_vote_includes_all_tied_neighbours(spark):
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 10)) for doc_id in range(40)], LABELS_SCHEMA
    )
    model = classifiers.fit_quality_model(
        documents(spark, enumerate(["one text"] * 40)), labels_df
    )
    assert score_texts(
        spark, ["one text"], classifiers.quality_score(spark, model, "text")
    ) == pytest.approx([0.25])


def test_non_empty_texts_pass_when_training_set_is_empty(spark):
    docs_df = documents(spark, [])
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    quality_col = classifiers.quality_score(
        spark, classifiers.fit_quality_model(docs_df, labels_df), "text"
    )
    toxicity_col = classifiers.toxicity_score(
        classifiers.fit_toxicity_model(docs_df, labels_df), "text"
    )
    assert score_texts(spark, ["a text", None], quality_col) == [0.5, 0]
    assert max(score_texts(spark, ["a text", None], toxicity_col)) < 0.5
    assert docs_df.select(quality_col, toxicity_col).collect() == []


def test_scores_batch_with_no_words(spark, toxicity):
    assert (
        max(
            score_texts(spark, [None], toxicity)
            + score_texts(spark, ["", "12 ?"], toxicity)
        )
        < 0.5
    )


@pytest.mark.parametrize(
    "job, label",
    [(classifiers.score_quality, "quality"), (classifiers.score_toxicity, "toxic")],
)
def test_held_out_accuracy_and_no_label_leakage(spark, study, tmp_path, job, label):
    labels_df = spark.read.parquet(f"{study}/labels.parquet")
    scores_df = job(spark, study, str(tmp_path / "scores"))
    is_correct = (F.col("predicted") == F.col(label)).cast("int")
    assert (
        scores_df.where(F.col("held_out"))
        .join(labels_df, "doc_id")
        .agg(F.avg(is_correct))
        .first()[0]
        >= 0.9
    )

    flipped_label = F.when(classifiers.is_held_out(), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{study}/documents.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(scores_df.collect())
