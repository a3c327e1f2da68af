"""Document-level quality and toxicity classifiers.

Both classifiers are trained on a bounded sample of labelled documents and use only text features. Scoring is a single
pass over the corpus with no shuffle.

* Quality: k-nearest neighbours in a latent semantic space, weighted by cosine similarity.
* Toxicity: a support vector machine with a gap-weighted subsequence kernel scores every sentence, and the most toxic
  passage determines the document score, regardless of document length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.llm.batches import (
    hash_strings,
    split_words,
    slice_text_batch,
    get_utf8_buffers,
)
from studyloom.llm.subsequences import LETTER_DECAY, SubsequenceKernel, split_sentences

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Bytes of text a task processes at a time. The per-word arrays use many times as much memory.
WORKING_BYTES = 2 << 20

# Character classes for word shape features. Other ASCII symbols and non-ASCII bytes form two additional classes.
CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
)
WORD_LENGTH_BINS = (2, 4, 8, 16)
WORD_SHAPE_DIMS = (*[len(CHARACTER_CLASSES) + 2] * 3, len(WORD_LENGTH_BINS) + 1)
WORD_HASH_BUCKETS = 512
REPEAT_TERM_INDEX = WORD_HASH_BUCKETS + int(np.prod(WORD_SHAPE_DIMS))
ROWS_PER_BLOCK = 512

MIN_LANDMARK_VOTES = 0.1
MIN_VOTE_PER_DOCUMENT = 0.04
OBFUSCATION_COST = 0.3
POOLING_SHARPNESS = 4.0
PASSAGE_SENTENCES = 16
# Target false positive rate on unseen clean documents, and the margin at which a passage is always flagged.
FALSE_POSITIVE_RATE = 0.01
CONFIDENT_MARGIN = 0.9


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels the scoring jobs never train on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `label` and the full `text` for a hash-based sample of up to `max_examples` labelled documents.

    `labels_df` has `doc_id` and `label`. Classes are balanced as far as their sizes allow. Null labels and ids with no
    matching document are ignored. Duplicate ids are resolved by taking the maximum label and text.
    """
    valid_labels_df = (
        labels_df.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts_df = valid_labels_df.groupBy("label").agg(
        F.count("*").alias("documents")
    )
    sort_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).cast("double") * F.col(
        "documents"
    )
    sampled_df = (
        valid_labels_df.join(class_counts_df.hint("rebalance"), "label")
        .orderBy(sort_key, "doc_id")
        .limit(max_examples)
    )
    return (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_df.select("doc_id", "label")), "doc_id")
        .repartition(docs_df.sparkSession.sparkContext.defaultParallelism, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(F.make_valid_utf8("text")).alias("text"))
    )


class QualityModel(NamedTuple):
    """Projection from term frequencies to the latent space, with the training examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def iter_term_frequency_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the square roots of each text's term counts, in blocks of rows.

    Each word contributes a hashed term and a shape term, which encodes its length and the classes of its first, middle
    and last characters. A word identical to the previous one counts towards a dedicated repeat term instead.
    """
    byte_classes = np.where(
        np.arange(256) < 128, len(CHARACTER_CLASSES), len(CHARACTER_CLASSES) + 1
    )
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_classes[list(characters)] = class_id

    for start in range(0, len(texts), ROWS_PER_BLOCK):
        for block in slice_text_batch(
            texts[start : start + ROWS_PER_BLOCK], WORKING_BYTES
        ):
            words, rows = split_words(block)
            data, offsets = get_utf8_buffers(words)
            first, last = offsets[:-1], offsets[1:] - 1
            length_bins = np.digitize(np.diff(offsets), WORD_LENGTH_BINS)
            shape = (
                byte_classes[data[first]],
                byte_classes[data[(first + last) // 2]],
                byte_classes[data[last]],
                length_bins,
            )
            hashes = hash_strings(words).view(np.int64)
            terms = np.stack(
                [
                    hashes % WORD_HASH_BUCKETS,
                    WORD_HASH_BUCKETS + np.ravel_multi_index(shape, WORD_SHAPE_DIMS),
                ]
            )
            terms[:, 1:][
                :, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
            ] = REPEAT_TERM_INDEX
            counts = np.bincount(
                (rows * (REPEAT_TERM_INDEX + 1) + terms).ravel(),
                minlength=len(block) * (REPEAT_TERM_INDEX + 1),
            )
            yield np.sqrt(counts.reshape(len(block), -1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a latent semantic analysis model on up to `max_examples` documents with `label` 1 for good and 0 for bad.

    Terms are weighted by inverse document frequency, and the top singular vectors are computed by subspace
    iteration. The data collected to the driver, and later broadcast, is bounded by `max_examples` fixed-width rows.
    """

    @F.arrow_udf("binary")
    def encode_term_freqs(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.astype(np.float32).tobytes()
                for block in iter_term_frequency_blocks(texts)
                for row in block
            ],
            pa.binary(),
        )

    sample = sample_labelled_docs(docs_df, labels_df, max_examples).select(
        "doc_id", "label", encode_term_freqs("text").alias("terms")
    )
    sample = sample.toArrow().sort_by("doc_id")
    term_freqs = np.frombuffer(
        b"".join(sample["terms"].to_pylist()), np.float32
    ).reshape(-1, REPEAT_TERM_INDEX + 1)

    idf = 1 + np.log(
        (1 + len(term_freqs)) / (1 + np.count_nonzero(term_freqs, axis=0)),
        dtype=np.float32,
    )
    tfidf = normalize_rows(term_freqs * idf)
    basis = np.random.default_rng(0).standard_normal((len(idf), dimensions), np.float32)
    for _ in range(6):
        basis = np.linalg.qr(tfidf.T @ (tfidf @ basis)).Q
    examples = normalize_rows((tfidf @ basis).astype(float))
    return QualityModel(
        idf[:, None] * basis.astype(float),
        examples,
        (sample["label"].to_numpy() == 1) * 1.0,
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str, neighbours: int = 15
) -> Column:
    """Return the fraction of good labels among a text's nearest training examples, weighted by cosine similarity.

    The search is brute force and includes ties with the k-th neighbour. Null texts and texts with no words score 0.
    A text with no similar example, e.g. when the model was fitted on empty data, scores 0.5.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def knn_score(texts: pa.Array) -> pa.Array:
        projection, examples, labels = broadcast_model.value
        scores = [np.zeros(0)]
        for term_freqs in iter_term_frequency_blocks(texts):
            similarities = normalize_rows(term_freqs @ projection) @ examples.T
            kth_similarity = (
                np.partition(similarities, -neighbours)[:, [-neighbours]]
                if len(labels) > neighbours
                else 0
            )
            weights = np.where(
                similarities > np.maximum(kth_similarity - 1e-9, 0), similarities, 0
            )
            good_fractions = (weights @ labels + 0.5e-9) / (weights.sum(axis=1) + 1e-9)
            scores.append(np.where(term_freqs.any(axis=1), good_fractions, 0).round(8))
        return pa.array(np.concatenate(scores))

    return knn_score(text)


def score_quality(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Score every document for quality, training on the `quality` labels outside the holdout set.

    Returns `doc_id`, `held_out`, `score` and `predicted`, one row per input row, so duplicates are preserved and empty
    input gives empty output. Texts are not truncated, and other columns are ignored regardless of their names.
    """
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out())
    model = fit_quality_model(
        docs_df, labels_df.select("doc_id", F.col("quality").alias("label"))
    )

    scores_df = docs_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality_score(spark, model, "text").alias("score"),
    )
    scores_df = scores_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
    if output_path is None:
        return scores_df
    scores_df.write.parquet(output_path)
    return spark.read.parquet(output_path)


class ToxicityModel(NamedTuple):
    """Sentence SVM whose margin is `bias` plus the weighted sum of subsequence kernel values against the landmarks."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float


def fit_svm(features: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimise |w|^2 + sum(cost * max(0, 1 - sign * w.x)^2) using Newton's method with backtracking line search."""

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.square(
            np.maximum(0, 1 - signs * (features @ weights))
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = (signs * (features @ weights) < 1) & (costs > 0)
        scale = np.sqrt(costs[is_support])
        vectors = features[is_support] * scale[:, None]
        optimum = np.linalg.solve(
            np.eye(len(weights)) + vectors.T @ vectors,
            vectors.T @ (signs[is_support] * scale),
        )
        step = optimum - weights
        prev_loss = objective(weights)
        while objective(weights + step) > prev_loss:
            step /= 2
        weights = weights + step
        if prev_loss - objective(weights) <= 1e-4 * prev_loss:
            return weights


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 3000,
    max_landmarks: int = 192,
    cost: float = 1000.0,
) -> ToxicityModel:
    """Fit the sentence SVM on up to `max_examples` documents with `label` 1 for toxic and 0 for clean.

    A document may be a single sentence. Otherwise, training alternates between fitting and relabelling: all sentences
    of a clean document are labelled clean, and in a toxic document the highest-scoring sentence and those above the
    decision boundary are labelled toxic. Every sentence in the sample is used. The subsequence kernel is approximated
    with up to `max_landmarks` words of any length from toxic sentences, with ties broken alphabetically. If no word
    indicates toxicity, e.g. with empty tables, the model predicts clean for every text.

    Clean texts can resemble insults by chance, so the threshold is calibrated. A second model is fitted with a third
    of the clean documents held out for validation, and the threshold is raised, by at most CONFIDENT_MARGIN, until
    that model flags only FALSE_POSITIVE_RATE of them.
    """
    sample_df = (
        sample_labelled_docs(docs_df, labels_df, max_examples)
        .withColumn("toxic", F.col("label") == 1)
        .persist()
    )
    is_validation = ~F.col("toxic") & (F.pmod(F.xxhash64("text"), F.lit(3)) == 0)
    model = fit_toxicity_on_sample(sample_df, max_landmarks, cost)
    calibration_model = fit_toxicity_on_sample(
        sample_df.where(~is_validation), max_landmarks, cost
    )

    @F.arrow_udf("double")
    def calibration_margin(texts: pa.Array) -> pa.Array:
        return pa.array(max_passage_margins(calibration_model, texts))

    clean_margins = (
        sample_df.where(is_validation)
        .select(calibration_margin("text").alias("margin"))
        .toArrow()["margin"]
        .to_numpy()
    )
    sample_df.unpersist()
    threshold = (
        np.clip(
            np.quantile(clean_margins, 1 - FALSE_POSITIVE_RATE), 0, CONFIDENT_MARGIN
        )
        if len(clean_margins)
        else 0
    )
    return model._replace(bias=model.bias - float(threshold))


def fit_toxicity_on_sample(
    sample_df: DataFrame, max_landmarks: int, cost: float
) -> ToxicityModel:
    """Select landmarks and fit the sentence SVM on a bounded sample with `doc_id`, `text` and `toxic` columns."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in slice_text_batch(batch["text"], WORKING_BYTES):
                sentences = split_sentences(texts)
                rows = row_offset + sentences.rows[sentences.sentence_of]
                row_word_pairs = pc.unique(rows << 32 | sentences.words).to_numpy()
                doc_rows = batch.select(["doc_id", "toxic"]).take(row_word_pairs >> 32)
                yield doc_rows.append_column(
                    "word",
                    sentences.vocabulary.take(row_word_pairs.astype(np.int32)).cast(
                        pa.string()
                    ),
                )
                row_offset += len(texts)

    # Each toxic document splits one vote across its words, weighted by their association with toxic documents. This
    # keeps the many incidental words of a duplicated document below the landmark threshold.
    words_df = sample_df.mapInArrow(
        extract_distinct_words,
        sample_df.select("doc_id", "toxic", F.col("text").alias("word")).schema,
    )
    word_window = Window.partitionBy("word")
    toxic_count = F.col("toxic_docs")
    clean_count = F.col("clean_docs")
    votes_df = (
        words_df.where(F.col("word") != "")
        .withColumn("toxic_docs", F.count_if("toxic").over(word_window))
        .withColumn("clean_docs", F.count_if(~F.col("toxic")).over(word_window))
        .where(F.col("toxic") & (toxic_count > clean_count))
        .withColumn("evidence", (toxic_count / (1 + clean_count)) ** 2)
        .withColumn(
            "vote",
            F.col("evidence") / F.sum("evidence").over(Window.partitionBy("doc_id")),
        )
        .groupBy("word")
        .agg(F.round(F.sum("vote"), 9).alias("votes"), F.count("*").alias("voters"))
        .where(
            F.col("votes")
            >= F.greatest(
                F.lit(MIN_LANDMARK_VOTES), MIN_VOTE_PER_DOCUMENT * F.col("voters")
            )
        )
        .drop("voters")
    )
    landmark_votes = dict(
        votes_df.orderBy(F.desc("votes"), "word").limit(max_landmarks).collect()
    )
    landmarks = list(landmark_votes)
    if not landmarks:
        return ToxicityModel([], np.zeros(0), -1.0)

    def compute_sentence_kernels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel = SubsequenceKernel(landmarks)
        for batch in batches:
            row_offset = 0
            for texts in slice_text_batch(batch["text"], WORKING_BYTES):
                sentences = split_sentences(texts)
                sentence_ids, landmark_ids, values = kernel.features(sentences)
                sentence_ids, inverse_indices = np.unique(
                    sentence_ids, return_inverse=True
                )
                kernels = np.zeros((len(sentence_ids), len(landmarks)), np.float32)
                kernels[inverse_indices, landmark_ids] = values
                doc_rows = batch.select(["doc_id", "toxic"]).take(
                    row_offset + sentences.rows[sentence_ids]
                )
                yield doc_rows.append_column(
                    "kernels", pa.array([row.tobytes() for row in kernels], pa.binary())
                )
                row_offset += len(texts)

    schema = sample_df.select(
        "doc_id", "toxic", F.col("text").cast("binary").alias("kernels")
    ).schema
    sentences = (
        sample_df.mapInArrow(compute_sentence_kernels, schema).distinct().toArrow()
    )
    sentences = sentences.sort_by([("doc_id", "ascending"), ("kernels", "ascending")])
    kernels = np.frombuffer(
        b"".join(sentences["kernels"].to_pylist()), np.float32
    ).reshape(-1, len(landmarks))
    return fit_sentence_svm(
        landmark_votes,
        kernels,
        sentences["doc_id"].to_numpy(),
        sentences["toxic"].to_numpy(),
        cost,
    )


def fit_sentence_svm(
    landmark_votes: dict[str, float],
    kernels: np.ndarray,
    doc_ids: np.ndarray,
    is_toxic: np.ndarray,
    cost: float,
) -> ToxicityModel:
    """Fit the SVM from the landmark votes and each sentence's kernel values, document id and document label.

    Sentences must be deduplicated within each document. Those with all-zero kernel values are omitted from the input
    and represented by one heavily weighted clean example. Each landmark also adds a synthetic toxic example that
    simulates the landmark with one letter inserted.
    """
    synthetic_kernels = LETTER_DECAY * np.eye(
        len(landmark_votes) + 1, len(landmark_votes), -1
    )
    features = np.pad(
        np.concatenate([kernels, synthetic_kernels]),
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    signs = np.concatenate(
        [np.where(is_toxic, 1, -1), [-1], np.ones(len(landmark_votes))]
    )
    synthetic_costs = [
        len(kernels),
        *(OBFUSCATION_COST * votes for votes in landmark_votes.values()),
    ]

    candidates = np.flatnonzero(is_toxic)
    margins = kernels[candidates].max(axis=1) - 0.99
    for _ in range(2):
        ranked = candidates[np.lexsort((-margins, doc_ids[candidates]))]
        sample_weights = np.where(is_toxic, 0.0, 1.0)
        sample_weights[candidates[margins > 0]] = 1
        sample_weights[ranked[np.unique(doc_ids[ranked], return_index=True)[1]]] = 1
        weights = fit_svm(
            features, signs, cost * np.concatenate([sample_weights, synthetic_costs])
        )
        margins = features[candidates] @ weights
    return ToxicityModel(list(landmark_votes), weights[:-1], float(weights[-1]))


def max_passage_margins(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return each text's highest passage margin, a smooth maximum over a sliding window of PASSAGE_SENTENCES sentences.

    A passage scores at least as high as its most toxic sentence, and borderline sentences accumulate. Clean sentences
    contribute zero, so surrounding clean text cannot dilute a toxic passage.
    """
    kernel = SubsequenceKernel(model.landmarks)
    margins = np.zeros(len(texts))
    row_offset = 0
    for text_slice in slice_text_batch(texts, WORKING_BYTES):
        sentences = split_sentences(text_slice)
        sentence_ids, landmark_ids, values = kernel.features(sentences)
        sentence_scores = np.bincount(
            sentence_ids, values * model.weights[landmark_ids], len(sentences.rows)
        )
        # The upper bound only prevents overflow; the score saturates at 1 well below it.
        exp_scores = np.expm1(np.clip(POOLING_SHARPNESS * sentence_scores, 0, 700))
        passage_sums = exp_scores.copy()
        for lag in range(1, PASSAGE_SENTENCES):
            passage_sums[lag:] += np.where(
                sentences.rows[lag:] == sentences.rows[:-lag], exp_scores[:-lag], 0
            )
        rows, row_starts = np.unique(sentences.rows, return_index=True)
        margins[row_offset + rows] = (
            np.log1p(np.maximum.reduceat(passage_sums, row_starts)) / POOLING_SHARPNESS
        )
        row_offset += len(text_slice)
    return margins + model.bias


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Return a text's highest passage margin, mapped to 0..1 with the decision boundary at 0.5.

    The score depends only on the text, which is never truncated, so identical texts get identical scores. Null texts
    and texts with no letters are scored as an empty sentence, which is clean.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            ((1 + np.tanh(1.5 * max_passage_margins(model, texts))) / 2).round(5)
        )

    return score(F.make_valid_utf8(text))


def score_toxicity(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Score every document for toxicity, training on the `toxic` labels outside the holdout set.

    Returns `doc_id`, `held_out`, `score` and `predicted`, one row per input row, so duplicates are preserved and empty
    input gives empty output. Texts are not truncated, and other columns are ignored regardless of their names.
    """
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out())
    model = fit_toxicity_model(
        docs_df, labels_df.select("doc_id", F.col("toxic").alias("label"))
    )

    scores_df = docs_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        toxicity_score(model, "text").alias("score"),
    )
    scores_df = scores_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
    if output_path is None:
        return scores_df
    scores_df.write.parquet(output_path)
    return spark.read.parquet(output_path)
