"""Score each document's log-probability under a small causal self-attention model and a word unigram baseline.

The corpus is tokenised once into a staged table. The model is then trained in one pass over the training documents,
and a second pass scores all documents. Each text is split into words, ASCII-lowercased and terminated with an end
token, so a null or blank text consists of the end token alone.

The model is one attention head and a feed-forward layer over subword ids, with a class-factored output: the network
predicts the next token's class, and bigram counts give the probability of the token within that class. Every token id
has its own embedding. The network is kept this small so that it can be trained on every token of the corpus on
commodity CPUs.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from studyloom.llm.batches import (
    hash_strings,
    concat_ranges,
    split_words,
    sum_vectors,
    slice_text_batch,
    get_utf8_buffers,
)
from studyloom.llm.subwords import encode_pieces, load_encoder
from studyloom.sources.folders import create_scratch_dir

# Subword ids are stored as uint16. The maximum value is reserved as both the end-of-text and start-of-text token.
END = 0xFFFF

CONTEXT, OVERLAP = 16, 4
WIDTH, HIDDEN, CLASSES = 16, 32, 32
WEIGHT_SHAPES = {
    "query": (WIDTH, WIDTH),
    "distance": (CONTEXT,),
    "own": (WIDTH, HIDDEN),
    "attended": (WIDTH, HIDDEN),
    "output": (HIDDEN, CLASSES),
    "embedding": (-1, WIDTH),
}
# Weights are stored as rows of WIDTH values: LAYER_ROWS rows for the layers, then one embedding row per token id.
LAYER_ROWS = (
    sum(
        math.prod(shape) for name, shape in WEIGHT_SHAPES.items() if name != "embedding"
    )
    // WIDTH
)
WINDOWS_PER_STEP = 192
# (fraction of the training documents, learning rate) for each training phase.
TRAINING_PHASES = ((0.05, 0.03), (0.25, 0.015), (0.7, 0.006))
BACKOFF_COUNT = 8.0
PAIRS_PER_PASS = 1 << 22

RELATIVE_POSITIONS = np.subtract.outer(np.arange(CONTEXT), np.arange(CONTEXT))

# Each block has one row per document, plus a vocabulary row with its distinct words and their training counts.
ENCODED_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "place": pa.int64(),
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "subwords": pa.binary(),
        "word_numbers": pa.binary(),
        "words": pa.binary(),
        "counts": pa.binary(),
    }
)


class LanguageModel(NamedTuple):
    """The model parameters whose size is fixed by the vocabulary; bigram counts stay in a DataFrame.

    Holds the network's flattened `weights`, each token's class and unigram probability within that class, and the log
    backoff weight given to those probabilities for each (previous token, class) pair.
    """

    weights: np.ndarray
    class_of: np.ndarray
    share_of_class: np.ndarray
    log_backoff: np.ndarray


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column, with one row per slice between consecutive `offsets`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column built by `pack_rows` into its values and offsets."""
    column = column.cast(pa.large_binary())
    data, byte_offsets = get_utf8_buffers(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def encode_corpus(
    docs: DataFrame, held_out: Column, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenise all documents into subword ids and block-local word ids, and stage them with ENCODED_SCHEMA.

    Each block's vocabulary is sorted by hash and concatenated, with every word prefixed by a space.
    """
    spark = docs.sparkSession
    encoder = load_encoder(tokenizer_file)
    if encoder[0].get_vocab_size() > END:
        raise ValueError(f"the tokenizer may have at most {END} ids")
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def encode_block(
        block_id: int, keys: pa.RecordBatch, texts: pa.LargeStringArray
    ) -> Iterator[pa.RecordBatch]:
        words, doc_idx = split_words(pc.ascii_lower(texts))
        words = words.dictionary_encode()
        vocab = pc.binary_replace_slice(words.dictionary, 0, 0, " ")
        subwords = (
            encode_pieces(encoder_bc.value, vocab)
            .cast(pa.large_list(pa.uint16()))
            .take(words.indices)
        )
        word_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
        offsets = subwords.offsets.to_numpy()[word_offsets]
        token_ids = np.insert(subwords.values.to_numpy(), offsets[1:], END)

        hash_order = np.argsort(hash_strings(vocab))
        word_ids = np.argsort(hash_order).astype(np.int32)[words.indices.to_numpy()]
        is_train = np.repeat(
            ~keys["held_out"].to_numpy(zero_copy_only=False), np.diff(word_offsets)
        )
        counts = np.bincount(word_ids[is_train], minlength=len(vocab)).astype(np.int32)

        columns = [np.full(len(texts), block_id), np.arange(len(texts)), *keys.columns]
        columns += [
            pack_rows(token_ids, offsets + np.arange(len(offsets))),
            pack_rows(word_ids, word_offsets),
        ]
        yield pa.record_batch(
            [*columns, *[pa.nulls(len(texts), pa.binary())] * 2], schema=ENCODED_SCHEMA
        )
        vocab_row = {
            "block": block_id,
            "words": get_utf8_buffers(vocab.take(hash_order))[0].tobytes(),
            "counts": counts.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([vocab_row], schema=ENCODED_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = batch.select(["doc_id", "held_out"])
            for texts in slice_text_batch(batch["text"]):
                yield from encode_block(block_id, keys[: len(texts)], texts)
                block_id, keys = block_id + 1, keys[len(texts) :]

    path = f"{create_scratch_dir(spark)}/encoded"
    schema = from_arrow_schema(ENCODED_SCHEMA)
    docs = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.make_valid_utf8("text").alias("text"),
    )
    docs.mapInArrow(encode_partition, schema).write.option(
        "parquet.block.size", 16 << 20
    ).parquet(path, compression="zstd")
    return spark.read.schema(schema).parquet(path)


def score_unigram_baseline(encoded: DataFrame) -> DataFrame:
    """Compute `n_tokens`, `n_known`, `train_tokens` and `base_score` per document under an add-one word unigram model.

    The counts are exact, and the vocabulary is never collected on one node. Each block's vocabulary is partitioned by
    hash range, the counts are summed per range, and the corpus totals are shuffled back to the blocks. A word is
    shuffled once per block regardless of its frequency.
    """
    spark = encoded.sparkSession
    is_vocab_row = F.col("place").isNull()
    num_ranges, num_train_docs = encoded.agg(
        F.count_if(is_vocab_row), F.count_if(~F.col("held_out"))
    ).first()

    def unpack_words(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
        data = unpack_rows(column, np.uint8)[0]
        offsets = np.append(np.flatnonzero(data == ord(" ")), len(data))
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def split_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vocab_row in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            words = unpack_words(vocab_row["words"])
            range_ids, starts = np.unique(
                (hash_strings(words) >> 32) * num_ranges >> 32, return_index=True
            )
            (data, byte_offsets), range_offsets = get_utf8_buffers(words), np.append(
                starts, len(words)
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(vocab_row["block"][0], len(range_ids)),
                    "range": range_ids.astype(np.int32),
                    "words": pack_rows(data, byte_offsets[range_offsets]),
                    "counts": pack_rows(
                        unpack_rows(vocab_row["counts"], np.int32)[0], range_offsets
                    ),
                }
            )

    def sum_word_counts(partials: pa.Table) -> pa.Table:
        word_ids = (
            unpack_words(partials["words"]).dictionary_encode().indices.to_numpy()
        )
        counts, offsets = unpack_rows(partials["counts"], np.int32)
        totals = np.bincount(word_ids, counts).astype(np.int64)
        is_first = np.arange(len(partials)) == 0
        return pa.table(
            {
                "block": partials["block"],
                "range": partials["range"],
                "counts": pack_rows(totals[word_ids], offsets),
                "tokens": is_first * totals.sum(),
                "distinct": is_first * np.int64(np.count_nonzero(totals)),
            }
        )

    path = f"{create_scratch_dir(spark)}/counts"
    word_counts = (
        encoded.where(is_vocab_row)
        .select("block", "words", "counts")
        .mapInArrow(
            split_by_hash_range, "block bigint, range int, words binary, counts binary"
        )
        .repartitionById(max(num_ranges, 1), "range")
        .groupBy("range")
        .applyInArrow(
            sum_word_counts,
            "block bigint, range int, counts binary, tokens bigint, distinct bigint",
        )
    )
    word_counts.write.parquet(path, compression="zstd")
    word_counts = spark.read.schema(word_counts.schema).parquet(path)
    word_tokens, distinct_words = word_counts.agg(
        F.sum("tokens"), F.sum("distinct")
    ).first()
    train_tokens = (word_tokens or 0) + num_train_docs
    vocab_size = (distinct_words or 0) + (num_train_docs > 0)

    def score_block(docs: pa.Table, range_counts: pa.Table) -> pa.Table:
        counts = unpack_rows(range_counts.sort_by("range")["counts"], np.int64)[0]
        word_ids, offsets = unpack_rows(docs["word_numbers"], np.int32)
        doc_idx = np.repeat(np.arange(len(docs)), np.diff(offsets))
        n_tokens = np.diff(offsets) + 1
        log_counts = np.bincount(
            doc_idx, np.log10(counts + 1)[word_ids], len(docs)
        ) + np.log10(num_train_docs + 1)
        return pa.table(
            {
                "block": docs["block"],
                "place": docs["place"],
                "n_tokens": n_tokens,
                "n_known": n_tokens
                - np.bincount(doc_idx[(counts == 0)[word_ids]], minlength=len(docs))
                - (num_train_docs == 0),
                "base_score": log_counts
                - n_tokens * np.log10(train_tokens + vocab_size + 1),
            }
        )

    return (
        encoded.where(~is_vocab_row)
        .select("block", "place", "word_numbers")
        .repartition(max(num_ranges, 1), "block")
        .groupBy("block")
        .cogroup(
            word_counts.select("block", "range", "counts")
            .repartition(max(num_ranges, 1), "block")
            .groupBy("block")
        )
        .applyInArrow(
            score_block,
            "block bigint, place bigint, n_tokens bigint, n_known bigint, base_score double",
        )
        .withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))
    )


def unflatten_weights(flat_weights: np.ndarray) -> dict[str, np.ndarray]:
    """Return the network's weight arrays by name, as views of the flat vector."""
    parts = np.split(
        flat_weights,
        np.cumsum([np.prod(shape) for shape in WEIGHT_SHAPES.values()])[:-1],
    )
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(WEIGHT_SHAPES.items(), parts)
    }


def build_context_windows(
    offsets: np.ndarray, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sliding window's start in the token stream, and a mask of the CONTEXT positions it predicts.

    Windows never predict past the end of their document. Each repeats the last `overlap` positions of the previous
    window as context only, so every token is predicted exactly once.
    """
    lengths = np.diff(offsets)
    stride = CONTEXT - overlap
    num_windows = 1 + -(-np.maximum(lengths - CONTEXT, 0) // stride)
    local_starts = stride * concat_ranges(0, num_windows)
    prefix_masks = np.tri(CONTEXT + 1, CONTEXT, -1, bool)
    in_doc = prefix_masks[
        np.minimum(np.repeat(lengths, num_windows) - local_starts, CONTEXT)
    ]
    return (
        np.repeat(offsets[:-1], num_windows) + local_starts,
        in_doc & ~prefix_masks[np.where(local_starts > 0, overlap, 0)],
    )


def forward(
    weights: dict[str, np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unnormalized next-class probabilities at every position, then the activations `backward` needs.

    With one head, the key projection folds into the query projection and the value projection into the next layer, so
    the embeddings serve as keys and values. Position is encoded by a learned relative bias with a causal mask.
    """
    embedded = weights["embedding"].take(inputs, axis=0)
    flat = embedded.reshape(-1, WIDTH)
    queries = (flat @ weights["query"]).reshape(embedded.shape)
    keys = np.ascontiguousarray(embedded.transpose(0, 2, 1))
    attention = queries @ keys
    np.exp(np.clip(attention, -30, 30, out=attention), out=attention)
    attention *= np.tril(np.exp(weights["distance"])[RELATIVE_POSITIONS])
    attention /= (
        attention.reshape(-1, CONTEXT) @ np.ones((CONTEXT, CONTEXT), flat.dtype)
    ).reshape(attention.shape)
    attended = (attention @ embedded).reshape(-1, WIDTH)
    hidden = flat @ weights["own"]
    hidden += attended @ weights["attended"]
    np.tanh(hidden, out=hidden)
    exp_logits = hidden @ weights["output"]
    np.exp(exp_logits, out=exp_logits)
    return exp_logits, hidden, attended, attention, queries, keys, embedded


def backward(
    weights: dict[str, np.ndarray],
    inputs: np.ndarray,
    targets: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    """Return the flattened gradient of the cross-entropy loss for `targets`, summed over positions where `mask` is true."""
    exp_logits, hidden, attended, attention, queries, keys, embedded = forward(
        weights, inputs
    )
    flat = embedded.reshape(-1, WIDTH)
    loss_mask = mask.ravel().astype(exp_logits.dtype)
    d_logits = np.multiply(
        exp_logits,
        (loss_mask / (exp_logits @ np.ones(CLASSES, exp_logits.dtype)))[:, None],
        out=exp_logits,
    )
    d_logits.ravel()[
        np.arange(0, exp_logits.size, CLASSES) + targets.ravel()
    ] -= loss_mask
    d_output = hidden.T @ d_logits
    d_hidden = d_logits @ weights["output"].T.copy()
    d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)

    d_attended = (d_hidden @ weights["attended"].T.copy()).reshape(embedded.shape)
    d_scores = d_attended @ keys
    d_scores *= attention
    row_sums = (
        d_scores.reshape(-1, CONTEXT) @ np.ones((CONTEXT, CONTEXT), exp_logits.dtype)
    ).reshape(attention.shape)
    d_scores -= np.multiply(row_sums, attention, out=row_sums)
    d_queries = (d_scores @ embedded).reshape(-1, WIDTH)
    d_flat = d_hidden @ weights["own"].T.copy()
    d_flat += d_queries @ weights["query"].T.copy()
    d_flat += (attention.transpose(0, 2, 1) @ d_attended).reshape(-1, WIDTH)
    d_flat += (d_scores.transpose(0, 2, 1) @ queries).reshape(-1, WIDTH)

    token_ids = inputs.ravel().astype(np.intp)
    gradients = {
        "embedding": np.transpose(
            [
                np.bincount(token_ids, column, len(weights["embedding"]))
                for column in d_flat.T
            ]
        ),
        "query": flat.T @ d_queries,
        "distance": np.bincount(
            np.abs(RELATIVE_POSITIONS).ravel(), d_scores.sum(axis=0).ravel()
        ),
        "own": flat.T @ d_hidden,
        "attended": attended.T @ d_hidden,
        "output": d_output,
    }
    return np.concatenate(
        [gradients[name].ravel() for name in WEIGHT_SHAPES], dtype=exp_logits.dtype
    )


def iter_token_streams(subwords: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated token ids and the document offsets for each chunk of whole documents.

    Each stream is prefixed with one END token and right-padded for the last window.
    """
    token_ids, offsets = unpack_rows(subwords, np.uint16)
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] >> 20, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(subwords)]):
        chunk = token_ids[offsets[start] : offsets[stop]]
        yield np.pad(chunk, (1, CONTEXT), constant_values=END), offsets[
            start : stop + 1
        ] - offsets[start]


def encode_bigrams(stream: np.ndarray) -> np.ndarray:
    """Pack each (previous, token) bigram of a token stream into a single uint32 key."""
    return stream[: -CONTEXT - 1].astype(np.uint32) << 16 | stream[1:-CONTEXT]


def count_bigrams(encoded: DataFrame) -> DataFrame:
    """Count the bigrams in the training documents, and stage them as a table of `previous`, `token` and `count`."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream, _ in iter_token_streams(batch["subwords"]):
                bigrams, counts = np.unique(encode_bigrams(stream), return_counts=True)
                yield pa.record_batch(
                    {"pair": bigrams.astype(np.int64), "count": counts}
                )

    counts = (
        encoded.where(~F.col("held_out"))
        .select("subwords")
        .mapInArrow(count_per_chunk, "pair bigint, count bigint")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .select(
            F.shiftright("pair", 16).alias("previous"),
            F.col("pair").bitwiseAND(END).alias("token"),
            "count",
        )
    )
    path = f"{create_scratch_dir(encoded.sparkSession)}/pairs"
    counts.write.parquet(path)
    return encoded.sparkSession.read.schema(counts.schema).parquet(path)


def sum_bigrams_by_cell(
    bigrams: DataFrame, cell: Column, value: Column, num_cells: int
) -> np.ndarray:
    """Sum `value` over the bigrams grouped by `cell`, and collect a dense array indexed 0 .. num_cells - 1."""
    sums = (
        bigrams.groupBy(cell.alias("cell")).agg(F.sum(value).alias("total")).toArrow()
    )
    return np.bincount(sums["cell"].to_numpy(), sums["total"].to_numpy(), num_cells)


def assign_frequency_classes(frequency: np.ndarray) -> np.ndarray:
    """Bin token ids into classes by descending frequency, giving each class an equal share of the remaining mass."""
    class_of = np.zeros(len(frequency), np.int32)
    class_id = 0
    class_mass = 0.0
    remaining_mass = frequency.sum()
    for token in np.argsort(-frequency, kind="stable"):
        class_of[token], class_mass = class_id, class_mass + frequency[token]
        if class_id < CLASSES - 1 and class_mass >= remaining_mass / (
            CLASSES - class_id
        ):
            class_id, class_mass, remaining_mass = (
                class_id + 1,
                0.0,
                remaining_mass - class_mass,
            )
    return class_of


def fit_language_model(
    encoded: DataFrame, bigrams: DataFrame, epochs: int = 1
) -> LanguageModel:
    """Train on every token of the documents that are not held out, given their counts from `count_bigrams`.

    The documents are split by hash into TRAINING_PHASES. In each phase, every task runs Adam on its own documents from
    the shared weights, and the results are averaged, weighted by token count. A step updates only the embeddings of the
    tokens in its minibatch, so its cost is independent of the vocabulary size. Only fixed-size results are collected.
    """
    frequency = (
        sum_bigrams_by_cell(bigrams, F.col("token"), F.col("count"), END + 1) + 0.01
    )
    class_of = assign_frequency_classes(frequency)

    @F.arrow_udf("int")
    def token_class(tokens: pa.Array) -> pa.Array:
        return pa.array(class_of[tokens.to_numpy()])

    with_class = bigrams.withColumn("class", token_class("token"))
    class_counts = sum_bigrams_by_cell(
        with_class,
        F.col("previous") * CLASSES + F.col("class"),
        F.col("count"),
        (END + 1) * CLASSES,
    )

    weights = (
        np.random.default_rng(0)
        .normal(0, 0.2, (LAYER_ROWS + END + 1) * WIDTH)
        .astype(np.float32)
    )
    unflatten_weights(weights)["distance"][:] = -0.5 * np.abs(np.arange(CONTEXT) - 1)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the partition's weight delta scaled by its token count, with that count appended."""
        state = np.zeros((3, len(weights) // WIDTH, WIDTH), np.float32)
        steps = 0
        num_tokens = 0
        state[0], local_index = weights.reshape(-1, WIDTH), np.zeros(END + 1, np.intp)
        for batch in batches:
            for stream, offsets in iter_token_streams(batch["subwords"]):
                starts, masks = build_context_windows(offsets, overlap=0)
                shuffled = np.random.default_rng(offsets[-1]).permutation(len(starts))
                for minibatch in np.array_split(
                    shuffled, -(-len(starts) // WINDOWS_PER_STEP)
                ):
                    windows = stream[
                        starts[minibatch, None] + np.arange(CONTEXT + 1)
                    ].astype(np.intp)
                    ids = pc.unique(windows.ravel()).to_numpy()
                    local_index[ids], rows = np.arange(len(ids)), np.append(
                        np.arange(LAYER_ROWS), LAYER_ROWS + ids
                    )
                    params, mean, variance = active_state = state.take(rows, axis=1)
                    network = unflatten_weights(params.ravel())
                    inputs = local_index[windows[:, :-1]]
                    gradient = backward(
                        network, inputs, class_of[windows[:, 1:]], masks[minibatch]
                    ).reshape(-1, WIDTH)
                    # The epsilon keeps the moments of zero-gradient weights from decaying into slow denormal floats.
                    gradient += 1e-12
                    steps += 1
                    mean += 0.1 * (gradient - mean)
                    variance += 0.01 * (gradient * gradient - variance)
                    step_size = (
                        learning_rate * (1 - 0.99**steps) ** 0.5 / (1 - 0.9**steps)
                    )
                    params -= step_size * mean / (np.sqrt(variance) + 1e-3)
                    np.clip(params, -2.5, 2.5, out=params)
                    state[:, rows] = active_state
                num_tokens += offsets[-1]
        yield num_tokens * np.append(state[0].ravel() - weights, 1)

    train_docs = encoded.where(~F.col("held_out"))
    for epoch in range(epochs):
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(epoch)), F.lit(1000))
        min_bucket = 0
        for fraction, learning_rate in TRAINING_PHASES:
            phase_docs = train_docs.where(
                (bucket >= min_bucket) & (bucket < min_bucket + round(1000 * fraction))
            ).select("subwords")
            update = sum_vectors(phase_docs, train_partition, len(weights) + 1)
            weights = weights + (update[:-1] / max(update[-1], 1)).astype(np.float32)
            min_bucket += round(1000 * fraction)

    in_class_probs = frequency / np.bincount(class_of, frequency)[class_of]
    log_backoff = -np.log1p(class_counts / BACKOFF_COUNT).reshape(END + 1, CLASSES)
    return LanguageModel(
        weights,
        class_of,
        in_class_probs.astype(np.float32),
        log_backoff.astype(np.float32),
    )


def compute_backoff_scores(model: LanguageModel, subwords: pa.Array) -> np.ndarray:
    """Return each document's log10 probability from its packed subword ids, before adding `bigram_score_gains`."""
    network = unflatten_weights(model.weights)
    scores = [np.zeros(0)]
    for stream, offsets in iter_token_streams(subwords):
        (starts, masks), classes = build_context_windows(
            offsets, OVERLAP
        ), model.class_of.take(stream)
        class_probs = []
        for batch_start in range(0, len(starts), WINDOWS_PER_STEP):
            positions = starts[
                batch_start : batch_start + WINDOWS_PER_STEP, None
            ] + np.arange(CONTEXT)
            exp_logits = forward(network, stream[positions])[0]
            target_exp_logits = exp_logits.ravel()[
                np.arange(0, exp_logits.size, CLASSES) + classes[1:][positions].ravel()
            ]
            probs = target_exp_logits / (
                exp_logits @ np.ones(CLASSES, exp_logits.dtype)
            )
            class_probs.append(
                probs[masks[batch_start : batch_start + WINDOWS_PER_STEP].ravel()]
            )
        log_probs = np.log(np.maximum(np.concatenate(class_probs), 1e-30))
        log_probs += np.log(model.share_of_class).take(stream[1:-CONTEXT])
        log_probs += model.log_backoff.take(
            stream[: -CONTEXT - 1].astype(np.int32) * CLASSES + classes[1:-CONTEXT]
        )
        scores.append(
            np.add.reduceat(log_probs, offsets[:-1], dtype=float) / np.log(10)
        )
    return np.concatenate(scores)


def bigram_score_gains(
    spark: SparkSession, model: LanguageModel, bigrams: DataFrame, subwords_col: str
) -> Column:
    """Return a column with each document's log10 probability gain from `bigrams`, which must be small enough to broadcast."""
    table = bigrams.toArrow().sort_by(
        [("previous", "ascending"), ("token", "ascending")]
    )
    previous, tokens, counts = (
        table[name].to_numpy() for name in ("previous", "token", "count")
    )
    gains = np.log10(1 + counts / (BACKOFF_COUNT * model.share_of_class[tokens]))
    lookup_bc = spark.sparkContext.broadcast(
        (np.append(previous << 16 | tokens, 1 << 32), np.append(gains, 0))
    )

    @F.arrow_udf("double")
    def sum_gains(subwords: pa.Array) -> pa.Array:
        (lookup_keys, lookup_gains), sums = lookup_bc.value, [np.zeros(0)]
        for stream, offsets in iter_token_streams(subwords):
            bigram_keys = pa.array(encode_bigrams(stream)).dictionary_encode()
            distinct_keys = bigram_keys.dictionary.to_numpy().astype(np.int64)
            positions = np.searchsorted(lookup_keys, distinct_keys)
            distinct_gains = np.where(
                lookup_keys[positions] == distinct_keys, lookup_gains[positions], 0
            )
            sums.append(
                np.add.reduceat(
                    distinct_gains.take(bigram_keys.indices.to_numpy()), offsets[:-1]
                )
            )
        return pa.array(np.concatenate(sums))

    return sum_gains(subwords_col)


def score_encoded_docs(
    encoded: DataFrame, model: LanguageModel, bigrams: DataFrame, pairs_per_pass: int
) -> DataFrame:
    """Return the documents of an ENCODED_SCHEMA table with `score`, their log10 probability under the model.

    The bigrams are split by previous token into chunks of about `pairs_per_pass`, which are broadcast one at a time.
    Their gains are additive, so the number of passes does not affect the scores.
    """
    spark = encoded.sparkSession
    model_bc = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def backoff_score(subwords: pa.Array) -> pa.Array:
        return pa.array(
            compute_backoff_scores(LanguageModel(*model_bc.value), subwords)
        )

    chunk_ids = (
        np.cumsum(sum_bigrams_by_cell(bigrams, F.col("previous"), F.lit(1), END + 1))
        // pairs_per_pass
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), END + 1]
    first_chunk, *other_chunks = (
        bigrams.where(F.col("previous").between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    )

    docs = encoded.where(F.col("place").isNotNull())
    score = backoff_score("subwords") + bigram_score_gains(
        spark, model, first_chunk, "subwords"
    )
    scores = docs.select("block", "place", "doc_id", "held_out", score.alias("score"))
    if not other_chunks:
        return scores
    path = f"{create_scratch_dir(spark)}/gains"
    for chunk in other_chunks:
        gains = docs.select(
            "block",
            "place",
            bigram_score_gains(spark, model, chunk, "subwords").alias("gain"),
        )
        gains.write.parquet(path, mode="append")
    gains = (
        spark.read.schema(gains.schema)
        .parquet(path)
        .groupBy("block", "place")
        .agg(F.sum("gain").alias("gain"))
    )
    return (
        scores.join(gains, ["block", "place"])
        .withColumn("score", F.col("score") + F.col("gain"))
        .drop("gain")
    )


def fit_and_score_docs(
    docs: DataFrame,
    held_out: Column,
    tokenizer_file: str | None = None,
    epochs: int = 1,
    pairs_per_pass: int = PAIRS_PER_PASS,
) -> DataFrame:
    """Train on the documents for which `held_out` is not true, then score all documents without truncation.

    Returns one row per input row, so duplicates are trained on and scored each time, and empty input yields no rows:

    * `n_tokens`, the number of words plus the end token, and `n_known`, how many of those occur in training;
    * `train_tokens`, the total number of words and end tokens in the training documents;
    * `base_score` and `score`, the text's log10 probability under the baseline and under the model.

    Null text is treated as empty, null ids are kept, identical texts get the same score, and extra columns are ignored.
    Without training documents, the scores come from the untrained model. The baseline is exact, while `score` varies
    slightly with the input partitioning, as in any training based on parameter averaging.
    """
    encoded = encode_corpus(docs, held_out, tokenizer_file)
    bigrams = count_bigrams(encoded)
    return (
        score_encoded_docs(
            encoded,
            fit_language_model(encoded, bigrams, epochs),
            bigrams,
            pairs_per_pass,
        )
        .join(score_unigram_baseline(encoded), ["block", "place"])
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def score_likelihood(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Score every document, holding out a seventh of them from training based on the CRC-32 of `doc_id`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = fit_and_score_docs(
        docs, held_out=F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    )
    if output_path is None:
        return scores
    scores.write.parquet(output_path)
    return spark.read.parquet(output_path)
