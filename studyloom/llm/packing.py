"""Final steps before training: pack documents into sequences and shuffle rows into shards."""

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm import bm25
from studyloom.llm.batches import GOLDEN_GAMMA, mix64, concat_ranges
from studyloom.llm.subwords import encode_texts, load_encoder
from studyloom.operators.skew_safe import add_row_numbers
from studyloom.sources.folders import create_scratch_dir

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "bm25 double"
)

# One row per index shard, with its totals, document ids and token ids.
CORPUS_SHARDS_SCHEMA = f"shard bigint, n_docs bigint, n_words bigint, n_tokens bigint, doc_ids array<bigint>, ids binary, {bm25.SHARDS}"
SHARDS_PER_TASK = 1 << 22

# A lane is a series of consecutive context windows. Each has a seed document that serves as its BM25 query.
# Lanes are filled together so that one pass over the index serves many seeds.
WINDOWS_PER_LANE = 32

# A claim assigns a document to a lane: document number, lane, token offset in the lane, assignment order and score.
CLAIM_DTYPE = np.dtype(
    [
        ("number", "<i8"),
        ("lane", "<i4"),
        ("position", "<i8"),
        ("turn", "<i8"),
        ("score", "<f4"),
    ]
)

# Per-process memory limits: query words per pass, claims buffered before a flush, and claims to broadcast.
WORDS_PER_PASS = 1 << 21
HELD_CLAIMS = 1 << 20
BROADCAST_CLAIMS = 1 << 20

FEISTEL_ROUNDS = 8


def iter_bounded_tables(
    batches: Iterator[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.Table]:
    """Yield the rows in order as tables of at most `max_rows`, each exceeding `max_bytes` by at most one text."""
    buffered, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        while len(batch):
            cumulative_bytes = n_bytes + np.cumsum(
                pc.binary_length(batch["text"]).to_numpy()
            )
            count = min(
                np.searchsorted(cumulative_bytes, max_bytes) + 1,
                max_rows - n_rows,
                len(batch),
            )
            buffered.append(batch[:count])
            n_bytes = cumulative_bytes[count - 1]
            n_rows = n_rows + count
            batch = batch[count:]
            if n_bytes >= max_bytes or n_rows == max_rows:
                yield pa.Table.from_batches(buffered)
                buffered, n_bytes, n_rows = [], 0, 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def index_corpus(
    docs: DataFrame,
    end_id: int,
    tokenizer_file: str | None,
    shard_bytes: int,
    shard_rows: int,
) -> DataFrame:
    """Tokenise and index all documents without a shuffle, and stage the shards with CORPUS_SHARDS_SCHEMA."""
    if not 0 < shard_rows <= bm25.MAX_SHARD_ROWS:
        raise ValueError(f"a shard can have 1 to {bm25.MAX_SHARD_ROWS} rows")
    docs = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    n_rows, total_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        load_encoder(tokenizer_file)
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() * SHARDS_PER_TASK
        for shard_id, table in enumerate(
            iter_bounded_tables(batches, shard_bytes, shard_rows), first_shard_id
        ):
            texts = table["text"].cast(pa.large_string()).combine_chunks()
            token_ids, offsets = encode_texts(broadcast_encoder.value, texts)
            # Arrow's pool retains the memory freed after encoding; release it so that indexing can use it.
            pa.default_memory_pool().release_unused()
            postings = bm25.posting_lists(texts)
            doc_numbers = shard_id << bm25.ROW_BITS | np.arange(len(table))
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "n_docs": [len(table)],
                    "n_words": [int(postings["counts"].sum())],
                    "n_tokens": [len(token_ids) + len(table)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(table)], table["doc_id"].combine_chunks()
                    ),
                    "ids": [
                        np.insert(token_ids, offsets[1:], end_id)
                        .astype("<u4", copy=False)
                        .tobytes()
                    ],
                    **bm25.pack_shard(
                        {
                            "numbers": doc_numbers,
                            "tokens": np.diff(offsets) + 1,
                            **postings,
                        }
                    ),
                }
            )

    # Coalesce small input partitions, since each shard adds overhead to every search.
    docs = docs.coalesce(
        1 + max((total_bytes or 0) // shard_bytes, n_rows // shard_rows)
    )
    shards = docs.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        build_shards, CORPUS_SHARDS_SCHEMA
    )
    return bm25.ShardStage(docs.sparkSession).store(shards)


class LaneState:
    """Tracks each lane's seed document and token length, and the total number of documents assigned."""

    def __init__(self, seeds: np.ndarray, window: int):
        self.seeds = seeds
        self.ends = seeds["tokens"].copy()
        self.placed = len(seeds)
        self.window = window
        self.queue = np.arange(len(seeds))

    def next_in_turn(self) -> np.ndarray:
        """Return the next lanes in round-robin order: as many as fit in WORDS_PER_PASS seed words, and at least one."""
        count = max(
            np.searchsorted(
                np.cumsum(self.seeds["words"][self.queue]), WORDS_PER_PASS, side="right"
            ),
            1,
        )
        lanes, self.queue = self.queue[:count], np.roll(self.queue, -count)
        return lanes

    def claim(self, lanes: np.ndarray, hits: bm25.Hits) -> np.ndarray:
        """Assign each lane its best unclaimed hit in round-robin order, and return the CLAIM_DTYPE records.

        A document that starts a window or overflows into it becomes that window's seed. A lane waits for the next
        search once its seed changes or all its hits are claimed. This guarantees that each assignment is a top-scoring
        unused document across the whole corpus, however few hits a search returns.
        """
        claims = []
        is_claimed = np.zeros(len(hits.documents), bool)
        pending = deque(enumerate(lanes))
        while pending:
            row, lane = pending.popleft()
            rank = is_claimed[hits.places[row]].argmin()
            doc_idx = hits.places[row, rank]
            window_offset = self.ends[lane] % self.window
            if is_claimed[doc_idx]:
                continue
            is_claimed[doc_idx], best_doc = True, hits.documents[doc_idx]
            claims.append(
                (
                    best_doc["number"],
                    lane,
                    self.ends[lane],
                    self.placed,
                    hits.scores[row, rank],
                )
            )
            self.ends[lane] += best_doc["tokens"]
            self.placed += 1
            if window_offset == 0 or window_offset + best_doc["tokens"] > self.window:
                self.seeds[lane] = best_doc
            else:
                pending.append((row, lane))
        return np.array(claims, CLAIM_DTYPE)


def assign_docs_to_lanes(
    index: bm25.Index, n_lanes: int, window: int, least_removal: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign all documents to `n_lanes` lanes, and return a DataFrame of claims and the lane lengths.

    Executors run the searches, and the driver resolves conflicts between lanes that match the same document. The
    driver holds only one pass's hits and a buffer of recent claims. The buffer is flushed when it reaches half the
    index size (and at least `least_removal`) or HELD_CLAIMS. Flushed documents are removed from the index so that
    later passes scan less data.
    """
    spark = index.shards.sparkSession
    state = LaneState(bm25.first_documents(index, n_lanes), window)
    path, n_indexed, used_docs = (
        f"{create_scratch_dir(spark)}/claims",
        index.documents,
        state.seeds["number"].copy(),
    )
    buffered = np.array(
        [(doc_number, lane, 0, lane, 0) for lane, doc_number in enumerate(used_docs)],
        CLAIM_DTYPE,
    )
    stage = bm25.ShardStage(spark)

    def flush_claims(claims: np.ndarray) -> None:
        table = pa.table({name: claims[name].copy() for name in CLAIM_DTYPE.names})
        spark.createDataFrame(table).write.parquet(path, mode="append")

    while state.placed < index.documents:
        if len(buffered) >= min(max(n_indexed // 2, least_removal), HELD_CLAIMS):
            flush_claims(buffered)
            # Keep the current seeds, since their query words are read from the index.
            removable_docs = np.setdiff1d(used_docs, state.seeds["number"])
            index = bm25.remove_documents(index, removable_docs, stage)
            n_indexed = n_indexed - len(removable_docs)
            buffered, used_docs = buffered[:0], state.seeds["number"].copy()
        active_lanes = state.next_in_turn()
        claims = state.claim(
            active_lanes,
            bm25.search(index, state.seeds["number"][active_lanes], used_docs),
        )
        buffered, used_docs = np.append(buffered, claims), np.append(
            used_docs, claims["number"]
        )
    flush_claims(buffered)
    return spark.read.parquet(path), state.ends


def split_docs_at_windows(
    corpus: DataFrame,
    claims: DataFrame,
    lane_lengths: np.ndarray,
    n_tail_groups: int,
    window: int,
) -> DataFrame:
    """Split each document into pieces at the window boundaries of its lane.

    The full windows of all lanes come first. The partial last windows (tails) are then concatenated into
    `n_tail_groups` groups, each starting on a window boundary.
    """
    full_lengths = lane_lengths - lane_lengths % window
    lane_starts = np.cumsum(full_lengths) - full_lengths
    tail_starts = np.zeros(len(lane_lengths), np.int64)
    cursor = full_lengths.sum()
    for group in range(n_tail_groups):
        for lane in range(group, len(lane_lengths), n_tail_groups):
            tail_starts[lane] = cursor
            cursor += lane_lengths[lane] % window
        cursor += -cursor % window

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in bm25.unpack_shards(batches):
            lane, position, score = (
                shard[name].values.to_numpy() for name in ("lane", "position", "score")
            )
            doc_lengths = shard["tokens"]
            # Each document has one span in its lane's full windows and one in the tail. Either may be empty.
            head_lengths = np.clip(full_lengths[lane] - position, 0, doc_lengths)
            starts = np.column_stack(
                [
                    lane_starts[lane] + position,
                    tail_starts[lane] + position + head_lengths - full_lengths[lane],
                ]
            )
            starts = starts.ravel()
            lengths = np.column_stack(
                [head_lengths, doc_lengths - head_lengths]
            ).ravel()
            piece_counts = np.where(
                lengths > 0, (starts + lengths - 1) // window - starts // window + 1, 0
            )
            span_idx = np.repeat(np.arange(len(starts)), piece_counts)
            sequence_ids = concat_ranges(starts // window, piece_counts)
            piece_starts = np.maximum(sequence_ids * window, starts[span_idx])
            doc_idx = span_idx // 2
            split_points = np.append(
                piece_starts + (np.cumsum(lengths) - lengths - starts)[span_idx],
                doc_lengths.sum(),
            )
            buffers = [
                None,
                pa.py_buffer((4 * split_points).astype(np.int32)),
                shard["ids"].as_buffer(),
            ]
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values.take(doc_idx),
                    "start": split_points[:-1]
                    - (np.cumsum(doc_lengths) - doc_lengths)[doc_idx],
                    "length": np.diff(split_points),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                    "doc_tokens": doc_lengths[doc_idx],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % window,
                    "bm25": score[doc_idx].astype(float),
                }
            )

    shard_claims = (
        claims.groupBy(F.shiftright("number", bm25.ROW_BITS).alias("shard"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("number", "lane", "position", "score"))
            ).alias("claims")
        )
        .select("shard", "claims.lane", "claims.position", "claims.score")
    )
    shard_claims = shard_claims.hint(
        "broadcast" if claims.count() <= BROADCAST_CLAIMS else "merge"
    )
    return (
        corpus.select("shard", "doc_ids", "tokens", "ids")
        .join(shard_claims, "shard")
        .mapInArrow(split_into_pieces, PIECES_SCHEMA)
    )


def pack_by_retrieval(
    docs: DataFrame,
    window: int = 1024,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    shard_bytes: int = 8 << 20,
    shard_rows: int = 4096,
    max_lanes: int = 2048,
) -> DataFrame:
    """Pack lexically related documents into sequences of `window` tokens, splitting them into pieces as needed.

    Index shards hold up to about `shard_bytes` of text and at most `shard_rows` rows. Each seed document queries all
    shards with all its words and retrieves the best unused documents in the corpus, so the cost is proportional to the
    number of seeds times the number of documents. Up to `max_lanes` seeds share one pass over the index; more lanes
    mean fewer passes but more memory. No document is used twice, and there are no more short sequences than shards.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens` tokens, the token `ids`
    as little-endian uint32, `sequence_id`, `offset` and the document's `bm25` retrieval score. `end_id` is appended to
    every document, so a null or empty text is one token. Long documents span as many sequences as needed. Rows with a
    null `doc_id` are kept, duplicate rows are packed separately, other columns are ignored, and empty input returns no
    rows. The initial seeds and tie-breaking between equal scores depend on the input's partitioning and row order.
    """
    spark = docs.sparkSession
    corpus = index_corpus(docs, end_id, tokenizer_file, shard_bytes, shard_rows)
    n_shards, n_docs, n_words, n_tokens = corpus.agg(
        F.count("*"), *map(F.sum, ("n_docs", "n_words", "n_tokens"))
    ).first()
    if not n_shards:
        return spark.createDataFrame([], PIECES_SCHEMA)
    index = bm25.open_index(
        corpus, min(spark.sparkContext.defaultParallelism, n_shards), n_docs, n_words
    )
    n_lanes = min(
        max(n_tokens // (window * WINDOWS_PER_LANE), n_shards), max_lanes, n_docs
    )
    claims, lane_lengths = assign_docs_to_lanes(
        index, n_lanes, window, least_removal=shard_rows
    )
    return split_docs_at_windows(
        corpus, claims, lane_lengths, min(-(-n_docs // shard_rows), n_lanes), window
    )


def assemble_sequences(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded `tokens` count, and its pieces' `doc_ids` and `offsets`.

    A short sequence is padded to `window` with id 0, unless its length is a power of two.
    """
    tokens = F.col("tokens")
    padded_tokens = F.when(F.bit_count(tokens) == 1, tokens).otherwise(window)
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, (4 * padded_tokens).cast("int"), F.lit(b"\0")
            ).alias("ids"),
            tokens,
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_documents(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences, and return the pieces with a CRC-32 in place of their token ids.

    If `output_path` is set, the `pieces` and assembled `sequences` are written to subdirectories of it.
    """
    pieces = pack_by_retrieval(spark.read.parquet(f"{data_dir}/documents.parquet"))
    if output_path is not None:
        pieces.write.parquet(f"{output_path}/pieces")
        pieces = spark.read.parquet(f"{output_path}/pieces")
        assemble_sequences(pieces).write.parquet(f"{output_path}/sequences")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
    )


def feistel_permute(
    indices: np.ndarray, size: int, seed: int, inverse: bool = False
) -> np.ndarray:
    """Apply a seeded permutation of [0, size) to `indices`, or the inverse permutation if `inverse` is set.

    A Feistel network permutes integers of an even bit width. Out-of-range results are permuted again until they are
    below `size` (cycle walking; Black and Rogaway, 2002), which takes at most four iterations on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = mix64(
        np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed % 2**64)
    )
    values = indices.astype(np.uint64)
    if np.any(values >= size):
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.view(np.int64)


def assign_shards(
    df: DataFrame, order_by: Sequence[Column | str], shards: int, seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` columns by shuffling the rows reproducibly and distributing them round-robin.

    Rows are numbered by `order_by`, nulls first, and the row numbers are permuted. Shard sizes differ by at most one
    row and slots are contiguous. The row number at a given shard and slot is
    `feistel_permute(slot * shards + shard, n_rows, seed, inverse=True)`. Ties in `order_by` are broken arbitrarily.
    Existing `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    base_df = df.drop("shard", "slot")
    keyed_df = base_df.select(
        F.struct(*order_by).alias("key"), F.struct("*").alias("row")
    )
    numbered_df = add_row_numbers(keyed_df, ["key"], "number", first=0)
    n_rows = numbered_df.count()

    @F.arrow_udf("bigint")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(feistel_permute(row_numbers.to_numpy(), n_rows, seed))

    position = F.col("place")
    return numbered_df.withColumn("place", permute_row_numbers("number")).select(
        "row.*",
        (position % shards).cast("int").alias("shard"),
        F.floor(position / shards).alias("slot"),
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `shard`, `slot`, `size` (text length in bytes plus one) and the CRC-32 of its text.

    Null text is treated as empty. The sharding strategy (`law`) is 'rows', meaning equal row counts. `grown_shard` is
    null because adding a shard redistributes all rows. If `output_path` is set, the documents are written partitioned
    by shard, and reading a shard's files in name order yields its rows in slot order.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    digest_cols = [
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    ]
    if output_path is None:
        assignments = assign_shards(
            docs.select("doc_id", *digest_cols),
            ["doc_id", "size", "text_crc32"],
            shards,
            seed,
        )
    else:
        sharded_docs = assign_shards(docs, ["doc_id", *digest_cols], shards, seed)
        sorted_docs = sharded_docs.repartitionByRange(
            "shard", "slot"
        ).sortWithinPartitions("shard", "slot")
        sorted_docs.write.partitionBy("shard").parquet(output_path)
        assignments = (
            spark.read.schema(sharded_docs.schema)
            .parquet(output_path)
            .select("doc_id", *digest_cols, "shard", "slot")
        )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
