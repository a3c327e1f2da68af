"""Group spelling variants (words one edit away from a much more frequent word) under their most common form.

Two distinct words are one insertion, deletion or substitution apart if and only if their common prefix and suffix
lengths sum to at least the longer length minus one. This check is vectorised over pairs of blocks of padded code-point
matrices.

Blocking limits the comparisons to candidate pairs. The edit falls in one half of the longer word, so the words match in
the other half. Words are therefore assigned to *cells* keyed by the longer length, the *gap* (the range that may
contain the edit) and the text on both sides of the gap. Oversized cells are split by halving the gap until they are
small enough or the gap is a single position. No pair is missed, and the cost stays linear in the vocabulary size even
if a third of the words share a stem.
"""

import string
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.batches import get_utf8_buffers
from studyloom.operators.skew_safe import resolve_chains
from studyloom.sources.folders import staged

LATIN_RUN = r"[A-Za-zÀ-ÿ]+"

BLOCK_WORDS = 128
SHARD_CODE_POINTS = 1 << 21
PADDING = -1


def explode_words(docs: DataFrame, pattern: str = LATIN_RUN) -> DataFrame:
    """Return a (`doc_id`, `word`) row for every match of `pattern` in the full text, lowercasing only A-Z.

    Null or empty texts produce no rows, duplicate rows are not removed, and extra columns are ignored.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowered, F.lit(pattern), 0)).alias("word"),
    )


def assign_blocking_cells(vocabulary: DataFrame, cell_words: int) -> DataFrame:
    """Return one row per `word` and blocking `cell`, with the word's `n` and the cell's `longer`, `start` and `stop`.

    A word can be the longer or shorter side of a pair, so it is assigned to cells for two lengths. The gap `start:stop`
    indexes into the longer word. A cell has at most `cell_words` words, unless its gap is a single position.
    """
    word = F.col("word")
    longer = F.col("longer")
    start = F.col("start")
    stop = F.col("stop")
    middle = F.floor((start + stop) / 2).cast("int")
    halves = F.array(F.array(start, middle), F.array(middle, stop))
    members = vocabulary.select(
        word,
        "n",
        F.explode(F.array(F.length(word), F.length(word) + 1)).alias("longer"),
    )
    members = members.withColumns({"start": F.lit(0), "stop": longer})
    finalised_dfs = []
    while True:
        members = (
            members.withColumn("gap", F.explode(halves))
            .select(
                word,
                "n",
                longer,
                F.col("gap")[0].alias("start"),
                F.col("gap")[1].alias("stop"),
            )
            .where(start < stop)
            .withColumn(
                "cell",
                F.xxhash64(
                    longer, start, F.left(word, start), F.right(word, longer - stop)
                ),
            )
        )
        cell_sizes = members.where(stop - start > 1).groupBy("cell").count()
        oversized_cells = staged(
            cell_sizes.where(F.col("count") > cell_words).select(
                F.col("cell").alias("crowded")
            )
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, [*finalised_dfs, members])
        is_oversized = (F.col("cell") == F.col("crowded")) & (stop - start > 1)
        finalised_dfs.append(members.join(oversized_cells, is_oversized, "left_anti"))
        members = staged(members.join(oversized_cells, is_oversized, "left_semi"))


def build_code_point_matrices(
    words: pa.LargeStringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return code-point matrices of the words and the reversed words, one word per column, padded at the end."""
    code_points = np.frombuffer(
        get_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
    )
    is_letter = np.arange(width) < pc.utf8_length(words).to_numpy()[:, None]
    min_dtype = np.min_scalar_type(-int(code_points.max(initial=0)) - 1)
    forward, backward = np.full((2, *is_letter.shape), PADDING, min_dtype)
    forward[is_letter] = code_points
    backward[:, ::-1][is_letter[:, ::-1]] = code_points
    return np.ascontiguousarray(forward.T), np.ascontiguousarray(backward.T)


def common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of left and right columns selected by `mask`."""
    is_match = mask.copy()
    lengths = np.zeros(mask.shape, np.min_scalar_type(2 * len(left)))
    for left_chars, right_chars in zip(left, right):
        is_match &= left_chars[:, None] == right_chars
        if not is_match.any():
            break
        lengths += is_match
    return lengths


def find_single_edit_pairs(
    members: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of word pairs at edit distance one, one tile at a time.

    `members` must have a single `longer` length and be sorted by cell. It is split into blocks, and a tile is a pair
    of blocks that share a cell. Deleting any letter from a run of equal letters gives the same word, so to avoid
    duplicates a pair is emitted only for the gap that contains its first mismatch.
    """
    longer = members["longer"][0].as_py()
    words = members["word"].cast(pa.large_string()).combine_chunks()
    cells, starts, stops = (
        members[name].to_numpy() for name in ("cell", "start", "stop")
    )
    forward, backward = build_code_point_matrices(words, longer)
    is_longer = forward[-1] != PADDING
    for left_start in range(0, len(words), BLOCK_WORDS):
        left = slice(left_start, left_start + BLOCK_WORDS)
        for right_start in range(
            left_start,
            np.searchsorted(cells, cells[left][-1], side="right"),
            BLOCK_WORDS,
        ):
            right = slice(right_start, right_start + BLOCK_WORDS)
            is_candidate = (cells[left, None] == cells[right]) & (
                is_longer[left, None] | is_longer[right]
            )
            is_candidate = (
                np.triu(is_candidate, 1) if left_start == right_start else is_candidate
            )
            prefix_lengths = common_prefix_lengths(
                forward[:, left], forward[:, right], is_candidate
            )
            suffix_lengths = common_prefix_lengths(
                backward[:, left], backward[:, right], is_candidate
            )
            i, j = np.nonzero(
                is_candidate & (prefix_lengths + suffix_lengths >= longer - 1)
            )
            edit_pos = prefix_lengths[i, j]
            i = left_start + i
            j = right_start + j
            in_gap = (np.maximum(starts[i], starts[j]) <= edit_pos) & (
                edit_pos < np.minimum(stops[i], stops[j])
            )
            yield i[in_gap], j[in_gap]


def summarise_shard(shard: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word that has any at edit distance one.

    The shard must contain complete cells. Pairs are aggregated locally, so they are never shuffled.
    """
    shard = shard.sort_by([("n", "descending"), ("word", "ascending")])
    shard = shard.append_column("merit", pa.array(np.arange(len(shard))))
    _, cell_idx, cell_sizes = np.unique(
        shard["cell"].to_numpy(), return_inverse=True, return_counts=True
    )
    members = shard.filter(cell_sizes[cell_idx] > 1).sort_by(
        [("longer", "ascending"), ("cell", "ascending")]
    )

    n_near = np.zeros(len(shard), np.int64)
    best_ranks = np.full(len(shard), len(shard))
    for start, stop in pairwise(
        [*np.unique(members["longer"].to_numpy(), return_index=True)[1], len(members)]
    ):
        ranks = members["merit"][start:stop].to_numpy()
        for i, j in find_single_edit_pairs(members[start:stop]):
            word_ranks = ranks[np.concatenate([i, j])]
            neighbours = ranks[np.concatenate([j, i])]
            np.add.at(n_near, word_ranks, 1)
            np.minimum.at(best_ranks, word_ranks, neighbours)
    matched_idx = np.flatnonzero(n_near)
    neighbours = shard.take(best_ranks[matched_idx])
    columns = [
        shard["word"].take(matched_idx),
        n_near[matched_idx],
        neighbours["word"],
        neighbours["n"],
    ]
    return pa.table(columns, ["word", "n_near", "form", "form_n"])


def group_spelling_variants(
    words: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    cell_words: int = 2048,
) -> DataFrame:
    """Group spelling variants, given one `word` row per occurrence. Returns one row per distinct eligible word.

    A word is eligible if it has at least `min_length` code points (with no upper limit) and its count `n` is at least
    `min_count`. `n_near` counts the eligible words at edit distance one. The most frequent of these, with ties broken
    by code-point order, becomes its `form` if that word's count `form_n` is at least `dominance` times `n`; otherwise
    both are null. `root` is the end of the chain of forms, or the word itself. Null and invalid UTF-8 words are
    skipped, empty input returns no rows, and extra columns are ignored regardless of name.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could run in a circle"
        )
    word, n = F.col("word"), F.col("n")
    counts = (
        words.where(F.length(word) >= min_length)
        .groupBy(word)
        .agg(F.count("*").alias("n"))
    )
    vocabulary = staged(counts.where((n >= min_count) & F.is_valid_utf8(word)))

    # Each word belongs to about four cells. Size shards by total text length so long words cannot overload a task.
    total_code_points = vocabulary.agg(F.sum(F.length(word) + 1)).first()[0] or 0
    num_shards = 1 + 4 * total_code_points // SHARD_CODE_POINTS
    neighbours_df = (
        assign_blocking_cells(vocabulary, cell_words)
        .withColumn("shard", F.pmod("cell", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            summarise_shard, "word string, n_near bigint, form string, form_n bigint"
        )
        .groupBy(word)
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min_by("form", F.struct(-F.col("form_n"), "form")).alias("form"),
            F.max("form_n").alias("form_n"),
        )
    )

    def null_unless_dominant(name: str) -> Column:
        return F.when(F.col("form_n") >= dominance * n, F.col(name))

    variants_df = vocabulary.join(neighbours_df, "word", "left").fillna(0, "n_near")
    variants_df = staged(
        variants_df.withColumns(
            {name: null_unless_dominant(name) for name in ("form", "form_n")}
        )
    )
    roots_df = resolve_chains(
        variants_df.where(F.col("form").isNotNull())
        .select(word, "form")
        .toDF("node", "target")
    )
    return variants_df.join(roots_df, word == F.col("node"), "left").select(
        word, "form", F.coalesce("target", word).alias("root"), n, "n_near", "form_n"
    )


def group_spellings(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Group spelling variants of the Latin-script words in all documents, then write and return the result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    group_spelling_variants(explode_words(docs)).write.parquet(output_path)
    return spark.read.parquet(output_path)
