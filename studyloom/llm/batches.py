"""Vectorised Arrow batch utilities shared by the corpus jobs."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def slice_text_batch(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Split a batch into slices of similar byte size to bound task memory. Nulls become empty strings.

    Texts are never split, so a slice can exceed `max_bytes` by at most one text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    total_bytes = int(sizes.sum()) + 1
    slice_ids = (np.cumsum(sizes) - sizes) * -(-total_bytes // max_bytes) // total_bytes
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield texts[start:stop]


def get_utf8_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the `len(strings) + 1` offsets into it."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words in order, with each word's row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, row_indices)
        if is_nonempty.all()
        else (words.filter(is_nonempty), row_indices[is_nonempty])
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ..., start + length - 1` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.LargeStringArray) -> np.ndarray:
    """Hash each full string to 64 bits by summing its 8-byte lanes, each mixed with its distance from the end."""
    data, offsets = get_utf8_buffers(strings)
    lengths = np.diff(offsets)
    lane_counts = np.maximum(1, (lengths + 7) // 8)
    lane_offsets = 8 * concat_ranges(0, lane_counts)
    remaining = np.repeat(lengths, lane_counts) - lane_offsets
    lane_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lanes = (
        lane_view[np.repeat(offsets[:-1], lane_counts) + lane_offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(lanes + remaining.view(np.uint64) * GOLDEN_GAMMA),
        np.cumsum(lane_counts) - lane_counts,
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the edges `(left, right)` by vectorised union-find and return each node's root, its component's minimum."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots


def sum_vectors(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum all vectors of length `size` that `vector_fn` yields from each partition's batches.

    Each task computes a partial sum and Spark aggregates these by coordinate, so at most `size` values are collected
    to the driver, regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(vector_fn(batches), np.zeros(size))
        coordinates = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"coordinate": coordinates, "value": partial_sum[coordinates]}
        )

    sums = (
        df.mapInArrow(sum_partition, "coordinate bigint, value double")
        .groupBy("coordinate")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums["coordinate"].to_numpy()] = sums["value"].to_numpy()
    return total
