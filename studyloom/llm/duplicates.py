"""Near-duplicate text detection with SimHash and MinHash.

Both methods hash documents into buckets, compare only documents that share a bucket, and return connected components
rather than pairs. A skewed bucket may hold a large part of the corpus, so large buckets are split into bounded-size
tiles that together cover all of their pairs. Each tile emits only a spanning forest of the edges it finds.

Words are delimited by ASCII whitespace, and only A-Z are lowercased. A shingle is a sequence of consecutive words. A
text shorter than the shingle size yields a single shingle of all its words, and a null or blank text yields none.
"""

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studyloom.llm.batches import (
    GOLDEN_GAMMA,
    hash_strings,
    union_components,
    mix64,
    concat_ranges,
    split_words,
    slice_text_batch,
)
from studyloom.operators.skew_safe import contract_to_stars
from studyloom.sources.folders import create_scratch_dir, short_lived_scratch, staged
from studyloom.sources.settings import preferred_settings

SHINGLE_SEED = 42
SHINGLES_PER_BLOCK = 1 << 15

VERIFIED_LINKS = "high bigint, low bigint, jaccard double"

# Broadcast the component table (three numeric columns per linked document) when it has at most this many rows.
BROADCAST_DOCUMENTS = 2_000_000
SHORT_LIVED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash fingerprint from the XXH64 hashes of the text's shingles.

    A bit is set if it is set in more than half of the hashes. Repeated shingles count once per occurrence. A text
    with no shingles has fingerprint 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_BLOCK):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_BLOCK].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(value.as_py() or b"") for value in texts),
                "<i8",
            )
        )

    return simhash_udf(text.cast("binary"))


def build_covering_masks(radius: int) -> list[int]:
    """Build signed 64-bit masks such that any `radius` bits are all cleared by at least one mask.

    Follows Pagh, "CoveringLSH" (2018). Each bit position is assigned a non-zero vector of `radius + 1` bits, and each
    such vector v defines a mask: the positions whose vector has an odd dot product with v. The vectors of `radius`
    positions cannot span the space, so some v is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    masks = [
        sum(
            (vectors[bit % len(vectors)] & v).bit_count() % 2 << bit
            for bit in range(64)
        )
        for v in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each document's SimHash `fingerprint` and `component_id`, the minimum `doc_id` in its component.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`, and no such pair
    is missed. Null and blank texts have fingerprint 0 and are linked like any other text. The output has one row per
    input row. A row with a null `doc_id` creates no edges, and gets a component only if a row with a non-null `doc_id`
    has the same fingerprint. Texts are never truncated, a bit set in exactly half of the hashes is 0, empty input
    returns no rows, and extra columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{create_scratch_dir(spark)}/fingerprints"
    fingerprint = simhash(F.col("text"), shingle_words)
    fingerprints = docs.select(
        F.col("doc_id").cast("bigint"), fingerprint.alias("fingerprint")
    )
    fingerprints.write.parquet(path)
    fingerprints = spark.read.schema(fingerprints.schema).parquet(path)

    # Deduplicate identical fingerprints into one node, then assign each node to one bucket per mask.
    nodes = (
        fingerprints.where(F.col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in build_covering_masks(max_distance)
    ]
    bucket_members = nodes.withColumn("bucket", F.explode(F.array(*bucket_keys)))
    candidate_buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
        .select("bucket", F.ceil(2 * F.col("size") / tile_rows).alias("chunks"))
    )

    # A tile is a pair of chunks from one bucket, or the whole bucket if it has a single chunk. Spark estimates one
    # member row per fingerprint rather than one per mask, so without the merge hint it would broadcast millions of rows.
    num_chunks = F.col("chunks")
    chunk_id = F.pmod(F.xxhash64("node"), "chunks")
    other_chunk_id = F.col("other")
    tiles = (
        bucket_members.join(candidate_buckets.hint("rebalance").hint("merge"), "bucket")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .where((num_chunks == 1) | (chunk_id != other_chunk_id))
        .groupBy(
            F.struct(
                "bucket",
                F.least(chunk_id, other_chunk_id),
                F.greatest(chunk_id, other_chunk_id),
            )
        )
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        .select("members")
    )

    def find_hamming_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Compare all pairs within each tile, one offset at a time, vectorized across the tiles of a batch."""
        for batch in batches:
            ids, bits = (
                field.to_numpy() for field in batch["members"].flatten().flatten()
            )
            ids, node_indices = np.unique(ids, return_inverse=True)
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            tile_ends = np.repeat(np.cumsum(sizes), sizes)
            positions = np.arange(len(bits))
            roots = np.arange(len(ids))
            for offset in range(1, sizes.max(initial=0)):
                positions = positions[positions + offset < tile_ends[positions]]
                matches = positions[
                    np.bitwise_count(
                        (bits[positions] ^ bits[positions + offset]).view(np.uint64)
                    )
                    <= max_distance
                ]
                roots = union_components(
                    roots, node_indices[matches], node_indices[matches + offset]
                )
            yield pa.record_batch({"high": ids, "low": ids[roots]}).filter(
                ids != ids[roots]
            )

    star_edges = contract_to_stars(
        tiles.mapInArrow(find_hamming_edges, "high bigint, low bigint")
    )

    # Force sort-merge joins: both tables can have a row per document, and take many times their on-disk size when
    # broadcast.
    components = nodes.join(
        star_edges.hint("merge"), F.col("node") == F.col("high"), "left"
    ).select("fingerprint", F.coalesce("low", "node").alias("component_id"))
    return fingerprints.join(
        components.hint("rebalance").hint("merge"), "fingerprint", "left"
    ).select("doc_id", "fingerprint", "component_id")


def group_by_simhash(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return each document's SimHash (4-word shingles, 16 hex digits) and its component at Hamming distance <= 4."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    components = simhash_components(docs).withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )
    if output_path is None:
        return components
    components.write.parquet(output_path)
    return spark.read.parquet(output_path)


def hash_shingles(
    texts: pa.LargeStringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every shingle, in order, and the row index of the text it came from."""
    words, row_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(row_indices, minlength=len(texts))

    # Zero-pad between texts so that a short text's only shingle does not include words from the next text.
    padded_hashes = np.zeros(len(words) + (len(texts) + 1) * shingle_words, np.uint64)
    padded_hashes[np.arange(len(words)) + row_indices * shingle_words] = hash_strings(
        words
    )
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = (
        np.cumsum(word_counts) - word_counts + np.arange(len(texts)) * shingle_words
    )
    return mix64(rolling_hashes[concat_ranges(starts, shingle_counts)]), np.repeat(
        np.arange(len(texts)), shingle_counts
    )


def minhash(
    text: Column | str, num_permutations: int = 128, shingle_words: int = 5
) -> Column:
    """Compute a MinHash signature: the minimum 32-bit shingle hash under each of `num_permutations` hash functions.

    The hash functions are multiply-add-shift, a strongly universal family (Dietzfelbinger, 1996). The probability that
    two signatures match at a position is the Jaccard similarity of their texts. A text with no shingles has -1 at
    every position.
    """
    multipliers, addends = (
        mix64(np.arange(1, 2 * num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        .reshape(-1, 2)
        .T
    )

    def compute_signatures(texts: pa.LargeStringArray) -> np.ndarray:
        hashes, row_indices = hash_shingles(texts, shingle_words)
        min_hashes = np.full(
            (len(texts), num_permutations), np.iinfo(np.uint64).max, np.uint64
        )
        for start in range(0, len(hashes), SHINGLES_PER_BLOCK):
            keys = hashes[start : start + SHINGLES_PER_BLOCK] >> 32
            block_rows, row_starts = np.unique(
                row_indices[start : start + SHINGLES_PER_BLOCK], return_index=True
            )
            permuted, block_minima = np.empty_like(keys), []
            for multiplier, addend in zip(multipliers, addends):
                np.add(
                    np.multiply(keys, multiplier, out=permuted), addend, out=permuted
                )
                block_minima.append(np.minimum.reduceat(permuted, row_starts))
            min_hashes[block_rows] = np.minimum(
                min_hashes[block_rows], np.transpose(block_minima)
            )
        return (min_hashes >> 32).astype(np.int32).ravel()

    @F.arrow_udf("array<int>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [compute_signatures(batch) for batch in slice_text_batch(texts, 2 << 20)]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, num_permutations, dtype=np.int32), values
        )

    return minhash_udf(text)


def minhash_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two MinHash signatures match."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False)
    ) / F.size(left)


def minhash_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
    tile_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each document's `component_id`, the minimum `doc_id` reachable at Jaccard similarity >= `threshold`.

    Documents whose signatures match in an LSH band are candidates, and every edge is verified against the full shingle
    sets. With the default bands, the false negative rate is 1 in 20,000 at a similarity of 0.8 and far lower above it.
    Null and blank texts are treated as equal. The output has one row per input row, and a row with a null `doc_id`
    creates no edges. `jaccard` is the highest similarity among a document's verified edges, or null if it has none.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_dir(spark)
    docs = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    bucket_keys = [
        F.xxhash64(F.lit(band), F.slice("signature", 1 + band * band_rows, band_rows))
        for band in range(bands)
    ]
    banded_docs = (
        docs.where(F.col("doc_id").isNotNull())
        .withColumn("signature", minhash("text", bands * band_rows, shingle_words))
        .select(
            "doc_id",
            F.sha2("text", 256).alias("digest"),
            (F.octet_length("text") + 256).alias("weight"),
            F.array(*bucket_keys).alias("buckets"),
        )
    )
    banded_docs.write.parquet(f"{scratch_dir}/bands")
    banded_docs = spark.read.schema(banded_docs.schema).parquet(f"{scratch_dir}/bands")

    # Link exact duplicates to the copy with the minimum `doc_id`, and assign only that copy to buckets.
    unique_docs = banded_docs.groupBy("digest").agg(
        F.min(F.struct("doc_id", "weight", "buckets")).alias("first")
    )
    bucket_members = unique_docs.select(
        "first.doc_id", "first.weight", F.explode("first.buckets").alias("bucket")
    )
    id_ranges = banded_docs.groupBy("digest").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("last")
    )
    duplicates = banded_docs.join(
        id_ranges.where(F.col("low") < F.col("last")).hint("rebalance"), "digest"
    )
    duplicate_edges = duplicates.select(
        F.col("doc_id").alias("high"), "low", F.lit(1.0).alias("jaccard")
    )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        """Compare each probe with every document in the tile by exact Jaccard similarity, and return the edges."""
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        roots = np.arange(len(tile))
        hashes, row_indices = hash_shingles(
            tile["text"].cast(pa.large_string()).combine_chunks(), shingle_words
        )
        packed_pairs = np.sort(
            row_indices << 32 | np.unique(hashes, return_inverse=True)[1]
        )
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
        row_indices = packed_pairs >> 32
        shingle_ids = packed_pairs.astype(np.int32)
        row_offsets = np.searchsorted(row_indices, np.arange(len(tile) + 1))
        set_sizes = np.diff(row_offsets)
        max_similarities = np.full(len(tile), -1.0)
        for probe in np.flatnonzero(tile["probe"].to_numpy()):
            in_probe = np.zeros(len(hashes), bool)
            in_probe[shingle_ids[row_offsets[probe] : row_offsets[probe + 1]]] = True
            intersection_sizes = np.bincount(
                row_indices[in_probe[shingle_ids]], minlength=len(tile)
            )
            union_sizes = set_sizes + set_sizes[probe] - intersection_sizes
            similarities = np.where(
                union_sizes == 0, 1, intersection_sizes / np.maximum(union_sizes, 1)
            )
            matches = np.flatnonzero((similarities >= threshold) & (ids != ids[probe]))
            roots = union_components(roots, matches, np.full_like(matches, probe))
            max_similarities[matches] = np.maximum(
                max_similarities[matches], similarities[matches]
            )
            max_similarities[probe] = similarities[matches].max(
                initial=max_similarities[probe]
            )
        return pa.table(
            {"high": ids, "low": ids[roots], "jaccard": max_similarities}
        ).filter(max_similarities >= 0)

    # First pass: compare each document with the pivot (minimum `doc_id`) of each of its buckets. This resolves a
    # near-duplicate cluster of any size in linear time.
    num_chunks = F.col("chunks")
    chunk_id = F.pmod(F.xxhash64("doc_id"), "chunks")
    chunk_count_agg = F.ceil(F.sum("weight") / tile_bytes).alias("chunks")
    pivots = bucket_members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    candidates = bucket_members.join(
        pivots.where(F.col("size") > 1).hint("rebalance"), "bucket"
    ).drop("size")
    candidates.write.parquet(f"{scratch_dir}/shared")
    candidates = spark.read.schema(candidates.schema).parquet(f"{scratch_dir}/shared")
    docs.join(candidates.select("doc_id"), "doc_id", "left_semi").write.parquet(
        f"{scratch_dir}/candidates"
    )
    candidate_texts = spark.read.schema(docs.schema).parquet(
        f"{scratch_dir}/candidates"
    )

    pivot_pairs = (
        candidates.where(F.col("doc_id") != F.col("pivot"))
        .select("pivot", "doc_id", "weight")
        .distinct()
    )
    pivot_chunk_counts = (
        pivot_pairs.groupBy("pivot").agg(chunk_count_agg).hint("rebalance")
    )
    chunked_members = pivot_pairs.join(pivot_chunk_counts, "pivot").select(
        "pivot", chunk_id.alias("chunk"), "doc_id"
    )
    replicated_pivots = pivot_chunk_counts.select(
        "pivot", F.explode(F.sequence(F.lit(0), num_chunks - 1)), F.col("pivot")
    )
    first_pass_edges = staged(
        chunked_members.union(replicated_pivots)
        .withColumn("probe", F.col("doc_id") == F.col("pivot"))
        .join(candidate_texts, "doc_id")
        .groupBy("pivot", "chunk")
        .applyInArrow(verify_candidates, VERIFIED_LINKS)
    )
    star_edges = contract_to_stars(first_pass_edges)

    # Second pass: compare each document outside its bucket's largest component (flagged `stray`) with every document
    # in that bucket.
    with_roots = candidates.join(star_edges.toDF("doc_id", "root"), "doc_id", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    largest_components = (
        with_roots.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(F.max_by("root", F.struct("weight", "root")).alias("largest"))
    )
    flagged_members = with_roots.join(
        largest_components.hint("rebalance"), "bucket"
    ).withColumn("stray", F.col("root") != F.col("largest"))
    probe_chunk_count_agg = F.ceil(
        F.sum(F.when(F.col("stray"), F.col("weight"))) / tile_bytes
    ).alias("stray_chunks")
    unresolved_buckets = (
        flagged_members.groupBy("bucket")
        .agg(chunk_count_agg, probe_chunk_count_agg)
        .where(F.col("stray_chunks") > 0)
    )
    probe_chunk_id = F.pmod(F.xxhash64("doc_id"), "stray_chunks")
    member_tiles = F.transform(
        F.sequence(F.lit(0), F.col("stray_chunks") - 1),
        lambda i: i * num_chunks + chunk_id,
    )
    probe_tiles = F.when(
        F.col("stray"),
        F.sequence(
            probe_chunk_id * num_chunks, probe_chunk_id * num_chunks + num_chunks - 1
        ),
    )
    second_pass_edges = staged(
        flagged_members.join(unresolved_buckets.hint("rebalance"), "bucket")
        .withColumn(
            "tile",
            F.explode(
                F.array_union(member_tiles, F.coalesce(probe_tiles, member_tiles))
            ),
        )
        .withColumn(
            "probe",
            F.col("stray") & (F.floor(F.col("tile") / num_chunks) == probe_chunk_id),
        )
        .select("bucket", "tile", "doc_id", "probe")
        .join(candidate_texts, "doc_id")
        .groupBy("bucket", "tile")
        .applyInArrow(verify_candidates, VERIFIED_LINKS)
    )
    remaining_edges = second_pass_edges.unionByName(duplicate_edges)
    star_edges = contract_to_stars(
        star_edges.unionByName(remaining_edges.drop("jaccard"))
    ).toDF("doc_id", "root")
    max_jaccard = (
        first_pass_edges.unionByName(remaining_edges)
        .groupBy("high")
        .agg(F.max("jaccard"))
        .toDF("doc_id", "jaccard")
    )
    results = docs.join(star_edges, "doc_id", "left").join(
        max_jaccard, "doc_id", "left"
    )
    return results.select(
        "doc_id", F.coalesce("root", "doc_id").alias("component_id"), "jaccard"
    )


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per value."""
    hex_values = F.transform(
        signature, lambda value: F.substring(F.lpad(F.hex(value), 16, "0"), 9, 8)
    )
    return F.lower(F.array_join(hex_values, ""))


def compare_version_fingerprints(
    corpus: DataFrame, versions: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compare each document with its other versions and with the rest of the corpus.

    Each row of `versions` has a document's `doc_id` and `text`, plus a `<name>_text` column for each entry in `names`.
    The text columns are replaced by their MinHash signatures, `fingerprint` and `<name>_fingerprint`, and the estimated
    similarity `near_<name>`. `component_id` and `jaccard` come from running `minhash_components` on the full `corpus`.

    Null texts are treated as empty, texts are never truncated, and identical texts have identical fingerprints. The
    output has one row per row of `versions`, including duplicates, so empty input returns no rows. Existing columns
    with the same names as the added columns are overwritten.
    """
    # Release the band join's intermediate files before processing the texts again.
    spark = corpus.sparkSession
    path = f"{create_scratch_dir(spark)}/groups"
    with short_lived_scratch(), preferred_settings(spark, SHORT_LIVED_SHUFFLES):
        minhash_components(corpus).where(
            F.col("jaccard").isNotNull()
        ).distinct().write.parquet(path)
    components = spark.read.parquet(path)

    text_cols = ["text", *(f"{name}_text" for name in names)]
    signatures = versions.drop("component_id", "jaccard").withColumns(
        {col_name: minhash(col_name) for col_name in text_cols}
    )
    derived_cols = {"fingerprint": signature_to_hex("text")}
    for name in names:
        derived_cols[f"{name}_fingerprint"] = signature_to_hex(f"{name}_text")
        derived_cols[f"near_{name}"] = minhash_similarity("text", f"{name}_text")
    return (
        signatures.withColumns(derived_cols)
        .drop(*text_cols)
        .join(
            (
                F.broadcast(components)
                if components.count() <= BROADCAST_DOCUMENTS
                else components
            ),
            "doc_id",
            "left",
        )
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )


def group_by_minhash(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return each document's component, linking texts whose 5-word shingles have Jaccard similarity >= 0.8."""
    components = minhash_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
    if output_path is None:
        return components
    components.write.parquet(output_path)
    return spark.read.parquet(output_path)
