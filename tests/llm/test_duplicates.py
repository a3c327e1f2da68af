"""Test SimHash and MinHash near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from studyloom.llm import duplicates
from studyloom.llm.duplicates import (
    build_covering_masks,
    compare_version_fingerprints,
    group_by_simhash,
    minhash,
    minhash_components,
    simhash_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_vocabulary,
    generate_text,
    reference_shingles,
)
from tests.support import count_exchanged_rows, first_arguments


@pytest.fixture(scope="module")
def texts():
    """Return texts keyed by doc_id.

    Includes edge cases, unrelated texts, exact duplicates, a near-duplicate cluster, a chain of cumulative edits
    and texts that share a passage.
    """
    rng = random.Random(1)
    vocabulary = generate_vocabulary(1)
    base_words = generate_text(rng, vocabulary, 400).split()
    edited_words = generate_text(rng, vocabulary, 300).split()
    shared_passage = generate_text(rng, vocabulary, 80)
    corpus = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, vocabulary, 60) for _ in range(20)),
        *[generate_text(rng, vocabulary, 30)] * 30,
    ]
    for _ in range(40):
        position = rng.randrange(400)
        corpus.append(
            " ".join(
                [*base_words[:position], rng.choice(vocabulary), *base_words[position:]]
            )
        )
        edited_words[rng.randrange(300)] = rng.choice(vocabulary)
        corpus += [
            " ".join(edited_words),
            f"{shared_passage} {generate_text(rng, vocabulary, rng.randint(5, 25))}",
        ]
    rng.shuffle(corpus)
    return {7 * i - 100: text for i, text in enumerate(corpus)}


def reference_simhash(text):
    hashes = [
        xxh64_intdigest(shingle.encode(), 42) for shingle in reference_shingles(text, 4)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_all_bit_differences_at_hamming_radius(radius):
    bit_diffs = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)],
        np.uint64,
    )
    assert np.any(
        [bit_diffs.view(np.int64) & mask == 0 for mask in build_covering_masks(radius)],
        axis=0,
    ).all()


@pytest.mark.parametrize("tile_rows", [4096, 4])
def test_simhash_components_match_brute_force(spark, texts, tile_rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    rows = simhash_components(
        documents(spark, texts.items()), tile_rows=tile_rows
    ).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {
        row.doc_id: row.component_id for row in rows
    } == reference_connected_components(texts, edges)


def test_simhash_buckets_are_not_broadcast(spark, texts, tmp_path):
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    with first_arguments(duplicates, "contract_to_stars") as edge_dfs:
        assert group_by_simhash(spark, str(tmp_path)).count() == len(texts)
    assert count_exchanged_rows(edge_dfs[0], "Broadcast") == []


def test_simhash_components_join_to_documents_without_broadcast(spark, texts):
    assert (
        count_exchanged_rows(
            simhash_components(documents(spark, texts.items())), "Broadcast"
        )
        == []
    )


@pytest.mark.parametrize("tile_bytes", [2 << 20, 12_000])
def test_minhash_components_match_brute_force(spark, texts, tile_bytes):
    shingles = {
        doc_id: set(reference_shingles(text, 5)) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    rows = minhash_components(
        documents(spark, texts.items()), tile_bytes=tile_bytes
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        reference_connected_components(texts, edges).items()
    )
    for row in rows:
        matched_pairs = [
            (shingles[a], shingles[b]) for a, b in edges if row.doc_id in (a, b)
        ]
        assert row.jaccard in (
            {len(a & b) / len(a | b) if a else 1 for a, b in matched_pairs} or {None}
        )


def test_version_comparison_returns_fingerprints_similarity_and_verified_component(
    spark,
):
    words = generate_vocabulary(2, 104)
    schema = "doc_id bigint, text string, old_text string"
    full_text = " ".join(words)
    truncated_text = " ".join(words[:94])
    rows = [
        (1, full_text, truncated_text),
        (2, truncated_text, full_text),
        (2, truncated_text, full_text),
        (None, full_text, full_text),
    ]
    docs_df = documents(
        spark,
        rows + [(10 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
        schema,
    )
    null_id_row, first, second, duplicate, *edge_cases = (
        compare_version_fingerprints(docs_df, docs_df, ["old"])
        .orderBy("doc_id")
        .collect()
    )

    assert (
        second == duplicate
        and first.fingerprint == second.old_fingerprint == null_id_row.fingerprint
    )
    assert (second.component_id, second.jaccard, second.near_old) == (
        1,
        0.9,
        pytest.approx(0.9, abs=0.1),
    )
    assert (null_id_row.component_id, null_id_row.jaccard, null_id_row.near_old) == (
        None,
        None,
        1,
    )
    assert [(row.component_id, row.near_old) for row in edge_cases] == [(10, 1)] * 3 + [
        (row.doc_id, 0) for row in edge_cases[3:]
    ]
    assert compare_version_fingerprints(
        docs_df.limit(0), docs_df.limit(0), ["old"]
    ).isEmpty()


def test_minhash_signatures_estimate_jaccard_similarity(spark, texts):
    signatures = dict(
        documents(spark, texts.items()).select("doc_id", minhash("text")).collect()
    )
    shingles = {
        doc_id: set(reference_shingles(text, 5)) for doc_id, text in texts.items()
    }
    for a, b in combinations(texts, 2):
        estimated_jaccard = np.mean(np.equal(signatures[a], signatures[b]))
        if shingles[a] == shingles[b]:
            assert estimated_jaccard == 1
        else:
            assert estimated_jaccard == pytest.approx(
                len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]), abs=0.2
            )


@pytest.mark.parametrize("components", [simhash_components, minhash_components])
def test_handles_empty_input_duplicate_rows_and_null_ids(spark, components):
    assert components(documents(spark, [])).count() == 0
    rows = [(2, "a b"), (2, "a b"), (1, "A  b"), (None, "c")]
    actual = (
        components(documents(spark, rows))
        .select("doc_id", "component_id")
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [(None, None), (1, 1), (2, 1), (2, 1)]
