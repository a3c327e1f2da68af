"""Test the graph-based nearest neighbour search against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from studyloom.llm import embeddings
from studyloom.llm.embeddings import find_embedding_components, robust_prune
from tests.llm.corpus import documents, reference_connected_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_pruning_keeps_one_neighbour_in_each_direction():
    points = np.array([0, 1, 1.1, 1.2, -2, -2.1])
    graph = robust_prune(
        np.abs(np.subtract.outer(points, points)), np.tile(np.arange(6), (6, 1)), 3
    )
    assert graph[0].tolist() == [1, 4, 0]


@pytest.mark.parametrize("shard_rows, least_recall", [(2048, 1.0), (200, 0.97)])
def test_search_has_no_false_positives_and_meets_min_recall(
    spark, shard_rows, least_recall
):
    """Cover random vectors, pairs near the threshold, a cluster larger than a shard, and exact and scaled copies."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(900, 32))
    near_threshold = base_vectors[:300] + rng.normal(0, 0.35, (300, 32))
    dense_cluster = base_vectors[0] + rng.normal(0, 0.1, (260, 32))
    copies = np.outer(np.repeat(np.arange(1, 61), 2), base_vectors[1])
    vectors = np.vstack([base_vectors, near_threshold, dense_cluster, copies])
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    expected_degrees = adjacency.sum(axis=1)
    expected_components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = documents(
        spark, zip(range(len(normalized)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = (
        find_embedding_components(embeddings_df, shard_rows=shard_rows)
        .orderBy("vec_id")
        .toPandas()
    )
    assert (actual["n_links"] <= expected_degrees).all()
    assert actual["n_links"][expected_degrees == 1].mean() >= least_recall
    assert actual["n_links"].sum() >= least_recall * expected_degrees.sum()
    assert (
        actual["component_id"] == list(expected_components.values())
    ).mean() >= least_recall
    assert (
        actual["component_id"].map(expected_components)
        == list(expected_components.values())
    ).all()
    assert (actual["kept"] == (actual["vec_id"] == actual["component_id"])).all()
    assert least_recall <= actual["audited_recall"][0] <= 1


def test_search_widens_when_audited_recall_is_too_low(spark, monkeypatch, caplog):
    """Non-overlapping cells split many similar pairs. One dense cluster's edges must not mask the drop in recall."""
    monkeypatch.setattr(embeddings, "CELLS_PER_VECTOR", 1)
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(400, 32))
    dense_cluster = base_vectors[0] + rng.normal(0, 0.02, (80, 32))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors + rng.normal(0, 0.3, base_vectors.shape),
            dense_cluster,
        ]
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_degrees = (normalized @ normalized.T >= 0.93).sum(axis=1) - 1

    embeddings_df = documents(
        spark,
        [(50 * i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    actual = (
        find_embedding_components(embeddings_df, shard_rows=400, least_recall=0.95)
        .orderBy("vec_id")
        .toPandas()
    )
    recall = (actual["n_links"] / expected_degrees)[expected_degrees > 0].mean()
    assert "width 1 found only" in caplog.text
    assert actual["audited_recall"][0] == pytest.approx(recall) and recall >= 0.95


def test_invalid_and_incompatible_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (None, [1.0, 1.0], 1),
    ]

    actual = (
        find_embedding_components(documents(spark, rows, SCHEMA))
        .orderBy("vec_id")
        .collect()
    )
    assert {row.audited_recall for row in actual} == {None}
    assert [row[:4] for row in actual] == [
        (None, 0, None, True),
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert find_embedding_components(documents(spark, [], SCHEMA)).count() == 0
