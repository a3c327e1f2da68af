"""Test the R-tree search against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyloom.llm import hard_negatives as mining
from tests.llm.corpus import documents

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_triplets(rows, is_anchor, top_k=5, min_percent=80, max_percent=100):
    """Compute triplets from valid rows by brute force, using Python integers to avoid overflow."""
    rows = [
        (vec_id, [math.floor(256 * value) for value in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in filter(
        lambda row: is_anchor(row[0]), rows
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in rows
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        )
        negatives = [
            (-score, vec_id) for score, vec_id, label in ranked if label != anchor_label
        ]
        for pos_score, pos_id in [
            (-score, vec_id) for score, vec_id, label in ranked if label == anchor_label
        ][:top_k]:
            hard = [
                (score, vec_id)
                for score, vec_id in negatives
                if min_percent * pos_score <= 100 * score <= max_percent * pos_score
            ][:top_k]
            triplets += [
                (anchor_id, pos_id, n + 1, vec_id, pos_score, score)
                for n, (score, vec_id) in enumerate(hard)
            ]
    return sorted(triplets)


def collect_hard_negatives(spark, rows, step, **options):
    embeddings = documents(spark, rows, SCHEMA)
    return sorted(
        mining.mine_hard_negatives(
            embeddings, F.col("vec_id") % step == 0, **options
        ).collect()
    )


def test_rtree_nodes_have_minimum_bounding_boxes():
    vectors = np.random.default_rng(1).integers(-99, 99, (5000, 3))
    rows, boxes = mining.bulk_load_rtree(
        mining.Rows(np.arange(5000), np.zeros(5000), vectors)
    )

    def check_subtree(node):
        entries = range(boxes.starts[node], boxes.stops[node])
        indices = (
            list(entries)
            if boxes.is_leaf[node]
            else [row for child in entries for row in check_subtree(child)]
        )
        assert (boxes.lows[node] == rows.vectors[indices].min(axis=0)).all()
        assert (boxes.highs[node] == rows.vectors[indices].max(axis=0)).all()
        return indices

    assert sorted(rows.ids[check_subtree(len(boxes.starts) - 1)]) == list(range(5000))
    assert boxes.is_leaf.sum() == math.ceil(5000 / mining.LEAF_ROWS)


def test_score_bounds_match_min_and_max_corner_scores():
    rng = np.random.default_rng(2)
    vectors, (lows, highs) = rng.integers(-9, 9, (20, 4)), np.sort(
        rng.integers(-9, 9, (2, 1, 4)), axis=0
    )
    corner_scores = vectors @ np.array(list(product(*zip(lows[0], highs[0])))).T
    lower, upper = mining.compute_score_bounds(vectors, lows, highs)
    assert (lower[:, 0] == corner_scores.min(axis=1)).all() and (
        upper[:, 0] == corner_scores.max(axis=1)
    ).all()


@pytest.mark.parametrize(
    ("floor", "ceiling", "share"),
    [(-mining.SCORE_SENTINEL, mining.SCORE_SENTINEL, 0.03), (8000, 10_000, 0.25)],
)
def test_search_prunes_most_leaves_in_low_dimensions(floor, ceiling, share):
    vectors = np.random.default_rng(3).integers(-200, 200, (40_000, 3))
    rows, boxes = mining.bulk_load_rtree(
        mining.Rows(np.arange(40_000), np.zeros(40_000), vectors)
    )
    anchor = mining.Rows(np.array([-1]), np.zeros(1), np.array([[90, -40, 10]]))
    queries = mining.RangeQueries(np.array([0]), np.array([floor]), np.array([ceiling]))
    ids, _, visits = mining.search_rtree(
        rows, boxes, anchor, queries, 5, same_label=True
    )

    scores = vectors @ anchor.vectors[0]
    assert (
        ids[0].tolist()
        == [
            row
            for row in np.argsort(-scores, kind="stable")
            if floor <= scores[row] <= ceiling
        ][:5]
    )
    assert visits < share * boxes.is_leaf.sum()


@pytest.mark.parametrize(
    "layout", [{}, {"shard_rows": 400, "block_anchors": 60}], ids=["one tree", "a grid"]
)
def test_triplets_match_brute_force(spark, layout):
    """To force tied scores, a third of the vectors are identical and another third lie on a coarse grid."""
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [
            rng.normal(0, 0.3, (500, 6)),
            rng.integers(-1, 2, (500, 6)) / 2,
            np.full((500, 6), 0.4),
        ]
    )
    rows = list(
        zip(
            (rng.permutation(1500) - 70).tolist(),
            vectors.tolist(),
            rng.integers(4, size=1500).tolist(),
        )
    )
    expected = reference_triplets(rows, lambda vec_id: vec_id % 10 == 0)
    assert (
        len(expected) > 3000
        and collect_hard_negatives(spark, rows, 10, **layout) == expected
    )


def test_custom_counts_and_percent_range(spark):
    rng = np.random.default_rng(5)
    rows = list(
        zip(
            range(80),
            rng.normal(size=(80, 2)).tolist(),
            rng.integers(20, size=80).tolist(),
        )
    )
    actual = collect_hard_negatives(
        spark, rows, 1, positives=3, negatives=3, percent_range=(33, 120)
    )
    assert actual == reference_triplets(rows, lambda vec_id: True, 3, 33, 120)
    with pytest.raises(ValueError, match="percentages"):
        collect_hard_negatives(spark, rows, 1, percent_range=(100, 80))


def test_handles_edge_case_rows_and_empty_input(spark):
    valid = [
        (0, [1.0, 1.0], 1),
        (1, [1.0, 0.9], 1),
        (2, [0.9, 0.9], 2),
        (3, [-1.0, -1.0], 1),
        (4, [-1.0, -0.9], 2),
    ]
    valid += [
        (10, [], 1),
        (11, [], 1),
        (12, [], 2),
        (13, [0.0, 0.0], 1),
        (14, [1.0], 3),
    ]
    valid += [(20 + i, [3e6 + i / 256, 1.0, 3e6], i % 2) for i in range(4)]
    valid += [(30 + i, [0.5 - i / 100] * 5000, i % 2) for i in range(4)]
    invalid_vectors = [
        None,
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e300, 1.0],
    ]
    ignored = [(40 + i, vector, 2) for i, vector in enumerate(invalid_vectors)]
    ignored += [
        (None, [0.9, 0.9], 2),
        (50, [0.9, 0.9], None),
        (2, [0.1, 0.1], 2),
        (2, None, 9),
        *valid,
    ]

    assert collect_hard_negatives(spark, valid + ignored, 1) == reference_triplets(
        valid, lambda vec_id: True
    )
    empty_df = mining.mine_hard_negatives(documents(spark, [], SCHEMA), F.lit(True))
    assert [dtype for _, dtype in empty_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ] and empty_df.isEmpty()
