"""Hard negative mining for contrastive training: rows of another label that score close to an anchor's positive.

Vectors are quantized to integers, so every score is exact and rankings do not depend on summation order. The rows are
hash-partitioned into shards of bounded size, and each shard is bulk-loaded into an R-tree by Sort-Tile-Recursive (STR)
packing (Leutenegger, Lopez and Edgington, 1997). Blocks of anchors then query every tree twice: for their positives,
and for the negatives in each positive's score range. Spark merges the per-shard top-k hits.

The search is exact. Bounding-box pruning is effective when the vectors are clustered or have low intrinsic dimension.
When they are spread evenly over many dimensions, the cost degrades to that of a brute-force scan.
"""

import heapq
import io
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.sources.folders import staged

LEAF_ROWS, FAN_OUT = 64, 8
ANCHORS_PER_QUEUE = 128

# No score reaches this magnitude, so it marks both an unbounded end of a score range and an empty top-k slot.
SCORE_SENTINEL = 1 << 62

HITS_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


class Rows(NamedTuple):
    """Labelled integer vectors of the same dimension."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Rows":
        """Return the rows at `indices`, in that order."""
        return Rows(self.ids[indices], self.labels[indices], self.vectors[indices])


class RTreeNodes(NamedTuple):
    """The nodes of an R-tree, with the root last. Node i holds the bounding box of the entries `starts[i]:stops[i]`.

    The entries of a leaf are rows, and those of an internal node are its child nodes.
    """

    lows: np.ndarray
    highs: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    is_leaf: np.ndarray


class RangeQueries(NamedTuple):
    """Range queries. Query i matches rows scoring from `floors[i]` to `ceilings[i]` against anchor index `owners[i]`."""

    owners: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise inner products between the rows of two integer matrices.

    Float64 multiplication is much faster, so it is used whenever every partial sum is exactly representable.
    """
    left = left.astype(float)
    right = right.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def sort_tile_order(centres: np.ndarray, capacity: int) -> np.ndarray:
    """Return the STR ordering of the points, in which each consecutive group of `capacity` forms a compact tile.

    The points are sorted along one axis and split into slabs of whole tiles, then each slab is tiled recursively along
    the remaining axes. In high dimensions only a few axes get used, so those with the highest variance go first.
    """

    def sort_tiles(indices: np.ndarray, axes: np.ndarray) -> np.ndarray:
        num_tiles = math.ceil(len(indices) / capacity)
        if num_tiles <= 1 or not len(axes):
            return indices
        indices = indices[np.argsort(centres[indices, axes[0]], kind="stable")]
        step = capacity * math.ceil(num_tiles / math.ceil(num_tiles ** (1 / len(axes))))
        return np.concatenate(
            [
                sort_tiles(slab, axes[1:])
                for slab in np.split(indices, range(step, len(indices), step))
            ]
        )

    return sort_tiles(
        np.arange(len(centres)), np.argsort(-centres.var(axis=0), kind="stable")
    )


def bulk_load_rtree(rows: Rows) -> tuple[Rows, RTreeNodes]:
    """Build an R-tree bottom-up by STR packing, and return the reordered rows and the nodes. Needs at least one row."""

    def build_level(
        lows: np.ndarray, highs: np.ndarray, capacity: int, offset: int, is_leaf: bool
    ) -> RTreeNodes:
        starts = np.arange(0, len(lows), capacity)
        corners = np.minimum.reduceat(lows, starts), np.maximum.reduceat(highs, starts)
        stops = np.minimum(starts + capacity, len(lows))
        return RTreeNodes(
            *corners, offset + starts, offset + stops, np.full(len(starts), is_leaf)
        )

    rows = rows.take(sort_tile_order(rows.vectors, LEAF_ROWS))
    level, lower_levels, num_nodes = (
        build_level(rows.vectors, rows.vectors, LEAF_ROWS, 0, True),
        [],
        0,
    )
    while len(level.starts) > 1:
        order = sort_tile_order(level.lows + level.highs, FAN_OUT)
        children = RTreeNodes(*(field[order] for field in level))
        lower_levels.append(children)
        level, num_nodes = build_level(
            children.lows, children.highs, FAN_OUT, num_nodes, False
        ), num_nodes + len(order)
    return rows, RTreeNodes(*map(np.concatenate, zip(*lower_levels, level)))


def compute_score_bounds(
    vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of each vector with any point in each bounding box.

    Each coordinate contributes an independent interval, whose endpoints swap where the vector is negative.
    """
    by_sign = np.hstack([np.maximum(vectors, 0), np.minimum(vectors, 0)])
    return inner_products(by_sign, np.hstack([lows, highs])), inner_products(
        by_sign, np.hstack([highs, lows])
    )


def search_rtree(
    rows: Rows,
    nodes: RTreeNodes,
    anchors: Rows,
    queries: RangeQueries,
    k: int,
    same_label: bool,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top `k` rows for each query, and the total leaf visits over all queries.

    A query matches the other rows with its anchor's label if `same_label` is set, and rows of all other labels if not.
    Empty slots have the score -SCORE_SENTINEL. The search is best-first: the queries share one priority queue, ordered
    by score upper bound, in which each node carries the queries still active for it. A query prunes a node whose bounds
    are outside its range or strictly below its k-th hit; a node that only ties with that hit may hold a smaller id.
    """
    ids = np.zeros((len(queries.owners), k), np.int64)
    scores = np.full(ids.shape, -SCORE_SENTINEL)
    queue = [
        (-SCORE_SENTINEL, len(nodes.starts) - 1, np.arange(len(ids)), queries.ceilings)
    ]
    leaf_visits = 0
    while queue:
        _, node, active, upper_bounds = heapq.heappop(queue)
        active = active[upper_bounds >= scores[active, -1]]
        if not len(active):
            continue
        entries = slice(nodes.starts[node], nodes.stops[node])
        anchor_idx = queries.owners[active]
        floors = np.maximum(queries.floors[active], scores[active, -1])[:, None]
        ceilings = queries.ceilings[active, None]
        unique_idx, inverse = np.unique(anchor_idx, return_inverse=True)

        if nodes.is_leaf[node]:
            leaf_visits += len(active)
            leaf = rows.take(entries)
            leaf_scores = inner_products(anchors.vectors[unique_idx], leaf.vectors)[
                inverse
            ]
            matches = (
                (floors <= leaf_scores)
                & (leaf_scores <= ceilings)
                & (anchors.ids[anchor_idx, None] != leaf.ids)
            )
            matches &= (anchors.labels[anchor_idx, None] == leaf.labels) == same_label
            has_match = matches.any(axis=1)
            active = active[has_match]
            leaf_scores = np.where(
                matches[has_match], leaf_scores[has_match], -SCORE_SENTINEL
            )
            candidate_ids = np.hstack(
                [ids[active], np.broadcast_to(leaf.ids, leaf_scores.shape)]
            )
            candidate_scores = np.hstack([scores[active], leaf_scores])
            top_k = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
            scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
        else:
            lower, upper = compute_score_bounds(
                anchors.vectors[unique_idx], nodes.lows[entries], nodes.highs[entries]
            )
            upper_bounds = np.minimum(upper[inverse], ceilings)
            overlaps = np.maximum(lower[inverse], floors) <= upper_bounds
            for child in np.flatnonzero(overlaps.any(axis=0)):
                mask = overlaps[:, child]
                child_bounds = upper_bounds[mask, child]
                heapq.heappush(
                    queue,
                    (
                        -int(child_bounds.max()),
                        entries.start + child,
                        active[mask],
                        child_bounds,
                    ),
                )
    return ids, scores, leaf_visits


def quantize_rows(table: pa.Table, scale: int) -> Rows:
    """Convert a table of same-dimension embeddings to `Rows`, quantizing each component x to floor(scale * x)."""
    components = pc.list_flatten(table["embedding"]).to_numpy().astype(float)
    vectors = (
        np.floor(scale * components)
        .astype(np.int64)
        .reshape(len(table), table["size"][0].as_py())
    )
    return Rows(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors)


class ShardedRTreeIndex:
    """Per-shard R-trees, serialized to one row each and staged once, then searched over a shard-by-anchor-block grid."""

    def __init__(self, points: DataFrame, scale: int, num_shards: int, num_blocks: int):
        def build_shard_tree(shard: pa.Table) -> pa.Table:
            rows, nodes = bulk_load_rtree(quantize_rows(shard.sort_by("vec_id"), scale))
            min_dtype = np.min_scalar_type(
                -int(np.abs(rows.vectors).max(initial=0)) - 1
            )
            buffer = io.BytesIO()
            np.savez(
                buffer,
                **rows._replace(vectors=rows.vectors.astype(min_dtype))._asdict(),
                **nodes._asdict(),
            )
            return shard.select(["size", "shard"])[:1].append_column(
                "tree", pa.array([buffer.getvalue()])
            )

        self.scale = scale
        self.shards = num_shards
        self.blocks = num_blocks
        sharded = points.drop("is_anchor").withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
        )
        self.trees = staged(
            sharded.groupBy("size", "shard").applyInArrow(
                build_shard_tree, "size int, shard int, tree binary"
            )
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top `k` rows across all shards for each of the anchors' `windows`, as HITS_SCHEMA plus `rank`.

        Each window is a struct of the pass-through fields `positive_id` and `positive_score`, then `floor` and `ceiling`.
        """
        scale = self.scale

        def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            hits = [np.zeros((0, 5), np.int64)]
            if len(block) and len(shard):
                tree = np.load(io.BytesIO(shard["tree"][0].as_py()))
                rows = Rows(*map(tree.get, Rows._fields))
                nodes = RTreeNodes(*map(tree.get, RTreeNodes._fields))
                # Nearby anchors visit nodes in a similar order, so batch them to share a priority queue.
                order = sort_tile_order(
                    quantize_rows(block, scale).vectors, ANCHORS_PER_QUEUE
                )
                for start in range(0, len(block), ANCHORS_PER_QUEUE):
                    batch = block.take(order[start : start + ANCHORS_PER_QUEUE])
                    batch_anchors, ranges = (
                        quantize_rows(batch, scale),
                        batch["windows"].combine_chunks(),
                    )
                    *positive_cols, floors, ceilings = (
                        field.to_numpy() for field in ranges.flatten().flatten()
                    )
                    queries = RangeQueries(
                        pc.list_parent_indices(ranges).to_numpy(), floors, ceilings
                    )
                    ids, scores, _ = search_rtree(
                        rows, nodes, batch_anchors, queries, k, same_label
                    )
                    query_idx, slot = np.nonzero(scores > -SCORE_SENTINEL)
                    query_cols = np.column_stack(
                        [batch_anchors.ids[queries.owners], *positive_cols]
                    )[query_idx]
                    hits.append(
                        np.column_stack(
                            [query_cols, ids[query_idx, slot], scores[query_idx, slot]]
                        )
                    )
            return pa.table(
                list(np.concatenate(hits).T),
                [column.split()[0] for column in HITS_SCHEMA.split(",")],
            )

        def explode_range(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

        # Grid cells are small but compute-heavy, so set the partition count explicitly rather than by data size.
        cell_keys = ["size", "shard", "block"]
        block_id = F.pmod(F.hash("vec_id"), F.lit(self.blocks))
        num_partitions = min(
            self.shards * self.blocks,
            int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        blocks = anchors.withColumn("block", block_id).withColumn(
            "shard", explode_range(self.shards)
        )
        trees = self.trees.withColumn("block", explode_range(self.blocks))
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "vec_id"
        )
        return (
            blocks.repartition(num_partitions, *cell_keys)
            .groupBy(*cell_keys)
            .cogroup(trees.repartition(num_partitions, *cell_keys).groupBy(*cell_keys))
            .applyInArrow(search_cell, HITS_SCHEMA)
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= k)
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: int = 256,
    shard_rows: int = 16_384,
    block_anchors: int = 16_384,
) -> DataFrame:
    """Mine training triplets from rows of `vec_id`, `embedding` and an integer `label`.

    Each component x is quantized to floor(`scale` * x), and a row's score is its inner product with the anchor. An
    anchor's positives are the top `positives` other rows with its label. Each positive gets the top `negatives` rows of
    other labels whose score is within `percent_range` (inclusive) of its own. Ties are broken by the smaller id.
    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if one is so large
    that a score could overflow 63 bits. Vectors of any dimension, including zero, are compared only with those of the
    same dimension. Valid rows are deduplicated by id, keeping the greatest. A positive with a negative score has an
    empty score range. Empty input yields no rows, and extra columns are ignored regardless of their names.
    """
    if (
        not 0 <= percent_range[0] <= percent_range[1]
        or min(positives, negatives, scale) < 1
    ):
        raise ValueError(
            "the counts and the scale must be positive, and the percentages ascend from 0 or more"
        )
    dim = F.size("embedding")
    in_bounds = F.forall(
        "embedding",
        lambda value: F.pow(F.abs(value.cast("double")) * scale + 1, 2) * dim
        < float(SCORE_SENTINEL),
    )
    row = F.struct(
        F.col("label").cast("bigint").alias("label"),
        "embedding",
        is_anchor.alias("is_anchor"),
    )
    points = staged(
        embeddings.where(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & in_bounds
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(row).alias("row"))
        .select("vec_id", "row.*")
        .withColumn("size", dim)
    )
    row_count, anchor_count = points.agg(F.count("*"), F.count_if("is_anchor")).first()
    index = ShardedRTreeIndex(
        points, scale, 1 + row_count // shard_rows, 1 + anchor_count // block_anchors
    )
    anchors = points.where(F.col("is_anchor"))
    score = F.col("score")

    def build_range(**bounds: Column) -> Column:
        clamped = {
            name: F.greatest(
                F.least(bound, F.lit(SCORE_SENTINEL)), F.lit(-SCORE_SENTINEL)
            )
            for name, bound in bounds.items()
        }
        positive_cols = F.col("vec_id").alias("positive_id"), score.alias(
            "positive_score"
        )
        return F.struct(
            *positive_cols,
            *(bound.cast("bigint").alias(name) for name, bound in clamped.items()),
        )

    unbounded_range = F.array(
        build_range(floor=F.lit(-SCORE_SENTINEL), ceiling=F.lit(SCORE_SENTINEL))
    )
    positive_queries = anchors.withColumn("score", F.lit(SCORE_SENTINEL)).withColumn(
        "windows", unbounded_range
    )
    min_score, max_score = (
        score.cast("decimal(19, 0)") * percent / 100 for percent in percent_range
    )
    negative_ranges = (
        index.search(positive_queries, positives, same_label=True)
        .groupBy("anchor_id")
        .agg(
            F.collect_list(
                build_range(floor=F.ceil(min_score), ceiling=F.floor(max_score))
            ).alias("windows")
        )
        .withColumnRenamed("anchor_id", "vec_id")
    )
    return index.search(
        anchors.join(staged(negative_ranges), "vec_id"), negatives, same_label=False
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        score.alias("negative_score"),
    )


def mine_negatives(
    spark: SparkSession, data_dir: str, output_path: str, anchor_step: int = 100
) -> DataFrame:
    """Mine triplets for anchors whose id is a multiple of `anchor_step`, write them to Parquet and return them."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    mine_hard_negatives(embeddings, F.col("vec_id") % anchor_step == 0).write.parquet(
        output_path
    )
    return spark.read.parquet(output_path)
