"""Near-duplicate embedding detection by range search over a robust-pruned proximity graph.

The index is the flat graph from Subramanya et al., "DiskANN" (2019), built with their method for large datasets:

1. Recursively cluster the vectors of each label into overlapping cells until the cells are small.
2. Build a robust-pruned graph per cell, and merge each vector's adjacency lists across cells.
3. Within each cell, query the graph for every vector: run a greedy search from the medoid, then keep expanding while
   in-range vectors are found. Verify the matches in double precision.
4. Audit recall by comparing every fiftieth id with all vectors. While recall is too low, increase the cell overlap and
   widen the search. At the maximum width, every pair that could be in range is compared.

A large near-duplicate cluster cannot be partitioned without losing links, so it is split into shards of two chunks
each that together cover all of its pairs. Shards emit only link counts and a spanning forest, never the pairs.
"""

import itertools
import logging
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.batches import union_components
from studyloom.operators.skew_safe import contract_to_stars
from studyloom.sources.folders import create_scratch_dir, staged

logger = logging.getLogger(__name__)

CELLS_PER_VECTOR = 3
MAX_CENTROIDS = 1024
SAMPLE_PER_CENTROID = 32
ROWS_PER_ASSIGNMENT = 10_000

CANDIDATES, NEAR_EDGES, FAR_EDGES = 32, 12, 4
PRUNE_ALPHA = 1.2
BEAM_WIDTH = 8
QUERIES_PER_BLOCK = 256
# The range search also traverses vectors whose cosine similarity is up to this far below the threshold.
RANGE_SLACK = 0.03
# At the maximum width, each vector is assigned to every cell that could hold a match and the search is exhaustive.
SEARCH_WIDTHS = (1, 2, 4, 16, 64, 512)

AUDITED_EVERY = 50
ROWS_PER_AUDIT_BLOCK = 16_384


def normalize_embeddings(embeddings: pd.Series) -> np.ndarray:
    """The embeddings as rows of length one, in double precision and safe from overflow."""
    vectors = np.stack(embeddings.to_numpy()).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_overlapping_cells(
    points: DataFrame, threshold: float, shard_rows: int, overlap: int
) -> DataFrame:
    """Assign points to overlapping cells, returning one row per point and `cell` along with the cell's `size`.

    Oversized cells are split with spherical k-means, fitted on SAMPLE_PER_CENTROID vectors per centroid. Each point is
    assigned to its `overlap` nearest centroids, excluding any too distant to be the nearest centroid of one of its
    near-duplicates. A cell that is not much smaller than its parent is not split further.
    """
    spark = points.sparkSession
    scratch_dir = create_scratch_dir(points.sparkSession)
    members = points.select(
        "vec_id", "copies", "embedding", F.col("space").alias("cell")
    )
    members = members.withColumn("parent_size", F.lit(None).cast("bigint"))

    def fit_centroids(sample: pd.DataFrame) -> pd.DataFrame:
        vectors = normalize_embeddings(
            sample.sort_values(["lot", "vec_id"])["embedding"]
        ).astype(np.float32)
        centroids = vectors[: sample["clusters"].iat[0]]
        for _ in range(8):
            sums = 1e-3 * centroids
            for block in np.array_split(vectors, 1 + len(vectors) // 4096):
                np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        # Drop near-identical centroids, which would split a near-duplicate cluster across cells.
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= threshold - RANGE_SLACK, -1).any(axis=1)
        ]
        return sample[["cell", "parts"]].head(1).assign(centroids=[centroids.tobytes()])

    def assign_to_centroids(
        partition: pd.DataFrame, model: pd.DataFrame
    ) -> pd.DataFrame:
        if partition.empty:
            return pd.DataFrame()
        vectors = normalize_embeddings(partition["embedding"]).astype(np.float32)
        centroids = np.frombuffer(model["centroids"].iat[0], np.float32).reshape(
            -1, vectors.shape[1]
        )
        cosines = vectors @ centroids.T
        row_indices = np.arange(len(partition))
        max_angle = np.arccos(cosines.max(axis=1).clip(-1, 1)) + 2 * np.arccos(
            threshold
        )
        min_cosine = np.cos(np.minimum(max_angle, np.pi)) - 1e-5
        assignments = []
        for _ in range(min(overlap, len(centroids))):
            nearest = cosines.argmax(axis=1)
            assigned = partition.assign(
                cell=partition["cell"] + "/" + nearest.astype(str),
                parent_size=partition["size"],
            )
            assignments.append(assigned[cosines[row_indices, nearest] >= min_cosine])
            cosines[row_indices, nearest] = -2
        return pd.concat(assignments)[
            ["vec_id", "copies", "embedding", "cell", "parent_size"]
        ]

    cell_size, leaf_cells = F.col("size"), []
    should_split = (cell_size > shard_rows) & F.coalesce(
        cell_size < 0.7 * F.col("parent_size"), F.lit(True)
    )
    for level in itertools.count():
        with_sizes = members.join(
            members.groupBy("cell").agg(F.count("*").alias("size")).hint("rebalance"),
            "cell",
        )
        with_sizes.write.parquet(f"{scratch_dir}/level-{level}")
        with_sizes = spark.read.schema(with_sizes.schema).parquet(
            f"{scratch_dir}/level-{level}"
        )
        leaf_cells.append(with_sizes.where(~should_split).drop("parent_size"))
        oversized_cells = with_sizes.where(should_split).withColumns(
            {
                "clusters": F.least(
                    F.ceil(2 * CELLS_PER_VECTOR * cell_size / shard_rows),
                    F.lit(MAX_CENTROIDS),
                ),
                "parts": F.ceil(cell_size / ROWS_PER_ASSIGNMENT),
                "lot": F.pmod(F.xxhash64("vec_id", "cell"), cell_size),
            }
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, leaf_cells)
        models = (
            oversized_cells.where(
                F.col("lot") < SAMPLE_PER_CENTROID * F.col("clusters")
            )
            .groupBy("cell")
            .applyInPandas(fit_centroids, "cell string, parts bigint, centroids binary")
            .select(
                "cell",
                F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                "centroids",
            )
        )
        partitions = oversized_cells.withColumn(
            "part", F.col("lot") % F.col("parts")
        ).groupBy("cell", "part")
        members = partitions.cogroup(models.groupBy("cell", "part")).applyInPandas(
            assign_to_centroids, members.schema
        )


def robust_prune(
    distances: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select up to `max_degree` neighbours from each node's candidates, padding unused slots with the node itself.

    Each step selects the nearest remaining candidate and prunes all that are PRUNE_ALPHA times closer to it than to
    the node.
    """
    nodes = np.arange(len(distances))
    candidates = np.take_along_axis(
        candidates, distances[nodes[:, None], candidates].argsort(axis=1), axis=1
    )
    candidate_distances = distances[nodes[:, None], candidates]
    remaining = candidates != nodes[:, None]
    selected = []
    for _ in range(max_degree):
        selected.append(
            np.where(
                remaining.any(axis=1),
                candidates[nodes, remaining.argmax(axis=1)],
                nodes,
            )
        )
        remaining &= (
            PRUNE_ALPHA * distances[selected[-1][:, None], candidates]
            > candidate_distances
        )
    return np.transpose(selected)


def build_graph(shard: pd.DataFrame) -> pd.DataFrame:
    """Replace each vector with its `neighbours`: pruned nearest neighbours plus pruned random long-range edges."""
    shard = shard.sort_values("vec_id")
    vectors = normalize_embeddings(shard["embedding"]).astype(np.float32)
    ids = shard["vec_id"].to_numpy()
    # Clamp distances above zero so that vectors with the same direction do not prune each other.
    distances = np.sqrt(np.maximum(2 - 2 * (vectors @ vectors.T), 1e-4))
    np.fill_diagonal(distances, 0)
    knn_candidates = distances.argpartition(min(CANDIDATES, len(ids) - 1), axis=1)[
        :, : CANDIDATES + 1
    ]
    random_candidates = np.random.default_rng(0).integers(
        len(ids), size=(len(ids), CANDIDATES)
    )
    graph = np.hstack(
        [
            robust_prune(distances, knn_candidates, NEAR_EDGES),
            robust_prune(distances, random_candidates, FAR_EDGES),
        ]
    )
    return shard.drop(columns=["chunk", "copies", "embedding"]).assign(
        neighbours=list(ids[graph])
    )


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, medoid: int
) -> np.ndarray:
    """Run a beam search per query node, seeded with the medoid and the node itself. Return a mask of visited nodes."""
    active_rows = np.arange(len(queries))
    visited = np.zeros((len(queries), len(vectors)), bool)
    beam = np.full((len(queries), BEAM_WIDTH), medoid)
    beam[:, 1] = queries
    cosines = np.full(beam.shape, -np.inf, np.float32)
    cosines[:, 0], cosines[:, 1] = vectors[queries] @ vectors[medoid], 1
    unexpanded = np.isfinite(cosines)
    visited[active_rows[:, None], beam] = True
    while len(active_rows):
        beam_rows = np.arange(len(active_rows))
        best_slots = unexpanded.argmax(axis=1)
        unexpanded[beam_rows, best_slots] = False
        neighbours = graph[beam[beam_rows, best_slots]]
        is_new = ~visited[active_rows[:, None], neighbours]
        visited[active_rows[:, None], neighbours] = True
        neighbour_cosines = np.where(
            is_new,
            np.einsum("qnd,qd->qn", vectors[neighbours], vectors[queries[active_rows]]),
            -np.inf,
        )
        beam, cosines, unexpanded = map(
            np.hstack,
            ((beam, neighbours), (cosines, neighbour_cosines), (unexpanded, is_new)),
        )
        top_k = np.argsort(-cosines, axis=1)[:, :BEAM_WIDTH]
        is_active = np.take_along_axis(unexpanded, top_k, axis=1).any(axis=1)
        beam, cosines, unexpanded = (
            np.take_along_axis(arr, top_k, axis=1)[is_active]
            for arr in (beam, cosines, unexpanded)
        )
        active_rows = active_rows[is_active]
    return visited


def range_search(
    vectors: np.ndarray, adjacency: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of the nodes found within `min_cosine` of each node.

    Starts from the nodes visited by the greedy search and expands from those in range, treating edges as undirected.
    """
    nodes = np.arange(len(vectors))
    degrees = adjacency.sum(axis=1)
    graph = np.repeat(nodes[:, None], max(degrees.max(), 1), axis=1)
    graph[np.arange(graph.shape[1]) < degrees[:, None]] = adjacency.nonzero()[1]
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    undirected = adjacency | adjacency.T

    in_range = np.zeros_like(adjacency)
    for queries in np.array_split(nodes, 1 + len(nodes) // QUERIES_PER_BLOCK):
        frontier = visited = greedy_search(vectors, graph, queries, medoid)
        while len(candidates := np.flatnonzero(frontier.any(axis=0))):
            hits = frontier[:, candidates] & (
                vectors[queries] @ vectors[candidates].T >= min_cosine
            )
            hits, candidates = hits[:, hits.any(axis=0)], candidates[hits.any(axis=0)]
            in_range[np.ix_(queries, candidates)] |= hits
            frontier = (
                hits.astype(np.float32) @ undirected[candidates].astype(np.float32) > 0
            ) & ~visited
            is_active = frontier.any(axis=1)
            queries = queries[is_active]
            visited = (visited | frontier)[is_active]
            frontier = frontier[is_active]
    return in_range


def link_shard_vectors(
    shard: pd.DataFrame, threshold: float, slack: float
) -> pd.DataFrame:
    """Return each linked vector's number of `links` and `root`, the minimum `vec_id` it connects to in the shard.

    A pair can appear in several shards. To avoid double counting, it is counted only in the first cell that contains
    both vectors, in the shard for their pair of chunks.
    """
    shard = shard.sort_values("vec_id", ignore_index=True)
    vectors = normalize_embeddings(shard["embedding"])
    ids = shard["vec_id"].to_numpy()
    adjacency = np.zeros((len(ids), len(ids)), bool)
    for neighbour_lists in (shard["neighbours"], shard["all_neighbours"]):
        sources = np.repeat(np.arange(len(ids)), neighbour_lists.map(len))
        targets = pd.Index(ids).get_indexer(np.concatenate(neighbour_lists.to_numpy()))
        adjacency[sources[targets >= 0], targets[targets >= 0]] = True
    np.fill_diagonal(adjacency, False)

    candidate_pairs = range_search(
        vectors.astype(np.float32), adjacency, threshold - slack
    )
    candidate_pairs = np.triu(candidate_pairs | candidate_pairs.T, 1)
    active_rows = np.flatnonzero(
        candidate_pairs.any(axis=0) | candidate_pairs.any(axis=1)
    )
    cell = shard["cell"].iat[0]
    is_diagonal = shard["first_chunk"].iat[0] == shard["second_chunk"].iat[0]
    shard = shard.iloc[active_rows].reset_index(drop=True)
    vectors = vectors[active_rows]
    ids = ids[active_rows]
    links = candidate_pairs[np.ix_(active_rows, active_rows)] & (
        vectors @ vectors.T >= threshold
    )

    if not is_diagonal:
        links &= np.not_equal.outer(
            shard["chunk"].to_numpy(), shard["chunk"].to_numpy()
        )
    cells = shard["cells"].explode()
    for _, cell_members in cells[cells < cell].groupby(cells[cells < cell].to_numpy()):
        links[np.ix_(cell_members.index, cell_members.index)] = False

    left, right = links.nonzero()
    copy_counts = shard["copies"].to_numpy()
    link_counts = np.bincount(left, copy_counts[right], len(ids)) + np.bincount(
        right, copy_counts[left], len(ids)
    )
    roots = ids[union_components(np.arange(len(ids)), left, right)]
    return pd.DataFrame(
        {"vec_id": ids, "links": link_counts.astype(np.int64), "root": roots}
    )[link_counts > 0]


def find_similarity_links(
    points: DataFrame, threshold: float, shard_rows: int, search_width: int
) -> DataFrame:
    """Run `link_shard_vectors` on every shard. `search_width` scales both the cell overlap and the search slack."""
    spark = points.sparkSession
    slack = search_width * RANGE_SLACK
    num_chunks = F.when(
        F.col("size") > shard_rows, F.ceil(2 * F.col("size") / shard_rows)
    ).otherwise(1)
    shard_key = ["cell", "first_chunk", "second_chunk"]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        assign_overlapping_cells(
            points, threshold, shard_rows, search_width * CELLS_PER_VECTOR
        )
        .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), num_chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .withColumns(
            {
                "first_chunk": F.least("chunk", "other"),
                "second_chunk": F.greatest("chunk", "other"),
            }
        )
        .select(*shard_key, "chunk", "vec_id", "copies", "embedding")
        .repartition(num_partitions, *shard_key)
    )

    # Stage and merge the adjacency lists without the embeddings, which are joined back only for the search.
    graph_schema = f"{shards.select(*shard_key, 'vec_id').schema.toDDL()}, neighbours array<bigint>"
    graphs = staged(shards.groupBy(*shard_key).applyInPandas(build_graph, graph_schema))

    def search_shard(
        shard: pd.DataFrame, neighbour_lists: pd.DataFrame
    ) -> pd.DataFrame:
        return link_shard_vectors(
            shard.merge(neighbour_lists.drop(columns=shard_key), on="vec_id"),
            threshold,
            slack,
        )

    merged_neighbours = (
        graphs.where(F.col("first_chunk") == F.col("second_chunk"))
        .groupBy("vec_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "all_neighbours"
            ),
            F.collect_list("cell").alias("cells"),
        )
    )
    adjacency = graphs.join(merged_neighbours, "vec_id").repartition(
        num_partitions, *shard_key
    )
    return staged(
        shards.groupBy(*shard_key)
        .cogroup(adjacency.groupBy(*shard_key))
        .applyInPandas(search_shard, "vec_id bigint, links bigint, root bigint")
    )


def count_exact_links(points: DataFrame, threshold: float) -> DataFrame:
    """Count the `true_links` of each `audited` point by blockwise brute-force search, omitting points with none."""
    num_rows, num_queries = points.agg(
        F.count("*"), F.count_if(F.col("audited") > 0)
    ).first()
    block_counts = {
        "row_block": 1 + num_rows // ROWS_PER_AUDIT_BLOCK,
        "query_block": 1 + num_queries // ROWS_PER_AUDIT_BLOCK,
    }

    def assign_blocks(
        df: DataFrame, partition_col: str, replicate_col: str
    ) -> DataFrame:
        partitioned = df.withColumn(
            partition_col, F.pmod(F.hash("vec_id"), F.lit(block_counts[partition_col]))
        )
        return partitioned.withColumn(
            replicate_col,
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[replicate_col] - 1))),
        )

    def count_links(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        link_counts = np.zeros(len(queries), np.int64)
        if len(queries) and len(candidates):
            query_vectors = normalize_embeddings(queries["embedding"])
            vectors = normalize_embeddings(candidates["embedding"])
            for block in np.array_split(
                np.arange(len(query_vectors)),
                1 + len(query_vectors) // QUERIES_PER_BLOCK,
            ):
                is_not_self = (
                    queries["vec_id"].to_numpy()[block, None]
                    != candidates["vec_id"].to_numpy()
                )
                link_counts[block] = (
                    (query_vectors[block] @ vectors.T >= threshold) & is_not_self
                ) @ candidates["copies"].to_numpy()
        return queries[["vec_id"]].assign(true_links=link_counts)[link_counts > 0]

    query_blocks = assign_blocks(
        staged(points.where(F.col("audited") > 0)), "query_block", "row_block"
    ).groupBy("space", *block_counts)
    block_pairs = query_blocks.cogroup(
        assign_blocks(points, "row_block", "query_block").groupBy(
            "space", *block_counts
        )
    )
    partial_counts = block_pairs.applyInPandas(
        count_links, "vec_id bigint, true_links bigint"
    )
    return staged(
        partial_counts.groupBy("vec_id").agg(F.sum("true_links").alias("true_links"))
    )


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    shard_rows: int = 2048,
    least_recall: float = 0.9,
) -> DataFrame:
    """Link vectors with the same `label` and cosine similarity >= `threshold`, and return one row per `vec_id`.

    `n_links` is the number of directly linked vectors, `component_id` is the minimum id in the connected component, and
    `kept` flags the row with that id. `audited_recall` is the same in every row: the mean per-vector link recall over
    ids divisible by AUDITED_EVERY, or null if those ids have no links. Links between exact duplicates cannot be missed
    and are excluded from it. The search is widened until recall reaches `least_recall`.

    A vector is never linked if its id or label is null, or if it is null, all zeros, or has a null or non-finite
    element. Vectors of different dimensions are never linked. Rows with the same id are deduplicated by keeping the
    maximum (label, embedding). The threshold is inclusive, empty input returns no rows, and extra columns are ignored.
    """
    embedding = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(embedding, lambda value: F.abs(value) < float("inf"))
        & F.exists(embedding, lambda value: value != 0)
    )
    vectors = (
        embeddings.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(F.struct("label", embedding)).alias("row"))
        .select("vec_id", "row.*")
        .withColumn(
            "space",
            F.when(
                is_valid, F.to_json(F.struct("label", F.size(embedding).alias("size")))
            ),
        )
    )

    # Deduplicate identical vectors into one point, so a heavily repeated vector costs no more than any other.
    valid_vectors = vectors.where(F.col("space").isNotNull())
    audited_count = F.count_if(F.col("vec_id") % AUDITED_EVERY == 0).alias("audited")
    by_vector = valid_vectors.groupBy("space", "embedding")
    points = staged(
        by_vector.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), audited_count
        )
    )

    ground_truth = count_exact_links(points, threshold)
    for search_width in SEARCH_WIDTHS:
        links = find_similarity_links(points, threshold, shard_rows, search_width)
        with_link_counts = points.join(
            links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left"
        )
        point_recall = F.least(
            F.coalesce("links", F.lit(0)) / F.col("true_links"), F.lit(1)
        )
        recall = (
            with_link_counts.join(ground_truth, "vec_id")
            .agg(F.sum(point_recall * F.col("audited")) / F.sum("audited"))
            .first()[0]
        )
        if recall is None or recall >= least_recall:
            break
        logger.warning(
            "a search of width %d found only %.1f%% of the audited links",
            search_width,
            100 * recall,
        )

    star_edges = contract_to_stars(
        links.select("vec_id", "root").toDF("high", "low")
    ).toDF("vec_id", "root")
    results = with_link_counts.join(star_edges, "vec_id", "left").select(
        "space",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return vectors.join(
        results.hint("rebalance"), ["space", "embedding"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def group_embeddings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return each embedding's link count and component within its label, at cosine similarity >= 0.93."""
    components = find_embedding_components(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    if output_path is None:
        return components
    components.write.parquet(output_path)
    return spark.read.parquet(output_path)
