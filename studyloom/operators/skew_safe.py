"""Exact, skew-safe algorithms for operations that would otherwise send a whole key or table to one task.

A single subject, folder or file name may account for a third of a table, so none of these operators collects or
cross-joins all rows of a key in a single task.
"""

import itertools
import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from studyloom.sources.folders import create_scratch_dir

JUMPS_PER_PASS = 3
COMBINATIONS_PER_CELL = 1_000_000
FILTER_WORDS = 1 << 19


def join_nearest_records(days: DataFrame, *sources: DataFrame) -> DataFrame:
    """As-of join each row of `days` to the record of each timeline nearest to the start of that day (midnight).

    `days` has one row per `subject_id` and `day`, both non-null. Each source has `subject_id` and one struct column
    per timeline, so a table with several forms is read once. Each struct has a date or timestamp `taken_at`,
    `redcap_event_name` (the smallest value breaks ties) and any other fields. The result has the columns of `days`
    plus one struct per timeline, which is null if the subject has no dated record.

    Days and records are never cross-joined. Each timeline is pre-aggregated to its earliest and latest record per
    calendar day, so the backward and forward windows process at most one row per day.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    backward_window = (
        Window.partitionBy("subject_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_window = (
        Window.partitionBy("subject_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sort_key(record_col: str, backward: bool) -> Column:
        """Build a sort key from the record's time before or after the row's midnight, then its event name."""
        taken_at = F.col(f"{record_col}.taken_at").cast("timestamp_ntz")
        distance = midnight - taken_at if backward else taken_at - midnight
        return F.when(
            F.isnotnull(record_col),
            F.struct(distance, f"{record_col}.redcap_event_name"),
        )

    combined_df = days.select(
        "subject_id", "day", F.struct(*days.columns).alias("wanted")
    )
    for source_df in sources:
        timelines = source_df.drop("subject_id").columns
        dates = F.array(*(F.col(f"{name}.taken_at").cast("date") for name in timelines))
        record_cols = [
            F.when(F.col("timeline") == i, F.col(name)).alias(name)
            for i, name in enumerate(timelines)
        ]
        dated_df = source_df.select(
            "*", F.posexplode_outer(dates).alias("timeline", "day")
        ).where(F.isnotnull("day"))
        combined_df = combined_df.unionByName(
            dated_df.select("subject_id", "day", *record_cols), allowMissingColumns=True
        )

    daily_aggs = []
    candidate_cols = []
    nearest_cols = []
    for name in combined_df.columns[3:]:
        if combined_df.schema[name].dataType["taken_at"].dataType == DateType():
            earliest = latest = name
            daily_aggs.append(F.min_by(name, f"{name}.redcap_event_name").alias(name))
        else:
            earliest = f"{name}_earliest"
            latest = f"{name}_latest"
            daily_aggs.append(
                F.min_by(name, sort_key(name, backward=False)).alias(earliest)
            )
            daily_aggs.append(
                F.min_by(name, sort_key(name, backward=True)).alias(latest)
            )

        before, after = f"{name}_before", f"{name}_after"
        candidate_cols.append(
            F.last(latest, ignorenulls=True).over(backward_window).alias(before)
        )
        candidate_cols.append(
            F.last(earliest, ignorenulls=True).over(forward_window).alias(after)
        )
        is_before_nearer = sort_key(before, backward=True) < sort_key(
            after, backward=False
        )
        nearest_cols.append(
            F.coalesce(F.when(is_before_nearer, F.col(before)), after, before).alias(
                name
            )
        )

    return (
        combined_df.groupBy("subject_id", "day")
        .agg(F.first("wanted", ignorenulls=True).alias("wanted"), *daily_aggs)
        .select("wanted", *candidate_cols)
        .where(F.col("wanted").isNotNull())
        .select("wanted.*", *nearest_cols)
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers starting at `first`, sorted by `order`, which should be a unique key.

    Each task sorts and numbers one range partition. Only per-partition statistics are collected, to compute the
    offsets. The partitions are materialized first, so recomputation after executor loss cannot change the numbers.
    """
    spark = df.sparkSession
    partitioned_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    path = f"{create_scratch_dir(spark)}/ranges"
    partitioned_df.write.parquet(path)
    partitioned_df = spark.read.schema(partitioned_df.schema).parquet(path)

    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = first - min_id
        first += row_count
    row_number = (
        F.col("_place")
        + F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    )
    return partitioned_df.withColumn(name, row_number).drop("_range", "_place")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose `key` occurs in `keys_df`, plus some false positives, so an exact join must follow.

    `df` is never shuffled, regardless of the number of keys. Each key sets two bits in one word of a Bloom filter,
    and only non-empty words are broadcast (at most FILTER_WORDS). The false positive rate is under 1% for one
    million keys and about 20% for ten million.
    """
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve `node -> target` links, one per node, to a terminal target that has no outgoing link.

    Returns `node`, its terminal `target` and the number of `steps`; the last two are null if the node leads into a
    cycle. Uses pointer jumping: in each pass a node jumps to its target's current target, which multiplies the
    distance covered. Every unfinished chain resolves at least its node nearest the end in the next pass, so a pass
    that resolves nothing means only cycles remain.

    Each pass is written to Parquet. A checkpoint would retain the planner's size estimate, which every join
    multiplies until planning takes longer than execution.
    """
    spark = links.sparkSession
    is_resolved = F.col("arrived")
    work_dir = create_scratch_dir(spark)
    prev_unresolved_count = None
    paths_df = links.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("steps"),
        F.lit(False).alias("arrived"),
    )
    for iteration in itertools.count():
        paths_df.write.parquet(f"{work_dir}/pass-{iteration}")
        paths_df = spark.read.schema(paths_df.schema).parquet(
            f"{work_dir}/pass-{iteration}"
        )
        unresolved_count = paths_df.where(~is_resolved).count()
        if unresolved_count in (0, prev_unresolved_count):
            break

        hops_df = paths_df.select(
            F.col("node").alias("target"),
            F.struct("target", "steps", "arrived").alias("onward"),
        )
        active_df = paths_df.where(~is_resolved)
        for _ in range(JUMPS_PER_PASS):
            active_df = active_df.join(hops_df, "target", "left").select(
                "node",
                F.coalesce("onward.target", "target").alias("target"),
                (F.col("steps") + F.coalesce("onward.steps", F.lit(0))).alias("steps"),
                F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
            )
        paths_df = paths_df.where(is_resolved).unionByName(active_df)
        prev_unresolved_count = unresolved_count
    return paths_df.select(
        "node",
        *(F.when(is_resolved, F.col(name)).alias(name) for name in ("target", "steps")),
    )


def contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Contract undirected `high - low` edges until each node has one edge, to its connected component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each step is an aggregation and a join, so adjacency lists are never collected, the edge count
    never grows, and a chain converges in a logarithmic number of passes.

    Each pass is written to Parquet, because a checkpoint would retain a size estimate that every join multiplies.
    """
    spark = edges_df.sparkSession
    high = F.col("high")
    low = F.col("low")
    work_dir = create_scratch_dir(spark)
    for iteration in itertools.count():
        oriented_df = edges_df.where(high != low).select(
            F.greatest(high, low).alias("high"), F.least(high, low).alias("low")
        )
        oriented_df.distinct().write.parquet(f"{work_dir}/pass-{iteration}")
        edges_df = spark.read.schema(oriented_df.schema).parquet(
            f"{work_dir}/pass-{iteration}"
        )

        # Converged: every component is a star once no node with a smaller neighbour has a degree above one.
        endpoints_df = edges_df.select(
            F.posexplode(F.array(low, high)).alias("has_lesser", "node")
        )
        degrees_df = endpoints_df.groupBy("node").agg(
            F.max("has_lesser").alias("has_lesser"), F.count("*").alias("neighbours")
        )
        if degrees_df.where(
            (F.col("has_lesser") == 1) & (F.col("neighbours") > 1)
        ).isEmpty():
            return edges_df

        min_neighbour_df = edges_df.groupBy(high.alias("low")).agg(
            F.min(low).alias("least")
        )
        edges_df = edges_df.join(
            min_neighbour_df.hint("rebalance"), "low", "left"
        ).select(high, F.coalesce("least", low).alias("low"))
        min_neighbour_df = edges_df.groupBy(high).agg(F.min(low).alias("least"))
        edges_df = edges_df.join(min_neighbour_df.hint("rebalance"), "high").select(
            F.when(low == F.col("least"), high).otherwise(low).alias("high"),
            F.col("least").alias("low"),
        )


def combine_per_key(
    sides: Sequence[DataFrame], key: str, per_cell: int = COMBINATIONS_PER_CELL
) -> DataFrame:
    """Inner join all `sides` on `key`, for results that require the full Cartesian product per key.

    A key with few input rows can produce a huge output, which adaptive query execution cannot detect. Keys with
    more than `per_cell` combinations are therefore salted into a grid with one axis per side. Each side's rows are
    hash-partitioned along its own axis and replicated along the others, and the cells are distributed across all
    tasks. Rows of other keys are not replicated.
    """
    spark = sides[0].sparkSession
    axes = range(len(sides))
    keys_df = reduce(
        DataFrame.union,
        (df.select(key, F.lit(axis).alias("axis")) for axis, df in enumerate(sides)),
    )
    sizes_df = keys_df.groupBy(key).agg(
        F.array(*(F.count_if(F.col("axis") == axis) for axis in axes)).alias("sizes")
    )
    rows_per_bucket = per_cell ** (1 / len(sides))
    grids_df = sizes_df.where(
        F.aggregate("sizes", F.lit(1.0), lambda acc, size: acc * size) > per_cell
    ).select(
        key,
        F.transform("sizes", lambda size: F.ceil(size / rows_per_bucket)).alias(
            "_grid"
        ),
    )
    if grids_df.isEmpty():
        return reduce(lambda acc, df: acc.join(df, key), sides)

    grids_path = f"{create_scratch_dir(spark)}/grids"
    grids_df.write.parquet(grids_path)
    grids_df = spark.read.schema(grids_df.schema).parquet(grids_path)
    salt_cols = [f"_salt_{axis}" for axis in axes]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_dfs = []
    for side_axis, side_df in enumerate(sides):
        salted_df = side_df.join(grids_df, key, "left")
        for axis in axes:
            num_buckets = F.coalesce(F.col("_grid")[axis], F.lit(1))
            hash_salt = F.pmod(F.xxhash64(*side_df.columns), num_buckets)
            all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
            salted_df = salted_df.withColumn(
                salt_cols[axis], hash_salt if axis == side_axis else all_salts
            )
        salted_dfs.append(
            salted_df.drop("_grid").repartition(num_partitions, key, *salt_cols)
        )
    return reduce(lambda acc, df: acc.join(df, [key, *salt_cols]), salted_dfs).drop(
        *salt_cols
    )
