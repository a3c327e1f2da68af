"""Materializing a streaming aggregation as a plain, partitioned Parquet table.

Spark's state store holds the current row for every key, and in update mode a batch emits only the keys it touched.
Their partitions are replaced by dynamic partition overwrite, so the table's files contain one row per key and readers
need no knowledge of the stream.

A run only overwrites files that it wrote itself. Its first batch rebuilds the full table from the state store as a new
version, which also recovers from an interrupted overwrite. The table is rebuilt again whenever the rows received since
the last rebuild exceed its row count at that time, which keeps the partitions well sized as it grows.
"""

import math
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.sources.folders import (
    LIVE,
    get_file_system,
    list_committed_versions,
    next_version_path,
)

# Maps a table's rows and row count to the expression for its `part` column. A key's partition must never change.
Partitioner = Callable[[DataFrame, int], Column]

# Each partition holds about sqrt(row count) rows, which balances partition size and partition count: ten billion rows
# give 100,000 partitions of 100,000 rows. These are the minimum target sizes.
LEAST_ROWS_BY_ARRIVAL = 64
LEAST_ROWS_BY_HASH = 2_000


def range_partitioner(column: str) -> Partitioner:
    """Partition an increasing column into equal-width ranges. New keys and recent edits touch only the last range."""

    def build_partition_expr(df: DataFrame, row_count: int) -> Column:
        min_value, max_value = df.agg(F.min(column), F.max(column)).first()
        target_rows = max(math.isqrt(row_count), LEAST_ROWS_BY_ARRIVAL)
        return F.floor(
            F.col(column)
            / (
                target_rows * (max_value - min_value + 1) / row_count
                if row_count
                else target_rows
            )
        )

    return build_partition_expr


def hash_partitioner(*columns: str, at_least_rows: int = 0) -> Partitioner:
    """Partition into hash buckets, for keys updated in no particular order. A batch touches at most one per key."""

    def build_partition_expr(df: DataFrame, row_count: int) -> Column:
        row_count = max(row_count, at_least_rows, 1)
        return F.pmod(
            F.xxhash64(*columns),
            F.lit(
                math.ceil(row_count / max(math.isqrt(row_count), LEAST_ROWS_BY_HASH))
            ),
        )

    return build_partition_expr


def get_partition_ids(df: DataFrame) -> set[int]:
    """Return the distinct values of the `part` column."""
    return {row.part for row in df.select("part").distinct().collect()}


def null_safe_semi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    columns: Sequence[str],
    how: str = "left_semi",
) -> DataFrame:
    """Semi-join on `columns`, treating nulls as equal. Pass 'left_anti' to get the unmatched rows instead."""
    join_key = F.struct(*columns)
    return left_df.join(
        right_df.select(join_key.alias("_values")), join_key == F.col("_values"), how
    )


class LiveTable:
    """A table that one stream run maintains by overwriting partitions. Its partition column is `part`."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.path = None
        self.schema = None
        self.parts = set()

    def is_current(self) -> bool:
        """Return whether the table's latest committed version was written by this run."""
        return list_committed_versions(self.spark, self.name, self.folder)[:1] == [
            self.path
        ]

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all if None) without listing the files of the others."""
        paths = [
            f"{self.path}/part={part}"
            for part in self.parts
            if parts is None or part in parts
        ]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def write(self, df: DataFrame, parts: Collection[int] | None = None) -> None:
        """Overwrite the given partitions with `df`. If `parts` is None, write `df` as a full new table version."""
        if parts is not None and not parts:
            return
        df = df.hint("rebalance", "part").checkpoint()
        written_parts = get_partition_ids(df)
        writer = df.write.partitionBy("part")
        if parts is None:
            path = next_version_path(self.spark, self.name, self.folder, label=LIVE)
            # Write a zero-row file so that readers can infer the schema even when the table is empty.
            df.drop("part").limit(0).write.parquet(f"{path}/part=none")
            writer.mode("append").parquet(path)
            self.path, self.schema, self.parts = path, df.schema, written_parts
        else:
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
            emptied_parts = self.parts.intersection(parts) - written_parts
            for part in emptied_parts:
                fs, partition_path = get_file_system(
                    self.spark, f"{self.path}/part={part}"
                )
                fs.delete(partition_path, True)
            self.parts = (self.parts | written_parts) - emptied_parts


class ChangeSet(NamedTuple):
    """A batch's changes to a keyed table: the rewritten `parts`, and the changed rows `before` and `after`.

    After a full rebuild, `parts` is None and all rows count as inserts.
    """

    parts: set[int] | None
    before: DataFrame
    after: DataFrame


class KeyedTable(LiveTable):
    """A live table with one row per `key`. It is always rebuilt together with its `derived` tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: Sequence[str],
        layout: Partitioner,
    ):
        super().__init__(spark, folder, name)
        self.key, self.layout = key, layout
        self.part, self.room = None, 0
        self.derived: list[LiveTable] = []

    def derive(self, name: str) -> LiveTable:
        """Create and register a live table derived from this one."""
        self.derived.append(LiveTable(self.spark, self.folder, name))
        return self.derived[-1]

    def lay_out(self, df: DataFrame) -> ChangeSet:
        """Rebuild the table from `df`, with partitions sized for its row count."""
        df = df.checkpoint()
        self.room = df.count()
        self.part = self.layout(df, self.room)
        df = df.withColumn("part", self.part)
        self.write(df)
        return ChangeSet(None, df.limit(0), df)

    def upsert(
        self, updates_df: DataFrame, earlier: Callable[[], DataFrame]
    ) -> ChangeSet:
        """Upsert rows by key. `earlier` loads the previous rows for all keys and is only called for a full rebuild."""
        self.room -= updates_df.count()
        if self.room < 0 or not all(
            table.is_current() for table in (self, *self.derived)
        ):
            return self.lay_out(
                null_safe_semi_join(
                    earlier(), updates_df, self.key, "left_anti"
                ).unionByName(updates_df)
            )

        # A late or duplicate input row emits its key unchanged, so filter it out to avoid a rewrite.
        updates_df = updates_df.withColumn("part", self.part)
        after_df = null_safe_semi_join(
            updates_df,
            self.read(get_partition_ids(updates_df)),
            updates_df.columns,
            "left_anti",
        ).checkpoint()
        parts = get_partition_ids(after_df)
        existing_df = self.read(parts)
        before_df = null_safe_semi_join(existing_df, after_df, self.key).checkpoint()
        self.write(
            null_safe_semi_join(
                existing_df, after_df, self.key, "left_anti"
            ).unionByName(after_df),
            parts,
        )
        return ChangeSet(parts, before_df, after_df)
