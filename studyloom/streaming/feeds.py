"""Streaming Parquet files from a landing directory, resuming from the previous run's checkpoint."""

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from studyloom.sources.folders import (
    ensure_checkpoint_dir,
    get_file_system,
    has_version,
    next_version_path,
    create_scratch_dir,
    short_lived_scratch,
    table_paths,
)
from studyloom.sources.settings import preferred_settings

# Keys never expire, so keep the state on disk (RocksDB) and checkpoint only each batch's changelog.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A landing directory, polled immediately and then every `poll_seconds`, for `time_limit` seconds or indefinitely.

    With `poll_seconds=None`, the job processes the available files and exits.
    """

    folder: str
    poll_seconds: float | None = 60
    time_limit: float | None = None
    files_per_batch: int = 1_000

    @property
    def trigger(self) -> dict:
        """Keyword arguments for `DataStreamWriter.trigger`."""
        if self.poll_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{round(1000 * self.poll_seconds)} milliseconds"}

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the directory's Parquet files."""
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )

    def position(self, spark: SparkSession, output_dir: str, table: str) -> str:
        """Return the checkpoint location (state and offsets) of the stream that writes this feed to `table`.

        Raises if the table exists without a checkpoint for this feed, because the stream would lack its history.
        """
        checkpoint_name = f"{table}-{zlib.crc32(self.folder.rstrip('/').encode()):08x}"
        fs, checkpoint_path = get_file_system(
            spark, f"{output_dir}/_streams/{checkpoint_name}"
        )
        if not fs.exists(checkpoint_path) and table_paths(
            spark, table, output_dir, missing_ok=True
        ):
            raise FileExistsError(
                f"table {table} has no stream position for this feed; rebuild it in another folder"
            )
        return checkpoint_path.toString()

    def follow(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Call `handler` with each micro-batch's new or updated rows and its batch ID, until the feed ends.

        After a restart, Spark retries the unfinished batch with the same ID. Scratch directories created by
        `handler` are scoped to their batch, so the stream can run indefinitely.
        """
        spark = stream_df.sparkSession
        ensure_checkpoint_dir(spark)
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            short_lived_scratch()(handler)
        )

        # A streaming query copies the session config when it starts.
        with preferred_settings(spark, STATE_STORE_CONFIG):
            query = (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**self.trigger)
                .start()
            )
        try:
            query.awaitTermination(self.time_limit)
        finally:
            query.stop()

    def follow_aggregate(
        self,
        agg_df: DataFrame,
        checkpoint_path: str,
        handler: Callable[[DataFrame, Callable[[], DataFrame], int], None],
    ) -> None:
        """Like `follow`, but also pass `handler` a function that loads the full aggregate as of the previous batch.

        It reads from the state store, so the aggregation may only use functions whose state equals their result, such
        as `min`, `max`, `sum` and `count`.
        """
        spark = agg_df.sparkSession
        staging_path = f"{create_scratch_dir(spark)}/updated"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluate the batch exactly once. Reading it back in the job's session re-enables adaptive query execution.
            batch_df.write.mode("overwrite").parquet(staging_path)
            updated_df = spark.read.schema(batch_df.schema).parquet(staging_path)

            def load_previous() -> DataFrame:
                if batch_id == 0:
                    return updated_df.limit(0)
                state_df = (
                    spark.read.format("statestore")
                    .option("batchId", batch_id - 1)
                    .load(checkpoint_path)
                )
                return state_df.select("key.*", "value.*").toDF(*updated_df.columns)

            handler(updated_df, load_previous, batch_id)

        self.follow(agg_df, checkpoint_path, process_batch)


def replay(
    spark: SparkSession, data_dir: str, output_dir: str, table: str, batches: int = 3
) -> Feed:
    """Return a feed that replays a stored table in several batches, for backfilling a stream's tables.

    A table stored as a single directory with enough files is read in place. A batch needs at least one file, so any
    other table is first rewritten as such a directory under `output_dir`, where a resumed stream reuses it.
    """
    paths = table_paths(spark, table, data_dir)
    df = spark.read.parquet(*paths)
    if len(paths) > 1 or len(df.inputFiles()) < batches:
        replay_dir = f"{output_dir}/_replays"
        source_hash = f"{zlib.crc32(' '.join(paths).encode()):08x}"
        if not has_version(spark, table, replay_dir, source_hash):
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            )
            writer.parquet(
                next_version_path(spark, table, replay_dir, label=source_hash)
            )
        paths = table_paths(spark, table, replay_dir)
        df = spark.read.schema(df.schema).parquet(*paths)
    return Feed(
        paths[0],
        poll_seconds=None,
        files_per_batch=math.ceil(len(df.inputFiles()) / batches),
    )
