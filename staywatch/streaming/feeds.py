"""Streaming file sources and sinks with exactly-once output across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staywatch.sources.files import StoragePath, glob_escaped, create_small_df
from staywatch.sources.keyed_table import KeyedTable

# Maximum input bytes per micro-batch when processing a backlog.
BATCH_BYTES = 64 * 2**30

# Lines may arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk instead of on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """Stream writers that are ready to start, and a ``read`` callable that returns their output table so far."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def along_with(self, other: StreamingJob) -> StreamingJob:
        """Return a copy of this job that also runs the writers of ``other``."""
        return replace(self, writers=[*self.writers, *other.writers])

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger that polls for new files every ``interval``."""
        return [
            self._launch(writer.trigger(processingTime=interval))
            for writer in self.writers
        ]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the queries, and return the output table."""
        queries: list[StreamingQuery] = []
        try:
            for writer in self.writers:
                queries.append(self._launch(writer.trigger(availableNow=True)))
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with :data:`STATE_STORE_CONF` as defaults for unset keys, then restore the session config."""
        unset_keys = [
            key for key in STATE_STORE_CONF if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, STATE_STORE_CONF[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the given schema."""
    if StoragePath(spark, path).is_file():
        # A file stream source must be a directory or a glob, so turn the file name into a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{glob_escaped(file_name)}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def build_append_job(stream_df: DataFrame, output_dir: str) -> StreamingJob:
    """Build a job that appends to a Parquet table. Spark's file sink logs each batch, so replays are idempotent."""
    spark = stream_df.sparkSession
    table_path = f"{output_dir}/table"

    def read_output() -> DataFrame:
        return (
            spark.read.schema(stream_df.schema).parquet(table_path)
            if StoragePath(spark, table_path).exists()
            else _create_empty_df(stream_df)
        )

    writer = stream_df.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=f"{output_dir}/checkpoint"
    )
    return StreamingJob(spark, [writer], read_output)


def get_upsert_table(
    spark: SparkSession, output_dir: str, keys: Sequence[str]
) -> KeyedTable:
    """Return the table that :func:`build_upsert_job` maintains under ``output_dir``."""
    return KeyedTable(spark, f"{output_dir}/table", keys)


def build_upsert_job(
    agg_df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingJob:
    """Build a job that applies ``transform`` to each batch's updated groups and upserts into a :class:`KeyedTable`."""
    table = get_upsert_table(agg_df.sparkSession, output_dir, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only as its rows are consumed, and ``transform`` or a replay may skip some.
        batch_df.persist().count()
        try:
            table.upsert(transform(batch_df), f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    def read_output() -> DataFrame:
        return (
            table.read() if table.deliveries() else transform(_create_empty_df(agg_df))
        )

    writer = agg_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return StreamingJob(
        agg_df.sparkSession, [writer.foreachBatch(upsert_batch)], read_output
    )


def _create_empty_df(stream_df: DataFrame) -> DataFrame:
    return create_small_df(stream_df.sparkSession, [], stream_df.schema.toDDL())
