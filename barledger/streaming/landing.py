"""Helpers for reading a landing directory as a stream and running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barledger.folders import Folder
from barledger.session import FILE_SPLIT_SETTINGS, temporarily
from barledger.sinks import ParquetTable
from barledger.sinks.changelog import append_changes


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, batch size and trigger settings for a streaming job.

    Without a trigger `interval`, such as "1 minute", the job processes available files and stops.
    `partitions` overrides the session's shuffle partitions; a checkpoint keeps its initial value.
    """

    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    partitions: int | None = None

    def read(
        self, spark: SparkSession, landing_path: str, schema: StructType
    ) -> DataFrame:
        """Stream Parquet data from `landing_path`, which may be a directory or a single file."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if Folder(spark, landing_path).is_file():
            # The file source only accepts directories and glob patterns.
            parent, separator, filename = str(landing_path).rpartition("/")
            landing_path = f"{parent}{separator}{{{filename}}}"
        return reader.parquet(str(landing_path))

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        self._complete(
            stream_df.sparkSession, stream_df.writeStream.foreachBatch(handler)
        )

    def mirror(self, aggregate_df: DataFrame, target: ParquetTable) -> None:
        """Sync a streaming aggregate to the `target` changelog by appending updated groups."""
        writer = aggregate_df.writeStream.outputMode("update")
        changelog_writer = writer.foreachBatch(
            lambda batch_df, _: append_changes(target, batch_df)
        )
        self._complete(aggregate_df.sparkSession, changelog_writer)

    def _complete(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        """Start the query and block until it terminates, propagating any failure."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": self.partitions} if self.partitions else {}
        )
        # A streaming query copies the session config at startup, so the overrides outlive this block.
        with temporarily(spark, FILE_SPLIT_SETTINGS | shuffle_conf):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
