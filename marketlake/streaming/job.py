"""Base class and file sources shared by the streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.session import BATCH_BYTES, configure, union_all
from marketlake.storage.paths import Location, StoragePath
from marketlake.storage.scratch import scratch_location


class StreamingJob(ABC):
    """Base class for `foreachBatch` jobs that store their tables and checkpoint under one location.

    Each micro-batch reads the preceding snapshot of each table and writes one version under its batch ID. Retries
    are idempotent: they compute the same changes and write only the missing versions.
    State is stored in these tables rather than bounded by a watermark, because late data must never be dropped.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = configure(spark)
        self.folder = StoragePath(spark, location)

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Union the input streams so that a single checkpoint orders their batches."""
        return union_all(streams)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"), or with `availableNow` if omitted."""
        checkpoint = self.folder / "checkpoint"
        if not checkpoint.exists() and self.folder.glob("*/version=*"):
            # Batch IDs would restart from zero, so new batches would be skipped as already written.
            raise FileNotFoundError(
                f"{self.folder} holds tables but no checkpoint; start over in a new location"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.combine(*streams)
            .writeStream.foreachBatch(self.apply_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=str(checkpoint))

    def catch_up(self, *streams: DataFrame) -> None:
        """Process the files that have arrived since the last run, blocking until complete."""
        self.start(*streams).awaitTermination()


def read_file_stream(
    spark: SparkSession,
    location: Location,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from a location, such as a bronze table.

    Each micro-batch reads at most `batch_bytes`, or a single file if that file exceeds the limit.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(str(location), recursiveFileLookup=True)


def replay(
    spark: SparkSession,
    location: Location,
    schema: str | StructType,
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet table for a backfill in about `batches` micro-batches, or more if limited by `batch_bytes`.

    A directory with several files per batch is read in place. Otherwise the data is first split in scratch storage.
    """
    source_dir = StoragePath(spark, location)
    min_files = 3 * max(batches, math.ceil(source_dir.size() / batch_bytes))
    if len(source_dir.glob("*.parquet")) < min_files:
        df = spark.read.schema(schema).parquet(str(source_dir))
        source_dir = StoragePath(spark, scratch_location(spark, "replay"))
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / min_files)).parquet(
            str(source_dir)
        )
    # Add half a file of headroom so that similarly sized files don't narrowly exceed the per-batch limit.
    num_files = len(source_dir.glob("*.parquet"))
    batch_fraction = (math.ceil(num_files / batches) + 0.5) / num_files
    return read_file_stream(
        spark,
        source_dir,
        schema,
        min(batch_bytes, math.ceil(batch_fraction * source_dir.size())),
    )
