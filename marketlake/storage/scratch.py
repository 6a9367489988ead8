"""Scratch storage and caching for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Codec for warehouse tables. It compresses their IDs and timestamps much better than Spark's default.
TABLE_CODEC = "zstd"


def scratch_location(spark: SparkSession, label: str) -> str:
    """A new location under the shared folder that `spark.checkpoint.dir` names.

    Only a session that runs on one machine may leave that setting out and fall back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/marketlake-{sc.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in scratch storage and delete it recursively on exit."""
    location = scratch_location(spark, "temporary")
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield location
    finally:
        fs.delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk space used by completed shuffles."""
    # Spark removes shuffle files only after their handle is garbage collected, by default within 30 minutes.
    spark._jvm.System.gc()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to shared storage and read them back to truncate lineage and get accurate size statistics."""
    return materialize_at(rows, scratch_location(rows.sparkSession, label))


def materialize_at(
    rows: DataFrame, location: str, codec: str | None = None
) -> DataFrame:
    """Like `materialize`, but write to `location`, which must not exist yet."""
    rows.write.parquet(location, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        # Cache eagerly so the optimizer gets accurate size statistics and concurrent jobs don't repeat the work.
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
