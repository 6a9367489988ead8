"""Spark session configuration and helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Required for correctness: dates are computed in UTC, and an invalid cast must fail the job.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# These only affect performance, so values set by the cluster operator take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions early, even at the cost of an extra shuffle. Rows with the same key compress
    # well, so their size in bytes understates the work.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Allow AQE to coalesce and split the partitions of cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default INT96 encoding has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A Python worker holds several copies of each batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Maximum on-disk bytes read per streaming micro-batch, regardless of backlog size.
BATCH_BYTES = 1 << 30

# These are read once, when the session starts.
STARTUP_SETTINGS = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a configured session. The master and resource sizing come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("marketlake").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle.

    All tasks finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, task: Callable[[], object]) -> Iterator[Future]:
    """Run a task in a background thread and yield its future. Exiting the context waits for the task to finish."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(task))


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame whose size is known to the optimizer. Naive datetimes are treated as UTC."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
