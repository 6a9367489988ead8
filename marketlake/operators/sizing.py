"""Partition sizing based on input size, for operations that hold their rows in memory."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from marketlake.storage.paths import StoragePath

# Target on-disk input size per task, equivalent to a few hundred thousand narrow rows.
TASK_BYTES = 4 * 1024 * 1024

_FILE_SAMPLE_SIZE = 64


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files, estimated from a sample if there are many."""
    if not (files := sorted(rows.inputFiles())):
        return 0
    sample = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    return (
        sum(StoragePath(rows.sparkSession, unquote(file)).size() for file in sample)
        * len(files)
        // len(sample)
    )


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before an aggregation or join on them, scaling the partition count with the input size.

    AQE sizes partitions by compressed bytes, which can mean millions of narrow rows each, and never exceeds the
    session's shuffle partition count. Repartitioning first also avoids a map-side aggregation, whose hash table
    would hold every distinct key in a task. All rows for a key go to one partition, so `keys` should be granular
    enough to avoid skew.
    """
    num_partitions = math.ceil(estimate_input_bytes(rows) / TASK_BYTES)
    is_large = num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, *keys) if is_large else rows.repartition(*keys)
    )
