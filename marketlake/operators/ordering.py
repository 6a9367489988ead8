"""Global row numbering and range expansion without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from marketlake.session import literal_frame
from marketlake.storage.scratch import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number. `order_by` must define a total order with no ties.

    Rows are range-partitioned evenly, which also handles skew in the first sort column, then sorted and numbered
    within each partition. The result is materialized so that task retries cannot change the numbering.
    Offsets are then derived from the row count of each partition.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        ),
        "sorted",
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, next_position = [], 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_position - min_row_id))
        next_position += row_count
    return sorted_df.join(
        literal_frame(df.sparkSession, offsets, "_range int, _offset bigint"), "_range"
    ).select(*df.columns, expr("_serial + _offset").alias(output_col))


def expand_ranges(
    df: DataFrame, start_expr: str, end_expr: str, block_size: int = 1000
) -> DataFrame:
    """Explode each row into one row per `position` between the SQL expressions `start_expr` and `end_expr`, inclusive.

    Ranges are split into blocks and repartitioned, so that a very long range does not overload a single task.
    """
    blocks = df.selectExpr(
        "*", f"explode(sequence({start_expr}, {end_expr}, {block_size}L)) AS _block"
    )
    # Set the partition count explicitly, because AQE cannot anticipate the fan-out of the next explode.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    positions = f"explode(sequence(_block, least(_block + {block_size - 1}, {end_expr}))) AS position"
    return blocks.repartition(num_partitions, *blocks.columns).selectExpr(
        "* EXCEPT (_block)", positions
    )
