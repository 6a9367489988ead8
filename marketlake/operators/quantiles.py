"""Exact medians for columns whose cardinality is too high for the in-memory map used by Spark's `median`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def histogram_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    *extra_aggs: Column,
    output_col: str = "median",
) -> DataFrame:
    """Return the interpolated median of `value_col` per key, where each row represents `count_col` observations.

    `extra_aggs` are additional aggregates over the histogram rows. The rows are sorted, which can spill to disk.
    """
    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(count_col)))
    lower_median = f"min({value_col}) FILTER (WHERE 2 * _so_far >= _total)"
    upper_median = f"min({value_col}) FILTER (WHERE 2 * _so_far > _total)"
    return (
        df.withColumns(
            {
                "_so_far": non_null_count.over(running_window),
                "_total": non_null_count.over(key_window),
            }
        )
        .groupBy(*keys)
        .agg(
            expr(f"(double({lower_median}) + double({upper_median})) / 2").alias(
                output_col
            ),
            *extra_aggs,
        )
    )
