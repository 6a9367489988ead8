"""Daily stock levels computed from deltas, without cross-joining entities and dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, explode, expr, lead, least


def compute_daily_running_totals(
    changes: DataFrame,
    keys: Sequence[str],
    date_col: str,
    delta_cols: Sequence[str],
    end_date: Column,
) -> DataFrame:
    """Return running totals of the signed `delta_cols` per key and day, from the key's first change to `end_date`.

    Changes are summed per day first, so each window partition holds at most one row per calendar day.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    totals = (
        changes.groupBy(*keys, date_col)
        .agg(*(F.sum(column).alias(column) for column in delta_cols))
        .withColumn("_last_day", end_date)
        .select(
            *keys,
            date_col,
            least(date_sub(lead(date_col).over(window), 1), "_last_day").alias(
                "_until"
            ),
            *(F.sum(column).over(window).alias(column) for column in delta_cols),
        )
    )
    dates = expr(f"if({date_col} <= _until, sequence({date_col}, _until), NULL)")
    return totals.select(*keys, explode(dates).alias(date_col), *delta_cols)
