"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    posexplode,
)

from marketlake.functions.times import week_start
from marketlake.operators.grains import aggregate_grains
from marketlake.session import union_all

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
REACH_PRECISION = 14

REACH_GRAINS = {
    "week_category": ["week_start", "category"],
    "week": ["week_start"],
    "category": ["category"],
    "total": [],
}

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_daily_reach_sketches(event_fact: DataFrame) -> DataFrame:
    """Return the event count and HyperLogLog sketches of users and listings per day and category."""
    return event_fact.groupBy("event_date", "category").agg(
        count("*").alias("event_count"),
        hll_sketch_agg("user_id", REACH_PRECISION).alias("users"),
        hll_sketch_agg("listing_id", REACH_PRECISION).alias("listings"),
    )


def reach(
    daily_sketches: DataFrame, grains: Mapping[str, Sequence[str]] = REACH_GRAINS
) -> DataFrame:
    """Roll up daily sketches into event counts and approximate distinct users and listings at each grain."""
    return aggregate_grains(
        daily_sketches.withColumn("week_start", week_start("event_date")),
        grains,
        {
            "event_count": "coalesce(sum(event_count), 0)",
            "unique_users": "hll_sketch_estimate(hll_union_agg(users, true))",
            "unique_listings": "hll_sketch_estimate(hll_union_agg(listings, true))",
        },
    )


def sale_percentiles(
    sales_fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of hours to sell and sale price per category, with a rank error of at most 0.1%."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        sales_fact.filter("hours_to_sell IS NOT NULL")
        .groupBy("category")
        .agg(
            count("*").alias("sales_count"),
            percentile_approx("hours_to_sell", quantiles, 1000).alias("hours"),
            percentile_approx("amount_eur", quantiles, 1000).alias("amounts"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .selectExpr(
            "category",
            "percentile",
            "sales_count",
            "hours[place] AS hours_to_sell",
            "amounts[place] AS amount_eur",
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.001
) -> DataFrame:
    """Find each column's heavy hitters: all values with relative frequency >= `support`, and none below half of it.

    Each task builds a frequent-items sketch, so the raw values are never shuffled. Using `20 / support` counters
    keeps the error below `support / 4`, as required for a threshold midway between the two bounds.
    """
    num_counters = math.ceil(20 / support)
    threshold = 0.75 * support

    def find_heavy_hitters(column: str) -> DataFrame:
        return (
            df.groupBy(
                expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group")
            )
            .agg(
                expr(f"approx_top_k_accumulate({column}, {num_counters}) AS sketch"),
                count("*").alias("rows"),
            )
            .groupBy(lit(column).alias("key_column"))
            .agg(
                expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
                F.sum("rows").alias("total_rows"),
            )
            .selectExpr(
                "key_column",
                "total_rows",
                f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / support)}))",
            )
            .filter(f"item IS NOT NULL AND count >= {threshold} * total_rows")
            .selectExpr(
                "key_column",
                "string(item) AS key_value",
                "count AS estimated_rows",
                "total_rows",
            )
        )

    return union_all(map(find_heavy_hitters, columns))
