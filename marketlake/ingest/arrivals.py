"""Watermark, lookback and late-arrival analysis of feed deliveries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, to_date

from marketlake.functions.times import whole_seconds
from marketlake.operators.joins import lookup_join
from marketlake.operators.quantiles import histogram_median
from marketlake.operators.sizing import repartition_by_input_size
from marketlake.session import union_all
from marketlake.sources.feeds import INCREMENTAL_FEEDS, Feed


def union_feed_deliveries(
    read_feed: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = INCREMENTAL_FEEDS
) -> DataFrame:
    """Union the feeds into a common schema. `record_id` and `version` together identify a record."""
    return union_all(
        read_feed(feed).selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.id_column} AS record_id",
            f"timestamp({feed.cursor_column if feed.versioned else 'NULL'}) AS version",
            f"timestamp({feed.cursor_column}) AS cursor",
            "load_id",
        )
        for feed in feeds
    )


def replay_watermarks(deliveries: DataFrame, lookback: timedelta) -> DataFrame:
    """Count rows delivered, accepted by a strict watermark and accepted with a lookback, per feed and load.

    The watermark is a running maximum over loads, so there is no need to iterate over them.
    """
    initial_cases = " ".join(
        f"WHEN '{feed.name}' THEN timestamp('{feed.initial_watermark}')"
        for feed in INCREMENTAL_FEEDS
    )
    watermarks = _compute_load_watermarks(deliveries).selectExpr(
        "feed",
        "load_id",
        f"greatest(earlier_cursor, CASE feed {initial_cases} END) AS watermark",
    )
    cursor_counts = deliveries.groupBy("feed", "load_id", "cursor").agg(
        count("*").alias("offered")
    )
    lookback_interval = f"INTERVAL {lookback.total_seconds()} SECONDS"
    return (
        lookup_join(cursor_counts, watermarks, ["feed", "load_id"])
        .groupBy("feed", "load_id")
        .agg(
            expr("sum(offered) AS offered"),
            expr("sum(if(cursor > watermark, offered, 0)) AS taken"),
            expr(
                f"sum(if(cursor > watermark - {lookback_interval}, offered, 0)) AS taken_with_lookback"
            ),
            expr("max(watermark) AS watermark_before"),
            expr("max(greatest(watermark, cursor)) AS watermark_after"),
        )
    )


def profile_lateness(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Report total, redelivered and behind-watermark record counts and arrival delays per feed and cursor date."""
    first_deliveries = (
        deliveries.groupBy("feed", "record_id", "version")
        .agg(
            expr("min(load_id) AS first_load"),
            expr("min_by(cursor, load_id) AS cursor"),
            expr("max(load_id) > min(load_id) AS came_again"),
        )
        .groupBy("feed", col("first_load").alias("load_id"), "cursor")
        .agg(count("*").alias("records"), count_if("came_again").alias("redelivered"))
    )
    loads = _compute_load_watermarks(deliveries).join(runs, "load_id")
    delays = (
        lookup_join(first_deliveries, loads, ["feed", "load_id"])
        .groupBy(
            "feed",
            to_date("cursor").alias("cursor_date"),
            whole_seconds("cursor", "started_at").alias("delay"),
        )
        .agg(
            expr("sum(records) AS records"),
            expr("sum(redelivered) AS redelivered"),
            expr("sum(if(cursor <= earlier_cursor, records, 0)) AS behind_watermark"),
        )
    )
    count_columns = ["records", "redelivered", "behind_watermark"]
    extra_aggs = [
        *(F.sum(column).alias(column) for column in count_columns),
        F.max("delay").alias("max_delay_seconds"),
    ]
    return histogram_median(
        delays, ["feed", "cursor_date"], "delay", "records", *extra_aggs
    ).selectExpr(
        "feed",
        "cursor_date",
        *count_columns,
        "median AS median_delay_seconds",
        "max_delay_seconds",
    )


def evaluate_lookbacks(
    deliveries: DataFrame, lookback_hours: Sequence[int]
) -> DataFrame:
    """Count the records that every load would miss and the duplicates loaded, per feed and candidate lookback.

    All candidates are evaluated in a single pass, with one counter each. A feed's first load accepts every record.
    Deliveries are shuffled once, by record key. Watermarks are broadcast because there is only one per feed and load.
    """
    record_key = ["feed", "record_id", "version"]
    watermarks = broadcast(_compute_load_watermarks(deliveries))
    partitioned = repartition_by_input_size(
        deliveries.withColumn("record_hash", F.hash(*record_key)), "record_hash"
    )
    delivery_lags = (
        partitioned.distinct()
        .join(watermarks, ["feed", "load_id"], "left")
        .selectExpr(
            "record_hash",
            *record_key,
            "coalesce(unix_seconds(earlier_cursor) - unix_seconds(cursor), -1) AS seconds_behind",
        )
    )
    accepted_counts = [
        expr(f"count_if(seconds_behind < {3600 * hours}) AS taken_{hours}")
        for hours in lookback_hours
    ]
    metrics_sql = ", ".join(
        f"""struct({hours} AS lookback_hours, count(*) AS records, count_if(taken_{hours} = 0) AS records_lost,
                   sum(greatest(taken_{hours} - 1, 0)) AS repeats_loaded)"""
        for hours in lookback_hours
    )
    per_record = delivery_lags.groupBy("record_hash", *record_key).agg(*accepted_counts)
    return (
        per_record.groupBy("feed")
        .agg(expr(f"array({metrics_sql}) AS effects"))
        .selectExpr("feed", "inline(effects)")
    )


def _compute_load_watermarks(deliveries: DataFrame) -> DataFrame:
    """Return one row per feed and load, with the maximum cursor across all earlier loads."""
    earlier_loads = (
        Window.partitionBy("feed")
        .orderBy("load_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deliveries.groupBy("feed", "load_id")
        .agg(F.max("cursor").alias("newest"))
        .select(
            "feed",
            "load_id",
            F.max("newest").over(earlier_loads).alias("earlier_cursor"),
        )
    )
