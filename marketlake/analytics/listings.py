"""Listing lifecycle analytics: status transitions, price cuts, inventory and time to sell.

In this module, `versions` holds rows from `stg_listings` and `listings` holds rows from `listings_current`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    lead,
    lit,
    product,
    timestamp_diff,
    to_date,
    when,
)

from marketlake.functions.money import TOTAL_TYPE
from marketlake.operators.latest import latest_by
from marketlake.operators.levels import compute_daily_running_totals
from marketlake.operators.temporal import with_successor
from marketlake.session import literal_frame, union_all
from marketlake.sources.feeds import LISTINGS


def status_transitions(versions: DataFrame) -> DataFrame:
    """Return the count, distinct listings and average elapsed hours for each status transition."""
    return (
        with_successor(versions, ["listing_id"], "updated_at", ["status"])
        .filter("successor IS NOT NULL")
        .groupBy(
            col("status").alias("from_status"),
            col("successor.status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("listing_id").alias("listings"),
            expr(
                "avg(unix_seconds(successor.updated_at) - unix_seconds(updated_at)) / 3600 AS avg_hours"
            ),
        )
    )


def outcomes_by_price_cuts(versions: DataFrame, max_cuts: int = 3) -> DataFrame:
    """Return conversion rate and last-to-first price ratio by category and price cut count, capped at `max_cuts`."""
    per_listing = (
        with_successor(versions, ["listing_id"], "updated_at", ["price_eur"])
        .groupBy("listing_id")
        .agg(
            expr(
                f"int(least(count_if(successor.price_eur < price_eur), {max_cuts})) AS price_cuts"
            ),
            expr("min_by(price_eur, updated_at) AS first_price"),
            expr("max_by(struct(category, status, price_eur), updated_at) AS newest"),
        )
    )
    return per_listing.groupBy(
        col("newest.category").alias("category"), "price_cuts"
    ).agg(
        expr("count(*) AS listing_count"),
        expr("count_if(newest.status = 'sold') AS sold_listings"),
        expr("100 * count_if(newest.status = 'sold') / count(*) AS conversion_pct"),
        expr(
            "avg(if(first_price > 0, double(newest.price_eur) / double(first_price), NULL)) AS avg_price_ratio"
        ),
    )


def daily_inventory(feed: DataFrame) -> DataFrame:
    """Return the end-of-day count and total asking price of active listings per category.

    `feed` holds typed listing rows, including duplicates. A listing's last state of each day is added to inventory
    that day and subtracted on the day of its next state, so cost scales with the number of changes rather than days.
    """
    dated_feed = feed.withColumn("day", to_date("updated_at"))
    intervals = (
        latest_by(dated_feed, ["listing_id", "day"], LISTINGS.recency)
        .withColumn(
            "next_day",
            lead("day").over(Window.partitionBy("listing_id").orderBy("day")),
        )
        .filter("status = 'active'")
    )
    deltas = (
        intervals.selectExpr(
            "category",
            "price_eur",
            "stack(2, day, 1, next_day, -1) AS (stock_date, listings)",
        )
        .filter("stock_date IS NOT NULL")
        .selectExpr(
            "*",
            "if(price_eur IS NULL, 0, listings) AS priced",
            "listings * price_eur AS value",
        )
    )
    last_day = dated_feed.agg(F.max("day")).scalar()
    return (
        compute_daily_running_totals(
            deltas,
            ["category"],
            "stock_date",
            ["listings", "priced", "value"],
            last_day,
        )
        .filter("listings > 0")
        .selectExpr(
            "stock_date",
            "category",
            "listings AS active_listings",
            f"CAST(if(priced > 0, value, NULL) AS {TOTAL_TYPE}) AS asking_value_eur",
        )
    )


def compute_listing_survival_curve(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of listings still unsold after each full day, per category.

    Removed listings are censored at removal, and open listings at the latest update in the typed `feed`.
    Listings are pre-aggregated by duration, so each window partition holds at most one row per day.
    """
    observed_until = feed.agg(F.max("updated_at")).scalar()
    ended_at = when(col("status").isin("sold", "removed"), col("updated_at")).otherwise(
        observed_until
    )
    by_category = Window.partitionBy("category")
    return (
        listings.withColumn(
            "days_listed",
            greatest(timestamp_diff("DAY", "created_at", ended_at), lit(0)),
        )
        .groupBy("category", "days_listed")
        .agg(count("*").alias("ended"), expr("count_if(status = 'sold') AS sold"))
        .withColumn(
            "at_risk", F.sum("ended").over(by_category.orderBy(desc("days_listed")))
        )
        .withColumn(
            "unsold_share",
            product(expr("1 - sold / at_risk")).over(
                by_category.orderBy("days_listed")
            ),
        )
        .select("category", "days_listed", "at_risk", "sold", "unsold_share")
    )


def count_cumulative_by_day(
    entities: Mapping[str, DataFrame], first_day: date, last_day: date
) -> DataFrame:
    """Count the rows of each named DataFrame with a `created_at` at or before the start of each day (`as_of`)."""
    effective_date = greatest(
        expr("date_add(created_at - INTERVAL 1 MICROSECOND, 1)"), lit(first_day)
    )
    deltas = [
        df.filter("created_at IS NOT NULL")
        .select(lit(kind), effective_date, lit(1))
        .toDF("kind", "day", "created")
        for kind, df in entities.items()
    ]
    seed_rows = [(kind, first_day, 0) for kind in entities]
    seed_df = literal_frame(
        deltas[0].sparkSession, seed_rows, "kind string, day date, created int"
    )
    return (
        compute_daily_running_totals(
            union_all([seed_df, *deltas]), ["kind"], "day", ["created"], lit(last_day)
        )
        .groupBy(col("day").cast("timestamp").alias("as_of"))
        .agg(
            *(
                expr(f"sum(created) FILTER (WHERE kind = '{kind}') AS {kind}")
                for kind in entities
            )
        )
    )
