"""User engagement analytics: sessions, funnels, active users and retention.

Events are always pre-aggregated before they are grouped by user or listing, which reduces hot keys such as crawlers
and viral listings to a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    datediff,
    lag,
    lead,
    least,
    lit,
    to_date,
    unix_seconds,
)

from marketlake.functions.identifiers import session_key
from marketlake.functions.times import week_start, whole_hours
from marketlake.operators.funnel import ordered_funnel
from marketlake.session import union_all
from marketlake.storage.scratch import materialize

# Funnel event types in order, mapped to their output column names.
FUNNEL_STEPS = {
    "view": "viewed",
    "message": "messaged",
    "bid": "bid",
    "purchase": "bought",
}


def sessionize_by_hour(events: DataFrame) -> DataFrame:
    """Return one session per user and clock hour, counting events whose source session id differs from its key."""
    user_events = events.filter("user_id IS NOT NULL").withColumn(
        "hour_start", date_trunc("hour", "occurred_at")
    )
    key = session_key("user_id", "hour_start")
    return user_events.groupBy("user_id", "hour_start").agg(
        key.alias("session_key"),
        count("*").alias("event_count"),
        count_distinct("listing_id").alias("listing_count"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
        count_if(~key.eqNullSafe(col("session_id"))).alias("mismatched_events"),
    )


def sessionize_by_inactivity(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Split each user's events into sessions at gaps over `max_gap`, numbered from 1, counting messages and bids.

    Events in the same time bucket of length `max_gap` always share a session. They are pre-aggregated per bucket,
    so the window partition for a hot key such as a crawler holds one row per bucket instead of one per event.
    """
    max_gap_seconds = int(max_gap.total_seconds())
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_seconds = unix_seconds("started_at") - unix_seconds(
        lag("ended_at").over(user_window)
    )
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        F.sum("contacts").alias("contacts"),
    ]
    bucketed_events = events.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        f"floor(unix_seconds(occurred_at) / {max_gap_seconds}) AS slot",
        "occurred_at AS started_at",
        "occurred_at AS ended_at",
        "1 AS event_count",
        "if(event_type IN ('message', 'bid'), 1, 0) AS contacts",
    )
    return (
        bucketed_events.groupBy("user_id", "slot")
        .agg(*agg_exprs)
        .withColumn("after_pause", idle_seconds > max_gap_seconds)
        .withColumn("visit_no", 1 + count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(*agg_exprs)
    )


def compute_listing_engagement(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Return event counts by type, distinct users and hours to first bid for each listing."""
    count_exprs = {
        "views": "count_if(event_type = 'view')",
        "favorites": "count_if(event_type = 'favorite')",
        "messages": "count_if(event_type = 'message')",
        "bids": "count_if(event_type = 'bid')",
        "unique_users": "count(DISTINCT user_id)",
    }
    engagement = events.groupBy("listing_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        F.expr("min(if(event_type = 'bid', occurred_at, NULL)) AS first_bid_at"),
    )
    return listings.join(engagement, "listing_id", "left").select(
        "listing_id",
        "category",
        "status",
        *(F.expr(f"coalesce({name}, 0) AS {name}") for name in count_exprs),
        whole_hours("created_at", "first_bid_at").alias("hours_to_first_bid"),
    )


def buyer_funnel(events: DataFrame, sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Count user-listing pairs per category that reach each funnel step in order: view, message, bid, purchase."""
    purchases = sales.selectExpr(
        "buyer_id AS user_id",
        "listing_id",
        "'purchase' AS event_type",
        "created_at AS occurred_at",
    )
    funnel_events = union_all([events.filter("event_type <> 'purchase'"), purchases])
    per_listing = (
        ordered_funnel(
            funnel_events,
            ["user_id", "listing_id"],
            "event_type",
            "occurred_at",
            list(FUNNEL_STEPS),
        )
        .groupBy("listing_id")
        .agg(
            *(
                F.expr(f"count_if(event_type = '{step}') AS {column}")
                for step, column in FUNNEL_STEPS.items()
            )
        )
    )
    return (
        per_listing.join(listings, "listing_id", "left")
        .groupBy("category")
        .agg(*(F.sum(column).alias(column) for column in FUNNEL_STEPS.values()))
    )


def active_users_by_day(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact active user counts over each rolling window, for every day from the first event to the last.

    Each active day starts an interval that ends at the user's next active day or after the window length, whichever
    comes first. A user's intervals never overlap, so they can be counted and summed without a second distinct.
    """
    next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = (
        events.select("user_id", to_date("occurred_at").alias("day"))
        .distinct()
        .withColumn("stretch", least(datediff(next_day, "day"), lit(max(window_days))))
        .groupBy("day", "stretch")
        .agg(count("user_id").alias("users"))
    )
    intervals = materialize(intervals, "stretches")
    daily_counts = (
        intervals.selectExpr("day", "users", "explode(sequence(0, stretch - 1)) AS age")
        .groupBy(F.expr("date_add(day, age) AS event_date"))
        .agg(
            *(
                F.expr(f"sum(if(age < {days}, users, 0)) AS users_{days}d")
                for days in window_days
            )
        )
    )
    date_spine = intervals.agg(
        F.expr("sequence(min(day), max(day)) AS days")
    ).selectExpr("explode(days) AS event_date")
    return date_spine.join(daily_counts, "event_date", "left").fillna(0)


def weekly_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute retention for each weekly signup cohort, in the signup week and each later week."""
    user_cohorts = users.select(
        "user_id", week_start("created_at").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        count("*").alias("cohort_size")
    )
    active_counts = (
        events.select("user_id", week_start("occurred_at").alias("week"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_week").selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_users",
        "100 * active_users / cohort_size AS retention_pct",
    )
