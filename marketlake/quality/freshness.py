"""Source freshness checks. The age of a feed's latest record is measured from event time, not ingestion time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from marketlake.functions.times import utc, whole_seconds
from marketlake.ingest.arrivals import union_feed_deliveries
from marketlake.session import union_all
from marketlake.sources.feeds import EVENTS, LISTINGS, Feed


@dataclass(frozen=True)
class FreshnessLimit:
    """Freshness thresholds. A feed's status is `warn` or `error` if its age strictly exceeds them or it is empty."""

    feed: Feed
    warn_after: timedelta
    error_after: timedelta | None = None


FRESHNESS_LIMITS = (
    FreshnessLimit(
        LISTINGS, warn_after=timedelta(hours=12), error_after=timedelta(hours=48)
    ),
    FreshnessLimit(EVENTS, warn_after=timedelta(hours=12)),
)


def freshness_at(
    read_bronze: Callable[[Feed], DataFrame],
    check_times: Sequence[str | datetime],
    limits: Sequence[FreshnessLimit] = FRESHNESS_LIMITS,
) -> DataFrame:
    """Return the freshness status of each feed's bronze table at each check time."""
    latest_df = union_all(
        read_bronze(limit.feed).agg(
            lit(limit.feed.name).alias("feed"),
            F.max(limit.feed.cursor_column).cast("timestamp").alias("newest_at"),
        )
        for limit in limits
    )
    checked_at = explode(lit([utc(check_time) for check_time in check_times])).alias(
        "checked_at"
    )
    return _with_freshness_status(
        latest_df.select("feed", checked_at, "newest_at"), "checked_at", limits
    )


def freshness_per_run(
    read_bronze: Callable[[Feed], DataFrame],
    runs: DataFrame,
    limits: Sequence[FreshnessLimit] = FRESHNESS_LIMITS,
) -> DataFrame:
    """Return each feed's freshness status at the start of each run, based on the data loaded by earlier runs.

    Each feed is first aggregated to one row per run, so window partitions are bounded by the number of runs.
    """
    feeds = [limit.feed for limit in limits]
    run_starts = runs.withColumn("feed", explode(lit([feed.name for feed in feeds])))
    earlier_runs = (
        Window.partitionBy("feed")
        .orderBy("load_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    checks = (
        union_all([run_starts, union_feed_deliveries(read_bronze, feeds)])
        .groupBy("feed", "load_id")
        .agg(F.max("started_at").alias("started_at"), F.max("cursor").alias("cursor"))
        .select(
            "feed",
            "load_id",
            "started_at",
            F.max("cursor").over(earlier_runs).alias("newest_at"),
        )
    )
    return _with_freshness_status(
        checks.filter("started_at IS NOT NULL"), "started_at", limits
    )


def _with_freshness_status(
    checks: DataFrame, check_time_column: str, limits: Sequence[FreshnessLimit]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN feed = '{limit.feed.name}' AND coalesce(age_seconds > {max_age.total_seconds()}, true) THEN '{status}'"
        for limit in limits
        for status, max_age in (
            ("error", limit.error_after),
            ("warn", limit.warn_after),
        )
        if max_age is not None
    )
    age_df = checks.withColumn(
        "age_seconds", whole_seconds("newest_at", check_time_column)
    )
    return age_df.withColumn("status", expr(f"CASE {when_clauses} ELSE 'pass' END"))
