"""Feed extracts for downstream consumers.

Each extract takes bronze rows and filters on the raw cursor string before casting or deduplicating, so that
Parquet predicate pushdown can skip data outside the requested range.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from marketlake.functions.identifiers import sale_id
from marketlake.functions.money import platform_fee
from marketlake.functions.times import utc, format_wire_datetime
from marketlake.operators.latest import latest_by, latest_where
from marketlake.operators.temporal import state_as_of
from marketlake.sources.feeds import LISTINGS, Feed

DEFAULT_WINDOW = timedelta(hours=24)


def _filter_current_records(
    bronze_df: DataFrame, feed: Feed, condition: Column
) -> DataFrame:
    """Return a feed's current records that match a condition on the bronze columns, cast to staged types.

    For a versioned feed, the condition must be a lower bound on the cursor, so that if one version of a record
    matches, every newer version does too.
    """
    if feed.versioned:
        return _cast_to_staged(
            latest_by(bronze_df.filter(condition), [feed.id_column], feed.recency), feed
        )
    return _cast_to_staged(
        latest_where(bronze_df, [feed.id_column], "load_id", condition), feed
    )


def changes_after(
    bronze_df: DataFrame, feed: Feed, since: str | datetime | None
) -> DataFrame:
    """Return the current records with a cursor strictly after `since`, or all of them if `since` is None.

    Ended listings are kept as tombstones.
    """
    return _filter_current_records(
        bronze_df,
        feed,
        (
            lit(True)
            if since is None
            else col(feed.cursor_column) > format_wire_datetime(since)
        ),
    )


def time_slice(
    bronze_df: DataFrame,
    feed: Feed,
    until: str | datetime,
    since: str | datetime | None = None,
) -> DataFrame:
    """Return the sales or events in the window (`since`, `until`], which is 24 hours long by default."""
    if feed.versioned:
        raise ValueError(
            f"The {feed.name} feed holds states, not facts; use state_at or changes_after"
        )
    cursor = col(feed.cursor_column)
    start = utc(until) - DEFAULT_WINDOW if since is None else since
    return _filter_current_records(
        bronze_df,
        feed,
        (cursor > format_wire_datetime(start))
        & (cursor <= format_wire_datetime(until)),
    )


def state_at(bronze_df: DataFrame, feed: Feed, at: str | datetime) -> DataFrame:
    """Return the latest version of each listing or user at or before `at`, regardless of when it was loaded."""
    return _cast_to_staged(
        state_as_of(
            bronze_df, [feed.id_column], feed.recency, lit(format_wire_datetime(at))
        ),
        feed,
    )


def active_listings_at(bronze_df: DataFrame, at: str | datetime) -> DataFrame:
    """Reconstruct the full extract of active listings as of `at`."""
    return state_at(bronze_df, LISTINGS, at).filter("status = 'active'")


def sales_from_listings(listings_df: DataFrame) -> DataFrame:
    """Derive one sale per sold listing from its current price and update time, including the platform fee."""
    return listings_df.filter("status = 'sold'").select(
        sale_id("listing_id").alias("transaction_id"),
        "listing_id",
        "seller_id",
        col("price_eur").alias("amount_eur"),
        platform_fee(col("price_eur")).alias("fee_eur"),
        col("updated_at").alias("sold_at"),
    )


def _cast_to_staged(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    return bronze_df.selectExpr(*feed.staged_columns).drop("load_id")
