"""Entry points that backfill each streaming job from a directory of raw tables into a new scratch location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.feeds import EVENTS, LISTINGS, TRANSACTIONS, Feed
from marketlake.sources.pages import PAGE_SCHEMA
from marketlake.sources.raw import RawTables
from marketlake.storage.scratch import scratch_location
from marketlake.streaming.ingest import PageIngestion
from marketlake.streaming.job import replay
from marketlake.streaming.listings import CurrentListings, PriceHistory
from marketlake.streaming.totals import DailySalesByCategory, HourlyEngagement


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetched pages into bronze and return the events with their source page."""
    job = PageIngestion(spark, scratch_location(spark, "stream-bronze"))
    job.catch_up(
        replay(spark, RawTables(spark, data_dir).pages_location(), PAGE_SCHEMA)
    )
    events = (
        job.table(EVENTS)
        .read()
        .selectExpr("page_id", "item_no", *EVENTS.staged_columns)
    )
    return events.select("page_id", "item_no", "load_id", *EVENTS.fields)


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the latest state of each listing."""
    job = CurrentListings(spark, scratch_location(spark, "stream-listings"))
    job.catch_up(_replay_feed(spark, data_dir, LISTINGS))
    return job.read()


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute price and status validity intervals, handling arbitrarily late versions."""
    job = PriceHistory(spark, scratch_location(spark, "stream-history"))
    job.catch_up(_replay_feed(spark, data_dir, LISTINGS))
    return job.read()


def stream_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute exact hourly engagement metrics over deduplicated events."""
    job = HourlyEngagement(spark, scratch_location(spark, "stream-engagement"))
    job.catch_up(_replay_feed(spark, data_dir, EVENTS))
    return job.read()


def stream_gmv_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute sales per day and current category from the sales and listing change streams."""
    job = DailySalesByCategory(spark, scratch_location(spark, "stream-sales"))
    job.catch_up(
        _replay_feed(spark, data_dir, TRANSACTIONS),
        _replay_feed(spark, data_dir, LISTINGS),
    )
    return job.read()


def _replay_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return replay(spark, RawTables(spark, data_dir).location(feed), feed.bronze_schema)
