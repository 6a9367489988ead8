"""Readers for raw marketplace tables, each stored as `NAME.parquet` (a file or a directory of files)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from marketlake.functions.times import from_micros, utc
from marketlake.session import configure
from marketlake.sources.feeds import (
    EVENTS,
    LISTINGS,
    LISTINGS_FULL,
    TRANSACTIONS,
    USERS,
    Feed,
)
from marketlake.sources.pages import PAGE_SCHEMA

_FEED_TABLES = {
    LISTINGS: "listing_feed",
    USERS: "user_feed",
    TRANSACTIONS: "transaction_feed",
    EVENTS: "event_feed",
}


class RawTables:
    """Lazy readers with explicit schemas. Creating an instance also configures the session."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self._data_dir = str(data_dir).rstrip("/")

    def location(self, feed: Feed) -> str:
        """Return the path of an incremental feed's raw table."""
        return self._path(_FEED_TABLES[feed])

    def pages_location(self) -> str:
        """Return the path of the table read by `pages`."""
        return self._path("feed_pages")

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's bronze rows: all rows of an incremental feed, or the latest snapshot of the full extract."""
        if feed.incremental:
            return self._read(_FEED_TABLES[feed], feed.bronze_schema)
        max_extracted_at = self.extracts().agg(F.max("extracted_at")).scalar()
        return (
            self.extracts()
            .filter(col("extracted_at") == max_extracted_at)
            .drop("extracted_at")
        )

    def staged(self, feed: Feed) -> DataFrame:
        """Read a feed's bronze rows cast to staged types, without deduplicating."""
        return self.feed(feed).selectExpr(*feed.staged_columns)

    def extracts(self) -> DataFrame:
        """Read all retained snapshots of the full extract, identified by `extracted_at`."""
        return self._read(
            "listing_extracts", f"{LISTINGS_FULL.record_schema}, extracted_at timestamp"
        )

    def extract(self, extracted_at: datetime) -> DataFrame:
        """Read one raw snapshot of the full extract."""
        return (
            self.extracts()
            .filter(col("extracted_at") == lit(utc(extracted_at)))
            .drop("extracted_at")
        )

    def extract_times(self) -> list[datetime]:
        """Return the timestamps of the retained extracts, oldest first. There is at most one per loader run."""
        rows = self.extracts().select(unix_micros("extracted_at")).distinct().collect()
        return sorted(from_micros(micros) for (micros,) in rows)

    def pages(self) -> DataFrame:
        """Read the API responses that have been fetched but not loaded."""
        return self._read("feed_pages", PAGE_SCHEMA)

    def runs(self) -> DataFrame:
        """Read the loader's run history; a higher `load_id` is a later run."""
        return self._read("load_runs", "load_id bigint, started_at timestamp")

    def last_load(self, started_by: str | datetime | None = None) -> int | None:
        """Return the latest `load_id`, optionally among runs started at or before `started_by`; None if none exist."""
        runs_df = (
            self.runs()
            if started_by is None
            else self.runs().filter(col("started_at") <= lit(utc(started_by)))
        )
        return runs_df.agg(F.max("load_id")).first()[0]

    def _path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
