"""Ingestion and delivery queries over a directory of raw tables. All writes go to a new scratch location."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    to_date,
    to_timestamp,
)

from marketlake.ingest.arrivals import (
    union_feed_deliveries,
    profile_lateness,
    evaluate_lookbacks,
    replay_watermarks,
)
from marketlake.ingest.audit import audit_polls
from marketlake.ingest.bronze import Bronze
from marketlake.ingest.drift import drift_report
from marketlake.ingest.quarantine import Quarantine
from marketlake.session import run_concurrently, union_all
from marketlake.sources.feeds import (
    FEEDS,
    INCREMENTAL_FEEDS,
    LISTINGS,
    LISTINGS_FULL,
    TRANSACTIONS,
    Feed,
)
from marketlake.sources.landing import Landing
from marketlake.sources.pages import parse_item, explode_items, typed_fields
from marketlake.sources.raw import RawTables
from marketlake.storage.scratch import scratch_location


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed bronze from the feed tables, ingest the fetched pages and return the load log."""
    return _load_scratch_bronze(RawTables(spark, data_dir)).load_log()


def append_load(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Append the fetched sales pages with a lookback and return the bronze sales table, including load ids."""
    raw = RawTables(spark, data_dir)
    bronze = Bronze(spark, scratch_location(spark, "bronze"))
    bronze.append_history(TRANSACTIONS, raw.feed(TRANSACTIONS))
    bronze.ingest(
        _create_scratch_landing(raw.pages().filter(col("feed") == TRANSACTIONS.name)),
        lookback,
    )
    return bronze.read(TRANSACTIONS)


def ingest_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed row for every item, valid or not, on the parseable pages of the two listing feeds."""
    pages = (
        RawTables(spark, data_dir)
        .pages()
        .filter(col("feed").isin(LISTINGS.name, LISTINGS_FULL.name))
    )
    items = (
        explode_items(_create_scratch_landing(pages).read())
        .filter("item_no > 0")
        .withColumn("record", parse_item(LISTINGS))
    )
    return items.select(
        "page_id", "item_no", "feed", "load_id", *typed_fields(LISTINGS, "record")
    )


def quarantine_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and records, and return them with their rejection reasons."""
    pages = RawTables(spark, data_dir).pages()
    quarantine = Quarantine(spark, scratch_location(spark, "quarantine"))
    quarantine.screen(pages)
    return quarantine.read().drop("raw_text")


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each poll's cursor chain is complete, and the cursor to resume from if it is not."""
    return audit_polls(RawTables(spark, data_dir).pages())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each feed, flagging undeclared fields."""
    return drift_report(RawTables(spark, data_dir).pages())


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched pages of all five feeds into bronze and describe the resulting table schemas."""
    bronze = _load_scratch_bronze(RawTables(spark, data_dir))
    return union_all(bronze.table(feed).describe() for feed in FEEDS)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds to separate files per load, compact them by date and return row and file statistics per date."""
    bronze = Bronze(spark, scratch_location(spark, "bronze"))
    bronze.seed(RawTables(spark, data_dir).feed, folder_per_load=True).compact()

    def compute_partition_stats(feed: Feed) -> DataFrame:
        df = bronze.read(feed).withColumn("file", input_file_name())
        return df.groupBy(
            lit(feed.name).alias("feed"),
            to_date(feed.cursor_column).alias("cursor_date"),
        ).agg(
            count("*").alias("row_count"),
            count_distinct(feed.id_column).alias("distinct_ids"),
            count_distinct("load_id").alias("loads"),
            F.max(to_timestamp(feed.cursor_column)).alias("newest_at"),
            count_distinct("file").alias("file_count"),
        )

    return union_all(map(compute_partition_stats, INCREMENTAL_FEEDS))


def incremental_load(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Count the rows each historical load would accept with a strict watermark and with a lookback."""
    return replay_watermarks(
        union_feed_deliveries(RawTables(spark, data_dir).feed), lookback
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and redeliveries for each day's records, to help tune the lookback."""
    raw = RawTables(spark, data_dir)
    return profile_lateness(union_feed_deliveries(raw.feed), raw.runs())


def lookback_tradeoff(
    spark: SparkSession, data_dir: str, hours: Sequence[int] = (0, 1, 6, 24, 168, 672)
) -> DataFrame:
    """Count the records permanently missed and the duplicates loaded for each candidate lookback."""
    return evaluate_lookbacks(
        union_feed_deliveries(RawTables(spark, data_dir).feed), hours
    )


def _load_scratch_bronze(raw: RawTables) -> Bronze:
    bronze = Bronze(raw.spark, scratch_location(raw.spark, "bronze"))
    landing, _ = run_concurrently(
        raw.spark,
        [partial(_create_scratch_landing, raw.pages()), partial(bronze.seed, raw.feed)],
    )
    bronze.ingest(landing)
    return bronze


def _create_scratch_landing(pages: DataFrame) -> Landing:
    return Landing(
        pages.sparkSession, scratch_location(pages.sparkSession, "landing")
    ).land(pages)
