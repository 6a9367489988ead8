"""Extract and pagination queries over a directory of raw tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketlake.models.lazy import Models
from marketlake.operators.latest import latest_by
from marketlake.serving.extracts import (
    active_listings_at,
    changes_after,
    sales_from_listings,
    state_at,
    time_slice,
)
from marketlake.serving.paging import (
    MAX_PAGE_SIZE,
    PageExport,
    paginate_records,
    page_after,
)
from marketlake.sources.feeds import EVENTS, LISTINGS, LISTINGS_FULL
from marketlake.sources.raw import RawTables
from marketlake.storage.scratch import scratch_location
from marketlake.storage.tables import ReplaceTable


def changed_since(
    spark: SparkSession, data_dir: str, since: str | None = "2026-09-26T12:00:00Z"
) -> DataFrame:
    """Return the latest state of each listing changed after `since`, keeping ended listings as tombstones."""
    return changes_after(RawTables(spark, data_dir).feed(LISTINGS), LISTINGS, since)


def event_time_slice(
    spark: SparkSession,
    data_dir: str,
    until: str = "2026-09-27T12:00:00Z",
    since: str | None = None,
) -> DataFrame:
    """Return the events in a time window, by default the 24 hours ending at `until`."""
    return time_slice(RawTables(spark, data_dir).feed(EVENTS), EVENTS, until, since)


def listing_state_as_of(
    spark: SparkSession, data_dir: str, at: str = "2026-09-20T12:00:00Z"
) -> DataFrame:
    """Return the state of every listing as of `at`."""
    return state_at(RawTables(spark, data_dir).feed(LISTINGS), LISTINGS, at)


def active_extract(
    spark: SparkSession,
    data_dir: str,
    at: str = "2026-09-05T00:00:00Z",
    target: str | None = None,
) -> DataFrame:
    """Rebuild a historical full extract from the change feed and overwrite the extract at `target`."""
    extract_df = active_listings_at(RawTables(spark, data_dir).feed(LISTINGS), at)
    table = ReplaceTable(
        spark, target or scratch_location(spark, "extract"), extract_df.schema
    )
    table.replace(extract_df)
    return table.read()


def keyset_page(
    spark: SparkSession,
    data_dir: str,
    cursor: str | None = "2026-09-20T12:00:00Z|e00000400-000",
    size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Return the page of events after `cursor`."""
    return page_after(RawTables(spark, data_dir).feed(EVENTS), EVENTS, cursor, size)


def export_feed_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all current listings as cursor-paginated JSON, then read it back and summarize each page."""
    export = PageExport(spark, target or scratch_location(spark, "pages"), LISTINGS)
    export.export(Models.open(spark, data_dir).model("listings_current"))
    return export.read().selectExpr(
        "page_no",
        "bigint(size(items)) AS item_count",
        "element_at(items, 1).listing_id AS first_listing_id",
        "element_at(items, -1).listing_id AS last_listing_id",
        "next_cursor",
        "has_more",
    )


def page_full_extract(
    spark: SparkSession, data_dir: str, size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Paginate each retained full extract by creation time and return each listing's page and item number."""
    extracts_df = (
        RawTables(spark, data_dir)
        .extracts()
        .selectExpr("extracted_at", *LISTINGS_FULL.staged_columns)
    )
    listings_df = latest_by(
        extracts_df, ["extracted_at", "listing_id"], LISTINGS_FULL.recency
    )
    key_only_feed = replace(
        LISTINGS_FULL,
        fields={
            name: LISTINGS_FULL.fields[name] for name in ("listing_id", "created_at")
        },
    )
    pages_df = paginate_records(
        listings_df.select("extracted_at", *key_only_feed.fields),
        key_only_feed,
        size,
        True,
        ["extracted_at"],
    )
    return pages_df.selectExpr("*", "posexplode(items) AS (place, item)").selectExpr(
        "extracted_at",
        "item.listing_id",
        "timestamp(item.created_at) AS created_at",
        "page_no",
        "place + 1 AS item_no",
        "has_more",
        "next_cursor",
    )


def derive_sales_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the sale and platform fee for each sold listing."""
    return sales_from_listings(Models.open(spark, data_dir).model("listings_current"))
