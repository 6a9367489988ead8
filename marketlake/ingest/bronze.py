"""The bronze layer: four append-only feeds, the latest full extract, a quarantine table and a load log."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from marketlake.functions.times import utc, format_wire_datetime
from marketlake.ingest.audit import all_polls_complete
from marketlake.ingest.evolution import InferenceLimits, inferred_values
from marketlake.ingest.tables import ExtractTable, IncrementalTable, LoadCheckpoint
from marketlake.operators.latest import latest_by
from marketlake.session import meanwhile, run_concurrently, union_all
from marketlake.sources.feeds import FEEDS, INCREMENTAL_FEEDS, LISTINGS_FULL, Feed
from marketlake.sources.landing import Landing
from marketlake.sources.pages import (
    FAULT_SCHEMA,
    get_valid_records,
    get_invalid_records,
    parse_records,
    drop_valid_raw_text,
)
from marketlake.storage import catalog
from marketlake.storage.lock import exclusive_run
from marketlake.storage.paths import Location, StoragePath
from marketlake.storage.scratch import cached
from marketlake.storage.tables import AppendTable, LogTable

LOAD_LOG_SCHEMA = (
    "feed string, load_id bigint, rejected bigint, skipped bigint, written bigint, "
    "table_rows bigint, watermark timestamp"
)

NO_LOOKBACK = timedelta(0)

log = logging.getLogger(__name__)


class OutOfOrderLoadError(ValueError):
    """Raised when a load arrives after a load with a higher id has been applied."""


class Bronze:
    """The bronze tables under one location. Each load is a version of each table, numbered by its load id."""

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        inference: InferenceLimits = InferenceLimits(),
    ):
        self.spark = spark
        self.folder = StoragePath(spark, location).absolute()
        self.inference = inference
        self.quarantine = AppendTable(spark, self.folder / "quarantine", FAULT_SCHEMA)
        self._log = LogTable(spark, self.folder / "load_log", LOAD_LOG_SCHEMA)

    def table(self, feed: Feed) -> IncrementalTable | ExtractTable:
        """Return the feed's bronze table."""
        return (IncrementalTable if feed.incremental else ExtractTable)(
            self.spark, self.folder, feed
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read the feed's declared columns as delivered. Use `table` to access the remaining columns."""
        return self.table(feed).read()

    def position(self, feed: Feed, before: int | None = None) -> LoadCheckpoint:
        """Return the feed's checkpoint (row count and latest cursor), either current or before the given load."""
        return self.table(feed).position(before)

    def watermark(self, feed: Feed, before: int | None = None) -> str | None:
        """Return an incremental feed's maximum stored cursor, or its initial watermark if the table is empty."""
        return (
            (self.position(feed, before).newest_cursor or feed.initial_watermark)
            if feed.incremental
            else None
        )

    def exclusively(self) -> AbstractContextManager[None]:
        """Return an exclusive lock that prevents other jobs from loading, compacting or building on these tables."""
        return exclusive_run(self.spark, self.folder / "lock")

    def append_history(
        self, feed: Feed, df: DataFrame, folder_per_load: bool = False
    ) -> None:
        """Append rows that already have load ids, skipping loads up to and including the table's latest."""
        self.table(feed).take_over(df, folder_per_load)
        self._update_names(feed)

    def seed(
        self, read_history: Callable[[Feed], DataFrame], folder_per_load: bool = False
    ) -> Bronze:
        """Backfill the four incremental feeds from existing data using `append_history`."""
        append_tasks = [
            partial(self.append_history, feed, read_history(feed), folder_per_load)
            for feed in INCREMENTAL_FEEDS
        ]
        run_concurrently(self.spark, append_tasks)
        return self

    def name(self, feed: Feed, table_name: str) -> None:
        """Register a feed's table in the catalog. Subsequent loads and compactions refresh the entry."""
        if not (marker := self.folder / "names" / feed.name / table_name).exists():
            marker.write_text("")
        self.table(feed).name_as(table_name)

    def is_named(self, table_name: str) -> bool:
        """Return whether a catalog entry points to one of these tables."""
        return catalog.table_location(self.spark, table_name).startswith(
            f"{self.folder}/"
        )

    def ingest(
        self,
        landing: Landing,
        lookback: timedelta = NO_LOOKBACK,
        through_load: int | None = None,
    ) -> list[int]:
        """Apply pending landed loads, optionally up to and including `through_load`, and return their ids."""
        landed_ids = {
            load_id
            for load_id in landing.load_ids()
            if through_load is None or load_id <= through_load
        }
        if landed_ids <= set(self._log.versions()):
            return []
        with self.exclusively():
            pending_ids = sorted(landed_ids - set(self._log.versions()))
            for load_id in pending_ids:
                self.load(landing.read(load_id), load_id, lookback)
        return pending_ids

    def load(
        self, pages: DataFrame, load_id: int, lookback: timedelta = NO_LOOKBACK
    ) -> None:
        """Ingest the pages of one load. The caller must hold the lock.

        Records are deduplicated by id and cursor. An incremental feed accepts records strictly after its
        watermark minus `lookback`; silver removes the duplicates that a lookback introduces. The full extract is
        overwritten and flagged with whether all of its pages landed. Columns are added for undeclared fields and
        type changes, and invalid pages and records are quarantined.

        Watermarks depend only on earlier loads, so retrying a partial load selects the same records as the
        first attempt and writes only the remaining tables.
        """
        completed_ids = self._log.versions()
        if load_id in completed_ids:
            return
        max_load_id = max(
            [
                load_id,
                *completed_ids,
                *(version for feed in FEEDS for version in self.table(feed).versions()),
            ]
        )
        if load_id < max_load_id:
            raise OutOfOrderLoadError(
                f"Load {load_id} comes after load {max_load_id}; land it under a higher id"
            )

        audit_task = partial(
            all_polls_complete, pages.filter(col("feed") == LISTINGS_FULL.name)
        )
        with meanwhile(self.spark, audit_task) as audit_future, cached(
            self._classify(pages, load_id, lookback)
        ) as records:
            stats_tasks = [
                partial(self._tally, records, pages),
                partial(self.inference.census, records.filter("is_new")),
            ]
            stats_by_feed, leaves_by_feed = run_concurrently(self.spark, stats_tasks)
            if undeclared_feeds := stats_by_feed.keys() - {feed.name for feed in FEEDS}:
                log.warning(
                    "Load %s has pages of undeclared feeds, which are not loaded: %s",
                    load_id,
                    undeclared_feeds,
                )
            arrival_micros = min(
                (
                    stats.arrival
                    for stats in stats_by_feed.values()
                    if stats.arrival is not None
                ),
                default=None,
            )

            def write_feed(feed: Feed) -> dict:
                metadata = (
                    {}
                    if feed.incremental
                    else {
                        "complete": audit_future.result(),
                        "arrival_micros": arrival_micros,
                    }
                )
                return self._store(
                    feed,
                    records,
                    load_id,
                    stats_by_feed[feed.name],
                    leaves_by_feed[feed.name],
                    metadata,
                )

            feeds = [feed for feed in FEEDS if feed.name in stats_by_feed]
            quarantine_task = partial(
                self.quarantine.append,
                get_invalid_records(records).hint("rebalance"),
                load_id,
            )
            *log_entries, _ = run_concurrently(
                self.spark,
                [*(partial(write_feed, feed) for feed in feeds), quarantine_task],
            )
        run_concurrently(
            self.spark, [partial(self._update_names, feed) for feed in feeds]
        )
        self._log.record(log_entries, load_id)

    def compact(self, rows_per_file: int = 5_000_000) -> dict[str, list[str]]:
        """Compact small files within each date partition and return the rewritten dates per feed."""

        def compact_feed(feed: Feed) -> tuple[str, list[str]]:
            dates = self.table(feed).compact(rows_per_file)
            self._update_names(feed)
            return feed.name, dates

        with self.exclusively():
            return dict(
                run_concurrently(
                    self.spark,
                    [partial(compact_feed, feed) for feed in INCREMENTAL_FEEDS],
                )
            )

    def load_log(self) -> DataFrame:
        """Return the load log, with one row per completed load and feed that had pages in it."""
        return self._log.read()

    def _classify(
        self, pages: DataFrame, load_id: int, lookback: timedelta
    ) -> DataFrame:
        """Deduplicate valid records, keep all invalid ones, and flag rows passing the watermark filter as `is_new`."""
        watermark_cases = " ".join(
            f"WHEN '{feed.name}' THEN cursor > '{format_wire_datetime(utc(self.watermark(feed, load_id)) - lookback)}'"
            for feed in INCREMENTAL_FEEDS
        )
        records = parse_records(pages).withColumn(
            "undeclared", self.inference.undeclared_values()
        )
        records = drop_valid_raw_text(records).selectExpr(
            "*",
            "if(reason IS NULL, NULL, struct(page_id, item_no)) AS fault_at",
            f"CASE feed {watermark_cases} ELSE true END AS is_new",
        )
        return latest_by(
            records, ["feed", "record_id", "cursor", "fault_at"], ["page_id", "item_no"]
        )

    @staticmethod
    def _tally(records: DataFrame, pages: DataFrame) -> dict[str, Row]:
        """Compute load statistics per feed. Pages are unioned in so that feeds with no items still get a row."""
        stats = (
            union_all([records, pages.select("feed", "fetched_at")])
            .groupBy("feed")
            .agg(
                expr("count_if(reason IS NOT NULL AND item_no > 0) AS rejected"),
                expr("count_if(reason IS NULL AND NOT is_new) AS skipped"),
                expr("count_if(reason IS NULL AND is_new) AS written"),
                expr(
                    "max(if(reason IS NULL AND is_new, cursor, NULL)) AS newest_cursor"
                ),
                expr("unix_micros(min(fetched_at)) AS arrival"),
            )
        )
        return {row.feed: row for row in stats.collect()}

    def _store(
        self,
        feed: Feed,
        records: DataFrame,
        load_id: int,
        stats: Row,
        leaves: list[str],
        metadata: dict,
    ) -> dict:
        table = self.table(feed)
        previous_checkpoint = (
            table.position(before=load_id) if feed.incremental else LoadCheckpoint()
        )
        checkpoint = previous_checkpoint.advanced(stats.written, stats.newest_cursor)
        columns = self.inference.extend(
            feed, table.inferred_columns(before=load_id), leaves, load_id
        )
        audit_columns = (
            [lit(load_id).cast("bigint").alias("load_id")] if feed.incremental else []
        )
        new_rows = (
            get_valid_records(records, feed)
            .filter("is_new")
            .select(f"{feed.name}.*", *audit_columns, *inferred_values(columns))
        )
        table.store(
            new_rows.drop("_unparsed"), load_id, checkpoint, columns, **metadata
        )
        return {
            "feed": feed.name,
            "load_id": load_id,
            "rejected": stats.rejected,
            "skipped": stats.skipped,
            "written": stats.written,
            "table_rows": checkpoint.table_rows,
            "watermark": self.watermark(feed),
        }

    def _update_names(self, feed: Feed) -> None:
        """Refresh the feed's catalog entries, skipping any that are missing from this catalog or point elsewhere."""
        for marker in (self.folder / "names" / feed.name).glob("*"):
            if self.is_named(table_name := marker.rpartition("/")[2]):
                self.table(feed).name_as(table_name)
