"""Streaming ingestion of landed pages into the bronze layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.ingest.evolution import InferenceLimits, StoredColumn, inferred_values
from marketlake.ingest.tables import FeedTable
from marketlake.session import run_concurrently
from marketlake.sources.feeds import INCREMENTAL_FEEDS, Feed
from marketlake.sources.pages import (
    FAULT_SCHEMA,
    get_valid_records,
    get_invalid_records,
    parse_records,
    drop_valid_raw_text,
)
from marketlake.storage.paths import Location, StoragePath
from marketlake.storage.scratch import cached
from marketlake.storage.tables import AppendTable
from marketlake.streaming.job import StreamingJob


class StreamedTable(AppendTable, FeedTable):
    """A feed's bronze table. `read` includes each row's source page and position; a micro-batch counts as a load."""

    def __init__(self, spark: SparkSession, bronze: StoragePath, feed: Feed):
        super().__init__(spark, bronze, feed)
        self.schema = StructType.fromDDL(
            f"page_id bigint, item_no int, {feed.bronze_schema}"
        )

    def live_folders(self) -> list[StoragePath]:
        return [self.folder] if self.folder.exists() else []

    def append_records(
        self, records: DataFrame, batch_id: int, columns: list[StoredColumn]
    ) -> None:
        """Append this feed's valid records with the given inferred columns, unless the batch is already written."""
        fields = (f"{self.feed.name}.{name}" for name in self.feed.fields)
        valid_df = get_valid_records(records, self.feed).select(
            "page_id", "item_no", *fields, "load_id", *inferred_values(columns)
        )
        self._write(valid_df, batch_id, {"columns": columns})


class PageIngestion(StreamingJob):
    """Ingests a stream of pages into one table per incremental feed and quarantines invalid records.

    Every valid record is stored with its source page. The checkpoint tracks progress instead of a watermark, and
    deduplication happens in silver. The full extract is skipped because it is only usable as a complete snapshot.
    As in a scheduled load, schema evolution adds columns for undeclared and retyped fields (see `read_widened`).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        inference: InferenceLimits = InferenceLimits(),
    ):
        super().__init__(spark, location)
        self.inference = inference
        self.quarantine = AppendTable(spark, self.folder / "quarantine", FAULT_SCHEMA)

    def table(self, feed: Feed) -> StreamedTable:
        """Return the bronze table for a feed."""
        return StreamedTable(self.spark, self.folder, feed)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed_df = parse_records(batch, INCREMENTAL_FEEDS).withColumn(
            "undeclared", self.inference.undeclared_values()
        )
        with cached(drop_valid_raw_text(parsed_df)) as records:
            leaf_fields = self.inference.census(records)

            def append_feed(feed: Feed) -> None:
                table = self.table(feed)
                known_columns = table.inferred_columns(before=batch_id)
                table.append_records(
                    records,
                    batch_id,
                    self.inference.extend(
                        feed, known_columns, leaf_fields[feed.name], batch_id
                    ),
                )

            quarantine_invalid = partial(
                self.quarantine.append, get_invalid_records(records), batch_id
            )
            run_concurrently(
                self.spark,
                [
                    *(partial(append_feed, feed) for feed in INCREMENTAL_FEEDS),
                    quarantine_invalid,
                ],
            )
