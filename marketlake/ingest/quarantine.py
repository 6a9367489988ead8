"""Validate pages and quarantine invalid data without loading it into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.pages import FAULT_SCHEMA, get_invalid_records, parse_records
from marketlake.storage.paths import Location
from marketlake.storage.tables import AppendTable


class Quarantine(AppendTable):
    """A standalone table of invalid pages and records, with the same schema as bronze's per-load quarantine."""

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location, FAULT_SCHEMA)

    def screen(self, pages: DataFrame) -> None:
        """Append invalid pages and records with their raw text, skipping any that are already quarantined.

        All failures for a page are written together, so pages already in the table are skipped before parsing.
        """
        new_pages = pages.join(self.read().select("page_id"), "page_id", "left_anti")
        self.append(get_invalid_records(parse_records(new_pages)).hint("rebalance"))
