"""Data quality queries over a directory of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake.models.gold import GOLD_INPUTS
from marketlake.models.lazy import Models
from marketlake.operators.diff import diff_columns
from marketlake.quality.extracts import ExtractTimeline
from marketlake.quality.freshness import freshness_at, freshness_per_run
from marketlake.quality.revisions import gold_revisions
from marketlake.quality.sales import find_sale_discrepancies
from marketlake.session import union_all
from marketlake.sources.feeds import EVENTS, LISTINGS, LISTINGS_FULL, TRANSACTIONS
from marketlake.sources.raw import RawTables


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[str] = (
        "2026-10-03T12:00:00Z",
        "2026-10-04T06:00:00Z",
        "2026-10-05T06:00:00Z",
    ),
) -> DataFrame:
    """Return the age and freshness status (pass, warn or error) of the listing and event feeds at each check time."""
    return freshness_at(RawTables(spark, data_dir).feed, check_times)


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness status at the start of every loader run, to identify past outages."""
    raw = RawTables(spark, data_dir)
    return freshness_per_run(raw.feed, raw.runs())


def reconcile_extract_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that differ between a full extract and the change feed as of the extract time."""
    return _build_extract_timeline(RawTables(spark, data_dir)).disagreements()


def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings deleted between consecutive extracts, with their feed status and whether they reappeared."""
    return _build_extract_timeline(RawTables(spark, data_dir)).disappearances()


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales with sold listings, reporting unmatched records and amount or fee mismatches."""
    models = Models.open(spark, data_dir)
    return find_sale_discrepancies(
        models.model("transactions"), models.model("listings_current")
    )


def gold_change_report(
    spark: SparkSession, data_dir: str, since: str = "2026-09-26T00:00:00Z"
) -> DataFrame:
    """Report changes to each gold column from runs after `since`, to measure how much published rows are revised."""
    raw = RawTables(spark, data_dir)
    revisions = gold_revisions(raw.staged, raw.last_load(since)).items()
    return union_all(
        diff_columns(pairs).select(lit(name).alias("model"), "*")
        for name, pairs in revisions
    )


def _with_labels(df: DataFrame, model: str, column: str) -> DataFrame:
    return df.select(lit(model).alias("model"), lit(column).alias("column_name"), "*")


def _build_extract_timeline(raw: RawTables) -> ExtractTimeline:
    extracts = raw.extracts().selectExpr(*LISTINGS_FULL.staged_columns, "extracted_at")
    return ExtractTimeline(extracts, raw.staged(LISTINGS), raw.extract_times())
