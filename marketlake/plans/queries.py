"""Warehouse jobs over a directory of raw tables. Each runs in a new scratch warehouse and returns its result."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from marketlake.functions.money import TOTAL_TYPE, total_or_zero
from marketlake.metrics.definitions import ENGAGEMENT, LISTING_INVENTORY, SALES
from marketlake.models.gold import GOLD_TABLES
from marketlake.models.silver import STG_LISTINGS_FULL
from marketlake.plans.gate import MODEL_RESULT_SCHEMA, run_gate
from marketlake.plans.merge import MergedSalesFact
from marketlake.plans.register import (
    publish_silver,
    register_bronze,
    require_registered,
    sync_bronze,
)
from marketlake.plans.release import RELEASED, read_quarantined_records, release
from marketlake.plans.scratch import create_scratch_warehouse
from marketlake.plans.warehouse import BRONZE, MODEL_LAYERS, Warehouse
from marketlake.session import literal_frame, run_concurrently, union_all
from marketlake.sources.feeds import (
    FEEDS,
    INCREMENTAL_FEEDS,
    LISTINGS,
    LISTINGS_FULL,
    TRANSACTIONS,
    Feed,
)
from marketlake.sources.landing import Landing
from marketlake.sources.raw import RawTables
from marketlake.storage.scratch import scratch_location
from marketlake.storage.tables import AppendTable

log = logging.getLogger(__name__)


def register_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the five bronze tables, then summarise each one through the catalog."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw)
    appends = [
        partial(warehouse.bronze.table(feed).append, raw.feed(feed))
        for feed in INCREMENTAL_FEEDS
    ]
    run_concurrently(
        spark,
        [
            *appends,
            partial(
                warehouse.bronze.table(LISTINGS_FULL).replace, raw.feed(LISTINGS_FULL)
            ),
        ],
    )
    registrations = register_bronze(warehouse)
    for registration in registrations:
        log.info("%s: %s (%s)", *registration)
    require_registered(registrations)
    return _bronze_summary(warehouse)


def bronze_names_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register bronze once, after the first ingested load, and summarise each catalog table after every load."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw)
    landing = Landing(spark, scratch_location(spark, "landing"))
    run_concurrently(
        spark,
        [partial(warehouse.bronze.seed, raw.feed), partial(landing.land, raw.pages())],
    )

    schema = "load_id bigint, table_name string, row_count bigint, distinct_ids bigint, newest_at timestamp"
    summaries = AppendTable(spark, scratch_location(spark, "readings"), schema)
    for index, load_id in enumerate(landing.load_ids()):
        warehouse.bronze.ingest(landing, through_load=load_id)
        if index == 0:
            require_registered(register_bronze(warehouse))
        summaries.append(_bronze_summary(warehouse).withColumn("load_id", lit(load_id)))
    return summaries.read()


def replace_full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze table with each retained full extract, and return the last through its staging view."""
    raw = RawTables(spark, data_dir)
    warehouse = create_scratch_warehouse(raw)
    for extracted_at in raw.extract_times():
        warehouse.bronze.table(LISTINGS_FULL).replace(raw.extract(extracted_at))
    sync_bronze(warehouse, [LISTINGS_FULL])
    publish_silver(warehouse, [STG_LISTINGS_FULL.name])
    return warehouse.model(STG_LISTINGS_FULL.name)


def listings_scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retained full extracts in order to a persisted SCD Type 2 snapshot of listings."""
    raw = RawTables(spark, data_dir)
    snapshot = create_scratch_warehouse(raw).snapshot
    for extracted_at in raw.extract_times():
        snapshot.apply(STG_LISTINGS_FULL.over(raw.extract(extracted_at)), extracted_at)
    return snapshot.read()


def isolated_build_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release gate and report whether each model passed, failed, or was skipped after an upstream failure."""
    report = run_gate(_create_warehouse_from_raw(RawTables(spark, data_dir)))
    log.info("The build %s be released", "may" if report.releasable else "may not")
    return literal_frame(spark, report.verdicts, MODEL_RESULT_SCHEMA)


def audited_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an audited release and return totals for each gold table's released and quarantined records."""
    warehouse = _create_warehouse_from_raw(RawTables(spark, data_dir))
    with warehouse.exclusively():
        report = release(warehouse)
    if not report.releasable:
        raise RuntimeError(
            f"Assertions fail although the offending records were set aside: {report.verdicts}"
        )

    def aggregate_by_outcome(name: str) -> DataFrame:
        published = warehouse.model(name).withColumnRenamed(
            "current_price_eur", "price_eur"
        )
        records = union_all(
            [
                published.withColumn("outcome", lit(RELEASED)),
                read_quarantined_records(warehouse, name),
            ]
        )
        aggregations = [count("*").alias("records"), _money_total(records)]
        return records.groupBy(lit(name).alias("model"), "outcome").agg(*aggregations)

    return union_all(map(aggregate_by_outcome, GOLD_TABLES))


def merge_fct_transactions(
    spark: SparkSession, data_dir: str, stored_until: str = "2026-09-26T00:00:00Z"
) -> DataFrame:
    """Build the sales fact as of an earlier run, merge later loads, and return each sale with its merge action."""
    raw = RawTables(spark, data_dir)
    baseline_load = raw.last_load(stored_until)
    fact = MergedSalesFact(spark, scratch_location(spark, "fct_transactions"))
    for through_load in (baseline_load, raw.last_load()):
        if through_load is not None:
            fact.merge(raw.staged(TRANSACTIONS), raw.staged(LISTINGS), through_load)
    return fact.read_with_actions(since_load=baseline_load)


def _create_warehouse_from_raw(raw: RawTables) -> Warehouse:
    warehouse = create_scratch_warehouse(raw)
    require_registered(
        register_bronze(
            warehouse, {feed: raw.location(feed) for feed in INCREMENTAL_FEEDS}
        )
    )
    return warehouse


def _bronze_summary(warehouse: Warehouse) -> DataFrame:
    def summarise_feed(feed: Feed) -> DataFrame:
        df = warehouse.spark.table(warehouse.name(BRONZE, feed.name))
        return df.selectExpr(
            f"'{feed.name}' AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)}L AS column_count",
            f"count(DISTINCT {feed.id_column}) AS distinct_ids",
            f"max(timestamp({feed.cursor_column})) AS newest_at",
        )

    return union_all(map(summarise_feed, FEEDS))


def _money_total(df: DataFrame) -> Column:
    """Return the sum of a model's asking prices or sale amounts, or null if it has neither."""
    money_columns = [
        column
        for column in ("price_eur", "current_price_eur", "amount_eur")
        if column in df.columns
    ]
    return (
        F.sum(money_columns[0] if money_columns else lit(None))
        .cast(TOTAL_TYPE)
        .alias("total_eur")
    )
