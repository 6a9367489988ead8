"""Metric and KPI queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.metrics import dashboard
from marketlake.metrics.definitions import (
    ENGAGEMENT,
    LISTING_INVENTORY,
    METRIC_VIEWS,
    SALES,
)
from marketlake.models.gold import GOLD_INPUTS
from marketlake.models.lazy import Models
from marketlake.plans.scratch import create_scratch_warehouse
from marketlake.plans.warehouse import GOLD, Warehouse
from marketlake.session import union_all
from marketlake.sources.raw import RawTables


def metrics_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all sales measures as a grand total, by each dimension, and by all dimensions combined."""
    return SALES.query_grains(Models.open(spark, data_dir), SALES.standard_grains())


def metrics_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all listing measures as a grand total, by each dimension, and by all dimensions combined."""
    return LISTING_INVENTORY.query_grains(
        Models.open(spark, data_dir), LISTING_INVENTORY.standard_grains()
    )


def metrics_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all engagement measures as a grand total, by each dimension, and by all dimensions combined."""
    return ENGAGEMENT.query_grains(
        Models.open(spark, data_dir), ENGAGEMENT.standard_grains()
    )


def metrics_filtered(
    spark: SparkSession,
    data_dir: str,
    category: str = "Cycling",
    city: str = "Veldermond",
) -> DataFrame:
    """Return sales volume, value and time-to-sell measures for one category and city."""
    measures = [
        "sales_count",
        "gmv_eur",
        "avg_sale_price",
        "avg_hours_to_sell",
        "median_hours_to_sell",
    ]
    return SALES.query(
        Models.open(spark, data_dir),
        measures=measures,
        where={"category": category, "city": city},
    )


def metric_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by seller KYC status and city. `city` is the listing's city, not the joined seller's."""
    return SALES.query(
        Models.open(spark, data_dir), ["seller_kyc", "city"], ["gmv_eur", "sales_count"]
    )


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of headline KPIs: GMV, sales count, fee revenue, median hours to sell and conversion rate."""
    return dashboard.compute_headline_kpis(Models.open(spark, data_dir))


def gmv_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV and sales count for each day with at least one sale."""
    return dashboard.sales_by(Models.open(spark, data_dir), "sold_date")


def gmv_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV and sales count per category. Sales with no matching listing have a null category."""
    return dashboard.sales_by(Models.open(spark, data_dir), "category")


def conversion_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of listings sold per category."""
    return dashboard.conversion_by_category(Models.open(spark, data_dir))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type, ignoring step order. See `ordered_buyer_funnel` for a sequential per-user funnel."""
    return dashboard.events_by_type(Models.open(spark, data_dir))


def gmv_per_kyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV for currently KYC-verified sellers versus all other sellers."""
    return dashboard.sales_by_verification(Models.open(spark, data_dir))


def dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for all nine dashboard tiles."""
    return dashboard.compute_tile_data(Models.open(spark, data_dir))
