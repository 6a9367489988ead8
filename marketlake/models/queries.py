"""Queries that build one model from raw tables, publish it to a scratch warehouse and read it back by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.models.gold import GOLD_TABLES
from marketlake.plans.scratch import create_scratch_warehouse
from marketlake.plans.warehouse import GOLD, Warehouse
from marketlake.sources.raw import RawTables
from marketlake.storage.catalog import read_column_statistics


def stg_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing version, keeping the most recently loaded record."""
    return _build_silver_model(spark, data_dir, "stg_listings")


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each user, including `updated_at` and `load_id`."""
    return _build_silver_model(spark, data_dir, "stg_users")


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each transaction, including `load_id`."""
    return _build_silver_model(spark, data_dir, "stg_transactions")


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each event, including `load_id`."""
    return _build_silver_model(spark, data_dir, "stg_events")


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each user, ignoring late-arriving older versions."""
    return _build_silver_model(spark, data_dir, "users")


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions with exact decimal amounts."""
    return _build_silver_model(spark, data_dir, "transactions")


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events, regardless of how late a duplicate arrives."""
    return _build_silver_model(spark, data_dir, "events")


def listings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every listing, including sold and removed listings."""
    return _build_silver_model(spark, data_dir, "listings_current")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and status of each listing version, valid until the next version (SCD Type 2)."""
    return _build_silver_model(spark, data_dir, "listing_price_history")


def _build_silver_model(
    spark: SparkSession, data_dir: str, view_name: str
) -> DataFrame:
    return create_scratch_warehouse(RawTables(spark, data_dir), [view_name]).model(
        view_name
    )
