"""Analytical queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import engagement, listings, sales, sketches
from marketlake.functions.identifiers import session_key
from marketlake.models.lazy import Models
from marketlake.operators.temporal import as_of_join
from marketlake.sources.feeds import EVENTS, LISTINGS, TRANSACTIONS, USERS
from marketlake.sources.raw import RawTables
from marketlake.storage.scratch import scratch_location
from marketlake.storage.tables import ReplaceTable


def listing_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listing status transitions, including unexpected ones such as sold to active."""
    return listings.status_transitions(
        Models.open(spark, data_dir).model("stg_listings")
    )


def price_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rate and last-to-first price ratio by category and number of price cuts."""
    return listings.outcomes_by_price_cuts(
        Models.open(spark, data_dir).model("stg_listings")
    )


def daily_active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day count and total asking price of active listings per category."""
    return listings.daily_inventory(RawTables(spark, data_dir).staged(LISTINGS))


def time_to_sell_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings still unsold by days listed, treating open and removed ones as censored."""
    raw = RawTables(spark, data_dir)
    return listings.compute_listing_survival_curve(
        Models(raw.feed).model("listings_current"), raw.staged(LISTINGS)
    )


def objects_created_by(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2026-08-15",
    last_day: str = "2026-10-03",
) -> DataFrame:
    """Return the cumulative number of listings and users created as of the start of each day."""
    models = Models.open(spark, data_dir)
    entities = {
        "listings_created": models.model("listings_current"),
        "users_created": models.model("users"),
    }
    return listings.count_cumulative_by_day(
        entities, date.fromisoformat(first_day), date.fromisoformat(last_day)
    )


def events_at_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its listing's price and status as of the event time."""
    models = Models.open(spark, data_dir)
    events = models.model("events").select(
        "event_id", "event_type", "listing_id", "occurred_at"
    )
    versions = models.model("stg_listings").selectExpr(
        "listing_id", "price_eur", "status", "updated_at AS valid_from"
    )
    enriched_events = as_of_join(
        events, versions, "listing_id", "occurred_at", "valid_from"
    )
    return enriched_events.select(*events.columns, "price_eur", "status", "valid_from")


def hourly_session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its source session id and the session key derived from its user and clock hour."""
    events = Models.open(spark, data_dir).model("events")
    key = session_key("user_id", "occurred_at").alias("session_key")
    return events.select("event_id", "user_id", "occurred_at", "session_id", key)


def hourly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by user and clock hour, counting events with a mismatched source session id."""
    return engagement.sessionize_by_hour(Models.open(spark, data_dir).model("events"))


def browsing_visits(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize events by inactivity gap (30 minutes by default) rather than by clock hour."""
    return engagement.sessionize_by_inactivity(
        Models.open(spark, data_dir).model("events"), max_gap
    )


def listing_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement metrics and current status for each listing."""
    models = Models.open(spark, data_dir)
    return engagement.compute_listing_engagement(
        models.model("listings_current"), models.model("events")
    )


def ordered_buyer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-listing pairs per category that reach each funnel step in order: view, message, bid, purchase."""
    models = Models.open(spark, data_dir)
    return engagement.buyer_funnel(
        *map(models.model, ("events", "transactions", "listings_current"))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, rolling 7-day and rolling 28-day active user counts."""
    return engagement.active_users_by_day(Models.open(spark, data_dir).model("events"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly signup cohort."""
    models = Models.open(spark, data_dir)
    return engagement.weekly_retention(models.model("users"), models.model("events"))


def top_sellers_per_category(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top sellers by GMV in each category."""
    models = Models.open(spark, data_dir)
    return sales.top_sellers(
        models.model("fct_transactions"), models.model("users"), places
    )


def gmv_per_kyc_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GMV by the seller's KYC status at the time of sale and their current KYC status."""
    raw = RawTables(spark, data_dir)
    return sales.compare_sales_by_verification(
        Models(raw.feed).model("transactions"), raw.staged(USERS)
    )


def gmv_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales as first reported with the final figures after late-arriving and corrected records."""
    raw = RawTables(spark, data_dir)
    return sales.daily_restatement(raw.staged(TRANSACTIONS), raw.runs())


def trade_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the buyer-seller graph; small ones are closed trading groups."""
    return sales.trading_groups(Models.open(spark, data_dir).model("transactions"))


def approx_engagement_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per day and category, then estimate distinct users and listings from them."""
    daily_sketches = sketches.build_daily_reach_sketches(
        Models.open(spark, data_dir).model("fct_events")
    )
    sketch_table = ReplaceTable(
        spark, target or scratch_location(spark, "reach"), daily_sketches.schema
    )
    sketch_table.replace(daily_sketches)
    return sketches.reach(sketch_table.read())


def approx_time_to_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of time to sell and sale price per category."""
    return sketches.sale_percentiles(
        Models.open(spark, data_dir).model("fct_transactions")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings and users that account for at least 0.1% of raw events, such as viral listings and crawlers."""
    return sketches.frequent_values(
        RawTables(spark, data_dir).feed(EVENTS), ["listing_id", "user_id"]
    )
