"""The gold star schema: two dimension tables and two fact tables.

Facts are enriched with current listing attributes, not point-in-time values. Facts with no matching listing are
retained with null attributes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_date

from marketlake.functions.times import whole_hours
from marketlake.operators.joins import lookup_join
from marketlake.session import union_all

# Listing columns denormalized into each fact table.
SALE_ATTRIBUTES = ("category", "subcategory", "brand", "city")
EVENT_ATTRIBUTES = ("category", "brand", "city")


def listing_dimension(listings: DataFrame) -> DataFrame:
    """Build the listing dimension. Time on market is measured up to the last update, not the current time."""
    return listings.withColumnRenamed("price_eur", "current_price_eur").withColumns(
        {
            "hours_on_market": whole_hours("created_at", "updated_at"),
            "is_sold": col("status") == "sold",
        }
    )


def user_dimension(
    users: DataFrame, listings: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build the user dimension. Seller activity is pre-aggregated, so a high-volume seller joins as one row."""
    activity = (
        union_all(
            [
                listings.select("seller_id", "listing_id"),
                sales.select("seller_id", "transaction_id"),
            ]
        )
        .groupBy(col("seller_id").alias("user_id"))
        .agg(
            count("listing_id").alias("listings"),
            count("transaction_id").alias("sales"),
        )
    )
    return users.join(activity, "user_id", "left").selectExpr(
        "user_id",
        "username",
        "city",
        "province",
        "kyc_verified",
        "created_at AS registered_at",
        "coalesce(listings, 0) AS lifetime_listings",
        "coalesce(sales, 0) AS lifetime_sales",
    )


def own_sale_columns(sales: DataFrame) -> DataFrame:
    """Return the sales fact columns that do not require the listings join."""
    return sales.selectExpr(
        "transaction_id",
        "listing_id",
        "seller_id",
        "buyer_id",
        "amount_eur",
        "fee_eur",
        "payment_method",
        "created_at AS sold_at",
        "to_date(created_at) AS sold_date",
    )


def sales_fact(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the sales fact table, enriched with listing attributes and hours to sell."""
    base_df = own_sale_columns(sales)
    return lookup_join(
        base_df,
        listings.select("listing_id", "created_at", *SALE_ATTRIBUTES),
        ["listing_id"],
    ).select(
        *base_df.columns,
        *SALE_ATTRIBUTES,
        whole_hours("created_at", "sold_at").alias("hours_to_sell"),
    )


def own_event_columns(events: DataFrame) -> DataFrame:
    """Return the event fact columns that do not require the listings join."""
    return events.withColumn("event_date", to_date("occurred_at"))


def event_fact(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the event fact table, enriched with listing attributes."""
    base_df = own_event_columns(events)
    return lookup_join(
        base_df, listings.select("listing_id", *EVENT_ATTRIBUTES), ["listing_id"]
    ).select(*base_df.columns, *EVENT_ATTRIBUTES)


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table that `build` computes from the silver models listed in `reads`.

    `own_columns` returns the same rows from the first input alone, limited to the columns that need no join.
    `partitioned_by` is the partition column, which enables partition pruning for date-filtered queries.
    """

    name: str
    description: str
    reads: tuple[str, ...]
    build: Callable[..., DataFrame]
    own_columns: Callable[[DataFrame], DataFrame] | None = None
    partitioned_by: str | None = None


DIM_LISTINGS = GoldTable(
    name="dim_listings",
    description="Every listing ever seen, in its newest state, with time on the market and a sold flag.",
    reads=("listings_current",),
    build=listing_dimension,
)

DIM_USERS = GoldTable(
    name="dim_users",
    description="Every registered user, with lifetime listings and sales as a seller.",
    reads=("users", "listings_current", "transactions"),
    build=user_dimension,
    own_columns=lambda users: users.withColumnRenamed("created_at", "registered_at"),
)

FCT_TRANSACTIONS = GoldTable(
    name="fct_transactions",
    description="Every sale, with its listing's current attributes and the time it took to sell.",
    reads=("transactions", "listings_current"),
    build=sales_fact,
    own_columns=own_sale_columns,
    partitioned_by="sold_date",
)

FCT_EVENTS = GoldTable(
    name="fct_events",
    description="Every action of a user on a listing, with the listing's current attributes.",
    reads=("events", "listings_current"),
    build=event_fact,
    own_columns=own_event_columns,
    partitioned_by="event_date",
)

GOLD_TABLES = {
    table.name: table
    for table in (DIM_LISTINGS, DIM_USERS, FCT_TRANSACTIONS, FCT_EVENTS)
}

GOLD_INPUTS = tuple(
    dict.fromkeys(model for table in GOLD_TABLES.values() for model in table.reads)
)
