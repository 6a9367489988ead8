"""Incremental merges into the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from marketlake.models.gold import sales_fact
from marketlake.operators.joins import filter_by_keys
from marketlake.operators.latest import latest_by
from marketlake.session import union_all
from marketlake.sources.feeds import LISTINGS, TRANSACTIONS
from marketlake.storage.keyed import KeyedTable
from marketlake.storage.paths import Location
from marketlake.storage.scratch import cached

_SCHEMA = (
    "transaction_id string, listing_id string, seller_id string, buyer_id string, "
    "amount_eur decimal(10,2), fee_eur decimal(10,2), payment_method string, sold_at timestamp, sold_date date, "
    "category string, subcategory string, brand string, city string, hours_to_sell bigint, "
    "inserted_through_load bigint, changed_through_load bigint"
)


class MergedSalesFact(KeyedTable):
    """The incrementally merged `fct_transactions` table. Each version number is the last load ID it includes."""

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location, _SCHEMA, key=["transaction_id"])

    def merge(
        self, sales_feed: DataFrame, listing_feed: DataFrame, through_load: int
    ) -> None:
        """Merge the typed feeds' loads up to `through_load`, producing the same result as a full rebuild.

        Recomputes sales in the new loads, plus existing sales whose listing was updated or arrived late in those
        loads. Only new or changed rows are upserted.
        """
        last_load = self.latest()
        if last_load is not None and through_load <= last_load:
            return
        sales_feed, listing_feed = (
            feed.filter(col("load_id") <= through_load)
            for feed in (sales_feed, listing_feed)
        )
        current_load = lit(through_load)
        if last_load is None:
            audit_cols = {
                "inserted_through_load": current_load,
                "changed_through_load": current_load,
            }
            self.upsert(
                _build_sales_fact(sales_feed, listing_feed).withColumns(audit_cols),
                through_load,
            )
            return

        new_sales, new_listings = (
            feed.filter(col("load_id") > last_load)
            for feed in (sales_feed, listing_feed)
        )
        affected_sales = self.copies(around=new_listings.select("listing_id"))
        with cached(
            self.read(
                around=union_all([new_sales, affected_sales]).select("transaction_id")
            )
        ) as existing:
            existing_as_feed = existing.withColumns(
                {"created_at": col("sold_at"), "load_id": lit(last_load)}
            )
            sales = union_all([new_sales, existing_as_feed])
            facts = _build_sales_fact(
                sales, filter_by_keys(listing_feed, sales.select("listing_id"))
            )
            row_struct = struct(*facts.columns)
            previous = existing.select(
                "transaction_id", "inserted_through_load", row_struct.alias("before")
            )
            changed = facts.join(previous, "transaction_id", "left").filter(
                ~row_struct.eqNullSafe(col("before"))
            )
            insert_load = coalesce("inserted_through_load", current_load)
            audit_cols = {
                "inserted_through_load": insert_load,
                "changed_through_load": current_load,
            }
            self.upsert(changed.withColumns(audit_cols), through_load)

    def read_with_actions(self, since_load: int | None) -> DataFrame:
        """Return the fact rows with their `merge_action` since `since_load`; `None` marks every row as inserted."""
        action = "'inserted'"
        if since_load is not None:
            action = f"""CASE WHEN inserted_through_load > {since_load} THEN 'inserted'
                              WHEN changed_through_load > {since_load} THEN 'updated' ELSE 'unchanged' END"""
        return self.read().selectExpr(
            "* EXCEPT (inserted_through_load, changed_through_load)",
            f"{action} AS merge_action",
        )


def _build_sales_fact(sales_feed: DataFrame, listing_feed: DataFrame) -> DataFrame:
    return sales_fact(
        latest_by(sales_feed, ["transaction_id"], TRANSACTIONS.recency),
        latest_by(listing_feed, ["listing_id"], LISTINGS.recency),
    )
