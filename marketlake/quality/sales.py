"""Reconcile sales with their listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketlake.functions.money import platform_fee
from marketlake.operators.joins import lookup_join
from marketlake.session import union_all


def find_sale_discrepancies(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per `issue` and `record_id`, with `expected_eur` and `actual_eur` for amount or fee mismatches.

    A sale can have several issues. `record_id` is the transaction ID, or the listing ID for `sold_without_sale`.
    """
    lookup_df = listings.select(
        "listing_id", "status", "price_eur", lit(True).alias("known")
    )
    joined_df = lookup_join(sales, lookup_df, ["listing_id"]).withColumn(
        "due_eur", platform_fee(col("amount_eur"))
    )
    checks = joined_df.selectExpr(
        "transaction_id AS record_id",
        """stack(4,
               'unknown_listing',  known IS NULL,                          NULL,      NULL,
               'listing_not_sold', known AND NOT status <=> 'sold',        NULL,      NULL,
               'amount_differs',   known AND NOT amount_eur <=> price_eur, price_eur, amount_eur,
               'fee_differs',      NOT fee_eur <=> due_eur,                due_eur,   fee_eur
           ) AS (issue, applies, expected_eur, actual_eur)""",
    )
    unmatched = (
        listings.filter("status = 'sold'")
        .join(sales.select("listing_id").distinct(), "listing_id", "left_anti")
        .selectExpr("'sold_without_sale' AS issue", "listing_id AS record_id")
    )
    return union_all([checks.filter("applies"), unmatched]).select(
        "issue", "record_id", "expected_eur", "actual_eur"
    )
