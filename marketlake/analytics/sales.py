"""Sales analytics: seller rankings, KYC breakdowns, restatements and trading networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lead, row_number

from marketlake.functions.money import TOTAL_TYPE, total_or_zero
from marketlake.operators.components import connected_components
from marketlake.operators.joins import lookup_join
from marketlake.operators.latest import latest_by
from marketlake.operators.temporal import as_of_join
from marketlake.sources.feeds import USERS
from marketlake.storage.scratch import materialize


def top_sellers(sales_fact: DataFrame, users: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` sellers by GMV per category with their share of its total, breaking ties by seller id.

    Category totals are aggregated separately so that Spark can apply the top-N limit within each task before
    shuffling by category.
    """
    sellers = (
        sales_fact.dropna(subset=["seller_id", "amount_eur"])
        .groupBy("category", "seller_id")
        .agg(F.sum("amount_eur").alias("gmv_eur"), count("*").alias("sales_count"))
    )
    sellers = materialize(sellers, "sellers")
    totals = sellers.groupBy(col("category").alias("of_category")).agg(
        F.sum("gmv_eur").alias("category_eur")
    )
    rank_window = Window.partitionBy("category").orderBy(desc("gmv_eur"), "seller_id")
    return (
        sellers.withColumn("seller_rank", row_number().over(rank_window))
        .filter(col("seller_rank") <= top_n)
        .join(totals, expr("category <=> of_category"))
        .join(users, expr("seller_id = user_id"), "left")
        .selectExpr(
            "category",
            "seller_rank",
            "seller_id",
            "username",
            "kyc_verified",
            "gmv_eur",
            "sales_count",
            "try_divide(100 * double(gmv_eur), double(category_eur)) AS share_pct",
        )
    )


def compare_sales_by_verification(sales: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Aggregate sales by seller KYC status at sale time and now. `user_feed` holds typed rows with duplicates."""
    seller_feed = user_feed.withColumnRenamed("user_id", "seller_id")
    history = latest_by(seller_feed, ["seller_id", "updated_at"], ["load_id"])
    history = history.selectExpr(
        "seller_id", "updated_at", "kyc_verified AS kyc_at_sale"
    )
    current = latest_by(seller_feed, ["seller_id"], USERS.recency).selectExpr(
        "seller_id", "kyc_verified AS kyc_now"
    )
    sale_amounts = sales.select("seller_id", "created_at", "amount_eur")
    return (
        lookup_join(
            as_of_join(sale_amounts, history, "seller_id", "created_at", "updated_at"),
            current,
            ["seller_id"],
        )
        .groupBy("kyc_at_sale", "kyc_now")
        .agg(count("*").alias("sales_count"), F.sum("amount_eur").alias("gmv_eur"))
    )


def daily_restatement(
    sales_feed: DataFrame, runs: DataFrame, report_hour: int = 6
) -> DataFrame:
    """Compare each day's sales as first reported, at `report_hour` the next day, with the final figures.

    The first report includes the version of each sale that was current at report time. This needs only one window
    over each sale's versions (at most one per run) instead of replaying the feed for every day.
    """
    replaced_at = lead("started_at").over(
        Window.partitionBy("transaction_id").orderBy("load_id")
    )
    report_at = f"timestamp(to_date(created_at)) + INTERVAL {24 + report_hour} HOURS"
    sale_versions = (
        lookup_join(
            latest_by(sales_feed, ["transaction_id", "load_id"], ["updated_at"]),
            runs,
            ["load_id"],
            "inner",
        )
        .withColumn("replaced_at", replaced_at)
        .selectExpr(
            "to_date(created_at) AS sold_date",
            "amount_eur",
            "replaced_at IS NULL AS is_final",
            f"started_at <= {report_at} AND coalesce(replaced_at > {report_at}, true) AS is_reported",
        )
    )
    return (
        sale_versions.filter("is_reported OR is_final")
        .groupBy("sold_date")
        .agg(
            count_if("is_reported").alias("reported_sales"),
            count_if("is_final").alias("final_sales"),
            total_or_zero(expr("if(is_reported, amount_eur, NULL)")).alias(
                "reported_gmv_eur"
            ),
            total_or_zero(expr("if(is_final, amount_eur, NULL)")).alias(
                "final_gmv_eur"
            ),
        )
        .withColumn(
            "restated_eur", expr("final_gmv_eur - reported_gmv_eur").cast(TOTAL_TYPE)
        )
    )


def trading_groups(sales: DataFrame) -> DataFrame:
    """Assign each user who traded with another user to a connected component of the buyer-seller graph."""
    trades = materialize(
        sales.filter("seller_id <> buyer_id").select("seller_id", "buyer_id"), "trades"
    )
    members = connected_components(trades, "seller_id", "buyer_id").toDF(
        "user_id", "group_id"
    )
    sales_counts = trades.groupBy(col("seller_id").alias("user_id")).count()
    group_stats = (
        members.join(sales_counts, "user_id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_users"), F.sum("count").alias("group_sales"))
    )
    return lookup_join(members, group_stats, ["group_id"]).select(
        "user_id", "group_id", "group_users", "group_sales"
    )
