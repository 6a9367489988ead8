"""Queries that train and apply the models on a directory of raw tables, using a time-based train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from marketlake.functions.times import utc
from marketlake.learning.features import ATTRIBUTES, with_terms
from marketlake.learning.pricing import PriceModel
from marketlake.learning.recommending import recommend
from marketlake.learning.selling import SaleProbabilityModel, label_first_week_sales
from marketlake.models.lazy import Models
from marketlake.operators.joins import lookup_join
from marketlake.storage.scratch import materialize


def sale_price_model(
    spark: SparkSession, data_dir: str, train_before: str = "2026-09-19"
) -> DataFrame:
    """Train a price model on sales before `train_before`, and return predicted and actual amounts for later sales."""
    models = Models.open(spark, data_dir)
    sales_df = models.model("transactions").select(
        "transaction_id", "listing_id", "amount_eur", "created_at"
    )
    listings_df = models.model("listings_current").select(
        "listing_id", "title", *ATTRIBUTES
    )
    sold_df = lookup_join(
        sales_df.filter("amount_eur > 0"), listings_df, ["listing_id"], "inner"
    )
    sold_df = materialize(with_terms(sold_df).drop("title", *ATTRIBUTES), "sold-items")
    is_train = col("created_at") < lit(utc(train_before))
    model = PriceModel.fit(sold_df.filter(is_train), "amount_eur")
    return model.predict(sold_df.filter(~is_train)).select(
        "transaction_id", "listing_id", "amount_eur", "predicted_eur"
    )


def sale_probability_model(
    spark: SparkSession,
    data_dir: str,
    train_before: str = "2026-09-05",
    first_day: str = "2026-09-12",
    last_day: str = "2026-09-25",
) -> DataFrame:
    """Return the first-week sale probability and actual outcome for listings created in a date range.

    The training period ends a week before the range starts, so every training label was known by then.
    """
    listings_df = label_first_week_sales(
        Models.open(spark, data_dir).model("stg_listings")
    )
    listings_df = materialize(
        with_terms(listings_df).drop("title", *ATTRIBUTES), "first-weeks"
    )
    model = SaleProbabilityModel.fit(
        listings_df.filter(col("created_at") < lit(utc(train_before)))
    )
    test_df = listings_df.filter(to_date("created_at").between(first_day, last_day))
    return model.predict(test_df).select("listing_id", "sold_in_week", "probability")


def listing_recommendations(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Recommend unseen active listings to each user, ranked by category affinity and current popularity."""
    models = Models.open(spark, data_dir)
    return recommend(models.model("events"), models.model("listings_current"), places)
