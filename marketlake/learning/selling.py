"""Predict the probability that a new listing sells within a week."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, greatest, least, lit

from marketlake.learning.features import ATTRIBUTES, SOLVER_SETTINGS, ListingEncoder
from marketlake.learning.pricing import PriceModel
from marketlake.storage.scratch import cached, scratch_location

# Clip probabilities away from 0 and 1, since neither outcome is ever certain.
_PROBABILITY_EPSILON = 0.001

# Asking prices more than this factor above or below the expected price are typos or placeholders, so clip them.
_MAX_MARKUP = 4.0


def label_first_week_sales(versions_df: DataFrame) -> DataFrame:
    """Label each listing with `sold_in_week`, taking features from its earliest version to avoid data leakage."""
    fields_sql = ", ".join(["title", *ATTRIBUTES, "price_eur", "created_at"])
    return (
        versions_df.groupBy("listing_id")
        .agg(
            expr(f"min_by(struct({fields_sql}), updated_at) AS opening"),
            expr("min(if(status = 'sold', updated_at, NULL)) AS sold_at"),
        )
        .selectExpr(
            "listing_id",
            "opening.*",
            "coalesce(sold_at <= opening.created_at + INTERVAL 168 HOURS, false) AS sold_in_week",
        )
    )


@dataclass(frozen=True)
class SaleProbabilityModel:
    """Logistic regression on a listing's attributes and its markup over the expected asking price.

    Unless the training data contains both classes, no regression is fitted and every listing gets `base_rate`.
    """

    usual_price: PriceModel
    regression: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        shrinkage: float = 20.0,
        encoder: ListingEncoder | None = None,
    ) -> SaleProbabilityModel:
        """Fit on the output of `label_first_week_sales`. Binary labels are noisy, so regularization is strong."""
        row_count, sold_count = train_df.agg(
            count("*"), count_if("sold_in_week")
        ).first()
        encoder = encoder or ListingEncoder.fit(train_df)
        regression = None
        encoded_df = encoder.encode(train_df).select(
            "attribute_slots", "title_slots", "price_eur", "sold_in_week"
        )
        with cached(encoded_df):
            price_model = PriceModel.fit(encoded_df, "price_eur", encoder=encoder)
            if 0 < sold_count < row_count:
                estimator = LogisticRegression(
                    regParam=shrinkage / row_count,
                    probabilityCol="chances",
                    **SOLVER_SETTINGS,
                )
                labelled_df = _with_features(encoded_df, price_model).selectExpr(
                    "features", "double(sold_in_week) AS label"
                )
                with cached(labelled_df.hint("rebalance")) as cached_df:
                    regression = _without_summary(
                        cached_df.sparkSession, estimator.fit(cached_df)
                    )
        return cls(price_model, regression, (sold_count + 1) / (row_count + 2))

    def predict(self, listings_df: DataFrame) -> DataFrame:
        """Add `probability`, strictly between 0 and 1."""
        if self.regression is None:
            return listings_df.withColumn("probability", lit(self.base_rate))
        clipped_probability = least(
            greatest(vector_to_array("chances")[1], lit(_PROBABILITY_EPSILON)),
            lit(1 - _PROBABILITY_EPSILON),
        )
        scored_df = self.regression.transform(
            _with_features(listings_df, self.usual_price)
        )
        return scored_df.select(
            *listings_df.columns, clipped_probability.alias("probability")
        )


def _without_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, keeping only coefficients and params.

    The summary of a newly fitted model references the SparkSession. Once any job has observed a metric, that
    session can no longer be serialized for prediction tasks.
    """
    model_path = scratch_location(spark, "sale-chance")
    model.write().session(spark).save(model_path)
    return LogisticRegressionModel.read().session(spark).load(model_path)


def _with_features(listings_df: DataFrame, price_model: PriceModel) -> DataFrame:
    # Log base 1.25 scales up the markup, so the shared regularization penalty barely shrinks its effect.
    ratio_sql = (
        f"least(greatest(price_eur / predicted_eur, {1 / _MAX_MARKUP}), {_MAX_MARKUP})"
    )
    markup = expr(f"if(price_eur > 0, log(1.25, {ratio_sql}), 0)")
    encoder = price_model.encoder
    return price_model.predict(encoder.encode(listings_df)).withColumn(
        "features", encoder.attributes_with(markup)
    )
