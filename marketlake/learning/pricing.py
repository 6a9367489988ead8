"""Predict an item's price from its attributes and title."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, least, lit, log

from marketlake.learning.features import SOLVER_SETTINGS, ListingEncoder
from marketlake.storage.scratch import cached


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression on log price, so feature effects are multiplicative.

    Predictions are clipped to the training price range. If prices do not vary, no regression is fitted and the
    prediction is constant: the single observed price, or 1 euro if there was no training data.
    """

    encoder: ListingEncoder
    regression: LinearRegressionModel | None
    lowest: float
    highest: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        price_column: str,
        shrinkage: float = 1.0,
        encoder: ListingEncoder | None = None,
    ) -> PriceModel:
        """Fit on rows with a positive price. A feature seen in about `shrinkage` rows has its coefficient halved."""
        priced_df = train_df.filter(col(price_column) > 0)
        row_count, min_price, max_price = priced_df.agg(
            count("*"), F.min(price_column), F.max(price_column)
        ).first()
        encoder = encoder or ListingEncoder.fit(priced_df)
        regression = None
        if min_price != max_price:
            estimator = LinearRegression(
                solver="l-bfgs", regParam=shrinkage / row_count, **SOLVER_SETTINGS
            )
            labelled_df = (
                encoder.encode(priced_df)
                .select(encoder.description(), log(price_column))
                .toDF("features", "label")
            )
            with cached(labelled_df.hint("rebalance")) as cached_df:
                regression = estimator.fit(cached_df)
        return cls(encoder, regression, float(min_price or 1), float(max_price or 1))

    def predict(self, listings_df: DataFrame) -> DataFrame:
        """Add the predicted price as `predicted_eur`."""
        if self.regression is None:
            return listings_df.withColumn("predicted_eur", lit(self.lowest))
        clipped_price = least(
            greatest(exp("prediction"), lit(self.lowest)), lit(self.highest)
        )
        features_df = self.encoder.encode(listings_df).withColumn(
            "features", self.encoder.description()
        )
        return self.regression.transform(features_df).select(
            *listings_df.columns, clipped_price.alias("predicted_eur")
        )
