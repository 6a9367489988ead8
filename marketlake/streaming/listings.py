"""Listing state and price history from a stream of bronze listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketlake.operators.joins import filter_by_keys
from marketlake.operators.latest import latest_by
from marketlake.operators.temporal import validity_intervals
from marketlake.session import union_all
from marketlake.sources.feeds import LISTINGS
from marketlake.storage.keyed import KeyedTable
from marketlake.storage.paths import Location
from marketlake.streaming.job import StreamingJob

_INTERVAL_SCHEMA = (
    "listing_id string, price_eur decimal(10,2), status string, valid_from timestamp, valid_to timestamp, "
    "load_id bigint"
)


class CurrentListings(StreamingJob):
    """Maintains `listings_current`, including each row's load ID."""

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location)
        self._listings = KeyedTable(
            spark,
            self.folder / "listings",
            LISTINGS.staged_schema,
            key=["listing_id"],
            order=LISTINGS.recency,
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._listings.upsert(batch.selectExpr(*LISTINGS.staged_columns), batch_id)

    def read(self) -> DataFrame:
        """Return the latest state of each listing, as of the last batch."""
        return self._listings.read()


class PriceHistory(StreamingJob):
    """Maintains `listing_price_history` (SCD Type 2). A late-arriving version splits the interval it falls in."""

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location)
        self._intervals = KeyedTable(
            spark,
            self.folder / "intervals",
            _INTERVAL_SCHEMA,
            ["listing_id", "valid_from"],
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute intervals for incoming and adjacent versions; upsert those that are new or changed `valid_to`."""
        incoming_df = batch.selectExpr(*LISTINGS.staged_columns).withColumn(
            "was_stored", lit(False)
        )
        stored_df = self._neighbours(incoming_df, batch_id).withColumn(
            "was_stored", lit(True)
        )
        order_by = ["load_id", "was_stored", "_version"]
        versions = latest_by(
            union_all([incoming_df, stored_df]), ["listing_id", "updated_at"], order_by
        )
        intervals = validity_intervals(versions, ["listing_id"], "updated_at").filter(
            "load_id IS NOT NULL"
        )
        self._intervals.upsert(
            intervals.filter("NOT (was_stored AND valid_to <=> stored_until)"), batch_id
        )

    def read(self) -> DataFrame:
        """Return one validity interval per listing version, as of the last batch."""
        return self._intervals.read().drop("load_id")

    def _neighbours(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored versions that incoming rows may replace or follow, plus their successors (null `load_id`).

        For each listing, this selects all versions on days with incoming rows and only the last version of each
        remaining day. That avoids recomputing a frequently updated listing's full history in every batch.
        """
        affected_days = incoming_df.selectExpr(
            "listing_id", "to_date(updated_at) AS day"
        )
        history = self._intervals.copies(
            before=batch_id, around=incoming_df.select("listing_id")
        ).selectExpr(
            "* EXCEPT (valid_from, valid_to)",
            "valid_from AS updated_at",
            "valid_to AS stored_until",
            "to_date(valid_from) AS day",
        )
        latest_per_day = latest_by(
            history, ["listing_id", "day"], ["updated_at", "_version"]
        )
        successors = latest_per_day.selectExpr(
            "listing_id", "stored_until AS updated_at"
        ).dropna()
        first_versions = history.groupBy("listing_id").agg(
            F.min("updated_at").alias("updated_at")
        )
        return union_all(
            [
                filter_by_keys(history, affected_days),
                latest_per_day,
                successors,
                first_versions,
            ]
        )
