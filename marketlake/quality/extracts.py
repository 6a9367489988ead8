"""Reconcile the retained full extracts with each other and with the change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, lead, lit, struct, unix_micros

from marketlake.functions.times import to_micros
from marketlake.session import union_all


class ExtractTimeline:
    """The state of each listing at each extract time, according to both the extracts and the change feed.

    `extracts` and `feed` hold typed rows, including duplicates. `extract_times` are the distinct `extracted_at` values.

    The timeline is sparse: it has a row only where a listing is in an extract or has changed since the previous one,
    which avoids a cross join. A listing has at most one row per extract, however often it changes.
    """

    def __init__(
        self, extracts: DataFrame, feed: DataFrame, extract_times: Sequence[datetime]
    ):
        self._micros = sorted(map(to_micros, extract_times))
        extracts_df = self._numbered(extracts, "extracted_at").selectExpr(
            "listing_id", "extract_no", "struct(updated_at, price_eur) AS seen"
        )
        changes_df = self._numbered(feed, "updated_at").selectExpr(
            "listing_id",
            "extract_no",
            "struct(updated_at, load_id, price_eur, status) AS state",
        )
        listing_window = Window.partitionBy("listing_id").orderBy("extract_no")
        self._rows = (
            union_all([extracts_df, changes_df])
            .groupBy("listing_id", "extract_no")
            .agg(F.max("seen").alias("seen"), F.max("state").alias("state"))
            .withColumn("state", last("state", ignorenulls=True).over(listing_window))
            .withColumn(
                "following",
                lead(struct("extract_no", "seen", "state")).over(listing_window),
            )
        )

    def disagreements(self) -> DataFrame:
        """Return one row per extract and listing where the two sources differ, with the first matching `issue`."""
        # Forward-fill active listings, as they are also missing from every extract before their next row.
        end_no = f"if(state.status = 'active', coalesce(following.extract_no, {len(self._micros)}) - 1, extract_no)"
        filled_df = self._rows.selectExpr(
            "*", f"explode(sequence(extract_no, {end_no})) AS checked_no"
        ).withColumn("seen", expr("if(checked_no = extract_no, seen, NULL)"))
        issue_sql = """
            CASE WHEN seen IS NULL THEN if(state.status = 'active', 'missing_from_extract', NULL)
                 WHEN state IS NULL THEN 'not_in_feed'
                 WHEN NOT state.status <=> 'active' THEN 'not_active_in_feed'
                 WHEN seen.updated_at <> state.updated_at THEN 'version_differs'
                 WHEN NOT seen.price_eur <=> state.price_eur THEN 'price_differs' END
        """
        return filled_df.select(
            self._time_of("checked_no").alias("extracted_at"),
            "listing_id",
            expr(issue_sql).alias("issue"),
            col("seen.updated_at").alias("extract_updated_at"),
            col("state.updated_at").alias("feed_updated_at"),
            col("seen.price_eur").alias("extract_price_eur"),
            col("state.price_eur").alias("feed_price_eur"),
        ).filter("issue IS NOT NULL")

    def disappearances(self) -> DataFrame:
        """Return one row per hard delete (in one extract but not the next), with the feed status at that time."""
        next_is_consecutive = "following.extract_no <=> extract_no + 1"
        last_seen_no = expr(
            "max(if(seen IS NOT NULL, extract_no, NULL)) OVER (PARTITION BY listing_id)"
        )
        return (
            self._rows.withColumn("came_back", last_seen_no > col("extract_no"))
            .filter(f"seen IS NOT NULL AND extract_no + 1 < {len(self._micros)}")
            .filter(f"NOT ({next_is_consecutive} AND following.seen IS NOT NULL)")
            .select(
                "listing_id",
                self._time_of("extract_no + 1").alias("deleted_at"),
                self._time_of("extract_no").alias("last_seen_at"),
                col("seen.price_eur").alias("last_price_eur"),
                expr(
                    f"if({next_is_consecutive}, following.state.status, state.status)"
                ).alias("feed_status"),
                "came_back",
            )
        )

    def _numbered(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add `extract_no`, the first extract at or after `time_column`, by binary search; drop rows with none."""
        if not self._micros:
            return df.limit(0).withColumn("extract_no", lit(0))
        splits = [
            float("-inf"),
            *(micros + 1.0 for micros in self._micros),
            float("inf"),
        ]
        in_range_df = df.withColumn("_micros", unix_micros(time_column)).filter(
            col("_micros") <= self._micros[-1]
        )
        bucketed_df = Bucketizer(
            splits=splits, inputCol="_micros", outputCol="_bucket"
        ).transform(in_range_df)
        return bucketed_df.withColumn("extract_no", col("_bucket").cast("int"))

    def _time_of(self, extract_no: str) -> Column:
        micros_sql = ", ".join(map(str, self._micros))
        return expr(
            f"timestamp_micros(get(CAST(array({micros_sql}) AS array<bigint>), {extract_no}))"
        )
