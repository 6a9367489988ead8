"""Incremental aggregates that stay exact under duplicate delivery and corrections.

Groups are never recomputed from their source rows. Each batch retracts the contribution of superseded rows and
adds that of the new ones, so the cost depends on the number of changed rows, even if late data touches every group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    desc,
    first,
    row_number,
    struct,
    to_date,
    xxhash64,
)

from marketlake.operators.joins import lookup_join
from marketlake.session import union_all
from marketlake.sources.feeds import EVENTS, LISTINGS, TRANSACTIONS
from marketlake.storage.keyed import KeyedTable
from marketlake.storage.paths import Location
from marketlake.storage.scratch import cached
from marketlake.storage.tables import ReplaceTable
from marketlake.streaming.job import StreamingJob


class HourlyEngagement(StreamingJob):
    """Maintains engagement metrics per clock hour from a stream of bronze event rows.

    Hourly event counts are stored for each user, listing and event type. They act as reference counts that keep
    distinct counts exact: a user counts towards an hour only while their event count is above zero.
    """

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location)
        self._events = KeyedTable(
            spark,
            self.folder / "events",
            "event_id string, hour_start timestamp, event_type string, user_id string, listing_id string, "
            "load_id bigint",
            key=["event_id"],
            order=EVENTS.recency,
        )
        self._tallies = KeyedTable(
            spark,
            self.folder / "tallies",
            "day date, hour_start timestamp, kind string, value string, events bigint, earlier_events bigint",
            key=["day", "hour_start", "kind", "value"],
        )
        self._hours = ReplaceTable(
            spark,
            self.folder / "hours",
            "hour_start timestamp, event_count bigint, unique_users bigint, unique_listings bigint, "
            "bids bigint, messages bigint",
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.selectExpr(*EVENTS.staged_columns).withColumn(
            "hour_start", date_trunc("hour", "occurred_at")
        )
        self._events.upsert(events, batch_id)
        with cached(
            _signed_changes(self._events, batch_id).drop("event_id", "load_id")
        ) as changes:
            self._tallies.upsert(self._changed_tallies(changes, batch_id), batch_id)

        count_delta = "events - earlier_events"
        distinct_delta = "int(events > 0) - int(earlier_events > 0)"
        delta_exprs = {
            "event_count": f"if(kind = 'type', {count_delta}, 0)",
            "unique_users": f"if(kind = 'user', {distinct_delta}, 0)",
            "unique_listings": f"if(kind = 'listing', {distinct_delta}, 0)",
            "bids": f"if(kind = 'type' AND value = 'bid', {count_delta}, 0)",
            "messages": f"if(kind = 'type' AND value = 'message', {count_delta}, 0)",
        }
        _adjust_totals(
            self._hours,
            ["hour_start"],
            self._tallies.written(batch_id),
            delta_exprs,
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per hour with at least one event, as of the last batch."""
        return self._hours.read()

    def _changed_tallies(self, changes: DataFrame, batch_id: int) -> DataFrame:
        keys = self._tallies.key
        unpivot_expr = "stack(3, 'user', user_id, 'listing', listing_id, 'type', coalesce(event_type, '')) AS (kind, value)"
        deltas = changes.selectExpr(
            "to_date(hour_start) AS day", "hour_start", unpivot_expr, "weight"
        ).dropna()
        return (
            union_all(
                [
                    deltas,
                    self._tallies.copies(before=batch_id, around=deltas.select(*keys)),
                ]
            )
            .groupBy(*keys)
            .agg(
                F.expr("coalesce(max_by(events, _version), 0) AS earlier_events"),
                F.expr("sum(weight) AS gained"),
            )
            .filter("gained <> 0")
            .withColumn("events", F.expr("earlier_events + gained"))
        )


class DailySalesByCategory(StreamingJob):
    """Maintains sales per day and current category from two bronze streams: sales and listings, in that order.

    Each stored sale records its contribution to the totals in `counted`, so it can be retracted and reapplied when
    the sale is corrected, its listing arrives late, or that listing changes category.
    """

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location)
        self._listings = KeyedTable(
            spark,
            self.folder / "listings",
            "listing_id string, category string, updated_at timestamp, load_id bigint",
            key=["listing_id"],
            order=LISTINGS.recency,
        )
        counted_type = (
            "struct<sold_date date, category string, amount_eur decimal(10,2)>"
        )
        self._sales = KeyedTable(
            spark,
            self.folder / "sales",
            f"transaction_id string, listing_id string, load_id bigint, counted {counted_type}, was_counted {counted_type}",
            key=["transaction_id"],
        )
        self._totals = ReplaceTable(
            spark,
            self.folder / "totals",
            "sold_date date, category string, sales_count bigint, priced_sales bigint, gmv_eur decimal(20,2)",
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        sales_feed, listing_feed = streams
        sales = sales_feed.selectExpr(*TRANSACTIONS.staged_columns, "true AS is_sale")
        listings = listing_feed.selectExpr(*LISTINGS.staged_columns, "false AS is_sale")
        return union_all(
            [sales.withColumn("sold_date", to_date("created_at")), listings]
        ).select(
            "is_sale",
            "transaction_id",
            "listing_id",
            "sold_date",
            "amount_eur",
            "category",
            "updated_at",
            "load_id",
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._listings.upsert(batch.filter("NOT is_sale"), batch_id)
        with cached(self._affected_sales(batch.filter("is_sale"), batch_id)) as sales:
            categories = self._listings.read(around=sales.select("listing_id")).select(
                "listing_id", "category"
            )
            contribution = struct("sold_date", "category", "amount_eur")
            enriched_sales = lookup_join(sales, categories, ["listing_id"]).withColumn(
                "counted", contribution
            )
            self._sales.upsert(
                enriched_sales.filter("is_new_copy OR NOT counted <=> was_counted"),
                batch_id,
            )

        deltas = self._sales.written(batch_id).selectExpr(
            "explode(map(1, counted, -1, was_counted)) AS (weight, sale)"
        )
        deltas = deltas.filter("sale IS NOT NULL").select("weight", "sale.*")
        delta_exprs = {
            "sales_count": "weight",
            "priced_sales": "if(amount_eur IS NULL, 0, weight)",
            "gmv_eur": "weight * coalesce(amount_eur, 0)",
        }
        _adjust_totals(
            self._totals, ["sold_date", "category"], deltas, delta_exprs, batch_id
        )

    def read(self) -> DataFrame:
        """Return one row per day and category with at least one sale, as of the last batch."""
        return self._totals.read().selectExpr(
            "sold_date",
            "category",
            "sales_count",
            "if(priced_sales > 0, gmv_eur, NULL) AS gmv_eur",
        )

    def _affected_sales(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest record and `was_counted` for at least every sale the batch or its listings affect."""
        listing_sales = self._sales.copies(
            before=batch_id,
            around=self._listings.written(batch_id).select("listing_id"),
        )
        stored_df = self._sales.copies(
            before=batch_id,
            around=union_all([incoming_df, listing_sales]).select("transaction_id"),
        )
        latest_expr = (
            "max(struct(load_id, _version, listing_id, sold_date, amount_eur))"
        )
        return (
            union_all(
                [
                    incoming_df,
                    stored_df.select("*", "counted.sold_date", "counted.amount_eur"),
                ]
            )
            .groupBy("transaction_id")
            .agg(
                F.expr(f"{latest_expr} AS newest"),
                F.expr("max_by(counted, _version) AS was_counted"),
            )
            .selectExpr(
                "transaction_id",
                "newest.*",
                "was_counted",
                "newest._version IS NULL AS is_new_copy",
            )
        )


def _signed_changes(table: KeyedTable, version: int) -> DataFrame:
    """Return an upsert's changelog: `weight` is 1 for rows that became current and -1 for those they superseded."""
    incoming_df = table.written(version)
    window = Window.partitionBy(xxhash64(*table.key), *table.key).orderBy(
        *map(desc, table.order)
    )
    row_num = row_number().over(window)
    current_version = first("_version").over(window)
    return (
        incoming_df.unionByName(
            table.copies(before=version, around=incoming_df.select(*table.key))
        )
        .withColumns({"_place": row_num, "_winner": current_version})
        .filter(f"_winner = {version} AND _place IN (1, 2)")
        .selectExpr(*table.schema.names, "if(_place = 1, 1, -1) AS weight")
    )


def _adjust_totals(
    totals: ReplaceTable,
    keys: Sequence[str],
    changes: DataFrame,
    delta_exprs: Mapping[str, str],
    batch_id: int,
) -> None:
    """Evaluate `delta_exprs` on each change and add them to the totals. Drop groups whose first total is zero."""
    deltas = changes.selectExpr(
        *keys, *(f"{expr} AS {name}" for name, expr in delta_exprs.items())
    )
    agg_exprs = [F.sum(name).alias(name) for name in delta_exprs]
    updated_df = (
        union_all([totals.read(before=batch_id), deltas]).groupBy(*keys).agg(*agg_exprs)
    )
    totals.replace(updated_df.filter(col(next(iter(delta_exprs))) > 0), batch_id)
