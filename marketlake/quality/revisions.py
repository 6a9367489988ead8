"""Pair each gold row's state as of a baseline load with its current state.

Building gold twice and joining the results would read every feed twice and shuffle every fact six times. Instead, one
aggregation finds both versions of a record, as the structs `old` and `new`, and all tables reuse the listing pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from marketlake.models.gold import EVENT_ATTRIBUTES, SALE_ATTRIBUTES
from marketlake.operators.joins import lookup_join
from marketlake.session import run_concurrently, union_all
from marketlake.sources.feeds import EVENTS, LISTINGS, TRANSACTIONS, USERS, Feed
from marketlake.storage.scratch import materialize

_SIDES = ("old", "new")


def gold_revisions(
    staged: Callable[[Feed], DataFrame], baseline_load: int | None
) -> dict[str, DataFrame]:
    """Return each gold table's non-key columns as `old` (as of `baseline_load`, null if added later) and `new`."""
    users, events, *shared = (
        _get_old_and_new_records(staged(feed), feed, baseline_load)
        for feed in (USERS, EVENTS, LISTINGS, TRANSACTIONS)
    )
    listings, sales = run_concurrently(
        users.sparkSession, [partial(materialize, df, "copies") for df in shared]
    )

    seller_dfs = [
        df.selectExpr(
            f"stack(2, old.seller_id, 'old_{kind}', new.seller_id, 'new_{kind}') AS (user_id, kind)"
        )
        for df, kind in ((listings, "listings"), (sales, "sales"))
    ]
    kinds = [f"{side}_{kind}" for side in _SIDES for kind in ("listings", "sales")]
    activity = (
        union_all(seller_dfs)
        .groupBy("user_id")
        .agg(*(expr(f"count_if(kind = '{k}') AS {k}") for k in kinds))
    )

    return {
        "dim_listings": _project_gold_columns(
            listings,
            *_gold_field_exprs(LISTINGS, price_eur="current_price_eur"),
            "timestampdiff(HOUR, {0}.created_at, {0}.updated_at) AS hours_on_market",
            "{0}.status = 'sold' AS is_sold",
        ),
        "dim_users": _project_gold_columns(
            users.join(activity, "user_id", "left"),
            *_gold_field_exprs(USERS, created_at="registered_at", updated_at=None),
            "nvl({0}_listings, 0) AS lifetime_listings",
            "nvl({0}_sales, 0) AS lifetime_sales",
        ),
        "fct_transactions": _project_gold_columns(
            _with_listings(sales, listings, ["created_at", *SALE_ATTRIBUTES]),
            *_gold_field_exprs(TRANSACTIONS, created_at="sold_at", updated_at=None),
            "to_date({0}.created_at) AS sold_date",
            *(f"{{0}}_listing.{name} AS {name}" for name in SALE_ATTRIBUTES),
            "timestampdiff(HOUR, {0}_listing.created_at, {0}.created_at) AS hours_to_sell",
        ),
        "fct_events": _project_gold_columns(
            _with_listings(events, listings, EVENT_ATTRIBUTES),
            *_gold_field_exprs(EVENTS),
            "to_date({0}.occurred_at) AS event_date",
            *(f"{{0}}_listing.{name} AS {name}" for name in EVENT_ATTRIBUTES),
        ),
    }


def _get_old_and_new_records(
    df: DataFrame, feed: Feed, baseline_load: int | None
) -> DataFrame:
    record = struct(*(name for name in feed.fields if name != feed.id_column))
    sort_key = struct(*feed.recency)
    in_baseline = col("load_id") <= lit(baseline_load)
    return df.groupBy(feed.id_column).agg(
        max_by(record, when(in_baseline, sort_key)).alias("old"),
        max_by(record, sort_key).alias("new"),
    )


def _with_listings(
    facts: DataFrame, listings: DataFrame, attributes: Iterable[str]
) -> DataFrame:
    """Add `old_listing` and `new_listing`. Only facts whose `listing_id` changed are joined twice."""
    old, new = (
        struct(*(f"{side}.{name}" for name in attributes)).alias(f"{side}_listing")
        for side in _SIDES
    )
    key_changed = expr("old IS NOT NULL AND NOT old.listing_id <=> new.listing_id")
    reassigned = facts.filter(key_changed).select("old", "new", "old.listing_id")
    reassigned = lookup_join(
        reassigned,
        listings.select("listing_id", old.alias("former_listing")),
        ["listing_id"],
    )
    facts = union_all([facts.filter(~key_changed).select("old", "new"), reassigned])
    joined = lookup_join(
        facts.withColumn("listing_id", col("new.listing_id")),
        listings.select("listing_id", old, new),
        ["listing_id"],
    )
    return joined.withColumn(
        "old_listing",
        when(key_changed, col("former_listing")).otherwise(col("old_listing")),
    )


def _gold_field_exprs(feed: Feed, **aliases: str | None) -> list[str]:
    """Return SQL templates that map a feed's non-key fields to gold columns, omitting fields aliased to None."""
    column_mapping = {
        name: name for name in feed.fields if name != feed.id_column
    } | aliases
    return [
        f"{{0}}.{name} AS {column}" for name, column in column_mapping.items() if column
    ]


def _project_gold_columns(df: DataFrame, *column_exprs: str) -> DataFrame:
    """Build the `old` and `new` structs from SQL expressions in which `{0}` is a placeholder for the side."""
    struct_template = (
        f"if({{0}} IS NULL, NULL, struct({', '.join(column_exprs)})) AS {{0}}"
    )
    return df.selectExpr(*map(struct_template.format, _SIDES))
