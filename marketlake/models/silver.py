"""The silver layer: typed, deduplicated views of bronze.

The models are defined in SQL because catalog views require it. `Models` builds its lazy DataFrames from the same
SQL, so a published view and its DataFrame cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.operators.latest import latest_by_sql
from marketlake.operators.temporal import validity_intervals_sql
from marketlake.sources.feeds import (
    EVENTS,
    LISTINGS,
    LISTINGS_FULL,
    TRANSACTIONS,
    USERS,
    Feed,
)


@dataclass(frozen=True)
class SilverView:
    """A view selecting `columns` from the SQL in `body`, where `{source}` is a bronze feed or an upstream view."""

    name: str
    description: str
    source: Feed | SilverView
    columns: tuple[str, ...]
    body: str = "SELECT * FROM {source}"

    def select(self, source: str) -> str:
        """Render the view's SELECT statement against the relation named `source`."""
        return (
            f"SELECT {', '.join(self.columns)} FROM ({self.body.format(source=source)})"
        )

    def lineage(self) -> list[SilverView]:
        """Return the upstream views in dependency order, followed by this view."""
        return (
            [*self.source.lineage(), self]
            if isinstance(self.source, SilverView)
            else [self]
        )

    def over(self, source_df: DataFrame) -> DataFrame:
        """Apply the view's SQL to `source_df`."""
        return source_df.sparkSession.sql(self.select("{source}"), source=source_df)


def _build_typed_subquery(feed: Feed) -> str:
    return f"(SELECT {', '.join(feed.staged_columns)} FROM {{source}})"


def _without_updated_at(feed: Feed) -> tuple[str, ...]:
    return tuple(name for name in feed.fields if name != "updated_at")


STG_LISTINGS = SilverView(
    name="stg_listings",
    description="Every observed version of a listing; a later delivery of a version corrects an earlier one.",
    source=LISTINGS,
    columns=(*LISTINGS.fields, "load_id"),
    body=latest_by_sql(
        _build_typed_subquery(LISTINGS), ["listing_id", "updated_at"], ["load_id"]
    ),
)

STG_LISTINGS_FULL = SilverView(
    name="stg_listings_full",
    description="The newest full extract with proper types; nothing is filtered or deduplicated.",
    source=LISTINGS_FULL,
    columns=tuple(LISTINGS_FULL.fields),
    body=_build_typed_subquery(LISTINGS_FULL),
)

STG_USERS = SilverView(
    name="stg_users",
    description="The newest version of each user, with the load that delivered it.",
    source=USERS,
    columns=(*USERS.fields, "load_id"),
    body=latest_by_sql(_build_typed_subquery(USERS), ["user_id"], USERS.recency),
)

STG_TRANSACTIONS = SilverView(
    name="stg_transactions",
    description="The last delivery of each sale, with the load that delivered it.",
    source=TRANSACTIONS,
    columns=(*_without_updated_at(TRANSACTIONS), "load_id"),
    body=latest_by_sql(
        _build_typed_subquery(TRANSACTIONS), ["transaction_id"], TRANSACTIONS.recency
    ),
)

STG_EVENTS = SilverView(
    name="stg_events",
    description="The last delivery of each event, with the load that delivered it.",
    source=EVENTS,
    columns=(*EVENTS.fields, "load_id"),
    body=latest_by_sql(
        _build_typed_subquery(EVENTS), ["event_id"], EVENTS.recency, in_key_order=True
    ),
)

# Read directly from bronze: going through stg_listings would produce the same rows with an extra shuffle.
LISTINGS_CURRENT = SilverView(
    name="listings_current",
    description="The newest state of every listing ever seen, sold and removed ones included.",
    source=LISTINGS,
    columns=tuple(LISTINGS.fields),
    body=latest_by_sql(
        _build_typed_subquery(LISTINGS), ["listing_id"], LISTINGS.recency
    ),
)

LISTING_PRICE_HISTORY = SilverView(
    name="listing_price_history",
    description="Price and status of each listing version, with the interval in which they held.",
    source=STG_LISTINGS,
    columns=("listing_id", "price_eur", "status", "valid_from", "valid_to"),
    body=validity_intervals_sql("{source}", ["listing_id"], "updated_at"),
)

SILVER_USERS = SilverView(
    "users",
    "Buyers and sellers as they are now.",
    STG_USERS,
    _without_updated_at(USERS),
)

SILVER_TRANSACTIONS = SilverView(
    "transactions",
    "Each sale once.",
    STG_TRANSACTIONS,
    _without_updated_at(TRANSACTIONS),
)

SILVER_EVENTS = SilverView(
    "events",
    "Each view, favorite, message and bid once.",
    STG_EVENTS,
    tuple(EVENTS.fields),
)

SILVER_VIEWS = {
    view.name: view
    for view in (
        STG_LISTINGS,
        STG_LISTINGS_FULL,
        STG_USERS,
        STG_TRANSACTIONS,
        STG_EVENTS,
        LISTINGS_CURRENT,
        LISTING_PRICE_HISTORY,
        SILVER_USERS,
        SILVER_TRANSACTIONS,
        SILVER_EVENTS,
    )
}
