"""Definitions of the five marketplace API feeds, from which schemas, casts and load rules are derived."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from marketlake.functions.money import AMOUNT_TYPE

TEXT = "text"
FLAG = "flag"
MONEY = "money"
TIME = "time"

_WIRE_TYPES = {TEXT: "string", FLAG: "boolean", MONEY: "double", TIME: "string"}
_STAGED_TYPES = {TEXT: "string", FLAG: "boolean", MONEY: AMOUNT_TYPE, TIME: "timestamp"}

# SQL strings rather than Columns, because catalog views are built from them. In ANSI mode a cast fails on
# invalid input, except that NaN and infinity would silently become null; Spark orders NaN above infinity.
_STRICT_CASTS = {
    TEXT: "{name}",
    FLAG: "{name}",
    TIME: "CAST({name} AS timestamp) AS {name}",
    MONEY: (
        "CASE WHEN abs({name}) >= double('Infinity') THEN raise_error('{name} is not a finite amount') "
        f"ELSE CAST({{name}} AS {AMOUNT_TYPE}) END AS {{name}}"
    ),
}


@dataclass(frozen=True)
class Feed:
    """An API endpoint and the bronze table it populates.

    `initial_watermark` is where the first incremental load starts; the full extract has none.
    A `versioned` feed delivers successive versions of an entity; other feeds deliver immutable facts.
    """

    name: str
    description: str
    fields: Mapping[str, str] = field(compare=False)
    id_column: str
    cursor_column: str = "updated_at"
    initial_watermark: str | None = None
    versioned: bool = False

    @property
    def incremental(self) -> bool:
        """Whether loads are appended; otherwise each load overwrites the table."""
        return self.initial_watermark is not None

    @property
    def recency(self) -> list[str]:
        """The ordering columns for deduplication: for each id, the row with the highest values is current."""
        if not self.incremental:
            return [self.cursor_column]
        return [self.cursor_column, "load_id"] if self.versioned else ["load_id"]

    @property
    def paging_column(self) -> str:
        """The timestamp column that pages are ordered by. A full extract uses an immutable one."""
        return self.cursor_column if self.incremental else "created_at"

    @property
    def wire_types(self) -> dict[str, str]:
        """The Spark type of each field as received from the API."""
        return {name: _WIRE_TYPES[kind] for name, kind in self.fields.items()}

    @property
    def record_schema(self) -> str:
        """The schema of a record as received from the API."""
        return ", ".join(
            f"{name} {wire_type}" for name, wire_type in self.wire_types.items()
        )

    @property
    def bronze_schema(self) -> str:
        """The bronze table schema, which includes `load_id` for incremental feeds."""
        return (
            f"{self.record_schema}, load_id bigint"
            if self.incremental
            else self.record_schema
        )

    @property
    def staged_schema(self) -> str:
        """The schema produced by `staged_columns`."""
        columns_ddl = ", ".join(
            f"{name} {_STAGED_TYPES[kind]}" for name, kind in self.fields.items()
        )
        return f"{columns_ddl}, load_id bigint" if self.incremental else columns_ddl

    @property
    def staged_columns(self) -> list[str]:
        """SQL expressions that cast bronze columns to staged types, failing on an invalid timestamp or amount."""
        casts = [
            _STRICT_CASTS[kind].format(name=name) for name, kind in self.fields.items()
        ]
        return [*casts, "load_id"] if self.incremental else casts


_LISTING_FIELDS = {
    "listing_id": TEXT,
    "seller_id": TEXT,
    "title": TEXT,
    "category": TEXT,
    "subcategory": TEXT,
    "brand": TEXT,
    "condition": TEXT,
    "price_eur": MONEY,
    "city": TEXT,
    "status": TEXT,
    "created_at": TIME,
    "updated_at": TIME,
}

LISTINGS = Feed(
    name="listings",
    description="Listing states as they were polled, including those that ended a listing.",
    fields=_LISTING_FIELDS,
    id_column="listing_id",
    initial_watermark="2026-08-15T00:00:00Z",
    versioned=True,
)

USERS = Feed(
    name="users",
    description="User profiles as they were polled.",
    fields={
        "user_id": TEXT,
        "username": TEXT,
        "city": TEXT,
        "province": TEXT,
        "kyc_verified": FLAG,
        "created_at": TIME,
        "updated_at": TIME,
    },
    id_column="user_id",
    initial_watermark="2026-07-01T00:00:00Z",
    versioned=True,
)

TRANSACTIONS = Feed(
    name="transactions",
    description="Every delivery of a sale.",
    fields={
        "transaction_id": TEXT,
        "listing_id": TEXT,
        "seller_id": TEXT,
        "buyer_id": TEXT,
        "amount_eur": MONEY,
        "fee_eur": MONEY,
        "payment_method": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    id_column="transaction_id",
    initial_watermark="2026-08-15T00:00:00Z",
)

EVENTS = Feed(
    name="events",
    description="Every delivery of something a user did on a listing.",
    fields={
        "event_id": TEXT,
        "event_type": TEXT,
        "listing_id": TEXT,
        "user_id": TEXT,
        "session_id": TEXT,
        "occurred_at": TIME,
    },
    id_column="event_id",
    cursor_column="occurred_at",
    initial_watermark="2026-08-21T00:00:00Z",
)

LISTINGS_FULL = Feed(
    name="listings_full",
    description="The listings that were on offer at the newest full extract.",
    fields=_LISTING_FIELDS,
    id_column="listing_id",
)

INCREMENTAL_FEEDS = (LISTINGS, USERS, TRANSACTIONS, EVENTS)
FEEDS = (*INCREMENTAL_FEEDS, LISTINGS_FULL)
