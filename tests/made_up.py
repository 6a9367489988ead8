"""Synthetic marketplace test data, including deliberately malformed API responses."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketlake.functions.times import utc, format_wire_datetime
from marketlake.sources.feeds import (
    EVENTS,
    FEEDS,
    LISTINGS,
    LISTINGS_FULL,
    TRANSACTIONS,
    USERS,
)
from marketlake.sources.pages import PAGE_SCHEMA

SCHEMAS = {
    "user_feed": USERS.bronze_schema,
    "listing_feed": LISTINGS.bronze_schema,
    "transaction_feed": TRANSACTIONS.bronze_schema,
    "event_feed": EVENTS.bronze_schema,
    "listing_extracts": f"{LISTINGS_FULL.record_schema}, extracted_at timestamp",
    "feed_pages": PAGE_SCHEMA,
    "load_runs": "load_id bigint, started_at timestamp",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark, rows: list[dict], schema: str):
    """Create a DataFrame from the rows, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(output_dir: Path, **tables: list[dict]) -> Path:
    """Write all raw tables to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def make_wire_timestamp(time_of_day: str) -> str:
    """Format an HH:MM time on 1 September 2026 as an API timestamp."""
    return f"2026-09-01T{time_of_day}:00Z"


def at(time_of_day: str) -> datetime:
    """Return a time on 1 September 2026 as a naive datetime, as it appears in query results."""
    return datetime.fromisoformat(f"2026-09-01T{time_of_day}")


def listing(listing_id, update_time, load_id=1, *, placed="09:00", **fields) -> dict:
    defaults = {
        "seller_id": "u1",
        "category": "Cycling",
        "city": "Veldermond",
        "price_eur": 10.0,
        "status": "active",
    }
    timestamps = {
        "created_at": make_wire_timestamp(placed),
        "updated_at": make_wire_timestamp(update_time),
    }
    return {
        "listing_id": listing_id,
        **defaults,
        **timestamps,
        "load_id": load_id,
        **fields,
    }


def user(user_id, update_time="08:00", load_id=1, **fields) -> dict:
    timestamps = {
        "created_at": make_wire_timestamp("08:00"),
        "updated_at": make_wire_timestamp(update_time),
    }
    return {
        "user_id": user_id,
        "city": "Elders",
        "kyc_verified": True,
        **timestamps,
        "load_id": load_id,
        **fields,
    }


def sale(transaction_id, listing_id, sale_time, load_id=1, **fields) -> dict:
    defaults = {
        "seller_id": "u1",
        "buyer_id": "u2",
        "amount_eur": 10.0,
        "fee_eur": 0.0,
        "load_id": load_id,
    }
    timestamps = {
        "created_at": make_wire_timestamp(sale_time),
        "updated_at": make_wire_timestamp(sale_time),
    }
    return {
        "transaction_id": transaction_id,
        "listing_id": listing_id,
        **defaults,
        **timestamps,
        **fields,
    }


def event(event_id, event_time, load_id=1, **fields) -> dict:
    defaults = {"event_type": "view", "listing_id": "l1", "user_id": "u2"}
    return {
        "event_id": event_id,
        **defaults,
        "occurred_at": make_wire_timestamp(event_time),
        "load_id": load_id,
        **fields,
    }


def body(items: list[dict], next_cursor: str | None = None) -> str:
    records = [
        {name: value for name, value in item.items() if name != "load_id"}
        for item in items
    ]
    return json.dumps(
        {
            "items": records,
            "next_cursor": next_cursor,
            "has_more": next_cursor is not None,
        }
    )


def page(
    page_id,
    feed,
    load_id,
    content,
    *,
    poll_id=None,
    request_cursor=None,
    next_cursor=None,
) -> dict:
    """Build a landed API page. `content` is either a list of items or the raw response body."""
    return {
        "page_id": page_id,
        "poll_id": poll_id or page_id,
        "load_id": load_id,
        "feed": feed,
        "request_cursor": request_cursor,
        "fetched_at": utc("2026-10-04") + timedelta(hours=load_id),
        "body": body(content, next_cursor) if isinstance(content, list) else content,
    }


def small_marketplace() -> dict[str, list[dict]]:
    """Return a dataset small enough to verify by hand. Seller u9 and listing l7 are orphaned references."""
    first_sale = sale("t1", "l1", "13:58", 4, amount_eur=89.5, fee_eur=1.79)
    return {
        "user_feed": [
            user("u1"),
            user("u2", "08:30", 2, kyc_verified=False),
            user("u2", "08:00", 3),
        ],
        "listing_feed": [
            listing("l1", "10:59", 1, placed="10:59", price_eur=100.5),
            listing("l1", "11:01", 2, placed="10:59", price_eur=90.5),
            listing("l1", "11:01", 3, placed="10:59", price_eur=89.5),
            listing("l1", "13:58", 4, placed="10:59", price_eur=89.5, status="sold"),
            listing("l1", "10:59", 5, placed="10:59", price_eur=100.5),
            listing("l2", "12:00", 3, placed="12:00", price_eur=40.5, category="Toys"),
            listing(
                "l3",
                "12:30",
                3,
                price_eur=20.5,
                status="removed",
                seller_id="u9",
                category=None,
            ),
        ],
        "transaction_feed": [
            first_sale,
            {**first_sale, "load_id": 5},
            sale("t2", "l7", "14:00", 5, seller_id="u9", amount_eur=50.0),
        ],
        "event_feed": [
            event("e1", "11:00", 1, user_id=None),
            event("e1", "11:00", 2),
            event("e2", "11:01", 2, event_type="bid"),
            event("e3", "12:10", 3, listing_id="l7", event_type="bid "),
        ],
        "load_runs": [
            {
                "load_id": load_id,
                "started_at": utc(make_wire_timestamp(f"{10 + load_id}:00")),
            }
            for load_id in range(1, 6)
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables with frequent ties, nulls, duplicates and boundary cases.

    A redelivery may change any field, and timestamps cluster on and around the queries' default cutoffs.
    """
    return _EdgeCaseGenerator(random.Random(seed)).tables()


class _EdgeCaseGenerator:
    CUT_OFFS = (
        "2026-07-01T00:00",
        "2026-08-15T00:00",
        "2026-08-21T00:00",
        "2026-09-05T00:00",
        "2026-09-14T00:00",
        "2026-09-20T12:00",
        "2026-09-26T00:00",
        "2026-09-26T12:00",
        "2026-09-27T12:00",
        "2026-10-03T00:00",
    )
    AMOUNTS = (None, 0.0, 0.01, 49.99, 50.0, 50.01, 50.25, 72.75, 99_999_999.99)
    BROKEN_BODIES = (
        None,
        "",
        "<h1>bad gateway</h1>",
        '{"detail":"busy"}',
        '{"items":{}}',
        '[{"items":[]}]',
    )

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.pick = rng.choice
        self.runs = {
            3 * step: utc("2026-08-15") + timedelta(hours=42 * step)
            for step in range(1, 32)
        }
        *self.loaded, _, _, _ = self.runs

    def tables(self) -> dict[str, list[dict]]:
        extract_times = [utc(cutoff) for cutoff in self.CUT_OFFS[3:]]
        extract_rows = [
            {
                **self.listing(),
                "status": "active",
                "extracted_at": self.pick(extract_times),
            }
            for _ in range(300)
        ]
        return {
            "user_feed": self.delivered(self.user, 60, "user_id", "updated_at"),
            "listing_feed": self.delivered(
                self.listing, 400, "listing_id", "updated_at"
            ),
            "transaction_feed": self.delivered(self.sale, 200, "transaction_id"),
            "event_feed": self.delivered(self.event, 2500, "event_id"),
            "listing_extracts": self.with_copies(
                extract_rows, "listing_id", "extracted_at"
            ),
            "feed_pages": self.pages(),
            "load_runs": [
                {"load_id": load_id, "started_at": start}
                for load_id, start in self.runs.items()
            ],
        }

    def delivered(self, record_factory, count: int, *key_columns: str) -> list[dict]:
        rows = [
            {**record_factory(), "load_id": self.pick(self.loaded)}
            for _ in range(count)
        ]
        return self.with_copies(rows, "load_id", *key_columns)

    def with_copies(self, rows: list[dict], *key_columns: str) -> list[dict]:
        """Deduplicate rows on `key_columns`, add some exact duplicates and return them in random order."""
        unique_rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        rows_with_duplicates = unique_rows + self.rng.choices(
            unique_rows, k=len(unique_rows) // 5
        )
        return self.rng.sample(rows_with_duplicates, len(rows_with_duplicates))

    def time(self) -> str:
        offset_seconds = self.pick(
            [
                0,
                0,
                -1,
                1,
                -3599,
                3600,
                -6 * 3600,
                86_399,
                self.rng.randrange(-200_000, 0),
            ]
        )
        return format_wire_datetime(
            utc(self.pick(self.CUT_OFFS)) + timedelta(seconds=offset_seconds)
        )

    def user_id(self) -> str:
        return self.pick(
            ["u0", "u0", "U0", "u￮", "u\U0001f642", *(f"u{i}" for i in range(12))]
        )

    def listing_id(self) -> str:
        return (
            "l0"
            if self.rng.random() < 0.35
            else self.pick(["l0 ", "l", *(f"l{i}" for i in range(30))])
        )

    def user(self) -> dict:
        return {
            "user_id": self.user_id(),
            "username": self.pick([None, "", "kees", "ольга"]),
            "city": self.pick([None, "Veldermond", "Elders"]),
            "province": self.pick([None, "Noord"]),
            "kyc_verified": self.pick([None, True, False]),
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def listing(self) -> dict:
        return {
            "listing_id": self.listing_id(),
            "seller_id": self.pick([None, "u404", self.user_id(), self.user_id()]),
            "title": self.pick(
                [None, "", 'a "28\\" bike\nwith bell \U0001f6b2', "Kettle 2011"]
            ),
            "category": self.pick([None, "", "Cycling", "Cycling", "cycling", "Toys "]),
            "subcategory": self.pick([None, "Tourer"]),
            "brand": self.pick([None, "Acme", "O'Neil & Co"]),
            "condition": self.pick([None, "worn"]),
            "price_eur": self.pick(self.AMOUNTS),
            "city": self.pick([None, "Veldermond", "Veldermond", "Brüne", "Brüne"]),
            "status": self.pick(
                [None, "active", "active", "sold", "sold", "removed", "Sold", "active "]
            ),
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def sale(self) -> dict:
        rare_id = self.rng.randrange(100, 140)
        seller, buyer = self.pick(
            [(self.user_id(), self.user_id()), (f"u{rare_id}", f"u{rare_id + 1}")]
        )
        return {
            "transaction_id": f"t{self.rng.randrange(120)}",
            "listing_id": self.pick(
                [None, "l404", self.listing_id(), self.listing_id(), self.listing_id()]
            ),
            "seller_id": self.pick([None, seller, seller, seller]),
            "buyer_id": self.pick([None, buyer, buyer, buyer]),
            "amount_eur": self.pick(self.AMOUNTS),
            "fee_eur": self.pick([None, 0.0, 1.0, 1.01, 1.46]),
            "payment_method": self.pick([None, "wallet"]),
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def event(self) -> dict:
        return {
            "event_id": f"e{self.rng.randrange(399, 402):08d}-{self.rng.randrange(600):03d}",
            "event_type": self.pick(
                [None, "view", "view", "message", "bid", "favorite", "VIEW", "purchase"]
            ),
            "listing_id": self.pick(
                [None, "l404", self.listing_id(), self.listing_id(), self.listing_id()]
            ),
            "user_id": self.pick(
                [None, "u404", self.user_id(), self.user_id(), self.user_id()]
            ),
            "session_id": self.pick([None, "s0-2026092612", "s0-2026092611"]),
            "occurred_at": self.time(),
        }

    def pages(self) -> list[dict]:
        record_factories = {
            "users": self.user,
            "transactions": self.sale,
            "events": self.event,
        }
        pages = []
        for load_id in list(self.runs)[-3:]:
            for feed in FEEDS:
                items = self.items(
                    feed, record_factories.get(feed.name, self.listing), load_id
                )
                for _ in range(self.pick([0, 1, 2, 3])):
                    pages += self.poll(feed.name, load_id, len(pages) + 1, items)
        page_ids = self.rng.sample(range(1, len(pages) + 1), len(pages))
        return [
            {**page_row, "page_id": page_id}
            for page_row, page_id in zip(pages, page_ids)
        ]

    def items(self, feed, record_factory, load_id: int) -> list[dict]:
        cursor_column = feed.cursor_column
        recent_times = [
            format_wire_datetime(self.runs[load_id] - timedelta(hours=hours))
            for hours in (0, 1, 42, 45, 48)
        ]
        records = [
            {**record_factory(), cursor_column: self.pick([*recent_times, self.time()])}
            for _ in range(25)
        ]
        records = self.with_copies(
            records, feed.id_column, *([cursor_column] if feed.versioned else [])
        )
        invalid_times = [
            None,
            "",
            "2026-02-30T00:00:00Z",
            "2026-10-04T00:00:00",
            "2026-10-04T00:00:00Z\n",
            "04/10/2026",
        ]
        invalid_records = [
            {**record_factory(), cursor_column: value} for value in invalid_times
        ] + [{}, {feed.id_column: None, cursor_column: ""}]
        extra_fields = [
            {},
            {},
            {"photos": 3},
            {"photos": "9+"},
            {"Photos": 1.5},
            {"tags": []},
            {"shipping": {"eur": None}},
        ]
        return [
            {**item, **self.pick(extra_fields)} for item in records + invalid_records
        ]

    def poll(
        self, feed: str, load_id: int, poll_id: int, items: list[dict]
    ) -> list[dict]:
        """Generate a pagination chain that may break, cycle, merge, lack its first page or repeat a request."""
        cursors = [None, *(f"c{i}" for i in range(self.rng.randrange(8)))]
        pages = []
        for request_cursor, expected_next_cursor in zip(cursors, [*cursors[1:], None]):
            for _ in range(self.pick([1, 1, 1, 2])):
                next_cursor = (
                    expected_next_cursor
                    if self.rng.random() < 0.8
                    else self.pick([*cursors, "lost"])
                )
                valid_body = body(
                    self.rng.sample(items, self.pick([0, 3, 9])), next_cursor
                )
                malformed_body = self.pick(
                    [
                        *self.BROKEN_BODIES,
                        valid_body[:-1],
                        valid_body[: len(valid_body) // 2],
                        f"{valid_body} x",
                        valid_body * 2,
                    ]
                )
                response_body = (
                    valid_body if self.rng.random() < 0.85 else malformed_body
                )
                pages.append(
                    page(
                        0,
                        feed,
                        load_id,
                        response_body,
                        poll_id=poll_id,
                        request_cursor=request_cursor,
                    )
                )
        return pages
