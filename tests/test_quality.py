from __future__ import annotations

from types import SimpleNamespace

import pytest
from marketlake.quality.freshness import freshness_at
from marketlake.session import literal_frame
from tests.made_up import event, make_df, listing


@pytest.fixture(scope="module")
def planted(spark):
    orders = [
        (1, "open", "a"),
        (1, "Open", "a"),
        (1, "Open", "z"),
        (2, "paid ", "z"),
        (2, None, "A"),
        (None, "paid", None),
        (None, "paid", "b"),
    ]
    tables = {
        "orders": literal_frame(spark, orders, "id int, state string, customer string"),
        "customers": literal_frame(
            spark,
            [("a", 1), ("a", 1), ("b", 2), ("c", 2), (None, 1)],
            "code string, tier int",
        ),
    }
    return SimpleNamespace(model=lambda name, needed=None: tables[name])


def test_freshness_thresholds_are_exclusive(spark):
    rows_by_feed = {
        "listings": [listing("l1", "00:00")],
        "events": [event("e1", "00:00")],
    }
    check_times = [
        "2026-08-31T23:00",
        "2026-09-01T12:00",
        "2026-09-01T12:00:01",
        "2026-09-03T00:00",
        "2026-09-03T00:00:01",
    ]
    freshness = freshness_at(
        lambda feed: make_df(spark, rows_by_feed[feed.name], feed.bronze_schema),
        check_times,
    )
    assert [
        row.status for row in freshness.orderBy("feed", "checked_at").collect()
    ] == [
        *("pass", "pass", "warn", "warn", "warn"),
        *("pass", "pass", "warn", "warn", "error"),
    ]
