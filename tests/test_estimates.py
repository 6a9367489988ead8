"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import pytest

from marketlake.analytics.queries import (
    approx_engagement_reach,
    approx_hot_keys,
    approx_time_to_sell,
)
from marketlake.analytics.sketches import frequent_values
from marketlake.sources.feeds import EVENTS
from marketlake.sources.raw import RawTables
from tests.comparing import collect_rows


@pytest.fixture(params=["largest sample", "awkward_tables", "empty_tables"])
def tables(request, samples):
    return (
        samples / "sf0.1"
        if request.param == "largest sample"
        else request.getfixturevalue(request.param)
    )


def assert_frequent(estimates: list[tuple], exact_counts: Counter, total: int) -> None:
    reported = Counter((column, value) for column, value, *_ in estimates)
    assert set(reported.values()) <= {1}
    assert {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count >= 0.001 * total
    } <= set(reported)
    for column, value, estimated_rows, total_rows in estimates:
        assert value is not None and total_rows == total
        assert exact_counts[column, value] >= 0.0005 * total
        assert abs(estimated_rows - exact_counts[column, value]) <= 0.0005 * total


def test_finds_all_hot_keys(spark, tables):
    columns = ["listing_id", "user_id"]
    events = collect_rows(RawTables(spark, tables).feed(EVENTS).select(*columns))
    exact_counts = Counter(pair for row in events for pair in zip(columns, row))
    assert_frequent(
        collect_rows(approx_hot_keys(spark, tables)), exact_counts, len(events)
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 3 = 0 THEN 'a third' WHEN id % 999 = 1 THEN 'just enough'
                    WHEN id % 2100 = 2 THEN 'too few' WHEN id BETWEEN 5000 AND 6100 THEN 'burst' ELSE string(id) END"""
    df = spark.range(0, 600_000, 1, 5).selectExpr(f"{value_expr} AS value")
    exact_counts = Counter(("value", value) for (value,) in collect_rows(df))
    assert_frequent(collect_rows(frequent_values(df, ["value"])), exact_counts, 600_000)
