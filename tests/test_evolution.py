"""Tests that bronze schema evolution preserves all incoming fields. The edge-case records are synthetic."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from marketlake.catalogue import prepend_ctes
from marketlake.ingest.bronze import Bronze
from marketlake.ingest.evolution import InferenceLimits
from marketlake.ingest.queries import bronze_schema_evolution
from marketlake.sources.feeds import (
    EVENTS,
    FEEDS,
    INCREMENTAL_FEEDS,
    LISTINGS,
    LISTINGS_FULL,
)
from marketlake.sources.raw import RawTables
from tests.comparing import assert_rows, connect_duckdb, get_file_mtimes
from tests.made_up import event, make_df, listing, page


@pytest.fixture
def bronze(spark, tmp_path):
    return Bronze(spark, tmp_path / "bronze", InferenceLimits(max_columns=20))


@pytest.fixture
def load(bronze, land):
    return lambda load_id, *items, feed="events": bronze.ingest(
        land(page(load_id, feed, load_id, list(items)))
    )


def test_new_nested_and_retyped_fields_evolve_schema_without_rewriting_files(
    spark, tmp_path, bronze, load
):
    bronze.append_history(
        EVENTS, make_df(spark, [event("old", "09:00")], EVENTS.bronze_schema)
    )
    shipping = {"eur": 4.25, "to": {"zip": "1", "at": {"n": 1}}}
    load(2, event("a", "10:00", photos=3, weight=1, tags=["x", "y"], ship=shipping))
    mtimes_before = get_file_mtimes(tmp_path / "bronze" / "events")
    load(
        3,
        event("b", "11:00", photos="9+", weight=1.5, tags="none", ship=True),
        {"photos": "no id, not loaded"},
    )
    load(4, event("c", "12:00", weight=2))

    table = bronze.table(EVENTS)
    assert (
        mtimes_before.items() <= get_file_mtimes(tmp_path / "bronze" / "events").items()
    )
    columns = [
        "event_id",
        "photos",
        "weight",
        "tags",
        "ship__eur",
        "ship__to__zip",
        "ship__to__at",
        "ship",
    ]
    assert_rows(
        table.read_widened().select(*columns),
        [
            ("old", None, None, None, None, None, None, None),
            ("a", "3", 1.0, '["x","y"]', 4.25, "1", '{"n":1}', None),
            ("b", "9+", 1.5, "none", None, None, None, True),
            ("c", None, 2.0, None, None, None, None, None),
        ],
    )
    assert_rows(
        table.describe()
        .filter("column_name IN ('event_id', 'photos', 'weight', 'ship')")
        .drop("feed"),
        [
            ("event_id", "string", None, None, 4, 4),
            ("photos", "string", 2, 3, 2, 4),
            ("weight", "double", 2, 3, 3, 4),
            ("ship", "boolean", 3, None, 1, 4),
        ],
    )
    assert bronze.read(EVENTS).columns == [*EVENTS.fields, "load_id"]


@pytest.mark.parametrize("feed", [LISTINGS, LISTINGS_FULL], ids=lambda feed: feed.name)
def test_type_change_widens_declared_field_and_record_counts_reconcile(
    bronze, load, feed
):
    prices = {"number": 12.5, "text": "ask", "object": {"from": 5}}
    items = [
        listing(listing_id, "10:00", price_eur=price)
        for listing_id, price in prices.items()
    ]
    load(1, *items, items[0], {"price_eur": "no id"}, feed=feed.name)

    widened_df = (
        bronze.table(feed)
        .read_widened()
        .filter("status = 'active'")["listing_id", "price_eur", "price_eur__from"]
    )
    assert_rows(
        widened_df,
        [("number", "12.5", None), ("text", "ask", None), ("object", None, 5)],
    )
    assert_rows(
        bronze.read(feed)["listing_id", "price_eur"],
        [("number", 12.5), ("text", None), ("object", None)],
    )
    assert_rows(bronze.load_log()["rejected", "skipped", "written"], [(1, 0, 3)])
    assert_rows(bronze.quarantine.read()["item_no", "reason"], [(5, "missing_id")])


def test_invalid_or_colliding_field_names_map_to_distinct_columns(bronze, load):
    field_names = [
        "Size",
        "size",
        "size_2",
        "a.b",
        "`; drop",
        "",
        "1st",
        "É",
        "select",
        "LOAD_ID",
        "cursor_date",
        '"${x}',
    ]
    load(1, event("e1", "10:00", **{name: f"value of {name}" for name in field_names}))
    (row,) = bronze.table(EVENTS).read_widened().collect()
    stored_values = {
        column.path[0]: row[column.name]
        for column in bronze.table(EVENTS).inferred_columns()
    }
    assert stored_values == {name: f"value of {name}" for name in field_names}
    assert row.load_id == 1


def test_dynamic_keys_load_into_bounded_number_of_columns(bronze, load):
    user_maps = [
        {f"u{i}": i for i in range(start, start + 101)}
        for start in range(0, 10_100, 101)
    ]
    load(
        1,
        *(
            event(f"e{index}", "10:00", seen_by=users)
            for index, users in enumerate(user_maps)
        ),
    )

    (*columns, _), stored_values = bronze.table(EVENTS).inferred_columns(), {}
    for row in bronze.table(EVENTS).read_widened().collect():
        stored_values |= {
            json.loads(leaf.partition(":")[2])[1]: int(value)
            for leaf, value in row.other_fields.items()
        }
        stored_values |= {
            column.path[1]: row[column.name]
            for column in columns
            if row[column.name] is not None
        }
    assert stored_values == {f"u{i}": i for i in range(10_100)}
    assert len(columns) == 20


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_schema_evolution_preserves_every_loaded_value_across_feeds(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    raw_tables = RawTables(spark, data_dir)

    def count_non_null_leaves(value) -> int:
        return (
            sum(map(count_non_null_leaves, value.values()))
            if isinstance(value, dict) and value
            else int(value is not None)
        )

    expected = Counter(dict.fromkeys((feed.name for feed in FEEDS), 0))
    for feed in INCREMENTAL_FEEDS:
        expected[feed.name] += sum(
            count_non_null_leaves(row.asDict())
            for row in raw_tables.feed(feed).drop("load_id").collect()
        )
    loaded_items_sql = """
        SELECT feed, item FROM offered_records
        WHERE coalesce(cursor_at > watermark, load_id = (SELECT max(load_id) FROM feed_pages WHERE feed LIKE '%full'))
    """
    with connect_duckdb(data_dir) as connection:
        for feed, item in connection.execute(prepend_ctes(loaded_items_sql)).fetchall():
            expected[feed] += count_non_null_leaves(json.loads(item))
    assert_rows(
        bronze_schema_evolution(spark, data_dir).groupBy("feed").sum("filled_rows"),
        expected.items(),
    )
