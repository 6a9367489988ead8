from __future__ import annotations

import base64
import json

import pytest

from marketlake.models.lazy import Models
from marketlake.serving.extracts import changes_after, time_slice
from marketlake.serving.paging import PageExport, paginate_records, page_after
from marketlake.serving.queries import active_extract
from marketlake.sources.feeds import EVENTS, LISTINGS, LISTINGS_FULL, USERS
from marketlake.sources.raw import RawTables
from tests.comparing import assert_rows
from tests.made_up import event, make_df, listing, make_wire_timestamp


def test_time_slice_excludes_start_and_uses_corrected_timestamp(spark):
    rows = [event("start", "10:00"), event("end", "11:00"), event("after", "11:01")]
    rows += [event("moved out", "10:30", 1), event("moved out", "12:00", 2)]
    rows += [event("moved in", "09:00", 1), event("moved in", "10:30", 2)]
    sliced_df = time_slice(
        make_df(spark, rows, EVENTS.bronze_schema),
        EVENTS,
        make_wire_timestamp("11:00"),
        "2026-09-01T12:00:00+02:00",
    )
    assert_rows(sliced_df.select("event_id"), [("end",), ("moved in",)])


def test_changes_after_keeps_tombstones_and_returns_all_when_unbounded(
    spark, small_tables
):
    raw = RawTables(spark, small_tables)
    changes_df = changes_after(
        raw.feed(LISTINGS), LISTINGS, make_wire_timestamp("12:00")
    )
    assert_rows(
        changes_df.select("listing_id", "status"), [("l1", "sold"), ("l3", "removed")]
    )
    assert changes_after(raw.feed(USERS), USERS, None).count() == 2


def test_rebuilt_extract_overwrites_previous_extract(spark, small_tables, tmp_path):
    assert (
        active_extract(
            spark, small_tables, make_wire_timestamp("12:00"), str(tmp_path)
        ).count()
        == 2
    )
    assert_rows(
        active_extract(
            spark, small_tables, make_wire_timestamp("13:58"), str(tmp_path)
        ).select("listing_id"),
        [("l2",)],
    )


@pytest.mark.parametrize("size", [3, 4])
def test_cursor_pagination_returns_each_record_once_when_timestamps_tie(spark, size):
    event_ids = ["e1", "e10", "e2", "e|3", "e￮", "e\U0001f642"]
    bronze_df = make_df(
        spark,
        [
            event(event_id, "10:00", load_id)
            for event_id in event_ids
            for load_id in (1, 2)
        ],
        EVENTS.bronze_schema,
    )
    served_ids, cursor, has_more = [], None, True
    while has_more:
        rows = sorted(page_after(bronze_df, EVENTS, cursor, size).collect())
        served_ids += [row.event_id for row in rows]
        cursor = rows[0].next_cursor
        has_more = rows[0].has_more
    assert (served_ids, cursor) == (event_ids, None)


def test_full_extract_is_paginated_by_placement_time_with_opaque_cursors(spark):
    placement_times = {
        "z": "08:00",
        "a" * 90 + "?>~": "09:00",
        "b'${x}": "09:00",
        "é": "09:00",
        "c": "09:30",
    }
    rows = [
        listing(listing_id, f"1{9 - index}:00", placed=time)
        for index, (listing_id, time) in enumerate(placement_times.items())
    ]
    bronze_df = make_df(spark, rows * 2, LISTINGS_FULL.bronze_schema)
    served_ids, cursors = [], [None]
    for _ in range(3):
        items = sorted(
            page_after(
                bronze_df, LISTINGS_FULL, cursors[-1], size=2, opaque=True
            ).collect()
        )
        served_ids += [item.listing_id for item in items]
        cursors.append(items[0].next_cursor)
    assert served_ids == list(placement_times)
    assert (
        cursors[1]
        == base64.urlsafe_b64encode(
            f"{make_wire_timestamp('09:00')}|{served_ids[1]}".encode()
        ).decode()
    )

    staged_df = bronze_df.distinct().selectExpr(*LISTINGS_FULL.staged_columns)
    assert_rows(
        paginate_records(staged_df, LISTINGS_FULL, 2, True)["page_no", "next_cursor"],
        enumerate(cursors[1:], 1),
    )
    for cursor in ("not base64", "bm8gYmFy", "_w=="):
        with pytest.raises(ValueError):
            page_after(bronze_df, LISTINGS_FULL, cursor, opaque=True)


def test_page_is_full_despite_duplicates_and_corrected_timestamps(spark):
    rows = [event("flood", "10:00")] * 50
    for index in range(30):
        rows += [
            event(f"moved {index}", "10:01", 1),
            event(f"moved {index}", "23:00", 2),
        ]
    rows += [event("pulled forward", "23:30", 1), event("pulled forward", "10:02", 2)]
    page_df = page_after(
        make_df(spark, rows, EVENTS.bronze_schema), EVENTS, None, size=3
    )
    assert_rows(
        page_df.select("item_no", "event_id"),
        [(1, "flood"), (2, "pulled forward"), (3, "moved 0")],
    )


@pytest.mark.parametrize(
    "cursor, size", [("no bar", 10), ("yesterday|e1", 10), (None, 0), (None, 501)]
)
def test_rejects_invalid_cursor_or_page_size(spark, cursor, size):
    with pytest.raises(ValueError):
        page_after(make_df(spark, [], EVENTS.bronze_schema), EVENTS, cursor, size)


def test_exported_pages_contain_records_as_delivered_in_sorted_order(
    spark, awkward_tables, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    raw = RawTables(spark, awkward_tables)
    PageExport(spark, tmp_path, LISTINGS).export(
        Models(raw.feed).model("listings_current"), size=4
    )
    lines = [
        line
        for file in tmp_path.glob("version=1/part-*")
        for line in file.read_bytes().splitlines()
    ]
    pages = sorted(map(json.loads, lines), key=lambda page: page["page_no"])

    raw_rows = (
        raw.feed(LISTINGS).orderBy("updated_at", "load_id").drop("load_id").collect()
    )
    latest_records = {row.listing_id: row.asDict() for row in raw_rows}.values()
    expected = sorted(
        latest_records, key=lambda item: (item["updated_at"], item["listing_id"])
    )
    assert [page["items"] for page in pages] == [
        expected[start : start + 4] for start in range(0, len(expected), 4)
    ]
    assert (pages[-1]["next_cursor"], pages[-1]["has_more"]) == (None, False)

    # An exported cursor can resume pagination on the live feed.
    resumed_rows = sorted(
        page_after(
            raw.feed(LISTINGS), LISTINGS, pages[1]["next_cursor"], size=4
        ).collect()
    )
    assert [row.listing_id for row in resumed_rows] == [
        item["listing_id"] for item in pages[2]["items"]
    ]
