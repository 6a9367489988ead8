"""Tests for page parsing, bronze ingestion and quarantine. All malformed bodies and records are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from marketlake.ingest.arrivals import evaluate_lookbacks
from marketlake.ingest.audit import all_polls_complete, audit_polls
from marketlake.ingest.bronze import Bronze, OutOfOrderLoadError
from marketlake.ingest.drift import drift_report
from marketlake.ingest.quarantine import Quarantine
from marketlake.sources.feeds import EVENTS, LISTINGS, LISTINGS_FULL, USERS
from marketlake.sources.landing import Landing
from marketlake.sources.pages import PAGE_SCHEMA, parse_page_envelopes, parse_records
from marketlake.storage.lock import AlreadyRunningError
from tests.comparing import assert_rows, get_file_mtimes, physical_plan
from tests.made_up import (
    at,
    body,
    event,
    make_df,
    listing,
    page,
    user,
    make_wire_timestamp,
)


@pytest.fixture
def bronze(spark, tmp_path):
    return Bronze(spark, tmp_path / "bronze")


def test_page_body_must_be_a_single_json_object_with_an_items_array(spark):
    valid = body([event("e1", "10:00"), event("e2", "10:00")])
    malformed = [None, "", "null", valid[:-1], valid[:150]]
    malformed += [f"{valid} x", f"{valid}}}", f"{valid},{valid}", f"[{valid}]"]
    malformed += [
        "{'items': []}",
        '{"items": null}',
        '{"items": {}}',
        '{"items": "[]"}',
        '{"items": [{"a": NaN}]}',
    ]
    cases = dict.fromkeys(malformed) | {
        valid: 2,
        f" {valid}\n": 2,
        '{"has_more": 3, "items": []}': 0,
    }
    pages = make_df(spark, [page(1, "events", 1, text) for text in cases], PAGE_SCHEMA)
    assert_rows(
        parse_page_envelopes(pages).selectExpr("body", "size(items)"), cases.items()
    )


def test_invalid_records_get_first_matching_rejection_reason(spark):
    valid = listing("l1", "10:00", price_eur=12, unknown={"nested": [1]})
    items = [
        valid,
        {},
        {**valid, "updated_at": None},
        {**valid, "updated_at": ""},
        {**valid, "price_eur": "ask"},
        valid,
    ]
    records = parse_records(
        make_df(spark, [page(1, "listings", 1, items)], PAGE_SCHEMA)
    )
    reasons = [None, "missing_id", "missing_cursor", "bad_cursor", None, None]
    assert_rows(records.select("item_no", "reason"), enumerate(reasons, 1))
    assert_rows(records.filter("is_retyped").select("item_no"), [(5,)])


def test_filtering_records_does_not_reparse_json(land):
    records = parse_records(land(page(1, "events", 1, [])).read(), [EVENTS])
    assert (
        physical_plan(records.filter("reason IS NULL").select("events.*")).count(
            "from_json"
        )
        == 2
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_landing_a_load_is_idempotent(spark, tmp_path, file_format):
    rows = [
        page(1, "users", 1, [user("u1", username='"é"\n')]),
        page(2, "events", 2, None),
    ]
    pages = make_df(spark, rows, PAGE_SCHEMA)
    landing = (
        Landing(spark, tmp_path, file_format)
        .land(pages.filter("load_id = 1"))
        .land(pages)
    )
    assert landing.load_ids() == [1, 2]
    assert landing.read().orderBy("page_id").collect() == pages.collect()


def test_corrupt_landing_file_fails_the_load(spark, bronze, tmp_path):
    partition_dir = tmp_path / "landing" / "load_id=1" / "feed=events"
    partition_dir.mkdir(parents=True)
    valid_line = json.dumps({"page_id": 1, "body": body([event("e1", "10:00")])})
    (partition_dir / "pages.jsonl").write_text(f"{valid_line}\n{valid_line[:40]}")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        bronze.ingest(Landing(spark, tmp_path / "landing", "json"))
    assert bronze.watermark(EVENTS) == EVENTS.initial_watermark


def test_undeclared_feeds_are_logged(bronze, land, caplog):
    bronze.ingest(land(page(1, "ratings", 1, [{}])))
    assert "undeclared feeds" in caplog.text and "ratings" in caplog.text


def test_watermark_is_exclusive_and_persists_across_runs(spark, bronze, land):
    bronze.append_history(
        EVENTS, make_df(spark, [event("e1", "10:00")] * 2, EVENTS.bronze_schema)
    )
    incoming = [
        event("on", "10:00"),
        event("after", "11:00"),
        event("after", "11:00"),
        {},
        {},
    ]
    assert bronze.ingest(
        land(page(1, "events", 2, incoming), page(2, "users", 2, []))
    ) == [2]

    next_run = Bronze(spark, bronze.folder)
    assert next_run.ingest(
        land(page(3, "events", 3, [event("late", "10:30"), event("new", "12:00")]))
    ) == [3]
    assert_rows(
        next_run.read(EVENTS).select("event_id", "load_id"),
        [("e1", 1), ("e1", 1), ("after", 2), ("new", 3)],
    )
    assert_rows(
        next_run.load_log(),
        [
            ("events", 2, 2, 1, 1, 3, at("11:00")),
            ("users", 2, 0, 0, 0, 0, datetime(2026, 7, 1)),
            ("events", 3, 0, 1, 1, 4, at("12:00")),
        ],
    )


def test_lookback_ingests_late_records_without_lowering_the_watermark(bronze, land):
    late = [event("too late", "09:00"), event("late", "09:01")]
    bronze.ingest(
        land(page(1, "events", 1, [event("e1", "10:00")]), page(2, "events", 2, late)),
        timedelta(hours=1),
    )
    assert_rows(bronze.read(EVENTS).select("event_id"), [("e1",), ("late",)])
    assert bronze.watermark(EVENTS) == make_wire_timestamp("10:00")


def test_full_extract_is_overwritten_and_has_no_watermark(bronze, land):
    first = [listing("l1", "12:00"), listing("l2", "12:00")]
    second = [listing("l3", "09:00")] * 2
    bronze.ingest(
        land(page(1, "listings_full", 1, first), page(2, "listings_full", 2, second))
    )
    assert_rows(bronze.read(LISTINGS_FULL).select("listing_id"), [("l3",)])
    assert bronze.watermark(LISTINGS_FULL) is None


@pytest.mark.parametrize(
    "step", ["users/version=1", "quarantine/version=1", "load_log/version=1"]
)
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    bronze, land, stop_before_publishing, tmp_path, step
):
    landing = land(
        page(1, "users", 1, [user("u1"), {}]),
        page(2, "listings", 1, [listing("l1", "10:00")]),
    )
    stop_before_publishing(step)
    with pytest.raises(InterruptedError):
        bronze.ingest(landing)
    assert bronze.ingest(landing) == [1]
    assert [
        df.count()
        for df in (bronze.read(USERS), bronze.read(LISTINGS), bronze.quarantine.read())
    ] == [1] * 3
    assert_rows(
        bronze.load_log().select("feed", "written", "table_rows"),
        [("users", 1, 1), ("listings", 1, 1)],
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert bronze.ingest(landing) == []
    bronze.load(landing.read(1), 1)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_concurrent_ingest_is_rejected(bronze, land):
    with bronze.exclusively(), pytest.raises(AlreadyRunningError):
        bronze.ingest(land(page(1, "users", 1, [user("u1")])))


def test_out_of_order_load_is_rejected(bronze, land):
    bronze.ingest(land(page(1, "users", 5, [])))
    with pytest.raises(OutOfOrderLoadError, match="Load 4"):
        bronze.ingest(land(page(2, "users", 4, [user("u1")])))


def test_append_history_is_idempotent(spark, bronze):
    events = make_df(
        spark, [event("e1", "10:00", 1), event("e2", "09:00", 2)], EVENTS.bronze_schema
    )
    for history in (events.filter("load_id = 1"), events, events):
        bronze.append_history(EVENTS, history)
    assert bronze.read(EVENTS).count() == 2
    assert bronze.position(EVENTS) == (2, make_wire_timestamp("10:00"))


def test_quarantine_preserves_raw_text_and_is_idempotent_per_page(spark, tmp_path):
    quarantine = Quarantine(spark, tmp_path)
    pages = [
        page(1, "events", 1, "<h1>oops</h1>"),
        page(2, "events", 1, [event("e1", "10:00"), {"colour": "red"}]),
    ]
    for batch in (pages[:1], pages, pages):
        quarantine.screen(make_df(spark, batch, PAGE_SCHEMA))
    invalid_page, invalid_item = quarantine.read().orderBy("page_id").collect()
    assert (invalid_page.item_no, invalid_page.reason, invalid_page.raw_text) == (
        0,
        "unreadable_body",
        "<h1>oops</h1>",
    )
    assert (invalid_item.item_no, json.loads(invalid_item.raw_text)) == (
        2,
        {"colour": "red"},
    )


def test_audit_polls_detects_broken_chains_cycles_and_missing_first_pages(spark):
    cursor_chains = {
        1: [
            ("b", None),
            (None, "a"),
            ("a", "b"),
            ("a", "ignored retry"),
            ("stray", "b"),
        ],
        2: [(None, "a"), ("b", None)],
        3: [(None, "a"), ("a", "b"), ("b", "a")],
        4: [("a", None)],
    }
    pages = [
        page(
            10 * poll_id + index,
            "events",
            1,
            [{}, {}],
            poll_id=poll_id,
            request_cursor=cursor,
            next_cursor=next_cursor,
        )
        for poll_id, chain in cursor_chains.items()
        for index, (cursor, next_cursor) in enumerate(chain)
    ]
    pages.append(page(99, "events", 1, "cut off", poll_id=2, request_cursor="a"))
    assert_rows(
        audit_polls(make_df(spark, pages, PAGE_SCHEMA)).drop("feed", "load_id"),
        [
            (1, 5, 3, 6, 1, True, None),
            (2, 3, 1, 2, 1, False, "a"),
            (3, 3, 3, 6, 0, False, "a"),
            (4, 1, 0, 0, 1, False, None),
        ],
    )


@pytest.mark.parametrize(
    "chain, complete",
    [
        ([(None, "a"), ("a", None)], True),
        ([(None, "a"), ("a", None), ("stray", "a")], True),
        ([(None, "a"), ("a", "a")], False),
        ([("a", None)], False),
    ],
)
def test_all_polls_complete_matches_full_cursor_traversal(spark, chain, complete):
    pages = [
        page(
            index,
            "events",
            1,
            [],
            poll_id=1,
            request_cursor=cursor,
            next_cursor=next_cursor,
        )
        for index, (cursor, next_cursor) in enumerate(chain)
    ]
    assert all_polls_complete(make_df(spark, pages, PAGE_SCHEMA)) == complete


def test_drift_report_uses_raw_json_types_and_tolerates_duplicate_keys(spark):
    bodies = [
        '{"items": [{"size": 1e999}, {"size": 1.10}, {"size": "Infinity"}, null, 7]}',
        '{"items": [{"twice": 1, "twice": 2}, {"size": true}]}',
        '{"items": [{"size": []}]} and more',
    ]
    pages = make_df(
        spark,
        [page(page_id, "events", 1, text) for page_id, text in enumerate(bodies, 1)],
        PAGE_SCHEMA,
    )
    type_counts = (
        drift_report(pages).filter("field = 'size'").select("json_type", "item_count")
    )
    assert_rows(type_counts, [("number", 2), ("string", 1), ("boolean", 1)])


def test_evaluate_lookbacks_uses_bounded_memory(memory_growth):
    def check_lookbacks(ids, row_count):
        record_exprs = [
            "'events' AS feed",
            "string(id DIV 2) AS record_id",
            "timestamp(NULL) AS version",
        ]
        deliveries = ids.selectExpr(
            *record_exprs, "timestamp_seconds(0) AS cursor", "id % 2 AS load_id"
        )
        record_count = row_count // 2
        expected = [
            ("events", 0, record_count, 0, 0),
            ("events", 1, record_count, 0, record_count),
        ]
        assert_rows(evaluate_lookbacks(deliveries, [0, 1]), expected)

    assert memory_growth(check_lookbacks) < 2
