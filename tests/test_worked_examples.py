"""Edge case tests for the reports, with hand-calculated expected rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from marketlake.catalogue import discover_queries
from marketlake.functions.times import utc, format_wire_datetime
from tests.comparing import assert_rows
from tests.made_up import (
    at,
    event,
    listing,
    page,
    sale,
    user,
    make_wire_timestamp,
    write_tables,
)

HOUR = 3600


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on tables containing only the given rows."""
    return lambda name, *query_args, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables), *query_args
    )


def september_datetime(
    day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Return a datetime in September 2026. September 7 is a Monday."""
    return datetime(2026, 9, day, hour, minute, second)


def version(listing_id: str, updated_at: datetime, load_id: int = 1, **fields) -> dict:
    return listing(
        listing_id,
        "00:00",
        load_id,
        updated_at=format_wire_datetime(updated_at),
        **fields,
    )


def make_event_at(
    event_id: str, occurred_at: datetime, load_id: int = 1, **fields
) -> dict:
    return event(
        event_id,
        "00:00",
        load_id,
        occurred_at=format_wire_datetime(occurred_at),
        **fields,
    )


def runs(*start_times: datetime) -> list[dict]:
    return [
        {"load_id": load_id, "started_at": utc(start)}
        for load_id, start in enumerate(start_times, 1)
    ]


def extract(extract_time: str, *listings: dict) -> list[dict]:
    return [
        row | {"extracted_at": utc(make_wire_timestamp(extract_time))}
        for row in listings
    ]


def test_transitions_use_corrected_versions_and_keep_equal_and_null_statuses(report):
    feed = [
        listing("a", "10:00"),
        listing("a", "10:30"),
        listing("a", "12:00"),
        listing("alone", "10:00"),
    ]
    feed += [
        listing("b", "10:00"),
        listing("b", "11:00", status="sold"),
        listing("b", "11:00", 2, status=None),
    ]
    expected = [("active", "active", 2, 1, 1.0), ("active", None, 1, 1, 1.0)]
    assert_rows(report("listing_status_transitions", listing_feed=feed), expected)


def test_price_cut_requires_strictly_lower_price_than_previous_version(report):
    prices = {
        "many": [8.0, 7.0, 6.0, 5.0, 4.0],
        "gap": [8.0, None, 2.0, 2.0],
        "free": [0.0, 5.0],
    }
    feed = [
        listing(
            listing_id,
            f"1{hour}:00",
            price_eur=price,
            status="sold" if price == 5 else "active",
        )
        for listing_id in prices
        for hour, price in enumerate(prices[listing_id])
    ]
    expected = [("Cycling", 3, 1, 0, 0.0, 0.5), ("Cycling", 0, 2, 1, 50.0, 0.25)]
    assert_rows(report("price_cut_effect", listing_feed=feed), expected)


def test_inventory_uses_end_of_day_state_and_forward_fills_gaps(report):
    feed = [
        version("a", september_datetime(1, 23, 59, 59)),
        version("a", september_datetime(3), category="Toys", price_eur=None),
    ]
    feed += [
        version("a", september_datetime(4), status="sold"),
        version("brief", september_datetime(2, 8)),
        version("brief", september_datetime(2, 9), status=None),
    ]
    expected = [
        (september_datetime(1).date(), "Cycling", 1, 10),
        (september_datetime(2).date(), "Cycling", 1, 10),
        (september_datetime(3).date(), "Toys", 1, None),
    ]
    assert_rows(report("daily_active_inventory", listing_feed=feed), expected)


def test_survival_counts_whole_days_and_censors_open_listings_at_feed_end(report):
    feed = [
        version("just in", september_datetime(2, 8, 59, 59), status="sold"),
        version("removed", september_datetime(1), status="removed"),
    ]
    feed += [
        version("a day", september_datetime(2, 9), status="sold"),
        version("open", september_datetime(1, 9)),
    ]
    feed += [version("other", september_datetime(4, 9), category=None)]
    expected = [
        ("Cycling", 0, 4, 1, 0.75),
        ("Cycling", 1, 2, 1, 0.375),
        ("Cycling", 3, 1, 0, 0.375),
    ]
    expected.append((None, 3, 1, 0, 1))
    survival_df = report("time_to_sell_survival", listing_feed=feed)
    assert_rows(
        survival_df.selectExpr("* EXCEPT (unsold_share)", "round(unsold_share, 9)"),
        expected,
    )


def test_created_object_counts_include_midnight_boundary(report):
    listings = [
        listing("midnight", "10:00", placed="00:00"),
        listing("moved", "10:00", placed="00:00"),
    ]
    listings += [listing("moved", "11:00", placed="00:01")]
    counts_df = report(
        "objects_created_by", listing_feed=listings, user_feed=[user("u1")] * 2
    )
    filtered_df = counts_df.filter("as_of BETWEEN '2026-08-31' AND '2026-09-02'")
    assert_rows(
        filtered_df,
        [
            (datetime(2026, 8, 31), 0, 0),
            (september_datetime(1), 1, 0),
            (september_datetime(2), 2, 1),
        ],
    )


def test_sessions_split_at_hour_boundary(report):
    feed = [
        event("a", "10:00", session_id="s2-2026090110"),
        event("b", "10:59", listing_id=None),
    ]
    feed += [
        event("c", "11:00", session_id="s2-2026090110"),
        event("nobody", "10:30", user_id=None),
    ]
    assert_rows(
        report("hourly_sessions", event_feed=feed),
        [
            ("u2", at("10:00"), "s2-2026090110", 2, 1, at("10:00"), at("10:59"), 1),
            ("u2", at("11:00"), "s2-2026090111", 1, 1, at("11:00"), at("11:00"), 1),
        ],
    )


def test_visits_split_only_when_inactivity_exceeds_30_minutes(report):
    after_timeout = september_datetime(1, 11, 45, 1)
    feed = [
        event("a", "10:45"),
        event("b", "11:15", event_type="bid"),
        make_event_at("c", after_timeout),
    ]
    expected = [
        ("u2", 1, at("10:45"), at("11:15"), 2, 1),
        ("u2", 2, after_timeout, after_timeout, 1, 0),
    ]
    assert_rows(report("browsing_visits", event_feed=feed), expected)


def test_engagement_matches_exact_event_types_and_allows_bid_before_listing(report):
    feed = [
        event("early", "07:30", event_type="bid"),
        event("odd", "10:00", event_type="VIEW", user_id="u3"),
    ]
    feed += [
        event("nobody", "10:00", user_id=None),
        event("orphan", "10:00", listing_id="l9"),
    ]
    result_df = report(
        "listing_engagement",
        listing_feed=[listing("l1", "10:00"), listing("l2", "10:00")],
        event_feed=feed,
    )
    assert_rows(
        result_df.drop("category", "status"),
        [("l1", 1, 0, 0, 1, 2, -1), ("l2", 0, 0, 0, 0, 0, None)],
    )


def test_user_counts_as_active_for_exact_rolling_window_length(report):
    feed = [
        make_event_at("a", september_datetime(1, 23)),
        make_event_at("b", september_datetime(1)),
        make_event_at("nobody", september_datetime(29), user_id=None),
    ]
    expected = [
        (september_datetime(day).date(), int(day == 1), int(day <= 7), int(day <= 28))
        for day in range(1, 30)
    ]
    assert_rows(report("rolling_active_users", event_feed=feed), expected)


def test_cohort_weeks_start_on_monday_and_include_inactive_users(report):
    feed = [
        make_event_at("sunday", september_datetime(6, 23, 59, 59)),
        make_event_at("monday", september_datetime(7)),
        make_event_at("again", september_datetime(8)),
    ]
    feed += [
        make_event_at("before", datetime(2026, 8, 30)),
        make_event_at("stranger", september_datetime(14), user_id="u9"),
    ]
    result_df = report(
        "cohort_retention", user_feed=[user("u1"), user("u2")], event_feed=feed
    )
    assert_rows(
        result_df,
        [(date(2026, 8, 31), 0, 2, 1, 50.0), (date(2026, 8, 31), 1, 2, 1, 50.0)],
    )


def test_top_sellers_breaks_ties_by_id_and_computes_share_over_all_sellers(report):
    sales = [sale(f"t{n}", "l1", "11:00", seller_id=f"u{n}") for n in range(1, 21)]
    sales += [
        sale("free", "l9", "11:00", amount_eur=0.0),
        sale("unpriced", "l1", "11:00", amount_eur=None),
    ]
    tables = {
        "transaction_feed": sales,
        "listing_feed": [listing("l1", "10:00")],
        "user_feed": [user("u1")],
    }
    ranked_sellers = enumerate(["u1", *(f"u1{digit}" for digit in range(9))], 1)
    expected = [
        ("Cycling", rank, seller, seller == "u1" or None, 10, 1, 5.0)
        for rank, seller in ranked_sellers
    ]
    expected.append((None, 1, "u1", True, 0, 1, None))
    assert_rows(report("top_sellers_per_category", **tables).drop("username"), expected)


def test_kyc_as_of_join_includes_verification_at_sale_time(report):
    users = [user("u1", "09:00", kyc_verified=False), user("u1", "11:00")]
    sales = [
        sale("t1", "l1", "08:59", amount_eur=None),
        sale("t2", "l1", "10:59"),
        sale("t3", "l1", "11:00"),
    ]
    expected = [(None, True, 1, None), (False, True, 1, 10), (True, True, 1, 10)]
    assert_rows(
        report("gmv_per_kyc_at_sale", user_feed=users, transaction_feed=sales), expected
    )


def test_initially_reported_gmv_includes_loads_through_6am_next_day(report):
    sales = [
        sale("kept", "l1", "10:00"),
        sale("moved", "l1", "10:00"),
        sale("late", "l1", "10:00", 2, amount_eur=3.0),
    ]
    sales.append(
        sale(
            "moved",
            "l1",
            "10:00",
            2,
            created_at=format_wire_datetime(september_datetime(2)),
        )
    )
    result_df = report(
        "gmv_restatement",
        transaction_feed=sales,
        load_runs=runs(september_datetime(2, 6), september_datetime(2, 6, 0, 1)),
    )
    assert_rows(
        result_df,
        [
            (september_datetime(1).date(), 2, 2, 20, 13, -7),
            (september_datetime(2).date(), 1, 1, 10, 10, 0),
        ],
    )


def test_reconciliation_expects_fee_only_above_50_and_reports_multiple_issues_per_sale(
    report,
):
    listings = [
        listing(listing_id, "10:00", status="sold", price_eur=50.0)
        for listing_id in ("l1", "lonely")
    ]
    sales = [
        sale("fine", "l1", "11:00", amount_eur=50.0),
        sale("all", "l2", "11:00", amount_eur=50.25),
    ]
    sales.append(sale("orphan", None, "11:00", amount_eur=None, fee_eur=None))
    assert_rows(
        report(
            "reconcile_sales",
            listing_feed=[*listings, listing("l2", "10:00")],
            transaction_feed=sales,
        ),
        [
            ("listing_not_sold", "all", None, None),
            ("amount_differs", "all", 10, 50.25),
            ("fee_differs", "all", Decimal("1.01"), 0),
            ("unknown_listing", "orphan", None, None),
            ("sold_without_sale", "lonely", None, None),
        ],
    )


def test_extract_is_reconciled_with_feed_as_of_extract_time(report):
    feed = [listing(listing_id, "10:00") for listing_id in ("same", "stale", "price")]
    feed += [
        listing("absent", "12:00"),
        listing("future", "12:01"),
        listing("sold", "10:00", status="sold"),
    ]
    extract_rows = [
        listing(listing_id, "10:00")
        for listing_id in ("same", "same", "future", "sold")
    ]
    extract_rows += [
        listing("stale", "09:00", price_eur=1.0),
        listing("price", "10:00", price_eur=None),
    ]
    result_df = report(
        "reconcile_extract_with_feed",
        listing_feed=feed,
        listing_extracts=extract("12:00", *extract_rows),
    )
    assert_rows(
        result_df.drop("extracted_at"),
        [
            ("absent", "missing_from_extract", None, at("12:00"), None, 10),
            ("future", "not_in_feed", at("10:00"), None, 10, None),
            ("sold", "not_active_in_feed", at("10:00"), at("10:00"), 10, 10),
            ("stale", "version_differs", at("09:00"), at("10:00"), 1, 10),
            ("price", "price_differs", at("10:00"), at("10:00"), None, 10),
        ],
    )


def test_detects_repeated_hard_deletes_of_same_listing(report):
    retained = listing("stays", "09:00")
    deleted = listing("goes", "09:00")
    extracts = extract("10:00", retained, deleted, deleted) + extract("11:00", retained)
    extracts += extract("12:00", retained, deleted | {"price_eur": 7.0}) + extract(
        "13:00", retained
    )
    assert_rows(
        report(
            "scd2_hard_deletes",
            listing_extracts=extracts,
            listing_feed=[listing("goes", "13:00", status="Sold")],
        ),
        [
            ("goes", at("11:00"), at("10:00"), 10, None, True),
            ("goes", at("13:00"), at("12:00"), 7, "Sold", False),
        ],
    )


def test_freshness_uses_only_earlier_loads_and_exclusive_thresholds(report):
    load_runs = runs(
        september_datetime(1),
        september_datetime(1, 12),
        september_datetime(1, 12, 0, 1),
        september_datetime(3),
        september_datetime(3, 0, 0, 1),
    )
    result_df = report(
        "freshness_history",
        listing_feed=[version("l1", september_datetime(1))],
        load_runs=load_runs,
    )
    ages = [None, 12 * HOUR, 12 * HOUR + 1, 48 * HOUR, 48 * HOUR + 1]
    expected = [
        ("listings", *freshness)
        for freshness in zip(
            range(1, 6), ages, ["error", "pass", "warn", "warn", "error"]
        )
    ]
    expected += [("events", load_id, None, "warn") for load_id in range(1, 6)]
    assert_rows(result_df.select("feed", "load_id", "age_seconds", "status"), expected)


def test_watermark_and_lookback_are_exclusive_and_watermark_never_decreases(report):
    feed = [event("a", "12:00")] * 2 + [
        event(event_time, event_time, 2) for event_time in ("06:00", "06:01", "11:00")
    ]
    expected = [
        (1, 2, 2, 2, datetime(2026, 8, 21), at("12:00")),
        (2, 3, 0, 2, at("12:00"), at("12:00")),
    ]
    assert_rows(report("incremental_load", event_feed=feed).drop("feed"), expected)


def test_lateness_is_measured_at_first_delivery(report):
    feed = [event("twice", "10:00")] * 2 + [
        event("again", "11:30"),
        event("again", "01:00", 2),
    ]
    feed += [event("on the mark", "11:30", 2), event("ahead", "12:00", 2)]
    result_df = report(
        "late_arrival_profile",
        event_feed=feed,
        load_runs=runs(at("11:00"), at("14:00")),
    )
    assert_rows(
        result_df,
        [("events", september_datetime(1).date(), 4, 1, 1, 1.5 * HOUR, 2.5 * HOUR)],
    )


def test_longer_lookback_misses_fewer_records_but_reads_more_duplicates(report):
    feed = [event("a", "12:00"), event("a", "12:00", 2), event("late", "11:00", 2)]
    result_df = report("lookback_tradeoff", (0, 1, 2), event_feed=feed)
    assert_rows(result_df.drop("feed"), [(0, 2, 1, 0), (1, 2, 1, 1), (2, 2, 0, 1)])


def test_schema_drift_includes_top_level_fields_of_invalid_items(report):
    # The records and the truncated body are synthetic test data.
    pages = [
        page(1, "users", 1, [{"city": None, "n": 1}]),
        page(2, "users", 2, '{"items": [{"n": true}'),
    ]
    pages.append(page(3, "users", 3, [{"n": 1.5}, {"n": {"deep": 1}, "City": []}]))
    assert_rows(
        report("schema_drift_report", feed_pages=pages).drop("feed"),
        [
            ("city", "null", 1, 1, 1, True),
            ("n", "number", 2, 1, 3, False),
            ("n", "object", 1, 3, 3, False),
            ("City", "array", 1, 3, 3, False),
        ],
    )
