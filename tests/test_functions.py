from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from marketlake.functions.identifiers import sale_id, session_key
from marketlake.functions.money import platform_fee
from marketlake.functions.times import (
    from_micros,
    parse_wire_time,
    to_micros,
    utc,
    week_start,
    whole_hours,
    format_wire_datetime,
)
from marketlake.session import configure, literal_frame
from tests.comparing import assert_rows


def assert_maps(spark, function, cases: dict):
    input_df = literal_frame(spark, [(text,) for text in cases], "text string")
    assert_rows(input_df.select("text", function(col("text"))), cases.items())


def test_parse_wire_time_accepts_only_valid_timestamps_in_exact_format(spark):
    rejected = [
        None,
        "",
        "2026-02-29T00:00:00Z",
        "2026-09-01T24:00:00Z",
        "2026-09-01T10:00:60Z",
        "2026-09-01 10:00:00Z",
        "2026-09-01T10:00:00",
        "2026-09-01T10:00:00+00:00",
        "2026-09-01T10:00:00.5Z",
        "2026-09-01T10:00:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    accepted = {"2028-02-29T23:59:59Z": datetime(2028, 2, 29, 23, 59, 59)}
    assert_maps(spark, parse_wire_time, dict.fromkeys(rejected) | accepted)


def test_timezone_offsets_are_converted_to_utc():
    assert (
        format_wire_datetime("2026-09-01T12:30:00.9+02:00")
        == format_wire_datetime("2026-09-01T10:30")
        == "2026-09-01T10:30:00Z"
    )
    assert from_micros(to_micros("2026-09-01T10:30:00.000001Z")) == utc(
        "2026-09-01T10:30:00.000001"
    )


def test_whole_hours_truncates_elapsed_time_toward_zero(spark):
    start = lit(utc("2026-09-01T10:59"))
    cases = {
        "2026-09-01 11:01": 0,
        "2026-09-01 11:59": 1,
        "2026-09-01 10:00": 0,
        "2026-09-01 09:00": -1,
        None: None,
    }
    assert_maps(spark, lambda end: whole_hours(start, end.cast("timestamp")), cases)


def test_weeks_start_on_monday(spark):
    assert_maps(
        spark,
        week_start,
        {"2026-09-06 23:59:59": date(2026, 8, 31), "2026-09-07": date(2026, 9, 7)},
    )


def test_platform_fee_applies_above_fifty_and_rounds_half_up(spark):
    cases = {
        "0": 0,
        "50.00": 0,
        "50.01": Decimal("1.00"),
        "50.25": Decimal("1.01"),
        None: None,
    }
    assert_maps(spark, lambda amount: platform_fee(amount.cast("decimal(10,2)")), cases)


def test_derived_identifiers(spark):
    assert_maps(spark, sale_id, {"l00000042": "t00000042", "": "t", None: None})
    event_time = lit(utc("2026-09-01T07:59:59"))
    assert_maps(
        spark,
        lambda user_id: session_key(user_id, event_time),
        {"u0000007": "s0000007-2026090107", None: None},
    )


def test_configure_enforces_required_settings_and_preserves_tuning(spark, settings):
    settings(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "9",
        }
    )
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"
