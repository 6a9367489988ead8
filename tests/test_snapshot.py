from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from marketlake.operators.snapshot import RejectedExtractError, SnapshotTable
from marketlake.session import literal_frame
from tests.comparing import assert_rows, get_file_mtimes, collect_rows
from tests.made_up import at


@pytest.fixture
def history(spark, tmp_path):
    schema = StructType.fromDDL("id string, changed timestamp, price int")
    table = SnapshotTable(spark, tmp_path, schema, "id", "changed")
    apply(
        table, "11:00", ("a", "10:59", 100), ("a", "10:59", 100), ("c", "09:00", None)
    )
    return table


def apply(history, extract_time, *records, **options):
    rows = [
        (key, changed_at and at(changed_at), price)
        for key, changed_at, price in records
    ]
    history.apply(
        literal_frame(history.spark, rows, history.record), at(extract_time), **options
    )


def assert_intervals(history, *expected):
    intervals = [
        (key, price, at(start), end and at(end)) for key, price, start, end in expected
    ]
    assert_rows(
        history.read().select("id", "price", "valid_from", "valid_to"), intervals
    )


def test_updates_create_new_versions_and_missing_keys_are_closed(history):
    apply(
        history, "12:10", ("a", "11:01", 90), ("b", "12:00", 40), ("c", "09:00", None)
    )
    apply(history, "14:00", ("b", "12:00", 40))
    assert_intervals(
        history,
        ("a", 100, "10:59", "11:01"),
        ("a", 90, "11:01", "14:00"),
        ("b", 40, "12:00", None),
        ("c", None, "09:00", "14:00"),
    )


def test_ignores_equal_or_older_versions(history):
    apply(history, "12:00", ("a", "10:59", 1), ("c", "08:00", 2))
    assert_intervals(history, ("a", 100, "10:59", None), ("c", None, "09:00", None))


def test_reinserted_key_has_no_overlapping_intervals(history):
    apply(history, "12:00", ("c", "09:00", None))
    apply(history, "13:00", ("a", "10:59", 100), ("c", "09:00", None))
    apply(history, "14:00", ("a", "11:30", 80), ("c", "09:00", None))
    assert_intervals(
        history,
        ("a", 100, "10:59", "12:00"),
        ("a", 100, "12:00", "12:00"),
        ("a", 80, "12:00", None),
        ("c", None, "09:00", None),
    )


def test_missing_keys_can_be_left_open(history):
    apply(history, "12:00", ("b", "11:30", 5), close_missing=False)
    assert_intervals(
        history,
        ("a", 100, "10:59", None),
        ("b", 5, "11:30", None),
        ("c", None, "09:00", None),
    )


def test_reapplying_latest_extract_writes_nothing(history, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    apply(history, "11:00", ("a", "10:59", 100), ("c", "09:00", None))
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "clock, records, reason",
    [
        ("12:00", [], "empty"),
        (
            "12:00",
            [("a", "11:30", 1), ("a", "11:30", None)],
            "differing rows for the key a",
        ),
        (
            "12:00",
            [("a", "10:59", 100), ("a", "10:00", 100)],
            "differing rows for the key a",
        ),
        ("12:00", [(None, "11:30", 1)], "without a key"),
        ("12:00", [("b", None, 1)], "without a key or a time"),
        ("10:00", [("a", "09:30", 1)], "already reaches"),
    ],
)
def test_rejects_invalid_extract(history, clock, records, reason):
    rows_before = collect_rows(history.read())
    with pytest.raises(RejectedExtractError, match=reason):
        apply(history, clock, *records)
    assert_rows(history.read(), rows_before)


def test_interrupted_run_leaves_history_readable_and_can_be_retried(
    history, stop_before_publishing
):
    stop_before_publishing("")
    with pytest.raises(InterruptedError):
        apply(history, "12:00", ("a", "11:30", 90))
    assert_intervals(history, ("a", 100, "10:59", None), ("c", None, "09:00", None))
    apply(history, "12:00", ("a", "11:30", 90))
    assert_intervals(
        history,
        ("a", 100, "10:59", "11:30"),
        ("a", 90, "11:30", None),
        ("c", None, "09:00", "12:00"),
    )
