"""Tests for bronze maintenance: keeping catalog tables current across loads, and compaction."""

from __future__ import annotations

import pytest

from marketlake.plans.register import register_bronze
from marketlake.sources.feeds import EVENTS
from tests.comparing import assert_rows, physical_plan
from tests.made_up import event, make_df, listing, page


def on(day: int, event_id: str, load_id: int = 1, **fields) -> dict:
    return event(
        event_id,
        "10:00",
        load_id,
        occurred_at=f"2026-09-0{day}T10:0{load_id}:00Z",
        **fields,
    )


def test_registered_tables_reflect_subsequent_loads(
    spark, warehouse, land, stop_before_publishing
):
    def read_catalog_table(table: str, *columns: str):
        return spark.table(warehouse.name("bronze", table)).select(*columns)

    assert {registration.status for registration in register_bronze(warehouse)} == {
        "registered"
    }
    assert read_catalog_table("events", "*").isEmpty()
    first_load = [
        page(1, "listings_full", 1, [listing("l1", "10:00")]),
        page(2, "events", 1, [on(1, "e1")]),
    ]
    warehouse.bronze.ingest(land(*first_load))
    assert_rows(read_catalog_table("events", "event_id"), [("e1",)])

    second_load = [
        page(3, "listings_full", 2, [listing("l2", "10:00")]),
        page(4, "events", 2, [on(2, "e2", device="tv")]),
    ]
    stop_before_publishing("quarantine/version=2")
    with pytest.raises(InterruptedError):
        warehouse.bronze.ingest(land(*second_load))
    assert_rows(read_catalog_table("listings_full", "listing_id"), [("l1",)])

    warehouse.bronze.ingest(land(*second_load))
    assert_rows(read_catalog_table("listings_full", "listing_id"), [("l2",)])
    assert_rows(
        read_catalog_table("events", "event_id", "device"), [("e1", None), ("e2", "tv")]
    )


def test_compaction_preserves_rows_and_rewrites_only_changed_partitions(
    spark, warehouse, land, stop_before_publishing
):
    bronze = warehouse.bronze
    table_name = warehouse.name("bronze", "events")
    history = [on(1, "a"), on(1, "a"), on(2, "b", 2), on(1, "late", 2), on(1, "a", 3)]
    bronze.append_history(
        EVENTS, make_df(spark, history, EVENTS.bronze_schema), folder_per_load=True
    )
    register_bronze(warehouse)
    expected = [(row["event_id"], row["load_id"]) for row in history]
    watermark = bronze.watermark(EVENTS)

    def assert_table_intact(file_count: int) -> None:
        for df in (bronze.read(EVENTS), spark.table(table_name)):
            assert_rows(df.select("event_id", "load_id"), expected)
            assert len(df.inputFiles()) == file_count

    small_files = bronze.read(EVENTS).inputFiles()
    assert {file.split("/")[-2] for file in small_files} == {
        "load=1",
        "load=2",
        "load=3",
    }
    stop_before_publishing("compacted/events/version=3")
    with pytest.raises(InterruptedError):
        bronze.compact()
    assert_table_intact(file_count=len(small_files))
    assert bronze.compact()["events"] == ["2026-09-01", "2026-09-02"]
    assert_table_intact(file_count=2)
    assert bronze.watermark(EVENTS) == watermark

    bronze.ingest(land(page(1, "events", 4, [on(2, "c", 4, device="tv")])))
    expected.append(("c", 4))
    assert_table_intact(file_count=3)
    second_day_df = bronze.table(EVENTS).read_date("2026-09-02")
    assert_rows(second_day_df.select("event_id"), [("b",), ("c",)])
    assert all("cursor_date=2026-09-02" in file for file in second_day_df.inputFiles())

    assert [bronze.compact()["events"] for _ in range(2)] == [["2026-09-02"], []]
    assert_table_intact(file_count=2)
    catalog_df = spark.sql(
        f"SELECT device FROM {table_name} WHERE cursor_date = '2026-09-02'"
    )
    assert "PartitionFilters: [isnotnull(cursor_date" in physical_plan(catalog_df)
    assert_rows(catalog_df, [(None,), ("tv",)])

    obsolete_dirs = [str(path).removeprefix("file:") for path in warehouse.obsolete()]
    assert any(
        path.endswith("version=3/cursor_date=2026-09-02") for path in obsolete_dirs
    )
    assert not any(
        path in file
        for path in obsolete_dirs
        for file in spark.table(table_name).inputFiles()
    )


def test_compaction_splits_large_partition_even_if_rows_are_identical(spark, warehouse):
    warehouse.bronze.append_history(
        EVENTS,
        make_df(spark, [on(1, "a")] * 800 + [on(2, "b")] * 9, EVENTS.bronze_schema),
    )
    warehouse.bronze.compact(rows_per_file=100)
    large_df, small_df = (
        warehouse.bronze.table(EVENTS).read_date(f"2026-09-0{day}") for day in (1, 2)
    )
    assert (large_df.count(), small_df.count(), len(small_df.inputFiles())) == (
        800,
        9,
        1,
    )
    assert len(large_df.inputFiles()) >= 4
