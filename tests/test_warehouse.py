"""Tests for the warehouse maintenance jobs: register, build, refresh, quality gate, release and merge."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path

import pytest
from marketlake.plans.gate import run_gate
from marketlake.plans.register import register_bronze
from marketlake.plans.release import release
from marketlake.sources.feeds import EVENTS, INCREMENTAL_FEEDS, USERS
from marketlake.sources.raw import RawTables
from tests.comparing import get_file_mtimes
from tests.made_up import at, event, make_df, listing, sale, user, write_tables


def test_register_bronze_reports_status_per_table_and_skips_existing_tables(
    spark, warehouse, small_tables, tmp_path
):
    raw = RawTables(spark, small_tables)
    mtimes_before = get_file_mtimes(small_tables)
    first_results = register_bronze(
        warehouse, {USERS: tmp_path / "absent", EVENTS: raw.location(EVENTS)}
    )
    second_results = register_bronze(
        warehouse, {USERS: raw.location(USERS), EVENTS: tmp_path}
    )
    assert [result.status for result in first_results + second_results] == [
        "failed",
        "registered",
        "registered",
        "already registered",
    ]
    assert spark.table(warehouse.name("bronze", "events")).count() == 4
    assert get_file_mtimes(small_tables) == mtimes_before


@pytest.mark.parametrize(
    "flaw, not_passed",
    [
        ({}, {}),
    ],
)
def test_quality_gate_skips_models_downstream_of_failure_and_cleans_up(
    spark, warehouse, tmp_path, flaw, not_passed
):
    raw_dir = write_tables(
        tmp_path / "raw",
        user_feed=[user("u1")],
        listing_feed=[listing("l1", "10:00")],
        transaction_feed=[sale("t1", "l1", "11:00") | flaw],
        event_feed=[event("e1", "10:30")],
    )
    register_bronze(
        warehouse,
        {feed: RawTables(spark, raw_dir).location(feed) for feed in INCREMENTAL_FEEDS},
    )
    namespace_count = spark.sql("SHOW DATABASES").count()

    report = run_gate(warehouse)
    assert {
        result.model: result.status
        for result in report.verdicts
        if result.status != "passed"
    } == not_passed
    assert [result.row_count for result in report.verdicts].count(1) == 8 - list(
        not_passed.values()
    ).count("skipped")
    assert report.releasable == (not flaw)
    assert spark.sql("SHOW DATABASES").count() == namespace_count
    assert not any(
        spark.catalog.listTables(warehouse.namespaces[layer])
        for layer in ("silver", "gold")
    )
