"""Tests for the storage footprint of an audited release."""

from __future__ import annotations

import pyarrow.parquet as pq

from marketlake.plans.register import register_bronze
from marketlake.plans.release import release
from marketlake.sources.feeds import INCREMENTAL_FEEDS
from marketlake.sources.raw import RawTables


def test_all_release_layers_use_zstd_compression(
    spark, warehouse, small_tables, tmp_path
):
    register_bronze(
        warehouse,
        {
            feed: RawTables(spark, small_tables).location(feed)
            for feed in INCREMENTAL_FEEDS
        },
    )
    assert release(warehouse).releasable
    for layer in ("silver", "gold", "quarantine"):
        footers = map(
            pq.read_metadata,
            (tmp_path / "warehouse/releases/version=1" / layer).rglob("*.parquet"),
        )
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
