"""Check Spark query plans and their execution for the optimisations that large, skewed tables depend on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from marketlake.metrics.queries import gmv_per_category
from marketlake.models.gold import event_fact
from marketlake.models.lazy import Models
from marketlake.models.silver import STG_EVENTS
from marketlake.operators.latest import latest_by
from marketlake.operators.ordering import expand_ranges
from marketlake.operators.temporal import as_of_join, validity_intervals
from marketlake.quality.queries import gold_change_report
from marketlake.serving.queries import (
    changed_since,
    event_time_slice,
    keyset_page,
    listing_state_as_of,
)
from marketlake.sources.feeds import EVENTS
from tests.comparing import physical_plan
from tests.observing import observed

ROWS = 60_000


@pytest.fixture
def as_if_large(settings):
    """Lower the size thresholds so that Spark plans small tables as if they were large."""
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


def make_skewed_df(spark, hot_key_expr: str):
    """Build events one minute apart, using the SQL expression `hot_key_expr` as every third `listing_id`."""
    return spark.range(0, ROWS, 1, 24).selectExpr(
        "string(id) AS event_id",
        f"if(id % 3 = 0, {hot_key_expr}, string(id % 5000)) AS listing_id",
        "timestamp_seconds(1790000000 + 60 * id) AS occurred_at",
    )


def largest_task_share(df) -> float:
    partition_assignments = df.withColumn("task", spark_partition_id()).toPandas()
    assert len(partition_assignments) == ROWS
    return partition_assignments.task.value_counts().max() / ROWS


@pytest.mark.parametrize("hot", ["'7'", "NULL"])
def test_event_fact_spreads_skewed_join_key_across_partitions(spark, as_if_large, hot):
    columns = [
        "string(id % 5000) AS listing_id",
        "id AS category",
        "id AS brand",
        "id AS city",
    ]
    feed = spark.range(10_000).selectExpr(*columns)
    assert (
        largest_task_share(
            event_fact(
                make_skewed_df(spark, hot), latest_by(feed, ["listing_id"], ["city"])
            )
        )
        < 0.1
    )


def test_validity_intervals_spreads_skewed_key_across_partitions(spark, as_if_large):
    assert (
        largest_task_share(
            validity_intervals(
                make_skewed_df(spark, "'7'"), ["listing_id"], "occurred_at"
            )
        )
        < 0.1
    )


def test_as_of_join_handles_key_skew_on_both_sides(spark, as_if_large):
    facts = make_skewed_df(spark, "'7'")
    versions = facts.selectExpr(
        "listing_id", "occurred_at AS changed_at", "event_id AS version"
    )
    assert (
        largest_task_share(
            as_of_join(facts, versions, "listing_id", "occurred_at", "changed_at")
        )
        < 0.1
    )


def test_expand_ranges_spreads_large_range_across_partitions(spark, as_if_large):
    range_df = spark.range(1).selectExpr(
        "'u1' AS user_id", "1L AS front", f"{ROWS}L AS back"
    )
    assert largest_task_share(expand_ranges(range_df, "front", "back")) < 0.15


def test_keyset_page_pushes_down_time_bounds_and_key_filters(
    spark, sample_tables, tmp_path
):
    with observed(spark, tmp_path / "log") as metrics:
        keyset_page(spark, sample_tables, size=5).collect()
    full_row_scans = [
        scan
        for scan in metrics.scans("event_feed")
        if "session_id" in scan["ReadSchema"]
    ]
    assert full_row_scans and all(
        "LessThanOrEqual(occurred_at," in scan["PushedFilters"]
        for scan in full_row_scans
    )
    assert all(
        "GreaterThanOrEqual(occurred_at," in scan["PushedFilters"]
        for scan in full_row_scans
    )
    dedup_scans = [
        scan
        for scan in metrics.scans("event_feed")
        if "<event_id:string,load_id:bigint>" in scan["ReadSchema"]
    ]
    assert dedup_scans and all(
        "In(event_id" in scan["PushedFilters"] for scan in dedup_scans
    )


def test_change_report_scans_listing_feed_once(spark, small_tables, tmp_path):
    with observed(spark, tmp_path / "log") as metrics:
        gold_change_report(spark, small_tables).collect()
    assert len(metrics.scans("listing_feed")) == 1


@pytest.mark.parametrize(
    "model", ["listings_current", "stg_listings", "users", "transactions", "events"]
)
def test_partial_deduplication_runs_before_single_shuffle(spark, small_tables, model):
    after_shuffle, before_shuffle = physical_plan(
        Models.open(spark, small_tables).model(model)
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert re.search(r"WindowGroupLimit .* Final", after_shuffle)


@pytest.mark.parametrize(
    "query, pushed",
    [
        (changed_since, "GreaterThan(updated_at,2026-09-26T12:00:00Z)"),
        (listing_state_as_of, "LessThanOrEqual(updated_at,2026-09-20T12:00:00Z)"),
        (event_time_slice, "LessThanOrEqual(occurred_at,2026-09-27T12:00:00Z)"),
    ],
)
def test_time_predicates_are_pushed_down_to_parquet_scan(
    spark, small_tables, query, pushed
):
    assert pushed in physical_plan(query(spark, small_tables))


def test_unused_columns_are_pruned(spark, small_tables):
    scans = re.findall(
        r"FileScan parquet \[(.*?)]",
        physical_plan(gmv_per_category(spark, small_tables)),
    )
    assert sorted(re.sub(r"#\w+", "", columns) for columns in scans) == [
        "listing_id,category,updated_at,load_id",
        "transaction_id,listing_id,amount_eur,load_id",
    ]


def test_event_ordering_improves_shuffle_compression(spark, tmp_path):
    feed = spark.range(0, ROWS, 1, 2).selectExpr(
        "format_string('e%09d', id) AS event_id",
        "'view' AS event_type",
        "format_string('l%08d', id DIV 50) AS listing_id",
        "format_string('u%07d', id DIV 200) AS user_id",
        "format_string('s%07d', id DIV 200) AS session_id",
        "string(timestamp_seconds(1790000000 + id DIV 100)) AS occurred_at",
        "1L AS load_id",
    )

    def measure_shuffle_bytes(df, log_name: str) -> int:
        with observed(spark, tmp_path / log_name) as metrics:
            df.write.format("noop").mode("append").save()
        return metrics.shuffled_bytes

    hash_partitioned = latest_by(
        feed.selectExpr(*EVENTS.staged_columns), ["event_id"], EVENTS.recency
    )
    assert measure_shuffle_bytes(
        STG_EVENTS.over(feed), "model"
    ) < 0.75 * measure_shuffle_bytes(hash_partitioned, "hashed")
