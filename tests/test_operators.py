"""Compare the generic operators with brute-force implementations on random data with key skew, nulls and ties."""

from __future__ import annotations

import itertools
import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, lit

from marketlake.operators.chains import reachable_nodes
from marketlake.operators.components import connected_components
from marketlake.operators.funnel import ordered_funnel
from marketlake.operators.grains import aggregate_grains
from marketlake.operators.joins import lookup_join, filter_by_keys
from marketlake.operators.latest import latest_by, latest_where
from marketlake.operators.levels import compute_daily_running_totals
from marketlake.operators.ordering import with_global_row_number
from marketlake.operators.quantiles import histogram_median
from marketlake.operators.temporal import as_of_join, validity_intervals
from marketlake.session import literal_frame
from tests.comparing import assert_rows, physical_plan


@pytest.fixture
def rng():
    return random.Random(11)


def skewed_key(rng) -> str:
    return "hot" if rng.random() < 0.4 else f"k{rng.randrange(25)}"


def clustered_time(rng) -> datetime:
    """Return a random timestamp, clustered around hour and day boundaries so that ties are common."""
    hours = rng.choice([0, 1, 24, 25, 48, 200])
    seconds = rng.choice([-1, 0, 1, rng.randrange(3600)])
    return datetime(2026, 9, 1) + timedelta(hours=hours, seconds=seconds)


def random_versions(rng) -> list[tuple]:
    version_keys = sorted({(skewed_key(rng), clustered_time(rng)) for _ in range(150)})
    return [(key, time, rng.choice([None, 1, 2, 3])) for key, time in version_keys]


def test_latest_by_preserves_entire_rows_including_nulls(spark):
    rows = [
        ("a", 1, 9, "stale"),
        ("a", 2, 1, "early copy"),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
        (None, 1, 1, "x"),
    ]
    df = literal_frame(
        spark, rows, "id string, changed int, load int, note string"
    ).repartition(3)
    assert_rows(
        latest_by(df, ["id"], ["changed", "load"]),
        [("a", 2, 2, None), (None, 1, 1, "x")],
    )


def test_latest_where_filters_after_deduplication(spark, rng):
    rows = [
        (skewed_key(rng), load_id, rng.choice([None, 0, 1])) for load_id in range(120)
    ]
    df = literal_frame(spark, rows + rows[:30], "id string, load int, value int")
    latest_rows = {row[0]: row for row in rows}.values()
    assert_rows(
        latest_where(df, ["id"], "load", col("value") == 1),
        [row for row in latest_rows if row[2] == 1],
    )


def test_lookup_join_matches_int_to_bigint_keys_and_keeps_unmatched_rows(spark):
    facts = literal_frame(spark, [(1,), (1,), (2,), (None,)], "id int")
    dimension = literal_frame(
        spark, [(1, "one"), (None, "nobody")], "id bigint, name string"
    )
    assert_rows(
        lookup_join(facts, dimension, ["id"]),
        [(1, "one"), (1, "one"), (2, None), (None, None)],
    )


def test_filter_by_keys_returns_only_matching_rows(spark, either_lookup):
    times = [datetime(2026, 10, 25, hour, 30, 0, 1) for hour in range(6)]
    df = literal_frame(spark, list(enumerate(times)), "id int, at timestamp")
    keys_df = literal_frame(
        spark, [(times[1],), (times[1],), (times[3],), (None,)], "at timestamp"
    )
    assert sorted(row.id for row in filter_by_keys(df, keys_df).collect()) == [1, 3]
    assert filter_by_keys(df, keys_df.limit(0)).isEmpty()


def test_validity_intervals_end_at_the_next_version(spark, rng):
    versions = random_versions(rng)
    expected = [
        (
            key,
            time,
            value,
            time,
            min((t for k, t, _ in versions if k == key and t > time), default=None),
        )
        for key, time, value in versions
    ]
    df = literal_frame(
        spark, versions, "id string, changed timestamp, value int"
    ).repartition(4)
    assert_rows(validity_intervals(df, ["id"], "changed"), expected)


@pytest.mark.parametrize("short_history", [1, 4, 1000])
def test_as_of_join_matches_the_version_valid_at_event_time(spark, rng, short_history):
    versions = random_versions(rng)
    facts = [
        (rng.choice([None, "unknown", *[skewed_key(rng)] * 8]), clustered_time(rng))
        for _ in range(400)
    ]
    expected = [("hot", None, None, None)]
    for key, time in facts:
        candidates = [
            (changed_at, value)
            for k, changed_at, value in versions
            if k == key and changed_at <= time
        ]
        expected.append((key, time, *(candidates[-1] if candidates else (None, None))))
    joined = as_of_join(
        literal_frame(spark, [*facts, ("hot", None)], "id string, happened timestamp"),
        literal_frame(spark, versions, "id string, changed timestamp, value int"),
        "id",
        "happened",
        "changed",
        short_history,
    )
    assert_rows(joined, expected)


def test_global_row_numbers_are_consecutive_across_range_partitions(
    spark, rng, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(skewed_key(rng), row_id) for row_id in range(500)]
    numbered = with_global_row_number(
        literal_frame(spark, rows, "crowd string, id int"), ["crowd", desc("id")]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert len(numbered.inputFiles()) > 4
    assert_rows(
        numbered, [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    )


def test_daily_running_totals_forward_fill_gaps_and_stop_at_end_date(spark):
    deltas = [
        ("a", 1, 2),
        ("a", 1, 1),
        ("a", 3, -3),
        (None, 4, 7),
        ("a", 9, 5),
        ("b", 8, 1),
    ]
    df = literal_frame(
        spark,
        [(k, date(2026, 9, d), n) for k, d, n in deltas],
        "id string, day date, stock int",
    )
    expected = [("a", 1, 3), ("a", 2, 3), ("a", 3, 0), ("a", 4, 0), (None, 4, 7)]
    running_totals = compute_daily_running_totals(
        df, ["id"], "day", ["stock"], lit(date(2026, 9, 4))
    )
    assert_rows(
        running_totals,
        [(key, date(2026, 9, day), stock) for key, day, stock in expected],
    )


def test_histogram_median_interpolates(spark, rng):
    histogram = [
        (skewed_key(rng), rng.choice([None, *range(-5, 20)]), rng.randrange(1, 4))
        for _ in range(100)
    ]
    histogram.append(("no values", None, 2))
    observed = {key: [] for key, _, _ in histogram}
    for key, value, count in histogram:
        observed[key] += [] if value is None else [value] * count
    medians = histogram_median(
        literal_frame(spark, histogram, "id string, value int, n int"),
        ["id"],
        "value",
        "n",
    )
    assert_rows(
        medians,
        [
            (key, statistics.median(values) if values else None)
            for key, values in observed.items()
        ],
    )


def test_ordered_funnel_matches_each_step_at_or_after_the_previous_step(spark, rng):
    steps = ["look", "ask", "bid", "buy"]
    events = [
        (skewed_key(rng), rng.choice([*steps, "other", None]), rng.randrange(6))
        for _ in range(400)
    ]
    expected = []
    for key in {event[0] for event in events}:
        reached_at = 0
        for step in steps:
            reached_at = min(
                (t for k, s, t in events if (k, s) == (key, step) and t >= reached_at),
                default=None,
            )
            if reached_at is None:
                break
            expected.append((key, step, reached_at))
    df = literal_frame(
        spark, [*events, (None, "look", 1)], "id string, step string, at int"
    )
    assert_rows(ordered_funnel(df, ["id"], "step", "at", steps), expected)


@pytest.mark.parametrize("length", [1, 4, 5, 300])
def test_reachable_nodes_handles_cycles_and_converging_paths(spark, rng, length):
    chain = rng.sample(range(1000), length)
    edges = dict(itertools.pairwise(chain))
    edges |= {
        2000: 2001,
        2001: 2002,
        2002: 2001,
        3000: chain[-1],
        4000: 4001,
        4001: 4000,
        5000: None,
    }
    start_nodes = [(chain[0],), (2000,)] if length > 1 else [(chain[0],)]
    reachable = reachable_nodes(
        literal_frame(spark, list(edges.items()), "node int, successor int"),
        literal_frame(spark, start_nodes, "node int"),
        longest=length,
    )
    assert_rows(
        reachable,
        [(node,) for node in chain + ([2000, 2001, 2002] if length > 1 else [])],
    )


@pytest.mark.parametrize("chunk_edges", [1, 25, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, rng, settings, chunk_edges
):
    settings(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(min(chunk_edges, 100))}
    )
    edges = list(
        itertools.pairwise(f"c{node_id}" for node_id in rng.sample(range(1000), 60))
    )
    edges += [("hub", f"spoke{node_id}") for node_id in range(60)]
    edges += [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(40)]
    edges += [("\U0001f642", "￮"), ("￮", "\U0001f642")]
    component_by_node: dict[str, set] = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    df = literal_frame(
        spark,
        [*edges, ("alone", "alone"), (None, "hub")],
        "seller string, buyer string",
    )
    components = connected_components(df, "seller", "buyer", chunk_edges)
    assert_rows(
        components,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


GRAINS = {"total": [], "sum": [], "a": ["a"], "b": ["b"], "both": ["b", "a"]}
AGGREGATES = {
    "users": "count(DISTINCT user)",
    "size": "count(*)",
    "middle": "median(a)",
    "bs": "count(DISTINCT b)",
}


@pytest.mark.parametrize("size", [0, 200])
@pytest.mark.parametrize(
    "names", [list(AGGREGATES), ["users", "size", "bs"], ["users"], ["size"]]
)
def test_aggregate_grains_equals_one_aggregation_per_grain(spark, rng, size, names):
    rows = [
        tuple(map(rng.choice, ([None, 1, 2], [None, "x"], [None, skewed_key(rng)])))
        for _ in range(size)
    ]
    expected = []
    for grain, group_cols in GRAINS.items():
        groups = {} if group_cols else {(None, None): []}
        for row in rows:
            groups.setdefault(
                (
                    row[0] if "a" in group_cols else None,
                    row[1] if "b" in group_cols else None,
                ),
                [],
            ).append(row)
        for key, group_rows in groups.items():
            a, b, users = (
                [row[index] for row in group_rows if row[index] is not None]
                for index in range(3)
            )
            median = statistics.median(a) if a else None
            measures = {
                "users": len(set(users)),
                "size": len(group_rows),
                "middle": median,
                "bs": len(set(b)),
            }
            expected.append((grain, *key, *map(measures.get, names)))
    df = literal_frame(spark, rows, "a int, b string, user string")
    assert_rows(
        aggregate_grains(df, GRAINS, {name: AGGREGATES[name] for name in names}),
        expected,
    )


def test_filter_by_keys_does_not_broadcast_unselective_keys(
    spark, settings, either_lookup, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.range(300_000).write.parquet(location := str(tmp_path / "rows"))
    matches = filter_by_keys(spark.read.parquet(location), spark.range(0, 400_000, 2))
    assert "Broadcast" not in physical_plan(matches)
    assert_rows(matches.selectExpr("count(*)", "max(id % 2)"), [(150_000, 0)])
