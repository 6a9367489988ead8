"""Temporal operators for change feeds: validity intervals, point-in-time state and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_trunc,
    expr,
    isnotnull,
    last,
    lit,
    sort_array,
    struct,
)

from marketlake.operators.joins import lookup_join
from marketlake.operators.latest import latest_by
from marketlake.session import union_all


def _successor_sql(
    source: str, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> str:
    key_list = ", ".join(keys)
    version = f"struct({', '.join([time_col, *columns])})"
    intraday_window = f"(PARTITION BY {key_list}, _day ORDER BY {time_col})"
    # Each day's first and last versions share one window partition per key; the rest stay partitioned by day.
    cross_day_window = f"(PARTITION BY {key_list}, if(_before IS NULL OR _after IS NULL, NULL, _day) ORDER BY {time_col})"
    return f"""
        SELECT * EXCEPT (_day, _before, _after), coalesce(_after, lead({version}) OVER {cross_day_window}) AS successor
        FROM (
            SELECT *, lag({time_col}) OVER {intraday_window} AS _before, lead({version}) OVER {intraday_window} AS _after
            FROM (SELECT *, to_date({time_col}) AS _day FROM {source})
        )
    """


def with_successor(
    versions: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add `successor`, a struct of `time_col` and `columns` from the key's next version, or null for the last one.

    Versions must be unique per key and `time_col`. They are first linked within each day, and then only each
    day's first and last versions are linked across days, so no task processes the full history of a hot key.
    """
    return versions.sparkSession.sql(
        _successor_sql("{versions}", keys, time_col, columns), versions=versions
    )


def validity_intervals_sql(source: str, keys: Sequence[str], time_col: str) -> str:
    """Return the SQL equivalent of `validity_intervals`, for use in catalog views."""
    subquery = _successor_sql(source, keys, time_col, ())
    return f"SELECT * EXCEPT (successor), {time_col} AS valid_from, successor.{time_col} AS valid_to FROM ({subquery})"


def validity_intervals(
    versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add `valid_from` and `valid_to`. Each version is valid until the next one; the last has a null `valid_to`."""
    return versions.sparkSession.sql(
        validity_intervals_sql("{versions}", keys, time_col), versions=versions
    )


def state_as_of(
    feed: DataFrame, keys: Sequence[str], order_by: Sequence[str], as_of: Column
) -> DataFrame:
    """Return each key's latest row at or before `as_of`. `order_by` is the time column followed by any tiebreakers."""
    return latest_by(feed.filter(col(order_by[0]) <= as_of), keys, order_by)


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    max_array_size: int = 64,
) -> DataFrame:
    """Left-join each fact to the latest version of its key at or before `fact_time`.

    Versions must be unique per key and `version_time`. Histories of up to `max_array_size` versions are collected
    into one array per key, allowing a skew-tolerant lookup join. Longer histories are matched by
    `_match_long_histories`, which is also exact. Checking for long histories eagerly runs a job.
    """
    payload = [
        version_time,
        *(column for column in versions.columns if column not in (key, version_time)),
    ]
    version_structs = versions.filter(isnotnull(key)).select(
        key, struct(*payload).alias("_version")
    )
    long_history_keys = (
        version_structs.groupBy(key)
        .count()
        .filter(col("count") > max_array_size)
        .select(key)
    )
    all_short = long_history_keys.isEmpty()

    short_history = (
        version_structs
        if all_short
        else lookup_join(version_structs, long_history_keys, [key], "left_anti")
    )
    histories = short_history.groupBy(key).agg(
        sort_array(collect_list("_version")).alias("_history")
    )
    as_of_sql = f"try_element_at(filter(_history, version -> version.{version_time} <= {fact_time}), -1)"
    matched = lookup_join(facts, histories, [key]).select(
        *facts.columns, expr(as_of_sql).alias("_match")
    )
    if not all_short:
        lookups = lookup_join(
            facts.select(key, fact_time), long_history_keys, [key], "left_semi"
        ).distinct()
        long_history = lookup_join(
            version_structs, long_history_keys, [key], "left_semi"
        )
        long_history = long_history.withColumn(
            fact_time, col(f"_version.{version_time}")
        )
        matched = lookup_join(
            matched,
            _match_long_histories(lookups, long_history, key, fact_time),
            [key, fact_time],
        )
        matched = matched.withColumn("_match", coalesce("_match", "_version"))
    return matched.select(*facts.columns, "_match.*")


def _match_long_histories(
    lookups: DataFrame, history: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the `_version` in effect for each distinct key and timestamp by forward-filling within hourly buckets.

    Each bucket is seeded with a null-timestamp row containing the latest version from earlier hours.
    """
    timeline = union_all([history, lookups.withColumn("_asked", lit(True))]).filter(
        col(time_col).isNotNull()
    )
    timeline = timeline.withColumn("_hour", date_trunc("hour", time_col))
    last_version = last("_version", ignorenulls=True)
    prior_hours_window = (
        Window.partitionBy(key)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        timeline.groupBy(key, "_hour")
        .agg(F.max("_version").alias("_version"))
        .withColumn("_version", last_version.over(prior_hours_window))
    )
    hour_window = (
        Window.partitionBy(key, "_hour")
        .orderBy(time_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([timeline, seed_rows])
        .withColumn("_version", last_version.over(hour_window))
        .filter("_asked")
        .select(key, time_col, "_version")
    )
