"""Single-pass aggregation at multiple named grains.

`_set` identifies a grain like a SQL grouping ID: it has one bit per dimension, with the first dimension as the
most significant bit. A bit is set when its dimension is excluded from the grouping.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, grouping_id, lit, when

from marketlake.operators.latest import latest_by
from marketlake.operators.sizing import repartition_by_input_size
from marketlake.session import union_all

_DISTINCT_COUNT = re.compile(r"count\(DISTINCT (\w+)\)", re.IGNORECASE)
_ROW_COUNT = re.compile(r"count\(\*\)|count_if\([^()]*\)", re.IGNORECASE)

# Number of salt buckets: rows with the same value and group are counted by up to this many tasks.
_NUM_LANES = 16


def aggregate_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate at each grain, returning `grain`, the dimensions in order of first use, and the named SQL aggregates.

    Unlike plain grouping sets, a grain without dimensions produces a row even if the input is empty.
    """
    dimensions = list(
        dict.fromkeys(name for grain in grains.values() for name in grain)
    )
    if not dimensions:
        return df.selectExpr(*_alias_aggregates(aggregates)).select(
            explode(lit(list(grains))).alias("grain"), "*"
        )

    names_by_set: dict[int, list[str]] = {}
    for name, grain in grains.items():
        names_by_set.setdefault(_grouping_id(grain, dimensions), []).append(name)
    sets = [list(grains[names[0]]) for names in names_by_set.values()]
    grouped = _aggregate_grouping_sets(df, sets, dimensions, aggregates)

    if [] in sets:
        empty_total = df.limit(0).selectExpr(
            *_alias_aggregates(aggregates), f"{_grouping_id([], dimensions)} AS _set"
        )
        candidates = union_all(
            [grouped.selectExpr("*", "true AS _has_rows"), empty_total]
        )
        grouped = latest_by(candidates, ["_set", *dimensions], ["_has_rows"])
    name_exprs = [
        when(expr(f"_set = {set_id}"), lit(names))
        for set_id, names in names_by_set.items()
    ]
    return grouped.select(
        explode(coalesce(*name_exprs)).alias("grain"), *dimensions, *aggregates
    )


def _aggregate_grouping_sets(
    df: DataFrame,
    sets: list[list[str]],
    dimensions: list[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    distinct_cols = {
        name: match[1]
        for name, sql in aggregates.items()
        if (match := _DISTINCT_COUNT.fullmatch(sql))
    }
    row_counts = {
        name: sql for name, sql in aggregates.items() if _ROW_COUNT.fullmatch(sql)
    }
    if (
        distinct_cols
        and len(sets) > 1
        and len(distinct_cols) + len(row_counts) == len(aggregates)
    ):
        return _count_grouping_sets(df, sets, dimensions, distinct_cols, row_counts)
    return df.groupingSets(sets, *dimensions).agg(
        *map(expr, _alias_aggregates(aggregates)), grouping_id().alias("_set")
    )


def _count_grouping_sets(
    df: DataFrame,
    sets: list[list[str]],
    dimensions: list[str],
    distinct_cols: Mapping[str, str],
    row_counts: Mapping[str, str],
) -> DataFrame:
    """Compute row counts and exact distinct counts for each grouping set.

    By default, Spark shuffles each counted value once per set. This shuffles only at the finest grain, which also
    pre-aggregates hot values. The result is partitioned by value, so each task can deduplicate its values at the
    coarser grains without another shuffle. Row counts are computed alongside the first distinct column.
    Both steps hold a task's values in memory, so their partition counts scale with the input size.
    """
    value_cols = [f"_value_{name}" for name in distinct_cols]
    value_exprs = [
        f"if(_column = {index}, {column}, NULL) AS _value_{name}"
        for index, (name, column) in enumerate(distinct_cols.items())
    ]
    counts = {"_rows": "count(*)", **row_counts}
    expanded = (
        df.selectExpr("*", f"spark_partition_id() % {_NUM_LANES} AS _lane")
        .selectExpr("*", f"explode(sequence(0, {len(distinct_cols) - 1})) AS _column")
        .selectExpr("*", *value_exprs)
    )
    group_cols = ["_column", *value_cols, *dimensions, "_lane"]
    finest_grain = (
        repartition_by_input_size(expanded, *group_cols)
        .groupBy(*group_cols)
        .agg(
            *(
                expr(f"if(_column = 0, {sql}, 0) AS {name}")
                for name, sql in counts.items()
            )
        )
    )
    set_ids = lit([_grouping_id(grouping_set, dimensions) for grouping_set in sets])
    masked = [
        expr(f"if(_set & {1 << bit} = 0, {name}, NULL) AS {name}")
        for bit, name in enumerate(dimensions[::-1])
    ]
    sums = [F.sum(name).alias(name) for name in counts]
    return (
        repartition_by_input_size(finest_grain, *value_cols)
        .withColumn("_set", explode(set_ids))
        .groupBy(*value_cols, "_set", *masked)
        .agg(*sums)
        .groupBy("_set", *dimensions)
        .agg(*sums, *(count(f"_value_{name}").alias(name) for name in distinct_cols))
    )


def _grouping_id(grouping_set: Sequence[str], dimensions: Sequence[str]) -> int:
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(dimensions))
        if name not in grouping_set
    )


def _alias_aggregates(aggregates: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in aggregates.items()]
