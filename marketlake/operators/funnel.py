"""Funnel analysis over an ordered sequence of steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketlake.operators.joins import lookup_join
from marketlake.session import union_all
from marketlake.storage.scratch import materialize


def ordered_funnel(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    time_col: str,
    steps: Sequence[str],
) -> DataFrame:
    """Return one row per key and funnel step reached, with `reached_at`. Events with a null key are dropped.

    A step is reached by its earliest event at or after the time the previous step was reached. Each step uses
    a join and a `min` aggregation, so a key's events are never collected in a single task.
    """
    funnel_events = (
        df.select(*keys, step_col, time_col)
        .dropna()
        .filter(col(step_col).isin(list(steps)))
    )
    # Only the earliest event is needed for the first step, and only distinct timestamps for later steps.
    time_key = when(col(step_col) != steps[0], col(time_col)).alias("_moment")
    deduped = (
        funnel_events.groupBy(*keys, step_col, time_key)
        .agg(F.min(time_col).alias("reached_at"))
        .drop("_moment")
    )
    step_events = materialize(deduped, "funnel")

    stages = [step_events.filter(col(step_col) == steps[0])]
    for step in steps[1:]:
        previous_stage = stages[-1].selectExpr(*keys, "reached_at AS _ready_at")
        candidates = lookup_join(
            step_events.filter(col(step_col) == step), previous_stage, keys, "inner"
        )
        eligible = candidates.filter("reached_at >= _ready_at")
        reached = eligible.groupBy(*keys, step_col).agg(
            F.min("reached_at").alias("reached_at")
        )
        stages.append(reached if step == steps[-1] else materialize(reached, "funnel"))
    return union_all(stages)
