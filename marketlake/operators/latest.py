"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def _rank_sql(
    keys: Sequence[str], order_by: Sequence[str], in_key_order: bool = False
) -> str:
    # Spark sorts on an 8-byte prefix of the first column. Zero-padded IDs share that prefix, but their hashes do not.
    key_list = ", ".join(keys)
    order_sql = ", ".join(f"{column} DESC" for column in order_by)
    partition_sql = key_list if in_key_order else f"xxhash64({key_list}), {key_list}"
    return f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql})"


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ranked by `order_by` descending.

    Spark also applies the rank limit before the shuffle, so even a hot key shuffles only one row per input
    partition. Rows that tie on `order_by` are treated as duplicates; if they can differ, append the differing
    columns to `order_by` as tiebreakers.
    """
    return (
        df.selectExpr("*", f"{_rank_sql(keys, order_by)} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def latest_by_sql(
    source: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    in_key_order: bool = False,
) -> str:
    """Return the SQL equivalent of `latest_by`, for use in catalog views.

    With `in_key_order`, rows are sorted by the keys themselves and no hash is added. The sort can be slower, but
    it clusters similar rows, so the shuffle data and any files written from it compress much better.
    """
    rank = _rank_sql(keys, order_by, in_key_order)
    return f"SELECT * EXCEPT (_rank) FROM (SELECT *, {rank} AS _rank FROM {source}) WHERE _rank = 1"


def latest_where(
    df: DataFrame, keys: Sequence[str], sequence_col: str, condition: Column
) -> DataFrame:
    """Compute `latest_by(df, keys, [sequence_col]).where(condition)` without deduplicating the whole table.

    The condition is applied first. A non-matching row still supersedes an earlier matching version, but detecting
    that only requires reading the keys of rows newer than the earliest matching row.
    """
    matching = df.filter(condition)
    latest_non_matching = (
        df.filter(
            ~condition.eqNullSafe(True)
            & (col(sequence_col) > matching.agg(F.min(sequence_col)).scalar())
        )
        .groupBy(*keys)
        .agg(F.max(sequence_col).alias("_rival"))
    )
    return (
        latest_by(matching, keys, [sequence_col])
        .join(latest_non_matching, list(keys), "left")
        .filter(f"_rival IS NULL OR _rival <= {sequence_col}")
        .select(*df.columns)
    )
