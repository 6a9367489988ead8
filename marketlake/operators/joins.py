"""Skew-tolerant joins for cases where neither side is known to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, lit
from pyspark.sql.types import DateType

from marketlake.operators.sizing import estimate_input_bytes

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Conservative estimate of a field's overhead in a broadcast hash table, in addition to its string length.
_BYTES_PER_FIELD = 64

# Maximum number of 64-bit cells in a Bloom filter, about 130 MB when broadcast. With ten million keys, the false
# positive rate is about 1%.
_BLOOM_CELLS = 1 << 21

# Broadcasts go through the driver. Above this key count, broadcast only if the table stores enough bytes per key
# that most of its rows cannot match.
_SMALL_KEY_SET_THRESHOLD = 100_000
_STORED_BYTES_PER_KEY = 1024


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can split hot keys, including null, across tasks.

    Spark only splits a skewed join if both sides are shuffled for that join. A dimension that was just grouped
    by its key is not reshuffled, so all rows for a hot key would end up in one task. Adding the key's hash to
    the join keys forces that shuffle and speeds up the sort. There is no broadcast hint: Spark broadcasts
    the dimension only if its size is below `spark.sql.autoBroadcastJoinThreshold`.
    """
    return (
        _with_key_hash(facts, keys)
        .join(_with_key_hash(dimension, keys), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` on all columns of `keys_df`. For small key sets, unmatched rows are not shuffled.

    Eagerly runs a job to collect statistics on `keys_df`. Its first column becomes a scan filter: an IN list for
    dates, so that a late-arriving row adds only one day to the scan, and a min/max range for other types. The
    distinct keys are broadcast if they fit in `MAX_BROADCAST_BYTES`. Otherwise a broadcast Bloom filter prunes
    `rows` before the join. Key sets that cover much of the table, as in a backfill, are joined directly without
    going through the driver.
    """
    field, keys_df = keys_df.schema[0], keys_df.dropna()
    is_date = isinstance(field.dataType, DateType)
    scan_values = (
        f"collect_set({field.name})"
        if is_date
        else f"array(min({field.name}), max({field.name}))"
    )
    row_bytes = " + ".join(
        f"{_BYTES_PER_FIELD} + octet_length(string({column}))"
        for column in keys_df.columns
    )
    # Both size terms are upper bounds on the bytes of the distinct keys; the key count is accurate to a few percent.
    num_keys = "approx_count_distinct(xxhash64(*))"
    size = f"least(sum({row_bytes}), 1.5 * max({row_bytes}) * {num_keys})"
    scan_values, size, num_keys = keys_df.selectExpr(
        f"CAST({scan_values} AS array<string>)", f"coalesce({size}, 0)", num_keys
    ).first()

    column = col(field.name)
    literals = [lit(value).cast(field.dataType) for value in scan_values]
    candidates = rows.filter(
        column.isin(literals) if is_date else column.between(*literals)
    )
    if (
        num_keys > _SMALL_KEY_SET_THRESHOLD
        and num_keys * _STORED_BYTES_PER_KEY > estimate_input_bytes(rows)
    ):
        matches = lookup_join(
            candidates, keys_df.distinct(), keys_df.columns, "left_semi"
        )
    elif size <= MAX_BROADCAST_BYTES:
        matches = candidates.join(
            broadcast(keys_df.distinct()), keys_df.columns, "left_semi"
        )
    else:
        matches = lookup_join(
            screen(candidates, keys_df),
            keys_df.distinct(),
            keys_df.columns,
            "left_semi",
        )
    return matches.select(*rows.columns)


def screen(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `rows` with a Bloom filter built from all columns of `keys_df`, without shuffling `rows`.

    Returns every match plus a few false positives. The filter has a bounded size; each key sets four bits of one cell.
    """
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_key_hash, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_exprs = [f"_key_hash & {_BLOOM_CELLS - 1} AS _cell", f"{bitmask} AS _bits"]
    cells = (
        _with_key_hash(keys_df, keys_df.columns)
        .selectExpr(*bloom_exprs)
        .groupBy("_cell")
        .agg(bit_or("_bits").alias("_set"))
    )
    probes = _with_key_hash(rows, keys_df.columns).selectExpr("*", *bloom_exprs)
    return (
        probes.join(broadcast(cells), "_cell")
        .filter("_bits & _set = _bits")
        .select(*rows.columns)
    )


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Cast to string so that equal keys of different integer widths have the same hash.
    return rows.selectExpr(
        "*",
        f"xxhash64({', '.join(f'CAST({key} AS string)' for key in keys)}) AS _key_hash",
    )
