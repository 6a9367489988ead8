"""Test helpers for comparing Spark results with DuckDB results and hand-written expected values."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RAW_TABLES = (
    "user_feed",
    "listing_feed",
    "transaction_feed",
    "event_feed",
    "listing_extracts",
    "feed_pages",
    "load_runs",
)

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with naive UTC timestamps, regardless of the local time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(df: DataFrame, expected_rows) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = Counter(collect_rows(df))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Map every file under a directory to its modification time, to verify that nothing changed."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file()
    }


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def assert_matches_sql(df: DataFrame, data_dir: Path, query: str) -> None:
    """Assert that column names, types and rows match a DuckDB query. Only doubles are compared with a tolerance."""
    with connect_duckdb(data_dir) as connection:
        schema = connection.execute(f"DESCRIBE {query}").fetchall()
        expected = connection.execute(query).fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in schema
    ]

    double_mask = [dtype == "double" for _, dtype in df.dtypes]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            value for value, is_double in zip(row, double_mask) if not is_double
        ]
        return repr(exact_values), [
            value or 0 for value, is_double in zip(row, double_mask) if is_double
        ]

    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
