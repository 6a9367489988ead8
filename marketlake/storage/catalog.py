"""Manage tables, views and statistics in the Spark catalog. All tables are external: the catalog owns no data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Set
from decimal import Decimal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DataType, DateType, StructType, TimestampType

from marketlake.functions.literals import sql_text
from marketlake.functions.times import to_micros
from marketlake.session import literal_frame
from marketlake.storage.paths import Location, StoragePath

STATISTICS_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, "
    "min_value decimal(20,2), max_value decimal(20,2), distinct_estimate bigint"
)


def ensure_namespace(spark: SparkSession, name: str, location: Location) -> str:
    """Create a namespace if it does not exist, and return its actual location."""
    if spark.catalog.databaseExists(name):
        return unquote(spark.catalog.getDatabase(name).locationUri)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_text(location)}")
    return str(location)


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    description: str,
    column_comments: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create or replace a view. If given, `column_comments` must cover every column of the query, in order."""
    clauses = [f"COMMENT {sql_text(description)}"]
    if column_comments:
        clauses.insert(
            0,
            f"({', '.join(f'{column} COMMENT {sql_text(comment)}' for column, comment in column_comments.items())})",
        )
    if properties:
        clauses.append(
            f"TBLPROPERTIES ({', '.join(' = '.join(map(sql_text, pair)) for pair in properties.items())})"
        )
    spark.sql(f"CREATE OR REPLACE VIEW {name} {' '.join(clauses)} AS {query}")


def register_table(
    spark: SparkSession,
    name: str,
    location: Location,
    schema: StructType,
    description: str,
    column_comments: Mapping[str, str] | None = None,
    partitioned: bool = False,
) -> None:
    """Register the Parquet files under `location` as an external table, unless it exists. No data is copied.

    If `partitioned` is set, the last column comes from the directory names. Spark discovers the partitions at read
    time, so the table's location can still be changed atomically.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema, column_comments or {})}) USING parquet "
        f"OPTIONS (recursiveFileLookup '{not partitioned}') "
        f"LOCATION {sql_text(location)} COMMENT {sql_text(description)}"
    )
    if partitioned and (comment := (column_comments or {}).get(schema.names[-1])):
        spark.sql(
            f"ALTER TABLE {name} ALTER COLUMN `{schema.names[-1]}` COMMENT {sql_text(comment)}"
        )


def set_table_location(
    spark: SparkSession,
    name: str,
    location: Location,
    schema: StructType,
    description: str,
    column_comments: Mapping[str, str] | None = None,
    partitioned: bool = False,
) -> None:
    """Point a table at a new location.

    The table stays available throughout, even when columns are appended. Any other change to its definition
    requires dropping and recreating it.
    """
    if _try_evolve_schema(spark, name, schema, description, column_comments or {}):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(location)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        register_table(
            spark, name, location, schema, description, column_comments, partitioned
        )


def sync_partitions(
    spark: SparkSession,
    name: str,
    location: Location,
    schema: StructType,
    description: str,
    partitioned_by: Mapping[str, str],
    partition_paths: Mapping[tuple[str, ...], str],
) -> None:
    """Sync a table's partitions to `partition_paths`, which is keyed by the values of the `partitioned_by` columns.

    New partitions are added atomically. If any must be removed, a new table replaces the old one, because adding
    and dropping partitions in separate steps would expose readers to duplicate or missing rows.
    """

    def add_partitions(table: str, partitions: Set[tuple[str, ...]]) -> None:
        clauses = []
        for values in sorted(partitions):
            spec = ", ".join(
                f"{column} = {sql_text(value)}"
                for column, value in zip(partitioned_by, values)
            )
            clauses.append(
                f"PARTITION ({spec}) LOCATION {sql_text(partition_paths[values])}"
            )
        if clauses:
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")

    if _try_evolve_schema(spark, name, schema, description, {}, list(partitioned_by)):
        specs = (
            row.partition.split("/")
            for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        )
        existing = {tuple(part.partition("=")[2] for part in spec) for spec in specs}
        if existing <= partition_paths.keys():
            add_partitions(name, partition_paths.keys() - existing)
            return
    staging_table = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE {staging_table} ({_columns_ddl(schema, {})}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(' '.join, partitioned_by.items()))}) "
        f"LOCATION {sql_text(location)} COMMENT {sql_text(description)}"
    )
    add_partitions(staging_table, partition_paths.keys())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def _try_evolve_schema(
    spark: SparkSession,
    name: str,
    schema: StructType,
    description: str,
    column_comments: Mapping[str, str],
    partitioned_by: list[str] | None = None,
) -> bool:
    """Append missing columns to an otherwise matching table, and return whether it has the expected definition."""
    if not spark.catalog.tableExists(name):
        return False
    metadata = _describe_table(spark, name)
    if metadata["type"] != "EXTERNAL":
        raise ValueError(
            f"{name} is taken by a view, or by a managed table whose data would be at risk"
        )
    num_data_cols = len(metadata["columns"]) - len(
        metadata.get("partition_columns", [])
    )
    actual = [
        tuple(row) for row in spark.sql(f"DESCRIBE {name}").collect()[:num_data_cols]
    ]
    expected = [
        (field.name, field.dataType.simpleString(), column_comments.get(field.name))
        for field in schema.fields[:num_data_cols]
    ]
    if (actual, metadata.get("comment"), metadata.get("partition_columns")) != (
        expected,
        description,
        partitioned_by,
    ):
        return False
    if new_fields := schema.fields[num_data_cols:]:
        spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(StructType(new_fields), column_comments)})"
        )
    return True


def register_segmented_table(
    spark: SparkSession,
    name: str,
    location: Location,
    schema: StructType,
    description: str,
    column_comments: Mapping[str, str],
) -> None:
    """Like `register_table`, but partitioned by `segment`. Use `sync_segments` to register each segment directory."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema, column_comments)}) USING parquet "
        "PARTITIONED BY (segment string COMMENT 'The stored folder that holds the row.') "
        f"LOCATION {sql_text(location)} COMMENT {sql_text(description)}"
    )


def sync_segments(
    spark: SparkSession, name: str, segments: Mapping[str, str], moving: str
) -> None:
    """Add missing segments as partitions, and update the location of the segment named by `moving`."""
    existing = {
        row.partition.removeprefix("segment=")
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if missing := sorted(segments.keys() - existing):
        clauses = (
            f"PARTITION (segment = {sql_text(segment)}) LOCATION {sql_text(segments[segment])}"
            for segment in missing
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")
    if moving in existing:
        location_sql = sql_text(segments[moving])
        spark.sql(
            f"ALTER TABLE {name} PARTITION (segment = {sql_text(moving)}) SET LOCATION {location_sql}"
        )


def table_location(spark: SparkSession, name: str) -> str:
    """Return a table's location from the catalog, or an empty string for a view or a nonexistent table."""
    location = spark.catalog.tableExists(name) and _describe_table(spark, name).get(
        "location"
    )
    return str(StoragePath(spark, location).absolute()) if location else ""


def analyze_table(spark: SparkSession, name: str) -> None:
    """Compute statistics on all columns for the cost-based optimizer."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def read_column_statistics(spark: SparkSession, name: str) -> DataFrame:
    """Return the statistics stored by `analyze_table`, one row per column.

    Dates and timestamps are reported as epoch seconds, and booleans as 0 or 1.
    """
    row_count = _describe_table(spark, name)["statistics"]["num_rows"]
    rows = []
    for field in spark.table(name).schema:
        stats = dict(spark.sql(f"DESCRIBE EXTENDED {name} `{field.name}`").collect())
        min_value, max_value = (
            _parse_statistic(stats[bound], field.dataType) for bound in ("min", "max")
        )
        rows.append(
            (
                field.name,
                row_count,
                int(stats["num_nulls"]),
                min_value,
                max_value,
                int(stats["distinct_count"]),
            )
        )
    return literal_frame(spark, rows, STATISTICS_SCHEMA)


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


def _parse_statistic(text: str, data_type: DataType) -> Decimal | None:
    if text == "NULL":
        return None
    if isinstance(data_type, BooleanType):
        return Decimal(text == "true")
    if isinstance(data_type, DateType | TimestampType):
        return Decimal(to_micros(text.replace(" +", "+")) // 1_000_000)
    return round(Decimal(text), 2)


def _columns_ddl(schema: StructType, column_comments: Mapping[str, str]) -> str:
    definitions = []
    for field in schema:
        comment = (
            f" COMMENT {sql_text(column_comments[field.name])}"
            if field.name in column_comments
            else ""
        )
        definitions.append(f"`{field.name}` {field.dataType.simpleString()}{comment}")
    return ", ".join(definitions)
