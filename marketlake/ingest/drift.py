"""Schema drift reporting: the fields and JSON types observed in each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from marketlake.sources.feeds import FEEDS
from marketlake.sources.pages import parse_page_envelopes

JSON_OBJECT = "map<string,variant>"


def json_type_sql(variant: str) -> str:
    """Build a SQL expression for a variant's JSON type, reporting integers as `integer` rather than `number`."""
    return f"""CASE regexp_extract(schema_of_variant({variant}), '^[A-Z]+', 0)
        WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'DECIMAL' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'null'
    END"""


def drift_report(pages: DataFrame) -> DataFrame:
    """Report the item count, first and last load and `declared` flag per feed, top-level field and JSON type."""
    declared_cases = " ".join(
        f"WHEN '{feed.name}' THEN field IN {tuple(feed.fields)}" for feed in FEEDS
    )
    # Parse items from the body, because re-serializing them turns numbers like 1e999 into strings. Fall back to
    # the re-serialized items only if the body cannot be parsed as a variant, e.g. when an item has duplicate keys.
    body_items_sql = (
        "try_variant_get(try_parse_json(body), '$.items', 'array<variant>')"
    )
    items_sql = f"explode(coalesce({body_items_sql}, transform(items, item -> try_parse_json(item)))) AS item"
    fields_sql = f"explode(try_cast(item AS {JSON_OBJECT})) AS (field, value)"
    return (
        parse_page_envelopes(pages)
        .filter("items IS NOT NULL")
        .selectExpr("feed", "load_id", items_sql)
        .selectExpr("feed", "load_id", fields_sql)
        .groupBy(
            "feed",
            "field",
            expr(
                f"replace({json_type_sql('value')}, 'integer', 'number') AS json_type"
            ),
        )
        .agg(
            count("*").alias("item_count"),
            F.min("load_id").alias("first_load_id"),
            F.max("load_id").alias("last_load_id"),
        )
        .withColumn("declared", expr(f"CASE feed {declared_cases} ELSE false END"))
    )
