"""Schemas and reader for the text corpus tables, each stored as `NAME.parquet` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import configure

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Also configures the Spark session as a side effect."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )
