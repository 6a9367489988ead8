"""Parse API responses into records and tag invalid records with a rejection reason.

A page is parsed in two steps: first the envelope, leaving its items as JSON strings, then each item with its
feed's schema. A malformed record therefore cannot fail the whole page, and its text is available for quarantine.
Spark re-serializes that text, so `1.10` becomes `1.1`; the landed page retains the original.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from marketlake.functions.money import AMOUNT_TYPE
from marketlake.functions.times import parse_wire_time
from marketlake.sources.feeds import FEEDS, MONEY, TIME, Feed

# `load_id` and `feed` are the landing zone's partition columns, which Spark places last.
PAGE_SCHEMA = (
    "page_id bigint, poll_id bigint, request_cursor string, fetched_at timestamp, body string, "
    "load_id bigint, feed string"
)
ENVELOPE_SCHEMA = "items array<string>, next_cursor string"
FAULT_SCHEMA = "page_id bigint, item_no int, feed string, load_id bigint, reason string, raw_text string"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}


def parse_page_envelopes(pages_df: DataFrame) -> DataFrame:
    """Add `items` and `next_cursor`. `items` is null unless the body is a single JSON object with an items array.

    Spark's parser ignores anything after the first JSON value. Parsing the body inside a wrapper makes
    trailing text a syntax error.
    """
    wrapped_body = concat(lit('{"bodies":['), "body", lit('],"closed":true}'))
    schema = (
        f"bodies array<struct<{ENVELOPE_SCHEMA}>>, closed boolean, _unparsed string"
    )
    is_well_formed = (
        "wrapper._unparsed IS NULL AND wrapper.closed AND size(wrapper.bodies) = 1"
    )
    return _evaluate_once(
        pages_df, wrapper=from_json(wrapped_body, schema, _STRICT_JSON)
    ).selectExpr(
        "* EXCEPT (wrapper)",
        f"if({is_well_formed}, wrapper.bodies[0].items, NULL) AS items",
        f"if({is_well_formed}, wrapper.bodies[0].next_cursor, NULL) AS next_cursor",
    )


def explode_items(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per item, with its `raw_text` and a 1-based `item_no`.

    An unparseable page produces a single row with `item_no` 0.
    """
    return (
        parse_page_envelopes(pages_df)
        .selectExpr(
            "page_id",
            "feed",
            "load_id",
            "items IS NOT NULL AS readable",
            "posexplode(coalesce(items, array(body))) AS (position, raw_text)",
        )
        .selectExpr(
            "page_id",
            "if(readable, position + 1, 0) AS item_no",
            "feed",
            "load_id",
            "raw_text",
        )
    )


def parse_item(feed: Feed) -> Column:
    """Parse an item's `raw_text` into a struct of the feed's fields, ignoring undeclared fields."""
    return from_json(
        "raw_text", f"{feed.record_schema}, _unparsed string", _STRICT_JSON
    )


def parse_records(pages_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse and validate the items of several feeds in a single pass.

    The result has the columns of `explode_items`, a struct named after each feed (null in the rows of other
    feeds), `record_id`, `cursor`, and a rejection `reason`, which is null for valid rows. `is_retyped` is true
    if a declared field has a type mismatch; that field is null in the struct.
    """
    items_df = explode_items(
        pages_df.filter(col("feed").isin([feed.name for feed in feeds]))
    )
    record_cols = {
        feed.name: when(expr(f"item_no > 0 AND feed = '{feed.name}'"), parse_item(feed))
        for feed in feeds
    }
    record_id = coalesce(*(f"{feed.name}.{feed.id_column}" for feed in feeds))
    cursor = coalesce(*(f"{feed.name}.{feed.cursor_column}" for feed in feeds))
    corrupt_record = coalesce(*(f"{feed.name}._unparsed" for feed in feeds))
    reason = (
        when(
            expr("item_no = 0"),
            expr("if(raw_text IS NULL, 'no_body', 'unreadable_body')"),
        )
        .when(record_id.isNull(), "missing_id")
        .when(cursor.isNull(), "missing_cursor")
        .when(parse_wire_time(cursor).isNull(), "bad_cursor")
    )
    return _evaluate_once(items_df, **record_cols).withColumns(
        {
            "record_id": record_id,
            "cursor": cursor,
            "reason": reason,
            "is_retyped": corrupt_record.isNotNull(),
        }
    )


def drop_valid_raw_text(records_df: DataFrame) -> DataFrame:
    """Shrink the output of `parse_records` by nulling `raw_text` on valid rows; only quarantined rows need it."""
    return records_df.withColumn("raw_text", expr("if(reason IS NULL, NULL, raw_text)"))


def get_valid_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid rows from the output of `parse_records`."""
    return records_df.filter(f"feed = '{feed.name}' AND reason IS NULL")


def get_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return the invalid rows from the output of `parse_records`, with schema `FAULT_SCHEMA`."""
    return records_df.filter("reason IS NOT NULL").select(
        "page_id", "item_no", "feed", "load_id", "reason", "raw_text"
    )


def typed_fields(feed: Feed, struct_col: str) -> list[Column]:
    """Return the fields of `struct_col` cast to their staged types. Invalid timestamps become null."""
    columns = []
    for name, kind in feed.fields.items():
        value = col(f"{struct_col}.{name}")
        if kind == TIME:
            value = parse_wire_time(value)
        elif kind == MONEY:
            value = value.cast(AMOUNT_TYPE)
        columns.append(value.alias(name))
    return columns


def _evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that downstream filters reuse them instead of re-parsing."""
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
