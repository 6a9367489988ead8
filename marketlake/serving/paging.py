"""Keyset (cursor-based) pagination.

Records are ordered by their feed's paging timestamp and their id. A cursor has the form `TIME|ID`, and an
`opaque` cursor is that string encoded as URL-safe Base64.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    translate,
)

from marketlake.functions.literals import sql_text
from marketlake.functions.times import format_wire_time, format_wire_datetime
from marketlake.operators.joins import lookup_join
from marketlake.operators.latest import latest_by
from marketlake.operators.ordering import with_global_row_number
from marketlake.session import union_all
from marketlake.sources.feeds import TIME, Feed
from marketlake.storage.paths import Location
from marketlake.storage.scratch import materialize
from marketlake.storage.versions import VersionedFolder

MAX_PAGE_SIZE = 500

# Maximum number of bronze rows whose ids are looked up in one iteration while filling a page.
_MAX_SCAN_ROWS = 16_000

Position = tuple[str, str]


def page_after(
    bronze_df: DataFrame,
    feed: Feed,
    cursor: str | None,
    size: int = MAX_PAGE_SIZE,
    opaque: bool = False,
) -> DataFrame:
    """Return the first `size` current records strictly after `cursor`, or from the start if it is None.

    Each row includes a 1-based `item_no` and the page's `has_more` and `next_cursor`. Raises `ValueError` if the
    cursor or size is invalid.
    """
    _require_page_size(size)
    time_col = feed.paging_column
    id_col = feed.id_column
    records_df = _fetch_next_records(
        bronze_df, feed, _parse_cursor(cursor, opaque), size + 1
    )
    head_df = (
        records_df.selectExpr(*feed.staged_columns)
        .drop("load_id")
        .orderBy(time_col, id_col)
        .limit(size + 1)
    )
    entry = struct(
        time_col,
        id_col,
        _cursor(feed, opaque).alias("cursor"),
        struct("*").alias("record"),
    )
    return (
        head_df.agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(
            f"posexplode(slice(entries.record, 1, {size})) AS (place, record)",
            f"size(entries) > {size} AS has_more",
            f"if(size(entries) > {size}, entries[{size - 1}].cursor, NULL) AS next_cursor",
        )
        .selectExpr("place + 1 AS item_no", "record.*", "has_more", "next_cursor")
    )


def _fetch_next_records(
    bronze_df: DataFrame, feed: Feed, position: Position, num_needed: int
) -> DataFrame:
    """Fetch at least `num_needed` current records directly after `position`, or all that remain.

    Avoids sorting or deduplicating the whole feed: each task returns its top N rows, and only the candidate ids
    are deduplicated. If too many candidates are duplicates or superseded by a correction, the scan continues.
    """
    sort_cols = [feed.paging_column, feed.id_column]
    batches = [bronze_df.limit(0)]
    batch_size = 2 * num_needed
    while num_needed > 0 and (
        candidates := bronze_df.filter(_is_after_position(feed, position))
        .select(*sort_cols)
        .orderBy(*sort_cols)
        .take(batch_size)
    ):
        batches.append(
            materialize(
                _filter_to_current(bronze_df, feed, position, candidates), "page"
            )
        )
        if len(candidates) < batch_size:
            break
        position = candidates[-1]
        num_needed = num_needed - batches[-1].count()
        batch_size = min(4 * batch_size, _MAX_SCAN_ROWS)
    return union_all(batches)


def _filter_to_current(
    bronze_df: DataFrame, feed: Feed, start: Position, candidates: Sequence[Position]
) -> DataFrame:
    """Return the candidate rows that are the latest record for their id.

    Full rows are read only within the candidates' time range. For the rest of the feed, only the id and recency
    columns are read.
    """
    end = candidates[-1]
    in_range = (
        col(feed.paging_column).between(start[0], end[0])
        & _is_after_position(feed, start)
        & ~_is_after_position(feed, end)
    )
    ids_sql = ", ".join(sorted({sql_text(record_id) for _, record_id in candidates}))
    versions_df = bronze_df.filter(f"{feed.id_column} IN ({ids_sql})").select(
        feed.id_column, *feed.recency
    )
    combined_df = union_all(
        [bronze_df.filter(in_range).withColumn("_is_whole", lit(True)), versions_df]
    )
    return (
        latest_by(combined_df, [feed.id_column], [*feed.recency, "_is_whole"])
        .filter("_is_whole")
        .drop("_is_whole")
    )


def _is_after_position(feed: Feed, position: Position) -> Column:
    time_col = col(feed.paging_column)
    id_col = col(feed.id_column)
    return (time_col > position[0]) | (
        (time_col == position[0]) & (id_col > position[1])
    )


def _parse_cursor(cursor: str | None, opaque: bool) -> Position:
    if cursor is None:
        return "", ""
    text = base64.b64decode(cursor, "-_", validate=True).decode() if opaque else cursor
    timestamp, separator, record_id = text.partition("|")
    if not separator:
        raise ValueError(f"{cursor!r} is no cursor; expected TIME|ID")
    return format_wire_datetime(timestamp), record_id


def paginate_records(
    records_df: DataFrame,
    feed: Feed,
    size: int = MAX_PAGE_SIZE,
    opaque: bool = False,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Split typed, deduplicated records into pages, one row per page.

    Each row has `page_no`, `items` in wire format, `next_cursor` and `has_more`. If `group_cols` is given, each
    group is paginated separately; those columns must not contain nulls.
    """
    _require_page_size(size)
    numbered_df = with_global_row_number(
        records_df, [*group_cols, feed.paging_column, feed.id_column]
    )
    span = struct(
        F.min("position").alias("first"), F.max("position").alias("last")
    ).alias("span")
    if group_cols:
        numbered_df = lookup_join(
            numbered_df,
            materialize(numbered_df.groupBy(*group_cols).agg(span), "spans"),
            group_cols,
        )
    else:
        numbered_df = numbered_df.withColumn("span", numbered_df.agg(span).scalar())

    item = struct(
        *(
            format_wire_time(name).alias(name) if kind == TIME else col(name)
            for name, kind in feed.fields.items()
        )
    )
    entry = struct(
        "position", _cursor(feed, opaque).alias("cursor"), item.alias("item")
    )
    pages_df = numbered_df.groupBy(
        *group_cols, expr(f"(position - span.first) div {size} + 1 AS page_no")
    ).agg(
        sort_array(collect_list(entry)).alias("entries"),
        expr("bool_and(position < span.last) AS has_more"),
    )
    next_cursor = "if(has_more, element_at(entries, -1).cursor, NULL) AS next_cursor"
    return pages_df.selectExpr(
        *group_cols, "page_no", "entries.item AS items", next_cursor, "has_more"
    )


class PageExport(VersionedFolder):
    """A feed exported as JSON Lines, with one page envelope per line and `page_no` as the first field."""

    def __init__(self, spark: SparkSession, location: Location, feed: Feed):
        super().__init__(spark, location)
        self.feed = feed

    def export(self, records_df: DataFrame, size: int = MAX_PAGE_SIZE) -> None:
        """Write all records as a new export, replacing the previous one."""
        pages_df = paginate_records(records_df, self.feed, size)
        self.publish(
            write=lambda staging_dir: pages_df.write.json(
                str(staging_dir), ignoreNullFields=False
            )
        )

    def read(self) -> DataFrame:
        """Read the pages of the latest export."""
        schema = f"page_no bigint, items array<struct<{self.feed.record_schema}>>, next_cursor string, has_more boolean"
        return self.spark.read.json(str(self.path(self.latest())), schema)


def _cursor(feed: Feed, opaque: bool) -> Column:
    text = concat(format_wire_time(feed.paging_column), lit("|"), feed.id_column)
    return translate(F.base64(text.cast("binary")), "+/\r\n", "-_") if opaque else text


def _require_page_size(size: int) -> None:
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"A page holds 1 to {MAX_PAGE_SIZE} records, not {size}")
