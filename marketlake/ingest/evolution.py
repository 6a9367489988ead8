"""Columns for what the API sends beyond a feed's declaration.

- A new field becomes a column of the type that its values have.
- A nested object is flattened: `shipping.cost_eur` becomes `shipping__cost_eur`.
- A field that changes type, declared or not, gets a second column such as `price_eur__string`.

Columns are only ever added, so stored files are never rewritten and one scan reads them all. `widened` shows the
columns of one field as one again: whole numbers widen to doubles, and anything else to text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    from_json,
    map_filter,
    map_keys,
    row_number,
    size,
    to_json,
    when,
)

from marketlake.ingest.drift import JSON_OBJECT, json_type_sql
from marketlake.session import literal_frame
from marketlake.sources.feeds import FEEDS, Feed

OTHER_FIELDS = "other_fields"

_RESERVED_NAMES = {
    "load_id",
    "page_id",
    "item_no",
    "cursor_date",
    "segment",
    OTHER_FIELDS,
}

# The type of column that each kind of value gets, and the kinds that a declared column takes as they are.
_COLUMN_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "number": "double",
    "string": "string",
    "array": "array<string>",
    "object": "string",
}
_COMPATIBLE_JSON_TYPES = {"double": "'integer', 'number'", "boolean": "'boolean'"}


class StoredColumn(NamedTuple):
    """A column and the load that added it. It holds one `leaf`: a kind of value, a colon, and a JSON list of names."""

    name: str
    data_type: str
    leaf: str
    added_by_load: int | None = None

    @property
    def path(self) -> tuple[str, ...]:
        """The names that lead to the field."""
        return _parse_leaf_path(self.leaf)


@dataclass(frozen=True)
class InferenceLimits:
    """How far undeclared fields become columns. No value is lost to either bound.

    Objects below `depth` stay whole, as JSON text. Once a table has `max_columns` inferred columns, as it will if
    a feed uses data for field names, further fields go into the one map column `other_fields`.
    """

    depth: int = 3
    max_columns: int = 500

    def undeclared_values(self) -> Column:
        """For a row of `parse_records`, each leaf that its feed's columns cannot hold with its value as text."""
        fits = " ".join(
            f"WHEN '{feed.name}' THEN {_matches_declared_type_sql(feed)}"
            for feed in FEEDS
        )
        # An item that names a field twice is no variant, and is kept whole.
        item = f"nvl(try_cast(try_parse_json(raw_text) AS {JSON_OBJECT}), map('item', CAST(raw_text AS variant)))"
        leaves = f"""transform(filter(map_entries({item}), field -> NOT CASE feed {fits} END),
                               field -> struct(array(field.key) AS path, field.value AS value))"""
        children = f"map_entries(try_cast(leaf.value AS {JSON_OBJECT}))"
        child = "child -> struct(array_append(leaf.path, child.key) AS path, child.value AS value)"
        for _ in range(self.depth - 1):
            opened = (
                f"if(size({children}) > 0, transform({children}, {child}), array(leaf))"
            )
            leaves = f"flatten(transform({leaves}, leaf -> {opened}))"
        entry = f"leaf -> struct(concat({json_type_sql('leaf.value')}, ':', to_json(leaf.path)), string(leaf.value))"
        values = f"map_from_entries(transform(filter({leaves}, leaf -> string(leaf.value) IS NOT NULL), {entry}))"

        declared = " ".join(
            f"WHEN '{feed.name}' THEN array{tuple(feed.fields)}" for feed in FEEDS
        )
        has_others = f"size(array_except(json_object_keys(raw_text), CASE feed {declared} END)) > 0"
        return expr(
            f"if(reason IS NULL AND (is_retyped OR {has_others}), {values}, NULL)"
        )

    def census(self, records: DataFrame) -> dict[str, list[str]]:
        """Each feed's leaves in the column `undeclared`, commonest first: enough to fill its table, and one more."""
        counted = records.select(
            "feed", explode(map_keys("undeclared")).alias("leaf")
        ).groupBy("feed", "leaf")
        place = row_number().over(
            Window.partitionBy("feed").orderBy(desc("count"), "leaf")
        )
        ranked = (
            counted.count()
            .select(place.alias("place"), "feed", "leaf")
            .filter(f"place <= {self.max_columns + 1}")
        )
        leaves = {feed.name: [] for feed in FEEDS}
        for _, feed, leaf in sorted(ranked.collect()):
            leaves[feed].append(leaf)
        return leaves

    def extend(
        self,
        feed: Feed,
        inferred: Sequence[StoredColumn],
        leaves: Iterable[str],
        load_id: int,
    ) -> list[StoredColumn]:
        """The inferred columns that also hold the leaves of a load."""
        columns = [*_get_declared_columns(feed), *inferred]
        for leaf in leaves:
            if any(
                column.leaf == leaf or column.name == OTHER_FIELDS for column in columns
            ):
                continue
            if len(columns) < len(feed.fields) + self.max_columns:
                data_type = _COLUMN_TYPES[leaf.partition(":")[0]]
                columns.append(
                    StoredColumn(
                        _make_unique_column_name(leaf, columns),
                        data_type,
                        leaf,
                        load_id,
                    )
                )
            else:
                columns.append(
                    StoredColumn(
                        OTHER_FIELDS, "map<string,string>", "other:[]", load_id
                    )
                )
        return columns[len(feed.fields) :]


def inferred_values(inferred: Sequence[StoredColumn]) -> list[Column]:
    """The inferred columns of a record, from its map `undeclared`."""

    def value(column: StoredColumn) -> Column:
        if column.name == OTHER_FIELDS:
            others = map_filter(
                "undeclared",
                lambda leaf, _: ~leaf.isin([other.leaf for other in inferred]),
            )
            return when(size(others) > 0, others)
        text = col("undeclared")[column.leaf]
        return (
            from_json(text, column.data_type)
            if column.leaf.startswith("array")
            else text.cast(column.data_type)
        )

    return [value(column).alias(column.name) for column in inferred]


def widen_columns(
    stored: DataFrame, feed: Feed, inferred: Sequence[StoredColumn]
) -> DataFrame:
    """Stored rows with one column for each field, of a type that holds every value it has had."""

    def as_one(columns: list[StoredColumn]) -> Column:
        data_type = _common_type(columns)
        values = [
            (
                to_json(name)
                if own == "array<string>" != data_type
                else col(name).cast(data_type)
            )
            for name, own, *_ in columns
        ]
        return coalesce(*values).alias(columns[0].name)

    return stored.select(
        *map(as_one, _group_columns_by_field(feed, inferred)),
        *(["load_id"] if feed.incremental else []),
    )


def describe_fields(
    stored: DataFrame, feed: Feed, inferred: Sequence[StoredColumn]
) -> DataFrame:
    """One row per `widened` column: its type, the loads that added and last widened it, and its filled rows."""
    fields = []
    for columns in _group_columns_by_field(feed, inferred):
        data_type, first = _common_type(columns), columns[0]
        decisive = next(
            column
            for end, column in enumerate(columns, 1)
            if _common_type(columns[:end]) == data_type
        )
        widened_by = (
            None
            if decisive.added_by_load == first.added_by_load
            else decisive.added_by_load
        )
        fields.append(
            (feed.name, first.name, data_type, first.added_by_load, widened_by)
        )
    schema = "feed string, column_name string, data_type string, added_by_load bigint, widened_by_load bigint"
    described = literal_frame(stored.sparkSession, fields, schema)
    names = [name for _, name, *_ in fields]

    counts = (
        widen_columns(stored, feed, inferred)
        .agg(count("*"), *map(count, names))
        .toDF("_rows", *names)
    )
    filled = counts.unpivot("_rows", names, "column_name", "filled_rows")
    return described.join(filled, "column_name").selectExpr(
        *described.columns, "filled_rows", "_rows AS table_rows"
    )


def _get_declared_columns(feed: Feed) -> list[StoredColumn]:
    return [
        StoredColumn(name, data_type, f'declared:["{name}"]')
        for name, data_type in feed.wire_types.items()
    ]


def _matches_declared_type_sql(feed: Feed) -> str:
    """SQL for whether a declared column takes `field`. One of text takes any value, as its JSON."""
    cases = (
        f"WHEN '{name}' THEN "
        + (
            "true"
            if data_type == "string"
            else f"{json_type_sql('field.value')} IN ({_COMPATIBLE_JSON_TYPES[data_type]})"
        )
        for name, data_type in feed.wire_types.items()
    )
    return f"CASE field.key {' '.join(cases)} ELSE false END"


def _group_columns_by_field(
    feed: Feed, inferred: Sequence[StoredColumn]
) -> list[list[StoredColumn]]:
    fields: dict[tuple[str, ...], list[StoredColumn]] = {}
    for column in [*_get_declared_columns(feed), *inferred]:
        fields.setdefault(column.path, []).append(column)
    return list(fields.values())


def _common_type(columns: Sequence[StoredColumn]) -> str:
    types = {column.data_type for column in columns}
    if len(types) == 1:
        return types.pop()
    return "double" if types == {"bigint", "double"} else "string"


def _parse_leaf_path(leaf: str) -> tuple[str, ...]:
    return tuple(json.loads(leaf.partition(":")[2]))


def _make_unique_column_name(leaf: str, columns: Sequence[StoredColumn]) -> str:
    """A plain lower-case name; fields that differ only in case or punctuation are told apart by a number."""
    path = _parse_leaf_path(leaf)
    stem = "__".join(re.sub(r"[^a-z0-9]+", "_", part.lower()) for part in path)
    stem = stem if stem[:1].isalpha() else f"field_{stem}"
    if namesake := next((column for column in columns if column.path == path), None):
        stem = f"{namesake.name}__{leaf.partition(':')[0]}"
    taken = _RESERVED_NAMES | {column.name for column in columns}
    name = stem
    number = 1
    while name in taken:
        number += 1
        name = f"{stem}_{number}"
    return name
