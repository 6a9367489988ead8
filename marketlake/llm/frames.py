"""Helpers for applying vectorized functions to a text column and joining the results back to the source rows."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from marketlake.llm.arrays import lengths_to_offsets, iter_text_slices
from marketlake.storage.scratch import materialize, release_shuffles


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def map_texts(function: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `function` as an Arrow UDF to size-bounded slices of whole texts. It must return one value per text."""

    def apply(texts):
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so that the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(text_or_empty())


def materialize_and_release(df: DataFrame, label: str) -> DataFrame:
    """Materialize a shuffle-heavy step and release its shuffle files to free disk space for the next step."""
    materialized = materialize(df, label)
    release_shuffles(df.sparkSession)
    return materialized


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine named, equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_tuple_lists(struct_lists: pa.Array) -> list[list[tuple]]:
    """Convert lists of structs to lists of tuples, treating null lists as empty."""
    rows = zip(*(field.to_pylist() for field in struct_lists.flatten().flatten()))
    return [
        list(islice(rows, length or 0))
        for length in struct_lists.value_lengths().to_pylist()
    ]


def row_key() -> Column:
    """Return a composite key of `doc_id` and a text hash, to distinguish rows with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("content")).alias("row_key")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions, and add `row_key`."""
    return docs.select(struct("*").alias("row"), row_key())


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into columns. Each of `results` replaces the column of the same name or is appended."""
    names = df.schema["row"].dataType.names
    columns = [
        results.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return df.select(
        *columns, *(result.alias(name) for name, result in results.items())
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_keys` on `row_key`, leaving the remaining rows unchanged."""
    return (
        pack_rows(docs)
        .join(excluded_keys.select("row_key"), "row_key", "left_anti")
        .select("row.*")
    )
