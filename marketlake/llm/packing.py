"""Harmonic bin packing of documents into training sequences.

See Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (JACM 1985). A piece longer than 1/(k+1) and at most 1/k
of the capacity is in size class k, and a sequence of that class holds exactly k pieces. Each task keeps one open
sequence per class and runs independently of other tasks, so packing requires no shuffle.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.tokens import (
    prepare_for_encoding,
    get_cached_encoder,
    broadcast_tokenizer,
)

_SEQUENCE_SCHEMA = (
    "n_tokens bigint, tokens binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of token `ids`, beginning at `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    min_fill: float = 0.97,
    tokenizer: str | os.PathLike | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences so that each token, including `end_id`, appears exactly once.

    Each row has a unique `sequence_id`, `tokens` as little-endian uint32 ids, the unpadded length `n_tokens`, and
    `pieces`, which are contiguous from offset 0. A sequence is padded to `capacity` unless its length is a power of
    two, in which case it can be batched at that length. `min_fill` trades splits against padding; see `piece_lengths`.

    Null or empty text encodes to just `end_id`. Rows with null or duplicate ids are packed too. The layout depends
    on how `docs` is partitioned but not on the order within partitions, so task retries are deterministic.
    """
    if capacity < 1 or not 0 <= min_fill <= 1:
        raise ValueError("The capacity must be positive, and min_fill from 0 to 1")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_harmonic_bins(
            get_cached_encoder(tokenizer_broadcast).documents(batches, end_id),
            capacity,
            min_fill,
        )
        for bin_batch in batched(bins, max(1, _TOKENS_PER_BATCH // capacity)):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence_row(pieces, capacity, pad_id) for pieces in bin_batch],
                schema,
            )

    sequences = (
        prepare_for_encoding(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def piece_lengths(length: int, capacity: int, min_fill: float) -> Iterator[int]:
    """Yield the piece lengths to split a document into, each near the upper bound of its size class.

    The remainder is left whole if a sequence of such pieces would be at least `min_fill` full. Otherwise the largest
    piece of the next class is split off. With a `min_fill` of 0, only documents longer than `capacity` are split.
    """
    while length:
        size_class = capacity // length
        meets_min_fill = size_class > 0 and size_class * length >= min_fill * capacity
        piece_length = length if meets_min_fill else capacity // (size_class + 1)
        yield piece_length
        length -= piece_length


def pack_harmonic_bins(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int, min_fill: float
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence. Bins still open at the end are repacked so only the last is underfilled."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for doc_id, token_ids in documents:
        start = 0
        for length in piece_lengths(len(token_ids), capacity, min_fill):
            size_class = capacity // length
            open_bins[size_class].append(
                Piece(
                    doc_id,
                    len(token_ids),
                    start,
                    token_ids[start : start + length].copy(),
                )
            )
            start += length
            if len(open_bins[size_class]) == size_class:
                yield open_bins.pop(size_class)
    yield from _pack_remaining_pieces(
        [piece for size_class in sorted(open_bins) for piece in open_bins[size_class]],
        capacity,
    )


def _pack_remaining_pieces(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    current_bin, free_space = [], capacity
    for piece in pieces:
        while len(piece.ids):
            length = min(free_space, len(piece.ids))
            current_bin.append(piece._replace(ids=piece.ids[:length]))
            piece = piece._replace(start=piece.start + length, ids=piece.ids[length:])
            free_space = free_space - length
            if not free_space:
                yield current_bin
                current_bin, free_space = [], capacity
    if current_bin:
        yield current_bin


def _build_sequence_row(pieces: list[Piece], capacity: int, pad_id: int) -> dict:
    tokens = np.full(capacity, pad_id, "<u4")
    piece_metadata = []
    n_tokens = 0
    for piece in pieces:
        tokens[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    padded_length = n_tokens if n_tokens.bit_count() == 1 else capacity
    return {
        "n_tokens": n_tokens,
        "tokens": tokens[:padded_length].tobytes(),
        "pieces": piece_metadata,
    }
