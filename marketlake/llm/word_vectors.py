"""Train word vectors with random indexing and pool them into document vectors.

See Sahlgren, "An Introduction to Random Indexing" (2005). Each word has a sparse random index vector derived from
its hash. A word's embedding is the sum of its neighbours' index vectors across the corpus, so words that occur in
similar contexts get similar vectors.

The embedding table grows with the vocabulary, capped at a size that can be broadcast. Each word is hashed to two
rows, one for its spelling and one for its word shape. The shape row provides a signal for words that are too rare
to have much context, or to dominate a row shared through hash collisions.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from marketlake.llm.arrays import TokenizedTexts, mix64, iter_text_slices
from marketlake.llm.frames import text_or_empty

# At 32 dimensions, this gives a 135 MB table and a per-task accumulator of twice that size.
MAX_SPELLING_ROWS = 1 << 20
_LEAST_SPELLING_ROWS = 1 << 14
_SHAPE_ROWS = 1 << 12
# Partial sums are sparse, so they are shuffled as compressed blocks of this many rows.
_BLOCK_ROWS = 1 << 9
_NON_ZEROS = 2
_POOLING_BATCH_SIZE = 1 << 13

# Word shapes collapse bytes into character classes: uppercase, lowercase, digit and non-ASCII.
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"a" * 26 + b"0" * 10 + b"\x80" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class PackedVectors:
    """Word vectors for broadcast, left uncentred to compress well. Unpickling returns the final embedding table."""

    shape: tuple[int, int]
    blocks: list[dict]

    def __reduce__(self):
        return _table, (self.shape, self.blocks)


def learn_word_vectors(
    docs: DataFrame,
    dimensions: int = 32,
    rows_per_word: int = 16,
    max_rows: int = MAX_SPELLING_ROWS,
) -> np.ndarray:
    """Train an embedding table of centred unit vectors on the full corpus. Each row uses four bytes per dimension.

    The number of spelling rows is `rows_per_word` per distinct word, rounded up to a power of two. `max_rows` caps
    that number to bound per-task memory, at the cost of more hash collisions.

    Each task computes partial sums, which are merged by block. The sums are integers, so order does not matter.
    """
    packed = learn_packed_vectors(docs, dimensions, rows_per_word, max_rows)
    return _table(packed.shape, packed.blocks)


def learn_packed_vectors(
    docs: DataFrame, dimensions: int, rows_per_word: int, max_rows: int
) -> PackedVectors:
    """Train the same table as `learn_word_vectors` and return it compressed for broadcast."""
    if min(rows_per_word, max_rows) < 1:
        raise ValueError("rows_per_word and max_rows must be at least 1")
    texts = docs.select(text_or_empty())
    target_rows = max(
        1 << (rows_per_word * _estimate_vocabulary_size(texts)).bit_length(),
        _LEAST_SPELLING_ROWS,
    )
    shape = (min(target_rows, max_rows) + _SHAPE_ROWS, dimensions)

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                _accumulate_context_vectors(sums, TokenizedTexts(batch["text"][rows]))
        for offset in range(0, shape[0], _BLOCK_ROWS):
            if (block := sums[offset : offset + _BLOCK_ROWS]).any():
                yield _compress_block(offset, block)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for offset, parts in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["block"],
        ):
            sums = sum(_decompress_block(part, shape, np.int64) for part in parts)
            yield _compress_block(
                offset, _l2_normalize(sums.astype(float)).astype(np.float32)
            )

    normalized_blocks = (
        texts.mapInArrow(sum_contexts, "block bigint, cells binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(merge_partial_sums, "block bigint, cells binary")
        .toArrow()
    )
    return PackedVectors(shape, normalized_blocks.to_pylist())


def _table(shape: tuple[int, int], blocks: list[dict]) -> np.ndarray:
    table = np.zeros(shape, np.float32)
    for row in blocks:
        table[row["block"] : row["block"] + _BLOCK_ROWS] = _decompress_block(
            row, shape, np.float32
        )
    # The most frequent words co-occur with every word; subtract the mean to remove that shared component.
    mean = table.sum(axis=0, dtype=float) / max(table.any(axis=1).sum(), 1)
    for block in np.split(table, range(_BLOCK_ROWS, shape[0], _BLOCK_ROWS)):
        nonzero_mask = block.any(axis=1)
        block[nonzero_mask] = _l2_normalize(block[nonzero_mask] - mean)
    return table


def pool_word_vectors(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Return the mean word vector, mean product of adjacent word vectors and log length of each full text.

    The products capture patterns that mean pooling loses, such as consecutive repeats of a word.
    """
    tokens = TokenizedTexts(texts)
    embedding_indices = _get_embedding_indices(tokens, tokens.hashes(), len(table))
    sums = np.zeros((len(texts), 2, 2 * table.shape[1]))
    for text_idx, (text_start, text_end) in enumerate(
        zip(tokens.bounds[:-1], tokens.bounds[1:])
    ):
        for start in range(text_start, text_end, _POOLING_BATCH_SIZE):
            batch_indices = embedding_indices[
                start : min(start + _POOLING_BATCH_SIZE + 1, text_end)
            ]
            vectors = table.take(batch_indices, axis=0).reshape(len(batch_indices), -1)
            sums[text_idx, 0] += vectors[:_POOLING_BATCH_SIZE].sum(axis=0)
            sums[text_idx, 1] += np.einsum("ij,ij->j", vectors[1:], vectors[:-1])
    term_counts = np.maximum(tokens.counts[:, None] - np.arange(2), 1)[:, :, None]
    return np.column_stack(
        [(sums / term_counts).reshape(len(texts), -1), np.log1p(tokens.counts)]
    ).astype(np.float32)


def _estimate_vocabulary_size(texts: DataFrame) -> int:
    """Estimate the number of distinct words. The result is independent of row order and partitioning."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    {
                        "word": pa.array(
                            TokenizedTexts(batch["text"][rows]).hashes().view(np.int64)
                        ).unique()
                    }
                )

    return (
        texts.mapInArrow(hash_words, "word bigint")
        .agg(approx_count_distinct("word"))
        .first()[0]
    )


def _compress_block(offset: int, block: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": [offset],
            "cells": [pa.compress(block.tobytes(), "zstd", asbytes=True)],
        }
    )


def _decompress_block(row: dict, shape: tuple[int, int], dtype: type) -> np.ndarray:
    size = (
        min(_BLOCK_ROWS, shape[0] - row["block"]) * shape[1] * np.dtype(dtype).itemsize
    )
    return np.frombuffer(pa.decompress(row["cells"], size, "zstd"), dtype).reshape(
        -1, shape[1]
    )


def _get_embedding_indices(
    tokens: TokenizedTexts, hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the spelling and shape row indices for each token.

    The shape encodes the token's length, capped at 12, and the character classes of its first byte and last two bytes.
    """
    shapes = np.minimum(tokens.ends - tokens.starts, 12).astype(np.uint64)
    for offsets in (
        tokens.starts,
        np.maximum(tokens.ends - 2, tokens.starts),
        tokens.ends - 1,
    ):
        shapes = shapes << 8 | _SHAPE_OF_BYTE.take(tokens.data[offsets])
    spelling_rows = n_rows - _SHAPE_ROWS
    return np.column_stack(
        [hashes % spelling_rows, spelling_rows + (mix64(shapes) & (_SHAPE_ROWS - 1))]
    ).view(np.int64)


def _accumulate_context_vectors(sums: np.ndarray, tokens: TokenizedTexts) -> None:
    hashes = tokens.hashes()
    bigram_starts = tokens.shingle_starts(2)
    dimensions = sums.shape[1]
    row_offsets = _get_embedding_indices(tokens, hashes, len(sums)).T * dimensions
    for entry in range(_NON_ZEROS):
        hash_bits = (hashes >> 16 * (entry + 1) & 0xFFFF).view(np.int64)
        axis = hash_bits * dimensions >> 16
        sign = 2 * (hash_bits & 1) - 1
        for target_idx, context_idx in (
            (bigram_starts, bigram_starts + 1),
            (bigram_starts + 1, bigram_starts),
        ):
            axes, signs = axis[context_idx], sign[context_idx]
            for offsets in row_offsets:
                np.add.at(sums.reshape(-1), offsets[target_idx] + axes, signs)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
