"""Vectorized executor-side helpers for tokenizing, hashing and grouping rows with flat NumPy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in slices of about this size to bound task memory. A longer text gets its own slice.
SLICE_BYTES = 1 << 20

# 2^64 divided by the golden ratio, and masks for the low 0 to 8 bytes of a little-endian integer.
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
STARTS_CODE_POINT = build_byte_mask(rb"[^\x80-\xBF]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. Inverse of `to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices containing at most `SLICE_BYTES` of text, or a single oversized text."""
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_in(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values found in `lookup_values`. Several times faster than `np.isin` for short arrays."""
    lookup_values = np.sort(lookup_values)
    return lookup_values.searchsorted(values) < lookup_values.searchsorted(
        values, "right"
    )


def assign_run_ids(*columns: np.ndarray) -> np.ndarray:
    """Assign a zero-based ID to each run of consecutive rows that are equal in all columns."""
    return lengths_to_offsets(
        np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )[: len(columns[0])]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[dict[str, np.ndarray]]:
    """Convert sorted numeric batches to NumPy columns, rebatching so that no key spans two batches."""
    pending = None
    for batch in filter(len, batches):
        columns = {name: batch[name].to_numpy() for name in batch.column_names}
        if pending:
            columns = {
                name: np.concatenate([pending[name], column])
                for name, column in columns.items()
            }
        group_ids = assign_run_ids(*(columns[name] for name in key_columns))
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        pending = {name: column[last_group_start:] for name, column in columns.items()}
        if last_group_start:
            yield {name: column[:last_group_start] for name, column in columns.items()}
    if pending:
        yield pending


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each range of `data` as a little-endian uint64, zero-padding shorter ranges."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    return uint64_view[np.minimum(starts, len(data))] & _LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size`-word shingle starting at each word. Callers must skip shingles that run past a text's end."""
    padded = np.concatenate([word_hashes, np.zeros(size, np.uint64)])
    combined = word_hashes
    for offset in range(1, size):
        combined = (
            combined * _ODD_MULTIPLIER + padded[offset : offset + len(word_hashes)]
        )
    return mix64(combined)


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch. A word is a maximal run of bytes in `word_mask`.

    `data` holds the newline-terminated texts, and `starts` and `ends` are each word's byte offsets into it.
    Text i has `counts[i]` words, starting at word index `bounds[i]`.
    """

    def __init__(self, texts: pa.Array, word_mask: np.ndarray = NOT_SPACE):
        empty, newline = pa.array(["", "\n"], texts.type)
        self.data, self.text_offsets = to_utf8_buffers(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        self._inside = word_mask.take(self.data)
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingle_starts(self, size: int) -> np.ndarray:
        """Return the start indices of all `size`-word shingles that fit within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def array(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return from_utf8_buffers(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, vectorized over 8-byte chunks. Words over 32 bytes are hashed individually."""
        lengths = self.ends - self.starts

        def update_hashes(
            hashes: np.ndarray, starts: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return mix64(
                hashes * _ODD_MULTIPLIER
                + read_uint64_prefixes(self.data, starts, remaining_bytes)
            )

        hashes = update_hashes(lengths.view(np.uint64), self.starts, lengths)
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            hashes[pending] = update_hashes(
                hashes[pending],
                self.starts[pending] + offset,
                lengths[pending] - offset,
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes
