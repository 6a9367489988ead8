"""Tokenize text inside Spark tasks using a `tokenizers` vocabulary."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from marketlake.llm.arrays import (
    build_byte_mask,
    read_uint64_prefixes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    from_utf8_buffers,
    to_utf8_buffers,
)
from marketlake.llm.frames import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-worker word cache capacity: the number of 32-byte hash slots and of pooled token ids (96 MB in total).
_SLOTS, _POOL_IDS = 1 << 21, 1 << 23
# A cache key holds the word's raw bytes and its length, so longer words are not cached.
_KEY_BYTES = 23

_PRINTABLE = build_byte_mask(rb"[\x21-\x7E]")
_ASCII_LETTER = build_byte_mask(rb"[A-Za-z]")
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_STARTS_TWO_BYTE_LETTER = build_byte_mask(rb"[\xC3-\xDF]")


def broadcast_tokenizer(
    spark: SparkSession, path: str | os.PathLike | None = None
) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return spark.sparkContext.broadcast({"definition": path.read_bytes()})


def get_cached_encoder(tokenizer_broadcast: Broadcast) -> Encoder:
    """Return this worker's encoder, stored on the broadcast value so that later tasks reuse its word cache."""
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = Encoder(
            tokenizer_broadcast.value["definition"]
        )
    return tokenizer_broadcast.value["encoder"]


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for `Encoder.documents`, replacing invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )


class Encoder:
    """A caching encoder that produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges a printable character with following whitespace, or a letter with a
    period or comma. Texts are split into words at those boundaries and only cache misses are tokenized, which is
    many times faster. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._token_bytes = (
            _token_bytes(tokenizer) if _is_plain_byte_level(tokenizer) else None
        )
        self._forget(room=0)

    def documents(
        self, batches: Iterable[pa.RecordBatch], eos_id: int
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's `doc_id` and the token ids of its `text`, with `eos_id` appended."""
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                token_ids, offsets = self.encode(batch["text"][row_slice])
                doc_tokens = np.split(
                    np.insert(token_ids, offsets[1:], eos_id),
                    offsets[1:] + np.arange(1, len(offsets)),
                )
                yield from zip(batch["doc_id"][row_slice].to_pylist(), doc_tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._ask_tokenizer(texts)
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, sizes = self._places_in_pool(data, boundaries)
        return (
            self._pool[concat_ranges(starts, sizes)],
            lengths_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)],
        )

    def _places_in_pool(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's pool offset and token count. A cache miss is encoded and evicts the entry in its slot."""
        if self._used + len(data) > len(self._pool):
            self._forget(room=len(data))
        lengths = np.diff(boundaries)
        keys = [
            read_uint64_prefixes(data, boundaries[:-1] + offset, lengths - offset)
            for offset in (0, 8, 16)
        ]
        keys[2] |= np.where(lengths > _KEY_BYTES, 255, lengths).view(np.uint64) << 56
        slots = (mix64(mix64(keys[2] + mix64(keys[1])) + keys[0]) & _SLOTS - 1).view(
            np.int64
        )
        *cached_keys, packed_spans = self._slots.take(slots, axis=0).T

        misses = np.flatnonzero(
            (lengths > _KEY_BYTES)
            | np.any(list(map(np.not_equal, cached_keys, keys)), axis=0)
        )
        words = pc.dictionary_encode(from_utf8_buffers(data, boundaries).take(misses))
        offsets = self._add_to_pool(words.dictionary)
        packed_spans[misses] = (offsets[:-1] << 32 | np.diff(offsets))[
            words.indices.to_numpy()
        ]
        self._slots[slots[misses]] = np.column_stack(
            [column[misses] for column in (*keys, packed_spans)]
        )
        return (packed_spans >> 32).view(np.int64), (packed_spans & 2**32 - 1).view(
            np.int64
        )

    def _add_to_pool(self, words: pa.Array) -> np.ndarray:
        """Append the words' token ids to the pool and return their offsets.

        Words are concatenated into runs for encoding, and their boundaries are recovered from token byte lengths.
        """
        data, offsets = to_utf8_buffers(words)
        is_run_start = ~_word_starts(data)[offsets]
        is_run_start[::200] = True
        token_ids, _ = self._ask_tokenizer(
            from_utf8_buffers(data, offsets[is_run_start])
        )
        pool_start, self._used = self._used, self._used + len(token_ids)
        self._pool[pool_start : self._used] = token_ids
        return pool_start + np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )

    def _ask_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, offsets = array("I"), [0]
        # Use small batches, because an Encoding object takes far more memory than its token ids.
        for batch in batched(texts.to_pylist(), 16):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                token_ids.extend(encoding.ids)
                offsets.append(len(token_ids))
        return np.array(token_ids, np.uint32), np.array(offsets)

    def _forget(self, room: int) -> None:
        self._slots = np.zeros((_SLOTS, 4), np.uint64)
        self._pool, self._used = np.zeros(max(_POOL_IDS, room), np.uint32), 0


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses the standard byte-level regex and its tokens reproduce the input exactly."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or model.dropout)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"[\s.,]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary maps each byte to one character."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to len(data), marking where a split does not change the token ids."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = 2 + np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    is_boundary[
        spaces[_PRINTABLE[data[spaces - 1]] | _STARTS_TWO_BYTE_LETTER[data[spaces - 2]]]
    ] = True
    punctuation = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[punctuation[_ASCII_LETTER[data[punctuation - 1]]]] = True
    return is_boundary
