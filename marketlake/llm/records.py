"""Store token ids as length-delimited, checksummed records, with an offset index for random access.

All numbers are little-endian. The record layout is

    length: u64 | checksum of length: u32 | payload: `length` bytes | checksum of payload: u32

and the payload layout is

    doc_id: i64 | doc_id present flag: u8 | bytes per token id, 2 or 4: u8 | token ids

Checksums are masked CRC-32 values (rotated and offset), so they stay effective on data with embedded checksums.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from marketlake.llm.files import create_file, open_file
from marketlake.llm.tokens import (
    prepare_for_encoding,
    get_cached_encoder,
    broadcast_tokenizer,
)
from marketlake.session import literal_frame
from marketlake.storage.paths import Location, StoragePath

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<q?B"
# Standard offset for masked CRCs.
_MASK_DELTA = 0xA282EAD8

_INDEX_COLUMNS = ("shard", "offset", "size", "doc_id", "n_tokens", "start_in_shard")
_INDEX_SCHEMA = ", ".join(f"{name} bigint" for name in _INDEX_COLUMNS)
_SHARDS_SCHEMA = "shard bigint, records bigint, shard_start bigint"
_READ_BYTES = 4 << 20


class CorruptRecordError(ValueError):
    """A record is cut off or does not match its checksum."""


def masked_checksum(data: bytes) -> bytes:
    """Return the 4-byte masked CRC-32 written after a length or payload."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame_record(doc_id: int | None, token_ids: np.ndarray, bytes_per_id: int) -> bytes:
    """Serialize one document as a record."""
    payload = (
        struct.pack(_HEAD, doc_id or 0, doc_id is not None, bytes_per_id)
        + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the next record's document id and token ids, verifying the length's checksum before reading the payload."""

    def read_and_verify(size: int) -> bytes:
        data = stream.read(size + struct.calcsize(_CHECKSUM))
        if data[size:] != masked_checksum(data[:size]):
            raise CorruptRecordError(
                f"The record data before byte {stream.tell()} is damaged"
            )
        return data[:size]

    payload = read_and_verify(
        *struct.unpack(_LENGTH, read_and_verify(struct.calcsize(_LENGTH)))
    )
    doc_id, has_id, bytes_per_id = struct.unpack_from(_HEAD, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEAD)
    )


class TokenRecords:
    """A dataset directory with record files in `data`, record offsets in `index`, and shard metadata in `shards`.

    `shards` is written last as a commit marker, so partial output from a failed job cannot be read by mistake.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.folder = StoragePath(spark, location).absolute()

    def write(
        self,
        docs: DataFrame,
        eos_id: int = 0,
        shards: int | None = None,
        tokenizer_path: str | os.PathLike | None = None,
    ) -> TokenRecords:
        """Write one record per row, terminated by `eos_id`, in ascending `doc_id` order across numbered shards.

        The directory must be new or empty. A null or empty text encodes to just `eos_id`. Rows with duplicate ids are
        all written, ordered by text hash, and null ids sort last. By default Spark picks the number of shards.
        """
        if self.folder.glob("*"):
            raise FileExistsError(f"{self.folder} is not empty")
        (self.folder / "data").make_folder()
        folder = str(self.folder)
        tokenizer_broadcast = broadcast_tokenizer(self.spark, tokenizer_path)

        def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            if (first_batch := next(batches, None)) is None:
                return
            encoder = get_cached_encoder(tokenizer_broadcast)
            shard = TaskContext.get().partitionId()
            offset = 0
            token_offset = 0
            bytes_per_id = 2 if max(encoder.vocabulary_size - 1, eos_id) < 2**16 else 4
            with create_file(_get_shard_path(folder, shard)) as stream:
                for doc_id, token_ids in encoder.documents(
                    chain([first_batch], batches), eos_id
                ):
                    size = stream.write(frame_record(doc_id, token_ids, bytes_per_id))
                    yield shard, offset, size, doc_id, len(token_ids), token_offset
                    offset, token_offset = offset + size, token_offset + len(token_ids)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batched(write_records(iter(batches)), 10_000):
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    _INDEX_COLUMNS,
                )

        # Range partitioning collects a sample of the sort keys on the driver, so the keys must not include the text.
        sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
        partitioned_df = prepare_for_encoding(docs).repartitionByRange(
            *([shards] if shards else []), *sort_keys
        )
        index = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            write_shard, _INDEX_SCHEMA
        )
        index.write.parquet(str(self.folder / "index"))

        shard_metadata, shard_start = [], 0
        shard_counts = (
            self._table("index", _INDEX_SCHEMA)
            .groupBy("shard")
            .agg(count("*"), F.sum("n_tokens"))
        )
        for shard, n_records, n_tokens in sorted(shard_counts.collect()):
            shard_metadata.append((shard, n_records, shard_start))
            shard_start += n_tokens
        literal_frame(self.spark, shard_metadata, _SHARDS_SCHEMA).coalesce(
            1
        ).write.parquet(str(self.folder / "shards"))
        return self

    def index(self) -> DataFrame:
        """Return each record's `shard`, byte `offset` and `size`, `doc_id`, `n_tokens` and global token offset `start`."""
        entries = self._table("index", _INDEX_SCHEMA).join(
            self._table("shards", _SHARDS_SCHEMA), "shard"
        )
        return entries.selectExpr(
            *_INDEX_COLUMNS[:-1], "shard_start + start_in_shard AS start"
        )

    def read(
        self, entries: DataFrame | None = None, seed: int | None = None
    ) -> DataFrame:
        """Read `doc_id`, `start` and `tokens` (little-endian uint32) for all records, or for the given index `entries`.

        Records are returned in stored order, or in a random order determined by `seed`. Only the index is shuffled;
        tasks fetch records by offset and raise `CorruptRecordError` on a corrupt one.
        """
        folder = str(self.folder)

        def fetch_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, chunk_starts = np.unique(
                    np.cumsum(batch["size"].to_numpy()) // _READ_BYTES,
                    return_index=True,
                )
                for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
                    yield _read_indexed_records(folder, batch[start:end])

        sort_keys = (
            ["start"] if seed is None else [xxhash64(lit(seed), "start"), "start"]
        )
        return (
            (self.index() if entries is None else entries)
            .select("shard", "offset", "size", "start")
            .repartitionByRange(
                max(1, self._table("shards", _SHARDS_SCHEMA).count()), *sort_keys
            )
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(fetch_records, "doc_id bigint, start bigint, tokens binary")
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(str(self.folder / name))


def _get_shard_path(folder: str, shard: int) -> str:
    return f"{folder}/data/shard-{shard:07}.records"


def _read_indexed_records(folder: str, entries: pa.RecordBatch) -> pa.RecordBatch:
    """Return the records for `entries` in input order, opening each shard once and reading it in offset order."""
    locations = zip(
        *(entries[name].to_pylist() for name in ("shard", "offset", "size")),
        range(len(entries)),
    )
    doc_ids = [None] * len(entries)
    tokens = [b""] * len(entries)
    for shard, shard_locations in groupby(
        sorted(locations), key=lambda location: location[0]
    ):
        with open_file(_get_shard_path(folder, shard)) as file:
            for _, offset, size, row_index in shard_locations:
                doc_ids[row_index], token_ids = read_record(
                    pa.BufferReader(file.read_at(size, offset))
                )
                tokens[row_index] = token_ids.astype("<u4").tobytes()
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": entries["start"],
            "tokens": pa.array(tokens, pa.binary()),
        }
    )
