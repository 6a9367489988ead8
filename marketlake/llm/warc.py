"""Read and write WARC (ISO 28500) files as DataFrames with one row of `headers` and `block` per record.

`headers` holds a record's raw header text, with CRLF-terminated lines. Fields are extracted and appended with
column expressions, which preserves their spelling, order and duplicates.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sha1,
    sha2,
    to_json,
    transform,
    translate,
)

from marketlake.llm.files import create_file, open_file
from marketlake.storage.paths import Location, StoragePath

_BATCH_BYTES = 8 << 20
# The Base32 alphabet of RFC 4648.
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def field(headers: Column | str, name: str) -> Column:
    """Extract the first value of a WARC or HTTP header by case-insensitive name, or null if missing or empty."""
    value = regexp_extract(headers, rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def format_headers(fields: dict[str, Column]) -> Column:
    """Format the non-null fields as headers. Line breaks in values are percent-encoded to prevent header injection."""

    def escape_newlines(value: Column) -> Column:
        return replace(
            replace(value.cast("string"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        )

    lines = [
        concat(lit(f"{name}: "), escape_newlines(value), lit("\r\n"))
        for name, value in fields.items()
    ]
    return concat_ws("", *lines)


def labelled_digest(data: Column | str) -> Column:
    """Return the Base32 SHA-1 digest with a `sha1:` prefix, the conventional WARC digest format."""

    def hex_to_base32(hex_digest: Column) -> Column:
        """Convert every 10 hex digits to 8 base-32 digits, mapping the 0-9A-V output of `conv` to RFC 4648."""
        groups = [
            lpad(conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(
            concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS
        )

    return concat(lit("sha1:"), transform(array(sha1(data)), hex_to_base32)[0])


def record_id(*key_cols: Column) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries and reruns."""
    hex_digest = sha2(
        to_json(array(*(column.cast("string") for column in key_cols))), 256
    )
    return regexp_replace(
        hex_digest,
        r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-a$4-$5>",
    )


def serialize_record() -> Column:
    """Serialize a row's `headers` and `block` to WARC record bytes, treating nulls as empty."""
    header_bytes = concat_ws("", lit("WARC/1.1\r\n"), "headers", lit("\r\n")).cast(
        "binary"
    )
    return concat(header_bytes, coalesce("block", lit(b"")), lit(b"\r\n\r\n"))


def read_archives(spark: SparkSession, location: Location) -> DataFrame:
    """Recursively read records from all `.warc` and `.warc.gz` files at a location, with their `archive` path.

    Tasks stream their files, so file size is not limited by memory. A corrupt or truncated file yields the records
    before the error, followed by one row with null headers and the error message in `damage`.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "archive": "string",
                "headers": "string",
                "block": "binary",
                "damage": "string",
            }
        )
        rows, size = [], 0
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for row in _iter_archive_records(archive):
                rows.append(row | {"archive": archive})
                if (size := size + sum(map(len, row.values()))) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        str(location),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path").mapInArrow(
        read_partition, "archive string, headers string, block binary, damage string"
    )


def write_archives(records: DataFrame, location: Location) -> DataFrame:
    """Write one `.warc.gz` per partition to a new or empty directory, and return the index stored alongside them.

    Each record is a separate gzip member, so it can be read independently using its `archive`, `offset` and `size`.
    """
    folder = StoragePath(records.sparkSession, location).absolute()
    if folder.glob("*"):
        raise FileExistsError(f"{folder} is not empty")
    folder.make_folder()
    prefix = str(folder / "part")
    index_schema = "record_id string, archive string, offset bigint, size bigint"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches := iter(batches), None)) is None:
            return
        archive = f"{prefix}-{TaskContext.get().partitionId():07}.warc.gz"
        with create_file(archive) as stream:
            for batch in chain([first_batch], batches):
                members = (
                    gzip.compress(record, 6, mtime=0)
                    for record in batch["record"].to_pylist()
                )
                offsets, sizes = zip(
                    *((stream.tell(), stream.write(member)) for member in members)
                )
                index_cols = {
                    "archive": [archive] * len(batch),
                    "offset": offsets,
                    "size": sizes,
                }
                yield pa.record_batch({"record_id": batch["record_id"], **index_cols})

    serialized_df = records.select(
        field("headers", "WARC-Record-ID").alias("record_id"),
        serialize_record().alias("record"),
    )
    serialized_df.mapInArrow(write_partition, index_schema).write.parquet(
        str(folder / "index")
    )
    return records.sparkSession.read.schema(index_schema).parquet(str(folder / "index"))


def _iter_archive_records(archive: str) -> Iterator[dict]:
    with open_file(archive) as file:
        stream = io.BufferedReader(file, 1 << 20)
        try:
            yield from _parse_records(
                gzip.open(stream) if archive.endswith(".gz") else stream
            )
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield {"damage": str(error)}


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError("A record does not begin with a WARC version")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = b"".join(lines).decode(errors="replace")
        if not (
            length_match := re.search(r"(?im)^Content-Length:[ \t]*(\d+)", headers)
        ):
            raise ValueError("A record states no length")
        # Read in chunks, because a corrupt Content-Length could far exceed available memory.
        chunks, remaining_bytes = [], int(length_match[1])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))):
                raise EOFError("A record is cut off")
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        yield {"headers": headers, "block": b"".join(chunks)}
