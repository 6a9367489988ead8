"""Derive metadata and plain-text conversion records from WARC response records."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat_ws,
    decode,
    expr,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marketlake.llm.payloads import decode_body, parse_html
from marketlake.llm.warc import field, format_headers, labelled_digest, record_id

_PAGE_SCHEMA = (
    "title string, text string, metas array<map<string, string>>, "
    "links array<struct<element: string, url: string>>, problem string"
)


def derive_records(records: DataFrame) -> DataFrame:
    """Return a `metadata` record for each response in `records`, and a `conversion` record for each that has text.

    Both reference the response in WARC-Refers-To and each other in WARC-Concurrent-To, and inherit its URI, date
    and digests. The conversion block is the visible text. The metadata block is JSON with all WARC and HTTP headers
    of the response, whether its SHA-1 digests are valid, and the page's title, meta elements and links. The result
    can be passed directly to `write_archives`. No shuffle is required.

    A non-HTTP, non-text or undecodable response gets only a metadata record, with the reason in `problem`; an empty
    body gives an empty conversion. Missing fields are omitted. Record ids are derived from the response, so
    duplicate rows produce duplicate records. Other record types, null headers and extra columns are ignored.
    """
    pages = _parse_pages(_parse_responses(records))

    def build_record_id(record_type: str) -> Column:
        return record_id(
            lit(record_type), col("source_headers"), col("actual_block_digest")
        )

    def build_record(
        record_type: str, concurrent_to: Column, content_type: str, block: Column
    ) -> Column:
        return struct(
            lit(record_type).alias("record_type"),
            build_record_id(record_type).alias("record_id"),
            concurrent_to.alias("concurrent_to"),
            lit(content_type).alias("content_type"),
            block.cast("binary").alias("block"),
        )

    text = col("page.text")
    derived_records = array(
        build_record(
            "metadata",
            when(text.isNotNull(), build_record_id("conversion")),
            "application/json",
            _build_metadata_json(),
        ),
        build_record(
            "conversion", build_record_id("metadata"), "text/plain; charset=utf-8", text
        ),
    )
    inherited_columns = [
        "refers_to",
        "target_uri",
        "date",
        "source_block_digest",
        "source_payload_digest",
    ]
    headers = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": col("concurrent_to"),
        "Source-Block-Digest": col("source_block_digest"),
        "Source-Payload-Digest": col("source_payload_digest"),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": col("content_type"),
        "Content-Length": length("block"),
    }
    return (
        pages.select(inline(derived_records), *inherited_columns, "page.problem")
        .where("block IS NOT NULL")
        .withColumn("block_digest", labelled_digest("block"))
        .withColumn("headers", format_headers(headers))
    )


def _parse_responses(records: DataFrame) -> DataFrame:
    """Split each response record into its `http` header section and `payload`, with declared and computed digests."""
    # Latin-1 has one byte per character, so the header length is also the payload's byte offset.
    http_headers = regexp_extract(
        decode("block", "ISO-8859-1"), r"(?s)\AHTTP/.*?\n\r?\n", 0
    )
    return (
        records.select(
            col("headers").alias("source_headers"),
            coalesce("block", lit(b"")).alias("block"),
        )
        .where(lower(field("source_headers", "WARC-Type")) == "response")
        .withColumn("http", http_headers)
        .withColumn("payload", expr("substring(block, length(http) + 1)"))
        .withColumns(
            {
                "refers_to": field("source_headers", "WARC-Record-ID"),
                "target_uri": field("source_headers", "WARC-Target-URI"),
                "date": field("source_headers", "WARC-Date"),
                "source_block_digest": field("source_headers", "WARC-Block-Digest"),
                "source_payload_digest": field("source_headers", "WARC-Payload-Digest"),
                "actual_block_digest": labelled_digest("block"),
                "actual_payload_digest": labelled_digest("payload"),
            }
        )
    )


def _parse_pages(responses: DataFrame) -> DataFrame:
    page_type = to_arrow_type(StructType.fromDDL(_PAGE_SCHEMA))

    def parse_page(
        payload: bytes | None, content_type: str, encodings: str, url: str
    ) -> dict:
        if payload is None:
            return {"problem": "no HTTP response"}
        media_type = content_type.partition(";")[0].strip().lower()
        is_markup = media_type in ("", "text/html", "application/xhtml+xml")
        if not is_markup and not media_type.startswith("text/"):
            return {"problem": "no text"}
        try:
            text = decode_body(payload, content_type, encodings)
        except ValueError as error:
            return {"problem": str(error)}
        return parse_html(text, url) if is_markup else {"text": text}

    def parse_batch(payloads, content_types, encodings, urls):
        columns = (
            column.to_pylist() for column in (payloads, content_types, encodings, urls)
        )
        return pa.array(list(map(parse_page, *columns)), page_type)

    page = arrow_udf(parse_batch, _PAGE_SCHEMA).asNondeterministic()(
        when(col("http") != "", col("payload")),
        concat_ws("", field("http", "Content-Type")),
        concat_ws(
            ",", field("http", "Content-Encoding"), field("http", "Transfer-Encoding")
        ),
        concat_ws("", "target_uri"),
    )
    return responses.withColumn("page", page)


def _build_metadata_json() -> Column:
    """Build the JSON block of a metadata record. Headers are lists because a field can occur more than once."""

    def parse_headers(headers_col: str) -> Column:
        lines = regexp_extract_all(
            headers_col, lit(r"(?md)^[^\s:]+:.*(?:\n[ \t].*)*+"), 0
        )
        return transform(
            lines,
            lambda line: struct(
                substring_index(line, ":", 1).alias("name"),
                btrim(regexp_replace(line, r"^[^:]*:|\r?\n", ""), lit(" \t\r")).alias(
                    "value"
                ),
            ),
        )

    def verify_digest(part: str) -> Column:
        declared = col(f"source_{part}_digest")
        actual = col(f"actual_{part}_digest")
        is_valid = when(
            declared.rlike("(?i)^sha1:[a-z2-7]{32}$"), lower(declared) == lower(actual)
        )
        return struct(
            declared.alias("stated"), actual.alias("actual"), is_valid.alias("holds")
        ).alias(f"{part}_digest")

    return to_json(
        struct(
            parse_headers("source_headers").alias("warc_headers"),
            verify_digest("block"),
            verify_digest("payload"),
            regexp_extract("http", r"\AHTTP/\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("http_status"),
            parse_headers("http").alias("http_headers"),
            length("payload").alias("payload_bytes"),
            *(
                col("page")[name].alias(name)
                for name in ("title", "metas", "links", "problem")
            ),
        )
    )
