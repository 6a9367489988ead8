"""WARC tests using synthetic responses, some of them deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import get_json_object, lit

from marketlake.llm import payloads
from marketlake.llm.derivatives import derive_records
from marketlake.llm.payloads import decode_body, parse_html
from marketlake.llm.warc import field, format_headers, read_archives, write_archives
from marketlake.session import literal_frame
from tests.comparing import assert_rows, physical_plan, collect_rows
from tests.llm.corpus import with_clashing_columns

PAGE = (
    '<!DOCTYPE html><html><head><meta name=author CONTENT="A &amp; B"><title> The\ntitle </title>'
    '<style>p{}</style><script src="/s.js">var t = "</p>";</script></head><body><!-- <p>hidden</p> -->'
    "<h1>Café</h1><p>one <b>bold</b>\n word &lt;3<br>1 < 2 <a title='a > b' href='../next?a=1&amp;b=2'>on</a>"
)
TEXT = "Café\none bold word <3\n1 < 2 on"


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def response(
    name: str, body: bytes, http_headers: str = "Content-Type: text/html\r\n"
) -> tuple[str, bytes]:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n".encode() + body
    headers = (
        f"WARC-Type: response\r\nwarc-record-id: <urn:test:{name}>\r\nWARC-Date: 2026-02-03T04:05:06Z\r\n"
        f"WARC-Target-URI: https://example.org/a/b/{name}\r\nWARC-Block-Digest: {digest(block)}\r\n"
        f"WARC-Payload-Digest: {digest(body)}\r\nContent-Length: {len(block)}\r\n"
    )
    return headers, block


def records(spark, rows):
    return literal_frame(spark, rows, "headers string, block binary").coalesce(2)


def parse_header_fields(headers: str) -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in headers.splitlines()]


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    headers, block = response(
        "page",
        PAGE.encode(),
        "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c\r\n",
    )
    derived_df = derive_records(
        with_clashing_columns(records(spark, [(headers, block)]))
    )
    conversion, metadata = sorted(derived_df.collect())
    assert conversion.block.decode() == TEXT and "Exchange" not in physical_plan(
        derived_df
    )

    for record, sibling in ((conversion, metadata), (metadata, conversion)):
        assert dict(parse_header_fields(record.headers)) == {
            "WARC-Type": record.record_type,
            "WARC-Record-ID": record.record_id,
            "WARC-Date": "2026-02-03T04:05:06Z",
            "WARC-Target-URI": "https://example.org/a/b/page",
            "WARC-Refers-To": "<urn:test:page>",
            "WARC-Concurrent-To": sibling.record_id,
            "Source-Block-Digest": digest(block),
            "Source-Payload-Digest": digest(PAGE.encode()),
            "WARC-Block-Digest": digest(record.block),
            "Content-Type": record.content_type,
            "Content-Length": str(len(record.block)),
        }
    assert json.loads(metadata.block) == {
        "warc_headers": [
            {"name": name, "value": value}
            for name, value in parse_header_fields(headers)
        ],
        "block_digest": {
            "stated": digest(block),
            "actual": digest(block),
            "holds": True,
        },
        "payload_digest": {
            "stated": digest(PAGE.encode()),
            "actual": digest(PAGE.encode()),
            "holds": True,
        },
        "http_status": 200,
        "http_headers": [
            {"name": "Content-Type", "value": "text/html"},
            {"name": "Vary", "value": "a"},
            {"name": "Vary", "value": "b, c"},
        ],
        "payload_bytes": len(PAGE.encode()),
        "title": "The title",
        "metas": [{"name": "author", "content": "A & B"}],
        "links": [
            {"element": "script", "url": "https://example.org/s.js"},
            {"element": "a", "url": "https://example.org/a/next?a=1&b=2"},
        ],
    }


def test_edge_case_responses_yield_metadata_and_any_extractable_text(spark, long_text):
    gzipped = gzip.compress("<p>é".encode("cp1252"))
    chunked = b"5;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    http_headers = "content-type: text/html; charset=cp1252\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n"
    tampered = response("tampered", b"old")
    rows = [
        response("encoded", chunked, http_headers),
        *[
            response(
                "plain",
                b"<b> stays\xff",
                "Content-Type: text/plain; charset=nonsense\r\n",
            )
        ]
        * 2,
        response("empty", b"", ""),
        response("long", f"<p>{long_text}".replace("\n", "<p>").encode()),
        response("image", b"\x89PNG", "Content-Type: image/png\r\n"),
        response("broken", b"\xff not gzip", "Content-Encoding: gzip\r\n"),
        (tampered[0], tampered[1].replace(b"old", b"new")),
        ("WARC-Type: response\r\n", None),
        ("WARC-Type: request\r\n", b"GET / HTTP/1.1\r\n\r\n"),
        (None, None),
    ]
    derived_df = derive_records(records(spark, rows)).selectExpr(
        "regexp_extract(refers_to, 'test:(.*)>') AS name",
        "record_type",
        "string(block) AS block",
        "problem",
    )
    assert_rows(
        derived_df.filter("record_type = 'conversion'").select("name", "block"),
        [("encoded", "é"), *[("plain", "<b> stays\ufffd")] * 2, ("empty", "")]
        + [("long", long_text), ("tampered", "new")],
    )
    valid_rows = [
        (name, None, "true") for name in ("encoded", "plain", "plain", "empty", "long")
    ]
    digest_matches = get_json_object("block", "$.block_digest.holds")
    assert_rows(
        derived_df.filter("record_type = 'metadata'").select(
            "name", "problem", digest_matches
        ),
        [
            *valid_rows,
            ("image", "no text", "true"),
            ("broken", "damaged compression", "true"),
        ]
        + [("tampered", None, "false"), (None, "no HTTP response", None)],
    )
    assert derive_records(records(spark, [])).isEmpty()


def test_archives_round_trip_and_index_supports_random_access(spark, tmp_path):
    responses_df = records(
        spark, [response(f"p{i}", b"WARC/1.1\r\n\r\n" * i) for i in range(6)]
    )
    all_records_df = responses_df.unionByName(
        derive_records(responses_df).select("headers", "block")
    )
    index_df = write_archives(all_records_df, tmp_path / "my crawl")
    assert_rows(
        read_archives(spark, tmp_path).select("headers", "block"),
        collect_rows(all_records_df),
    )

    entry = index_df.filter("record_id = '<urn:test:p4>'").first()
    gzip_member = Path(entry.archive.removeprefix("file:")).read_bytes()[
        entry.offset : entry.offset + entry.size
    ]
    headers, block = response("p4", b"WARC/1.1\r\n\r\n" * 4)
    assert (
        gzip.decompress(gzip_member)
        == f"WARC/1.1\r\n{headers}\r\n".encode() + block + b"\r\n\r\n"
    )


def test_corrupt_archive_yields_valid_records_and_reports_error(spark, tmp_path):
    record = b"WARC/1.0\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes(record + record[:-6])
    (tmp_path / "junk.warc.gz").write_bytes(gzip.compress(record + b"junk"))
    assert_rows(
        read_archives(spark, tmp_path).select("block", "damage"),
        [(b"body", None)] * 2
        + [
            (None, "A record is cut off"),
            (None, "A record does not begin with a WARC version"),
        ],
    )


def test_format_headers_prevents_header_injection(spark):
    headers = format_headers(
        {"WARC-Target-URI": lit("x\r\nWARC-Type: forged"), "Absent": lit(None)}
    )
    formatted_df = spark.range(1).select(headers, field(headers, "WARC-Type"))
    assert_rows(formatted_df, [("WARC-Target-URI: x%0D%0AWARC-Type: forged\r\n", None)])


@pytest.mark.parametrize(
    "unclosed", ["<!--", "<script>", "<a href='", "<a ", "<script ", "<?"]
)
def test_unclosed_markup_is_parsed_in_single_pass(unclosed):
    assert parse_html("seen" + unclosed * 100_000, "")["text"] == "seen"


def test_parse_html_tolerates_invalid_urls_and_character_references():
    markup = (
        f"<base href=//other.example/x/><a href=y>&#{'9' * 5000};<a href='http://[bad'>"
    )
    page = parse_html(markup, "https://example.org")
    assert page["text"] == "\ufffd" and page["links"] == [
        ("a", "https://other.example/x/y"),
        ("a", "http://[bad"),
    ]


def test_decompression_bomb_is_rejected(monkeypatch):
    monkeypatch.setattr(payloads, "MAX_INFLATED_BYTES", 1000)
    with pytest.raises(ValueError, match="too far"):
        decode_body(gzip.compress(bytes(2000)), "", "gzip")
