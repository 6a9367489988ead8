"""Decode HTTP response bodies and extract text and links from their HTML."""

from __future__ import annotations

import html
import re
import zlib
from contextlib import suppress
from urllib.parse import urljoin

# Maximum decompressed body size. Larger bodies raise an error, so a decompression bomb cannot crash an executor.
MAX_INFLATED_BYTES = 256 << 20

# Elements that start a new line.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unclosed markup extends to the end of the page, as in a browser, so no input is scanned twice.
_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(script|style|template|title)(?=[\s/>]){_ATTRIBUTES}(.*?)(?:</\1\s*>|\Z)"
    rf"|<(/?[a-z][^\s/>]*+){_ATTRIBUTES}",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")


def decode_body(body: bytes, content_type: str, encodings: str) -> str:
    """Decode a body to text, given the response's Content-Encoding and Transfer-Encoding in that order.

    Uses the charset from the header, falling back to the markup and then UTF-8. Invalid bytes become U+FFFD.
    Raises `ValueError` for an unknown encoding or corrupt compressed data.
    """
    for encoding in reversed(re.findall(r"[\w-]+", encodings.lower())):
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            body = _decompress(body)
        elif encoding != "identity":
            raise ValueError(f"unknown encoding {encoding}")
    for charset in _CHARSET.findall(f"{content_type} {body[:1024].decode('latin-1')}"):
        with suppress(LookupError, UnicodeError):
            return (
                body.decode(charset, "replace")
                .encode(errors="replace")
                .decode("utf-8-sig")
            )
    return body.decode("utf-8-sig", "replace")


def parse_html(markup: str, url: str) -> dict:
    """Extract a page's `title`, visible `text` (one line per block), `metas`, and `links` as absolute URLs."""
    titles = []
    bases = []
    metas = []
    links = []
    lines = [[]]
    end = 0
    for match in _MARKUP.finditer(markup):
        lines[-1].append(markup[end : match.start()])
        end, element = match.end(), (match[1] or match[4] or "").lower()
        if element.lstrip("/") in _BLOCK_ELEMENTS:
            lines.append([])
        elif element == "title":
            titles.append(_normalize_whitespace(match[3]))
        elif element in ("meta", "base") or element in _LINK_ATTRIBUTES:
            attr_matches = reversed(_ATTRIBUTE.findall(match[2] or match[5] or ""))
            attrs = {
                name.lower(): _normalize_whitespace("".join(value))
                for name, *value in attr_matches
            }
            if element == "meta":
                metas.append(list(attrs.items()))
            elif target := attrs.get(_LINK_ATTRIBUTES.get(element, "href")):
                (bases if element == "base" else links).append((element, target))
    lines[-1].append(markup[end:])

    base_url = _resolve_url(url, bases[0][1]) if bases else url
    return {
        "title": titles[0] if titles else None,
        "text": "\n".join(
            filter(None, (_normalize_whitespace("".join(line)) for line in lines))
        ),
        "metas": metas,
        "links": [
            (element, _resolve_url(base_url, target)) for element, target in links
        ],
    }


def _normalize_whitespace(text: str) -> str:
    if "&" in text:
        # Python rejects integer strings with thousands of digits, and a valid code point has at most seven.
        text = html.unescape(re.sub(r"&#\d{100,};?", "�", text))
    return " ".join(text.split())


def _resolve_url(base_url: str, target: str) -> str:
    try:
        return urljoin(base_url, target)
    except ValueError:
        return target


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body without a leading chunk size is returned unchanged.
    """
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks or size_match else body


def _decompress(body: bytes) -> bytes:
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_INFLATED_BYTES + 1
            )
            if len(decompressed) > MAX_INFLATED_BYTES:
                raise ValueError("inflates too far")
            return decompressed
    raise ValueError("damaged compression")
