"""Serialize and parse WARC 1.1 HTTP response records, and build SURT keys for indexing them."""

from __future__ import annotations

import gzip
import re
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_URL_PARTS = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(:\d+)?([^#]*)"
)


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the payload without HTTP headers."""

    fields: Mapping[str, str]
    payload: bytes


def pack_record(
    fields: Mapping[str, object], http_header: str, payload: bytes
) -> bytes:
    """Serialize a record as a standalone gzip member to allow random access. Fields set to None are omitted."""
    block = http_header.encode() + _BLANK_LINE + payload
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]),
        compresslevel=4,
        mtime=0,
    )


def unpack_record(data: bytes) -> Record:
    """Parse one gzipped or uncompressed record. Raises ``ValueError`` if it is invalid or truncated."""
    header, _, body = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    size = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= size <= len(body):
        raise ValueError("The bytes are not a whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(
        fields, body[:size].partition(_BLANK_LINE)[2] if is_http else body[:size]
    )


def escape_header_url(url: str) -> str:
    """Percent-encode spaces and control characters so the URL cannot terminate a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def to_surt_key(url: str) -> str:
    """Return the URL's SURT key: lowercased, with the host reversed so a site's pages sort together."""
    match = _URL_PARTS.match(url.lower())
    if not match:
        return url.lower()
    host, port, path = match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}"
