"""Encode and decode WARC 1.1 records. Each is its own gzip member, so it can be read by offset."""

import gzip
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcRecord(NamedTuple):
    """A WARC record's header fields and HTTP response body."""

    fields: dict[str, str]
    payload: bytes


def escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a WARC header."""
    return quote(url or "about:blank", _URI_PUNCTUATION)


def encode_record(
    fields: Mapping[str, object], payload: bytes, payload_length: int
) -> bytes:
    """Encode a gzipped record, omitting null fields. A revisit has a length but no payload."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_length}"
    )
    block = http_header.encode() + _BLANK_LINE + payload
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return gzip.compress(record, compresslevel=1, mtime=0)


def decode_record(gzip_member: bytes) -> WarcRecord:
    """Decode one gzipped record, raising an error if it is corrupt."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("not a complete WARC record")
    return WarcRecord(fields, body[:length].partition(_BLANK_LINE)[2])
