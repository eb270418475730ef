"""Serialise and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import zlib
from collections.abc import Mapping
from typing import NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


class WarcRecord(NamedTuple):
    """The WARC headers, HTTP headers and payload of a response or revisit record."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise and gzip one record, omitting headers whose value is None."""
    header_bytes = _serialise_headers(
        _VERSION, {**headers, "Content-Length": len(block)}
    )
    return zlib.compress(header_bytes + block + _BLANK_LINE, level, _GZIP_WBITS)


def build_http_headers(content_length: int) -> bytes:
    """Build the HTTP status line and headers for an HTML response of ``content_length`` bytes."""
    return _serialise_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": content_length},
    )


def parse_record(gzip_member: bytes | memoryview) -> WarcRecord:
    """Parse one compressed record containing an HTTP response. Raises ``ValueError`` if it is corrupt."""
    try:
        header_bytes, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
        headers = _parse_headers(header_bytes)
        length = int(headers["Content-Length"])
    except (zlib.error, KeyError) as error:
        raise ValueError("Not a compressed WARC record") from error
    if not header_bytes.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("A WARC record does not have its stated length")
    http_header_bytes, _, payload = body[:length].partition(_BLANK_LINE)
    return WarcRecord(headers, _parse_headers(http_header_bytes), payload)


def _serialise_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:])
