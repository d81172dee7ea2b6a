"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CONTROL_CHARACTER_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_MAX_LINE_BYTES = 1 << 20
_MAX_BLOCK_BYTES = (1 << 31) - 1

HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


class MalformedRecord(ValueError):
    """Raised for invalid WARC or HTTP data. The message is a short error code."""


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters so that the URL is valid in a header."""
    return _CONTROL_CHARACTER_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", url)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return b"".join(
        [_CRLF.join([b"WARC/1.1", *lines]), _DOUBLE_CRLF, block, _DOUBLE_CRLF]
    )


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r\n")
    return fields


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record.

    Blocks are read by ``Content-Length``, so they may contain arbitrary bytes.
    """
    while version := stream.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedRecord("not_a_record")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _parse_header_fields(lines)
        length = parse_int64(fields.get("content-length"))
        if length is None or not 0 <= length <= _MAX_BLOCK_BYTES:
            raise MalformedRecord("bad_length")
        block = stream.read(length)
        if len(block) < length:
            raise MalformedRecord("cut_short")
        yield fields, block


def parse_int64(value: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, or return None if it is missing or invalid."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [HTTP_RESPONSE_HEADER, *(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])]
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response, without chunk framing, chunk extensions or trailers."""
    header, separator, body = block.partition(_DOUBLE_CRLF)
    if not separator or not header.startswith(b"HTTP/"):
        raise MalformedRecord("not_http")
    if (
        "chunked"
        not in _parse_header_fields(header.split(_CRLF)[1:])
        .get("transfer-encoding", "")
        .lower()
    ):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        start = size_line.end()
        end = start + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        offset = end + len(_CRLF)
        if body[end:offset] != _CRLF:
            break
        chunks.append(body[start:end])
    raise MalformedRecord("bad_chunks")
