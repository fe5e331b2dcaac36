"""Streaming reader and writer for WARC 1.1 (ISO 28500) records in a single file, one payload chunk at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 1 << 20

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A slice of a record's payload, with the cumulative size and base32 SHA-1 digest through this chunk."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    http_head: bytes
    data: bytes
    bytes_so_far: int
    digest_so_far: str


class CorruptArchiveError(ValueError):
    """Raised when a record is malformed, truncated, or inconsistent with its headers."""


def write_record(
    stream: BinaryIO,
    headers: dict[str, str],
    http_head: bytes,
    payload: Iterable[bytes],
    compression_level: int,
) -> None:
    """Append one record as a gzip member of its own. ``headers`` must declare the true ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    if any("\r" in line or "\n" in line for line in lines):
        raise CorruptArchiveError(f"a header holds a line break: {headers}")
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    stream.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head
        )
    )
    content_length = len(http_head)
    for data in payload:
        stream.write(compressor.compress(data))
        content_length += len(data)
    if content_length != _parse_content_length(_lowercase_header_names(headers)):
        raise CorruptArchiveError(
            f"a record has {content_length} bytes, but declares {headers}"
        )
    stream.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of each record in a buffered, uncompressed stream. An empty payload yields one empty chunk."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record_chunks(stream, chunk_bytes)
        elif line.strip():
            raise CorruptArchiveError(f"expected a record, but found {line[:40]!r}")


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    headers = _parse_header_fields(_read_header_block(stream, MAX_HEADER_BYTES))
    fields = _lowercase_header_names(headers)
    record_id = fields.get("warc-record-id")
    content_length = _parse_content_length(fields)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_head = _read_header_block(stream, content_length) if is_http else b""
    payload_size = content_length - len(http_head)
    bytes_read = 0
    hasher = hashlib.sha1()
    for chunk_no in count():
        bytes_to_read = min(chunk_bytes, payload_size - bytes_read)
        data = stream.read(bytes_to_read)
        if len(data) < bytes_to_read:
            raise CorruptArchiveError(f"the archive ends inside record {record_id}")
        hasher.update(data)
        bytes_read += bytes_to_read
        digest = base64.b32encode(hasher.digest()).decode()
        yield Chunk(
            record_id,
            chunk_no,
            bytes_read == payload_size,
            headers,
            http_head,
            data,
            bytes_read,
            digest,
        )
        if bytes_read == payload_size:
            return


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read through the first empty line, consuming at most ``max_bytes`` bytes."""
    header_block = bytearray()
    while line := stream.readline(min(max_bytes, MAX_HEADER_BYTES) - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header_block) >= MAX_HEADER_BYTES:
        raise CorruptArchiveError(f"headers are longer than {MAX_HEADER_BYTES} bytes")
    return bytes(header_block)


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    """Parse headers, joining folded lines with a space and repeated fields (case-insensitive) with a comma."""
    fields: dict[str, str] = {}
    name, canonical_names = None, {}
    for line in header_block.decode(errors="replace").rstrip("\r\n").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        else:
            name, _, value = (part.strip(" \t\r") for part in line.partition(":"))
            name = canonical_names.setdefault(name.lower(), name)
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _lowercase_header_names(headers: dict[str, str]) -> dict[str, str]:
    return {name.lower(): value for name, value in headers.items()}


def _parse_content_length(fields: dict[str, str]) -> int:
    raw_length = fields.get("content-length", "")
    if not raw_length.isdecimal():
        raise CorruptArchiveError(f"a record has no valid Content-Length: {fields}")
    return int(raw_length)
