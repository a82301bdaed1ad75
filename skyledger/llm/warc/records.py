"""Serialize and parse WARC records. Headers are parsed eagerly, and content blocks are read on demand."""

import functools
import gzip
import io
import struct
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip member header whose extra field "ML" stores the member's remaining length, so readers can
# skip it without decompressing. Other gzip readers ignore the field.
_SIZED_MEMBER_HEADER = (
    _GZIP_MAGIC + b"\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sH", 12, b"ML", 8)
)
_HEADER_CHUNK_BYTES = 512


class CorruptArchiveError(ValueError):
    """Raised when the input is not a complete sequence of WARC records."""


class Record(NamedTuple):
    """A WARC record with lowercase header names. Call ``read_block`` at most once, before advancing the iterator."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding ``Content-Length``. If ``compress`` is set, return a standalone gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError(f"A WARC header can't hold a line break: {dict(headers)}")
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    body = zlib.compress(record, level=1, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record) % 2**32
    )
    return _SIZED_MEMBER_HEADER + struct.pack("<Q", len(body)) + body


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable file that is uncompressed, gzipped as a whole or gzipped per record."""
    file_size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)
    while (prefix := file.read(len(_SIZED_MEMBER_HEADER) + 8))[
        :-8
    ] == _SIZED_MEMBER_HEADER:
        offset += len(prefix) + struct.unpack("<Q", prefix[-8:])[0]
        if offset > file_size:
            raise CorruptArchiveError("The last record is cut short.")
        yield _read_member(file, offset)
        file.seek(offset)
    file.seek(offset)
    yield from _read_stream(
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_GZIP_MAGIC)
        else file
    )


def split_block(block: bytes, content_type: str | None) -> tuple[str | None, bytes]:
    """Return the HTTP status line and headers (None for non-HTTP blocks) and the payload, decoded if chunked."""
    if not (content_type or "").startswith("application/http"):
        return None, block
    message, lines = io.BytesIO(block), []
    while line := message.readline().rstrip(b"\r\n"):
        lines.append(line)
    is_chunked = (
        "chunked" in _parse_fields(lines[1:]).get("transfer-encoding", "").lower()
    )
    body = message.read()
    return b"\r\n".join(lines).decode(errors="replace"), (
        _decode_chunked_body(body) if is_chunked else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        # Some crawlers store the decoded body but keep the original Transfer-Encoding header.
        return body
    return b"".join(chunks)


def _read_member(file: BinaryIO, end: int) -> Record:
    decompressor, decompressed = zlib.decompressobj(-15), b""
    while _BLANK_LINE not in decompressed:
        if not (chunk := file.read(min(_HEADER_CHUNK_BYTES, end - file.tell()))):
            raise CorruptArchiveError("A record ends within its header.")
        decompressed += decompressor.decompress(chunk)
    raw_headers = decompressed[: decompressed.index(_BLANK_LINE)]
    headers = _parse_headers(raw_headers.split(b"\r\n"))

    def read_block() -> bytes:
        record = decompressed + decompressor.decompress(file.read(end - file.tell()))
        if decompressor.unused_data[:4] != struct.pack("<I", zlib.crc32(record)):
            raise CorruptArchiveError("A record fails its checksum.")
        return record[len(raw_headers) + len(_BLANK_LINE) :][
            : int(headers["content-length"])
        ]

    return Record(headers, read_block)


def _read_stream(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        headers = _parse_headers(lines)
        length = int(headers["content-length"])
        end = stream.tell() + length
        yield Record(headers, functools.partial(stream.read, length))
        stream.seek(end)
        if stream.read(1) not in (b"\r", b"\n"):
            raise CorruptArchiveError(
                "A record doesn't end where its Content-Length says."
            )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    headers = _parse_fields(lines[1:])
    if (
        not lines[0].startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(
            f"Expected a record with a Content-Length, found {lines[0][:40]!r}."
        )
    return headers


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header fields, joining folded lines with a space and the values of a repeated field with a comma."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip(" \t")
            continue
        name, _, value = text.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
