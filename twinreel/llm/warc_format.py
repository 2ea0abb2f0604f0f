"""Streaming reader and writer for WARC files (ISO 28500). Both buffer at most one payload chunk at a time."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

LINE_END = "\r\n"

_RECORD_END = 2 * LINE_END.encode()
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 1 << 24


class Chunk(NamedTuple):
    """A payload chunk with its record's raw WARC and HTTP headers, including their terminating blank lines."""

    record_id: str
    chunk_no: int
    warc_head: str
    http_head: bytes
    data: bytes


def field_pattern(name: str) -> str:
    """Return a regex, valid in both Python and Spark, that captures the value of a header field."""
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def write_record(
    stream: BinaryIO, first_chunk: Chunk, remaining_chunks: Iterator[Chunk], level: int
) -> None:
    """Write a record as one gzip member, consuming ``remaining_chunks`` until its declared length is reached.

    Raises ValueError if chunks are missing, out of order, or don't match the length or SHA-1 in the header.
    """
    compressor = zlib.compressobj(level, wbits=_GZIP_MEMBER)
    hasher = hashlib.sha1()
    stream.write(
        compressor.compress(first_chunk.warc_head.encode() + first_chunk.http_head)
    )
    remaining_bytes = _block_bytes(first_chunk.warc_head) - len(first_chunk.http_head)
    for chunk_no, chunk in enumerate(itertools.chain([first_chunk], remaining_chunks)):
        if (chunk.record_id, chunk.chunk_no) != (first_chunk.record_id, chunk_no):
            raise ValueError(f"record {first_chunk.record_id} lacks chunk {chunk_no}")
        hasher.update(chunk.data)
        stream.write(compressor.compress(chunk.data))
        remaining_bytes -= len(chunk.data)
        if remaining_bytes <= 0:
            break
    if (
        remaining_bytes
        or _digest_matches(first_chunk.warc_head, _base32(hasher.digest())) is False
    ):
        raise ValueError(
            f"the chunks of record {first_chunk.record_id} don't match its head"
        )
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield the fields of each :class:`Chunk` in a plain or gzipped file, followed by read-time metadata.

    The metadata is a last-chunk flag, the cumulative payload size and base32 SHA-1, and, for a record's last chunk,
    whether that digest matches the declared one. Raises an error if the file is truncated or isn't WARC.
    """
    stream = io.BufferedReader(file)
    if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline(_MAX_HEADER_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record can't begin with {version[:40]!r}")
        warc_header = (version + _read_header(stream, _MAX_HEADER_BYTES)).decode(
            errors="replace"
        )
        block_bytes = _block_bytes(warc_header)
        record_id = _get_header_field(warc_header, "WARC-Record-ID")
        is_http = (
            _get_header_field(warc_header, "Content-Type")
            .lower()
            .startswith("application/http")
        )
        http_header = (
            _read_header(stream, min(block_bytes, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        payload_bytes = block_bytes - len(http_header)
        hasher = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_bytes)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise EOFError(f"the file ends inside record {record_id}")
            hasher.update(data)
            running_digest = _base32(hasher.digest())
            is_last = end == payload_bytes
            is_intact = (
                _digest_matches(warc_header, running_digest) if is_last else None
            )
            yield *Chunk(
                record_id, chunk_no, warc_header, http_header, data
            ), is_last, end, running_digest, is_intact


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping at ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _get_header_field(header: str, name: str) -> str:
    match = re.search(field_pattern(name), header)
    return match[1].strip() if match else ""


def _block_bytes(warc_header: str) -> int:
    length = _get_header_field(warc_header, "Content-Length")
    if not length.isdecimal():
        raise ValueError(f"a WARC record has no length: {warc_header[:200]!r}")
    return int(length)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _digest_matches(warc_header: str, digest: str) -> bool | None:
    """Check ``digest`` against the declared SHA-1. Return None if there is none or the record lacks its full payload."""
    algorithm, _, declared = (
        _get_header_field(warc_header, "WARC-Payload-Digest").upper().partition(":")
    )
    is_partial = _get_header_field(
        warc_header, "WARC-Type"
    ) == "revisit" or _get_header_field(warc_header, "WARC-Segment-Number")
    if algorithm != "SHA1" or is_partial:
        return None
    return declared == digest or declared == base64.b32decode(digest).hex().upper()
