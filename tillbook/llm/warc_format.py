"""Serialize and parse WARC 1.1 records and their Zstandard framing (both specified by the IIPC).

An archive may begin with a skippable frame containing an optionally compressed dictionary.
Each subsequent frame holds one complete record, allowing random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
# Arrow's size limit for one value. Frames that decompress to more are reported as corrupt.
MAX_RECORD_BYTES = (1 << 31) - 1
READ_CHUNK_BYTES = 1 << 20

BLANK_LINE = b"\r\n\r\n"
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
HEADER_VALUE_PATTERNS = {
    "warc-record-id": re.compile(r"<[^\s<>]+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
HEADER_LINE_PATTERN = re.compile(r"([!-9;-~]+):(.*)")


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and the payload excludes HTTP headers."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_digest_header(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def parse_digest_header(header: str) -> bytes | None:
    """Decode a base32 or hex SHA-1 digest header. Return None for other algorithms."""
    algorithm, _, value = header.partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            bytes.fromhex(value)
            if len(value) == 40
            else base64.b32decode(value, casefold=True)
        )
    except ValueError as error:
        raise WarcError("unreadable digest") from error


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block length and digest and omitting headers set to None."""
    digest = format_digest_header(hashlib.sha1(block).digest())
    all_headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ]
    return BLANK_LINE.join(["\r\n".join([VERSIONS[-1], *lines]).encode(), block, b""])


def parse_record(data: bytes) -> Record:
    """Parse ``data`` as exactly one record, validating its headers, length and digests."""
    raw_headers, _, rest = data.partition(BLANK_LINE)
    version, fields = _parse_header_lines(raw_headers)
    if version not in VERSIONS:
        raise WarcError("no WARC version line")
    if None in fields:
        raise WarcError("malformed header line")
    headers = dict(fields)
    names = [name for name, _ in fields]
    for name in (
        *REQUIRED_HEADERS,
        *REQUIRED_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if names.count(name) != 1:
            raise WarcError(f"{name} is missing or repeated")
        if name in HEADER_VALUE_PATTERNS and not HEADER_VALUE_PATTERNS[name].fullmatch(
            headers[name]
        ):
            raise WarcError(f"{name} is malformed")
    length = int(headers["content-length"])
    if rest[length:] != BLANK_LINE:
        raise WarcError("content-length does not match the frame")

    http_headers, payload = {}, rest[:length]
    _check_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = payload.partition(BLANK_LINE)
        http_headers = dict(filter(None, _parse_header_lines(raw_headers)[1]))
    has_full_payload = (
        headers["warc-type"] != "revisit" and "warc-truncated" not in headers
    )
    _check_digest(headers, "warc-payload-digest", payload if has_full_payload else None)
    return Record(headers, http_headers, payload)


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores ``dictionary`` at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        DICTIONARY_MAGIC.to_bytes(4, "little")
        + len(compressed).to_bytes(4, "little")
        + compressed
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield ``(offset, record)`` for each record, or ``(offset, error)`` for a corrupt frame.

    Reading continues after a corrupt record, but stops if the next frame can't be located.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            if magic_bytes == zstandard.FRAME_HEADER:
                frame = _read_frame(stream)
                try:
                    yield offset, parse_record(_decompress_frame(decompressor, frame))
                except WarcError as error:
                    yield offset, error
            elif (magic := int.from_bytes(magic_bytes, "little")) in SKIPPABLE_MAGICS:
                content = _read_exactly(
                    stream, int.from_bytes(_read_exactly(stream, 4), "little")
                )
                if magic == DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content)
            else:
                raise WarcError("not a Zstandard frame")
            offset = stream.tell()
    except WarcError as error:
        yield offset, error


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decompress_frame(zstandard.ZstdDecompressor(), dictionary)
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    except zstandard.ZstdError as error:
        raise WarcError("unusable dictionary") from error


def _read_frame(stream: BinaryIO) -> bytes:
    """Read the frame whose magic number was just consumed, using its block sizes (RFC 8878)."""
    frame = bytearray(zstandard.FRAME_HEADER + _read_exactly(stream, 1))
    has_checksum = frame[4] & 4
    frame += _read_exactly(
        stream, zstandard.frame_header_size(bytes(frame)) - len(frame)
    )
    is_last = False
    while not is_last:
        block_header = _read_exactly(stream, 3)
        header_bits = int.from_bytes(block_header, "little")
        is_last = header_bits & 1
        is_rle_block = (header_bits >> 1) & 3 == 1
        frame += block_header + _read_exactly(
            stream, 1 if is_rle_block else header_bits >> 3
        )
    return bytes(frame + _read_exactly(stream, 4 if has_checksum else 0))


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = _read_up_to(stream, size)
    if len(data) < size:
        raise WarcError("the archive is cut off")
    return data


def _read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, so a corrupt size can't trigger a huge allocation."""
    chunks = []
    while size and (chunk := stream.read(min(size, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    try:
        return _read_up_to(decompressor.stream_reader(frame), MAX_RECORD_BYTES)
    except zstandard.ZstdError as error:
        raise WarcError(f"damaged frame: {error}") from error


def _parse_header_lines(raw_headers: bytes) -> tuple[str, list[tuple[str, str] | None]]:
    """Return the start line and a (name, value) pair per header, with None for malformed lines."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    matches = map(HEADER_LINE_PATTERN.fullmatch, lines)
    return start_line, [
        match and (match[1].lower(), match[2].strip(" \t")) for match in matches
    ]


def _check_digest(headers: Mapping[str, str], name: str, data: bytes | None) -> None:
    expected = parse_digest_header(headers.get(name, ""))
    if None not in (expected, data) and expected != hashlib.sha1(data).digest():
        raise WarcError(f"{name} does not match")
