"""Serialization and parsing of WARC 1.1 records, stored one per Zstandard frame.

An archive may start with a skippable frame containing the optionally compressed dictionary for
all its records. Readers ignore any other skippable frame. See the IIPC's "Zstandard
Compression for WARC Files" and RFC 8878.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"
HEADER_NAME = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
# Larger header sections or dictionaries are treated as corrupt. Content blocks have no size limit.
MAX_HEAD_BYTES = 64 << 20
_RUN_LENGTH_BLOCK = 1


class WarcFormatError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A record parsed from the frame at ``offset``, or the ``error`` raised while parsing it.

    ``headers`` is keyed by lowercase name. The content block is split into ``http_head`` (HTTP
    messages only) and ``payload``.
    """

    offset: int
    headers: Mapping[str, str]
    http_head: bytes = b""
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_sha256: str | None = None
    error: str | None = None


def skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a Zstandard skippable frame, which decompressors ignore."""
    return struct.pack("<II", magic, len(content)) + content


def format_message(
    first_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a message in the format shared by WARC records and HTTP messages."""
    lines = [first_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE + body


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest to the headers."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    return format_message(VERSIONS[-1], headers, block) + BLANK_LINE


def read_records(stream: BinaryIO, with_payloads: bool = True) -> Iterator[Record]:
    """Yield every record in an archive of any size, decompressing and validating it as a stream.

    A corrupt record is yielded with ``error`` set, and reading continues. Corruption that affects
    the next frame boundary or the dictionary is reported the same way, but stops the read.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            magic_number = int.from_bytes(magic, "little")
            if magic_number == zstandard.MAGIC_NUMBER:
                yield _decode_record(
                    offset, _iter_frame_blocks(stream), decompressor, with_payloads
                )
            elif magic_number in SKIPPABLE_MAGICS:
                size = int.from_bytes(_read_exact(stream, 4), "little")
                if size > MAX_HEAD_BYTES:
                    raise WarcFormatError(
                        f"skippable frame is over {MAX_HEAD_BYTES} bytes"
                    )
                content = _read_exact(stream, size)
                if magic_number == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(content)
            else:
                raise WarcFormatError("not a Zstandard frame")
            offset = stream.tell()
    except (WarcFormatError, zstandard.ZstdError) as error:
        yield Record(offset, {}, error=str(error))


def parse_digest(labelled_digest: str) -> tuple[str, str] | None:
    """Parse a base16 or base32 digest into (algorithm, hex), or None for an unknown algorithm."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value).hex()
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError as error:
        raise WarcFormatError(f"malformed digest {labelled_digest[:80]!r}") from error


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcFormatError("archive is cut short")
    return data


def _iter_frame_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield a frame's header and then its blocks, each of which decompresses to at most 128 KB."""
    prefix = zstandard.FRAME_HEADER + _read_exact(stream, 1)
    yield prefix + _read_exact(
        stream, zstandard.frame_header_size(prefix) - len(prefix)
    )
    has_checksum, is_last = prefix[-1] & 4, False
    while not is_last:
        header = _read_exact(stream, 3)
        fields = int.from_bytes(header, "little")
        is_last = fields & 1
        block_type = fields >> 1 & 3
        size = fields >> 3
        size = 1 if block_type == _RUN_LENGTH_BLOCK else size
        yield header + _read_exact(
            stream, size + (4 if is_last and has_checksum else 0)
        )


def _build_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        if zstandard.frame_content_size(content) > MAX_HEAD_BYTES:
            raise WarcFormatError(f"dictionary is over {MAX_HEAD_BYTES} bytes")
        content = zstandard.decompress(content, max_output_size=MAX_HEAD_BYTES)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_record(
    offset: int,
    frame: Iterator[bytes],
    decompressor: zstandard.ZstdDecompressor,
    with_payload: bool,
) -> Record:
    headers: dict[str, str] = {}
    try:
        head, body_chunks = _split_head(
            map(decompressor.decompressobj().decompress, frame)
        )
        headers = _parse_headers(head.decode())
        return _read_validated_record(offset, headers, body_chunks, with_payload)
    except (WarcFormatError, UnicodeDecodeError, zstandard.ZstdError) as error:
        for _ in frame:
            pass
        return Record(offset, headers, error=str(error))


def _split_head(chunks: Iterator[bytes]) -> tuple[bytes, Iterator[bytes]]:
    """Split a stream at the first blank line into its header section and the remaining chunks."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if BLANK_LINE in buffer[-len(chunk) - len(BLANK_LINE) :]:
            break
        if len(buffer) > MAX_HEAD_BYTES:
            raise WarcFormatError(f"head is over {MAX_HEAD_BYTES} bytes")
    head, _, rest = bytes(buffer).partition(BLANK_LINE)
    return head, chain([rest], chunks)


def _parse_headers(head: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head).split("\r\n")
    if version not in VERSIONS:
        raise WarcFormatError(f"unknown version line {version[:40]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not HEADER_NAME.fullmatch(name):
            raise WarcFormatError(f"malformed header {line[:80]!r}")
        name, value = name.lower(), value.strip(" \t")
        if name in headers and name in REQUIRED_HEADERS:
            raise WarcFormatError(f"repeated header {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_validated_record(
    offset: int,
    headers: Mapping[str, str],
    body_chunks: Iterator[bytes],
    with_payload: bool,
) -> Record:
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise WarcFormatError(f"missing header {', '.join(missing)}")
    if not DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcFormatError("malformed warc-date")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise WarcFormatError("malformed content-length")
    parse_digest(headers.get("warc-payload-digest", ""))
    block = _read_content_block(body_chunks, int(headers["content-length"]))
    http_head = b""
    payload = _verify_digest(block, headers, "warc-block-digest")
    if headers.get("content-type", "").startswith("application/http"):
        http_head, payload = _split_head(payload)
    # For revisit and partial records, the payload digest refers to content stored elsewhere.
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers["warc-type"] != "revisit" and not is_partial:
        payload = _verify_digest(payload, headers, "warc-payload-digest")
    payload_chunks = []
    size = 0
    digest = hashlib.sha256()
    for chunk in payload:
        size += len(chunk)
        digest.update(chunk)
        if with_payload:
            payload_chunks.append(chunk)
    content = b"".join(payload_chunks) if with_payload else None
    return Record(offset, headers, http_head, content, size, digest.hexdigest())


def _read_content_block(chunks: Iterator[bytes], length: int) -> Iterator[bytes]:
    """Yield the first ``length`` bytes, then check that only a blank line follows."""
    remaining, trailer = length, b""
    for chunk in chunks:
        yield chunk[:remaining]
        trailer = (trailer + chunk[remaining:])[: len(BLANK_LINE) + 1]
        remaining = max(remaining - len(chunk), 0)
    if trailer != BLANK_LINE:
        raise WarcFormatError(
            f"content-length is {length}, but the record does not end there"
        )


def _verify_digest(
    chunks: Iterator[bytes], headers: Mapping[str, str], name: str
) -> Iterator[bytes]:
    """Yield the chunks unchanged, then verify them against the digest header, if present."""
    algorithm, expected = parse_digest(headers.get(name, "")) or (None, None)
    digest = algorithm and hashlib.new(algorithm)
    for chunk in chunks:
        if digest:
            digest.update(chunk)
        yield chunk
    if digest and digest.hexdigest() != expected:
        raise WarcFormatError(f"{name} does not match")
