"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20

# zlib copies all input past the end of a member, so feed it small chunks.
_FEED_BYTES = 1 << 14


class WarcError(ValueError):
    """Raised when an archive is truncated, malformed, or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A WARC record with the offset and length of its gzip member. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return digest_label(hashlib.sha1(content).digest())


def digest_label(sha1: bytes) -> str:
    """Format a SHA-1 digest as "sha1:" followed by uppercase base32."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_gzip_member(headers: dict[str, str], block: bytes, level: int = 6) -> bytes:
    """Encode `block` as a compressed record, adding its length and digest to the headers."""
    all_headers = headers | {
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_headers.items())]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO, max_record_bytes: int = 1 << 30) -> Iterator[Record]:
    """Yield an archive's validated records in order, holding one in memory at a time."""
    offset = 0
    try:
        for length, content in _iter_gzip_members(stream, max_record_bytes):
            yield Record(offset, length, *_parse_record(content))
            offset += length
    except (WarcError, zlib.error) as error:
        raise WarcError(f"record at byte {offset}: {error}") from error


def _iter_gzip_members(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    length = 0
    while chunk := memoryview(stream.read(_READ_BYTES)):
        while chunk:
            content += decompressor.decompress(chunk[:_FEED_BYTES])
            if len(content) > max_bytes:
                raise WarcError(f"it inflates to more than {max_bytes} bytes")
            consumed = min(len(chunk), _FEED_BYTES) - len(decompressor.unused_data)
            chunk = chunk[consumed:]
            length = length + consumed
            if decompressor.eof:
                yield length, bytes(content)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                content = bytearray()
                length = 0
    if length:
        raise WarcError("the file ends within it")


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        raise WarcError("it is no WARC record")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}

    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or body[int(content_length) :] != _BLANK_LINE:
        raise WarcError("its block does not end where Content-Length says")
    block = body[: int(content_length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block

    _verify_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload that their digest covers.
    partial_markers = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers.get("warc-type") != "revisit" and not partial_markers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    if header_name not in headers:
        return
    algorithm, _, expected = headers[header_name].partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in hashlib.algorithms_guaranteed:
        raise WarcError(f"its {header_name} uses an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    if expected.upper().rstrip("=") not in encoded_digests:
        raise WarcError(f"its {header_name} does not match")
