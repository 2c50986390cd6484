"""Serialize individual WARC records and stream them from a file."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**16
_MAX_RECORD_BYTES = 2**30


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


class Record(NamedTuple):
    """A WARC record with the byte offset of its gzip member. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Compute a digest in WARC header format: `<algorithm>:<uppercase base32>`."""
    return f"{algorithm}:{b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def gzip_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Serialize a record as one gzip member, omitting null headers and adding length and digest."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO, chunk_size: int = _READ_BYTES) -> Iterator[Record]:
    """Yield validated records from a stream, keeping at most one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(chunk_size):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        bytes_read = 0
        try:
            while not decompressor.eof:
                if not (chunk := buffer or stream.read(chunk_size)):
                    raise ValueError("the file ends inside it")
                content += decompressor.decompress(chunk)
                bytes_read, buffer = bytes_read + len(chunk), decompressor.unused_data
                if len(content) > _MAX_RECORD_BYTES:
                    raise ValueError("it is too large for a table row")
            record = _parse_record(offset, bytes(content))
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(
                f"bad record at byte {offset}: {error}"
            ) from error
        yield record
        offset += bytes_read - len(buffer)


def _parse_record(offset: int, content: bytes) -> Record:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    if not header_bytes.startswith(b"WARC/"):
        raise ValueError("it has no WARC version line")
    headers = _fields(header_bytes)
    length = int(headers.get("content-length", -1))
    if length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError("its Content-Length does not reach exactly to its end")
    block = payload = body[:length]
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = block.partition(_BLANK_LINE)
        http_headers = _fields(http_header_bytes)
    _verify_digest(headers, "warc-block-digest", block)
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, http_headers, payload)


def _fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    text = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _verify_digest(headers: dict[str, str], header_name: str, data: bytes) -> None:
    if header_name in headers:
        algorithm, _, expected = headers[header_name].partition(":")
        actual = hashlib.new(algorithm.replace("-", ""), data).digest()
        encoded_digests = b32encode(actual).decode().rstrip("="), actual.hex().upper()
        if expected.upper().rstrip("=") not in encoded_digests:
            raise ValueError(f"its content does not match its {header_name}")
