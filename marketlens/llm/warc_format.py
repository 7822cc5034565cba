"""Serialize WARC 1.1 records as gzip members and read them sequentially from a stream."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

OK = "ok"
BAD_DIGEST = "bad_digest"
BAD_FRAME = "bad_frame"
BAD_GZIP, TRUNCATED = "bad_gzip", "truncated"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"

# Decompress in slices of this size to limit how much unused input is copied at member boundaries.
_SLICE_BYTES = 16 << 10


class Record(NamedTuple):
    """A record read from the gzip member at byte `offset`. Header names are lowercased."""

    offset: int
    status: str
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def gzip_member(content: bytes, level: int = 6) -> bytes:
    return zlib.compress(content, level, _GZIP_WBITS)


def serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting headers set to None."""
    all_headers = headers | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Yield records from file chunks of any size, holding one record in memory at a time.

    A length or digest mismatch yields a record with an error status and reading continues. Corrupt
    or truncated gzip data yields an error record and ends the stream. Empty members are skipped.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    offset = 0
    position = 0
    for pending in _slice_chunks(chunks):
        position += len(pending)
        while pending:
            try:
                parts.append(decompressor.decompress(pending))
            except zlib.error:
                yield Record(offset, BAD_GZIP)
                return
            pending = decompressor.unused_data
            if decompressor.eof:
                if content := b"".join(parts):
                    yield _parse_record(offset, content)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                offset = position - len(pending)
    if position > offset:
        yield Record(offset, TRUNCATED)


def _slice_chunks(chunks: Iterable[bytes]) -> Iterator[memoryview]:
    for chunk in map(memoryview, chunks):
        for start in range(0, len(chunk), _SLICE_BYTES):
            yield chunk[start : start + _SLICE_BYTES]


def _parse_record(offset: int, content: bytes) -> Record:
    raw_headers, _, rest = content.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest.removesuffix(_BLANK_LINE)
    length_matches = headers.get("content-length", "?").lstrip("0") == str(
        len(block)
    ).lstrip("0")
    if not (
        raw_headers.startswith(b"WARC/")
        and rest.endswith(_BLANK_LINE)
        and length_matches
    ):
        return Record(offset, BAD_FRAME, headers)
    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(raw_http_headers)
    # A revisit record's payload digest describes the original record, so it can't be checked here.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    digests_match = _digest_matches(block, headers.get("warc-block-digest")) and (
        not has_full_payload
        or _digest_matches(payload, headers.get("warc-payload-digest"))
    )
    return Record(
        offset, OK if digests_match else BAD_DIGEST, headers, http_headers, payload
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse and unfold the headers after the first line, keeping the last value of duplicates."""
    text = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def _digest_matches(content: bytes, expected: str | None) -> bool:
    """Verify a base32 or hex digest. A missing digest passes; an unsupported algorithm fails."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") in (base32_digest, digest.hex())
