"""Serialize WARC records (ISO 28500) and recover all valid records from an archive."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

# The header that stores a record's page id.
PAGE_HEADER = "warc-page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _GZIP_MAGIC = 31, b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d+\r\n")
_HEADER_PATTERN = re.compile(
    rb"WARC/\d\.\d+\r\n((?:[!-9;-~]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++)\r\n"
)
_INFLATE_CHUNK_BYTES = 1 << 14


class ArchiveEntry(NamedTuple):
    """A valid record, or a corrupt range if ``fault`` is set, of ``length`` bytes at ``offset``."""

    offset: int
    length: int
    headers: dict[str, str] | None
    payload: bytes
    payload_digest: str | None
    fault: str | None = None


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset are not a valid record."""


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    payload_size: int,
    sha1: bytes,
    original_id: int | None,
    warc_date: str,
) -> bytes:
    """Build a gzipped response record, or a revisit if page ``original_id`` stores the payload."""
    block = _HTTP_HEAD.format(payload_size).encode() + (payload or b"")
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Profile": None if original_id is None else _REVISIT_PROFILE,
        "WARC-Refers-To": (
            None if original_id is None else _record_id(original_id, sha1)
        ),
        "WARC-Payload-Digest": f"sha1:{_base32(sha1)}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip_member(f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE)


def gzip_member(content: bytes) -> bytes:
    """Compress content into a single gzip member."""
    return zlib.compress(content, level=4, wbits=_GZIP)


def recover_records(archive: bytes, max_member_bytes: int) -> Iterator[ArchiveEntry]:
    """Yield all valid records and corrupt ranges of a plain or gzipped archive, in order.

    After a validation failure, scanning resumes at the next byte instead of trusting the declared
    length, so truncation or an incorrect length never loses later records. The contents of a valid
    gzip member are recovered the same way, and are reported with that member's offset and length.
    """
    offset, corrupt_start, fault = 0, 0, None
    while offset < len(archive):
        try:
            if archive.startswith(_GZIP_MAGIC, offset):
                content, end = _inflate(archive, offset, max_member_bytes)
                member_entries = recover_records(content, max_member_bytes=0)
                entries = (
                    entry._replace(offset=offset, length=end - offset)
                    for entry in member_entries
                )
            else:
                entries = [_parse_record(archive, offset)]
                end = offset + entries[0].length
        except CorruptRecordError as error:
            if fault is None:
                corrupt_start, fault = offset, str(error)
            next_match = _RECORD_START_PATTERN.search(archive, offset + 1)
            offset = next_match.start() if next_match else len(archive)
            continue
        if fault:
            yield ArchiveEntry(
                corrupt_start,
                offset - corrupt_start,
                None,
                archive[corrupt_start:offset],
                None,
                fault,
            )
        yield from entries
        offset, fault = end, None
    if fault:
        yield ArchiveEntry(
            corrupt_start,
            offset - corrupt_start,
            None,
            archive[corrupt_start:],
            None,
            fault,
        )


def _inflate(archive: bytes, offset: int, byte_limit: int) -> tuple[bytes, int]:
    """Decompress the gzip member at an offset and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    while not decompressor.eof:
        chunk = archive[offset : offset + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise CorruptRecordError("gzip member is cut short")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("gzip member is corrupt") from error
        offset = offset + len(chunk)
        byte_limit = byte_limit - len(parts[-1])
        if byte_limit < 0:
            raise CorruptRecordError("gzip member is too large")
    return b"".join(parts), offset - len(decompressor.unused_data)


def _parse_record(data: bytes, offset: int) -> ArchiveEntry:
    header_match = _HEADER_PATTERN.match(data, offset)
    if not header_match:
        raise CorruptRecordError("no version line and headers")
    headers = _parse_headers(header_match[1])
    end = header_match.end() + int(headers["content-length"])
    if not data.startswith(_BLANK_LINE, end):
        raise CorruptRecordError("block does not end at its length")
    http_headers = b""
    payload = data[header_match.end() : end]
    _check_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)

    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers["warc-type"] == "revisit":
        digest = declared_digest.upper() if algorithm.lower() == "sha1" else None
    else:
        digest = _base32(hashlib.sha1(payload).digest())
        # Writers disagree on whether a chunked payload is hashed before or after decoding.
        if b"\r\ntransfer-encoding:" not in http_headers.lower():
            _check_digest(headers, "warc-payload-digest", payload)
    return ArchiveEntry(
        offset, end + len(_BLANK_LINE) - offset, headers, payload, digest
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[:-1]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        # A truncated header block runs into the next record's, which duplicates required headers.
        if name in headers and name in _REQUIRED_HEADERS:
            raise CorruptRecordError(f"{name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in _REQUIRED_HEADERS:
        if name not in headers:
            raise CorruptRecordError(f"{name} is missing")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("content-length is no number")
    return headers


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, declared_digest = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if declared_digest.rstrip("=") not in (_base32(digest).lower(), digest.hex()):
            raise CorruptRecordError(f"{header_name} does not match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _record_id(page_id: int | None, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{sha1.hex()}').urn}>"
