"""Build and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]|^<")
_BLANK_LINE = b"\r\n\r\n"
_SHA1 = re.compile(r"(?i)sha-?1:(?:([A-Z2-7]{32})|([0-9a-f]{40}))")
_GZIP_WBITS = 31
_READ_BYTES = 2**16
_HEAD_BYTES = 2**20


def compress(data: bytes) -> bytes:
    """Compress data into one gzip member, omitting the timestamp for deterministic output."""
    return zlib.compress(data, level=4, wbits=_GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress a single gzip member."""
    return zlib.decompress(member, wbits=_GZIP_WBITS)


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response with the page's `payload`, or a revisit without it if `original` is set."""
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return compress(_build_header("WARC/1.1", fields) + block + _BLANK_LINE)


def parse_record(member: bytes) -> dict:
    """Parse a response or revisit, raising `ValueError` on a length or payload SHA-1 mismatch."""
    data = decompress(member)
    fields, rest = _split_and_validate_header(data, len(data))
    http_headers = {}
    payload = rest[: -len(_BLANK_LINE)]
    if payload.startswith(b"HTTP/"):
        http_headers, payload = _split_header(payload)
    url = _parse_target_uri(fields["warc-target-uri"])
    declared_digest = _parse_declared_digest(fields)
    record = {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": url,
        "record_type": fields["warc-type"],
    }
    if fields["warc-type"] == REVISIT:
        return record | {
            "payload_bytes": _parse_int(http_headers.get("content-length")),
            "payload_digest": declared_digest,
            "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
            "refers_to_url": _parse_target_uri(
                fields.get("warc-refers-to-target-uri", url)
            ),
        }
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest):
        raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
    return record | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def scan_captures(archive: BinaryIO) -> Iterator[dict]:
    """Yield the byte range and header metadata of each response and revisit in an archive.

    Raises `ValueError` or `zlib.error` for a corrupt record or a gzip member with multiple records.
    """
    offset, pending = 0, b""
    while pending := pending or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        head = b""
        compressed_size = 0
        record_size = 0
        while not decompressor.eof:
            if not (chunk := pending or archive.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            data = decompressor.decompress(chunk)
            pending = decompressor.unused_data
            head += data[: _HEAD_BYTES - len(head)]
            compressed_size += len(chunk) - len(pending)
            record_size += len(data)
        fields, _ = _split_and_validate_header(head, record_size)
        if fields["warc-type"] in (RESPONSE, REVISIT):
            yield {
                "page_id": _parse_int(fields.get("warc-page-id")),
                "url": _parse_target_uri(fields["warc-target-uri"]),
                "digest": _parse_declared_digest(fields),
                "time": re.sub(r"\D", "", fields["warc-date"])[:14],
                "offset": offset,
                "length": compressed_size,
            }
        offset += compressed_size


def _split_and_validate_header(
    data: bytes, record_size: int
) -> tuple[dict[str, str], bytes]:
    """Split off a record's header and validate its Content-Length against `record_size`."""
    fields, rest = _split_header(data)
    block_bytes = record_size - (len(data) - len(rest)) - len(_BLANK_LINE)
    if _parse_int(fields.get("content-length")) != block_bytes:
        raise ValueError(f"record {fields.get('warc-record-id')} has the wrong length")
    return fields, rest


def _parse_declared_digest(fields: dict[str, str]) -> str | None:
    if match := _SHA1.fullmatch(fields.get("warc-payload-digest", "")):
        b32_digest, hex_digest = match.groups()
        return (
            base64.b32decode(b32_digest, casefold=True).hex()
            if b32_digest
            else hex_digest.lower()
        )
    return None


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _parse_target_uri(value: str) -> str:
    """Strip the angle brackets that some WARC 1.0 writers put around URLs."""
    return value[1:-1] if value.startswith("<") and value.endswith(">") else value


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{_encode_target_uri(page['url'])} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or NO_URL)


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields keyed by lowercase name, and the remaining bytes."""
    header, _, rest = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, rest
