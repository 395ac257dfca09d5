"""Serialize and parse WARC 1.1 response and revisit records for web pages."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

# The standard WARC profile for a revisit record whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS_RE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{digest}#{page_id}').urn}>"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original_id: int | None,
) -> tuple[str, bytes]:
    """Return the id and bytes of a page's record: a response, or a revisit with no payload if `original_id` is set."""
    digest = payload_digest(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header + payload if original_id is None else http_header
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS_RE.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original_id is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = record_id(original_id, digest)
        fields["Refers-To-Page-ID"] = original_id
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return fields["WARC-Record-ID"], b"".join(
        [b"WARC/1.1", warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(data: bytes, offset: int) -> dict:
    """Parse the record at `offset`, including its `length`. Response payloads are verified against their digest."""
    if not data.startswith(b"WARC/1.", offset):
        raise ValueError(f"no WARC record starts at byte {offset} of the frame")
    fields, block_start = _parse_header(data, offset)
    block_end = block_start + int(fields["content-length"])
    http_fields, payload_start = _parse_header(data, block_start)
    payload = (
        data[payload_start:block_end] if fields["warc-type"] == "response" else None
    )
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if payload is not None and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "refers_to": (
            int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None
        ),
        "payload_bytes": (
            int(http_fields["content-length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "payload": payload,
        "length": block_end + len(_BLANK_LINE) - offset,
    }


def parse_frame(data: bytes) -> Iterator[tuple[int, dict]]:
    """Yield `(offset, record)` for each record in a decompressed frame."""
    offset = 0
    while offset < len(data):
        record = parse_record(data, offset)
        yield offset, record
        offset += record["length"]


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Return the header fields after the start line, keyed by lowercase name, and the offset of the body."""
    end = data.index(_BLANK_LINE, start)
    lines = (line.partition(":") for line in data[start:end].decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, end + len(
        _BLANK_LINE
    )
