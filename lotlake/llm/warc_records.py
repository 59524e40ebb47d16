"""Serialization and parsing of WARC 1.1 response and revisit records."""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

# Constants defined by the WARC 1.1 standard.
_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_HTTP_RESPONSE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DIGEST_LABEL = "sha256:"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")


class Capture(NamedTuple):
    """Metadata for a page captured at ``date``, including the SHA-256 hex digest and size of its full payload."""

    page_id: int | None
    url: str | None
    date: str
    payload_digest: str
    payload_bytes: int

    @property
    def record_id(self) -> str:
        """A deterministic record id, so that a revisit can reference a response written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, self))).urn}>"

    @property
    def target(self) -> str:
        return _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )


class Record(NamedTuple):
    """A parsed WARC record. Only responses have a payload, and only revisits refer to another record."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str | None
    refers_to_record: str | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def build_response_record(capture: Capture, payload: bytes) -> bytes:
    """Serialize a response record, including the full payload, as a gzip member."""
    return _serialize_record(RESPONSE, capture, {}, payload)


def build_revisit_record(capture: Capture, original: Capture) -> bytes:
    """Serialize a header-only revisit record as a gzip member, referencing the response with the same payload."""
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.date,
        "WARC-Truncated": "length",
    }
    return _serialize_record(REVISIT, capture, revisit_fields, b"")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the response and revisit records of an uncompressed archive, skipping other record types.

    Raises:
        ValueError: If a record is malformed or truncated, or a payload does not match its declared SHA-256.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a WARC record, found {version[:40]!r}"
            )
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not end where its length says"
            )
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield _parse_record(fields, block)


def _serialize_record(
    record_type: str, capture: Capture, extra_fields: dict[str, str], payload: bytes
) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture.payload_bytes}\r\n"
    block = http.encode() + b"\r\n" + payload
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        **extra_fields,
        "WARC-Payload-Digest": _DIGEST_LABEL + capture.payload_digest,
        "WARC-Block-Digest": _DIGEST_LABEL + hashlib.sha256(block).hexdigest(),
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        _VERSION + header.encode() + b"\r\n" + block + _RECORD_END,
        compresslevel=4,
        mtime=0,
    )


def _parse_record(fields: dict[str, str], block: bytes) -> Record:
    record_type = fields["warc-type"]
    digest = fields.get("warc-payload-digest")
    page_id = fields.get("warc-page-id", "")
    payload = block.partition(b"\r\n\r\n")[2] if record_type == RESPONSE else None
    if payload is not None and (digest is None or digest.startswith(_DIGEST_LABEL)):
        actual_digest = _DIGEST_LABEL + hashlib.sha256(payload).hexdigest()
        if digest not in (None, actual_digest):
            raise ValueError(
                f"the payload of record {fields.get('warc-record-id')} does not match its digest"
            )
        digest = actual_digest
    return Record(
        page_id=int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        url=fields.get("warc-target-uri"),
        record_type=record_type,
        record_id=fields.get("warc-record-id"),
        refers_to_record=fields.get("warc-refers-to"),
        payload_digest=digest and digest.removeprefix(_DIGEST_LABEL),
        payload_bytes=None if payload is None else len(payload),
        payload=payload,
    )
