"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pairfold.llm.tasks import Record

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MISSING_URL_PLACEHOLDER = "about:invalid#no-url"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_COMPRESSION_LEVEL = 6

# WARC extension fields that store the source table's ids.
_PAGE_ID = "Pairfold-Page-ID"
_REFERS_TO_PAGE_ID = "Pairfold-Refers-To-Page-ID"


class Capture(NamedTuple):
    """Identifies a record among those with the same payload. `copy` disambiguates duplicate ids."""

    page_id: int | None
    url: str | None
    copy: int = 0

    @property
    def target(self) -> str:
        return (
            _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), self.url)
            if self.url
            else _MISSING_URL_PLACEHOLDER
        )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def build_info_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: pairfold\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record (HTTP header only) if `original` is given."""
    digest = _digest(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID: capture.page_id,
    }
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original, digest, date),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        _REFERS_TO_PAGE_ID: original.page_id,
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def _parse_page(fields: Mapping[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(_BLANK_LINE)
    page_id = fields.get(_PAGE_ID)
    refers_to = fields.get(_REFERS_TO_PAGE_ID)
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["WARC-Target-URI"] == _MISSING_URL_PLACEHOLDER
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_pages(file: BinaryIO, file_name: str) -> Iterator[Record]:
    """Yield a file's response and revisit records, validating each against its block digest."""
    with gzip.GzipFile(fileobj=file, mode="rb") as stream:
        while version := stream.readline():
            fields = _read_fields(stream)
            block = stream.read(int(fields.get("Content-Length", 0)))
            has_valid_framing = (
                version == _VERSION and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            )
            if not has_valid_framing or _digest(block) != fields.get(
                "WARC-Block-Digest"
            ):
                raise ValueError(
                    f"{file_name} is damaged in record {fields.get('WARC-Record-ID')}"
                )
            if fields["WARC-Type"] != "warcinfo":
                yield _parse_page(fields, block) | {"file": file_name}
