"""Build and parse WARC 1.1 records. Each is a separate gzip member to allow byte-range reads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

# Custom WARC header fields that store page ids from the source table.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    fields: dict[str, str]
    payload: bytes

    def number(self, name: str) -> int | None:
        return int(self.fields[name]) if name in self.fields else None


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_info_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: tallyhall\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Mapping, payload: bytes, date: str, original: Mapping | None
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given.

    ``page`` and ``original`` must contain ``page_id``, ``url`` and ``record_id``.
    """
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_uri(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": payload_digest(payload),
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_uri(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    http_header = _HTTP_HEAD.format(len(payload)).encode() + _BLANK_LINE
    return _compress_record(fields, http_header if original else http_header + payload)


def parse_record(gzip_member: bytes) -> Record:
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("These bytes are not a WARC record.")
    fields = dict(line.split(": ", 1) for line in lines)
    return Record(
        fields, body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    )


def _compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 4, mtime=0
    )


def _record_uri(page: Mapping) -> str:
    return f"<{uuid.UUID(page['record_id'], version=4).urn}>"


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)
