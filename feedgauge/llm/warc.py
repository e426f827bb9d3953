"""Read and write WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard profile for a revisit record that omits a payload already stored in an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# An extension field that links a record to its source row.
PAGE_ID = "WARC-Page-ID"

# The punctuation that RFC 3986 allows in a URI.
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. ``refers_to`` references another ``record_id``; revisit records have no ``payload``."""

    page_id: int | None
    url: str | None
    record_type: str | None
    record_id: str | None
    refers_to: str | None
    payload: bytes | None


class Capture(NamedTuple):
    """A page to write. With no ``payload`` it is a revisit, and ``original`` is the page id of the original response."""

    page_id: int | None
    url: str | None
    digest: str
    size: int
    original: int | None
    payload: bytes | None

    @property
    def target(self) -> str:
        return quote(self.url, URI_PUNCTUATION) if self.url else "about:blank"

    def record(self, date: datetime, occurrence: int) -> bytes:
        """Serialize the WARC record. ``occurrence`` counts earlier captures with the same page id and payload."""
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {self.size}"
        block = http_header.encode() + BLANK_LINE + (self.payload or b"")
        fields = {
            "WARC-Type": REVISIT if self.payload is None else RESPONSE,
            "WARC-Record-ID": self._record_id(self.page_id, occurrence),
            "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": self.target,
            "WARC-Payload-Digest": f"sha256:{self.digest}",
            PAGE_ID: self.page_id,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if self.payload is None:
            fields |= {
                "WARC-Profile": IDENTICAL_PAYLOAD,
                "WARC-Refers-To": self._record_id(self.original, 0),
            }
        warc_header = "".join(
            f"\r\n{name}: {value}"
            for name, value in fields.items()
            if value is not None
        )
        return b"WARC/1.1" + warc_header.encode() + BLANK_LINE + block + BLANK_LINE

    def index_line(
        self, date: datetime, filename: str, offset: int, length: int
    ) -> str:
        """Format a CDXJ index line, keyed by the URL with its host labels reversed (SURT order)."""
        host, _, path = (
            self.target.lower().partition("#")[0].split("://", 1)[-1].partition("/")
        )
        entry = {
            "url": self.target,
            "mime": "warc/revisit" if self.payload is None else "text/html",
            "status": 200,
            "digest": f"sha256:{self.digest}",
            "filename": filename,
            "offset": offset,
            "length": length,
        }
        return f"{','.join(reversed(host.split('.')))})/{path} {date:%Y%m%d%H%M%S} {json.dumps(entry)}\n"

    def _record_id(self, page_id: int | None, occurrence: int) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.digest}/{page_id}/{occurrence}')}>"


def index_entries(stream: BinaryIO) -> Iterator[Mapping]:
    """Yield the parsed JSON block of each entry in a CDXJ index."""
    for line in stream:
        if line.strip() and not line.startswith(b"!meta "):
            yield json.loads(line.split(b" ", 2)[2])


def _fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed stream in order. Raise ``ValueError`` on a corrupt or truncated record."""
    for line in stream:
        if not line.strip():
            continue
        fields = _fields(stream)
        if not line.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError("no WARC record where one should start")
        block = stream.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]):
            raise ValueError("a WARC record is cut off")
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(BLANK_LINE)[2]
        page_id = fields.get(PAGE_ID.lower(), "")
        record_type = fields.get("warc-type")
        yield Record(
            int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            fields.get("warc-target-uri"),
            record_type,
            fields.get("warc-record-id"),
            fields.get("warc-refers-to"),
            None if record_type == REVISIT else block,
        )
