"""WARC 1.1 record format: serialize the three records of a captured page, and parse records of any type."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

COMPRESSION_LEVEL = 3
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HOST_AND_TARGET = re.compile(r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def _format_header_lines(fields: Mapping[str, object]) -> str:
    return "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )


def gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so that a reader can start at any record."""
    header_text = f"WARC/1.1\r\n{_format_header_lines(headers)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        b"".join((header_text.encode(), block, b"\r\n\r\n")),
        COMPRESSION_LEVEL,
        _GZIP_WINDOW,
    )


def _record_id(key: str, role: int) -> str:
    """Derive a version 8 UUID from the capture key's 32 hex digits, so that ids are stable across task retries."""
    return f"<urn:uuid:{key[:8]}-{key[8:12]}-8{key[13:16]}-{8 + role:x}{key[17:20]}-{key[20:]}>"


def build_capture_records(page: Mapping, date: str) -> bytes:
    """Serialize a page as its request, response (or revisit) and metadata records."""
    uri = quote(page["url"] or "about:blank", _URI_PUNCTUATION)
    host, target = _HOST_AND_TARGET.match(uri).groups("")
    response_id, request_id, metadata_id = (
        _record_id(page["capture_key"], role) for role in range(3)
    )

    def build_record(
        warc_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: Mapping[str, object],
    ) -> bytes:
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return gzip_record(
            {**headers, **extra_headers, "Content-Type": content_type}, block
        )

    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    response = f"HTTP/1.1 200 OK\r\n{_format_header_lines(http_headers)}\r\n".encode()
    warc_type, payload_headers = "response", {
        "WARC-Payload-Digest": f"sha256:{page['digest']}"
    }
    if page["original_key"]:
        warc_type = "revisit"
        payload_headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["original_key"], 0),
        }
    else:
        response += page["payload"]
    metadata = _format_header_lines(
        {"page-id": page["page_id"], "original-page-id": page["original_id"]}
    ).encode()
    concurrent_to = {"WARC-Concurrent-To": response_id}
    return (
        build_record(
            "request",
            request_id,
            "application/http; msgtype=request",
            request,
            concurrent_to,
        )
        + build_record(
            warc_type,
            response_id,
            "application/http; msgtype=response",
            response,
            payload_headers,
        )
        + build_record(
            "metadata", metadata_id, "application/warc-fields", metadata, concurrent_to
        )
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse a header block, lowercasing field names. Folded lines and repeated fields are joined with a space."""
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        value = line
        if line[0] not in " \t":
            name, _, value = line.partition(":")
            name = name.lower()
        headers[name] = (
            f"{headers[name]} {value.strip()}".strip()
            if name in headers
            else value.strip()
        )
    return headers


def parse_records(stream: BinaryIO, archive_path: str) -> Iterator[dict]:
    """Yield the records of an uncompressed stream. Raise ``ValueError`` on a truncated or malformed record."""
    while line := stream.readline():
        if line.isspace():
            continue
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"{archive_path} has a cut or malformed record: {headers.get('warc-record-id', line[:40])}"
            )

        http_head, payload = None, block
        if headers.get("content-type", "").startswith("application/http"):
            head, *body = _BLANK_LINE.split(block, maxsplit=1)
            http_head = head.decode("latin-1")
            payload = b"".join(body)
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "concurrent_to": headers.get("warc-concurrent-to", "").split(),
            "refers_to": headers.get("warc-refers-to"),
            "stated_digest": headers.get("warc-payload-digest"),
            "http_head": http_head,
            "payload_bytes": len(payload),
            "payload_sha256": hashlib.sha256(payload).hexdigest(),
            "payload": payload,
        }
