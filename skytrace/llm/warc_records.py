"""Serialize and parse WARC 1.1 response and revisit (duplicate payload) records for web pages."""

import base64
import hashlib
import re
import urllib.parse
import uuid

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_URI = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(page: dict, payload_key: bytes) -> str:
    """Return a deterministic ID derived from the page and its payload, stable across retries."""
    name = f"{page['page_id']} {payload_key.hex()} {page['url']!r}"
    return uuid.uuid5(uuid.NAMESPACE_URL, name).urn


def format_record(
    page: dict, payload: bytes, payload_key: bytes, original: dict | None, date: str
) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return the record ID and bytes.

    If ``original``, a page with the same payload, is given, the record is a revisit, which keeps
    the HTTP headers and omits the payload. Both pages must have ``page_id`` and ``url`` keys.
    """
    warc_id = record_id(page, payload_key)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{warc_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record_id(original, payload_key)}>",
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return warc_id, _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a WARC record, raising ``ValueError`` on a payload digest or length mismatch."""
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    is_response = fields["WARC-Type"] == RESPONSE
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http_headers["Content-Length"])
    if is_response and (sha1_base32(payload), len(payload)) != (digest, size):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": get_int_field("Page-ID"),
        "url": (
            None
            if fields["WARC-Target-URI"] == UNKNOWN_URI
            else fields["WARC-Target-URI"]
        ),
        "payload": payload if is_response else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
    }


def _escape_uri(url: str | None) -> str:
    if url is None:
        return UNKNOWN_URI
    return _UNSAFE_HEADER_CHARS.sub(lambda match: urllib.parse.quote(match[0]), url)


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
