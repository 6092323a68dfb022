"""Serialize and parse individual WARC 1.1 response and revisit records."""

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Page(NamedTuple):
    """The page ID and URL that, together with the payload, identify a capture."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. Revisits omit `payload` but carry the original's size and digest."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page: Page, payload: bytes, date: str, original: Page | None
) -> tuple[str, bytes]:
    """Serialize a response record, or a revisit if `original` is set. Return its ID and bytes."""
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
        % (len(payload), b"" if original else payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"WARC/1.1" + lines.encode() + _BLANK_LINE + block + _BLANK_LINE
    return headers["WARC-Record-ID"], record


def parse_record(record: bytes) -> Record:
    """Parse a record from `format_record`, raising `ValueError` on a length or digest mismatch."""
    head, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(head)
    if (
        not head.startswith(b"WARC/")
        or body[int(headers["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("not a whole WARC record")
    http_head, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return Record(
        headers["WARC-Record-ID"],
        headers["WARC-Type"],
        get_int_header("WARC-Page-ID"),
        (
            None
            if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
            else headers["WARC-Target-URI"]
        ),
        (
            len(payload)
            if is_response
            else int(_parse_headers(http_head)["Content-Length"])
        ),
        digest,
        get_int_header("WARC-Refers-To-Page-ID"),
        headers.get("WARC-Refers-To"),
        payload if is_response else None,
    )


def _parse_headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _record_id(page: Page, digest: str) -> str:
    """Build a deterministic ID so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page.page_id} {digest} {_format_target_uri(page)}').urn}>"


def _format_target_uri(page: Page) -> str:
    if page.url is None:
        return _PLACEHOLDER_URL
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), page.url)
