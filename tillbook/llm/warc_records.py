"""Serialize and parse the WARC 1.1 records (ISO 28500) used to archive pages."""

import hashlib
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_PREFIX = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


class CorruptArchiveError(ValueError):
    """Raised when an archive is incomplete or fails a length, digest or manifest check."""


class Page(NamedTuple):
    """A page read from an archive. Size and digest describe the full payload, which revisits omit."""

    page_id: int
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:tillbook:file:{date}:{file_name}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tillbook\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``refers_to`` is set."""
    digest = hashlib.sha256(payload).hexdigest()
    block = b"%s%d%s" % (_HTTP_HEADER_PREFIX, len(payload), _BLANK_LINE)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _format_record_id(digest, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _serialize_record(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _format_record_id(digest, refers_to),
    }
    return _serialize_record(headers | revisit_headers, block)


def _format_record_id(digest: str, page_id: int) -> str:
    return f"<urn:tillbook:page:{digest[:16]}:{page_id}>"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.removesuffix(">").rpartition(":")[2])


def _labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(f"{name}: {value}" for name, value in headers.items())
    return b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_pages(stream: BinaryIO) -> Iterator[Page]:
    """Yield pages from an uncompressed WARC stream, validating every length and digest."""
    for headers, block in _read_records(stream):
        record_type = headers["WARC-Type"]
        if record_type not in ("response", "revisit"):
            continue
        http_header, _, payload = block.partition(_BLANK_LINE)
        size = int(http_header.removeprefix(_HTTP_HEADER_PREFIX))
        digest = headers["WARC-Payload-Digest"]
        if record_type == "response" and (size, digest) != (
            len(payload),
            _labelled_digest(payload),
        ):
            raise CorruptArchiveError(
                f"the payload of {headers['WARC-Record-ID']} has changed"
            )
        yield Page(
            page_id=_parse_page_id(headers["WARC-Record-ID"]),
            url=headers["WARC-Target-URI"],
            record_type=record_type,
            refers_to=(
                _parse_page_id(headers["WARC-Refers-To"])
                if record_type == "revisit"
                else None
            ),
            payload_bytes=size,
            payload_digest=digest.removeprefix("sha256:"),
            payload=payload if record_type == "response" else None,
        )


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        headers = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(headers.get("Content-Length", 0)))
        is_terminated = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        if not is_terminated or headers.get("WARC-Block-Digest") != _labelled_digest(
            block
        ):
            raise CorruptArchiveError(
                f"{headers.get('WARC-Record-ID')} is cut short or has changed"
            )
        yield headers, block
