"""Format and parse WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import json
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql import functions as F

from daycast.llm.zip_directory import InvalidArchiveError

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension field holding the id of the record's source page.
PAGE_ID_FIELD = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
# Crawlers store responses verbatim, and some servers use LF line endings instead of CRLF.
_END_OF_HTTP_HEADER = re.compile(rb"\n\r?\n")
_CHUNKED_ENCODING = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase base32, as used in WARC files. Ten hex digits map to eight in base32."""
    parts = [
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(
        F.concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields, keyed by lowercase name, and the content block of each record in the stream."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise InvalidArchiveError(f"A record starts with {line[:20]!r}.")
        fields, name = {}, ""
        while header_line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if header_line[0] in " \t":
                fields[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise InvalidArchiveError("A record is cut short.")
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes | None:
    """Return the dechunked body of an HTTP message, a non-HTTP block unchanged, or ``None`` for a revisit record."""
    if fields.get("warc-type") == REVISIT:
        return None
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    if not (header_end := _END_OF_HTTP_HEADER.search(block)):
        return b""
    body = block[header_end.end() :]
    return (
        _decode_chunked_body(body)
        if _CHUNKED_ENCODING.search(block, 0, header_end.start())
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a complete chunked body, or else return it unchanged: some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return body


def format_index_line(url: str, timestamp: str, **fields: object) -> bytes:
    """Format a CDXJ line that sorts by reversed hostname, then the rest of the URL, then the timestamp."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    key = f"{','.join(reversed(host.split('.')))})/{path}"
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n".encode()


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON block of a CDXJ line. Return ``None`` for metadata, blank and legacy CDX lines."""
    *_, json_block = line.split(b" ", 2)
    return (
        json.loads(json_block)
        if json_block.startswith(b"{") and not line.startswith(b"!")
        else None
    )
