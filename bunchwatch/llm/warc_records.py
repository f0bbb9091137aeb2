"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

CRLF = b"\r\n"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def record_id(page_id: int | None, sha1: str) -> str:
    """Return a deterministic record id, so revisit records can reference it without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{sha1}').urn}>"


def build_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a revisit record if the page has ``refers_to`` set, otherwise its response segments."""
    origin_id = record_id(page["page_id"], page["sha1"])
    target_uri = _UNSAFE_IN_URI.sub(
        lambda match: f"%{ord(match[0]):02X}", page["url"] or "about:blank"
    )
    common_headers = {"WARC-Date": date, "WARC-Target-URI": target_uri}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_headers,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        headers["WARC-Type"], headers["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        headers["WARC-Refers-To"] = record_id(page["refers_to"], page["sha1"])
        yield format_record(headers, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + encode_chunked(page["payload"], chunk_bytes)
    offsets = range(0, len(block), segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": record_id(
                    page["page_id"], f"{page['sha1']}:{segment_number}"
                ),
                **common_headers,
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield format_record(headers, block[offset : offset + segment_bytes])


def format_record(headers: dict, block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF * 2
    )


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive.

    Header names are lowercased. Raises ``ValueError`` at the first corrupt record, after yielding
    the preceding records.
    """
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("Expected the start of a record")
            headers = _read_headers(stream)
            length = int(headers["content-length"])
            block = b"".join(_read_up_to(stream, length))
            if len(block) != length:
                raise ValueError("The record is cut off")
            yield headers, block
    except (EOFError, KeyError, OSError, zlib.error) as exc:
        raise ValueError("The archive is damaged") from exc


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or ``None`` if it is malformed.

    Chunk extensions and trailers are ignored. Any ``Content-Encoding`` is left undecoded.
    """
    head, separator, body = message.partition(CRLF * 2)
    if not _CHUNKED.search(head):
        return body if separator else None
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if not body.startswith(CRLF, end):
            return None
        chunks.append(body[size_match.end() : end])
        offset = end + len(CRLF)
    return None


def sha1_hex(labelled_digest: str) -> str | None:
    """Convert a digest like ``sha1:<base32>`` to lowercase hex, or return ``None`` if not SHA-1."""
    algorithm, _, value = labelled_digest.partition(":")
    try:
        digest = (
            bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value, True)
        )
    except ValueError:
        return None
    return digest.hex() if algorithm.lower() in ("sha1", "sha-1") else None


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().rstrip(CRLF).decode(errors="replace"):
        if line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _read_up_to(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    while length > 0 and (chunk := stream.read(min(length, 1 << 24))):
        length -= len(chunk)
        yield chunk
