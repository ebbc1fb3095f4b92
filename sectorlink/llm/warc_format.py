"""WARC 1.1 records in Zstandard frames, following the IIPC specification for ``.warc.zst``.

A file starts with a skippable frame that contains the dictionary. Each record is a separate frame,
so it can be read from its offset without decompressing earlier records.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import zstandard

# Magic number and header format of the skippable frame that contains the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"

_HEADER_TERMINATOR = b"\r\n\r\n"
_URI_SAFE_CHARS = "".join(map(chr, range(0x21, 0x7F)))
_DEFAULT_URI = "about:blank"
_READ_BYTES = 16 << 10


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_info_record(file_name: str, date: str) -> bytes:
    """Serialize the ``warcinfo`` record that describes a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: sectorlink\r\nformat: WARC File Format 1.1\r\n")


def serialize_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: Mapping | None = None,
) -> bytes:
    """Serialize a response record, or a revisit record if ``original`` is given.

    ``original`` holds the ``page_id`` and ``url`` of the response that the revisit refers to.
    """
    digest = payload_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header_bytes = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if original is None:
        return _record(headers, http_header_bytes + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _record(headers, http_header_bytes)


def parse_page(record: bytes) -> dict | None:
    """Parse a response (verifying its digest) or a revisit. Return None for other record types."""
    headers, body = _parse_message(record)
    if headers["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_message(body[: int(headers["content-length"])])
    is_response = headers["warc-type"] == "response"
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id = headers.get("warc-page-id")
    refers_to = headers.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["warc-target-uri"] == _DEFAULT_URI
            else headers["warc-target-uri"]
        ),
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Wrap a dictionary in the skippable frame that starts a file."""
    return (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(dictionary))
        + dictionary
    )


def read_records(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the frame offset and decompressed bytes of each record in a file."""
    magic, length = struct.unpack_from(_FRAME_HEADER_FORMAT, archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("The archive does not open with a dictionary frame")
    position = struct.calcsize(_FRAME_HEADER_FORMAT) + length
    dictionary = zstandard.ZstdCompressionDict(
        bytes(archive[position - length : position])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while position < len(archive):
        offset = position
        frame = decompressor.decompressobj()
        parts = []
        while not frame.eof:
            chunk = archive[position : position + _READ_BYTES]
            if not chunk:
                raise ValueError(f"The archive ends within the record at byte {offset}")
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        yield offset, b"".join(parts)


def _record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header line."""
    return quote(url, _URI_SAFE_CHARS) if url else _DEFAULT_URI
