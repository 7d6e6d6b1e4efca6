"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import regex

# WARC extension field that stores the page id.
PAGE_ID_FIELD = "X-Page-ID"
NO_URL = "urn:x-unknown"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_AHEAD_BYTES = 8192

_HEADER = regex.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)++\r\n")
_CONTENT_LENGTH = regex.compile(rb"(?i)\ncontent-length:\s*([0-9]{1,18})[ \t]*\r")
_INVALID_URL_CHARS = regex.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic id, so revisits can derive it and it is stable across task retries."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url!r}')}>"


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None,
) -> bytes:
    """Serialize a response record, or a revisit record if the page duplicates ``original``."""
    digest = payload_digest(payload)
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page_id,
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def compress_record(record: bytes) -> bytes:
    return zlib.compress(record, 1, _GZIP_WBITS)


def parse_record(raw_record: bytes) -> dict:
    """Parse the main fields of a plain or gzipped record. An HTTP message's payload is its body."""
    record = (
        zlib.decompress(raw_record, _GZIP_WBITS)
        if raw_record.startswith(_GZIP_MAGIC)
        else raw_record
    )
    header, _, rest = record.partition(_BLANK_LINE)
    unfolded_header = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    field_parts = (line.partition(":") for line in unfolded_header.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    payload = rest[: int(fields["content-length"])]
    if rest[len(payload) :] != _BLANK_LINE:
        raise ValueError("its content has not the stated length")
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    page_id = fields.get(PAGE_ID_FIELD.lower())
    url = fields.get("warc-target-uri")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": None if page_id is None else int(page_id),
        "url": None if url == NO_URL else url,
        "date": fields.get("warc-date"),
        "payload_digest": payload_digest(payload),
        "payload": payload,
    }


class BufferedRange:
    """An in-memory buffer for a byte range of an open file. Reads past it fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self.start = start
        self.end = end
        self._held = file.read_at(end - start + _READ_AHEAD_BYTES, start)

    def read(self, offset: int, size: int) -> bytes:
        buffer_offset = offset - self.start
        if buffer_offset + size <= len(self._held):
            return self._held[buffer_offset : buffer_offset + size]
        return self._file.read_at(size, offset)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offsets of candidate records starting in the range."""
        is_compressed = self._file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        magic = _GZIP_MAGIC if is_compressed else _WARC_MAGIC
        file_size = self._file.size()
        position = -1
        search_end = self.end - self.start + len(magic) - 1
        while (position := self._held.find(magic, position + 1, search_end)) >= 0:
            offset = self.start + position
            successor = (
                self._after_member(offset)
                if is_compressed
                else self._after_record(offset)
            )
            if successor and successor <= file_size:
                yield offset, successor

    def _after_record(self, offset: int) -> int | None:
        read_size = 1024
        while header := _HEADER.match(
            chunk := self.read(offset, read_size), partial=True
        ):
            if not header.partial:
                length_match = _CONTENT_LENGTH.search(header[0])
                return length_match and offset + header.end() + int(
                    length_match[1]
                ) + len(_BLANK_LINE)
            if len(chunk) < read_size:
                break
            read_size *= 4
        return None

    def _after_member(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        while not decompressor.eof and (chunk := self.read(offset, _READ_AHEAD_BYTES)):
            try:
                prefix = (prefix + decompressor.decompress(chunk))[: len(_WARC_MAGIC)]
            except zlib.error:
                return None
            if not _WARC_MAGIC.startswith(prefix):
                return None
            offset += len(chunk)
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and prefix
            else None
        )


def _format_target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url)
    )
