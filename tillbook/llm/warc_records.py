"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 64 << 10
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record and the byte offset of its gzip member in the file.

    Corrupt records have only `offset` and `error` set. Revisit records have no `payload`, but
    carry the size and hex digest of the payload they refer to.
    """

    offset: int
    record_type: str | None = None
    record_id: str | None = None
    target_uri: str | None = None
    date: str | None = None
    refers_to: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    error: str | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value: `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def gzip_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block digest and length headers."""
    block_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in {**fields, **block_fields}.items()
    )
    record = b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding only one in memory at a time.

    Reading continues after a record with invalid framing or digests. It stops after a corrupt
    gzip member, because the offset of the next member cannot be determined.
    """
    reader = _GzipMemberReader(stream)
    while reader.has_more():
        offset = reader.offset
        chunks = reader.inflate_next()
        try:
            yield _try_parse_record(offset, chunks)
        except (zlib.error, EOFError) as exc:
            yield Record(offset, error=f"the rest of the file is unreadable: {exc}")
            return


class _GzipMemberReader:
    """Incrementally decompresses concatenated gzip members and tracks their byte offsets."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = b""
        self._fetched = 0

    @property
    def offset(self) -> int:
        return self._fetched - len(self._unread)

    def has_more(self) -> bool:
        if not self._unread:
            self._unread = self._stream.read(_READ_BYTES)
            self._fetched += len(self._unread)
        return bool(self._unread)

    def inflate_next(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_more():
                raise EOFError("it ends inside a gzip member")
            chunk = decompressor.decompress(self._unread, _INFLATE_BYTES)
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk


def _try_parse_record(offset: int, chunks: Iterator[bytes]) -> Record:
    try:
        return _validate_record(offset, *_split_header_and_block(chunks))
    except ValueError as exc:
        for _ in chunks:
            continue
        return Record(offset, error=str(exc))


def _split_header_and_block(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Split a member into header fields and content block. Content-Length bounds the buffering."""
    buffer = bytearray()
    while (header_end := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) > _MAX_HEADER_BYTES or (chunk := next(chunks, None)) is None:
            raise ValueError("the header does not end")
        buffer += chunk
    if not buffer.startswith(b"WARC/"):
        raise ValueError("the member is not a WARC record")
    fields = _parse_header_fields(bytes(buffer[:header_end]))
    if (length := _content_length(fields)) is None:
        raise ValueError("Content-Length is missing or not a number")
    del buffer[: header_end + len(_BLANK_LINE)]
    expected_size = length + len(_BLANK_LINE)
    while len(buffer) <= expected_size and (chunk := next(chunks, None)) is not None:
        buffer += chunk
    if len(buffer) != expected_size or not buffer.endswith(_BLANK_LINE):
        raise ValueError("the member does not end where Content-Length says")
    return fields, bytes(memoryview(buffer)[:length])


def _validate_record(offset: int, fields: dict[str, str], block: bytes) -> Record:
    _check_digest(fields, "warc-block-digest", block)
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        declared_digest = fields.get("warc-payload-digest")
        digest = declared_digest and _parse_digest(declared_digest)[1].hex()
        size = _content_length(_parse_header_fields(http_header))
        payload = None
    else:
        _check_digest(fields, "warc-payload-digest", payload)
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    names = ("type", "record-id", "target-uri", "date", "refers-to")
    return Record(
        offset, *(fields.get(f"warc-{name}") for name in names), size, digest, payload
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the header's first line into a dict keyed by lowercase name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _content_length(fields: Mapping[str, str]) -> int | None:
    text = fields.get("content-length", "")
    return int(text) if text.isdecimal() and len(text) < 19 else None


def _parse_digest(header_value: str) -> tuple[str, bytes]:
    label, _, encoded = header_value.partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
        raise ValueError(f"a digest by {label!r} cannot be verified")
    if len(encoded) == 2 * hashlib.new(algorithm).digest_size and "=" not in encoded:
        return algorithm, bytes.fromhex(encoded)
    return algorithm, base64.b32decode(
        encoded + "=" * (-len(encoded) % 8), casefold=True
    )


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if name in fields:
        algorithm, expected_digest = _parse_digest(fields[name])
        if hashlib.new(algorithm, content).digest() != expected_digest:
            raise ValueError(f"{name} does not match")
