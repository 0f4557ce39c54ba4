"""Encode and parse WARC records (ISO 28500) in archives with one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A parsed record and its byte `offset` in the archive. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    problem: str | None


class _MalformedRecordError(Exception):
    pass


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int = 6
) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is None."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": str(len(block)),
    }
    header_lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    header_bytes = "\r\n".join(["WARC/1.1", *header_lines]).encode()
    return zlib.compress(
        _BLANK_LINE.join([header_bytes, block, b""]), compression_level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read an archive sequentially, holding one record in memory at a time.

    An invalid header, length or digest is reported in the record's `problem`, and reading continues
    at the next gzip member. After corrupt gzip data the next member's offset is unknown, so the
    reader scans for it. This is the only case that requires a seekable stream. The skipped bytes
    are reported as a single record with `problem` set to "bad_gzip" or "truncated".
    """
    reader = _GzipMemberReader(stream)
    while reader.has_more():
        offset = reader.offset
        try:
            headers_and_block = _read_headers_and_block(reader.inflate())
        except (zlib.error, EOFError) as error:
            yield WarcRecord(
                offset, {}, None, "truncated" if type(error) is EOFError else "bad_gzip"
            )
            reader.resume_after(offset)
        except _MalformedRecordError as error:
            yield WarcRecord(offset, {}, None, str(error))
        else:
            yield _validate_record(offset, *headers_and_block)


class _GzipMemberReader:
    """Sequential reader for the gzip members in a stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._read = 0

    @property
    def offset(self) -> int:
        return self._read - len(self._pending)

    def has_more(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_READ_BYTES)
            self._read += len(self._pending)
        return bool(self._pending)

    def inflate(self) -> Iterator[bytes]:
        """Decompress the next member, yielding chunks of at most `_INFLATE_BYTES`."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_more():
                raise EOFError
            chunk = decompressor.decompress(self._pending, _INFLATE_BYTES)
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def resume_after(self, offset: int) -> None:
        """Seek to the first member after `offset` that starts with the WARC prefix, or to EOF."""
        start = offset + 1
        while len(chunk := self._read_at(start)) >= len(_GZIP_MAGIC):
            if _is_record_start(chunk):
                return
            magic_index = chunk.find(_GZIP_MAGIC, 1)
            start += (
                magic_index if magic_index > 0 else len(chunk) - len(_GZIP_MAGIC) + 1
            )
        self._pending = b""

    def _read_at(self, offset: int) -> bytes:
        self._stream.seek(offset - self._read, io.SEEK_CUR)
        self._pending, self._read = b"", offset
        self.has_more()
        return self._pending


def _is_record_start(chunk: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(_GZIP_WBITS).decompress(chunk, len(_RECORD_START))
            == _RECORD_START
        )
    except zlib.error:
        return False


def _read_headers_and_block(chunks: Iterable[bytes]) -> tuple[dict[str, str], bytes]:
    """Return the headers and content block of a decompressed member.

    The whole member is consumed, but buffering stops once its declared length is exceeded.
    """
    buffer = bytearray()
    headers = None
    size_limit = _MAX_HEADER_BYTES
    for chunk in chunks:
        if len(buffer) > size_limit:
            continue
        buffer += chunk
        if headers is None and (header_end := buffer.find(_BLANK_LINE)) >= 0:
            headers = _parse_headers(buffer[:header_end].decode(errors="replace"))
            del buffer[: header_end + len(_BLANK_LINE)]
            size_limit = int(headers.get("content-length", 0)) + len(_BLANK_LINE)
    if not headers:
        raise _MalformedRecordError("bad_header")
    if len(buffer) != size_limit or not buffer.endswith(_BLANK_LINE):
        raise _MalformedRecordError("bad_length")
    return headers, bytes(buffer[: -len(_BLANK_LINE)])


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse WARC headers. Return {} if the version line or Content-Length is missing or invalid."""
    version, *lines = _FOLDED_LINE_PATTERN.sub(" ", header_text).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    has_length = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
    return headers if version.startswith("WARC/") and has_length else {}


def _validate_record(offset: int, headers: dict[str, str], block: bytes) -> WarcRecord:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # A revisit's payload digest refers to a payload stored in another record.
    if headers.get("warc-type") == "revisit":
        payload = None
    problem = _check_digest(headers.get("warc-block-digest"), block, "bad_block_digest")
    if not problem and payload is not None:
        problem = _check_digest(
            headers.get("warc-payload-digest"), payload, "bad_payload_digest"
        )
    return WarcRecord(offset, headers, payload, problem)


def _check_digest(
    declared_digest: str | None, content: bytes, mismatch_code: str
) -> str | None:
    """Verify a hex or Base32 digest such as "sha1:...".

    Return an error code on failure, or None if the digest matches or is not declared.
    """
    if declared_digest is None:
        return None
    algorithm, _, expected = (
        declared_digest.lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return "unknown_digest"
    digest = hashlib.new(algorithm, content).digest()
    if expected == digest.hex():
        return None
    base32_digest = base64.b32encode(digest).decode().lower()
    return None if expected.rstrip("=") == base32_digest.rstrip("=") else mismatch_code
