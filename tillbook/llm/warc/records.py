"""Low-level WARC record serialization and parsing, with payloads read lazily after the headers."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Gzip header with an "ML" extra field, followed by eight bytes holding the total member length.
# Standard gzip readers ignore the field; this reader uses it to skip records without decompressing.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00ML\x08\x00"
_LENGTH_BYTES = 8
_GZIP_MAGIC = b"\x1f\x8b"
# Characters that would terminate a header line early or be stripped during parsing.
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x1f\x7f]|^ | $")
_MAX_LINE_BYTES = 16 << 20
_SKIP_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is not valid WARC or is truncated mid-record."""


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, percent-encoding control characters in headers."""
    fields = (
        f"{_escape_header(name)}: {_escape_header(value)}"
        for name, value in headers.items()
    )
    header_text = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    length = len(_SIZED_GZIP_HEADER) + _LENGTH_BYTES + len(deflated) + len(trailer)
    return b"".join(
        [
            _SIZED_GZIP_HEADER,
            length.to_bytes(_LENGTH_BYTES, "little"),
            deflated,
            trailer,
        ]
    )


def _escape_header(text: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), text)


class Record:
    """A WARC record with lowercase header names. Read its payload before the next record."""

    def __init__(self, stream: BinaryIO, headers: dict[str, str]):
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no Content-Length")
        self.headers = headers
        self.length = int(headers["content-length"])
        self._stream, self._unread = stream, self.length

    def payload(self) -> bytes:
        """Return the content block or, for an HTTP message, its de-chunked body."""
        block = self._read(self._unread)
        # Read to the end of the record so that gzip verifies its checksum.
        self._stream.peek(1)
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return block
        http_headers, body = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
        return (
            _decode_chunked(body)
            if re.search(rb"(?im)^transfer-encoding:.*chunked", http_headers)
            else body
        )

    def skip(self) -> None:
        if self._stream.seekable() and self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self._read(min(self._unread, _SKIP_BYTES))

    def _read(self, size: int) -> bytes:
        if len(data := self._stream.read(size)) < size:
            raise CorruptArchiveError("the file ends within a record")
        self._unread -= size
        return data


def read_records(
    file: io.BufferedReader, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield the records of a file that is uncompressed, gzipped whole or gzipped per record.

    Records written by ``compress_record`` also support range reads between two record offsets.
    """
    file_size = file.seek(0, io.SEEK_END)
    start = file.seek(start)
    while (
        start != stop
        and (prefix := file.read(len(_SIZED_GZIP_HEADER))) == _SIZED_GZIP_HEADER
    ):
        end = start + int.from_bytes(file.read(_LENGTH_BYTES), "little")
        if not start < end <= file_size:
            raise CorruptArchiveError("the file ends within a record")
        file.seek(start)
        yield _next_record(io.BufferedReader(_GzipMemberReader(file, 1 << 10), 1 << 9))
        start = file.seek(end)
    if start == stop:
        return

    file.seek(start)
    is_gzipped = prefix.startswith(_GZIP_MAGIC)
    stream = io.BufferedReader(_GzipMemberReader(file, 1 << 15)) if is_gzipped else file
    while record := _next_record(stream):
        yield record
        record.skip()


def _next_record(stream: BinaryIO) -> Record | None:
    while (version := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise CorruptArchiveError(f"{version[:40]!r} does not begin a record")
    headers, name = {}, ""
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) not in (
        "\r\n",
        "\n",
    ):
        if not line.endswith("\n"):
            raise CorruptArchiveError("the file ends within a record")
        if line[0] in " \t" and name:
            value, separator = line, " "
        else:
            name, _, value = line.partition(":")
            name, separator = name.strip().lower(), ", "
        value = value.strip(" \t\r\n")
        headers[name] = (
            headers[name] + separator + value if headers.get(name) else value
        )
    return Record(stream, headers)


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    stream, chunks = io.BytesIO(body), []
    while chunk_header := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})(;.*)?\s*\n", stream.readline()
    ):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(size))
        stream.readline()
    return body


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses consecutive gzip members."""

    def __init__(self, file: BinaryIO, read_bytes: int):
        self._file, self._read_bytes = file, read_bytes
        self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            member_eof = self._member.eof
            pending_input = (
                self._member.unused_data if member_eof else self._member.unconsumed_tail
            )
            compressed = pending_input or self._file.read(
                max(self._read_bytes, len(buffer) // 2)
            )
            if member_eof and not compressed:
                return 0
            if member_eof:
                self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)
            try:
                data = self._member.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._member.eof:
                raise CorruptArchiveError("the file ends within a record")
