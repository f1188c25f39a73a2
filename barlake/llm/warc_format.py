"""Encode and parse WARC (ISO 28500) records, uncompressed or with one gzip member per record.

Members written here store their size in the gzip extra field `sl`, as some crawlers do, so a
reader can skip a record without decompressing its payload.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with the FEXTRA flag and one subfield for the compressed and uncompressed sizes.
_MEMBER_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + 8
_MAX_VERSION_LINE_BYTES = 1 << 10
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


class WarcError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


def encode_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a start line, the non-null fields and a blank line, escaping line breaks in values."""
    lines = (
        f"{k}: {str(v).translate(_LINE_BREAK_ESCAPES)}"
        for k, v in fields.items()
        if v is not None
    )
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    record = (
        encode_header_block("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + 2 * _CRLF
    )
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack("<II", _MEMBER_HEADER_BYTES + len(deflated) + 8, len(record))
    return (
        _MEMBER_HEADER_PREFIX
        + sizes
        + deflated
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


class Record:
    """A WARC record with parsed `headers`, keyed by lowercase name, and a lazily read block."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.headers = _parse_header_fields(stream.readline)
        if not self.headers.get("content-length", "").isdecimal():
            raise WarcError("a record has no valid Content-Length")
        self.unread = int(self.headers["content-length"])

    def read_http_head(self) -> tuple[int | None, dict[str, str]]:
        """Read the status code and headers of the block's HTTP message, if there is one."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, {}
        tokens = self._line().split()
        is_response = len(tokens) > 1 and tokens[1].isdigit() and len(tokens[1]) == 3
        return int(tokens[1]) if is_response else None, _parse_header_fields(self._line)

    def read_rest(self) -> bytes:
        remaining = self._stream.read(self.unread)
        if len(remaining) < self.unread:
            raise WarcError("a record is cut off")
        self.unread = 0
        return remaining

    def _line(self) -> bytes:
        line = self._stream.readline(self.unread)
        self.unread -= len(line)
        return line


def iter_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, skipping any content the caller leaves unread."""
    offset = 0
    while header := file.read(_MEMBER_HEADER_BYTES):
        # Ignore the MTIME, XFL and OS bytes, which vary by writer.
        has_size_field = (
            header[:4] + header[10:16]
            == _MEMBER_HEADER_PREFIX[:4] + _MEMBER_HEADER_PREFIX[10:]
        )
        if len(header) < _MEMBER_HEADER_BYTES or not has_size_field:
            file.seek(offset)
            yield from _iter_stream_records(
                gzip.GzipFile(fileobj=file) if header[:2] == _GZIP_MAGIC else file
            )
            return
        size = max(
            _MEMBER_HEADER_BYTES,
            struct.unpack_from("<I", header, len(_MEMBER_HEADER_PREFIX))[0],
        )
        member = header + file.read(size - _MEMBER_HEADER_BYTES)
        if len(member) < size:
            raise WarcError("a record is cut off")
        stream = gzip.GzipFile(fileobj=io.BytesIO(member))
        record = _read_next_record(stream)
        if record:
            yield record
            # Read to the end of the member so that gzip verifies its checksum.
            if not record.unread:
                stream.read()
        offset += size


def _iter_stream_records(stream: BinaryIO) -> Iterator[Record]:
    while record := _read_next_record(stream):
        yield record
        if record.unread:
            stream.seek(record.unread - 1, io.SEEK_CUR)
            if not stream.read(1):
                raise WarcError("a record is cut off")


def _read_next_record(stream: BinaryIO) -> Record | None:
    while line := stream.readline(_MAX_VERSION_LINE_BYTES):
        if line.startswith(b"WARC/") and line.endswith(b"\n"):
            return Record(stream)
        if line.strip():
            raise WarcError(f"expected a record, found {line[:40]!r}")
    return None


def _parse_header_fields(readline) -> dict[str, str]:
    """Parse header fields up to a blank line, merging continuation lines and repeated fields."""
    fields: dict[str, str] = {}
    name = None
    while line := readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
