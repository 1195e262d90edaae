"""Streaming reader for possibly corrupt WARC files. Memory usage is bounded regardless of file or record size."""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK = 1 << 13
_LONGEST_HEADER = 1 << 16
_READ_AHEAD = 1 << 22


class Record(NamedTuple):
    """A byte range of the stored file: one record, or unparseable bytes between records (``readable`` is False)."""

    offset: int
    length: int
    digest: str
    readable: bool
    record_id: str | None
    target_uri: str | None


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def read_records(uri: str) -> Iterator[Record]:
    """Yield records covering every byte of a ``.warc`` file, or a ``.warc.gz`` with one gzip member per record."""
    filesystem, path = resolve_filesystem(uri)
    with io.BufferedReader(filesystem.open_input_file(path), _READ_AHEAD) as file:
        parse, magic = (
            (_parse_gzip_member, _GZIP_MAGIC)
            if uri.endswith(".gz")
            else (_parse_plain_record, _WARC_MAGIC)
        )
        size, start = file.seek(0, io.SEEK_END), 0
        while start < size:
            end, header = parse(file, start, size) or (start, b"")
            while (
                not header
                and end < size
                and (end == start or not parse(file, end, size))
            ):
                end = _find(file, magic, end + 1, size)
            identifiers = _get_header_field(
                header, b"WARC-Record-ID"
            ), _get_header_field(header, b"WARC-Target-URI")
            yield Record(
                start,
                end - start,
                _sha256(file, start, end),
                bool(header),
                *identifiers,
            )
            start = end


def _parse_gzip_member(
    file: BinaryIO, start: int, size: int
) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at ``start``, or None if it is invalid or fails its checksum."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    head = b""
    for chunk in _read_chunks(file, start, size):
        try:
            head += decompressor.decompress(chunk)[: _LONGEST_HEADER - len(head)]
        except zlib.error:
            return None
        if decompressor.eof:
            end = file.tell() - len(decompressor.unused_data)
            return (
                (end, head.partition(_BLANK_LINE)[0])
                if head.startswith(_WARC_MAGIC)
                else None
            )
    return None


def _parse_plain_record(
    file: BinaryIO, start: int, size: int
) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at ``start``, or None if its header or length is invalid."""
    header_end = _find(file, _BLANK_LINE, start, min(size, start + _LONGEST_HEADER))
    header = b"".join(_read_chunks(file, start, header_end))
    length = _get_header_field(header, b"Content-Length") or ""
    if not header.startswith(_WARC_MAGIC) or not re.fullmatch("[0-9]{1,18}", length):
        return None
    end = header_end + int(length) + 2 * len(_BLANK_LINE)
    is_terminated = (
        end <= size
        and b"".join(_read_chunks(file, end - len(_BLANK_LINE), end)) == _BLANK_LINE
    )
    return (end, header) if is_terminated else None


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?im)^%b:(.*)" % name, header)
    return match and match[1].strip().decode(errors="replace")


def _find(file: BinaryIO, needle: bytes, start: int, end: int) -> int:
    """Return the offset of the first occurrence of ``needle`` in the range, or ``end`` if it is not found."""
    buffer = b""
    for chunk in _read_chunks(file, start, end):
        buffer = buffer[-len(needle) :] + chunk
        if needle in buffer:
            return file.tell() - len(buffer) + buffer.index(needle)
    return end


def _sha256(file: BinaryIO, start: int, end: int) -> str:
    digest = hashlib.sha256()
    for chunk in _read_chunks(file, start, end):
        digest.update(chunk)
    return digest.hexdigest()


def _read_chunks(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    file.seek(start)
    return (
        file.read(min(_CHUNK, end - offset)) for offset in range(start, end, _CHUNK)
    )
