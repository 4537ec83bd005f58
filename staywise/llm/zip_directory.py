"""Locate and read ZIP members using byte-range reads, without extracting the archive. Supports ZIP64."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS


class _Layout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


# ZIP record layouts. The struct formats skip the signature and unused fields as padding.
_END = _Layout(b"PK\x05\x06", "<4xH6xLLH")
_ZIP64_LOCATOR = _Layout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _Layout(b"PK\x06\x06", "<16xL20xQQ")
_DIRECTORY_ENTRY = _Layout(b"PK\x01\x02", "<8xHH4xLLLHHH8xL")
_LOCAL_HEADER = _Layout(b"PK\x03\x04", "<26xHH")
_EXTRA_FIELD = _Layout(b"", "<HH")

_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**20


class Member(NamedTuple):
    """A ZIP member's metadata from the central directory."""

    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List all members in the central directory. Raises ``ValueError`` for a corrupt, split or encrypted file."""
    size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    while pos < size:
        fields, pos = _unpack(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            crc,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = fields
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted")
        extra = directory[pos + name_len : pos + name_len + extra_len]
        members.append(
            Member(
                name,
                method,
                crc,
                *_apply_zip64_extra([file_size, compressed_size, header_offset], extra),
            )
        )
        pos += name_len + extra_len + comment_len
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Reads the local header, whose extra field may differ from the directory's."""
    lengths, header_size = _unpack(
        _LOCAL_HEADER, read_range(file, member.header_offset, _LOCAL_HEADER.size)
    )
    return member.header_offset + header_size + sum(lengths)


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a stored or deflated member in chunks of bounded size, verifying its CRC after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The member {member.name} uses compression method {member.method}"
        )
    start = data_offset(file, member)
    end, crc = start + member.stored_size, 0
    chunks = (
        read_range(file, pos, min(_CHUNK_BYTES, end - pos))
        for pos in range(start, end, _CHUNK_BYTES)
    )
    for chunk in chunks if member.method == STORED else inflate(chunks, RAW_DEFLATE):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"The member {member.name} fails its checksum")


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while (
            inflated := decompressor.decompress(chunk, _CHUNK_BYTES)
        ) or decompressor.eof:
            yield inflated
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly ``size`` bytes at ``offset``. Raises ``ValueError`` if the range is out of bounds."""
    if not 0 <= offset <= offset + size <= file.size():
        raise ValueError(f"The {size} bytes at {offset} lie outside the file")
    return file.read_at(size, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the end record whose comment ends exactly at EOF."""
    tail_len = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_len, tail_len)
    pos = max(tail_len - _END.size + len(_END.signature), 0)
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        (disk_no, size, offset, comment_len), end = _unpack(_END, tail, pos)
        if end + comment_len == tail_len:
            break
    else:
        raise ValueError(
            "There is no end of a central directory, so this is no ZIP file or it is cut short"
        )

    if pos >= _ZIP64_LOCATOR.size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - _ZIP64_LOCATOR.size
    ):
        (record_offset,), _ = _unpack(_ZIP64_LOCATOR, tail, pos - _ZIP64_LOCATOR.size)
        (disk_no, size, offset), _ = _unpack(
            _ZIP64_END, read_range(file, record_offset, _ZIP64_END.size)
        )
    if disk_no:
        raise ValueError("This is one part of a split ZIP file")
    return size, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with the 64-bit values from the ZIP64 extra field, in order."""
    overflow_count, pos = values.count(_SEE_ZIP64), 0
    while overflow_count and pos + _EXTRA_FIELD.size <= len(extra):
        (header_id, size), pos = _unpack(_EXTRA_FIELD, extra, pos)
        if header_id == _ZIP64_EXTRA and 8 * overflow_count <= min(
            size, len(extra) - pos
        ):
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, pos))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += size
    return values


def _unpack(layout: _Layout, data: bytes, offset: int = 0) -> tuple[tuple, int]:
    """Unpack a record and return its fields and the end offset of its fixed-size part."""
    if not data.startswith(layout.signature, offset) or offset + layout.size > len(
        data
    ):
        raise ValueError(
            f"A record that should begin with {layout.signature!r} is damaged"
        )
    return struct.unpack_from(layout.fields, data, offset), offset + layout.size
