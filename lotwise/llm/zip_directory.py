"""Locate the members of a ZIP or ZIP64 archive with a few reads from the end of the file.

Record layouts follow PKWARE's APPNOTE, sections 4.3.7 to 4.3.16 and 4.5.3.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

STORED, DEFLATED = 0, 8

# Each record's signature and the struct format of the fields after it; x skips unused bytes.
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4xHH4xIIIHHH8xI"
_END = b"PK\x05\x06", "<8xIIH"
_END64 = b"PK\x06\x06", "<36xQQ"
_END64_LOCATOR = b"PK\x06\x07", "<4xQ4x"

_ZIP64_FIELD = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 18


class DamagedPackage(ValueError):
    """Raised when a package is readable but does not conform to the expected format."""


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Parse the central directory and return its members keyed by name."""
    size, offset = _locate_directory(file)
    directory = _read_exactly(file, offset, size)
    members, pos = {}, 0
    while pos < size:
        fields, pos = _unpack(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            crc32,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = fields
        name_end = pos + lengths[0]
        name = directory[pos:name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        if flags & _ENCRYPTED:
            raise DamagedPackage(f"{name} is encrypted")
        extra = directory[name_end : name_end + lengths[1]]
        sizes = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members[name] = Member(name, method, crc32, *sizes)
        pos += sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the member's data offset. Its local header may be longer than the directory implies."""
    header = _read_exactly(file, member.header_offset, _record_size(_LOCAL_HEADER))
    lengths, fixed_size = _unpack(_LOCAL_HEADER, header)
    return member.header_offset + fixed_size + sum(lengths)


def iter_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks, then verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise DamagedPackage(
            f"{member.name} has the unknown compression method {member.method}"
        )
    decompress = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress if member.method else bytes
    )
    start, crc32 = data_offset(file, member), 0
    for pos in range(0, member.stored_size, _CHUNK_BYTES):
        chunk = decompress(
            _read_exactly(
                file, start + pos, min(_CHUNK_BYTES, member.stored_size - pos)
            )
        )
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise DamagedPackage(f"{member.name} fails its checksum")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    locator_size = _record_size(_END64_LOCATOR)
    tail_size = min(file.size(), locator_size + _record_size(_END) + _MAX_COMMENT_BYTES)
    tail = _read_exactly(file, file.size() - tail_size, tail_size)
    # The signature may also appear in a comment, but only the real record's comment ends at EOF.
    pos = max(tail_size - _record_size(_END) + len(_END[0]), 0)
    while (pos := tail.rfind(_END[0], 0, pos)) >= 0:
        (size, offset, comment_length), end = _unpack(_END, tail, pos)
        if end + comment_length != tail_size:
            continue
        if pos < locator_size or not tail.startswith(
            _END64_LOCATOR[0], pos - locator_size
        ):
            return size, offset
        (record_offset,), _ = _unpack(_END64_LOCATOR, tail, pos - locator_size)
        return _unpack(
            _END64, _read_exactly(file, record_offset, _record_size(_END64))
        )[0]
    raise DamagedPackage("the end of the central directory is missing")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    num_overflowed = values.count(_ZIP64_SENTINEL)
    pos = 0
    if not num_overflowed:
        return values
    while pos + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, pos)
        if tag == _ZIP64_FIELD and 8 * num_overflowed <= min(
            length, len(extra) - pos - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflowed}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + length
    raise DamagedPackage("a ZIP64 extra field is missing")


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return len(record_spec[0]) + struct.calcsize(record_spec[1])


def _unpack(
    record_spec: tuple[bytes, str], data: bytes, pos: int = 0
) -> tuple[tuple, int]:
    signature, struct_format = record_spec
    end = pos + _record_size(record_spec)
    if end > len(data) or not data.startswith(signature, pos):
        raise DamagedPackage(f"a record that begins with {signature!r} is missing")
    return struct.unpack_from(struct_format, data, pos + len(signature)), end


def _read_exactly(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset + length > file.size():
        raise DamagedPackage("an offset points beyond the end of the file")
    return file.read_at(length, offset)
