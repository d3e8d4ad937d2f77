"""Locate the members of a ZIP or ZIP64 archive with a few range reads, following PKWARE's APPNOTE."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Each record's signature and layout. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", struct.Struct("<4xHH2xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<16xII8xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 0x0001
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


class InvalidArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed, or uses a feature that prevents range reads."""


class Member(NamedTuple):
    """A file inside an archive. Its data is ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def _unpack(record_format: tuple[bytes, struct.Struct], data: bytes) -> tuple:
    signature, layout = record_format
    if len(data) < layout.size or not data.startswith(signature):
        raise InvalidArchiveError(f"The ZIP record {signature!r} is missing.")
    return layout.unpack_from(data)


def _read(
    file: pa.NativeFile, record_format: tuple[bytes, struct.Struct], offset: int
) -> tuple:
    return _unpack(record_format, file.read_at(record_format[1].size, offset))


def _find_eocd_offset(file: pa.NativeFile) -> int:
    """Find the EOCD record whose comment ends at EOF, since the signature may also appear inside a comment."""
    signature, layout = _EOCD
    tail_start = max(file.size() - layout.size - _MAX_COMMENT_BYTES, 0)
    tail = file.read_at(file.size() - tail_start, tail_start)
    offset = max(len(tail) - layout.size + len(signature), 0)
    while (offset := tail.rfind(signature, 0, offset)) >= 0:
        if offset + layout.size + layout.unpack_from(tail, offset)[-1] == len(tail):
            return tail_start + offset
    raise InvalidArchiveError("There is no ZIP end record.")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    eocd_offset = _find_eocd_offset(file)
    disk, directory_disk, num_entries, size, offset, _ = _read(file, _EOCD, eocd_offset)
    signature, layout = _ZIP64_LOCATOR
    if (
        eocd_offset >= layout.size
        and file.read_at(len(signature), eocd_offset - layout.size) == signature
    ):
        (zip64_eocd_offset,) = _read(file, _ZIP64_LOCATOR, eocd_offset - layout.size)
        disk, directory_disk, num_entries, size, offset = _read(
            file, _ZIP64_EOCD, zip64_eocd_offset
        )
    if disk or directory_disk:
        raise InvalidArchiveError("The archive spans several files.")
    return num_entries, size, offset


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace 32-bit sentinels with values from the ZIP64 extra field, which lists only those that overflowed."""
    while _ZIP64_SENTINEL in values and len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + length :]
    return values


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Stream the central directory and yield its members in order."""
    num_entries, size, offset = _locate_central_directory(file)
    directory = pa.BufferedInputStream(file.get_stream(offset, size), 1 << 16)
    for _ in range(num_entries):
        fields = _unpack(_DIRECTORY_ENTRY, directory.read(_DIRECTORY_ENTRY[1].size))
        flags, method, compressed_size, file_size, *lengths, header_offset = fields
        name, extra, _comment = (directory.read(length) for length in lengths)
        if flags & _ENCRYPTED:
            raise InvalidArchiveError(f"The member {name!r} is encrypted.")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (file_size, compressed_size, header_offset), extra
        )
        # The name and extra field lengths in the local header may differ from those in the central directory.
        data_offset = (
            header_offset
            + _LOCAL_HEADER[1].size
            + sum(_read(file, _LOCAL_HEADER, header_offset))
        )
        yield Member(
            name.decode("utf-8" if flags & _UTF8_NAME else "cp437"),
            method,
            data_offset,
            compressed_size,
        )
