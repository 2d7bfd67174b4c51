"""List the members of a ZIP or ZIP64 file using a few byte-range reads."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# (signature, struct format) for each ZIP record type. Unused fields are skipped as padding.
_END = b"PK\x05\x06", "<4xH4xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_END = b"PK\x06\x06", "<16xI12xQQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class Member(NamedTuple):
    name: str
    method: int
    header_offset: int
    stored_bytes: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. Requires reading its variable-length local header."""
        size = _size(_LOCAL_HEADER)
        header = file.read_at(size, self.header_offset)
        return self.header_offset + size + sum(_parse(_LOCAL_HEADER, header))


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory entries. Raise ``ValueError`` if the directory is corrupt."""
    entry_count, size, offset = _find_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(entry_count):
        flags, method, stored_size, raw_size, *lengths, header_offset = _parse(
            _DIRECTORY_ENTRY, directory, pos
        )
        name_start = pos + _size(_DIRECTORY_ENTRY)
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, stored_size, header_offset = _apply_zip64_extra(
            [raw_size, stored_size, header_offset], extra
        )
        yield Member(name, method, header_offset, stored_size)
        pos = name_start + sum(lengths)


def _find_directory(file: pa.NativeFile) -> list[int]:
    """Return the entry count, size and offset of the central directory."""
    signature = _END[0]
    end_size = _size(_END)
    locator_size = _size(_ZIP64_LOCATOR)
    tail_size = min(file.size(), locator_size + end_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)

    # The signature can also appear inside a comment. The real record's comment ends exactly at EOF.
    pos = tail.rfind(signature, 0, max(tail_size - end_size + len(signature), 0))
    while pos >= 0 and pos + end_size + _parse(_END, tail, pos)[-1] != tail_size:
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ValueError("no ZIP directory was found")
    disk_number, *directory_info, _ = _parse(_END, tail, pos)
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (record_offset,) = _parse(_ZIP64_LOCATOR, tail, pos - locator_size)
        disk_number, *directory_info = _parse(
            _ZIP64_END, file.read_at(_size(_ZIP64_END), record_offset)
        )
    if disk_number:
        raise ValueError("the ZIP file is split over several disks")
    return directory_info


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    overflowed = [
        index for index, value in enumerate(values) if value == _ZIP64_SENTINEL
    ]
    while overflowed:
        if len(extra) < 4 + 8 * len(overflowed):
            raise ValueError("a ZIP64 field is missing")
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{len(overflowed)}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _parse(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_spec
    if not data.startswith(signature, offset) or offset + _size(record_spec) > len(
        data
    ):
        raise ValueError(f"the ZIP record {signature!r} is damaged")
    return struct.unpack_from(layout, data, offset)
