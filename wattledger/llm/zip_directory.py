"""Locate the members of a ZIP or ZIP64 file from its central directory, without a full scan."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8

# Struct formats and signatures of the ZIP records. Unused fields are skipped as padding.
_EOCD_FORMAT = "<4s6xHIIH"
_ZIP64_LOCATOR_FORMAT = "<4s4xQ4x"
_ZIP64_EOCD_FORMAT = "<4s28xQQQ"
_CENTRAL_HEADER_FORMAT = "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_END_MARK = b"PK\x05\x06"
_LOCATOR_64_MARK = b"PK\x06\x07"
_END_64_MARK = b"PK\x06\x06"
_CENTRAL_MARK = b"PK\x01\x02"
_LOCAL_MARK = b"PK\x03\x04"

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800

_READ_BYTES = 1 << 18


class ArchiveError(ValueError):
    """Raised when a package or record is corrupt or does not support random access."""


class ZipMember(NamedTuple):
    name: str
    method: int
    data_offset: int
    stored_size: int


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    if local_match := re.fullmatch(r"(?s)(?:file:(?://)?)?(/.*)", uri):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def open_package(uri: str) -> pa.NativeFile:
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def read_range(package: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset < 0 or size < 0 or offset + size > package.size():
        raise ArchiveError(f"{size} bytes at {offset} lie outside the package")
    return package.read_at(size, offset)


def list_members(package: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members in central directory order, each with its data offset and size."""
    n_members, size, offset = _locate_central_directory(package)
    directory = read_range(package, offset, size)
    pos = 0
    for _ in range(n_members):
        (
            flags,
            method,
            stored_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack(
            _CENTRAL_HEADER_FORMAT,
            _CENTRAL_MARK,
            directory[pos : pos + struct.calcsize(_CENTRAL_HEADER_FORMAT)],
        )
        pos += struct.calcsize(_CENTRAL_HEADER_FORMAT)
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[pos + name_len : pos + name_len + extra_len]
        _, stored_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, stored_size, header_offset], extra
        )
        pos += name_len + extra_len + comment_len
        # The local header's name and extra field lengths can differ from the central directory's.
        skip_bytes = sum(
            _read_record(package, _LOCAL_HEADER_FORMAT, _LOCAL_MARK, header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + struct.calcsize(_LOCAL_HEADER_FORMAT) + skip_bytes,
            stored_size,
        )


def read_member_lines(
    package: pa.NativeFile, member: ZipMember
) -> Iterator[list[bytes]]:
    """Yield the lines of a text member in batches. The member may be deflated, gzipped or both."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    end = member.data_offset + member.stored_size
    chunks = (
        read_range(package, offset, min(_READ_BYTES, end - offset))
        for offset in range(member.data_offset, end, _READ_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield lines
    yield [partial_line]


def _locate_central_directory(package: pa.NativeFile) -> tuple[int, ...]:
    """Return the member count, size and offset of the central directory."""
    eocd_size = struct.calcsize(_EOCD_FORMAT)
    tail_offset = max(package.size() - eocd_size - _MAX_COMMENT_BYTES, 0)
    tail = read_range(package, tail_offset, package.size() - tail_offset)
    # The archive comment may also contain the signature, but only the real record ends at EOF.
    pos = len(tail) - eocd_size + len(_END_MARK)
    while (pos := tail.rfind(_END_MARK, 0, max(pos, 0))) >= 0:
        *directory_info, comment_len = _unpack(
            _EOCD_FORMAT, _END_MARK, tail[pos : pos + eocd_size]
        )
        if pos + eocd_size + comment_len == len(tail):
            break
    else:
        raise ArchiveError("The package has no end of central directory")
    locator_offset = tail_offset + pos - struct.calcsize(_ZIP64_LOCATOR_FORMAT)
    if locator_offset < 0 or read_range(package, locator_offset, 4) != _LOCATOR_64_MARK:
        return tuple(directory_info)
    (zip64_eocd_offset,) = _read_record(
        package, _ZIP64_LOCATOR_FORMAT, _LOCATOR_64_MARK, locator_offset
    )
    return _read_record(package, _ZIP64_EOCD_FORMAT, _END_64_MARK, zip64_eocd_offset)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values with the 64-bit values in the ZIP64 extra field, in order."""
    if _ZIP64_SENTINEL not in values:
        return values
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    raise ArchiveError("A member lacks its ZIP64 extra field")


def _read_record(
    package: pa.NativeFile, struct_format: str, signature: bytes, offset: int
) -> tuple:
    return _unpack(
        struct_format,
        signature,
        read_range(package, offset, struct.calcsize(struct_format)),
    )


def _unpack(struct_format: str, signature: bytes, data: bytes) -> tuple:
    if len(data) != struct.calcsize(struct_format) or not data.startswith(signature):
        raise ArchiveError(f"Expected a ZIP record that starts with {signature!r}")
    return struct.unpack(struct_format, data)[1:]


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress chunks that may contain several concatenated compressed streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
