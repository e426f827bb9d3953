"""Locate the members of a ZIP archive with a few range reads, following PKWARE's APPNOTE specification."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800
ZIP64_FIELD = 0x0001
ZIP64_SENTINEL = 0xFFFF_FFFF
MAX_COMMENT_LENGTH = 0xFFFF
READ_BYTES = 1 << 20


class _Record(NamedTuple):
    signature: bytes
    layout: struct.Struct

    def parse(self, data: bytes, pos: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, pos)
            or len(data) < pos + self.layout.size
        ):
            raise ValueError(
                f"damaged ZIP file: no record {self.signature!r} where one should be"
            )
        return self.layout.unpack_from(data, pos)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.parse(file.read_at(self.layout.size, offset))


# ZIP record signatures and struct layouts. Only the required fields are unpacked.
END = _Record(
    b"PK\x05\x06", struct.Struct("<12xIIH")
)  # directory size and offset, comment length
ZIP64_LOCATOR = _Record(
    b"PK\x06\x07", struct.Struct("<8xQ4x")
)  # offset of the ZIP64 end record
ZIP64_END = _Record(b"PK\x06\x06", struct.Struct("<40xQQ"))  # directory size and offset
ENTRY = _Record(
    b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
)  # flags, method, two sizes, three lengths, offset
LOCAL_HEADER = _Record(
    b"PK\x03\x04", struct.Struct("<26xHH")
)  # lengths of the name and the extra fields


class Member(NamedTuple):
    """A file in a ZIP archive. ``offset`` and ``length`` give the byte range of its data, which may be compressed."""

    name: str
    method: int
    offset: int
    length: int


def _read_central_directory(file: pa.NativeFile) -> bytes:
    """Read the central directory, using the end record whose comment ends exactly at EOF."""
    tail_size = min(
        file.size(), ZIP64_LOCATOR.layout.size + END.layout.size + MAX_COMMENT_LENGTH
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = tail.rfind(
        END.signature, 0, max(0, tail_size - END.layout.size + len(END.signature))
    )
    while pos >= 0 and pos + END.layout.size + END.parse(tail, pos)[-1] != tail_size:
        pos = tail.rfind(END.signature, 0, pos)
    if pos < 0:
        raise ValueError("not a complete ZIP file")
    size, offset, _ = END.parse(tail, pos)
    locator_pos = pos - ZIP64_LOCATOR.layout.size
    if locator_pos >= 0 and tail.startswith(ZIP64_LOCATOR.signature, locator_pos):
        size, offset = ZIP64_END.read(file, *ZIP64_LOCATOR.parse(tail, locator_pos))
    return file.read_at(size, offset)


def _resolve_zip64_fields(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values, in order, with the 64-bit values from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{length // 8}Q", extra, pos + 4))
        pos += 4 + length
    return [
        zip64_values.pop(0) if value == ZIP64_SENTINEL and zip64_values else value
        for value in values
    ]


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory. Raise ``ValueError`` if the file is truncated, corrupt or encrypted."""
    directory, pos = _read_central_directory(file), 0
    while pos < len(directory):
        (
            flags,
            method,
            length,
            size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = ENTRY.parse(directory, pos)
        extra_pos = pos + ENTRY.layout.size + name_length
        name = directory[extra_pos - name_length : extra_pos].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        _, length, header_offset = _resolve_zip64_fields(
            (size, length, header_offset),
            directory[extra_pos : extra_pos + extra_length],
        )
        yield Member(
            name,
            method,
            header_offset
            + LOCAL_HEADER.layout.size
            + sum(LOCAL_HEADER.read(file, header_offset)),
            length,
        )
        pos = extra_pos + extra_length + comment_length


class _RangeReader(io.RawIOBase):
    def __init__(
        self, file: pa.NativeFile, offset: int, length: int, method: int
    ) -> None:
        if method not in (STORED, DEFLATED):
            raise ValueError(f"ZIP compression method {method} is not supported")
        self._file = file
        self._at = offset
        self._stop = offset + length
        self._inflater = (
            zlib.decompressobj(-zlib.MAX_WBITS) if method == DEFLATED else None
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = (
            self._inflate(len(buffer)) if self._inflater else self._fetch(len(buffer))
        )
        buffer[: len(data)] = data
        return len(data)

    def _fetch(self, max_bytes: int) -> bytes:
        data = (
            self._file.read_at(min(max_bytes, self._stop - self._at), self._at)
            if self._at < self._stop
            else b""
        )
        self._at += len(data)
        return data

    def _inflate(self, max_bytes: int) -> bytes:
        while True:
            compressed = self._inflater.unconsumed_tail or self._fetch(READ_BYTES)
            data = self._inflater.decompress(compressed, max_bytes)
            if data or not compressed:
                return data


def open_range(
    file: pa.NativeFile, offset: int, length: int, method: int = STORED
) -> BinaryIO:
    """Open a buffered stream over a byte range of a file. It never reads outside that range."""
    return io.BufferedReader(_RangeReader(file, offset, length, method), READ_BYTES)
