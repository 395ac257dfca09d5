"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard tool can decompress the whole file, and a reader that uses the seek table can fetch individual frames.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_ENTRY_WITH_CHECKSUM_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_CHECKSUM_FLAG = 0x80


class SeekableBundleWriter:
    """Builds a bundle in memory. A frame is closed once it reaches `frame_bytes`, and records never span frames."""

    def __init__(self, frame_bytes: int, level: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._compressed = bytearray()
        self._entries: list[bytes] = []

    @property
    def compressed_bytes(self) -> int:
        return len(self._compressed)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record, and return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytearray:
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._compressed += (
            struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE_FRAME_MAGIC, len(seek_table))
            + seek_table
        )
        return self._compressed

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(self._open_frame))
        )
        self._compressed += frame
        self._open_frame.clear()


class SeekableBundleReader:
    """Loads the seek table of an open bundle, then reads individual frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.seek(0, os.SEEK_END) - _FOOTER_BYTES
        file.seek(max(footer_start, 0))
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read(_FOOTER_BYTES).ljust(_FOOTER_BYTES)
        )
        entry_format = (
            _ENTRY_WITH_CHECKSUM_FORMAT if flags & _CHECKSUM_FLAG else _ENTRY_FORMAT
        )
        table_bytes = num_frames * struct.calcsize(entry_format)
        if magic != _SEEKABLE_MAGIC or table_bytes > footer_start:
            raise ValueError("the file does not end in a Zstandard seek table")
        file.seek(footer_start - table_bytes)
        self._starts = [
            0,
            *accumulate(
                entry[0]
                for entry in struct.iter_unpack(entry_format, file.read(table_bytes))
            ),
        ]

    @property
    def frame_count(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress a frame, verifying its checksum."""
        self._file.seek(self._starts[index])
        compressed = self._file.read(self._starts[index + 1] - self._starts[index])
        return self._decompressor.decompressobj().decompress(compressed)
