"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard decoder can read the file.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self.compressed_bytes = 0
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        position = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._frame:
            self._end_frame()
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(
            _ENTRY.pack(len(compressed), len(self._frame), _checksum(self._frame))
        )
        self.compressed_bytes += len(compressed)
        self._frame = bytearray()


class SeekableReader:
    """Reads individual frames written by `SeekableWriter`. Raises `ValueError` on corrupt data."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        table_end = stream.seek(0, os.SEEK_END) - _FOOTER.size
        footer = self._read(max(table_end, 0), _FOOTER.size).ljust(_FOOTER.size)
        num_frames, flags, magic = _FOOTER.unpack(footer)
        table_size = num_frames * _ENTRY.size
        if (magic, flags) != (
            _SEEKABLE_MAGIC,
            _HAS_CHECKSUMS,
        ) or table_size > table_end:
            raise ValueError("the file does not end with a seek table")
        self._entries = list(
            _ENTRY.iter_unpack(self._read(table_end - table_size, table_size))
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame without reading any other frames."""
        compressed_size, size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size), size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
