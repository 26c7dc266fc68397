"""The Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard tool can decompress these files sequentially. The seek table adds random access to
individual frames.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# The format's magic numbers, and the flag indicating that seek table entries include a checksum.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class CorruptBundleError(ValueError):
    """Raised when a file is truncated, corrupted or not in the seekable format."""


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, frame_bytes: int, level: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._open_frame = bytearray()
        self._closed_frames = bytearray()
        self._entries: list[bytes] = []

    @property
    def size(self) -> int:
        """The number of compressed bytes produced so far."""
        return len(self._closed_frames)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        self._open_frame += record
        return len(self._entries), len(self._open_frame) - len(record)

    def finish(self) -> bytes:
        """Flush the last frame and return the complete file, including the seek table."""
        self._close_frame()
        footer = struct.pack(_FOOTER, len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        header = struct.pack(_SKIPPABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table))
        return b"".join([self._closed_frames, header, seek_table])

    def _close_frame(self) -> None:
        if content := self._open_frame:
            frame = self._compressor.compress(content)
            self._entries.append(
                struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
            )
            self._closed_frames += frame
            self._open_frame = bytearray()


class BundleReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(0, os.SEEK_END)
        table_end = file.tell() - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, _FOOTER_BYTES)
        )
        if (magic, flags) != (SEEKABLE_MAGIC, HAS_CHECKSUMS):
            raise CorruptBundleError(
                "The file does not end in a seek table with checksums"
            )
        seek_table = self._read(
            table_end - n_frames * _ENTRY_BYTES, n_frames * _ENTRY_BYTES
        )
        self._entries = list(struct.iter_unpack(_ENTRY, seek_table))
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return a decompressed frame, validating its size and checksum against the seek table."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size)
            )
        except zstandard.ZstdError as exc:
            raise CorruptBundleError(f"Frame {index} cannot be unpacked") from exc
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise CorruptBundleError(f"Frame {index} does not match its checksum")
        return content

    def _read(self, start: int, length: int) -> bytes:
        if start < 0:
            raise CorruptBundleError("The file is shorter than its seek table")
        self._file.seek(start)
        return self._file.read(length)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
