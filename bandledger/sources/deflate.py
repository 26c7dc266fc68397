"""Random access into a deflate stream (RFC 1951), so tasks can decompress it in parallel.

The stream is a series of blocks, each depending only on the previous 32 KiB of output. About one in
eight is byte-aligned, making it an *access point*: given that window, zlib can start there. Access
points are found in a single pass. An offset is a candidate if its bits look like a block header,
and is accepted if a new decompressor started there produces the same output as the running one.
"""

import zlib
from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile

WINDOW_BYTES = 1 << 15
# Compressed bytes per read and per trial decompression of a candidate access point, respectively.
READ_BYTES = 1 << 18
TRIAL_BYTES = 1 << 12


class AccessPoint(NamedTuple):
    """A file offset, the preceding window of output, and the CRC-32 of all preceding output."""

    offset: int
    window: bytes = b""
    crc: int = 0


class Inflater:
    """File-like reader that inflates from an access point to offset ``end``. Reads may be short."""

    def __init__(
        self, file: NativeFile, access_point: AccessPoint, end: int, end_crc: int
    ):
        self._file = file
        self._end = end
        self._end_crc = end_crc
        self._offset, self._window, self._crc = access_point
        self._stream = _create_decompressor(access_point.window)
        self._until_pause = float("inf")

    @property
    def place(self) -> AccessPoint:
        """The current access point, valid once a read returns no data at a pause or at the end."""
        return AccessPoint(self._offset, self._window, self._crc)

    def pause_after(self, size: int) -> None:
        """Signal EOF at the first access point after ``size`` more decompressed bytes."""
        self._until_pause = size

    def read(self, size: int) -> bytes:
        """Read 1 to ``size`` bytes, or none at a pause or the end. Raise if the data is corrupt."""
        data = self._stream.decompress(self._stream.unconsumed_tail, size)
        while not data and (compressed := self._next_packed()):
            self._offset += len(compressed)
            data = self._stream.decompress(compressed, size)
        if not data and self._offset == self._end and self._crc != self._end_crc:
            raise zlib.error("The inflated text does not match its CRC-32")
        self._window = (self._window + data[-WINDOW_BYTES:])[-WINDOW_BYTES:]
        self._crc = zlib.crc32(data, self._crc)
        self._until_pause -= len(data)
        return data

    def _next_packed(self) -> bytes:
        """Read more input. Once a pause is due, stop at the next candidate access point."""
        read_size = min(READ_BYTES, self._end - self._offset)
        compressed = self._file.read_at(read_size, self._offset)
        if len(compressed) < read_size:
            raise zlib.error("The file ends before its deflate stream does")
        if self._until_pause > 0:
            return compressed
        trial_output = _try_decompress(_create_decompressor(self._window), compressed)
        if trial_output and trial_output == _try_decompress(
            self._stream.copy(), compressed
        ):
            return b""
        for offset in _find_candidate_headers(compressed).tolist():
            if offset and _try_decompress(
                _create_decompressor(bytes(WINDOW_BYTES)), compressed, offset
            ):
                return compressed[:offset]
        return compressed


def _create_decompressor(window: bytes):
    return zlib.decompressobj(-zlib.MAX_WBITS, zdict=window)


def _try_decompress(decompressor, packed: bytes, place: int = 0) -> bytes:
    try:
        return decompressor.decompress(packed[place : place + TRIAL_BYTES])
    except zlib.error:
        return b""


def _find_candidate_headers(packed: bytes) -> np.ndarray:
    """Return the offsets where a non-final stored or dynamic Huffman block may start.

    A stored header holds its length and that length's one's complement. A dynamic header holds up
    to 19 three-bit code lengths, which must form a complete prefix code.
    """
    padded = packed + bytes(9)
    words = np.ndarray(len(packed) + 2, "<i8", padded, strides=1)
    header_bits = np.frombuffer(packed, np.uint8) & 7

    stored = np.flatnonzero(header_bits == 0)
    lengths = words[stored + 1]
    stored = stored[(lengths ^ lengths >> 16) & 0xFFFF == 0xFFFF]

    dynamic = np.flatnonzero(header_bits == 4)
    num_codes = (words[dynamic] >> 13 & 15) + 4
    indices = np.arange(19)[:, None]
    code_lengths = (words[dynamic + 2] >> (1 + 3 * indices) & 7).astype(np.uint8)
    kraft_terms = np.where(
        (indices < num_codes) & (code_lengths > 0), 128 >> code_lengths, 0
    )
    return np.union1d(stored, dynamic[kraft_terms.sum(axis=0) == 128])
