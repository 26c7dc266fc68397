"""Find CSV record boundaries starting from an arbitrary byte offset.

A line break terminates a record unless it is inside a quoted field. Only an odd-length run of
quotes can change the quote state. At the start of a field, such a run toggles the state: it opens
the field, or closes one whose text ends in a delimiter. Anywhere else it resets the state to
unquoted, as either a closing quote or a literal character. A byte range therefore resets
(*settles*), preserves or toggles the state, and a prefix scan gives each range's initial state.
"""

import codecs
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np

# Read sizes for bulk parsing and for finding a single line break, respectively.
BLOCK_BYTES = 4 << 20
GLANCE_BYTES = 4 << 10
# Maximum record size. Without a limit, one unclosed quote could load a whole file into memory.
RECORD_BYTES = 512 << 20

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


class QuoteIndex:
    """Index of the quoted fields in a chunk that starts at a line boundary."""

    def __init__(self, chunk: bytes):
        self._data = data = np.frombuffer(chunk, np.uint8)
        quotes = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        lengths = np.diff(run_starts, append=len(quotes))
        is_odd = (lengths & 1).astype(bool)
        self._runs = quotes[run_starts[is_odd]]
        self._lengths = lengths[is_odd]
        prev = data[self._runs - 1]
        self._settling = (
            (self._runs > 0) & (prev != _COMMA) & (prev != _CR) & (prev != _LF)
        )
        self._known_states: dict[bool, np.ndarray] = {}

    def settles(self) -> bool:
        """Return whether the final quote state is independent of the initial state."""
        return bool(self._settling.any())

    def seems_to_begin_inside(self) -> bool:
        """Return whether the first apparent closing quote has no matching opening quote."""
        if not self.settles():
            return False
        reset_idx = self._settling.argmax()
        next_byte = self._data.take(
            self._runs[reset_idx] + self._lengths[reset_idx], mode="clip"
        )
        return bool(reset_idx % 2 == 0 and next_byte in (_COMMA, _CR, _LF))

    def ends_inside(self, inside: bool = False) -> bool:
        """Return whether the chunk ends in a quoted field, given the initial quote state."""
        return bool(self._states(inside)[-1])

    def record_ends(self, inside: bool = False) -> np.ndarray:
        """Return the offset after each unquoted CR or LF."""
        return self._outside((self._data == _CR) | (self._data == _LF), inside) + 1

    def commas(self) -> np.ndarray:
        """Return the field delimiter offsets, assuming the chunk starts at a record boundary."""
        return self._outside(self._data == _COMMA, False)

    def _outside(self, mask: np.ndarray, inside: bool) -> np.ndarray:
        offsets = np.flatnonzero(mask)
        return offsets[~self._states(inside)[np.searchsorted(self._runs, offsets)]]

    def _states(self, inside: bool) -> np.ndarray:
        """Return the quote state (True if quoted) at the start and after each odd-length run."""
        if inside not in self._known_states:
            indices = np.arange(len(self._runs))
            last_reset = np.maximum.accumulate(
                np.where(self._settling, indices, -1 - inside)
            )
            in_quotes = ((indices - last_reset) & 1).astype(bool)
            self._known_states[inside] = np.append(inside, in_quotes)
        return self._known_states[inside]


def find_last_record_end(chunk: bytes, inside: bool = False) -> tuple[int, bool, bool]:
    """Return the last record's end offset (or 0), the final quote state, and whether it was reset.

    The last few lines usually determine the state, so the rest of the chunk need not be indexed.
    """
    if b'"' not in chunk:
        return 0 if inside else _last_line_end(chunk), inside, False
    start = chunk.rfind(b"\n", 0, max(len(chunk) - GLANCE_BYTES, 0)) + 1
    index = QuoteIndex(chunk[start:])
    unquoted_end, quoted_end = (
        index.record_ends(state)[-1:].tolist() for state in (False, True)
    )
    if not unquoted_end or unquoted_end != quoted_end:
        start, index = 0, QuoteIndex(chunk)
    last_end = start + int(index.record_ends(inside).max(initial=0))
    return last_end, index.ends_inside(inside), index.settles()


class RecordSplitter:
    """Groups consecutive lines into blocks of complete records, tracking the quote state.

    If ``inside`` is None, it is inferred from the first chunk. A leading partial record belongs
    to the reader of the previous range and is skipped.
    """

    def __init__(self, inside: bool | None = False):
        self.entered = self.inside = inside
        self.settled = False
        self.open_record = bytearray()

    def blocks(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        """Yield blocks of complete records, buffering any remainder in ``open_record``."""
        for chunk in chunks:
            if self.entered is None:
                self.entered = self.inside = QuoteIndex(chunk).seems_to_begin_inside()
            skip_partial = self.inside and not self.open_record
            end, self.inside, resets_state = find_last_record_end(chunk, self.inside)
            self.settled |= resets_state
            if end:
                start = (
                    QuoteIndex(chunk).record_ends(inside=True)[0] if skip_partial else 0
                )
                block = bytes(self.open_record) + chunk[start:end]
                self.open_record = bytearray(chunk[end:])
                yield block
            elif not skip_partial:
                self._hold(chunk)

    def finish(self, chunks: Iterable[bytes]) -> bool:
        """Complete ``open_record`` from subsequent chunks. Return False if they run out first."""
        for chunk in chunks:
            if len(ends := QuoteIndex(chunk).record_ends(inside=True)):
                self._hold(chunk[: ends[0]])
                return True
            self._hold(chunk)
        return False

    def _hold(self, text: bytes) -> None:
        self.open_record += text
        if len(self.open_record) > RECORD_BYTES:
            raise ValueError(
                f"A quote is never closed after {bytes(self.open_record[:200])!r}"
            )


def iter_line_chunks(
    file: BinaryIO, read_size: int, limit: float = float("inf"), lead: bytes = b""
) -> Iterator[bytes]:
    """Yield the prefix ``lead`` and up to ``limit`` more bytes of a file in line-aligned chunks."""
    pending = [lead]
    while limit > 0 and (data := file.read(min(read_size, limit))):
        limit -= len(data)
        if end := _last_line_end(data):
            yield b"".join([*pending, data[:end]])
            pending = []
        pending.append(data[end:])
    if any(pending):
        yield b"".join(pending)


def _last_line_end(data: bytes) -> int:
    end = data.rfind(b"\n") + 1
    return max(end, data.rfind(b"\r", end) + 1)


def find_line_start(file: BinaryIO, place: int) -> int:
    """Return the first line start at or after the nonzero offset ``place``, or the EOF offset."""
    file.seek(place - 1)
    while data := file.read(GLANCE_BYTES):
        if line_break := re.search(b"[\r\n]", data):
            return file.tell() - len(data) + line_break.end()
    return file.tell()


def read_first_record(file: BinaryIO) -> tuple[bytes, int]:
    """Return the first non-blank record, without any byte order mark, and its end offset."""
    splitter = RecordSplitter()
    offset = 3 * (file.read(3) == codecs.BOM_UTF8)
    file.seek(offset)
    for block in splitter.blocks(iter_line_chunks(file, GLANCE_BYTES)):
        start = 0
        for end in QuoteIndex(block).record_ends().tolist():
            if block[start:end].strip(b" \t\r\n"):
                return block[start:end], offset + end
            start = end
        offset += len(block)
    return bytes(splitter.open_record).strip(b" \t"), offset + len(splitter.open_record)
