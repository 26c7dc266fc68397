"""Vectorized word splitting and word and n-gram hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bandledger.llm.arrays import (
    get_bytes_and_offsets,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    ranges,
)

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        data, offsets = to_space_delimited_bytes(texts)
        return cls.runs(
            data, offsets, (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Build words from runs of True in a mask over :func:`to_space_delimited_bytes` output."""
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashed(self, fold_case: bool = False) -> "Sequences":
        """Compute a 64-bit hash of each word, optionally lowercasing ASCII letters first."""
        data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        if fold_case:
            data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
        int64_view = np.ndarray(len(self.data), "<i8", data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            int64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_indexes = np.repeat(long_words, chunk_counts)
        offsets = 8 * ranges(np.ones_like(long_words), chunk_counts)
        chunk_sizes = np.minimum(lengths[word_indexes] - offsets, 8)
        chunks = (
            int64_view[self.starts[word_indexes] + offsets]
            & _LOW_BYTE_MASKS[chunk_sizes]
        )
        np.add.at(hashes, word_indexes, combine_hashes(mix64(chunks), offsets))
        return Sequences(combine_hashes(hashes, lengths), self.bounds)

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and their new offsets."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts] = 1
        edges[self.ends + 1] -= 1
        data = self.data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = _SPACE
        return data, offsets


@dataclass(frozen=True)
class Sequences:
    """Word hashes for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within its text."""
        return ranges(self.bounds[:-1], np.maximum(self.lengths - width + 1, 0))

    def growing_windows(self, width: int) -> Iterator[np.ndarray]:
        """Yield hashes of the n-grams starting at each word, for n = 1, 2, 4, ..., ``width``.

        Only the entries at :meth:`window_starts` are valid.
        """
        hashes, size = self.hashes, 1
        yield hashes
        while size < width:
            step = min(size, width - size)
            hashes = combine_hashes(hashes, np.roll(hashes, -step))
            size = size + step
            yield hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the ``width``-word n-gram hashes, the last result of :meth:`growing_windows`."""
        for hashes in self.growing_windows(width):
            final_hashes = hashes
        return final_hashes


def to_space_delimited_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes, with a space after each text, and offsets. Texts must be non-null."""
    data, offsets = get_bytes_and_offsets(texts)
    return np.insert(data, offsets[1:], _SPACE), offsets + np.arange(len(offsets))
