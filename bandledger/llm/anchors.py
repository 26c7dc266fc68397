"""Content-defined keys for byte windows: equal windows share a key, and adjacent ones usually do.

A window's *anchor* is its position with the minimum hash, as in winnowing (Schleimer et al.,
SIGMOD 2003). Its *core* is a substring around the anchor, and its key is the hash of that core. All
three depend only on the window's bytes. Consecutive windows with the same key form a *range*, which
is shuffled as a single string instead of as hundreds of overlapping windows.

The *reach* is the maximum number of windows that can share a core. A smaller reach makes the core
longer and the key more selective; with a reach of one, the core is the whole window.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bandledger.llm import arrays
from bandledger.llm.radix_sort import DIGIT_BYTES, extract_digits, truncate_digits


class WindowRanges(NamedTuple):
    """Ranges of window start offsets per text. In periodic text, a range has multiple cores."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    cores: np.ndarray


def max_reach(window: int) -> int:
    """Return the reach at which a core is a quarter of the window, or one radix digit if larger."""
    return window - max(window // 4, min(window, DIGIT_BYTES)) + 1


def partition_windows(texts: pa.Array, window: int, reach: int) -> WindowRanges:
    """Group consecutive windows into ranges by key. Each text must be at least ``window`` bytes."""
    data, bounds = arrays.get_bytes_and_offsets(texts)
    digits = extract_digits(data)
    core_starts = _find_anchors(digits, window)
    if reach < max_reach(window):
        core_starts -= (core_starts - np.arange(len(core_starts))) // reach * reach

    is_boundary = arrays.run_starts(core_starts)
    is_boundary[bounds[:-1]] = True
    starts = np.flatnonzero(is_boundary)
    limits = bounds[1:] - window + 1
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < limits[text_idx]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    keys = _hashes(digits, core_starts[starts], window - reach + 1)

    is_block_start = arrays.run_starts((starts - bounds[text_idx]) // window)
    first_idx = np.flatnonzero(
        arrays.run_starts(keys) | arrays.run_starts(text_idx) | is_block_start
    )
    core_counts = np.diff(first_idx, append=len(starts))
    starts = starts[first_idx]
    text_idx = text_idx[first_idx]
    ends = np.minimum(np.append(starts[1:], len(data)), limits[text_idx])
    return WindowRanges(
        text_idx,
        starts - bounds[text_idx],
        ends - bounds[text_idx],
        keys[first_idx],
        core_counts,
    )


def _find_anchors(digits: np.ndarray, window: int) -> np.ndarray:
    """Find each window's anchor with a sliding minimum, taking the leftmost position on a tie."""
    reach = max_reach(window)
    hashes = arrays.mix64(truncate_digits(digits, window - reach + 1).view(np.int64))
    minima = hashes << 32 | np.arange(len(digits))
    span = 1
    while step := min(span, reach - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & 0xFFFFFFFF


def _hashes(digits: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.full(len(starts), length)
    for offset in range(0, length, DIGIT_BYTES):
        digit = truncate_digits(digits[starts + offset], length - offset)
        hashes = arrays.combine_hashes(hashes, digit.view(np.int64))
    return hashes
