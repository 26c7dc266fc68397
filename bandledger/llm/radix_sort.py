"""Depth-limited suffix array construction using most-significant-digit (MSD) radix sort.

A digit is eight bytes. Each pass reads the next digit of the suffixes that still share a bucket
and splits the buckets in which it differs. Suffixes in singleton buckets are never read again.
"""

import numpy as np

from bandledger.llm.arrays import run_starts

DIGIT_BYTES = 8


def extract_digits(data: np.ndarray) -> np.ndarray:
    """Return the digit starting at each byte offset. Digits preserve lexicographic byte order."""
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def truncate_digits(digits: np.ndarray, width: int) -> np.ndarray:
    """Truncate each digit to at most ``width`` leading bytes."""
    return (
        digits >> np.uint64(8 * (DIGIT_BYTES - width))
        if width < DIGIT_BYTES
        else digits
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Sort the given suffixes by their first ``depth`` bytes. Each must be at least that long.

    Returns the start offsets in sorted order, and a mask marking the first suffix of each group
    that shares those bytes.
    """
    digits = extract_digits(data)
    order = starts.copy()
    is_group_start = np.ones(len(starts), bool)
    # Track the suffixes that are still tied: output positions, start offsets and bucket boundaries.
    positions = np.arange(len(starts))
    suffixes = starts.copy()
    is_bucket_start = np.arange(len(starts)) == 0
    for offset in range(0, depth, DIGIT_BYTES):
        _partition_buckets(
            suffixes,
            is_bucket_start,
            truncate_digits(digits[offset:].take(suffixes), depth - offset),
        )
        if (resolved := is_singleton(is_bucket_start)).any():
            order[positions[resolved]] = suffixes[resolved]
            positions = positions[~resolved]
            suffixes = suffixes[~resolved]
            is_bucket_start = is_bucket_start[~resolved]
    order[positions], is_group_start[positions] = suffixes, is_bucket_start
    return order, is_group_start


def is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    """Return whether each sorted suffix is the only member of its group."""
    return is_group_start & np.append(is_group_start[1:], True)


def _partition_buckets(
    suffixes: np.ndarray, is_bucket_start: np.ndarray, digits: np.ndarray
) -> None:
    """Run one radix pass in place, partitioning each bucket by digit."""
    mismatches = np.flatnonzero(run_starts(digits) & ~is_bucket_start)
    if not len(mismatches):
        return
    bucket_ids = np.cumsum(is_bucket_start)
    needs_split = np.zeros(bucket_ids[-1] + 1, bool)
    needs_split[bucket_ids[mismatches]] = True
    active_indices = np.flatnonzero(needs_split.take(bucket_ids))
    by_digit = active_indices[np.argsort(digits[active_indices])]
    sorted_indices = by_digit[
        np.sort(bucket_ids[by_digit] << 32 | np.arange(len(active_indices)))
        & 0xFFFFFFFF
    ]
    suffixes[active_indices] = suffixes[sorted_indices]
    is_bucket_start[active_indices] |= run_starts(digits[sorted_indices])
