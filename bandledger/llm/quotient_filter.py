"""A counting quotient filter (Pandey et al., SIGMOD 2017), built and merged in bulk.

A fingerprint's high bits (the quotient) select a slot, and only the remainder is stored. Remainders
with the same quotient form a sorted run that starts at that slot or the next free one. Scanning
the slots in order therefore recovers every fingerprint in sorted order, so filters of different
sizes can be merged losslessly.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from bandledger.llm.arrays import lengths_to_offsets, ranges, run_bounds, segment_sums

MAX_LOAD_FACTOR = 0.9
_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each ``bits`` bits wide (at most 62).

    ``occupied`` flags the quotients that have a run and ``run_ends`` flags each run's last slot;
    the n-th occupied quotient corresponds to the n-th run end. A count above one is stored after
    its remainder as the digits of ``count - 1``, least significant first, in slots flagged by
    ``counters``.
    """

    bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "QuotientFilter":
        """Build a filter from fingerprints in any order."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(cls, filters: Iterable["QuotientFilter"], bits: int) -> "QuotientFilter":
        """Merge one or more filters, summing counts. A stable sort merges the presorted items."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        bounds = run_bounds(fingerprints[order])
        totals = segment_sums(counts[order], bounds)
        return cls._of_sorted(fingerprints[order[bounds[:-1]]], totals, bits)

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        min_slots = int((len(counts) + np.count_nonzero(counts > 1)) / MAX_LOAD_FACTOR)
        remainder_bits = max(bits - min_slots.bit_length(), 1)
        n_digits = sum(
            ((counts - 1) >> shift > 0).astype(np.int64)
            for shift in range(0, 63, remainder_bits)
        )
        quotients = fingerprints >> remainder_bits
        packed_offsets = lengths_to_offsets(n_digits + 1)[:-1]
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        last_positions = positions + n_digits

        n_slots = max(
            1 << (bits - remainder_bits), int(last_positions.max(initial=0)) + 1
        )
        slots, (occupied, run_ends, counters) = np.zeros(n_slots, np.int64), np.zeros(
            (3, n_slots), bool
        )
        digit_positions = ranges(positions + 1, n_digits)
        shifts = remainder_bits * ranges(np.zeros_like(n_digits), n_digits)
        slots[positions] = fingerprints
        slots[digit_positions] = np.repeat(counts - 1, n_digits) >> shifts
        occupied[quotients] = counters[digit_positions] = True
        run_ends[last_positions[run_bounds(quotients)[1:] - 1]] = True
        return cls(
            bits,
            remainder_bits,
            slots & ((1 << remainder_bits) - 1),
            occupied,
            run_ends,
            counters,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        used_slots = ranges(starts, ends - starts)
        values = self.slots[used_slots]
        is_digit = self.counters[used_slots]
        bounds = np.append(np.flatnonzero(~is_digit), len(used_slots))
        digit_indices = np.maximum(
            ranges(np.full(len(bounds) - 1, -1), np.diff(bounds)), 0
        )
        counts = 1 + segment_sums(
            values * is_digit << digit_indices * self.remainder_bits, bounds
        )
        fingerprints = (
            np.repeat(quotients, ends - starts) << self.remainder_bits | values
        )
        return fingerprints[~is_digit], counts

    def to_bytes(self) -> bytes:
        """Serialize the filter with three flag bits and a byte-aligned remainder per slot."""
        packed_flags = np.packbits([self.occupied, self.run_ends, self.counters])
        slots = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        header = struct.pack(
            _HEADER_FORMAT, self.bits, self.remainder_bits, len(self.slots)
        )
        return (
            header
            + packed_flags.tobytes()
            + slots[:, : (self.remainder_bits + 7) // 8].tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter written by :meth:`to_bytes`."""
        bits, remainder_bits, n_slots = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        packed_flags, slot_bytes = np.split(body, [(3 * n_slots + 7) // 8])
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, : (remainder_bits + 7) // 8] = slot_bytes.reshape(n_slots, -1)
        flags = (
            np.unpackbits(packed_flags, count=3 * n_slots)
            .view(bool)
            .reshape(3, n_slots)
        )
        return cls(bits, remainder_bits, slots.view("<i8")[:, 0], *flags)
