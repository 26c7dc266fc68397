"""NumPy helpers for ragged arrays and for packing integer columns into compressed blocks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLAB_BYTES = 6 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to about ``limit`` bytes of ``text``, to bound memory use."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        total_bytes = int(row_sizes.sum())
        num_slices = -(-total_bytes // (limit or SLAB_BYTES))
        for start, end in pairwise(
            run_bounds(
                lengths_to_offsets(row_sizes)[:-1] * num_slices // max(total_bytes, 1)
            )
        ):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused memory that a reused worker's allocators retain from earlier tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty sequence of rows to a record batch."""
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    bits = values.astype(np.int64, copy=False).view(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of values. ``first`` must already be hashed."""
    return mix64(first * 0x2545F4914F6CDD1D + second)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Map each hash to one of ``parts`` equal-width range partitions, preserving sort order."""
    return ((hashes >> 32) + (1 << 31)) * parts >> 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``bounds``, modulo 2**64."""
    return np.diff(lengths_to_offsets(values)[bounds])


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the sorted ``table``, or -1 if it is not found."""
    if not len(table):
        return np.full(keys.shape, -1)
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[indices] == keys, indices, -1)


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment delimited by ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment delimited by ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def compress_columns(*columns: np.ndarray, rising: bool = False) -> bytes:
    """Compress equal-length integer columns into a block.

    Set ``rising`` to delta-encode the first column when it is mostly ascending.
    """
    matrix = np.array(columns, "<i8")
    if rising:
        matrix[0, 1:] = np.diff(matrix[0])
    byte_planes = (
        matrix.view(np.uint8)
        .reshape(len(columns), matrix.shape[1], 8)
        .transpose(0, 2, 1)
    )
    return bytes([len(columns), rising]) + zstandard.compress(
        byte_planes.copy().tobytes(), 1
    )


def decompress_columns(block: bytes) -> np.ndarray:
    """Decompress a block into a matrix with one row per original column."""
    byte_planes = np.frombuffer(zstandard.decompress(block[2:]), np.uint8)
    byte_planes = byte_planes.reshape(block[0], 8, len(byte_planes) // (8 * block[0]))
    matrix = np.stack([byte_planes[:, byte] for byte in range(8)], axis=2).view("<i8")[
        :, :, 0
    ]
    if block[1]:
        np.cumsum(matrix[0], out=matrix[0])
    return matrix
