"""Block-based shuffle for data with one entry per word.

Per-row shuffle overhead far exceeds the eight bytes of an n-gram hash, so each task packs its
entries into one block row per destination partition. This only helps when a task has many more
entries than there are partitions. Beyond a few thousand partitions, entries are therefore routed
over multiple hops, as in a butterfly network: each hop resolves one more digit of the destination
ID, and each intermediate partition holds about as many entries as a final one. Two hops can address
25 million partitions.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from bandledger.llm import arrays
from bandledger.llm.corpus import compute_partition_count

BLOCK_SCHEMA = "part int, block binary"
# Maximum number of blocks that one sender's entries are split into.
MOST_FAN_OUT = 5000


@dataclass(frozen=True)
class Route:
    """A shuffle routing plan for ``fan_out ** hops`` destination partitions (``parts``)."""

    fan_out: int
    hops: int

    @classmethod
    def for_entries(
        cls, spark: SparkSession, entries: int, entries_per_part: int
    ) -> "Route":
        """Return the route with the fewest hops that provides enough partitions."""
        parts = compute_partition_count(spark, entries, entries_per_part)
        hops = 1
        while MOST_FAN_OUT**hops < parts:
            hops += 1
        return cls(math.ceil(parts ** (1 / hops)), hops)

    @property
    def parts(self) -> int:
        """The number of destination partitions."""
        return self.fan_out**self.hops

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the destination partition of each hash.

        Sorted hashes yield sorted partition IDs, both final and intermediate.
        """
        return arrays.part_of(hashes, self.parts)

    def stops(self, parts: np.ndarray, sender: int, hop: int) -> np.ndarray:
        """Return the target partition IDs for a hop (1-based).

        Each ID combines the destination's leading digits with the sender's trailing digits.
        """
        stride = self.fan_out ** (self.hops - hop)
        return parts if stride == 1 else parts - parts % stride + sender % stride

    def send(
        self,
        parts: np.ndarray,
        *columns: np.ndarray,
        sender: int | None = None,
        hop: int = 1
    ) -> pa.RecordBatch:
        """Pack entries into ``BLOCK_SCHEMA`` rows for one hop. The sender defaults to this task."""
        if sender is None:
            sender = get_sender_address(TaskContext.get().partitionId())
        routing_columns = [parts] if hop < self.hops else []
        return partition_into_blocks(
            self.stops(parts, sender, hop), *columns, *routing_columns
        )

    def deliver(self, blocks_df: DataFrame) -> GroupedData:
        """Route blocks from :meth:`send` through the remaining hops and group them by partition."""
        for hop in range(2, self.hops + 1):
            blocks_df = self._forwarded(blocks_df, hop)
        return blocks_df.groupBy("part")

    def _forwarded(self, blocks_df: DataFrame, hop: int) -> DataFrame:
        def forward_blocks(blocks: pa.Table) -> pa.Table:
            *columns, parts = concat_blocks(blocks)
            return pa.table(
                self.send(parts, *columns, sender=blocks["part"][0].as_py(), hop=hop)
            )

        return blocks_df.groupBy("part").applyInArrow(forward_blocks, BLOCK_SCHEMA)


def get_sender_address(number: int) -> int:
    """Hash a sender ID to an address, so patterns in IDs do not skew intermediate partitions."""
    return int(arrays.mix64(np.array([number]))[0])


def partition_into_blocks(parts: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Return one ``BLOCK_SCHEMA`` row per partition, preserving entry order within each block."""
    sorted_keys = np.sort(parts << 32 | np.arange(len(parts)))
    bounds = arrays.run_bounds(sorted_keys >> 32)
    positions = sorted_keys & 0xFFFFFFFF
    columns = [column[positions] for column in columns]
    blocks = [
        arrays.compress_columns(*(column[start:end] for column in columns), rising=True)
        for start, end in pairwise(bounds.tolist())
    ]
    partition_ids = pa.array(sorted_keys[bounds[:-1]] >> 32, pa.int32())
    return pa.record_batch(
        {"part": partition_ids, "block": pa.array(blocks, pa.binary())}
    )


def concat_blocks(blocks: pa.Table) -> np.ndarray:
    """Decompress all blocks in a non-empty table and concatenate each column across them."""
    return np.concatenate(
        [arrays.decompress_columns(block.as_py()) for block in blocks["block"]], axis=1
    )
