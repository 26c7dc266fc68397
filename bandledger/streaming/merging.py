"""Helpers to run streaming queries and merge their micro-batches into a table exactly once."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from bandledger import storage
from bandledger.operators.selection import first_per_key
from bandledger.session import holding
from bandledger.sinks.versioned import UNPARTITIONED, VersionedTable
from bandledger.workspace import create_empty_df, scratch_scope

Transform = Callable[[DataFrame], DataFrame]

# Defaults that the session config can override: keep state on executor disks rather than on the
# heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> None:
    """Run a streaming query with its checkpoint in the output folder, so the two stay together."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = storage.join(folder, "_progress")
    with ExitStack() as stack:
        for name, value in STATE_SETTINGS.items():
            stack.enter_context(holding(spark, name, spark.conf.get(name, value)))
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    query.awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> None:
    """Call ``process_batch`` with each batch and its ID. Aggregations emit only updated rows."""
    spark = stream.sparkSession

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_in_scratch_scope
    )
    run_stream(spark, writer, folder, interval)


def require_non_null(stream: DataFrame, *columns: str) -> DataFrame:
    """Fail the stream on a null in any of ``columns``, rather than mispartition or drop the row."""
    return stream.withColumns(
        {
            name: F.coalesce(name, F.raise_error(F.lit(f"A row has no {name}")))
            for name in columns
        }
    )


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty batch, used to derive an output schema before any data arrives."""
    return create_empty_df(stream.sparkSession, stream.schema)


def collect_partition_ids(df: DataFrame, part_of: Column) -> set[int]:
    """Return the distinct table partition IDs of the rows in ``df``."""
    return {partition_id for (partition_id,) in df.select(part_of).distinct().collect()}


def own_parts(entries: DataFrame, table: VersionedTable, part_of: Column) -> set[int]:
    """Return the IDs of the existing table partitions that ``entries`` map to."""
    return collect_partition_ids(entries, part_of) & table.parts


def merge_stream(
    stream: DataFrame,
    folder: str,
    to_entries: Transform,
    merge: Transform,
    part_of: Column,
    interval: str | None,
    affected: Callable[[DataFrame, VersionedTable, Column], set[int]] = own_parts,
) -> DataFrame:
    """Maintain a table of ``merge(to_entries(all rows so far))`` without rereading past batches.

    ``to_entries`` converts input rows to the table schema. ``merge`` combines related rows and must
    produce the same result regardless of how its input is batched. Of the existing partitions, a
    batch reads and rewrites only those returned by ``affected``.
    """
    schema = merge(to_entries(create_empty_batch(stream))).schema
    table = VersionedTable(stream.sparkSession, folder, schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version:
            return
        entries = to_entries(batch_df)
        partition_ids = affected(entries, table, part_of) if table.parts else set()
        table.replace(
            batch_id,
            merge(table.read(partition_ids).unionByName(entries)),
            part_of,
            partition_ids,
        )

    run_foreach_batch(stream, merge_batch, folder, interval)
    return table.read()


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch appends only its changed rows.

    These delta rows override earlier rows at read time. Once they reach half the base row count,
    the table is compacted, which keeps total write volume proportional to the changes.
    """

    _CHANGES = UNPARTITIONED + 1

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._columns = schema.names
        self._keys = list(keys)
        self._table = VersionedTable(
            spark, path, StructType(list(schema)).add("_batch", "long")
        )

    @property
    def version(self) -> int:
        """The ID of the latest committed batch, or -1 if there is none."""
        return self._table.version

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        is_compacted = self._table.parts <= {UNPARTITIONED}
        df = (
            self._table.read()
            if is_compacted
            else self._with(self._table.read([self._CHANGES]))
        )
        return df.select(*self._columns)

    def upsert(self, batch_id: int, df: DataFrame, row_count: int | None) -> None:
        """Upsert ``row_count`` rows by key, or overwrite the table if ``row_count`` is None."""
        df = df.withColumn("_batch", F.lit(batch_id).cast("long"))
        if row_count is not None:
            if 2 * (row_count + self._count(self._CHANGES)) < self._count(
                UNPARTITIONED
            ):
                self._table.append(batch_id, df, F.lit(self._CHANGES))
                return
            df = self._with(self._table.read([self._CHANGES]).unionByName(df))
        self._table.replace(batch_id, df, F.lit(UNPARTITIONED), self._table.parts)

    def _count(self, partition_id: int) -> int:
        return (
            self._table.read([partition_id]).count()
            if partition_id in self._table.parts
            else 0
        )

    def _with(self, changes: DataFrame) -> DataFrame:
        unchanged = self._table.read([UNPARTITIONED]).join(
            changes, self._keys, "left_anti"
        )
        if self._CHANGES in self._table.parts:
            changes = first_per_key(changes, self._keys, [-F.col("_batch")])
        return unchanged.unionByName(changes)
