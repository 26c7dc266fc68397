"""DataFrame utilities shared by the corpus operators: row ids, checkpoints and joins."""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandledger import storage, workspace
from bandledger.operators.joins import lookup_join
from bandledger.session import holding
from bandledger.workspace import MaterializedTable

# Per-row result tables up to this size are broadcast to avoid shuffling the texts.
BROADCAST_BYTES = 16 << 20
# Below this many bytes per core, an input has too few file splits to use the whole cluster.
SMALL_INPUT_BYTES = 4 << 20
# Approximate bytes of rows that one task sorts for a prefix sum.
RANGE_BYTES = 64 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows may be megabytes long, so the writer must check its buffer size after each one.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs already have enough partitions."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return frame.repartition(cores) if size < cores * SMALL_INPUT_BYTES else frame


def compute_partition_count(
    spark: SparkSession, items: int, items_per_part: int
) -> int:
    """Return a partition count that limits partition size without leaving tasks idle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(items / items_per_part), min(shuffle_partitions, items), 1)


@dataclass(frozen=True)
class IndexedTable:
    """A table with a unique ``row`` id, used as the key to join results back to its rows."""

    frame: DataFrame
    number: str

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the ``row`` id and the given columns."""
        return self.frame.select(F.col(self.number).alias("row"), *columns)

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the original table, excluding the given ``row`` ids."""
        excluded = checkpoint_with_metrics(rows.select(F.col("row").alias(self.number)))
        return join_one_to_one(self.frame, excluded, "left_anti", self.number).drop(
            self.number
        )

    def repeated(self, copies: DataFrame) -> DataFrame:
        """Replicate each original row by its count in a (row, copies) table."""
        count_col = unique_column_name(self.frame, "copies")
        joined = join_one_to_one(
            self.frame,
            checkpoint_with_metrics(copies.toDF(self.number, count_col)),
            "inner",
            self.number,
        )
        explode_copies = F.explode(
            F.array_repeat(F.lit(0), F.col(count_col).cast("int"))
        )
        return joined.withColumn(count_col, explode_copies).drop(self.number, count_col)


def numbered(frame: DataFrame, id_column: str = "doc_id") -> IndexedTable:
    """Add row ids: reuse ``id_column`` if unique and non-null, else generate and checkpoint ids."""
    row_id_col = unique_column_name(frame, "row")
    ids = F.col(id_column).cast("long")
    invalid_ids = (
        frame.groupBy(ids.alias("id")).count().filter("id IS NULL OR count > 1")
    )
    if invalid_ids.isEmpty():
        return IndexedTable(frame.withColumn(row_id_col, ids), row_id_col)
    return IndexedTable(
        checkpoint_table(frame.withColumn(row_id_col, F.monotonically_increasing_id())),
        row_id_col,
    )


def join_one_to_one(
    rows: DataFrame, results: MaterializedTable, how: str, key: str = "row"
) -> DataFrame:
    """Join on a key that is unique on both sides, broadcasting ``results`` if small enough."""
    can_broadcast = results.memory_bytes <= BROADCAST_BYTES
    return rows.join(
        F.broadcast(results.frame) if can_broadcast else results.frame, key, how
    )


def with_prefix_sums(
    rows: MaterializedTable,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **weights: Column,
) -> DataFrame:
    """Add a column for each named weight, holding its exclusive prefix sum per key.

    Keys must not be null, and ``order`` must have no ties. Large tables are range-partitioned, and
    sums are computed across partitions and then within each, so no task has to sort an entire key.
    """

    def prefix_sum(
        value: Column, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*group_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    if rows.memory_bytes <= RANGE_BYTES:
        return rows.frame.withColumns(
            {n: prefix_sum(w, keys, order) for n, w in weights.items()}
        )

    n_partitions = compute_partition_count(
        rows.frame.sparkSession, rows.memory_bytes, RANGE_BYTES
    )
    partitioned = rows.frame.repartitionByRange(n_partitions, *keys, *order)
    checkpointed = checkpoint_table(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    totals = checkpointed.groupBy(*range_keys).agg(
        *(F.sum(w).alias(n) for n, w in weights.items())
    )
    offsets = (prefix_sum(F.col(n), keys, ["_range"]).alias(f"_{n}") for n in weights)
    local_sums = checkpointed.withColumns(
        {n: prefix_sum(w, range_keys, order) for n, w in weights.items()}
    )
    joined = lookup_join(
        local_sums,
        checkpoint_with_metrics(totals.select(*range_keys, *offsets)),
        range_keys,
    )
    return joined.selectExpr(
        *rows.frame.columns, *(f"_{n} + {n} AS {n}" for n in weights)
    )


def checkpoint_table(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Checkpoint a DataFrame as Parquet in shared storage, so it survives executor loss."""
    spark = frame.sparkSession
    path = path or workspace.new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        frame.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Checkpoint a DataFrame and collect its size and any requested aggregates."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return workspace.materialize_with_metrics(frame, **metrics)


@contextmanager
def saved_meanwhile(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary checkpoint of a DataFrame and delete it on exit."""
    spark = frame.sparkSession
    folder = storage.ManagedFolder(
        spark, workspace.new_scratch_path(spark, "passing"), "table"
    )
    try:
        yield checkpoint_table(frame, folder.path)
    finally:
        folder.remove()


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete shuffle files after each write, so they do not accumulate on disk."""
    return holding(spark, _SHUFFLE_CLEANUP, "true")
