"""Spark session setup for the CLI, temporary config overrides, and concurrent job execution."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid sorting rows before writing to a small number of partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A rebuild or a stream runs far more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate number of rows a task may hold in memory for sorts and hash tables.
HELD_ROWS = 500_000

# Active config overrides: (session UUID, config key) -> (reference count, original value).
_held: dict[tuple[str, str], tuple[int, str | None]] = {}
_conf_override_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings do not affect results, so any session works."""
    builder = SparkSession.builder.appName("bandledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def holding(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value.

    Overrides may overlap across threads; the last one to exit restores the original value.
    """
    key = (spark._jsparkSession.sessionUUID(), name)
    with _conf_override_lock:
        ref_count, original_value = _held.get(key) or (0, spark.conf.get(name, None))
        spark.conf.set(name, value)
        _held[key] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _conf_override_lock:
            ref_count, original_value = _held.pop(key)
            if ref_count > 1:
                _held[key] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


@contextmanager
def tasks_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions to about ``HELD_ROWS`` rows each.

    ``rows`` is the total row count. Spark sizes partitions by compressed bytes, a small fraction of
    the memory that rows need in a sort or hash table. Unlike a repartition, this preserves map-side
    aggregation, so a hot key does not create a skewed task. A scan cannot be split more finely than
    its Parquet row groups.
    """
    num_partitions = str(
        max(-(-rows // HELD_ROWS), spark.sparkContext.defaultParallelism)
    )
    with (
        holding(spark, "spark.sql.files.minPartitionNum", num_partitions),
        holding(spark, "spark.sql.shuffle.partitions", num_partitions),
        # Limit AQE coalescing to partitions that are nearly empty.
        holding(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"),
    ):
        yield


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers to avoid a sort when writing to a few partitions."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    return holding(spark, conf_key, spark.conf.get(conf_key, SETTINGS[conf_key]))


@contextmanager
def job_pool(spark: SparkSession, size: int) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit`` function whose threads inherit the caller's job group and tags."""
    with ThreadPoolExecutor(size) as pool:
        yield lambda task, *args: pool.submit(
            inheritable_thread_target(spark)(task), *args
        )


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable]) -> list:
    """Run independent jobs concurrently to improve executor utilization during short stages."""
    with job_pool(spark, len(tasks)) as submit:
        futures = [submit(task) for task in tasks]
    return [future.result() for future in futures]
