"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized there as Parquet. This truncates lineage,
survives executor loss, and collects metrics so later steps can choose a strategy by actual size.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from bandledger import storage
from bandledger.errors import JobError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    memory_bytes: int
    measures: dict[str, Any]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise JobError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="bandledger-")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or a scratch path in the shared directory for a trial run."""
    return output_dir or new_scratch_path(spark, "trial")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, deleted when the application or scope exits."""
    return storage.join(
        _scope_folder.get() or _get_run_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit, so they do not accumulate in a long run."""
    folder = storage.ManagedFolder(spark, _get_run_dir(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _get_run_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    with _run_folders_lock:
        if shared_dir not in _run_folders:
            folder = storage.ManagedFolder(spark, shared_dir, "bandledger")
            folder.remove_at_exit()
            _run_folders[shared_dir] = folder.path
        return _run_folders[shared_dir]


def materialize_with_metrics(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write an intermediate table, collecting its size and any ``metrics`` in the same pass."""
    row_size_sql = " + ".join(
        _estimate_size_sql(f"`{f.name}`", f.dataType) for f in frame.schema
    )
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.expr("count(1) AS _rows"),
        F.expr(f"coalesce(sum({row_size_sql}), 0) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialized_df = materialize(observed_df)
    metric_values = dict(observation.get)
    return MaterializedTable(
        materialized_df,
        metric_values.pop("_rows"),
        metric_values.pop("_bytes"),
        metric_values,
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it can be reused without recomputation."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def _estimate_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in an in-memory row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
        return f"(16L + {' + '.join(field_sizes)})"
    if isinstance(data_type, ArrayType):
        item_size = _estimate_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {item_size}), 8L)"
    if isinstance(data_type, MapType):
        keys_size = _estimate_size_sql(
            f"map_keys({expr})", ArrayType(data_type.keyType)
        )
        return f"({keys_size} + {_estimate_size_sql(f'map_values({expr})', ArrayType(data_type.valueType))})"
    return "8L"
