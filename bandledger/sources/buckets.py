"""Parquet tables bucketed by a key, so joins and aggregations on that key avoid a shuffle.

Spark stores bucketing metadata in its catalog. Here it is stored in the table's own folder instead,
and a catalog entry exists only while a scan or write is planned, so no metastore is needed. Other
readers see the folder as plain Parquet.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import storage
from bandledger.sinks.files import create_overwrite_writer
from bandledger.sources.files import list_files, get_bytes_per_task

log = logging.getLogger(__name__)

LAYOUT_FILE = "_BUCKETS"
# Each bucket is read by one task. If any is oversized by this factor, the table is read unbucketed.
SKEW_FACTOR = 4


def write_bucketed(frame: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a DataFrame bucketed by ``key``, overwriting any previous output.

    A heavily skewed key is written by several tasks. In that case the table is not marked as
    bucketed, since shuffling partial aggregates is faster than reading that bucket in one task.
    """
    spark = frame.sparkSession
    writer = create_overwrite_writer(
        frame, path, arrange=lambda df: df.hint("rebalance", buckets, key)
    )
    with _temp_table_name(spark) as table_name:
        location = storage.qualified_path(spark, path)
        writer.bucketBy(buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=location
        )

    files_by_bucket = list_files(spark, path).groupBy(
        F.regexp_extract("path", r"_(\d+)\.[^/]*$", 1)
    )
    bucket_sizes_df = files_by_bucket.agg(F.sum("length").alias("size"))
    max_bytes, total_bytes = (
        bucket_sizes_df.agg(F.max("size"), F.sum("size")).fillna(0).first()
    )
    if max_bytes > SKEW_FACTOR * max(
        total_bytes / buckets, get_bytes_per_task(spark, total_bytes)
    ):
        log.warning("One %s has too many rows of %s for bucketed reading", key, path)
    elif total_bytes:
        layout = json.dumps({"key": key, "buckets": buckets})
        storage.create_text(spark, storage.join(path, LAYOUT_FILE), layout)


def bucketed_scan(df: DataFrame, path: str) -> tuple[DataFrame, str | None]:
    """Return a bucketed scan of a Parquet folder and its key, or ``(df, None)`` if unbucketed."""
    spark = df.sparkSession
    layout_path = storage.join(path, LAYOUT_FILE)
    if not storage.is_folder(spark, path) or not storage.exists(spark, layout_path):
        return df, None
    layout = json.loads(storage.read_text(spark, layout_path))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet
            CLUSTERED BY ({layout["key"]}) INTO {layout["buckets"]:d} BUCKETS LOCATION {{place}}""",
            place=storage.qualified_path(spark, path),
        )
        return spark.table(table_name), layout["key"]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table, dropped on exit. Its files and open scans stay valid."""
    table_name = f"bandledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
