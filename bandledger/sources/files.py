"""List input files, partition them across tasks, and conform them to a declared schema."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandledger.operators.checks import require_columns
from bandledger.sources.schemas import Table

# SQL expression for the source file path of each row in a file scan.
_FILE_PATH_EXPR = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS _file"


def list_files(
    spark: SparkSession, roots: str | Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Recursively list data files as ``(path, uri, length, modified)`` without opening them."""
    paths = list(map(literal_path, [roots] if isinstance(roots, str) else roots))
    files_df = spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.selectExpr(
        "path", "_metadata.file_path AS uri", "length", "modificationTime AS modified"
    )


def get_bytes_per_task(spark: SparkSession, total: int) -> int:
    """Return the target number of input bytes per task, based on Spark's file scan settings."""
    conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = -(-total // spark.sparkContext.defaultParallelism)
    return min(
        conf.filesMaxPartitionBytes(),
        max(conf.filesOpenCostInBytes(), bytes_per_core, 1),
    )


def repartition_by_size(splits_df: DataFrame, total: int, key: str) -> DataFrame:
    """Repartition input splits by their ``size`` so each task reads roughly equal bytes.

    The largest splits go to the first tasks, so they do not start late and become stragglers.
    """
    bytes_per_task = get_bytes_per_task(splits_df.sparkSession, total)
    window = Window.orderBy(F.desc("size"), key).rowsBetween(
        Window.unboundedPreceding, 0
    )
    midpoint = F.sum("size").over(window) - F.col("size") / 2
    assigned_df = splits_df.withColumn("_task", (midpoint / bytes_per_task).cast("int"))
    return assigned_df.repartitionById(
        max(-(-total // bytes_per_task), 1), "_task"
    ).drop("_task")


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark treats every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def conform_to_schema(scan_df: DataFrame, table: Table, source: str) -> DataFrame:
    """Rename and cast a file scan's columns to the table schema, using defaults if missing."""
    names = table.standard_names(scan_df.columns)
    exprs = {
        name: _stored_column_expr(*field) for name, field in zip(names, scan_df.dtypes)
    }
    require_columns([*exprs, *table.defaults], table.columns, source)
    if not exprs.keys() >= table.columns.keys():
        scan_df = scan_df.selectExpr("*", _FILE_PATH_EXPR)
    cast_exprs = (
        f"CAST({exprs.get(name) or table.defaults[name]} AS {dtype.simpleString()}) AS {name}"
        for name, dtype in table.columns.items()
    )
    return scan_df.selectExpr(*cast_exprs)


def _stored_column_expr(col_name: str, dtype: str) -> str:
    """Return SQL for a stored column. Naive timestamps are read as UTC, not session-local time."""
    if dtype == "timestamp_ntz":
        return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970', `{col_name}`))"
    return f"`{col_name}`"
