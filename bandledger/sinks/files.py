"""File sinks for CSV, JSON Lines, GeoJSON and Parquet. Most overwrite the whole output on rerun."""

import posixpath
from collections.abc import Callable, Sequence
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from bandledger import storage
from bandledger.errors import JobError, MissingInputError
from bandledger.session import unsorted_writes
from bandledger.sources.schemas import DOUBLE, Table
from bandledger.workspace import materialize

KEEP_NULLS = {"ignoreNullFields": "false"}


def create_overwrite_writer(
    frame: DataFrame,
    path: str,
    by: str | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrameWriter:
    """Create a writer that overwrites only previous Spark output at ``path``.

    Raises ``JobError`` if the path contains anything Spark did not write, such as a manually
    maintained file. If output already exists, the new rows are materialized first so that a failed
    computation leaves it intact. ``arrange`` then sorts the rows; ``by`` is the partition column.
    """
    names = storage.list_names(frame.sparkSession, path)
    output_prefixes = ("part-", "_", ".", *([f"{by}="] if by else []))
    if unexpected := [name for name in names if not name.startswith(output_prefixes)]:
        raise JobError(f"{path} holds {unexpected[0]}, which is not an earlier output")
    writer = arrange(materialize(frame) if names else frame).write.mode("overwrite")
    return (
        writer.option("partitionOverwriteMode", "static").partitionBy(by)
        if by
        else writer
    )


def _make_sorter(sort_cols: Sequence[Column | str]) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.orderBy(*sort_cols) if sort_cols else df


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the output has a success marker and at least one part file."""
    names = storage.list_names(spark, path)
    return storage.SUCCESS_MARKER in names and any(
        name.startswith("part-") for name in names
    )


def csv_path(folder: str, table: Table) -> str:
    """Return the CSV output path for a table."""
    return storage.join(folder, f"{table.name}.csv")


def write_csv(
    frame: DataFrame, folder: str, table: Table, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Write a table as CSV with a header and return the stored rows.

    Nulls are written as empty fields and empty strings as ``""``. Rows are ordered by ``sort_cols``
    across part files; a small table produces a single file.
    """
    path = csv_path(folder, table)
    fields = [
        _format_plain_decimal(name) if dtype == DOUBLE else name
        for name, dtype in table.columns.items()
    ]
    create_overwrite_writer(
        frame, path, arrange=lambda df: df.orderBy(*sort_cols).select(*fields)
    ).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return read_published(frame.sparkSession, folder, table)


def _format_plain_decimal(name: str) -> Column:
    """Format a double column as plain decimal text; Spark would write ten million as 1.0E7."""
    decimal_expr = (
        f"regexp_replace(string(CAST({name} AS decimal(38, 10))), '(?<![.])0+$', '')"
    )
    return F.expr(
        f"if(abs({name}) BETWEEN 1e7 AND 1e20, {decimal_expr}, string({name})) AS {name}"
    )


def read_published(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table exactly as :func:`write_csv` wrote it. Incomplete output counts as missing."""
    path = csv_path(folder, table)
    if not is_complete(spark, path):
        raise MissingInputError(f"No finished {table.name} in {folder}; build it first")
    return spark.read.csv(
        path,
        table.schema,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
        # A non-empty null marker prevents quoted empty strings from being read as null.
        nullValue="\0",
    )


def write_parquet(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table as Parquet and return the stored rows."""
    path = storage.join(folder, f"{name}.parquet")
    create_overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_split_tables(
    frame: DataFrame, folder: str, name: str, by: str, partition_values: Sequence[str]
) -> None:
    """Write Parquet partitioned by ``by`` in one pass, adding empty tables for values with no rows."""
    path = storage.join(folder, f"{name}.parquet")
    with unsorted_writes(frame.sparkSession):
        create_overwrite_writer(frame, path, by).parquet(path)
    for value in partition_values:
        frame.drop(by).limit(0).write.parquet(
            storage.join(path, f"{by}={value}"), mode="ignore"
        )


def replace_partitions(
    frame: DataFrame,
    folder: str,
    name: str,
    by: Sequence[str],
    target_partitions: DataFrame,
) -> DataFrame:
    """Overwrite partitions of a Parquet table partitioned by ``by`` and return the full table.

    ``target_partitions`` identifies the partitions that ``frame`` covers, using a subset of the
    partition columns. These are overwritten even if they receive no rows; all others are unchanged.
    """
    spark = frame.sparkSession
    path = storage.join(folder, f"{name}.parquet")
    stale_partitions = []
    if storage.exists(spark, path):
        existing = spark.read.schema(frame.schema).parquet(path)
        file_per_partition = existing.groupBy(*by).agg(
            F.min("_metadata.file_path").alias("file")
        )
        stale_partitions = file_per_partition.join(
            target_partitions, target_partitions.columns, "left_semi"
        ).collect()

    writer = frame.hint("rebalance", *by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(by))
    for file in (unquote(row.file) for row in stale_partitions):
        if storage.exists(spark, file):
            partition_dir = posixpath.dirname(file)
            create_overwrite_writer(frame.drop(*by).limit(0), partition_dir).parquet(
                partition_dir
            )
    return spark.read.schema(frame.schema).parquet(path).select(*frame.columns)


def append_new(
    frame: DataFrame, folder: str, name: str, keys: Sequence[str], by: str
) -> None:
    """Append rows whose key is not already in a Parquet table, creating the table if needed.

    The partition column ``by``, such as the day, must be determined by the key.
    """
    spark = frame.sparkSession
    path = storage.join(folder, f"{name}.parquet")
    if any(entry.startswith("part-") for entry in storage.list_names(spark, path)):
        raise JobError(
            f"{path} is not divided by {by}, so rows cannot be appended to it"
        )
    if storage.exists(spark, path):
        frame = filter_new_rows(
            frame, spark.read.schema(frame.schema).parquet(path), keys, by
        )
    frame.hint("rebalance", by).write.parquet(path, mode="append", partitionBy=by)


def filter_new_rows(
    frame: DataFrame, existing: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Return rows whose key is not in ``existing``, scanning only the partitions they belong to."""
    partition_values = [value for (value,) in frame.select(by).distinct().collect()]
    pruned_existing = existing.filter(F.col(by).isin(partition_values))
    return frame.join(pruned_existing, list(keys), "left_anti").select(*frame.columns)


def write_json_lines(
    frame: DataFrame, path: str, sort_cols: Sequence[Column | str] = ()
) -> None:
    """Write each row as a compact JSON object, preserving null fields."""
    create_overwrite_writer(frame, path, arrange=_make_sorter(sort_cols)).json(
        path, ignoreNullFields=False
    )


def write_json_arrays(frame: DataFrame, path: str, table: Table) -> None:
    """Write each row as a JSON array of the table's columns to avoid repeating field names."""
    values = F.array(*(F.col(name).cast("variant") for name in table.columns))
    create_overwrite_writer(frame.select(F.to_json(values).alias("line")), path).text(
        path
    )


def write_features(
    regions: DataFrame, path: str, sort_cols: Sequence[str] = ()
) -> None:
    """Write one GeoJSON feature per line: ``polygons`` as geometry, other columns as properties."""
    features = regions.select(*sort_cols, _to_feature_json(regions).alias("feature"))
    sorter = _make_sorter(sort_cols)
    create_overwrite_writer(
        features, path, arrange=lambda df: sorter(df).select("feature")
    ).text(path)


def write_feature_collection(regions: DataFrame, path: str, sort_col: str) -> int:
    """Write a GeoJSON FeatureCollection to a single file and return its size in bytes.

    Intended for maps that a browser loads in full. Features are materialized before writing starts.
    """
    features = materialize(
        regions.select(sort_col, _to_feature_json(regions).alias("feature"))
    )
    indexed_rows = enumerate(features.orderBy(sort_col).toLocalIterator())
    feature_chunks = ("," * bool(index) + row.feature for index, row in indexed_rows)
    chunks = chain(['{"type":"FeatureCollection","features":['], feature_chunks, ["]}"])
    return storage.write_text(regions.sparkSession, path, chunks)


def _to_feature_json(regions: DataFrame) -> Column:
    properties = F.struct(*(name for name in regions.columns if name != "polygons"))
    geometry = F.expr(
        "if(size(polygons) = 1,"
        " to_json(struct('Polygon' AS type, polygons[0] AS coordinates)),"
        " to_json(struct('MultiPolygon' AS type, polygons AS coordinates)))"
    )
    return F.format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        F.to_json(properties, KEEP_NULLS),
        geometry,
    )
