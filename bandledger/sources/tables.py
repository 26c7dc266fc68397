"""Locate and read the tables in an input folder."""

from dataclasses import replace
from fnmatch import fnmatchcase

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import storage
from bandledger.errors import JobError, MissingInputError
from bandledger.operators.joins import BUCKETED_METADATA, union_all
from bandledger.sources.buckets import bucketed_scan
from bandledger.sources.csv_files import find_files, read_csv
from bandledger.sources.files import conform_to_schema, list_files, literal_path
from bandledger.sources.geojson import read_boundaries
from bandledger.sources.schemas import BOUNDARIES, Table

# Each may be a file or a folder; a folder without a suffix holds Parquet.
SUFFIXES = (".parquet", ".csv", "")
OUTLINE_SUFFIXES = (".geojson", ".geojsonl")

# Pointer file naming a fallback input folder for tables missing from this one.
OTHER_TABLES_FILE = "_OTHER_TABLES"

# Maximum number of file groups to scan separately, with path-derived columns as literals.
MAX_CONSTANT_SCANS = 256


def find_table_paths(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """Return a table's paths in an input folder. Only ``in_pieces`` tables may have several."""
    suffixes = SUFFIXES + OUTLINE_SUFFIXES * (table.name == BOUNDARIES.name)
    candidates = (storage.join(folder, table.name + suffix) for suffix in suffixes)
    paths = [path for path in candidates if storage.exists(spark, path)]
    if not paths:
        if storage.exists(
            spark, pointer_path := storage.join(folder, OTHER_TABLES_FILE)
        ):
            return find_table_paths(
                spark, storage.read_text(spark, pointer_path), table
            )
        raise MissingInputError(f"No table {table.name} in {folder}")
    if len(paths) > 1 and not table.in_pieces:
        raise JobError(
            f"{table.name} could be {' or '.join(paths)}; keep only one of them"
        )
    return paths


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. Raise if a required column is missing."""
    return union_all(
        read_path(spark, path, table) for path in find_table_paths(spark, folder, table)
    )


def validate_columns(spark: SparkSession, folder: str, table: Table) -> None:
    """Fail as :func:`read_table` would on a missing table or column, without parsing any CSV."""
    for path in find_table_paths(spark, folder, table):
        (find_files if path.endswith(".csv") else read_path)(spark, path, table)


def find_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths of a folder's direct children that match a glob. Raise if there are none."""
    names = [
        name for name in storage.list_names(spark, folder) if fnmatchcase(name, pattern)
    ]
    if not names:
        raise MissingInputError(f"No file {pattern} in {folder}")
    return [storage.join(folder, name) for name in names]


def read_path(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a file or folder of CSV, GeoJSON or Parquet as a table."""
    if path.endswith(".csv"):
        return read_csv(spark, path, table)
    if path.endswith(OUTLINE_SUFFIXES):
        return read_boundaries(spark, path).select(*table.columns)
    return read_parquet(spark, path, table)


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet table, which may have Hive-style partitions like ``type=fixed/year=2026``.

    Such a table must contain every declared column. Path-derived defaults apply only to
    unpartitioned files in plain subfolders.
    """
    if (scan_df := _try_read_parquet(spark, path)) is None:
        return _read_unpartitioned_files(spark, path, table)
    scan_df, bucket_key = bucketed_scan(scan_df, path)
    df = conform_to_schema(scan_df, replace(table, defaults={}), path)
    return (
        df.withMetadata(bucket_key, BUCKETED_METADATA)
        if bucket_key in df.columns
        else df
    )


def _try_read_parquet(spark: SparkSession, path: str, **options) -> DataFrame | None:
    try:
        return spark.read.parquet(path, **options)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _read_unpartitioned_files(
    spark: SparkSession, path: str, table: Table
) -> DataFrame:
    """Read Parquet recursively, computing path-derived columns per file instead of per row."""
    if (scan_df := _try_read_parquet(spark, path, recursiveFileLookup=True)) is None:
        raise MissingInputError(f"No files for {table.name} in {path}")
    files_df = list_files(spark, path).withColumnRenamed("path", "_file")
    stored_cols = table.standard_names(scan_df.columns)
    derived_cols = [
        name
        for name in table.columns
        if name in table.defaults and name not in stored_cols
    ]
    grouped_files = files_df.groupBy(
        *(F.expr(table.defaults[name]) for name in derived_cols)
    )
    groups = (
        grouped_files.agg(F.collect_list("_file")).collect() if derived_cols else []
    )
    if not 0 < len(groups) <= MAX_CONSTANT_SCANS:
        return conform_to_schema(scan_df, table, path)

    def read_group(values: list, paths: list[str]) -> DataFrame:
        df = spark.read.schema(scan_df.schema).parquet(*map(literal_path, paths))
        return df.withColumns(dict(zip(derived_cols, map(F.lit, values))))

    return conform_to_schema(
        union_all(read_group(values, paths) for *values, paths in groups), table, path
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
