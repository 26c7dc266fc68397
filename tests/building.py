"""Test helpers for building small tables and reading job output."""

import csv
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bandledger.sources.schemas import Table


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = records(" ".join(struct_type.names), *rows)
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type))
    )


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``.

    Omitted columns are null, except for the row number, which increments from 1.
    """
    numbered_rows = [
        {table.row_number: row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(table.schema))


def make_table_df(
    spark: SparkSession, table: Table, columns: str, *rows: tuple
) -> DataFrame:
    """Create a DataFrame with the schema of ``table`` from values for a subset of its columns."""
    return spark.createDataFrame(make_arrow_table(table, records(columns, *rows)))


def write_table(
    folder: Path, table: Table, rows: list[dict], name: str | None = None
) -> str:
    """Write a table into an input folder and return that folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{name or table.name}.parquet"
    )
    return str(folder)


def write_text(path: Path, text: str) -> None:
    """Write text to a file verbatim, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Return a closed rectangular ring with the given bounds."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def read_output_text(path) -> str:
    """Concatenate an output's part files in filename order."""
    return "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(path).glob("part-*"))
    )


def read_output_csv(folder, name: str) -> list[dict]:
    """Parse a small CSV output with the standard library reader."""
    return list(
        csv.DictReader(read_output_text(Path(folder, f"{name}.csv")).splitlines(True))
    )


def read_output_json(path) -> list:
    """Parse a JSON Lines output into a list of values."""
    return [json.loads(line) for line in read_output_text(path).split("\n") if line]
