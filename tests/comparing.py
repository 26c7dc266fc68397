"""Helpers for comparing job output with expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first, then by float columns."""
    rows = [tuple(row) for row in rows]
    is_float = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    sort_columns = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected, slack: dict[str, float] | None = None
):
    """Assert that both inputs contain the same rows, ignoring order.

    Floats are compared with a small tolerance to allow for summation error.
    ``slack`` overrides the absolute tolerance per column.
    """
    column_names = actual.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, a, b in zip(column_names, actual_row, expected_row, strict=True):
            if isinstance(a, float) and b is not None:
                matches = math.isclose(
                    a, b, rel_tol=1e-11, abs_tol=(slack or {}).get(name, 1e-11)
                )
            else:
                matches = a == b
            assert matches, f"{name}: got {actual_row}, expected {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir, sql: str, slack=None) -> None:
    """Assert that a job's column names, types and rows match its reference SQL query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(actual_table, collect_sorted_rows(expected_table), slack)
