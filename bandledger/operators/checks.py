"""Data-quality rules. Failed rules are reported as result rows instead of raising errors."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger.errors import SchemaError
from bandledger.functions.numbers import sum_counts
from bandledger.operators.joins import flag_matches

# A boolean Column or SQL expression string.
Condition = Column | str


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], table: str
) -> None:
    """Raise ``SchemaError`` with the table and column names if required columns are missing."""
    missing = sorted(set(required_columns) - set(actual_columns))
    if missing:
        raise SchemaError(f"{table} lacks required columns: {', '.join(missing)}")


def expect_rows(
    name: str,
    condition: Condition,
    among: Condition = "true",
    at_least: int | None = None,
    weight: str | None = None,
) -> Column:
    """Build a rule that checks ``condition`` on the rows matching the ``among`` filter.

    All of them must pass unless ``at_least`` sets a minimum count. A null result is a violation.
    ``weight`` names a column holding the number of units that each row represents.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    checked_count = sum_counts(F.when(_to_column(among), row_weight))
    valid_count = sum_counts(
        F.when(_to_column(among) & _to_column(condition), row_weight)
    )
    required_count = checked_count if at_least is None else F.lit(at_least)
    return _build_check_result(
        name, checked_count, checked_count - valid_count, valid_count >= required_count
    )


def expect_single_value(name: str, column: str, among: Condition = "true") -> Column:
    """Build a rule requiring one distinct value. Each extra value, or no value, is a violation."""
    distinct_count = F.count_distinct(F.when(_to_column(among), F.col(column)))
    return _build_check_result(
        name,
        F.count_if(_to_column(among)),
        F.abs(distinct_count - 1),
        distinct_count == 1,
    )


def run_rules(df: DataFrame, *rules: Column) -> DataFrame:
    """Evaluate rules in one pass and return ``(check_name, rows_checked, violations, passed)``."""
    return df.agg(F.array(*rules).alias("outcomes")).select(F.inline("outcomes"))


def check_unique(
    name: str, df: DataFrame, keys: Sequence[str], per_row: bool
) -> DataFrame:
    """Check for duplicate keys, counting rows if ``per_row`` is set and distinct keys otherwise."""
    key_counts = df.groupBy(*keys).count()
    return run_rules(
        key_counts, expect_rows(name, "count = 1", weight="count" if per_row else None)
    )


def check_present(
    name: str, df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Check that each row's key exists in ``reference_df``, as a foreign key or coverage check."""
    return run_rules(
        flag_matches(df, reference_df, keys, "_present"), expect_rows(name, "_present")
    )


def check_members(
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    required_values: Sequence,
) -> DataFrame:
    """Check that each group has a row for every required value of a column."""
    present_count = F.count_distinct(
        F.when(F.col(column).isin(*required_values), F.col(column))
    )
    groups = df.groupBy(*keys).agg(present_count.alias("_held"))
    return run_rules(groups, expect_rows(name, F.col("_held") == len(required_values)))


def check_recomputed(
    stored: DataFrame,
    recomputed: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Check that stored values equal recomputed ones; ``columns`` maps check names to columns."""
    expected = recomputed.select(*keys, F.struct(*columns.values()).alias("_fresh"))
    rules = (
        expect_rows(name, f"{column} <=> _fresh.{column}")
        for name, column in columns.items()
    )
    return run_rules(stored.join(expected, list(keys), "left"), *rules)


def _to_column(condition: Condition) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def _build_check_result(
    name: str, rows_checked: Column, violations: Column, passed: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        rows_checked.alias("rows_checked"),
        violations.alias("violations"),
        passed.alias("passed"),
    )
