"""Select one row or value per group using aggregation instead of sorting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from bandledger.functions.numbers import ColumnOrName, as_column


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Ordering is ascending with nulls first. Negate a numeric column to prefer high values, and end
    with a unique column to break ties. Each task keeps one row per key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def arg_min(
    value: ColumnOrName, label: ColumnOrName, window: WindowSpec | None = None
) -> Column:
    """Aggregate to the ``label`` with the minimum non-null value; ties use the smallest label."""
    value = as_column(value)
    entry = F.struct(value.alias("value"), as_column(label).alias("holder"))
    min_entry = F.min(F.when(value.isNotNull(), entry))
    return (min_entry.over(window) if window else min_entry)["holder"]


def arg_max(
    value: ColumnOrName, label: ColumnOrName, window: WindowSpec | None = None
) -> Column:
    """Aggregate to the ``label`` with the maximum non-null value; ties use the smallest label."""
    return arg_min(-as_column(value), label, window)
