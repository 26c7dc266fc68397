"""Rounding, ratio and currency expressions with consistent null handling.

A null operand or a zero divisor returns null, never an error or infinity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
EXACT_DOLLARS = "decimal(38, 12)"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Scale by a power of ten, round half to even and scale back.

    Spark's ``round`` and ``bround`` use a double's decimal representation and give different
    results near ties. Adding zero normalizes ``-0.0`` to ``0.0``.
    """
    scale = float(10**decimals)
    return F.rint(as_column(value) * scale) / scale + 0.0


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(part, total) * 100


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percent change from ``old`` to ``new``."""
    return percent_of(as_column(new) - as_column(old), old)


def kbps_to_mbps(kbps: ColumnOrName) -> Column:
    """Convert kilobits per second to megabits per second."""
    return as_column(kbps) / 1000


def throughput_mbps(byte_count: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Compute throughput in Mbps from a transfer's size and duration."""
    return ratio(as_column(byte_count) * 8.0, seconds) / 1_000_000


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a manually entered decimal with optional sign and fraction; return null if invalid.

    A plain cast would also accept ``1e5``, ``NaN`` and ``12d``.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def sum_dollars(amount: ColumnOrName) -> Column:
    """Sum dollar amounts, returning 0 for empty or all-null input.

    Decimal arithmetic keeps published totals deterministic regardless of task completion order.
    """
    return F.coalesce(
        F.sum(as_column(amount).cast(EXACT_DOLLARS)).cast("double"), F.lit(0.0)
    )


def sum_counts(count: ColumnOrName) -> Column:
    """Sum counts, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))
