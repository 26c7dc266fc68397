"""Helpers for summarising results in job logs and error messages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.errors import JobError

log = logging.getLogger(__name__)

# Maximum number of values listed in a message; the remainder is reported as a count.
NAMED_VALUES = 100


def value_counts(rows: DataFrame, column: str) -> dict:
    """Count rows per value, most frequent first. Values past ``NAMED_VALUES`` share one entry."""
    counts_df = rows.groupBy(column).count()
    top_counts = dict(counts_df.orderBy(F.desc("count"), column).take(NAMED_VALUES))
    if len(top_counts) == NAMED_VALUES:
        distinct_count, row_count = counts_df.agg(F.count("*"), F.sum("count")).first()
        if distinct_count > NAMED_VALUES:
            top_counts[f"{distinct_count - NAMED_VALUES} other values"] = (
                row_count - sum(top_counts.values())
            )
    return top_counts


def format_distinct_values(rows: DataFrame, column: str = "state_usps") -> str:
    """Format a column's distinct values as a comma-separated string, empty if there are no rows."""
    distinct_df = rows.select(column).distinct()
    first_rows = distinct_df.orderBy(column).take(NAMED_VALUES + 1)
    text = ", ".join(repr(value) for (value,) in first_rows[:NAMED_VALUES])
    return (
        f"{text} and {distinct_df.count() - NAMED_VALUES} more"
        if len(first_rows) > NAMED_VALUES
        else text
    )


def raise_or_log_failure(error: JobError, output_dir: str | None) -> None:
    """Raise ``error`` if ``output_dir`` is set; otherwise log it so a dry run can return rows."""
    if output_dir:
        raise error
    log.error("Not fit to publish: %s", error)
