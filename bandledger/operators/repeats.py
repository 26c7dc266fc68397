"""Count duplicate rows in a wide table without shuffling the full rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each group's ``rows`` and its duplicates beyond the first occurrence (``repeats``).

    The table is scanned once and rows are shuffled as SHA-256 digests, regardless of the number of
    duplicates. Nulls compare equal, as do 0.0 and -0.0.
    """
    string_cols = (
        (F.col(name) + 0 if dtype in ("float", "double") else F.col(name)).cast(
            "string"
        )
        for name, dtype in df.dtypes
        if name not in keys
    )
    digest = F.unhex(F.sha2(F.to_json(F.array(*string_cols)), 256))
    digest_counts = df.groupBy(*keys, digest).count()
    return digest_counts.groupBy(*keys).agg(
        F.expr("sum(count) rows"), F.expr("sum(count - 1) repeats")
    )
