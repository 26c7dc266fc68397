"""Per-state dollar figures parsed from manually entered text: income, allocations, verifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.errors import JobError
from bandledger.functions.labels import not_in
from bandledger.functions.numbers import parse_plain_decimal
from bandledger.operators.selection import first_per_key

ALLOCATION = "allocation"
VERIFICATION = "verification"
LEGACY = "legacy"
INCOME = "income"
KINDS = (ALLOCATION, VERIFICATION, LEGACY, INCOME)


def filter_by_kind(figures: DataFrame, kind: str) -> DataFrame:
    """Return figures of the given kind that have a non-null state."""
    return figures.filter((F.col("kind") == kind) & F.col("state_usps").isNotNull())


def get_latest_income(figures: DataFrame) -> DataFrame:
    """Return the latest valid income observation for each state, by ``figure_id``."""
    valid_income = _filter_valid_income(figures)
    return first_per_key(valid_income, ["state_usps"], [-F.col("figure_id")]).drop(
        "figure_id"
    )


def summarize_income_series(
    observations: DataFrame, expected_states: DataFrame, pattern: str
) -> DataFrame:
    """Return observation counts and the latest income for each expected state.

    ``pattern`` is the series ID template and must contain a ``{state}`` placeholder.
    """
    prefix, placeholder, suffix = pattern.partition("{state}")
    if not placeholder:
        raise JobError(f"The series pattern {pattern!r} must contain {{state}}")
    series = expected_states.withColumn(
        "series_id", F.concat(F.lit(prefix), "state_usps", F.lit(suffix))
    )
    figures = observations.join(series, F.expr("source_name = series_id"))
    figures = figures.withColumn("kind", F.lit(INCOME))
    dfs_to_count = {
        "observations": figures,
        "usable_observations": _filter_valid_income(figures),
    }
    for name, df in dfs_to_count.items():
        counts = df.groupBy("state_usps").agg(F.count("*").alias(name))
        series = series.join(counts, "state_usps", "left").fillna(0, [name])
    return series.join(
        get_latest_income(figures).drop("series_id"), "state_usps", "left"
    )


def _filter_valid_income(figures: DataFrame) -> DataFrame:
    """Parse income observations and drop those without a valid year and amount.

    Source series mark missing values with placeholder text such as a dot.
    """
    observations = filter_by_kind(figures, INCOME).select(
        "state_usps",
        F.regexp_extract("date_text", "^[0-9]{4}", 0)
        .try_cast("int")
        .alias("income_year"),
        parse_plain_decimal("value_text").alias("median_household_income_usd"),
        F.col("source_name").alias("series_id"),
        "figure_id",
    )
    return observations.dropna(subset=["income_year", "median_household_income_usd"])


def replace_verifications(figures: DataFrame, sheets: DataFrame) -> DataFrame:
    """Replace all verification rows in ``figures`` with the rows from ``sheets``."""
    verifications = sheets.withColumn("kind", F.lit(VERIFICATION))
    return figures.filter(F.col("kind") != VERIFICATION).unionByName(verifications)


def get_first_amounts(figures: DataFrame, kind: str) -> DataFrame:
    """Return each state's first figure of ``kind`` as ``amount`` (null if not a plain decimal)."""
    filtered = filter_by_kind(figures, kind).select(
        "state_usps", "figure_id", "value_text"
    )
    return first_per_key(filtered, ["state_usps"], ["figure_id"]).select(
        "state_usps", parse_plain_decimal("value_text").alias("amount")
    )


def get_first_verifications(sheets: DataFrame) -> DataFrame:
    """Return each state's first verification entry and flag states with conflicting amounts.

    Entries with the unknown-amount sentinel are ignored. Amounts are never averaged.
    """
    amount = parse_plain_decimal("value_text")
    entry = F.struct("source_name", amount.alias("amount_usd"), "date_text")
    return (
        sheets.filter(
            F.col("state_usps").isNotNull()
            & not_in("value_text", [codes.UNKNOWN_AMOUNT])
        )
        .groupBy("state_usps")
        .agg(
            F.min_by(entry, "figure_id").alias("first"),
            F.count("*").alias("entries"),
            (~F.min(amount).eqNullSafe(F.max(amount))).alias("has_conflict"),
        )
        .select("state_usps", "first.*", "entries", "has_conflict")
        .withColumnRenamed("date_text", "updated_date")
    )


def find_unparseable_verifications(figures: DataFrame) -> DataFrame:
    """Return verification rows whose amount is neither a number nor the unknown-amount sentinel."""
    return filter_by_kind(figures, VERIFICATION).filter(
        (F.col("value_text") != codes.UNKNOWN_AMOUNT)
        & parse_plain_decimal("value_text").isNull()
    )
