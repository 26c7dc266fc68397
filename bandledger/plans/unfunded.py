"""Summaries and validation of the exclusion reasons for eligible but unfunded locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import decode
from bandledger.functions.numbers import percent_of, ratio, round_half_even
from bandledger.plans.locations import SERVED, count_by_status


def _reason_label() -> Column:
    return decode("reason", codes.REASON_LABELS, codes.UNKNOWN_REASON).alias(
        "reason_label"
    )


def _percent_of_all_rows(unfunded: DataFrame) -> Column:
    """Return ``location_count`` as a percentage of all unfunded rows.

    Rows with a null location id count only in the denominator, so percentages can sum to under 100.
    """
    return percent_of("location_count", unfunded.agg(F.count("*")).scalar())


def summarize_reasons_by_state(unfunded: DataFrame) -> DataFrame:
    """Compute location count and underserved share by state and reason, keeping unknown codes."""
    return unfunded.groupBy("state_usps", "reason").agg(
        _reason_label(),
        F.count("location_id").alias("location_count"),
        round_half_even(F.avg("classification"), 3).alias("underserved_share"),
    )


def summarize_reasons_nationally(unfunded: DataFrame) -> DataFrame:
    """Count locations per reason and add their percentage of all unfunded rows."""
    counts = unfunded.groupBy("reason").agg(
        _reason_label(), F.count("location_id").alias("location_count")
    )
    return counts.withColumn(
        "pct_of_total", round_half_even(_percent_of_all_rows(unfunded), 1)
    )


def summarize_reason_groups(unfunded: DataFrame) -> DataFrame:
    """Compute location count, percentage of total and distinct state count per reason group."""
    reason_group = decode("reason", codes.REASON_GROUPS, codes.OTHER_REASON_GROUP)
    counts = unfunded.groupBy(reason_group.alias("reason_group")).agg(
        F.count("location_id").alias("location_count"),
        F.count_distinct("state_usps").alias("state_count"),
    )
    pct_of_total = _percent_of_all_rows(unfunded).alias("pct_of_total")
    return counts.select("reason_group", "location_count", pct_of_total, "state_count")


def verify_exclusion_reasons(unfunded: DataFrame, locations: DataFrame) -> DataFrame:
    """Check excluded locations against their filed service status, by state and reason.

    Two reasons can be confirmed: a privately served location should be filed as served, and one
    removed from the register should not appear in any filing.
    """
    exclusions = unfunded.filter("location_id IS NOT NULL").select(
        "location_id", "state_usps", "reason"
    )
    confirmed_count = decode(
        "reason",
        {
            codes.SERVED_PRIVATELY: F.col(SERVED),
            codes.REMOVED_FROM_REGISTER: F.col("not_filed"),
        },
    )
    return (
        exclusions.distinct()
        .join(locations.select("location_id", "service_status"), "location_id", "left")
        .groupBy("state_usps", "reason")
        .agg(
            F.count("*").alias("locations"),
            *count_by_status(),
            F.expr("count_if(service_status IS NULL) AS not_filed"),
        )
        .withColumn("confirmed_share", ratio(confirmed_count, "locations"))
    )


def classify_coverage_gaps(
    locations: DataFrame, funded: DataFrame, unfunded: DataFrame
) -> DataFrame:
    """Classify each location without broadband as funded, excluded, both or overlooked."""
    funding = funded.groupBy("location_id").agg(F.min("project_id").alias("project_id"))
    exclusions = unfunded.groupBy("location_id").agg(F.min("reason").alias("reason"))
    outcome_expr = """CASE
        WHEN project_id IS NOT NULL AND reason IS NOT NULL THEN 'both'
        WHEN project_id IS NOT NULL THEN 'funded'
        WHEN reason IS NOT NULL THEN 'excluded'
        ELSE 'overlooked'
    END AS outcome"""
    return (
        locations.filter(F.col("service_status") != SERVED)
        .join(funding, "location_id", "left")
        .join(exclusions, "location_id", "left")
        .selectExpr(
            "location_id",
            "state_usps",
            "service_status",
            outcome_expr,
            "project_id",
            "reason",
        )
    )
