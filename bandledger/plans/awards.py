"""Select state subsidy awards by source priority and reconcile them against other figures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import is_technology
from bandledger.functions.numbers import percent_change, ratio, round_half_even
from bandledger.operators.joins import priority_merge, union_all
from bandledger.operators.selection import arg_max
from bandledger.plans.figures import (
    ALLOCATION,
    LEGACY,
    VERIFICATION,
    get_first_amounts,
    get_first_verifications,
    filter_by_kind,
)
from bandledger.plans.locations import SERVED
from bandledger.plans.states import global_window
from bandledger.plans.subsidy import sum_subsidy_by_state

AWARD_COLUMN = "provisional_award_usd"

# Flag project totals that differ from the award by at least this percentage.
FLAG_PCT = 15.0

# Maximum percentage difference at which two sources are considered to agree.
AGREEMENT_PCT = 2.0


def choose_awards(figures: DataFrame, subsidy: DataFrame) -> DataFrame:
    """Select one award per allocated state by priority: verified, project total, then legacy.

    The highest-priority source that lists the state is used even if its amount is null, so a
    lower-priority figure is never reported as verified.
    """
    verified = get_first_verifications(filter_by_kind(figures, VERIFICATION))
    sources_by_priority = {
        codes.VERIFIED_AWARD: verified.selectExpr(
            "state_usps", "amount_usd AS amount", "updated_date"
        ),
        codes.PROJECT_TOTAL_AWARD: sum_subsidy_by_state(subsidy),
        codes.LEGACY_AWARD: get_first_amounts(figures, LEGACY),
    }
    allocated_states = (
        filter_by_kind(figures, ALLOCATION).select("state_usps").distinct()
    )
    return priority_merge(
        allocated_states, sources_by_priority, ["state_usps"], "award_source"
    ).select(
        "state_usps",
        round_half_even("amount", 2).alias(AWARD_COLUMN),
        "award_source",
        "updated_date",
    )


def filter_verified_awards(awards: DataFrame) -> DataFrame:
    """Return the verified, non-zero awards that serve as the baseline for comparisons."""
    return awards.filter(
        (F.col("award_source") == codes.VERIFIED_AWARD) & (F.col(AWARD_COLUMN) != 0)
    )


def count_gso_offers_in_filings(availability: DataFrame) -> DataFrame:
    """Count geostationary offers per state, a proxy for its size as coverage is near-universal."""
    offers = availability.filter(is_technology(codes.GSO))
    return offers.groupBy("state_usps").agg(
        F.count("*").alias("gso_satellite_locations")
    )


def count_gso_offers_in_summary(coverage: DataFrame) -> DataFrame:
    """Return geostationary offer counts per state from an existing coverage summary."""
    gso_coverage = coverage.filter(F.col("technology_label") == codes.GSO)
    return gso_coverage.selectExpr(
        "state_usps", "locations_served AS gso_satellite_locations"
    )


def compare_awards(
    awards: DataFrame, figures: DataFrame, gso_offers: DataFrame, monthly_price: Column
) -> DataFrame:
    """Compute each award's change from its allocation, USD per location and months of service."""
    allocations = get_first_amounts(figures, ALLOCATION)
    usd_per_location = round_half_even(
        ratio(AWARD_COLUMN, "gso_satellite_locations"), 2
    )
    return (
        awards.join(allocations, "state_usps", "left")
        .join(gso_offers, "state_usps", "left")
        .select(
            "state_usps",
            F.col("amount").alias("original_allocation_usd"),
            AWARD_COLUMN,
            "award_source",
            round_half_even(percent_change(AWARD_COLUMN, "amount"), 1).alias(
                "pct_change_vs_original"
            ),
            "gso_satellite_locations",
            usd_per_location.alias("usd_per_gso_location"),
            round_half_even(ratio(usd_per_location, monthly_price), 1).alias(
                "months_of_leo_service"
            ),
        )
    )


def reconcile_awards(
    subsidy: DataFrame, awards: DataFrame, flag_pct: float = FLAG_PCT
) -> DataFrame:
    """Reconcile project totals against awards.

    The flag is based on the percentage difference as published, rounded to one decimal place.
    """
    project_totals = sum_subsidy_by_state(subsidy).withColumnRenamed(
        "amount", "granular_project_total_usd"
    )
    award_totals = awards.selectExpr(
        "state_usps", f"{AWARD_COLUMN} AS site_state_total_usd"
    ).dropna()
    pct_diff = round_half_even(
        percent_change("granular_project_total_usd", "site_state_total_usd"), 1
    )
    abs_pct_diff = F.abs("pct_diff")
    rank = F.rank().over(global_window().orderBy(abs_pct_diff.desc_nulls_last()))
    return (
        project_totals.join(award_totals, "state_usps")
        .withColumn("pct_diff", pct_diff)
        .withColumns(
            {
                "flagged": F.coalesce(
                    abs_pct_diff >= flag_pct, F.col("granular_project_total_usd") != 0
                ),
                "gap_rank": F.when(abs_pct_diff.isNotNull(), rank),
            }
        )
    )


def build_award_overview(
    awards: DataFrame,
    verifications: DataFrame,
    comparison: DataFrame,
    reconciliation: DataFrame,
) -> DataFrame:
    """Enrich each award with its source sheet, comparison metrics and reconciliation result."""
    metric_cols = [
        "pct_change_vs_original",
        "usd_per_gso_location",
        "months_of_leo_service",
    ]
    for detail in (
        verifications.selectExpr(
            "state_usps", "source_name AS sheet_name", "has_conflict"
        ),
        comparison.select("state_usps", *metric_cols),
        reconciliation.select("state_usps", "pct_diff", "flagged"),
    ):
        awards = awards.join(detail, "state_usps", "left")
    return awards


def compare_fallbacks_to_verified(
    awards: DataFrame,
    figures: DataFrame,
    subsidy: DataFrame,
    tolerance_pct: float = AGREEMENT_PCT,
) -> DataFrame:
    """Report how often each fallback source agrees with verified awards, and its worst mismatch."""
    fallbacks = {
        codes.PROJECT_TOTAL_AWARD: sum_subsidy_by_state(subsidy),
        codes.LEGACY_AWARD: get_first_amounts(figures, LEGACY),
    }
    abs_pct_diff = F.abs(percent_change("amount", AWARD_COLUMN))
    return union_all(
        fallback_df.join(filter_verified_awards(awards), "state_usps").agg(
            F.lit(source).alias("candidate_source"),
            F.count(abs_pct_diff).alias("states_compared"),
            F.count_if(abs_pct_diff <= tolerance_pct).alias("states_within"),
            F.max(abs_pct_diff).alias("max_gap_pct"),
            arg_max(abs_pct_diff, "state_usps").alias("worst_state"),
        )
        for source, fallback_df in fallbacks.items()
    )


def compare_awards_to_coverage_gaps(
    awards: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compare each state's share of awards with its share of locations that lack broadband."""
    location_counts = locations.groupBy("state_usps").agg(
        F.count("*").alias("locations"),
        F.count_if(F.col("service_status") != SERVED).alias("gap_locations"),
    )
    all_states_window = global_window()
    return (
        awards.select("state_usps", AWARD_COLUMN)
        .join(location_counts, "state_usps", "left")
        .fillna(0, ["locations", "gap_locations"])
        .withColumns(
            {
                "usd_per_gap_location": ratio(AWARD_COLUMN, "gap_locations"),
                "share_of_awards": ratio(
                    AWARD_COLUMN, F.sum(AWARD_COLUMN).over(all_states_window)
                ),
                "share_of_gaps": ratio(
                    "gap_locations", F.sum("gap_locations").over(all_states_window)
                ),
            }
        )
    )
