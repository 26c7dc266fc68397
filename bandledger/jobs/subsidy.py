"""Subsidy jobs: funded projects, state awards and unfunded locations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import edition
from bandledger.errors import MissingInputError, WithheldOutputError
from bandledger.functions.numbers import round_half_even
from bandledger.jobs.reporting import (
    format_distinct_values,
    value_counts,
    raise_or_log_failure,
)
from bandledger.plans import (
    agency_mix,
    awards,
    figures,
    gap_causes,
    pricing,
    subsidy,
    unfunded,
)
from bandledger.sinks import outputs
from bandledger.sinks.files import read_published, write_csv
from bandledger.sources.csv_files import CSV_PATTERN, read_csv
from bandledger.sources.schemas import (
    AGENCY_OVERVIEWS,
    FILED_OFFERS,
    FUNDED_LOCATIONS,
    PRICE_PLANS,
    PROJECTS,
    STATE_FIGURES,
    UNFUNDED_LOCATIONS,
    VERIFICATION_SHEETS,
)
from bandledger.sources.tables import find_matching_paths, read_table
from bandledger.workspace import (
    materialize,
    resolve_output_dir,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# Glob that selects the verification sheets in a directory that also contains other files.
SHEET_PATTERN = "*verification*.csv"


def read_projects(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the projects and funded locations tables."""
    return read_table(spark, data_dir, PROJECTS), read_table(
        spark, data_dir, FUNDED_LOCATIONS
    )


def compute_subsidy(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Compute the :func:`subsidy_by_technology` table, or read it from ``stored_dir`` if given."""
    if stored_dir:
        return read_published(spark, stored_dir, outputs.SUBSIDY_BY_TECHNOLOGY)
    return subsidy.summarize_subsidy(*read_projects(spark, data_dir))


def compute_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`provisional_awards` table without writing it."""
    state_figures = read_table(spark, data_dir, STATE_FIGURES)
    return awards.choose_awards(state_figures, compute_subsidy(spark, data_dir))


def compute_comparison(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None = None,
    benchmark_brand: str = edition.BENCHMARK_BRAND,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Compute the :func:`award_comparison` table without writing it.

    Awards come from ``stored_dir`` if given, then from ``chosen``, and are otherwise computed.
    """
    state_figures = read_table(spark, data_dir, STATE_FIGURES)
    if stored_dir:
        chosen = read_published(spark, stored_dir, outputs.PROVISIONAL_AWARDS)
        allocations = figures.filter_by_kind(state_figures, figures.ALLOCATION)
        if missing := format_distinct_values(
            allocations.join(chosen, "state_usps", "left_anti")
        ):
            raise MissingInputError(
                f"The stored awards lack {missing}; build them again"
            )
        coverage = read_published(spark, stored_dir, outputs.COVERAGE_SUMMARY)
        gso_offers = awards.count_gso_offers_in_summary(coverage)
    else:
        if chosen is None:
            chosen = awards.choose_awards(
                state_figures, compute_subsidy(spark, data_dir)
            )
        gso_offers = awards.count_gso_offers_in_filings(
            read_table(spark, data_dir, FILED_OFFERS)
        )
    price = pricing.benchmark_price(
        read_table(spark, data_dir, PRICE_PLANS), benchmark_brand
    )
    return awards.compare_awards(chosen, state_figures, gso_offers, price)


def subsidy_by_technology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the subsidy by state and technology, prorating each project by location count."""
    return publish_subsidy(
        *read_projects(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def publish_subsidy(
    projects: DataFrame, funded: DataFrame, output_dir: str
) -> DataFrame:
    """Write the :func:`subsidy_by_technology` table, warning about double-counted locations."""
    totals = subsidy.summarize_subsidy(projects, funded)
    if shared_count := subsidy.find_shared_locations(funded).count():
        log.warning(
            "%d locations are under several projects and count in each", shared_count
        )
    sort_cols = ["state_usps", F.desc("locations_funded"), "technology_label"]
    return write_csv(totals, output_dir, outputs.SUBSIDY_BY_TECHNOLOGY, sort_cols)


def project_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each project's subsidy to technologies in proportion to its locations."""
    return subsidy.allocate_projects(*read_projects(spark, data_dir))


def national_subsidy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each technology's share of funded locations and dollars, and its cost per location."""
    return subsidy.summarize_national_mix(compute_subsidy(spark, data_dir))


def unattributed_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the subsidy of projects with no listed locations, by project type."""
    return subsidy.summarize_exposure_by_type(*read_projects(spark, data_dir))


def cross_project_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that appear in multiple projects and would be double-counted."""
    shared = materialize_with_metrics(
        subsidy.find_shared_locations(read_table(spark, data_dir, FUNDED_LOCATIONS))
    )
    log.info("%d locations are under several projects", shared.rows)
    return shared.frame


def project_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group projects into connected components by shared location, to review double funding."""
    return subsidy.group_overlapping_projects(*read_projects(spark, data_dir))


def verification_intake(
    spark: SparkSession, sheets_dir: str, sheet_pattern: str = CSV_PATTERN
) -> DataFrame:
    """Load award verification sheets, keep each state's first entry and flag conflicts.

    Entries are ordered by file name, then by row. Returns an empty DataFrame if no sheets match.
    """
    return figures.get_first_verifications(
        _read_sheets(spark, sheets_dir, sheet_pattern)
    )


def _read_sheets(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return read_csv(spark, folder, VERIFICATION_SHEETS, required=False, pattern=pattern)


def provisional_awards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Select one award per state from its highest-priority source.

    The file is not written if a state has no source or a verified amount cannot be parsed. With
    ``lenient``, a warning is logged and the file is written with those amounts blank.
    """
    state_figures = read_table(spark, data_dir, STATE_FIGURES)
    totals = compute_subsidy(spark, data_dir, stored_dir)
    state_awards = materialize(awards.choose_awards(state_figures, totals))
    if error_message := _describe_award_errors(state_awards, state_figures):
        if not lenient:
            raise_or_log_failure(WithheldOutputError(error_message), output_dir)
            return state_awards
        log.warning(error_message)
    return _publish_awards(state_awards, resolve_output_dir(spark, output_dir))


def _describe_award_errors(chosen: DataFrame, state_figures: DataFrame) -> str:
    """Return a message listing award validation errors, or an empty string if there are none."""
    invalid_rows = {
        "No award source for": chosen.filter("award_source IS NULL"),
        "Unreadable verified amount for": figures.find_unparseable_verifications(
            state_figures
        ),
    }
    error_states = (
        (error, format_distinct_values(df)) for error, df in invalid_rows.items()
    )
    return "; ".join(f"{error} {states}" for error, states in error_states if states)


def _publish_awards(chosen: DataFrame, output_dir: str) -> DataFrame:
    log.info("States by award source: %s", value_counts(chosen, "award_source"))
    return write_csv(chosen, output_dir, outputs.PROVISIONAL_AWARDS, ["state_usps"])


def award_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
    benchmark_brand: str = edition.BENCHMARK_BRAND,
) -> DataFrame:
    """Compare each award with the original allocation, per location and in months of service."""
    comparison = compute_comparison(spark, data_dir, stored_dir, benchmark_brand)
    return _publish_comparison(
        comparison, resolve_output_dir(spark, output_dir), benchmark_brand
    )


def _publish_comparison(
    comparison: DataFrame, output_dir: str, benchmark_brand: str
) -> DataFrame:
    sort_cols = [F.asc_nulls_last("usd_per_gso_location"), "state_usps"]
    comparison = write_csv(comparison, output_dir, outputs.AWARD_COMPARISON, sort_cols)
    median_change, is_price_missing = comparison.agg(
        round_half_even(F.median("pct_change_vs_original"), 2),
        F.count("usd_per_gso_location") > F.count("months_of_leo_service"),
    ).first()
    log.info("Median change against the original allocations: %s%%", median_change)
    if is_price_missing:
        log.warning(
            "%r has no priced national low-orbit plan to count months by",
            benchmark_brand,
        )
    return comparison


def subsidy_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Reconcile project totals with each state's award, and flag gaps of 15 percent or more."""
    if stored_dir:
        totals = read_published(spark, stored_dir, outputs.SUBSIDY_BY_TECHNOLOGY)
        state_awards = read_published(spark, stored_dir, outputs.PROVISIONAL_AWARDS)
    else:
        totals = materialize(compute_subsidy(spark, data_dir))
        state_awards = awards.choose_awards(
            read_table(spark, data_dir, STATE_FIGURES), totals
        )
    return _publish_gaps(
        awards.reconcile_awards(totals, state_awards),
        resolve_output_dir(spark, output_dir),
    )


def _publish_gaps(gaps: DataFrame, output_dir: str) -> DataFrame:
    sort_cols = [F.asc_nulls_last("gap_rank"), "state_usps"]
    gaps = write_csv(gaps, output_dir, outputs.SUBSIDY_RECONCILIATION, sort_cols)
    log.info(
        "%d of %d states are flagged",
        *gaps.agg(F.count_if("flagged"), F.count("*")).first(),
    )
    return gaps


def awards_from_raw_folder(
    spark: SparkSession,
    raw_dir: str,
    data_dir: str,
    output_dir: str | None = None,
    sheet_pattern: str = SHEET_PATTERN,
    benchmark_brand: str = edition.BENCHMARK_BRAND,
    project_pattern: str = "projects.csv",
    location_pattern: str = "funded_locations.csv",
) -> DataFrame:
    """Publish the subsidy table, awards, comparison and reconciliation from raw CSV files.

    ``raw_dir`` contains the projects, their locations and any verification sheets, as CSV files
    that match the patterns; other files are ignored. Allocations, legacy awards, filings and
    prices come from ``data_dir``. If the awards fail validation, an error is logged and only the
    subsidy table is written. In both cases, returns one row per state showing the source of each
    figure.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    projects, funded = (
        read_csv(spark, find_matching_paths(spark, raw_dir, pattern), table)
        for pattern, table in (
            (project_pattern, PROJECTS),
            (location_pattern, FUNDED_LOCATIONS),
        )
    )
    totals = publish_subsidy(projects, funded, resolved_dir)
    sheets = _read_sheets(spark, raw_dir, sheet_pattern)
    state_figures = figures.replace_verifications(
        read_table(spark, data_dir, STATE_FIGURES), sheets
    )
    state_awards = materialize(awards.choose_awards(state_figures, totals))
    comparison = compute_comparison(
        spark, data_dir, benchmark_brand=benchmark_brand, chosen=state_awards
    )
    gaps = awards.reconcile_awards(totals, state_awards)
    if error_message := _describe_award_errors(state_awards, state_figures):
        log.error(
            "The awards, their comparison and reconciliation are withheld: %s",
            error_message,
        )
    else:
        _publish_awards(state_awards, resolved_dir)
        comparison = _publish_comparison(comparison, resolved_dir, benchmark_brand)
        gaps = _publish_gaps(gaps, resolved_dir)
    return awards.build_award_overview(
        state_awards, figures.get_first_verifications(sheets), comparison, gaps
    )


def agency_mix_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's funded locations per technology with the agency's own counts."""
    overviews = read_table(spark, data_dir, AGENCY_OVERVIEWS)
    return agency_mix.compare_mixes(*read_projects(spark, data_dir), overviews)


def reconciliation_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each gap against a verified award: stale submission, double counting or scope."""
    state_figures = read_table(spark, data_dir, STATE_FIGURES)
    return gap_causes.explain_gaps(state_figures, *read_projects(spark, data_dir))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often project totals and legacy figures are within 2 percent of verified awards."""
    state_figures = read_table(spark, data_dir, STATE_FIGURES)
    totals = materialize(compute_subsidy(spark, data_dir))
    state_awards = awards.choose_awards(state_figures, totals)
    return awards.compare_fallbacks_to_verified(state_awards, state_figures, totals)


def unfunded_by_state_reason(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count eligible but unfunded locations by state and official reason."""
    excluded = read_table(spark, data_dir, UNFUNDED_LOCATIONS)
    return publish_state_exclusions(excluded, resolve_output_dir(spark, output_dir))


def publish_state_exclusions(excluded: DataFrame, output_dir: str) -> DataFrame:
    """Write the :func:`unfunded_by_state_reason` table."""
    counts = unfunded.summarize_reasons_by_state(excluded)
    sort_cols = ["state_usps", F.desc("location_count"), "reason"]
    return write_csv(counts, output_dir, outputs.UNFUNDED_BY_STATE_REASON, sort_cols)


def unfunded_national(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute national counts and shares of unfunded locations by official reason."""
    excluded = read_table(spark, data_dir, UNFUNDED_LOCATIONS)
    return publish_national_exclusions(excluded, resolve_output_dir(spark, output_dir))


def publish_national_exclusions(excluded: DataFrame, output_dir: str) -> DataFrame:
    """Write the :func:`unfunded_national` table."""
    counts = unfunded.summarize_reasons_nationally(excluded)
    sort_cols = [F.desc("location_count"), "reason"]
    return write_csv(counts, output_dir, outputs.UNFUNDED_NATIONAL, sort_cols)


def unfunded_reason_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exclusion reasons into high-level categories."""
    return unfunded.summarize_reason_groups(
        read_table(spark, data_dir, UNFUNDED_LOCATIONS)
    )
