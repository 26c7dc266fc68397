"""Coverage and pricing jobs: broadband availability and cost per Mbps by state."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import edition, storage
from bandledger.errors import WithheldOutputError
from bandledger.jobs.reporting import (
    format_distinct_values,
    value_counts,
    raise_or_log_failure,
)
from bandledger.plans import coverage, figures, pricing, states
from bandledger.sinks.files import csv_path, is_complete, read_published, write_csv
from bandledger.sinks.outputs import COST_COMPARISON, COVERAGE_SUMMARY, STATE_INCOME
from bandledger.sinks.versioned import VersionedTable
from bandledger.sources.archives import read_zipped_csv
from bandledger.sources.csv_files import CSV_PATTERN, read_csv
from bandledger.sources.files import literal_path
from bandledger.sources.schemas import (
    AVAILABILITY,
    BOUNDARIES,
    FILED_OFFERS,
    INCOME_SERIES,
    PRICE_PLANS,
    STATE_FIGURES,
    TOP_PROVIDERS,
)
from bandledger.sources.tables import read_table
from bandledger.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def compute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`coverage_summary` DataFrame without writing it."""
    return coverage.summarize_coverage(read_table(spark, data_dir, FILED_OFFERS))


def compute_costs(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Compute the :func:`cost_comparison` DataFrame without writing it."""
    if stored_dir:
        summary = read_published(spark, stored_dir, COVERAGE_SUMMARY)
    else:
        summary = compute_coverage(spark, data_dir)
    return pricing.compare_costs(
        summary,
        read_table(spark, data_dir, PRICE_PLANS),
        read_table(spark, data_dir, TOP_PROVIDERS),
    )


def compute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`state_income` DataFrame without writing it."""
    return figures.get_latest_income(read_table(spark, data_dir, STATE_FIGURES))


def coverage_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate filings by state and technology into offer and brand counts and median speeds."""
    return _publish_coverage(
        compute_coverage(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def coverage_from_csv_tree(
    spark: SparkSession, tree_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the coverage summary directly from a directory tree of downloaded CSV filings."""
    summary = coverage.summarize_coverage(read_csv(spark, tree_dir, FILED_OFFERS))
    return _publish_coverage(summary, resolve_output_dir(spark, output_dir))


def coverage_state_refresh(
    spark: SparkSession, deliveries: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Overwrite the given states in the stored coverage summary using their zipped filings.

    ``deliveries`` maps each state to its archive directory. Rows for other states are unchanged.
    The merged table is committed to a journal before the published file is overwritten, so a run
    interrupted at any point is safe to retry.
    """
    updated_rows = coverage.summarize_coverage(
        read_zipped_csv(spark, deliveries, FILED_OFFERS, "state_usps")
    )
    journal_path = storage.join(output_dir, f"{COVERAGE_SUMMARY.name}.journal")
    journal = VersionedTable(spark, journal_path, COVERAGE_SUMMARY.schema)
    if is_complete(spark, csv_path(output_dir, COVERAGE_SUMMARY)):
        existing_rows = read_published(spark, output_dir, COVERAGE_SUMMARY)
    else:
        existing_rows = journal.read()
    unchanged_rows = existing_rows.filter(~F.col("state_usps").isin(list(deliveries)))
    journal.put(journal.version + 1, unchanged_rows.unionByName(updated_rows))
    log.info("Refreshed coverage of %s", ", ".join(sorted(deliveries)))
    return _publish_coverage(journal.read(), output_dir)


def _publish_coverage(summary: DataFrame, output_dir: str) -> DataFrame:
    sort_cols = ["state_usps", F.desc("locations_served"), "technology_label"]
    return write_csv(summary, output_dir, COVERAGE_SUMMARY, sort_cols)


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile filings with approximate distinct location counts and median speeds, plus totals."""
    return coverage.estimate_coverage(read_table(spark, data_dir, AVAILABILITY))


def national_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest national plan for each technology."""
    return pricing.get_cheapest_national_plans(read_table(spark, data_dir, PRICE_PLANS))


def state_provider_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for each state's top fiber, cable and DSL provider."""
    return pricing.get_top_provider_plans(
        read_table(spark, data_dir, PRICE_PLANS),
        read_table(spark, data_dir, TOP_PROVIDERS),
    )


def cost_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Compute cost per Mbps by state and technology from the top-provider or national plan."""
    costs = compute_costs(spark, data_dir, stored_dir)
    sort_cols = ["state_usps", F.asc_nulls_last(pricing.COST_COL), "technology_label"]
    return write_csv(
        costs, resolve_output_dir(spark, output_dir), COST_COMPARISON, sort_cols
    )


def state_income(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each state's latest valid median household income from its annual series."""
    return _publish_income(
        compute_income(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def income_from_series_files(
    spark: SparkSession,
    series_dir: str,
    data_dir: str,
    output_dir: str | None = None,
    series_pattern: str = edition.INCOME_SERIES,
) -> DataFrame:
    """Build the income table from downloaded time series, one CSV of dates and values per state.

    The series ID comes from the file name; the header is ignored. The boundaries table in
    ``data_dir`` defines the expected states. No output is written if any has no valid value.
    """
    file_glob = "*".join(
        map(literal_path, series_pattern.split("{state}"))
    ) + CSV_PATTERN.lstrip("*")
    observations = read_csv(
        spark, series_dir, INCOME_SERIES, required=False, pattern=file_glob
    )
    expected_states = states.get_expected_states(
        read_table(spark, data_dir, BOUNDARIES)
    )
    series = materialize(
        figures.summarize_income_series(observations, expected_states, series_pattern)
    )
    if unusable_series_ids := format_distinct_values(
        series.filter("usable_observations = 0"), "series_id"
    ):
        raise_or_log_failure(
            WithheldOutputError(f"No usable income in {unusable_series_ids}"),
            output_dir,
        )
    else:
        _publish_income(series, resolve_output_dir(spark, output_dir))
    return series


def _publish_income(income: DataFrame, output_dir: str) -> DataFrame:
    income = write_csv(income, output_dir, STATE_INCOME, ["state_usps"])
    log.info("States by income year: %s", value_counts(income, "income_year"))
    return income
