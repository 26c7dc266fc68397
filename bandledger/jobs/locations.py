"""Location-level jobs that analyze availability filings and compare them with subsidy data."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bandledger import storage
from bandledger.errors import JobError, MissingInputError
from bandledger.jobs.market import compute_income
from bandledger.jobs.subsidy import compute_awards, read_projects
from bandledger.operators.joins import prefilter_by_keys
from bandledger.plans import awards, locations, providers, subsidy, unfunded
from bandledger.session import run_concurrently
from bandledger.sources.buckets import write_bucketed
from bandledger.sources.schemas import (
    AVAILABILITY,
    EARLIER_AVAILABILITY,
    FUNDED_LOCATIONS,
    PRICE_PLANS,
    TOP_PROVIDERS,
    UNFUNDED_LOCATIONS,
)
from bandledger.sources.tables import OTHER_TABLES_FILE, read_table
from bandledger.workspace import resolve_output_dir

# Target number of current-filing offers per bucket. Each bucket is read by one task.
OFFERS_PER_BUCKET = 4_000_000


def bucket_by_location(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the filings and subsidy locations bucketed by ``location_id``, and check their keys.

    ``output_dir`` can then be used as any job's input directory; it points to ``data_dir`` for the
    other tables. Jobs produce the same results without shuffling offers by location. Rerun this
    whenever the source of a bucketed table changes. Returns each table's location count and the
    number of those locations missing from the current filing.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    source_dir = storage.qualified_path(spark, data_dir)
    if storage.qualified_path(spark, target_dir) == source_dir:
        raise JobError("The bucketed tables need a folder other than the inputs'")
    tables = [(AVAILABILITY, read_table(spark, data_dir, AVAILABILITY))]
    for table in (EARLIER_AVAILABILITY, FUNDED_LOCATIONS, UNFUNDED_LOCATIONS):
        with suppress(MissingInputError):
            tables.append((table, read_table(spark, data_dir, table)))

    parallelism = spark.sparkContext.defaultParallelism
    buckets = buckets or max(-(-tables[0][1].count() // OFFERS_PER_BUCKET), parallelism)
    write = partial(write_bucketed, key="location_id", buckets=buckets)
    paths = (storage.join(target_dir, f"{table.name}.parquet") for table, _ in tables)
    run_concurrently(
        spark, [partial(write, df, path) for (_, df), path in zip(tables, paths)]
    )
    storage.write_text(spark, storage.join(target_dir, OTHER_TABLES_FILE), [source_dir])

    bucketed_dfs = {
        table.name: read_table(spark, target_dir, table) for table, _ in tables
    }
    return locations.count_unmatched_locations(
        bucketed_dfs, bucketed_dfs[AVAILABILITY.name]
    )


def funded_location_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join funded locations to a summary of their filed offers, for reviewing project locations."""
    funded = read_table(spark, data_dir, FUNDED_LOCATIONS)
    offers = prefilter_by_keys(
        read_table(spark, data_dir, AVAILABILITY), funded, "location_id"
    )
    return subsidy.with_filed_offers(funded, offers)


def location_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every location as served, underserved or unserved, ignoring satellite offers."""
    return locations.classify_locations(read_table(spark, data_dir, AVAILABILITY))


def get_service_for_locations(
    spark: SparkSession, data_dir: str, keys_df: DataFrame
) -> DataFrame:
    """Return the filed service status of the locations in ``keys_df``.

    Prefiltering drops most other offers before the shuffle, but extra locations may remain.
    """
    offers = read_table(spark, data_dir, AVAILABILITY)
    return locations.grade_locations(prefilter_by_keys(offers, keys_df, "location_id"))


def _classify_locations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.classify_locations(
        read_table(spark, data_dir, AVAILABILITY), ["state_usps"]
    )


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up service status counts by H3 cell, block, tract, county, state and nation."""
    return locations.roll_up_areas(location_service_status(spark, data_dir))


def location_cheapest_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's cheapest offer per Mbps and the LEO satellite premium over it."""
    return locations.find_cheapest_offers(
        read_table(spark, data_dir, AVAILABILITY),
        read_table(spark, data_dir, PRICE_PLANS),
    )


def broadband_entry_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lowest broadband prices at satellite-only and terrestrially served locations."""
    return locations.summarize_entry_prices(
        read_table(spark, data_dir, AVAILABILITY),
        read_table(spark, data_dir, PRICE_PLANS),
        compute_income(spark, data_dir),
    )


def county_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure broadband choice and market concentration per county."""
    return locations.summarize_county_competition(
        read_table(spark, data_dir, AVAILABILITY)
    )


def sole_provider_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations with a single terrestrial broadband provider, per state and provider."""
    return locations.summarize_sole_providers(read_table(spark, data_dir, AVAILABILITY))


def top_provider_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the curated provider list against each state's largest wired brands in the filings."""
    return providers.audit_top_providers(
        read_table(spark, data_dir, AVAILABILITY),
        read_table(spark, data_dir, TOP_PROVIDERS),
    )


def provider_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve providers into families, since counting brand name variants overstates competition."""
    return providers.resolve_provider_families(
        read_table(spark, data_dir, AVAILABILITY)
    )


def award_per_gap_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's award amount per location without broadband."""
    return awards.compare_awards_to_coverage_gaps(
        compute_awards(spark, data_dir), _classify_locations_by_state(spark, data_dir)
    )


def funded_already_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funded locations and funding by service status to show what is already served."""
    projects, funded = read_projects(spark, data_dir)
    return subsidy.summarize_funding_by_status(
        projects, funded, get_service_for_locations(spark, data_dir, funded)
    )


def unfunded_claims_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the states' location exclusion reasons against the filings."""
    excluded = read_table(spark, data_dir, UNFUNDED_LOCATIONS)
    return unfunded.verify_exclusion_reasons(
        excluded, get_service_for_locations(spark, data_dir, excluded)
    )


def gap_location_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each location without broadband as funded, excluded, both or overlooked."""
    return unfunded.classify_coverage_gaps(
        _classify_locations_by_state(spark, data_dir),
        read_table(spark, data_dir, FUNDED_LOCATIONS),
        read_table(spark, data_dir, UNFUNDED_LOCATIONS),
    )
