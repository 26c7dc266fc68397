"""Data quality jobs. Failed checks are reported as result rows; missing columns raise an error."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import edition
from bandledger.jobs.layers import LayerLoader
from bandledger.jobs.reporting import format_distinct_values
from bandledger.jobs.subsidy import read_projects
from bandledger.operators.checks import require_columns
from bandledger.operators.rings import check_rings
from bandledger.plans import coverage, figures, pricing, quality, site, states
from bandledger.session import tasks_sized_for
from bandledger.sinks import outputs
from bandledger.sinks.files import read_published, write_split_tables, write_parquet
from bandledger.sources import schemas
from bandledger.sources.geojson import read_features
from bandledger.sources.schemas import Table
from bandledger.sources.tables import read_path, read_table
from bandledger.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def _expected_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.get_expected_states(read_table(spark, data_dir, schemas.BOUNDARIES))


def _validate_schema(df: DataFrame, table: Table) -> DataFrame:
    require_columns(df.columns, table.columns, table.name)
    return df


def check_market_tables(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Validate the coverage summary and the cost comparison before they are published."""
    loader = LayerLoader(spark, data_dir, stored_dir)
    (costs,) = loader.together(loader.costs)
    # A computed comparison contains every summary row, so reuse it to scan the filings only once.
    summary = loader.coverage() if stored_dir else costs
    return quality.run_market_checks(
        _validate_schema(summary, outputs.COVERAGE_SUMMARY),
        _validate_schema(costs, outputs.COST_COMPARISON),
        _expected_states(spark, data_dir),
    )


def check_price_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate completeness, keys and price ranges in manually edited provider and price lists."""
    return quality.run_price_list_checks(
        read_table(spark, data_dir, schemas.PRICE_PLANS),
        read_table(spark, data_dir, schemas.TOP_PROVIDERS),
        _expected_states(spark, data_dir),
    )


def check_price_basis(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Check for the expected price basis (local or national) and valid technology slugs."""
    loader = LayerLoader(spark, data_dir, stored_dir)
    plans = read_table(spark, data_dir, schemas.PRICE_PLANS)
    top_providers = read_table(spark, data_dir, schemas.TOP_PROVIDERS)
    return quality.run_price_basis_checks(
        *loader.together(loader.costs),
        pricing.get_top_provider_plans(plans, top_providers),
        plans,
        _expected_states(spark, data_dir),
    )


def check_state_layers(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Validate the speed, award and income tables for state coverage and plausible values."""
    loader = LayerLoader(spark, data_dir, stored_dir)
    speeds, awards, income = loader.together(
        loader.speeds, loader.awards, loader.income
    )
    return quality.run_state_layer_checks(
        _validate_schema(speeds, outputs.MEASURED_SPEEDS),
        _validate_schema(awards, outputs.AWARD_COMPARISON),
        _validate_schema(income, outputs.STATE_INCOME),
        _expected_states(spark, data_dir),
    )


def check_award_figures(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str,
    benchmark_brand: str = edition.BENCHMARK_BRAND,
) -> DataFrame:
    """Recompute a stored award comparison's metrics to detect stale or manually edited data."""
    plans = read_table(spark, data_dir, schemas.PRICE_PLANS)
    return quality.run_award_figure_checks(
        read_published(spark, stored_dir, outputs.AWARD_COMPARISON),
        read_table(spark, data_dir, schemas.STATE_FIGURES),
        pricing.benchmark_price(plans, benchmark_brand),
    )


def check_map_freshness(
    spark: SparkSession, data_dir: str, map_path: str, stored_dir: str | None = None
) -> DataFrame:
    """Detect a stale published map by comparing its cheapest costs with current ones."""
    properties = outputs.STATE_MAP.only("state_usps", "cheapest_cost_per_mbps_usd")
    published_map = read_features(spark, map_path, properties)
    return site.map_freshness(
        published_map, LayerLoader(spark, data_dir, stored_dir).costs()
    )


def check_boundary_rings(spark: SparkSession, outlines_path: str) -> DataFrame:
    """Check GeoJSON or Parquet polygons for open rings, intersections and holes outside a shell."""
    boundaries = read_path(
        spark, outlines_path, schemas.BOUNDARIES.only("state_usps", "polygons")
    )
    return validate_outlines(boundaries)


def validate_outlines(boundaries: DataFrame) -> DataFrame:
    """Validate each ring in a table of state boundaries and warn about states with invalid rings.

    All columns except ``polygons`` are used as keys identifying the boundary in the result.
    """
    ring_results = materialize(
        check_rings(boundaries, boundaries.drop("polygons").columns)
    )
    if invalid_states := format_distinct_values(ring_results.filter("NOT passed")):
        log.warning("Invalid rings in %s", invalid_states)
    return ring_results


def check_subsidy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate subsidy join keys, since bad keys would double-count or drop funding amounts."""
    return quality.run_subsidy_key_checks(
        *read_projects(spark, data_dir),
        read_table(spark, data_dir, schemas.UNFUNDED_LOCATIONS),
        read_table(spark, data_dir, schemas.AVAILABILITY.only("location_id")),
    )


def state_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing and unexpected state codes for each input."""
    tables = (
        schemas.AVAILABILITY,
        schemas.TOP_PROVIDERS,
        schemas.PROJECTS,
        schemas.FUNDED_LOCATIONS,
        schemas.UNFUNDED_LOCATIONS,
        schemas.INSTITUTIONS,
    )
    state_figures = read_table(spark, data_dir, schemas.STATE_FIGURES)
    layers = {
        **{
            table.name: read_table(spark, data_dir, table.only("state_usps"))
            for table in tables
        },
        **{kind: figures.filter_by_kind(state_figures, kind) for kind in figures.KINDS},
    }
    return states.find_key_mismatches(layers, _expected_states(spark, data_dir))


def availability_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw filings, quarantine invalid rows and report data quality per source file.

    A single pass writes each row and its error flags to the ``verdict=accepted`` or
    ``verdict=quarantined`` partition of ``screened_availability.parquet``. Each partition can be
    read as a standalone table.
    """
    filings = read_table(spark, data_dir, schemas.AVAILABILITY)
    flagged_rows = coverage.flag_invalid_rows(
        filings, _expected_states(spark, data_dir)
    )
    verdict = F.when(coverage.is_invalid_row(), "quarantined").otherwise("accepted")
    labeled_rows = flagged_rows.select(
        *filings.columns, *coverage.ERROR_FLAGS, verdict.alias("verdict")
    )
    target_dir = resolve_output_dir(spark, output_dir)
    write_split_tables(
        labeled_rows,
        target_dir,
        "screened_availability",
        "verdict",
        ["accepted", "quarantined"],
    )
    with tasks_sized_for(spark, filings.count()):
        report = write_parquet(
            coverage.summarize_filing_quality(flagged_rows),
            target_dir,
            "availability_quarantine",
        )
    totals = report.agg(F.sum("quarantined_rows"), F.sum("total_rows")).first()
    log.info("%s of %s rows are in quarantine", *totals)
    return report
