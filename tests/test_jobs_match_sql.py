"""Compare every job that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from bandledger.jobs import (
    filings,
    filings_sql,
    findings,
    findings_sql,
    institutions,
    institutions_sql,
    locations,
    locations_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    reliability,
    reliability_sql,
    site,
    site_sql,
    speeds,
    speeds_sql,
    subsidy,
    subsidy_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    market.coverage_summary: market_sql.COVERAGE_SUMMARY,
    market.national_plans: market_sql.NATIONAL_PLANS,
    market.state_provider_plans: market_sql.STATE_PROVIDER_PLANS,
    market.cost_comparison: market_sql.COST_COMPARISON,
    market.state_income: market_sql.STATE_INCOME,
    filings.filing_changes: filings_sql.FILING_CHANGES,
    filings.offer_history: filings_sql.OFFER_HISTORY,
    filings.coverage_by_filing: filings_sql.COVERAGE_BY_FILING,
    filings.funded_buildout: filings_sql.FUNDED_BUILDOUT,
    filings.provider_filing_changes: filings_sql.PROVIDER_FILING_CHANGES,
    findings.technology_cost_ratio: findings_sql.TECHNOLOGY_COST_RATIO,
    findings.speed_threshold: findings_sql.SPEED_THRESHOLD,
    findings.premium_over_wired: findings_sql.PREMIUM_OVER_WIRED,
    findings.cheaper_alternatives: findings_sql.CHEAPER_ALTERNATIVES,
    findings.affordability: findings_sql.AFFORDABILITY,
    findings.metric_spread: findings_sql.METRIC_SPREAD,
    findings.compare_states: findings_sql.COMPARE_STATES,
    findings.subsidy_vs_satellite: findings_sql.SUBSIDY_VS_SATELLITE,
    findings.advertised_vs_measured: findings_sql.ADVERTISED_VS_MEASURED,
    findings.state_profile: findings_sql.STATE_PROFILE,
    locations.funded_location_offers: locations_sql.FUNDED_LOCATION_OFFERS,
    locations.location_service_status: locations_sql.LOCATION_SERVICE_STATUS,
    locations.coverage_rollup: locations_sql.COVERAGE_ROLLUP,
    locations.location_cheapest_offer: locations_sql.LOCATION_CHEAPEST_OFFER,
    locations.broadband_entry_price: locations_sql.BROADBAND_ENTRY_PRICE,
    locations.county_competition: locations_sql.COUNTY_COMPETITION,
    locations.sole_provider_exposure: locations_sql.SOLE_PROVIDER_EXPOSURE,
    locations.top_provider_audit: locations_sql.TOP_PROVIDER_AUDIT,
    locations.provider_families: locations_sql.PROVIDER_FAMILIES,
    locations.award_per_gap_location: locations_sql.AWARD_PER_GAP_LOCATION,
    locations.funded_already_served: locations_sql.FUNDED_ALREADY_SERVED,
    locations.unfunded_claims_check: locations_sql.UNFUNDED_CLAIMS_CHECK,
    locations.gap_location_outcomes: locations_sql.GAP_LOCATION_OUTCOMES,
    speeds.measured_speeds: speeds_sql.MEASURED_SPEEDS,
    speeds.speed_history: speeds_sql.SPEED_HISTORY,
    speeds.speed_trend: speeds_sql.SPEED_TREND,
    speeds.tile_slice_calendar: speeds_sql.TILE_SLICE_CALENDAR,
    speeds.tile_states: speeds_sql.TILE_STATES,
    speeds.weighted_speed_percentiles: speeds_sql.WEIGHTED_SPEED_PERCENTILES,
    speeds.same_tile_speed_change: speeds_sql.SAME_TILE_SPEED_CHANGE,
    speeds.speed_map_pyramid: speeds_sql.SPEED_MAP_PYRAMID,
    subsidy.subsidy_by_technology: subsidy_sql.SUBSIDY_BY_TECHNOLOGY,
    subsidy.project_allocation: subsidy_sql.PROJECT_ALLOCATION,
    subsidy.national_subsidy_mix: subsidy_sql.NATIONAL_SUBSIDY_MIX,
    subsidy.unattributed_exposure: subsidy_sql.UNATTRIBUTED_EXPOSURE,
    subsidy.cross_project_locations: subsidy_sql.CROSS_PROJECT_LOCATIONS,
    subsidy.project_overlap_groups: subsidy_sql.PROJECT_OVERLAP_GROUPS,
    subsidy.provisional_awards: subsidy_sql.PROVISIONAL_AWARDS,
    subsidy.award_comparison: subsidy_sql.AWARD_COMPARISON,
    subsidy.subsidy_reconciliation: subsidy_sql.SUBSIDY_RECONCILIATION,
    subsidy.agency_mix_comparison: subsidy_sql.AGENCY_MIX_COMPARISON,
    subsidy.source_agreement: subsidy_sql.SOURCE_AGREEMENT,
    subsidy.unfunded_by_state_reason: subsidy_sql.UNFUNDED_BY_STATE_REASON,
    subsidy.unfunded_national: subsidy_sql.UNFUNDED_NATIONAL,
    subsidy.unfunded_reason_groups: subsidy_sql.UNFUNDED_REASON_GROUPS,
    institutions.institution_points: institutions_sql.INSTITUTION_POINTS,
    institutions.institution_summary: institutions_sql.INSTITUTION_SUMMARY,
    institutions.institution_density: institutions_sql.INSTITUTION_DENSITY,
    institutions.institution_state_check: institutions_sql.INSTITUTION_STATE_CHECK,
    institutions.institution_nearest_tile: institutions_sql.INSTITUTION_NEAREST_TILE,
    reliability.probe_samples: reliability_sql.PROBE_SAMPLES,
    reliability.reliability_summary: reliability_sql.RELIABILITY_SUMMARY,
    reliability.link_hourly_profile: reliability_sql.LINK_HOURLY_PROFILE,
    reliability.outage_episodes: reliability_sql.OUTAGE_EPISODES,
    reliability.sample_slowdowns: reliability_sql.SAMPLE_SLOWDOWNS,
    reliability.personal_vs_market: reliability_sql.PERSONAL_VS_MARKET,
    site.state_map: site_sql.STATE_MAP,
    site.site_feeds: site_sql.SITE_FEEDS,
    quality.check_market_tables: quality_sql.CHECK_MARKET_TABLES,
    quality.check_price_inputs: quality_sql.CHECK_PRICE_INPUTS,
    quality.check_state_layers: quality_sql.CHECK_STATE_LAYERS,
    quality.check_price_basis: quality_sql.CHECK_PRICE_BASIS,
    quality.check_subsidy_keys: quality_sql.CHECK_SUBSIDY_KEYS,
    quality.state_key_gaps: quality_sql.STATE_KEY_GAPS,
    quality.availability_quarantine: quality_sql.AVAILABILITY_QUARANTINE,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql_on_realistic_data(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])


@parametrize_jobs
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, REFERENCE_SQL[job])
