"""Registry of the jobs exposed by the CLI."""

from bandledger.jobs import (
    downloads,
    filings,
    findings,
    institutions,
    locations,
    market,
    models,
    quality,
    rebuild,
    refresh,
    reliability,
    site,
    speeds,
    streams,
    subsidy,
)

JOBS = (
    rebuild.full_rebuild,
    rebuild.integrity_report,
    downloads.policy_layer_from_download,
    downloads.malformed_filing_records,
    market.coverage_summary,
    market.coverage_from_csv_tree,
    market.coverage_state_refresh,
    market.approx_coverage,
    market.national_plans,
    market.state_provider_plans,
    market.cost_comparison,
    market.state_income,
    market.income_from_series_files,
    filings.filing_changes,
    filings.offer_history,
    filings.add_filing,
    filings.coverage_by_filing,
    filings.funded_buildout,
    filings.provider_filing_changes,
    findings.technology_cost_ratio,
    findings.speed_threshold,
    findings.premium_over_wired,
    findings.cheaper_alternatives,
    findings.affordability,
    findings.metric_spread,
    findings.compare_states,
    findings.subsidy_vs_satellite,
    findings.advertised_vs_measured,
    findings.state_profile,
    locations.bucket_by_location,
    locations.funded_location_offers,
    locations.location_service_status,
    locations.coverage_rollup,
    locations.location_cheapest_offer,
    locations.broadband_entry_price,
    locations.county_competition,
    locations.sole_provider_exposure,
    locations.top_provider_audit,
    locations.provider_families,
    locations.award_per_gap_location,
    locations.funded_already_served,
    locations.unfunded_claims_check,
    locations.gap_location_outcomes,
    speeds.measured_speeds,
    speeds.speed_history,
    speeds.speed_trend,
    speeds.tile_slice_calendar,
    speeds.tile_states,
    speeds.weighted_speed_percentiles,
    speeds.approx_speed_percentiles,
    speeds.same_tile_speed_change,
    speeds.speed_map_pyramid,
    speeds.slow_zones,
    subsidy.subsidy_by_technology,
    subsidy.project_allocation,
    subsidy.national_subsidy_mix,
    subsidy.unattributed_exposure,
    subsidy.cross_project_locations,
    subsidy.project_overlap_groups,
    subsidy.verification_intake,
    subsidy.provisional_awards,
    subsidy.award_comparison,
    subsidy.subsidy_reconciliation,
    subsidy.awards_from_raw_folder,
    subsidy.agency_mix_comparison,
    subsidy.reconciliation_gap_causes,
    subsidy.source_agreement,
    subsidy.unfunded_by_state_reason,
    subsidy.unfunded_national,
    subsidy.unfunded_reason_groups,
    institutions.institution_points,
    institutions.institution_summary,
    institutions.institution_density,
    institutions.institution_clusters,
    institutions.institution_state_check,
    institutions.institution_nearest_tile,
    reliability.probe_samples,
    reliability.reliability_summary,
    reliability.link_hourly_profile,
    reliability.outage_episodes,
    reliability.sample_slowdowns,
    reliability.personal_vs_market,
    site.boundary_catalog,
    site.simplify_boundaries,
    site.state_map,
    site.state_map_collection,
    site.site_feeds,
    refresh.quarterly_site_refresh,
    refresh.tile_release_corrections,
    quality.check_boundary_rings,
    quality.check_market_tables,
    quality.check_price_inputs,
    quality.check_price_basis,
    quality.check_state_layers,
    quality.check_award_figures,
    quality.check_map_freshness,
    quality.check_subsidy_keys,
    quality.state_key_gaps,
    quality.availability_quarantine,
    models.tile_speed_forecast,
    models.project_cost_model,
    models.institution_type_model,
    models.served_claim_model,
    models.link_segments,
    streams.stream_append_samples,
    streams.stream_probe_ingest,
    streams.stream_reliability,
    streams.stored_profiles,
    streams.stream_daily_reliability,
    streams.stream_link_status,
    streams.stream_trouble_sessions,
    streams.stream_coverage,
    streams.stream_speed_history,
    streams.unused_versions,
)
