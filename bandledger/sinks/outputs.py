"""Schemas of the published tables. Downstream consumers can rely on these columns and their order."""

from pyspark.sql.types import BooleanType

from bandledger.plans.reliability import PROFILE_MEASURES
from bandledger.sources.schemas import DOUBLE, INT, LONG, TEXT, Table

BOOLEAN = BooleanType()

COVERAGE_SUMMARY = Table(
    "coverage_summary",
    {
        "state_usps": TEXT,
        "technology_label": TEXT,
        "locations_served": LONG,
        "unique_providers": LONG,
        "median_max_down_mbps": DOUBLE,
        "median_max_up_mbps": DOUBLE,
    },
)

COST_COMPARISON = Table(
    "cost_comparison",
    {
        **COVERAGE_SUMMARY.columns,
        "provider": TEXT,
        "plan_name": TEXT,
        "monthly_price_usd": DOUBLE,
        "advertised_mbps_down": DOUBLE,
        "price_basis": TEXT,
        "cost_per_advertised_mbps_usd": DOUBLE,
        "cost_per_median_mbps_usd": DOUBLE,
    },
)

MEASURED_SPEEDS = Table(
    "measured_speeds",
    {
        "state_usps": TEXT,
        "network_type": TEXT,
        "data_year": INT,
        "data_quarter": INT,
        "tiles": LONG,
        "total_tests": LONG,
        "median_down_mbps": DOUBLE,
        "median_up_mbps": DOUBLE,
        "median_latency_ms": DOUBLE,
    },
)

SPEED_HISTORY = Table(
    "speed_history",
    {
        **MEASURED_SPEEDS.columns,
        "prev_median_down_mbps": DOUBLE,
        "down_mbps_qoq_change_pct": DOUBLE,
    },
)

STATE_INCOME = Table(
    "state_income",
    {
        "state_usps": TEXT,
        "income_year": INT,
        "median_household_income_usd": DOUBLE,
        "series_id": TEXT,
    },
)

SUBSIDY_BY_TECHNOLOGY = Table(
    "subsidy_by_technology",
    {
        "state_usps": TEXT,
        "technology_label": TEXT,
        "project_count": LONG,
        "locations_funded": LONG,
        "bead_support_usd": DOUBLE,
        "usd_per_funded_location": DOUBLE,
    },
)

PROVISIONAL_AWARDS = Table(
    "provisional_awards",
    {
        "state_usps": TEXT,
        "provisional_award_usd": DOUBLE,
        "award_source": TEXT,
        "updated_date": TEXT,
    },
)

AWARD_COMPARISON = Table(
    "award_comparison",
    {
        "state_usps": TEXT,
        "original_allocation_usd": DOUBLE,
        "provisional_award_usd": DOUBLE,
        "award_source": TEXT,
        "pct_change_vs_original": DOUBLE,
        "gso_satellite_locations": LONG,
        "usd_per_gso_location": DOUBLE,
        "months_of_leo_service": DOUBLE,
    },
)

SUBSIDY_RECONCILIATION = Table(
    "subsidy_reconciliation",
    {
        "state_usps": TEXT,
        "granular_project_total_usd": DOUBLE,
        "site_state_total_usd": DOUBLE,
        "pct_diff": DOUBLE,
        "flagged": BOOLEAN,
        "gap_rank": INT,
    },
)

UNFUNDED_BY_STATE_REASON = Table(
    "unfunded_by_state_reason",
    {
        "state_usps": TEXT,
        "reason": INT,
        "reason_label": TEXT,
        "location_count": LONG,
        "underserved_share": DOUBLE,
    },
)

UNFUNDED_NATIONAL = Table(
    "unfunded_national",
    {
        "reason": INT,
        "reason_label": TEXT,
        "location_count": LONG,
        "pct_of_total": DOUBLE,
    },
)

INSTITUTION_POINTS = Table(
    "institution_points",
    {"latitude": DOUBLE, "longitude": DOUBLE, "type_code": TEXT, "state_usps": TEXT},
)

STATE_MAP = Table(
    "state_map",
    {
        "state_usps": TEXT,
        "state_name": TEXT,
        "cheapest_technology": TEXT,
        "cheapest_cost_per_mbps_usd": DOUBLE,
        "leo_cost_per_mbps_usd": DOUBLE,
        "leo_locations_served": LONG,
        "award_usd": DOUBLE,
        "award_usd_per_gso_location": DOUBLE,
        "has_data": BOOLEAN,
    },
)

RELIABILITY_SUMMARY = Table(
    "reliability_summary",
    {
        "link_label": TEXT,
        **dict.fromkeys(PROFILE_MEASURES, DOUBLE),
        "sample_count": LONG,
        "first_sample_ts": DOUBLE,
        "last_sample_ts": DOUBLE,
    },
)

OFFER_HISTORY = Table(
    "offer_history",
    {
        "location_id": LONG,
        "provider_id": LONG,
        "technology": INT,
        "first_period": TEXT,
        "last_period": TEXT,
        "down_mbps": DOUBLE,
        "up_mbps": DOUBLE,
        "ended_by": TEXT,
    },
)

INTEGRITY_REPORT = Table(
    "integrity_report",
    {
        "suite": TEXT,
        "check_name": TEXT,
        "rows_checked": LONG,
        "violations": LONG,
        "passed": BOOLEAN,
    },
)

MANIFEST = Table(
    "manifest", {"output_name": TEXT, "row_count": LONG, "state_count": LONG}
)
