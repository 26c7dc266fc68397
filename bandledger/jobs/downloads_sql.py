"""DuckDB reference queries for the raw download jobs, run against the downloaded tables."""

from bandledger.jobs.institutions_sql import INSTITUTION_POINTS
from bandledger.jobs.subsidy_sql import SUBSIDY_BY_TECHNOLOGY, UNFUNDED_BY_STATE_REASON

POLICY_LAYERS = f"""
SELECT 'subsidy' AS layer, state_usps, technology_label AS item, locations_funded AS locations,
    bead_support_usd, NULL::DOUBLE AS underserved_share
FROM ({SUBSIDY_BY_TECHNOLOGY})
UNION ALL SELECT 'unfunded', state_usps, reason::VARCHAR, location_count, NULL, underserved_share
FROM ({UNFUNDED_BY_STATE_REASON})
UNION ALL SELECT 'institutions', state_usps, type_code, count(*), NULL, NULL
FROM ({INSTITUTION_POINTS}) GROUP BY state_usps, type_code"""
