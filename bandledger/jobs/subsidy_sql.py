"""DuckDB SQL equivalents of the subsidy jobs."""

from bandledger.jobs.common_sql import (
    FIGURE_VALUE,
    TECHNOLOGY_LABEL_EXPR,
    percent_change,
    safe_divide,
    round_half_even,
)

_TECHNOLOGY_SHARES = f"""
SELECT project_id, {TECHNOLOGY_LABEL_EXPR} AS label, count(*) AS locations,
    count(*) / sum(count(*)) OVER (PARTITION BY project_id) AS share,
    count(*) OVER (PARTITION BY project_id) AS labels
FROM funded_locations GROUP BY project_id, label"""

# Sum as decimals so that row order cannot affect half-cent rounding. Casts via VARCHAR are exact.
_SHARE_USD = (
    "(coalesce(bead_support, 0) * coalesce(share, 1))::VARCHAR::DECIMAL(38, 12)"
)
_DOLLARS = f"sum({_SHARE_USD})::VARCHAR::DOUBLE"

SUBSIDY_BY_TECHNOLOGY = f"""
SELECT *, {round_half_even(safe_divide("bead_support_usd", "locations_funded"), 2)} AS usd_per_funded_location
FROM (
    SELECT state_usps, coalesce(label, 'Unknown (no location data)') AS technology_label,
        count(DISTINCT project_id) AS project_count,
        coalesce(sum(locations), 0)::BIGINT AS locations_funded,
        {round_half_even(_DOLLARS, 2)} AS bead_support_usd
    FROM projects LEFT JOIN ({_TECHNOLOGY_SHARES}) USING (project_id)
    GROUP BY ALL)"""

PROJECT_ALLOCATION = f"""
SELECT project_id, coalesce(label, 'Unknown (no location data)') AS technology_label, state_usps,
    coalesce(locations, 0) AS locations, coalesce(share, 1) AS location_share,
    amount * coalesce(share, 1) AS allocated_usd, coalesce(labels > 1, false) AS is_mixed
FROM (
    SELECT project_id, min(state_usps) AS state_usps, sum(bead_support) AS amount
    FROM projects GROUP BY ALL)
LEFT JOIN ({_TECHNOLOGY_SHARES}) USING (project_id)"""

NATIONAL_SUBSIDY_MIX = f"""
SELECT *,
    {safe_divide("locations_funded", "sum(locations_funded) OVER ()")} * 100 AS pct_of_locations,
    {safe_divide("bead_support_usd", "sum(bead_support_usd) OVER ()")} * 100 AS pct_of_dollars,
    {safe_divide("bead_support_usd", "locations_funded")} AS usd_per_location
FROM (
    SELECT technology_label, sum(locations_funded)::BIGINT AS locations_funded,
        sum(bead_support_usd) AS bead_support_usd
    FROM ({SUBSIDY_BY_TECHNOLOGY}) GROUP BY ALL)"""

UNATTRIBUTED_EXPOSURE = f"""
SELECT *, {safe_divide("unattributed_usd", "support_usd")} * 100 AS unattributed_pct
FROM (
    SELECT coalesce(project_type, '(blank)') AS project_type, count(*) AS project_rows,
        coalesce(sum(bead_support), 0) AS support_usd, count(*) FILTER (bare) AS unattributed_rows,
        coalesce(sum(bead_support) FILTER (bare), 0) AS unattributed_usd
    FROM (
        SELECT *, project_id NOT IN (SELECT project_id FROM funded_locations) AS bare FROM projects)
    GROUP BY 1)"""

CROSS_PROJECT_LOCATIONS = """
SELECT location_id, count(DISTINCT project_id) AS project_count, count(*) AS row_count,
    min(project_id) AS first_project_id, max(project_id) AS last_project_id
FROM funded_locations WHERE location_id IS NOT NULL
GROUP BY location_id HAVING project_count > 1"""

PROJECT_OVERLAP_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.project_id, b.project_id AS other, location_id
    FROM funded_locations a JOIN funded_locations b USING (location_id)
    WHERE a.project_id <> b.project_id
), reach(project_id, member) AS (
    SELECT project_id, project_id FROM links
    UNION
    SELECT reach.project_id, links.other FROM reach JOIN links ON reach.member = links.project_id
), amounts AS (
    SELECT project_id AS member, sum(bead_support) AS amount FROM projects GROUP BY ALL
)
SELECT project_id, shared_locations, min(member) AS group_id, count(*) AS group_size,
    coalesce(sum(amount), 0) AS group_support_usd
FROM (SELECT project_id, count(DISTINCT location_id) AS shared_locations FROM links GROUP BY ALL)
JOIN reach USING (project_id) LEFT JOIN amounts USING (member)
GROUP BY ALL"""

VERIFICATION_INTAKE = f"""
SELECT state_usps, source_name, {FIGURE_VALUE} AS amount_usd, date_text AS updated_date,
    count(*) OVER state AS entries, count(DISTINCT {FIGURE_VALUE}) OVER state > 1 AS has_conflict
FROM state_figures
WHERE kind = 'verification' AND state_usps IS NOT NULL AND value_text IS DISTINCT FROM '?'
WINDOW state AS (PARTITION BY state_usps)
QUALIFY figure_id = min(figure_id) OVER state"""


def _first_amounts_query(kind: str) -> str:
    return f"""SELECT state_usps, {FIGURE_VALUE} AS amount FROM state_figures
        WHERE kind = '{kind}' AND state_usps IS NOT NULL
        QUALIFY figure_id = min(figure_id) OVER (PARTITION BY state_usps)"""


_STATE_TOTALS = f"""
SELECT state_usps, fsum(bead_support_usd) AS amount FROM ({SUBSIDY_BY_TECHNOLOGY}) GROUP BY ALL"""

_BEST_AMOUNT = """CASE WHEN v.state_usps IS NOT NULL THEN v.amount_usd
    WHEN t.state_usps IS NOT NULL THEN t.amount ELSE l.amount END"""

PROVISIONAL_AWARDS = f"""
SELECT a.state_usps, {round_half_even(_BEST_AMOUNT, 2)} AS provisional_award_usd,
    CASE WHEN v.state_usps IS NOT NULL THEN 'ntia_pdf'
        WHEN t.state_usps IS NOT NULL THEN 'granular_fallback'
        WHEN l.state_usps IS NOT NULL THEN 'legacy_unverified' END AS award_source,
    v.updated_date
FROM ({_first_amounts_query("allocation")}) a
LEFT JOIN ({VERIFICATION_INTAKE}) v ON v.state_usps = a.state_usps
LEFT JOIN ({_STATE_TOTALS}) t ON t.state_usps = a.state_usps
LEFT JOIN ({_first_amounts_query("legacy")}) l ON l.state_usps = a.state_usps"""

BENCHMARK_PRICE = """(SELECT min(monthly_price_usd) FROM price_plans
    WHERE sheet = 'national' AND technology = 'leo_satellite' AND provider = 'Orbelune')"""

AWARD_COMPARISON = f"""
SELECT * EXCLUDE (benchmark),
    {round_half_even(safe_divide("usd_per_gso_location", "benchmark"), 1)} AS months_of_leo_service
FROM (
    SELECT state_usps, amount AS original_allocation_usd, provisional_award_usd, award_source,
        {round_half_even(percent_change("provisional_award_usd", "amount"), 1)} AS pct_change_vs_original,
        offers AS gso_satellite_locations,
        {round_half_even(safe_divide("provisional_award_usd", "offers"), 2)} AS usd_per_gso_location,
        {BENCHMARK_PRICE} AS benchmark
    FROM ({PROVISIONAL_AWARDS})
    JOIN ({_first_amounts_query("allocation")}) USING (state_usps)
    LEFT JOIN (
        SELECT state_usps, count(*) AS offers FROM availability WHERE technology = 60 GROUP BY ALL
    ) USING (state_usps))"""

SUBSIDY_RECONCILIATION = f"""
SELECT *, coalesce(abs(pct_diff) >= 15, granular_project_total_usd <> 0) AS flagged,
    if(pct_diff IS NULL, NULL, rank() OVER (ORDER BY abs(pct_diff) DESC NULLS LAST))::INTEGER
        AS gap_rank
FROM (
    SELECT state_usps, amount AS granular_project_total_usd,
        provisional_award_usd AS site_state_total_usd,
        {round_half_even(percent_change("amount", "provisional_award_usd"), 1)} AS pct_diff
    FROM ({_STATE_TOTALS}) JOIN ({PROVISIONAL_AWARDS}) USING (state_usps)
    WHERE provisional_award_usd IS NOT NULL)"""

SOURCE_AGREEMENT = f"""
WITH gaps AS (
    SELECT candidate_source, state_usps, abs({percent_change("amount", "provisional_award_usd")}) AS gap
    FROM (
        SELECT 'granular_fallback' AS candidate_source, * FROM ({_STATE_TOTALS})
        UNION ALL SELECT 'legacy_unverified', * FROM ({_first_amounts_query("legacy")}))
    JOIN ({PROVISIONAL_AWARDS}) USING (state_usps)
    WHERE award_source = 'ntia_pdf' AND gap IS NOT NULL
)
SELECT candidate_source, count(gap) AS states_compared,
    count(*) FILTER (gap <= 2) AS states_within, max(gap) AS max_gap_pct,
    first(state_usps ORDER BY gap DESC, state_usps) AS worst_state
FROM (VALUES ('granular_fallback'), ('legacy_unverified')) sources(candidate_source)
LEFT JOIN gaps USING (candidate_source) GROUP BY ALL"""

_REASON_LABEL = """CASE reason
    WHEN 1 THEN 'no connection warranted' WHEN 2 THEN 'no service needed'
    WHEN 3 THEN 'removed from the location register' WHEN 4 THEN 'served by another program'
    WHEN 5 THEN 'served privately' WHEN 6 THEN 'connectable on request'
    WHEN 7 THEN 'unaffordable to serve' ELSE 'Unrecognized code' END"""

_PCT_OF_UNFUNDED = "count(location_id) / sum(count(*)) OVER () * 100"

UNFUNDED_BY_STATE_REASON = f"""
SELECT state_usps, reason, {_REASON_LABEL} AS reason_label, count(location_id) AS location_count,
    {round_half_even("sum(classification)::DOUBLE / count(classification)", 3)} AS underserved_share
FROM unfunded_locations GROUP BY state_usps, reason"""

UNFUNDED_NATIONAL = f"""
SELECT * REPLACE ({round_half_even("pct_of_total", 1)} AS pct_of_total)
FROM (
    SELECT reason, {_REASON_LABEL} AS reason_label, count(location_id) AS location_count,
        {_PCT_OF_UNFUNDED} AS pct_of_total
    FROM unfunded_locations GROUP BY reason)"""

UNFUNDED_REASON_GROUPS = f"""
SELECT CASE WHEN reason IN (4, 5) THEN 'already served' WHEN reason = 3 THEN 'not a real location'
        WHEN reason = 7 THEN 'unaffordable' ELSE 'other' END AS reason_group,
    count(location_id) AS location_count, {_PCT_OF_UNFUNDED} AS pct_of_total,
    count(DISTINCT state_usps) AS state_count
FROM unfunded_locations GROUP BY reason_group"""

AGENCY_MIX_COMPARISON = f"""
WITH stated AS (
    SELECT state_usps, unnest(['fiber', 'cable', 'wireless', 'leo', 'other']) AS technology_group,
        unnest([fiber_locations, cable_locations, wireless_locations, leo_locations,
            other_locations]) AS agency_locations
    FROM agency_overviews
    WHERE overview_id IN (SELECT max(overview_id) FROM agency_overviews GROUP BY state_usps)),
counted AS (
    SELECT p.state_usps, count(DISTINCT location_id) AS n,
        CASE WHEN technology = 50 THEN 'fiber' WHEN technology = 40 THEN 'cable'
            WHEN technology IN (70, 71, 72) THEN 'wireless' WHEN technology = 61 THEN 'leo'
            ELSE 'other' END AS technology_group
    FROM funded_locations JOIN projects p USING (project_id) GROUP BY ALL),
mix AS (
    SELECT state_usps, technology_group, coalesce(n, 0) AS project_locations, agency_locations,
        project_locations - agency_locations AS excess_locations
    FROM stated LEFT JOIN counted USING (state_usps, technology_group))
SELECT *, {safe_divide("project_locations", "sum(project_locations) OVER state")} AS project_share,
    {safe_divide("agency_locations", "sum(agency_locations) OVER state")} AS agency_share,
    coalesce(max(excess_locations) FILTER (technology_group = 'fiber') OVER state > 0
        AND max(excess_locations) FILTER (technology_group = 'leo') OVER state > 0
        AND max(excess_locations) FILTER (technology_group = 'wireless') OVER state < 0, false)
        AS shifted_mix
FROM mix WINDOW state AS (PARTITION BY state_usps)"""
