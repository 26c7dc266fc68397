"""DuckDB SQL equivalents of the coverage and pricing jobs."""

from bandledger.jobs.common_sql import (
    FIGURE_VALUE,
    TECHNOLOGY_LABEL_EXPR,
    WIRED_LABELS,
    safe_divide,
    round_half_even,
)


def coverage_summary_query(filings: str) -> str:
    """Build the coverage summary query for a table or subquery of filings."""
    return f"""
SELECT state_usps, {TECHNOLOGY_LABEL_EXPR} AS technology_label, count(*) AS locations_served,
    count(DISTINCT brand_name) AS unique_providers,
    median(max_advertised_download_speed) AS median_max_down_mbps,
    median(max_advertised_upload_speed) AS median_max_up_mbps
FROM {filings} WHERE state_usps IS NOT NULL GROUP BY ALL"""


COVERAGE_SUMMARY = coverage_summary_query("availability")

NATIONAL_PLANS = """
SELECT CASE technology
        WHEN 'dsl' THEN 'DSL (Copper)' WHEN 'cable' THEN 'Cable' WHEN 'fiber' THEN 'Fiber'
        WHEN 'gso_satellite' THEN 'GSO Satellite' WHEN 'leo_satellite' THEN 'LEO Satellite'
        WHEN 'unlicensed_fixed_wireless' THEN 'Unlicensed Fixed Wireless'
        WHEN 'licensed_fixed_wireless' THEN 'Licensed Fixed Wireless' END AS technology_label,
    plan_id, provider, plan_name, monthly_price_usd, advertised_mbps_down
FROM price_plans
WHERE sheet = 'national' AND technology_label IS NOT NULL
    AND monthly_price_usd IS NOT NULL AND advertised_mbps_down IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY technology ORDER BY monthly_price_usd, plan_id) = 1"""

STATE_PROVIDER_PLANS = f"""
SELECT state_usps, technology AS technology_label, provider, plan_id, plan_name,
    monthly_price_usd, advertised_mbps_down
FROM top_providers JOIN price_plans USING (provider, technology)
WHERE sheet = 'provider' AND monthly_price_usd IS NOT NULL AND state_usps IS NOT NULL
    AND technology IN {WIRED_LABELS}
QUALIFY row_number() OVER (PARTITION BY state_usps, technology ORDER BY entry_id, plan_id) = 1"""

COST_COMPARISON = f"""
SELECT *,
    {round_half_even(safe_divide("monthly_price_usd", "advertised_mbps_down"), 3)}
        AS cost_per_advertised_mbps_usd,
    {round_half_even(safe_divide("monthly_price_usd", "median_max_down_mbps"), 3)} AS cost_per_median_mbps_usd
FROM (
    SELECT c.*,
        if(s.plan_id IS NULL, n.provider, s.provider) AS provider,
        if(s.plan_id IS NULL, n.plan_name, s.plan_name) AS plan_name,
        if(s.plan_id IS NULL, n.monthly_price_usd, s.monthly_price_usd) AS monthly_price_usd,
        if(s.plan_id IS NULL, n.advertised_mbps_down, s.advertised_mbps_down)
            AS advertised_mbps_down,
        CASE WHEN s.plan_id IS NOT NULL THEN 'state_provider'
            WHEN n.plan_id IS NOT NULL THEN 'national' END AS price_basis
    FROM ({COVERAGE_SUMMARY}) c
    LEFT JOIN ({STATE_PROVIDER_PLANS}) s USING (state_usps, technology_label)
    LEFT JOIN ({NATIONAL_PLANS}) n USING (technology_label))"""

STATE_INCOME = f"""
SELECT state_usps, try_cast(left(date_text, 4) AS INTEGER) AS income_year,
    {FIGURE_VALUE} AS median_household_income_usd, source_name AS series_id
FROM state_figures
WHERE kind = 'income' AND state_usps IS NOT NULL AND regexp_matches(date_text, '^[0-9]{{4}}')
    AND median_household_income_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_usps ORDER BY figure_id DESC) = 1"""
