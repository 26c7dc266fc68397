"""DuckDB SQL for the expected results of the findings jobs."""

from bandledger.jobs.common_sql import safe_divide
from bandledger.jobs.market_sql import COST_COMPARISON, COVERAGE_SUMMARY, STATE_INCOME
from bandledger.jobs.speeds_sql import MEASURED_SPEEDS
from bandledger.jobs.subsidy_sql import AWARD_COMPARISON, SUBSIDY_BY_TECHNOLOGY

_WITH_COSTS = f"""
WITH costs AS (SELECT *, cost_per_median_mbps_usd AS cost FROM ({COST_COMPARISON})),
leo AS (
    SELECT state_usps, cost AS leo_cost_usd, locations_served AS leo_locations,
        monthly_price_usd AS leo_price
    FROM costs WHERE technology_label = 'LEO Satellite'
)"""

TECHNOLOGY_COST_RATIO = f"""{_WITH_COSTS},
ratios AS (
    SELECT state_usps, cost AS wireless_cost_usd, leo_cost_usd,
        {safe_divide("cost", "leo_cost_usd")} AS cost_ratio, leo_cost_usd < cost AS leo_cheaper
    FROM costs JOIN leo USING (state_usps)
    WHERE technology_label = 'Licensed Fixed Wireless' AND leo_cheaper IS NOT NULL
)
SELECT *, (SELECT count(*) FROM ratios WHERE leo_cheaper) AS states_won,
    (SELECT min(state_usps) FROM ratios WHERE cost_ratio = (SELECT min(cost_ratio) FROM ratios))
        AS lowest_ratio_state,
    (SELECT min(state_usps) FROM ratios WHERE cost_ratio = (SELECT max(cost_ratio) FROM ratios))
        AS highest_ratio_state
FROM ratios"""

SPEED_THRESHOLD = f"""
SELECT technology_label, count(*) AS states_present, count(*) FILTER (meets) AS states_meeting,
    states_meeting / states_present AS meeting_share,
    coalesce(string_agg(state_usps, ',' ORDER BY state_usps) FILTER (meets), '') AS meeting_states
FROM (
    SELECT *, median_max_down_mbps >= 100 AND median_max_up_mbps >= 20 AS meets
    FROM ({COVERAGE_SUMMARY}))
GROUP BY technology_label"""

PREMIUM_OVER_WIRED = f"""{_WITH_COSTS}
SELECT *, min(premium) OVER () AS min_premium, median(premium) OVER () AS median_premium,
    max(premium) OVER () AS max_premium
FROM (
    SELECT state_usps, leo_cost_usd, technology_label AS wired_technology, cost AS wired_cost_usd,
        {safe_divide("leo_cost_usd", "cost")} AS premium
    FROM costs JOIN leo USING (state_usps)
    WHERE technology_label IN ('Fiber', 'Cable') AND cost IS NOT NULL AND leo_cost_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_usps ORDER BY cost, technology_label) = 1)"""

CHEAPER_ALTERNATIVES = f"""{_WITH_COSTS}
SELECT state_usps, technology_label, cost AS cost_usd, leo_cost_usd, locations_served,
    locations_served / leo_locations AS reach_vs_leo,
    technology_label IN ('Fiber', 'Cable') AS is_fiber_or_cable
FROM costs JOIN leo USING (state_usps) WHERE cost < leo_cost_usd"""

AFFORDABILITY = f"""
SELECT state_usps, plan_id, technology, provider, monthly_price_usd, income_year,
    median_household_income_usd,
    {safe_divide("monthly_price_usd", "median_household_income_usd / 12")} * 100
        AS pct_of_monthly_income
FROM ({STATE_INCOME}) JOIN price_plans ON sheet = 'national' AND monthly_price_usd IS NOT NULL"""

METRIC_SPREAD = f"""{_WITH_COSTS},
awards AS ({AWARD_COMPARISON})
SELECT metric, count(*) AS state_count, min(value) AS min_value, median(value) AS median_value,
    max(value) AS max_value, first(state_usps ORDER BY value, state_usps) AS min_state,
    first(state_usps ORDER BY value DESC, state_usps) AS max_state,
    if(min_value > 0, max_value / min_value, NULL) AS max_to_min
FROM (
    SELECT technology_label AS metric, state_usps, cost AS value FROM costs
    UNION ALL SELECT 'pct_change_vs_original', state_usps, pct_change_vs_original FROM awards
    UNION ALL SELECT 'usd_per_gso_location', state_usps, usd_per_gso_location FROM awards)
WHERE value IS NOT NULL GROUP BY metric"""

COMPARE_STATES = f"""{_WITH_COSTS}
SELECT state_a, state_b, label AS technology_label,
    a.monthly_price_usd AS price_a, b.monthly_price_usd AS price_b,
    a.median_max_down_mbps AS down_mbps_a, b.median_max_down_mbps AS down_mbps_b,
    a.cost AS cost_a, b.cost AS cost_b,
    CASE WHEN a.cost < b.cost THEN state_a WHEN b.cost < a.cost THEN state_b END AS cheaper_state
FROM (
    SELECT DISTINCT least(x.state_usps, y.state_usps) AS state_a,
        greatest(x.state_usps, y.state_usps) AS state_b, x.technology_label AS label
    FROM costs x JOIN costs y ON x.state_usps <> y.state_usps)
LEFT JOIN costs a ON a.state_usps = state_a AND a.technology_label = label
LEFT JOIN costs b ON b.state_usps = state_b AND b.technology_label = label"""

SUBSIDY_VS_SATELLITE = f"""{_WITH_COSTS}
SELECT state_usps, technology_label, locations_funded, usd_per_funded_location,
    cost AS market_cost_usd, leo_cost_usd, leo_cost_usd < cost AS leo_is_cheaper,
    {safe_divide("usd_per_funded_location", "leo_price")} AS months_of_leo_service
FROM ({SUBSIDY_BY_TECHNOLOGY})
LEFT JOIN costs USING (state_usps, technology_label) LEFT JOIN leo USING (state_usps)
WHERE technology_label NOT IN ('GSO Satellite', 'LEO Satellite', 'Unknown (no location data)')"""

ADVERTISED_VS_MEASURED = f"""
SELECT state_usps, technology_label, median_max_down_mbps AS advertised_down_mbps,
    median_max_up_mbps AS advertised_up_mbps, median_down_mbps AS measured_down_mbps,
    median_up_mbps AS measured_up_mbps,
    {safe_divide("median_down_mbps", "median_max_down_mbps")} AS down_ratio,
    {safe_divide("median_up_mbps", "median_max_up_mbps")} AS up_ratio
FROM ({COVERAGE_SUMMARY}) JOIN ({MEASURED_SPEEDS}) USING (state_usps)
WHERE network_type = 'fixed'"""

STATE_PROFILE = f"""{_WITH_COSTS}
SELECT state_usps, leo_price AS leo_price_usd, {safe_divide("leo_cost_usd", "wired")} AS leo_premium,
    cheapest_technology, cheapest_cost_per_mbps_usd, fixed_down_mbps, mobile_down_mbps,
    provisional_award_usd, pct_change_vs_original, funded AS locations_funded,
    {safe_divide("by_satellite", "funded")} * 100 AS pct_funded_by_satellite,
    median_household_income_usd,
    {safe_divide("leo_price", "median_household_income_usd / 12")} * 100 AS leo_pct_of_monthly_income
FROM (
    SELECT state_usps, min(cost) FILTER (technology_label IN ('Fiber', 'Cable')) AS wired,
        first(technology_label ORDER BY cost, locations_served DESC, technology_label)
            FILTER (cost IS NOT NULL) AS cheapest_technology,
        min(cost) AS cheapest_cost_per_mbps_usd
    FROM costs GROUP BY ALL)
LEFT JOIN leo USING (state_usps)
LEFT JOIN (
    SELECT state_usps, max(median_down_mbps) FILTER (network_type = 'fixed') AS fixed_down_mbps,
        max(median_down_mbps) FILTER (network_type = 'mobile') AS mobile_down_mbps
    FROM ({MEASURED_SPEEDS}) GROUP BY ALL
) USING (state_usps)
LEFT JOIN (
    SELECT state_usps, sum(locations_funded)::BIGINT AS funded,
        sum(if(technology_label LIKE '% Satellite', locations_funded, 0)) AS by_satellite
    FROM ({SUBSIDY_BY_TECHNOLOGY}) GROUP BY ALL
) USING (state_usps)
LEFT JOIN ({AWARD_COMPARISON}) USING (state_usps)
LEFT JOIN ({STATE_INCOME}) USING (state_usps)"""
