"""DuckDB SQL for the expected results of the location-level jobs."""

from bandledger.jobs.common_sql import TECHNOLOGY_LABEL_EXPR, safe_divide, union_all
from bandledger.jobs.market_sql import NATIONAL_PLANS, STATE_INCOME
from bandledger.jobs.subsidy_sql import PROVISIONAL_AWARDS

_OFFERS = f"""
SELECT *, {TECHNOLOGY_LABEL_EXPR} AS technology_label, technology NOT IN (60, 61) AS terrestrial,
    max_advertised_download_speed AS down, max_advertised_upload_speed AS up
FROM availability"""

LOCATION_SERVICE_STATUS = f"""
SELECT location_id, min(state_usps) AS state_usps, min(block_geoid) AS block_geoid,
    min(h3_res8_id) AS h3_res8_id, count(*) AS offers,
    count(DISTINCT provider_id) FILTER (terrestrial) AS terrestrial_providers,
    max(down) FILTER (terrestrial) AS best_terrestrial_down_mbps,
    bool_or(technology = 50) AS has_fiber,
    CASE WHEN bool_or(terrestrial AND down >= 100 AND up >= 20) THEN 'served'
        WHEN bool_or(terrestrial AND down >= 25 AND up >= 3) THEN 'underserved'
        ELSE 'unserved' END AS service_status
FROM ({_OFFERS}) GROUP BY location_id"""

_STATUS_COUNTS = """count(*) AS locations, count(*) FILTER (service_status = 'served') AS served,
    count(*) FILTER (service_status = 'underserved') AS underserved,
    count(*) FILTER (service_status = 'unserved') AS unserved"""

COVERAGE_ROLLUP = f"""
SELECT area_level, area_id, {_STATUS_COUNTS}, count(*) FILTER (has_fiber) AS with_fiber,
    served / locations AS served_share
FROM (
    SELECT *, unnest(['nation', 'state', 'county', 'tract', 'block', 'cell']) AS area_level,
        unnest(['all', state_usps, block_geoid[:5], block_geoid[:11], block_geoid, h3_res8_id])
            AS area_id
    FROM ({LOCATION_SERVICE_STATUS}))
WHERE area_id IS NOT NULL GROUP BY area_level, area_id"""

_PRICED_OFFERS = f"""
SELECT o.*, coalesce(own_price, n.monthly_price_usd) AS price
FROM ({_OFFERS}) o
LEFT JOIN (
    SELECT provider AS brand_name, technology AS technology_label,
        arg_min(monthly_price_usd, plan_id) AS own_price
    FROM price_plans WHERE sheet = 'provider' AND monthly_price_usd IS NOT NULL GROUP BY ALL
) USING (brand_name, technology_label)
LEFT JOIN ({NATIONAL_PLANS}) n USING (technology_label)
WHERE price IS NOT NULL"""

LOCATION_CHEAPEST_OFFER = f"""
SELECT location_id, technology, provider_id, price AS monthly_price_usd, down AS down_mbps,
    price / down AS cost_per_mbps_usd,
    min(price / down) FILTER (technology = 61) OVER (PARTITION BY location_id)
        / nullif(price / down, 0) AS leo_premium
FROM ({_PRICED_OFFERS}) WHERE down > 0
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY price / down, price, down DESC, technology, provider_id
) = 1"""

BROADBAND_ENTRY_PRICE = f"""
SELECT state_usps, access, count(*) AS locations,
    sum((pct > 2)::INTEGER)::BIGINT AS burdened_locations, median(price) AS median_entry_price_usd,
    median(pct) AS median_pct_of_monthly_income
FROM (
    SELECT *, {safe_divide("price", "median_household_income_usd / 12")} * 100 AS pct
    FROM (
        SELECT state_usps, min(price) AS price,
            if(bool_or(terrestrial), 'ground', 'satellite only') AS access
        FROM ({_PRICED_OFFERS}) WHERE down >= 100 AND up >= 20 AND state_usps IS NOT NULL
        GROUP BY state_usps, location_id)
    LEFT JOIN ({STATE_INCOME}) USING (state_usps))
GROUP BY ALL"""

COUNTY_COMPETITION = f"""
WITH places AS (
    SELECT min(block_geoid)[:5] AS county_id,
        coalesce(list(DISTINCT provider_id) FILTER (terrestrial AND down >= 100 AND up >= 20), [])
            AS choices,
        bool_or(NOT terrestrial AND down >= 100 AND up >= 20) AS satellite
    FROM ({_OFFERS}) GROUP BY location_id
), shares AS (
    SELECT county_id, count(*) / sum(count(*)) OVER (PARTITION BY county_id) AS share
    FROM (SELECT county_id, unnest(choices) AS provider_id FROM places)
    GROUP BY county_id, provider_id
)
SELECT county_id, count(*) AS locations, count(*) FILTER (len(choices) = 0) AS no_choice,
    count(*) FILTER (len(choices) = 1) AS one_choice,
    count(*) FILTER (len(choices) > 1) AS several_choices,
    count(*) FILTER (len(choices) = 0 AND satellite) AS satellite_only,
    (SELECT sum(share * share) FROM shares WHERE shares.county_id = places.county_id)
        AS concentration
FROM places WHERE county_id IS NOT NULL GROUP BY county_id"""

TOP_PROVIDER_AUDIT = f"""
WITH reach AS (
    SELECT state_usps, technology_label, brand_name, count(DISTINCT location_id) AS locations
    FROM ({_OFFERS})
    WHERE technology IN (10, 40, 50) AND state_usps IS NOT NULL AND brand_name IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT * FROM reach QUALIFY row_number() OVER (
        PARTITION BY state_usps, technology_label ORDER BY locations DESC, brand_name) = 1
), listed AS (
    SELECT state_usps, technology AS technology_label, provider AS brand_name FROM top_providers
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY state_usps, technology)
), sizes AS (
    SELECT state_usps, count(DISTINCT location_id) AS total FROM availability GROUP BY ALL
)
SELECT state_usps, technology_label, leaders.brand_name AS leading_brand,
    leaders.locations AS leading_locations, leaders.locations / total * 100 AS coverage_pct,
    named.brand_name AS listed_provider, coalesce(named.locations, 0) AS listed_locations,
    listed_locations = leading_locations AS list_agrees
FROM leaders JOIN sizes USING (state_usps)
LEFT JOIN (
    SELECT * FROM listed LEFT JOIN reach USING (state_usps, technology_label, brand_name)
) named USING (state_usps, technology_label)"""

PROVIDER_FAMILIES = """
WITH RECURSIVE ties AS (
    SELECT provider_id, 'frn ' || frn AS tie FROM availability
    UNION
    SELECT provider_id, 'brand ' || translate(trim(brand_name, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM availability WHERE trim(brand_name, ' ') <> ''
), links AS (
    SELECT DISTINCT a.provider_id, b.provider_id AS other FROM ties a JOIN ties b USING (tie)
), reach(provider_id, member) AS (
    SELECT provider_id, other FROM links
    UNION
    SELECT reach.provider_id, links.other FROM reach JOIN links ON reach.member = links.provider_id
), families AS (
    SELECT provider_id, min(member) AS family_id FROM reach GROUP BY ALL
)
SELECT provider_id, family_id, family_providers, family_brands, family_locations
FROM families JOIN (
    SELECT family_id, count(DISTINCT provider_id) AS family_providers,
        count(DISTINCT brand_name) AS family_brands, count(DISTINCT location_id) AS family_locations
    FROM availability JOIN families USING (provider_id) GROUP BY ALL
) USING (family_id)"""

AWARD_PER_GAP_LOCATION = f"""
SELECT *, {safe_divide("provisional_award_usd", "gap_locations")} AS usd_per_gap_location,
    {safe_divide("provisional_award_usd", "sum(provisional_award_usd) OVER ()")} AS share_of_awards,
    {safe_divide("gap_locations", "sum(gap_locations) OVER ()")} AS share_of_gaps
FROM (
    SELECT state_usps, provisional_award_usd, count(location_id) AS locations,
        count(*) FILTER (service_status <> 'served') AS gap_locations
    FROM ({PROVISIONAL_AWARDS}) LEFT JOIN ({LOCATION_SERVICE_STATUS}) USING (state_usps)
    GROUP BY ALL)"""

FUNDED_ALREADY_SERVED = f"""
SELECT p.state_usps, coalesce(s.service_status, 'not filed') AS service_status,
    count(*) AS locations_funded, sum(coalesce(bead_support, 0) / siblings) AS support_usd,
    count(*) / sum(count(*)) OVER (PARTITION BY p.state_usps) AS share_of_state_locations
FROM projects p
JOIN (SELECT *, count(*) OVER (PARTITION BY project_id) AS siblings FROM funded_locations)
    USING (project_id)
LEFT JOIN ({LOCATION_SERVICE_STATUS}) s USING (location_id)
GROUP BY 1, 2"""

UNFUNDED_CLAIMS_CHECK = f"""
SELECT u.state_usps, reason, {_STATUS_COUNTS},
    count(*) FILTER (service_status IS NULL) AS not_filed,
    CASE reason WHEN 5 THEN served WHEN 3 THEN not_filed END / locations AS confirmed_share
FROM (SELECT DISTINCT location_id, state_usps, reason FROM unfunded_locations) u
LEFT JOIN ({LOCATION_SERVICE_STATUS}) USING (location_id)
WHERE location_id IS NOT NULL GROUP BY u.state_usps, reason"""

GAP_LOCATION_OUTCOMES = f"""
SELECT location_id, state_usps, service_status,
    if(project_id IS NULL, if(reason IS NULL, 'overlooked', 'excluded'),
        if(reason IS NULL, 'funded', 'both')) AS outcome,
    project_id, reason
FROM (
    SELECT *,
        (SELECT min(project_id) FROM funded_locations f WHERE f.location_id = s.location_id)
            AS project_id,
        (SELECT min(reason) FROM unfunded_locations u WHERE u.location_id = s.location_id) AS reason
    FROM ({LOCATION_SERVICE_STATUS}) s WHERE service_status <> 'served')"""

SOLE_PROVIDER_EXPOSURE = f"""
WITH fast AS (FROM ({_OFFERS}) WHERE down >= 100 AND up >= 20),
choices AS (
    SELECT *, count(*) OVER (PARTITION BY location_id) = 1 AS sole,
        location_id IN (SELECT location_id FROM fast WHERE NOT terrestrial) AS by_satellite
    FROM (SELECT DISTINCT location_id, provider_id FROM fast WHERE terrestrial))
SELECT state_usps, provider_id, count(*) AS served_locations,
    count(*) FILTER (sole) AS sole_locations,
    count(*) FILTER (sole AND NOT by_satellite) AS stranded_locations,
    sole_locations / served_locations * 100 AS sole_pct
FROM choices JOIN ({LOCATION_SERVICE_STATUS}) USING (location_id)
WHERE state_usps IS NOT NULL GROUP BY state_usps, provider_id"""

FILED_SHARES = union_all(
    *(
        f"""SELECT '{table}' AS table_name, count(*) AS row_count,
            count(*) - count(location_id) AS rows_without_id,
            count(DISTINCT location_id) AS locations, count(unfiled) AS unfiled_rows,
            count(DISTINCT unfiled) AS unfiled_locations
        FROM (
            SELECT location_id,
                if(location_id IN (SELECT location_id FROM availability), NULL, location_id) unfiled
            FROM {table})"""
        for table in "availability earlier_availability funded_locations unfunded_locations".split()
    )
)

FUNDED_LOCATION_OFFERS = f"""
SELECT DISTINCT project_id, location_id, technology, coalesce(offers, 0) AS offers,
    coalesce(service_status, 'not filed') AS service_status, (
        SELECT max(max_advertised_download_speed) FROM availability a
        WHERE a.location_id = f.location_id AND a.technology = f.technology
    ) AS same_technology_down_mbps
FROM funded_locations f LEFT JOIN ({LOCATION_SERVICE_STATUS}) USING (location_id)
WHERE location_id IS NOT NULL"""
