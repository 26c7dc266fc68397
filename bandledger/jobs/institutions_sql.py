"""DuckDB SQL for the expected results of the institution jobs."""

from bandledger.jobs.common_sql import (
    LATEST_TILES,
    point_in_state_query,
    round_half_even,
)

_USABLE = """
SELECT * FROM institutions
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND type_code IS NOT NULL
    AND NOT (latitude = 0 AND longitude = 0)"""

MAPPED_INSTITUTIONS = f"{_USABLE} AND state_usps NOT IN ('AS', 'GU')"

INSTITUTION_POINTS = f"""
SELECT institution_id, {round_half_even("m.latitude", 4)} AS latitude,
    {round_half_even("m.longitude", 4)} AS longitude, type_code, state_usps
FROM ({MAPPED_INSTITUTIONS}) m"""

INSTITUTION_SUMMARY = f"""
WITH usable AS ({_USABLE})
SELECT 'usable' AS measure, 'all' AS item, count(*) AS point_count FROM usable
UNION ALL SELECT 'rejected', 'all', count(*) - (SELECT count(*) FROM usable) FROM institutions
UNION ALL SELECT 'mapped', 'all', count(*) FROM ({MAPPED_INSTITUTIONS})
UNION ALL SELECT 'state', state_usps, count(*) FROM usable GROUP BY 2
UNION ALL SELECT 'excluded_territory', state_usps, count(*) FROM usable
    WHERE state_usps IN ('AS', 'GU') GROUP BY 2
UNION ALL SELECT 'type', CASE type_code
        WHEN 'S' THEN 'School' WHEN 'L' THEN 'Library' WHEN 'H' THEN 'Health clinic'
        WHEN 'F' THEN 'Public safety (fire/police)' WHEN 'P' THEN 'Public housing'
        WHEN 'G' THEN 'Government building' WHEN 'C' THEN 'Community support org'
        ELSE type_code END, count(*)
    FROM usable GROUP BY 2"""

INSTITUTION_DENSITY = f"""
SELECT *, (sum(point_count) OVER (PARTITION BY cell_x, cell_y))::BIGINT AS cell_total
FROM (
    SELECT floor(longitude * 4)::BIGINT AS cell_x, floor(latitude * 4)::BIGINT AS cell_y,
        type_code, count(*) AS point_count
    FROM ({MAPPED_INSTITUTIONS}) GROUP BY ALL)"""

_COORDINATE_CANDIDATES = """
SELECT institution_id, state_usps AS declared, unnest([1, 2, 3]) AS reading,
    unnest([longitude, latitude, -longitude]) AS x, unnest([latitude, longitude, latitude]) AS y
FROM usable"""

INSTITUTION_STATE_CHECK = f"""
WITH usable AS ({_USABLE}), readings AS ({_COORDINATE_CANDIDATES})
SELECT institution_id, declared AS state_usps, if(best = 1, declared, around) AS located_state,
    CASE best WHEN 1 THEN 'match' WHEN 2 THEN 'swapped' WHEN 3 THEN 'sign_flipped'
        ELSE if(around IS NULL, 'outside', 'other_state') END AS verdict
FROM (
    SELECT institution_id, declared, min(reading) FILTER (state_usps = declared) AS best,
        min(state_usps) FILTER (reading = 1) AS around
    FROM readings LEFT JOIN ({point_in_state_query("SELECT x, y FROM readings")}) USING (x, y)
    GROUP BY ALL)"""

INSTITUTION_NEAREST_TILE = f"""
WITH usable AS ({_USABLE}),
near AS (
    SELECT institution_id, quadkey, avg_d_kbps / 1000 AS down_mbps,
        sqrt((tile_x - longitude) * (tile_x - longitude)
            + (tile_y - latitude) * (tile_y - latitude)) AS distance_degrees
    FROM usable JOIN ({LATEST_TILES}) ON tile_x BETWEEN longitude - 0.06 AND longitude + 0.06
    WHERE network_type = 'fixed' AND avg_d_kbps IS NOT NULL AND distance_degrees <= 0.05
)
SELECT institution_id, quadkey, distance_degrees, down_mbps
FROM usable LEFT JOIN near USING (institution_id)
QUALIFY row_number() OVER (PARTITION BY institution_id ORDER BY distance_degrees, quadkey) = 1"""
