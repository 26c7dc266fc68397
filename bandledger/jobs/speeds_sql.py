"""DuckDB reference queries for the measured-speed jobs."""

from bandledger.jobs.common_sql import (
    IS_STATE,
    percent_change,
    point_in_state_query,
    round_half_even,
)

_TAGGED_TILES = f"""
SELECT speed_tiles.*, state_usps FROM speed_tiles
JOIN ({point_in_state_query("SELECT tile_x AS x, tile_y AS y FROM speed_tiles")})
    ON tile_x = x AND tile_y = y"""

LOCATED_TILES = f"SELECT * FROM ({_TAGGED_TILES}) WHERE {IS_STATE}"

TILE_STATES = f"""
SELECT quadkey, network_type, data_year, data_quarter, state_usps,
    avg_d_kbps / 1000 AS down_mbps, avg_u_kbps / 1000 AS up_mbps, tests
FROM ({_TAGGED_TILES})"""

_QUARTERS = f"""
SELECT state_usps, network_type, data_year, data_quarter, count(*) AS tiles,
    sum(tests)::BIGINT AS total_tests, median(avg_d_kbps::DOUBLE) / 1000 AS median_down_mbps,
    median(avg_u_kbps::DOUBLE) / 1000 AS median_up_mbps,
    median(avg_lat_ms::DOUBLE) AS median_latency_ms
FROM ({LOCATED_TILES}) GROUP BY ALL"""

MEASURED_SPEEDS = f"""
SELECT * FROM ({_QUARTERS}) q
WHERE data_year * 10 + data_quarter = (
    SELECT max(t.data_year * 10 + t.data_quarter) FROM speed_tiles t
    WHERE t.network_type = q.network_type
        AND t.data_year * 10 + t.data_quarter BETWEEN 20254 AND 20271)"""

SPEED_HISTORY = f"""
SELECT *,
    {round_half_even(percent_change("median_down_mbps", "prev_median_down_mbps"), 1)} AS down_mbps_qoq_change_pct
FROM (
    SELECT *, lag(median_down_mbps) OVER (
        PARTITION BY state_usps, network_type ORDER BY data_year, data_quarter
    ) AS prev_median_down_mbps
    FROM ({_QUARTERS}))"""

SPEED_TREND = f"""
SELECT *, (rank() OVER (ORDER BY pct))::INTEGER AS change_rank
FROM (
    SELECT *, {round_half_even(percent_change("q2", "q1"), 1)} AS pct12, {round_half_even(percent_change("q3", "q2"), 1)} AS pct
    FROM (
        SELECT state_usps, network_type, max(median_down_mbps) FILTER (data_quarter = 1) AS q1,
            max(median_down_mbps) FILTER (data_quarter = 2) AS q2,
            max(median_down_mbps) FILTER (data_quarter = 3) AS q3
        FROM ({_QUARTERS}) WHERE data_year = 2026 GROUP BY ALL))
WHERE pct12 IS NOT NULL AND pct IS NOT NULL"""


def refreshed_trend_query(as_of: str) -> str:
    """Build the reference query for the quarterly refresh as of the given date."""
    current_quarter_expr = f"(year(DATE '{as_of}') * 4 + quarter(DATE '{as_of}'))"
    return f"""(
WITH history AS MATERIALIZED (SELECT *, data_year * 4 + data_quarter AS n FROM ({_QUARTERS})),
newest AS (
    SELECT network_type, max(data_year * 4 + data_quarter) AS n FROM speed_tiles
    WHERE data_year * 4 + data_quarter BETWEEN {current_quarter_expr} - 5 AND {current_quarter_expr} - 1 GROUP BY ALL)
SELECT state_usps, network_type, data_year, data_quarter, total_tests, q1, q2,
    median_down_mbps AS q3, {round_half_even(percent_change("q2", "q1"), 1)} AS pct12,
    {round_half_even(percent_change("q3", "q2"), 1)} AS pct, pct12 + pct IS NOT NULL AS in_trend_feed
FROM history JOIN newest USING (network_type, n)
LEFT JOIN (SELECT state_usps, network_type, n + 2 AS n, median_down_mbps AS q1 FROM history)
    USING (state_usps, network_type, n)
LEFT JOIN (SELECT state_usps, network_type, n + 1 AS n, median_down_mbps AS q2 FROM history)
    USING (state_usps, network_type, n))"""


TILE_SLICE_CALENDAR = """
SELECT *, tiles > 0 AND quarter_start = max(quarter_start) FILTER (tiles > 0)
    OVER (PARTITION BY network_type) AS is_latest
FROM (
    SELECT network_type, data_year, data_quarter, data_year || '-Q' || data_quarter AS period_name,
        quarter_start, (quarter_start - INTERVAL 3 MONTH)::DATE AS previous_quarter_start,
        count(tests) AS tiles, coalesce(sum(tests), 0)::BIGINT AS total_tests
    FROM (
        SELECT unnest(['fixed', 'mobile']) AS network_type, year(day)::INTEGER AS data_year,
            quarter(day)::INTEGER AS data_quarter, day::DATE AS quarter_start
        FROM generate_series(DATE '2025-10-01', DATE '2027-01-01', INTERVAL 3 MONTH) days(day))
    LEFT JOIN speed_tiles USING (network_type, data_year, data_quarter)
    GROUP BY ALL)"""

WEIGHTED_SPEED_PERCENTILES = f"""
SELECT state_usps, network_type, data_year, data_quarter, sum(tests)::BIGINT AS total_tests,
    min(avg_d_kbps) FILTER (so_far * 10 >= total) / 1000 AS p10_down_mbps,
    min(avg_d_kbps) FILTER (so_far * 2 >= total) / 1000 AS p50_down_mbps,
    min(avg_d_kbps) FILTER (so_far * 10 >= total * 9) / 1000 AS p90_down_mbps,
    sum(avg_d_kbps * tests) / sum(tests) / 1000 AS mean_down_mbps,
    coalesce(sum(tests) FILTER (avg_d_kbps >= 100000 AND avg_u_kbps >= 20000), 0) / sum(tests)
        AS broadband_test_share
FROM (
    SELECT *, sum(tests) OVER (part ORDER BY avg_d_kbps) AS so_far, sum(tests) OVER part AS total
    FROM ({LOCATED_TILES}) WHERE avg_d_kbps IS NOT NULL AND tests > 0
    WINDOW part AS (PARTITION BY state_usps, network_type, data_year, data_quarter))
GROUP BY ALL"""

SAME_TILE_SPEED_CHANGE = f"""
SELECT state_usps, network_type, data_year, data_quarter, count(*) AS paired_tiles,
    count(*) FILTER (pct > 0) AS faster_tiles, count(*) FILTER (pct < 0) AS slower_tiles,
    median(pct) AS median_change_pct
FROM (
    SELECT later.*, {percent_change("later.avg_d_kbps", "earlier.avg_d_kbps")} AS pct
    FROM ({LOCATED_TILES}) later JOIN speed_tiles earlier USING (quadkey, network_type)
    WHERE later.data_year * 4 + later.data_quarter
            = earlier.data_year * 4 + earlier.data_quarter + 1
        AND later.avg_d_kbps > 0 AND earlier.avg_d_kbps > 0)
GROUP BY ALL"""

SPEED_MAP_PYRAMID = """
SELECT zoom, left(quadkey, zoom) AS cell_key, data_year, data_quarter,
    coalesce(sum(tests) FILTER (fixed), 0)::BIGINT AS fixed_tests,
    coalesce(sum(tests) FILTER (NOT fixed), 0)::BIGINT AS mobile_tests,
    sum(tests * avg_d_kbps) FILTER (fixed) / sum(tests) FILTER (fixed) / 1000 AS fixed_down_mbps,
    sum(tests * avg_d_kbps) FILTER (NOT fixed) / sum(tests) FILTER (NOT fixed) / 1000
        AS mobile_down_mbps
FROM (SELECT *, network_type = 'fixed' AS fixed, unnest([6, 9, 12]) AS zoom FROM speed_tiles)
WHERE network_type IN ('fixed', 'mobile') AND avg_d_kbps IS NOT NULL AND tests > 0
GROUP BY ALL"""
