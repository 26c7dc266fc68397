"""DuckDB SQL for the expected results of the jobs that compare filing periods."""

from bandledger.jobs.common_sql import TECHNOLOGY_LABEL_EXPR, safe_divide, union_all
from bandledger.jobs.locations_sql import LOCATION_SERVICE_STATUS

_OFFER_KEY = "location_id, provider_id, technology"
_FILING_COLUMNS = f"{_OFFER_KEY}, max_advertised_download_speed AS down, max_advertised_upload_speed AS up"


def _max_speed_pairs_query(relation: str) -> str:
    return f"""SELECT *, nullif(pair[1], '-inf') AS down, nullif(pair[2], '-inf') AS up FROM (
        SELECT {_OFFER_KEY}, max([coalesce(down, '-inf'), coalesce(up, '-inf')]) AS pair
        FROM (SELECT {_FILING_COLUMNS} FROM {relation}) GROUP BY ALL)"""


FILING_CHANGES = f"""
WITH earlier AS (FROM earlier_availability WHERE filing_period = '2025-06'),
changed AS (
    SELECT DISTINCT {_OFFER_KEY} FROM (
        (SELECT {_FILING_COLUMNS} FROM earlier EXCEPT SELECT {_FILING_COLUMNS} FROM availability)
        UNION ALL (SELECT {_FILING_COLUMNS} FROM availability EXCEPT SELECT {_FILING_COLUMNS} FROM earlier)))
SELECT {_OFFER_KEY}, least(was.state_usps, now.state_usps) AS state_usps,
    CASE WHEN o.pair IS NULL THEN 'added' WHEN n.pair IS NULL THEN 'withdrawn'
        WHEN n.pair > o.pair THEN 'faster' WHEN n.pair < o.pair THEN 'slower'
        ELSE 'revised' END AS offer_change,
    o.down AS old_down_mbps, o.up AS old_up_mbps, n.down AS new_down_mbps, n.up AS new_up_mbps,
    coalesce(was.service_status, 'not filed') AS old_status,
    coalesce(now.service_status, 'not filed') AS new_status,
    CASE WHEN new_status = 'served' AND old_status <> 'served' THEN 'gained'
        WHEN old_status = 'served' AND new_status <> 'served' THEN 'lost'
        ELSE 'none' END AS location_change
FROM changed
LEFT JOIN ({_max_speed_pairs_query("earlier")}) o USING ({_OFFER_KEY})
LEFT JOIN ({_max_speed_pairs_query("availability")}) n USING ({_OFFER_KEY})
LEFT JOIN ({LOCATION_SERVICE_STATUS.replace("availability", "earlier")}) was USING (location_id)
LEFT JOIN ({LOCATION_SERVICE_STATUS}) now USING (location_id)"""

OFFER_HISTORY = f"""
WITH oldest AS (FROM earlier_availability WHERE filing_period = '2024-12'),
earlier AS (FROM earlier_availability WHERE filing_period = '2025-06'),
listed AS (
    SELECT *, 1 AS n, '2024-12' AS period FROM ({_max_speed_pairs_query("oldest")})
    UNION ALL SELECT *, 2, '2025-06' FROM ({_max_speed_pairs_query("earlier")})
    UNION ALL SELECT *, 3, '2025-12' FROM ({_max_speed_pairs_query("availability")})),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY {_OFFER_KEY}, down, up ORDER BY n) AS island,
        coalesce(lead(n) OVER (PARTITION BY {_OFFER_KEY} ORDER BY n) = n + 1, false) AS listed_next
    FROM listed)
SELECT {_OFFER_KEY}, min(period) AS first_period, max(period) AS last_period,
    down AS down_mbps, up AS up_mbps,
    CASE WHEN max(n) < 3 THEN if(arg_max(listed_next, n), 'speed_change', 'withdrawn')
        END AS ended_by
FROM islands GROUP BY {_OFFER_KEY}, down, up, island"""

_STATUSES = union_all(
    *(
        f"SELECT *, '{period}' AS filing_period"
        f" FROM ({LOCATION_SERVICE_STATUS.replace('availability', relation)})"
        for period, relation in [
            ("2024-12", "(FROM earlier_availability WHERE filing_period = '2024-12')"),
            ("2025-06", "(FROM earlier_availability WHERE filing_period = '2025-06')"),
            ("2025-12", "availability"),
        ]
    )
)

COVERAGE_BY_FILING = f"""
SELECT *, served_pct - lag(served_pct) OVER (PARTITION BY state_usps ORDER BY filing_period)
    AS served_change_points
FROM (
    SELECT home AS state_usps, filing_period, count(*) AS locations,
        count(*) FILTER (service_status = 'served') AS served,
        count(*) FILTER (service_status = 'underserved') AS underserved,
        count(*) FILTER (service_status = 'unserved') AS unserved,
        count(*) FILTER (has_fiber) AS with_fiber, served / locations * 100 AS served_pct
    FROM (SELECT *, min(state_usps) OVER (PARTITION BY location_id) AS home FROM ({_STATUSES}))
    WHERE home IS NOT NULL GROUP BY home, filing_period)"""

_BROADBAND = """SELECT DISTINCT location_id, technology, true AS there FROM {}
    WHERE max_advertised_download_speed >= 100 AND max_advertised_upload_speed >= 20"""

FUNDED_BUILDOUT = f"""
SELECT state_usps, {TECHNOLOGY_LABEL_EXPR} AS technology_label, count(*) AS funded_locations,
    count(*) FILTER (o.there AND n.there) AS there_before,
    count(n.there) - there_before AS built_since, count(o.there) - there_before AS withdrawn,
    count(*) - there_before - built_since - withdrawn AS pending,
    {safe_divide("built_since", "built_since + pending")} * 100 AS built_pct
FROM (SELECT DISTINCT location_id, technology, state_usps FROM funded_locations)
LEFT JOIN ({_BROADBAND.format("earlier_availability")} AND filing_period = '2024-12') o
    USING (location_id, technology)
LEFT JOIN ({_BROADBAND.format("availability")}) n USING (location_id, technology)
WHERE location_id IS NOT NULL GROUP BY state_usps, technology_label"""

PROVIDER_FILING_CHANGES = f"""
SELECT provider_id, technology,
    count(*) FILTER (offer_change = 'added') AS added,
    count(*) FILTER (offer_change = 'withdrawn') AS withdrawn,
    count(*) FILTER (offer_change = 'faster') AS faster,
    count(*) FILTER (offer_change = 'slower') AS slower,
    count(*) FILTER (offer_change = 'revised') AS revised,
    count(*) FILTER (restated AND is_fast AND NOT was_fast) AS raised_to_broadband,
    count(*) FILTER (restated AND was_fast AND NOT is_fast) AS lowered_below_broadband
FROM (
    SELECT *, offer_change IN ('faster', 'slower') AS restated,
        (old_down_mbps >= 100 AND old_up_mbps >= 20) IS TRUE AS was_fast,
        (new_down_mbps >= 100 AND new_up_mbps >= 20) IS TRUE AS is_fast
    FROM ({FILING_CHANGES}))
GROUP BY provider_id, technology"""
