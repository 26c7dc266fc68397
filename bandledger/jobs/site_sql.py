"""DuckDB reference queries for the site jobs."""

from bandledger.jobs.common_sql import IS_STATE, POLYGONS, round_half_even, union_all
from bandledger.jobs.market_sql import COST_COMPARISON, STATE_INCOME
from bandledger.jobs.speeds_sql import MEASURED_SPEEDS, SPEED_TREND
from bandledger.jobs.subsidy_sql import AWARD_COMPARISON

BOUNDARY_CATALOG = f"""
SELECT state_usps, polygon_index::INTEGER AS polygon_index, state_name,
    (len(rings) - 1)::INTEGER AS hole_count, len(flatten(rings))::INTEGER AS vertex_count,
    list_min([p[1] FOR p IN rings[1]]) AS min_lon, list_min([p[2] FOR p IN rings[1]]) AS min_lat,
    list_max([p[1] FOR p IN rings[1]]) AS max_lon, list_max([p[2] FOR p IN rings[1]]) AS max_lat
FROM ({POLYGONS}) WHERE {IS_STATE}"""

STATE_MAP = f"""
SELECT state_usps, state_name, cheapest_technology, cheapest_cost_per_mbps_usd,
    leo_cost_per_mbps_usd, leo_locations_served, provisional_award_usd AS award_usd,
    usd_per_gso_location AS award_usd_per_gso_location, technologies IS NOT NULL AS has_data
FROM boundaries
LEFT JOIN (
    SELECT state_usps, count(*) AS technologies,
        first(technology_label ORDER BY cost, locations_served DESC, technology_label)
            FILTER (cost IS NOT NULL) AS cheapest_technology,
        min(cost) AS cheapest_cost_per_mbps_usd,
        min(cost) FILTER (technology_label = 'LEO Satellite') AS leo_cost_per_mbps_usd,
        min(locations_served) FILTER (technology_label = 'LEO Satellite') AS leo_locations_served
    FROM (SELECT *, cost_per_median_mbps_usd AS cost FROM ({COST_COMPARISON})) GROUP BY ALL
) USING (state_usps)
LEFT JOIN ({AWARD_COMPARISON}) USING (state_usps)
WHERE {IS_STATE}"""


def _feed_fields_query(
    feed_name: str,
    item_expr: str,
    text_fields: dict[str, str],
    numeric_fields: dict[str, tuple[str, int]],
) -> str:
    field_exprs = {
        field: (text_expr, "NULL") for field, text_expr in text_fields.items()
    }
    field_exprs |= {
        field: ("NULL", round_half_even(f"{column}::DOUBLE", scale))
        for field, (column, scale) in numeric_fields.items()
    }
    return union_all(
        *(
            f"""SELECT '{feed_name}' AS feed, state_usps, {item_expr} AS item, '{field}' AS field,
                ({text_expr})::VARCHAR AS text_value, {numeric_expr}::DOUBLE AS number_value FROM {feed_name}"""
            for field, (text_expr, numeric_expr) in field_exprs.items()
        )
    )


_NET = {"net": "upper(network_type[:1]) || lower(network_type[2:])"}

_FEED_FIELDS = union_all(
    _feed_fields_query(
        "cost",
        "technology_label",
        {"provider": "provider", "basis": "price_basis"},
        {
            "price": ("monthly_price_usd", 3),
            "mbps": ("median_max_down_mbps", 3),
            "up": ("median_max_up_mbps", 3),
            "cpm": ("cost_per_median_mbps_usd", 3),
            "providers": ("unique_providers", 3),
            "locations": ("locations_served", 3),
        },
    ),
    _feed_fields_query(
        "speed",
        "network_type",
        _NET,
        {
            "down": ("median_down_mbps", 1),
            "up": ("median_up_mbps", 1),
            "lat": ("median_latency_ms", 0),
            "tests": ("total_tests", 3),
        },
    ),
    _feed_fields_query(
        "trend",
        "network_type",
        _NET,
        {field: (field, 1) for field in ("q1", "q2", "q3", "pct12", "pct")},
    ),
    _feed_fields_query(
        "income",
        "'all'",
        {},
        {"income": ("median_household_income_usd", 3), "year": ("income_year", 3)},
    ),
)

SITE_FEEDS = f"""
WITH cost AS MATERIALIZED ({COST_COMPARISON}), speed AS MATERIALIZED ({MEASURED_SPEEDS}),
    trend AS MATERIALIZED ({SPEED_TREND}), income AS MATERIALIZED ({STATE_INCOME})
{_FEED_FIELDS}"""
