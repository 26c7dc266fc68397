"""DuckDB SQL equivalents of the data quality jobs."""

from bandledger.jobs.common_sql import (
    EXPECTED_STATES,
    TECHNOLOGY_LABEL_EXPR,
    WIRED_LABELS,
    build_check,
    build_single_value_check,
    union_all,
)
from bandledger.jobs.market_sql import (
    COST_COMPARISON,
    STATE_INCOME,
    STATE_PROVIDER_PLANS,
)
from bandledger.jobs.speeds_sql import MEASURED_SPEEDS
from bandledger.jobs.subsidy_sql import AWARD_COMPARISON, BENCHMARK_PRICE

_COSTED = "costs WHERE cost_per_median_mbps_usd IS NOT NULL"

_MARKET_CHECKS = union_all(
    build_check("known_state", "costs", "state_usps IN (FROM expected)"),
    build_check(
        "known_label",
        "costs",
        f"technology_label IN (SELECT {TECHNOLOGY_LABEL_EXPR} FROM range(100) codes(technology))",
    ),
    build_check("count_not_negative", "costs", "locations_served >= 0"),
    build_check(
        "unique_key",
        "(SELECT count(*) OVER (PARTITION BY state_usps, technology_label) AS n FROM costs)",
        "n = 1",
    ),
    build_check(
        "all_states", "expected", "state_usps IN (SELECT state_usps FROM costs)"
    ),
    build_check(
        "both_satellites",
        "(SELECT list(technology_label) AS labels FROM costs GROUP BY state_usps)",
        "list_has_all(labels, ['LEO Satellite', 'GSO Satellite'])",
    ),
    build_check("cost_not_negative", _COSTED, "cost_per_median_mbps_usd >= 0"),
    build_single_value_check(
        "leo_cost_constant",
        f"{_COSTED} AND technology_label = 'LEO Satellite'",
        "cost_per_median_mbps_usd",
    ),
)

CHECK_MARKET_TABLES = f"""
WITH expected AS ({EXPECTED_STATES}), costs AS MATERIALIZED ({COST_COMPARISON})
{_MARKET_CHECKS}"""

_PRICE_CHECKS = union_all(
    build_check(
        "one_top_provider",
        """(SELECT count(entry_id) AS n
            FROM (SELECT *, unnest(['Fiber', 'Cable', 'DSL (Copper)']) AS technology FROM expected)
            LEFT JOIN top_providers USING (state_usps, technology)
            GROUP BY state_usps, technology)""",
        "n = 1",
    ),
    build_check(
        "known_top_key",
        "top_providers",
        f"state_usps IN (FROM expected) AND technology IN {WIRED_LABELS}",
    ),
    build_check(
        "top_has_price_row",
        "top_providers t",
        "EXISTS (FROM prices p WHERE p.provider = t.provider AND p.technology = t.technology)",
    ),
    build_check(
        "blank_price_has_note",
        "prices WHERE monthly_price_usd IS NULL",
        "length(notes) > 0",
    ),
    build_check(
        "plausible_price",
        "prices WHERE monthly_price_usd IS NOT NULL",
        "monthly_price_usd BETWEEN 10 AND 200",
    ),
    build_check(
        "one_price_row",
        """(SELECT count(*) AS n FROM prices WHERE provider IS NOT NULL AND technology IS NOT NULL
            GROUP BY provider, technology)""",
        "n = 1",
    ),
)

CHECK_PRICE_INPUTS = f"""
WITH expected AS ({EXPECTED_STATES}), prices AS (FROM price_plans WHERE sheet = 'provider')
{_PRICE_CHECKS}"""

_LAYER_CHECKS = union_all(
    *(
        build_check(
            f"{layer}_all_states",
            "expected",
            f"state_usps IN (SELECT state_usps FROM {layer})",
        )
        for layer in ("speed", "award", "income")
    ),
    build_check("known_network", "speed", "network_type IN ('fixed', 'mobile')"),
    build_check(
        "speed_positive", "speed", "median_down_mbps > 0 AND median_up_mbps > 0"
    ),
    build_check(
        "award_positive",
        "award",
        "original_allocation_usd > 0 AND provisional_award_usd > 0",
    ),
    build_check("award_verified", "award", "award_source = 'ntia_pdf'", at_least=50),
    build_check("award_cut", "award", "pct_change_vs_original < 0", at_least=45),
    build_check(
        "income_plausible",
        "income",
        "median_household_income_usd BETWEEN 30000 AND 200000",
    ),
    build_single_value_check("income_one_year", "income", "income_year"),
)

CHECK_STATE_LAYERS = f"""
WITH expected AS ({EXPECTED_STATES}), speed AS MATERIALIZED ({MEASURED_SPEEDS}),
    award AS MATERIALIZED ({AWARD_COMPARISON}), income AS MATERIALIZED ({STATE_INCOME})
{_LAYER_CHECKS}"""

_AWARD_CHECKS = union_all(
    build_check(
        "state_code_form", "award", "regexp_full_match(state_usps, '[A-Z][A-Z]')"
    ),
    build_check(
        "benchmark_plausible", "award", f"{BENCHMARK_PRICE} BETWEEN 10 AND 200"
    ),
    build_check(
        "months_stated",
        "award WHERE usd_per_gso_location IS NOT NULL",
        "months_of_leo_service IS NOT NULL",
    ),
    *(
        build_check(
            name,
            "award a JOIN fresh f USING (state_usps)",
            f"a.{column} IS NOT DISTINCT FROM f.{column}",
        )
        for name, column in [
            ("allocation_current", "original_allocation_usd"),
            ("change_recomputes", "pct_change_vs_original"),
            ("per_location_recomputes", "usd_per_gso_location"),
            ("months_recompute", "months_of_leo_service"),
        ]
    ),
)


def award_figure_checks(stored_query: str) -> str:
    """Build the validation query for a stored comparison with current awards and location counts."""
    return f"""WITH award AS MATERIALIZED ({stored_query}), fresh AS MATERIALIZED ({AWARD_COMPARISON})
        {_AWARD_CHECKS}"""


CHECK_AWARD_FIGURES = award_figure_checks(AWARD_COMPARISON)

CHECK_PRICE_BASIS = f"""
WITH cost AS MATERIALIZED ({COST_COMPARISON})
SELECT 'local_price' AS check_name, state_usps AS subject, technology_label AS technology,
    price_basis, coalesce(price_basis = 'state_provider', false) AS passed
FROM (SELECT state_usps, unnest(['Fiber', 'Cable']) AS technology_label FROM ({EXPECTED_STATES}))
LEFT JOIN cost USING (state_usps, technology_label)
UNION ALL
SELECT if(technology_label = 'DSL (Copper)', 'fallback_price', 'national_price'), state_usps,
    technology_label, price_basis, coalesce(price_basis = 'national', false)
FROM cost ANTI JOIN ({STATE_PROVIDER_PLANS}) USING (state_usps, technology_label)
WHERE technology_label
    IN ('LEO Satellite', 'GSO Satellite', 'Licensed Fixed Wireless', 'DSL (Copper)')
UNION ALL
SELECT 'known_slug', plan_id::VARCHAR, coalesce(technology, '(blank)') AS slug, NULL,
    slug IN ('dsl', 'cable', 'fiber', 'gso_satellite', 'leo_satellite', 'direct_to_cell',
        'unlicensed_fixed_wireless', 'licensed_fixed_wireless')
FROM price_plans WHERE sheet = 'national'"""

_FUNDED_IDS = """(SELECT location_id, count(DISTINCT project_id) AS n FROM funded_locations
    WHERE location_id IS NOT NULL GROUP BY location_id)"""
_PROJECT_IDS = "(SELECT project_id, count(*) AS n FROM projects GROUP BY project_id)"
_HAS_PROJECT = "project_id IN (SELECT project_id FROM projects)"

CHECK_SUBSIDY_KEYS = union_all(
    build_check("project_id_unique", _PROJECT_IDS, "n = 1"),
    build_check(
        "project_has_location",
        _PROJECT_IDS,
        "project_id IN (SELECT project_id FROM funded_locations)",
    ),
    build_check("location_id_present", "funded_locations", "location_id IS NOT NULL"),
    build_check("location_has_project", "funded_locations", _HAS_PROJECT),
    build_check(
        "state_agrees",
        f"funded_locations f WHERE {_HAS_PROJECT}",
        """EXISTS (
            FROM projects p WHERE p.project_id = f.project_id AND p.state_usps = f.state_usps)""",
    ),
    build_check("location_in_one_project", _FUNDED_IDS, "n = 1"),
    build_check(
        "funded_not_excluded",
        f"{_FUNDED_IDS} f",
        "NOT EXISTS (FROM unfunded_locations u WHERE u.location_id = f.location_id)",
    ),
    build_check(
        "location_is_filed",
        _FUNDED_IDS,
        "location_id IN (SELECT location_id FROM availability)",
    ),
)

_LAYERS = {
    **{
        table: table
        for table in (
            "availability",
            "top_providers",
            "projects",
            "funded_locations",
            "unfunded_locations",
            "institutions",
        )
    },
    **{
        kind: f"(FROM state_figures WHERE kind = '{kind}')"
        for kind in ("allocation", "verification", "legacy", "income")
    },
}

STATE_KEY_GAPS = union_all(
    *(
        f"""SELECT '{layer}' AS layer, state_usps, 'unexpected' AS gap, count(*) AS row_count
        FROM {relation} ANTI JOIN ({EXPECTED_STATES}) USING (state_usps)
        WHERE state_usps IS NOT NULL GROUP BY state_usps
        UNION ALL
        SELECT '{layer}', state_usps, 'missing', 0
        FROM ({EXPECTED_STATES}) ANTI JOIN {relation} USING (state_usps)"""
        for layer, relation in _LAYERS.items()
    )
)

AVAILABILITY_QUARANTINE = f"""
SELECT source_file, count(*) AS total_rows, count(*) FILTER (bad_state) AS bad_state_rows,
    count(*) FILTER (bad_technology) AS bad_technology_rows,
    count(*) FILTER (bad_speed) AS bad_speed_rows,
    count(*) FILTER (bad_state OR bad_technology OR bad_speed) AS quarantined_rows,
    total_rows - quarantined_rows AS accepted_rows,
    total_rows - any_value(distinct_rows) AS repeated_rows
FROM (
    SELECT source_file, coalesce(state_usps NOT IN ({EXPECTED_STATES}), true) AS bad_state,
        technology NOT IN (10, 40, 50, 60, 61, 70, 71, 72) AS bad_technology,
        coalesce(max_advertised_download_speed, -1) < 0
            OR coalesce(max_advertised_upload_speed, -1) < 0 AS bad_speed
    FROM availability)
JOIN (
    SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM availability)
    GROUP BY source_file
) USING (source_file)
GROUP BY source_file"""


def ring_checks(boundaries: str, key_cols: str) -> str:
    """Build a query that validates each ring by comparing a boundary's edges pairwise."""
    ring_keys = f"{key_cols}, polygon_index, ring_index"

    def orientation(edge: str, x: str, y: str) -> str:
        return f"""sign(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)
            - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"""

    def is_on_edge(edge: str, x: str, y: str) -> str:
        return f"""({orientation(edge, x, y)} = 0 AND ({x} - {edge}.x1) * ({x} - {edge}.x2) <= 0
            AND ({y} - {edge}.y1) * ({y} - {edge}.y2) <= 0)"""

    edge_point_pairs = [
        (a, f"{b}.x{endpoint}", f"{b}.y{endpoint}")
        for a, b in ("ab", "ba")
        for endpoint in (1, 2)
    ]
    return f"""
WITH given AS MATERIALIZED (
    SELECT * EXCLUDE (rings), (generate_subscripts(rings, 1) - 1)::INTEGER AS ring_index,
        unnest(rings) AS points
    FROM (
        SELECT {key_cols}, (generate_subscripts(polygons, 1) - 1)::INTEGER AS polygon_index,
            unnest(polygons) AS rings
        FROM {boundaries})),
sides AS MATERIALIZED (
    SELECT {ring_keys}, p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2,
        row_number() OVER (PARTITION BY {ring_keys} ORDER BY place) AS number,
        count(*) OVER (PARTITION BY {ring_keys}) AS edges
    FROM (
        SELECT {ring_keys}, generate_subscripts(points, 1) AS place, unnest(points) AS p,
            unnest(points[2:] || points[:1]) AS q
        FROM given)
    WHERE p <> q),
crossed AS (
    SELECT {ring_keys}, max(edges) AS edges,
        count(*) FILTER (own AND apart AND (proper OR touching)) AS self_crossings,
        count(*) FILTER (proper AND NOT own) AS ring_crossings
    FROM (
        SELECT a.*, a.polygon_index = b.polygon_index AND a.ring_index = b.ring_index AS own,
            b.number - a.number BETWEEN 2 AND a.edges - 2 AS apart,
            {orientation(*edge_point_pairs[0])} * {orientation(*edge_point_pairs[1])} < 0
                AND {orientation(*edge_point_pairs[2])} * {orientation(*edge_point_pairs[3])} < 0 AS proper,
            {" OR ".join(is_on_edge(*pair) for pair in edge_point_pairs)} AS touching
        FROM sides a JOIN sides b USING ({key_cols})
        WHERE least(a.x1, a.x2) <= greatest(b.x1, b.x2)
            AND least(b.x1, b.x2) <= greatest(a.x1, a.x2))
    GROUP BY ALL),
strays AS (
    SELECT DISTINCT {key_cols}, polygon_index, v.ring_index, true AS is_stray_hole
    FROM sides v JOIN sides s USING ({key_cols}, polygon_index)
    WHERE v.ring_index > 0 AND s.ring_index = 0
    GROUP BY {key_cols}, polygon_index, v.ring_index, v.number
    HAVING NOT bool_or({is_on_edge("s", "v.x1", "v.y1")}) AND count(*) FILTER (
        (s.y1 > v.y1) <> (s.y2 > v.y1) AND ({orientation("s", "v.x1", "v.y1")} > 0) = (s.y2 > s.y1)
    ) % 2 = 0)
SELECT *,
    edges >= 3 AND self_crossings + ring_crossings = 0 AND NOT (is_open OR is_stray_hole) AS passed
FROM (
    SELECT {ring_keys}, points[1] IS DISTINCT FROM points[-1] AS is_open,
        coalesce(edges, 0)::INTEGER AS edges, coalesce(self_crossings, 0) AS self_crossings,
        coalesce(ring_crossings, 0) AS ring_crossings, is_stray_hole IS TRUE AS is_stray_hole
    FROM given LEFT JOIN crossed USING ({ring_keys}) LEFT JOIN strays USING ({ring_keys}))"""


CHECK_BOUNDARY_RINGS = ring_checks("boundaries", "state_usps")
