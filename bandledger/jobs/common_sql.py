"""SQL fragments shared by the ``*_sql`` modules.

Those modules are reference implementations of the jobs in DuckDB SQL over the input tables. They
are written for clarity rather than scale and share no logic with the jobs; tests compare the two.
"""


def round_half_even(value: str, decimals: int) -> str:
    """Build SQL that scales a double, rounds half to even and scales back."""
    return f"(round_even(({value}) * {10**decimals}, 0) / {10**decimals} + 0.0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns null if the denominator is zero."""
    return f"(({numerator}) / nullif({denominator}, 0))"


def percent_change(new: str, old: str) -> str:
    """Build SQL for the percent change from ``old`` to ``new``."""
    return f"(({new} - {old}) / nullif({old}, 0) * 100)"


def build_check(
    name: str, source: str, condition: str, at_least: int | None = None
) -> str:
    """Build a check that passes if all rows, or ``at_least`` rows if set, meet ``condition``."""
    passing = f"count(*) FILTER ({condition})"
    required = "count(*)" if at_least is None else at_least
    return f"""SELECT '{name}' AS check_name, count(*) AS rows_checked,
        count(*) - {passing} AS violations, {passing} >= {required} AS passed FROM {source}"""


def build_single_value_check(name: str, source: str, column: str) -> str:
    """Build a check that passes if a column has exactly one distinct value."""
    distinct = f"count(DISTINCT {column})"
    return f"""SELECT '{name}', count(*), if({distinct} = 0, 1, {distinct} - 1), {distinct} = 1
        FROM {source}"""


def union_all(*queries: str) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)


TECHNOLOGY_LABEL_EXPR = """CASE technology
    WHEN 10 THEN 'DSL (Copper)' WHEN 40 THEN 'Cable' WHEN 50 THEN 'Fiber'
    WHEN 60 THEN 'GSO Satellite' WHEN 61 THEN 'LEO Satellite'
    WHEN 70 THEN 'Unlicensed Fixed Wireless' WHEN 71 THEN 'Licensed Fixed Wireless'
    WHEN 72 THEN 'LBR Fixed Wireless' ELSE 'Other' END"""

WIRED_LABELS = "('Fiber', 'Cable', 'DSL (Copper)')"

FIGURE_VALUE = r"""CASE WHEN regexp_full_match(trim(value_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
    THEN try_cast(trim(value_text, ' ') AS DOUBLE) END"""

IS_STATE = "state_usps NOT IN ('AS', 'GU', 'MP', 'PR', 'VI')"

EXPECTED_STATES = f"SELECT state_usps FROM boundaries WHERE {IS_STATE}"

LATEST_TILES = """
SELECT * FROM speed_tiles
QUALIFY rank() OVER (PARTITION BY network_type ORDER BY data_year DESC, data_quarter DESC) = 1"""

POLYGONS = """SELECT state_usps, state_name, generate_subscripts(polygons, 1) - 1 AS polygon_index,
    unnest(polygons) AS rings FROM boundaries"""

_EDGES = f"""
SELECT state_usps, polygon_index, ring_index, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT state_usps, polygon_index, ring_index, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT state_usps, polygon_index, generate_subscripts(rings, 1) - 1 AS ring_index,
            unnest(rings) AS ring
        FROM ({POLYGONS})))"""


def point_in_state_query(points_query: str) -> str:
    """Build a point-in-polygon query for ``(x, y, state_usps)``, ray casting over full rings."""
    return f"""
SELECT DISTINCT x, y, state_usps FROM (
    SELECT x, y, state_usps, polygon_index, ring_index,
        count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1 AS inside,
        bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_edge
    FROM (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
        FROM (SELECT DISTINCT x, y FROM ({points_query}))
        JOIN ({_EDGES}) ON y >= least(y1, y2) AND y <= greatest(y1, y2))
    GROUP BY ALL)
GROUP BY x, y, state_usps, polygon_index
HAVING bool_or(inside AND ring_index = 0) AND NOT bool_or(on_edge OR (inside AND ring_index > 0))"""
