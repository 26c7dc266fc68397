"""Validate polygon rings by self-joining their edges on quadtree cells.

Two edges can only intersect in a cell that both touch, and each cell holds few edges. The cost is
therefore linear rather than quadratic in the edge count, and a ring is spread across many tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.operators.containment import CROSSINGS_SQL
from bandledger.operators.quadtree import Quadtree, extract_upward_edges
from bandledger.session import run_concurrently
from bandledger.workspace import materialize, materialize_with_metrics

RING_INDEX_COLUMNS = ["polygon_index", "ring_index"]

# Minimum root cell width in multiples of the average edge extent, independent of coordinate units.
_CELL_SPAN = 8
_RING_KEYS = ["_outline", *RING_INDEX_COLUMNS]


def check_rings(outlines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate ``polygons`` (polygon, ring, vertex, [x, y]), returning one row per ring.

    Rings are closed and consecutive duplicate vertices are removed before edges are counted and
    tested. Each row contains ``keys``, the polygon and ring indices, and:

    - ``is_open``: the first and last vertices differed before the ring was closed.
    - ``edges``: the number of edges.
    - ``self_crossings``: the number of pairs of non-adjacent edges that share any point.
    - ``ring_crossings``: the number of proper crossings (interior to both edges) with the edges of
      other rings in the same outline.
    - ``is_stray_hole``: the ring is a hole with a vertex strictly outside its shell, by the
      even-odd rule.
    - ``passed``: the ring has at least three edges, none of these errors, and no null or infinite
      coordinates. Vertices with such coordinates are excluded from the other checks.
    """
    rings = materialize(_extract_closed_rings(outlines, keys))
    avg_extent = F.avg(F.expr("greatest(abs(x2 - x1), y2 - y1)"))
    edges = materialize_with_metrics(
        extract_upward_edges(rings, *_RING_KEYS, "edges", "has_holes"),
        extent=avg_extent,
    )
    cell_size = 2.0 ** math.ceil(
        math.log2(_CELL_SPAN * (edges.measures["extent"] or 1))
    )

    all_edges = edges.frame.drop("has_holes")
    shell_edges = edges.frame.filter("ring_index = 0 AND has_holes").drop("has_holes")
    crossings, hole_flags = run_concurrently(
        outlines.sparkSession,
        [
            lambda: _count_crossings(
                Quadtree.build(all_edges, _RING_KEYS[:1], cell_size)
            ),
            lambda: _flag_holes_outside_shell(
                rings, Quadtree.build(shell_edges, _RING_KEYS[:2], cell_size)
            ),
        ],
    )
    error_defaults = {"self_crossings": 0, "ring_crossings": 0, "is_stray_hole": False}
    passed_sql = """finite AND edges >= 3 AND NOT (is_open OR is_stray_hole)
        AND self_crossings + ring_crossings = 0 AS passed"""
    return (
        rings.join(crossings, _RING_KEYS, "left")
        .join(hole_flags, _RING_KEYS, "left")
        .fillna(error_defaults)
        .selectExpr(
            *keys, *RING_INDEX_COLUMNS, "is_open", "edges", *error_defaults, passed_sql
        )
    )


def _extract_closed_rings(outlines: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_finite = "abs(get(v, 0)) + abs(get(v, 1)) < double('inf')"
    return (
        outlines.selectExpr(
            *keys, "monotonically_increasing_id() AS _outline", "polygons"
        )
        .selectExpr(*keys, "_outline", "posexplode(polygons) AS (polygon_index, rings)")
        .selectExpr(
            "*",
            "size(rings) > 1 AS has_holes",
            "posexplode(rings) AS (ring_index, given)",
        )
        .withColumn(
            "usable", F.expr(f"filter(coalesce(given, array()), v -> {is_finite})")
        )
        .withColumn("closed", F.expr("concat(usable, slice(usable, 1, 1))"))
        .withColumn(
            "ring", F.expr("filter(closed, (v, at) -> at = 0 OR v <> closed[at - 1])")
        )
        .selectExpr(
            *keys,
            *_RING_KEYS,
            "has_holes",
            "ring",
            "size(usable) <=> size(given) AS finite",
            "NOT get(usable, 0) <=> try_element_at(usable, -1) AS is_open",
            "greatest(size(ring) - 1, 0) AS edges",
        )
    )


def _count_crossings(tree: Quadtree) -> DataFrame:
    """Count ``self_crossings`` and ``ring_crossings`` for each ring that has any."""

    def straddle_sql(line: str, edge: str) -> str:
        """Build SQL that is negative if the edge straddles the line, or zero if it ends on it."""
        return " * ".join(
            f"""sign(({line}.x2 - {line}.x1) * ({edge}.y{end} - {line}.y1)
                - ({line}.y2 - {line}.y1) * ({edge}.x{end} - {line}.x1))"""
            for end in (1, 2)
        )

    boxes_overlap = """a.y1 <= b.y2 AND b.y1 <= a.y2 AND least(a.x1, a.x2) <= greatest(b.x1, b.x2)
        AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)"""
    a_id, b_id = (
        f"struct({e}.polygon_index, {e}.ring_index, {e}.position)" for e in "ab"
    )
    non_adjacent = "b.position - a.position NOT IN (1, a.edges - 1)"
    return (
        tree.cells.frame.selectExpr("_outline", "_edges", "explode(_edges) AS a")
        .selectExpr("_outline", "a", "explode(_edges) AS b")
        .filter(f"{boxes_overlap} AND {a_id} < {b_id}")
        .withColumn(
            "own",
            F.expr(
                " AND ".join(f"a.{index} = b.{index}" for index in RING_INDEX_COLUMNS)
            ),
        )
        .withColumn(
            "sides",
            F.expr(f"greatest({straddle_sql('a', 'b')}, {straddle_sql('b', 'a')})"),
        )
        .filter(f"if(own, sides <= 0 AND {non_adjacent}, sides < 0)")
        .selectExpr("_outline", "own", f"array({a_id}, {b_id}) AS pair")
        .distinct()
        .selectExpr("_outline", "own", "inline(pair)")
        .groupBy(*_RING_KEYS)
        .agg(
            F.expr("count_if(own) div 2 AS self_crossings"),
            F.expr("count_if(NOT own) AS ring_crossings"),
        )
    )


def _flag_holes_outside_shell(rings: DataFrame, shell_tree: Quadtree) -> DataFrame:
    """Flag holes that have a vertex neither inside their shell nor on its boundary."""
    holes = rings.filter("ring_index > 0").selectExpr(
        *_RING_KEYS, "explode(ring) AS vertex"
    )
    vertices = holes.selectExpr(*_RING_KEYS, "vertex[0] AS x", "vertex[1] AS y")
    vertex_cells = shell_tree.around(vertices, "x", "y", _RING_KEYS[:2])
    covered = vertex_cells.filter(f"({CROSSINGS_SQL} % 2 = 0) IS NOT TRUE")
    signed_counts = vertices.selectExpr(*_RING_KEYS, "1 AS n").union(
        covered.selectExpr(*_RING_KEYS, "-1")
    )
    return signed_counts.groupBy(*_RING_KEYS).agg(
        (F.sum("n") > 0).alias("is_stray_hole")
    )
