"""Point-in-polygon as an equi-join on quadtree cells.

By the even-odd rule, a point is inside a region if a path from it to infinity crosses the boundary
an odd number of times. The path used here runs east to the side of the point's cell, then north
along that side. Crossings north of the cell are the same for all of its points and are precomputed
when the index is built. Each point is then tested only against the few edges in its own cell,
regardless of boundary complexity, and points in interior cells need no edge tests.

Coordinates are planar. Boundaries must be valid: closed rings that do not cross within a region.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.operators.quadtree import Quadtree, extract_upward_edges

CELL_DEGREES = 0.25

# Twice the signed area between an upward edge and the point: positive when the point is west of it.
_CROSS_PRODUCT_SQL = "(e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1)"

# Number of times a point's path crosses the region's rings; null if the point lies on an edge.
CROSSINGS_SQL = f"""
    if(_edges IS NULL, 1, aggregate(_edges, _crossings, (crossings, e) -> crossings + CASE
        WHEN _y > e.y2 THEN 0
        WHEN _y < e.y1 THEN e.east1 + e.east2
        WHEN {_CROSS_PRODUCT_SQL} = 0 AND _x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) THEN NULL
        WHEN _y = e.y2 THEN 0
        ELSE int({_CROSS_PRODUCT_SQL} > 0) + e.east2
    END))"""


@dataclass(frozen=True)
class RegionIndex:
    """A spatial index of the cells that intersect each region, with the edges to test per cell."""

    tree: Quadtree
    key: str

    @classmethod
    def build(
        cls, regions: DataFrame, key: str, cell_size: float = CELL_DEGREES
    ) -> "RegionIndex":
        """Index a table with a unique ``key`` and ``polygons`` (polygon, ring, vertex, [x, y])."""
        rings = regions.select(key, F.explode(F.flatten("polygons")).alias("ring"))
        return cls(
            Quadtree.build(
                extract_upward_edges(rings, key).drop("position"), [key], cell_size
            ),
            key,
        )

    def locate(self, points: DataFrame, x_col: str, y_col: str) -> DataFrame:
        """Return one row per point and region that strictly contains it, adding the region's key.

        Points on an edge, in a hole or with a null coordinate do not match.
        """
        contained_points = self.tree.around(points, x_col, y_col).filter(
            f"{CROSSINGS_SQL} % 2 = 1"
        )
        return contained_points.select(*points.columns, self.key)
