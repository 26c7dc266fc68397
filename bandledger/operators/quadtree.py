"""A quadtree over the edges of closed rings, stored as a table of cells that supports equi-joins.

The top level is a square grid. A cell with too many edges is marked ``_crowded`` and recursively
split into sixteen children (two tree levels per step). Each step processes only crowded cells.

Each cell also stores the number of ring crossings on a ray due north from its north-east corner,
excluding its own edges. This is enough to run point-in-polygon tests locally within the cell. A
child's count is derived from its parent's count and edges alone.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandledger.operators.joins import repartition_across_cores, lookup_join, union_all
from bandledger.workspace import MaterializedTable, materialize_with_metrics

log = logging.getLogger(__name__)

# A cell with more than CELL_EDGES edges is split into CELLS_PER_SIDE columns and rows.
CELL_EDGES = 128
CELLS_PER_SIDE = 4
# Subdivision cannot separate touching or overlapping edges. It stops after MOST_STEPS steps, or
# once the edge count grows by more than a factor of MAX_GROWTH, leaving those cells unsplit.
MOST_STEPS = 12
MAX_GROWTH = 64

_CELL_COLUMNS = ["_column", "_row"]


@dataclass(frozen=True)
class Quadtree:
    """An index of cells that rings touch or enclose: keys, ``_step``, ``_column``, ``_row``,
    ``_crossings`` and ``_edges`` (null for interior cells). ``steps`` lists the depths present in
    each subdivided top-level cell."""

    cells: MaterializedTable
    steps: MaterializedTable | None
    cell_size: float

    @classmethod
    def build(
        cls, edges: DataFrame, keys: Sequence[str], cell_size: float
    ) -> "Quadtree":
        """Build one tree per key from upward edges (x1, y1, x2, y2), preserving extra columns."""
        edge_fields = [name for name in edges.columns if name not in keys]
        edges = edges.select(*keys, F.struct(*edge_fields).alias("e"))
        levels = [
            _store_with_metrics(
                _fill_interior_cells(
                    _assign_top_level_cells(edges, keys, cell_size), keys
                ),
                0,
            )
        ]
        while crowded_edge_count := levels[-1].measures["crowded"]:
            if (
                len(levels) > MOST_STEPS
                or crowded_edge_count > MAX_GROWTH * levels[0].measures["crowded"]
            ):
                log.warning(
                    "Some cells keep over %d edges, which lie too close", CELL_EDGES
                )
                break
            parents = levels[-1].frame.filter("_crowded")
            child_size = cell_size / CELLS_PER_SIDE ** len(levels)
            cell_edges = _assign_child_cells(parents, keys, child_size)
            levels.append(
                _store_with_metrics(_group_edges_by_cell(cell_edges, keys), len(levels))
            )
        if len(levels) == 1:
            return cls(levels[0], None, cell_size)

        pages_by_cell = (
            levels[-1]
            .frame.filter("_crowded")
            .groupBy(*keys, "_step", *_CELL_COLUMNS, "_crossings")
        )
        unsplit_cells = pages_by_cell.agg(
            F.expr("flatten(collect_list(_edges)) AS _edges")
        )
        cells = materialize_with_metrics(
            union_all(
                [
                    *(level.frame.filter("NOT _crowded") for level in levels),
                    unsplit_cells,
                ]
            )
        )
        top_level_indices = (
            F.expr(f"floor({axis} / pow({CELLS_PER_SIDE}, _step)) AS {axis}")
            for axis in _CELL_COLUMNS
        )
        steps = cells.frame.groupBy(*top_level_indices).agg(
            F.collect_set("_step").alias("_steps")
        )
        return cls(
            cells,
            materialize_with_metrics(steps.filter("array_max(_steps) > 0")),
            cell_size,
        )

    def around(
        self, points: DataFrame, x: str, y: str, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join each point to its cell in every tree matching ``keys``, adding ``_x`` and ``_y``."""

        def build_cell_indices(size: str) -> dict:
            return {
                axis: F.expr(f"floor({coord} / ({size}))")
                for axis, coord in zip(_CELL_COLUMNS, ("_x", "_y"))
            }

        top_size_sql = f"{self.cell_size!r}D"
        binned_points = points.withColumns(
            {"_x": F.col(x), "_y": F.col(y)}
        ).withColumns(build_cell_indices(top_size_sql))
        if not self.steps:
            return lookup_join(binned_points, self.cells, [*keys, *_CELL_COLUMNS])
        probes = (
            lookup_join(binned_points, self.steps, _CELL_COLUMNS, "left")
            .withColumn("_step", F.expr("explode(coalesce(_steps, array(0)))"))
            .withColumns(
                build_cell_indices(f"{top_size_sql} / pow({CELLS_PER_SIDE}, _step)")
            )
        )
        return lookup_join(
            probes.drop("_steps"), self.cells, [*keys, "_step", *_CELL_COLUMNS]
        )


def extract_upward_edges(rings: DataFrame, *kept: str) -> DataFrame:
    """Return the edges of each closed ``ring`` with their ``position`` in the ring.

    Edges are oriented upward so that adjacent regions compute a shared boundary identically.
    """
    vertex_pairs = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))"
    )
    return (
        rings.filter("size(ring) > 1")
        .selectExpr(*kept, f"posexplode({vertex_pairs}) AS (position, step)")
        .selectExpr(*kept, "position", "step['0'] AS a", "step['1'] AS b")
        .selectExpr(
            "*", "if(a[1] <= b[1], a, b) AS low", "if(a[1] <= b[1], b, a) AS high"
        )
        .selectExpr(
            *kept, "position", "low[0] x1", "low[1] y1", "high[0] x2", "high[1] y2"
        )
    )


def _add_row_range(edges: DataFrame, size: float) -> DataFrame:
    """Add the grid row range ``_low`` to ``_high`` that an edge may touch within its ``_column``,
    and flag endpoints east of the column. The range is padded to allow for rounding error.
    """
    size = f"{size!r}D"
    tolerance = f"1e-12 * (abs(e.x1) + abs(e.x2) + abs(e.y1) + abs(e.y2) + {size})"

    def interpolate_y(x: str, vertical_fallback: int) -> str:
        fraction = f"coalesce(try_divide({x} - e.x1, e.x2 - e.x1), {vertical_fallback})"
        return f"e.y1 + (e.y2 - e.y1) * least(greatest({fraction}, 0), 1)"

    x_bounds = [
        f"_column * {size} - {tolerance}",
        f"(_column + 1) * {size} + {tolerance}",
    ]
    y_values = ", ".join(map(interpolate_y, x_bounds, (0, 1)))
    edge = F.col("e")
    for endpoint in (1, 2):
        edge = edge.withField(
            f"east{endpoint}", F.expr(f"int(floor(e.x{endpoint} / {size}) > _column)")
        )
    return edges.withColumns(
        {
            "_low": F.expr(
                f"floor(greatest(least({y_values}) - {tolerance}, e.y1) / {size})"
            ),
            "_high": F.expr(
                f"floor(least(greatest({y_values}) + {tolerance}, e.y2) / {size})"
            ),
            "e": edge,
        }
    )


def _assign_top_level_cells(
    edges: DataFrame, keys: Sequence[str], size: float
) -> DataFrame:
    """Assign edges to the top-level cells they touch; the lowest records any east-side crossing."""
    column_indices = F.expr(
        f"explode(sequence(floor(e.x1 / {size!r}D), floor(e.x2 / {size!r}D)))"
    )
    edges_by_column = repartition_across_cores(
        edges.withColumn("_column", column_indices), *keys, "_column"
    )
    return (
        _add_row_range(edges_by_column, size)
        .withColumn("_row", F.expr("explode(sequence(_low, _high))"))
        .selectExpr(
            *keys,
            *_CELL_COLUMNS,
            "e",
            "if(_row = _low, e.east1 + e.east2, 0) AS _crossings",
        )
    )


def _group_edges_by_cell(cell_edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect edges into one row per cell, or one row per ``_page`` for ``_crowded`` cells."""
    cell_window = Window.partitionBy(*keys, *_CELL_COLUMNS)
    numbered_edges = cell_edges.withColumns(
        {
            "_crossings": F.sum("_crossings").over(cell_window).cast("int"),
            "_crowded": F.count("e").over(cell_window) > CELL_EDGES,
            "_page": F.row_number().over(cell_window.orderBy(F.col("e").isNull())) - 1,
        }
    )
    page_index = F.expr(f"if(e IS NULL, 0, _page div {CELL_EDGES}) AS _page")
    cells = numbered_edges.groupBy(
        *keys, *_CELL_COLUMNS, "_crossings", "_crowded", page_index
    )
    return cells.agg(F.expr("if(count(e) > 0, collect_list(e), NULL) AS _edges"))


def _fill_interior_cells(cell_edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build top-level cells, accumulating crossings north to south and filling interior gaps."""
    north_to_south = Window.partitionBy(*keys, "_column").orderBy(
        F.desc("_row"), "_page"
    )
    cells = _group_edges_by_cell(cell_edges, keys).withColumns(
        {
            "_through": F.sum(F.expr("if(_page = 0, _crossings, 0)"))
            .over(north_to_south)
            .cast("int"),
            "_gap": F.col("_row") - F.lead("_row").over(north_to_south) - 1,
        }
    )
    row_offsets = (
        "explode(sequence(0, if(_through % 2 = 1, greatest(_gap, 0), 0))) AS _below"
    )
    return cells.selectExpr("*", row_offsets).selectExpr(
        *keys,
        "_column",
        "_row - _below AS _row",
        "if(_below = 0, _through - _crossings, _through) AS _crossings",
        "_below = 0 AND _crowded AS _crowded",
        "_page",
        "if(_below = 0, _edges, NULL) AS _edges",
    )


def _assign_child_cells(
    parents: DataFrame, keys: Sequence[str], size: float
) -> DataFrame:
    """Assign edges to the child cells they touch, and emit each child's crossing contributions.

    A child's count sums the parent's count, crossings by parent edges north of the child, and one
    for each endpoint of a parent edge between the child's and parent's rays, where the ring
    continues along an edge that the parent already counted.
    """
    parent_columns = [*keys, "_column AS _parent_column", "_row AS _parent_row"]
    child_column, child_row = (
        f"explode(sequence({CELLS_PER_SIDE} * _parent{axis}, {CELLS_PER_SIDE} * _parent{axis} + {CELLS_PER_SIDE - 1})) AS {axis}"
        for axis in _CELL_COLUMNS
    )
    parent_crossings = parents.filter("_page = 0").selectExpr(
        *parent_columns, "_crossings % 2 AS _crossings"
    )
    edges = parents.selectExpr(*parent_columns, "explode(_edges) AS e").selectExpr(
        "*", child_column
    )

    first_column, last_column = (
        f"floor({bound_func}(e.x1, e.x2) / {size!r}D)"
        for bound_func in ("least", "greatest")
    )
    spans_column = f"_column BETWEEN {first_column} AND {last_column}"
    endpoint_correction = " + ".join(
        f"""int(floor(e.y{endpoint} / {CELLS_PER_SIDE * size!r}D) > _parent_row AND e.east{endpoint} = 1
            AND floor(e.x{endpoint} / {CELLS_PER_SIDE * size!r}D) = _parent_column)"""
        for endpoint in (1, 2)
    )
    edge_contributions = (
        _add_row_range(edges, size)
        .selectExpr("*", child_row)
        .selectExpr(
            *keys,
            *_CELL_COLUMNS,
            f"if({spans_column} AND _row BETWEEN _low AND _high, e, NULL) AS e",
            f"(if({spans_column} AND _low > _row, e.east1 + e.east2, 0) + {endpoint_correction}) % 2 AS _crossings",
        )
    )
    inherited_crossings = parent_crossings.selectExpr("*", child_column).selectExpr(
        *keys, "_column", child_row, "_crossings"
    )
    cell_edges = union_all([edge_contributions, inherited_crossings]).filter(
        "e IS NOT NULL OR _crossings = 1"
    )
    return repartition_across_cores(cell_edges, *keys, *_CELL_COLUMNS)


def _store_with_metrics(cells: DataFrame, step: int) -> MaterializedTable:
    occupied_cells = cells.filter(
        "_crossings % 2 = 1 OR _edges IS NOT NULL"
    ).withColumn("_step", F.lit(step))
    return materialize_with_metrics(
        occupied_cells, crowded=F.expr("sum(if(_crowded, size(_edges), 0))")
    )
