"""Exact nearest-neighbour search and distance clustering on the plane.

Points are grouped into grid boxes. A box over capacity is marked ``crowded``, summarised by its
bounds and four extreme points, and subdivided recursively. A search only descends into a crowded
box when that summary cannot determine the result, which avoids all-pairs comparisons in dense
areas.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from bandledger.functions.grid import cell_id, cell_index
from bandledger.operators.components import connected_components, with_component
from bandledger.operators.joins import lookup_join, union_all
from bandledger.operators.selection import first_per_key
from bandledger.workspace import (
    MaterializedTable,
    materialize,
    materialize_with_metrics,
)

# Maximum points per box for nearest-neighbour search and for box-to-box comparison, respectively.
SEARCH_BOX_POINTS = 512
PAIRED_BOX_POINTS = 128

# A crowded box is split 2**SPLIT_BITS ways along each axis.
SPLIT_BITS = 2

# After this many splits a box is narrower than the spacing of doubles near one degree.
MAX_SPLITS = 24

# Relative margin on the box size, so rounding in a division cannot push a point out of range.
MARGIN = 1e-9

_BOX_COLUMNS = ["box_x", "box_y"]
_BOUNDS_EXPRS = (
    "min(x) AS west",
    "max(x) AS east",
    "min(y) AS south",
    "max(y) AS north",
)

# Join key for searches: a top-level box's own grid position, or the parent's for any other box.
_ADDRESS_COLUMNS = ["at_x", "at_y"]


class _Level(NamedTuple):
    boxes: MaterializedTable
    is_finest: bool


def find_nearest_within(
    queries: DataFrame, sites: DataFrame, key: str, radius: float
) -> DataFrame:
    """Find the nearest site at most ``radius`` away from each query point.

    ``queries`` has a unique ``key``, ``x`` and ``y``; ``sites`` has ``x``, ``y`` and a sortable
    ``label`` that also breaks ties. Returns ``(key, distance, label)`` for queries with a match.
    """
    box_size = radius * (1 + MARGIN)
    levels = _iter_box_levels(sites, box_size, SEARCH_BOX_POINTS)

    # Partition by query key once so that later steps need no further shuffle.
    partitioned_queries = queries.select(
        key, "x", "y", F.lit(radius).alias("reach")
    ).repartition(key)
    neighbour_offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    probes = _explode_neighbour_addresses(
        _assign_boxes(partitioned_queries, box_size), neighbour_offsets
    ).drop(*_BOX_COLUMNS)
    matches = []
    for boxes, is_finest in levels:
        # Shrink the search radius to the closest stored point, leaving about one box to search.
        distances = _compute_distances(_join_boxes_in_range(probes, boxes))
        min_distances = distances.groupBy(key).agg(F.min("distance").alias("closest"))
        narrowed_probes = probes.join(min_distances, key, "left").selectExpr(
            key, "x", "y", *_ADDRESS_COLUMNS, "least(reach, closest) AS reach"
        )
        candidates = _join_boxes_in_range(narrowed_probes, boxes)
        leaf_matches = _compute_distances(candidates.filter("NOT box.crowded"))
        matches.append(leaf_matches.select(key, "distance", "label"))
        if is_finest:
            break
        child_probes = materialize_with_metrics(
            candidates.filter("box.crowded").selectExpr(
                key, "x", "y", "reach", "box.box_x AS at_x", "box.box_y AS at_y"
            )
        )
        if not child_probes.rows:
            break
        probes = child_probes.frame.repartition(key)
    return first_per_key(union_all(matches), [key], ["distance", "label"])


def cluster_by_distance(points: DataFrame, squared_radius: float) -> DataFrame:
    """Cluster points ``(x, y)`` by single linkage within the radius, adding a ``component`` ID.

    Top-level boxes are small enough that all points in a box are connected. Only links between
    neighbouring boxes have to be found, and one pair of points within the radius is enough.
    """
    box_size = math.sqrt(squared_radius / 2) * (1 - MARGIN)
    levels = _iter_box_levels(points.select("x", "y"), box_size, PAIRED_BOX_POINTS)
    clusters = connected_components(_find_linked_boxes(levels, squared_radius))
    nodes = _assign_boxes(points, box_size).select(
        *points.columns, cell_id(*_BOX_COLUMNS).alias("node")
    )
    return with_component(nodes, clusters).drop("node")


def _find_linked_boxes(levels: Iterator[_Level], squared_radius: float) -> DataFrame:
    """Return top-level box pairs ``(node_a, node_b)`` linked by two points within the radius."""
    forward_offsets = [
        (dx, dy) for dx in (0, 1, 2) for dy in (-2, -1, 0, 1, 2) if (dx, dy) > (0, 0)
    ]
    top_boxes, is_finest = next(levels)
    left_boxes = top_boxes.frame.select(
        "box.box_x",
        "box.box_y",
        F.col("box").alias("a"),
        cell_id(*_ADDRESS_COLUMNS).alias("node_a"),
    )
    pairs = lookup_join(
        _explode_neighbour_addresses(left_boxes, forward_offsets),
        top_boxes,
        _ADDRESS_COLUMNS,
    ).select(
        "node_a",
        cell_id(*_ADDRESS_COLUMNS).alias("node_b"),
        "a",
        F.col("box").alias("b"),
    )
    bounds_in_range = f"{_squared_box_distance_sql('a', 'b')} <= {squared_radius!r}D"
    has_close_pair = F.expr(
        "exists(a.points, p -> exists(b.points, q ->"
        f" (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= {squared_radius!r}D))"
    )
    links = []
    while True:
        candidates = pairs.filter(bounds_in_range).withColumn("linked", has_close_pair)
        if not is_finest:
            candidates = materialize(
                candidates.filter("linked OR a.crowded OR b.crowded")
            )
        links.append(candidates.filter("linked").select("node_a", "node_b"))
        if is_finest:
            break
        unresolved = materialize_with_metrics(
            candidates.join(links[-1], ["node_a", "node_b"], "left_anti").drop("linked")
        )
        if not unresolved.rows:
            break
        child_boxes, is_finest = next(levels)
        pairs = _expand_to_child_boxes(
            _expand_to_child_boxes(unresolved.frame, "a", child_boxes), "b", child_boxes
        )
    return union_all(links)


def _assign_boxes(points: DataFrame, box_size: float) -> DataFrame:
    return points.withColumns(
        {"box_x": cell_index("x", box_size), "box_y": cell_index("y", box_size)}
    )


def _explode_neighbour_addresses(
    df: DataFrame, offsets: list[tuple[int, int]]
) -> DataFrame:
    """Explode each row into one row per neighbouring box address."""
    address_structs = ", ".join(
        f"struct(try_add(box_x, {dx}) AS at_x, try_add(box_y, {dy}) AS at_y)"
        for dx, dy in offsets
    )
    return df.selectExpr("*", f"inline(array({address_structs}))")


def _iter_box_levels(
    points: DataFrame, box_size: float, capacity: int
) -> Iterator[_Level]:
    """Lazily build and yield the levels of the box hierarchy, coarsest first.

    Each row has an address and a ``box``: its position, bounds, ``points`` and ``crowded``. Below a
    crowded box, points are deduplicated by position, keeping the minimum of each other column.
    """
    extra_fields = [field for field in points.schema if field.name not in ("x", "y")]
    point_columns = ["x", "y", *(field.name for field in extra_fields)]
    bounds = list(map(F.expr, _BOUNDS_EXPRS))
    point_array = F.collect_list(F.struct(*point_columns)).alias("points")

    for depth in range(MAX_SPLITS + 1):
        binned_points = _assign_boxes(
            points.select(*point_columns), box_size / 2 ** (SPLIT_BITS * depth)
        )
        crowded_boxes = materialize_with_metrics(
            binned_points.groupBy(*_BOX_COLUMNS)
            .agg(
                *bounds,
                _aggregate_extreme_points(extra_fields),
                (F.count("*") > capacity).alias("crowded"),
            )
            .filter(F.col("crowded") & F.lit(depth < MAX_SPLITS))
        )
        leaf_points = (
            lookup_join(binned_points, crowded_boxes, _BOX_COLUMNS, "left_anti")
            if crowded_boxes.rows
            else binned_points
        )
        boxes = (
            leaf_points.groupBy(*_BOX_COLUMNS)
            .agg(*bounds, point_array, F.lit(False).alias("crowded"))
            .unionByName(crowded_boxes.frame)
        )
        shift = SPLIT_BITS if depth else 0
        address_exprs = (f"box_{axis} >> {shift} AS at_{axis}" for axis in "xy")
        yield _Level(
            materialize_with_metrics(
                boxes.selectExpr(*address_exprs, "struct(*) AS box")
            ),
            not crowded_boxes.rows,
        )
        if not crowded_boxes.rows:
            return
        points_by_position = lookup_join(
            binned_points, crowded_boxes, _BOX_COLUMNS, "left_semi"
        ).groupBy("x", "y")
        min_exprs = (F.min(field.name).alias(field.name) for field in extra_fields)
        points = materialize(
            points_by_position.agg(F.count("*").alias("_copies"), *min_exprs)
        )


def _aggregate_extreme_points(extra_fields: list[StructField]) -> Column:
    """Aggregate a box's west, east, south and north extreme points, with other fields null."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in extra_fields
    ]
    coordinate_exprs = [
        ("min(x)", "min_by(y, x)"),
        ("max(x)", "max_by(y, x)"),
        ("min_by(x, y)", "min(y)"),
        ("max_by(x, y)", "max(y)"),
    ]
    points = (
        F.struct(F.expr(x).alias("x"), F.expr(y).alias("y"), *null_columns)
        for x, y in coordinate_exprs
    )
    return F.array(*points).alias("points")


def _squared_box_distance_sql(a: str, b: str) -> str:
    """Return SQL for the squared distance between the bounds of two boxes."""
    dx = f"greatest({a}.west - {b}.east, {b}.west - {a}.east, 0D)"
    dy = f"greatest({a}.south - {b}.north, {b}.south - {a}.north, 0D)"
    return f"{dx} * {dx} + {dy} * {dy}"


def _join_boxes_in_range(probes: DataFrame, boxes: MaterializedTable) -> DataFrame:
    """Join each query to the boxes at its address whose bounds are within its search radius."""
    dx = "greatest(box.west - x, x - box.east, 0D)"
    dy = "greatest(box.south - y, y - box.north, 0D)"
    candidates = lookup_join(probes, boxes, _ADDRESS_COLUMNS)
    return candidates.filter(f"sqrt({dx} * {dx} + {dy} * {dy}) <= reach")


def _compute_distances(candidates: DataFrame) -> DataFrame:
    """Explode box points, add ``distance`` and ``label``, and keep those in the search radius."""
    distance = F.expr("sqrt((p.x - x) * (p.x - x) + (p.y - y) * (p.y - y))")
    return (
        candidates.withColumn("p", F.explode("box.points"))
        .withColumns({"distance": distance, "label": F.col("p.label")})
        .filter("distance <= reach")
    )


def _expand_to_child_boxes(
    pairs: DataFrame, end: str, child_boxes: MaterializedTable
) -> DataFrame:
    """Expand each pair whose ``end`` box is crowded into one pair per child of that box."""
    parents = pairs.filter(f"{end}.crowded").withColumns(
        {"at_x": F.col(f"{end}.box_x"), "at_y": F.col(f"{end}.box_y")}
    )
    children = lookup_join(parents, child_boxes, _ADDRESS_COLUMNS).withColumn(
        end, F.col("box")
    )
    return pairs.filter(f"NOT {end}.crowded").unionByName(
        children.select(*pairs.columns)
    )
