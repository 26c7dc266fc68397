import json
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from bandledger.jobs.site import boundary_catalog, simplify_boundaries
from bandledger.jobs.site_sql import BOUNDARY_CATALOG
from bandledger.operators import quadtree, simplify
from bandledger.operators.box_tree import BoxTree
from bandledger.operators.containment import RegionIndex
from bandledger.operators.simplify import simplify_outlines
from bandledger.sinks.files import write_features
from bandledger.sources.schemas import BOUNDARIES
from bandledger.sources.tables import read_table
from tests import brute_force
from tests.awkward import OUTLINES
from tests.building import box, frame, make_table_df
from tests.comparing import assert_matches_sql, assert_rows_equal


def generate_jagged_ring(rng, num_vertices):
    angles = [2 * math.pi * step / num_vertices for step in range(num_vertices)]
    radii = [rng.uniform(0.3, 2.5) for _ in angles]
    ring = [[1 + r * math.cos(a), 1 + r * math.sin(a)] for a, r in zip(angles, radii)]
    return [*ring, ring[0]]


def assert_located(spark, cell_size):
    rng = random.Random(3)
    outlines = {**OUTLINES, "JAGGED": [[generate_jagged_ring(rng, 60)]]}
    points = [(x / 4, y / 4) for x in range(-14, 19) for y in range(-6, 15)]
    points += [(rng.uniform(-2, 4), rng.uniform(-2, 4)) for _ in range(400)]
    points += [
        *map(tuple, outlines["JAGGED"][0][0]),
        (179.25, 0.5),
        (-179.25, 0.5),
        (100.0, 0.5),
    ]
    expected = [
        (x, y, state)
        for x, y in points
        for state, polygons in outlines.items()
        if brute_force.strictly_contains(polygons, x, y)
    ]
    regions_df = make_table_df(
        spark, BOUNDARIES, "state_usps polygons", *outlines.items()
    )
    points_df = frame(
        spark,
        "x double, y double",
        [*points, (None, 1.0), (1.0, None), (1e300, -1e300)],
    )
    index = RegionIndex.build(regions_df, "state_usps", cell_size)
    assert_rows_equal(index.locate(points_df, "x", "y"), expected)
    return index


@pytest.mark.parametrize("cell_size", [0.1, 0.25, 1.0, 50.0])
def test_containment_with_borders_holes_islands_and_overlaps(spark, cell_size):
    assert_located(spark, cell_size)


def test_containment_with_index_too_large_to_broadcast(spark, no_broadcast):
    assert_located(spark, 1.0)


@pytest.mark.parametrize("cell_size", [1.0, 50.0])
def test_containment_with_deeply_subdivided_cells(spark, monkeypatch, cell_size):
    monkeypatch.setattr(quadtree, "CELL_EDGES", 3)
    cells_df = assert_located(spark, cell_size).tree.cells.frame
    assert (
        cells_df.filter("size(_edges) > 3").isEmpty()
        and not cells_df.filter("_step > 1").isEmpty()
    )


def generate_coastline(
    num_vertices: int, radius: float, roughness: float
) -> np.ndarray:
    """Generate a closed ring with inlets at several scales, the smallest a few vertices wide."""
    angles = np.linspace(0, 2 * np.pi, num_vertices, endpoint=False)
    waves = (
        np.sin(angles * (num_vertices // width)) * width / num_vertices
        for width in (7, 90, 1100)
    )
    radii = radius * (1 + roughness * sum(waves))
    ring = np.column_stack([radii * np.cos(angles), radii * np.sin(angles)])
    return np.vstack([ring, ring[:1]])


def test_detailed_coastline_stays_within_cell_edge_limit(spark):
    ring = generate_coastline(30_000, 0.3, 2)
    rng = np.random.default_rng(1)
    coastal_points = (
        ring[rng.integers(len(ring), size=300)] + rng.normal(size=(300, 2)) * 2e-4
    )
    points = [
        *coastal_points.tolist(),
        *rng.uniform(-0.4, 0.4, (100, 2)).tolist(),
        *ring[:9].tolist(),
    ]
    polygons = [[ring.tolist()]]
    regions_df = make_table_df(
        spark, BOUNDARIES, "state_usps polygons", ("AK", polygons)
    )
    index = RegionIndex.build(regions_df, "state_usps")
    assert index.tree.cells.frame.filter(
        f"size(_edges) > {quadtree.CELL_EDGES}"
    ).isEmpty()
    assert_rows_equal(
        index.locate(frame(spark, "x double, y double", points), "x", "y"),
        [
            (x, y, "AK")
            for x, y in points
            if brute_force.strictly_contains(polygons, x, y)
        ],
    )


@pytest.mark.parametrize("count", [1, 8, 9, 3000])
def test_box_tree_overlap_query_matches_brute_force(count):
    rng = np.random.default_rng(count)
    corners = rng.integers(0, 60, (count + 1500, 2))
    random_boxes = np.hstack([corners, corners + rng.integers(0, 4, corners.shape)])
    boxes = random_boxes[:count]
    queries = random_boxes[count:]
    for query, matches in zip(
        queries, BoxTree(boxes).overlapping(queries), strict=True
    ):
        overlap_mask = ((boxes[:, :2] <= query[2:]) & (boxes[:, 2:] >= query[:2])).all(
            axis=1
        )
        assert sorted(matches) == np.flatnonzero(overlap_mask).tolist()


def test_simplification_scales_near_linearly_with_vertex_count(monkeypatch):
    operation_counts = []
    original_farthest = simplify._farthest
    original_conflicts = simplify._conflicts

    def spy_farthest(ring, first, last, margin=0):
        operation_counts[-1] += last - first
        return original_farthest(ring, first, last, margin)

    def spy_conflicts(polyline, starts, ends):
        operation_counts[-1] += len(polyline) * len(starts)
        return original_conflicts(polyline, starts, ends)

    monkeypatch.setattr(simplify, "_farthest", spy_farthest)
    monkeypatch.setattr(simplify, "_conflicts", spy_conflicts)
    for num_vertices in (4000, 16_000):
        operation_counts.append(0)
        sawtooth = [[n * 0.01, -99 + n % 2 * 0.05] for n in range(num_vertices)] + [
            [0, -200],
            [0, -99],
        ]
        simplify._simplify_outline(
            [
                [generate_coastline(num_vertices, num_vertices / 1000, 3)],
                [np.array(sawtooth)],
            ],
            0.01,
        )
    assert operation_counts[1] < 5 * operation_counts[0]


def assert_valid_simplification(polygons, simplified, tolerance):
    original_rings = [ring for polygon in polygons for ring in polygon]
    simplified_rings = [ring for polygon in simplified for ring in polygon]
    assert list(map(len, polygons)) == list(map(len, simplified))
    for original, ring in zip(original_rings, simplified_rings):
        assert len(ring) >= 4 and ring[0] == ring[-1]
        remaining = iter(original)
        assert all(vertex in remaining for vertex in ring)
        assert brute_force.distances_to_line(original, ring).max() <= tolerance
    assert brute_force.count_crossings(simplified_rings) == 0
    for ring_index, (original, ring) in enumerate(
        zip(original_rings, simplified_rings)
    ):
        for start, *_ in (
            simplified_rings[:ring_index] + simplified_rings[ring_index + 1 :]
        ):
            assert brute_force.classify_point_in_ring(
                ring, *start
            ) == brute_force.classify_point_in_ring(original, *start)


BULGING_SHELL = [
    [0, 0],
    [0.4, 0],
    [0.5, -0.009],
    [0.6, 0],
    [1, 0],
    [1, 1],
    [0, 1],
    [0, 0],
]
DENTED_SHELL = [
    [0, 0],
    [0.4, 0],
    [0.5, 0.009],
    [0.6, 0],
    [1, 0],
    [1, 1],
    [0, 1],
    [0, 0],
]
EDGE_CASE_POLYGONS = {
    "hole in a bulge": [[BULGING_SHELL, box(0.499, -0.004, 0.501, -0.002)]],
    "hole across a bulge": [[BULGING_SHELL, box(0.49, -0.002, 0.51, 0.5)]],
    "islet in a dent": [[DENTED_SHELL], [box(0.499, 0.002, 0.501, 0.004)]],
    "spike into own bulge": [[[*BULGING_SHELL[:6], [0.5, -0.005], [0, 1], [0, 0]]]],
    "spike onto the shortcut": [[[*BULGING_SHELL[:6], [0.5, 0], [0, 1], [0, 0]]]],
    "islet with a lake": [[box(0, 0, 0.004, 0.004), box(0.0005, 0.003, 0.001, 0.0035)]],
    "plain": [[BULGING_SHELL]],
}


def test_simplification_keeps_vertices_required_for_valid_topology(spark):
    regions_df = make_table_df(
        spark, BOUNDARIES, "state_usps polygons", *EDGE_CASE_POLYGONS.items()
    )
    rows_by_case = {
        row.state_usps: row
        for row in simplify_outlines(regions_df, "state_usps", 0.01).collect()
    }
    for row in rows_by_case.values():
        assert_valid_simplification(row.polygons, row.thinned, 0.01)
    assert rows_by_case["plain"].thinned == [[box(0, 0, 1, 1)]]
    assert [0.5, -0.009] in rows_by_case["spike onto the shortcut"].thinned[0][0]


def test_simplification_preserves_topology_of_tightly_nested_rings(spark):
    rng = random.Random(9)
    angles = [2 * math.pi * step / 80 for step in range(80)]

    def generate_nested_rings():
        radii, rings = [rng.uniform(0.03, 0.06) for _ in angles], []
        for _ in range(4):
            radii = [radius - rng.uniform(0.0005, 0.006) for radius in radii]
            ring = [
                [r * math.cos(angle), r * math.sin(angle)]
                for angle, r in zip(angles, radii)
            ]
            start = rng.randrange(len(ring))
            rings.append(ring[start:] + ring[: start + 1])
        return [rings[:2], rings[2:]]

    outlines = [(str(i), generate_nested_rings()) for i in range(60)]
    regions_df = make_table_df(spark, BOUNDARIES, "state_usps polygons", *outlines)
    for row in simplify_outlines(regions_df, "state_usps", 0.02).collect():
        assert_valid_simplification(row.polygons, row.thinned, 0.02)


def test_boundary_catalog_from_geojson(spark, data_dir, tmp_path):
    path = str(tmp_path / "outlines.geojsonl")
    write_features(read_table(spark, data_dir, BOUNDARIES), path)
    assert_matches_sql(boundary_catalog(spark, path), data_dir, BOUNDARY_CATALOG)
    filtered_df = boundary_catalog(spark, path, allow=["PR", "TX"], deny=["TX"])
    assert_rows_equal(filtered_df.select("state_usps").distinct(), [("PR",)])


def test_simplified_boundaries_are_valid_and_compact(spark, data_dir):
    rings = sorted(simplify_boundaries(spark, data_dir).collect())
    baseline_vertex_count = 0
    for state in pq.read_table(f"{data_dir}/boundaries.parquet").to_pylist():
        simplified = [[] for _ in state["polygons"]]
        for row in (row for row in rings if row.state_usps == state["state_usps"]):
            original = state["polygons"][row.polygon_index][row.ring_index]
            simplified[row.polygon_index].append(json.loads(row.ring_json))
            assert row.vertices_in == len(original)
            assert row.vertices_out == len(json.loads(row.ring_json))
            baseline_vertex_count += len(
                brute_force.simplify_douglas_peucker(original, 0.01)
            )
        assert_valid_simplification(state["polygons"], simplified, 0.01)
    assert sum(row.vertices_out for row in rings) <= 1.1 * baseline_vertex_count
