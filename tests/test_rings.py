"""Test ring validation on synthetic boundaries, most of them intentionally invalid."""

import random
from itertools import combinations, groupby, product

import pytest

from bandledger.jobs import quality, quality_sql
from bandledger.operators import quadtree
from bandledger.operators.rings import check_rings
from bandledger.sources.schemas import BOUNDARIES
from tests.brute_force import classify_point_in_ring
from tests.building import box, records, make_table_df, write_table
from tests.comparing import assert_matches_sql, assert_rows_equal


def orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def crosses(e, f):
    return (
        orientation(*e, f[0]) * orientation(*e, f[1]) < 0
        and orientation(*f, e[0]) * orientation(*f, e[1]) < 0
    )


def touches(e, f):
    return any(
        orientation(*e, endpoint) == 0 and min(e) <= endpoint <= max(e)
        for endpoint in f
    )


def brute_force(name, polygons):
    closed_rings = {
        (p, r): [vertex for vertex, _ in groupby(ring + ring[:1])]
        for p, polygon in enumerate(polygons)
        for r, ring in enumerate(polygon)
    }
    edges_by_ring = {
        key: list(zip(ring, ring[1:])) for key, ring in closed_rings.items()
    }
    for (p, r), edges in edges_by_ring.items():
        is_open = polygons[p][r][0] != polygons[p][r][-1]
        pairs = combinations(enumerate(edges), 2)
        non_adjacent = [
            (e, f) for (i, e), (j, f) in pairs if j - i not in (1, len(edges) - 1)
        ]
        self_intersections = sum(
            crosses(e, f) or touches(e, f) or touches(f, e) for e, f in non_adjacent
        )
        other_edges = [
            edge
            for key, ring in edges_by_ring.items()
            if key != (p, r)
            for edge in ring
        ]
        ring_crossings = sum(crosses(e, f) for e, f in product(edges, other_edges))
        is_hole_outside = r > 0 and any(
            classify_point_in_ring(closed_rings[p, 0], *v) == "outside"
            for v in closed_rings[p, r]
        )
        passed = len(edges) >= 3 and not (
            is_open or self_intersections or ring_crossings or is_hole_outside
        )
        yield name, p, r, is_open, len(
            edges
        ), self_intersections, ring_crossings, is_hole_outside, passed


def generate_random_outlines(
    count: int, max_vertices: int, grid_size: int
) -> list[tuple]:
    """Generate outlines on a coarse grid so touching edges, overlaps and duplicate vertices are common."""
    rng = random.Random(count)

    def make_ring():
        num_vertices = rng.randint(3, max_vertices)
        points = [
            [rng.randrange(grid_size) / 2 for _ in "xy"] for _ in range(num_vertices)
        ]
        return points + points[: rng.randint(0, 1)]

    def make_polygon():
        return [make_ring() for _ in range(rng.randint(1, 3))]

    return [
        (str(n), [make_polygon() for _ in range(rng.randint(1, 2))])
        for n in range(count)
    ]


def run_ring_checks(spark, outlines):
    boundaries_df = make_table_df(spark, BOUNDARIES, "state_usps polygons", *outlines)
    return check_rings(boundaries_df, ["state_usps"])


def test_random_rings_match_brute_force_and_sql(spark, tmp_path, caplog):
    outlines = generate_random_outlines(150, 7, 6)
    write_table(tmp_path, BOUNDARIES, records("state_usps polygons", *outlines))
    rings = quality.check_boundary_rings(spark, str(tmp_path / "boundaries.parquet"))
    assert_rows_equal(
        rings, [row for outline in outlines for row in brute_force(*outline)]
    )
    assert_matches_sql(rings, tmp_path, quality_sql.CHECK_BOUNDARY_RINGS)
    assert "Invalid rings in '0', '1'" in caplog.text


def test_dense_quadtree_cells_keep_all_pairs_with_coincident_edges(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(quadtree, "CELL_EDGES", 6)
    monkeypatch.setattr(quadtree, "MOST_STEPS", 3)
    outlines = [
        *generate_random_outlines(4, 40, 50),
        ("back and forth", [[[[0, 0], [9, 3]] * 10]]),
    ]
    rings = run_ring_checks(spark, outlines)
    assert_rows_equal(
        rings, [row for outline in outlines for row in brute_force(*outline)]
    )
    assert "lie too close" in caplog.text


@pytest.mark.parametrize("unit", [1, 100_000])
def test_detects_each_ring_defect_in_degrees_or_metres(spark, unit):
    def make_square(low, high):
        return box(*(unit * bound for bound in (low, low, high, high)))

    a, b, c, d, _ = make_square(0, 4)
    touching_hole = [a, [unit, unit * 2], [unit * 2, unit], a]
    invalid_vertices = [[None, 1], [float("nan"), 1]]
    cases = {
        "sound": ([[make_square(0, 4), touching_hole]], (False, 3, 0, 0, False, True)),
        "stutter": ([[[a, a, b, b, c, a, a]]], (False, 3, 0, 0, False, True)),
        "open": ([[[a, b, c, d]]], (True, 4, 0, 0, False, False)),
        "bow tie": ([[[a, c, b, d, a]]], (False, 4, 1, 0, False, False)),
        "hole across": (
            [[make_square(0, 4), make_square(3, 5)]],
            (False, 4, 0, 2, True, False),
        ),
        "hole outside": (
            [[make_square(0, 4), make_square(8, 9)]],
            (False, 4, 0, 0, True, False),
        ),
        "point": ([[[a]]], (False, 0, 0, 0, False, False)),
        "empty": ([[[]]], (False, 0, 0, 0, False, False)),
        "null ring": ([[None]], (False, 0, 0, 0, False, False)),
        "null vertex": (
            [[[a, b, *invalid_vertices, c, a]]],
            (False, 3, 0, 0, False, False),
        ),
    }
    outlines = [(name, polygons) for name, (polygons, _) in cases.items()] + [
        ("none", None)
    ]
    rings = run_ring_checks(spark, outlines)
    last_rings = {row[0]: row[3:] for row in sorted(rings.collect())}
    assert last_rings == {name: expected for name, (_, expected) in cases.items()}


def test_dataset_boundaries_are_valid(spark, data_dir, caplog):
    rings = quality.check_boundary_rings(spark, f"{data_dir}/boundaries.parquet")
    assert_matches_sql(rings, data_dir, quality_sql.CHECK_BOUNDARY_RINGS)
    assert "Invalid" not in caplog.text
