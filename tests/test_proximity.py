import math
import random

from bandledger.operators.proximity import cluster_by_distance, find_nearest_within
from tests import brute_force
from tests.building import frame
from tests.comparing import assert_rows_equal, collect_sorted_rows


def generate_gaussian_points(rng, count, x, y, stddev):
    return [(rng.gauss(x, stddev), rng.gauss(y, stddev)) for _ in range(count)]


def test_nearest_site_matches_brute_force(spark, either_limits):
    rng = random.Random(4)
    coords = generate_gaussian_points(rng, 150, 0, 0, 4) + generate_gaussian_points(
        rng, 300, 1, 1, 0.1
    )
    coords += [(20.0, 20.0)] * 100 + [(30.0, 30.5), (30.0, 29.5), (41.0, 40.0)]
    sites = [(x, y, label) for label, (x, y) in enumerate(coords)]
    queries = generate_gaussian_points(rng, 100, 0, 0, 5) + generate_gaussian_points(
        rng, 100, 1, 1, 0.5
    )
    queries += [(20.0, 20.1), (30.0, 30.0), (40.0, 40.0), (39.999, 40.0), (1e18, 0.0)]

    expected = []
    for query_id, (x, y) in enumerate(queries):
        nearest = min(
            (math.sqrt((sx - x) ** 2 + (sy - y) ** 2), label) for sx, sy, label in sites
        )
        if nearest[0] <= 1:
            expected.append((query_id, *nearest))
    actual = find_nearest_within(
        frame(
            spark,
            "id int, x double, y double",
            [(n, *q) for n, q in enumerate(queries)],
        ),
        frame(spark, "x double, y double, label int", sites),
        "id",
        radius=1.0,
    )
    assert_rows_equal(actual, expected)


def test_clusters_match_brute_force(spark, either_limits):
    rng = random.Random(5)
    coords = (
        generate_gaussian_points(rng, 150, 0, 0, 8)
        + generate_gaussian_points(rng, 300, 0, 0, 0.3)
        + [(50.0, 50.0)] * 100
    )
    coords += [(100.0 + step, 0.0) for step in range(60)] + [(160.001, 0.0)]
    # Pairs of dense parallel lines just over the radius apart; one interior point connects the second pair.
    for x in (200, 210):
        offsets = [step / 250 for step in range(100)]
        coords += [(x + d, 0.4 - d) for d in offsets] + [
            (x + 0.71 + d, 1.11 - d) for d in offsets
        ]
    coords.append((210.205, 0.205))
    points = dict(enumerate(coords))

    points_df = frame(
        spark, "id int, x double, y double", [(n, *p) for n, p in points.items()]
    )
    actual = brute_force.group_by_label(
        collect_sorted_rows(
            cluster_by_distance(points_df, squared_radius=1.0).select("id", "component")
        )
    )
    assert actual == brute_force.find_connected_components(
        points, brute_force.find_pairs_within_radius(points, 1.0)
    )
    assert {100, 201} <= set(map(len, actual))
