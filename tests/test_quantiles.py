import random
import statistics

from pyspark.sql import functions as F

from bandledger.operators.quantiles import (
    count_below,
    group_medians,
    compute_weighted_percentiles,
)
from tests.building import frame
from tests.comparing import assert_rows_equal, collect_sorted_rows

rng = random.Random(1)

GROUPS = {
    "one": [5.0],
    "even": [1.0, 2.0],
    "nulls": [None] * 30,
    "constant": [7.0] * 50,
    "split": [1.0] * 20 + [1e9] * 20,
    "signed": [rng.uniform(-1e3, 1e3) for _ in range(301)] + [None, 0.0, -0.0],
    "extreme": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)],
    "clumped": [1000 + rng.random() * 1e-6 for _ in range(400)] + [1000.5, 999.9],
}


def median(values):
    non_null = [value for value in values if value is not None]
    return statistics.median(non_null) if non_null else None


def test_medians_are_exact(spark, either_limits):
    rows = [
        (key, v, position) for key in GROUPS for position, v in enumerate(GROUPS[key])
    ]
    actual = group_medians(
        frame(spark, "k string, v double, position bigint", rows),
        ["k"],
        {"of_v": "v", "of_position": "position"},
        [F.count("*").alias("size")],
    )
    expected = [(key, len(v), median(v), (len(v) - 1) / 2) for key, v in GROUPS.items()]
    assert collect_sorted_rows(actual) == sorted(expected)


def test_weighted_median_matches_median_of_repeated_rows(spark, either_limits):
    rows = [
        (key, v, rng.randint(1, 9)) for key in ("even", "signed") for v in GROUPS[key]
    ]
    weighted_df = frame(spark, "k string, v double, n bigint", rows)
    actual = group_medians(weighted_df, ["k"], {"m": "v"}, weight="n")
    expected = [
        (key, median([v for k, v, n in rows if k == key for _ in range(n)]))
        for key in ("even", "signed")
    ]
    assert_rows_equal(actual, expected)


def test_weighted_percentiles_are_never_interpolated(spark, tight_limits):
    rows = [
        ("edge", 1, 1),
        ("edge", 2, 4),
        ("edge", 3, 4),
        ("edge", 4, 1),
        ("edge", None, 99),
    ]
    rows += [
        ("many", 10**6 + rng.randrange(500), rng.randint(1, 30)) for _ in range(300)
    ]
    expanded = sorted(v for k, v, n in rows if k == "many" for _ in range(n))
    percentiles = {"p10": 10, "p50": 50, "p90": 90}
    weighted_df = frame(spark, "k string, v int, n int", rows)
    actual = compute_weighted_percentiles(weighted_df, ["k"], "v", "n", percentiles)
    expected_many = [
        expanded[-(-len(expanded) * percentile // 100) - 1]
        for percentile in percentiles.values()
    ]
    assert collect_sorted_rows(actual) == [("edge", 1, 2, 3), ("many", *expected_many)]


def test_count_below_counts_strictly_smaller_values_per_group(spark):
    population = [("a", float(rng.randrange(-50, 5000))) for _ in range(500)] + [
        ("b", 1.0)
    ]
    queries = (
        [("a", v) for v in (-99.0, 0.0, 0.0, 777.5, 1e9)]
        + population[:20]
        + [("c", 1.0)]
    )
    actual = count_below(
        frame(spark, "k string, v double", queries),
        frame(spark, "k string, v double", population),
        ["k"],
        "v",
        "below",
    )
    assert_rows_equal(
        actual,
        [(k, v, sum(g == k and w < v for g, w in population)) for k, v in queries],
    )
