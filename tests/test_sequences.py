import random
from itertools import groupby

from pyspark.sql import functions as F

from bandledger.operators.sequences import (
    TimeSlices,
    find_flagged_runs,
    merge_sessions,
    compute_trailing_totals,
)
from tests.building import frame
from tests.comparing import assert_rows_equal


def test_time_slice_size_is_bounded_for_bursty_events(spark, tight_limits):
    timestamps = (
        [1800.0 * n for n in range(50)]
        + [5000 + n / 1e4 for n in range(400)]
        + [7.0] * 99
    )
    events = frame(spark, "k int, ts double", [(1, ts) for ts in timestamps])
    slice_counts = (
        TimeSlices(events, ["k"], "ts")
        .assign(events.distinct())
        .groupBy("slice")
        .count()
    )
    assert slice_counts.filter("count > 10").isEmpty()


def test_finds_flagged_runs_within_and_across_slices(spark, either_limits):
    rng = random.Random(6)
    rows, expected = [], []
    for key, seconds, flip_probability in [
        ("dense", 9e3, 0.4),
        ("sparse", 3e6, 0.4),
        ("steady", 2e5, 0.03),
    ]:
        events, flagged = [], True
        for ts in sorted(rng.uniform(-seconds, seconds) for _ in range(300)):
            events.append((key, ts, flagged, rng.randrange(10**12)))
            flagged ^= rng.random() < flip_probability
        runs = [list(run) for _, run in groupby(events, lambda event: event[2])]
        for run, next_start_ts in zip(runs, [*(run[0][1] for run in runs[1:]), None]):
            if run[0][2]:
                expected.append(
                    (key, run[0][3], run[0][1], run[-1][1], len(run), next_start_ts)
                )
        rows += events + [
            (key, ts, not bad, event_id + 1) for _, ts, bad, event_id in events[::7]
        ]
    events = frame(spark, "k string, ts double, bad boolean, id bigint", rows)
    assert_rows_equal(find_flagged_runs(events, "k", F.col("bad"), "id"), expected)


def test_trailing_totals_include_window_start_and_exclude_current_timestamp(
    spark, either_limits
):
    rng = random.Random(7)
    timestamps = {float(rng.randrange(-300, 900)) for _ in range(300)} | {
        5000.0,
        5240.0,
        5480.5,
    }
    rows = [
        (key, ts, rng.randrange(100))
        for ts in timestamps
        for key in rng.choices("abc", k=3)
    ]

    def compute_expected_total(key, ts):
        values = [v for k, t, v in rows if k == key and ts - 240 <= t < ts]
        return sum(values) if values else None

    events = frame(spark, "k string, ts double, v int", rows)
    actual = compute_trailing_totals(events, "k", 240, {"s": F.col("v")})
    assert_rows_equal(
        actual, {(key, ts, compute_expected_total(key, ts)) for key, ts, _ in rows}
    )


def test_sessions_merge_at_exact_gap_and_when_nested(spark):
    intervals = [
        (0, 0),
        (10, 10),
        (20.5, 20.5),
        (100, 190),
        (120, 125),
        (200, 200),
        (211, 211),
    ]
    sessions_df = frame(
        spark,
        "k int, start_ts double, end_ts double, n int",
        [(1, *interval, 1) for interval in intervals],
    )
    assert_rows_equal(
        merge_sessions(sessions_df, "k", 10, [F.sum("n").alias("n")]),
        [
            (1, 0.0, 10.0, 2),
            (1, 20.5, 20.5, 1),
            (1, 100.0, 200.0, 3),
            (1, 211.0, 211.0, 1),
        ],
    )
