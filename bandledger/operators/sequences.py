"""Time series operators that avoid sorting a large series in a single task.

Skewed keys are partitioned into time slices, with narrower slices where the measured row density
is higher. Row-level work runs within a slice, and only one or two rows per slice reach the step
that processes the whole series. Rows with the same timestamp are aggregated first, so duplicates
cannot skew a slice either.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandledger.functions.grid import cell_index
from bandledger.operators.joins import lookup_join, union_all
from bandledger.workspace import MaterializedTable, materialize_with_metrics

# A slice exceeding ``SLICE_ROWS`` is split into ``CUT_FINENESS`` times as many sub-slices as
# uniformly distributed rows would need.
SLICE_ROWS = 200_000
CUT_FINENESS = 16


class TimeSlices:
    """Per-key time partitions, each limited in row count unless it covers a single timestamp."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], time_col: str):
        self._keys = [*keys, "slice"]
        self._time = time_col
        self.cuts: list[MaterializedTable] = []
        slice_aggs = [
            F.min(time_col).alias("_low"),
            F.max(time_col).alias("_high"),
            F.ceil(F.count("*") / SLICE_ROWS).alias("_shares"),
        ]
        while True:
            slices = self.assign(rows).groupBy(*self._keys).agg(*slice_aggs)
            oversized = materialize_with_metrics(
                slices.filter("_shares > 1 AND _low < _high")
            )
            if not oversized.rows:
                break
            self.cuts.append(oversized)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a ``slice`` ID for each row's interval within its key. IDs are not in time order."""
        sub_slice_sql = (
            f"floor(({self._time} - _low) / (_high - _low) * _shares * {CUT_FINENESS})"
        )
        slice_id_sql = (
            f"if(_shares IS NULL, slice, xxhash64(slice, {sub_slice_sql})) AS slice"
        )
        sliced = rows.selectExpr("*", "0L AS slice")
        for split in self.cuts:
            sliced = lookup_join(sliced, split, self._keys, "left").selectExpr(
                *rows.columns, slice_id_sql
            )
        return sliced


def find_flagged_runs(
    events: DataFrame, key: str, flag: Column, event_id: str
) -> DataFrame:
    """Find the maximal runs of consecutive flagged events in each series, ordered by ``ts``.

    Events with the same timestamp are deduplicated, keeping the lowest ID. Returns the key,
    ``first_id``, ``start_ts``, ``end_ts``, ``events`` and ``next_ts`` (the timestamp of the first
    event after the run, if any).
    """
    deduplicated = events.groupBy(key, "ts").agg(
        F.min(event_id).alias("first_id"), F.min_by(flag, event_id).alias("flagged")
    )
    slices = TimeSlices(events, [key], "ts")
    single_event_runs = slices.assign(deduplicated).selectExpr(
        key,
        "slice",
        "flagged",
        "first_id",
        "ts AS start_ts",
        "ts AS end_ts",
        "1 AS events",
        "double(NULL) AS next_ts",
    )
    # Runs that touch neither slice boundary are complete and stay in their slice. An unflagged run
    # is only needed at the start of a slice, where it terminates the previous slice's last run.
    partial_runs = (
        _merge_partial_runs(single_event_runs, key)
        .filter("flagged OR run = 1")
        .withColumn("slice", F.expr("if(run > 1 AND next_ts IS NOT NULL, slice, NULL)"))
    )
    runs = _merge_partial_runs(partial_runs, key).filter("flagged")
    return runs.select(key, "first_id", "start_ts", "end_ts", "events", "next_ts")


def _merge_partial_runs(partial_runs: DataFrame, key: str) -> DataFrame:
    """Merge each partial run into the previous one if that is still open and has the same flag."""
    ordered_window = Window.partitionBy(key, "slice").orderBy("start_ts")
    prev_open_flag = F.lag(F.expr("if(next_ts IS NULL, flagged, NULL)")).over(
        ordered_window
    )
    with_boundaries = partial_runs.withColumns(
        {
            "starts": (~prev_open_flag.eqNullSafe(F.col("flagged"))).cast("int"),
            "following": F.coalesce("next_ts", F.lead("start_ts").over(ordered_window)),
        }
    )
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_boundaries.withColumn("run", F.sum("starts").over(running_window))
        .groupBy(key, "slice", "run", "flagged")
        .agg(
            F.min_by("first_id", "start_ts").alias("first_id"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("events").alias("events"),
            F.max_by("following", "start_ts").alias("next_ts"),
        )
    )


def compute_trailing_totals(
    events: DataFrame,
    key: str,
    span: int,
    totals: Mapping[str, Column],
    timestamp_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute rolling sums over ``[ts - span, ts)`` per series and ``ts``, or null if it is empty.

    ``totals`` maps an output name to the expression to sum. ``timestamp_aggs`` holds additional
    aggregates over the events at exactly ``ts``.

    Time is divided into fixed-width spans, so each trailing window consists of a suffix of the
    previous span and a prefix of the current one. Both are running sums, so unlike with a sliding
    frame, the cost per row does not grow with the number of rows in the window.
    """

    def replicate_to_next_span(rows: DataFrame) -> DataFrame:
        """Emit each row in its own span and in the next, where it leaves the trailing window."""
        span_index = f"floor(ts / {span})"
        stack_sql = (
            f"stack(2, true, {span_index}, ts - {span}, false, {span_index} + 1, ts)"
        )
        return rows.selectExpr("*", f"{stack_sql} AS (_current, _span, _since)")

    slices = TimeSlices(replicate_to_next_span(events), [key, "_span"], "_since")
    sums = [F.sum(amount).alias(name) for name, amount in totals.items()]
    per_timestamp = events.groupBy(key, "ts").agg(*sums, *timestamp_aggs)
    rows = slices.assign(replicate_to_next_span(per_timestamp))
    if slices.cuts:
        sliced = slices.assign(replicate_to_next_span(events))
        rows = union_all([rows, _sum_other_slices(sliced, [key, "_span"], totals)])

    slice_window = Window.partitionBy(key, "_span", "slice")
    suffix_window = slice_window.orderBy(F.desc("_since")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = slice_window.orderBy("ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_sums = {
        f"_{n}": F.sum(F.expr(f"if(_current, NULL, {n})")).over(suffix_window)
        for n in totals
    }
    return (
        rows.withColumns(suffix_sums)
        .filter("_current")
        .withColumns({n: F.sum(n).over(prefix_window) for n in totals})
        .withColumns({n: F.expr(f"coalesce({n} + _{n}, {n}, _{n})") for n in totals})
        .select(*per_timestamp.columns)
    )


def _sum_other_slices(
    rows: DataFrame, keys: list[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Return one offset row per slice, to be included in all of that slice's suffix sums.

    The offset totals the current-span rows of earlier slices and previous-span rows of later ones.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("_since")
    is_current = F.col("_current")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = ordered_window.orderBy(F.desc("_since")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_slice = rows.groupBy(*keys, "slice").agg(
        F.min("_since").alias("_since"),
        *(
            F.sum(F.when(is_current, amount)).alias(name)
            for name, amount in totals.items()
        ),
        *(
            F.sum(F.when(~is_current, amount)).alias(f"_{name}")
            for name, amount in totals.items()
        ),
    )

    def slice_offset(name: str) -> Column:
        prefix_sum = F.sum(name).over(preceding_window)
        suffix_sum = F.sum(f"_{name}").over(following_window)
        return F.coalesce(prefix_sum + suffix_sum, prefix_sum, suffix_sum).alias(name)

    sentinel_cols = {"_since": F.lit(float("inf")), "_current": F.lit(False)}
    return per_slice.select(*keys, "slice", *map(slice_offset, totals)).withColumns(
        sentinel_cols
    )


def merge_sessions(
    spans: DataFrame, key: str, max_gap: float, aggregates: list[Column]
) -> DataFrame:
    """Sessionize each series by merging ``(start_ts, end_ts)`` spans at most ``max_gap`` apart.

    ``aggregates`` must keep their input column names and support re-aggregation, as sum and min
    do. Spans that start in the same ``max_gap``-wide bucket always share a session and are combined
    before the shuffle, so only one row per bucket is sorted.
    """
    session_aggs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *aggregates,
    ]
    buckets = spans.groupBy(key, cell_index("start_ts", max_gap).alias("_slot")).agg(
        *session_aggs
    )
    ordered_window = Window.partitionBy(key).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = F.count_if("_after_gap").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("_after_gap", F.col("start_ts") - prev_max_end > max_gap)
        .withColumn("_session", session_id)
        .groupBy(key, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
