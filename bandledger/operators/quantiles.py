"""Exact medians, percentiles and ranks for groups of any size.

Spark's ``median`` collects an entire group in one task. This module only does that for groups
known to be small. Large groups use an iterative histogram search: each pass counts the values per
bucket and selects the bucket containing the target rank, which the next pass subdivides.
Histograms are partially aggregated on the map side, so the raw rows are never shuffled.

Group keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandledger.operators.joins import lookup_join
from bandledger.workspace import MaterializedTable, materialize_with_metrics

# Maximum number of values per group to sort in a single task.
GROUP_ROWS = 200_000

# Buckets per power of two in the initial histogram, and sub-buckets per bucket in later passes.
BUCKETS_PER_OCTAVE = 64
SUB_BUCKETS = 4096

# Maps a group's total weight to the 1-based target rank.
Rank = Callable[[Column], Column]

MIDDLE_RANKS: dict[str, Rank] = {
    "lower": lambda total: F.shiftright(total + 1, 1),
    "upper": lambda total: F.shiftright(total, 1) + 1,
}


def group_medians(
    table: DataFrame | MaterializedTable,
    keys: Sequence[str],
    medians: Mapping[str, str],
    aggregates: Sequence[Column] = (),
    weight: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and return the given aggregates and exact medians.

    ``medians`` maps an output name to a numeric column. Nulls are ignored, the two middle values
    are averaged, and a group with no values yields null. ``weight`` names a frequency column.
    The table is scanned more than once, so materialize it first if it is expensive to compute.
    """
    df = table.frame if isinstance(table, MaterializedTable) else table
    # Compute these aggregates separately, since combining them with collect_list disables codegen.
    agg_df = df.groupBy(*keys).agg(
        (F.count("*") > GROUP_ROWS).alias("_large"), *aggregates
    )
    has_large_groups = not (
        isinstance(table, MaterializedTable) and table.rows <= GROUP_ROWS
    )
    if has_large_groups:
        group_stats = materialize_with_metrics(
            agg_df if aggregates else agg_df.filter("_large"), large=F.bool_or("_large")
        )
        agg_df = group_stats.frame
        has_large_groups = group_stats.measures["large"]
    if has_large_groups:
        large_groups = materialize_with_metrics(agg_df.filter("_large").select(*keys))
        medians_df = _compute_mixed_group_medians(
            df, large_groups, keys, medians, weight
        )
    else:
        medians_df = _compute_small_group_medians(df, keys, medians, weight)
    return (
        agg_df.drop("_large").join(medians_df, list(keys)) if aggregates else medians_df
    )


def compute_weighted_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the smallest value per group whose cumulative weight reaches each percentile.

    ``percentiles`` maps an output name to an integer percentage. Weights must be positive integers.
    """

    def percentile_rank(percent: int) -> Rank:
        return lambda total: F.call_function("div", total * percent + 99, F.lit(100))

    values = rows.select(
        *keys, F.col(value).alias("value"), F.col(weight).alias("weight")
    )
    return get_values_at_ranks(
        values, keys, {name: percentile_rank(p) for name, p in percentiles.items()}
    )


def get_values_at_ranks(
    values: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return the value at each named rank as a column, per group of ``(value, weight)`` rows."""
    values = values.filter("value IS NOT NULL").withColumn(
        "value", F.col("value").cast("double")
    )
    targets = F.array(
        *(
            F.struct(F.lit(name).alias("target"), rank(F.col("total")).alias("rank"))
            for name, rank in ranks.items()
        )
    )
    initial_histogram = _build_histogram(
        values, keys, _log_scale_bucket(F.col("value"))
    )
    buckets = _find_rank_buckets(initial_histogram.select("*", F.inline(targets)), keys)

    # Once a bucket is small enough, each distinct value gets its own bucket and the search ends.
    is_oversized = (F.col("rows") > GROUP_ROWS) & (F.col("low") < F.col("high"))
    sub_bucket = F.floor(F.expr("(value - low) / (high - low)") * SUB_BUCKETS)
    needs_refinement = True
    while needs_refinement:
        target_buckets = materialize_with_metrics(
            buckets, crowded=F.count_if(is_oversized)
        )
        needs_refinement = target_buckets.measures["crowded"] > 0
        candidates = lookup_join(values, target_buckets, keys).filter(
            "value BETWEEN low AND high"
        )
        refined_bucket = F.when(is_oversized, sub_bucket).otherwise(F.col("value"))
        buckets = _find_rank_buckets(
            _build_histogram(candidates, [*keys, "target", "rank"], refined_bucket),
            keys,
        )

    rank_values = (
        F.max(F.when(F.col("target") == name, F.col("low"))).alias(name)
        for name in ranks
    )
    return buckets.groupBy(*keys).agg(*rank_values)


def count_below(
    probes: DataFrame,
    population: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add to each probe row the count of ``population`` rows in its group with a smaller value.

    Both tables must have ``keys`` and a non-null ``value``. Distinct values are sorted within
    narrow buckets and offset by the count of all preceding buckets, which avoids a row-level join
    between the probes and the population.
    """
    tagged_values = probes.select(*keys, value, F.lit(0).alias("_members")).unionByName(
        population.select(*keys, value, F.lit(1).alias("_members"))
    )
    counts = materialize_with_metrics(
        tagged_values.groupBy(*keys, value)
        .agg(
            F.sum("_members").alias("_members"), F.expr("min(_members) = 0 AS _probed")
        )
        .withColumn("_bucket", _log_scale_bucket(F.col(value)))
    ).frame
    bucket_offsets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_members").alias("_members"))
        .select(
            *keys,
            "_bucket",
            _exclusive_running_sum("_members", keys, "_bucket").alias("_members"),
        )
    )
    # Each offset row has a null value, so it sorts first in its bucket.
    counts_below = (
        counts.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumn(
            output_col, _exclusive_running_sum("_members", [*keys, "_bucket"], value)
        )
        .filter("_probed")
        .select(*keys, value, output_col)
    )
    return lookup_join(probes, materialize_with_metrics(counts_below), [*keys, value])


def _compute_mixed_group_medians(
    rows: DataFrame,
    large: MaterializedTable,
    keys: Sequence[str],
    medians: Mapping[str, str],
    weight: str | None,
) -> DataFrame:
    small_group_rows = lookup_join(rows, large, keys, "left_anti")
    large_group_rows = lookup_join(rows, large, keys, "left_semi")
    return _compute_small_group_medians(
        small_group_rows, keys, medians, weight
    ).unionByName(
        large.frame.join(
            _compute_large_group_medians(large_group_rows, keys, medians, weight),
            list(keys),
            "left",
        )
    )


def _compute_small_group_medians(
    rows: DataFrame, keys: Sequence[str], medians: Mapping[str, str], weight: str | None
) -> DataFrame:
    """Compute medians for groups known to have at most ``GROUP_ROWS`` rows."""
    grouped = rows.groupBy(*keys)
    if weight:
        weighted_medians = (
            F.percentile(c, 0.5, F.col(weight)).alias(name)
            for name, c in medians.items()
        )
        return grouped.agg(*weighted_medians)

    def sorted_array_median(array_col: str) -> Column:
        lower = f"get({array_col}, (size({array_col}) - 1) >> 1)"
        upper = f"get({array_col}, size({array_col}) >> 1)"
        return F.expr(f"(double({lower}) + double({upper})) / 2")

    # Sorting an array is several times faster than the value-count map that ``median`` uses.
    sorted_arrays = (
        F.sort_array(F.collect_list(c)).alias(name) for name, c in medians.items()
    )
    return grouped.agg(*sorted_arrays).withColumns(
        {name: sorted_array_median(name) for name in medians}
    )


def _compute_large_group_medians(
    rows: DataFrame, keys: Sequence[str], medians: Mapping[str, str], weight: str | None
) -> DataFrame:
    """Compute medians for all measures in one histogram search, omitting groups with no values."""
    measures = F.array(*(F.col(c).cast("double") for c in medians.values()))
    values = rows.select(
        *keys,
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
        F.posexplode(measures).alias("measure", "value"),
    )
    middle_values = get_values_at_ranks(values, [*keys, "measure"], MIDDLE_RANKS)
    return middle_values.groupBy(*keys).agg(
        *(
            F.expr(
                f"max((lower + upper) / 2) FILTER (WHERE measure = {position})"
            ).alias(name)
            for position, name in enumerate(medians)
        )
    )


def _log_scale_bucket(value: Column) -> Column:
    """Return an order-preserving log-scale bucket index. Doubles span about 131,000 buckets."""
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1.0) * BUCKETS_PER_OCTAVE)


def _exclusive_running_sum(amount: str, keys: Sequence[str], order: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(running_window) - F.col(amount)


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    counts = values.groupBy(*keys, bucket.alias("bucket")).agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return counts.withColumns(
        {
            "below": _exclusive_running_sum("weight", keys, "low"),
            "total": F.sum("weight").over(Window.partitionBy(*keys)),
        }
    )


def _find_rank_buckets(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing each target rank, with the rank made relative to that bucket."""
    return histogram.filter("rank > below AND rank <= below + weight").select(
        *keys, "target", F.expr("rank - below AS rank"), "rows", "low", "high"
    )
