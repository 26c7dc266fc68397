"""Measured speeds per state: quarterly summaries, their history, and distributions.

Most functions take ``located_tiles``: speed-test tiles joined to the state that contains them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import meets_tier
from bandledger.functions.numbers import (
    kbps_to_mbps,
    percent_change,
    ratio,
    round_half_even,
)
from bandledger.functions.periods import Quarter, quarter_name, quarter_index
from bandledger.operators.containment import RegionIndex
from bandledger.operators.quantiles import group_medians, compute_weighted_percentiles
from bandledger.plans.releases import RELEASE_KEYS
from bandledger.plans.states import global_window
from bandledger.workspace import (
    MaterializedTable,
    materialize,
    materialize_with_metrics,
)

SERIES_KEYS = ["state_usps", "network_type"]
STATE_QUARTER_KEYS = ["state_usps", *RELEASE_KEYS]
READING_COLS = ["avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests"]

BROADBAND_KBPS = tuple(mbps * 1000 for mbps in codes.BROADBAND_MBPS)
PERCENTILES = {"p10_down_mbps": 10, "p50_down_mbps": 50, "p90_down_mbps": 90}

# Gives about 0.5% rank error with a KLL sketch of a few kilobytes.
SKETCH_SIZE = 512


def locate_tiles(tiles: DataFrame, state_index: RegionIndex) -> DataFrame:
    """Add the ``state_usps`` of each state that strictly contains a tile's centre."""
    return state_index.locate(tiles, "tile_x", "tile_y")


def convert_speeds_to_mbps(located_tiles: DataFrame) -> DataFrame:
    """Convert the download and upload speeds of located tiles from kbps to Mbps."""
    return located_tiles.select(
        "quadkey",
        *RELEASE_KEYS,
        "state_usps",
        kbps_to_mbps("avg_d_kbps").alias("down_mbps"),
        kbps_to_mbps("avg_u_kbps").alias("up_mbps"),
        "tests",
    )


def select_readings(located_tiles: DataFrame) -> DataFrame:
    """Select the columns required for the quarterly summary."""
    return located_tiles.select(*STATE_QUARTER_KEYS, *READING_COLS)


def summarize_readings(readings: DataFrame | MaterializedTable) -> DataFrame:
    """Compute tile counts, test counts and exact medians per state, network and quarter.

    ``readings`` should already be materialized.
    """
    summary = group_medians(
        readings,
        STATE_QUARTER_KEYS,
        medians={
            "median_down_mbps": "avg_d_kbps",
            "median_up_mbps": "avg_u_kbps",
            "median_latency_ms": "avg_lat_ms",
        },
        aggregates=[F.count("*").alias("tiles"), F.sum("tests").alias("total_tests")],
    )
    return summary.withColumns(
        {c: kbps_to_mbps(c) for c in ("median_down_mbps", "median_up_mbps")}
    )


def summarize_quarters(located_tiles: DataFrame) -> DataFrame:
    """Build the quarterly summary. Medians are over tiles and are not weighted by test count."""
    return summarize_readings(materialize_with_metrics(select_readings(located_tiles)))


def with_quarterly_change(quarterly_summary: DataFrame) -> DataFrame:
    """Add the previous median download speed and the percent change, skipping missing quarters."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        "data_year", "data_quarter"
    )
    prev_median = F.lag("median_down_mbps").over(series_window)
    change_pct = round_half_even(
        percent_change("median_down_mbps", "prev_median_down_mbps"), 1
    )
    return quarterly_summary.withColumn(
        "prev_median_down_mbps", prev_median
    ).withColumn("down_mbps_qoq_change_pct", change_pct)


def with_change_type(history: DataFrame, prev_history: DataFrame) -> DataFrame:
    """Label each row as ``new``, ``revised`` or ``same`` relative to ``prev_history``."""
    values = F.struct(
        *(name for name in history.columns if name not in STATE_QUARTER_KEYS)
    )
    joined = history.join(
        prev_history.select(*STATE_QUARTER_KEYS, values.alias("was")),
        STATE_QUARTER_KEYS,
        "left",
    )
    change_type = F.when(F.col("was").isNull(), "new").when(
        values.eqNullSafe(F.col("was")), "same"
    )
    return joined.select(
        *history.columns, change_type.otherwise("revised").alias("row_change")
    )


def build_three_quarter_trend(
    quarterly_summary: DataFrame, end_quarter: Quarter
) -> DataFrame:
    """Pivot three consecutive quarters of median download speed and rank by the latest change.

    The steepest decline ranks first.
    """
    quarter_names = [str(quarter) for quarter in end_quarter.trailing(3)]
    return (
        quarterly_summary.withColumn("period", quarter_name())
        .groupBy(*SERIES_KEYS)
        .pivot("period", quarter_names)
        .max("median_down_mbps")
        .toDF(*SERIES_KEYS, "q1", "q2", "q3")
        .transform(_with_trend_changes)
        .filter("in_trend_feed")
        .drop("in_trend_feed")
        .withColumn("change_rank", F.rank().over(global_window().orderBy("pct")))
    )


def build_snapshot_trend(
    snapshot: DataFrame, quarterly_summary: DataFrame
) -> DataFrame:
    """Build a three-quarter trend of median download speed for each snapshot row.

    ``q3`` is the median for the row's quarter; ``q1`` and ``q2`` cover the two preceding quarters.
    """
    medians = quarterly_summary.select(*STATE_QUARTER_KEYS, "median_down_mbps")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(quarter_index())
    trailing_medians = (
        F.max("median_down_mbps")
        .over(series_window.rangeBetween(-lag, -lag))
        .alias(f"q{3 - lag}")
        for lag in (2, 1, 0)
    )
    current = snapshot.select(*STATE_QUARTER_KEYS, "total_tests")
    trend = current.join(
        medians.select(*STATE_QUARTER_KEYS, *trailing_medians), STATE_QUARTER_KEYS
    )
    return _with_trend_changes(trend)


def _with_trend_changes(trend: DataFrame) -> DataFrame:
    changes = {"pct12": percent_change("q2", "q1"), "pct": percent_change("q3", "q2")}
    with_changes = trend.withColumns(
        {name: round_half_even(change, 1) for name, change in changes.items()}
    )
    return with_changes.withColumn(
        "in_trend_feed", F.expr("pct12 IS NOT NULL AND pct IS NOT NULL")
    )


def mean_down_mbps(test_count: Column) -> Column:
    """Return an aggregate for the test-weighted mean download speed (null if there are no tests)."""
    return kbps_to_mbps(
        ratio(F.sum(test_count.cast("double") * F.col("avg_d_kbps")), F.sum(test_count))
    )


def percentiles_by_test(located_tiles: DataFrame) -> DataFrame:
    """Compute exact download speed percentiles, weighting each tile by its test count."""
    readings = materialize(
        select_readings(located_tiles.filter("avg_d_kbps IS NOT NULL AND tests > 0"))
    )
    is_broadband = meets_tier("avg_d_kbps", "avg_u_kbps", BROADBAND_KBPS)
    totals = readings.groupBy(*STATE_QUARTER_KEYS).agg(
        F.sum("tests").alias("total_tests"),
        mean_down_mbps(F.col("tests")).alias("mean_down_mbps"),
        F.sum(F.when(is_broadband, F.col("tests")).otherwise(0)).alias("fast_tests"),
    )
    percentiles = compute_weighted_percentiles(
        readings, STATE_QUARTER_KEYS, "avg_d_kbps", "tests", PERCENTILES
    )
    return totals.join(percentiles, STATE_QUARTER_KEYS).select(
        *STATE_QUARTER_KEYS,
        "total_tests",
        *(kbps_to_mbps(name).alias(name) for name in PERCENTILES),
        "mean_down_mbps",
        ratio("fast_tests", "total_tests").alias("broadband_test_share"),
    )


def compute_same_tile_changes(tiles: DataFrame, state_index: RegionIndex) -> DataFrame:
    """Compute quarter-over-quarter speed changes for tiles measured in both quarters.

    Pairing tiles prevents a shift in test locations from appearing as a change in speed.
    """
    tile_window = Window.partitionBy("quadkey", "network_type").orderBy("period")
    paired_tiles = (
        tiles.filter("avg_d_kbps > 0")
        .withColumn("period", quarter_index())
        .withColumns(
            {
                "earlier_period": F.lag("period").over(tile_window),
                "earlier_kbps": F.lag("avg_d_kbps").over(tile_window),
            }
        )
        .filter("earlier_period = period - 1")
    )
    changes = locate_tiles(paired_tiles, state_index).select(
        *STATE_QUARTER_KEYS,
        percent_change("avg_d_kbps", "earlier_kbps").alias("change"),
    )
    return group_medians(
        materialize_with_metrics(changes),
        STATE_QUARTER_KEYS,
        medians={"median_change_pct": "change"},
        aggregates=[
            F.expr("count(*) AS paired_tiles"),
            F.expr("count_if(change > 0) AS faster_tiles"),
            F.expr("count_if(change < 0) AS slower_tiles"),
        ],
    )


def sketch_quarters(located_tiles: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch of download speeds per state, network and quarter."""
    return (
        located_tiles.filter("avg_d_kbps IS NOT NULL")
        .groupBy(*STATE_QUARTER_KEYS)
        .agg(F.kll_sketch_agg_bigint("avg_d_kbps", SKETCH_SIZE).alias("sketch"))
    )


def estimate_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate quarterly and annual download percentiles from sketches, without rereading tiles."""
    periods = F.explode(F.array(quarter_name(), F.col("data_year").cast("string")))
    merged = (
        sketches.select(*SERIES_KEYS, periods.alias("period_name"), "sketch")
        .groupBy(*SERIES_KEYS, "period_name")
        .agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    return merged.select(
        *SERIES_KEYS,
        "period_name",
        F.kll_sketch_get_n_bigint("sketch").alias("tiles"),
        *(
            kbps_to_mbps(
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100))
            ).alias(name)
            for name, p in PERCENTILES.items()
        ),
    )
