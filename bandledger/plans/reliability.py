"""Connection reliability metrics: profiles, outages, slowdowns and market percentiles.

Link labels are free text and many machines share a default, so the key is skewed. No step here
processes all of a label's samples in a single task unless a count has shown the group is small.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandledger.functions.numbers import kbps_to_mbps, percent_of
from bandledger.functions.periods import SECONDS_PER_DAY, utc_hour
from bandledger.operators.joins import lookup_join, cross_join_small
from bandledger.operators.quantiles import count_below, group_medians
from bandledger.operators.sequences import find_flagged_runs, compute_trailing_totals
from bandledger.workspace import materialize, materialize_with_metrics

LINK_COL = "link_label"
METRICS = (
    "download_mbps",
    "upload_mbps",
    "latency_avg_ms",
    "latency_jitter_ms",
    "packet_loss_pct",
)
STATISTICS = ("mean", "median", "min", "max", "std")
PROFILE_MEASURES = [
    f"{metric}_{statistic}" for metric in METRICS for statistic in STATISTICS
]
_SPAN_AGGREGATES = {
    "sample_count": "count(*)",
    "first_sample_ts": "min(ts)",
    "last_sample_ts": "max(ts)",
}

# A slowdown is a download speed below SLOWDOWN_SHARE of the trailing 24-hour mean,
# provided that window has at least SLOWDOWN_HISTORY samples.
SLOWDOWN_SHARE = 0.5
SLOWDOWN_HISTORY = 12


def is_down() -> Column:
    """Return a predicate for samples with 100% packet loss or no speed or latency measurements."""
    return F.expr(
        "(packet_loss_pct >= 100) IS TRUE"
        " OR coalesce(download_mbps, upload_mbps, latency_avg_ms) IS NULL"
    )


def compute_link_medians(samples: DataFrame, medians: Mapping[str, str]) -> DataFrame:
    """Compute exact medians per connection; ``medians`` maps output names to metric columns."""
    return group_medians(samples, [LINK_COL], medians)


def mergeable_measures() -> list[Column]:
    """Return the profile aggregates that can be updated incrementally (all except medians)."""
    statistics = (
        F.expr(f"{statistic}({metric}) AS {metric}_{statistic}")
        for metric in METRICS
        for statistic in STATISTICS
        if statistic != "median"
    )
    return [
        *statistics,
        *(F.expr(sql).alias(name) for name, sql in _SPAN_AGGREGATES.items()),
    ]


def profile_links(samples: DataFrame) -> DataFrame:
    """Compute each connection's per-metric summary statistics, sample count and time range."""
    medians = {f"{metric}_median": metric for metric in METRICS}
    profiles = group_medians(samples, [LINK_COL], medians, mergeable_measures())
    return profiles.select(LINK_COL, *PROFILE_MEASURES, *_SPAN_AGGREGATES)


def unpivot_metrics(samples: DataFrame) -> DataFrame:
    """Unpivot samples to link, ``metric`` (index into ``METRICS``) and ``value``, keeping nulls."""
    return samples.select(
        LINK_COL, F.posexplode(F.array(*METRICS)).alias("metric", "value")
    )


def with_medians(measures: DataFrame, medians: DataFrame) -> DataFrame:
    """Pivot the per-metric medians and join them to each link's :func:`mergeable_measures`."""
    pivoted_medians = medians.groupBy(LINK_COL).agg(
        *(
            F.expr(f"max(if(metric = {index}, median, NULL)) AS {metric}_median")
            for index, metric in enumerate(METRICS)
        )
    )
    return measures.join(pivoted_medians, LINK_COL, "left").select(
        LINK_COL, *PROFILE_MEASURES, *_SPAN_AGGREGATES
    )


def build_hourly_profiles(samples: DataFrame) -> DataFrame:
    """Profile each connection by UTC hour of day, comparing median download to its best hour."""
    hourly_stats = group_medians(
        samples.withColumn("utc_hour", utc_hour("ts")),
        [LINK_COL, "utc_hour"],
        medians={
            "median_download_mbps": "download_mbps",
            "median_latency_ms": "latency_avg_ms",
        },
        aggregates=[
            F.count("*").alias("sample_count"),
            F.count_if(is_down()).alias("down_count"),
        ],
    )
    best_hour_mbps = F.max("median_download_mbps").over(Window.partitionBy(LINK_COL))
    return hourly_stats.withColumn(
        "pct_of_best_hour", percent_of("median_download_mbps", best_hour_mbps)
    )


def find_outages(samples: DataFrame) -> DataFrame:
    """Find runs of consecutive down samples in event-time order, with the time to recovery.

    Redelivered samples are deduplicated, keeping the first delivery.
    """
    return find_flagged_runs(samples, LINK_COL, is_down(), "sample_id").selectExpr(
        "first_id AS first_sample_id",
        LINK_COL,
        "start_ts",
        "end_ts",
        "events AS down_readings",
        "next_ts AS recovered_ts",
        "next_ts - start_ts AS outage_seconds",
    )


def find_slowdowns(samples: DataFrame) -> DataFrame:
    """Find download samples below ``SLOWDOWN_SHARE`` of the connection's trailing 24-hour mean."""
    downloads = samples.filter("download_mbps IS NOT NULL").select(
        "sample_id", LINK_COL, "ts", "download_mbps"
    )
    totals = {"history_count": F.lit(1), "history_mbps": F.col("download_mbps")}
    min_download = F.min("download_mbps").alias("slowest_mbps")
    threshold = F.col("baseline_mbps") * SLOWDOWN_SHARE
    slowdown_baselines = (
        compute_trailing_totals(
            downloads, LINK_COL, SECONDS_PER_DAY, totals, [min_download]
        )
        .withColumn("baseline_mbps", F.expr("history_mbps / history_count"))
        .filter(
            (F.col("history_count") >= SLOWDOWN_HISTORY)
            & (F.col("slowest_mbps") < threshold)
        )
        .select(LINK_COL, "ts", "history_count", "baseline_mbps")
    )
    return (
        lookup_join(
            downloads, materialize_with_metrics(slowdown_baselines), [LINK_COL, "ts"]
        )
        .filter(F.col("download_mbps") < threshold)
        .select(*downloads.columns, "history_count", "baseline_mbps")
    )


def compute_market_percentiles(
    samples: DataFrame, market_tiles: DataFrame
) -> DataFrame:
    """Compute the percentile rank of each link's median download among each network's tiles."""
    market_speeds = market_tiles.filter("avg_d_kbps IS NOT NULL").selectExpr(
        "network_type", "double(avg_d_kbps) AS kbps"
    )
    network_stats = group_medians(
        market_speeds,
        ["network_type"],
        {"market_kbps": "kbps"},
        [F.count("*").alias("market_tiles")],
    )
    link_medians = compute_link_medians(
        samples.filter("download_mbps IS NOT NULL"),
        {"link_median_mbps": "download_mbps"},
    ).withColumn("kbps", F.rint(F.col("link_median_mbps") * 1000))
    link_network_pairs = materialize(cross_join_small(link_medians, network_stats))
    return count_below(
        link_network_pairs, market_speeds, ["network_type"], "kbps", "slower_tiles"
    ).select(
        LINK_COL,
        "network_type",
        "link_median_mbps",
        kbps_to_mbps("market_kbps").alias("market_median_mbps"),
        "slower_tiles",
        percent_of("slower_tiles", "market_tiles").alias("market_percentile"),
    )
