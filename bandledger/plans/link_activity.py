"""Incremental aggregates per connection: daily metrics, latest status and packet loss sessions.

Each aggregate has two steps: ``as_...`` maps samples to the output schema, and ``merge_...``
combines those rows. Merging is associative, so the same functions work on a full log or one batch
at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import meets_tier
from bandledger.functions.periods import utc_date
from bandledger.operators.sequences import merge_sessions
from bandledger.plans.reliability import LINK_COL, is_down

# Inactivity threshold, equal to two logging intervals.
SILENCE_SECONDS = 3600

# Maximum gap between packet loss samples in the same session.
TROUBLE_GAP_SECONDS = 7200

# Stored with each daily row so that the mean can be updated incrementally.
DAILY_INTERMEDIATE_COLS = ("downloads", "download_total")


def as_days(samples: DataFrame) -> DataFrame:
    """Convert each sample to a partial daily aggregate."""
    is_broadband = meets_tier("download_mbps", "upload_mbps", codes.BROADBAND_MBPS)
    return samples.select(
        LINK_COL,
        utc_date("ts").alias("sample_day"),
        F.lit(1).alias("sample_count"),
        is_down().cast("int").alias("down_count"),
        F.when(is_broadband, 1).otherwise(0).alias("broadband_count"),
        (~is_down()).cast("double").alias("uptime_share"),
        F.col("download_mbps").alias("mean_download_mbps"),
        F.col("latency_avg_ms").alias("max_latency_ms"),
        F.col("download_mbps").isNotNull().cast("int").alias("downloads"),
        F.col("download_mbps").alias("download_total"),
    )


def merge_days(days: DataFrame) -> DataFrame:
    """Aggregate uptime, speed and latency per connection and UTC day."""
    return days.groupBy(LINK_COL, "sample_day").agg(
        *(
            F.sum(name).alias(name)
            for name in ("sample_count", "down_count", "broadband_count")
        ),
        F.expr(
            "(sum(sample_count) - sum(down_count)) / sum(sample_count) AS uptime_share"
        ),
        F.expr("try_divide(sum(download_total), sum(downloads)) AS mean_download_mbps"),
        F.max("max_latency_ms").alias("max_latency_ms"),
        *(F.sum(name).alias(name) for name in DAILY_INTERMEDIATE_COLS),
    )


def as_statuses(samples: DataFrame) -> DataFrame:
    """Convert each sample to a connection status row."""
    return samples.selectExpr(
        LINK_COL,
        "sample_id AS last_sample_id",
        "ts AS last_ts",
        "download_mbps",
        "latency_avg_ms",
        "packet_loss_pct",
        "if(download_mbps IS NULL, NULL, ts) AS last_success_ts",
    )


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Return each connection's latest status by event time and last successful download time."""
    status_struct = F.struct(*statuses.drop(LINK_COL, "last_success_ts").columns)
    return (
        statuses.groupBy(LINK_COL)
        .agg(
            F.max_by(status_struct, F.struct("last_ts", "last_sample_id")).alias(
                "latest"
            ),
            F.max("last_success_ts").alias("last_success_ts"),
        )
        .select(LINK_COL, "latest.*", "last_success_ts")
    )


def with_silent_flag(statuses: DataFrame) -> DataFrame:
    """Add an ``is_silent`` flag for connections that have stopped reporting.

    The flag is computed on read because it can change without a new sample from the connection.
    """
    max_event_ts = statuses.agg(F.max("last_ts")).scalar()
    return statuses.withColumn(
        "is_silent", max_event_ts - F.col("last_ts") > SILENCE_SECONDS
    )


def as_trouble(samples: DataFrame) -> DataFrame:
    """Convert each sample with packet loss to a single-sample session."""
    return samples.filter("packet_loss_pct > 0").selectExpr(
        "sample_id AS first_sample_id",
        LINK_COL,
        "ts AS start_ts",
        "ts AS end_ts",
        "1 AS readings",
        "packet_loss_pct AS max_loss_pct",
    )


def merge_trouble(sessions: DataFrame) -> DataFrame:
    """Merge each connection's sessions that are at most ``TROUBLE_GAP_SECONDS`` apart."""
    session_aggs = [
        F.min("first_sample_id").alias("first_sample_id"),
        F.sum("readings").alias("readings"),
        F.max("max_loss_pct").alias("max_loss_pct"),
    ]
    return merge_sessions(sessions, LINK_COL, TROUBLE_GAP_SECONDS, session_aggs).select(
        *sessions.columns
    )
