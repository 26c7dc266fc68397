"""Connection reliability jobs: probe parsing and batch analyses of the sample log."""

from pyspark.sql import DataFrame, SparkSession

from bandledger.errors import MissingInputError
from bandledger.functions.numbers import round_half_even
from bandledger.functions.periods import utc_date
from bandledger.jobs.reporting import raise_or_log_failure
from bandledger.plans import probes, releases, reliability
from bandledger.sinks.files import append_new, write_csv
from bandledger.sinks.outputs import RELIABILITY_SUMMARY
from bandledger.sources.schemas import PROBE_LOG, SAMPLES, SPEED_TILES
from bandledger.sources.tables import read_table
from bandledger.workspace import (
    materialize,
    resolve_output_dir,
    materialize_with_metrics,
)


def probe_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse transfer timings and ping output into speed, latency, jitter and packet loss samples.

    Samples are appended to the ``samples`` table in ``output_dir`` for the other connection jobs to
    read. Existing probes are skipped, so reruns are idempotent. The table is partitioned by day,
    and the duplicate check reads only the partitions for days present in the input.
    """
    samples_df = materialize(
        probes.parse_probes(read_table(spark, data_dir, PROBE_LOG))
    )
    dated_df = samples_df.withColumn("day", utc_date("ts"))
    key_cols = ["probe_id", "ts", reliability.LINK_COL]
    append_new(
        dated_df,
        resolve_output_dir(spark, output_dir),
        SAMPLES.name,
        key_cols,
        by="day",
    )
    return samples_df


def reliability_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean, median, min, max and standard deviation of each connection's five metrics.

    Only these aggregates are published, rounded to two decimals; the returned values are unrounded.
    """
    profiles_df = reliability.profile_links(read_table(spark, data_dir, SAMPLES))
    materialized = materialize_with_metrics(profiles_df)
    if not materialized.rows:
        raise_or_log_failure(
            MissingInputError(f"The sample log in {data_dir} is empty"), output_dir
        )
        return materialized.frame
    rounded_cols = {
        name: round_half_even(name, 2)
        for name, dtype in profiles_df.dtypes
        if dtype == "double"
    }
    target_dir = resolve_output_dir(spark, output_dir)
    write_csv(
        materialized.frame.withColumns(rounded_cols),
        target_dir,
        RELIABILITY_SUMMARY,
        [reliability.LINK_COL],
    )
    return materialized.frame


def link_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each connection by hour of day to distinguish peak congestion from a slow link."""
    return reliability.build_hourly_profiles(read_table(spark, data_dir, SAMPLES))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages in each connection's log, with their length and time to recovery."""
    return reliability.find_outages(read_table(spark, data_dir, SAMPLES))


def sample_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag samples below half of their connection's trailing 24-hour mean download speed."""
    return reliability.find_slowdowns(read_table(spark, data_dir, SAMPLES))


def personal_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each connection's median speed as a percentile of the latest fixed and mobile tiles."""
    latest_tiles_df = releases.get_latest_tiles(
        read_table(spark, data_dir, SPEED_TILES)
    )
    return reliability.compute_market_percentiles(
        read_table(spark, data_dir, SAMPLES), latest_tiles_df
    )
