"""Streaming jobs that incrementally update a table from Parquet files in ``incoming_dir``.

Each job processes files added since its last run, ``files_per_batch`` per micro-batch, and returns
the stored table. With a trigger ``interval`` such as ``"5 minutes"``, it keeps running instead.
A job can be stopped at any point and restarted with the same ``output_dir``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bandledger import storage
from bandledger.errors import MissingInputError
from bandledger.jobs.speeds import build_state_index
from bandledger.sinks.versioned import VersionedTable
from bandledger.sources.schemas import FILED_OFFERS, PROBE_LOG, SAMPLES, SPEED_TILES
from bandledger.sources.tables import read_parquet_stream
from bandledger.streaming import connections, summaries


def stream_append_samples(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming samples to the durable ``samples`` log exactly once."""
    samples_df = read_parquet_stream(spark, incoming_dir, SAMPLES, files_per_batch)
    return connections.append_samples(
        samples_df, storage.join(output_dir, SAMPLES.name), interval
    )


def stream_probe_ingest(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse and store incoming probe runs, deduplicating any that loggers redeliver."""
    probes_df = read_parquet_stream(spark, incoming_dir, PROBE_LOG, files_per_batch)
    return connections.ingest_probes(
        probes_df, storage.join(output_dir, "probe_runs"), interval
    )


def stream_reliability(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Update each connection's reliability profile as samples arrive.

    The value counts used to compute medians are stored separately from the published profiles, in
    ``state_dir`` (default: ``<output_dir>/_state``). Read profiles with :func:`stored_profiles`.
    """
    samples_df = read_parquet_stream(spark, incoming_dir, SAMPLES, files_per_batch)
    profiles_path = storage.join(output_dir, "link_profiles")
    state_path = storage.join(
        state_dir or storage.join(output_dir, "_state"), "link_values"
    )
    return connections.track_profiles(samples_df, profiles_path, state_path, interval)


def stored_profiles(spark: SparkSession, stored_dir: str) -> DataFrame:
    """Read the profiles written by ``stream_reliability``. Safe to call while the stream runs."""
    profile_table = connections.get_profile_table(
        spark, storage.join(stored_dir, "link_profiles")
    )
    if profile_table.version < 0:
        raise MissingInputError(f"No profiles are stored in {stored_dir} yet")
    return profile_table.read()


def stream_daily_reliability(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily uptime, speed and latency per connection, including late-arriving data."""
    samples_df = read_parquet_stream(spark, incoming_dir, SAMPLES, files_per_batch)
    return connections.track_daily_metrics(
        samples_df, storage.join(output_dir, "link_days"), interval
    )


def stream_link_status(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each connection's latest sample and whether it has stopped reporting."""
    samples_df = read_parquet_stream(spark, incoming_dir, SAMPLES, files_per_batch)
    return connections.track_status(
        samples_df, storage.join(output_dir, "link_status"), interval
    )


def stream_trouble_sessions(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Group incoming samples with packet loss into sessions per connection."""
    samples_df = read_parquet_stream(spark, incoming_dir, SAMPLES, files_per_batch)
    return connections.track_packet_loss_sessions(
        samples_df, storage.join(output_dir, "link_trouble"), interval
    )


def stream_coverage(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the coverage summary as filings arrive."""
    filings_df = read_parquet_stream(spark, incoming_dir, FILED_OFFERS, files_per_batch)
    return summaries.track_coverage(
        filings_df, storage.join(output_dir, "live_coverage"), interval
    )


def stream_speed_history(
    spark: SparkSession,
    incoming_dir: str,
    data_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the speed history as tile files arrive, using the boundaries in ``data_dir``."""
    tiles_df = read_parquet_stream(spark, incoming_dir, SPEED_TILES, files_per_batch)
    history_path = storage.join(output_dir, "live_speed_history")
    return summaries.track_speed_history(
        tiles_df, build_state_index(spark, data_dir), history_path, interval
    )


def unused_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the directories of a versioned table that are no longer read and can be deleted."""
    unused_dirs = pa.array(
        VersionedTable(spark, table_dir).unused_folders(), pa.string()
    )
    return spark.createDataFrame(pa.table({"folder": unused_dirs}))
