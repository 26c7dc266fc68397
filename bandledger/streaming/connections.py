"""Streaming jobs for connection samples: the sample log and the tables derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandledger import storage
from bandledger.errors import JobError, MissingInputError
from bandledger.functions.periods import epoch_day
from bandledger.operators.joins import (
    repartition_across_cores,
    repartition_by_row_count,
    lookup_join,
    union_all,
)
from bandledger.plans import link_activity, reliability
from bandledger.plans.probes import collapse_deliveries, parse_probes
from bandledger.plans.reliability import LINK_COL, METRICS
from bandledger.sinks.outputs import RELIABILITY_SUMMARY
from bandledger.sinks.versioned import VersionedTable
from bandledger.streaming.medians import RunningMedians
from bandledger.streaming.merging import (
    KeyedTable,
    merge_stream,
    collect_partition_ids,
    require_non_null,
    run_foreach_batch,
    run_stream,
)
from bandledger.workspace import materialize_with_metrics

# Partition count for tables with one row per connection. It must not change once a table exists.
NUM_LINK_PARTITIONS = 16


def _validate_samples(samples: DataFrame) -> DataFrame:
    return require_non_null(samples, "ts", LINK_COL)


def _link_partition() -> Column:
    return F.pmod(F.xxhash64(LINK_COL), F.lit(NUM_LINK_PARTITIONS))


def append_samples(
    samples: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Append samples to a Parquet log exactly once. A null timestamp or label fails the job."""
    writer = (
        _validate_samples(samples).writeStream.format("parquet").option("path", folder)
    )
    run_stream(samples.sparkSession, writer, folder, interval)
    return samples.sparkSession.read.schema(samples.schema).parquet(folder)


def ingest_probes(
    probe_log: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Parse and store probe runs, deduplicating by label and time and counting ``deliveries``."""

    def parse_deliveries(batch_df: DataFrame) -> DataFrame:
        return parse_probes(batch_df).withColumn("deliveries", F.lit(1))

    probe_runs = require_non_null(probe_log, "probed_at", LINK_COL)
    return merge_stream(
        probe_runs,
        folder,
        parse_deliveries,
        collapse_deliveries,
        epoch_day("ts"),
        interval,
    )


def track_daily_metrics(
    samples: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain daily metrics per connection. A late sample rewrites only its day's partition."""
    daily_metrics = merge_stream(
        _validate_samples(samples),
        folder,
        link_activity.as_days,
        link_activity.merge_days,
        F.unix_date("sample_day"),
        interval,
    )
    return daily_metrics.drop(*link_activity.DAILY_INTERMEDIATE_COLS)


def track_status(
    samples: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain the latest sample per connection and flag loggers that have stopped reporting."""
    statuses = merge_stream(
        _validate_samples(samples),
        folder,
        link_activity.as_statuses,
        link_activity.merge_statuses,
        _link_partition(),
        interval,
    )
    return link_activity.with_silent_flag(statuses)


def track_packet_loss_sessions(
    samples: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain packet-loss sessions per connection. A late sample may merge two stored sessions.

    Sessions are partitioned by end day. A batch rewrites the partitions for its own days, plus any
    containing a session that one of its samples could merge into.
    """

    def find_affected_partitions(
        new_sessions: DataFrame, table: VersionedTable, day_col: Column
    ) -> set[int]:
        time_ranges = materialize_with_metrics(
            new_sessions.groupBy(LINK_COL, day_col.alias("day")).agg(
                (F.min("start_ts") - link_activity.TROUBLE_GAP_SECONDS).alias(
                    "earliest"
                ),
                (F.max("end_ts") + link_activity.TROUBLE_GAP_SECONDS).alias("latest"),
            ),
            days=F.collect_set("day"),
        )
        if not (batch_days := set(time_ranges.measures["days"])):
            return batch_days
        candidates = table.read(
            day for day in table.parts if day >= min(batch_days) - 1
        )
        overlapping = lookup_join(candidates, time_ranges, [LINK_COL]).filter(
            "end_ts >= earliest AND start_ts <= latest"
        )
        return batch_days | collect_partition_ids(overlapping, day_col)

    return merge_stream(
        _validate_samples(samples),
        folder,
        link_activity.as_trouble,
        link_activity.merge_trouble,
        epoch_day("end_ts"),
        interval,
        affected=find_affected_partitions,
    )


def get_profile_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by :func:`track_profiles`."""
    return KeyedTable(spark, folder, RELIABILITY_SUMMARY.schema, [LINK_COL])


def track_profiles(
    samples: DataFrame, folder: str, state_folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain a reliability profile per connection, with exact results after every batch.

    Counts, means, min/max values and standard deviations come from a stateful streaming
    aggregation, which emits only the connections changed by a batch. The batch's raw samples are
    unioned with those rows and used to update the medians.
    """
    spark = samples.sparkSession
    valid_samples = _validate_samples(samples)
    profiles = get_profile_table(spark, folder)
    running_medians = RunningMedians(
        spark, state_folder, StructType.fromDDL(f"{LINK_COL} string, metric int")
    )
    if profiles.version >= 0 and not running_medians.has_batch(profiles.version):
        raise MissingInputError(f"The state of {folder} is not in {state_folder}")
    if running_medians.has_batch(0) and not storage.exists(spark, folder):
        raise JobError(
            f"{state_folder} holds the state of profiles other than {folder}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Computing the batch commits the state store, so compute it exactly once, even on a replay.
        materialized = materialize_with_metrics(
            batch_df, changed=F.count("sample_count")
        )
        if batch_id > profiles.version:
            repartitioned = repartition_by_row_count(
                materialized.frame, materialized.rows * len(METRICS), LINK_COL, *METRICS
            )
            medians = running_medians.add(
                batch_id, reliability.unpivot_metrics(repartitioned)
            )
            updated_profiles = reliability.with_medians(
                materialized.frame.filter("sample_count > 0"), medians
            )
            profiles.upsert(
                batch_id, updated_profiles, materialized.measures["changed"]
            )

    # Repartition to avoid writing one tiny file per state partition, which would make the scan of
    # the materialized batch pack all samples into one task.
    aggregates = repartition_across_cores(
        valid_samples.groupBy(LINK_COL).agg(*reliability.mergeable_measures()), LINK_COL
    )
    run_foreach_batch(
        union_all([aggregates, valid_samples.select(LINK_COL, *METRICS)]),
        process_batch,
        folder,
        interval,
    )
    return profiles.read()
