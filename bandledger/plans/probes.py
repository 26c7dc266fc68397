"""Parse raw probe runs into connection samples and deduplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.functions import ping
from bandledger.functions.numbers import round_half_even, throughput_mbps

SAMPLE_DECIMALS = 2


def parse_probes(probe_log: DataFrame) -> DataFrame:
    """Parse each probe run into a sample. Failed or malformed probes are kept with null metrics."""
    parsed_probes = probe_log.withColumns(
        {
            "times": ping.extract_reply_times("ping_output"),
            "ping_summary": ping.trim_before_first_percentage("ping_output"),
        }
    ).withColumn("latency", ping.mean_latency("times"))
    metrics = {
        "download_mbps": throughput_mbps("down_bytes", "down_seconds"),
        "upload_mbps": throughput_mbps("up_bytes", "up_seconds"),
        "latency_avg_ms": F.col("latency"),
        "latency_jitter_ms": ping.jitter("times", "latency"),
    }
    return parsed_probes.select(
        "probe_id",
        (F.unix_micros("probed_at") / 1_000_000).alias("ts"),
        "link_label",
        *(
            round_half_even(value, SAMPLE_DECIMALS).alias(name)
            for name, value in metrics.items()
        ),
        ping.extract_packet_loss("ping_summary").alias("packet_loss_pct"),
    )


def collapse_deliveries(samples: DataFrame) -> DataFrame:
    """Deduplicate by link and time, keeping the lowest ``probe_id`` and summing ``deliveries``."""
    dedup_keys = ["link_label", "ts"]
    payload = F.struct(
        *(name for name in samples.columns if name not in [*dedup_keys, "deliveries"])
    )
    return (
        samples.groupBy(*dedup_keys)
        .agg(
            F.min_by(payload, "probe_id").alias("first"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select(*dedup_keys, "first.*", "deliveries")
        .select(*samples.columns)
    )
