"""DuckDB reference queries for the connection reliability jobs."""

from bandledger.jobs.common_sql import LATEST_TILES, safe_divide, round_half_even

IS_DOWN = """(coalesce(packet_loss_pct >= 100, false)
    OR (download_mbps IS NULL AND upload_mbps IS NULL AND latency_avg_ms IS NULL))"""

_JITTER = "if(len(times) = 1, 0, list_stddev_samp(times))"

PROBE_SAMPLES = rf"""
SELECT probe_id, epoch_us(probed_at) / 1e6 AS ts, link_label,
    {round_half_even(safe_divide("down_bytes * 8", "down_seconds") + " / 1e6", 2)} AS download_mbps,
    {round_half_even(safe_divide("up_bytes * 8", "up_seconds") + " / 1e6", 2)} AS upload_mbps,
    {round_half_even(safe_divide("list_sum(times)", "len(times)"), 2)} AS latency_avg_ms,
    {round_half_even(_JITTER, 2)} AS latency_jitter_ms,
    coalesce(
        try_cast(regexp_extract(ping_output, '\(([0-9.]+)%\s*loss\)', 1) AS DOUBLE),
        try_cast(regexp_extract(ping_output, '([0-9.]+)% packet loss', 1) AS DOUBLE)
    ) AS packet_loss_pct
FROM (
    SELECT *, [
        try_cast(text AS DOUBLE)
        FOR text IN regexp_extract_all(ping_output, 'time[=<]([0-9.]+)\s*ms', 1)
        IF try_cast(text AS DOUBLE) IS NOT NULL
    ] AS times
    FROM probe_log)"""

_PROFILE = ",\n".join(
    f"avg({metric}) AS {metric}_mean, median({metric}) AS {metric}_median, min({metric}) AS {metric}_min,"
    f" max({metric}) AS {metric}_max, stddev_samp({metric}) AS {metric}_std"
    for metric in (
        "download_mbps",
        "upload_mbps",
        "latency_avg_ms",
        "latency_jitter_ms",
        "packet_loss_pct",
    )
)

RELIABILITY_SUMMARY = f"""
SELECT link_label, {_PROFILE}, count(*) AS sample_count, min(ts) AS first_sample_ts,
    max(ts) AS last_sample_ts
FROM samples GROUP BY link_label"""

LINK_HOURLY_PROFILE = f"""
SELECT *,
    {safe_divide("median_download_mbps", "max(median_download_mbps) OVER (PARTITION BY link_label)")}
        * 100 AS pct_of_best_hour
FROM (
    SELECT link_label, hour(make_timestamp(floor(ts)::BIGINT * 1000000))::INTEGER AS utc_hour,
        count(*) AS sample_count, count(*) FILTER ({IS_DOWN}) AS down_count,
        median(download_mbps) AS median_download_mbps, median(latency_avg_ms) AS median_latency_ms
    FROM samples GROUP BY link_label, utc_hour)"""

OUTAGE_EPISODES = f"""
WITH readings AS (
    SELECT sample_id, link_label, ts, {IS_DOWN} AS down FROM samples
    QUALIFY sample_id = min(sample_id) OVER (PARTITION BY link_label, ts)
)
SELECT arg_min(sample_id, ts) AS first_sample_id, link_label, min(ts) AS start_ts,
    max(ts) AS end_ts, count(*) AS down_readings, recovered_ts,
    recovered_ts - min(ts) AS outage_seconds
FROM (
    SELECT *, min(ts) FILTER (NOT down) OVER (PARTITION BY link_label ORDER BY ts DESC)
        AS recovered_ts
    FROM readings)
WHERE down GROUP BY link_label, recovered_ts"""

SAMPLE_SLOWDOWNS = """
SELECT sample_id, link_label, ts, download_mbps, count(*) OVER history AS history_count,
    avg(download_mbps) OVER history AS baseline_mbps
FROM samples WHERE download_mbps IS NOT NULL
WINDOW history AS (
    PARTITION BY link_label ORDER BY ts RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW EXCLUDE GROUP)
QUALIFY history_count >= 12 AND download_mbps < baseline_mbps / 2"""

PERSONAL_VS_MARKET = f"""
SELECT link_label, network_type, link_median_mbps,
    median(avg_d_kbps::DOUBLE) / 1000 AS market_median_mbps,
    count(*) FILTER (avg_d_kbps < link_kbps) AS slower_tiles,
    slower_tiles / count(*) * 100 AS market_percentile
FROM (
    SELECT link_label, median(download_mbps) AS link_median_mbps,
        round_even(link_median_mbps * 1000, 0) AS link_kbps
    FROM samples WHERE download_mbps IS NOT NULL GROUP BY link_label)
JOIN ({LATEST_TILES}) ON avg_d_kbps IS NOT NULL
GROUP BY link_label, network_type, link_median_mbps"""
