"""DuckDB reference queries for the streaming jobs' output after all input is processed.

Streams that incrementally maintain a batch job's table use that job's reference query.
"""

from bandledger.jobs.reliability_sql import IS_DOWN, PROBE_SAMPLES

SAMPLE_LOG = """
SELECT sample_id, ts, link_label, download_mbps, upload_mbps, latency_avg_ms, latency_jitter_ms,
    packet_loss_pct
FROM samples"""

PROBE_RUNS = f"""
SELECT * FROM ({PROBE_SAMPLES}) JOIN (
    SELECT min(probe_id) AS probe_id, count(*) AS deliveries FROM probe_log
    GROUP BY link_label, probed_at
) USING (probe_id)"""

LINK_DAYS = f"""
SELECT link_label, DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS sample_day,
    count(*) AS sample_count, count(*) FILTER ({IS_DOWN}) AS down_count,
    count(*) FILTER (download_mbps >= 100 AND upload_mbps >= 20) AS broadband_count,
    (sample_count - down_count) / sample_count AS uptime_share,
    avg(download_mbps) AS mean_download_mbps, max(latency_avg_ms) AS max_latency_ms
FROM samples GROUP BY link_label, sample_day"""

LINK_STATUS = """
SELECT link_label, sample_id AS last_sample_id, ts AS last_ts, download_mbps, latency_avg_ms,
    packet_loss_pct,
    max(ts) FILTER (download_mbps IS NOT NULL) OVER (PARTITION BY link_label) AS last_success_ts,
    max(ts) OVER () - ts > 3600 AS is_silent
FROM samples
QUALIFY row_number() OVER (PARTITION BY link_label ORDER BY ts DESC, sample_id DESC) = 1"""

TROUBLE_SESSIONS = """
SELECT min(sample_id) AS first_sample_id, link_label, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS readings, max(packet_loss_pct) AS max_loss_pct
FROM (
    SELECT *, count(*) FILTER (pause > 7200) OVER (PARTITION BY link_label ORDER BY ts) AS session
    FROM (
        SELECT *, ts - lag(ts) OVER (PARTITION BY link_label ORDER BY ts) AS pause
        FROM samples WHERE packet_loss_pct > 0))
GROUP BY link_label, session"""
