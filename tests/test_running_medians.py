"""Test that streaming medians and profiles update incrementally, at a cost proportional to batch size."""

import random
import statistics
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bandledger.errors import JobError, MissingInputError
from bandledger.jobs import reliability_sql, streams
from bandledger.operators import joins, quantiles
from bandledger.plans.reliability import METRICS
from bandledger.sinks.versioned import VersionedTable
from bandledger.sources.schemas import SAMPLES
from bandledger.streaming import medians
from bandledger.streaming.medians import RunningMedians
from bandledger.streaming.merging import KeyedTable
from tests.building import frame, write_table
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture(autouse=True)
def long_history(monkeypatch):
    """Simulate a long history by forcing incremental band updates from the second batch on."""
    monkeypatch.setattr(medians, "SHORT_HISTORY", 0)


def assert_running_medians(spark, folder: str, batches: list[list[tuple]]) -> None:
    """Add each batch after a simulated restart and check the medians against all values so far."""
    history = defaultdict(list)
    for batch_id, batch in enumerate(batches):
        for series, value in batch:
            history[series] += [] if value is None else [value]
        for _ in range(1 + (batch_id in (0, 4))):
            values = frame(spark, "series string, value double", batch)
            running_medians = RunningMedians(
                spark, folder, values.select("series").schema
            )
            actual = dict(running_medians.add(batch_id, values).collect())
            assert actual.keys() >= {series for series, _ in batch}
            assert actual == {
                series: statistics.median(history[series]) for series in actual
            }


def test_medians_stay_exact_through_drift_ties_and_jumps(
    spark, out, monkeypatch, caplog
):
    monkeypatch.setattr(medians, "BAND_VALUES", 4)
    rng = random.Random(5)
    batches = [[(f"idle{n}", float(n)) for n in range(30)], []]
    for step in range(8):
        batch = [("steady", rng.gauss(50, 5)) for _ in range(7)]
        batch += [("rising", 100.0 * step + n) for n in range(15)]
        batch += [("tied", rng.choice([0.0, 0.0, 0.0, 100.0 - step])) for _ in range(9)]
        batch += [
            ("jumping", (-1) ** step * rng.uniform(1, 2)) for _ in range(4 * step)
        ]
        batches.append([*batch, (f"idle{step}", None)])
    with caplog.at_level("INFO", "bandledger"):
        assert_running_medians(spark, out, batches)
    assert "Reading the whole log" in caplog.text


def test_skewed_series_is_pruned_before_sorting(spark, out, monkeypatch, no_broadcast):
    monkeypatch.setattr(medians, "BAND_VALUES", 3)
    monkeypatch.setattr(quantiles, "GROUP_ROWS", 50)
    rng = random.Random(6)
    skewed_batches = [
        [("hot", rng.gauss(mean, 9)) for _ in range(300)] + [("cold", mean)]
        for mean in (0, 40)
    ]
    assert_running_medians(spark, out, skewed_batches)
    assert (
        VersionedTable(spark, f"{out}/bands").read().filter("size(band) > 27").isEmpty()
    )


def test_band_recomputation_splits_large_log_into_small_partitions(
    spark, out, monkeypatch
):
    monkeypatch.setattr(medians, "TASK_TALLIES", 300, raising=False)
    original_upsert = KeyedTable.upsert
    partition_totals = []

    def spy_upsert(table, batch_id, bands, count):
        totals = bands.groupBy(F.spark_partition_id()).sum("total")
        partition_totals.extend(total for _, total in totals.collect())
        original_upsert(table, batch_id, bands, count)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    values = spark.range(12_000).selectExpr("id div 3 AS series", "double(id) AS value")
    actual = RunningMedians(spark, out, values.select("series").schema).add(0, values)
    assert_rows_equal(actual, [(series, 3.0 * series + 1) for series in range(4_000)])
    assert sum(partition_totals) == 12_000 and max(partition_totals) <= 2 * 300


def test_stationary_series_do_not_trigger_full_log_scan(spark, out, caplog):
    rng = random.Random(7)
    names = ["quiet"] * 40 + ["busy"] * 40_000
    batches = [[(name, rng.gauss(50, 5)) for name in names] for _ in range(4)]
    with caplog.at_level("INFO", "bandledger"):
        assert_running_medians(spark, out, batches)
    assert "Reading the whole log" not in caplog.text


def test_keyed_table_writes_deltas_until_compaction(spark, out):
    schema = "key int, value int"
    expected = {}
    rows_written = []
    for batch_id, keys in enumerate([range(10), [1, 2], [2, 11], [3]]):
        updates = frame(spark, schema, [(key, batch_id) for key in keys])
        table = KeyedTable(spark, out, updates.schema, ["key"])
        table.upsert(batch_id, updates, len(keys))
        expected |= dict.fromkeys(keys, batch_id)
        assert_rows_equal(table.read(), expected.items())
        rows_written.append(
            spark.read.parquet(*map(str, Path(out).glob(f"v{batch_id}-*"))).count()
        )
    assert rows_written == [10, 2, 2, 11]


def test_outage_sample_preserves_other_metric_medians(spark, tmp_path, out):
    readings = [dict.fromkeys(METRICS, 5.0), {"packet_loss_pct": 100.0}]
    for i, reading in enumerate(readings):
        sample = {"ts": i, "link_label": "home", **reading}
        input_dir = write_table(tmp_path / "samples.parquet", SAMPLES, [sample], str(i))
        profiles = streams.stream_reliability(spark, input_dir, out)
    assert_matches_sql(profiles, tmp_path, reliability_sql.RELIABILITY_SUMMARY)


def test_batch_is_distributed_across_partitions(spark, tmp_path, out, monkeypatch):
    original_add = RunningMedians.add
    partition_counts = []

    def spy_add(running_medians, batch_id, values):
        counts = values.groupBy(F.spark_partition_id()).agg(F.count("value"))
        partition_counts.extend(count for _, count in counts.collect())
        return original_add(running_medians, batch_id, values)

    monkeypatch.setattr(RunningMedians, "add", spy_add)
    monkeypatch.setattr(joins, "TASK_ROWS", 1_000, raising=False)
    samples = [
        {"ts": n, "link_label": "home"} | dict.fromkeys(METRICS, n / 4)
        for n in range(2000)
    ]
    input_dir = write_table(tmp_path / "samples.parquet", SAMPLES, samples)
    profiles = streams.stream_reliability(spark, input_dir, out)
    assert_matches_sql(profiles, tmp_path, reliability_sql.RELIABILITY_SUMMARY)
    assert sum(partition_counts) == 10_000 and max(partition_counts) <= 2 * 1_000


def test_bytes_written_per_batch_do_not_grow_with_history(spark, tmp_path, out):
    rng = random.Random(8)
    input_dir = tmp_path / "samples.parquet"

    def ingest_and_measure_bytes(name: str, num_rows: int) -> int:
        samples = [
            {"ts": rng.random(), "link_label": f"link{n % 20}"}
            | {metric: round(rng.gauss(500, 80), 2) for metric in METRICS}
            for n in range(num_rows)
        ]
        existing_paths = set(Path(out).rglob("*"))
        streams.stream_reliability(
            spark, write_table(input_dir, SAMPLES, samples, name), out
        )
        profiles = streams.stored_profiles(spark, out)
        assert_matches_sql(profiles, tmp_path, reliability_sql.RELIABILITY_SUMMARY)
        return sum(
            p.stat().st_size
            for p in set(Path(out).rglob("*")) - existing_paths
            if p.is_file()
        )

    with pytest.raises(MissingInputError, match="No profiles"):
        streams.stored_profiles(spark, out)
    ingest_and_measure_bytes("four batches", 4 * 1000)
    baseline_bytes = ingest_and_measure_bytes("fifth", 1000)
    ingest_and_measure_bytes("many batches", 44 * 1000)
    assert ingest_and_measure_bytes("fiftieth", 1000) < 1.2 * baseline_bytes
    with pytest.raises(MissingInputError, match="is not in"):
        streams.stream_reliability(
            spark, str(input_dir), out, state_dir=str(tmp_path / "elsewhere")
        )
    with pytest.raises(JobError, match="profiles other than"):
        streams.stream_reliability(
            spark, str(input_dir), f"{out} 2", state_dir=f"{out}/_state"
        )
