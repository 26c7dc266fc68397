"""Test that streaming results match batch results regardless of batching, order or restarts."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bandledger import storage
from bandledger.jobs import (
    market_sql,
    reliability_sql,
    speeds_sql,
    streams,
    streams_sql,
)
from bandledger.sinks.versioned import VersionedTable
from bandledger.sources.schemas import SAMPLES
from tests.building import records, write_table
from tests.comparing import assert_matches_sql, assert_rows_equal

STREAMS = {
    streams.stream_append_samples: ("samples", streams_sql.SAMPLE_LOG),
    streams.stream_reliability: ("samples", reliability_sql.RELIABILITY_SUMMARY),
    streams.stream_daily_reliability: ("samples", streams_sql.LINK_DAYS),
    streams.stream_link_status: ("samples", streams_sql.LINK_STATUS),
    streams.stream_trouble_sessions: ("samples", streams_sql.TROUBLE_SESSIONS),
    streams.stream_probe_ingest: ("probe_log", streams_sql.PROBE_RUNS),
    streams.stream_coverage: ("availability", market_sql.COVERAGE_SUMMARY),
    streams.stream_speed_history: ("speed_tiles", speeds_sql.SPEED_HISTORY),
}


def make_stream_runner(spark, job, input_dir: Path, data_dir: str, output_dir: str):
    extra_kwargs = {"data_dir": data_dir} if job is streams.stream_speed_history else {}
    return partial(
        job,
        spark,
        str(input_dir),
        output_dir=output_dir,
        files_per_batch=1,
        **extra_kwargs,
    )


def delete_last_commit(output_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = Path(output_dir).glob("*/_progress/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_sql_with_out_of_order_rows_and_replay(
    spark, awkward_dir, tmp_path, out, job
):
    table_name, sql = STREAMS[job]
    table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(8).sample(range(table.num_rows), table.num_rows)
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    run = make_stream_runner(spark, job, input_dir, awkward_dir, out)

    assert run().count() == 0
    pq.write_table(table.take(shuffled_indices[::2]), input_dir / "first.parquet")
    run()
    delete_last_commit(out)
    pq.write_table(table[:0], input_dir / "empty.parquet")
    pq.write_table(table.take(shuffled_indices[1::2]), input_dir / "second.parquet")
    assert_matches_sql(run(), awkward_dir, sql)


def deliver(folder: Path, batch_name: str, *rows: tuple) -> str:
    samples = records("sample_id ts link_label packet_loss_pct", *rows)
    return write_table(folder / "incoming", SAMPLES, samples, batch_name)


def test_late_sample_merges_two_stored_sessions_across_midnight(spark, tmp_path, out):
    midnight = 86_400.0 * 20_000
    initial_input = deliver(
        tmp_path, "a", (1, midnight - 7200, "x", 5.0), (2, midnight + 7200, "x", 9.0)
    )
    assert streams.stream_trouble_sessions(spark, initial_input, out).count() == 2
    late_input = deliver(tmp_path, "b", (3, midnight, "x", 1.0))
    assert_rows_equal(
        streams.stream_trouble_sessions(spark, late_input, out),
        [(1, "x", midnight - 7200, midnight + 7200, 3, 9.0)],
    )


def test_late_packet_loss_sample_rewrites_only_nearby_session_partitions(
    spark, tmp_path, out
):
    daily_samples = [(day, 86_400.0 * day + 60, "x", 5.0) for day in range(7)]
    streams.stream_trouble_sessions(spark, deliver(tmp_path, "a", *daily_samples), out)
    late_input = deliver(tmp_path, "b", (9, 86_400.0 * 2 - 60, "x", 1.0))
    assert streams.stream_trouble_sessions(spark, late_input, out).count() == 7
    assert VersionedTable(spark, f"{out}/link_trouble").changed_parts == {1, 2}


def test_profiles_are_computed_exactly_from_value_count_state(spark, tmp_path, out):
    for batch, median in enumerate([0.0, 2.5, 5.0]):
        samples = [(n, 100.0 * batch + n, "x", 5.0 * bool(batch)) for n in range(50)]
        profiles_df = streams.stream_reliability(
            spark, deliver(tmp_path, str(batch), *samples), out
        )
        actual_df = profiles_df.select(
            "packet_loss_pct_median", "sample_count", "last_sample_ts"
        )
        assert_rows_equal(actual_df, [(median, 50 * batch + 50, 100.0 * batch + 49)])
        (tmp_path / f"incoming/{batch}.parquet").unlink()
    assert spark.read.parquet(f"{out}/_state/link_values/values").count() == 3
    (unused_version,) = streams.unused_versions(spark, f"{out}/link_profiles").collect()
    assert Path(unused_version.folder).name.startswith("v0-")


def test_late_sample_rewrites_only_its_daily_partition(spark, tmp_path, out):
    daily_samples = [(day, 86_400.0 * day, "x", 0.0) for day in range(7)]
    streams.stream_daily_reliability(spark, deliver(tmp_path, "a", *daily_samples), out)
    daily_df = streams.stream_daily_reliability(
        spark, deliver(tmp_path, "b", (9, 2e5, "x", 0.0)), out
    )
    assert sorted(day.sample_count for day in daily_df.collect()) == [1] * 6 + [2]
    assert VersionedTable(spark, f"{out}/link_days").changed_parts == {2}


@pytest.mark.parametrize(
    "job", [streams.stream_append_samples, streams.stream_reliability]
)
def test_stream_fails_on_null_link_label(spark, tmp_path, out, job):
    with pytest.raises(StreamingQueryException, match="A row has no link_label"):
        job(spark, deliver(tmp_path, "a", (1, 5.0, None, 0.0)), out)


@pytest.mark.parametrize(
    "job",
    [streams.stream_reliability, streams.stream_coverage, streams.stream_speed_history],
)
def test_stream_recovers_from_failure_between_state_and_summary_commits(
    spark, awkward_dir, tmp_path, out, monkeypatch, job
):
    table_name, sql = STREAMS[job]
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    shutil.copy(f"{awkward_dir}/{table_name}.parquet", input_dir)
    run = make_stream_runner(spark, job, input_dir, awkward_dir, out)
    original_create_text = storage.create_text

    def fail_on_summary_commit(spark, path, text):
        if Path(path).parents[2] == Path(out):
            raise OSError("stopped")
        original_create_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(storage, "create_text", fail_on_summary_commit)
        run()
    assert_matches_sql(run(), awkward_dir, sql)
