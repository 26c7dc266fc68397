import pytest

from bandledger import cli
from bandledger.jobs.catalog import JOBS
from tests.building import read_output_csv


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize(
    "command", [[], *([job.__name__] for job in JOBS)], ids="".join
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: bandledger" in capsys.readouterr().out


def test_job_writes_csv_and_prints_results(awkward_dir, out, capsys):
    assert (
        cli.main(["unfunded_national", "--data-dir", awkward_dir, "--output-dir", out])
        == 0
    )
    assert read_output_csv(out, "unfunded_national")
    assert "served privately" in capsys.readouterr().out


def test_parses_typed_options_and_writes_analysis_as_parquet(spark, awkward_dir, out):
    options = ["--data-dir", awkward_dir, "--as-of", "2026-02-01", "--output-dir", out]
    assert cli.main(["tile_slice_calendar", *options]) == 0
    latest_df = spark.read.parquet(f"{out}/tile_slice_calendar.parquet").filter(
        "is_latest"
    )
    assert [row.period_name for row in latest_df.collect()] == ["2026-Q1"] * 2


def test_failed_job_returns_nonzero_exit_code(tmp_path, out, caplog):
    options = ["--deliveries", f"TX={tmp_path}", "--output-dir", out]
    assert cli.main(["coverage_state_refresh", *options]) == 1
    assert "No ZIP archive for TX" in caplog.text
