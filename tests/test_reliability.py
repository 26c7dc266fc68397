from pathlib import Path

import pytest

from bandledger.errors import MissingInputError
from bandledger.jobs import reliability, reliability_sql
from bandledger.sources.schemas import SAMPLES
from tests.building import read_output_csv, records, write_table
from tests.comparing import assert_matches_sql


def test_rounding_applies_only_to_csv_output(spark, tmp_path, out):
    samples = records(
        "ts link_label download_mbps",
        (1.004, "home", 1.0),
        (2.0, "home", 0.0),
        (3.0, "home", 0.0),
    )
    profile = reliability.reliability_summary(
        spark, write_table(tmp_path, SAMPLES, samples), out
    )
    assert profile.first().download_mbps_mean == 1 / 3
    (row,) = read_output_csv(out, "reliability_summary")
    csv_values = [
        row[name]
        for name in ("download_mbps_mean", "upload_mbps_max", "first_sample_ts")
    ]
    assert csv_values == ["0.33", "", "1.0"]
    assert [path.name for path in Path(out).iterdir()] == ["reliability_summary.csv"]


def test_missing_or_empty_samples_raise_without_writing_output(spark, tmp_path, out):
    with pytest.raises(MissingInputError, match="No table samples"):
        reliability.reliability_summary(spark, str(tmp_path), out)
    with pytest.raises(MissingInputError, match="empty"):
        reliability.reliability_summary(spark, write_table(tmp_path, SAMPLES, []), out)
    assert not Path(out).exists()


def test_probe_samples_append_idempotently_and_can_be_profiled(
    spark, awkward_dir, data_dir, out
):
    counts = [
        reliability.probe_samples(spark, input_dir, out).count()
        for input_dir in (awkward_dir, data_dir, awkward_dir)
    ]
    profiles = reliability.reliability_summary(spark, out).collect()
    assert sum(profile.sample_count for profile in profiles) == sum(counts[:2])


def test_profiles_match_sql_when_groups_exceed_sort_limit(
    spark, awkward_dir, tight_limits
):
    profiles = reliability.reliability_summary(spark, awkward_dir)
    assert_matches_sql(profiles, awkward_dir, reliability_sql.RELIABILITY_SUMMARY)
