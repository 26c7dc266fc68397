from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path
from statistics import fmean

import pytest

from bandledger.errors import MissingInputError, WithheldOutputError
from bandledger.jobs import speeds, speeds_sql
from bandledger.jobs.common_sql import LATEST_TILES
from bandledger.sources.schemas import BOUNDARIES, SPEED_TILES
from tests.brute_force import find_pairs_within_radius, find_connected_components
from tests.building import box, read_output_csv, records, write_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)


def write_tile_inputs(folder: Path, *tiles: tuple, x: float = 0.5) -> str:
    boundary = {
        "state_usps": "AL",
        "state_name": "Square",
        "polygons": [[box(0, 0, 1, 1)]],
    }
    write_table(folder, BOUNDARIES, [boundary])
    rows = records("network_type data_year data_quarter avg_d_kbps", *tiles)
    tile_rows = [
        {"quadkey": "0", "tile_x": x, "tile_y": 0.5, "tests": 1, **row} for row in rows
    ]
    return write_table(folder, SPEED_TILES, tile_rows)


@pytest.fixture
def three_quarters(tmp_path) -> str:
    return write_tile_inputs(
        tmp_path / "all",
        ("fixed", 2025, 4, 178_484),
        ("fixed", 2026, 1, 148_665),
        ("fixed", 2026, 3, 142_844),
        ("mobile", 2024, 1, 5_000),
    )


def test_snapshot_uses_latest_non_stale_release(spark, three_quarters, out, caplog):
    def run_snapshot(**options):
        speeds.measured_speeds(spark, three_quarters, out, **options)
        return [
            row["median_down_mbps"] for row in read_output_csv(out, "measured_speeds")
        ]

    assert run_snapshot(as_of=date(2026, 6, 30)) == ["148.665"]
    assert "No mobile tiles from 2025-Q1 to 2026-Q2" in caplog.text
    assert run_snapshot(quarter="2024-Q1") == ["5.0"]


def test_snapshot_is_not_written_when_no_tile_matches_a_state(spark, tmp_path, out):
    out_of_bounds_dir = write_tile_inputs(tmp_path, ("fixed", 2026, 4, 1000), x=50.0)
    with pytest.raises(WithheldOutputError):
        speeds.measured_speeds(spark, out_of_bounds_dir, out)
    assert not Path(out).exists()


def test_history_falls_back_to_stored_snapshot_for_missing_quarter(
    spark, three_quarters, tmp_path, out
):
    speeds.measured_speeds(spark, three_quarters, out)
    older_dir = write_tile_inputs(
        tmp_path, ("fixed", 2025, 4, 178_484), ("fixed", 2026, 1, 148_665)
    )
    speeds.speed_history(spark, older_dir, out, stored_dir=out)
    changes = [
        row["down_mbps_qoq_change_pct"] for row in read_output_csv(out, "speed_history")
    ]
    assert changes == ["", "-16.7", "-3.9"]


def test_requested_release_must_exist(spark, three_quarters):
    with pytest.raises(MissingInputError, match="No tiles for mobile 2026-Q1$"):
        speeds.speed_history(spark, three_quarters, quarters=["2026-Q1"])
    history_df = speeds.speed_history(
        spark, three_quarters, quarters=["2026-Q1"], networks=["fixed"]
    )
    assert_rows_equal(history_df.select("median_down_mbps"), [(148.665,)])


def test_reprocessing_one_quarter_preserves_other_partitions(
    spark, three_quarters, tmp_path, out
):
    speeds.tile_states(spark, three_quarters, out)
    revised_dir = write_tile_inputs(
        tmp_path / "revised", ("fixed", 2026, 1, 1000), ("fixed", 2026, 3, 1000)
    )
    stored_df = speeds.tile_states(spark, revised_dir, out, quarter="2026-Q1")
    assert_rows_equal(
        stored_df.select("down_mbps"), [(178.484,), (1.0,), (142.844,), (5.0,)]
    )
    partition_path = "network_type=fixed/data_year=2026/data_quarter=1"
    assert Path(out, "tile_states.parquet", partition_path).is_dir()


@pytest.mark.parametrize("job", [speeds.tile_states, speeds.approx_speed_percentiles])
def test_reprocessing_corrected_quarter_removes_stale_rows(spark, tmp_path, out, job):
    def run_and_get_networks(folder: str, **options) -> list[tuple]:
        return collect_sorted_rows(
            job(spark, folder, out, **options).select("network_type").distinct()
        )

    tiles = [
        ("fixed", 2026, 1, 1000),
        ("mobile 5G/x", 2026, 1, 1000),
        ("other", 2026, 2, 1000),
    ]
    assert len(run_and_get_networks(write_tile_inputs(tmp_path, *tiles))) == 3
    assert run_and_get_networks(
        write_tile_inputs(tmp_path, tiles[0]), quarter="2026-Q1"
    ) == [("fixed",), ("other",)]
    assert run_and_get_networks(write_tile_inputs(tmp_path, tiles[0], x=50.0)) == [
        ("other",)
    ]


def test_history_matches_sql_when_groups_are_too_large_to_sort(
    spark, awkward_dir, tight_limits
):
    history_df = speeds.speed_history(spark, awkward_dir)
    assert_matches_sql(history_df, awkward_dir, speeds_sql.SPEED_HISTORY)


def test_yearly_percentiles_merge_sketches_from_previous_runs(spark, tmp_path, out):
    for quarter, kbps in [(1, 1000), (2, 9000), (2, 3000)]:
        folder = write_tile_inputs(tmp_path / str(kbps), ("fixed", 2026, quarter, kbps))
        estimates_df = speeds.approx_speed_percentiles(spark, folder, out)
    yearly_df = estimates_df.filter("period_name = '2026'")
    assert_rows_equal(
        yearly_df.select("tiles", "p10_down_mbps", "p90_down_mbps"), [(2, 1.0, 3.0)]
    )


def test_approx_percentiles_are_within_rank_error_tolerance(spark, tables_root):
    folder = str(tables_root / "sf0.1")
    exact = run_sql(
        folder,
        f"""SELECT state_usps, network_type, period, list(avg_d_kbps / 1000 ORDER BY avg_d_kbps)
        FROM (
            SELECT *, unnest([data_year || '', data_year || '-Q' || data_quarter]) AS period
            FROM ({speeds_sql.LOCATED_TILES}) WHERE avg_d_kbps IS NOT NULL)
        GROUP BY ALL""",
    )
    estimates = collect_sorted_rows(speeds.approx_speed_percentiles(spark, folder))
    for estimate, (*key, values) in zip(
        estimates, collect_sorted_rows(exact), strict=True
    ):
        size = len(values)
        assert estimate[:4] == (*key, size)
        for quantile, value in zip((0.1, 0.5, 0.9), estimate[4:]):
            assert bisect_left(values, value) <= (quantile + 0.02) * size
            assert bisect_right(values, value) >= (quantile - 0.02) * size


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_slow_zones_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    slow_tiles = run_sql(
        folder,
        f"""FROM ({LATEST_TILES}) WHERE network_type = 'fixed'
        AND regexp_full_match(quadkey, '[0-3]{{16}}') AND (avg_d_kbps < 1e5 OR avg_u_kbps < 2e4)""",
    )
    tiles = {tile["quadkey"]: tile for tile in slow_tiles.to_pylist()}
    positions = {
        key: [
            int("".join(str(int(digit) >> bit & 1) for digit in key), 2)
            for bit in (0, 1)
        ]
        for key in tiles
    }
    expected = []
    for zone in find_connected_components(
        tiles, find_pairs_within_radius(positions, 2)
    ):
        non_null_kbps = [
            kbps for key in zone if (kbps := tiles[key]["avg_d_kbps"]) is not None
        ]
        test_count = sum(tiles[key]["tests"] for key in zone)
        expected.append(
            (
                min(zone),
                len(zone),
                test_count,
                fmean(non_null_kbps) / 1000 if non_null_kbps else None,
            )
        )
    assert_rows_equal(speeds.slow_zones(spark, folder), expected)
