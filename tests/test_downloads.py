"""Tests for ingesting raw downloads. All files are synthetic; some are deliberately malformed."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import csv as arrow_csv

from bandledger.errors import MissingInputError, SchemaError
from bandledger.jobs import downloads, downloads_sql, market, refresh
from bandledger.sources import schemas
from tests.building import (
    box,
    read_output_csv,
    read_output_json,
    records,
    write_table,
    write_text,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

HEADER = list(schemas.AVAILABILITY.columns)[:-1]
VALID_ROW = dict(zip(HEADER, '1|007|2|" A, ""B""\nC "|99|-5|1e3||R|TX|48|h'.split("|")))


def make_csv_line(columns=HEADER, **changed: str) -> str:
    return ",".join((VALID_ROW | changed)[name] for name in columns)


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, out):
    reversed_columns = [name for name in reversed(HEADER) if name != "state_usps"]
    invalid_fields = {"technology": "50x", "max_advertised_download_speed": "fast"}
    malformed_records = [
        (
            "tx_fixed/a.csv",
            make_csv_line(HEADER[:-1], **invalid_fields),
            "too_few_fields",
        ),
        ("tx_fixed/a.csv", make_csv_line(**invalid_fields) + ",x", "too_many_fields"),
        *[("tx_fixed/a.csv", make_csv_line(**invalid_fields), "bad_technology")] * 2,
        ("tx_fixed/a.csv", make_csv_line(technology="3000000000"), "bad_technology"),
        ("tx_fixed/a.csv", make_csv_line(location_id="1.0"), "bad_location_id"),
        (
            "tx_fixed/a.csv",
            make_csv_line(max_advertised_upload_speed="5f"),
            "bad_" + HEADER[6],
        ),
        (
            "old +%/vt_fixed/b.csv",
            make_csv_line(reversed_columns, **invalid_fields),
            "bad_" + HEADER[5],
        ),
        ("old +%/vt_fixed/b.csv", 'h,"cut off\nin the mid', "unclosed_quote"),
    ]
    input_dir = tmp_path / "down loads"
    for name, columns in [
        ("tx_fixed/a.csv", HEADER),
        ("old +%/vt_fixed/b.csv", reversed_columns),
    ]:
        malformed_lines = [text for file, text, _ in malformed_records if file == name]
        write_text(
            input_dir / name,
            "\r\n".join([",".join(columns), make_csv_line(columns), *malformed_lines]),
        )

    report_df = downloads.malformed_filing_records(spark, str(input_dir), out)
    assert_rows_equal(
        spark.read.parquet(f"{out}/malformed_records.parquet"), malformed_records
    )
    shared_values = (1, "007", 2, ' A, "B"\nC ', 99, -5.0, 1000.0, None, "R")
    per_file_values = [
        ("TX", "48", "h", "tx_fixed/a.csv"),
        ("VT", "48", "h", "old +%/vt_fixed/b.csv"),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out}/availability.parquet"),
        [shared_values + v for v in per_file_values],
    )
    totals_df = report_df.groupBy("source_file").sum("records")
    assert_rows_equal(totals_df, [("tx_fixed/a.csv", 8), ("old +%/vt_fixed/b.csv", 3)])
    assert market.coverage_summary(spark, out).count() == 2

    write_text(tmp_path / "mended.csv", f"{','.join(HEADER)}\n{make_csv_line()}\n")
    report_df = downloads.malformed_filing_records(
        spark, str(tmp_path / "mended.csv"), out
    )
    assert_rows_equal(report_df, [("mended.csv", "accepted", 1)])
    assert spark.read.parquet(f"{out}/malformed_records.parquet").count() == 0
    with pytest.raises(MissingInputError, match="No CSV file"):
        downloads.malformed_filing_records(spark, out, out)


@pytest.fixture
def download(tmp_path, awkward_dir) -> Path:
    folder = tmp_path / "download"
    for name in (
        "SUBGRANTEE_20260827.csv",
        "PROJECT_20260827.geojson",
        "old/CAI_20260827.csv",
    ):
        write_text(folder / name, 'unrelated,"text\n')
    for table, name in downloads.DOWNLOAD_FILES.items():
        arrow_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
        csv_columns = [
            column
            for column in reversed(arrow_table.column_names)
            if column != "institution_id"
        ]
        headers = [
            {"state_usps": "state", "type_code": "type"}.get(c, c) for c in csv_columns
        ]
        arrow_table = arrow_table.select(csv_columns).rename_columns(headers)
        arrow_csv.write_csv(arrow_table, folder / name.format(release="20260827"))
        arrow_csv.write_csv(arrow_table[:9], folder / name.format(release="20260101"))
    return folder


def test_latest_download_release_is_published(
    spark, download, awkward_dir, out, caplog
):
    (download / "NO_BEAD_20260827.csv").rename(download / "excluded final.csv")
    patterns = {"unfunded_locations": "excluded*.csv"}
    layers_df = downloads.policy_layer_from_download(
        spark, str(download), out, patterns=patterns
    )
    assert_matches_sql(layers_df, awkward_dir, downloads_sql.POLICY_LAYERS)
    assert "locations are under several projects" in caplog.text
    for name in (
        "subsidy_by_technology",
        "unfunded_by_state_reason",
        "unfunded_national",
    ):
        assert read_output_csv(out, name)
    (summary,) = read_output_json(f"{out}/institution_summary.json")
    points = read_output_json(f"{out}/institution_points.jsonl")
    mapped_count = sum(
        row.locations for row in layers_df.filter("layer = 'institutions'").collect()
    )
    assert len(points) == mapped_count and summary["type_labels"]["S"] == "School"


def test_incomplete_download_fails_without_writing_output(spark, download, out):
    write_text(download / "CAI_20260101.csv", "state,type,latitude\n")
    with pytest.raises(
        SchemaError, match="CAI_20260101.csv lacks required columns: longitude"
    ):
        downloads.policy_layer_from_download(
            spark, str(download), out, release="20260101"
        )
    write_text(download / "PROJECT_20261001.csv", "project_id,state,bead_support\n")
    with pytest.raises(MissingInputError, match="No file LOCATION_20261001.csv"):
        downloads.policy_layer_from_download(spark, str(download), out)
    assert not Path(out).exists()


def deliver(
    folder: Path, quarter: int, down_kbps: int | None, up_kbps: int | None, x: float = 1
) -> Path:
    boundaries = records("state_usps polygons", ("AL", [[box(0, 0, 2, 2)]]))
    write_table(folder, schemas.BOUNDARIES, boundaries)
    columns = "quadkey tile_x tile_y avg_d_kbps avg_u_kbps avg_lat_ms tests"
    release_dir = folder / f"tiles é/fixed/2026/Q{quarter}"
    tiles = records(columns, ("0", x, 1, down_kbps, up_kbps, 9, 1))
    write_table(release_dir, schemas.SPEED_TILES.only(*columns.split()), tiles)
    return release_dir / "speed_tiles.parquet"


def test_only_new_and_replaced_releases_are_aggregated(spark, tmp_path, out, caplog):
    def run_corrections(**options) -> tuple[list, str]:
        caplog.clear()
        with caplog.at_level("INFO", "bandledger"):
            tiles_dir = str(tmp_path / "tiles é")
            result_df = refresh.tile_release_corrections(
                spark, tiles_dir, str(tmp_path), out, **options
            )
        rows = (
            result_df.orderBy("data_quarter")
            .select("median_down_mbps", "row_change")
            .collect()
        )
        assert len(read_output_csv(out, "speed_history")) == len(rows)
        return list(map(tuple, rows)), "; ".join(caplog.messages)

    files = [deliver(tmp_path, quarter, 1000, None) for quarter in (1, 2, 3, 4)]
    assert run_corrections()[0] == [(1.0, "new")] * 4

    deliver(tmp_path, 1, None, 1000)
    files[1].unlink()
    deliver(tmp_path, 3, 1000, None)
    deliver(tmp_path, 4, 1000, None, x=50)
    expected_log = "New releases: none; Replaced releases: fixed 2026-Q1, fixed 2026-Q4"
    assert run_corrections() == (
        [(None, "revised"), (1.0, "revised"), (1.0, "same")],
        expected_log,
    )

    original_stat = files[2].stat()
    os.utime(
        deliver(tmp_path, 3, 2000, None),
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    assert run_corrections()[1] == "New releases: none; Replaced releases: none"
    assert run_corrections(verify=True)[0] == [
        (None, "same"),
        (1.0, "same"),
        (2.0, "revised"),
    ]

    for file in files:
        file.unlink(missing_ok=True)
    assert run_corrections()[0] == [(None, "same"), (1.0, "same"), (2.0, "same")]


def test_backdated_refresh_excludes_later_quarters(spark, tmp_path, out):
    def refresh_as_of(as_of_date: date) -> tuple:
        tiles_dir = str(tmp_path / "tiles é")
        (row,) = refresh.quarterly_site_refresh(
            spark, str(tmp_path), out, as_of_date, tiles_dir
        ).collect()
        return row.data_quarter, row.q3, len(read_output_csv(out, "speed_history"))

    deliver(tmp_path, 2, 1000, 1)
    q3_path = deliver(tmp_path, 3, 3000, 1)
    assert refresh_as_of(date(2026, 10, 15)) == (3, 3.0, 2)
    q3_path.unlink()
    deliver(tmp_path, 2, 2000, 1)
    assert refresh_as_of(date(2026, 7, 15)) == (2, 2.0, 1)
    assert refresh_as_of(date(2026, 10, 15)) == (3, 3.0, 2)
