import json
import zipfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bandledger.errors import (
    JobError,
    MalformedRecordError,
    MissingInputError,
    SchemaError,
)
from bandledger.sources import csv_files, schemas
from bandledger.sources.archives import read_zipped_csv
from bandledger.sources.geojson import read_boundaries
from bandledger.sources.schemas import INT, LONG, TEXT, Table
from bandledger.sources.tables import read_table
from tests.building import box, write_table, write_text
from tests.comparing import assert_rows_equal

SAMPLE_TABLE = Table("things", {"name": TEXT, "size": INT}, aliases={"title": "name"})
ROW_NUMBERED_TABLE = Table("things", {"line": LONG, "name": TEXT}, row_number="line")


def test_csv_columns_are_matched_by_name_in_each_file(spark, tmp_path):
    write_text(tmp_path / "a.csv", 'name,size\n" Acme, ""A"" \\ ",1\n,2\n"",3\n')
    write_text(
        tmp_path / "ödd [1] +%/b.CSV", '\ufeffsize,x,title\r\n4,x,Çable\r\n5,y,"NA"\r\n'
    )
    write_text(tmp_path / "c.csv", 'size,name\n6,"two\nlines"\n')
    write_text(tmp_path / "empty.csv", "")
    write_text(tmp_path / "notes.txt", "name,size\nignored,0\n")
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path), SAMPLE_TABLE),
        [
            (' Acme, "A" \\ ', 1),
            (None, 2),
            (None, 3),
            ("Çable", 4),
            ("NA", 5),
            ("two\nlines", 6),
        ],
    )


def test_header_scan_batches_small_files_into_few_tasks(spark, tmp_path):
    isolated_spark = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    for i in range(3 * parallelism):
        # Synthetic data with a duplicate, a null and a malformed record.
        write_text(tmp_path / f"{i}.csv", "name,size\na,1\na,1\n,2\nshort\n")
    write_text(tmp_path / "empty.csv", "")
    files = csv_files.find_files(isolated_spark, str(tmp_path), SAMPLE_TABLE)
    assert files.rows == 3 * parallelism
    assert 0 < len(files.frame.inputFiles()) <= parallelism
    df = csv_files.validate_csv(isolated_spark, str(tmp_path), SAMPLE_TABLE).select(
        "name", "size", "verdict"
    )
    expected_per_file = [
        *[("a", 1, "accepted")] * 2,
        (None, 2, "accepted"),
        (None, None, "too_few_fields"),
    ]
    assert_rows_equal(df, expected_per_file * files.rows)


def test_missing_or_invalid_csv_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No CSV file"):
        csv_files.read_csv(spark, str(tmp_path), SAMPLE_TABLE)
    write_text(tmp_path / "typed/a.csv", "name,size\nx,large\n")
    with pytest.raises(MalformedRecordError, match="bad_size in .*typed/a.csv"):
        csv_files.read_csv(spark, str(tmp_path / "typed"), SAMPLE_TABLE).collect()
    write_text(tmp_path / "short/a.csv", "name\nx\n")
    with pytest.raises(SchemaError, match="a.csv lacks required columns: size"):
        csv_files.read_csv(spark, str(tmp_path / "short"), SAMPLE_TABLE)


@pytest.mark.parametrize("last_name", ["one line", "two\r\nlines"])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_csv_allows_mixed_line_endings_and_blank_lines(
    spark, tmp_path, header_end, last_name
):
    body = f'1,Acme\r\n2,Acme\n   \n\r\n3,"Acme"\r4,12" dish\r\n5,""\n6,"{last_name}"'
    write_text(tmp_path / "a.csv", f" \nsize,name{header_end}{body}")
    names = ["Acme", "Acme", "Acme", '12" dish', None, last_name]
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path), SAMPLE_TABLE), zip(names, range(1, 7))
    )


def test_csv_with_multiline_fields_is_splittable(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    single_line = [f"row {i}" for i in range(200)]
    multiline = [f"row\n{i}" for i in range(200)]
    for file, names in [("a", single_line), ("b", multiline)]:
        write_text(
            tmp_path / f"{file}.csv",
            "name\n" + "".join(f'"{name}"\n' for name in names),
        )

    def count_tasks(file):
        df = csv_files.read_csv(
            isolated_spark, str(tmp_path / file), SAMPLE_TABLE.only("name")
        )
        return len(df.inputFiles())

    assert count_tasks("a.csv") > 5 and count_tasks("b.csv") > 5
    assert_rows_equal(
        csv_files.read_csv(isolated_spark, str(tmp_path), ROW_NUMBERED_TABLE),
        enumerate(single_line + multiline, 1),
    )


def test_state_is_inferred_from_path_only_when_column_is_missing(spark, tmp_path):
    write_text(tmp_path / "vt_fixed_2026/a.csv", "technology\n50\n")
    write_text(tmp_path / "tx_fixed/a.csv", "state_usps,technology\n,10\nOK,40\n")
    table = schemas.AVAILABILITY.only("state_usps", "technology", "source_file")
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path), table),
        [
            ("VT", 50, "vt_fixed_2026/a.csv"),
            (None, 10, "tx_fixed/a.csv"),
            ("OK", 40, "tx_fixed/a.csv"),
        ],
    )


def test_read_zipped_csv_reads_only_csv_members(spark, tmp_path):
    table = Table("things", {"state": TEXT, **SAMPLE_TABLE.columns})
    (tmp_path / "new jersey").mkdir()
    with zipfile.ZipFile(
        tmp_path / "new jersey/a.zip", "w", zipfile.ZIP_DEFLATED
    ) as archive:
        archive.writestr("one.csv", 'name,size,state\n" a,""b""\r\nc ",1,XX\nNA,,XX\n')
        archive.writestr("deep/two.CSV", "size,name\n2,007\n3,\n")
        archive.writestr("header_only.csv", "name,size\n")
        archive.writestr("readme.txt", "not a table")
    df = read_zipped_csv(spark, {"NJ": str(tmp_path / "new jersey")}, table, "state")
    expected = [(' a,"b"\r\nc ', 1), ("NA", None), ("007", 2), (None, 3)]
    assert_rows_equal(df, [(*row, "NJ") for row in expected])
    with pytest.raises(MissingInputError, match="No ZIP archive for TX"):
        read_zipped_csv(spark, {"TX": str(tmp_path)}, table, "state")


def test_feature_collection_and_line_delimited_geojson_parse_identically(
    spark, tmp_path, caplog
):
    square = box(0.1, 1e-7, 179.99999999999997, 3)
    features = [
        {
            "type": "Feature",
            "properties": {"STUSPS": state, "NAME": f'"{state}" é'},
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }
        for state, geometry_type, coordinates in [
            ("AL", "Polygon", [square]),
            ("PR", "MultiPolygon", [[square], [box(5, 5, 6, 6)]]),
            ("XX", "Point", [1, 2]),
        ]
    ]
    collection_path = tmp_path / "boundaries.geojson"
    lines_path = tmp_path / "lines.geojson"
    document = {"type": "FeatureCollection", "features": features}
    write_text(collection_path, json.dumps(document, indent=1))
    write_text(lines_path, "\n".join(map(json.dumps, features)))

    alabama = ("AL", '"AL" é', [[square]])
    puerto_rico = ("PR", '"PR" é', [[square], [box(5, 5, 6, 6)]])
    assert_rows_equal(
        read_table(spark, str(tmp_path), schemas.BOUNDARIES), [alabama, puerto_rico]
    )
    assert_rows_equal(read_boundaries(spark, str(lines_path), deny=["PR"]), [alabama])
    assert_rows_equal(
        read_boundaries(spark, str(lines_path), allow=["PR"]), [puerto_rico]
    )
    assert "1 features of" in caplog.text

    write_text(
        lines_path, "\n".join(json.dumps(feature, indent=1) for feature in features)
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_boundaries(spark, str(lines_path)).collect()


def test_table_in_two_locations_is_unioned_or_rejected(spark, tmp_path):
    for table in (schemas.SAMPLES, schemas.PROJECTS):
        write_table(tmp_path, table, [{}])
        write_table(tmp_path / table.name, table, [{}, {}])
    assert read_table(spark, str(tmp_path), schemas.SAMPLES).count() == 3
    with pytest.raises(JobError, match="keep only one"):
        read_table(spark, str(tmp_path), schemas.PROJECTS)


@pytest.mark.parametrize(
    "layout",
    [
        "type={network}/year=2026/quarter={quarter}/tiles",
        "{network}/2026/Q{quarter}/tiles",
        "{network}/2026-{month:02}-01_performance_{network}_tiles",
    ],
)
def test_network_year_and_quarter_are_parsed_from_tile_paths(spark, tmp_path, layout):
    stored_table = schemas.SPEED_TILES.only("quadkey", "tests")
    for network, quarter in [("fixed", 1), ("mobile", 2)]:
        relative_path = layout.format(
            network=network, quarter=quarter, month=3 * quarter - 2
        )
        file = tmp_path / "speed_tiles" / relative_path
        write_table(
            file.parent, stored_table, [{"quadkey": "01", "tests": quarter}], file.name
        )
    table = schemas.SPEED_TILES.only(
        "quadkey", "network_type", "data_year", "data_quarter"
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), table),
        [("01", "fixed", 2026, 1), ("01", "mobile", 2026, 2)],
    )


def test_price_plans_can_be_read_from_two_files(spark, tmp_path):
    write_text(tmp_path / "price_plans.csv/national.csv", "provider\nB\nA\n")
    write_text(
        tmp_path / "price_plans.csv/provider_prices.csv", "provider,notes\nC,by quote\n"
    )
    table = schemas.PRICE_PLANS.only("plan_id", "sheet", "provider", "notes")
    assert_rows_equal(
        read_table(spark, str(tmp_path), table),
        [
            (1, "national", "B", None),
            (2, "national", "A", None),
            (3, "provider", "C", "by quote"),
        ],
    )


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    write_text(tmp_path / "text/probe_log.csv", "probed_at\n2026-10-01 00:00:00.25\n")
    naive_table = pa.table({"probed_at": [datetime(2026, 10, 1, microsecond=250_000)]})
    pq.write_table(naive_table, tmp_path / "probe_log.parquet")
    for folder in (tmp_path, tmp_path / "text"):
        df = read_table(spark, str(folder), schemas.PROBE_LOG.only("probed_at"))
        assert_rows_equal(
            df.selectExpr("unix_millis(probed_at)"), [(1_790_812_800_250,)]
        )


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No table projects"):
        read_table(spark, str(tmp_path), schemas.PROJECTS)
    (tmp_path / "samples").mkdir()
    with pytest.raises(MissingInputError, match="No files for samples"):
        read_table(spark, str(tmp_path), schemas.SAMPLES)
    write_table(
        tmp_path, schemas.PROJECTS.only("project_id", "state_usps", "project_type"), []
    )
    with pytest.raises(SchemaError, match="bead_support"):
        read_table(spark, str(tmp_path), schemas.PROJECTS)
