"""Test the jobs that ingest one delivery at a time. All input files are synthetic."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from bandledger import cli
from bandledger.errors import JobError, MissingInputError, WithheldOutputError
from bandledger.jobs import (
    filings,
    market,
    refresh,
    site,
    site_sql,
    speeds_sql,
    subsidy,
)
from bandledger.plans.agency_mix import compare_mixes
from bandledger.plans.filings import OFFER_SPEED_KEYS
from bandledger.sources import schemas
from tests.building import (
    read_output_csv,
    read_output_json,
    records,
    make_table_df,
    write_table,
    write_text,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.test_speeds import write_tile_inputs


@pytest.fixture
def raw(tmp_path) -> Path:
    raw_dir = tmp_path / "raw"
    write_text(
        raw_dir / "projects.csv",
        "project_id,state,project_type,bead_support\np,NJ,L,500\n",
    )
    funded_csv = "location_id,project_id,technology,state\n1,p,50,NJ\n"
    write_text(raw_dir / "funded_locations.csv", funded_csv)
    write_text(
        raw_dir / "verification-1.csv", "state,amount,date\nAL,1000,04/12/2026\nAL,7,\n"
    )
    write_text(raw_dir / "contacts.csv", 'unrelated,"columns\n')
    write_text(raw_dir / "projects.geojson", "{}")
    return raw_dir


@pytest.fixture
def tables(tmp_path) -> str:
    figures = [
        ("allocation", "AL", "2000"),
        ("allocation", "NJ", "400"),
        ("legacy", "AL", "9"),
    ]
    figures.append(("verification", "NJ", "not from the folder"))
    plans = [
        ("national", "leo_satellite", *offer)
        for offer in [("Orbelune", 50), ("Other", 100)]
    ]
    for table, columns, rows in [
        (schemas.STATE_FIGURES, "kind state_usps value_text", figures),
        (schemas.PRICE_PLANS, "sheet technology provider monthly_price_usd", plans),
        (schemas.AVAILABILITY, "state_usps technology", [("AL", 60)] * 2),
        (schemas.BOUNDARIES, "state_usps", [("AL",), ("NJ",), ("GU",)]),
    ]:
        write_table(tmp_path / "tables", table, records(columns, *rows))
    return str(tmp_path / "tables")


def test_ingests_awards_and_income_from_mixed_directory(
    spark, raw, tables, out, caplog
):
    write_text(
        raw / "HHINC-AL-A.csv",
        "DATE,HHINC\n2024,5\n2025-01-01,6\n2025-01-01,7\n2026,.\n",
    )
    write_text(raw / "HHINC-NJ-A.csv", "value_text,date_text\n2024-01-01,8\n,\n")
    assert_rows_equal(
        subsidy.awards_from_raw_folder(
            spark, str(raw), tables, out, benchmark_brand="Other"
        ),
        [
            ("AL", 1e3, "ntia_pdf", "04/12/2026", "verification-1.csv", True)
            + (-50.0, 500.0, 5.0, None, None),
            (
                "NJ",
                500.0,
                "granular_fallback",
                None,
                None,
                None,
                25.0,
                None,
                None,
                0.0,
                False,
            ),
        ],
    )
    with caplog.at_level("INFO", "bandledger"):
        assert_rows_equal(
            market.income_from_series_files(spark, str(raw), tables, out),
            [
                ("AL", "HHINC-AL-A", 4, 3, 2025, 7.0),
                ("NJ", "HHINC-NJ-A", 2, 1, 2024, 8.0),
            ],
        )
    assert "{2024: 1, 2025: 1}" in caplog.text and len(list(Path(out).iterdir())) == 5
    comparison_rows, income_rows = (
        read_output_csv(out, name) for name in ("award_comparison", "state_income")
    )
    assert [row["months_of_leo_service"] for row in comparison_rows] == ["5.0", ""]
    assert [row["series_id"] for row in income_rows] == ["HHINC-AL-A", "HHINC-NJ-A"]


def test_awards_use_fallback_sources_without_verification_sheets(spark, raw, tables):
    (raw / "projects.csv").rename(raw / "PROJECT_20260827.csv")
    patterns = {"sheet_pattern": "none-*.csv", "project_pattern": "PROJECT_*.csv"}
    awards_df = subsidy.awards_from_raw_folder(spark, str(raw), tables, **patterns)
    assert_rows_equal(
        awards_df.select("award_source"),
        [("legacy_unverified",), ("granular_fallback",)],
    )


def test_invalid_amount_blocks_all_outputs_except_subsidy(
    spark, raw, tables, out, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    write_text(raw / "verification-0.csv", "state,amount,date\nNJ,about 90,\n")
    options = ["--raw-dir", str(raw), "--data-dir", tables, "--output-dir", out]
    assert cli.main(["awards_from_raw_folder", *options]) == 1
    assert "verification-0.csv" in capsys.readouterr().out
    assert [path.name for path in Path(out).iterdir()] == ["subsidy_by_technology.csv"]


def test_missing_or_invalid_series_blocks_income_output(spark, tmp_path, tables, out):
    write_text(tmp_path / "series/income AL.csv", "a,b\n2025-01-01,.\n")
    with pytest.raises(WithheldOutputError, match="'income AL', 'income NJ'"):
        market.income_from_series_files(
            spark, f"{tmp_path}/series", tables, out, "income {state}"
        )
    assert not Path(out).exists()


def test_state_map_is_written_as_single_strict_json_document(
    spark, awkward_dir, tmp_path, caplog
):
    path = tmp_path / "map.json"
    write_text(path, "an earlier edition, longer than the new one " * 1000)
    with caplog.at_level("INFO", "bandledger"):
        rows = sorted(
            site.state_map_collection(spark, awkward_dir, str(path)).collect()
        )
    document = json.loads(path.read_text(), parse_constant=pytest.fail)
    expected = (
        run_sql(awkward_dir, site_sql.STATE_MAP).sort_by("state_usps").to_pylist()
    )
    assert (
        document["type"] == "FeatureCollection"
        and f"{path.stat().st_size} bytes" in caplog.text
    )
    assert [feature["properties"] for feature in document["features"]] == expected
    geometries = [(row.geometry_type, json.loads(row.coordinates_json)) for row in rows]
    assert [
        tuple(feature["geometry"].values()) for feature in document["features"]
    ] == geometries
    assert [(row.polygon_count, row.ring_count) for row in rows] == [
        (2, 3),
        (1, 1),
        (1, 1),
        (2, 2),
    ]


def test_site_refreshes_incrementally_without_historical_tiles(
    spark, tmp_path, out, caplog
):
    initial_tiles = [
        ("fixed", 2025, 4, 100_000),
        ("fixed", 2026, 1, 150_000),
        ("fixed", 2026, 2, 1),
    ]
    initial_dir = write_tile_inputs(tmp_path, *initial_tiles)
    initial_df = refresh.quarterly_site_refresh(
        spark, initial_dir, out, date(2026, 6, 30)
    )
    assert_rows_equal(
        initial_df, [("AL", "fixed", 2026, 1, 1, None, 100.0, 150.0, None, 50.0, False)]
    )
    assert (
        "No mobile tiles" in caplog.text
        and read_output_json(site.feed_path(out, "trend")) == []
    )

    update_dir = write_tile_inputs(
        tmp_path, ("fixed", 2026, 2, 75_000), ("mobile", 2026, 1, 9_000)
    )
    updated_rows = collect_sorted_rows(
        refresh.quarterly_site_refresh(spark, update_dir, out, date(2026, 7, 1))
    )
    assert updated_rows == [
        ("AL", "fixed", 2026, 2, 1, 100.0, 150.0, 75.0, 50.0, -50.0, True),
        ("AL", "mobile", 2026, 1, 1, None, None, 9.0, None, None, False),
    ]
    Path(out, "speed_history.csv", "_SUCCESS").unlink()
    assert (
        collect_sorted_rows(
            refresh.quarterly_site_refresh(spark, update_dir, out, date(2026, 7, 1))
        )
        == updated_rows
    )
    assert [
        entry["pct"] for entry in read_output_json(site.feed_path(out, "trend"))
    ] == [-50.0]
    assert [
        entry["down"] for entry in read_output_json(site.feed_path(out, "speed"))
    ] == [75.0, 9.0]
    assert len(read_output_csv(out, "speed_history")) == 4


def test_site_refresh_matches_reference_sql(spark, awkward_dir, out):
    trend_df = refresh.quarterly_site_refresh(
        spark, awkward_dir, out, date(2026, 10, 1)
    )
    assert_matches_sql(
        trend_df, awkward_dir, speeds_sql.refreshed_trend_query("2026-10-01")
    )


def test_filings_are_merged_into_history_incrementally(spark, tmp_path, out):
    def ingest_filing(period: str, *offers: tuple, **options):
        rows = records(" ".join(OFFER_SPEED_KEYS), *offers)
        filing_dir = write_table(tmp_path / "filing", schemas.AVAILABILITY, rows)
        history = collect_sorted_rows(
            filings.add_filing(spark, filing_dir, period, out, **options)
        )
        shutil.rmtree(filing_dir)
        return history

    ingest_filing("2025-06", (1, 1, 50, None, None))
    with pytest.raises(MissingInputError, match="No offer is filed for 2025-12"):
        ingest_filing("2025-12")
    withdrawn_offer = (1, 1, 50, "2025-06", "2025-06", None, None, "withdrawn")
    assert ingest_filing("2025-12", allow_empty=True) == [withdrawn_offer]
    history = ingest_filing("2026-06", (1, 1, 50, None, None))
    assert (
        len(history) == 2
        and ingest_filing("2026-06", (1, 1, 50, None, None)) == history
    )
    with pytest.raises(JobError, match="later than 2025-12"):
        ingest_filing("2025-12")


def test_period_without_offers_is_not_published_or_committed(spark, awkward_dir, out):
    periods = ["2024-12", "2025-07", "2025-12"]
    for job, options in [
        (filings.filing_changes, {"output_dir": out, "old_period": "2025-07"}),
        (filings.offer_history, {"output_dir": out, "periods": periods}),
        (filings.provider_filing_changes, {"old_period": "2025-07"}),
        (filings.coverage_by_filing, {"periods": periods}),
        (filings.funded_buildout, {"periods": periods[1:]}),
    ]:
        with pytest.raises(MissingInputError, match="No offer is filed for 2025-07"):
            job(spark, awkward_dir, **options)
    assert not Path(out).exists()


def test_historical_periods_are_not_read_from_current_filing(spark, tmp_path):
    periods = ["2024-12", "2025-06"]
    columns = f"{' '.join(OFFER_SPEED_KEYS)} state_usps filing_period"
    slow_offers = records(
        columns, *((1, 1, 50, 5.0, 1.0, "AL", period) for period in periods)
    )
    write_table(tmp_path, schemas.EARLIER_AVAILABILITY, slow_offers)
    write_table(
        tmp_path,
        schemas.AVAILABILITY,
        records(columns, (1, 1, 50, 1e3, 1e3, "AL", None)),
    )
    data_dir = write_table(tmp_path, schemas.FUNDED_LOCATIONS, slow_offers[:1])
    served_df = filings.coverage_by_filing(spark, data_dir, periods).select(
        "filing_period", "served"
    )
    assert_rows_equal(served_df, [(period, 0) for period in periods])
    assert filings.funded_buildout(spark, data_dir, periods).first().built_since == 0
    assert filings.funded_buildout(spark, data_dir).first().built_since == 1


def test_shifted_mix_flags_more_fiber_and_leo_with_less_wireless(spark):
    funded_rows = [(1, "p", 50), (1, "p", 61)] * 2
    overview_columns = "state_usps fiber_locations leo_locations wireless_locations"
    comparison_df = compare_mixes(
        make_table_df(
            spark, schemas.PROJECTS, "project_id state_usps", ("p", "AL"), ("p", "NJ")
        ),
        make_table_df(
            spark,
            schemas.FUNDED_LOCATIONS,
            "location_id project_id technology",
            *funded_rows,
        ),
        make_table_df(
            spark,
            schemas.AGENCY_OVERVIEWS,
            overview_columns,
            ("AL", 0, 0, 1),
            ("NJ", 0, 0, None),
        ),
    )
    assert_rows_equal(
        comparison_df.select("state_usps", "shifted_mix"),
        [("AL", True), ("NJ", False)] * 5,
    )
