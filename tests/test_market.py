import logging
import zipfile
from pathlib import Path

import pytest

from bandledger.errors import MissingInputError, SchemaError
from bandledger.jobs import findings, market, quality
from bandledger.jobs.common_sql import TECHNOLOGY_LABEL_EXPR
from bandledger.plans import coverage, pricing
from bandledger.plans import findings as comparisons
from bandledger.sinks.outputs import COVERAGE_SUMMARY
from bandledger.sources.schemas import (
    AVAILABILITY,
    FILED_OFFERS,
    PRICE_PLANS,
    TOP_PROVIDERS,
)
from tests.building import read_output_csv, make_table_df, write_table, write_text
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql

OFFER_COLUMNS = " ".join(FILED_OFFERS.columns)
HEADER = ",".join(FILED_OFFERS.columns)


def test_coverage_counts_offers_and_distinct_brands(spark):
    filings = make_table_df(
        spark,
        FILED_OFFERS,
        OFFER_COLUMNS,
        ("NJ", 61, "Orbit", 100.0, None),
        ("NJ", 61, "Orbit", 200.0, None),
        ("NJ", 98, "a", 0.0, 1.0),
        ("NJ", 99, "A", -1.0, 1.0),
        ("NJ", 99, None, 300.0, 5.0),
        (None, 50, "Lost", 1.0, 1.0),
    )
    assert_rows_equal(
        coverage.summarize_coverage(filings),
        [("NJ", "LEO Satellite", 2, 1, 150.0, None), ("NJ", "Other", 3, 2, 0.0, 1.0)],
    )


@pytest.fixture
def costs(spark):
    summary = make_table_df(
        spark,
        COVERAGE_SUMMARY,
        "state_usps technology_label locations_served median_max_down_mbps",
        ("CT", "LEO Satellite", 100, 280.0),
        ("CT", "Fiber", 50, 7000.0),
        ("CT", "DSL (Copper)", 5, 0.0),
        ("CT", "Licensed Fixed Wireless", 9, 120.0),
        ("CT", "Other", 1, 10.0),
    )
    plans = make_table_df(
        spark,
        PRICE_PLANS,
        "sheet technology provider monthly_price_usd advertised_mbps_down",
        ("national", "leo_satellite", "Orbit", 55.0, 100.0),
        ("national", "licensed_fixed_wireless", "Zeta", 50.0, 100.0),
        ("national", "licensed_fixed_wireless", "Alpha", 50.0, 300.0),
        ("national", "fiber", "Glass", 80.0, 1000.0),
        ("national", "dsl", "Copper", 40.0, 25.0),
        ("provider", "Fiber", "Local", 29.99, None),
        ("provider", "DSL (Copper)", "Local", None, 10.0),
    )
    top_providers = make_table_df(
        spark,
        TOP_PROVIDERS,
        "state_usps technology provider",
        ("CT", "Fiber", "Local"),
        ("CT", "DSL (Copper)", "Local"),
    )
    return pricing.compare_costs(summary, plans, top_providers)


def test_each_row_is_priced_from_one_plan(costs):
    assert_rows_equal(
        costs.select(
            "provider", "price_basis", "advertised_mbps_down", pricing.COST_COL
        ),
        [
            ("Orbit", "national", 100.0, 0.196),
            ("Local", "state_provider", None, 0.004),
            ("Copper", "national", 25.0, None),
            ("Zeta", "national", 100.0, 0.417),
            (None, None, None, None),
        ],
    )


def test_comparisons_use_rounded_costs(costs):
    assert_rows_equal(
        comparisons.compute_leo_premium_over_wired(costs).select("premium"), [(49.0,)]
    )
    assert_rows_equal(
        comparisons.compare_wireless_to_leo(costs).select("cost_ratio"),
        [(0.417 / 0.196,)],
    )


def test_compare_states_filters_to_selected_states(spark, awkward_dir):
    pairs = findings.compare_states(spark, awkward_dir, states=["TX", "NJ"])
    assert_rows_equal(pairs.select("state_a", "state_b").distinct(), [("NJ", "TX")])


def test_cost_comparison_reads_stored_summary_and_csv_prices(spark, tmp_path, out):
    lines = [
        "TX,50,a,1000,1",
        "AL,72,b,5,1",
        "AL,50,c,100,1",
        "AL,40,d,10,1",
        "AL,40,d,10,1",
    ]
    write_text(tmp_path / "tree/all.csv", "\n".join([HEADER, *lines]))
    write_text(
        tmp_path / "price_plans.csv",
        "sheet,technology,provider,plan,monthly_price_usd,advertised_mbps_down,as_of,source,notes\n"
        "national,fiber,First,F,50,100,,,\nnational,fiber,Also,F,50,100,,,\n"
        'provider,Cable,"Wire, Inc.",W,30,100,,,\n',
    )
    write_text(
        tmp_path / "top_providers.csv",
        "state_usps,technology,provider,coverage_pct,source_url,as_of,note\n"
        'AL,Cable,"Wire, Inc.",,,,\n',
    )
    market.coverage_from_csv_tree(spark, str(tmp_path / "tree"), out)
    market.cost_comparison(spark, str(tmp_path), out, stored_dir=out)

    summary = read_output_csv(out, "coverage_summary")
    assert [row["state_usps"] + row["locations_served"] for row in summary] == [
        "AL2",
        "AL1",
        "AL1",
        "TX1",
    ]
    comparison = read_output_csv(out, "cost_comparison")
    assert [(row["provider"], row[pricing.COST_COL]) for row in comparison] == [
        ("First", "0.5"),
        ("Wire, Inc.", "3.0"),
        ("", ""),
        ("First", "0.05"),
    ]


def test_state_refresh_overwrites_state_and_recovers_from_interrupt(
    spark, tmp_path, out, monkeypatch
):
    def write_archive(name, *lines):
        (tmp_path / name).mkdir()
        with zipfile.ZipFile(tmp_path / name / "offers.zip", "w") as archive:
            archive.writestr("offers.csv", "\n".join([HEADER, *lines, ""]))
        return str(tmp_path / name)

    def refresh(**dirs_by_state):
        summary = market.coverage_state_refresh(spark, dirs_by_state, out)
        return collect_sorted_rows(summary.select("state_usps", "technology_label"))

    def interrupt_publish(summary, output_dir):
        Path(output_dir, "coverage_summary.csv/_SUCCESS").unlink()
        raise KeyboardInterrupt

    wired = write_archive("wired", "XX,10,a,1,1", ",40,a,1,1")
    fiber = write_archive("fiber", "AL,50,a,1,1")
    assert len(refresh(AL=wired, TX=fiber)) == 3
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(market, "_publish_coverage", interrupt_publish)
        refresh(AL=fiber)
    assert refresh(AL=fiber) == [("AL", "Fiber"), ("TX", "Fiber")]
    assert refresh(TX=write_archive("nothing")) == [("AL", "Fiber")]
    with pytest.raises(MissingInputError, match="NJ"):
        refresh(NJ=str(tmp_path / "absent"))


def test_state_income_writes_output_and_logs_counts_by_year(
    spark, data_dir, out, caplog
):
    with caplog.at_level(logging.INFO, "bandledger"):
        income = market.state_income(spark, data_dir, out)
    assert len(read_output_csv(out, "state_income")) == income.count()
    assert f"2025: {income.filter('income_year = 2025').count()}" in caplog.text


def test_quarantine_splits_input_without_losing_rows(spark, awkward_dir, out):
    for _ in range(2):
        report = quality.availability_quarantine(spark, awkward_dir, out)
    accepted = spark.read.parquet(
        f"{out}/screened_availability.parquet/verdict=accepted"
    )
    rejected = spark.read.parquet(
        f"{out}/screened_availability.parquet/verdict=quarantined"
    )
    assert_rows_equal(
        accepted.union(rejected).drop(*coverage.ERROR_FLAGS),
        collect_sorted_rows(run_sql(awkward_dir, "FROM availability")),
    )
    invalid_count = rejected.filter(coverage.is_invalid_row()).count()
    assert (
        invalid_count
        == rejected.count()
        == sum(row.quarantined_rows for row in report.collect())
    )


def test_quarantine_requires_all_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="source_file"):
        quality.availability_quarantine(spark, write_table(tmp_path, FILED_OFFERS, []))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approx_coverage_is_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact = run_sql(
        input_dir,
        f"""SELECT coalesce(state_usps, '(all)'), coalesce(label, '(all)'), count(*),
            count(DISTINCT location_id), list(speed) FILTER (speed IS NOT NULL)
        FROM (SELECT *, {TECHNOLOGY_LABEL_EXPR} AS label, {coverage.DOWNLOAD_COL} AS speed FROM availability)
        WHERE state_usps IS NOT NULL GROUP BY CUBE (state_usps, label)""",
    )
    estimates = collect_sorted_rows(market.approx_coverage(spark, input_dir))
    for (*key, estimate, median), (*exact_key, location_count, speeds) in zip(
        estimates, collect_sorted_rows(exact), strict=True
    ):
        assert key == exact_key
        assert abs(estimate - location_count) <= max(1, 0.03 * location_count)
        assert median in (speeds or [None])
        tail_counts = [
            sum(v < median for v in speeds or []),
            sum(v > median for v in speeds or []),
        ]
        assert max(tail_counts) <= 0.51 * len(speeds or [])


def test_estimated_median_is_null_without_speeds(spark):
    filings = make_table_df(
        spark, AVAILABILITY, "state_usps technology location_id", ("AL", 50, 1)
    )
    assert_rows_equal(
        coverage.estimate_coverage(filings).drop(*coverage.GROUP_KEYS),
        [(1, 1, None)] * 4,
    )
