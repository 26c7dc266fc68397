import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bandledger.errors import MissingInputError, WithheldOutputError
from bandledger.jobs import subsidy as jobs
from bandledger.plans import awards, gap_causes, quality, subsidy
from bandledger.sinks.outputs import (
    AWARD_COMPARISON,
    PROVISIONAL_AWARDS,
    SUBSIDY_BY_TECHNOLOGY,
)
from bandledger.sources.schemas import FUNDED_LOCATIONS, PROJECTS, STATE_FIGURES
from tests.building import (
    frame,
    read_output_csv,
    records,
    make_table_df,
    write_table,
    write_text,
)
from tests.comparing import assert_rows_equal

PROJECT_COLUMNS = "project_id state_usps bead_support"
AWARD_COLUMNS = "state_usps provisional_award_usd"
FIGURE_COLUMNS = "kind state_usps value_text"


def test_subsidy_is_prorated_by_technology_and_includes_projects_without_locations(
    spark,
):
    projects_df = make_table_df(
        spark,
        PROJECTS,
        PROJECT_COLUMNS,
        ("a", "AL", 90_000.0),
        ("b", "AL", 10_000.0),
        ("c", "SD", 7.0),
    )
    locations = [("a", 50)] * 3 + [("b", 50), ("b", 98), ("b", 99), ("unknown", 50)]
    funded_df = make_table_df(
        spark, FUNDED_LOCATIONS, "project_id technology", *locations
    )
    assert_rows_equal(
        subsidy.summarize_subsidy(projects_df, funded_df),
        [
            ("AL", "Fiber", 2, 4, 93_333.33, 23_333.33),
            ("AL", "Other", 1, 2, 6_666.67, 3_333.34),
            ("SD", "Unknown (no location data)", 1, 0, 7.0, None),
        ],
    )


def test_state_subsidy_totals_match_project_totals(spark, data_dir):
    totals_df = subsidy.sum_subsidy_by_state(
        jobs.subsidy_by_technology(spark, data_dir)
    )
    projects_df, _ = jobs.read_projects(spark, data_dir)
    expected_df = projects_df.groupBy("state_usps").agg(
        F.sum(F.coalesce("bead_support", F.lit(0.0)))
    )
    assert_rows_equal(totals_df, expected_df.collect(), slack={"amount": 0.05})


def test_reconciliation_flag_uses_rounded_pct_diff(spark):
    cases = [
        ("A", 11_496.0, 1e4),
        ("B", 8_506.0, 1e4),
        ("C", 5.0, 0.0),
        ("D", 0.0, 0.0),
    ]
    cases += [("E", 8_500.0, 1e4), ("F", 1.0, None)]
    totals_df = make_table_df(
        spark,
        SUBSIDY_BY_TECHNOLOGY,
        "state_usps bead_support_usd",
        *(c[:2] for c in cases),
    )
    awards_df = make_table_df(
        spark, PROVISIONAL_AWARDS, AWARD_COLUMNS, *(c[::2] for c in cases)
    )
    assert_rows_equal(
        awards.reconcile_awards(totals_df, awards_df).select(
            "state_usps", "pct_diff", "flagged", "gap_rank"
        ),
        [
            ("A", 15.0, True, 1),
            ("E", -15.0, True, 1),
            ("B", -14.9, False, 3),
            ("C", None, True, None),
            ("D", None, False, None),
        ],
    )


def test_compare_awards_computes_usd_per_location_and_months_of_service(spark):
    comparison_df = awards.compare_awards(
        make_table_df(spark, PROVISIONAL_AWARDS, AWARD_COLUMNS, ("AK", 629_172_952.0)),
        make_table_df(
            spark, STATE_FIGURES, FIGURE_COLUMNS, ("allocation", "AK", "1000000000")
        ),
        frame(
            spark,
            "state_usps string, gso_satellite_locations bigint",
            [("AK", 616_193)],
        ),
        F.lit(55.0),
    )
    metric_columns = [
        "pct_change_vs_original",
        "usd_per_gso_location",
        "months_of_leo_service",
    ]
    assert_rows_equal(comparison_df.select(*metric_columns), [(-37.1, 1021.06, 18.6)])


def test_quality_checks_detect_modified_award_figures(spark):
    columns = " ".join(
        name for name in AWARD_COMPARISON.columns if name != "award_source"
    )
    stored_df = make_table_df(
        spark,
        AWARD_COMPARISON,
        columns,
        ("AL", 2000.0, 1000.0, -50.0, 10, 100.0, 2.0),
        ("tx", 900.0, 1000.0, 11.1, 10, 99.0, None),
    )
    allocations = [("allocation", "AL", "2000"), ("allocation", "tx", "4000")]
    figures_df = make_table_df(spark, STATE_FIGURES, FIGURE_COLUMNS, *allocations)
    report = quality.run_award_figure_checks(
        stored_df, figures_df, F.lit(50.0)
    ).collect()
    violations = {row.check_name: row.violations for row in report}
    assert violations.pop("benchmark_plausible") == 0
    assert list(violations.values()) == [1] * 6


def test_explain_gaps_classifies_each_cause(spark):
    expected_causes = {
        "OK": "agrees",
        "NO": "no_projects",
        "ST": "stale_submission",
        "RP": "double_counting",
        "RL": "double_counting",
        "BA": "location_scope",
        "SH": "location_scope",
        "UN": "unexplained",
        "TOO_MUCH": "unexplained",
        "ELSEWHERE": "double_counting",
    }
    figures = [("verification", state, "1000") for state in expected_causes] + [
        ("legacy", "ST", "1510")
    ]
    amounts = {
        "OK": 1010.0,
        "ST": 1500.0,
        "RP": 1e3,
        "RL": 1e3,
        "BA": 1e3,
        "SH": 500.0,
        "UN": 2e3,
    }
    projects = [(state, state, amount) for state, amount in amounts.items()]
    projects += [("RP", "RP", 1000.0), ("RL2", "RL", 1000.0), ("bare", "BA", 400.0)]
    projects += [("twice", "TOO_MUCH", 550.0)] * 2
    projects += [("own", "ELSEWHERE", 1000.0), ("OK", "ELSEWHERE", 1010.0)]
    locations = [
        (location_id, state, state) for location_id, state in enumerate(amounts)
    ]
    locations += [(3, "RL2", "RL"), (90, "not in the project file", "SH")]
    locations += [(91, "twice", "TOO_MUCH"), (92, "own", "ELSEWHERE")]
    causes_df = gap_causes.explain_gaps(
        make_table_df(spark, STATE_FIGURES, FIGURE_COLUMNS, *figures),
        make_table_df(spark, PROJECTS, PROJECT_COLUMNS, *projects),
        make_table_df(
            spark, FUNDED_LOCATIONS, "location_id project_id state_usps", *locations
        ),
    )
    rows = {row.state_usps: row for row in causes_df.collect()}
    assert {state: row.cause for state, row in rows.items()} == expected_causes
    assert rows["RP"].repeated_project_usd == rows["RL"].repeated_location_usd == 1000
    assert (rows["BA"].out_of_scope_usd, rows["SH"].unlisted_usd) == (400, 500)
    assert rows["ELSEWHERE"].repeated_project_usd == 1010
    residuals = [rows[state].residual_usd for state in ("RP", "ST", "TOO_MUCH")]
    assert residuals == [0, -10, 100]


@pytest.fixture
def csv_inputs(tmp_path) -> Path:
    write_text(
        tmp_path / "projects.csv",
        "state,project_id,project_type,bead_support\nHI,007,L,90\n",
    )
    write_text(
        tmp_path / "funded_locations.csv",
        "project_id,location_id,technology,state\n"
        "007,1,61,HI\n007,2,61,HI\n007,3,50,HI\n7,3,50,HI\n",
    )
    write_text(
        tmp_path / "unfunded_locations.csv",
        "location_id,classification,reason,state\n1,0,3,TX\n2,1,5,TX\n3,0,5,TX\n,1,99,AL\n",
    )
    return tmp_path


def test_subsidy_from_csv_warns_of_shared_locations(spark, csv_inputs, out, caplog):
    jobs.subsidy_by_technology(spark, str(csv_inputs), out)
    rows = read_output_csv(out, "subsidy_by_technology")
    assert [row["bead_support_usd"] for row in rows] == ["60.0", "30.0"]
    assert "1 locations are under several projects" in caplog.text


def test_unfunded_tables_from_csv(spark, csv_inputs, out):
    jobs.unfunded_by_state_reason(spark, str(csv_inputs), out)
    jobs.unfunded_national(spark, str(csv_inputs), out)
    assert [
        list(row.values()) for row in read_output_csv(out, "unfunded_by_state_reason")
    ] == [
        ["AL", "99", "Unrecognized code", "0", "1.0"],
        ["TX", "5", "served privately", "2", "0.5"],
        ["TX", "3", "removed from the location register", "1", "0.0"],
    ]
    percentages = [
        row["pct_of_total"] for row in read_output_csv(out, "unfunded_national")
    ]
    assert percentages == ["50.0", "25.0", "0.0"]


@pytest.mark.parametrize(
    ("figure", "message"),
    [
        (("allocation", "ZZ", "5"), "No award source for 'ZZ'"),
        (("verification", "HI", "about 90"), "Unreadable verified amount for 'HI'"),
    ],
)
def test_awards_are_not_written_when_validation_fails(
    spark, csv_inputs, out, figure, message
):
    figures = records(FIGURE_COLUMNS, ("allocation", "HI", "1"), figure)
    folder = write_table(csv_inputs, STATE_FIGURES, figures)
    with pytest.raises(WithheldOutputError, match=message):
        jobs.provisional_awards(spark, folder, out)
    assert not Path(out).exists()


def test_award_comparison_requires_stored_award_for_every_state(spark, csv_inputs, out):
    allocations = records(
        FIGURE_COLUMNS, ("allocation", "HI", "1"), ("allocation", "ME", "1")
    )
    folder = write_table(csv_inputs, STATE_FIGURES, allocations[:1])
    with pytest.raises(MissingInputError, match="provisional_awards"):
        jobs.award_comparison(spark, folder, stored_dir=out)
    jobs.provisional_awards(spark, folder, out)
    write_table(csv_inputs, STATE_FIGURES, allocations)
    with pytest.raises(MissingInputError, match="lack 'ME'"):
        jobs.award_comparison(spark, folder, stored_dir=out)


def test_award_jobs_sort_output_and_log_summaries(spark, data_dir, out, caplog):
    with caplog.at_level(logging.INFO, "bandledger"):
        jobs.award_comparison(spark, data_dir, out)
        jobs.subsidy_reconciliation(spark, data_dir, out)
        shared_count = jobs.cross_project_locations(spark, data_dir).count()
    usd_per_location = [
        row["usd_per_gso_location"] for row in read_output_csv(out, "award_comparison")
    ]
    assert usd_per_location == sorted(
        usd_per_location, key=lambda text: float(text or "inf")
    )
    gaps = [
        abs(float(row["pct_diff"]))
        for row in read_output_csv(out, "subsidy_reconciliation")
    ]
    assert gaps == sorted(gaps, reverse=True)
    assert (
        f"{sum(gap >= 15 for gap in gaps)} of {len(gaps)} states are flagged"
        in caplog.text
    )
    assert "Median change" in caplog.text and f"{shared_count} locations" in caplog.text


def test_verification_sheets_are_read_in_filename_then_row_order(spark, tmp_path):
    assert jobs.verification_intake(spark, str(tmp_path)).count() == 0
    write_text(
        tmp_path / "b.csv",
        "state,amount,as_of_date\nAL,7,late\nTX,9,\nTX,9.0,x\n,1,x\n",
    )
    write_text(
        tmp_path / "B first.csv",
        "ntia_updated_date,state_usps,ntia_total_deployment_cost\n?,AL,?\nearly,AL,5\n?,DC,?\n",
    )
    assert_rows_equal(
        jobs.verification_intake(spark, str(tmp_path)),
        [
            ("AL", "B first.csv", 5.0, "early", 2, True),
            ("TX", "b.csv", 9.0, None, 2, False),
        ],
    )
