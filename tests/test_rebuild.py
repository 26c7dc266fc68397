"""Run one full rebuild, then test its outputs and subsequent incremental rebuilds."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bandledger.errors import SchemaError, WithheldOutputError
from bandledger.jobs import (
    quality,
    quality_sql,
    rebuild,
    rebuild_sql,
    site,
    site_sql,
    subsidy_sql,
)
from bandledger.sinks import outputs
from bandledger.sinks.files import read_published
from bandledger.sources.schemas import PRICE_PLANS, SAMPLES
from tests.building import read_output_json, write_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    input_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("rebuild") / "inputs"
    )
    out = str(input_dir.parent / "published")
    return (
        str(input_dir),
        out,
        rebuild.full_rebuild(spark, str(input_dir), out, lenient=True),
    )


def run_rebuild(spark, input_dir, out, caplog, **options) -> list[str]:
    caplog.clear()
    with caplog.at_level("INFO", "bandledger"):
        manifest = rebuild.full_rebuild(spark, input_dir, out, lenient=True, **options)
    assert_matches_sql(manifest, input_dir, rebuild_sql.MANIFEST)
    return [
        message.split()[1]
        for message in caplog.messages
        if message.startswith("Building")
    ]


def test_manifest_has_row_counts_for_all_tables(built):
    input_dir, _, manifest = built
    assert_matches_sql(manifest, input_dir, rebuild_sql.MANIFEST)


def test_downstream_tables_match_sql_over_raw_inputs(spark, built):
    input_dir, out, _ = built
    for table, sql in [
        (outputs.AWARD_COMPARISON, subsidy_sql.AWARD_COMPARISON),
        (outputs.SUBSIDY_RECONCILIATION, subsidy_sql.SUBSIDY_RECONCILIATION),
    ]:
        assert_matches_sql(read_published(spark, out, table), input_dir, sql)


def test_failed_checks_are_reported_without_aborting_rebuild(spark, built):
    input_dir, out, _ = built
    suites = [
        quality_sql.CHECK_AWARD_FIGURES,
        quality_sql.CHECK_MARKET_TABLES,
        quality_sql.CHECK_PRICE_INPUTS,
        quality_sql.CHECK_STATE_LAYERS,
        quality_sql.CHECK_SUBSIDY_KEYS,
        f"""SELECT check_name, count(*), count(*) FILTER (NOT passed), bool_and(passed)
        FROM ({quality_sql.CHECK_PRICE_BASIS}) GROUP BY ALL""",
    ]
    expected = [
        row for sql in suites for row in collect_sorted_rows(run_sql(input_dir, sql))
    ]
    assert_rows_equal(
        read_published(spark, out, outputs.INTEGRITY_REPORT).drop("suite"), expected
    )
    assert not all(passed for *_, passed in expected)


def test_map_feature_properties_match_rows_including_nulls(built):
    input_dir, out, _ = built
    features = read_output_json(site.map_path(out))
    rows = run_sql(input_dir, site_sql.STATE_MAP).sort_by("state_usps").to_pylist()
    assert [feature["properties"] for feature in features] == rows
    assert any(None in row.values() for row in rows)
    geometry_types = [feature["geometry"]["type"] for feature in features]
    assert geometry_types == ["MultiPolygon", "Polygon", "Polygon", "MultiPolygon"]


def test_feeds_are_sorted_and_contain_all_fields(built):
    input_dir, out, _ = built
    actual = {}
    for feed in site.FEEDS:
        entries = read_output_json(site.feed_path(out, feed))
        sort_keys = [
            (entry.get("pct"), entry["state"], entry["item"]) for entry in entries
        ]
        assert sort_keys == sorted(sort_keys)
        for entry in entries:
            key = (feed, entry.pop("state"), entry.pop("item"))
            actual |= {(*key, field): value for field, value in entry.items()}
    fields = collect_sorted_rows(run_sql(input_dir, site_sql.SITE_FEEDS))
    expected = {
        tuple(key): number if text is None else text for *key, text, number in fields
    }
    assert actual == expected


def test_rerun_skips_up_to_date_outputs(spark, built, caplog):
    assert run_rebuild(spark, *built[:2], caplog) == []


def test_incomplete_outputs_are_rebuilt(spark, built, caplog):
    input_dir, out, _ = built
    Path(out, "unfunded_national.csv", rebuild.FINGERPRINT_FILE).unlink()
    Path(site.feed_path(out, "income"), "_SUCCESS").unlink()
    assert run_rebuild(spark, input_dir, out, caplog) == [
        "unfunded_national",
        "site_feeds",
    ]


def test_price_change_leaves_map_stale_until_downstream_rebuild(spark, built, caplog):
    input_dir, out, _ = built

    def count_stale_states() -> int:
        report = quality.check_map_freshness(spark, input_dir, site.map_path(out))
        return report.filter("is_stale").count()

    plans = pq.read_table(f"{input_dir}/price_plans.parquet")
    price_index = plans.schema.get_field_index("monthly_price_usd")
    repriced_plans = plans.set_column(
        price_index, "monthly_price_usd", pc.multiply(plans[price_index], 2)
    )
    pq.write_table(repriced_plans, f"{input_dir}/price_plans.parquet")

    assert count_stale_states() > 0
    *rebuilt, last = run_rebuild(spark, input_dir, out, caplog)
    assert set(rebuilt) == {
        "cost_comparison",
        "award_comparison",
        "state_map",
        "integrity_report",
    }
    assert last == "site_feeds"
    assert count_stale_states() == 0


def test_modified_samples_rebuild_only_reliability_summary(spark, built, caplog):
    input_dir, out, _ = built
    Path(input_dir, "samples.parquet").touch()
    assert run_rebuild(spark, input_dir, out, caplog) == ["reliability_summary"]


def test_benchmark_brand_and_trend_end_propagate_to_outputs(spark, built, caplog):
    input_dir, out, _ = built
    plans = pq.read_table(f"{input_dir}/price_plans.parquet").to_pylist()
    new_plan = {
        "sheet": "national",
        "technology": "leo_satellite",
        "provider": "Newcomer",
    }
    write_table(
        Path(input_dir), PRICE_PLANS, [*plans, new_plan | {"monthly_price_usd": 1.0}]
    )
    trend_path = site.feed_path(out, "trend")
    before = {
        (entry["state"], entry["item"]): entry["q2"]
        for entry in read_output_json(trend_path)
    }

    run_rebuild(
        spark, input_dir, out, caplog, benchmark_brand="Newcomer", trend_end="2026-Q2"
    )
    comparison = read_published(spark, out, outputs.AWARD_COMPARISON)
    comparison = comparison.filter("usd_per_gso_location IS NOT NULL")
    within_tolerance = comparison.selectExpr(
        "abs(months_of_leo_service - usd_per_gso_location) < 0.06"
    )
    assert_rows_equal(within_tolerance.distinct(), [(True,)])
    after = {
        (entry["state"], entry["item"]): entry["q3"]
        for entry in read_output_json(trend_path)
    }
    assert before.items() & after.items() and before != after


def test_invalid_amount_blocks_awards_and_downstream_outputs(spark, awkward_dir, out):
    with pytest.raises(WithheldOutputError, match="Unreadable verified amount"):
        rebuild.full_rebuild(spark, awkward_dir, out)
    published = {path.name.split(".")[0] for path in Path(out).iterdir()}
    assert {"cost_comparison", "subsidy_by_technology"} <= published
    assert (
        not {"provisional_awards", "award_comparison", "state_map", "site_feeds"}
        & published
    )


def test_missing_column_raises_before_any_write(spark, awkward_dir, tmp_path, out):
    input_dir = shutil.copytree(awkward_dir, tmp_path / "inputs")
    with pytest.raises(SchemaError, match="link_label"):
        rebuild.full_rebuild(spark, write_table(input_dir, SAMPLES.only("ts"), []), out)
    assert not Path(out).exists()
