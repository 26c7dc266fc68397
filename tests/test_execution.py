"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from bandledger.functions.periods import Quarter
from bandledger.jobs import findings, locations, speeds
from bandledger.operators import joins
from bandledger.operators.repeats import count_duplicates
from bandledger.plans import coverage, filings
from bandledger.plans.locations import grade_locations
from bandledger.plans.releases import Release, in_releases
from bandledger.plans.speeds import locate_tiles
from bandledger.sinks.files import append_new, filter_new_rows
from bandledger.sources.schemas import AVAILABILITY, FILED_OFFERS, SPEED_TILES
from bandledger.sources.tables import read_table
from tests.building import write_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\) Exchange", plan))


def test_filings_are_pruned_and_partially_aggregated_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(coverage.count_products(read_table(spark, data_dir, AVAILABILITY)))
    assert get_scanned_columns(plan) == [set(FILED_OFFERS.columns)]
    assert "PushedFilters: [IsNotNull(state_usps)]" in plan
    assert count_shuffles(plan) == 1 and "partial_count" in plan


def test_quarantine_report_scans_once_and_shuffles_only_hashes(
    spark, data_dir, plan_of
):
    offers_df = read_table(spark, data_dir, AVAILABILITY)
    plan = plan_of(count_duplicates(offers_df, ["source_file"]))
    assert len(get_scanned_columns(plan)) == 1 and "Join" not in plan
    assert not re.search(r"hashpartitioning\(.*brand_name", plan)


def test_selecting_service_status_uses_one_pruned_scan_and_no_sort(
    spark, data_dir, plan_of
):
    graded_df = grade_locations(read_table(spark, data_dir, AVAILABILITY))
    plan = plan_of(graded_df.select("service_status"))
    assert get_scanned_columns(plan) == [
        {"location_id", "technology", coverage.DOWNLOAD_COL, coverage.UPLOAD_COL}
    ]
    assert "Sort" not in plan


def test_tile_state_lookup_uses_broadcast_join_without_shuffle(
    spark, data_dir, plan_of
):
    tiles_df = read_table(spark, data_dir, SPEED_TILES)
    plan = plan_of(locate_tiles(tiles_df, speeds.build_state_index(spark, data_dir)))
    assert count_shuffles(plan) == 0 and "BroadcastHashJoin" in plan


def test_release_filter_prunes_partitions(spark, data_dir, tmp_path, plan_of):
    tiles_df = read_table(spark, data_dir, SPEED_TILES)
    tiles_df.write.parquet(
        f"{tmp_path}/speed_tiles", partitionBy=["data_year", "data_quarter"]
    )
    release_filter = in_releases([Release("fixed", Quarter(2026, 3))])
    plan = plan_of(read_table(spark, str(tmp_path), SPEED_TILES).filter(release_filter))
    assert re.search(r"PartitionFilters: .*= 2026\).*= 3\)", plan)


@pytest.mark.parametrize("job", [findings.affordability, findings.compare_states])
def test_cross_join_reports_use_array_subquery_for_small_side(
    spark, data_dir, plan_of, job
):
    plan = plan_of(job(spark, data_dir))
    assert "Subquery" in plan and not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "job", [locations.location_service_status, locations.county_competition]
)
def test_location_jobs_use_one_scan_and_no_join(spark, data_dir, plan_of, job):
    plan = plan_of(job(spark, data_dir))
    assert len(get_scanned_columns(plan)) == 1 and "Join" not in plan


def test_filing_diff_uses_two_shuffles_and_no_join(spark, data_dir, plan_of):
    filing_df = read_table(spark, data_dir, AVAILABILITY)
    plan = plan_of(filings.diff_offers(filing_df, filing_df))
    assert (
        len(get_scanned_columns(plan)) == count_shuffles(plan) == 2
        and "Join" not in plan
    )


@pytest.mark.parametrize("offers", [2_000, 8_000])
def test_filing_diff_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, plan_of, offers
):
    monkeypatch.setattr(joins, "TASK_ROWS", 500, raising=False)
    old_df, new_df = (
        spark.range(offers)
        .selectExpr("id", "1L", "50", f"{speed}D", "20D", "'TX'")
        .toDF(*filings.OFFER_SPEED_KEYS, "state_usps")
        for speed in (100, 300)
    )
    changes_df = filings.diff_offers(old_df, new_df)
    partition_sizes = [
        row["count"]
        for row in changes_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == offers and max(partition_sizes) <= 500
    assert ") HashAggregate" not in plan_of(changes_df).partition(") Exchange")[0]


def test_release_in_file_name_is_not_parsed_per_row(spark, tmp_path, plan_of):
    for day in ("2026-04-01", "2026-07-01"):
        write_table(
            tmp_path / "speed_tiles/fixed",
            SPEED_TILES.only("tests"),
            [{}],
            f"{day}_tiles",
        )
    table = SPEED_TILES.only("tests", "network_type", "data_year", "data_quarter")
    release_filter = in_releases([Release("fixed", Quarter(2026, 3))])
    plan = plan_of(read_table(spark, str(tmp_path), table).filter(release_filter))
    assert "regexp" not in plan and len(get_scanned_columns(plan)) == 1


def test_append_scans_only_partitions_in_incoming_batch(spark, out, plan_of):
    df = spark.range(30).selectExpr("id", "int(id div 10) AS day")
    append_new(df, out, "log", ["id"], by="day")
    existing_df = spark.read.parquet(f"{out}/log.parquet")
    plan = plan_of(filter_new_rows(df.filter("day = 2"), existing_df, ["id"], by="day"))
    assert re.search(r"PartitionFilters: .*day#\d+ = 2", plan)
