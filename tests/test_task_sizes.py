"""Test that jobs using sorts and hash tables scale task count, not task size, with row count."""

import re
from pathlib import Path

import pytest

from bandledger import session
from bandledger.jobs import filings, quality
from bandledger.plans.filings import OFFER_SPEED_KEYS
from bandledger.sources.schemas import AVAILABILITY, BOUNDARIES
from tests.building import records, write_table
from tests.comparing import assert_rows_equal


@pytest.fixture
def plain(spark):
    """Return a session with Spark's default writer and no coalescing (one file per partition)."""
    isolated_spark = spark.newSession()
    isolated_spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return isolated_spark


def get_write_plans(spark, folder: str) -> list[str]:
    """Return the physical plans of the queries that wrote to `folder`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    return [
        plan
        for plan in plans
        if "InsertIntoHadoopFsRelation" in plan and folder in plan
    ]


def test_scan_and_shuffle_partitions_scale_with_row_count(spark, out, monkeypatch):
    isolated_spark = spark.newSession()
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    isolated_spark.conf.set("spark.sql.files.openCostInBytes", "1")
    isolated_spark.range(num_tasks * 100).coalesce(1).write.parquet(out)
    monkeypatch.setattr(session, "HELD_ROWS", 100)
    original_conf = isolated_spark.conf.getAll
    with session.tasks_sized_for(isolated_spark, num_tasks * 100):
        assert isolated_spark.read.parquet(out).rdd.getNumPartitions() >= num_tasks
        plan = (
            isolated_spark.read.parquet(out)
            .distinct()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert f"L, {num_tasks})" in plan
    assert isolated_spark.conf.getAll == original_conf


def test_large_filing_is_merged_in_more_tasks_and_written_unsorted(
    plain, tmp_path, out, monkeypatch
):
    num_tasks = 3 * plain.sparkContext.defaultParallelism
    monkeypatch.setattr(session, "HELD_ROWS", 50)
    offers = [
        (location_id, 1, 50, 100.0, 20.0) for location_id in range(num_tasks * 50)
    ]
    write_table(
        tmp_path / "in", AVAILABILITY, records(" ".join(OFFER_SPEED_KEYS), *offers)
    )
    history_df = filings.add_filing(
        plain, str(tmp_path / "in/availability.parquet"), "2025-06", out
    )
    assert history_df.count() == len(offers)
    assert len(list(Path(out).rglob("part-*"))) == num_tasks
    (plan,) = get_write_plans(plain, out)
    assert "partial_max" in plan and not re.search(r"part#\d+ ASC", plan)


def test_history_preserves_null_and_duplicate_handling(
    plain, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(session, "HELD_ROWS", 2)
    base_offers = [
        (1, 1, 50, None, None),
        (None, 1, 50, 5.0, 1.0),
        *[(2, 1, 50, 9.0, None)] * 9,
    ]
    offers_by_period = {
        "2024-12": base_offers,
        "2025-06": [*base_offers, (2, 1, 50, 9.0, 1.0)],
        "2025-12": [],
    }
    for period, offers in offers_by_period.items():
        rows = records(" ".join(OFFER_SPEED_KEYS), *offers)
        path = (
            f"{write_table(tmp_path / period, AVAILABILITY, rows)}/availability.parquet"
        )
        history_df = filings.add_filing(plain, path, period, out, allow_empty=True)
    assert_rows_equal(
        history_df.select(
            "location_id", "first_period", "last_period", "up_mbps", "ended_by"
        ),
        [
            (1, "2024-12", "2025-06", None, "withdrawn"),
            (2, "2024-12", "2024-12", None, "speed_change"),
            (2, "2025-06", "2025-06", 1.0, "withdrawn"),
            (None, "2024-12", "2024-12", 1.0, "withdrawn"),
            (None, "2025-06", "2025-06", 1.0, "withdrawn"),
        ],
    )


def test_quarantine_writes_unsorted_and_counts_duplicates_in_small_tasks(
    plain, tmp_path, out, monkeypatch
):
    num_tasks = 3 * plain.sparkContext.defaultParallelism
    monkeypatch.setattr(session, "HELD_ROWS", 10)
    offers = [(1, 1, 50, 9.0, 1.0, "TX", "a"), (None,) * 7] * (num_tasks * 5)
    columns = " ".join([*OFFER_SPEED_KEYS, "state_usps", "source_file"])
    write_table(tmp_path / "in", AVAILABILITY, records(columns, *offers))
    folder = write_table(tmp_path / "in", BOUNDARIES, [{"state_usps": "TX"}])
    report_df = quality.availability_quarantine(plain, folder, out)
    rows_per_source = num_tasks * 5
    assert_rows_equal(
        report_df.select(
            "source_file", "accepted_rows", "quarantined_rows", "repeated_rows"
        ),
        [
            ("a", rows_per_source, 0, rows_per_source - 1),
            (None, 0, rows_per_source, rows_per_source - 1),
        ],
    )
    assert not any(
        "Sort" in plan
        for plan in get_write_plans(plain, f"{out}/screened_availability")
    )
    (plan,) = get_write_plans(plain, f"{out}/availability_quarantine")
    assert "partial_count" in plan and re.search(
        rf"hashpartitioning\(.*, {num_tasks}\)", plan
    )
