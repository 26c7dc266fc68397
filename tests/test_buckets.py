"""Tests that tables bucketed by location produce the same results without shuffling offers."""

import re
from pathlib import Path

import pytest

from bandledger.errors import JobError
from bandledger.jobs import filings, locations, locations_sql, quality
from bandledger.plans.filings import diff_offers
from bandledger.sources import buckets
from bandledger.sources.schemas import AVAILABILITY, EARLIER_AVAILABILITY
from bandledger.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.test_jobs_match_sql import REFERENCE_SQL

BY_LOCATION = [
    locations.location_service_status,
    locations.county_competition,
    locations.funded_location_offers,
    locations.funded_already_served,
    locations.unfunded_claims_check,
    locations.gap_location_outcomes,
    quality.check_subsidy_keys,
    filings.provider_filing_changes,
]


@pytest.fixture(scope="module")
def session(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return no_broadcast_session


@pytest.fixture(scope="module")
def bucketed(session, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("buckets") / "by location é")
    for num_buckets in (3, 5):
        report_df = locations.bucket_by_location(
            session, awkward_dir, output_dir, buckets=num_buckets
        )
    assert_matches_sql(report_df, awkward_dir, locations_sql.FILED_SHARES)
    return output_dir


def find_location_shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\([^)]*location_id.*", plan)


@pytest.mark.parametrize("job", BY_LOCATION, ids=lambda job: job.__name__)
def test_bucketing_avoids_location_shuffles_and_preserves_results(
    session, awkward_dir, bucketed, job
):
    assert find_location_shuffles(job(session, awkward_dir))
    assert find_location_shuffles(result_df := job(session, bucketed)) == []
    assert_matches_sql(result_df, awkward_dir, REFERENCE_SQL[job])
    assert session.catalog.listTables() == []


def test_price_list_broadcast_join_preserves_bucketing(spark, bucketed):
    assert (
        find_location_shuffles(locations.location_cheapest_offer(spark, bucketed)) == []
    )


def test_diff_of_bucketed_filings_has_no_exchange(session, bucketed):
    filing_dfs = (
        read_table(session, bucketed, table)
        for table in (EARLIER_AVAILABILITY, AVAILABILITY)
    )
    assert (
        "Exchange"
        not in diff_offers(*filing_dfs)._jdf.queryExecution().executedPlan().toString()
    )


def test_table_with_hot_key_falls_back_to_unbucketed_scan(spark, out, caplog):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    skewed_df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS value"
    )
    buckets.write_bucketed(skewed_df, out, "key", 32)
    scan_df, bucket_key = buckets.bucketed_scan(session.read.parquet(out), out)
    assert (
        bucket_key is None
        and scan_df.count() == 30_000
        and "too many rows" in caplog.text
    )
    assert not Path(out, buckets.LAYOUT_FILE).exists()


def test_refuses_to_overwrite_input_directory(spark, awkward_dir):
    with pytest.raises(JobError, match="other than the inputs"):
        locations.bucket_by_location(spark, awkward_dir, awkward_dir + "/")
