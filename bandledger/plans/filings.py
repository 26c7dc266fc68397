"""Offer changes between filings. An offer is keyed by location, provider and technology."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import is_technology, meets_tier
from bandledger.functions.numbers import percent_of
from bandledger.operators.joins import (
    repartition_by_row_count,
    is_bucketed,
    prefilter_by_keys,
    union_all,
)
from bandledger.plans.coverage import (
    DOWNLOAD_COL,
    GROUP_KEYS,
    UPLOAD_COL,
    with_technology_label,
)
from bandledger.plans.locations import (
    SERVED,
    count_by_status,
    service_grade,
    grade_to_status,
)
from bandledger.plans.subsidy import NOT_FILED

OFFER_KEYS = ["location_id", "provider_id", "technology"]
OFFER_SPEED_KEYS = [*OFFER_KEYS, DOWNLOAD_COL, UPLOAD_COL]
OFFER_CHANGE_TYPES = ("added", "withdrawn", "faster", "slower", "revised")


def _speed_pair() -> Column:
    """Return advertised speeds as a struct that sorts by download, then upload, nulls first."""
    return F.struct(
        F.col(DOWNLOAD_COL).alias("down_mbps"), F.col(UPLOAD_COL).alias("up_mbps")
    )


def diff_offers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return offers whose set of advertised speeds changed, with each location's status change.

    The filings are unioned rather than joined. Unless both are bucketed, rows are counted first so
    that larger filings get more partitions instead of larger ones. Rows are deduplicated per offer
    before partitioning by location, which bounds a location's rows by its distinct products.
    """
    period_flags = {"old": F.col("in_old"), "new": F.col("in_new")}
    presence_aggs = [
        F.bool_or(f"in_{period}").alias(f"in_{period}") for period in period_flags
    ]
    old, new = (filing.select(*OFFER_SPEED_KEYS, "state_usps") for filing in (old, new))
    min_state = F.min("state_usps").alias("state_usps")
    unioned = old.selectExpr("*", "true AS in_old", "false AS in_new").union(
        new.selectExpr("*", "false", "true")
    )
    both_bucketed = all(is_bucketed(filing, "location_id") for filing in (old, new))
    row_count = None if both_bucketed else unioned.count()

    def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
        return df if both_bucketed else repartition_by_row_count(df, row_count, *keys)

    offers = (
        repartition_if_needed(unioned, *OFFER_KEYS)
        .groupBy(*OFFER_SPEED_KEYS, "state_usps")
        .agg(*presence_aggs)
        .transform(repartition_if_needed, "location_id")
        .groupBy(*OFFER_SPEED_KEYS)
        .agg(min_state, *presence_aggs)
        .groupBy(*OFFER_KEYS)
        .agg(
            min_state,
            F.expr("bool_or(in_old <> in_new) AS changed"),
            *(
                F.max(F.when(flag, _speed_pair())).alias(period)
                for period, flag in period_flags.items()
            ),
            *(
                F.min(F.when(flag, service_grade())).alias(f"{p}_grade")
                for p, flag in period_flags.items()
            ),
        )
    )

    location_window = Window.partitionBy("location_id")
    statuses = {
        p: grade_to_status(F.min(f"{p}_grade").over(location_window))
        for p in period_flags
    }
    return (
        offers.withColumns(
            {
                "state_usps": F.min("state_usps").over(location_window),
                **{
                    f"{p}_status": F.coalesce(s, F.lit(NOT_FILED))
                    for p, s in statuses.items()
                },
            }
        )
        .filter("changed")
        .selectExpr(
            *OFFER_KEYS,
            "state_usps",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn'
                WHEN new > old THEN 'faster' WHEN new < old THEN 'slower' ELSE 'revised'
            END AS offer_change""",
            *(
                f"{p}.{direction}_mbps AS {p}_{direction}_mbps"
                for p in period_flags
                for direction in ("down", "up")
            ),
            "old_status",
            "new_status",
            f"""CASE WHEN old_status = new_status THEN 'none'
                WHEN new_status = '{SERVED}' THEN 'gained'
                WHEN old_status = '{SERVED}' THEN 'lost' ELSE 'none'
            END AS location_change""",
        )
    )


def count_changes_by_provider(changes: DataFrame) -> DataFrame:
    """Count :func:`diff_offers` rows by change type for each provider and technology code.

    ``raised_to_broadband`` and ``lowered_below_broadband`` count offers in both filings whose
    maximum advertised speed pair crossed the broadband threshold.
    """
    was_broadband, is_broadband = (
        F.coalesce(
            meets_tier(f"{p}_down_mbps", f"{p}_up_mbps", codes.BROADBAND_MBPS),
            F.lit(False),
        )
        for p in ("old", "new")
    )
    in_both = ~F.col("offer_change").isin("added", "withdrawn")
    return changes.groupBy("provider_id", "technology").agg(
        *(
            F.count_if(F.col("offer_change") == change_type).alias(change_type)
            for change_type in OFFER_CHANGE_TYPES
        ),
        F.count_if(in_both & ~was_broadband & is_broadband).alias(
            "raised_to_broadband"
        ),
        F.count_if(in_both & was_broadband & ~is_broadband).alias(
            "lowered_below_broadband"
        ),
    )


def extend_offer_history(
    open_runs: DataFrame, filing: DataFrame, period: str
) -> DataFrame:
    """Merge a new filing into the runs still open as of the previous filing (SCD Type 2).

    A run is a sequence of consecutive filings that list an offer with the same speeds. Returns the
    input runs, each extended or closed, plus the runs that start in this period.
    """
    current_offers = filing.groupBy(*OFFER_KEYS).agg(F.max(_speed_pair()).alias("now"))
    previous_runs = open_runs.selectExpr(
        *OFFER_KEYS,
        "first_period",
        "last_period",
        "struct(down_mbps, up_mbps) AS before",
    )
    closed_run_sql = """struct(first_period, last_period, before AS speeds,
        if(now IS NULL, 'withdrawn', 'speed_change') AS ended_by)"""
    open_run_sql = """struct(if(before <=> now, first_period, period) AS first_period,
        period AS last_period, now AS speeds, string(NULL) AS ended_by)"""
    return (
        previous_runs.join(current_offers, OFFER_KEYS, "full")
        .withColumn("period", F.lit(period))
        .selectExpr(
            *OFFER_KEYS,
            f"inline(if(before <=> now, array({open_run_sql}), array({closed_run_sql}, {open_run_sql})))",
        )
        .filter("speeds IS NOT NULL")
        .select(*OFFER_KEYS, "first_period", "last_period", "speeds.*", "ended_by")
    )


def summarize_service_by_period(filings: Mapping[str, DataFrame]) -> DataFrame:
    """Count locations by service status per state and period, with the change in served share.

    Each location is assigned its minimum state code across all filings, so that a filing without
    states does not look like a loss of service. Locations with no state in any filing are dropped.
    """
    unioned = union_all(
        offers.select(
            *OFFER_SPEED_KEYS, "state_usps", F.lit(period).alias("filing_period")
        )
        for period, offers in filings.items()
    )
    best_service_aggs = [
        F.min("grade").alias("grade"),
        F.bool_or("fiber").alias("fiber"),
    ]
    resolved_state = F.min("state_usps").over(Window.partitionBy("location_id"))
    previous_served_pct = F.lag("served_pct").over(
        Window.partitionBy("state_usps").orderBy("filing_period")
    )
    return (
        unioned.withColumns(
            {"grade": service_grade(), "fiber": is_technology(codes.FIBER)}
        )
        .groupBy("location_id", "filing_period", "state_usps")
        .agg(*best_service_aggs)
        .withColumn("state_usps", resolved_state)
        .filter("state_usps IS NOT NULL")
        .groupBy("location_id", "filing_period", "state_usps")
        .agg(*best_service_aggs)
        .select("*", grade_to_status("grade"))
        .groupBy("state_usps", "filing_period")
        .agg(
            F.count("*").alias("locations"),
            *count_by_status(),
            F.count_if("fiber").alias("with_fiber"),
        )
        .withColumn("served_pct", percent_of(SERVED, "locations"))
        .withColumn("served_change_points", F.col("served_pct") - previous_served_pct)
    )


def summarize_buildout(funded: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Count funded locations by buildout stage for each state and funded technology.

    A technology is available at a location if any provider in the filing offers it at broadband
    speeds.
    """

    def select_broadband_offers(filing: DataFrame, flag_col: str) -> DataFrame:
        broadband_offers = filing.filter(
            meets_tier(DOWNLOAD_COL, UPLOAD_COL, codes.BROADBAND_MBPS)
        )
        return broadband_offers.selectExpr(
            "location_id", "technology", f"true AS {flag_col}"
        )

    join_keys = ["location_id", "technology"]
    distinct_funded = (
        funded.filter("location_id IS NOT NULL")
        .select(*join_keys, "state_usps")
        .distinct()
    )
    availability = (
        prefilter_by_keys(
            union_all(
                [
                    select_broadband_offers(old, "was"),
                    select_broadband_offers(new, "now"),
                ]
            ),
            funded,
            "location_id",
        )
        .groupBy(*join_keys)
        .agg(F.bool_or("was").alias("was"), F.bool_or("now").alias("now"))
    )
    stages = {
        "there_before": "was AND now",
        "built_since": "was IS NULL AND now",
        "withdrawn": "was AND now IS NULL",
        "pending": "was IS NULL AND now IS NULL",
    }
    return (
        with_technology_label(distinct_funded.join(availability, join_keys, "left"))
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("funded_locations"),
            *(
                F.expr(f"count_if({condition}) AS {stage}")
                for stage, condition in stages.items()
            ),
        )
        .withColumn(
            "built_pct", percent_of("built_since", F.expr("built_since + pending"))
        )
    )
