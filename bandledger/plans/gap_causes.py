"""Reconciliation of each state's project total against its verified award.

Three causes are checked in order. A cause is assigned only if correcting for it brings the gap
within tolerance, so evidence far larger than the gap does not count as an explanation:

* Stale submission: the project total matches an older figure for the state, either the legacy
  award or another verification entry.
* Double counting: duplicate project rows and duplicate locations account for the excess.
* Location scope mismatch: the total includes funding with no location in the state, or omits
  funding for in-state locations that none of the state's projects list. Double counting may also
  contribute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandledger.functions.numbers import (
    sum_dollars,
    percent_of,
    parse_plain_decimal,
    ratio,
    round_half_even,
)
from bandledger.operators.joins import lookup_join
from bandledger.operators.selection import arg_min
from bandledger.plans.awards import AGREEMENT_PCT
from bandledger.plans.figures import (
    LEGACY,
    VERIFICATION,
    get_first_verifications,
    filter_by_kind,
)
from bandledger.workspace import materialize, materialize_with_metrics

EVIDENCE_COLS = [
    "repeated_project_usd",
    "repeated_location_usd",
    "out_of_scope_usd",
    "unlisted_usd",
]


def explain_gaps(
    figures: DataFrame, projects: DataFrame, funded: DataFrame
) -> DataFrame:
    """Return the gap, evidence amounts and ``cause`` for each state with a verified award.

    The cause is ``agrees``, ``no_projects``, ``stale_submission``, ``double_counting``,
    ``location_scope`` or ``unexplained``, and ``residual_usd`` is the gap remaining after
    correcting for it. ``gap_in_locations`` expresses the gap as a number of locations at the
    state's average subsidy, to help investigate unexplained gaps.
    """
    verified_awards = (
        get_first_verifications(filter_by_kind(figures, VERIFICATION))
        .filter("amount_usd IS NOT NULL")
        .selectExpr("state_usps", "amount_usd AS verified_award_usd")
    )
    gaps = (
        verified_awards.join(
            _aggregate_project_evidence(projects, funded), "state_usps", "left"
        )
        .fillna(0.0, ["project_total_usd", *EVIDENCE_COLS])
        .withColumn("gap_usd", F.expr("project_total_usd - verified_award_usd"))
    )
    closest_amount = arg_min(F.expr("abs(project_total_usd - other_usd)"), "other_usd")
    other_figures = figures.filter(F.col("kind").isin(LEGACY, VERIFICATION)).select(
        F.col("state_usps").alias("other_state"),
        parse_plain_decimal("value_text").alias("other_usd"),
    )
    gaps_with_closest = (
        gaps.join(
            other_figures,
            F.expr("state_usps = other_state AND other_usd <> verified_award_usd"),
            "left",
        )
        .groupBy(*gaps.columns)
        .agg(closest_amount.alias("closest_other_figure_usd"))
    )

    gap = F.col("gap_usd")
    relative_tolerance = AGREEMENT_PCT / 100
    tolerance = F.abs("verified_award_usd") * relative_tolerance
    duplicate_corrections = ["repeated_project_usd", "repeated_location_usd"]
    duplicate_corrections.append(" + ".join(duplicate_corrections))
    scope_corrections = [
        "out_of_scope_usd",
        "-unlisted_usd",
        "out_of_scope_usd - unlisted_usd",
    ]
    stale_residual = F.expr("project_total_usd - closest_other_figure_usd")
    duplicate_residual = _min_residual(duplicate_corrections)
    scope_residual = _min_residual(
        [f"{a} + {b}" for a in scope_corrections for b in ("0", *duplicate_corrections)]
    )

    def build_diagnosis(cause: str, residual: Column) -> Column:
        return F.struct(
            F.lit(cause).alias("cause"),
            round_half_even(residual, 2).alias("residual_usd"),
        )

    diagnosis = (
        F.when(F.abs(gap) <= tolerance, build_diagnosis("agrees", gap))
        .when(F.col("projects").isNull(), build_diagnosis("no_projects", gap))
        .when(
            F.abs(stale_residual) <= tolerance,
            build_diagnosis("stale_submission", stale_residual),
        )
        .when(
            F.abs(duplicate_residual) <= tolerance,
            build_diagnosis("double_counting", duplicate_residual),
        )
        .when(
            F.abs(scope_residual) <= tolerance,
            build_diagnosis("location_scope", scope_residual),
        )
        .otherwise(build_diagnosis("unexplained", gap))
    )
    return gaps_with_closest.withColumn("found", diagnosis).select(
        "state_usps",
        "found.*",
        "verified_award_usd",
        round_half_even("project_total_usd", 2).alias("project_total_usd"),
        round_half_even(gap, 2).alias("gap_usd"),
        round_half_even(percent_of(gap, "verified_award_usd"), 1).alias("gap_pct"),
        "closest_other_figure_usd",
        *(round_half_even(name, 2).alias(name) for name in EVIDENCE_COLS),
        round_half_even(ratio(gap, "usd_per_location"), 0).alias("gap_in_locations"),
    )


def _min_residual(corrections: list[str]) -> Column:
    """Subtract each candidate correction from the gap and return the residual closest to zero."""
    residuals = (
        f"struct(abs(gap_usd - ({expr})), gap_usd - ({expr}) AS rest)"
        for expr in corrections
    )
    return F.expr(f"least({', '.join(residuals)}).rest")


def _aggregate_project_evidence(projects: DataFrame, funded: DataFrame) -> DataFrame:
    """Aggregate the project total and the amount attributable to each cause, per state."""
    location_counts = (
        funded.filter("location_id IS NOT NULL").groupBy("location_id").count()
    )
    duplicate_locations = materialize_with_metrics(
        location_counts.filter("count > 1").withColumnRenamed("count", "listings")
    )
    project_location_counts = funded.groupBy(
        "location_id", "project_id", "state_usps"
    ).count()
    # A location listed n times should be funded once, so each listing overcounts by 1 - 1/n.
    claims = materialize(
        lookup_join(
            project_location_counts, duplicate_locations, ["location_id"], "left"
        )
        .groupBy("project_id", "state_usps")
        .agg(
            F.sum("count").alias("claims"),
            F.expr("sum(count * (1 - 1 / coalesce(listings, 1))) AS excess_claims"),
        )
    )
    total_claims = claims.groupBy("project_id").agg(F.sum("claims").alias("all_claims"))
    # A project's canonical row is the largest amount in the state with the most of its locations.
    amounts = projects.groupBy("project_id", "state_usps").agg(
        sum_dollars("bead_support").alias("listed_usd"),
        F.expr("coalesce(max(bead_support), 0) AS largest_usd"),
    )
    project_window = Window.partitionBy("project_id").orderBy(
        F.desc("claims"), F.desc("largest_usd"), "state_usps"
    )
    canonical_amount = F.when(
        F.row_number().over(project_window) == 1, F.col("largest_usd")
    ).otherwise(0.0)
    state_totals = (
        amounts.join(total_claims, "project_id", "left")
        .join(claims, ["project_id", "state_usps"], "left")
        .withColumn("meant_usd", canonical_amount)
        .groupBy("state_usps")
        .agg(
            F.count("*").alias("projects"),
            sum_dollars("listed_usd").alias("project_total_usd"),
            sum_dollars(F.expr("listed_usd - meant_usd")).alias("repeated_project_usd"),
            F.expr(
                "sum(meant_usd * excess_claims / all_claims) AS repeated_location_usd"
            ),
            F.expr(
                "sum(meant_usd * (1 - coalesce(claims / all_claims, 0))) AS out_of_scope_usd"
            ),
            F.expr(
                "sum(if(all_claims > 0, meant_usd, 0)) / sum(all_claims) AS usd_per_location"
            ),
        )
    )
    unmatched_claims = (
        claims.join(amounts, ["project_id", "state_usps"], "left_anti")
        .groupBy("state_usps")
        .agg(F.sum("claims").alias("unlisted"))
    )
    return state_totals.join(unmatched_claims, "state_usps", "left").withColumn(
        "unlisted_usd", F.expr("unlisted * usd_per_location")
    )
