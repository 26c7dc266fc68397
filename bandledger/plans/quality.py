"""Data quality checks on input and rebuilt tables, reported as one row per check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.operators.checks import (
    check_members,
    check_present,
    check_recomputed,
    check_unique,
    expect_rows,
    expect_single_value,
    run_rules,
)
from bandledger.operators.joins import flag_matches, prefilter_by_keys, union_all
from bandledger.plans.awards import AWARD_COLUMN, compare_awards
from bandledger.plans.coverage import GROUP_KEYS
from bandledger.plans.pricing import COST_COL

# Inclusive bounds for manually entered values; anything outside is likely a data entry error.
PLAUSIBLE_PRICE_USD = (10, 200)
PLAUSIBLE_INCOME_USD = (30_000, 200_000)

# Minimum number of states with a verified award, and with an award below the original allocation.
VERIFIED_STATES = 50
STATES_WITH_CUTS = 45


def run_market_checks(
    coverage: DataFrame, costs: DataFrame, expected_states: DataFrame
) -> DataFrame:
    """Validate the coverage summary and cost comparison."""
    label = F.col("technology_label")
    has_cost = F.col(COST_COL).isNotNull()
    known_labels = [*codes.TECHNOLOGY_LABELS.values(), codes.OTHER_TECHNOLOGY]
    return union_all(
        [
            run_rules(
                flag_matches(coverage, expected_states, ["state_usps"], "expected"),
                expect_rows("known_state", "expected"),
                expect_rows("known_label", label.isin(known_labels)),
                expect_rows("count_not_negative", "locations_served >= 0"),
            ),
            check_unique("unique_key", coverage, GROUP_KEYS, per_row=True),
            check_present("all_states", expected_states, coverage, ["state_usps"]),
            check_members(
                "both_satellites",
                coverage,
                ["state_usps"],
                "technology_label",
                codes.SATELLITE,
            ),
            run_rules(
                costs,
                expect_rows("cost_not_negative", F.col(COST_COL) >= 0, among=has_cost),
                # LEO has a single national price and advertised speed, so its cost should not vary.
                expect_single_value(
                    "leo_cost_constant", COST_COL, among=has_cost & (label == codes.LEO)
                ),
            ),
        ]
    )


def run_price_list_checks(
    price_plans: DataFrame, top_providers: DataFrame, expected_states: DataFrame
) -> DataFrame:
    """Validate the manually curated top-provider and price lists."""
    state_keys = ["state_usps", "technology"]
    price_keys = ["provider", "technology"]
    prices = price_plans.filter("sheet = 'provider'")
    expected_pairs = expected_states.withColumn(
        "technology", F.explode(F.lit(list(codes.WIRED)))
    )
    entries = flag_matches(top_providers, expected_pairs, state_keys, "in_slot")
    price = F.col("monthly_price_usd")
    return union_all(
        [
            run_rules(
                expected_pairs.join(
                    top_providers.groupBy(*state_keys).count(), state_keys, "left"
                ),
                expect_rows("one_top_provider", "count = 1"),
            ),
            run_rules(
                flag_matches(entries, prices, price_keys, "listed"),
                expect_rows("known_top_key", "in_slot"),
                expect_rows("top_has_price_row", "listed"),
            ),
            run_rules(
                prices,
                expect_rows(
                    "blank_price_has_note", "notes <> ''", among=price.isNull()
                ),
                expect_rows(
                    "plausible_price",
                    price.between(*PLAUSIBLE_PRICE_USD),
                    among=price.isNotNull(),
                ),
            ),
            check_unique(
                "one_price_row",
                prices.dropna(subset=price_keys),
                price_keys,
                per_row=False,
            ),
        ]
    )


def run_price_basis_checks(
    costs: DataFrame,
    local_plans: DataFrame,
    price_plans: DataFrame,
    expected_states: DataFrame,
) -> DataFrame:
    """Validate the source of each price, returning one row per record checked.

    Fiber and cable must use the state's top provider price. Satellite, licensed wireless and DSL
    without a local plan must use the national price. Technology slugs are also checked, since a
    mistyped slug would drop a national plan.
    """
    label = F.col("technology_label")
    price_bases = costs.select(*GROUP_KEYS, "price_basis")
    expected_local = expected_states.withColumn(
        "technology_label", F.explode(F.lit([codes.FIBER, codes.CABLE]))
    )
    expected_national = price_bases.filter(
        label.isin(*codes.SATELLITE, codes.LICENSED_WIRELESS)
    )
    expected_fallback = price_bases.filter(label == codes.DSL).join(
        local_plans, GROUP_KEYS, "left_anti"
    )

    def check_basis(basis: str, check_name: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(check_name),
            *price_bases.columns,
            F.col("price_basis").eqNullSafe(basis),
        )

    slug = F.coalesce("technology", F.lit("(blank)"))
    slug_results = price_plans.filter("sheet = 'national'").select(
        F.lit("known_slug"),
        F.col("plan_id").cast("string"),
        slug,
        F.lit(None).cast("string"),
        slug.isin(*codes.PLAN_SLUGS, *codes.UNMAPPED_SLUGS),
    )
    check_results = [
        check_basis(
            "state_provider",
            "local_price",
            expected_local.join(price_bases, GROUP_KEYS, "left"),
        ),
        check_basis("national", "national_price", expected_national),
        check_basis("national", "fallback_price", expected_fallback),
        slug_results,
    ]
    columns = ("check_name", "subject", "technology", "price_basis", "passed")
    return union_all(df.toDF(*columns) for df in check_results)


def summarize_checks(check_results: DataFrame) -> DataFrame:
    """Aggregate record-level results into one report row per check."""
    return check_results.groupBy("check_name").agg(
        F.count("*").alias("rows_checked"),
        F.expr("count_if(NOT passed) AS violations"),
        F.bool_and("passed").alias("passed"),
    )


def run_state_layer_checks(
    speeds: DataFrame, awards: DataFrame, income: DataFrame, expected_states: DataFrame
) -> DataFrame:
    """Validate the speed snapshot, award comparison and income table."""
    layers = {"speed": speeds, "award": awards, "income": income}
    for name, layer in layers.items():
        expected_states = flag_matches(expected_states, layer, ["state_usps"], name)
    is_income_plausible = F.col("median_household_income_usd").between(
        *PLAUSIBLE_INCOME_USD
    )
    is_verified = F.col("award_source") == codes.VERIFIED_AWARD
    return union_all(
        [
            run_rules(
                expected_states,
                *(expect_rows(f"{name}_all_states", name) for name in layers),
            ),
            run_rules(
                speeds,
                expect_rows(
                    "known_network", F.col("network_type").isin(*codes.NETWORKS)
                ),
                expect_rows(
                    "speed_positive", "median_down_mbps > 0 AND median_up_mbps > 0"
                ),
            ),
            run_rules(
                awards,
                expect_rows(
                    "award_positive",
                    f"original_allocation_usd > 0 AND {AWARD_COLUMN} > 0",
                ),
                expect_rows("award_verified", is_verified, at_least=VERIFIED_STATES),
                expect_rows(
                    "award_cut", "pct_change_vs_original < 0", at_least=STATES_WITH_CUTS
                ),
            ),
            run_rules(
                income,
                expect_rows("income_plausible", is_income_plausible),
                expect_single_value("income_one_year", "income_year"),
            ),
        ]
    )


def run_award_figure_checks(
    awards: DataFrame, figures: DataFrame, monthly_price: Column
) -> DataFrame:
    """Validate an award comparison by recomputing it from its awards, allocations and benchmark."""
    recomputed = compare_awards(
        awards.select("state_usps", AWARD_COLUMN, "award_source"),
        figures,
        awards.select("state_usps", "gso_satellite_locations"),
        monthly_price,
    )
    derived_cols = {
        "allocation_current": "original_allocation_usd",
        "change_recomputes": "pct_change_vs_original",
        "per_location_recomputes": "usd_per_gso_location",
        "months_recompute": "months_of_leo_service",
    }
    rule_results = run_rules(
        awards.withColumn("benchmark", monthly_price),
        expect_rows("state_code_form", F.col("state_usps").rlike(r"^[A-Z]{2}\z")),
        expect_rows(
            "benchmark_plausible", F.col("benchmark").between(*PLAUSIBLE_PRICE_USD)
        ),
        expect_rows(
            "months_stated",
            "months_of_leo_service IS NOT NULL",
            among="usd_per_gso_location IS NOT NULL",
        ),
    )
    return rule_results.unionByName(
        check_recomputed(awards, recomputed, ["state_usps"], derived_cols)
    )


def run_subsidy_key_checks(
    projects: DataFrame, funded: DataFrame, unfunded: DataFrame, availability: DataFrame
) -> DataFrame:
    """Validate key uniqueness and referential integrity across the subsidy tables.

    The tables are unioned and aggregated by key rather than joined, to avoid skew from hot keys.
    """
    per_project = (
        union_all(
            [
                projects.selectExpr("project_id", "state_usps", "1 AS entry"),
                funded.selectExpr("project_id", "state_usps", "1 AS claim"),
            ]
        )
        .groupBy("project_id", "state_usps")
        .agg(F.count("entry").alias("state_entries"), F.count("claim").alias("claims"))
        .selectExpr(
            "*",
            "sum(state_entries) OVER (PARTITION BY project_id) AS entries",
            "sum(claims) OVER (PARTITION BY project_id) AS project_claims",
            "state_usps = min(state_usps) OVER (PARTITION BY project_id) AS once",
        )
    )
    filed_locations = prefilter_by_keys(
        availability.select("location_id"), funded, "location_id"
    )
    per_location = (
        union_all(
            [
                funded.select("location_id", "project_id").distinct(),
                unfunded.selectExpr("location_id", "true AS excluded"),
                filed_locations.selectExpr("location_id", "true AS filed"),
            ]
        )
        .filter("location_id IS NOT NULL")
        .groupBy("location_id")
        .agg(
            F.count("project_id").alias("projects"),
            F.bool_or("excluded").alias("excluded"),
            F.bool_or("filed").alias("filed"),
        )
        .filter("projects > 0")
    )
    is_listed_project = "once AND entries > 0"
    return union_all(
        [
            run_rules(
                per_project,
                expect_rows(
                    "project_id_unique", "entries = 1", among=is_listed_project
                ),
                expect_rows(
                    "project_has_location",
                    "project_claims > 0",
                    among=is_listed_project,
                ),
                expect_rows("location_has_project", "entries > 0", weight="claims"),
                expect_rows(
                    "state_agrees", "state_entries > 0", "entries > 0", weight="claims"
                ),
            ),
            run_rules(
                funded, expect_rows("location_id_present", "location_id IS NOT NULL")
            ),
            run_rules(
                per_location,
                expect_rows("location_in_one_project", "projects = 1"),
                expect_rows("funded_not_excluded", "excluded IS NULL"),
                expect_rows("location_is_filed", "filed"),
            ),
        ]
    )
