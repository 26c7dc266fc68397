"""Select a published plan for each state and technology, and compute its cost per Mbps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import decode
from bandledger.functions.numbers import ratio, round_half_even
from bandledger.operators.joins import override_join
from bandledger.operators.selection import first_per_key
from bandledger.plans.coverage import GROUP_KEYS

PLAN_COLS = ["provider", "plan_name", "monthly_price_usd", "advertised_mbps_down"]
COST_COL = "cost_per_median_mbps_usd"


def filter_priced_plans(price_plans: DataFrame, sheet: str) -> DataFrame:
    """Return plans with a non-null price from the ``national`` or ``provider`` sheet."""
    return price_plans.filter(
        (F.col("sheet") == sheet) & F.col("monthly_price_usd").isNotNull()
    )


def get_cheapest_national_plans(price_plans: DataFrame) -> DataFrame:
    """Return the lowest-priced national plan per technology, breaking ties by ``plan_id``.

    This is the entry-level plan, which may not have the lowest cost per Mbps.
    """
    plans = (
        filter_priced_plans(price_plans, "national")
        .select(
            decode("technology", codes.PLAN_SLUGS).alias("technology_label"),
            "plan_id",
            *PLAN_COLS
        )
        .filter("technology_label IS NOT NULL AND advertised_mbps_down IS NOT NULL")
    )
    return first_per_key(plans, ["technology_label"], ["monthly_price_usd", "plan_id"])


def get_provider_plans(price_plans: DataFrame) -> DataFrame:
    """Return the first priced plan listed for each provider and technology."""
    plans = filter_priced_plans(price_plans, "provider").select(
        F.col("technology").alias("technology_label"), "plan_id", *PLAN_COLS
    )
    return first_per_key(plans, ["provider", "technology_label"], ["plan_id"])


def filter_wired_top_providers(top_providers: DataFrame) -> DataFrame:
    """Return curated top-provider entries with a non-null state and a wired technology."""
    return top_providers.filter(
        F.col("state_usps").isNotNull() & F.col("technology").isin(*codes.WIRED)
    ).select(
        "state_usps",
        F.col("technology").alias("technology_label"),
        "provider",
        "entry_id",
    )


def get_top_provider_plans(
    price_plans: DataFrame, top_providers: DataFrame
) -> DataFrame:
    """Return the plan of the first priced top-provider entry per state and wired technology."""
    matched_plans = filter_wired_top_providers(top_providers).join(
        get_provider_plans(price_plans), ["provider", "technology_label"]
    )
    return first_per_key(matched_plans, GROUP_KEYS, ["entry_id"]).drop("entry_id")


def compare_costs(
    coverage: DataFrame, price_plans: DataFrame, top_providers: DataFrame
) -> DataFrame:
    """Price each coverage row from its state's top provider, falling back to the national plan.

    A provider plan overrides all national plan columns, so a null advertised speed stays null.
    """
    priced_coverage = override_join(
        coverage,
        layers={
            "state_provider": (
                get_top_provider_plans(price_plans, top_providers),
                GROUP_KEYS,
            ),
            "national": (
                get_cheapest_national_plans(price_plans),
                ["technology_label"],
            ),
        },
        columns=PLAN_COLS,
        origin="price_basis",
    )

    def cost_per_mbps(speed_col: str) -> Column:
        return round_half_even(ratio("monthly_price_usd", speed_col), 3)

    return priced_coverage.withColumns(
        {
            "cost_per_advertised_mbps_usd": cost_per_mbps("advertised_mbps_down"),
            COST_COL: cost_per_mbps("median_max_down_mbps"),
        }
    )


def benchmark_price(price_plans: DataFrame, brand: str) -> Column:
    """Return a scalar subquery for the lowest monthly price of a brand's national LEO plans."""
    plans = filter_priced_plans(price_plans, "national").filter(
        (decode("technology", codes.PLAN_SLUGS) == codes.LEO)
        & (F.col("provider") == brand)
    )
    return plans.agg(F.min("monthly_price_usd")).scalar()


def get_cheapest_per_state(costs: DataFrame) -> DataFrame:
    """Return each state's cheapest technology per Mbps, breaking ties by most locations served."""
    order_by = [COST_COL, -F.col("locations_served"), "technology_label"]
    return first_per_key(
        costs.filter(F.col(COST_COL).isNotNull()), ["state_usps"], order_by
    ).select(
        "state_usps",
        F.col("technology_label").alias("cheapest_technology"),
        F.col(COST_COL).alias("cheapest_cost_per_mbps_usd"),
    )
