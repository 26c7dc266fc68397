"""Headline comparisons, computed from the per-state summaries rather than from raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.numbers import sum_counts, percent_of, ratio
from bandledger.operators.joins import cross_join_small
from bandledger.operators.selection import arg_max, arg_min
from bandledger.plans.coverage import GROUP_KEYS
from bandledger.plans.pricing import (
    COST_COL,
    get_cheapest_per_state,
    filter_priced_plans,
)
from bandledger.plans.states import global_window
from bandledger.workspace import materialize


def _measure_for_technologies(
    labels: Sequence[str], measure_col: str = COST_COL
) -> Column:
    """Return ``measure_col`` for rows with one of the given technology labels, otherwise null."""
    return F.when(F.col("technology_label").isin(*labels), F.col(measure_col))


def compare_wireless_to_leo(costs: DataFrame) -> DataFrame:
    """Compute each state's ratio of licensed wireless to LEO satellite cost per Mbps.

    Each row also includes the states with the lowest and highest ratios.
    """
    all_states_window = global_window()
    return (
        costs.groupBy("state_usps")
        .agg(
            F.min(_measure_for_technologies([codes.LICENSED_WIRELESS])).alias(
                "wireless_cost_usd"
            ),
            F.min(_measure_for_technologies([codes.LEO])).alias("leo_cost_usd"),
        )
        .dropna()
        .withColumns(
            {
                "cost_ratio": ratio("wireless_cost_usd", "leo_cost_usd"),
                "leo_cheaper": F.expr("leo_cost_usd < wireless_cost_usd"),
            }
        )
        .withColumns(
            {
                "states_won": F.count_if("leo_cheaper").over(all_states_window),
                "lowest_ratio_state": arg_min(
                    "cost_ratio", "state_usps", all_states_window
                ),
                "highest_ratio_state": arg_max(
                    "cost_ratio", "state_usps", all_states_window
                ),
            }
        )
    )


def compute_leo_premium_over_wired(costs: DataFrame) -> DataFrame:
    """Compute each state's ratio of LEO cost per Mbps to the cheaper of fiber and cable."""
    wired_cost = _measure_for_technologies([codes.FIBER, codes.CABLE])
    all_states_window = global_window()
    return (
        costs.groupBy("state_usps")
        .agg(
            F.min(_measure_for_technologies([codes.LEO])).alias("leo_cost_usd"),
            arg_min(wired_cost, "technology_label").alias("wired_technology"),
            F.min(wired_cost).alias("wired_cost_usd"),
        )
        .dropna()
        .withColumn("premium", ratio("leo_cost_usd", "wired_cost_usd"))
        .withColumns(
            {
                "min_premium": F.min("premium").over(all_states_window),
                "median_premium": F.median("premium").over(all_states_window),
                "max_premium": F.max("premium").over(all_states_window),
            }
        )
    )


def find_cheaper_than_leo(costs: DataFrame) -> DataFrame:
    """Return technologies cheaper than LEO in each state, with their coverage relative to LEO."""
    state_window = Window.partitionBy("state_usps")
    leo_locations_served = F.min(
        _measure_for_technologies([codes.LEO], "locations_served")
    ).over(state_window)
    return costs.select(
        *GROUP_KEYS,
        F.col(COST_COL).alias("cost_usd"),
        F.min(_measure_for_technologies([codes.LEO]))
        .over(state_window)
        .alias("leo_cost_usd"),
        "locations_served",
        ratio("locations_served", leo_locations_served).alias("reach_vs_leo"),
        F.col("technology_label")
        .isin(codes.FIBER, codes.CABLE)
        .alias("is_fiber_or_cable"),
    ).filter("cost_usd < leo_cost_usd")


def compute_income_shares(price_plans: DataFrame, income: DataFrame) -> DataFrame:
    """Compute each national plan's price as a percentage of each state's median monthly income."""
    national_plans = filter_priced_plans(price_plans, "national")
    state_income = income.select(
        "state_usps", "income_year", "median_household_income_usd"
    )
    monthly_income = F.col("median_household_income_usd") / 12
    return cross_join_small(national_plans, state_income).select(
        "state_usps",
        "plan_id",
        "technology",
        "provider",
        "monthly_price_usd",
        "income_year",
        "median_household_income_usd",
        percent_of("monthly_price_usd", monthly_income).alias("pct_of_monthly_income"),
    )


def summarize_state_ranges(costs: DataFrame, awards: DataFrame) -> DataFrame:
    """Summarize the range of each technology's cost and two award measures, with min/max states."""
    award_measures = awards.unpivot(
        "state_usps",
        ["pct_change_vs_original", "usd_per_gso_location"],
        "metric",
        "value",
    )
    cost_measures = costs.selectExpr(
        "state_usps", "technology_label AS metric", f"{COST_COL} AS value"
    )
    return (
        cost_measures.unionByName(award_measures)
        .filter("value IS NOT NULL")
        .groupBy("metric")
        .agg(
            F.count("*").alias("state_count"),
            F.min("value").alias("min_value"),
            F.median("value").alias("median_value"),
            F.max("value").alias("max_value"),
            arg_min("value", "state_usps").alias("min_state"),
            arg_max("value", "state_usps").alias("max_state"),
        )
        .withColumn(
            "max_to_min",
            F.when(F.col("min_value") > 0, ratio("max_value", "min_value")),
        )
    )


def compare_state_pairs(
    costs: DataFrame, states: Sequence[str] | None = None
) -> DataFrame:
    """Compare price, speed and cost per technology for each pair of ``states`` (default: all)."""
    if states is not None:
        costs = costs.filter(F.col("state_usps").isin(*states))
    measures = F.expr(
        f"struct(monthly_price_usd AS price, median_max_down_mbps AS down_mbps, {COST_COL} AS cost)"
    )
    measures_by_technology = F.map_from_entries(
        F.collect_list(F.struct("technology_label", measures))
    )
    profiles = materialize(
        costs.groupBy("state_usps").agg(measures_by_technology.alias("profile"))
    )
    return (
        cross_join_small(profiles.toDF("state_a", "a"), profiles.toDF("state_b", "b"))
        .filter("state_a < state_b")
        .withColumn(
            "technology_label", F.expr("explode(array_union(map_keys(a), map_keys(b)))")
        )
        .selectExpr(
            "state_a",
            "state_b",
            "technology_label",
            *(
                f"try_element_at({side}, technology_label).{measure} AS {measure}_{side}"
                for measure in ("price", "down_mbps", "cost")
                for side in "ab"
            ),
        )
        .withColumn(
            "cheaper_state",
            F.expr(
                "CASE WHEN cost_a < cost_b THEN state_a WHEN cost_b < cost_a THEN state_b END"
            ),
        )
    )


def compare_terrestrial_subsidy_to_leo(
    subsidy: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compare each terrestrial technology's subsidy with its market cost and the cost of LEO."""
    terrestrial_subsidy = subsidy.filter(
        ~F.col("technology_label").isin(*codes.SATELLITE, codes.NO_LOCATION_DATA)
    )
    market_costs = costs.select(*GROUP_KEYS, F.col(COST_COL).alias("market_cost_usd"))
    leo_costs = costs.filter(F.col("technology_label") == codes.LEO).selectExpr(
        "state_usps",
        f"{COST_COL} AS leo_cost_usd",
        "monthly_price_usd AS leo_price_usd",
    )
    return (
        terrestrial_subsidy.join(market_costs, GROUP_KEYS, "left")
        .join(leo_costs, "state_usps", "left")
        .select(
            *GROUP_KEYS,
            "locations_funded",
            "usd_per_funded_location",
            "market_cost_usd",
            "leo_cost_usd",
            F.expr("leo_cost_usd < market_cost_usd AS leo_is_cheaper"),
            ratio("usd_per_funded_location", "leo_price_usd").alias(
                "months_of_leo_service"
            ),
        )
    )


def compare_advertised_to_measured(coverage: DataFrame, speeds: DataFrame) -> DataFrame:
    """Compare each technology's advertised median speeds with measured fixed-network medians.

    Speed tests do not record a technology, so all rows for a state share the same measured values.
    """
    advertised = coverage.selectExpr(
        *GROUP_KEYS,
        "median_max_down_mbps AS advertised_down_mbps",
        "median_max_up_mbps AS advertised_up_mbps",
    )
    measured = speeds.filter(F.col("network_type") == codes.FIXED).selectExpr(
        "state_usps",
        "median_down_mbps AS measured_down_mbps",
        "median_up_mbps AS measured_up_mbps",
    )
    return advertised.join(measured, "state_usps").withColumns(
        {
            "down_ratio": ratio("measured_down_mbps", "advertised_down_mbps"),
            "up_ratio": ratio("measured_up_mbps", "advertised_up_mbps"),
        }
    )


def build_state_profiles(
    costs: DataFrame,
    speeds: DataFrame,
    subsidy: DataFrame,
    awards: DataFrame,
    income: DataFrame,
) -> DataFrame:
    """Join the key measures from each summary into one row per state that has filings."""
    leo_pricing = costs.groupBy("state_usps").agg(
        F.min(_measure_for_technologies([codes.LEO], "monthly_price_usd")).alias(
            "leo_price_usd"
        ),
        ratio(
            F.min(_measure_for_technologies([codes.LEO])),
            F.min(_measure_for_technologies([codes.FIBER, codes.CABLE])),
        ).alias("leo_premium"),
    )
    measured = (
        speeds.groupBy("state_usps")
        .pivot("network_type", list(codes.NETWORKS))
        .max("median_down_mbps")
        .toDF("state_usps", *(f"{network}_down_mbps" for network in codes.NETWORKS))
    )
    satellite_funded_count = sum_counts(
        _measure_for_technologies(codes.SATELLITE, "locations_funded")
    )
    funding = subsidy.groupBy("state_usps").agg(
        F.sum("locations_funded").alias("locations_funded"),
        percent_of(satellite_funded_count, F.sum("locations_funded")).alias(
            "pct_funded_by_satellite"
        ),
    )
    award_measures = awards.select(
        "state_usps", "provisional_award_usd", "pct_change_vs_original"
    )
    profiles = leo_pricing
    for summary in (
        get_cheapest_per_state(costs),
        measured,
        award_measures,
        funding,
        income,
    ):
        profiles = profiles.join(summary, "state_usps", "left")
    leo_income_pct = percent_of(
        "leo_price_usd", F.col("median_household_income_usd") / 12
    )
    return profiles.drop("income_year", "series_id").withColumn(
        "leo_pct_of_monthly_income", leo_income_pct
    )
