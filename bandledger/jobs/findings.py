"""Jobs for the key findings. If ``stored_dir`` is set, they read published summaries, not raw data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bandledger.jobs.layers import LayerLoader
from bandledger.plans import coverage, findings
from bandledger.sources.schemas import PRICE_PLANS
from bandledger.sources.tables import read_table


def technology_cost_ratio(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Compare the cost per Mbps of licensed fixed wireless and LEO satellite in each state."""
    return findings.compare_wireless_to_leo(
        LayerLoader(spark, data_dir, stored_dir).costs()
    )


def speed_threshold(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Count the states whose median advertised speeds meet 100/20 Mbps, per technology."""
    return coverage.states_meeting_tier(
        LayerLoader(spark, data_dir, stored_dir).coverage()
    )


def premium_over_wired(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Compute the cost-per-Mbps ratio of LEO satellite to the cheapest wired technology."""
    return findings.compute_leo_premium_over_wired(
        LayerLoader(spark, data_dir, stored_dir).costs()
    )


def cheaper_alternatives(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """List the technologies that cost less per Mbps than LEO satellite, with their coverage."""
    return findings.find_cheaper_than_leo(
        LayerLoader(spark, data_dir, stored_dir).costs()
    )


def affordability(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Express every national plan's price as a share of each state's median monthly income."""
    income = LayerLoader(spark, data_dir, stored_dir).income()
    return findings.compute_income_shares(
        read_table(spark, data_dir, PRICE_PLANS), income
    )


def metric_spread(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Summarize the range of each cost and award metric, with the lowest and highest states."""
    layers = LayerLoader(spark, data_dir, stored_dir)
    return findings.summarize_state_ranges(
        *layers.together(layers.costs, layers.awards)
    )


def compare_states(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Compare states pairwise on price, speed and cost per Mbps. Defaults to all states."""
    return findings.compare_state_pairs(
        LayerLoader(spark, data_dir, stored_dir).costs(), states
    )


def subsidy_vs_satellite(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Flag subsidized terrestrial technologies where LEO satellite already costs less per Mbps."""
    layers = LayerLoader(spark, data_dir, stored_dir)
    return findings.compare_terrestrial_subsidy_to_leo(
        *layers.together(layers.subsidy, layers.costs)
    )


def advertised_vs_measured(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Compare advertised speeds with measured fixed-network speeds."""
    layers = LayerLoader(spark, data_dir, stored_dir)
    return findings.compare_advertised_to_measured(
        *layers.together(layers.coverage, layers.speeds)
    )


def state_profile(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Build a lookup table of price, speed, subsidy and income metrics with one row per state."""
    layers = LayerLoader(spark, data_dir, stored_dir)
    return findings.build_state_profiles(
        *layers.together(
            layers.costs, layers.speeds, layers.subsidy, layers.awards, layers.income
        )
    )
