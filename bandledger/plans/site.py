"""Build the state map properties and the four data feeds for the public site."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import capitalize_first
from bandledger.functions.numbers import finite_or_null, round_half_even
from bandledger.operators.joins import flag_matches, union_all
from bandledger.plans.awards import AWARD_COLUMN
from bandledger.plans.pricing import COST_COL, get_cheapest_per_state


@dataclass(frozen=True)
class Feed:
    """A named data feed with a sort order, whose records are keyed by ``state`` and ``item``."""

    name: str
    records: DataFrame
    order: tuple[str, ...] = ("state", "item")


def with_map_properties(
    states: DataFrame, costs: DataFrame, awards: DataFrame
) -> DataFrame:
    """Enrich each state with its cheapest technology, LEO cost and award."""
    leo_costs = costs.filter(F.col("technology_label") == codes.LEO).selectExpr(
        "state_usps",
        f"{COST_COL} AS leo_cost_per_mbps_usd",
        "locations_served AS leo_locations_served",
    )
    award_amounts = awards.selectExpr(
        "state_usps",
        f"{AWARD_COLUMN} AS award_usd",
        "usd_per_gso_location AS award_usd_per_gso_location",
    )
    for layer in (get_cheapest_per_state(costs), leo_costs, award_amounts):
        states = states.join(layer, "state_usps", "left")
    return flag_matches(states, costs, ["state_usps"], "has_data")


def map_freshness(stored_map: DataFrame, costs: DataFrame) -> DataFrame:
    """Flag states whose published cheapest cost differs from the current one.

    The comparison is null-safe, so a change to or from null also counts as stale.
    """
    stored_costs = stored_map.selectExpr(
        "state_usps", "cheapest_cost_per_mbps_usd AS stored_cost_usd"
    )
    current_costs = costs.groupBy("state_usps").agg(
        F.min(COST_COL).alias("current_cost_usd")
    )
    return stored_costs.join(current_costs, "state_usps", "left").withColumn(
        "is_stale", F.expr("stored_cost_usd IS DISTINCT FROM current_cost_usd")
    )


def _display_field(col_name: str, alias: str, decimals: int = 3) -> Column:
    """Round and alias a numeric column for display, replacing non-finite values with null."""
    return finite_or_null(round_half_even(col_name, decimals)).alias(alias)


def _record_key(item: Column) -> list[Column]:
    return [F.col("state_usps").alias("state"), item.alias("item")]


def _network_key() -> list[Column]:
    return [
        *_record_key(F.col("network_type")),
        capitalize_first("network_type").alias("net"),
    ]


def cost_feed(costs: DataFrame) -> Feed:
    """Build the cost comparison feed, with one record per state and technology."""
    records = costs.select(
        *_record_key(F.col("technology_label")),
        "provider",
        _display_field("monthly_price_usd", "price"),
        _display_field("median_max_down_mbps", "mbps"),
        _display_field("median_max_up_mbps", "up"),
        _display_field(COST_COL, "cpm"),
        F.col("unique_providers").alias("providers"),
        F.col("locations_served").alias("locations"),
        F.col("price_basis").alias("basis"),
    )
    return Feed("cost", records)


def speed_feed(speeds: DataFrame) -> Feed:
    """Build the measured speed snapshot feed, with one record per state and network."""
    records = speeds.select(
        *_network_key(),
        _display_field("median_down_mbps", "down", 1),
        _display_field("median_up_mbps", "up", 1),
        _display_field("median_latency_ms", "lat", 0),
        F.col("total_tests").alias("tests"),
    )
    return Feed("speed", records)


def trend_feed(trend: DataFrame) -> Feed:
    """Build the three-quarter speed trend feed, ordered by latest change, steepest drop first."""
    records = trend.select(
        *_network_key(),
        *(_display_field(quarter, quarter, 1) for quarter in ("q1", "q2", "q3")),
        _display_field("pct12", "pct12"),
        _display_field("pct", "pct"),
    )
    return Feed("trend", records, order=("pct", "state", "item"))


def income_feed(income: DataFrame) -> Feed:
    """Build the median household income feed, with one record per state."""
    records = income.select(
        *_record_key(F.lit("all")),
        _display_field("median_household_income_usd", "income"),
        F.col("income_year").alias("year"),
    )
    return Feed("income", records)


def unpivot_feeds(feeds: list[Feed]) -> DataFrame:
    """Unpivot and union feeds into one row per record and field, with a text or numeric value."""

    def build_field_struct(name: str, dtype: str) -> str:
        text_expr, number_expr = (name, "NULL") if dtype == "string" else ("NULL", name)
        return (
            f"struct('{name}' AS field, string({text_expr}) AS text_value,"
            f" double({number_expr}) AS number_value)"
        )

    def unpivot_feed(feed: Feed) -> DataFrame:
        fields = (
            build_field_struct(*name_and_type)
            for name_and_type in feed.records.drop("state", "item").dtypes
        )
        return feed.records.selectExpr(
            f"'{feed.name}' AS feed",
            "state AS state_usps",
            "item",
            f"inline(array({', '.join(fields)}))",
        )

    return union_all(map(unpivot_feed, feeds))
