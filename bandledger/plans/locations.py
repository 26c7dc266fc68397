"""Location-level service status, pricing and competition, with rollups by geographic area."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import decode, is_technology, meets_tier
from bandledger.functions.numbers import percent_of, ratio
from bandledger.operators.joins import flag_matches, override_join, union_all
from bandledger.operators.quantiles import group_medians
from bandledger.plans.coverage import DOWNLOAD_COL, UPLOAD_COL, with_technology_label
from bandledger.plans.pricing import get_cheapest_national_plans, get_provider_plans
from bandledger.workspace import materialize_with_metrics

SERVED = "served"
UNDERSERVED = "underserved"
UNSERVED = "unserved"
STATUSES = (SERVED, UNDERSERVED, UNSERVED)

AREA_COLS = ("state_usps", "block_geoid", "h3_res8_id")

# Lengths of the census block GEOID prefixes that identify the county and the tract.
COUNTY_DIGITS = 5
TRACT_DIGITS = 11

# Standard affordability threshold for entry-level broadband, as a percentage of monthly income.
BURDEN_PCT = 2.0


def _is_terrestrial() -> Column:
    return ~is_technology(*codes.SATELLITE)


def count_by_status() -> list[Column]:
    """Return one count aggregate per ``service_status``, aliased to the status name."""
    return [
        F.count_if(F.col("service_status") == status).alias(status)
        for status in STATUSES
    ]


def service_grade() -> Column:
    """Return an offer's service grade as an index into ``STATUSES`` (lower is better)."""
    return (
        F.when(
            _is_terrestrial()
            & meets_tier(DOWNLOAD_COL, UPLOAD_COL, codes.BROADBAND_MBPS),
            0,
        )
        .when(
            _is_terrestrial() & meets_tier(DOWNLOAD_COL, UPLOAD_COL, codes.BASIC_MBPS),
            1,
        )
        .otherwise(2)
    )


def grade_to_status(grade: Column | str) -> Column:
    """Map the grade of a location's best offer to its ``service_status``."""
    return decode(grade, dict(enumerate(STATUSES))).alias("service_status")


def grade_locations(availability: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate and grade offers by location and ``group_cols``, with one shuffle and no sort."""
    return (
        availability.groupBy("location_id", *group_cols)
        .agg(
            F.count("*").alias("offers"),
            F.max(F.when(_is_terrestrial(), F.col(DOWNLOAD_COL))).alias(
                "best_terrestrial_down_mbps"
            ),
            F.bool_or(is_technology(codes.FIBER)).alias("has_fiber"),
            F.min(service_grade()).alias("grade"),
        )
        .select("*", grade_to_status("grade"))
    )


def classify_locations(
    availability: DataFrame, area_cols: Sequence[str] = AREA_COLS
) -> DataFrame:
    """Return one row per location, classified by its best single terrestrial offer.

    Offers are scanned once and hash-aggregated to one row per location and terrestrial provider.
    This reduces the input to ``min`` over string columns, which needs a sort-based aggregation.
    """
    provider = F.when(_is_terrestrial(), F.col("provider_id")).alias("provider")
    return (
        grade_locations(availability, *area_cols, provider)
        .groupBy("location_id")
        .agg(
            *(F.min(area_col).alias(area_col) for area_col in area_cols),
            F.sum("offers").alias("offers"),
            F.size(F.collect_set("provider"))
            .cast("long")
            .alias("terrestrial_providers"),
            F.max("best_terrestrial_down_mbps").alias("best_terrestrial_down_mbps"),
            F.bool_or("has_fiber").alias("has_fiber"),
            grade_to_status(F.min("grade")),
        )
    )


def count_unmatched_locations(
    tables: Mapping[str, DataFrame], availability: DataFrame
) -> DataFrame:
    """Count each table's rows and locations, in total and with no match in ``availability``."""
    is_unmatched = "location_id IS NOT NULL AND NOT filed"
    agg_exprs = {
        "row_count": "sum(count)",
        "rows_without_id": "sum(if(location_id IS NULL, count, 0))",
        "locations": "count(location_id)",
        "unfiled_rows": f"sum(if({is_unmatched}, count, 0))",
        "unfiled_locations": f"count_if({is_unmatched})",
    }
    join_keys = ["location_id"]
    return union_all(
        flag_matches(
            df.groupBy(*join_keys).count(), availability, join_keys, "filed"
        ).agg(
            F.lit(table_name).alias("table_name"),
            *(
                F.expr(f"coalesce({sql}, 0) AS {alias}")
                for alias, sql in agg_exprs.items()
            ),
        )
        for table_name, df in tables.items()
    )


def roll_up_areas(locations: DataFrame) -> DataFrame:
    """Count locations by status at the H3 cell, block, tract, county, state and national levels."""
    areas = F.expr(f"""stack(6,
            'nation', 'all',
            'state', state_usps,
            'county', left(block_geoid, {COUNTY_DIGITS}),
            'tract', left(block_geoid, {TRACT_DIGITS}),
            'block', block_geoid,
            'cell', h3_res8_id
        ) AS (area_level, area_id)""")
    return (
        locations.select(areas, "service_status", "has_fiber")
        .filter("area_id IS NOT NULL")
        .groupBy("area_level", "area_id")
        .agg(
            F.count("*").alias("locations"),
            *count_by_status(),
            F.count_if("has_fiber").alias("with_fiber"),
        )
        .withColumn("served_share", ratio(SERVED, "locations"))
    )


def join_offer_prices(availability: DataFrame, price_plans: DataFrame) -> DataFrame:
    """Join offers to their brand's price or the national fallback, dropping unpriced offers."""
    provider_plans = get_provider_plans(price_plans).withColumnRenamed(
        "provider", "brand_name"
    )
    offers = override_join(
        with_technology_label(availability),
        layers={
            "provider": (provider_plans, ["brand_name", "technology_label"]),
            "national": (
                get_cheapest_national_plans(price_plans),
                ["technology_label"],
            ),
        },
        columns=["monthly_price_usd"],
        origin="price_basis",
    )
    return offers.filter("monthly_price_usd IS NOT NULL")


def find_cheapest_offers(availability: DataFrame, price_plans: DataFrame) -> DataFrame:
    """Return each location's cheapest offer per Mbps, with the LEO cost as a multiple of it."""
    sort_key = F.expr(
        f"struct(cost, monthly_price_usd, -{DOWNLOAD_COL} AS slowness, technology, provider_id)"
    )
    return (
        join_offer_prices(availability.filter(F.col(DOWNLOAD_COL) > 0), price_plans)
        .withColumn("cost", ratio("monthly_price_usd", DOWNLOAD_COL))
        .groupBy("location_id")
        .agg(
            F.min(sort_key).alias("best"),
            F.min(F.when(is_technology(codes.LEO), F.col("cost"))).alias("leo_cost"),
        )
        .selectExpr(
            "location_id",
            "best.technology",
            "best.provider_id",
            "best.monthly_price_usd",
            "-best.slowness AS down_mbps",
            "best.cost AS cost_per_mbps_usd",
            "try_divide(leo_cost, best.cost) AS leo_premium",
        )
    )


def summarize_entry_prices(
    availability: DataFrame, price_plans: DataFrame, income: DataFrame
) -> DataFrame:
    """What the cheapest broadband costs per state, with a ground network and with satellite only.

    A location's entry price is the lowest among its priced offers that reach the broadband tier.
    It is a burden if it takes more than ``BURDEN_PCT`` of the state's median monthly income.
    """
    broadband = availability.filter(
        meets_tier(DOWNLOAD_COL, UPLOAD_COL, codes.BROADBAND_MBPS)
    )
    group_cols = ["state_usps", "access"]
    price_counts = (
        join_offer_prices(broadband.filter("state_usps IS NOT NULL"), price_plans)
        .groupBy("state_usps", "location_id")
        .agg(
            F.min("monthly_price_usd").alias("price"),
            F.when(F.bool_or(_is_terrestrial()), "ground")
            .otherwise("satellite only")
            .alias("access"),
        )
        .groupBy(*group_cols, "price")
        .count()
        .join(income, "state_usps", "left")
        .withColumn(
            "pct", percent_of("price", F.col("median_household_income_usd") / 12)
        )
    )
    burdened_count = F.sum(F.col("count") * (F.col("pct") > BURDEN_PCT).cast("int"))
    return group_medians(
        materialize_with_metrics(price_counts),
        group_cols,
        medians={
            "median_entry_price_usd": "price",
            "median_pct_of_monthly_income": "pct",
        },
        aggregates=[
            F.sum("count").alias("locations"),
            burdened_count.alias("burdened_locations"),
        ],
        weight="count",
    )


def _aggregate_broadband_options(availability: DataFrame, area_col: str) -> DataFrame:
    """Return each location's area, terrestrial broadband providers and satellite broadband flag."""
    is_broadband = meets_tier(DOWNLOAD_COL, UPLOAD_COL, codes.BROADBAND_MBPS)
    terrestrial_provider = F.when(
        is_broadband & _is_terrestrial(), F.col("provider_id")
    ).alias("choice")
    return (
        availability.groupBy("location_id", area_col, terrestrial_provider)
        .agg((F.count_if(is_broadband & ~_is_terrestrial()) > 0).alias("by_satellite"))
        .groupBy("location_id")
        .agg(
            F.min(area_col).alias(area_col),
            F.bool_or("by_satellite").alias("by_satellite"),
            F.collect_set("choice").alias("choices"),
        )
    )


def summarize_sole_providers(availability: DataFrame) -> DataFrame:
    """Count served and sole-provider locations per state and terrestrial broadband provider.

    ``stranded_locations`` counts sole-provider locations that also lack satellite broadband. Each
    location is assigned the minimum state code among its offers, and is dropped if all are null.
    """
    return (
        _aggregate_broadband_options(availability, "state_usps")
        .filter("state_usps IS NOT NULL")
        .selectExpr("*", "size(choices) = 1 AS sole", "explode(choices) AS provider_id")
        .groupBy("state_usps", "provider_id")
        .agg(
            F.count("*").alias("served_locations"),
            F.count_if("sole").alias("sole_locations"),
            F.expr("count_if(sole AND NOT by_satellite) AS stranded_locations"),
        )
        .withColumn("sole_pct", percent_of("sole_locations", "served_locations"))
    )


def summarize_county_competition(availability: DataFrame) -> DataFrame:
    """Count each county's locations by number of terrestrial broadband providers.

    ``concentration`` is the Herfindahl index of the providers' shares of location-provider pairs.
    """
    county_id = F.substring("block_geoid", 1, COUNTY_DIGITS)
    locations = _aggregate_broadband_options(
        availability.withColumn("county_id", county_id), "county_id"
    )
    # After the explode, every location has exactly one row at position 0 or null.
    # Only locations with multiple providers have a row at position 1.
    count_conditions = {
        "locations": "coalesce(position, 0) = 0",
        "no_choice": "provider_id IS NULL",
        "several_choices": "position = 1",
        "satellite_only": "provider_id IS NULL AND by_satellite",
    }
    per_provider = (
        locations.filter("county_id IS NOT NULL")
        .selectExpr("*", "posexplode_outer(choices) AS (position, provider_id)")
        .groupBy("county_id", "provider_id")
        .agg(
            F.count("provider_id").alias("reach"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )
    return per_provider.groupBy("county_id").agg(
        F.sum("locations").alias("locations"),
        F.sum("no_choice").alias("no_choice"),
        F.expr("sum(locations - no_choice - several_choices) AS one_choice"),
        F.sum("several_choices").alias("several_choices"),
        F.sum("satellite_only").alias("satellite_only"),
        F.expr("try_divide(sum(pow(reach, 2)), pow(sum(reach), 2)) AS concentration"),
    )
