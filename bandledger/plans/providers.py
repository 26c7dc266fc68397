"""Audit each state's top providers against the filings and resolve providers into families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import ascii_lower, is_technology
from bandledger.functions.numbers import percent_of
from bandledger.operators.components import (
    connected_components,
    build_star_edges,
    with_component,
)
from bandledger.operators.joins import lookup_join
from bandledger.operators.selection import first_per_key, arg_max
from bandledger.plans.coverage import GROUP_KEYS, with_technology_label
from bandledger.plans.pricing import filter_wired_top_providers
from bandledger.workspace import materialize, materialize_with_metrics


def audit_top_providers(availability: DataFrame, top_providers: DataFrame) -> DataFrame:
    """Compare the curated top providers with the leading brand per state and wired technology.

    The leading brand is the one with the most distinct locations.
    """
    brand_location_counts = with_technology_label(
        availability.filter(is_technology(*codes.WIRED))
        .filter("state_usps IS NOT NULL AND brand_name IS NOT NULL")
        .groupBy("state_usps", "technology", "brand_name")
        .agg(F.count_distinct("location_id").alias("reach"))
    )
    state_location_counts = availability.groupBy("state_usps").agg(
        F.count_distinct("location_id").alias("state_locations")
    )
    listed_providers = first_per_key(
        filter_wired_top_providers(top_providers), GROUP_KEYS, ["entry_id"]
    )
    return (
        brand_location_counts.join(listed_providers, GROUP_KEYS, "left")
        .groupBy(*GROUP_KEYS, F.col("provider").alias("listed_provider"))
        .agg(
            arg_max("reach", "brand_name").alias("leading_brand"),
            F.max("reach").alias("leading_locations"),
            F.expr("max(if(brand_name = provider, reach, 0)) AS listed_locations"),
        )
        .join(state_location_counts, "state_usps")
        .select(
            *GROUP_KEYS,
            "leading_brand",
            "leading_locations",
            percent_of("leading_locations", "state_locations").alias("coverage_pct"),
            "listed_provider",
            "listed_locations",
            F.expr("listed_locations = leading_locations AS list_agrees"),
        )
    )


def resolve_provider_families(availability: DataFrame) -> DataFrame:
    """Group providers into connected components by shared filer number (FRN) or brand name."""
    identifiers = materialize(
        availability.selectExpr("provider_id AS node", "frn", "brand_name").distinct()
    )
    brand_key = F.nullif(ascii_lower(F.trim("brand_name")), F.lit(""))
    match_keys = (
        identifiers.select(
            "node", F.posexplode(F.array("frn", brand_key)).alias("kind", "tie")
        )
        .filter("tie IS NOT NULL")
        .distinct()
    )
    components = connected_components(
        build_star_edges(match_keys, ["kind", "tie"], "node").select("node", "hub")
    )

    labeled_identifiers = with_component(identifiers, components)
    members = labeled_identifiers.select("node", "component").distinct()
    offers = with_component(
        availability.selectExpr("provider_id AS node", "location_id"), components
    )
    family_stats = labeled_identifiers.groupBy("component").agg(
        F.min("node").alias("family_id"),
        F.count_distinct("node").alias("family_providers"),
        F.count_distinct("brand_name").alias("family_brands"),
    )
    location_counts = offers.groupBy("component").agg(
        F.count_distinct("location_id").alias("family_locations")
    )
    enriched_members = lookup_join(
        members,
        materialize_with_metrics(family_stats.join(location_counts, "component")),
        ["component"],
    )
    return enriched_members.drop("component").withColumnRenamed("node", "provider_id")
