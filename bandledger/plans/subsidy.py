"""Subsidy allocation by technology and service status, and detection of overlapping projects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.numbers import sum_dollars, percent_of, ratio, round_half_even
from bandledger.operators.allocation import allocate_by_child_share
from bandledger.operators.components import (
    connected_components,
    build_star_edges,
    with_component,
)
from bandledger.operators.joins import flag_matches, lookup_join, salted_join
from bandledger.plans.coverage import DOWNLOAD_COL, GROUP_KEYS, with_technology_label
from bandledger.plans.locations import service_grade, grade_to_status
from bandledger.plans.states import global_window
from bandledger.workspace import materialize, materialize_with_metrics

BLANK_TYPE = "(blank)"
NOT_FILED = "not filed"


def aggregate_projects(projects: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``entries`` (row count) and ``support_usd`` by project id and ``group_cols``.

    Project ids are not unique in the input. Aggregating first limits fan-out in downstream joins.
    """
    return projects.groupBy("project_id", *group_cols).agg(
        F.count("*").alias("entries"), sum_dollars("bead_support").alias("support_usd")
    )


def _compute_technology_shares(projects: DataFrame, funded: DataFrame) -> DataFrame:
    return allocate_by_child_share(
        projects,
        with_technology_label(funded),
        "project_id",
        "technology_label",
        codes.NO_LOCATION_DATA,
    )


def allocate_projects(projects: DataFrame, funded: DataFrame) -> DataFrame:
    """Allocate each project's subsidy across technologies in proportion to its funded locations."""
    amounts = projects.groupBy("project_id").agg(
        F.min("state_usps").alias("state_usps"), F.sum("bead_support").alias("amount")
    )
    return _compute_technology_shares(amounts, funded).selectExpr(
        "project_id",
        "technology_label",
        "state_usps",
        "children AS locations",
        "share AS location_share",
        "amount * share AS allocated_usd",
        "categories > 1 AS is_mixed",
    )


def summarize_subsidy(projects: DataFrame, funded: DataFrame) -> DataFrame:
    """Aggregate project counts, funded locations and subsidy by state and technology.

    The state comes from the project. Subsidy for projects without locations goes into a separate
    category to preserve state totals. A mixed project is counted under each of its technologies.
    """
    allocated_usd = sum_dollars(F.col("support_usd") * F.col("share"))
    usd_per_location = round_half_even(ratio("bead_support_usd", "locations_funded"), 2)
    return (
        _compute_technology_shares(aggregate_projects(projects, "state_usps"), funded)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("project_count"),
            F.expr("sum(entries * children) AS locations_funded"),
            round_half_even(allocated_usd, 2).alias("bead_support_usd"),
        )
        .withColumn("usd_per_funded_location", usd_per_location)
    )


def sum_subsidy_by_state(subsidy: DataFrame) -> DataFrame:
    """Sum each state's subsidy across all technologies as ``amount``."""
    return subsidy.groupBy("state_usps").agg(
        sum_dollars("bead_support_usd").alias("amount")
    )


def summarize_national_mix(subsidy: DataFrame) -> DataFrame:
    """Compute each technology's national share of locations and subsidy, and USD per location."""
    totals = subsidy.groupBy("technology_label").agg(
        F.sum("locations_funded").alias("locations_funded"),
        sum_dollars("bead_support_usd").alias("bead_support_usd"),
    )

    def percent_of_total(measure: str):
        return percent_of(measure, F.sum(measure).over(global_window()))

    return totals.withColumns(
        {
            "pct_of_locations": percent_of_total("locations_funded"),
            "pct_of_dollars": percent_of_total("bead_support_usd"),
            "usd_per_location": ratio("bead_support_usd", "locations_funded"),
        }
    )


def summarize_exposure_by_type(projects: DataFrame, funded: DataFrame) -> DataFrame:
    """Summarize row counts and subsidy for projects with no funded locations, by project type."""
    project_totals = aggregate_projects(
        projects.fillna({"project_type": BLANK_TYPE}), "project_type"
    )
    return (
        flag_matches(project_totals, funded, ["project_id"], "located")
        .groupBy("project_type")
        .agg(
            F.sum("entries").alias("project_rows"),
            sum_dollars("support_usd").alias("support_usd"),
            F.expr("sum(if(located, 0, entries)) AS unattributed_rows"),
            sum_dollars(F.expr("if(located, 0, support_usd)")).alias(
                "unattributed_usd"
            ),
        )
        .withColumn("unattributed_pct", percent_of("unattributed_usd", "support_usd"))
    )


def find_shared_locations(funded: DataFrame) -> DataFrame:
    """Find locations claimed by more than one project."""
    return (
        funded.filter("location_id IS NOT NULL")
        .groupBy("location_id", "project_id")
        .count()
        .groupBy("location_id")
        .agg(
            F.count("*").alias("project_count"),
            F.sum("count").alias("row_count"),
            F.min("project_id").alias("first_project_id"),
            F.max("project_id").alias("last_project_id"),
        )
        .filter("project_count > 1")
    )


def group_overlapping_projects(projects: DataFrame, funded: DataFrame) -> DataFrame:
    """Group projects that share locations into connected components, with one row per project."""
    claims = funded.filter("location_id IS NOT NULL").selectExpr(
        "location_id", "project_id AS node"
    )
    edges = materialize(build_star_edges(claims.distinct(), ["location_id"], "node"))
    components = connected_components(edges.select("node", "hub").distinct())

    amounts = aggregate_projects(projects).withColumnRenamed("project_id", "node")
    overlap_counts = edges.groupBy("node").agg(F.count("*").alias("shared_locations"))
    members = with_component(overlap_counts, components)
    component_totals = (
        members.join(amounts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            F.count("*").alias("group_size"),
            sum_dollars("support_usd").alias("group_support_usd"),
        )
    )
    enriched = lookup_join(
        members, materialize_with_metrics(component_totals), ["component"]
    )
    return enriched.drop("component").withColumnRenamed("node", "project_id")


def summarize_funding_by_status(
    projects: DataFrame, funded: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate funded locations and subsidy by state and the service status reported in filings."""
    claims = funded.groupBy("location_id", "project_id").count()
    statuses = locations.select("location_id", "service_status")
    status_shares = (
        salted_join(claims, statuses, ["location_id"], "left")
        .fillna({"service_status": NOT_FILED})
        .groupBy("project_id", "service_status")
        .agg(F.sum("count").alias("rows"))
        .withColumn(
            "share",
            F.col("rows") / F.sum("rows").over(Window.partitionBy("project_id")),
        )
    )
    state_total = F.sum("locations_funded").over(Window.partitionBy("state_usps"))
    return (
        aggregate_projects(projects, "state_usps")
        .join(status_shares, "project_id")
        .groupBy("state_usps", "service_status")
        .agg(
            F.expr("sum(entries * rows) AS locations_funded"),
            sum_dollars(F.expr("support_usd * share")).alias("support_usd"),
        )
        .withColumn("share_of_state_locations", ratio("locations_funded", state_total))
    )


def with_filed_offers(funded: DataFrame, availability: DataFrame) -> DataFrame:
    """Join each distinct project, location and technology to the service filed for that location.

    ``same_technology_down_mbps`` is the highest speed already offered with the funded technology.
    """
    max_speed = F.max(DOWNLOAD_COL).alias("speed")
    best_grade = F.min(service_grade()).alias("grade")
    filed_offers = (
        availability.groupBy("location_id", "technology")
        .agg(F.count("*").alias("offers"), max_speed, best_grade)
        .groupBy("location_id")
        .agg(
            F.sum("offers").alias("offers"),
            grade_to_status(F.min("grade")),
            F.map_from_entries(F.collect_list(F.struct("technology", "speed"))).alias(
                "speeds"
            ),
        )
    )
    claim_keys = ["project_id", "location_id", "technology"]
    claims = funded.filter("location_id IS NOT NULL").select(*claim_keys).distinct()
    return salted_join(claims, filed_offers, ["location_id"], "left").selectExpr(
        *claim_keys,
        "coalesce(offers, 0) AS offers",
        f"coalesce(service_status, '{NOT_FILED}') AS service_status",
        "try_element_at(speeds, technology) AS same_technology_down_mbps",
    )
