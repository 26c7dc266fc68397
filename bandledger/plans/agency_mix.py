"""Compare funded location counts per technology between project files and agency overviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.labels import decode
from bandledger.functions.numbers import ratio
from bandledger.operators.joins import lookup_join
from bandledger.operators.selection import first_per_key
from bandledger.workspace import materialize_with_metrics

TECHNOLOGY_GROUPS = [
    *dict.fromkeys(codes.AGENCY_GROUPS.values()),
    codes.OTHER_AGENCY_GROUP,
]
STATE_GROUP_KEYS = ["state_usps", "technology_group"]


def compare_mixes(
    projects: DataFrame, funded_locations: DataFrame, overviews: DataFrame
) -> DataFrame:
    """Compare project counts with each state's latest agency overview, per technology group.

    Locations are attributed to their project's state. ``shifted_mix`` flags states whose project
    files show more fiber, more LEO satellite and less wireless than the agency reports.
    """
    technology_group = decode(
        "technology", codes.AGENCY_GROUPS, codes.OTHER_AGENCY_GROUP
    )
    locations = funded_locations.select(
        "project_id", "location_id", technology_group.alias("technology_group")
    )
    project_states = materialize_with_metrics(
        projects.select("project_id", "state_usps").distinct()
    )
    project_counts = (
        lookup_join(locations, project_states, ["project_id"])
        .groupBy(*STATE_GROUP_KEYS)
        .agg(F.count_distinct("location_id").alias("project_locations"))
    )
    agency_counts = first_per_key(
        overviews, ["state_usps"], [-F.col("overview_id")]
    ).unpivot(
        "state_usps",
        [F.col(f"{name}_locations").alias(name) for name in TECHNOLOGY_GROUPS],
        "technology_group",
        "agency_locations",
    )

    state_window = Window.partitionBy("state_usps")
    shift_count_sql = """count_if(technology_group IN ('fiber', 'leo') AND excess_locations > 0
        OR technology_group = 'wireless' AND excess_locations < 0)"""
    return (
        agency_counts.join(project_counts, STATE_GROUP_KEYS, "left")
        .fillna(0, ["project_locations"])
        .select(*STATE_GROUP_KEYS, "project_locations", "agency_locations")
        .withColumn("excess_locations", F.expr("project_locations - agency_locations"))
        .withColumns(
            {
                "project_share": ratio(
                    "project_locations", F.sum("project_locations").over(state_window)
                ),
                "agency_share": ratio(
                    "agency_locations", F.sum("agency_locations").over(state_window)
                ),
                "shifted_mix": F.expr(shift_count_sql).over(state_window) == 3,
            }
        )
    )
