"""Map points and spatial analysis for funded community institutions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.grid import cell_index
from bandledger.functions.labels import decode, not_in
from bandledger.functions.numbers import sum_counts, kbps_to_mbps, round_half_even
from bandledger.operators.containment import RegionIndex
from bandledger.operators.joins import lookup_join
from bandledger.operators.proximity import cluster_by_distance, find_nearest_within
from bandledger.workspace import materialize_with_metrics

# Four decimal places give a precision of about 11 metres.
COORDINATE_DECIMALS = 4

DENSITY_CELL_DEGREES = 0.25
CLUSTER_DEGREES = 0.01
NEAREST_TILE_DEGREES = 0.05

# Value of the ``item`` column for table-wide totals.
TOTAL_LABEL = "all"


def is_usable() -> Column:
    """Return a predicate for rows that have a type and coordinates.

    (0, 0) is rejected as a placeholder, but a single zero coordinate is valid.
    """
    return F.expr(
        "latitude IS NOT NULL AND longitude IS NOT NULL AND type_code IS NOT NULL"
        " AND (latitude <> 0 OR longitude <> 0)"
    )


def is_mappable() -> Column:
    """Return a predicate for rows to include in the point map."""
    return is_usable() & not_in("state_usps", codes.UNMAPPABLE_TERRITORIES)


def build_map_points(institutions: DataFrame) -> DataFrame:
    """Return mappable institutions with coordinates rounded for the web, keeping IDs if present."""
    return institutions.filter(is_mappable()).select(
        *({"institution_id"} & set(institutions.columns)),
        round_half_even("latitude", COORDINATE_DECIMALS).alias("latitude"),
        round_half_even("longitude", COORDINATE_DECIMALS).alias("longitude"),
        "type_code",
        "state_usps",
    )


def count_unmapped_by_cause(institutions: DataFrame) -> DataFrame:
    """Count rows excluded from the map, grouped by the first matching ``cause``."""
    cause = F.expr("""CASE
            WHEN latitude IS NULL OR longitude IS NULL THEN 'missing coordinates'
            WHEN latitude = 0 AND longitude = 0 THEN 'placeholder coordinates'
            WHEN type_code IS NULL THEN 'missing type'
            ELSE 'unmappable territory'
        END""")
    return institutions.filter(~is_mappable()).groupBy(cause.alias("cause")).count()


def count_institutions(institutions: DataFrame) -> DataFrame:
    """Count usable, rejected and mapped rows, plus usable rows by state, territory and type."""
    totals = institutions.agg(
        F.lit(TOTAL_LABEL).alias("item"),
        F.count_if(is_usable()).alias("usable"),
        F.count_if(~is_usable()).alias("rejected"),
        F.count_if(is_mappable()).alias("mapped"),
    ).unpivot("item", ["usable", "rejected", "mapped"], "measure", "point_count")
    breakdowns = (
        institutions.filter(is_usable())
        .select(
            F.col("state_usps").alias("state"),
            F.when(~is_mappable(), F.col("state_usps")).alias("excluded_territory"),
            decode("type_code", codes.INSTITUTION_TYPES, F.col("type_code")).alias(
                "type"
            ),
        )
        .unpivot([], None, "measure", "item")
        .filter("item IS NOT NULL")
        .groupBy("measure", "item")
        .agg(F.count("*").alias("point_count"))
    )
    return breakdowns.unionByName(totals)


def build_summary_document(counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`count_institutions` into a single nested record."""

    def when_measure(measure: str, value: Column) -> Column:
        return F.when(F.col("measure") == measure, value)

    def collect_sorted(measure: str, value: Column) -> Column:
        return F.sort_array(F.collect_list(when_measure(measure, value)))

    point_count = F.col("point_count")
    entry = F.struct("item", "point_count")
    return counts.agg(
        sum_counts(when_measure("usable", point_count)).alias("total_usable_points"),
        sum_counts(when_measure("mapped", point_count)).alias("mapped_points"),
        sum_counts(when_measure("rejected", point_count)).alias("rejected_rows"),
        F.map_from_entries(collect_sorted("type", entry)).alias("type_counts"),
        F.map_from_entries(collect_sorted("excluded_territory", entry)).alias(
            "territories_excluded_from_map"
        ),
        collect_sorted("state", F.col("item")).alias("states_covered"),
    )


def build_density_grid(
    institutions: DataFrame, cell_degrees: float = DENSITY_CELL_DEGREES
) -> DataFrame:
    """Count mappable institutions per grid cell and type, with a total for each cell."""
    return (
        institutions.filter(is_mappable())
        .groupBy(
            cell_index("longitude", cell_degrees).alias("cell_x"),
            cell_index("latitude", cell_degrees).alias("cell_y"),
            "type_code",
        )
        .agg(F.count("*").alias("point_count"))
        .withColumn(
            "cell_total",
            F.sum("point_count").over(Window.partitionBy("cell_x", "cell_y")),
        )
    )


def verify_positions(institutions: DataFrame, state_index: RegionIndex) -> DataFrame:
    """Check whether each usable institution lies within its declared state.

    Also detects two common data entry errors: swapped coordinates and a flipped longitude sign.
    """
    usable = institutions.filter(is_usable())
    candidate_positions = usable.selectExpr(
        "institution_id",
        "state_usps AS declared",
        """stack(3,
            'match', longitude, latitude,
            'swapped', latitude, longitude,
            'sign_flipped', -longitude, latitude
        ) AS (reading, x, y)""",
    )
    state_matches = (
        state_index.locate(candidate_positions, "x", "y")
        .groupBy("institution_id")
        .agg(
            *(
                F.expr(
                    f"bool_or(reading = '{variant}' AND state_usps = declared) AS {variant}"
                )
                for variant in ("match", "swapped", "sign_flipped")
            ),
            F.expr("min(if(reading = 'match', state_usps, NULL)) AS around"),
        )
    )
    return usable.join(state_matches, "institution_id", "left").selectExpr(
        "institution_id",
        "state_usps",
        "if(match, state_usps, around) AS located_state",
        """CASE
            WHEN match THEN 'match'
            WHEN swapped THEN 'swapped'
            WHEN sign_flipped THEN 'sign_flipped'
            WHEN around IS NOT NULL THEN 'other_state'
            ELSE 'outside'
        END AS verdict""",
    )


def _select_positions(institutions: DataFrame) -> DataFrame:
    return institutions.selectExpr("institution_id", "longitude AS x", "latitude AS y")


def join_nearest_tile(
    institutions: DataFrame, tiles: DataFrame, radius: float = NEAREST_TILE_DEGREES
) -> DataFrame:
    """Left join each usable institution to the nearest speed test tile within ``radius``."""
    query_points = _select_positions(institutions.filter(is_usable()))
    tile_points = tiles.dropna(subset=["tile_x", "tile_y", "avg_d_kbps"]).selectExpr(
        "tile_x AS x", "tile_y AS y", "struct(quadkey, avg_d_kbps) AS label"
    )
    nearest = find_nearest_within(query_points, tile_points, "institution_id", radius)
    return query_points.join(nearest, "institution_id", "left").select(
        "institution_id",
        "label.quadkey",
        F.col("distance").alias("distance_degrees"),
        kbps_to_mbps("label.avg_d_kbps").alias("down_mbps"),
    )


def cluster_sites(
    institutions: DataFrame, radius: float = CLUSTER_DEGREES
) -> DataFrame:
    """Cluster mappable institutions by single linkage, linking points at most ``radius`` apart."""
    members = cluster_by_distance(
        _select_positions(institutions.filter(is_mappable())), radius * radius
    )
    clusters = members.groupBy("component").agg(
        F.min("institution_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.avg("y").alias("centre_latitude"),
        F.avg("x").alias("centre_longitude"),
    )
    return lookup_join(members, materialize_with_metrics(clusters), ["component"]).drop(
        "component", "x", "y"
    )
