"""State boundaries and the set of states that published layers must cover."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.operators.containment import RegionIndex
from bandledger.operators.joins import union_all
from bandledger.operators.simplify import simplify_outlines

# Simplification tolerance of about 1 km, which is not visible on a page-sized map.
WEB_TOLERANCE_DEGREES = 0.01


def global_window() -> WindowSpec:
    """Return an unpartitioned window. Use only on summaries with a few rows per state."""
    return Window.partitionBy()


def exclude_territories(boundaries: DataFrame) -> DataFrame:
    """Filter boundaries to the 50 states and DC."""
    return boundaries.filter(~F.col("state_usps").isin(*codes.TERRITORIES))


def get_expected_states(boundaries: DataFrame) -> DataFrame:
    """Return the state codes that every layer should contain."""
    return exclude_territories(boundaries).select("state_usps")


def state_index(boundaries: DataFrame) -> RegionIndex:
    """Build a spatial index for looking up the states that contain a point."""
    return RegionIndex.build(boundaries, "state_usps")


def build_polygon_catalog(boundaries: DataFrame) -> DataFrame:
    """Compute the hole count, vertex count and bounding box of each polygon.

    Bounding boxes are per polygon so that they do not span the globe for a state that crosses the
    antimeridian.
    """
    polygons = boundaries.select(
        "state_usps",
        F.posexplode("polygons").alias("polygon_index", "rings"),
        "state_name",
    )
    return polygons.selectExpr(
        "state_usps",
        "polygon_index",
        "state_name",
        "size(rings) - 1 AS hole_count",
        "size(flatten(rings)) AS vertex_count",
        "array_min(transform(rings[0], vertex -> vertex[0])) AS min_lon",
        "array_min(transform(rings[0], vertex -> vertex[1])) AS min_lat",
        "array_max(transform(rings[0], vertex -> vertex[0])) AS max_lon",
        "array_max(transform(rings[0], vertex -> vertex[1])) AS max_lat",
    )


def web_outlines(
    boundaries: DataFrame, tolerance: float = WEB_TOLERANCE_DEGREES
) -> DataFrame:
    """Replace ``polygons`` with simplified geometry for web maps."""
    simplified = simplify_outlines(boundaries, "state_usps", tolerance)
    return simplified.withColumn("polygons", F.col("thinned")).drop("thinned")


def simplify_rings(
    boundaries: DataFrame, tolerance: float = WEB_TOLERANCE_DEGREES
) -> DataFrame:
    """Return each simplified ring as JSON, with its vertex count before and after simplification."""
    return (
        simplify_outlines(boundaries, "state_usps", tolerance)
        .selectExpr(
            "state_usps",
            "posexplode(arrays_zip(polygons, thinned)) AS (polygon_index, polygon)",
        )
        .selectExpr(
            "state_usps",
            "polygon_index",
            "transform(polygon.polygons, ring -> size(ring)) AS sizes",
            "posexplode(polygon.thinned) AS (ring_index, ring)",
        )
        .selectExpr(
            "state_usps",
            "polygon_index",
            "ring_index",
            "sizes[ring_index] AS vertices_in",
            "size(ring) AS vertices_out",
            "to_json(ring) AS ring_json",
        )
    )


def find_key_mismatches(
    layers: Mapping[str, DataFrame], expected_states: DataFrame
) -> DataFrame:
    """Find the missing and unexpected state codes in each layer."""
    counts = (
        union_all(
            df.select(F.lit(layer).alias("layer"), "state_usps")
            for layer, df in layers.items()
        )
        .filter("state_usps IS NOT NULL")
        .groupBy("layer", "state_usps")
        .count()
    )
    expected_keys = expected_states.select(
        F.explode(F.lit(list(layers))).alias("layer"),
        "state_usps",
        F.lit(True).alias("expected"),
    )
    return (
        counts.join(expected_keys, ["layer", "state_usps"], "full")
        .filter("count IS NULL OR expected IS NULL")
        .selectExpr(
            "layer",
            "state_usps",
            "if(expected, 'missing', 'unexpected') AS gap",
            "coalesce(count, 0) AS row_count",
        )
    )
