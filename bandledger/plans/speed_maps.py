"""Spatial aggregations of measured speeds: zoom pyramids and contiguous slow areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.grid import cell_id, is_quadkey, quadkey_column, quadkey_row
from bandledger.functions.numbers import sum_counts, kbps_to_mbps, ratio
from bandledger.operators.components import connected_components, with_component
from bandledger.plans.speeds import BROADBAND_KBPS
from bandledger.workspace import materialize

TILE_ZOOM = 16
PYRAMID_ZOOMS = (6, 9, 12)

# Adjacency is symmetric, so four of a tile's eight neighbours are enough to find every edge.
_FORWARD_NEIGHBOR_OFFSETS = ((1, -1), (1, 0), (1, 1), (0, 1))


def build_zoom_pyramid(
    tiles: DataFrame, zooms: Sequence[int] = PYRAMID_ZOOMS
) -> DataFrame:
    """Aggregate test counts and test-weighted mean download speed by zoom, cell and quarter.

    Fixed and mobile networks get separate columns. Tiles are pre-aggregated at the finest zoom
    level, so only those aggregates are exploded across levels.
    """
    agg_exprs = {}
    for network in codes.NETWORKS:
        tests = F.when(F.col("network_type") == network, F.col("tests"))
        agg_exprs[f"{network}_tests"] = sum_counts(tests)
        agg_exprs[f"{network}_kbps"] = F.sum(tests.cast("double") * F.col("avg_d_kbps"))
    finest_cells = (
        tiles.filter(F.col("network_type").isin(*codes.NETWORKS))
        .filter("avg_d_kbps IS NOT NULL AND tests > 0")
        .groupBy(
            F.substring("quadkey", 1, max(zooms)).alias("cell"),
            "data_year",
            "data_quarter",
        )
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    cell_keys = ["zoom", "cell_key", "data_year", "data_quarter"]
    return (
        finest_cells.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .withColumn("cell_key", F.left("cell", "zoom"))
        .groupBy(*cell_keys)
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .select(
            *cell_keys,
            *(f"{network}_tests" for network in codes.NETWORKS),
            *(
                kbps_to_mbps(ratio(f"{net}_kbps", f"{net}_tests")).alias(
                    f"{net}_down_mbps"
                )
                for net in codes.NETWORKS
            ),
        )
    )


def find_slow_areas(release_tiles: DataFrame) -> DataFrame:
    """Find contiguous areas of tiles below the broadband tier within a single release."""
    min_down_kbps, min_up_kbps = BROADBAND_KBPS
    slow_tiles = materialize(
        release_tiles.filter(
            (F.col("avg_d_kbps") < min_down_kbps) | (F.col("avg_u_kbps") < min_up_kbps)
        )
        .filter(is_quadkey("quadkey", TILE_ZOOM))
        .select(
            "quadkey",
            "avg_d_kbps",
            "tests",
            quadkey_column("quadkey").alias("x"),
            quadkey_row("quadkey").alias("y"),
        )
    ).withColumn("node", cell_id("x", "y"))
    neighbor_ids = F.array(
        *(
            cell_id(F.col("x") + dx, F.col("y") + dy)
            for dx, dy in _FORWARD_NEIGHBOR_OFFSETS
        )
    )
    edges = slow_tiles.select("node", F.explode(neighbor_ids).alias("neighbour")).join(
        slow_tiles.selectExpr("node AS neighbour"), "neighbour", "left_semi"
    )
    return (
        with_component(slow_tiles, connected_components(edges))
        .groupBy("component")
        .agg(
            F.min("quadkey").alias("zone_id"),
            F.count("*").alias("tiles"),
            F.sum("tests").alias("total_tests"),
            kbps_to_mbps(F.avg("avg_d_kbps")).alias("mean_down_mbps"),
        )
        .drop("component")
    )
