"""Jobs for funded community institutions: map points, summaries and coordinate validation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import codes, storage
from bandledger.plans import institutions, releases, states
from bandledger.sinks.files import write_json_arrays, write_json_lines
from bandledger.sinks.outputs import INSTITUTION_POINTS
from bandledger.sources.schemas import BOUNDARIES, INSTITUTION_SITES, SPEED_TILES
from bandledger.sources.tables import read_table
from bandledger.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def points_path(output_dir: str) -> str:
    """Return the output path for the map points."""
    return storage.join(output_dir, f"{INSTITUTION_POINTS.name}.jsonl")


def summary_path(output_dir: str) -> str:
    """Return the output path for the summary and type labels."""
    return storage.join(output_dir, "institution_summary.json")


def institution_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export institutions as compact map points, excluding placeholders and unmappable territories.

    Each record is ``[latitude, longitude, type, state]``. The type labels and the summary are
    written once, to a separate file in the same directory.
    """
    sites = read_table(spark, data_dir, INSTITUTION_SITES)
    return publish_points(sites, resolve_output_dir(spark, output_dir))


def publish_points(sites: DataFrame, output_dir: str) -> DataFrame:
    """Write the outputs of :func:`institution_points`."""
    points = institutions.build_map_points(sites)
    _publish_summary(sites, output_dir)
    write_json_arrays(points, points_path(output_dir), INSTITUTION_POINTS)
    log.info(
        "Rows left off the map: %s",
        dict(sorted(institutions.count_unmapped_by_cause(sites).collect())),
    )
    return points


def institution_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count usable, mapped and rejected institutions, by type, territory and state."""
    sites = read_table(spark, data_dir, INSTITUTION_SITES)
    return _publish_summary(sites, resolve_output_dir(spark, output_dir))


def _publish_summary(sites: DataFrame, output_dir: str) -> DataFrame:
    counts = materialize(institutions.count_institutions(sites))
    labels = F.struct(
        *(F.lit(label).alias(code) for code, label in codes.INSTITUTION_TYPES.items())
    )
    document = institutions.build_summary_document(counts).withColumn(
        "type_labels", labels
    )
    write_json_lines(document, summary_path(output_dir))
    return counts


def institution_density(
    spark: SparkSession,
    data_dir: str,
    cell_degrees: float = institutions.DENSITY_CELL_DEGREES,
) -> DataFrame:
    """Count institutions per grid cell and type, for a density map."""
    return institutions.build_density_grid(
        read_table(spark, data_dir, INSTITUTION_SITES), cell_degrees
    )


def institution_clusters(
    spark: SparkSession,
    data_dir: str,
    radius_degrees: float = institutions.CLUSTER_DEGREES,
) -> DataFrame:
    """Cluster nearby institutions for the point map."""
    sites = read_table(spark, data_dir, INSTITUTION_SITES)
    return institutions.cluster_sites(sites, radius_degrees)


def institution_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate institution coordinates against the declared state, flagging swaps and sign flips."""
    index = states.state_index(read_table(spark, data_dir, BOUNDARIES))
    return institutions.verify_positions(
        read_table(spark, data_dir, INSTITUTION_SITES), index
    )


def institution_nearest_tile(
    spark: SparkSession,
    data_dir: str,
    radius_degrees: float = institutions.NEAREST_TILE_DEGREES,
) -> DataFrame:
    """Join each institution to the nearest fixed-network speed tile within ``radius_degrees``."""
    latest_tiles = releases.get_latest_tiles(
        read_table(spark, data_dir, SPEED_TILES), codes.FIXED
    )
    sites = read_table(spark, data_dir, INSTITUTION_SITES)
    return institutions.join_nearest_tile(sites, latest_tiles, radius_degrees)
