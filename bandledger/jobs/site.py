"""Jobs that build the public site's state boundaries, state map and data feeds."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import codes, storage
from bandledger.jobs.layers import LayerLoader
from bandledger.plans import site, states
from bandledger.session import run_concurrently
from bandledger.sinks.files import (
    write_feature_collection,
    write_features,
    write_json_lines,
)
from bandledger.sinks.outputs import STATE_MAP
from bandledger.sources.geojson import GEOMETRY_COLS, read_boundaries, read_features
from bandledger.sources.schemas import BOUNDARIES
from bandledger.sources.tables import read_table
from bandledger.workspace import resolve_output_dir

log = logging.getLogger(__name__)

FEEDS = ("cost", "speed", "trend", "income")


def map_path(output_dir: str) -> str:
    """Return the output path of the state map."""
    return storage.join(output_dir, f"{STATE_MAP.name}.geojsonl")


def feed_path(output_dir: str, feed_name: str) -> str:
    """Return the output path of one of the ``FEEDS``."""
    return storage.join(output_dir, "site_feeds", f"{feed_name}.jsonl")


def boundary_catalog(
    spark: SparkSession,
    geojson_path: str,
    allow: Sequence[str] | None = None,
    deny: Sequence[str] | None = None,
) -> DataFrame:
    """Load state boundaries from GeoJSON and list each polygon with its size and bounding box.

    Territories are excluded if neither an ``allow`` nor a ``deny`` list of state codes is given.
    """
    if allow is None and deny is None:
        deny = codes.TERRITORIES
    return states.build_polygon_catalog(
        read_boundaries(spark, geojson_path, allow, deny or ())
    )


def simplify_boundaries(
    spark: SparkSession, data_dir: str, tolerance: float = states.WEB_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify boundaries for web display while keeping each geometry valid."""
    return states.simplify_rings(read_table(spark, data_dir, BOUNDARIES), tolerance)


def state_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Publish simplified state boundaries with cost and subsidy metrics, one feature per line."""
    path = map_path(resolve_output_dir(spark, output_dir))
    write_features(
        _build_map_features(spark, data_dir, stored_dir), path, ["state_usps"]
    )
    return read_features(spark, path, STATE_MAP).drop(*GEOMETRY_COLS)


def state_map_collection(
    spark: SparkSession,
    data_dir: str,
    file_path: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Publish the state map as a single GeoJSON FeatureCollection and read it back."""
    path = file_path or storage.join(
        resolve_output_dir(spark, None), f"{STATE_MAP.name}.geojson"
    )
    size_bytes = write_feature_collection(
        _build_map_features(spark, data_dir, stored_dir), path, "state_usps"
    )
    features_df = read_features(spark, path, STATE_MAP)
    states_with_data, total_states = features_df.agg(
        F.count_if("has_data"), F.count("*")
    ).first()
    log.info(
        "Wrote %d bytes to %s; %d of %d states have data",
        size_bytes,
        path,
        states_with_data,
        total_states,
    )
    return features_df.selectExpr(
        *STATE_MAP.columns,
        "geometry_type",
        "size(polygons) AS polygon_count",
        "size(flatten(polygons)) AS ring_count",
        "coordinates_json",
    )


def _build_map_features(
    spark: SparkSession, data_dir: str, stored_dir: str | None
) -> DataFrame:
    layers = LayerLoader(spark, data_dir, stored_dir)
    boundaries_df = states.exclude_territories(read_table(spark, data_dir, BOUNDARIES))
    build_web_outlines = partial(states.web_outlines, boundaries_df)
    return site.with_map_properties(
        *layers.together(build_web_outlines, layers.costs, layers.awards)
    )


def site_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
    trend_end: str | None = None,
) -> DataFrame:
    """Export the cost, speed, trend and income feeds, and return them unpivoted into one table."""
    layers = LayerLoader(spark, data_dir, stored_dir)
    load_trend = partial(layers.trend, trend_end)
    source_dfs = layers.together(layers.costs, layers.speeds, load_trend, layers.income)
    feed_builders = (site.cost_feed, site.speed_feed, site.trend_feed, site.income_feed)
    feeds = [build_feed(df) for build_feed, df in zip(feed_builders, source_dfs)]
    write_feeds(feeds, resolve_output_dir(spark, output_dir))
    return site.unpivot_feeds(feeds)


def write_feeds(feeds: Sequence[site.Feed], output_dir: str) -> None:
    """Write the given feeds concurrently, overwriting their published versions."""

    def write_feed(feed: site.Feed) -> None:
        write_json_lines(feed.records, feed_path(output_dir, feed.name), feed.order)

    run_concurrently(
        feeds[0].records.sparkSession, [partial(write_feed, feed) for feed in feeds]
    )
