"""Measured-speed jobs: the quarterly snapshot, speed history and tile analyses."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bandledger import codes, edition
from bandledger.errors import MissingInputError, WithheldOutputError
from bandledger.functions.periods import Quarter, in_quarters
from bandledger.jobs.reporting import raise_or_log_failure
from bandledger.operators.containment import RegionIndex
from bandledger.plans import releases, speed_maps, speeds, states
from bandledger.plans.releases import RELEASE_KEYS, Release
from bandledger.sinks.files import (
    read_published,
    replace_partitions,
    write_csv,
    write_parquet,
)
from bandledger.sinks.outputs import MEASURED_SPEEDS, SPEED_HISTORY
from bandledger.sources.schemas import BOUNDARIES, SPEED_TILES
from bandledger.sources.tables import read_table
from bandledger.workspace import resolve_output_dir, materialize_with_metrics

log = logging.getLogger(__name__)


def build_state_index(spark: SparkSession, data_dir: str) -> RegionIndex:
    """Build the spatial index that assigns tiles to the 50 states and DC."""
    return states.state_index(
        states.exclude_territories(read_table(spark, data_dir, BOUNDARIES))
    )


def _located_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    tiles_df = read_table(spark, data_dir, SPEED_TILES)
    return speeds.locate_tiles(tiles_df, build_state_index(spark, data_dir))


def current_releases(df: DataFrame, quarters: list[Quarter]) -> list[Release]:
    """Return each network's latest release within ``quarters``, warning if a network has none."""
    latest_releases = releases.get_latest_releases(df.filter(in_quarters(quarters)))
    for network in sorted(
        set(codes.NETWORKS) - {release.network for release in latest_releases}
    ):
        log.warning("No %s tiles from %s to %s", network, quarters[0], quarters[-1])
    return latest_releases


def trend_end(as_of: date = edition.AS_OF) -> str:
    """Return the last quarter of the speed trend as of the given date."""
    return str(Quarter.of(as_of).shifted(-edition.TREND_LAG_QUARTERS))


def compute_snapshot(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None = None,
    as_of: date = edition.AS_OF,
    quarter: str | None = None,
) -> DataFrame:
    """Compute the :func:`measured_speeds` snapshot without publishing it."""
    candidate_quarters = (
        [Quarter.parse(quarter)] if quarter else releases.current_quarters(as_of)
    )
    tiles_df = read_table(spark, data_dir, SPEED_TILES)
    is_current = releases.in_releases(current_releases(tiles_df, candidate_quarters))
    if stored_dir:
        history_df = read_published(spark, stored_dir, SPEED_HISTORY)
        return history_df.filter(is_current).select(*MEASURED_SPEEDS.columns)
    located_df = speeds.locate_tiles(
        tiles_df.filter(is_current), build_state_index(spark, data_dir)
    )
    return speeds.summarize_quarters(located_df)


def measured_speeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
    as_of: date = edition.AS_OF,
    quarter: str | None = None,
) -> DataFrame:
    """Aggregate each network's latest tile release by state.

    Uses ``quarter`` if given (e.g. ``2026-Q3``), otherwise the latest release still current on
    ``as_of``. If no tile falls within a state, the stored snapshot is left unchanged.
    If ``stored_dir`` is set, the release's rows are read from the speed history stored there.
    """
    snapshot = materialize_with_metrics(
        compute_snapshot(spark, data_dir, stored_dir, as_of, quarter)
    )
    if not snapshot.rows:
        raise_or_log_failure(
            WithheldOutputError("No current tile lies in any state"), output_dir
        )
        return snapshot.frame
    target_dir = resolve_output_dir(spark, output_dir)
    return write_csv(snapshot.frame, target_dir, MEASURED_SPEEDS, speeds.SERIES_KEYS)


def speed_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
    quarters: Sequence[str] | None = None,
    networks: Sequence[str] = codes.NETWORKS,
) -> DataFrame:
    """Build the speed history per state and network, with quarter-over-quarter changes.

    Covers every release by default. If ``quarters`` is set, covers those quarters for ``networks``
    and fails if a release is missing. Releases in a stored snapshot are reused and need no tiles.
    """
    tiles_df = read_table(spark, data_dir, SPEED_TILES)
    snapshot_df = (
        read_published(spark, stored_dir, MEASURED_SPEEDS) if stored_dir else None
    )
    snapshot_releases = releases.get_latest_releases(snapshot_df) if stored_dir else []
    if quarters is not None:
        requested_releases = {
            Release(network, Quarter.parse(quarter))
            for network in networks
            for quarter in quarters
        }
        tiles_df = tiles_df.filter(releases.in_releases(sorted(requested_releases)))
        required_df = releases.create_releases_df(
            spark, requested_releases.difference(snapshot_releases)
        )
        if missing_releases := releases.find_missing_releases(required_df, tiles_df):
            raise MissingInputError(
                f"No tiles for {', '.join(map(str, missing_releases))}"
            )

    remaining_df = tiles_df.filter(~releases.in_releases(snapshot_releases))
    quarterly_df = speeds.summarize_quarters(
        speeds.locate_tiles(remaining_df, build_state_index(spark, data_dir))
    )
    history_df = speeds.with_quarterly_change(
        quarterly_df.unionByName(snapshot_df) if stored_dir else quarterly_df
    )
    return write_csv(
        history_df,
        resolve_output_dir(spark, output_dir),
        SPEED_HISTORY,
        speeds.STATE_QUARTER_KEYS,
    )


def speed_trend(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None = None,
    last_quarter: str | None = None,
) -> DataFrame:
    """Pivot three quarters of median download speed into columns, ranked by the latest change."""
    end_quarter = Quarter.parse(last_quarter or trend_end())
    if stored_dir:
        quarterly_df = read_published(spark, stored_dir, SPEED_HISTORY)
    else:
        located_df = _located_tiles(spark, data_dir).filter(
            in_quarters(end_quarter.trailing(3))
        )
        quarterly_df = speeds.summarize_quarters(located_df)
    return speeds.build_three_quarter_trend(quarterly_df, end_quarter)


def tile_slice_calendar(
    spark: SparkSession, data_dir: str, as_of: date = edition.AS_OF
) -> DataFrame:
    """Report which recent tile releases are present, which are missing and which is the latest."""
    return releases.build_release_calendar(
        read_table(spark, data_dir, SPEED_TILES), as_of
    )


def tile_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarter: str | None = None,
) -> DataFrame:
    """Tag each tile with its containing state or territory, optionally for a single ``quarter``.

    Output is partitioned by network, year and quarter. A run overwrites every partition of
    ``quarter`` if given, otherwise those of the input releases, even if a partition ends up empty.
    Other partitions are preserved.
    """
    tiles_df, partitions_df = _get_recompute_scope(spark, data_dir, quarter)
    state_index = states.state_index(read_table(spark, data_dir, BOUNDARIES))
    located_df = speeds.convert_speeds_to_mbps(
        speeds.locate_tiles(tiles_df, state_index)
    )
    target_dir = resolve_output_dir(spark, output_dir)
    return replace_partitions(
        located_df, target_dir, "tile_states", RELEASE_KEYS, partitions_df
    )


def _get_recompute_scope(
    spark: SparkSession, data_dir: str, quarter: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the tiles to process and the keys of the release partitions to overwrite."""
    tiles_df = read_table(spark, data_dir, SPEED_TILES)
    if not quarter:
        return tiles_df, releases.select_distinct_releases(tiles_df)
    target_quarter = Quarter.parse(quarter)
    quarter_key_df = releases.create_releases_df(
        spark, [Release("", target_quarter)]
    ).drop("network_type")
    return tiles_df.filter(in_quarters([target_quarter])), quarter_key_df


def weighted_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute download percentiles per state and quarter, weighted by each tile's test count."""
    return speeds.percentiles_by_test(_located_tiles(spark, data_dir))


def approx_speed_percentiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarter: str | None = None,
) -> DataFrame:
    """Estimate download percentiles per quarter and year from compact stored sketches.

    A run overwrites the sketches of ``quarter`` if given, otherwise those of the input releases.
    Other sketches remain in ``output_dir`` and are still included, so their tiles can be deleted.
    """
    tiles_df, partitions_df = _get_recompute_scope(spark, data_dir, quarter)
    sketches_df = speeds.sketch_quarters(
        speeds.locate_tiles(tiles_df, build_state_index(spark, data_dir))
    )
    target_dir = resolve_output_dir(spark, output_dir)
    stored_sketches_df = replace_partitions(
        sketches_df, target_dir, "speed_sketches", RELEASE_KEYS, partitions_df
    )
    estimates_df = speeds.estimate_percentiles(stored_sketches_df)
    return write_parquet(estimates_df, target_dir, "approx_speed_percentiles")


def same_tile_speed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quarterly speed change on paired tiles to control for shifts in test locations."""
    tiles_df = read_table(spark, data_dir, SPEED_TILES)
    return speeds.compute_same_tile_changes(
        tiles_df, build_state_index(spark, data_dir)
    )


def speed_map_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tiles to coarser map zoom levels, with separate fixed and mobile columns."""
    return speed_maps.build_zoom_pyramid(read_table(spark, data_dir, SPEED_TILES))


def slow_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas where the latest fixed-network speeds are below the broadband tier."""
    tiles_df = read_table(spark, data_dir, SPEED_TILES)
    return speed_maps.find_slow_areas(releases.get_latest_tiles(tiles_df, codes.FIXED))
