"""Incrementally refresh the published speed layers from a directory of tile releases."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import storage
from bandledger.errors import MissingInputError
from bandledger.functions.periods import Quarter, quarter_index
from bandledger.jobs.site import write_feeds
from bandledger.jobs.speeds import current_releases, build_state_index
from bandledger.operators.joins import union_all
from bandledger.plans import releases, site, speeds
from bandledger.plans.releases import RELEASE_KEYS, FINGERPRINT_COLS
from bandledger.sinks.files import csv_path, is_complete, read_published, write_csv
from bandledger.sinks.outputs import MEASURED_SPEEDS, SPEED_HISTORY
from bandledger.sinks.versioned import VersionedTable
from bandledger.sources.files import list_files
from bandledger.sources.schemas import SPEED_TILES, TEXT, Table
from bandledger.sources.tables import read_path, find_table_paths
from bandledger.workspace import create_empty_df, materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Summaries of all ingested releases. A release with no tiles in any state has a null-state row.
JOURNAL = Table(
    "speed_history.journal",
    MEASURED_SPEEDS.columns | dict.fromkeys(FINGERPRINT_COLS, TEXT),
)


def tile_release_corrections(
    spark: SparkSession,
    tiles_dir: str,
    data_dir: str,
    output_dir: str,
    verify: bool = False,
) -> DataFrame:
    """Aggregate new and replaced tile releases, and republish the speed history.

    A release is reread if its file names, sizes or timestamps changed, and reaggregated if its rows
    differ. Set ``verify`` to read every release. Quarters whose tiles were deleted are retained.
    Boundaries are read from ``data_dir``. Returns the history, with ``row_change`` marking each row
    as ``new``, ``revised`` or ``same`` for this run.
    """
    before_df, after_df = _update_journal(
        spark, tiles_dir, data_dir, output_dir, F.lit(True), verify
    )
    write_csv(
        _build_speed_history(after_df),
        output_dir,
        SPEED_HISTORY,
        speeds.STATE_QUARTER_KEYS,
    )
    return speeds.with_change_type(
        _build_speed_history(after_df), _build_speed_history(before_df)
    )


def quarterly_site_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    tiles_dir: str | None = None,
) -> DataFrame:
    """Add new tile releases to the stored history, and republish the snapshot and speed feeds.

    Only quarters that ended before ``as_of`` are included. Each release is aggregated once, and
    again if it is replaced; its tiles may then be deleted. Boundaries are read from ``data_dir``,
    as are tiles unless ``tiles_dir`` is set. Returns the snapshot rows with their trend, which ends
    at the latest quarter for each network.
    """
    tiles_path = tiles_dir or find_table_paths(spark, data_dir, SPEED_TILES)[0]
    current_quarter = Quarter.of(as_of)
    is_past_quarter = (
        quarter_index() < current_quarter.year * 4 + current_quarter.quarter
    )
    journal_df = _update_journal(
        spark, tiles_path, data_dir, output_dir, is_past_quarter, verify=False
    )[1].filter(is_past_quarter)
    write_csv(
        _build_speed_history(journal_df),
        output_dir,
        SPEED_HISTORY,
        speeds.STATE_QUARTER_KEYS,
    )

    history_df = journal_df.filter("state_usps IS NOT NULL")
    latest_releases = current_releases(journal_df, releases.current_quarters(as_of))
    snapshot = materialize_with_metrics(
        history_df.filter(releases.in_releases(latest_releases))
    )
    trend_df = materialize(speeds.build_snapshot_trend(snapshot.frame, history_df))
    if not snapshot.rows:
        log.error(
            "No current tile lies in any state, so the snapshot and feeds stay as they are"
        )
        return trend_df
    write_csv(snapshot.frame, output_dir, MEASURED_SPEEDS, speeds.SERIES_KEYS)
    feeds = [
        site.speed_feed(snapshot.frame),
        site.trend_feed(trend_df.filter("in_trend_feed")),
    ]
    write_feeds(feeds, output_dir)
    return trend_df


def _build_speed_history(journal_df: DataFrame) -> DataFrame:
    quarterly_df = journal_df.filter("state_usps IS NOT NULL").select(
        *MEASURED_SPEEDS.columns
    )
    return speeds.with_quarterly_change(quarterly_df)


def _update_journal(
    spark: SparkSession,
    tiles_path: str,
    data_dir: str,
    output_dir: str,
    release_filter: Column,
    verify: bool,
) -> tuple[DataFrame, DataFrame]:
    """Upsert releases matching ``release_filter`` and return the ``JOURNAL`` before and after.

    The journal is committed before the published history is overwritten, so an interrupted run
    cannot lose quarters whose source tiles were deleted.
    """
    journal = VersionedTable(
        spark, storage.join(output_dir, JOURNAL.name), JOURNAL.schema
    )
    existing_df = union_all([create_empty_df(spark, JOURNAL.schema), journal.read()])
    if is_complete(spark, csv_path(output_dir, SPEED_HISTORY)):
        published_df = read_published(spark, output_dir, SPEED_HISTORY)
        backfill_df = published_df.select(*MEASURED_SPEEDS.columns).join(
            existing_df, RELEASE_KEYS, "left_anti"
        )
        existing_df = materialize(union_all([existing_df, backfill_df]))

    if not storage.exists(spark, tiles_path):
        raise MissingInputError(f"There is no {tiles_path}")
    try:
        tiles_df = read_path(spark, tiles_path, SPEED_TILES).filter(release_filter)
    except MissingInputError:
        if not journal.parts:
            raise
        log.info("No tiles are left in %s", tiles_path)
        return existing_df, existing_df
    fingerprints_df = releases.compare_releases(
        tiles_df, list_files(spark, tiles_path), existing_df, verify
    )
    new_releases, replaced_releases = (
        releases.collect_releases(fingerprints_df.filter(flag_col))
        for flag_col in ("is_new", "is_replaced")
    )
    for change_type, matching_releases in (
        ("New", new_releases),
        ("Replaced", replaced_releases),
    ):
        log.info(
            "%s releases: %s",
            change_type,
            ", ".join(map(str, matching_releases)) or "none",
        )

    summaries_df = existing_df.drop(*FINGERPRINT_COLS)
    if changed_releases := [*new_releases, *replaced_releases]:
        changed_tiles_df = tiles_df.filter(releases.in_releases(changed_releases))
        located_df = speeds.locate_tiles(
            changed_tiles_df, build_state_index(spark, data_dir)
        )
        updates_df = speeds.summarize_quarters(located_df)
        updates_df = releases.create_releases_df(spark, changed_releases).join(
            updates_df, RELEASE_KEYS, "left"
        )
        summaries_df = summaries_df.filter(
            ~releases.in_releases(changed_releases)
        ).unionByName(updates_df)
    journal.put(
        journal.version + 1,
        summaries_df.join(fingerprints_df, RELEASE_KEYS).select(*JOURNAL.columns),
    )
    return existing_df, journal.read()
