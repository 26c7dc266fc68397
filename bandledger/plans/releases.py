"""Identify available, missing, changed and latest quarterly releases of speed-test tiles."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandledger import codes, edition
from bandledger.functions.periods import (
    Quarter,
    in_quarters,
    quarter_name,
    quarter_index,
    quarter_start,
)
from bandledger.workspace import materialize

RELEASE_KEYS = ["network_type", "data_year", "data_quarter"]
# Change-detection hashes of a release's file metadata (URI, size, modification time) and rows.
FINGERPRINT_COLS = ["file_stamp", "content_stamp"]


class Release(NamedTuple):
    """A tile release, identified by network and quarter."""

    network: str
    quarter: Quarter

    def __str__(self) -> str:
        return f"{self.network} {self.quarter}"


def current_quarters(as_of: date) -> list[Quarter]:
    """Return the trailing quarters whose releases are considered current on ``as_of``."""
    return Quarter.of(as_of).trailing(edition.CURRENT_QUARTERS)


def select_distinct_releases(df: DataFrame) -> DataFrame:
    """Select the distinct release keys in ``df``."""
    return df.select(*RELEASE_KEYS).distinct()


def create_releases_df(spark: SparkSession, releases: Iterable[Release]) -> DataFrame:
    """Create a DataFrame with one row per given release."""
    rows = [
        dict(zip(RELEASE_KEYS, (release.network, *release.quarter)))
        for release in releases
    ]
    schema = pa.schema(zip(RELEASE_KEYS, (pa.string(), pa.int32(), pa.int32())))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def collect_releases(df: DataFrame) -> list[Release]:
    """Collect the distinct releases in ``df``, sorted by network and then oldest first."""
    rows = select_distinct_releases(df).collect()
    return sorted(
        Release(network, Quarter(year, quarter)) for network, year, quarter in rows
    )


def find_missing_releases(expected: DataFrame, actual: DataFrame) -> list[Release]:
    """Return the releases in ``expected`` that are missing from ``actual``."""
    return collect_releases(
        select_distinct_releases(expected).join(
            select_distinct_releases(actual), RELEASE_KEYS, "left_anti"
        )
    )


def compare_releases(
    tiles: DataFrame,
    source_files: DataFrame,
    known_releases: DataFrame,
    verify_all: bool,
) -> DataFrame:
    """Detect new and replaced releases by comparing fingerprints.

    Returns ``FINGERPRINT_COLS``, ``is_new`` and ``is_replaced`` for each release in ``tiles`` or
    ``known_releases``. ``source_files`` lists the input files of ``tiles``. Unless ``verify_all``
    is set, only releases whose file metadata changed are fully scanned. The content fingerprint
    is independent of row order and file layout.
    """

    def normalize_uri(uri: Column) -> Column:
        return F.regexp_replace(uri, "^([^:]*):/+", "$1:/").alias("uri")

    def fingerprint(*cols: Column | str) -> Column:
        return F.sum(F.xxhash64(*cols).cast("decimal(38, 0)")).cast("string")

    release_files = tiles.select(
        *RELEASE_KEYS, normalize_uri(F.input_file_name())
    ).distinct()
    file_metadata = release_files.join(
        source_files.withColumn("uri", normalize_uri(F.col("uri"))), "uri", "left"
    )
    file_hashes = file_metadata.groupBy(*RELEASE_KEYS).agg(
        fingerprint("uri", "length", "modified").alias("files")
    )
    needs_scan = F.lit(verify_all) | ~F.col("files").eqNullSafe(F.col("file_stamp"))
    stored_hashes = known_releases.selectExpr(
        *RELEASE_KEYS, *FINGERPRINT_COLS, "true AS seen"
    ).distinct()
    all_releases = materialize(file_hashes.join(stored_hashes, RELEASE_KEYS, "full"))

    # xxhash64 skips nulls, so include a null indicator for each column.
    content_hash = fingerprint(
        *tiles.columns, *(F.isnull(name) for name in tiles.columns)
    ).alias("content")
    content_hashes = (
        tiles.filter(in_releases(collect_releases(all_releases.filter(needs_scan))))
        .groupBy(*RELEASE_KEYS)
        .agg(content_hash)
    )
    comparison = all_releases.join(content_hashes, RELEASE_KEYS, "left").selectExpr(
        *RELEASE_KEYS,
        "coalesce(files, file_stamp) AS file_stamp",
        "coalesce(content, content_stamp) AS content_stamp",
        "seen IS NULL AS is_new",
        "seen IS TRUE AND content IS NOT NULL AND NOT content <=> content_stamp AS is_replaced",
    )
    return materialize(comparison)


def get_latest_releases(tiles: DataFrame) -> list[Release]:
    """Return the latest release for each network in ``tiles``."""
    latest_rows = tiles.groupBy("network_type").agg(F.max(quarter_index())).collect()
    return sorted(
        Release(network, Quarter.numbered(index)) for network, index in latest_rows
    )


def in_releases(releases: Iterable[Release]) -> Column:
    """Build a filter matching the given releases, using literals to allow predicate pushdown."""
    predicates = (
        (F.col("network_type") == r.network) & in_quarters([r.quarter])
        for r in releases
    )
    return reduce(or_, predicates, F.lit(False))


def get_latest_tiles(tiles: DataFrame, network: str | None = None) -> DataFrame:
    """Return tiles from the latest release of ``network``, or of each network if omitted."""
    if network:
        tiles = tiles.filter(F.col("network_type") == network)
    return tiles.filter(in_releases(get_latest_releases(tiles)))


def build_release_calendar(tiles: DataFrame, as_of: date) -> DataFrame:
    """Return tile and test counts per network and current quarter, zero-filled where missing."""
    quarters = current_quarters(as_of)
    expected_releases = (
        Release(network, quarter) for network in codes.NETWORKS for quarter in quarters
    )
    calendar = create_releases_df(tiles.sparkSession, expected_releases)
    counts = (
        tiles.filter(in_quarters(quarters))
        .groupBy(*RELEASE_KEYS)
        .agg(F.count("*").alias("tiles"), F.sum("tests").alias("total_tests"))
    )
    latest_quarter = F.max(F.when(F.col("tiles") > 0, quarter_index()))
    return (
        calendar.join(counts, RELEASE_KEYS, "left")
        .fillna(0, ["tiles", "total_tests"])
        .select(
            *RELEASE_KEYS,
            quarter_name().alias("period_name"),
            quarter_start().alias("quarter_start"),
            F.add_months(quarter_start(), -3).alias("previous_quarter_start"),
            "tiles",
            "total_tests",
            latest_quarter.over(Window.partitionBy("network_type"))
            .eqNullSafe(quarter_index())
            .alias("is_latest"),
        )
    )
