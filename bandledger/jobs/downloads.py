"""Jobs that ingest raw downloads as is, with the publisher's file names and data quality issues."""

import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import storage
from bandledger.errors import JobError, MissingInputError
from bandledger.jobs import institutions, subsidy
from bandledger.operators.joins import union_all
from bandledger.session import run_concurrently
from bandledger.sinks.files import write_parquet
from bandledger.sources.csv_fields import ACCEPTED
from bandledger.sources.csv_files import read_csv, validate_csv
from bandledger.sources.schemas import (
    AVAILABILITY,
    FUNDED_LOCATIONS,
    INSTITUTIONS,
    PROJECTS,
    UNFUNDED_LOCATIONS,
)
from bandledger.sources.tables import find_matching_paths
from bandledger.workspace import resolve_output_dir

log = logging.getLogger(__name__)

# File name patterns in the subsidy agency's bulk download. A release is a date such as 20260827.
DOWNLOAD_FILES = {
    "projects": "PROJECT_{release}.csv",
    "funded_locations": "LOCATION_{release}.csv",
    "unfunded_locations": "NO_BEAD_{release}.csv",
    "institutions": "CAI_{release}.csv",
}

_DOWNLOAD_TABLES = (
    PROJECTS.only("project_id", "state_usps", "bead_support"),
    FUNDED_LOCATIONS.only("location_id", "project_id", "technology"),
    UNFUNDED_LOCATIONS,
    INSTITUTIONS.only("type_code", "state_usps", "latitude", "longitude"),
)


def policy_layer_from_download(
    spark: SparkSession,
    download_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the subsidy, exclusion and institution outputs from the agency's bulk download.

    Reads one ``release``, the latest by default, and ignores all other files. ``patterns``
    overrides file names per table, such as ``projects=PROJECT_*_final.csv``. Nothing is written
    unless all four tables can be read. Returns a summary of the outputs by layer, state and item.
    """
    if unknown := set(patterns or ()) - set(DOWNLOAD_FILES):
        raise JobError(
            f"A download has {', '.join(DOWNLOAD_FILES)}, but no {unknown.pop()}"
        )
    file_patterns = {**DOWNLOAD_FILES, **(patterns or {})}
    if any("{release}" in pattern for pattern in file_patterns.values()):
        release = release or _find_latest_release(spark, download_dir)
    paths = {
        table: find_matching_paths(spark, download_dir, pattern.format(release=release))
        for table, pattern in file_patterns.items()
    }
    readers = [
        partial(read_csv, spark, paths[t.name], t, pattern="*")
        for t in _DOWNLOAD_TABLES
    ]
    projects_df, funded_df, unfunded_df, institutions_df = run_concurrently(
        spark, readers
    )

    folder = resolve_output_dir(spark, output_dir)
    totals_df, exclusions_df, points_df, _ = run_concurrently(
        spark,
        [
            partial(subsidy.publish_subsidy, projects_df, funded_df, folder),
            partial(subsidy.publish_state_exclusions, unfunded_df, folder),
            partial(institutions.publish_points, institutions_df, folder),
            partial(subsidy.publish_national_exclusions, unfunded_df, folder),
        ],
    )
    layers = {
        "subsidy": totals_df.selectExpr(
            "state_usps",
            "technology_label item",
            "locations_funded locations",
            "bead_support_usd",
        ),
        "unfunded": exclusions_df.selectExpr(
            "state_usps",
            "string(reason) item",
            "location_count locations",
            "underserved_share",
        ),
        "institutions": points_df.groupBy(
            "state_usps", F.col("type_code").alias("item")
        ).agg(F.count("*").alias("locations")),
    }
    layer_dfs = (
        df.select(F.lit(name).alias("layer"), "*") for name, df in layers.items()
    )
    return union_all(layer_dfs).filter("state_usps IS NOT NULL")


def _find_latest_release(spark: SparkSession, folder: str) -> str:
    """Return the latest release found in any file name, so an incomplete release is detected."""
    regex = "|".join(
        pattern.format(release="([0-9]{8})") for pattern in DOWNLOAD_FILES.values()
    )
    matches = filter(
        None, (re.fullmatch(regex, name) for name in storage.list_names(spark, folder))
    )
    if not (
        release := max((match[match.lastindex] for match in matches), default=None)
    ):
        raise MissingInputError(f"No dated download in {folder}")
    log.info("Reading release %s", release)
    return release


def malformed_filing_records(
    spark: SparkSession, tree_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV filings, quarantine malformed records and count validation results per file.

    Valid records are typed and written to ``availability.parquet`` for downstream jobs. Malformed
    records go to ``malformed_records.parquet`` with their source file, raw text and rejection
    reason. Each record appears in exactly one output. Values are only checked for their type.
    """
    csv_table = AVAILABILITY.only(
        *(name for name in AVAILABILITY.columns if name != "source_file")
    )
    records_df = validate_csv(spark, tree_dir, csv_table).withColumnRenamed(
        "file", "source_file"
    )
    is_valid = F.col("verdict") == ACCEPTED
    folder = resolve_output_dir(spark, output_dir)
    tables = {
        AVAILABILITY.name: records_df.filter(is_valid).select(*AVAILABILITY.columns),
        "malformed_records": records_df.filter(~is_valid).select(
            "source_file", "record", "verdict"
        ),
    }
    writers = [partial(write_parquet, df, folder, name) for name, df in tables.items()]
    valid_df, malformed_df = run_concurrently(spark, writers)
    written_df = union_all(
        [valid_df.withColumn("verdict", F.lit(ACCEPTED)), malformed_df]
    )
    counts_df = written_df.groupBy("source_file", "verdict").agg(
        F.count("*").alias("records")
    )
    report_df = write_parquet(counts_df, folder, "record_verdicts")
    totals = (
        report_df.agg(F.sum(F.when(~is_valid, F.col("records"))), F.sum("records"))
        .fillna(0)
        .first()
    )
    log.info("%d of %d records are set aside", *totals)
    return report_df
