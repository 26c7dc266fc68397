"""Jobs that track changes between semiannual filings."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import edition, storage
from bandledger.errors import JobError, MissingInputError
from bandledger.jobs.reporting import raise_or_log_failure
from bandledger.plans import filings
from bandledger.session import tasks_sized_for, unsorted_writes
from bandledger.sinks.files import write_parquet
from bandledger.sinks.outputs import OFFER_HISTORY
from bandledger.sinks.versioned import VersionedTable
from bandledger.sources.schemas import (
    AVAILABILITY,
    EARLIER_AVAILABILITY,
    FUNDED_LOCATIONS,
)
from bandledger.sources.tables import read_path, read_table
from bandledger.workspace import resolve_output_dir

log = logging.getLogger(__name__)

# History partition for open runs (validity intervals that include the latest filing). Closed runs
# are stored in the partition of the filing that closed them, which later merges never touch.
OPEN_RUNS_PARTITION = 0


def filing_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_period: str = edition.FILING_PERIODS[-2],
    new_period: str = edition.FILING_PERIODS[-1],
    current_period: str = edition.FILING_PERIODS[-1],
) -> DataFrame:
    """Diff two filings: offers added, withdrawn or changed, and broadband gained or lost.

    ``current_period`` is read from ``availability`` and other periods from the earlier filings.
    The output is not written if either period has no offers.
    """
    by_period = _read_filings(
        spark, data_dir, [old_period, new_period], current_period, "state_usps"
    )
    changes_df = filings.diff_offers(by_period[old_period], by_period[new_period])
    if error := _missing_filings_error(by_period):
        raise_or_log_failure(error, output_dir)
        return changes_df
    changes_df = write_parquet(
        changes_df, resolve_output_dir(spark, output_dir), "filing_changes"
    )
    grouped_changes = changes_df.filter("location_change <> 'none'").groupBy(
        "location_change"
    )
    counts = dict(grouped_changes.agg(F.count_distinct("location_id")).collect())
    gained = counts.get("gained", 0)
    lost = counts.get("lost", 0)
    log.info("%d locations gained broadband and %d lost it", gained, lost)
    return changes_df


def provider_filing_changes(
    spark: SparkSession,
    data_dir: str,
    old_period: str = edition.FILING_PERIODS[-2],
    new_period: str = edition.FILING_PERIODS[-1],
    current_period: str = edition.FILING_PERIODS[-1],
) -> DataFrame:
    """Count added, withdrawn and restated offers per provider to identify filings to challenge."""
    periods = [old_period, new_period]
    by_period = _require_filings(
        _read_filings(spark, data_dir, periods, current_period, "state_usps")
    )
    return filings.count_changes_by_provider(
        filings.diff_offers(by_period[old_period], by_period[new_period])
    )


def add_filing(
    spark: SparkSession,
    filing_path: str,
    period: str,
    output_dir: str,
    allow_empty: bool = False,
) -> DataFrame:
    """Merge a full filing snapshot for a period such as 2026-06 into the stored offer history.

    Earlier filings are not required, and reloading the latest period is a no-op. An empty filing
    would mark every offer as withdrawn, so it is rejected unless ``allow_empty`` is set.
    """
    history = _open_history(spark, output_dir)
    if _month_number(period) < history.version:
        raise JobError(f"The history already holds a filing later than {period}")
    filing_df = read_path(
        spark, filing_path, AVAILABILITY.only(*filings.OFFER_SPEED_KEYS)
    )
    if not allow_empty:
        _require_filings({period: filing_df})
    _merge_filing(history, filing_df, period)
    return history.read()


def offer_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Sequence[str] = edition.FILING_PERIODS,
    current_period: str = edition.FILING_PERIODS[-1],
) -> DataFrame:
    """Incrementally update the stored offer history from the filings in an input directory.

    New ``periods`` are merged one at a time, and published only if all of them have offers.
    """
    history = _open_history(spark, resolve_output_dir(spark, output_dir))
    new_periods = sorted(
        period for period in periods if _month_number(period) > history.version
    )
    new_filings = _read_filings(spark, data_dir, new_periods, current_period)
    if error := _missing_filings_error(new_filings):
        raise_or_log_failure(error, output_dir)
    for period, filing_df in new_filings.items():
        _merge_filing(history, filing_df, period)
    return history.read()


def coverage_by_filing(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = edition.FILING_PERIODS,
    current_period: str = edition.FILING_PERIODS[-1],
) -> DataFrame:
    """Count served, underserved and unserved locations per state and filing period."""
    by_period = _read_filings(spark, data_dir, periods, current_period, "state_usps")
    return filings.summarize_service_by_period(_require_filings(by_period))


def funded_buildout(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = edition.FILING_PERIODS,
    current_period: str = edition.FILING_PERIODS[-1],
) -> DataFrame:
    """Count locations that gained their funded technology between the first and last filing."""
    first, last = min(periods), max(periods)
    by_period = _require_filings(
        _read_filings(spark, data_dir, [first, last], current_period)
    )
    return filings.summarize_buildout(
        read_table(spark, data_dir, FUNDED_LOCATIONS), by_period[first], by_period[last]
    )


def _read_filings(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str],
    current_period: str,
    *extra_cols: str,
) -> dict[str, DataFrame]:
    columns = [*filings.OFFER_SPEED_KEYS, *extra_cols]

    def read_filing(period: str) -> DataFrame:
        if _month_number(period) == _month_number(current_period):
            return read_table(spark, data_dir, AVAILABILITY.only(*columns))
        earlier_df = read_table(
            spark, data_dir, EARLIER_AVAILABILITY.only("filing_period", *columns)
        )
        return earlier_df.filter(F.col("filing_period") == period)

    return {period: read_filing(period) for period in periods}


def _missing_filings_error(by_period: dict[str, DataFrame]) -> MissingInputError | None:
    missing = [period for period, filing_df in by_period.items() if filing_df.isEmpty()]
    return (
        MissingInputError(f"No offer is filed for {', '.join(missing)}")
        if missing
        else None
    )


def _require_filings(by_period: dict[str, DataFrame]) -> dict[str, DataFrame]:
    if error := _missing_filings_error(by_period):
        raise error
    return by_period


def _open_history(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open the offer history table. Its version is the latest filing period as YYYYMM."""
    return VersionedTable(
        spark, storage.join(output_dir, OFFER_HISTORY.name), OFFER_HISTORY.schema
    )


def _merge_filing(history: VersionedTable, filing_df: DataFrame, period: str) -> None:
    month = _month_number(period)
    if month == history.version:
        log.info("The history already holds the filing of %s", period)
        return
    spark = filing_df.sparkSession
    open_runs_df = history.read([OPEN_RUNS_PARTITION])
    runs_df = filings.extend_offer_history(open_runs_df, filing_df, period)
    partition = F.when(F.col("ended_by").isNull(), OPEN_RUNS_PARTITION).otherwise(month)
    with tasks_sized_for(
        spark, open_runs_df.count() + filing_df.count()
    ), unsorted_writes(spark):
        history.append(month, runs_df, partition, superseding=[OPEN_RUNS_PARTITION])


def _month_number(period: str) -> int:
    if not re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", period):
        raise JobError(f"Expected a filing period like 2025-06, got {period!r}")
    return int(period.replace("-", ""))
