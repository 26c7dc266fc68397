"""Streaming jobs that update the coverage summary and speed history as input files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger import storage
from bandledger.functions.periods import quarter_index
from bandledger.operators.containment import RegionIndex
from bandledger.plans import coverage, speeds
from bandledger.plans.releases import RELEASE_KEYS
from bandledger.sinks.outputs import COVERAGE_SUMMARY, MEASURED_SPEEDS, SPEED_HISTORY
from bandledger.sinks.versioned import VersionedTable
from bandledger.streaming.merging import (
    create_empty_batch,
    require_non_null,
    run_foreach_batch,
)


def track_coverage(
    filings: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain the coverage summary of all filings received so far.

    The state is the offer count per product. It is small, additive across batches, and sufficient
    to compute exact medians and distinct brands.
    """
    spark = filings.sparkSession
    product_schema = coverage.count_products(create_empty_batch(filings)).schema
    products = VersionedTable(spark, storage.join(folder, "products"), product_schema)
    summary = VersionedTable(spark, folder, COVERAGE_SUMMARY.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > products.version:
            combined_counts = products.read().unionByName(
                coverage.count_products(batch_df)
            )
            total_offers = F.sum("offers").alias("offers")
            products.put(
                batch_id,
                combined_counts.groupBy(*coverage.PRODUCT_KEYS).agg(total_offers),
            )
        if batch_id > summary.version:
            summary.put(
                batch_id,
                coverage.summarize_products(
                    coverage.with_technology_label(products.read())
                ),
            )

    run_foreach_batch(filings, process_batch, folder, interval)
    return summary.read()


def track_speed_history(
    tiles: DataFrame, states: RegionIndex, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain the quarterly speed history of all tiles received so far.

    Each tile is matched to a state once, and its readings are partitioned by quarter. Only the
    quarters affected by a batch are reaggregated; quarter-over-quarter changes are then recomputed
    from the summary.
    """
    spark = tiles.sparkSession
    readings = VersionedTable(spark, storage.join(folder, "readings"))
    history = VersionedTable(spark, folder, SPEED_HISTORY.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > readings.version:
            new_readings = speeds.select_readings(speeds.locate_tiles(batch_df, states))
            readings.append(batch_id, new_readings, quarter_index())
        if batch_id > history.version:
            changed_quarters = readings.changed_parts
            recomputed = speeds.summarize_readings(readings.read(changed_quarters))
            unchanged = history.read().filter(
                ~quarter_index().isin(list(changed_quarters))
            )
            quarterly_summary = unchanged.select(*MEASURED_SPEEDS.columns).unionByName(
                recomputed
            )
            history.put(batch_id, speeds.with_quarterly_change(quarterly_summary))

    run_foreach_batch(
        require_non_null(tiles, *RELEASE_KEYS), process_batch, folder, interval
    )
    return history.read()
