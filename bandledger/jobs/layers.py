"""Load the per-state summaries used by reports, from published outputs or raw inputs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bandledger.jobs import market, speeds, subsidy
from bandledger.session import run_concurrently
from bandledger.sinks import outputs
from bandledger.sinks.files import read_published
from bandledger.sources.schemas import Table
from bandledger.workspace import materialize


@dataclass(frozen=True)
class LayerLoader:
    """Reads each summary from ``stored_dir`` if set, otherwise computes it from the raw inputs."""

    spark: SparkSession
    data_dir: str
    stored_dir: str | None = None

    def coverage(self) -> DataFrame:
        """Return the coverage summary."""
        return self._get(outputs.COVERAGE_SUMMARY, market.compute_coverage)

    def costs(self) -> DataFrame:
        """Return the cost comparison."""
        return self._get(outputs.COST_COMPARISON, market.compute_costs)

    def income(self) -> DataFrame:
        """Return the median household income per state."""
        return self._get(outputs.STATE_INCOME, market.compute_income)

    def speeds(self) -> DataFrame:
        """Return the snapshot of measured speeds."""
        return self._get(outputs.MEASURED_SPEEDS, speeds.compute_snapshot)

    def trend(self, last_quarter: str | None = None) -> DataFrame:
        """Return the three-quarter speed trend."""
        return speeds.speed_trend(
            self.spark, self.data_dir, self.stored_dir, last_quarter
        )

    def subsidy(self) -> DataFrame:
        """Return the subsidy per state and technology."""
        return self._get(outputs.SUBSIDY_BY_TECHNOLOGY, subsidy.compute_subsidy)

    def awards(self) -> DataFrame:
        """Return the award comparison."""
        return self._get(outputs.AWARD_COMPARISON, subsidy.compute_comparison)

    def together(self, *layers: Callable[[], DataFrame]) -> list[DataFrame]:
        """Load several layers, materializing computed ones concurrently to avoid recomputation."""
        if self.stored_dir:
            return [layer() for layer in layers]
        return run_concurrently(
            self.spark, [partial(_materialize_layer, layer) for layer in layers]
        )

    def _get(
        self, table: Table, compute_fn: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        if self.stored_dir:
            return read_published(self.spark, self.stored_dir, table)
        return compute_fn(self.spark, self.data_dir)


def _materialize_layer(layer: Callable[[], DataFrame]) -> DataFrame:
    return materialize(layer())
