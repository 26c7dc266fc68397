"""Incremental exact medians of growing series, at a cost that scales with the batch size.

An exact median requires retaining every value, but most are rarely read. Following Munro and
Paterson (1980), each series stores a *band*: counts of the values nearest its median, plus two
outer buckets holding only the total counts below and above. New values are added to these counts,
which are then used to locate the median.

Each batch is also written to an append-only log. A full log scan is needed only when a median
drifts into an outer bucket. The same scan recenters every band that has used up half its margin,
which keeps full scans infrequent.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandledger import storage
from bandledger.operators import quantiles
from bandledger.operators.joins import repartition_by_row_count, lookup_join, union_all
from bandledger.sinks.files import is_complete
from bandledger.streaming.merging import KeyedTable
from bandledger.workspace import MaterializedTable, materialize_with_metrics

log = logging.getLogger(__name__)

# Minimum band width, in distinct values on each side of the median. A median drifts by about the
# square root of the value count, so long series use twice that square root.
BAND_VALUES = 64
# Update the stored bands once they lag the log by their own size, or by this many batches.
MAX_LAG_BATCHES = 32
# A full scan is cheaper than an incremental update for a log up to this many times the new data.
SHORT_HISTORY = 4
# Target number of value-count rows that each task sorts when computing bands.
TASK_TALLIES = 250_000

# See :func:`_compute_median_bands`.
_BAND_SCHEMA = """total long, median double, width long, margin long, low double, high double,
    band array<struct<value: double, times: long, side: int>>"""
_BAND_EXHAUSTED_CONDITION = "median IS NULL OR 2 * margin < width"


class RunningMedians:
    """Persistent state for the running medians of series identified by non-null ``keys``.

    A band's ``through`` column is the last batch it includes. Every band is up to date through at
    least batch ``_settled``.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: StructType):
        self._spark = spark
        self._keys = keys.names
        self._log = storage.join(folder, "values")
        self._tallies = (
            StructType(list(keys)).add("value", "double").add("times", "long")
        )
        schema = StructType.fromDDL(
            f"{keys.toDDL()}, {_BAND_SCHEMA}, through long, settled long"
        )
        self._bands = KeyedTable(
            spark, storage.join(folder, "bands"), schema, self._keys
        )
        self._settled = -1
        self._widths = 0
        self._counted = 0
        self._take_stock()

    def has_batch(self, number: int) -> bool:
        """Return whether a batch has been fully written to the log."""
        return is_complete(self._spark, self._batch_path(number))

    def add(self, number: int, batch_df: DataFrame) -> DataFrame:
        """Add a batch of keys and ``value``, and return the ``median`` of at least its series.

        Null values are not counted, but their series are still looked up. Batch numbers must be
        consecutive from 0. Replaying the latest batch is idempotent.
        """
        keys = self._keys
        pending_batch_ids = range(self._settled + 1, number + 1)
        if not self.has_batch(number):
            value_counts = (
                batch_df.filter("value IS NOT NULL").groupBy(*keys, "value").count()
            )
            value_counts.toDF(*self._tallies.names).write.parquet(
                self._batch_path(number), "overwrite"
            )
        unsaved_medians = (
            self._advance(pending_batch_ids) if pending_batch_ids else None
        )
        medians = self._bands.read().join(
            batch_df.select(*keys).distinct(), keys, "left_semi"
        )
        if unsaved_medians:
            medians = union_all(
                [unsaved_medians, medians.join(unsaved_medians, keys, "left_anti")]
            )
        return medians.select(*keys, "median")

    def _advance(self, pending_batch_ids: range) -> DataFrame | None:
        """Merge pending batches into the bands. Return their medians, or None if all are saved."""
        number = pending_batch_ids[-1]
        pending_counts = self._read(*map(self._batch_path, pending_batch_ids))
        num_pending_rows = pending_counts.count()
        if self._counted <= SHORT_HISTORY * num_pending_rows:
            max_rows = self._counted + num_pending_rows
            bands = _compute_median_bands(
                self._read(self._log), self._keys, max_rows, max_rows
            )
            return self._save(number, bands, None, settled=number)

        value_counts, num_band_rows = self._with_bands(pending_counts)
        bands = _compute_median_bands(
            value_counts, self._keys, num_pending_rows + num_band_rows, num_pending_rows
        )
        should_flush = (
            len(pending_batch_ids) >= MAX_LAG_BATCHES
            or num_pending_rows >= self._widths
        )
        materialized = materialize_with_metrics(
            bands if should_flush else bands.drop("band"), located=F.count("median")
        )
        updated = materialized.frame
        if materialized.measures["located"] < materialized.rows:
            recentered = self._centred_again(updated.filter(_BAND_EXHAUSTED_CONDITION))
            updated = union_all(
                [updated.filter(f"NOT ({_BAND_EXHAUSTED_CONDITION})"), recentered.frame]
            )
            if not should_flush:
                self._save(number, recentered.frame, recentered.rows, self._settled)
        return (
            self._save(number, updated, materialized.rows, settled=number)
            if should_flush
            else updated
        )

    def _batch_path(self, number: int) -> str:
        return storage.join(self._log, f"batch={number}")

    def _read(self, *paths: str) -> DataFrame:
        """Read logged value counts with ``batch`` and ``side`` = 0 (outer buckets use -1 or 1)."""
        reader = self._spark.read.schema(self._tallies).option("basePath", self._log)
        return reader.parquet(*paths).withColumn("side", F.lit(0))

    def _with_bands(self, pending_counts: DataFrame) -> tuple[DataFrame, int]:
        """Union the affected series' stored bands with the value counts they do not yet include.

        Also return the estimated number of rows contributed by those bands.
        """
        bands, keys = self._bands.read(), self._keys
        affected_bands = bands.join(
            pending_counts.select(*keys).distinct(), keys, "left_semi"
        )
        estimated_rows = F.expr("nvl(sum(least(2 * width, total)), 0)")
        bounds = materialize_with_metrics(
            affected_bands.select(*keys, "low", "high", "through", "width", "total"),
            held=estimated_rows,
        )
        stored_counts = lookup_join(bands, bounds, keys, "left_semi").select(
            *keys, F.inline("band")
        )
        new_counts = lookup_join(pending_counts, bounds, keys, "left").filter(
            "batch > coalesce(through, -1)"
        )
        return (
            _bucket_out_of_band_values(new_counts, keys).unionByName(stored_counts),
            bounds.measures["held"],
        )

    def _centred_again(self, bands: DataFrame) -> MaterializedTable:
        stale = materialize_with_metrics(
            bands.select(*self._keys, "total"), all=F.sum("total"), most=F.max("total")
        )
        log.info("Reading the whole log to centre %d series again", stale.rows)
        history = lookup_join(self._read(self._log), stale, self._keys, "left_semi")
        return materialize_with_metrics(
            _compute_median_bands(
                history, self._keys, stale.measures["all"], stale.measures["most"]
            )
        )

    def _save(
        self, number: int, bands: DataFrame, count: int | None, settled: int
    ) -> None:
        if number > self._bands.version:
            versioned_bands = bands.selectExpr(
                "*", f"{number}L AS through", f"{settled}L AS settled"
            )
            self._bands.upsert(number, versioned_bands, count)
            self._take_stock()

    def _take_stock(self) -> None:
        if self._bands.version >= 0:
            agg_exprs = (
                "nvl(max(settled), -1)",
                "nvl(sum(width), 0)",
                "nvl(sum(total), 0)",
            )
            totals = self._bands.read().selectExpr(*agg_exprs)
            self._settled, self._widths, self._counted = totals.first()


def _bucket_out_of_band_values(
    value_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign values outside the ``low`` and ``high`` bounds, where set, to the outer buckets."""
    return value_counts.selectExpr(
        *keys,
        "greatest(least(value, high), low) AS value",
        "times",
        "CASE WHEN value < low THEN -1 WHEN value > high THEN 1 ELSE side END AS side",
    )


def _merge_value_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return value_counts.groupBy(*keys, "side", "value").agg(
        F.sum("times").alias("times")
    )


def _compute_band_width(total: Column | str) -> Column:
    max_width = F.lit(quantiles.GROUP_ROWS // 4)
    return F.least(F.greatest(F.ceil(2 * F.sqrt(total)), F.lit(BAND_VALUES)), max_width)


def _narrow_large_series(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce series too large for one task to their bands, using histograms to find the bounds."""
    series_sizes = value_counts.groupBy(*keys).count()
    skewed_keys = materialize_with_metrics(
        series_sizes.filter(F.col("count") > quantiles.GROUP_ROWS).select(*keys)
    )
    if not skewed_keys.rows:
        return value_counts
    skewed_counts = materialize_with_metrics(
        lookup_join(value_counts, skewed_keys, keys, "left_semi")
    ).frame
    bound_ranks = {
        "low": lambda total: F.shiftright(total, 1) - _compute_band_width(total),
        "high": lambda total: F.shiftright(total, 1) + _compute_band_width(total) + 1,
    }
    bounds = quantiles.get_values_at_ranks(
        skewed_counts.withColumnRenamed("times", "weight"), keys, bound_ranks
    )
    bucketed = _merge_value_counts(
        _bucket_out_of_band_values(
            lookup_join(skewed_counts, materialize_with_metrics(bounds), keys, "left"),
            keys,
        ),
        keys,
    )
    return (
        lookup_join(value_counts, skewed_keys, keys, "left_anti")
        .select(*bucketed.columns)
        .union(bucketed)
    )


def _compute_median_bands(
    value_counts: DataFrame, keys: Sequence[str], count: int, max_series_rows: int
) -> DataFrame:
    """Compute each series' ``total``, its ``median`` and the ``band`` centered on that median.

    ``median`` is null if it falls in an outer bucket. ``low`` and ``high`` are the band's bounds,
    null if no values lie beyond them, and ``margin`` is the number of values from the median to the
    nearer bound. ``count`` is the estimated input row count, and ``max_series_rows`` is the maximum
    for a single series.
    """
    if max_series_rows > quantiles.GROUP_ROWS:
        value_counts = _narrow_large_series(value_counts, keys)
    value_counts = _merge_value_counts(
        repartition_by_row_count(value_counts, count, *keys, share=TASK_TALLIES), keys
    )

    series_window = Window.partitionBy(*keys)
    cumulative_window = series_window.orderBy("side", "value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = value_counts.withColumns(
        {
            "place": F.row_number().over(cumulative_window),
            "up_to": F.sum("times").over(cumulative_window),
            "total": F.sum("times").over(series_window),
        }
    )
    median_position = F.min(F.expr("if(2 * up_to >= total, place, NULL)")).over(
        series_window
    )
    with_offsets = ranked.withColumns(
        {
            "offset": F.col("place") - median_position,
            "width": _compute_band_width("total"),
        }
    )
    bucketed = with_offsets.withColumn(
        "side", F.expr("if(abs(offset) > width, int(sign(offset)), side)")
    )

    def value_at_rank(rank: str) -> str:
        return f"max(value) FILTER (WHERE side = 0 AND up_to - times < {rank} AND {rank} <= up_to)"

    aggregated = bucketed.groupBy(*keys, "total", "width").agg(
        F.expr(
            f"({value_at_rank('(total + 1) div 2')} + {value_at_rank('total div 2 + 1')}) / 2 AS median"
        ),
        F.expr(
            "sort_array(collect_list(if(side = 0, struct(value, times, side), NULL))) AS near"
        ),
        F.expr("sum(times) FILTER (WHERE side < 0) AS below"),
        F.expr("sum(times) FILTER (WHERE side > 0) AS above"),
        F.expr("min(if(side = 0, width, abs(offset))) AS margin"),
    )
    bound_exprs = {"low": "if(below > 0, array_min(near).value, NULL)"}
    bound_exprs["high"] = "if(above > 0, array_max(near).value, NULL)"
    outer_buckets_expr = """array(struct(low AS value, below AS times, -1 AS side),
        struct(high AS value, above AS times, 1 AS side))"""
    band_expr = f"concat(near, filter({outer_buckets_expr}, bucket -> bucket.times > 0)) AS band"
    with_bounds = aggregated.withColumns(
        {name: F.expr(expr) for name, expr in bound_exprs.items()}
    )
    return with_bounds.selectExpr(
        *keys, "total", "median", "width", "margin", *bound_exprs, band_expr
    )
