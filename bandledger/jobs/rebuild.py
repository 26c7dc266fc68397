"""Rebuilding every published table from the raw inputs with one command.

A finished output carries a stamp of what it was built from: the names, sizes and times of its input
files, and the stamps of the outputs that it read. The stamp is written last and vanishes when the
output is replaced. A run therefore redoes exactly what is missing, half-written or out of date.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandledger import __version__, edition, storage
from bandledger.jobs import (
    institutions,
    market,
    quality,
    reliability,
    site,
    speeds,
    subsidy,
)
from bandledger.operators.joins import union_all
from bandledger.plans.quality import summarize_checks
from bandledger.session import job_pool, run_concurrently
from bandledger.sinks import outputs
from bandledger.sinks.files import csv_path, is_complete, write_csv
from bandledger.sources import schemas
from bandledger.sources.files import list_files
from bandledger.sources.tables import validate_columns, find_table_paths
from bandledger.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

FINGERPRINT_FILE = "_BUILT_FROM"

INPUTS = (
    schemas.AVAILABILITY.only("location_id", *schemas.FILED_OFFERS.columns),
    schemas.SPEED_TILES,
    schemas.BOUNDARIES,
    schemas.PRICE_PLANS,
    schemas.TOP_PROVIDERS,
    schemas.STATE_FIGURES,
    schemas.PROJECTS,
    schemas.FUNDED_LOCATIONS,
    schemas.UNFUNDED_LOCATIONS,
    schemas.INSTITUTION_SITES,
    schemas.SAMPLES,
)


@dataclass(frozen=True)
class Step:
    """One output: the job that writes it, what that job reads, and the folders that it fills.

    ``reads`` names input tables, earlier outputs and options of the run. The step also waits for
    the outputs in ``after``, but a change in those does not make it out of date.
    """

    name: str
    run: Callable[[], DataFrame]
    reads: Sequence[str]
    paths: Sequence[str]
    in_manifest: bool = True
    after: Sequence[str] = ()


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = edition.AS_OF,
    benchmark_brand: str = edition.BENCHMARK_BRAND,
    trend_end: str | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Rebuild every published table, resuming after a stop, and return their row counts.

    Outputs that do not depend on each other are built side by side. The integrity report and then
    the site feeds come last; failed checks are logged and do not stop the run. A state without a
    usable award withholds the awards and all that reads them, and fails the run once the rest is
    built, unless it is ``lenient``. Without ``trend_end``, the speed trend follows ``as_of``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    trend_end = trend_end or speeds.trend_end(as_of)
    options = {"as_of": as_of, "benchmark_brand": benchmark_brand, "lenient": lenient}
    tables = _table_steps(spark, data_dir, output_dir, options)
    closing = _final_steps(
        spark, data_dir, output_dir, tables, benchmark_brand, trend_end
    )
    steps = [*tables, *closing]

    inspections = [partial(_inspect_input, spark, data_dir, table) for table in INPUTS]
    stamps = dict(
        zip((table.name for table in INPUTS), run_concurrently(spark, inspections))
    )
    stamps |= {name: str(value) for name, value in options.items()} | {
        "trend_end": trend_end
    }
    for step in steps:
        stamps[step.name] = _digest(
            [__version__, *(stamps[name] for name in step.reads)]
        )

    records: dict[str, Future] = {}
    with job_pool(spark, len(steps)) as submit:
        for step in steps:
            waits_for = [
                records[name] for name in (*step.reads, *step.after) if name in records
            ]
            records[step.name] = submit(
                _ensure, spark, step, stamps[step.name], waits_for
            )

    finished = {name: record.result() for name, record in records.items()}
    manifest = [
        {"output_name": step.name, **finished[step.name]["counts"]} for step in tables
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(manifest), outputs.MANIFEST.schema
    )


def _table_steps(
    spark: SparkSession, data_dir: str, output_dir: str, options: dict
) -> list[Step]:
    """The published tables, each after those that it reads."""

    def step(job, reads: str, paths: Sequence[str] = (), **arguments) -> Step:
        arguments |= {name: options[name] for name in reads.split() if name in options}
        run = partial(job, spark, data_dir, output_dir, **arguments)
        paths = paths or [storage.join(output_dir, f"{job.__name__}.csv")]
        return Step(job.__name__, run, reads.split(), paths)

    stored = {"stored_dir": output_dir}
    points = [
        institutions.points_path(output_dir),
        institutions.summary_path(output_dir),
    ]
    return [
        step(market.coverage_summary, "availability"),
        step(
            market.cost_comparison,
            "coverage_summary price_plans top_providers",
            **stored,
        ),
        step(speeds.speed_history, "speed_tiles boundaries"),
        step(speeds.measured_speeds, "speed_history speed_tiles as_of", **stored),
        step(market.state_income, "state_figures"),
        step(subsidy.subsidy_by_technology, "projects funded_locations"),
        step(
            subsidy.provisional_awards,
            "subsidy_by_technology state_figures lenient",
            **stored,
        ),
        step(
            subsidy.award_comparison,
            "provisional_awards coverage_summary state_figures price_plans benchmark_brand",
            **stored,
        ),
        step(
            subsidy.subsidy_reconciliation,
            "subsidy_by_technology provisional_awards",
            **stored,
        ),
        step(subsidy.unfunded_by_state_reason, "unfunded_locations"),
        step(subsidy.unfunded_national, "unfunded_locations"),
        step(institutions.institution_points, "institutions", points),
        step(
            site.state_map,
            "cost_comparison award_comparison boundaries",
            [site.map_path(output_dir)],
            **stored,
        ),
        step(reliability.reliability_summary, "samples"),
    ]


def _final_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tables: list[Step],
    benchmark_brand: str,
    trend_end: str,
) -> list[Step]:
    checked = """coverage_summary cost_comparison measured_speeds award_comparison state_income
        availability boundaries price_plans top_providers state_figures projects funded_locations
        unfunded_locations"""
    report = Step(
        outputs.INTEGRITY_REPORT.name,
        partial(integrity_report, spark, data_dir, output_dir, benchmark_brand),
        checked.split(),
        [csv_path(output_dir, outputs.INTEGRITY_REPORT)],
        in_manifest=False,
    )
    feeds = Step(
        "site_feeds",
        partial(site.site_feeds, spark, data_dir, output_dir, output_dir, trend_end),
        [
            "cost_comparison",
            "measured_speeds",
            "speed_history",
            "state_income",
            "trend_end",
        ],
        [site.feed_path(output_dir, feed) for feed in site.FEEDS],
        in_manifest=False,
        after=[step.name for step in [*tables, report]],
    )
    return [report, feeds]


def integrity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    benchmark_brand: str = edition.BENCHMARK_BRAND,
) -> DataFrame:
    """Run all integrity checks on the inputs and the published tables, and store the report."""

    def run(suite: Callable[..., DataFrame], *arguments: str) -> DataFrame:
        rows = suite(spark, data_dir, *arguments)
        rows = materialize(
            summarize_checks(rows) if "subject" in rows.columns else rows
        )
        return rows.withColumn("suite", F.lit(suite.__name__))

    suites = [
        partial(run, quality.check_market_tables, output_dir),
        partial(run, quality.check_state_layers, output_dir),
        partial(run, quality.check_award_figures, output_dir, benchmark_brand),
        partial(run, quality.check_price_basis, output_dir),
        partial(run, quality.check_price_inputs),
        partial(run, quality.check_subsidy_keys),
    ]
    checks = union_all(run_concurrently(spark, suites))
    report = write_csv(
        checks, output_dir, outputs.INTEGRITY_REPORT, ["suite", "check_name"]
    )
    for row in report.filter("NOT passed").collect():
        log.warning(
            "Check %s failed on %d of %d",
            row.check_name,
            row.violations,
            row.rows_checked,
        )
    return report


def _inspect_input(spark: SparkSession, data_dir: str, table: schemas.Table) -> str:
    """Confirm an input's columns and return a stamp of its files."""
    validate_columns(spark, data_dir, table)
    files = union_all(
        list_files(spark, path) for path in find_table_paths(spark, data_dir, table)
    )
    return str(
        files.agg(F.expr("bit_xor(xxhash64(path, length, modified))")).first()[0]
    )


def _digest(parts: list[str]) -> str:
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


def _ensure(
    spark: SparkSession, step: Step, stamp: str, waits_for: list[Future]
) -> dict:
    """Build an output unless it is finished and current. Returns its stamp and counts."""
    for earlier in waits_for:
        earlier.result()
    stamp_path = storage.join(step.paths[0], FINGERPRINT_FILE)
    if storage.exists(spark, stamp_path) and all(
        is_complete(spark, path) for path in step.paths
    ):
        record = json.loads(storage.read_text(spark, stamp_path))
        if record["stamp"] == stamp:
            log.info("%s is up to date", step.name)
            return record

    log.info("Building %s", step.name)
    table = step.run()
    record = {
        "stamp": stamp,
        "counts": _count_rows_and_states(table) if step.in_manifest else None,
    }
    storage.create_text(spark, stamp_path, json.dumps(record))
    return record


def _count_rows_and_states(table: DataFrame) -> dict:
    states = (
        F.count_distinct("state_usps") if "state_usps" in table.columns else F.lit(None)
    )
    return (
        table.agg(F.count("*").alias("row_count"), states.alias("state_count"))
        .first()
        .asDict()
    )
