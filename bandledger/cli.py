"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from bandledger.errors import JobError
from bandledger.jobs.catalog import JOBS
from bandledger.session import build_session
from bandledger.sinks.files import write_parquet

log = logging.getLogger("bandledger")

HELP = {
    "data_dir": "folder of input tables",
    "output_dir": "folder to publish in",
    "stored_dir": "earlier output folder to take upstream tables from",
    "incoming_dir": "folder in which Parquet files arrive",
    "files_per_batch": "most files to take in one batch",
    "interval": "keep running and poll this often, such as '5 minutes'",
    "deliveries": "each state with the folder of its archives",
    "as_of": "day as YYYY-MM-DD",
    "quarter": "quarter such as 2026-Q3",
    "trend_end": "last quarter of the speed trend, such as 2026-Q3",
    "benchmark_brand": "low-orbit brand whose cheapest plan turns dollars into months of service",
    "sheet_pattern": "names of the verification sheets, such as 'verification-*.csv'",
    "project_pattern": "names of the project files, such as 'PROJECT_2026*.csv'",
    "location_pattern": "names of the funded location files",
    "release": "date in the names of the files to read, such as 20260827",
    "patterns": "other file names for some tables, such as projects='P_*.csv'",
    "current_period": "filing period of the table availability, such as 2025-12",
    "verify": "read every release, even if its files look unchanged",
    "series_pattern": "name of a state's series, with {state} for its code",
}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> int:
    """Run one job and return the exit code: 1 if it raises ``JobError`` or logs an error."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    preview_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    error_handler = _ErrorCountHandler(logging.ERROR)
    log.addHandler(error_handler)
    try:
        result_df = run_job(build_session(master), job, options)
    except JobError as error:
        log.error("%s: %s", job.__name__, error)
        return 1
    finally:
        log.removeHandler(error_handler)
    if preview_rows:
        result_df.show(preview_rows, truncate=120)
    return int(error_handler.count > 0)


def run_job(
    spark: SparkSession, job: Callable[..., DataFrame], options: dict
) -> DataFrame:
    """Run a job. If it has no ``output_dir`` parameter, optionally write its result as Parquet."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, **options)
    output_dir = options.pop("output_dir")
    result_df = job(spark, **options)
    return (
        write_parquet(result_df, output_dir, job.__name__) if output_dir else result_df
    )


def _build_parser(jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bandledger", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            command.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argparse_kwargs(parameter)
            )
        if all(parameter.name != "output_dir" for parameter in parameters):
            command.add_argument(
                "--output-dir", help="folder to store the result in, as Parquet"
            )
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        command.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` kwargs from a parameter's type annotation and default."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    kwargs_by_type = {
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat},
        Sequence: {"nargs": "+"},
        Mapping: {"nargs": "+", "action": _Pairs, "metavar": "KEY=VALUE"},
    }
    required = parameter.default is parameter.empty
    return {
        **kwargs_by_type.get(
            get_origin(param_type) or param_type, {"type": param_type}
        ),
        **({"required": True} if required else {"default": parameter.default}),
        "help": HELP.get(parameter.name),
    }


class _ErrorCountHandler(logging.Handler):
    """Count logged errors to detect jobs that skip publishing an output but still return rows."""

    count = 0

    def emit(self, record):
        self.count += 1


class _Pairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))
