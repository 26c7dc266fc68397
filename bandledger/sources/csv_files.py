"""Read CSV files with varying headers and multiline fields.

Spark matches columns by position across the files of a scan, silently swapping reordered columns,
and it cannot split a file across tasks if fields may contain line breaks. This reader matches
columns by name in each file and splits every file into byte ranges.

A task cannot know whether its range starts inside a quoted field. Following Ge et al. (SIGMOD
2019), it parses speculatively and reports how the range changes the quote state. A prefix scan over
the reports resolves the actual states, and only mispredicted ranges are reparsed. The typed rows
are materialized, so the input is parsed once no matter how often a job uses the table.

Records end with CR, LF or CRLF. Blank lines are skipped, and empty fields are null.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from bandledger import storage
from bandledger.errors import MalformedRecordError, MissingInputError, SchemaError
from bandledger.operators.checks import require_columns
from bandledger.operators.joins import lookup_join
from bandledger.sources import csv_records
from bandledger.sources.csv_fields import (
    ACCEPTED,
    cast_and_validate,
    read_header,
    split_doubtful,
    split_fields,
    text_schema,
)
from bandledger.sources.csv_records import (
    RecordSplitter,
    iter_line_chunks,
    find_line_start,
)
from bandledger.sources.files import repartition_by_size, list_files, get_bytes_per_task
from bandledger.sources.schemas import TEXT, Table
from bandledger.storage import open_in_task
from bandledger.workspace import (
    MaterializedTable,
    create_empty_df,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

CSV_PATTERN = "*.[cC][sS][vV]"
# Spark partitions a listing as if whole files were read. Coalesce by this factor to read headers.
PARTS_PER_HEADER_TASK = 32

# ``_line`` is a row's index in its ``_range``. Each range adds one report row with a null ``_line``.
_RANGE_METADATA_TYPES = {
    "_range": "int",
    "_line": "long",
    "_report": "struct<entered: boolean, exited: boolean, settled: boolean, finished: boolean>",
}
_FILE_SCHEMA = "_file string, uri string, length long, names array<string>, body long"

# Parses a block into rows, like :func:`split_fields`.
_SplitFn = Callable[..., pa.RecordBatch]


def read_csv(
    spark: SparkSession,
    roots: str | Sequence[str],
    table: Table,
    required: bool = True,
    pattern: str = CSV_PATTERN,
) -> DataFrame:
    """Read CSV files, or all files matching ``pattern`` under the given folders, as one DataFrame.

    A column missing from a file gets the table's default; empty cells in other files stay null.
    Fails on any other missing column, on a malformed record, or if the table is ``required`` and no
    CSV files are found. If no file has the table's ``row_number`` column, rows are numbered by path
    and line.
    """
    if not (files := find_files(spark, roots, table, required, pattern)):
        return create_empty_df(spark, table.schema)
    ranges = _plan_byte_ranges(files, table)
    parsed_df, max_malformed, _ = _parse_all_ranges(ranges, table, split_fields)
    if max_malformed:
        malformed_df = lookup_join(
            parsed_df.where(F.col("_verdict") != ACCEPTED), ranges, ["_range"]
        )
        _raise_if_malformed(malformed_df)
    if table.row_number in table.columns and not files.measures["numbered"]:
        parsed_df = _with_row_numbers(parsed_df, table.row_number)
    return parsed_df.select(*table.columns)


def validate_csv(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read like :func:`read_csv`, but add a ``verdict`` to each record instead of failing.

    The verdict is the first match among ``unclosed_quote``, ``too_few_fields`` or
    ``too_many_fields``, ``bad_<column>`` for the leftmost column that fails to cast, and
    ``accepted``. Each row has its ``file`` relative to the root, and invalid rows also have the raw
    ``record``.

    A first pass finds and materializes the invalid records. Accepted records are not materialized
    and are reparsed on every action, so write them to their destination once.
    """
    depth = storage.qualified_path(spark, root).rstrip("/").count("/")
    relative_path = (
        f"substring_index(_file, '/', least({depth} + 1 - size(split(_file, '/')), -1))"
    )
    columns = {**table.columns, "_name": TEXT}
    defaults = {**table.defaults, "_name": relative_path}
    extended_table = replace(table, columns=columns, defaults=defaults, row_number=None)
    ranges = _plan_byte_ranges(find_files(spark, root, extended_table), extended_table)
    suspect_df, _, states_df = _parse_all_ranges(ranges, extended_table, split_doubtful)
    parsed_df = _parse_ranges(
        states_df,
        ranges.measures["bytes"],
        extended_table,
        partial(split_fields, skipping=True),
    )
    accepted_df = parsed_df.where(f"_line IS NOT NULL AND _verdict = '{ACCEPTED}'")
    # A literal verdict lets Spark prune the file scan when filtering for invalid records.
    result_df = accepted_df.withColumn("_verdict", F.lit(ACCEPTED)).unionByName(
        suspect_df.where(F.col("_verdict") != ACCEPTED)
    )
    metadata_cols = ("_name AS file", "_verdict AS verdict", "_record AS record")
    return result_df.selectExpr(*table.columns, *metadata_cols)


def find_files(
    spark: SparkSession,
    roots: str | Sequence[str],
    table: Table,
    required: bool = True,
    pattern: str = CSV_PATTERN,
) -> MaterializedTable | None:
    """List the files that have a header and validate their columns, without reading data rows."""
    schema = to_arrow_schema(StructType.fromDDL(_FILE_SCHEMA))

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.to_pylist()
            for entry in entries:
                with open_in_task(entry["uri"]) as file:
                    entry["names"], entry["body"] = read_header(file, table)
            yield pa.RecordBatch.from_pylist(entries, schema)

    roots, files = [roots] if isinstance(roots, str) else roots, None
    if existing_roots := [root for root in roots if storage.exists(spark, root)]:
        listing_df = list_files(spark, existing_roots, pattern).selectExpr(
            "path AS _file", "uri", "length"
        )
        min_tasks = -(-listing_df.rdd.getNumPartitions() // PARTS_PER_HEADER_TASK)
        num_tasks = max(min_tasks, spark.sparkContext.defaultParallelism)
        files = materialize_with_metrics(
            listing_df.coalesce(num_tasks)
            .mapInArrow(read_headers, _FILE_SCHEMA)
            .where("size(names) > 0"),
            bytes=F.sum("length"),
            layouts=F.collect_set("names"),
            numbered=F.bool_or(F.array_contains("names", table.row_number or "")),
        )
    if not files or not files.rows:
        if required:
            raise MissingInputError(
                f"No CSV file for {table.name} at {', '.join(roots)}"
            )
        return None
    optional_cols = [
        *table.defaults,
        *([] if files.measures["numbered"] else [table.row_number]),
    ]
    require_headers(files, table, optional_cols)
    return files


def require_headers(
    files: MaterializedTable, table: Table, optional_cols: Sequence[str] = ()
) -> None:
    """Raise an error naming the file if a header in ``layouts`` is missing a required column."""
    for names in files.measures["layouts"]:
        if not {*names, *optional_cols} >= table.columns.keys():
            path = (
                files.frame.where(F.col("names") == F.lit(names))
                .agg(F.min("_file"))
                .first()[0]
            )
            if table.by_position:
                raise SchemaError(
                    f"{path} must have the columns {', '.join(table.by_position)}"
                )
            require_columns([*names, *optional_cols], table.columns, path)


def _raise_if_malformed(malformed_df: DataFrame) -> None:
    """Raise if there are malformed rows, reporting the first one's ``_file`` and ``_verdict``."""
    sort_key = F.struct("_range", "_line")
    count, first = malformed_df.agg(
        F.count("*"), F.min_by(F.struct("_file", "_verdict"), sort_key)
    ).first()
    if count:
        raise MalformedRecordError(
            f"{count} malformed records, first {first[1]} in {first[0]}"
        )


def _plan_byte_ranges(files: MaterializedTable, table: Table) -> MaterializedTable:
    """Split files into sequentially numbered byte ranges, with defaults for missing columns."""
    range_size = get_bytes_per_task(files.frame.sparkSession, files.measures["bytes"])
    default_exprs = (
        f"if(array_contains(names, '{name}'), NULL, string({table.defaults.get(name, 'NULL')}))"
        f" AS {name}"
        for name in table.columns
    )
    ranges_df = (
        files.frame.selectExpr(
            "*", f"explode(sequence(body, length, {range_size})) AS start"
        )
        .selectExpr("*", f"least({range_size}, length - start) AS size")
        .selectExpr("*", f"struct({', '.join(default_exprs)}) AS defaults")
        .withColumn("_range", F.row_number().over(Window.orderBy("_file", "start")))
    )
    return materialize_with_metrics(
        ranges_df, bytes=F.sum("size"), guessed=F.count_if(F.expr("start > body"))
    )


def _parse_ranges(
    ranges_df: DataFrame, size: int, table: Table, split: _SplitFn
) -> DataFrame:
    """Parse ranges totaling ``size`` bytes into validated rows and per-range reports."""
    schema = text_schema(table, **_RANGE_METADATA_TYPES)
    reader = partial(
        _read_ranges, table=table, split=split, schema=to_arrow_schema(schema)
    )
    return cast_and_validate(
        repartition_by_size(ranges_df, size, "_range").mapInArrow(reader, schema),
        table,
        *_RANGE_METADATA_TYPES,
    )


def _parse_all_ranges(
    ranges: MaterializedTable, table: Table, split: _SplitFn
) -> tuple[DataFrame, int, DataFrame]:
    """Return the materialized rows of all ranges and an upper bound on the malformed row count.

    Also returns the ranges with ``inside`` set to whether each actually starts inside quotes.
    """

    def parse_and_materialize(ranges_df: DataFrame, size: int) -> MaterializedTable:
        df = _parse_ranges(ranges_df, size, table, split)
        return materialize_with_metrics(
            df, suspects=F.count_if(F.col("_verdict") != ACCEPTED)
        )

    states_df = ranges.frame.withColumn(
        "inside", F.expr("if(start = body, false, NULL)")
    )
    first_pass = parse_and_materialize(states_df, ranges.measures["bytes"])
    parsed_df = first_pass.frame
    max_malformed = first_pass.measures["suspects"]
    if ranges.measures["guessed"]:
        reports_df = parsed_df.where("_line IS NULL").select("_range", "_report.*")
        states_df = _resolve_quote_states(reports_df.join(ranges.frame, "_range"))
        retry_ranges = materialize_with_metrics(
            states_df.where("inside <> entered OR NOT finished"), bytes=F.sum("size")
        )
        if retry_ranges.rows:
            log.info("Reading %d of %d ranges again", retry_ranges.rows, ranges.rows)
            second_pass = parse_and_materialize(
                retry_ranges.frame, retry_ranges.measures["bytes"]
            )
            parsed_df = lookup_join(
                parsed_df, retry_ranges, ["_range"], "left_anti"
            ).unionByName(second_pass.frame)
            max_malformed += second_pass.measures["suspects"]
    return parsed_df.where("_line IS NOT NULL"), max_malformed, states_df


def _resolve_quote_states(reports_df: DataFrame) -> DataFrame:
    """Flag ranges that start ``inside`` quotes, using flip parity since the last known state."""
    window = (
        Window.partitionBy("uri")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flip = F.expr("int(exited <> (entered AND NOT settled))")
    flip_count = F.coalesce(F.sum(flip).over(window), F.lit(0))
    baseline_flips = F.coalesce(
        F.max(F.expr("if(settled, flips, NULL)")).over(window), F.lit(0)
    )
    return reports_df.withColumn("flips", flip_count).withColumn(
        "inside", (F.col("flips") - baseline_flips) % 2 == 1
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], table: Table, split: _SplitFn, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        report = {}
        row_count = 0
        range_id = pa.scalar(entry["_range"], pa.int32())
        for block in _iter_range_blocks(entry, report):
            rows = split(block, entry["names"], table, entry["defaults"])
            position_cols = [
                pa.repeat(range_id, len(rows)),
                np.arange(row_count, row_count + len(rows)),
            ]
            null_reports = pa.nulls(len(rows), schema.field("_report").type)
            yield pa.record_batch(
                [*rows.columns, *position_cols, null_reports], schema=schema
            )
            row_count += len(rows)
        yield pa.RecordBatch.from_pylist(
            [{"_range": entry["_range"], "_report": report}], schema
        )


def _iter_range_blocks(entry: dict, report: dict) -> Iterator[bytes]:
    """Yield blocks of records that start in the line-aligned range, and update ``report`` in place.

    A mispredicted quote state can make a record appear unterminated, so speculative parsing reads
    at most one block past the end of the range.
    """
    splitter = RecordSplitter(entry["inside"])
    finished = True
    with open_in_task(entry["uri"]) as file:
        start, end = (
            find_line_start(file, entry["start"] + offset)
            for offset in (0, entry["size"])
        )
        file.seek(start)
        yield from splitter.blocks(
            iter_line_chunks(file, csv_records.BLOCK_BYTES, end - start)
        )
        if splitter.open_record and end < entry["length"]:
            lookahead = (
                csv_records.BLOCK_BYTES if entry["inside"] is None else entry["length"]
            )
            record_complete = splitter.finish(
                iter_line_chunks(file, csv_records.GLANCE_BYTES, lookahead)
            )
            finished = record_complete or end + lookahead >= entry["length"]
    if splitter.open_record and finished:
        yield bytes(splitter.open_record)
    report.update(entered=splitter.entered, exited=splitter.inside)
    report.update(settled=splitter.settled, finished=finished)


def _with_row_numbers(rows: DataFrame, number: str) -> DataFrame:
    """Assign consecutive row numbers across all files, starting at 1."""
    window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    row_offset = F.sum("count").over(window) - F.col("count")
    offsets_df = (
        rows.groupBy("_range").count().select("_range", row_offset.alias("_shift"))
    )
    joined_df = lookup_join(rows, materialize_with_metrics(offsets_df), ["_range"])
    return joined_df.withColumn(number, F.expr("_shift + _line + 1"))
