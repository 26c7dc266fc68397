"""Parse blocks of complete CSV records into typed rows, each with a validation verdict.

Tasks split records into fields with Arrow and parse simple numbers directly. All other values are
passed on as raw text for Spark to cast. Malformed records never raise here; the calling reader
decides whether to fail or quarantine them.
"""

import csv
from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import reduce
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType
from pyspark.sql.pandas.types import to_arrow_type

from bandledger.sources.csv_records import (
    QuoteIndex,
    find_last_record_end,
    read_first_record,
)
from bandledger.sources.schemas import DOUBLE, INT, LONG, TEXT, Table

ACCEPTED = "accepted"
# Record-level errors. A value that fails to cast is reported as "bad_<column>" instead.
STRUCTURAL_ERRORS = ("too_few_fields", "too_many_fields", "unclosed_quote")
# Numbers that cannot overflow their type, and that Arrow and Spark parse identically.
_PLAIN_NUMBER_PATTERNS = {
    INT: r"^-?\d{1,9}$",
    LONG: r"^-?\d{1,18}$",
    DOUBLE: r"^-?\d{1,18}(\.\d{1,18})?$",
}


def read_header(file: BinaryIO, table: Table) -> tuple[list[str], int]:
    """Return the header mapped to the table's column names, and the offset where data starts."""
    record, body_offset = read_first_record(file)
    headers = next(csv.reader([record.decode(errors="replace")]), [])
    if not table.by_position:
        return table.standard_names(headers), body_offset
    width_matches = len(headers) == len(table.by_position)
    return (
        list(table.by_position) if width_matches else [""] * len(headers)
    ), body_offset


def text_schema(table: Table, **extra_cols: str) -> StructType:
    """Build the output schema of :func:`split_fields`, plus extra ``name=type`` columns."""
    metadata_cols = {"_fault": "string", "_record": "binary", "_places": "array<int>"}
    numeric_cols = {
        f"_read_{name}": table.columns[name].simpleString()
        for name in _numeric_columns(table)
    }
    columns = (
        dict.fromkeys(table.columns, "binary")
        | numeric_cols
        | metadata_cols
        | extra_cols
    )
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )


def split_fields(
    block: bytes,
    names: Sequence[str],
    table: Table,
    defaults: Mapping[str, str | None],
    explain: bool = False,
    skipping: bool = False,
) -> pa.RecordBatch:
    """Split each non-blank record into a row of raw values for the table's columns.

    ``names`` are the file's columns, and ``defaults`` fill in missing ones. A record with a
    ``_fault`` has null fields. With ``explain``, each potentially invalid row also gets its raw
    ``_record`` and the column positions in the file (``_places``). With ``skipping``, records with
    structural errors may be dropped, which is much faster than identifying them.
    """
    positions = {name: names.index(name) for name in names}
    col_indices = [positions[name] for name in table.columns if name in positions] or [
        0
    ]
    # Fast path: for well-formed input, Arrow can find the record boundaries itself.
    use_fast_path = (
        not explain and len(names) > 1 and not find_last_record_end(block)[1]
    )
    if (
        use_fast_path
        and (fields := _try_parse_records(block, len(names), col_indices, skipping))
        is not None
    ):
        errors = pa.nulls(len(fields), pa.string())
    else:
        records, fields, errors = _fields(block, len(names), col_indices)

    def repeat_value(value: object, dtype: pa.DataType) -> pa.Array:
        return pa.repeat(pa.scalar(value, dtype), len(errors))

    def get_raw_column(name: str) -> pa.Array:
        if name in positions:
            return fields[str(positions[name])].combine_chunks()
        return repeat_value(defaults.get(name), pa.binary())

    raw_cols = {name: get_raw_column(name) for name in table.columns}
    numeric_cols = {}
    for name in _numeric_columns(table):
        raw_cols[name], numeric_cols[f"_read_{name}"] = _read(
            raw_cols[name], table.columns[name]
        )
    metadata_cols = {
        "_fault": errors,
        "_record": pa.nulls(len(errors), pa.binary()),
        "_places": pa.nulls(len(errors), pa.list_(pa.int32())),
    }
    if explain:
        is_suspect = _needs_validation(raw_cols | metadata_cols, table)
        col_order = pa.array(
            [[positions.get(name, -1) for name in table.columns]], pa.list_(pa.int32())
        )
        metadata_cols["_record"] = records.take(
            pc.if_else(is_suspect, np.arange(len(errors)), None)
        )
        metadata_cols["_places"] = col_order.take(pc.if_else(is_suspect, 0, None))
    return pa.record_batch(raw_cols | numeric_cols | metadata_cols)


def split_doubtful(
    block: bytes, names: Sequence[str], table: Table, defaults: Mapping[str, str | None]
) -> pa.RecordBatch:
    """Return only the potentially invalid rows from :func:`split_fields`, with diagnostics."""
    batch = split_fields(block, names, table, defaults, explain=True)
    return batch.filter(_needs_validation(batch, table))


def all_rows_valid(batch: pa.RecordBatch, table: Table) -> bool:
    """Return whether every row in a :func:`split_fields` batch is guaranteed to pass validation."""
    return not _needs_validation(batch, table).true_count


def cast_and_validate(
    raw_df: DataFrame, table: Table, *passthrough_cols: str
) -> DataFrame:
    """Cast the output of :func:`split_fields`, adding ``_verdict`` and, if invalid, ``_record``.

    An empty field is null and valid for any type. If several values fail to cast, the verdict names
    the leftmost in the file when ``explain`` was set, and otherwise the first in the table schema.
    """
    casts = {name: _cast_field(name, dtype) for name, dtype in table.columns.items()}
    casts |= {
        name: F.coalesce(f"_read_{name}", casts[name])
        for name in _numeric_columns(table)
    }
    typed_cols = [expr.alias(f"_typed_{name}") for name, expr in casts.items()]
    cast_errors = [
        f"if({name} IS NOT NULL AND _typed_{name} IS NULL,"
        f" struct(coalesce(_places[{i}], {i}) AS place, 'bad_{name}' AS verdict), NULL)"
        for i, (name, dtype) in enumerate(table.columns.items())
        if dtype != TEXT
    ]
    first_cast_error = (
        f"least({', '.join(cast_errors)}, NULL).verdict" if cast_errors else "NULL"
    )
    verdict = F.expr(f"coalesce(_fault, {first_cast_error}, '{ACCEPTED}')")
    record = F.rtrim(_cast_field("_record", TEXT), F.lit("\r\n"))
    return (
        raw_df.select("*", *typed_cols)
        .withColumn("_verdict", verdict)
        .select(
            *(F.col(f"_typed_{name}").alias(name) for name in table.columns),
            "_verdict",
            F.when(F.col("_verdict") != ACCEPTED, record).alias("_record"),
            *passthrough_cols,
        )
    )


def _numeric_columns(table: Table) -> list[str]:
    return [
        name for name, dtype in table.columns.items() if dtype in (INT, LONG, DOUBLE)
    ]


def _needs_validation(
    batch: pa.RecordBatch | Mapping[str, pa.Array], table: Table
) -> pa.BooleanArray:
    """Return a mask of rows with a structural error or a value that Spark still has to cast."""
    cols_to_check = [
        "_fault",
        *(name for name, dtype in table.columns.items() if dtype != TEXT),
    ]
    return reduce(pc.or_, (batch[name].is_valid() for name in cols_to_check))


def _read(raw_values: pa.Array, dtype: DataType) -> tuple[pa.Array, pa.Array]:
    """Parse simple numbers with Arrow, returning the unparsed values and the parsed numbers."""
    data = raw_values.buffers()[2]
    # Arrow would parse "0x1F" as a number.
    if not data or b"x" not in data.to_pybytes().lower():
        with suppress(pa.ArrowInvalid):
            return pa.nulls(len(raw_values), raw_values.type), raw_values.cast(
                to_arrow_type(dtype)
            )
    encoded = raw_values.dictionary_encode()
    is_plain_number = pc.match_substring_regex(
        encoded.dictionary, _PLAIN_NUMBER_PATTERNS[dtype]
    )
    unparsed = pc.if_else(is_plain_number, None, encoded.dictionary)
    parsed = pc.if_else(is_plain_number, encoded.dictionary, None).cast(
        to_arrow_type(dtype)
    )
    return unparsed.take(encoded.indices), parsed.take(encoded.indices)


def _cast_field(name: str, dtype: DataType) -> Column:
    text = F.col(name).cast("string")
    if dtype == TEXT:
        return F.make_valid_utf8(text)
    if dtype == DOUBLE:
        # Java would parse "100d" and "100f" as numbers.
        text = F.when(~text.rlike("[0-9.][dDfF]"), text)
    if isinstance(dtype, TimestampType):
        return F.from_csv(text, "time timestamp", {"timeZone": "UTC", "sep": "\1"})[
            "time"
        ]
    return text.try_cast(dtype)


def _fields(
    block: bytes, width: int, col_indices: list[int]
) -> tuple[pa.Array, pa.Table, pa.Array]:
    """Return a block's raw records, their fields at ``col_indices``, and any structural errors."""
    quote_index = QuoteIndex(block)
    offsets = np.concatenate([[0], quote_index.record_ends(), [len(block)]]).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block)]
    lines = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    non_blank = pc.match_substring_regex(lines, r"[^ \t\r\n]").to_numpy(
        zero_copy_only=False
    )
    records = lines.filter(non_blank)
    has_unclosed_quote = quote_index.ends_inside()
    if (
        not has_unclosed_quote
        and (fields := _try_parse_records(_concat_records(records), width, col_indices))
        is not None
    ):
        return records, fields, pa.nulls(len(records), pa.string())

    field_counts = (
        np.diff(np.searchsorted(quote_index.commas(), offsets))[non_blank] + 1
    )
    error_codes = (field_counts > width).astype(np.int8)
    is_valid = field_counts == width
    if has_unclosed_quote:
        error_codes[-1], is_valid[-1] = 2, False
    row_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    fields = _try_parse_records(
        _concat_records(records.filter(is_valid)), width, col_indices
    ).take(row_indices)
    return (
        records,
        fields,
        pa.array(STRUCTURAL_ERRORS).take(pa.array(error_codes, mask=is_valid)),
    )


def _try_parse_records(
    records: bytes, width: int, col_indices: list[int], skipping: bool = False
) -> pa.Table | None:
    """Parse records with Arrow; return None if one has the wrong field count and is not skipped."""
    # Prepend a blank line, or Arrow would strip a byte order mark that is part of the first value.
    data = b"\n" + records
    names = list(map(str, range(width)))
    read_options = arrow_csv.ReadOptions(
        use_threads=False, block_size=len(data) + 1, column_names=names
    )
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(names, pa.binary()),
        include_columns=list(map(str, col_indices)),
        null_values=[""],
        strings_can_be_null=True,
    )
    # Arrow can only pass a record to a Python handler if it is valid UTF-8.
    handler = (lambda record: "skip") if skipping and _is_utf8(records) else None
    parse_options = arrow_csv.ParseOptions(
        newlines_in_values=True, invalid_row_handler=handler
    )
    try:
        return arrow_csv.read_csv(
            pa.BufferReader(data), read_options, parse_options, convert_options
        )
    except pa.ArrowInvalid:
        return None


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def _concat_records(records: pa.BinaryArray) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(records)], records), b"")[
        0
    ].as_py()
