"""Stream CSV files from ZIP archives in Spark tasks, without extracting them to disk.

Most members are distributed across tasks by size and read whole. A member larger than one core's
share of the input is first split into *spans*: a fast indexing pass records the stream's access
points (see :mod:`deflate`) and the partial record preceding each one. The spans are then
decompressed and parsed in parallel, without shuffling any CSV data.

A large member that uses another compression method, or has no access points, is decompressed by a
single dedicated task, which distributes blocks of complete records to parser tasks on all cores.
"""

import io
import struct
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import count, takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from bandledger import storage
from bandledger.errors import MissingInputError
from bandledger.sources import csv_records
from bandledger.sources.csv_fields import (
    ACCEPTED,
    all_rows_valid,
    cast_and_validate,
    read_header,
    split_fields,
    text_schema,
)
from bandledger.sources.csv_files import require_headers
from bandledger.sources.csv_records import RecordSplitter, iter_line_chunks
from bandledger.sources.deflate import READ_BYTES, AccessPoint, Inflater
from bandledger.sources.files import repartition_by_size, get_bytes_per_task
from bandledger.sources.schemas import Table
from bandledger.storage import open_in_task
from bandledger.workspace import MaterializedTable, materialize_with_metrics

# Number of compressed bytes to decompress at a time from a BZIP2 or LZMA member.
READ_CHUNK_BYTES = 4 << 10

_MEMBER_SCHEMA = (
    "key string, uri string, member string, size long, names array<string>, body long"
)
# A span's access point, end position, carried-over partial record, last-span flag and index.
_SPAN_SCHEMA = """struct<offset: long, window: binary, crc: long, end: long, end_crc: long, lead: binary,
    last: boolean, number: int>"""
_BLOCK_SCHEMA = pa.schema(
    {
        "_member": pa.int32(),
        "_file": pa.string(),
        "key": pa.string(),
        "names": pa.list_(pa.string()),
        "number": pa.int32(),
        "block": pa.binary(),
    }
)


def read_zipped_csv(
    spark: SparkSession, folders: Mapping[str, str], table: Table, key: str
) -> DataFrame:
    """Read the ``.csv`` members of every archive in the given folders into one DataFrame.

    ``folders`` maps each value of the ``key`` column to its input folder; that value overrides any
    found in the files. Fails if a folder has no archive, a member is missing a column, or a record
    is malformed.
    """
    source_table = table.only(*(name for name in table.columns if name != key))
    members = _find_members(spark, folders, source_table)
    keyed_table = table.only(*source_table.columns, key)
    total_bytes = members.measures["bytes"] or 0
    task_bytes = get_bytes_per_task(spark, total_bytes)
    split_threshold = max(
        total_bytes // spark.sparkContext.defaultParallelism, task_bytes
    )
    # Cap the block size: decompressing and parsing a block takes many times its size in memory.
    block_size = min(csv_records.BLOCK_BYTES, task_bytes) // 4 + 1

    def parse_blocks(blocks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        for entry in blocks:
            names = ["" if name == key else name for name in entry["names"]]
            batch = split_fields(
                entry["block"], names, keyed_table, {key: entry["key"]}
            )
            file_name = pa.scalar(
                None if all_rows_valid(batch, keyed_table) else entry["_file"],
                pa.string(),
            )
            yield batch.append_column("_file", pa.repeat(file_name, len(batch)))

    schema = text_schema(keyed_table, _file="string")

    def read_splits(splits_df: DataFrame) -> DataFrame:
        return splits_df.mapInArrow(
            lambda batches: parse_blocks(_inflate(batches, block_size)), schema
        )

    raw_df = read_splits(
        repartition_by_size(
            members.frame.where(F.col("size") <= split_threshold),
            total_bytes,
            "_member",
        )
    )
    if (members.measures["largest"] or 0) > split_threshold:
        spans = _split_members(
            members.frame.where(F.col("size") > split_threshold),
            task_bytes // 2 + 1,
            block_size,
        )
        partition_id = F.expr(f"span.number * {spans.measures['members']} + _member")
        # Access points are unevenly spaced, and a slightly oversized span is not worth a shuffle.
        fits_in_task = F.col("size") <= 2 * split_threshold
        raw_df = read_splits(
            spans.frame.where(fits_in_task).repartitionById(spans.rows, partition_id)
        ).union(raw_df)
        if spans.measures["largest"] > 2 * split_threshold:
            blocks_df = _distribute_blocks(
                spans.frame.where(~fits_in_task),
                block_size,
                -(-total_bytes // task_bytes),
            )
            raw_df = blocks_df.mapInArrow(
                lambda batches: parse_blocks(_entries(batches)), schema
            ).union(raw_df)
    is_valid = f"_file IS NULL OR _verdict = '{ACCEPTED}'"
    error_expr = "raise_error('A malformed record: ' || _verdict || ' in ' || _file)"
    valid_df = cast_and_validate(raw_df, keyed_table, "_file").where(
        f"if({is_valid}, true, {error_expr})"
    )
    return valid_df.select(*keyed_table.columns)


def _find_members(
    spark: SparkSession, folders: Mapping[str, str], table: Table
) -> MaterializedTable:
    """List the CSV members, numbered by descending size, and validate their headers."""
    archives = []
    for key_value, folder in folders.items():
        uris = [
            uri
            for uri in storage.list_uris(spark, folder)
            if uri.lower().endswith(".zip")
        ]
        if not uris:
            raise MissingInputError(f"No ZIP archive for {key_value} in {folder}")
        archives += [{"key": key_value, "uri": uri} for uri in uris]
    if not archives:
        raise MissingInputError(f"No archive folder was given for {table.name}")

    members = materialize_with_metrics(
        spark.createDataFrame(pa.Table.from_pylist(archives))
        .mapInArrow(partial(_list_members, table=table), _MEMBER_SCHEMA)
        .selectExpr(
            "*",
            "uri || '/' || member AS _file",
            f"CAST(NULL AS {_SPAN_SCHEMA}) AS span",
        )
        .withColumn(
            "_member",
            F.row_number().over(Window.orderBy(F.desc("size"), "_file", "key")),
        ),
        bytes=F.sum("size"),
        largest=F.max("size"),
        layouts=F.collect_set("names"),
    )
    require_headers(members, table)
    return members


def _list_members(
    batches: Iterator[pa.RecordBatch], table: Table
) -> Iterator[pa.RecordBatch]:
    for entry in _entries(batches):
        with open_in_task(entry["uri"]) as file, zipfile.ZipFile(file) as archive:
            for info in archive.infolist():
                name = info.filename
                if name.lower().endswith(".csv") and not name.startswith("__MACOSX/"):
                    with archive.open(info) as stream:
                        names, body_offset = read_header(stream, table)
                    member = {
                        "member": name,
                        "size": info.file_size,
                        "names": names,
                        "body": body_offset,
                    }
                    if names:
                        yield pa.RecordBatch.from_pylist([entry | member])


def _split_members(
    members: DataFrame, span_size: int, block_size: int
) -> MaterializedTable:
    """Split members into spans of about ``span_size`` bytes, using one task per member."""
    schema = to_arrow_schema(members.schema)

    def split_into_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _entries(batches):
            with open_in_task(entry["uri"]) as file, zipfile.ZipFile(file) as archive:
                info = archive.getinfo(entry["member"])
                for span in _iter_member_spans(
                    file, info, entry["body"], span_size, block_size
                ):
                    yield pa.RecordBatch.from_pylist([entry | span], schema)

    partitioned_df = members.repartitionById(
        members.sparkSession.sparkContext.defaultParallelism, "_member"
    )
    spans_df = partitioned_df.mapInArrow(split_into_spans, members.schema)
    return materialize_with_metrics(
        spans_df, largest=F.max("size"), members=F.max("_member")
    )


def _iter_member_spans(
    file: pa.NativeFile,
    info: zipfile.ZipInfo,
    body: int,
    span_size: int,
    block_size: int,
) -> Iterator[dict]:
    if info.compress_type != zipfile.ZIP_DEFLATED:
        yield {"span": None}
        return
    # The 30-byte local file header ends with the lengths of the name and extra field that follow.
    field_lengths = struct.unpack("<26xHH", file.read_at(30, info.header_offset))
    start = AccessPoint(info.header_offset + 30 + sum(field_lengths))
    partial_record = b""
    member_end = start.offset + info.compress_size
    inflater = Inflater(file, start, member_end, info.CRC)
    _skip(inflater, body)
    for span_number in count():
        inflater.pause_after(span_size)
        splitter = RecordSplitter()
        size = sum(
            map(
                len,
                splitter.blocks(
                    iter_line_chunks(inflater, block_size, lead=partial_record)
                ),
            )
        )
        stop = inflater.place
        end_fields = {
            "end": stop.offset,
            "end_crc": stop.crc,
            "last": stop.offset == member_end,
        }
        span = (
            start._asdict()
            | end_fields
            | {"lead": partial_record, "number": span_number}
        )
        yield {"size": size, "body": body, "span": span}
        if span["last"]:
            return
        start = stop
        partial_record = bytes(splitter.open_record)
        body = 0


def _distribute_blocks(
    members: DataFrame, block_size: int, num_parsers: int
) -> DataFrame:
    """Decompress each member in one task and distribute its blocks round-robin to parser tasks."""

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist([entry], _BLOCK_SCHEMA)
            for entry in _inflate(batches, block_size)
        )

    num_inflaters = members.sparkSession.sparkContext.defaultParallelism
    blocks_df = members.repartitionById(num_inflaters, "_member").mapInArrow(
        read_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    return blocks_df.repartitionById(num_parsers, F.expr("_member + number"))


def _inflate(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[dict]:
    """Yield records ending in each member or span, in numbered blocks of about ``block_size`` bytes."""
    for entry in _entries(batches):
        splitter = RecordSplitter()
        span = entry["span"] or {"lead": b"", "last": True}
        with _open_member(entry) as stream:
            _skip(stream, entry["body"])
            chunks = iter_line_chunks(stream, block_size, lead=span["lead"])
            for block_number, block in enumerate(splitter.blocks(chunks), 1):
                yield entry | {"number": block_number, "block": block}
        if splitter.open_record and span["last"]:
            yield entry | {"number": 0, "block": bytes(splitter.open_record)}


class _ChunkedReader:
    """Reads an archive member in small chunks to limit memory use.

    When asked for 1 MB of a BZIP2 or LZMA member, ``zipfile`` decompresses 1 MB of *compressed*
    input and buffers all the output, which is hundreds of times larger for repetitive filings.
    """

    def __init__(self, text: BinaryIO):
        self._text = text

    def read(self, size: int) -> bytes:
        """Read up to ``size`` bytes, returning empty bytes at EOF."""
        chunk_sizes = (
            min(READ_CHUNK_BYTES, size - offset)
            for offset in range(0, size, READ_CHUNK_BYTES)
        )
        return b"".join(takewhile(bool, map(self._text.read, chunk_sizes)))


@contextmanager
def _open_member(entry: dict) -> Iterator[BinaryIO | Inflater | _ChunkedReader]:
    with open_in_task(entry["uri"]) as file:
        if span := entry["span"]:
            access_point = AccessPoint(*(span[name] for name in AccessPoint._fields))
            yield Inflater(file, access_point, span["end"], span["end_crc"])
        else:
            with zipfile.ZipFile(io.BufferedReader(file, READ_BYTES)) as archive:
                info = archive.getinfo(entry["member"])
                has_bounded_reads = info.compress_type in (
                    zipfile.ZIP_STORED,
                    zipfile.ZIP_DEFLATED,
                )
                with archive.open(info) as stream:
                    yield stream if has_bounded_reads else _ChunkedReader(stream)


def _skip(text: BinaryIO | Inflater | _ChunkedReader, size: int) -> None:
    while size and (chunk := text.read(size)):
        size -= len(chunk)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
