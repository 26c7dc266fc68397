"""Split large GeoJSON feature collections by byte range into blocks of complete features.

A collection is one JSON value, so Spark would read it as a single string in a single task. Instead,
each byte range is first summarized by its quote parity and its change in nesting depth, for a start
both outside and inside a string. A prefix scan over these summaries gives each range's actual
initial state. Each range then finds the commas between features independently, and emits the text
between them for Spark to parse.
"""

import json
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from bandledger.errors import MalformedRecordError
from bandledger.sources.files import repartition_by_size, get_bytes_per_task
from bandledger.storage import open_in_task
from bandledger.workspace import materialize_with_metrics

# Approximate size of a block of features parsed as one value.
BLOCK_BYTES = 1 << 20
# Maximum bytes before or after the features array for a file to count as a single collection.
FRAME_BYTES = 4 << 20

# Whitespace, the byte order mark, and the record separator of GeoJSON text sequences.
PADDING = " \t\r\n\ufeff\x1e"

_QUOTE, _COMMA = b'",'
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL = bytes(byte in b'[]{}",' for byte in range(256))

_COLLECTION_SCHEMA = "uri string, length long, body long"
_RANGE_SCHEMA = f"{_COLLECTION_SCHEMA}, start long, size long"
# In each array, element 0 assumes the range starts outside a string and element 1 inside one.
_REPORT_SCHEMA = (
    f"{_RANGE_SCHEMA}, flips boolean, change array<long>, lowest array<long>"
)
_BLOCK_SCHEMA = "uri string, json string, alone boolean"


def split_collections(
    spark: SparkSession, path: str
) -> tuple[DataFrame | None, list[str]]:
    """Split collections too large for one task, returning the blocks and their source file URIs.

    Each row's ``json`` holds comma-separated features. Smaller files, and files that are not
    exactly one collection, are left to the caller. A truncated collection raises an error.
    """
    scan_df = spark.read.load(path, "binaryFile")
    files_df = scan_df.selectExpr("_metadata.file_path AS uri", "length")
    total_bytes, max_bytes = files_df.selectExpr(
        "nvl(sum(length), 0)", "nvl(max(length), 0)"
    ).first()
    if max_bytes <= (size := get_bytes_per_task(spark, total_bytes)):
        return None, []
    collections_df = _flat_map_files(
        files_df.where(F.col("length") > size), _find_features, _COLLECTION_SCHEMA
    )
    collections = materialize_with_metrics(collections_df, bytes=F.sum("length"))
    if not collections.rows:
        return None, []

    def map_ranges(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        keyed_df = df.withColumn("_range", F.format_string("%s %d", "uri", "start"))
        partitioned_df = repartition_by_size(
            keyed_df, collections.measures["bytes"], "_range"
        )
        return _flat_map_files(partitioned_df, func, schema)

    starts_df = collections.frame.selectExpr(
        "*", f"explode(sequence(body, length, {size})) AS start"
    )
    ranges_df = starts_df.selectExpr("*", f"least({size}, length - start) AS size")
    blocks = materialize_with_metrics(
        map_ranges(
            _filter_feature_ranges(map_ranges(ranges_df, _report, _REPORT_SCHEMA)),
            _iter_range_blocks,
            _BLOCK_SCHEMA,
        ),
        alone=F.collect_set(F.expr("if(alone, uri, NULL)")),
        cut_off=F.min(F.expr("if(json IS NULL, uri, NULL)")),
    )
    if truncated_uri := blocks.measures["cut_off"]:
        raise MalformedRecordError(f"The features of {truncated_uri} never end")
    split_uris = list(blocks.measures["alone"])
    return blocks.frame.where(F.col("uri").isin(split_uris)).select("json"), split_uris


def _filter_feature_ranges(summaries_df: DataFrame) -> DataFrame:
    """Keep ranges starting in the features array, adding their initial ``inside`` and ``depth``."""
    preceding = (
        Window.partitionBy("uri")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def prefix_agg(agg_expr: str) -> Column:
        return F.coalesce(F.expr(agg_expr).over(preceding), F.lit(0))

    return (
        summaries_df.withColumn("inside", prefix_agg("count_if(flips)") % 2 == 1)
        .withColumn("depth", prefix_agg("sum(change[int(inside)])"))
        .withColumn("ended", prefix_agg("min(depth + lowest[int(inside)])") < 0)
        .where("NOT ended")
    )


def _flat_map_files(entries_df: DataFrame, func: Callable, ddl: str) -> DataFrame:
    """Open each entry's ``uri``, apply ``func``, and merge each yielded result with the entry."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_in_task(entry["uri"]) as file:
                for result in func(file, entry):
                    yield pa.RecordBatch.from_pylist([entry | result], schema)

    return entries_df.mapInArrow(process_batches, ddl)


class _StructuralIndex:
    """Index of brackets, commas and unescaped quotes in JSON that does not start mid-escape."""

    def __init__(self, chunk: bytes):
        masked = (
            chunk.replace(b"\\\\", b"..").replace(b'\\"', b"..")
            if b"\\" in chunk
            else chunk
        )
        self.places = np.flatnonzero(
            np.frombuffer(masked.translate(_IS_STRUCTURAL), bool)
        )
        self._marks = np.frombuffer(masked, np.uint8)[self.places]
        self._flipped = np.logical_xor.accumulate(self._marks == _QUOTE)
        self.flips = bool(self._flipped[-1:].any())

    def depths(self, inside: bool, depth: int) -> np.ndarray:
        """Return the nesting depth at the start and after each token, given the initial state."""
        return depth + np.append(
            0, np.cumsum(_DEPTH_DELTAS[self._marks] * (self._flipped == inside))
        )

    def separators(self, inside: bool, depths: np.ndarray) -> np.ndarray:
        """Return the offsets of commas outside strings at depth 0."""
        return self.places[
            (self._marks == _COMMA) & (self._flipped == inside) & (depths[1:] == 0)
        ]


def _read(file: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes, extending the read as needed to avoid ending on a backslash."""
    parts = [file.read(size)]
    while parts[-1].endswith(b"\\"):
        parts.append(file.read(1))
    return b"".join(parts)


def _iter_chunks(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """Yield a byte range in chunks, shifting boundaries to avoid splitting an escape sequence."""
    file.seek(start - 1)
    _read(file, 1)
    while file.tell() < end and (
        chunk := _read(file, min(BLOCK_BYTES, end - file.tell()))
    ):
        yield chunk


def _find_features(file: BinaryIO, entry: dict) -> Iterator[dict]:
    """Yield the offset where the features start, if the file's first JSON value has any."""
    header = file.read(FRAME_BYTES)
    index = _StructuralIndex(header)
    depths = index.depths(False, 0)
    for key_match in re.finditer(rb'[{,]\s*"features"\s*:\s*\[', header):
        prefix_depths = depths[1 : np.searchsorted(index.places, key_match.end()) + 1]
        if prefix_depths[-1] == 2 and prefix_depths.min() > 0:
            yield {"body": key_match.end()}
            return


def _report(file: BinaryIO, entry: dict) -> Iterator[dict]:
    quote_parity = False
    depth_delta = [0, 0]
    min_depth = [0, 0]
    for chunk in _iter_chunks(file, entry["start"], entry["start"] + entry["size"]):
        index = _StructuralIndex(chunk)
        for inside in (False, True):
            depths = index.depths(inside != quote_parity, depth_delta[inside])
            depth_delta[inside], min_depth[inside] = depths[-1], min(
                min_depth[inside], depths.min()
            )
        quote_parity ^= index.flips
    yield {"flips": quote_parity, "change": depth_delta, "lowest": min_depth}


def _iter_range_blocks(file: BinaryIO, entry: dict) -> Iterator[dict]:
    """Yield blocks of the features whose preceding comma falls in this range.

    The first range also includes the first feature. The array's last block sets ``alone`` to
    whether the collection is the file's only JSON value. A null ``json`` marks a truncated file.
    """
    inside = entry["inside"]
    depth = entry["depth"]
    end = entry["start"] + entry["size"]
    pending = [b""] if entry["start"] == entry["body"] else []
    for in_range, span in (
        (True, (entry["start"], end)),
        (False, (end, entry["length"])),
    ):
        for chunk in _iter_chunks(file, *span) if in_range or pending else ():
            index = _StructuralIndex(chunk)
            depths = index.depths(inside, depth)
            array_end = index.places[depths[1:] < 0].min(initial=len(chunk))
            commas = index.separators(inside, depths)
            commas, consumed = commas[commas < array_end], 0
            if len(commas) and not pending:
                pending = [b""]
                consumed = commas[0] + 1
                commas = commas[1:]
            if len(commas):
                split_offset = commas[-1 if in_range else 0]
                yield {"json": _text(*pending, chunk[consumed:split_offset])}
                if not in_range:
                    return
                pending, consumed = [b""], split_offset + 1
            if pending:
                pending.append(chunk[consumed:array_end])
            if array_end < len(chunk):
                if pending:
                    is_single_value = _is_single_json_value(
                        file, entry, file.tell() - len(chunk) + int(array_end)
                    )
                    yield {"json": _text(*pending), "alone": is_single_value}
                return
            inside, depth = inside != index.flips, depths[-1]
    if pending:
        yield {"json": None}


def _is_single_json_value(file: BinaryIO, entry: dict, array_end: int) -> bool:
    """Return whether the file is a single valid JSON value once its features are removed."""
    if entry["length"] - array_end > FRAME_BYTES:
        return False
    file.seek(0)
    header = file.read(entry["body"])
    file.seek(array_end)
    try:
        json.loads(_text(header, file.read()).strip(PADDING))
    except json.JSONDecodeError:
        return False
    return True


def _text(*parts: bytes) -> str:
    return b"".join(parts).decode(errors="replace")
