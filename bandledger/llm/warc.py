"""Read and write web archives as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory containing ``bundles/`` and ``index/``. The index is a Parquet table that
maps each record id to a bundle, a frame and an offset within that frame, so reading a record
decompresses only one frame, and any number of tasks can read the same bundle.

Bundles are content-addressed and published atomically, and the index defines what belongs to the
archive. A retried task can therefore at worst leave an orphaned file.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bandledger import storage
from bandledger.errors import JobError
from bandledger.llm.corpus import (
    join_one_to_one,
    checkpoint_with_metrics,
    numbered,
    checkpoint_table,
    text_or_empty,
)
from bandledger.llm.seekable import BundleReader, BundleWriter, CorruptBundleError
from bandledger.operators.joins import lookup_join

# Approximate size limits for a bundle. Each task buffers one bundle in memory.
BUNDLE_BYTES = 64 << 20
RECORDS_PER_BUNDLE = 100_000
# Number of consecutive frames of a bundle assigned to the same read task.
FRAMES_PER_READ = 32
COMPRESSION_LEVEL = 3

# Standard WARC profile for a revisit whose payload is identical to the referenced record's.
REVISIT_PROFILE_URI = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=timezone.utc)
UNKNOWN_URL = "about:blank"

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_DATE,
    revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
) -> DataFrame:
    """Write a new archive with one record per (page_id, url, html) row and return its index.

    The payload is the UTF-8 encoded html, or empty if html is null. Payloads of at least
    ``revisit_bytes`` are deduplicated: the row with the lowest page id (nulls last) is stored as a
    response, and the others as revisits of it. Duplicate rows and rows with null ids each get their
    own record. A null url becomes ``UNKNOWN_URL``, and invalid URI characters are percent-encoded.
    """
    index_path = storage.join(folder, "index")
    if storage.exists(pages.sparkSession, index_path):
        raise JobError(f"{folder} already holds an archive")
    payload = text_or_empty("html").cast("binary").alias("payload")
    rows = numbered(pages, "page_id").select(
        F.col("page_id").cast("long"), "url", payload
    )
    write_partition = partial(
        _write_bundles,
        folder=storage.qualified_uri(
            pages.sparkSession, storage.join(folder, "bundles")
        ),
        date=captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        frame_bytes=frame_bytes,
    )
    annotated = join_one_to_one(
        rows, checkpoint_with_metrics(_find_revisits(rows, revisit_bytes)), "left"
    )
    return checkpoint_table(
        annotated.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)),
        index_path,
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index. Filter it to select which records :func:`read_records` fetches."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        storage.join(folder, "index")
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records listed in ``index`` as ``RECORD_SCHEMA`` rows. Revisit payloads are null."""
    spark = index.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = index.repartition(
        num_partitions, "bundle", F.floor(F.col("frame") / FRAMES_PER_READ)
    )
    read_partition = partial(
        _read_bundles,
        folder=storage.qualified_uri(spark, storage.join(folder, "bundles")),
    )
    sorted_index = partitioned.sortWithinPartitions("bundle", "frame")
    return sorted_index.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *payload_columns: str) -> DataFrame:
    """Fill each revisit's payload columns from its original, adding that page as ``refers_to``."""
    records = checkpoint_table(records)
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    responses = records.where("record_type = 'response'")
    referenced_ids = checkpoint_with_metrics(
        revisits.selectExpr("refers_to_record AS record_id").distinct()
    )
    originals = join_one_to_one(
        responses, referenced_ids, "left_semi", "record_id"
    ).selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
    )
    resolved = lookup_join(
        revisits, checkpoint_with_metrics(originals), ["refers_to_record"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Map each row with a duplicate payload to the row number of its ``original``."""
    candidates = rows.where(F.octet_length("payload") >= min_bytes)
    digests = checkpoint_table(
        candidates.selectExpr("row", "page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    originals = digests.groupBy("digest").agg(
        F.expr("min(struct(page_id IS NULL, page_id, row)).row AS original"),
        F.count("*").alias("copies"),
    )
    duplicate_digests = checkpoint_with_metrics(
        originals.where("copies > 1").drop("copies")
    )
    duplicate_rows = lookup_join(digests, duplicate_digests, ["digest"])
    return duplicate_rows.where("row <> original").select("row", "original")


def _make_record_id(row: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{row}:{digest}').urn}>"


def _record(page: dict, date: str) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return (record id, record bytes)."""
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block = (http_header % len(payload)).encode() + (
        payload if original is None else b""
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["row"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or UNKNOWN_URL, safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if original is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE_URI,
            "WARC-Refers-To": _make_record_id(original, digest),
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return fields["WARC-Record-ID"], b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (
        header.encode(),
        block,
    )


def _parse_record(frame: bytes, offset: int) -> dict:
    """Parse the WARC record at ``offset`` in a decompressed frame."""
    block_start = frame.index(b"\r\n\r\n", offset) + 4
    version, *lines = frame[offset : block_start - 4].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptBundleError(f"No record starts at offset {offset}")
    fields = dict(line.split(": ", 1) for line in lines)
    payload_start = frame.index(b"\r\n\r\n", block_start) + 4
    payload = frame[payload_start : block_start + int(fields["Content-Length"])]
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, frame_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = _rows(batches)
    while True:
        writer = BundleWriter(frame_bytes, COMPRESSION_LEVEL)
        entries = []
        for page in pages:
            record_id, record = _record(page, date)
            entries.append((record_id, page["page_id"], *writer.add(record)))
            if writer.size >= BUNDLE_BYTES or len(entries) >= RECORDS_PER_BUNDLE:
                break
        if not entries:
            return
        names = [_publish_bundle(folder, writer.finish())] * len(entries)
        record_ids, page_ids, frames, offsets = map(list, zip(*entries))
        yield pa.record_batch(
            [record_ids, page_ids, names, frames, offsets], schema=INDEX_SCHEMA
        )


def _publish_bundle(folder: str, content: bytes) -> str:
    """Write a bundle to a temporary file, rename it to its content hash and return the name."""
    name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    fs, path = storage.resolve_task_file_system(folder)
    fs.create_dir(path)
    temp_path = storage.join(path, f".{uuid.uuid4().hex}.draft")
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, storage.join(path, name))
    return name


def _read_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for name, bundle_entries in groupby(_rows(batches), lambda entry: entry["bundle"]):
        with storage.open_in_task(storage.join(folder, name)) as file:
            reader = BundleReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, lambda entry: entry["frame"]
            ):
                frame, records = reader.frame(frame_index), []
                for entry in frame_entries:
                    records.append(_parse_record(frame, entry["offset"]))
                    if records[-1]["record_id"] != entry["record_id"]:
                        raise CorruptBundleError(
                            f"{name} does not hold {entry['record_id']}"
                        )
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
