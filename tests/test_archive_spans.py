"""Tests for reading large ZIP members in spans. All files, including corrupt ones, are synthetic."""

import random
import tracemalloc
import zipfile
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from bandledger.sources import archives, deflate
from bandledger.sources.archives import read_zipped_csv
from bandledger.sources.deflate import AccessPoint, Inflater
from bandledger.sources.schemas import INT, TEXT, Table
from tests.comparing import assert_rows_equal
from tests.test_csv_splitting import as_csv, generate_edge_case_notes

NOTES = Table("notes", {"n": INT, "note": TEXT, "state": TEXT})


@pytest.fixture
def eager(spark):
    """Return a session that splits even small inputs across all cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1000")
    return session


def read_remaining(inflater: Inflater, chunk_size: int) -> bytes:
    return b"".join(iter(lambda: inflater.read(chunk_size), b""))


def decompress_spans(
    compressed: bytes, crc: int, spacing: int, chunk_size: int
) -> list[bytes]:
    """Find access points in one pass, then decompress each span independently."""
    file = pa.BufferReader(compressed)
    access_points = [AccessPoint(0)]
    inflater = Inflater(file, access_points[0], len(compressed), crc)
    while access_points[-1].offset < len(compressed):
        inflater.pause_after(spacing)
        read_remaining(inflater, chunk_size)
        access_points.append(inflater.place)
    return [
        read_remaining(Inflater(file, start, end.offset, end.crc), chunk_size)
        for start, end in zip(access_points, access_points[1:])
    ]


@pytest.mark.parametrize("step", [700, 1 << 20])
@pytest.mark.parametrize(
    "level, strategy, divisible",
    [
        (0, zlib.Z_DEFAULT_STRATEGY, True),
        (1, zlib.Z_DEFAULT_STRATEGY, True),
        (9, zlib.Z_DEFAULT_STRATEGY, True),
        (6, zlib.Z_HUFFMAN_ONLY, True),
        (6, zlib.Z_FIXED, False),
    ],
)
def test_concatenated_spans_match_original_text(
    monkeypatch, level, strategy, divisible, step
):
    monkeypatch.setattr(deflate, "READ_BYTES", 9000)
    rng = random.Random(level)
    text = "".join(f"{n},{rng.random()},Acme\n" for n in range(20_000)).encode()
    compressor = zlib.compressobj(level, wbits=-15, memLevel=3, strategy=strategy)
    spans = decompress_spans(
        compressor.compress(text) + compressor.flush(), zlib.crc32(text), 40_000, step
    )
    assert b"".join(spans) == text
    assert len(spans) > 5 or not divisible


def test_nested_deflate_stream_yields_no_false_access_points():
    rng = random.Random(1)
    compressor = zlib.compressobj(wbits=-15, memLevel=1)
    inner_stream = (
        compressor.compress(rng.randbytes(200_000).hex().encode()) + compressor.flush()
    )
    assert (
        b"".join(
            decompress_spans(
                zlib.compress(inner_stream, 0, -15), zlib.crc32(inner_stream), 1, 5000
            )
        )
        == inner_stream
    )


def test_corrupt_or_truncated_stream_raises_error():
    text = random.Random(2).randbytes(50_000).hex().encode()
    compressed = zlib.compress(text, wbits=-15)
    with pytest.raises(zlib.error, match="CRC-32"):
        decompress_spans(compressed, zlib.crc32(text) ^ 1, 10_000, 5000)
    with pytest.raises(zlib.error, match="CRC-32"):
        decompress_spans(compressed[:-100], zlib.crc32(text), 10_000, 5000)
    with pytest.raises(zlib.error, match="ends before"):
        read_remaining(
            Inflater(
                pa.BufferReader(compressed[:-100]), AccessPoint(0), len(compressed), 0
            ),
            5000,
        )


def read_member(session, folder, text: str, method: int = zipfile.ZIP_DEFLATED):
    with zipfile.ZipFile(folder / "a.zip", "w", method, compresslevel=1) as archive:
        archive.writestr("small.csv", "note,n\nlast,-1")
        with archive.open("lärge.csv", "w", force_zip64=True) as member:
            member.write(text.encode("utf-8-sig"))
    return read_zipped_csv(session, {"TX": str(folder)}, NOTES, "state").drop("state")


def test_large_member_is_decompressed_on_all_cores(eager, tmp_path):
    rng = random.Random(3)
    notes = [
        f"{note}{rng.randbytes(400).hex()}{note}"
        for note in generate_edge_case_notes(30_000)
    ]
    df = read_member(eager, tmp_path, as_csv(notes).rstrip("\r\n"))
    assert_rows_equal(df, [*enumerate(notes), (-1, "last")])
    partition_ids_df = df.filter("n >= 0").selectExpr("spark_partition_id()").distinct()
    assert partition_ids_df.count() >= eager.sparkContext.defaultParallelism
    assert "block#" not in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_BZIP2])
def test_other_compression_methods_return_same_rows(eager, tmp_path, method):
    notes = generate_edge_case_notes(2000)
    df = read_member(eager, tmp_path, as_csv(notes), method)
    assert_rows_equal(df, [*enumerate(notes), (-1, "last")])


@pytest.mark.parametrize("method", [zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_highly_compressed_member_is_not_fully_loaded_into_memory(tmp_path, method):
    path = tmp_path / "a.zip"
    note = random.Random(4).randbytes(8).hex() + "x" * 400
    text = "".join(f"{n},{note}\n" for n in range(150_000)).encode()
    with zipfile.ZipFile(path, "w", method) as archive:
        archive.writestr("large.csv", b"n,note\n" + text)
    member = {"uri": str(path), "member": "large.csv", "body": 7, "span": None}
    members = [pa.RecordBatch.from_pylist([member])]
    crc = 0
    tracemalloc.start()
    try:
        for entry in archives._inflate(members, 1 << 20):
            crc = zlib.crc32(entry["block"], crc)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert crc == zlib.crc32(text)
    assert peak < len(text)


def test_parse_block_size_does_not_grow_with_task_size(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    split_fields = archives.split_fields
    session.conf.set("spark.sql.files.openCostInBytes", "128m")

    def split_with_size_limit(block: bytes, *args):
        if len(block) > 1_100_000:
            raise MemoryError(f"A block of {len(block)} bytes")
        return split_fields(block, *args)

    monkeypatch.setattr(archives, "split_fields", split_with_size_limit)
    notes = ["plain " * 200] * 5000
    assert_rows_equal(
        read_member(session, tmp_path, as_csv(notes)), [*enumerate(notes), (-1, "last")]
    )


def test_corrupt_large_member_fails_the_job(eager, tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED, compresslevel=0) as archive:
        archive.writestr("large.csv", as_csv(["plain"] * 5000 + ["final"]))
    path.write_bytes(path.read_bytes().replace(b"final", b"fatal"))
    with pytest.raises(PythonException, match="CRC-32"):
        read_zipped_csv(eager, {"TX": str(tmp_path)}, NOTES, "state").count()
