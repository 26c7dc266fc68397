import io
import random
from pathlib import Path

import pytest
import zstandard

from bandledger.errors import JobError
from bandledger.llm import jobs, jobs_sql, warc
from bandledger.llm.seekable import BundleReader, BundleWriter, CorruptBundleError
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import table

# Synthetic test data, including a page body and a URL that attempt WARC header injection.
SITE = "https://example.org/"
FORGED = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
RANDOM_PAYLOADS = [random.Random(n).randbytes(400).hex() for n in range(40)]
PAGES = [
    *((n, f"{SITE}{n}", html) for n, html in enumerate(RANDOM_PAYLOADS)),
    *((n, SITE, "é" * 50) for n in (52, 50, 51, 50, None)),
    *((n, SITE, "x" * 99) for n in (60, 61)),
    (70, None, None),
    (71, f"{SITE}ü x\r\nWARC-Type: revisit", FORGED),
    (72, SITE, "long " * 500_000),
    (None, SITE, ""),
]


def make_pages_df(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


def test_pages_round_trip_through_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 3000)
    archive_dir = str(tmp_path / "an archive")
    warc.write_archive(make_pages_df(spark, PAGES), archive_dir, frame_bytes=3000)
    index_df = warc.read_index(spark, archive_dir)
    records_df = warc.resolve_revisits(
        warc.read_records(index_df, archive_dir), "payload"
    )

    revisits = dict.fromkeys((40, 42, 43, 44), ("revisit", 50))
    expected = [
        (page_id, (html or "").encode(), *revisits.get(i, ("response", None)))
        for i, (page_id, _, html) in enumerate(PAGES)
    ]
    assert_rows_equal(
        records_df.select("page_id", "payload", "record_type", "refers_to"), expected
    )
    assert index_df.select("record_id").distinct().count() == len(PAGES)
    assert not index_df.filter("frame > 0 AND offset > 0").isEmpty()
    urls_df = warc.read_records(
        index_df.filter("page_id IN (70, 71)"), archive_dir
    ).select("url")
    assert_rows_equal(
        urls_df, [("about:blank",), (f"{SITE}%C3%BC%20x%0D%0AWARC-Type:%20revisit",)]
    )

    decompressor = zstandard.ZstdDecompressor()
    bundles = list(Path(archive_dir, "bundles").iterdir())
    compressed = b"".join(bundle.read_bytes() for bundle in bundles)
    decompressed = decompressor.stream_reader(
        compressed, read_across_frames=True
    ).read()
    assert len(bundles) > 3 and decompressed.count(b"WARC-Record-ID") == len(PAGES)
    with pytest.raises(JobError):
        warc.write_archive(make_pages_df(spark, PAGES), archive_dir)


def test_frames_are_read_independently():
    writer = BundleWriter(frame_bytes=2000, level=3)
    positions = [writer.add(record.encode()) for record in RANDOM_PAYLOADS]
    content = bytearray(writer.finish())
    content[20] ^= 1
    bundle = BundleReader(io.BytesIO(content))
    assert len(bundle) == 20 and positions[7] == (3, 800)
    assert bundle.frame(3)[800:] == RANDOM_PAYLOADS[7].encode()
    with pytest.raises(CorruptBundleError):
        bundle.frame(0)
    for truncated in (content[:-1], content[-30:], b""):
        with pytest.raises(CorruptBundleError):
            BundleReader(io.BytesIO(truncated))


def test_empty_table_writes_empty_archive(spark, out):
    records_df = warc.read_records(
        warc.write_archive(make_pages_df(spark, []), out), out
    )
    assert warc.resolve_revisits(records_df, "payload").collect() == []


def test_job_matches_reference_sql(spark, data_dir, tmp_path):
    pages_df = jobs.read_corpus(spark, data_dir, "pages")
    duplicates_df = pages_df.filter("page_id < 30").selectExpr(
        "page_id - 1000", "url", "html"
    )
    pages_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        jobs.archived_pages(spark, str(tmp_path)), tmp_path, jobs_sql.ARCHIVED_PAGES
    )
