"""Test reading CSV files by byte range. All test files, including malformed ones, are synthetic."""

import csv
import io
import random
import zipfile
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from bandledger.errors import MalformedRecordError, SchemaError
from bandledger.sources import csv_fields, csv_files, csv_records
from bandledger.sources.archives import read_zipped_csv
from bandledger.sources.csv_records import QuoteIndex, RecordSplitter, iter_line_chunks
from bandledger.sources.files import repartition_by_size
from bandledger.sources.schemas import INT, LONG, TEXT, Table
from tests.building import frame, write_text
from tests.comparing import assert_rows_equal

NOTES = Table("notes", {"line": LONG, "n": INT, "note": TEXT}, row_number="line")
TEXT_FRAGMENTS = ['"', '""', ",", ',"', '",', "\n", "\r\n", "\r", "a", "é", "﻿"]
ANY_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture
def splitting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    return session


def parse_with_stdlib(text: str) -> list[list[str]]:
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def as_csv(notes: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("n", "note"), *enumerate(notes)])
    return buffer.getvalue()


def generate_edge_case_notes(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 20))) for _ in range(count)
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(ANY_TEXT, st.integers(1, 30))
def test_parser_matches_stdlib_for_any_text_and_chunk_size(text, chunk_size):
    splitter = RecordSplitter()
    table = Table("pairs", {"a": TEXT, "b": TEXT})
    chunks = iter_line_chunks(io.BytesIO(text.encode()), chunk_size)
    with patch.object(csv_records, "GLANCE_BYTES", 6):
        blocks = [*splitter.blocks(chunks), bytes(splitter.open_record)]
    rows = [
        row
        for b in blocks
        for row in csv_fields.split_fields(b, "ab", table, {}).to_pylist()
    ]
    expected = parse_with_stdlib(text)
    assert len(rows) == len(expected)
    if splitter.inside:
        assert rows.pop()["_fault"] == "unclosed_quote"
    for row, fields in zip(rows, expected):
        if len(fields) == 2:
            assert [(row[name] or b"").decode() for name in "ab"] == fields and not row[
                "_fault"
            ]
        else:
            assert row["_fault"] == (
                "too_few_fields" if len(fields) < 2 else "too_many_fields"
            )


@settings(deadline=None, database=None, max_examples=1000)
@given(ANY_TEXT, st.sampled_from([b"", b" \t\n", b"\xff\n", b"\xff,a\n"]))
def test_skipping_malformed_records_preserves_valid_records(text, prefix):
    block = prefix + text.encode()
    table = Table("pairs", {"a": TEXT, "b": TEXT})
    all_rows = csv_fields.split_fields(block, "ab", table, {}, explain=True).to_pylist()
    filtered_rows = csv_fields.split_fields(
        block, "ab", table, {}, skipping=True
    ).to_pylist()
    malformed_rows = csv_fields.split_doubtful(block, "ab", table, {}).to_pylist()
    assert [row for row in filtered_rows if not row["_fault"]] == [
        row for row in all_rows if not row["_fault"]
    ]
    assert malformed_rows == [row for row in all_rows if row["_fault"]]


def test_invalid_number_does_not_prevent_casting_valid_values():
    block = b"7,a\n8x,b\n,c\n-09,d\n3000000000,e\n"
    table = NOTES.only("n", "note")
    columns = csv_fields.split_fields(
        block, ["n", "note"], table, {}, explain=True
    ).to_pydict()
    assert columns["_read_n"] == [7, None, None, -9, None]
    assert columns["n"] == [None, b"8x", None, None, b"3000000000"]
    assert columns["_record"] == [None, b"8x,b\n", None, None, b"3000000000,e\n"]


def test_validation_skips_staging_clean_records_and_recovers_from_wrong_quote_state(
    splitting, tmp_path, caplog
):
    notes = [*generate_edge_case_notes(60), "1,b\n" * 300, *["\n"] * 100]
    write_text(tmp_path / "a.csv", as_csv(notes) + '1x,"a\nb"\n2\n3,a,b\n+4,signed\n')
    with caplog.at_level("INFO", "bandledger"):
        validated_df = csv_files.validate_csv(
            splitting, str(tmp_path), NOTES.only("n", "note")
        )
    assert "ranges again" in caplog.text
    accepted_df = validated_df.filter("verdict = 'accepted'").select("n", "note")
    assert_rows_equal(accepted_df, [*enumerate(notes), (4, "signed")])
    expected_rejects = [
        ('1x,"a\nb"', "bad_n"),
        ("2", "too_few_fields"),
        ("3,a,b", "too_many_fields"),
    ]
    assert_rows_equal(
        validated_df.filter("verdict <> 'accepted'").select("record", "verdict"),
        expected_rejects,
    )
    staged_df = splitting.read.schema("n int").parquet(*validated_df.inputFiles())
    assert staged_df.filter("n > 4").isEmpty()


@settings(deadline=None, database=None, max_examples=300)
@given(ANY_TEXT)
def test_range_determines_preserves_or_toggles_quote_state(text):
    quote_index = QuoteIndex(text.encode())
    assert (
        quote_index.ends_inside(True) == QuoteIndex(f'"\n{text}'.encode()).ends_inside()
    )
    assert quote_index.settles() == (
        quote_index.ends_inside(True) == quote_index.ends_inside(False)
    )


@pytest.mark.parametrize(
    "notes, read_again",
    [
        ([f"plain {n}" for n in range(400)], False),
        ([f'Bell, "{n}" Inc.' for n in range(300)], False),
        ([f"first line\nline {n}\r\nlast line" for n in range(200)], False),
        (generate_edge_case_notes(300), None),
        (["\n"] * 900, True),
        (["a", "1,b\n" * 700, "c", '2,""d""\n' * 300 + "e", "x" * 2000], True),
    ],
    ids=[
        "plain",
        "quoted",
        "several lines",
        "tangled",
        "ambiguous",
        "a file in a field",
    ],
)
def test_splitting_file_across_tasks_preserves_rows(
    splitting, tmp_path, caplog, notes, read_again
):
    write_text(tmp_path / "a.csv", as_csv(notes))
    with caplog.at_level("INFO", "bandledger"):
        df = csv_files.read_csv(splitting, str(tmp_path), NOTES)
    assert_rows_equal(df, [(n + 1, n, note) for n, note in enumerate(notes)])
    assert len(df.inputFiles()) > 10
    assert read_again in (None, "ranges again" in caplog.text)


def test_speculative_range_read_limits_read_ahead(splitting, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "BLOCK_BYTES", 100)
    notes = [*map(str, range(100)), "long\n" * 300, "end"]
    write_text(tmp_path / "a.csv", text := as_csv(notes))
    byte_range = {
        "uri": str(tmp_path / "a.csv"),
        "length": len(text),
        "start": 400,
        "size": 400,
    }
    for in_quotes in (None, False):
        report = {}
        data = b"".join(
            csv_files._iter_range_blocks(byte_range | {"inside": in_quotes}, report)
        )
        assert report["finished"] == (b"long" in data) == (in_quotes is False)
    assert_rows_equal(
        csv_files.read_csv(splitting, str(tmp_path), NOTES.only("note")), zip(notes)
    )


def test_unquoted_file_has_minimal_read_amplification(tmp_path, monkeypatch):
    data = as_csv([f"note {n}" for n in range(300_000)]).encode()
    read_sizes = []

    class CountingBytesIO(io.BytesIO):
        def read(self, size):
            read_sizes.append(len(chunk := super().read(size)))
            return chunk

    monkeypatch.setattr(csv_files, "open_in_task", lambda uri: CountingBytesIO(data))
    base_range = {"uri": "", "length": len(data), "size": 1 << 20, "inside": None}
    ranges = (base_range | {"start": start} for start in range(8, len(data), 1 << 20))
    blocks = [
        block
        for byte_range in ranges
        for block in csv_files._iter_range_blocks(byte_range, {})
    ]
    assert b"".join(blocks) == data[8:] and sum(read_sizes) < 1.01 * len(data)


def test_rejects_unterminated_record_over_size_limit(monkeypatch):
    monkeypatch.setattr(csv_records, "RECORD_BYTES", 50)
    with pytest.raises(ValueError, match="never closed"):
        list(RecordSplitter().blocks([b'1,"a\n', *[b"2,b\n"] * 20]))


def test_error_identifies_first_malformed_record(splitting, tmp_path):
    write_text(tmp_path / "a.csv", as_csv(["fine\n"] * 200) + '1.5,x\n7\n8,"open')
    with pytest.raises(
        MalformedRecordError, match="3 malformed records, first bad_n in .*a.csv"
    ):
        csv_files.read_csv(splitting, str(tmp_path), NOTES)


def test_repartition_by_size_balances_partitions_largest_first(splitting):
    splits_df = frame(
        splitting, "n int, size long", enumerate([10] * 80 + [400, 200, 200])
    )
    partitioned_df = repartition_by_size(splits_df, 1600, "n").selectExpr(
        "spark_partition_id() AS task", "size"
    )
    stats_df = (
        partitioned_df.groupBy("task")
        .agg({"size": "sum"})
        .join(partitioned_df.groupBy("task").count(), "task")
    )
    assert_rows_equal(stats_df, [(0, 400, 1), (1, 400, 2), (2, 400, 40), (3, 400, 40)])


def round_trip_zipped_csv(spark, folder, **members: str):
    with zipfile.ZipFile(folder / "a.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.csv", text)
    table = Table("notes", {"state": TEXT, "n": INT, "note": TEXT})
    return read_zipped_csv(spark, {"TX": str(folder)}, table, "state")


def test_large_zip_member_is_parsed_evenly_across_cores(spark, tmp_path):
    session = spark.newSession()
    notes = generate_edge_case_notes(5000)
    session.conf.set("spark.sql.files.openCostInBytes", "1000")
    df = round_trip_zipped_csv(
        session, tmp_path, large=as_csv(notes).rstrip("\r\n"), small="note,n\nlast,-1"
    )
    assert_rows_equal(df.drop("state"), [*enumerate(notes), (-1, "last")])
    partition_ids_df = df.filter("n >= 0").selectExpr("spark_partition_id() AS task")
    rows_per_partition = dict(partition_ids_df.groupBy("task").count().collect())
    assert len(rows_per_partition) == spark.sparkContext.defaultParallelism
    assert max(rows_per_partition.values()) < 2 * min(rows_per_partition.values())


def test_errors_identify_invalid_zip_member(spark, tmp_path):
    with pytest.raises(
        SchemaError, match="a.zip/short.csv lacks required columns: note"
    ):
        round_trip_zipped_csv(spark, tmp_path, short="n\n1\n")
    for record, error_code in [
        ("1,a,b", "too_many_fields"),
        ("0x1F,a", "bad_n"),
        ("1.5,a", "bad_n"),
    ]:
        with pytest.raises(
            SparkRuntimeException, match=f"{error_code} in .*a.zip/odd.csv"
        ):
            round_trip_zipped_csv(spark, tmp_path, odd=f"n,note\n{record}\n").count()
    assert round_trip_zipped_csv(spark, tmp_path, empty="").count() == 0
