from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bandledger import session, storage, workspace
from bandledger.errors import JobError, MissingInputError
from bandledger.sinks import files, versioned
from bandledger.sinks.versioned import VersionedTable
from bandledger.sources.schemas import DOUBLE, INT, TEXT, Table
from tests.building import frame, read_output_text, write_text
from tests.comparing import assert_rows_equal, collect_sorted_rows

SAMPLE_TABLE = Table("things", {"n": INT, "name": TEXT, "value": DOUBLE})
DDL = "n int, name string, value double"


def test_csv_round_trip_is_lossless(spark, out):
    rows = [
        (1, ' a, "b" \\ ', 0.1 + 0.2),
        (2, "", 1e-300),
        (3, None, None),
        (4, "é\nNA", 1e22),
    ]
    rows += [(5, "large", 1e7 + 2**-29), (6, "debt", -1e20 / 3)]
    assert (
        collect_sorted_rows(
            files.write_csv(frame(spark, DDL, rows), out, SAMPLE_TABLE, ["n"])
        )
        == rows
    )


def test_csv_overwrite_sorts_rows_and_writes_nulls_as_empty(spark, out):
    files.write_csv(frame(spark, DDL, [(9, "old", 9.0)]), out, SAMPLE_TABLE, ["n"])
    df = frame(spark, DDL, [(1, None, 1.5), (2, "x", None), (3, "y", 1e9)]).repartition(
        2
    )
    files.write_csv(df, out, SAMPLE_TABLE, [F.desc("n")])
    text = read_output_text(files.csv_path(out, SAMPLE_TABLE))
    assert text == "n,name,value\n3,y,1000000000.0\n2,x,\n1,,1.5\n"


@pytest.mark.parametrize("name", ["things.csv", "things.csv/kept by hand.csv"])
def test_non_spark_files_are_not_overwritten(spark, out, name):
    write_text(Path(out, name), "precious")
    with pytest.raises(JobError, match="not an earlier output"):
        files.write_csv(frame(spark, DDL, []), out, SAMPLE_TABLE, ["n"])
    assert Path(out, name).read_text() == "precious"


def test_failed_writes_preserve_previous_outputs(spark, out):
    def make_writers(df, text_chunks):
        yield lambda: files.write_csv(df, out, SAMPLE_TABLE, ["n"])
        yield lambda: files.write_parquet(df, out, "things")
        yield lambda: files.write_json_lines(df, f"{out}/things.jsonl")
        yield lambda: files.write_split_tables(df, out, "divided", "name", [])
        yield lambda: storage.write_text(spark, f"{out}/map.json", text_chunks)

    def read_output_files():
        return {
            path: path.read_bytes() for path in Path(out).rglob("*") if path.is_file()
        }

    valid_df = frame(spark, DDL, [(1, "a", 1.0)])
    for write in make_writers(valid_df, ["{}"]):
        write()
    before = read_output_files()
    failing_df = spark.range(3).selectExpr(
        "int(raise_error('stopped')) n", "'b' name", "2.0D value"
    )
    for write in make_writers(
        failing_df, (str(int(text)) for text in ["1", "stopped"])
    ):
        with pytest.raises(Exception, match="stopped"):
            write()
    assert read_output_files() == before


def test_config_is_restored_after_overlapping_overrides(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first, second = (session.holding(spark, config_key, "true") for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key, None) is None


def test_reading_partially_written_table_raises(spark, out):
    write_text(Path(out, "things.csv/part-00000.csv"), "n,name,value\n")
    with pytest.raises(MissingInputError, match="No finished things"):
        files.read_published(spark, out, SAMPLE_TABLE)


def test_versioned_partitions_support_replace_append_and_delete(spark, out):
    def make_df(*values):
        return frame(spark, "n int", [(value,) for value in values])

    partition_expr = F.expr("n div 10")
    table = VersionedTable(spark, out)
    table.replace(0, make_df(1, 11, 21), partition_expr, parts=[])
    table.replace(1, make_df(12), partition_expr, parts=[1, 2])
    table.append(2, make_df(2), partition_expr)

    reopened = VersionedTable(spark, out)
    assert (reopened.version, reopened.parts, reopened.changed_parts) == (
        2,
        {0, 1},
        {0},
    )
    assert_rows_equal(reopened.read(), [(1,), (2,), (12,)])
    assert_rows_equal(reopened.read([1, 5]), [(12,)])


def test_repeated_appends_trigger_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "PART_FOLDERS", 2)
    table = VersionedTable(spark, out)
    for version in range(5):
        table.append(version, frame(spark, "n int", [(version,)]), F.lit(0))
    assert_rows_equal(table.read(), zip(range(5)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_write_split_tables_overwrites_all_partitions_in_one_pass(spark, out):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    for kinds in (["good", "bad"], ["good"]):
        df = frame(spark, "n int, kind string", enumerate(kinds))
        counted_df = df.mapInArrow(count_rows, df.schema)
        files.write_split_tables(counted_df, out, "t", "kind", ["good", "bad"])
    counts = [
        spark.read.parquet(f"{out}/t.parquet/kind={k}").count() for k in ("good", "bad")
    ]
    assert counts == [1, 0] and rows_scanned.value == 3


def test_failed_update_leaves_table_unchanged(spark, out):
    table = VersionedTable(spark, out)
    table.put(0, spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.put(1, spark.range(9).filter("if(id = 8, raise_error('stopped'), true)"))
    with pytest.raises(FileExistsError):
        VersionedTable(spark, out).put(0, spark.range(5))
    assert VersionedTable(spark, out).read().count() == 3


def test_cleanup_only_deletes_versions_from_current_run(spark, out):
    VersionedTable(spark, out).put(0, spark.range(1))
    later_run = VersionedTable(spark, out)
    for version in (1, 2, 3):
        later_run.put(version, spark.range(1))
    assert sorted(path.name[:2] for path in Path(out).glob("v*")) == ["v0", "v2", "v3"]


def test_materialize_writes_to_shared_dir_and_collects_metrics(spark):
    result = workspace.materialize_with_metrics(
        frame(spark, DDL, [(1, "x" * 1000, 2.0)] * 3), top=F.max("value")
    )
    assert (result.rows, result.measures) == (3, {"top": 2.0})
    assert 3000 < result.memory_bytes < 3300
    shared_dir = workspace.get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in result.frame.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        inner_files = workspace.materialize(outer_df).inputFiles()
    assert not any(storage.exists(spark, file) for file in inner_files)
    assert outer_df.count() == 3


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
