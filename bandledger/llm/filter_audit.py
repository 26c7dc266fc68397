"""Incremental audit of how document filters overlap, for every possible filter order.

Each document is reduced to a *bitmask* of its failed filters and its labels, and the audit keeps a
count per (part, mask). The duplicate filter is stateful: a document is a duplicate if a lower id
has the same text, and that id may arrive in any later file. Spark's state store therefore tracks
the canonical (lowest-id) document for each text. When a lower id arrives, the previous canonical
document's mask is retracted from its part's counts and recounted as a duplicate.

Texts are identified by their SHA-256 and never shuffled. Duplicates are pre-aggregated within each
task to handle skew, so even a text in a third of all rows reaches its state once per batch of rows.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bandledger import storage
from bandledger.errors import JobError
from bandledger.llm import arrays
from bandledger.llm.corpus import (
    join_one_to_one,
    checkpoint_with_metrics,
    text_or_empty,
    split_words,
)
from bandledger.streaming.merging import run_stream

# Name of the filter that removes a document when a lower id has the same text.
DUPLICATE_FILTER = "E"
# Each state key costs a Python call, so about this many texts are bucketed under one key.
TEXTS_PER_KEY = 64

# Low bits of the mask. The other filters take the following bits, in name order.
_GOOD, _TOXIC, _COPY = 1, 2, 4
_MAX_ID = (1 << 63) - 1
_CHANGES = pa.schema({"part": pa.string(), "mask": pa.int64(), "docs": pa.int64()})
_ENTRIES_SCHEMA = pa.schema(
    [("key", pa.int64()), ("digest", pa.binary()), ("id", pa.int64()), *_CHANGES]
)
_STATE_SCHEMA = "holders array<struct<digest: binary, id: long, part: string, mask: long, docs: long>>"


def standard_filters() -> dict[str, Column]:
    """Return failure conditions: A too short, B repetitive, C too many capitals, D odd symbols."""
    return {
        "A": F.expr("size(words) < 200"),
        "B": F.expr("100L * size(array_distinct(words)) < 50L * size(words)"),
        "C": F.expr("100L * regexp_count(text, '[A-Z]') > 3L * length(text)"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def count_outcomes(
    doc_stream: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    folder: str,
    expected_docs: int,
) -> DataFrame:
    """Process the available data in a (doc_id, text, lang) stream and return cumulative counts.

    ``filters`` maps one-letter names to failure conditions on ``text`` and its ``words``, and
    ``labels`` has columns (doc_id, quality, toxic). State and counts are persisted in ``folder``,
    so later calls read only new files and an interrupted run resumes without double counting. The
    first call's ``expected_docs`` fixes the number of state keys and does not affect results.

    A null text or lang is treated as empty. Null ids sort last, and rows with the same id and text
    are all counted, but not as duplicates of each other. A document has a label if any of its rows
    in ``labels`` has the value 1 when the document arrives.
    """
    spark = doc_stream.sparkSession
    bits = _bits(filters)
    n_keys = _resolve_state_key_count(
        spark, folder, "".join(bits), expected_docs // TEXTS_PER_KEY + 1
    )
    label_mask = F.expr(
        f"bit_or(if(quality = 1, {_GOOD}, 0) + if(toxic = 1, {_TOXIC}, 0)) AS marks"
    )
    doc_labels = checkpoint_with_metrics(
        labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(label_mask)
    )

    failure_bits = (
        F.when(fails, bits[name]).otherwise(0) for name, fails in filters.items()
    )
    filter_results = (
        doc_stream.select(
            F.col("doc_id").cast("long"), text_or_empty("lang"), text_or_empty()
        )
        .toDF("id", "part", "text")
        .withColumn("words", split_words(F.col("text")))
        .select("id", "part", F.unhex(F.sha2("text", 256)), sum(failure_bits, F.lit(0)))
        .toDF("id", "part", "digest", "failures")
    )
    entries = join_one_to_one(filter_results, doc_labels, "left", "id").selectExpr(
        f"pmod(xxhash64(digest), {n_keys}L) AS key",
        "digest",
        f"coalesce(id, {_MAX_ID}L) AS id",
        "part",
        "bigint(failures + coalesce(marks, 0)) AS mask",
        "1L AS docs",
    )
    schema = from_arrow_schema(_CHANGES)
    deltas = (
        entries.mapInArrow(
            _deduplicate_within_batches, from_arrow_schema(_ENTRIES_SCHEMA)
        )
        .groupBy("key")
        .applyInPandasWithState(
            _update_state, schema, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
        )
        .mapInArrow(_sum_count_deltas, schema)
    )
    deltas_path = storage.join(folder, "changes")
    run_stream(
        spark,
        deltas.writeStream.format("parquet").option("path", deltas_path),
        folder,
        None,
    )
    grouped_deltas = (
        spark.read.schema(schema).parquet(deltas_path).groupBy("part", "mask")
    )
    return grouped_deltas.agg(F.sum("docs").alias("docs")).where("docs > 0")


def build_filter_order_report(counts: DataFrame, filters: Iterable[str]) -> DataFrame:
    """Build one report row per (part, filter_order, step) from the filters' outcome counts.

    ``kept`` counts the documents remaining after the step, and ``removed`` those it drops.
    ``good_lost`` and ``toxic_lost`` count the removed documents by label. ``redundant`` counts
    documents that fail the step's filter but were removed earlier, and ``unique_fails`` those that
    fail only that filter. ``shapley`` is the filter's total removals across all orders.
    """
    bits = _bits(filters)
    steps = (
        f"('{''.join(order)}', {i + 1}, {bits[name]}, {sum(map(bits.get, order[:i]))})"
        for order in permutations(sorted(bits))
        for i, name in enumerate(order)
    )
    steps_sql = (
        f"inline(array({', '.join(steps)})) AS (filter_order, step, own, earlier)"
    )
    removed_sql = "mask & (own | earlier) = own"
    conditions = {
        "kept": "mask & (own | earlier) = 0",
        "removed": removed_sql,
        "redundant": "mask & own > 0 AND mask & earlier > 0",
        "unique_fails": f"mask & {sum(bits.values())} = own",
        "good_lost": f"{removed_sql} AND mask & {_GOOD} > 0",
        "toxic_lost": f"{removed_sql} AND mask & {_TOXIC} > 0",
    }
    return (
        counts.selectExpr("part", "mask", "docs", steps_sql)
        .groupBy("part", "filter_order", "step", "own")
        .agg(
            *(
                F.expr(f"sum(if({cond}, docs, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
        .drop("own")
    )


def _bits(filters: Iterable[str]) -> dict[str, int]:
    names = sorted(filters)
    if any(
        len(name) != 1 or not name.isalnum() or name == DUPLICATE_FILTER
        for name in names
    ):
        raise ValueError(
            f"Name each filter by one letter other than {DUPLICATE_FILTER}"
        )
    return {name: _COPY << i for i, name in enumerate([DUPLICATE_FILTER, *names])}


def _resolve_state_key_count(
    spark: SparkSession, folder: str, filters: str, wanted: int
) -> int:
    """Return the number of state keys. The first run fixes both this and the filter names."""
    path = storage.join(folder, "_layout")
    if not storage.exists(spark, path):
        storage.create_text(spark, path, f"{filters} {wanted}")
    stored_filters, n_keys = storage.read_text(spark, path).split()
    if stored_filters != filters:
        raise JobError(f"{folder} audits the filters {stored_filters}, not {filters}")
    return int(n_keys)


def _deduplicate_entries(entries: Sequence[tuple]) -> tuple[list[tuple], Counter]:
    """Deduplicate (digest, id, part, mask, docs) entries by digest.

    Returns the entries with the lowest id for each digest, and duplicate counts by (part, mask).
    """
    min_ids = {}
    for digest, doc_id, *_ in entries:
        min_ids[digest] = min(doc_id, min_ids.get(digest, doc_id))
    canonical, duplicates = Counter(), Counter()
    for digest, doc_id, part, mask, docs in entries:
        if doc_id == min_ids[digest]:
            canonical[digest, doc_id, part, mask] += docs
        else:
            duplicates[part, mask] += docs
    return [(*entry, docs) for entry, docs in canonical.items()], duplicates


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's duplicates with their counts, emitted under an arbitrary state key."""
    for batch in filter(len, batches):
        keys, *columns = (column.to_pylist() for column in batch.columns)
        key_by_digest = dict(zip(columns[0], keys))
        canonical, duplicates = _deduplicate_entries(list(zip(*columns)))
        rows = [(key_by_digest[entry[0]], *entry) for entry in canonical]
        rows += [
            (keys[0], b"", 0, part, mask | _COPY, n)
            for (part, mask), n in duplicates.items()
        ]
        yield arrays.rows_to_batch(rows, _ENTRIES_SCHEMA)


def _update_state(
    _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit one key's count deltas, reclassifying entries superseded by a lower id as duplicates."""
    canonical = (
        [(bytes(digest), *rest) for digest, *rest in state.get[0]]
        if state.exists
        else []
    )
    deltas = Counter()
    for frame in frames:
        for _, digest, doc_id, part, mask, docs in frame.to_numpy().tolist():
            deltas[part, mask] += docs
            if not mask & _COPY:
                canonical.append((bytes(digest), doc_id, part, mask, docs))
        canonical, superseded = _deduplicate_entries(canonical)
        for (part, mask), docs in superseded.items():
            deltas[part, mask] -= docs
            deltas[part, mask | _COPY] += docs
    state.update((canonical,))
    yield pd.DataFrame(
        [(*key, docs) for key, docs in deltas.items()], columns=_CHANGES.names
    )


def _sum_count_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summed = (
            pa.table(batch)
            .group_by(["part", "mask"], False)
            .aggregate([("docs", "sum")])
        )
        yield from summed.rename_columns(_CHANGES.names).to_batches()
