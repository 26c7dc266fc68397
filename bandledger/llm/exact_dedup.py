"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per fingerprint range, and the filters
are then merged by range. A text whose fingerprint occurs once is unique and is never compared or
shuffled. The rest are compared byte for byte, so hash collisions cannot cause false matches.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandledger.llm.arrays import run_bounds
from bandledger.llm.corpus import (
    IndexedTable,
    join_one_to_one,
    checkpoint_with_metrics,
    numbered,
    compute_partition_count,
    checkpoint_table,
    text_or_empty,
)
from bandledger.llm.quotient_filter import QuotientFilter
from bandledger.operators.joins import lookup_join, salted_join
from bandledger.workspace import MaterializedTable

# Approximate number of fingerprints per merged filter.
FILTER_FINGERPRINTS = 1_000_000
# Number of a partition's Arrow batches used to build one set of filters.
FILTER_BATCHES = 100


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for each (doc_id, text) row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. Exactly one row is kept per duplicate group, even if rows are identical: the one with
    the lowest id, nulls last. Lowering ``fingerprint_bits`` gives smaller filters and more
    comparisons, but never changes the result.
    """
    digests, duplicates = _find_duplicates(numbered(docs), fingerprint_bits)
    return digests.join(duplicates, "row", "left").selectExpr(
        "doc_id",
        "if(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keeper.row = row, true) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, with all their columns."""
    table = numbered(docs)
    _, duplicates = _find_duplicates(table, fingerprint_bits)
    return table.without(duplicates.filter("row <> keeper.row"))


def _normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace runs to one space, skipping single spaces (the common case)."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def _find_duplicates(table: IndexedTable, bits: int) -> tuple[DataFrame, DataFrame]:
    """Return every row's digest, and (row, keeper, group_size) for each duplicate candidate."""
    if not 2 <= bits <= 60:
        raise ValueError("A fingerprint has from 2 to 60 bits")
    digest = F.sha2(_normalize_whitespace(text_or_empty()), 256).alias("text_sha256")
    fingerprint_sql = (
        f"shiftright(bigint(conv(left(text_sha256, 15), 16, 10)), {60 - bits})"
    )
    digests = checkpoint_with_metrics(
        table.select("doc_id", digest).withColumn(
            "fingerprint", F.expr(fingerprint_sql)
        )
    )

    duplicate_fingerprints = checkpoint_with_metrics(
        _find_duplicate_fingerprints(digests, bits)
    )
    candidate_ids = lookup_join(
        digests.frame.select("row", "fingerprint"),
        duplicate_fingerprints,
        ["fingerprint"],
    )
    raw_candidates = join_one_to_one(
        table.select("doc_id", "text"), checkpoint_with_metrics(candidate_ids), "inner"
    )
    candidates = checkpoint_table(
        raw_candidates.withColumn("text", _normalize_whitespace(text_or_empty()))
    )
    groups = candidates.groupBy("fingerprint", F.col("text").alias("kept_text")).agg(
        F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row)) AS keeper"),
        F.count("*").alias("group_size"),
    )
    joined = salted_join(candidates.drop("doc_id"), groups, ["fingerprint"])
    return digests.frame, joined.filter("text = kept_text").select(
        "row", "keeper", "group_size"
    )


def _find_duplicate_fingerprints(digests: MaterializedTable, bits: int) -> DataFrame:
    """Return fingerprints seen more than once. Each uses two filter slots regardless of count."""
    n_partitions = compute_partition_count(
        digests.frame.sparkSession, digests.rows, FILTER_FINGERPRINTS
    )
    low_bits = max(bits - (n_partitions - 1).bit_length(), 1)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, FILTER_BATCHES)):
            fingerprints = np.sort(pa.concat_batches(chunk)["fingerprint"].to_numpy())
            high, low = np.divmod(fingerprints, 1 << low_bits)
            bounds = run_bounds(high)
            ranges = np.split(low, bounds[1:-1])
            filters = [
                QuotientFilter.of(values, low_bits).to_bytes() for values in ranges
            ]
            yield pa.record_batch({"part": high[bounds[:-1]], "filter": filters})

    def merge_filters(filters: pa.Table) -> pa.Table:
        partial_filters = (
            QuotientFilter.from_bytes(data.as_py()) for data in filters["filter"]
        )
        low, counts = QuotientFilter.merged(partial_filters, low_bits).items()
        return pa.table(
            {"fingerprint": filters["part"][0].as_py() << low_bits | low[counts > 1]}
        )

    filters_df = digests.frame.select("fingerprint").mapInArrow(
        build_filters, "part long, filter binary"
    )
    return filters_df.groupBy("part").applyInArrow(merge_filters, "fingerprint long")
