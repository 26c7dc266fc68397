"""Remove duplicated byte strings from a corpus using depth-limited suffix arrays.

Implements the exact-substring deduplication of Lee et al. (ACL 2022) without a full suffix array.
Suffixes are radix sorted only to the window depth, and groups that are still tied are the repeats.

1. Suffixes are keyed so that identical windows share a key (see :mod:`anchors`). Keys are counted
   first, so a run of windows whose key occurs only once is never shuffled.
2. The remaining runs are extracted as *pieces*, and identical pieces are merged before the shuffle.
   A hot key with too many suffixes is split by rekeying on a longer core.
3. Each task sorts the suffixes of its pieces by their actual bytes (see :mod:`radix_sort`).
4. Only unique suffixes are joined back to their documents; all others are repeats. This avoids
   listing every position of a passage that appears in, say, a third of the documents.

Hashes only determine where a suffix is sorted. Collisions add work but never change the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bandledger.llm import anchors, arrays, radix_sort
from bandledger.llm.corpus import (
    join_one_to_one,
    checkpoint_with_metrics,
    numbered,
    compute_partition_count,
    repartition_if_small,
    text_or_empty,
)
from bandledger.operators.joins import lookup_join, union_all
from bandledger.workspace import MaterializedTable

# Approximate number of suffixes sorted at once, and the maximum number per key.
GROUP_SUFFIXES = 500_000
KEY_SUFFIXES = 250_000
# Number of bytes keyed at once. Longer texts are processed as overlapping excerpts.
EXCERPT_BYTES = 1 << 18

_LONG = pa.int64()
_EXCERPT_SCHEMA = pa.schema(
    {"row": _LONG, "start": _LONG, "copies": _LONG, "text": pa.binary()}
)
_PIECE_SCHEMA = _EXCERPT_SCHEMA.append(pa.field("key", _LONG))
# Candidate window ranges start at ``opens`` and end at ``closes``; see :func:`_subtract_ranges`.
_BOUNDARY_SCHEMA = pa.schema({"row": _LONG, "opens": _LONG, "closes": _LONG})
_KEYED_BOUNDARY_SCHEMA = pa.schema(
    [*_BOUNDARY_SCHEMA, ("key", _LONG), ("cores", _LONG), ("whole", pa.bool_())]
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "n_bytes": _LONG,
        "n_removed": _LONG,
        "removed": pa.list_(pa.struct({"start": _LONG, "end": _LONG})),
        "kept": pa.binary(),
    }
)


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove every UTF-8 byte covered by a sequence of ``window`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document, and all matching is
    done against the original input. Returns one row per input (doc_id, text): doc_id, n_bytes,
    n_removed, ``removed`` (maximal half-open byte ranges) and ``kept``, which is binary because a
    removal may split a multi-byte character.

    Null text is treated as empty, and text shorter than the window is left unchanged. Rows with a
    null or duplicate ID are treated as separate documents, so a duplicate row with at least
    ``window`` bytes has all of its bytes removed.
    """
    if window < 1:
        raise ValueError("A window needs at least one byte")
    binary_text = text_or_empty().cast("binary").alias("text")
    texts = repartition_if_small(
        numbered(docs).select(F.col("doc_id").cast("long"), binary_text)
    )

    candidates = _find_candidate_ranges(texts.drop("doc_id"), window)
    pieces, num_suffixes = _build_sortable_pieces(
        join_one_to_one(texts.drop("doc_id"), candidates, "inner"), window
    )
    num_groups = compute_partition_count(
        docs.sparkSession, num_suffixes, GROUP_SUFFIXES
    )
    num_tasks = compute_partition_count(docs.sparkSession, num_groups, 16)
    unique_ranges = (
        pieces.withColumn("part", F.pmod("key", F.lit(num_groups)))
        .repartition(num_tasks, "part")
        .groupBy("part")
        .applyInArrow(
            lambda group: _find_unique_windows(group, window),
            from_arrow_schema(_BOUNDARY_SCHEMA),
        )
    )
    candidate_ranges = candidates.frame.selectExpr(
        "row", "inline(arrays_zip(starts, ends))"
    )
    texts_with_repeats = join_one_to_one(
        texts, _subtract_ranges(unique_ranges.union(candidate_ranges)), "left"
    )
    return texts_with_repeats.mapInArrow(
        partial(_remove_byte_ranges, window=window), from_arrow_schema(_RESULT_SCHEMA)
    )


def _count_windows(window: int) -> Column:
    return F.octet_length("text").cast("long") - (window - 1)


def _subtract_ranges(boundaries: DataFrame) -> MaterializedTable:
    """Return the ``starts`` and ``ends`` of each document's ranges that remain after subtraction.

    A range to subtract is encoded in reverse: it closes at its start and opens at its end. Opening
    and closing boundaries at the same position cancel out.
    """
    doc_boundaries = boundaries.groupBy("row").agg(
        *(F.collect_list(c).alias(c) for c in ("opens", "closes"))
    )
    remaining = doc_boundaries.selectExpr(
        "row",
        "sort_array(array_except(opens, closes)) AS starts",
        "sort_array(array_except(closes, opens)) AS ends",
    )
    return checkpoint_with_metrics(remaining.where("size(starts) > 0"))


def _find_candidate_ranges(texts: DataFrame, window: int) -> MaterializedTable:
    """Find the ranges of possibly repeated windows by excluding runs whose key occurs only once."""

    def emit_keyed_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"]
            ones = np.ones(len(batch), np.int64)
            full_ranges = [
                rows,
                batch["starts"].flatten(),
                batch["ends"].flatten(),
                rows,
                ones,
                ones > 0,
            ]
            yield pa.record_batch(full_ranges, schema=_KEYED_BOUNDARY_SCHEMA)
            for excerpts in _extract_excerpts(batch, window):
                runs = anchors.partition_windows(
                    excerpts["text"], window, anchors.max_reach(window)
                )
                rows, base_offsets = (
                    excerpts[c].to_numpy()[runs.owners] for c in ("row", "start")
                )
                boundary_columns = [
                    rows,
                    base_offsets + runs.ends,
                    base_offsets + runs.starts,
                ]
                key_columns = [runs.keys, runs.cores, np.zeros(len(rows), bool)]
                yield pa.record_batch(
                    boundary_columns + key_columns, schema=_KEYED_BOUNDARY_SCHEMA
                )

    extents = {
        "starts": F.array(F.lit(0).cast("long")),
        "ends": F.array(_count_windows(window)),
    }
    key_counts = (
        texts.where(_count_windows(window) > 0)
        .withColumns(extents)
        .mapInArrow(emit_keyed_boundaries, from_arrow_schema(_KEYED_BOUNDARY_SCHEMA))
        .groupBy("key", "whole")
        .agg(
            F.sum("cores").alias("cores"),
            *(F.max(name).alias(name) for name in _BOUNDARY_SCHEMA.names),
        )
    )
    return _subtract_ranges(key_counts.where("cores = 1"))


def _build_sortable_pieces(suspects: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return the deduplicated pieces of the candidate ranges, and their total suffix count.

    Hot keys are split so that the suffixes for each key fit in one task.
    """

    def deduplicate(pieces: DataFrame) -> MaterializedTable:
        # The position only matters for pieces that occur once.
        position_aggs = (F.max(name).alias(name) for name in ("row", "start"))
        merged = pieces.groupBy("key", "text").agg(
            *position_aggs, F.sum("copies").alias("copies")
        )
        return checkpoint_with_metrics(
            merged, suffixes=F.coalesce(F.sum(_count_windows(window)), F.lit(0))
        )

    def extract_initial_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split_into_pieces(
                _extract_excerpts(batch, window), window, anchors.max_reach(window)
            )

    schema = from_arrow_schema(_PIECE_SCHEMA)
    reach = anchors.max_reach(window)
    finalized_dfs = []
    pieces = deduplicate(suspects.mapInArrow(extract_initial_pieces, schema))
    num_suffixes = pieces.measures["suffixes"]
    while reach > 1 and pieces.measures["suffixes"] > KEY_SUFFIXES:
        sizes = pieces.frame.groupBy("key").agg(
            F.sum(_count_windows(window)).alias("suffixes")
        )
        hot_keys = checkpoint_with_metrics(
            sizes.where(F.col("suffixes") > KEY_SUFFIXES).select("key")
        )
        if not hot_keys.rows:
            break
        finalized_dfs.append(lookup_join(pieces.frame, hot_keys, ["key"], "left_anti"))
        reach = -(-reach // 4)
        split_pieces = partial(_split_into_pieces, window=window, reach=reach)
        hot_pieces = lookup_join(pieces.frame, hot_keys, ["key"], "left_semi")
        pieces = deduplicate(hot_pieces.mapInArrow(split_pieces, schema))
    return union_all([*finalized_dfs, pieces.frame]), num_suffixes


def _extract_excerpts(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the bytes covered by each document's window ranges, in batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for chunk in arrays.split_batches([batch]):
        columns = (
            chunk[name].to_pylist() for name in ("row", "text", "starts", "ends")
        )
        for row, text, starts, ends in zip(*columns):
            for start, end in zip(starts, ends):
                for offset in range(start, end, EXCERPT_BYTES):
                    buffer.append(
                        (
                            row,
                            offset,
                            1,
                            text[
                                offset : min(offset + EXCERPT_BYTES, end) + window - 1
                            ],
                        )
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(buffer[-1][-1])
                    ) >= EXCERPT_BYTES:
                        yield arrays.rows_to_batch(buffer, _EXCERPT_SCHEMA)
                        buffer, buffered_bytes = [], 0
    if buffer:
        yield arrays.rows_to_batch(buffer, _EXCERPT_SCHEMA)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], window: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Split excerpts or existing pieces into one piece per run of windows that share a key."""
    for chunk in arrays.split_batches(batches, 2 * EXCERPT_BYTES):
        runs, texts = (
            anchors.partition_windows(chunk["text"], window, reach),
            chunk["text"].to_pylist(),
        )
        extents = zip(runs.owners.tolist(), runs.starts.tolist(), runs.ends.tolist())
        pieces = [
            texts[text_index][start : end + window - 1]
            for text_index, start, end in extents
        ]
        rows, base_offsets, copies = (
            chunk[name].to_numpy()[runs.owners] for name in _PIECE_SCHEMA.names[:3]
        )
        columns = [rows, base_offsets + runs.starts, copies, pieces, runs.keys]
        yield pa.record_batch(columns, schema=_PIECE_SCHEMA)


def _find_unique_windows(pieces: pa.Table, window: int) -> pa.Table:
    """Sort the suffixes of the given pieces and return the runs of windows that occur only once."""
    data, bounds = arrays.get_bytes_and_offsets(pieces["text"].combine_chunks())
    starts = arrays.ranges(bounds[:-1], np.diff(bounds) - window + 1)
    order, group_starts = radix_sort.sort_suffixes(data, starts, window)

    unique_starts = np.sort(order[radix_sort.is_singleton(group_starts)])
    piece_indices = np.searchsorted(bounds, unique_starts, "right") - 1
    run_starts = np.flatnonzero(
        (np.diff(unique_starts, prepend=-2) > 1) | arrays.run_starts(piece_indices)
    )
    lengths, piece_indices = (
        np.diff(run_starts, append=len(unique_starts)),
        piece_indices[run_starts],
    )
    rows, base_offsets, copies = (
        pieces[name].to_numpy()[piece_indices] for name in _PIECE_SCHEMA.names[:3]
    )
    range_starts = base_offsets + unique_starts[run_starts] - bounds[piece_indices]
    return pa.table(
        [rows, range_starts + lengths, range_starts], schema=_BOUNDARY_SCHEMA
    ).filter(copies == 1)


def _remove_byte_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    def build_result_row(
        doc_id: int | None, text: bytes, starts: list | None, ends: list | None
    ) -> tuple:
        bounds = [0]
        for start, end in zip(starts or (), ends or ()):
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = end + window - 1
            else:
                bounds += [start, end + window - 1]
        bounds.append(len(text))
        remaining = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return (
            doc_id,
            len(text),
            len(text) - len(remaining),
            list(zip(bounds[1::2], bounds[2::2])),
            remaining,
        )

    for chunk in arrays.split_batches(batches):
        columns = (
            chunk[name].to_pylist() for name in ("doc_id", "text", "starts", "ends")
        )
        yield arrays.rows_to_batch(
            list(map(build_result_row, *columns)), _RESULT_SCHEMA
        )
