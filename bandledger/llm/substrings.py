"""Remove duplicated passages from a corpus using prefix-partitioned suffix trees.

The full word-level suffix tree is never materialized. As in ERA (Mansour et al., VLDB 2011),
prefixes are extended until the suffixes under each fit in one task. Each subtree is then built in
two phases, so that only suffixes that still share a prefix are read further:

1. Up to the window depth, a suffix is shuffled as the fingerprint of its path. A leaf that is
   unique at that depth is not part of a repeat. A node whose leaves are all preceded by the same
   word only continues a repeat that starts earlier.
2. The suffixes at the remaining nodes start maximal repeats. Their actual words are read, up to the
   next such suffix in the document, and the rest of the tree is built from those words. Its
   internal nodes are the repeats, so a fingerprint collision never causes a removal.

The word preceding a suffix is stored only as a short hash, so a collision can hide the start of a
repeat. This leaves windows that were flagged as duplicates but are not covered by any node. Each
such window is then verified by an exact search of the whole corpus.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.llm import arrays
from bandledger.llm.corpus import (
    join_one_to_one,
    checkpoint_with_metrics,
    numbered,
    repartition_if_small,
    text_or_empty,
)
from bandledger.llm.routing import BLOCK_SCHEMA, Route, concat_blocks
from bandledger.llm.words import Sequences, Words
from bandledger.operators.joins import union_all
from bandledger.workspace import MaterializedTable

# Approximate number of suffixes sorted per task. One prefix may account for up to an eighth of them.
GROUP_SUFFIXES = 2_000_000
# Maximum number of prefixes extended per prefix length, which bounds the broadcast size.
LONG_PREFIXES = 1 << 20
# Maximum number of windows searched for per corpus scan, also to bound the broadcast size.
SOUGHT_WINDOWS = 1 << 22

# Flags packed into the two bits below a repeated window's position: the window starts a maximal
# repeat, or is so frequent that it is itself a node of the prefix tree.
_STARTS, _COMMON = 1, 2
_POSITION_FIELDS = {"rows": pa.list_(pa.int64()), "starts": pa.list_(pa.int64())}
_SUFFIX_SCHEMA = pa.schema(
    {"node": pa.int64(), "words": pa.binary(), "common": pa.bool_(), **_POSITION_FIELDS}
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and all matching is done
    against the original input. Words are split on ASCII whitespace and compared exactly.

    Returns one row per input (doc_id, text): doc_id, n_words, n_removed, ``removed`` (half-open
    ranges of word positions) and ``text`` (the remaining words, joined by single spaces).

    Null text has no words. Rows with a null or duplicate ID are treated as separate documents, so
    a duplicate row with at least ``window`` words has all of its words removed.
    """
    numbered_docs = numbered(docs)
    texts = numbered_docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    suffixes, runs, route = _find_repeat_suffixes(texts.drop("doc_id"), window)
    removed_ddl = "removed array<struct<start: long, end: long>>"

    def merge_routed_spans(blocks: DataFrame) -> MaterializedTable:
        return checkpoint_with_metrics(
            route.deliver(blocks).applyInArrow(_merge_spans, f"row long, {removed_ddl}")
        )

    def reroute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts, ends in (map(np.asarray, batch.columns) for batch in batches):
            yield route.send(
                route.part_of(arrays.mix64(rows)), rows, starts, ends - starts
            )

    spans = merge_routed_spans(
        suffixes.mapInArrow(
            partial(_route_spans, window=window, route=route), BLOCK_SCHEMA
        )
    )
    uncovered = join_one_to_one(runs.frame, spans, "left").mapInArrow(
        partial(_find_uncovered_ranges, window=window),
        "row long, doubts array<struct<start: long, end: long>>",
    )
    if (uncovered := checkpoint_with_metrics(uncovered)).rows:
        missed_spans = _verify_candidate_windows(
            texts.drop("doc_id"), uncovered, window
        )
        all_spans = spans.frame.select("row", F.inline("removed")).union(missed_spans)
        spans = merge_routed_spans(all_spans.mapInArrow(reroute_spans, BLOCK_SCHEMA))
    schema = f"doc_id long, n_words long, n_removed long, {removed_ddl}, text string"
    return join_one_to_one(repartition_if_small(texts), spans, "left").mapInArrow(
        _remove_spans, schema
    )


def find_maximal_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return (passage, n_words, occurrences) for each internal node at least ``window`` words deep.

    A passage is reported as overlapping segments if another occurrence starts partway through it.
    A passage too frequent for one task is reported by several, each with a partial count. Unlike
    removal, this skips the verification pass and may miss about one repeat in four billion.
    """
    suffixes, *_ = _find_repeat_suffixes(
        numbered(docs).select(text_or_empty().alias("text")), window
    )
    schema = "passage string, n_words long, occurrences long"
    return suffixes.mapInArrow(partial(_list_repeats, window=window), schema)


def _find_repeat_suffixes(
    texts: DataFrame, window: int
) -> tuple[DataFrame, MaterializedTable, Route]:
    """Return the sorted suffixes that start maximal repeats, their window runs, and the route."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = repartition_if_small(texts)
    hot_prefixes, route = _plan_prefixes(texts, window)

    def prune(blocks: pa.Table) -> pa.Table:
        return _prune_subtrees(blocks, route)

    route_suffixes = partial(
        _route_suffixes, window=window, crowded=hot_prefixes, route=route
    )
    repeated = route.deliver(
        texts.mapInArrow(route_suffixes, BLOCK_SCHEMA)
    ).applyInArrow(prune, BLOCK_SCHEMA)
    runs_schema = (
        "row long, stretches array<struct<start: long, windows: long, kind: long>>"
    )
    runs = checkpoint_with_metrics(
        route.deliver(repeated).applyInArrow(_list_repeated_runs, runs_schema)
    )

    suffixes = join_one_to_one(texts, runs, "inner").mapInArrow(
        partial(_read_suffixes, window=window, route=route),
        "node long, words binary, common boolean, rows array<long>, starts array<long>",
    )
    return (
        suffixes.repartition("node").sortWithinPartitions("words").drop("node"),
        runs,
        route,
    )


def _plan_prefixes(texts: DataFrame, window: int) -> tuple[Broadcast, Route]:
    """Return a broadcast of the sorted hashes of hot prefixes to extend, and the shuffle route.

    Like range partition boundaries, these are estimated from a uniform sample of the suffixes of
    all documents. They only affect which task processes a suffix.
    """
    stride = max(GROUP_SUFFIXES // 256, 1)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches):
            words, starts, rows, positions = _enumerate_suffixes(chunk, window)
            sampled = starts[
                arrays.part_of(
                    arrays.combine_hashes(arrays.mix64(rows), positions), stride
                )
                == 0
            ]
            widths = np.full(len(sampled), window)
            windows = Sequences(
                words.hashes[arrays.ranges(sampled, widths)],
                arrays.lengths_to_offsets(widths),
            )
            for level, hashes in enumerate(windows.growing_windows(window)):
                prefixes, counts = np.unique(hashes[::window], return_counts=True)
                top_level_counts = counts * (level == 0)
                yield pa.record_batch(
                    {"prefix": prefixes, "n": counts, "top": top_level_counts}
                )

    prefix_counts = texts.mapInArrow(count_prefixes, "prefix long, n long, top long")
    sample = checkpoint_with_metrics(prefix_counts, suffixes=F.sum("top"))
    sample_size = sample.measures["suffixes"] or 0
    route = Route.for_entries(texts.sparkSession, sample_size * stride, GROUP_SUFFIXES)
    threshold = max(sample_size // min(8 * route.parts, LONG_PREFIXES), 1)
    totals = sample.frame.groupBy("prefix").agg(F.sum("n").alias("n"))
    hot_prefixes = np.sort(
        totals.filter(F.col("n") > threshold).toArrow()["prefix"].to_numpy()
    )
    return texts.sparkSession.sparkContext.broadcast(hot_prefixes), route


def _enumerate_suffixes(batch: pa.RecordBatch, window: int) -> tuple:
    """Return hashed words, plus the start, row and position of each suffix at least a window long."""
    words = Words.split(batch["text"]).hashed()
    starts = words.window_starts(window)
    counts = np.maximum(words.lengths - window + 1, 0)
    rows = np.repeat(batch["row"].to_numpy(), counts)
    return words, starts, rows, starts - np.repeat(words.bounds[:-1], counts)


def _route_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, crowded: Broadcast, route: Route
) -> Iterator[pa.RecordBatch]:
    """Partition suffixes by their shortest prefix that is not among the hot prefixes in ``crowded``.

    If even the full window is hot, the suffix is flagged as common and partitioned by row instead.
    """
    for chunk in arrays.split_batches(batches):
        words, starts, rows, positions = _enumerate_suffixes(chunk, window)
        partition_ids = np.empty(len(starts), np.int64)
        unassigned = np.arange(len(starts))
        for hashes in words.growing_windows(window):
            prefixes = hashes[starts[unassigned]]
            partition_ids[unassigned] = route.part_of(prefixes)
            unassigned = unassigned[arrays.find(crowded.value, prefixes) >= 0]
        partition_ids[unassigned] = route.part_of(arrays.mix64(rows[unassigned]))
        packed_positions = positions << 2
        packed_positions[unassigned] |= _COMMON

        prev_hashes = words.hashes[starts - 1]
        prev_hashes[positions == 0] = arrays.mix64(rows[positions == 0])
        yield route.send(
            partition_ids,
            rows,
            packed_positions,
            hashes[starts] << 32 | prev_hashes & 0xFFFFFFFF,
        )


def _prune_subtrees(blocks: pa.Table, route: Route) -> pa.Table:
    """Keep a partition's suffixes that share a node at window depth, and route them by document."""
    rows, packed_positions, keys = concat_blocks(blocks)
    order = np.argsort(keys)
    keys = keys[order]
    node_bounds = arrays.run_bounds(keys >> 32)
    leaf_counts = np.diff(node_bounds)
    is_shared, is_left_diverse = np.empty((2, len(keys)), bool)
    is_shared[order] = np.repeat(leaf_counts > 1, leaf_counts)
    is_left_diverse[order] = np.repeat(
        keys[node_bounds[:-1]] != keys[node_bounds[1:] - 1], leaf_counts
    )

    is_common = packed_positions & 3 == _COMMON
    packed_positions[is_left_diverse & ~is_common] |= _STARTS
    rows = rows[is_shared | is_common]
    packed_positions = packed_positions[is_shared | is_common]
    partition_ids = route.part_of(arrays.mix64(rows))
    return pa.table(
        route.send(
            partition_ids, rows, packed_positions, sender=blocks["part"][0].as_py()
        )
    )


def _list_repeated_runs(blocks: pa.Table) -> pa.Table:
    """List each document's runs of repeated windows, split wherever a maximal repeat starts."""
    rows, packed_positions = concat_blocks(blocks)
    unique_rows, doc_indices = np.unique(rows, return_inverse=True)
    packed_positions = np.sort(doc_indices << 36 | packed_positions)
    positions = packed_positions >> 2
    flags = packed_positions & 3
    is_consecutive = np.diff(positions, prepend=-2) == 1
    run_starts = np.flatnonzero(
        ~is_consecutive | (flags == _STARTS) | arrays.run_starts(flags == _COMMON)
    )
    runs = pa.StructArray.from_arrays(
        [
            positions[run_starts] & 0xFFFFFFFF,
            np.diff(run_starts, append=len(packed_positions)),
            flags[run_starts],
        ],
        ["start", "windows", "kind"],
    )
    bounds = arrays.run_bounds(packed_positions[run_starts] >> 36)
    return pa.table({"row": unique_rows, "stretches": arrays.lists(runs, bounds)})


def _read_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, route: Route
) -> Iterator[pa.RecordBatch]:
    """Yield the words of each run, deduplicated per chunk, with all positions where they occur.

    Common windows are salted by row, so partitioning stays deterministic across task retries.
    """
    for chunk in arrays.split_batches(batches):
        words = Words.split(chunk["text"])
        data, offsets = words.single_spaced()
        doc_indices = np.repeat(
            np.arange(len(chunk)), chunk["stretches"].value_lengths().to_numpy()
        )
        starts, window_counts, flags = map(
            np.asarray, chunk["stretches"].flatten().flatten()
        )
        is_common = flags == _COMMON
        rows, word_indices = (
            chunk["row"].to_numpy()[doc_indices],
            words.bounds[doc_indices] + starts,
        )
        salts = is_common * route.part_of(arrays.mix64(rows))
        node_keys = words.hashed().windows(window)[word_indices] + salts

        text, runs_by_passage = data.tobytes(), defaultdict(list)
        ends = offsets[word_indices + window_counts + window - 1]
        extents = np.column_stack([offsets[word_indices], ends, salts]).tolist()
        for run_index, (start, end, salt) in enumerate(extents):
            runs_by_passage[text[start:end], salt].append(run_index)
        order = np.fromiter(chain.from_iterable(runs_by_passage.values()), np.int64)
        bounds = arrays.lengths_to_offsets(
            [len(run_indices) for run_indices in runs_by_passage.values()]
        )
        first_runs = order[bounds[:-1]]
        positions = (arrays.lists(values[order], bounds) for values in (rows, starts))
        passages = [passage for passage, _ in runs_by_passage]
        yield pa.record_batch(
            [node_keys[first_runs], passages, is_common[first_runs], *positions],
            schema=_SUFFIX_SCHEMA,
        )


@dataclass
class _Node:
    """An internal node with its depth, a representative suffix, direct leaves and total leaf count."""

    depth: int
    words: bytes
    rows: list[int] = field(default_factory=list)
    starts: list[int] = field(default_factory=list)
    leaves: int = 0


def _iter_internal_nodes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[_Node]:
    """Yield the internal nodes that are at least ``window`` words deep.

    The tree is built from sorted suffixes, keeping only its rightmost path in memory.
    """
    suffixes = chain.from_iterable(batch.to_pylist() for batch in batches)
    path = [_Node(0, b"")]
    for suffix, next_suffix in pairwise(chain(suffixes, [{"words": b""}])):
        words = suffix["words"]
        branch_depth = _count_common_prefix_words(words, next_suffix["words"])
        branch_depth = branch_depth if branch_depth >= window else 0
        depth = (
            words.count(b" ")
            if len(suffix["rows"]) > 1 or suffix["common"]
            else branch_depth
        )
        if depth > path[-1].depth:
            path.append(_Node(depth, words))
        if path[-1].depth:
            path[-1].rows += suffix["rows"]
            path[-1].starts += suffix["starts"]
            path[-1].leaves += len(suffix["rows"])
        while path[-1].depth > branch_depth:
            node = path.pop()
            if path[-1].depth < branch_depth:
                path.append(_Node(branch_depth, words))
            path[-1].leaves += node.leaves
            yield node


def _count_common_prefix_words(a: bytes, b: bytes) -> int:
    """Count the words in the longest common prefix. Each word must be followed by one space."""
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length], "big") ^ int.from_bytes(b[:length], "big")
    return a.count(b" ", 0, length - (diff_bits.bit_length() + 7) // 8)


def _list_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    repeats = (
        {
            "passage": b" ".join(node.words.split(b" ", node.depth)[:-1]).decode(),
            "n_words": node.depth,
            "occurrences": node.leaves,
        }
        for node in _iter_internal_nodes(batches, window)
    )
    while records := list(islice(repeats, 1000)):
        yield pa.RecordBatch.from_pylist(records)


def _route_spans(
    batches: Iterator[pa.RecordBatch], window: int, route: Route
) -> Iterator[pa.RecordBatch]:
    """Route each leaf by document, as a span whose length is the depth of its parent node."""
    nodes = _iter_internal_nodes(batches, window)
    spans = chain.from_iterable(
        zip(node.rows, node.starts, repeat(node.depth)) for node in nodes
    )
    while len(
        flat_spans := np.fromiter(
            chain.from_iterable(islice(spans, GROUP_SUFFIXES)), np.int64
        )
    ):
        rows, starts, depths = flat_spans.reshape(-1, 3).T
        yield route.send(route.part_of(arrays.mix64(rows)), rows, starts, depths)


def _merge_spans(blocks: pa.Table) -> pa.Table:
    """Merge overlapping and adjacent spans within each document."""
    rows, starts, lengths = concat_blocks(blocks)
    unique_rows, doc_indices = np.unique(rows, return_inverse=True)
    starts = doc_indices << 32 | starts
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return pa.table(
        {
            "row": unique_rows,
            "removed": arrays.lists(spans, arrays.run_bounds(starts >> 32)),
        }
    )


def _find_uncovered_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find each document's ranges of flagged windows that the removed spans do not fully cover.

    A window known to start a repeat is skipped, since the tree already matched all its duplicates.
    """
    for batch in batches:
        run_docs = pc.list_parent_indices(batch["stretches"]).to_numpy()
        span_docs = pc.list_parent_indices(batch["removed"]).to_numpy()
        run_starts, window_counts, flags = map(
            np.asarray, batch["stretches"].flatten().flatten()
        )
        starts = run_starts + (flags == _STARTS)
        ends = run_starts + window_counts
        span_starts, span_ends = (
            span_docs << 32 | np.asarray(col)
            for col in batch["removed"].flatten().flatten()
        )
        covered_ends = np.append(-1, span_ends)[
            np.searchsorted(span_starts, run_docs << 32 | starts, "right")
        ]
        is_uncovered = (starts < ends) & (
            covered_ends < (run_docs << 32 | ends + window - 1)
        )
        uncovered = pa.StructArray.from_arrays(
            [starts[is_uncovered], ends[is_uncovered]], ["start", "end"]
        )
        bounds = arrays.run_bounds(run_docs[is_uncovered])
        rows = batch["row"].take(run_docs[is_uncovered][bounds[:-1]])
        yield pa.record_batch({"row": rows, "doubts": arrays.lists(uncovered, bounds)})


def _verify_candidate_windows(
    texts: DataFrame, doubts: MaterializedTable, window: int
) -> DataFrame:
    """Return (row, start, end) for each candidate window in ``doubts`` that has an exact duplicate."""

    def extract_window_batches(
        batches: Iterator[pa.RecordBatch], target_hashes: Broadcast | None
    ) -> Iterator:
        for chunk in arrays.split_batches(batches):
            words, starts, rows, positions = _enumerate_suffixes(chunk, window)
            hashes = words.windows(window)[starts]
            if target_hashes:
                selected = np.flatnonzero(arrays.find(target_hashes.value, hashes) >= 0)
            else:
                range_starts, range_ends = map(
                    np.asarray, chunk["doubts"].flatten().flatten()
                )
                doc_offsets = words.bounds[pc.list_parent_indices(chunk["doubts"])]
                selected = np.searchsorted(
                    starts,
                    arrays.ranges(
                        doc_offsets + range_starts, range_ends - range_starts
                    ),
                )
            data, offsets = Words.split(chunk["text"]).single_spaced()
            passages = [
                data[offsets[start] : offsets[start + window]].tobytes()
                for start in starts[selected]
            ]
            columns = {
                "row": rows[selected],
                "start": positions[selected],
                "hash": hashes[selected],
            }
            yield pa.record_batch(columns | {"words": pa.array(passages, pa.binary())})

    def extract_windows(
        df: DataFrame, target_hashes: Broadcast | None = None
    ) -> DataFrame:
        schema = "row long, start long, hash long, words binary"
        return df.mapInArrow(
            partial(extract_window_batches, target_hashes=target_hashes), schema
        )

    candidates = checkpoint_with_metrics(
        extract_windows(join_one_to_one(texts, doubts, "inner"))
    )
    num_scans = -(-candidates.rows // SOUGHT_WINDOWS)
    occurrences = []
    for scan in range(num_scans):
        hashes = (
            candidates.frame.filter(F.pmod("hash", F.lit(num_scans)) == scan)
            .select("hash")
            .distinct()
        )
        target_hashes = np.sort(hashes.toArrow()["hash"].to_numpy())
        occurrences.append(
            extract_windows(
                texts, texts.sparkSession.sparkContext.broadcast(target_hashes)
            )
        )
    repeated = union_all(occurrences).groupBy("words").count().filter("count > 1")
    confirmed = candidates.frame.join(repeated, "words", "left_semi")
    return confirmed.select("row", "start", F.col("start") + window)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches):
        words = Words.split(chunk["text"])
        spans = chunk["removed"].flatten()
        counts = chunk["removed"].value_lengths().fill_null(0)
        starts, ends = map(np.asarray, spans.flatten())
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[
            arrays.ranges(np.repeat(words.bounds[:-1], counts) + starts, ends - starts)
        ] = False

        data, offsets = words.single_spaced()
        widths = np.diff(offsets)
        bounds = arrays.lengths_to_offsets(widths * keep_mask)[words.bounds]
        text = arrays.binaries(data[np.repeat(keep_mask, widths)], bounds).view(
            pa.string()
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": arrays.segment_sums(~keep_mask, words.bounds),
                "removed": arrays.lists(
                    spans, arrays.lengths_to_offsets(counts.to_numpy())
                ),
                "text": pc.ascii_rtrim(text, " "),
            }
        )
