"""Exact Jaccard self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would have saturated bitmaps, so the corpus is first split into
*blocks* such that any two similar sets share at least one block:

1. Count each shingle's document frequency. Prune documents with too many unique shingles to match
   any other, and deduplicate identical shingle sets.
2. Apply the prefix filter: two similar sets must share one of their rarest shingles. For each such
   shingle, one of the sets containing it is chosen as the hub. Sets with the same hub form a block.
3. Split each block into tiles of bounded size. Tasks build signature trees over one or two tiles
   and traverse them against each other. Before any cross-tile join, the same bounds are applied to
   whole groups and tiles to avoid shuffling sets that cannot match.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.llm import arrays, ngram_counts
from bandledger.llm.corpus import (
    checkpoint_with_metrics,
    numbered,
    checkpoint_table,
    saved_meanwhile,
    text_or_empty,
    with_prefix_sums,
)
from bandledger.llm.signature_tree import SignatureJoin
from bandledger.llm.words import Sequences
from bandledger.operators.components import connected_components
from bandledger.operators.joins import lookup_join, salted_join
from bandledger.workspace import MaterializedTable

# Approximate tile capacity in shingles. Each set adds a fixed overhead of SET_WEIGHT.
TILE_WEIGHT = 1_000_000
SET_WEIGHT = 256

_PROFILE_SCHEMA = (
    "size long, set_id binary, n_shared long, shared binary, prefix array<long>"
)
_EDGES_SCHEMA = pa.schema(
    {"a": pa.binary(), "b": pa.binary(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the minimum Jaccard similarity, in ``percent``, for a match.

    Text is split on ASCII whitespace, and only A to Z are case-folded. A text shorter than
    ``width`` words is a single shingle. A null or blank text has no shingles and matches nothing.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for each (doc_id, text) row.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    Repeated rows match like any other duplicates. Null ids sort last, so ``component_id`` is null
    only if every id in the component is null.
    """
    texts = docs.select(F.struct("doc_id", F.lit(0).alias("row")), text_or_empty())
    return _assign_components(texts, similarity).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    table = numbered(docs)
    texts = table.select("doc_id", "text").select(
        F.struct("doc_id", "row"), text_or_empty()
    )
    duplicates = _assign_components(texts, similarity).filter("key.row <> leader.row")
    return table.without(duplicates.select("key.row"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The first DataFrame is (a, b, similarity) with ``a < b``, where each set is represented by its
    smallest document id. The second maps every row to that ``representative``. The number of pairs
    is quadratic in the size of a near-duplicate group; :func:`near_duplicate_groups` avoids this.
    """
    profiles = _build_shingle_profiles(
        docs.select(F.struct("doc_id"), text_or_empty()), similarity
    )
    by_set = profiles.filter("set_id IS NOT NULL").groupBy("set_id")
    representatives = checkpoint_with_metrics(
        by_set.agg(F.min("key.doc_id").alias("representative"))
    )
    pairs = _find_similar_pairs(profiles, similarity, spanning=False)
    for side in "ab":
        pairs = lookup_join(
            pairs.withColumnRenamed(side, "set_id"), representatives, ["set_id"]
        )
        pairs = pairs.drop("set_id").withColumnRenamed("representative", side)
    members = lookup_join(
        profiles.select("key.doc_id", "set_id"), representatives, ["set_id"], "left"
    )
    return (
        pairs.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        ).distinct(),
        members.selectExpr(
            "doc_id", "coalesce(representative, doc_id) AS representative"
        ),
    )


def _assign_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key and shingle count, with its component's smallest key and size."""
    profiles = _build_shingle_profiles(texts, similarity)
    labels = connected_components(
        _find_similar_pairs(profiles, similarity, spanning=True).select("a", "b")
    )
    candidates = profiles.filter("set_id IS NOT NULL").select("key", "size", "set_id")
    labelled = _with_component_label(candidates, labels).drop("set_id")
    leader_sql = "min(struct(key.doc_id IS NULL AS unnamed, key)).key AS leader"
    groups = labelled.groupBy("label").agg(
        F.expr(leader_sql), F.count("*").alias("component_size")
    )
    singletons = profiles.filter("set_id IS NULL").selectExpr(
        "key", "size", "key AS leader", "1L AS component_size"
    )
    return (
        lookup_join(labelled, checkpoint_with_metrics(groups), ["label"])
        .drop("label")
        .unionByName(singletons)
    )


def _with_component_label(sets: DataFrame, labels: MaterializedTable) -> DataFrame:
    joined = lookup_join(
        sets.withColumn("node", F.col("set_id")), labels, ["node"], "left"
    )
    return joined.withColumn("label", F.coalesce("component", "node")).drop(
        "node", "component"
    )


def _build_shingle_profiles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each (key, text) row's shingle count, plus its set if it is a match candidate."""
    texts = texts.toDF("key", "text")
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_PROFILE_SCHEMA}"

    def get_distinct_shingles_per_doc(words: Sequences) -> np.ndarray:
        distinct, _, codes = _build_shingle_sets(words, similarity.width)
        return distinct[codes]

    with saved_meanwhile(ngram_counts.tokenize(texts, fold_case=True)) as chunks:
        route = ngram_counts.plan_count_table_route(
            chunks, ngram_counts.count_words(chunks)
        )
        shingles = ngram_counts.explode_ngrams(
            chunks, get_distinct_shingles_per_doc, route
        )
        count_table = ngram_counts.build_count_table(shingles, least_count=2)
        with saved_meanwhile(ngram_counts.join_counts(shingles, count_table)) as counts:
            build_profiles = partial(_build_set_profiles, similarity=similarity)
            return checkpoint_table(
                ngram_counts.summarize_per_document(
                    chunks, [counts], build_profiles, schema
                )
            )


def _build_shingle_sets(
    words: Sequences, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct shingles and its sorted, unique (document, shingle) index pairs."""
    starts = words.window_starts(width)
    shingles = [words.windows(width)[starts]]
    doc_indices = [words.owners()[starts]]
    for length in range(1, width):
        short_docs = np.flatnonzero(words.lengths == length)
        hashes = words.hashes[
            arrays.ranges(words.bounds[short_docs], words.lengths[short_docs])
        ]
        texts = Sequences(hashes, length * np.arange(len(short_docs) + 1))
        shingles.append(texts.windows(length)[::length])
        doc_indices.append(short_docs)
    distinct, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    pairs = np.sort(np.concatenate(doc_indices) << 32 | codes)
    pairs = pairs[arrays.run_starts(pairs)]
    return distinct, pairs >> 32, pairs & 0xFFFFFFFF


def _build_set_profiles(
    keys: pa.Array,
    words: Sequences,
    counts: list[np.ndarray],
    similarity: SimilarityConfig,
) -> pa.Table:
    arrays.release_memory()
    distinct, doc_indices, codes = _build_shingle_sets(words, similarity.width)
    doc_freq = counts[0][codes]
    sizes = np.bincount(doc_indices, minlength=len(keys))
    n_shared = np.bincount(doc_indices[doc_freq > 1], minlength=len(keys))
    min_overlap = np.maximum(-(-similarity.percent * sizes // 100), 1)
    is_candidate = n_shared >= min_overlap

    shared_idx = np.flatnonzero((doc_freq > 1) & is_candidate[doc_indices])
    rarest_first = distinct[
        codes[shared_idx[np.lexsort((doc_freq[shared_idx], doc_indices[shared_idx]))]]
    ]
    offsets = arrays.lengths_to_offsets(n_shared * is_candidate)
    prefix_lengths = (n_shared - min_overlap + 1) * is_candidate
    prefixes = rarest_first[arrays.ranges(offsets[:-1], prefix_lengths)]

    hash_halves = (distinct[codes], arrays.mix64(distinct)[codes])
    digests = np.column_stack(
        [
            arrays.segment_sums(half, arrays.lengths_to_offsets(sizes))
            for half in hash_halves
        ]
    )
    set_ids = [
        digest.tobytes() if eligible else None
        for digest, eligible in zip(digests, is_candidate)
    ]
    return pa.table(
        {
            "key": keys,
            "size": sizes,
            "set_id": pa.array(set_ids, pa.binary()),
            "n_shared": n_shared,
            "shared": arrays.binaries(rarest_first, offsets),
            "prefix": arrays.lists(prefixes, arrays.lengths_to_offsets(prefix_lengths)),
        }
    )


def _find_similar_pairs(
    profiles: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return edges between similar set ids; with ``spanning``, only enough to keep connectivity."""
    sets = checkpoint_table(
        profiles.filter("set_id IS NOT NULL").drop("key").dropDuplicates(["set_id"])
    )
    members = checkpoint_table(_get_block_members(sets, similarity.percent))
    tile_counts = members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / TILE_WEIGHT).alias("tiles")
    )
    blocks = checkpoint_with_metrics(tile_counts, most=F.max("tiles"))
    members = lookup_join(members, blocks, ["hub"])
    edges = _run_tile_joins(
        _plan_intra_tile_tasks(members, blocks.frame),
        sets,
        similarity.percent,
        spanning,
    )
    if (blocks.measures["most"] or 1) == 1:
        return edges

    candidates = members.filter("tiles > 1").drop("tiles")
    if spanning:
        edges = checkpoint_table(edges)
        candidates = _with_component_label(
            candidates, connected_components(edges.select("a", "b"))
        )
        candidates = _filter_cross_group_candidates(
            checkpoint_table(candidates), sets, similarity.percent
        )
    else:
        candidates = candidates.withColumn("label", F.col("set_id"))
    cross_tile_tasks = _plan_cross_tile_tasks(candidates, similarity.percent)
    return edges.union(
        _run_tile_joins(cross_tile_tasks, sets, similarity.percent, spanning)
    )


def _get_block_members(sets: DataFrame, percent: int) -> DataFrame:
    """Return (hub, set_id, size, weight) for the sets in each block, excluding the hub.

    A positional filter drops a set if it has too few shingles from the prefix shingle onward to
    match even the smallest set in that bucket. The hub is the set with the highest fraction of
    shared shingles, so near-duplicates map to a small number of hubs.
    """
    shingles = F.posexplode("prefix").alias("place", "shingle")
    postings = sets.select("set_id", "size", "n_shared", shingles)
    buckets = postings.groupBy("shingle").agg(
        F.expr("max(struct(n_shared / size, set_id)).set_id AS hub"),
        F.min("size").alias("least_size"),
        F.count("*").alias("sets"),
    )
    return (
        salted_join(postings, buckets.filter("sets > 1").drop("sets"), ["shingle"])
        .filter("set_id <> hub")
        .filter(
            f"(n_shared - place) * {100 + percent} >= {percent} * (size + least_size)"
        )
        .selectExpr("hub", "set_id", "size", f"n_shared + {SET_WEIGHT} AS weight")
        .distinct()
    )


def _plan_intra_tile_tasks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Plan a self-join task for each tile.

    The hub is replicated to every tile, and one set in sixteen to a second tile. This connects a
    large group across its tiles and leaves little work for :func:`_plan_cross_tile_tasks`.
    """
    tile = "pmod(xxhash64(hub, set_id), tiles)"
    replica_offset = "int(pmod(hash(set_id), 16) = 0)"
    assignments = members.selectExpr(
        "hub",
        "set_id",
        f"explode(array_distinct(array({tile}, ({tile} + {replica_offset}) % tiles)))",
    )
    hubs = blocks.selectExpr("hub", "hub AS set_id", "explode(sequence(0, tiles - 1))")
    return assignments.union(hubs).selectExpr(
        "hub", "col AS low", "col AS high", "col AS tile", "set_id", "set_id AS label"
    )


def _filter_cross_group_candidates(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep members whose overlap with the union of all other known groups allows a match."""

    def unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.get_bytes_and_offsets(batch["shared"])
            yield batch.set_column(
                2, "shared", arrays.lists(data.view(np.int64), offsets // 8)
            )

    group_hash = F.xxhash64("label")
    is_multi_group = F.min(group_hash) != F.max(group_hash)
    blocks = members.groupBy("hub").agg(
        F.min("size").alias("least"), is_multi_group.alias("several")
    )
    multi_group_blocks = checkpoint_with_metrics(
        blocks.filter("several").drop("several")
    )
    if not multi_group_blocks.rows:
        return members.limit(0)

    members = lookup_join(members, multi_group_blocks, ["hub"])
    postings = (
        members.select("set_id", group_hash.alias("group"))
        .distinct()
        .join(sets.select("set_id", "shared"), "set_id")
        .mapInArrow(unpack_shingles, "set_id binary, group long, shared array<long>")
        .select("set_id", "group", F.explode("shared").alias("shingle"))
    )
    shingles = postings.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("several")
    )
    cross_group_postings = lookup_join(
        postings,
        checkpoint_with_metrics(shingles.filter("several")),
        ["shingle"],
        "left_semi",
    )
    overlap_counts = members.join(
        cross_group_postings.groupBy("set_id").count(), "set_id"
    )
    return overlap_counts.filter(
        f"count * {100 + percent} >= {percent} * (size + least)"
    )


def _plan_cross_tile_tasks(members: DataFrame, percent: int) -> DataFrame:
    """Plan the join tasks between the tiles of multi-tile blocks.

    Each large known group gets dedicated tiles, which need not be joined with each other. Tiles are
    filled in order of set size, and two are joined only if their size ranges and maximum overlap
    allow a match.
    """
    members = checkpoint_table(members)
    groups = members.groupBy("hub", "label").agg(F.sum("weight").alias("held"))
    large_groups = checkpoint_with_metrics(
        groups.filter(F.col("held") > TILE_WEIGHT // 2)
    )
    keyed_members = lookup_join(
        members, large_groups, ["hub", "label"], "left"
    ).selectExpr(
        "hub",
        "set_id",
        "label",
        "size",
        "weight",
        "if(held IS NULL, x'', label) AS kin",
    )
    sort_keys = ["size", "set_id"]
    with_offsets = with_prefix_sums(
        checkpoint_with_metrics(keyed_members),
        ["hub", "kin"],
        sort_keys,
        before=F.col("weight"),
    )
    assignments = checkpoint_table(
        with_offsets.selectExpr("*", f"xxhash64(kin, before div {TILE_WEIGHT}) AS tile")
    )
    stats_sql = f"""struct(tile, kin, min(size) AS least, max(size) AS most,
        max(weight) - {SET_WEIGHT} AS shared)"""
    tiles = (
        assignments.groupBy("hub", "kin", "tile")
        .agg(F.expr(stats_sql).alias("a"))
        .select("hub", "a")
    )
    tile_pairs = (
        tiles.join(tiles.toDF("hub", "b"), "hub")
        .filter("a.tile <= b.tile AND (a.kin <> b.kin OR a.kin = x'')")
        .filter(
            f"100 * least(a.most, b.most) >= {percent} * greatest(a.least, b.least)"
        )
        .filter(
            f"{100 + percent} * least(a.shared, b.shared) >= {percent} * (a.least + b.least)"
        )
        .selectExpr("hub", "a.tile AS low", "b.tile AS high")
        .selectExpr("*", "explode(array_distinct(array(low, high))) AS tile")
    )
    tasks = lookup_join(
        assignments, checkpoint_with_metrics(tile_pairs), ["hub", "tile"]
    )
    return tasks.select("hub", "low", "high", "tile", "set_id", "label")


def _run_tile_joins(
    tasks: DataFrame, sets: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    def find_edges(task: pa.Table) -> Iterator[dict]:
        data, offsets = arrays.get_bytes_and_offsets(task["shared"].combine_chunks())
        sizes = task["size"].to_numpy()
        ids = task["set_id"].to_pylist()
        join = SignatureJoin(data.view(np.int64), offsets // 8, sizes, percent)
        left_tile = task["low"][0].as_py()
        right_tile = task["high"][0].as_py()
        left_mask = (
            None if left_tile == right_tile else task["tile"].to_numpy() == left_tile
        )
        labels = task["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        for a, b, overlap in join.links(left_mask, labels if spanning else None):
            union = sizes[a] + sizes[b] - overlap
            yield {"a": ids[a], "b": ids[b], "similarity": overlap / union}

    def join_tiles(task: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(find_edges(task)), _EDGES_SCHEMA)

    task_inputs = tasks.join(sets.select("set_id", "size", "shared"), "set_id")
    schema = "a binary, b binary, similarity double"
    return task_inputs.groupBy("hub", "low", "high").applyInArrow(join_tiles, schema)
