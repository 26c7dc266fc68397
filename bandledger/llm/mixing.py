"""Mix possibly overlapping sources to match target weights.

Documents are aggregated by *pattern*, the set of sources they belong to. A minimum-cost flow
allocates each pattern's words to its sources' quotas with minimal repetition, and the pattern's
documents are then assigned to those flows in seeded random order. If rounding to whole documents
leaves a flow under or over its target, a few documents are swapped to rebalance it.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from bandledger.llm.corpus import (
    IndexedTable,
    join_one_to_one,
    checkpoint_with_metrics,
    numbered,
    checkpoint_table,
    text_or_empty,
    with_prefix_sums,
    split_words,
)
from bandledger.llm.flow import solve_min_cost_flow
from bandledger.llm.rounding import TOLERANCE, rebalance_copies
from bandledger.operators.components import connected_components, with_component
from bandledger.operators.joins import lookup_join, union_all
from bandledger.workspace import MaterializedTable

# Approximate number of a pattern's documents that one task sorts.
DOCUMENTS_PER_BUCKET = 100_000
# Rebalancing uses this many of a pattern's largest documents, plus a seeded sample of equal size.
RESERVE_DOCUMENTS = 1000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    cycled over the sources in code point order, nulls last. The total word budget is ``share``
    times the corpus word count. Each target is capped at ``most_epochs`` times its source's word
    count, and the excess is redistributed by weight. No document is sampled more than
    ``ceil(most_epochs)`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    most_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share) < 0 or self.most_epochs <= 0:
            raise ValueError(
                "Weights and share must not be negative, and epochs must be positive"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each (doc_id, text, source) row; source is a name or array.

    Returns doc_id, ``size`` (word count), ``copies``, ``taken`` (words including repeats) and
    ``sources``, which lists each source's ``source_size``, ``target`` and the ``copies`` attributed
    to it. A source's sampled word count is within one percent of its target, unless it has too few
    documents or overlapping sources need more from shared documents than the epoch limit allows.

    A null text has no words and is never sampled. Null is treated as a regular source, and is also
    used for documents with an empty source list. Rows with null or duplicate ids are separate
    documents. The result depends on the seed and the ids, not on partitioning.
    """
    return _build_mix_plan(numbered(docs), config).drop("row")


def mix_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each full row as often as :func:`plan_mix` specifies."""
    table = numbered(docs)
    return table.repeated(
        _build_mix_plan(table, config).filter("copies > 0").select("row", "copies")
    )


def _build_mix_plan(table: IndexedTable, config: MixConfig) -> DataFrame:
    docs = checkpoint_table(
        table.select(
            "doc_id",
            F.size(split_words(text_or_empty())).cast("long").alias("size"),
            F.to_json(_get_sources(table.frame)).alias("pattern"),
        )
    )
    patterns = docs.groupBy("pattern").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")
    )
    source_sql = "explode(from_json(pattern, 'array<string>')) AS source"
    # Use the JSON-encoded source name as the join key, since it is never null.
    members = checkpoint_with_metrics(
        patterns.selectExpr("*", source_sql).selectExpr(
            "*", "to_json(array(source)) AS node"
        ),
        overlapping=F.bool_or(F.col("node") != F.col("pattern")),
    )
    quotas = lookup_join(
        members.frame, _compute_source_targets(members.frame, config), ["node"]
    )
    sampled = checkpoint_table(
        _sample_documents(
            docs,
            checkpoint_with_metrics(
                _compute_flows(quotas, members, config.most_epochs)
            ),
            config.seed,
        )
    )
    share_sql = "struct(arc.source, arc.source_size, arc.target, shares[at] AS copies)"
    return (
        _rebalance_shares(sampled, math.ceil(config.most_epochs))
        .selectExpr("*", "aggregate(shares, 0L, (n, each) -> n + each) AS copies")
        .selectExpr("*", f"transform(arcs, (arc, at) -> {share_sql}) AS sources")
        .selectExpr(
            "row", "doc_id", "size", "copies", "copies * size AS taken", "sources"
        )
    )


def _get_sources(docs: DataFrame) -> Column:
    """Return an array column of each row's sorted, distinct sources."""
    if not isinstance(docs.schema["source"].dataType, ArrayType):
        return F.array(F.col("source").cast("string"))
    sources = F.sort_array(F.array_distinct(F.col("source").cast("array<string>")))
    return F.when(F.size(sources) > 0, sources).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _add_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add each source's ``weight``. Sources (e.g. hosts) may be too numerous for a single task."""
    if not isinstance(weights, Mapping):
        sort_keys = [F.asc_nulls_last("source")]
        ranked = with_prefix_sums(
            checkpoint_with_metrics(sources), [], sort_keys, before=F.lit(1)
        )
        weight = _to_double_array(weights)[(F.col("before") % len(weights)).cast("int")]
        return ranked.select(*sources.columns, weight.alias("weight"))
    named_weights = {
        name: weight for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        _to_double_array(named_weights.values()),
    )
    null_source_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    weight = F.coalesce(
        null_source_weight, F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return sources.withColumn("weight", weight)


def _to_double_array(values: Iterable[float]) -> Column:
    return F.lit([float(value) for value in values]).cast("array<double>")


def _compute_source_targets(members: DataFrame, config: MixConfig) -> MaterializedTable:
    """Compute each source's size and target: its weight times a common scale, up to its cap."""
    is_first_source = F.expr("source <=> from_json(pattern, 'array<string>')[0]")
    sizes = members.groupBy("node", "source").agg(
        F.sum("words").alias("source_size"),
        F.sum(F.when(is_first_source, F.col("words"))).alias("counted_once"),
    )
    cap = F.col("source_size") * float(config.most_epochs)
    sources = checkpoint_table(
        _add_source_weights(sizes, config.weights).withColumn("cap", cap)
    )
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * scale > F.col("cap")
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("counted_once"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(
            scale, (config.share * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
    target = F.least(F.col("weight") * scale, "cap").alias("target")
    return checkpoint_with_metrics(sources.select("node", "source_size", target))


def _compute_flows(
    quotas: DataFrame, members: MaterializedTable, max_epochs: float
) -> DataFrame:
    """Return each pattern's word count, document count and ``arcs`` (one word range per source).

    Each connected component of overlapping sources is an independent flow problem and task. A task
    receives only one row per pattern and source, never the documents themselves.
    """

    def solve_component(component: pa.Table) -> pa.Table:
        arcs = component.sort_by([("pattern", "ascending"), ("node", "ascending")])
        sizes = {}
        targets = {}
        adjacency = defaultdict(list)
        for arc in arcs.to_pylist():
            sizes[arc["pattern"]], targets[arc["node"]] = arc["words"], round(
                arc["target"]
            )
            adjacency[arc["pattern"]].append(arc["node"])
        flow = solve_min_cost_flow(sizes, adjacency, targets, max_epochs)
        arc_flows = [
            flow.get((pattern, node), 0)
            for pattern in adjacency
            for node in adjacency[pattern]
        ]
        return arcs.append_column("flow", pa.array(arc_flows, pa.int64()))

    problems = quotas.withColumn("component", F.col("node"))
    if members.measures["overlapping"]:
        components = connected_components(members.frame.select("pattern", "node"))
        problems = with_component(quotas, components)
    flows = problems.groupBy("component").applyInArrow(
        solve_component,
        StructType([*problems.schema.toNullable(), StructField("flow", LongType())]),
    )
    cumulative_flow = F.sum("flow").over(Window.partitionBy("pattern").orderBy("node"))
    arc = F.expr("struct(source, source_size, target, high - flow AS low, high)")
    by_pattern = flows.withColumn("high", cumulative_flow).groupBy(
        "pattern", "words", "docs"
    )
    return by_pattern.agg(F.sort_array(F.collect_list(arc)).alias("arcs"))


def _sample_documents(
    docs: DataFrame, flows: MaterializedTable, seed: int
) -> DataFrame:
    """Assign documents to arcs by cycling through each pattern's documents in seeded random order.

    A document is sampled each time an arc's word range, wrapping around, covers its midpoint. Its
    offset is a prefix sum computed first across buckets and then within each bucket, so no task
    sorts a whole pattern.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets_sql = f"greatest(ceil(docs / {DOCUMENTS_PER_BUCKET}), least(docs div 16 + 1, {4 * n_partitions}))"
    bucket_sql = (
        "shiftright((shiftright(draw, 32) + 2147483648) * buckets, 32) AS bucket"
    )
    bucketed = (
        lookup_join(docs, flows, ["pattern"])
        .selectExpr(
            *docs.columns,
            f"xxhash64(doc_id, {seed}L) AS draw",
            f"{n_buckets_sql} AS buckets",
        )
        .selectExpr(*docs.columns, "draw", bucket_sql)
    )
    bucket_totals = bucketed.groupBy("pattern", "bucket").agg(
        F.sum("size").alias("held")
    )
    bucket_keys = ["pattern", "bucket"]
    global_offsets = with_prefix_sums(
        checkpoint_with_metrics(bucket_totals), [], bucket_keys, laid=F.col("held")
    )
    pattern_offsets = global_offsets.groupBy("pattern").agg(
        F.min("laid").alias("origin")
    )
    offset_sql = "laid - origin AS before"
    bucket_offsets = checkpoint_with_metrics(
        global_offsets.join(pattern_offsets, "pattern").selectExpr(
            *bucket_keys, offset_sql
        )
    )
    running_sum_sql = "sum(size) OVER (PARTITION BY pattern, bucket ORDER BY draw, size, row) AS running"
    with_offsets = lookup_join(
        bucketed.selectExpr("*", running_sum_sql), bucket_offsets, ["pattern", "bucket"]
    )

    # Double the offsets so that a document's midpoint is an integer.
    midpoint_sql = "(2 * (before + running) - size)"

    def count_crossings(bound: str) -> str:
        return f"(2 * {bound} - {midpoint_sql} + 2 * words - 1) div (2 * words)"

    copies_sql = (
        f"if(size = 0, 0, {count_crossings('arc.high')} - {count_crossings('arc.low')})"
    )
    output_columns = [*docs.columns, "draw", "words", "arcs"]
    shares_sql = f"transform(arcs, arc -> {copies_sql}) AS shares"
    return lookup_join(with_offsets, flows, ["pattern"]).selectExpr(
        *output_columns, shares_sql
    )


def _rebalance_shares(sampled: DataFrame, max_copies: int) -> DataFrame:
    """Rebalance ``shares`` (copies per arc) for patterns with an arc outside its flow tolerance."""

    def rebalance_pattern(swap_pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("size", "descending"),
            ("draw", "ascending"),
            ("row", "ascending"),
        ]
        swap_pool = swap_pool.sort_by(sort_keys)
        sizes, shares = (swap_pool[name].to_pylist() for name in ("size", "shares"))
        deficits = [
            (arc["flow"], arc["lack"]) for arc in swap_pool["misses"][0].as_py()
        ]
        rebalance_copies(
            sizes, shares, deficits, swap_pool["words"][0].as_py(), max_copies
        )
        return pa.table({"row": swap_pool["row"], "mended": shares})

    arcs = sampled.selectExpr(
        "pattern", "size", "shares", "posexplode(arcs) AS (at, arc)"
    )
    arc_totals = arcs.groupBy(
        "pattern", "at", F.expr("arc.high - arc.low AS flow")
    ).agg(F.expr("sum(size * shares[at]) AS taken"))
    deficits_col = F.expr(
        "sort_array(collect_list(struct(at, flow, flow - taken AS lack))) AS misses"
    )
    exceeds_tolerance = (
        f"exists(misses, miss -> abs(miss.lack) > {TOLERANCE} * miss.flow)"
    )
    unbalanced = checkpoint_with_metrics(
        arc_totals.groupBy("pattern").agg(deficits_col).filter(exceeds_tolerance)
    )
    if not unbalanced.rows:
        return sampled

    candidates = lookup_join(
        sampled.filter("size > 0").drop("arcs", "doc_id"), unbalanced, ["pattern"]
    )
    ranks = (
        F.row_number().over(Window.partitionBy("pattern").orderBy(*sort_keys, "row"))
        for sort_keys in ([F.desc("size"), "draw"], ["draw", "size"])
    )
    # Spark pushes the rank limit down into each task, before the shuffle.
    swap_pool = union_all(
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= RESERVE_DOCUMENTS)
        .drop("rank")
        for rank in ranks
    )
    by_pattern = swap_pool.distinct().groupBy("pattern")
    rebalanced = checkpoint_with_metrics(
        by_pattern.applyInArrow(rebalance_pattern, "row long, mended array<long>")
    )
    return join_one_to_one(sampled, rebalanced, "left").withColumn(
        "shares", F.coalesce("mended", "shares")
    )
