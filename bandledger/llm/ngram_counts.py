"""Corpus-wide n-gram counts, as hash-partitioned tables joined to each document's n-grams.

Texts are tokenised once into *chunks* of about a million words. A chunk's n-grams are exploded and
pre-aggregated before any shuffle, so frequent words do not cause partition skew. The join returns
one count per distinct n-gram to the requesting chunk, ordered by hash.

On a multi-hop route, each intermediate partition acts as a larger chunk: it aggregates incoming
counts, requests each distinct n-gram once from the next hop, and propagates the responses back.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.llm import arrays
from bandledger.llm.corpus import repartition_if_small
from bandledger.llm.routing import (
    BLOCK_SCHEMA,
    Route,
    get_sender_address,
    partition_into_blocks,
    concat_blocks,
)
from bandledger.llm.words import Sequences, Words
from bandledger.operators.joins import union_all

# Maximum number of input n-gram entries per count table partition.
ENTRIES_PER_PARTITION = 2_000_000

_REQUEST_SCHEMA = f"{BLOCK_SCHEMA}, chunk long"

# Extracts the hashes of the n-grams to count from a chunk's words.
NgramExtractor = Callable[[Sequences], np.ndarray]


def tokenize(texts_df: DataFrame, fold_case: bool) -> DataFrame:
    """Tokenise (key, text) rows into chunks. Materialise them before use to keep their ids stable."""

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = Words.split(batch["text"]).hashed(fold_case)
            vocabulary, codes = np.unique(words.hashes, return_inverse=True)
            yield pa.record_batch(
                {
                    "keys": arrays.lists(batch["key"], np.array([0, len(batch)])),
                    "n_words": [len(codes)],
                    "bounds": [arrays.compress_columns(words.bounds, rising=True)],
                    "vocabulary": [arrays.compress_columns(vocabulary, rising=True)],
                    "codes": [arrays.compress_columns(codes)],
                }
            )

    key_type = texts_df.schema["key"].dataType.simpleString()
    schema = f"keys array<{key_type}>, n_words long, bounds binary, vocabulary binary, codes binary"
    chunks_df = repartition_if_small(texts_df).mapInArrow(to_chunks, schema)
    return chunks_df.withColumn("chunk", F.monotonically_increasing_id())


def count_words(chunks_df: DataFrame) -> int:
    """Return the total number of words in the materialised chunks."""
    return chunks_df.agg(F.sum("n_words")).first()[0] or 0


def plan_count_table_route(chunks_df: DataFrame, num_words: int) -> Route:
    """Plan the shuffle route to the n-gram hash partitions, sized for ``num_words`` words."""
    return Route.for_entries(chunks_df.sparkSession, num_words, ENTRIES_PER_PARTITION)


def explode_ngrams(
    chunks_df: DataFrame, extract_ngrams: NgramExtractor, route: Route
) -> list[DataFrame]:
    """Return, per hop, the blocks of distinct n-grams and partial counts sent by each ``chunk``."""

    def build_requests(
        keys: np.ndarray, counts: np.ndarray, chunk_id: int, hop: int
    ) -> pa.RecordBatch:
        sender = get_sender_address(chunk_id) if hop == 1 else chunk_id
        blocks = partition_into_blocks(
            route.stops(route.part_of(keys), sender, hop), keys, counts
        )
        return blocks.append_column("chunk", pa.repeat(chunk_id, len(blocks)))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk_id in enumerate(batch["chunk"].to_pylist()):
                yield build_requests(
                    *np.unique(
                        extract_ngrams(_decode_words(batch, row)), return_counts=True
                    ),
                    chunk_id,
                    1,
                )

    def aggregate_hop(requests_df: DataFrame, hop: int) -> DataFrame:
        def merge_requests(blocks: pa.Table) -> pa.Table:
            return pa.table(
                build_requests(
                    *_sum_ngram_counts(blocks), blocks["part"][0].as_py(), hop
                )
            )

        return requests_df.groupBy("part").applyInArrow(merge_requests, _REQUEST_SCHEMA)

    hop_dfs = [chunks_df.drop("keys").mapInArrow(explode, _REQUEST_SCHEMA)]
    for hop in range(2, route.hops + 1):
        hop_dfs.append(aggregate_hop(hop_dfs[-1], hop))
    return hop_dfs


def build_count_table(hop_dfs: Sequence[DataFrame], least_count: int = 1) -> DataFrame:
    """Build one block of n-gram counts per hash partition, dropping counts below ``least_count``."""

    def aggregate_counts(blocks: pa.Table) -> pa.Table:
        keys, totals = _sum_ngram_counts(blocks)
        is_frequent = totals >= least_count
        block = arrays.compress_columns(
            keys[is_frequent], totals[is_frequent], rising=True
        )
        return pa.table({"part": blocks["part"][:1], "block": [block]})

    return hop_dfs[-1].groupBy("part").applyInArrow(aggregate_counts, BLOCK_SCHEMA)


def join_counts(hop_dfs: Sequence[DataFrame], table: DataFrame) -> DataFrame:
    """Left-join exploded n-grams to a co-partitioned count table. Unmatched n-grams get count 0."""

    def join_partition(requests: pa.Table, count_blocks: pa.Table) -> pa.Table:
        return _lookup_counts(
            requests,
            *(
                concat_blocks(count_blocks)
                if len(count_blocks)
                else np.zeros((2, 0), np.int64)
            ),
        )

    def propagate_counts(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _lookup_counts(
            requests,
            _sum_ngram_counts(requests)[0],
            concat_blocks(responses.sort_by("part"))[0],
        )

    *earlier_hops, last_hop = (
        hop_df.toDF(*hop_df.columns).groupBy("part") for hop_df in hop_dfs
    )
    joined_df = last_hop.cogroup(table.groupBy("part")).applyInArrow(
        join_partition, _REQUEST_SCHEMA
    )
    for grouped_requests in reversed(earlier_hops):
        grouped_responses = joined_df.withColumn(
            "chunk", F.col("chunk").cast("int")
        ).groupBy("chunk")
        joined_df = grouped_requests.cogroup(grouped_responses).applyInArrow(
            propagate_counts, _REQUEST_SCHEMA
        )
    return joined_df


def summarize_per_document(
    chunks_df: DataFrame,
    joined_dfs: Sequence[DataFrame],
    summarize: Callable[[pa.Array, Sequences, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the results of :func:`join_counts` with their chunks to compute document summaries.

    ``summarize`` receives a chunk's keys and words and, for each join, the corpus counts of the
    chunk's distinct n-grams in ascending hash order.
    """
    join_ids = range(len(joined_dfs))

    def summarize_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        blocks_per_join = (
            responses.filter(pc.field("join") == join_id).sort_by("part")
            for join_id in join_ids
        )
        counts = [
            concat_blocks(blocks)[0] if len(blocks) else np.zeros(0, np.int64)
            for blocks in blocks_per_join
        ]
        return summarize(chunk["keys"][0].values, _decode_words(chunk, 0), counts)

    responses_df = union_all(
        joined_dfs[join_id].withColumn("join", F.lit(join_id)) for join_id in join_ids
    )
    return (
        chunks_df.groupBy("chunk")
        .cogroup(responses_df.groupBy("chunk"))
        .applyInArrow(summarize_chunk, schema)
    )


def _sum_ngram_counts(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes in ``blocks``, sorted ascending, and their total counts."""
    keys, counts = concat_blocks(blocks)
    order = np.argsort(keys)
    bounds = arrays.run_bounds(keys[order])
    return keys[order[bounds[:-1]]], arrays.segment_sums(counts[order], bounds)


def _lookup_counts(
    requests: pa.Table, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    totals = np.append(totals, 0)
    requested_ngrams = (
        arrays.decompress_columns(block.as_py())[0] for block in requests["block"]
    )
    responses = [
        arrays.compress_columns(totals[arrays.find(keys, ngrams)])
        for ngrams in requested_ngrams
    ]
    return requests.set_column(1, "block", pa.array(responses, pa.binary()))


def _decode_words(chunks: pa.Table | pa.RecordBatch, row: int) -> Sequences:
    bounds, vocabulary, codes = (
        arrays.decompress_columns(chunks[name][row].as_py())[0]
        for name in ("bounds", "vocabulary", "codes")
    )
    return Sequences(vocabulary[codes], bounds)
