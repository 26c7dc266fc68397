"""Group spelling variants under their more frequent forms using blocked Gram matrices.

A single edit changes a word's letter-count vector by a squared distance of at most two. The vectors
of a block of words form a matrix, so one matrix product gives all pairwise distances, and only the
few remaining candidate pairs are compared character by character.

A block holds words of two adjacent lengths. An oversized block is split without losing any pairs:
the edit falls in one half of the word, and the words must match outside that half. Splitting
repeats until every block is small, so the cost is linear in vocabulary size rather than quadratic.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.llm import arrays
from bandledger.llm.corpus import (
    join_one_to_one,
    checkpoint_with_metrics,
    repartition_if_small,
    text_or_empty,
)
from bandledger.llm.words import Words, to_space_delimited_bytes
from bandledger.operators.joins import lookup_join, union_all
from bandledger.workspace import MaterializedTable

# Approximate number of bytes of text tokenized at once.
SPLIT_BYTES = 1 << 19
# Blocks with more words than this are split.
BLOCK_WORDS = 4096
# Approximate number of words a task holds in memory, and the number of rows per matrix product.
GROUP_WORDS = 100_000
TILE_WORDS = 256


def extract_words(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """Return one (doc_id, word) row per maximal run of at least ``shortest`` letters.

    Letters are A to Z (converted to lowercase), a to z and U+00C0 to U+00FF. Null or empty text
    produces no rows, and invalid UTF-8 bytes end a run.
    """
    texts = repartition_if_small(docs.select("doc_id", text_or_empty().alias("text")))
    schema = texts.select("doc_id").schema.add("word", "string")
    return texts.mapInArrow(partial(_extract_word_batches, shortest=shortest), schema)


def _extract_word_batches(
    batches: Iterator[pa.RecordBatch], shortest: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches, SPLIT_BYTES):
        data, offsets = to_space_delimited_bytes(chunk["text"])
        is_ascii_letter = (data | 0x20) - ord("a") < 26
        # UTF-8 encodes U+00C0 to U+00FF as the byte C3 followed by any continuation byte.
        is_latin1_lead = (data == 0xC3) & (np.roll(data, -1) >> 6 == 0b10)
        is_word_byte = is_ascii_letter | is_latin1_lead | np.roll(is_latin1_lead, 1)
        runs = Words.runs(data, offsets, is_word_byte)
        letters = (data | is_ascii_letter.view(np.uint8) << 5)[is_word_byte]
        words = arrays.binaries(
            letters, arrays.lengths_to_offsets(runs.ends - runs.starts)
        ).cast("string")
        doc_indices = np.repeat(np.arange(len(chunk)), np.diff(runs.bounds))
        word_batch = pa.record_batch(
            {"doc_id": chunk["doc_id"].take(doc_indices), "word": words}
        )
        yield word_batch.filter(pc.greater_equal(pc.utf8_length(words), shortest))


def group_variants(
    occurrences: DataFrame,
    shortest: int = 5,
    least_count: int = 3,
    min_count_ratio: int = 2,
) -> DataFrame:
    """Count the values in the ``word`` column and map each word to its likely correct spelling.

    Only words with at least ``shortest`` code points and ``least_count`` occurrences are included.
    Two words are *neighbors* if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbor (ties broken by code point order), provided that
    neighbor is at least ``min_count_ratio`` times as frequent; otherwise it is null. Its ``root``
    is the last word in the chain of forms.

    Returns word, form, root, ``n`` (occurrence count), ``n_near`` and ``form_n``. Duplicate rows
    are all counted, null words are ignored, and there is no maximum word length.
    """
    if shortest < 1 or min_count_ratio <= 1:
        raise ValueError(
            "Words need a letter, and a form must be commoner than its variants"
        )
    counts = occurrences.filter(F.length("word") >= shortest).groupBy("word").count()
    words = checkpoint_with_metrics(
        counts.toDF("word", "n").filter(F.col("n") >= least_count)
    )

    symmetric_pairs_expr = (
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    neighbors = (
        find_single_edit_pairs(words)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-near_n AS rarity, near)) AS best"),
        )
    )
    is_dominant = -F.col("best.rarity") >= F.col("n") * min_count_ratio
    words_with_forms = join_one_to_one(
        words.frame, checkpoint_with_metrics(neighbors), "left", "word"
    ).select(
        "word",
        F.when(is_dominant, F.col("best.near")).alias("form"),
        F.when(is_dominant, F.col("best.near")).otherwise(F.col("word")).alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, -F.col("best.rarity")).alias("form_n"),
    )
    return _resolve_roots(checkpoint_with_metrics(words_with_forms).frame)


def find_single_edit_pairs(words: MaterializedTable) -> DataFrame:
    """Return each pair of distinct words at edit distance one once, as (word, n, other, other_n)."""
    num_partitions = words.rows // GROUP_WORDS + 1
    return (
        _assign_blocks(words)
        .withColumn("part", F.pmod("block", F.lit(num_partitions)))
        .groupBy("length", "part")
        .applyInArrow(
            _find_pairs_in_blocks, "word string, n long, other string, other_n long"
        )
    )


def _assign_blocks(words: MaterializedTable) -> DataFrame:
    """Assign each word to the blocks for its own ``length`` and for that length minus one.

    Each block is responsible for the pairs whose first mismatch is in ``[low, high)``.
    """
    block_key = F.expr(
        "xxhash64(length, low, high, left(word, low), right(word, length - high))"
    )
    members = (
        words.frame.selectExpr(
            "*", "explode(array(length(word), length(word) - 1)) AS length"
        )
        .selectExpr("*", "0 AS low", "length AS high")
        .withColumn("block", block_key)
    )
    finalized_dfs, max_block_size = [], words.rows
    while max_block_size > BLOCK_WORDS:
        sizes = members.filter("high - low > 1").groupBy("block").count()
        oversized = checkpoint_with_metrics(
            sizes.filter(F.col("count") > BLOCK_WORDS), most=F.max("count")
        )
        if not (max_block_size := oversized.measures["most"]):
            break
        finalized_dfs.append(lookup_join(members, oversized, ["block"], "left_anti"))
        midpoint = "int((low + high) div 2)"
        split_members = lookup_join(
            members, oversized, ["block"], "left_semi"
        ).selectExpr(
            "word",
            "n",
            "length",
            f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
        )
        members = checkpoint_with_metrics(
            split_members.withColumn("block", block_key)
        ).frame
    return union_all([*finalized_dfs, members])


def _find_pairs_in_blocks(members: pa.Table) -> pa.Table:
    """Find the single-edit pairs within each block. All blocks have the same ``length``."""
    members = members.sort_by("block")
    length = members["length"][0].as_py()
    words = members["word"].to_pylist()
    is_longer = np.array([len(word) > length for word in words])
    padded = "".join(word.ljust(length + 1) for word in words).encode("utf-32-le")
    code_points = np.frombuffer(padded, "<u4").reshape(len(words), length + 1)
    low, high, block_ids = (
        members[name].to_numpy() for name in ("low", "high", "block")
    )

    pairs = [np.empty((2, 0), np.int64)]
    for left, right in _find_candidate_pairs(
        _count_letters(code_points, is_longer), is_longer, block_ids
    ):
        edit_pos, is_match = _check_single_edits(
            code_points[left, :-1], code_points[right], is_longer[right]
        )
        keep_mask = is_match & (low[left] <= edit_pos) & (edit_pos < high[left])
        pairs.append(np.array([left[keep_mask], right[keep_mask]]))
    left, right = (
        members.select(["word", "n"]).take(indices) for indices in np.hstack(pairs)
    )
    return pa.table([*left.columns, *right.columns], ["word", "n", "other", "other_n"])


def _count_letters(code_points: np.ndarray, is_longer: np.ndarray) -> np.ndarray:
    """Build a word-by-letter count matrix. Products of these counts are exact in float64."""
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    flat_indices = letter_indices + len(alphabet) * np.arange(len(code_points))[:, None]
    unpadded_indices = np.append(flat_indices[:, :-1], flat_indices[is_longer, -1])
    counts = np.bincount(unpadded_indices, minlength=len(code_points) * len(alphabet))
    return counts.reshape(len(code_points), -1).astype(np.float64)


def _find_candidate_pairs(
    counts: np.ndarray, is_longer: np.ndarray, block_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each shorter word with words in its block within squared distance two, tile by tile."""
    sq_norms = np.einsum("ij,ij->i", counts, counts)
    shorter_indices = np.flatnonzero(~is_longer)
    for offset in range(0, len(shorter_indices), TILE_WORDS):
        tile = shorter_indices[offset : offset + TILE_WORDS]
        start = np.searchsorted(block_ids, block_ids[tile[0]])
        end = np.searchsorted(block_ids, block_ids[tile[-1]], "right")
        gram = counts[tile] @ counts[start:end].T
        rows, columns = np.nonzero(
            sq_norms[tile, None] + sq_norms[start:end] - 2 * gram <= 2
        )
        left, right = tile[rows], start + columns
        is_candidate = (block_ids[left] == block_ids[right]) & (
            is_longer[right] | (left < right)
        )
        yield left[is_candidate], right[is_candidate]


def _check_single_edits(
    words: np.ndarray, other_words: np.ndarray, is_longer: np.ndarray
) -> tuple:
    """Return the first mismatch of each pair of distinct words, and whether it is the only edit."""
    length = words.shape[1]
    prefix_len = np.logical_and.accumulate(words == other_words[:, :-1], axis=1).sum(
        axis=1
    )
    right_aligned = np.where(
        is_longer[:, None], other_words[:, 1:], other_words[:, :-1]
    )
    suffix_len = np.logical_and.accumulate(
        (words == right_aligned)[:, ::-1], axis=1
    ).sum(axis=1)
    return (
        np.minimum(prefix_len, length - 1),
        prefix_len + suffix_len + ~is_longer >= length,
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain, so chains are short."""
    while True:
        next_roots = words.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        joined = lookup_join(
            words, checkpoint_with_metrics(next_roots), ["root"], "left"
        )
        checkpoint = checkpoint_with_metrics(joined, jumps=F.count("further"))
        words = checkpoint.frame.withColumn(
            "root", F.coalesce("further", "root")
        ).select(words.columns)
        if not checkpoint.measures["jumps"]:
            return words
