"""Language-model scoring with stupid backoff (Brants et al., EMNLP 2007), implemented with joins.

Each n-gram order has a hash-partitioned count table. The documents' exploded n-grams are
joined to it, and the word scores are summed per document. No model is broadcast or collected.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.llm import ngram_counts
from bandledger.llm.arrays import run_bounds, segment_sums
from bandledger.llm.corpus import checkpoint_table, text_or_empty
from bandledger.llm.words import Sequences

SCORES_SCHEMA = (
    "doc_id long, n_words long, log10_score double, perplexity double,"
    " n_backed_off long, n_unknown long"
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each (doc_id, text) row against the n-gram counts of a reference corpus.

    A word scores ``count(context, word) / count(context)`` for the longest context seen with it in
    the corpus, using up to ``order - 1`` preceding words of its document. The score is multiplied
    by ``backoff`` for each context word dropped. For unigrams, the denominator is the corpus word
    count; an out-of-vocabulary word backs off once more and gets a count of one. Text is tokenized
    on whitespace, with ASCII-only case folding.

    Without ``corpus``, each document is scored against all the *other* rows of ``docs``
    (leave-one-out). If it were included, its own n-grams would always match, and repetitive
    low-quality text would score best.

    Returns one row per input row, including null and duplicate ids: the summed ``log10_score``,
    ``perplexity`` (lower is more typical; the scores are not normalised), and the counts of
    backed-off and unknown words. Text that is null or has no words scores 0 with null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff above 0 and at most 1"
        )
    held_out = corpus is None
    doc_chunks = _tokenize_documents(docs)
    corpus_chunks = doc_chunks if held_out else _tokenize_documents(corpus)
    corpus_word_count = ngram_counts.count_words(corpus_chunks)
    query_word_count = 0 if held_out else ngram_counts.count_words(doc_chunks)
    route = ngram_counts.plan_count_table_route(
        doc_chunks, max(corpus_word_count, query_word_count)
    )

    joined_counts = []
    for width in range(1, order + 1):
        doc_ngrams = ngram_counts.explode_ngrams(
            doc_chunks, partial(_ngrams, width=width), route
        )
        if held_out:
            # Prune singletons: they occur in no other document, so they score like unseen n-grams.
            count_table = ngram_counts.build_count_table(doc_ngrams, least_count=2)
        else:
            corpus_ngrams = ngram_counts.explode_ngrams(
                corpus_chunks, partial(_ngrams, width=width), route
            )
            count_table = ngram_counts.build_count_table(corpus_ngrams)
        joined_counts.append(
            checkpoint_table(ngram_counts.join_counts(doc_ngrams, count_table))
        )
    summarize = partial(
        _sum_scores, total=corpus_word_count, backoff=backoff, held_out=held_out
    )
    return ngram_counts.summarize_per_document(
        doc_chunks, joined_counts, summarize, SCORES_SCHEMA
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long").alias("key"), text_or_empty().alias("text")
    )
    return checkpoint_table(ngram_counts.tokenize(texts, fold_case=True))


def _ngrams(words: Sequences, width: int) -> np.ndarray:
    return words.windows(width)[words.window_starts(width)]


def _counts_by_last_word(
    words: Sequences, width: int, counts: np.ndarray, held_out: bool
) -> np.ndarray:
    """Return the corpus count of the n-gram ending at each word, or 0 if none ends there."""
    starts = words.window_starts(width)
    _, ngram_ids = np.unique(_ngrams(words, width), return_inverse=True)
    sorted_pairs = np.sort(ngram_ids << 32 | starts)
    ngram_ids = sorted_pairs >> 32
    starts = sorted_pairs & 0xFFFFFFFF
    corpus_counts = counts[ngram_ids]
    if held_out:
        in_doc_counts = np.diff(run_bounds(ngram_ids << 32 | words.owners()[starts]))
        corpus_counts = np.maximum(
            corpus_counts - np.repeat(in_doc_counts, in_doc_counts), 0
        )
    counts_by_position = np.zeros(len(words.hashes), np.int64)
    counts_by_position[starts + width - 1] = corpus_counts
    return counts_by_position


def _sum_scores(
    ids: pa.Array,
    words: Sequences,
    counts: list[np.ndarray],
    total: int,
    backoff: float,
    held_out: bool,
) -> pa.Table:
    doc_idx, lengths = words.owners(), words.lengths
    context_counts = np.maximum(total - held_out * lengths, 1)[doc_idx]
    relative_freq = 1 / context_counts
    matched_order = np.zeros(len(doc_idx), np.int64)
    for width, corpus_counts in enumerate(counts, 1):
        counts_by_position = _counts_by_last_word(words, width, corpus_counts, held_out)
        is_match = (counts_by_position > 0) & (context_counts > 0)
        np.divide(counts_by_position, context_counts, out=relative_freq, where=is_match)
        matched_order[is_match] = width
        context_counts = np.roll(counts_by_position, 1)

    backoff_steps = (
        np.minimum(np.arange(len(doc_idx)) - words.bounds[doc_idx] + 1, len(counts))
        - matched_order
    )
    word_scores = np.log10(relative_freq) + backoff_steps * np.log10(backoff)
    doc_scores = np.bincount(doc_idx, word_scores, len(lengths)).astype(float)
    return pa.table(
        {
            "doc_id": ids,
            "n_words": lengths,
            "log10_score": doc_scores,
            "perplexity": pa.array(
                10 ** (-doc_scores / np.maximum(lengths, 1)), mask=lengths == 0
            ),
            "n_backed_off": segment_sums(backoff_steps > 0, words.bounds),
            "n_unknown": segment_sums(matched_order == 0, words.bounds),
        }
    )
