import math
import random
from collections import Counter

import pytest

from bandledger.llm import backoff, jobs
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_words,
    words,
)


def count_ngrams(text, order):
    tokens = words(lowercase_ascii(text))
    widths = range(1, order + 1)
    counts = Counter(
        tuple(tokens[i : i + n]) for n in widths for i in range(len(tokens) - n + 1)
    )
    counts[()] = len(tokens)
    return counts


def brute_force(rows, order, corpus=None):
    counts = Counter()
    for _, text in rows if corpus is None else corpus:
        counts.update(count_ngrams(text, order))
    for doc_id, text in rows:
        held_out = count_ngrams(text, order) if corpus is None else Counter()
        tokens = words(lowercase_ascii(text))
        score = 0.0
        num_backed_off = 0
        num_unknown = 0
        for end in range(1, len(tokens) + 1):
            ngram = full_ngram = tuple(tokens[max(end - order, 0) : end])
            while ngram and counts[ngram] == held_out[ngram]:
                ngram = ngram[1:]
            ngram_count = counts[ngram] - held_out[ngram] if ngram else 1
            context_count = max(counts[ngram[:-1]] - held_out[ngram[:-1]], 1)
            score += math.log10(
                0.4 ** (len(full_ngram) - len(ngram)) * ngram_count / context_count
            )
            num_backed_off = num_backed_off + (ngram != full_ngram)
            num_unknown = num_unknown + (not ngram)
        perplexity = 10 ** (-score / len(tokens)) if tokens else None
        yield doc_id, len(tokens), score, perplexity, num_backed_off, num_unknown


def generate_corpus(seed):
    rng = random.Random(seed)
    return [
        (n, " ".join(generate_words(rng, rng.randint(1, 80), 12 + n)))
        for n in range(60)
    ]


def test_leave_one_out_scores_match_brute_force(spark, as_if_huge):
    rows = generate_corpus(1) + make_edge_case_rows()
    assert_rows_equal(
        backoff.score_documents(make_documents_df(spark, rows)), brute_force(rows, 3)
    )


@pytest.mark.parametrize("corpus, order", [(generate_corpus(2), 4), ([], 1)])
def test_scores_documents_against_reference_corpus(spark, corpus, order):
    scores_df = backoff.score_documents(
        make_documents_df(spark, generate_corpus(3)),
        make_documents_df(spark, corpus),
        order,
    )
    assert_rows_equal(scores_df, brute_force(generate_corpus(3), order, corpus))


def test_score_matches_hand_computed_value(spark):
    corpus_df = make_documents_df(spark, [(1, "a b a c")])
    (row,) = backoff.score_documents(
        make_documents_df(spark, [(2, "A b c z")]), corpus_df, order=2
    ).collect()
    assert 10**row.log10_score == pytest.approx(
        2 / 4 * 1 / 2 * (0.4 * 1 / 4) * (0.16 * 1 / 4)
    )
    assert (row.n_backed_off, row.n_unknown) == (2, 1)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows_equal(
        backoff.score_documents(make_documents_df(spark, rows), order=2),
        brute_force(rows, 2),
    )


def test_job_scores_edge_cases_with_trigrams(spark, tmp_path):
    rows = generate_corpus(4) + make_edge_case_rows()
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        jobs.language_model_scores(spark, str(tmp_path)), brute_force(rows, 3)
    )
