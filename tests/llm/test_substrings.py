import random
from collections import Counter

import pyarrow as pa
import pytest

from bandledger.llm import jobs, jobs_sql, substrings
from bandledger.llm.words import Words
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    words,
)


def brute_force(rows, window):
    def get_ngrams(tokens):
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words(text)))
    for doc_id, text in rows:
        tokens = words(text)
        starts = [i for i, ngram in enumerate(get_ngrams(tokens)) if counts[ngram] > 1]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        remaining_words = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        yield doc_id, len(tokens), len(removed_positions), " ".join(remaining_words)


def generate_overlapping_texts(window):
    rng = random.Random(window)
    original = generate_words(rng, 150)
    shared_passage = generate_words(rng, window + 3)
    texts = [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(15)]
    texts += [
        generate_words(rng, n % 7) + shared_passage + generate_words(rng, n % 5, 2)
        for n in range(60)
    ]
    for length in (window - 1, window, window + 1):
        passage = generate_words(rng, length)
        texts += [
            passage,
            generate_words(rng, 9) + passage,
            passage[:-1] + generate_words(rng, 5),
        ]
    intra_doc_repeat = generate_words(rng, window)
    texts += [
        intra_doc_repeat + ["between"] + intra_doc_repeat,
        *(generate_words(rng, 80, 2) for _ in range(10)),
    ]
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    "window, group_suffixes", [(35, 2_000_000), (35, 256), (6, 512), (1, 512)]
)
def test_removal_matches_brute_force(
    spark, request, monkeypatch, window, group_suffixes
):
    monkeypatch.setattr(substrings, "GROUP_SUFFIXES", group_suffixes)
    if window == 6:
        request.getfixturevalue("as_if_huge")
    rows = generate_overlapping_texts(window) + make_edge_case_rows()
    deduped_df = substrings.remove_repeated_passages(
        make_documents_df(spark, rows), window
    )
    assert_rows_equal(deduped_df.drop("removed"), brute_force(rows, window))


@pytest.mark.parametrize("copies", [1, 2])
def test_detects_repeat_after_truncated_hash_collision(spark, monkeypatch, copies):
    monkeypatch.setattr(substrings, "SOUGHT_WINDOWS", 200)
    first_hash, second_hash = Words.split(pa.array(["w82038 w227174"])).hashed().hashes
    assert (
        first_hash != second_hash
        and first_hash & 0xFFFFFFFF == second_hash & 0xFFFFFFFF
    )
    passage = [f"p{n}" for n in range(200)]
    texts = [
        ["w82038", *passage],
        *[["w227174", *passage]] * copies,
        ["w82038", *passage[:34]],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    deduped_df = substrings.remove_repeated_passages(make_documents_df(spark, rows), 35)
    assert_rows_equal(deduped_df.drop("removed"), brute_force(rows, 35))


def test_internal_nodes_are_maximal_repeats(spark):
    docs = make_documents_df(
        spark, enumerate(["x a b c d e y", "z a b c d e", "a b c q", "a b r"], 1)
    )
    assert_rows_equal(
        substrings.find_maximal_repeats(docs, 3), [("a b c d e", 5, 2), ("a b c", 3, 3)]
    )
    spans = dict(
        substrings.remove_repeated_passages(docs, 3)
        .select("doc_id", "removed")
        .collect()
    )
    assert spans == {1: [(1, 6)], 2: [(1, 6)], 3: [(0, 3)], 4: []}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    deduped_df = substrings.remove_repeated_passages(make_documents_df(spark, rows))
    assert_rows_equal(deduped_df.drop("removed"), brute_force(rows, 50))


def test_job_matches_reference_sql(spark, tables_root):
    input_dir = str(tables_root / "sf0.001")
    assert_matches_sql(
        jobs.repeated_passages(spark, input_dir), input_dir, jobs_sql.REPEATED_PASSAGES
    )
