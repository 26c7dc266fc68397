"""The words and misspellings in this file are synthetic test data."""

import random
import re
from collections import Counter

import pytest

from bandledger.llm import jobs, jobs_sql, spelling
from bandledger.llm.corpus import checkpoint_with_metrics
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    table,
)


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(occurrences, shortest):
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if len(w or "") >= shortest and n >= 3
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word in counts:
        most_frequent = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=word
        )
        corrections[word] = (
            most_frequent if counts[most_frequent] >= 2 * counts[word] else None
        )
    for word, correction in corrections.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        yield word, correction, root, counts[word], len(neighbours[word]), counts.get(
            correction
        )


def run_group_variants(spark, occurrences, shortest=5):
    return spelling.group_variants(
        table(spark, zip(occurrences), word="string"), shortest
    )


def generate_dense_vocabulary():
    rng = random.Random(4)
    vocabulary = [
        "".join(rng.choices("ab é😀", k=rng.randint(1, 6))) for _ in range(700)
    ]
    vocabulary += [f"inter{word}ation" for word in vocabulary[:200]]
    return [
        word for word in vocabulary for _ in range(rng.choice((1, 3, 3, 6, 14, 30)))
    ] + [None] * 3


def test_dense_vocabulary_matches_brute_force(spark):
    assert_rows_equal(
        run_group_variants(spark, generate_dense_vocabulary(), 1),
        brute_force(generate_dense_vocabulary(), 1),
    )


def test_oversized_blocks_are_split_without_losing_matches(
    spark, monkeypatch, as_if_huge, no_broadcast
):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 30)
    monkeypatch.setattr(spelling, "GROUP_WORDS", 200)
    assert_rows_equal(
        run_group_variants(spark, generate_dense_vocabulary(), 2),
        brute_force(generate_dense_vocabulary(), 2),
    )
    counts_df = table(
        spark, Counter(generate_dense_vocabulary()).items(), word="string", n="int64"
    )
    blocks_df = spelling._assign_blocks(
        checkpoint_with_metrics(counts_df.select("word", "n").dropna())
    )
    assert blocks_df.groupBy("block").count().filter("count > 30").isEmpty()


def test_handles_chains_ties_transpositions_and_very_long_words(spark):
    counts = {"chain" + "s" * n: 3 << n for n in range(7)}
    counts |= {
        "tiesa": 3,
        "tiesé": 6,
        "tiesz": 6,
        "forms": 3,
        "froms": 50,
        "rarer": 2,
        "tiny": 9,
    }
    counts |= {"x" * 20_000: 3, "x" * 20_001: 6, "x" * 19_998 + "yy": 3}
    occurrences = list(Counter(counts).elements())
    result_df = run_group_variants(spark, occurrences)
    assert_rows_equal(result_df, brute_force(occurrences, 5))
    rows = {row.word: row[1:] for row in result_df.collect()}
    assert rows["chain"] == ("chains", "chainssssss", 3, 1, 6)
    assert rows["tiesa"] == ("tiesz", "tiesz", 3, 2, 6)
    assert rows["forms"] == (None, "forms", 3, 0, None)


def test_extract_words_keeps_latin_letters_and_lowercases_only_ascii(spark):
    docs = make_documents_df(
        spark, [(1, "ÉcOle d'été×x 9Lives_ŒUF"), (2, None), *[(None, "No")] * 2]
    )
    expected_words = ["École", "d", "été×x", "lives", "uf"]
    assert_rows_equal(
        spelling.extract_words(docs),
        [*((1, word) for word in expected_words), *[(None, "no")] * 2],
    )


@pytest.mark.parametrize("shortest", [1, 3])
def test_extract_words_matches_reference_regex(spark, shortest):
    rng = random.Random(5)
    alphabet = [*map(chr, range(0x180)), *"aZéÀÿ" * 60, "😀", "€"]
    rows = [
        (n, "".join(rng.choices(alphabet, k=n))) for n in range(300)
    ] + make_edge_case_rows()
    pattern = f"[a-zÀ-ÿ]{{{shortest},}}"
    expected = [
        (n, word)
        for n, text in rows
        for word in re.findall(pattern, lowercase_ascii(text))
    ]
    assert_rows_equal(
        spelling.extract_words(make_documents_df(spark, rows), shortest), expected
    )


def test_invalid_utf8_terminates_a_word(spark):
    # Synthetic input: an accented letter's lead byte without its continuation byte.
    malformed_df = table(
        spark, [(1, b"caf\xc3Bar\xa9x\xc3")], doc_id="int64", text="binary"
    )
    assert_rows_equal(
        spelling.extract_words(malformed_df), [(1, "caf"), (1, "bar"), (1, "x")]
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_corpus_without_frequent_words_has_no_variants(spark, rows):
    assert (
        spelling.group_variants(
            spelling.extract_words(make_documents_df(spark, rows))
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, data_dir):
    result_df = jobs.spelling_variants(spark, data_dir)
    assert_matches_sql(result_df, data_dir, jobs_sql.SPELLING_VARIANTS)
