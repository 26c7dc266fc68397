import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bandledger.llm import anchors, jobs, radix_sort, suffix_array
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 30])
)


def get_sliding_windows(data: bytes, window: int) -> list[bytes]:
    return [data[i : i + window] for i in range(len(data) - window + 1)]


def brute_force(rows, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        ngram for _, data in encoded for ngram in get_sliding_windows(data, window)
    )
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for i, ngram in enumerate(get_sliding_windows(data, window)):
            if counts[ngram] > 1:
                removed_mask[i : i + window] = b"\1" * window
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), [
            m.span() for m in re.finditer(b"\1+", removed_mask)
        ], remaining_bytes


def assert_matches_brute_force(spark, rows, window):
    deduped_rows = suffix_array.remove_repeated_bytes(
        make_documents_df(spark, rows), window
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


def generate_overlapping_texts(window):
    rng = random.Random(window)

    def generate_letters(length):
        return "".join(rng.choices("abcdefghijklmnop", k=length))

    original = generate_words(rng, 300)
    long_repeat = generate_letters(window + 40)
    short_repeat = generate_letters(window - 1)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 4)))
        for _ in range(12)
    ]
    texts += [
        generate_letters(n * 3) + line + generate_letters(n)
        for n in range(60)
        for line in (long_repeat, short_repeat)
    ]
    for length in (window - 1, window, window + 1):
        passage = generate_letters(length)
        texts += [passage, f"é{passage}è", f"ĩ{passage}é", passage[: length // 2]]
    first = generate_letters(window)
    second = generate_letters(window)
    texts += [
        f"{first}-{first}",
        first + second,
        second,
        "z" * window,
        "y" * (window + 1),
    ]
    return list(enumerate(texts))


@settings(deadline=None, database=None, max_examples=300)
@given(REPETITIVE_CHUNKS.map(b"".join), st.integers(1, 30))
def test_suffixes_are_sorted_and_grouped_by_prefix(data, depth):
    prefixes = get_sliding_windows(data, depth)
    order, group_starts = radix_sort.sort_suffixes(
        np.frombuffer(data, "u1"), np.arange(len(prefixes)), depth
    )
    assert sorted(order) == list(range(len(prefixes)))
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert [prefixes[i] for i in order[group_starts]] == sorted(set(prefixes))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(REPETITIVE_CHUNKS.map(b"".join), min_size=1),
    st.integers(1, 40),
    st.integers(1, 40),
)
def test_identical_windows_share_a_key_and_are_not_undercounted(texts, window, reach):
    texts = [text.ljust(window, b"b") for text in texts]
    partitions = anchors.partition_windows(
        pa.array(texts), window, min(reach, anchors.max_reach(window))
    )
    keyed_windows, key_counts = [], Counter()
    for text_index, start, end, key, count in zip(*partitions):
        keyed_windows += [
            (texts[text_index][i : i + window], key) for i in range(start, end)
        ]
        key_counts[key] += count
    assert [ngram for ngram, _ in keyed_windows] == [
        w for text in texts for w in get_sliding_windows(text, window)
    ]
    assert len(set(keyed_windows)) == len(dict(keyed_windows))
    assert all(
        occurrences <= key_counts[key]
        for (_, key), occurrences in Counter(keyed_windows).items()
    )


@pytest.mark.parametrize("window", [400, 9, 1])
def test_removal_matches_brute_force(spark, window):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(window) + make_edge_case_rows(), window
    )


def test_hot_keys_and_long_texts_are_split(
    spark, monkeypatch, as_if_huge, no_broadcast
):
    monkeypatch.setattr(suffix_array, "KEY_SUFFIXES", 300)
    monkeypatch.setattr(suffix_array, "GROUP_SUFFIXES", 5000)
    long_text = " ".join(
        generate_words(random.Random(1), suffix_array.EXCERPT_BYTES // 4)
    )
    boundary_text = long_text[
        suffix_array.EXCERPT_BYTES - 30 : suffix_array.EXCERPT_BYTES + 90
    ]
    assert_matches_brute_force(
        spark,
        [*generate_overlapping_texts(60), (-1, long_text), (-2, boundary_text)],
        60,
    )


def test_line_shared_by_all_documents_creates_no_hot_key(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "KEY_SUFFIXES", 2000)
    rng = random.Random(2)
    line = generate_words(rng, 60)
    texts = [
        " ".join(generate_words(rng, 70) + line + generate_words(rng, 70))
        for _ in range(300)
    ]
    range_exprs = ["array(0L) AS starts", "array(length(text) - 399L) AS ends"]
    docs = make_documents_df(spark, enumerate(texts))
    candidates_df = docs.selectExpr(
        "doc_id AS row", "binary(text) AS text", *range_exprs
    )
    pieces_df, _ = suffix_array._build_sortable_pieces(candidates_df, 400)
    key_sizes_df = pieces_df.groupBy("key").agg(
        F.expr("sum(length(text) - 399) AS suffixes")
    )
    assert key_sizes_df.agg(F.max("suffixes")).first()[0] <= 2000


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_table_and_null_or_short_texts(spark, rows):
    assert_matches_brute_force(spark, rows, 400)


def test_job_hashes_remaining_bytes(spark, tables_root):
    input_dir = str(tables_root / "sf0.001")
    rows = jobs.read_corpus(spark, input_dir).select("doc_id", "text").collect()
    expected = [
        (*counts, len(spans), hashlib.sha256(remaining_bytes).hexdigest())
        for *counts, spans, remaining_bytes in brute_force(rows, 400)
    ]
    assert_rows_equal(jobs.repeated_bytes(spark, input_dir), expected)
