import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandledger.llm import exact_dedup, jobs, jobs_sql
from bandledger.llm.quotient_filter import QuotientFilter
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import make_documents_df, make_edge_case_rows

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n b",
    " a b",
    "a b ",
    "a b\n",
    "A b",
]
WHITESPACE_VARIANTS += ["a\u00a0b", " ", "ab"]
ROWS = [
    *enumerate(WHITESPACE_VARIANTS),
    *((n, f"text {n % 40}") for n in range(20, 90)),
    *make_edge_case_rows(),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), not i, digest) for i, doc_id in enumerate(ids)
        )


@settings(deadline=None, database=None, max_examples=200)
@given(st.data(), st.sampled_from([1, 3, 9, 33, 60]))
def test_quotient_filter_merge_is_lossless(data, bits):
    entry_strategy = st.tuples(
        st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 3, 700])
    )
    partitions = data.draw(
        st.lists(st.lists(entry_strategy, max_size=30), min_size=1, max_size=4)
    )
    partitions = [
        [value for value, count in partition for _ in range(count)]
        for partition in partitions
    ]
    serialized = [
        QuotientFilter.of(np.array(partition, np.int64), bits).to_bytes()
        for partition in partitions
    ]
    merged = QuotientFilter.merged(map(QuotientFilter.from_bytes, serialized), bits)
    assert list(zip(*merged.items())) == sorted(Counter(sum(partitions, [])).items())


@pytest.mark.parametrize("bits", [56, 4])
def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, bits):
    assert_rows_equal(
        exact_dedup.exact_duplicates(make_documents_df(spark, ROWS), bits),
        brute_force(ROWS),
    )


def test_deduplication_keeps_one_row_per_text_without_broadcast(
    spark, no_broadcast, as_if_huge
):
    rows = ROWS + [(n, "hot") for n in range(200, 300)]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in brute_force(rows) if row[3]],
    )


def test_empty_input_has_no_duplicates(spark):
    assert exact_dedup.exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.exact_copies(spark, data_dir), data_dir, jobs_sql.EXACT_COPIES
    )
