"""All names, addresses, numbers and secrets in this file are synthetic test data."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandledger.llm import jobs, pii, skip_chain
from bandledger.llm.pii_examples import inject_synthetic_examples
from bandledger.llm.pii_patterns import KINDS, find_pattern_spans
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.llm.ordinary_text import SENTENCES


def find_regex_matches(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(int(c) for i, d in enumerate(digits[::-1]) for c in str(d << i % 2))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    docs = jobs.read_corpus(spark, data_dir).filter("doc_id < 700")
    return pii.train_tagger(docs, dictionary=jobs.read_dictionary())


def extract_mentions(tagger, text):
    spans = tagger.spans(pa.array([text]), 0.7)
    return [(kind, text[start:end]) for _, (kind, start, end) in spans]


TEXT_FRAGMENTS = [
    *"@.+- ()é\n",
    "a",
    "a@b.c",
    "1.2.3",
    "0255",
    "256",
    "4111",
    "1111",
    "4111" + " 1111" * 3,
]


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_regex_matches(text)


def test_patterns_run_in_linear_time_on_very_long_words():
    assert (
        find_pattern_spans(
            "a" * 10**6 + " @b.c " + "1" * 10**6 + ".1.1.1 " + "+1" * 10**5
        )
        == []
    )


@pytest.mark.parametrize("skips, tolerance", [([], 1e-2), ([(0, 3), (1, 4)], 5e-2)])
def test_belief_propagation_approximates_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    potentials = rng.normal(size=(2, 3, 3)) * 0.7
    pairs = [[(n, n + 1) for n in range(4)], skips]
    exact = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        pairwise_score = sum(
            potentials[k][labels[a], labels[b]] for k in (0, 1) for a, b in pairs[k]
        )
        exact[labels, range(5)] += np.exp(
            pairwise_score + scores[labels, range(5)].sum()
        )
    edges = [tuple(np.array(edge_list, int).reshape(-1, 2).T) for edge_list in pairs]
    beliefs = np.exp(skip_chain.propagate_beliefs(scores, edges, potentials)[0])
    assert beliefs / beliefs.sum(axis=0) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_detects_held_out_mentions(spark, data_dir, tagger):
    held_out_rows = jobs.read_corpus(spark, data_dir).filter("doc_id >= 700").collect()
    dictionary = jobs.read_dictionary()
    examples = [
        inject_synthetic_examples(row.text, 10_000 + row.doc_id, dictionary)
        for row in held_out_rows
    ]
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    predicted = set(tagger.spans(pa.array([text for text, _ in examples]), 0.7))
    assert len(predicted & expected) > 0.93 * len(predicted) and len(
        predicted & expected
    ) > 0.85 * len(expected)


def compute_precision_recall(tagger, sentences):
    """Return word-level precision and recall for person names."""
    expected, predicted = set(), set()
    for i, annotated in enumerate(sentences):
        expected |= {
            (i, w) for name in re.findall(r"\[(.*?)]", annotated) for w in name.split()
        }
        mentions = extract_mentions(tagger, re.sub(r"[][]", "", annotated))
        predicted |= {(i, word) for _, mention in mentions for word in mention.split()}
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )


def test_detects_person_names_in_ordinary_sentences(tagger):
    precision, recall = compute_precision_recall(tagger, SENTENCES)
    assert precision >= 0.8 and recall >= 0.8


def test_skip_edges_link_inflected_forms_of_a_name(tagger):
    def compute_last_token_odds(first_mention):
        text = (
            f"to Dr. {first_mention}, "
            + "it was late. " * 40
            + "and then Quillfeathers left"
        )
        probability = tagger.model.marginals(
            pii._Tokens(pa.array([text])).graph(tagger.lexicon)
        )[1, -1]
        return probability / (1 - probability)

    assert compute_last_token_odds("Quillfeather") > max(
        10 * compute_last_token_odds("Hallowell"), 3
    )


def test_skip_edges_propagate_name_label_to_distant_mention(tagger):
    without_context = (
        "it was late and so on. " * 40 + "and then Quillfeather left the room"
    )
    assert extract_mentions(tagger, without_context) == []
    with_context = f"a letter to Dr. Quillfeather came, and {without_context}"
    assert extract_mentions(tagger, with_context) == [("name", "Quillfeather")] * 2
    linear_chain_model = replace(
        tagger.model, potentials=tagger.model.potentials * [[[1]], [[0]]]
    )
    assert (
        len(extract_mentions(replace(tagger, model=linear_chain_model), with_context))
        == 1
    )
    assert len(list(tagger.spans(pa.array([with_context, without_context]), 0.7))) == 2


def test_masking_uses_code_point_offsets_and_preserves_edge_case_rows(spark, tagger):
    text = "😀 é for Mrs. Éva Ölander, mail Ann.Lee@example.org or +1 10.20.30.40"
    text += ", at 12 Mill Road now"
    masked = "😀 é for Mrs. [NAME], mail [EMAIL] or [PHONE], at [ADDRESS] now"
    clean_rows = [
        (n, text and re.sub("[0-9]", "o", text)) for n, text in make_edge_case_rows()
    ]
    result_df = pii.detect_pii(
        make_documents_df(spark, [(1, text), *clean_rows]), tagger, mask=True
    )
    assert_rows_equal(
        result_df.drop("spans"),
        [(1, masked), *((n, text or "") for n, text in clean_rows)],
    )


def test_tagger_learns_from_annotations(spark):
    rows = [
        (f"the badge X{n} of the room Y{n}", [("badge", 10, 14)])
        for n in range(100, 200)
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    tagger = pii.train_tagger(spark.createDataFrame([*rows, (None, None)], schema))
    assert extract_mentions(tagger, "the badge Q777 of the room Z888") == [
        ("badge", "Q777")
    ]


def test_tagger_learns_every_span_in_long_annotated_text(spark):
    filler = "plain words and Room Y123 here. " * 600
    rows = []
    for n in range(100, 140):
        text = f"the badge X{n} {filler}the locker L{n} {filler}"
        offset = text.index(f"L{n}")
        rows.append(
            (
                text,
                [
                    ("locker", offset, offset + 4),
                    None,
                    ("badge", 10, 14),
                    ("x", 1, None),
                ],
            )
        )
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    docs = spark.createDataFrame(rows, schema)
    excerpts = pii._sample_excerpts(docs, True, 100, 50)
    labelled_mentions = sorted(
        text[start:end] for text, spans in excerpts for _, start, end in spans
    )
    assert labelled_mentions == [
        f"{letter}{n}" for letter in "LX" for n in range(100, 140)
    ]
    predicted = extract_mentions(
        pii.train_tagger(docs), "the badge Q777 plain words and the locker Z888 plain"
    )
    assert predicted == [("badge", "Q777"), ("locker", "Z888")]


def test_empty_table_has_no_spans(spark):
    docs = make_documents_df(spark, [])
    assert pii.detect_pii(docs, pii.train_tagger(docs, sample_rows=20)).collect() == []


def test_report_includes_all_pattern_matches_with_few_false_positives(spark, data_dir):
    texts = dict(jobs.read_corpus(spark, data_dir).select("doc_id", "text").collect())
    report = jobs.personal_data_report(spark, data_dir).collect()
    false_positives = 0
    for row in report:
        spans = find_regex_matches(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert row.spans.startswith(serialized_spans)
        false_positives += (
            row.spans != serialized_spans and "token" not in texts[row.doc_id].lower()
        )
    assert len(report) == len(texts) and false_positives <= 0.005 * len(texts)
