import random
import re
from collections import Counter

from pyspark.sql import functions as F

from bandledger.llm import jobs, quality
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_documents_df, make_edge_case_rows, words

RNG = random.Random(3)
CLEAN_WORDS = [
    w for _ in range(30) for w in ("the", "".join(RNG.choices("abcdefgh", k=7)))
]


def compute_expected_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * repeated_words > 50 * len(tokens)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        duplicate_lines,
        repeated_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    fragments = ["a", "b", "é😀", "#", "<|>", " ", " ", "\n", "\r\n", "\t"]
    rows = [
        (n, "".join(RNG.choices(fragments, k=n * 3))) for n in range(120)
    ] + make_edge_case_rows()
    distinct_words = [f"x{n}" for n in range(80)]
    for words_between in (49, 50):
        rows.append(
            (
                words_between,
                " ".join(distinct_words[: 25 + words_between] + distinct_words[:25]),
            )
        )
    result_df = quality.assess_quality(make_documents_df(spark, rows))
    assert_rows_equal(
        result_df.drop("kept", "failed_rules"),
        [compute_expected_counts(*row) for row in rows],
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_each_rule_flags_only_its_own_violation(spark):
    # Synthetic texts: one clean baseline, then one deliberate violation per rule.
    pairs = [f"{a} {b}" for a, b in zip(CLEAN_WORDS[::2], CLEAN_WORDS[1::2])]
    texts = {
        "": " ".join(CLEAN_WORDS[:50]),
        "too_short": " ".join(CLEAN_WORDS[:49]),
        "repeated_phrases": " ".join(CLEAN_WORDS * 2),
        "word_length": " ".join(
            word * 4 if word != "the" else word for word in CLEAN_WORDS
        ),
        "symbols": " | ".join(pairs),
        "few_letters": " 123456789 ".join(pairs),
        "shouting": " ".join(CLEAN_WORDS).upper(),
        "few_stop_words": " ".join(CLEAN_WORDS).replace("the ", "xyz "),
        "repeated_lines": "\nok\n".join(pairs).replace("\nok\n", "\nok\nok\n", 5),
        "bullet_lines": "\n".join(f"- {pair}" for pair in pairs),
        "ellipsis_lines": "...\n".join(pairs),
    }
    verdicts_df = quality.assess_quality(
        make_documents_df(spark, enumerate(texts.values()))
    ).orderBy("doc_id")
    assert [",".join(row.failed_rules) for row in verdicts_df.collect()] == list(texts)
    assert set(texts) == {"", *(rule.name for rule in quality.RULES)}


def test_filter_preserves_columns_and_keeps_languages_without_stop_word_list(spark):
    text = " ".join(CLEAN_WORDS).replace("the ", "xyz ")
    language = F.expr("element_at(array('en', 'fi', NULL), int(doc_id))")
    docs = make_documents_df(spark, [(n, text) for n in (1, 2, 2, 3)]).withColumn(
        "lang", language
    )
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [2, 2]
    assert quality.drop_low_quality(docs, rules=[]).count() == 4
    assert quality.assess_quality(make_documents_df(spark, [])).collect() == []


def test_verdicts_match_labels(spark, data_dir):
    verdicts_df = jobs.quality_verdicts(spark, data_dir).filter("n_words >= 50")
    labelled_df = verdicts_df.join(
        jobs.read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_query_plan_is_single_native_projection(spark, data_dir, capsys):
    quality.assess_quality(jobs.read_corpus(spark, data_dir)).explain()
    assert not re.search("Exchange|Python|Arrow|Generate|Join", capsys.readouterr().out)
