"""Tests for the filter audit. All documents and labels in this file are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bandledger.errors import JobError
from bandledger.llm import filter_audit, jobs, jobs_sql
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, generate_words, table, words

LABELS = [(n, n % 2, n % 3 // 2) for n in range(0, 90, 5)] + [
    (10, 1, None),
    (None, 1, 1),
]


def get_failed_rules(text: str) -> set[str]:
    violations = {
        "A": len(words(text)) < 200,
        "B": 2 * len(set(words(text))) < len(words(text)),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text),
    }
    return {rule for rule, failed in violations.items() if failed}


def brute_force(rows):
    rows = [
        (float("inf") if n is None else n, text or "", lang or "")
        for n, text, lang in rows
    ]
    quality_ids, toxic_ids = (
        {label[0] for label in LABELS if label[i] == 1} for i in (1, 2)
    )
    evaluated = [
        (
            lang,
            n,
            get_failed_rules(text)
            | {"E" for m, other, _ in rows if m < n and other == text},
        )
        for n, text, lang in rows
    ]
    for partition in {lang for *_, lang in rows}:
        docs, report_rows, shapley = (
            [doc[1:] for doc in evaluated if doc[0] == partition],
            [],
            Counter(),
        )
        for order in permutations("ABCDE"):
            remaining = docs
            for step, rule in enumerate(order, 1):
                removed_ids = [n for n, failed in remaining if rule in failed]
                remaining = [
                    (n, failed) for n, failed in remaining if rule not in failed
                ]
                failures = [failed for _, failed in docs if rule in failed]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failures) - len(removed_ids),
                    failures.count({rule}),
                )
                removed_by_label = sum(n in quality_ids for n in removed_ids), sum(
                    n in toxic_ids for n in removed_ids
                )
                report_rows.append(
                    (
                        rule,
                        (partition, "".join(order), step, *counts, *removed_by_label),
                    )
                )
                shapley[rule] += len(removed_ids)
        yield from ((*row, shapley[rule]) for rule, row in report_rows)


def deliver(spark, folder: Path, rows) -> None:
    docs_df = table(spark, rows, doc_id="int64", text="string", lang="string")
    docs_df.write.parquet(str(folder / "documents.parquet"), mode="append")
    labels_df = table(spark, LABELS, doc_id="int64", quality="int32", toxic="int32")
    labels_df.write.parquet(str(folder / "labels.parquet"), mode="ignore")


def test_out_of_order_input_and_replay_match_brute_force(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(filter_audit, "TEXTS_PER_KEY", 10)
    rng = random.Random(3)
    texts = [
        " ".join(generate_words(rng, n, vocab_size))
        for n in (199, 200)
        for vocab_size in (40, 5000)
    ]
    texts += [
        *(text.upper() for text in texts),
        *(f"{text}|" for text in texts),
        None,
        "",
        "a a",
    ]
    texts.append("ABC" + "é" * 97)
    rows = [
        (n, rng.choice(texts), rng.choice(["en", "de", "", None])) for n in range(90)
    ]
    rows += [(n, text, "fr") for n, text in make_edge_case_rows()] + [
        (0, rows[0][1], "tie")
    ]
    rng.shuffle(rows)

    audit_dir = tmp_path / "audit"
    deliver(spark, tmp_path, rows[:40])
    assert_rows_equal(
        jobs.filter_interactions(spark, str(tmp_path), str(audit_dir)),
        brute_force(rows[:40]),
    )
    for commit_file in (audit_dir / "_progress/commits").glob("*2*"):
        commit_file.unlink()
    deliver(spark, tmp_path, rows[40:])
    assert_rows_equal(
        jobs.filter_interactions(spark, str(tmp_path), str(audit_dir)),
        brute_force(rows),
    )


def test_duplicate_with_smaller_id_retracts_document_in_another_partition(
    spark, tmp_path
):
    text = " ".join(generate_words(random.Random(1), 300))
    audit_dir = str(tmp_path / "audit")
    for row, expected in [
        ((9, text, "en"), {"en": 1}),
        ((4, text, "de"), {"en": 0, "de": 1}),
    ]:
        deliver(spark, tmp_path, [row])
        report_df = jobs.filter_interactions(spark, str(tmp_path), audit_dir, batches=1)
        assert (
            dict(
                report_df.filter("step = 5").select("part", "kept").distinct().collect()
            )
            == expected
        )
    changes_df = spark.read.parquet(f"{audit_dir}/changes").select("part", "docs")
    assert_rows_equal(changes_df, [("en", 1), ("en", -1), ("en", 1), ("de", 1)])

    with pytest.raises(JobError, match="audits the filters"):
        filter_audit.count_outcomes(
            changes_df, changes_df, {"Z": F.lit(True)}, audit_dir, 1
        )


def test_empty_corpus_produces_empty_report(spark, tmp_path):
    deliver(spark, tmp_path, [])
    assert jobs.filter_interactions(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    report_df = jobs.filter_interactions(spark, data_dir)
    assert_matches_sql(report_df, data_dir, jobs_sql.FILTER_INTERACTIONS)
