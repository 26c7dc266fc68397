import random
from collections import Counter

import pytest

import corpus_pipeline
from bandledger.llm.corpus import checkpoint_table
from tests.llm.corpora import table


def article(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"the {''.join(rng.choices('abcdefgh', k=7))}" for _ in range(50))


def make_documents_df(spark, rows):
    return table(
        spark, rows, doc_id="int64", text="string", lang="string", source="string"
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rows = [(n, article(n), "en", "a" if n < 2 else "b") for n in range(7)]
    rows += [
        (10, None, None, None),
        (11, article(11).upper(), "en", "a"),
        (12, article(1).replace(" ", "  "), "en", "b"),
        (13, article(2) + " more", None, "a"),
        (None, article(3), "en", None),
        rows[4],
    ]
    docs, stage_counts = make_documents_df(spark, rows), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint_table(stage(spark, docs, data_dir))
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert stage_counts[0] == Counter([*range(7), 12, 13, None, 4])
    assert stage_counts[1] == Counter([*range(7), 13])
    assert stage_counts[2] == Counter(range(7))
    assert (
        sorted([stage_counts[3][0], stage_counts[3][1]]) == [2, 3]
        and stage_counts[3].total() == 7
    )
    assert (
        stage_counts[4] == stage_counts[3]
        and docs.filter("n_tokens < 100 OR n_tokens <> size(ids)").isEmpty()
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "n_tokens", "ids"] and result_df.isEmpty()


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [4, 5, 6]),
        ("exact_dedup", [1, 3, 4, 6]),
        ("jaccard_join", [1, 2, 3, 4, 6]),
        ("source_mixing", [4, 5, 6]),
        ("byte_bpe", [1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_null_empty_and_very_long_texts(spark, data_dir, name, kept):
    long_text = "\n".join(map(article, range(100, 500)))
    texts = [None, "", " \n", long_text, long_text, article(1)]
    docs = checkpoint_table(
        make_documents_df(
            spark, [(n, text, None, None) for n, text in enumerate(texts, 1)]
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert sorted(row.doc_id for row in result_df.select("doc_id").collect()) == kept
