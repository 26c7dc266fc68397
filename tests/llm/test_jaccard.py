import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from bandledger.llm import arrays, jaccard, jobs, signature_tree
from bandledger.llm.jaccard import SimilarityConfig
from bandledger.llm.signature_tree import SignatureJoin
from tests.building import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    lowercase_ascii,
    make_edge_case_rows,
    generate_words,
    words,
)


def shingles(text, width):
    tokens = words(lowercase_ascii(text))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def linked(sets, threshold_percent):
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a
        and (overlap := len(a & b)) * 100
        >= threshold_percent * (len(a) + len(b) - overlap)
    }


def label_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for i, j in edges:
        labels = [labels[i] if label == labels[j] else label for label in labels]
    return [labels.index(label) for label in labels]


def brute_force(rows, similarity):
    sets = [shingles(text, similarity.width) for _, text in rows]
    labels = label_components(len(rows), linked(sets, similarity.percent))
    for (doc_id, _), doc_shingles, label in zip(rows, sets, labels):
        ids = [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None), labels.count(label)


def generate_near_duplicates():
    """Generate documents for near-duplicate detection tests.

    Includes clusters near the similarity threshold, a chain of small edits,
    and otherwise unrelated documents that share a passage.
    """
    rng, texts = random.Random(1), []
    for length in (12, 40, 90, 200):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(25)
        ]
    edited, shared_passage = generate_words(rng, 100), generate_words(rng, 60)
    texts += [edited := apply_random_edits(rng, edited, 1) for _ in range(30)]
    texts += [
        shared_passage + generate_words(rng, rng.randint(1, 30)) for _ in range(20)
    ]
    texts += [generate_words(rng, rng.randint(1, 40), 2) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.fixture
def small_tiles(monkeypatch, as_if_huge):
    monkeypatch.setattr(jaccard, "TILE_WEIGHT", 1500)
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", 1)


@pytest.mark.parametrize("bits_per_token", [0, 16])
@pytest.mark.parametrize("seed", range(4))
def test_signature_join_matches_brute_force(monkeypatch, seed, bits_per_token):
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", bits_per_token)
    monkeypatch.setattr(signature_tree, "STEP_WORDS", 64)
    rng = random.Random(seed)
    base_sets = [rng.sample(range(400), rng.randint(5, 60)) for _ in range(5)]
    sets = [
        {t for t in rng.choice(base_sets) if rng.random() < 0.92} | {rng.randrange(999)}
        for _ in range(150)
    ]
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.concatenate([list(token_set) for token_set in sets])
    join = SignatureJoin(tokens, arrays.lengths_to_offsets(sizes), sizes, 80)
    expected = linked(sets, 80)

    assert sorted(tuple(sorted(edge[:2])) for edge in join.links()) == sorted(expected)
    cross_edges = {edge[:2] for edge in join.links(on_left=np.arange(150) < 37)}
    assert cross_edges == {(i, j) for i, j in expected if i < 37 <= j}
    spanning_edges = [edge[:2] for edge in join.links(labels=np.arange(150))]
    assert label_components(150, spanning_edges) == label_components(150, expected)
    assert len(spanning_edges) == 150 - len(set(label_components(150, expected)))


def test_traversal_prunes_dissimilar_and_already_connected_branches(monkeypatch):
    comparisons = Counter()
    original_reach = SignatureJoin._reach

    def count_comparisons(self, a, b):
        comparisons["pairs"] += len(a)
        return original_reach(self, a, b)

    monkeypatch.setattr(SignatureJoin, "_reach", count_comparisons)
    tokens = np.concatenate(
        [[*range(n % 8 * 50, n % 8 * 50 + 49), 1000 + n] for n in range(4000)]
    )
    join = SignatureJoin(tokens, np.arange(4001) * 50, np.full(4000, 50), 90)
    assert len(list(join.links(labels=np.arange(4000)))) == 4000 - 8
    assert comparisons["pairs"] < 4000 * 3999 / 2 / 50


def test_groups_match_brute_force(spark):
    rows = generate_near_duplicates() + make_edge_case_rows()
    similarity = SimilarityConfig(3, 90)
    groups_df = jaccard.near_duplicate_groups(
        make_documents_df(spark, rows), similarity
    )
    assert_rows_equal(groups_df, brute_force(rows, similarity))


def test_deduplication_keeps_one_row_per_group_with_tiled_blocks(spark, small_tiles):
    rows = generate_near_duplicates() + make_edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    canonical_ids = {
        canonical_id for _, _, canonical_id, _ in brute_force(rows, SimilarityConfig())
    }
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*canonical_ids, -5]
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, small_tiles):
    threshold_rows = [
        (900, "a b c d e f g h i"),
        (901, "a b c d e f g h"),
        (902, "a b c d e f g"),
    ]
    rows = generate_near_duplicates() + threshold_rows
    first_id_by_set = {}
    expected_membership = [
        (i, first_id_by_set.setdefault(shingles(text, 5), i)) for i, text in rows
    ]
    sets = list(first_id_by_set)
    ids = list(first_id_by_set.values())
    expected_pairs = [
        (ids[i], ids[j], len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in linked(sets, 80)
    ]
    pairs_df, membership_df = jaccard.find_similar_pairs(make_documents_df(spark, rows))
    assert (900, 901, 0.8) in expected_pairs
    assert_rows_equal(pairs_df, expected_pairs)
    assert_rows_equal(membership_df, expected_membership)


def test_empty_input_has_no_groups(spark):
    assert jaccard.near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("bridged", [False, True])
def test_cross_tile_tasks_include_only_cross_group_candidates(
    spark, monkeypatch, bridged
):
    monkeypatch.setattr(jaccard, "TILE_WEIGHT", 3000)
    base_sets = {b"a": [*range(100)], b"b": [*range(85), *range(200, 215)]}
    labeled_sets = [
        (label + bytes([n]), label, tokens)
        for label, tokens in base_sets.items()
        for n in range(99)
    ]
    labeled_sets += [(b"between", b"a", [*range(95), *range(200, 205)])] * bridged
    rows = [
        (b"hub", *row[:2], 100, 356, np.array(row[2]).tobytes()) for row in labeled_sets
    ]
    schema = (
        "hub binary, set_id binary, label binary, size long, weight long, shared binary"
    )
    sets_df = frame(spark, schema, rows)
    tasks_df = jaccard._plan_cross_tile_tasks(
        jaccard._filter_cross_group_candidates(sets_df.drop("shared"), sets_df, 80), 80
    )
    replica_counts = Counter(bytes(row.set_id) for row in tasks_df.collect())
    assert bool(replica_counts.pop(b"between", 0)) == bridged
    assert replica_counts == Counter(
        set_id for set_id, label, _ in labeled_sets if bridged and label == b"b"
    )


def test_job_matches_brute_force_on_edge_cases(spark, tmp_path):
    rows = generate_near_duplicates()[:60] + make_edge_case_rows()
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    groups_df = jobs.near_duplicate_groups(spark, str(tmp_path))
    assert_rows_equal(groups_df, brute_force(rows, SimilarityConfig(3, 90)))
