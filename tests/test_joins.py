import pytest

from bandledger.operators import joins
from bandledger.operators.allocation import allocate_by_child_share
from bandledger.operators.selection import first_per_key, arg_max, arg_min
from bandledger.workspace import materialize_with_metrics
from tests.building import frame
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 100 + [None] * 30 + ["cold", "unmatched"]
    return frame(spark, "id int, k string", enumerate(keys))


@pytest.fixture
def lookup(spark):
    return frame(
        spark, "k string, v int", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_broadcast, how):
    salted_df = joins.lookup_join(skewed, materialize_with_metrics(lookup), ["k"], how)
    assert_rows_equal(salted_df, collect_sorted_rows(skewed.join(lookup, ["k"], how)))


def test_lookup_is_broadcast_only_within_size_threshold(
    skewed, lookup, monkeypatch, capsys
):
    materialized = materialize_with_metrics(lookup)
    for threshold, expect_salting in [
        (materialized.memory_bytes, False),
        (materialized.memory_bytes - 1, True),
    ]:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", threshold)
        joins.lookup_join(skewed, materialized, ["k"]).explain()
        assert ("_salt" in capsys.readouterr().out) == expect_salting


def test_flag_matches_does_not_duplicate_rows(skewed, lookup):
    flagged_df = joins.flag_matches(skewed, lookup, ["k"], "found")
    assert_rows_equal(flagged_df.groupBy("found").count(), [(True, 101), (False, 31)])


def test_override_join_replaces_all_columns_including_nulls(spark):
    df = frame(
        spark, "state string, tech string", [("AL", "a"), ("TX", "a"), ("TX", "b")]
    )
    overrides_df = frame(
        spark, "state string, tech string, price int, speed int", [("AL", "a", 1, None)]
    )
    defaults_df = frame(spark, "tech string, price int, speed int", [("a", 2, 100)])
    layers = {
        "local": (overrides_df, ["state", "tech"]),
        "general": (defaults_df, ["tech"]),
    }
    assert_rows_equal(
        joins.override_join(df, layers, ["price", "speed"], "origin"),
        [
            ("AL", "a", 1, None, "local"),
            ("TX", "a", 2, 100, "general"),
            ("TX", "b", *[None] * 3),
        ],
    )


def test_priority_merge_prefers_first_tier_even_when_value_is_null(spark):
    tiers = {
        "best": frame(spark, "k int, v int", [(1, None)]),
        "next": frame(spark, "k int, v int", [(1, 10), (2, 20), (9, 90)]),
    }
    merged_df = joins.priority_merge(
        frame(spark, "k int", [(1,), (2,), (3,)]), tiers, ["k"], "tier"
    )
    assert_rows_equal(merged_df, [(1, None, "best"), (2, 20, "next"), (3, None, None)])


@pytest.mark.parametrize("entries", [0, 3, 10])
def test_cross_join_small_returns_all_pairs_for_any_size(
    spark, monkeypatch, no_broadcast, entries
):
    monkeypatch.setattr(joins, "PAIRED_ROWS", 3)
    joined_df = joins.cross_join_small(
        frame(spark, "plan string", ["a", "b"]), spark.range(entries)
    )
    assert_rows_equal(
        joined_df, [(plan, entry) for plan in "ab" for entry in range(entries)]
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_rows = collect_sorted_rows(
        joins.prefilter_by_keys(spark.range(50_000), spark.range(0, 50_000, 100), "id")
    )
    assert (
        set(filtered_rows) >= {(n,) for n in range(0, 50_000, 100)}
        and len(filtered_rows) < 510
    )


def test_ties_are_broken_by_sort_order_regardless_of_partitioning(spark):
    df = frame(
        spark,
        "k int, price int, position int, name string",
        [
            (1, 50, 2, "alpha"),
            (1, 50, 1, "zeta"),
            (1, 60, 0, "dear"),
            (2, None, 3, "blank"),
        ],
    ).repartition(3)
    first_rows_df = first_per_key(df, ["k"], ["price", "position"])
    assert_rows_equal(first_rows_df.select("k", "name"), [(1, "zeta"), (2, "blank")])
    min_max_df = df.agg(arg_min("price", "name"), arg_max("price", "name"))
    assert_rows_equal(min_max_df, [("alpha", "dear")])


def test_shares_sum_to_one_for_every_parent(spark):
    parents_df = frame(spark, "p int", [(1,), (2,)])
    children_df = frame(
        spark, "p int, kind string", [(1, "a")] * 3 + [(1, "b"), (7, "orphan")]
    )
    assert_rows_equal(
        allocate_by_child_share(parents_df, children_df, "p", "kind", "none"),
        [(1, "a", 3, 0.75, 2), (1, "b", 1, 0.25, 2), (2, "none", 0, 1.0, 1)],
    )
