import random

import pytest

from bandledger.operators.components import (
    connected_components,
    build_star_edges,
    with_component,
)
from tests.brute_force import find_connected_components, group_by_label
from tests.building import frame
from tests.comparing import assert_rows_equal, collect_sorted_rows

rng = random.Random(2)
CHAIN_EDGES = [(node, node + 1) for node in range(150)]
STAR_EDGES = [(1000, 1001 + leaf) for leaf in range(100)]
RANDOM_EDGES = [
    (rng.randrange(2000, 2120), rng.randrange(2120, 2200)) for _ in range(90)
]
EDGES = CHAIN_EDGES + STAR_EDGES + RANDOM_EDGES + [(b, a) for a, b in CHAIN_EDGES[:9]]
EXPECTED = find_connected_components({node for edge in EDGES for node in edge}, EDGES)


def test_small_graph_matches_brute_force(spark):
    labels = connected_components(frame(spark, "a bigint, b bigint", EDGES))
    assert group_by_label(collect_sorted_rows(labels.frame)) == EXPECTED


@pytest.mark.usefixtures("tight_limits", "no_broadcast")
def test_graph_exceeding_task_and_broadcast_limits_matches_brute_force(spark):
    labels = connected_components(frame(spark, "a bigint, b bigint", EDGES))
    assert group_by_label(collect_sorted_rows(labels.frame)) == EXPECTED


def test_handles_string_ids_self_loops_and_isolated_nodes(spark):
    labels = connected_components(
        frame(spark, "a string, b string", [("x", "é"), ("y", "y")])
    )
    nodes_df = frame(spark, "node string", [("x",), ("é",), ("y",), ("z",)])
    components = group_by_label(collect_sorted_rows(with_component(nodes_df, labels)))
    assert components == {frozenset("xé"), frozenset("y"), frozenset("z")}


def test_empty_graph_has_no_components(spark):
    assert connected_components(frame(spark, "a int, b int", [])).rows == 0


def test_shared_key_produces_one_edge_per_member(spark):
    memberships_df = frame(
        spark, "k string, m int", [("all", m) for m in range(50)] + [("own", 7)]
    )
    assert_rows_equal(
        build_star_edges(memberships_df, ["k"], "m"), [("all", m, 0) for m in range(50)]
    )
