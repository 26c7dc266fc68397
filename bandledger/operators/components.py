"""Connected components of a graph given as a table of edges.

Large graphs are reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020): every node merges into the member of its neighbourhood
with the smallest hash. Each iteration removes a constant fraction of the nodes regardless of
topology, so long chains need only O(log n) iterations. Once the remaining edge count fits in a
single task, that task computes the components locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandledger.operators.joins import lookup_join
from bandledger.workspace import MaterializedTable, materialize_with_metrics

# Maximum number of edges for the final single-task step.
TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> MaterializedTable:
    """Compute connected components from a two-column table of undirected edges.

    Returns ``(node, component)`` for every node connected to another. The component ID is an
    arbitrary node of that component.
    """
    graph = materialize_with_metrics(edges.toDF("a", "b").filter("a <> b"))
    merge_maps: list[MaterializedTable] = []
    while graph.rows > TASK_EDGES:
        merge_maps.append(
            materialize_with_metrics(
                _choose_merge_targets(graph.frame, seed=len(merge_maps))
            )
        )
        graph = materialize_with_metrics(_contract_graph(graph.frame, merge_maps[-1]))

    node_type = graph.frame.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    labels = materialize_with_metrics(
        graph.frame.coalesce(1).mapInArrow(_label_components_locally, schema)
    )
    for merge_map in reversed(merge_maps):
        members = merge_map.frame.selectExpr("node AS member", "target AS node")
        labelled = lookup_join(members, labels, ["node"], "left")
        labels = materialize_with_metrics(
            labelled.selectExpr("member AS node", "nvl(component, node) AS component")
        )
    return labels


def with_component(rows: DataFrame, labels: MaterializedTable) -> DataFrame:
    """Add ``component`` by joining on ``node``. An isolated node is its own component."""
    labelled = lookup_join(rows, labels, ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def build_star_edges(memberships: DataFrame, keys: list[str], member: str) -> DataFrame:
    """Connect members that share a key, with one edge per row instead of one per pair.

    Returns the rows whose key has multiple members, with the key's smallest member as ``hub``.
    """
    hubs = (
        memberships.groupBy(*keys)
        .agg(F.min(member).alias("hub"), F.max(member).alias("_last"))
        .filter("hub <> _last")
        .drop("_last")
    )
    return lookup_join(memberships, materialize_with_metrics(hubs), keys)


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the member of its neighbourhood with the smallest hash.

    A node with a single edge takes the smaller endpoint instead, which contracts the star graphs
    from :func:`build_star_edges` in one iteration regardless of their size.
    """
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        "least(a, b) AS lesser",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS drawn",
    )
    target_sql = f"if(count(*) = 1, min(lesser), min_by(drawn, xxhash64({seed}, drawn))) AS target"
    return candidates.groupBy("node").agg(F.expr(target_sql))


def _contract_graph(edges: DataFrame, merge_map: MaterializedTable) -> DataFrame:
    first_mapped = lookup_join(edges.toDF("node", "other"), merge_map, ["node"])
    first_mapped = first_mapped.selectExpr(
        "other AS node", "target AS other"
    ).distinct()
    both_mapped = lookup_join(first_mapped, merge_map, ["node"]).filter(
        "target <> other"
    )
    return both_mapped.selectExpr(
        "least(target, other) AS a", "greatest(target, other) AS b"
    ).distinct()


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: link roots to their smallest neighbour and compress paths to convergence."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays([b["a"] for b in batches] + [b["b"] for b in batches])
    encoded = endpoints.dictionary_encode()
    a, b = np.split(encoded.indices.to_numpy(), 2)
    parent = np.arange(len(encoded.dictionary), dtype=a.dtype)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a, b = parent[a][roots_differ], parent[b][roots_differ]
    yield pa.record_batch(
        {"node": encoded.dictionary, "component": encoded.dictionary.take(parent)}
    )
