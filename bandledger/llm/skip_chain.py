"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the chain edges between adjacent tokens, skip edges connect similar tokens anywhere
in a document, so a mention in an informative context propagates its label to the others. The graph
has cycles, so marginals are estimated with loopy belief propagation, which training also uses to
compute the gradient.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from bandledger.llm.arrays import find

MAX_SWEEPS = 30
# Convergence threshold for message updates, in log odds.
TOLERANCE = 1e-2
# Initial learning rate. It decays towards zero so that the weights converge.
LEARNING_RATE = 0.25


@dataclass(frozen=True)
class Graph:
    """Token nodes and the edges between them.

    ``features[slot, node]`` is a 64-bit feature key. ``edges`` has one pair of node arrays per edge
    type; within a type, a node appears at most once in each array.
    """

    features: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SkipChainModel:
    """CRF parameters: a weight per known feature and label, and pairwise potentials per edge type."""

    keys: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node, as ``[label, node]``."""
        scores = _compute_unary_scores(self.weights, find(self.keys, graph.features))
        beliefs, _ = propagate_beliefs(scores, graph.edges, self.potentials)
        return _softmax(beliefs)


def propagate_beliefs(
    scores: np.ndarray,
    edges: Sequence[tuple[np.ndarray, np.ndarray]],
    potentials: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run sum-product message passing in log space.

    Returns the beliefs and, per edge type, the incoming messages as ``[endpoint, label, edge]``.
    Each sweep only updates edges incident to a node that just changed, so the many clear non-entity
    tokens are visited once, and each document's result is independent of the others.
    """
    beliefs = scores.copy()
    messages = [
        np.zeros((2, len(scores), len(first_nodes)), scores.dtype)
        for first_nodes, _ in edges
    ]
    active = np.ones(scores.shape[1], bool)
    for _ in range(MAX_SWEEPS):
        changed = np.zeros_like(active)
        for endpoints, table, incoming in zip(edges, np.exp(potentials), messages):
            for target, transition in ((1, table.T), (0, table)):
                active_edges = np.flatnonzero((active | changed)[endpoints[1 - target]])
                senders = endpoints[1 - target][active_edges]
                receivers = endpoints[target][active_edges]
                new_messages = transition @ _softmax(
                    beliefs[:, senders] - incoming[1 - target][:, active_edges]
                )
                new_messages = np.log(new_messages / new_messages.sum(axis=0))
                delta = new_messages - incoming[target][:, active_edges]
                incoming[target][:, active_edges] = new_messages
                beliefs[:, receivers] += delta
                changed[receivers] |= np.abs(delta).max(axis=0) > TOLERANCE
        if not changed.any():
            break
        active = changed
    return beliefs, messages


def fit(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    steps: int = 40,
    l2_penalty: float = 1.0,
) -> SkipChainModel:
    """Maximize the L2-regularized log-likelihood with Adam. Rare features are dropped."""
    keys, feature_counts = np.unique(graph.features, return_counts=True)
    keys = keys[feature_counts >= 3]
    feature_indices = find(keys, graph.features) % (len(keys) + 1)
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    weights = np.zeros((n_labels, len(keys) + 1), np.float32)
    potentials = np.zeros((len(graph.edges), n_labels, n_labels), np.float32)
    moments = [np.zeros((2, *params.shape)) for params in (weights, potentials)]

    for step in range(1, steps + 1):
        beliefs, messages = propagate_beliefs(
            _compute_unary_scores(weights, feature_indices), graph.edges, potentials
        )
        errors = one_hot - _softmax(beliefs)
        weight_gradient = np.array(
            [
                np.bincount(
                    feature_indices.ravel(),
                    np.tile(e, len(feature_indices)),
                    len(keys) + 1,
                )
                for e in errors
            ]
        )
        weight_gradient[:, -1] = 0
        potential_gradient = np.array(
            [
                one_hot[:, endpoints[0]] @ one_hot[:, endpoints[1]].T
                - _compute_expected_pair_counts(beliefs, endpoints, table, incoming)
                for endpoints, table, incoming in zip(
                    graph.edges, np.exp(potentials), messages
                )
            ]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.9**step)
            / (1 - 0.8**step)
        )
        for params, gradient, (first_moment, second_moment) in zip(
            (weights, potentials), (weight_gradient, potential_gradient), moments
        ):
            gradient = gradient - l2_penalty * params
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            params += step_size * first_moment / np.sqrt(second_moment + 1)
    return SkipChainModel(keys, weights, potentials)


def _compute_unary_scores(
    weights: np.ndarray, feature_indices: np.ndarray
) -> np.ndarray:
    """Sum each node's feature weights. Unknown features map to the last weight, which is zero."""
    weights_by_feature = np.ascontiguousarray(weights.T)
    return np.ascontiguousarray(
        sum(weights_by_feature.take(indices, axis=0) for indices in feature_indices).T
    )


def _compute_expected_pair_counts(
    beliefs: np.ndarray, endpoints: tuple, table: np.ndarray, incoming: np.ndarray
) -> np.ndarray:
    """Return the expected number of edges with each label pair."""
    first_probs, second_probs = (
        _softmax(beliefs[:, nodes] - messages)
        for nodes, messages in zip(endpoints, incoming)
    )
    return table * (
        (first_probs / (first_probs * (table @ second_probs)).sum(axis=0))
        @ second_probs.T
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0), order="C")
    return exp_scores / exp_scores.sum(axis=0)
