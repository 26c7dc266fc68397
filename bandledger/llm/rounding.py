"""Adjust whole-document copy counts so that sampled word counts approach their targets."""

from collections.abc import Sequence

# A flow whose relative error is within this tolerance is left unchanged.
TOLERANCE = 0.001
# Copy counts may differ by more than one only to correct a relative error larger than this.
UNEVEN_TOLERANCE = 0.01
# Number of closest partial sums retained by the subset-sum beam search.
BEAM_WIDTH = 256


def rebalance_copies(
    doc_sizes: Sequence[int],
    allocations: list[list[int]],
    flow_deficits: Sequence[tuple[int, int]],
    total_words: int,
    max_copies: int,
) -> None:
    """Adjust in place how many copies of the given documents go to each of their pattern's flows.

    Documents must be ordered largest first. ``flow_deficits`` holds each flow's target and deficit
    in words, and ``total_words`` is the size of the whole pattern. Over-allocated flows are
    processed first because that frees up documents.
    """
    balanced_copies = min(
        -(-sum(flow for flow, _ in flow_deficits) // total_words), max_copies
    )
    phases = (
        (balanced_copies - 1, balanced_copies, TOLERANCE),
        (0, max_copies, UNEVEN_TOLERANCE),
    )
    for arc, (flow, deficit) in sorted(
        enumerate(flow_deficits), key=lambda entry: entry[1][1]
    ):
        for lower_bound, upper_bound, tolerance in phases:
            moves = [
                (doc, delta)
                for doc, copies in enumerate(allocations)
                for delta in [1] * (upper_bound - sum(copies))
                + [-1] * min(copies[arc], sum(copies) - lower_bound)
            ]
            word_deltas = [doc_sizes[doc] * delta for doc, delta in moves]
            for move_index in approximate_subset_sum(
                word_deltas, deficit, tolerance * flow
            ):
                doc, delta = moves[move_index]
                allocations[doc][arc] += delta
                deficit -= word_deltas[move_index]


def approximate_subset_sum(
    values: Sequence[int], target: int, tolerance: float
) -> list[int]:
    """Return the indices of a subset whose sum is close to ``target``, preferring early values."""
    subsets = {target: 0}
    for index, value in enumerate(values):
        if abs(next(iter(subsets))) <= tolerance:
            break
        for residual, mask in list(subsets.items()):
            subsets.setdefault(residual - value, mask | 1 << index)
        subsets = {
            residual: subsets[residual]
            for residual in sorted(subsets, key=abs)[:BEAM_WIDTH]
        }
    best_mask = next(iter(subsets.values()))
    return [index for index in range(len(values)) if best_mask >> index & 1]
