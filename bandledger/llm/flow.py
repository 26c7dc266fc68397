"""Minimum-cost flow from token pools to quotas, with an increasing cost for reusing a pool.

The network is source -> pool -> quota -> sink. Each pool has parallel arcs from the source, each
carrying a further slice of its size at a higher cost, which models a convex repetition cost. All
other arcs have zero cost. Any path starting with the cheapest unsaturated slice is therefore a
cheapest augmenting path, and successive shortest paths reduces to filling the slices in order of
cost. The result is optimal for any increasing sequence of costs.
"""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence

SLICES_PER_EPOCH = 8


def solve_min_cost_flow(
    pool_sizes: Mapping[Hashable, int],
    quotas_by_pool: Mapping[Hashable, Sequence[Hashable]],
    quotas: Mapping[Hashable, int],
    most_epochs: float,
) -> dict[tuple[Hashable, Hashable], int]:
    """Return tokens per (pool, quota), maximizing total flow with minimal repetition."""
    network = _ResidualNetwork(quotas_by_pool, quotas)
    supplied = dict.fromkeys(pool_sizes, 0)
    for cost in range(1, math.ceil(most_epochs * SLICES_PER_EPOCH) + 1):
        for pool, size in pool_sizes.items():
            capacity = math.floor(size * min(cost / SLICES_PER_EPOCH, most_epochs))
            while supplied[pool] < capacity and (
                sent := network.push(pool, capacity - supplied[pool])
            ):
                supplied[pool] += sent
    inflow = network.inflow
    return {
        (pool, quota): inflow[quota][pool] for quota in inflow for pool in inflow[quota]
    }


class _ResidualNetwork:
    """Residual network of the pool -> quota -> sink arcs."""

    def __init__(
        self,
        quotas_by_pool: Mapping[Hashable, Sequence[Hashable]],
        quotas: Mapping[Hashable, int],
    ):
        self.serves = quotas_by_pool
        self.unmet = dict(quotas)
        self.inflow: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
        # Quotas with no path to the sink. Safe to cache, since more flow cannot create one.
        self.dead_ends: set[Hashable] = set()

    def push(self, pool: Hashable, limit: int) -> int:
        """Push up to ``limit`` along one augmenting path; return the amount, or 0 if no path."""
        path = self._path(pool)
        if not path:
            return 0
        reverse_arcs = [
            (supplier, quota) for (_, quota), (supplier, _) in zip(path, path[1:])
        ]
        last_quota = path[-1][1]
        amount = min(
            limit, self.unmet[last_quota], *(self.inflow[q][p] for p, q in reverse_arcs)
        )
        for supplier, quota in path:
            self.inflow[quota][supplier] = self.inflow[quota].get(supplier, 0) + amount
        for supplier, quota in reverse_arcs:
            self.inflow[quota][supplier] -= amount
            if not self.inflow[quota][supplier]:
                del self.inflow[quota][supplier]
        self.unmet[last_quota] -= amount
        return amount

    def _path(self, start_pool: Hashable) -> list[tuple[Hashable, Hashable]]:
        """Find an augmenting path to an unmet quota by breadth-first search.

        Returns (pool, quota) arcs. Each pool after the first reroutes flow from the previous quota.
        """
        queue, visited = deque([(start_pool, [])]), set()
        while queue:
            pool, path = queue.popleft()
            for quota in sorted(self.serves[pool], key=self.unmet.get, reverse=True):
                if quota in visited or quota in self.dead_ends:
                    continue
                extended_path = [*path, (pool, quota)]
                if self.unmet[quota]:
                    return extended_path
                visited.add(quota)
                queue.extend(
                    (next_pool, extended_path) for next_pool in self.inflow[quota]
                )
        self.dead_ends |= visited
        return []
