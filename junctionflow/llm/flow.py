"""Allocate a word budget across sources and assign words from pools using min-cost flow."""

from collections import deque
from collections.abc import Sequence
from fractions import Fraction

# Number of cost tiers per pass over a pool. The cost per word increases with each tier used.
_STEPS_PER_PASS = 16


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap to the other shares."""
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    nonzero_indices = [i for i, weight in enumerate(exact_weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / exact_weights[i]):
        shares[i] = min(Fraction(caps[i]), total * exact_weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return shares


def solve_min_cost_flow(
    members: Sequence[Sequence[int]],
    sizes: Sequence[int],
    quotas: Sequence[int],
    max_passes: int,
) -> list[dict[int, int]]:
    """Solve min-cost max-flow and return, for each pool, the word count assigned to each source.

    Pool p contains `sizes[p]` words, belongs to the sources `members[p]` and can be used up to
    `max_passes` times. Its cost is convex and piecewise linear in the number of passes, modelled
    as parallel arcs of increasing cost. All other arcs have zero cost, so the shortest augmenting
    path always starts with the cheapest such arc that can still reach an unmet quota. Successive
    shortest paths therefore reduces to saturating these arcs in order of cost.
    """
    graph = _ResidualGraph(members, quotas)
    for step in range(max_passes * _STEPS_PER_PASS):
        for pool, size in enumerate(sizes):
            capacity = (
                size * (step + 1) // _STEPS_PER_PASS - size * step // _STEPS_PER_PASS
            )
            graph.supply(pool, capacity)
    return graph.flows


class _ResidualGraph:
    """Residual graph with forward arcs from pools to sources and reverse arcs that cancel flow."""

    def __init__(self, members: Sequence[Sequence[int]], quotas: Sequence[int]):
        self.flows = [dict.fromkeys(sources, 0) for sources in members]
        self._unmet = list(quotas)
        self._pools: list[list[int]] = [[] for _ in quotas]
        self._saturated: set[int] = set()
        for pool, sources in enumerate(members):
            for source in sources:
                self._pools[source].append(pool)

    def supply(self, pool: int, num_words: int) -> None:
        """Push up to `num_words` more flow from a pool, rerouting other pools' flow as needed."""
        while num_words and (path := self._shortest_path(pool)):
            target = path[-1][1]
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                num_words,
                self._unmet[target],
                *[self.flows[p][s] for p, s in reverse_arcs],
            )
            for supplier, source in path:
                self.flows[supplier][source] += bottleneck
            for supplier, source in reverse_arcs:
                self.flows[supplier][source] -= bottleneck
            self._unmet[target] -= bottleneck
            num_words -= bottleneck

    def _shortest_path(self, start: int) -> list[tuple[int, int]]:
        """Return the forward (pool, source) arcs of a BFS path from `start` to an unmet quota."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pool, path = queue.popleft()
            for source in self.flows[pool]:
                if source in visited or source in self._saturated:
                    continue
                visited.add(source)
                new_path = [*path, (pool, source)]
                if self._unmet[source]:
                    return new_path
                queue.extend(
                    (p, new_path) for p in self._pools[source] if self.flows[p][source]
                )
        self._saturated |= visited
        return []
