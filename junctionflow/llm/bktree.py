"""BK-trees over 64-bit fingerprints, built and searched level by level in flat arrays."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from junctionflow.llm.arrays import expand_runs

# Each node has one child slot per Hamming distance from 0 to 64.
_NUM_DISTANCES = 65
_VISITS_AT_ONCE = 2**17


class BKForest(NamedTuple):
    """One BK-tree per bucket. Nodes are numbered breadth-first, so the roots come first.

    `edges` holds `parent * 65 + distance` for each non-root node, in node order, which is also
    ascending order. Children within a distance range therefore have contiguous node indices.
    """

    buckets: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, values: np.ndarray) -> Self:
        """Insert each value into its bucket's tree. The first value mapped to a slot fills it."""
        bucket_ids, inserted, parent = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        nodes, edges, level_start = [], [], 0
        while len(inserted):
            nodes.append(values[inserted])
            values = np.delete(values, inserted)
            parent = np.delete(parent, inserted)
            slots = (level_start + parent) * _NUM_DISTANCES + hamming_distance(
                values, nodes[-1][parent]
            )
            level_start += len(inserted)
            level_edges, inserted, parent = np.unique(
                slots, return_index=True, return_inverse=True
            )
            edges.append(level_edges)
        return cls(bucket_ids, np.concatenate(nodes), np.concatenate(edges))

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket and value of every node."""
        root = np.concatenate(
            [np.arange(len(self.buckets)), self.edges // _NUM_DISTANCES]
        )
        while root.max() >= len(self.buckets):
            root = root[root]
        return self.buckets[root], self.values

    def search(
        self, buckets: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of probe and node indices for same-bucket matches within `radius`.

        From a node at distance d, only edges from d - radius to d + radius are followed. By the
        triangle inequality, no other subtree can contain a match.
        """
        roots = np.searchsorted(self.buckets, buckets).clip(max=len(self.buckets) - 1)
        probes = np.flatnonzero(self.buckets[roots] == buckets)
        stack = [(probes, roots[probes])]
        while stack:
            probes, nodes = stack.pop()
            distance = hamming_distance(values[probes], self.values[nodes])
            yield probes[distance <= radius], nodes[distance <= radius]

            slots = nodes * _NUM_DISTANCES
            start = np.searchsorted(self.edges, slots + (distance - radius).clip(min=0))
            end = np.searchsorted(
                self.edges, slots + (distance + radius + 1).clip(max=_NUM_DISTANCES)
            )
            pair_idx, child_offset = expand_runs(end - start)
            probes = probes[pair_idx]
            nodes = len(self.buckets) + start[pair_idx] + child_offset
            for offset in range(0, len(probes), _VISITS_AT_ONCE):
                batch = slice(offset, offset + _VISITS_AT_ONCE)
                stack.append((probes[batch], nodes[batch]))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
