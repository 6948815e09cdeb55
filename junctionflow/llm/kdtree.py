"""A kd-tree for incremental nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np

from junctionflow.llm.arrays import expand_runs, lengths_to_offsets


class KdTree:
    """A kd-tree split at the median of the widest axis, with at most `leaf_size` points per leaf.

    A leaf's bounding box is contained in those of all its ancestors, so best-first search visits
    leaves in order of their own distance to the query. These distances are computed all at once.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 32):
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            cell = stack.pop()
            if len(cell) <= leaf_size:
                leaves.append(cell)
                continue
            axis = np.ptp(points[cell], axis=0).argmax()
            mid = len(cell) // 2
            cell = cell[np.argpartition(points[cell, axis], mid)]
            stack += [cell[:mid], cell[mid:]]
        self._numbers = np.concatenate(leaves)
        self._points = points[self._numbers]
        self._sizes = np.array([len(leaf) for leaf in leaves])
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._low = np.minimum.reduceat(self._points, self._starts)
        self._high = np.maximum.reduceat(self._points, self._starts)

    def nearest_first(
        self, query: np.ndarray, first_lot: int = 128
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield growing batches of point indices, starting with those nearest to `query`.

        Each batch is paired with a lower bound on the squared distance of all later points. A leaf
        is scanned only when its bounding box may contain a point in the next batch (Hjaltason and
        Samet, "Distance Browsing in Spatial Databases", 1999).
        """
        bounds = squared_norms(
            np.maximum(self._low, np.minimum(query, self._high)) - query
        )
        order = np.argsort(bounds)
        bounds, cumulative_sizes = bounds[order], lengths_to_offsets(self._sizes[order])
        candidates, distances = np.empty(0, np.int64), np.empty(0)
        num_scanned, num_yielded, batch_size = 0, 0, first_lot

        def scan_leaves(stop: int) -> None:
            nonlocal candidates, distances, num_scanned
            if stop > num_scanned:
                leaf_indices, offsets = expand_runs(
                    self._sizes[order[num_scanned:stop]]
                )
                positions = (
                    self._starts[order[num_scanned:stop]][leaf_indices] + offsets
                )
                candidates = np.append(candidates, positions)
                distances = np.append(
                    distances, squared_norms(self._points.take(positions, 0) - query)
                )
                num_scanned = stop

        while num_yielded < len(self._points):
            batch_size = min(batch_size, len(self._points) - num_yielded)
            scan_leaves(
                int(np.searchsorted(cumulative_sizes, num_yielded + batch_size))
            )
            if num_scanned < len(order):
                scan_leaves(
                    int(
                        np.searchsorted(
                            bounds,
                            np.partition(distances, batch_size - 1)[batch_size - 1],
                        )
                    )
                )
            squared_radius = np.partition(distances, batch_size - 1)[batch_size - 1]
            in_batch = distances <= squared_radius
            yield self._numbers[candidates[in_batch]], float(squared_radius)
            candidates, distances = candidates[~in_batch], distances[~in_batch]
            num_yielded = int(cumulative_sizes[num_scanned]) - len(candidates)
            batch_size = num_yielded


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
