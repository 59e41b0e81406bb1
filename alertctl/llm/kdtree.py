"""A two-tier kd-tree: the top levels partition points across tasks, and a local tree indexes each task's points."""

import heapq
from collections.abc import Iterator
from math import inf

import numpy as np

_LEAF_SIZE = 512


class KdPartitioner:
    """The top ``levels`` of a kd-tree, split at the medians of a sample. Its leaf cells partition the whole space."""

    def __init__(self, sample: np.ndarray, levels: int) -> None:
        self.count, self._levels = 1 << levels, levels
        self._axis, self._cut = np.zeros(self.count, int), np.zeros(self.count)
        points_by_node = {1: sample}
        for node in range(1, self.count):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axis = np.argmax(node_points.var(axis=0))
                node_points = node_points[
                    np.argsort(node_points[:, axis], kind="stable")
                ]
                self._axis[node], self._cut[node] = (
                    axis,
                    node_points[len(node_points) // 2, axis],
                )
            points_by_node[2 * node], points_by_node[2 * node + 1] = np.split(
                node_points, [len(node_points) // 2]
            )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        return self.near(points, np.full(len(points), -1))[1]

    def near(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs: first each point's own cell, then all other cells within its radius."""
        indices = np.arange(len(points))
        node = np.ones(len(points), int)
        gaps = np.zeros_like(points)
        for _ in range(self._levels):
            offset = points[indices, self._axis[node]] - self._cut[node]
            sibling_gaps = gaps.copy()
            sibling_gaps[np.arange(len(node)), self._axis[node]] = offset
            crosses_split = squared_norms(sibling_gaps) <= squared_radius[indices]
            node = 2 * node + (offset >= 0)
            indices = np.append(indices, indices[crosses_split])
            node = np.append(node, node[crosses_split] ^ 1)
            gaps = np.vstack([gaps, sibling_gaps[crosses_split]])
        return indices, node - self.count


class KdTree:
    """A balanced kd-tree. Node ``n`` has children ``2n`` and ``2n + 1``, and covers a contiguous slice of ``order``."""

    def __init__(self, points: np.ndarray, leaf_points: int = _LEAF_SIZE) -> None:
        self._leaves = 1 << (max(len(points) - 1, 0) // leaf_points).bit_length()
        self._low, self._high = np.empty((2, 2 * self._leaves, points.shape[1]))
        self._runs = [slice(0), slice(0, len(points))]
        self.order = np.arange(len(points))
        for node in range(1, 2 * self._leaves):
            span = self._runs[node]
            subset = points[self.order[span]]
            self._low[node], self._high[node] = subset.min(
                axis=0, initial=inf
            ), subset.max(axis=0, initial=-inf)
            if node < self._leaves:
                split_axis = np.argmax(self._high[node] - self._low[node])
                mid = len(subset) // 2
                self.order[span] = self.order[span][
                    np.argpartition(subset[:, split_axis], mid)
                ]
                self._runs += [
                    slice(span.start, span.start + mid),
                    slice(span.start + mid, span.stop),
                ]
        self._points = points[self.order]

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield growing batches of squared distances from ``query`` and point indices, in ascending distance order.

        Uses best-first search. A point is yielded once no unvisited bounding box could contain a closer one.
        """
        heap, leaves_visited = [(0.0, 1)], 0
        pending_distances, pending_indices = [], []
        while heap:
            _, node = heapq.heappop(heap)
            if node < self._leaves:
                children = slice(2 * node, 2 * node + 2)
                gaps = (
                    np.minimum(
                        np.maximum(query, self._low[children]), self._high[children]
                    )
                    - query
                )
                for child, distance in enumerate(
                    squared_norms(gaps).tolist(), 2 * node
                ):
                    heapq.heappush(heap, (distance, child))
                continue
            pending_distances.append(
                squared_norms(self._points[self._runs[node]] - query)
            )
            pending_indices.append(self.order[self._runs[node]])
            leaves_visited += 1
            if leaves_visited.bit_count() == 1 or not heap:
                distance = np.concatenate(pending_distances)
                indices = np.concatenate(pending_indices)
                deferred = distance > (heap[0][0] if heap else inf)
                ready = np.flatnonzero(~deferred)
                ready = ready[np.argsort(distance[ready])]
                pending_distances = [distance[deferred]]
                pending_indices = [indices[deferred]]
                for start in range(0, len(ready), _LEAF_SIZE):
                    batch = ready[start : start + _LEAF_SIZE]
                    yield distance[batch], indices[batch]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)
