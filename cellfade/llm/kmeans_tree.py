"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009). The tree is copied to every task."""

import heapq
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 12


class KMeansTree(NamedTuple):
    """Each node's centroid (``centres``), per-dimension std (``spreads``) and ``children``, in breadth-first order."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, n_leaves: int, seed: int
    ) -> "KMeansTree":
        """Recursively cluster the sample with k-means into about ``n_leaves`` leaves of similar size."""
        rng = np.random.default_rng(seed)
        centroids = [sample.mean(axis=0)]
        stds = []
        children = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            stds.append(np.sqrt(points.var(axis=0).mean()))
            n_clusters = min(branching, round(len(points) * n_leaves / len(sample)))
            clusters = _kmeans(points, n_clusters, rng) if n_clusters > 1 else []
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids.extend(cluster.mean(axis=0) for cluster in clusters)
            queue.extend(clusters)
        return cls(np.array(centroids), np.array(stds), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest centroid."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if len(indices) and (children := self.children[node]):
                assignments = _find_nearest_centroids(
                    vectors[indices], self.centres[children]
                )
                stack.extend(
                    (child, indices[assignments == cluster_id])
                    for cluster_id, child in enumerate(children)
                )
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order for maximum inner product search.

        Unexplored branches are kept in a priority queue. A node's score is the inner product of its centroid and the
        query, plus the gain for a point two standard deviations from the centroid in the query's direction.
        """
        std_weight = 2 * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + std_weight * self.spreads[child_slice]
                )
                for entry in zip((-scores).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm, initialized with distinct random points, and return the non-empty clusters."""
    _, unique_indices = np.unique(
        (points * rng.normal(size=points.shape[1])).sum(axis=1), return_index=True
    )
    clusters = points[rng.permutation(unique_indices)[:n_clusters], np.newaxis]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _find_nearest_centroids(
            points, np.array([cluster.mean(axis=0) for cluster in clusters])
        )
        clusters = [
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
    return clusters
