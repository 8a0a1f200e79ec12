"""In-memory vector index structures: balanced centroids and a nearest-neighbour search graph."""

from __future__ import annotations

import numpy as np

# Point-by-centroid matrices are processed in blocks of this many elements.
_BLOCK_CELLS = 1 << 22

# Minimum number of evenly spaced centroids considered as search entry points.
_N_ENTRY_POINTS = 96


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of ``n_clusters`` equal-sized clusters using bisecting k-means.

    Each split divides the points in proportion to the number of clusters on each side, rather than
    at the midpoint between the two means. Neighbouring clusters are adjacent in the output.
    """
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    n_left = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=points.shape[1]).astype(points.dtype)
    for _ in range(8):
        left, right = np.split(
            points[np.argpartition(points @ direction, n_left)], [n_left]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    splits = ((left, n_clusters // 2), (right, n_clusters - n_clusters // 2))
    return np.vstack([fit_balanced_centroids(subset, k, rng) for subset, k in splits])


class CentroidGraph:
    """A nearest-neighbour graph over centroids, with skip edges at index offsets 1, 2, 4, ...

    Skip edges keep the graph connected and let a search leave a distant cluster in a few hops.
    """

    def __init__(self, centroids: np.ndarray, degree: int = 16) -> None:
        self.size = size = len(centroids)
        self._centroids = centroids
        self._squares = np.square(centroids).sum(axis=1)
        skip_offsets = 1 << np.arange((size - 1).bit_length())
        degree = min(degree + len(skip_offsets), size - 1)
        self._links = np.empty((size, degree), np.int32)
        for rows in np.array_split(np.arange(size), 1 + size * size // _BLOCK_CELLS):
            distances = self._squares - 2 * centroids[rows] @ centroids.T
            np.put_along_axis(
                distances, (rows[:, None] + skip_offsets) % size, -np.inf, axis=1
            )
            np.put_along_axis(distances, rows[:, None], np.inf, axis=1)
            self._links[rows] = np.argpartition(distances, degree, axis=1)[:, :degree]

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's approximate ``k`` nearest centroids and their squared distances."""
        k = min(k, self.size)
        row_size = max(
            self.size, max(k, _N_ENTRY_POINTS, self._links.shape[1]) * points.shape[1]
        )
        blocks = np.array_split(points, 1 + len(points) * row_size // _BLOCK_CELLS)
        indices, distances = zip(*(self._search(block, k) for block in blocks))
        return np.vstack(indices), np.vstack(distances)

    def _search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized best-first search until every point's beam is fully expanded."""
        visited = np.zeros((len(points), self.size), bool)
        expanded = np.zeros_like(visited)
        beams = np.zeros((len(points), beam_width), np.int32)
        distances = np.full(beams.shape, np.inf, np.float32)
        rows = np.arange(len(points))
        n_entries = min(max(beam_width, _N_ENTRY_POINTS), self.size)
        candidates = np.tile(
            np.arange(n_entries) * self.size // n_entries, (len(points), 1)
        )
        while len(rows):
            dot_products = (self._centroids[candidates] @ points[rows, :, None])[..., 0]
            candidate_distances = self._squares[candidates] - 2 * dot_products
            candidate_distances[visited[rows[:, None], candidates]] = np.inf
            visited[rows[:, None], candidates] = True
            merged = np.hstack((distances[rows], candidate_distances))
            top_k = np.argsort(merged, axis=1, kind="stable")[:, :beam_width]
            distances[rows] = np.take_along_axis(merged, top_k, axis=1)
            beams[rows] = np.take_along_axis(
                np.hstack((beams[rows], candidates)), top_k, axis=1
            )

            unexpanded = ~expanded[rows[:, None], beams[rows]]
            is_active = unexpanded.any(axis=1)
            rows = rows[is_active]
            next_nodes = beams[rows, unexpanded[is_active].argmax(axis=1)]
            expanded[rows, next_nodes] = True
            candidates = self._links[next_nodes]
        return beams, np.maximum(
            distances + np.square(points).sum(axis=1, keepdims=True), 1e-6
        )
