"""The in-memory part of the vector index: balanced centroids and their neighbor graph."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPLIT_ROUNDS = 5
_REFINEMENT_ROUNDS = 4
_OVERSIZED_CLUSTER_RATIO = 1.5
_NEAR_LINKS = 24
_FAR_LINKS = 4
_BEAM_WIDTH = 16
_MATRIX_CELLS = 2**21


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product: fast, but subject to rounding error."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


@dataclass(frozen=True)
class CentroidGraph:
    """A graph with one centroid per posting list; `links` holds each centroid's neighbors."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_lists: int) -> CentroidGraph:
        """Cluster a sample into at most `max_lists` roughly balanced lists and build their graph.

        Each centroid has edges to its nearest neighbors, plus some reverse edges that lead to
        outliers. A few random edges shorten paths, and a ring keeps the graph connected.
        """
        rng = np.random.default_rng(0)
        centroids = np.array(
            list(_compute_balanced_centroids(sample, min(max_lists, len(sample)), rng))
        )
        for _ in range(_REFINEMENT_ROUNDS):
            centroids = _refine_centroids(sample, centroids, rng)

        knn_edges = _find_nearest_centroids(centroids, centroids, _NEAR_LINKS + 1)
        random_edges = rng.integers(len(centroids), size=(len(centroids), _FAR_LINKS))
        ids = np.arange(len(knn_edges))
        reverse_edges = knn_edges.copy()
        np.put_along_axis(reverse_edges, knn_edges, ids[:, None], axis=0)
        return cls(
            centroids,
            np.column_stack([knn_edges, reverse_edges, random_edges, np.roll(ids, -1)]),
        )

    def assign(
        self, vectors: np.ndarray, replicas: int, ratio: float
    ) -> list[np.ndarray]:
        """Return the posting list ids assigned to each vector, nearest first.

        A boundary vector is replicated to lists at most `ratio` times as far away as the nearest.
        A list is skipped if its distance to an already assigned list is less than half its
        distance to the vector, since queries probe those two lists together.
        """
        list_ids = _find_nearest_centroids(vectors, self.centroids, replicas)
        candidates = self.centroids[list_ids]
        distances = np.linalg.norm(candidates - vectors[:, None], axis=2)
        is_assigned = distances <= ratio * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            centroid_distances = np.linalg.norm(
                candidates[:, :rank] - candidates[:, rank, None], axis=2
            )
            is_covered = is_assigned[:, :rank] & (
                2 * centroid_distances < distances[:, rank, None]
            )
            is_assigned[:, rank] &= ~is_covered.any(axis=1)
        return [row[mask] for row, mask in zip(list_ids, is_assigned)]

    def search(self, query: np.ndarray, ratio: float) -> np.ndarray:
        """Find the posting lists at most `ratio` times as far from the query as the nearest one.

        A best-first search expands every centroid in that range, plus a beam of the nearest
        centroids found so far, to avoid stopping at a local minimum.
        """
        seen = np.zeros(1, dtype=int)
        distances = self.distances(query, [0])
        is_unexpanded = np.ones(1, dtype=bool)
        while True:
            order = np.argsort(distances)
            in_range = distances <= ratio * distances[order[0]]
            candidates = order[: max(_BEAM_WIDTH, np.count_nonzero(in_range))]
            frontier = candidates[is_unexpanded[candidates]][:_BEAM_WIDTH]
            if not len(frontier):
                return seen[in_range]
            is_unexpanded[frontier] = False
            new_neighbors = np.setdiff1d(self.links[seen[frontier]], seen)
            seen = np.concatenate([seen, new_neighbors])
            distances = np.concatenate(
                [distances, self.distances(query, new_neighbors)]
            )
            is_unexpanded = np.concatenate(
                [is_unexpanded, np.ones(len(new_neighbors), dtype=bool)]
            )

    def distances(
        self, query: np.ndarray, list_ids: object = slice(None)
    ) -> np.ndarray:
        """Return the distances from a query to the given lists' centroids (all by default)."""
        return np.linalg.norm(self.centroids[list_ids] - query, axis=1)


def _compute_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield centroids of equal-sized clusters, using bisecting k-means with fixed split sizes."""
    if num_clusters == 1:
        yield points.mean(axis=0)
        return
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _compute_balanced_centroids(left, num_clusters // 2, rng)
    yield from _compute_balanced_centroids(right, num_clusters - num_clusters // 2, rng)


def _refine_centroids(
    points: np.ndarray, centroids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run one k-means iteration, replacing the smallest clusters with splits of oversized ones."""
    _, labels = np.unique(
        _find_nearest_centroids(points, centroids, 1)[:, 0], return_inverse=True
    )
    sizes = np.bincount(labels)
    means = np.zeros((len(sizes), points.shape[1]))
    np.add.at(means, labels, points / sizes[labels, None])
    by_size = np.argsort(sizes)
    for smallest, largest in zip(by_size[: len(sizes) // 2], by_size[::-1]):
        if sizes[largest] > _OVERSIZED_CLUSTER_RATIO * sizes.mean():
            means[smallest], means[largest] = _compute_balanced_centroids(
                points[labels == largest], 2, rng
            )
    return means


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's `k` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    batch_size = max(_MATRIX_CELLS // len(centroids), 1)
    results = []
    for start in range(0, len(vectors), batch_size):
        distances = squared_distances(vectors[start : start + batch_size], centroids)
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, top_k, axis=1), axis=1)
        results.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(results)
