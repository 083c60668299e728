"""Codebook training and cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 20
_POINTS_PER_BATCH = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the ``first`` and ``second`` halves of a vector. One centroid from each defines a *cell*."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_centroids: int) -> Codebooks:
        """Fit up to ``max_centroids`` centroids for each half using k-means."""
        return cls(
            *(
                _k_means(half, max_centroids)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return (
            _nearest_centroids(first, self.first) * len(self.second)
            + _nearest_centroids(second, self.second)
        ).astype(np.int32)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of squared distance from ``query``, summed over both halves.

        With each half's centroids sorted by distance, the next cell is always adjacent to a visited one,
        so a heap only needs to track the frontier.
        """
        distances = self._distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )

    def summed_distances(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``query`` to each of ``cells``, the sort key used by :meth:`traverse`."""
        (row_distances, column_distances), (rows, columns) = self._distances(
            query
        ), np.divmod(cells, len(self.second))
        return row_distances[rows] + column_distances[columns]

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = np.split(query, [self.first.shape[1]])
        return np.square(self.first - first).sum(axis=1), np.square(
            self.second - second
        ).sum(axis=1)


def _k_means(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the first distinct points. Assumes ``points`` is in random order."""
    centroids = np.array(
        list({point.tobytes(): point for point in points}.values())[:max_centroids]
    )
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
    return np.concatenate(
        [(half_squared_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )
