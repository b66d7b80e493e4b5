"""Inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.text import concat_ranges

_KMEANS_STEPS = 15


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. All-zero rows are left unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def to_unit_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert lists to float64 unit vectors. Short lists are zero-padded; long ones wrap around and are summed."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (sizes != dimensions).any():
        flat_indices = (
            np.repeat(np.arange(len(sizes)) * dimensions, sizes)
            + concat_ranges(np.zeros_like(sizes), sizes) % dimensions
        )
        values = np.bincount(flat_indices, values, len(sizes) * dimensions)
    return normalize_rows(values.reshape(len(sizes), dimensions))


class MultiIndex(NamedTuple):
    """Two codebooks of equal size. The cell for centroids i and j has ID i * size + j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        return cls(
            *(
                _fit_kmeans(half, num_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.first)

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return each vector's `num_cells` nearest cells, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited cell in some row of
        the grid. The traversal is vectorized: each step advances every vector's frontier by one cell.
        """
        distances = self._distances(vectors)
        orders = [
            np.argsort(half, axis=1, kind="stable")[:, :num_cells] for half in distances
        ]
        row_distances, column_distances = (
            np.take_along_axis(half, order, axis=1)
            for half, order in zip(distances, orders)
        )
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )
        frontier = row_distances + column_distances[:, :1]
        visited = np.zeros(row_distances.shape, np.intp)
        vector_indices = np.arange(len(vectors))
        cells = np.empty((len(vectors), num_cells), np.int32)
        for step in range(num_cells):
            row = frontier.argmin(axis=1)
            column = visited[vector_indices, row]
            cells[:, step] = (
                orders[0][vector_indices, row] * self.size
                + orders[1][vector_indices, column]
            )
            visited[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )
        return cells

    def steps_to(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of cells a traversal from `vector` visits to reach each of `cells`."""
        row_distances, column_distances = (
            half[0] for half in self._distances(vector[None])
        )
        max_distances = (
            row_distances[cells // self.size]
            + column_distances[cells % self.size]
            + 1e-12
        )
        return np.searchsorted(
            np.sort(column_distances),
            max_distances[:, None] - row_distances,
            side="right",
        ).sum(axis=1)

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _distances(half, codebook)
            for half, codebook in zip(np.array_split(vectors, 2, axis=1), self)
        ]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's squared norm since it does not affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialization, which wastes few centroids on clusters of near duplicates."""
    centroids = np.empty((num_centroids, points.shape[1]))
    min_sq_distances = np.full(len(points), 4.0)
    for i in range(num_centroids):
        centroids[i] = points[
            np.argmax(min_sq_distances / rng.exponential(size=len(points)))
        ]
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centroids[i]) ** 2).sum(axis=1)
        )
    for _ in range(_KMEANS_STEPS):
        assignments = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
