"""An inverted multi-index: one codebook per vector half, whose Cartesian product forms a grid.

See Babenko and Lempitsky, "The inverted multi-index", 2012.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

_KMEANS_ITERATIONS = 12
_DISTANCE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """Cell `i * side + j` holds the vectors nearest to `rows[i]` and `columns[j]`."""

    rows: np.ndarray
    columns: np.ndarray
    probes: int = 1

    @property
    def side(self) -> int:
        return len(self.rows)

    def nearest_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the `probes` nearest cells for each unit vector, starting with its own cell."""
        cells = [
            np.column_stack(list(islice(self.traverse(block), self.probes)))
            for block in _split_into_blocks(unit_vectors, max(self.side, self.probes))
        ]
        return np.concatenate(cells)

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's next nearest cell, using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, the nearest unvisited cell is always the first
        unvisited cell of some row. Rows after the first entirely unvisited row can be skipped.
        """
        dim = self.rows.shape[1] + self.columns.shape[1]
        resized = np.pad(
            unit_vectors[:, :dim], [(0, 0), (0, max(dim - unit_vectors.shape[1], 0))]
        )
        halves = np.split(resized, [self.rows.shape[1]], axis=1)
        rows, row_distances = _rank_centres(halves[0], self.rows)
        columns, column_distances = _rank_centres(halves[1], self.columns)
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )

        vector_ids = np.arange(len(unit_vectors))
        rows_visited = 0
        next_column = np.zeros(rows.shape, np.int32)
        frontier = row_distances + column_distances[:, :1]
        for _ in range(self.side**2):
            row = frontier[:, : rows_visited + 1].argmin(axis=1)
            column = next_column[vector_ids, row]
            yield rows[vector_ids, row] * self.side + columns[vector_ids, column]
            rows_visited = max(rows_visited, row.max() + 1)
            next_column[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                row_distances[vector_ids, row]
                + column_distances[vector_ids, column + 1]
            )


def fit_index(
    unit_vectors: np.ndarray, side: int, threshold: float, recall: float
) -> MultiIndex:
    """Fit the codebooks to a sample, and choose the fewest probes that reach `recall`.

    Recall is measured on worst-case pairs: each query is rotated towards another sample vector
    to create a synthetic neighbour whose cosine similarity is exactly `threshold`.
    """
    rng = np.random.default_rng(0)
    halves = np.split(unit_vectors, [unit_vectors.shape[1] // 2], axis=1)
    index = MultiIndex(
        *(_fit_codebook(half, min(side, len(unit_vectors)), rng) for half in halves)
    )
    queries = _split_into_blocks(unit_vectors, max(index.side, 512))[0]
    neighbours = _rotate_towards(
        queries,
        unit_vectors[rng.integers(len(unit_vectors), size=len(queries))],
        threshold,
    )
    neighbour_cells = index.nearest_cells(neighbours)[:, 0]
    found = np.zeros(len(queries), bool)
    for probes, cells in enumerate(index.traverse(queries), 1):
        found |= cells == neighbour_cells
        if found.mean() >= recall:
            break
    return replace(index, probes=probes)


def _rotate_towards(
    unit_vectors: np.ndarray, targets: np.ndarray, cosine: float
) -> np.ndarray:
    targets = targets + np.random.default_rng(1).normal(scale=1e-6, size=targets.shape)
    orthogonal = targets - unit_vectors * np.sum(
        unit_vectors * targets, axis=1, keepdims=True
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def _fit_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit a codebook with k-means. Its quality affects the number of probes, not correctness."""
    centroids = points[rng.choice(len(points), size, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = [
            _distances(block, centroids).argmin(axis=1)
            for block in _split_into_blocks(points, size)
        ]
        assignments = np.concatenate(assignments)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=size)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _rank_centres(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = _distances(points, centroids)
    order = np.argsort(distances, axis=1, kind="stable")
    return order, np.take_along_axis(distances, order, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return np.sum(centroids**2, axis=1) - 2 * points @ centroids.T


def _split_into_blocks(points: np.ndarray, values_per_point: int) -> list[np.ndarray]:
    block_size = max(_DISTANCE_BATCH_SIZE // values_per_point, 1)
    return [
        points[start : start + block_size]
        for start in range(0, len(points), block_size)
    ]
