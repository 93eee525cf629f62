"""Inverted multi-index: a grid of cells defined by one independent codebook per vector half."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks; cell ``i * size + j`` pairs centroid i of the first with j of the second."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codebook_size: int, seed: int = 0) -> Self:
        """Fit up to ``codebook_size`` k-means centroids to each half of the unit vectors."""
        rng = np.random.default_rng(seed)
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            *(
                _fit_k_means(half, min(codebook_size, len(sample)), rng)
                for half in halves
            )
        )

    @property
    def size(self) -> int:
        """The number of centroids in each codebook."""
        return len(self.first)

    @property
    def width(self) -> int:
        """The number of vector dimensions covered by the two codebooks."""
        return self.first.shape[1] + self.second.shape[1]

    def traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest cells of each vector, starting with its own cell.

        Uses the multi-sequence algorithm. With both codebooks sorted by distance, the next cell is
        always on the frontier, which pairs each centroid of the first codebook with the nearest
        centroid of the second that has not yet been visited with it.
        """
        dist1, dist2 = self._distances(vectors)
        codes1 = np.argsort(dist1, axis=1, kind="stable")[:, :n_probes]
        codes2 = np.argsort(dist2, axis=1, kind="stable")[:, :n_probes]
        dist1 = np.take_along_axis(dist1, codes1, axis=1)
        dist2 = np.take_along_axis(dist2, codes2, axis=1)
        dist2 = np.pad(dist2, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = dist1 + dist2[:, :1]
        cursors = np.zeros(codes1.shape, np.int64)
        rows = np.arange(len(vectors))
        cells = np.empty((len(vectors), n_probes), np.int64)
        for probe in range(n_probes):
            best = frontier.argmin(axis=1)
            cells[:, probe] = (
                codes1[rows, best] * self.size + codes2[rows, cursors[rows, best]]
            )
            cursors[rows, best] += 1
            frontier[rows, best] = dist1[rows, best] + dist2[rows, cursors[rows, best]]
        return cells

    def steps_to(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the probes needed to reach each cell from ``vector``."""
        dist1, dist2 = (distances[0] for distances in self._distances(vector[None]))
        cell_dist = dist1[cells // self.size] + dist2[cells % self.size] + 1e-12
        return np.searchsorted(np.sort(dist2), cell_dist[:, None] - dist1, "right").sum(
            axis=1
        )

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mid = self.first.shape[1]
        return _distances(vectors[:, :mid], self.first), _distances(
            vectors[:, mid:], self.second
        )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(15):
        chunks = np.array_split(points, len(points) // 2048 + 1)
        labels = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
