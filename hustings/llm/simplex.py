"""Exact nearest-centroid search that prunes most distance computations.

Uses the n-simplex projection (Connor, Vadicamo and Rabitti, SISAP 2017). The distances between
``n`` pivots define a base simplex, and a point's distances to the pivots define an apex above it in
``n`` dimensions. The distance between two points is bounded below by the distance between their
apexes, and above by the distance from one apex to the other's reflection across the base.
"""

from dataclasses import dataclass

import numpy as np

# An ill-conditioned simplex would amplify rounding errors and make the bounds too loose.
_MAX_CONDITION_NUMBER = 1e3
# Exceeds the error in a squared distance caused by storing apexes in single precision.
_STORAGE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Simplex:
    """Simplex of integer ``pivots``, with the first at the origin and the rest at ``vertices``."""

    pivots: np.ndarray
    vertices: np.ndarray
    # Maximum rounding error of a bound, relative to the sum of the two apexes' squared norms.
    slack: float

    @classmethod
    def among(cls, points: np.ndarray, max_pivots: int) -> "Simplex":
        """Select pivots greedily: the first point, then repeatedly the one of greatest altitude."""
        simplex = cls(points[:1], np.empty((0, 0)), _STORAGE_TOLERANCE)
        for num_pivots in range(1, max_pivots):
            apexes = simplex.apexes(points)
            pivot_idx = apexes[:, -1].argmax()
            vertices = np.vstack(
                [np.pad(simplex.vertices, [(0, 0), (0, 1)]), apexes[pivot_idx]]
            )
            if (condition_number := np.linalg.cond(vertices)) > _MAX_CONDITION_NUMBER:
                break
            # Altitude is the square root of a difference, so it loses half its precision near 0.
            slack = _STORAGE_TOLERANCE + 8 * condition_number * np.sqrt(
                num_pivots * np.finfo(float).eps
            )
            simplex = cls(
                np.vstack([simplex.pivots, points[pivot_idx]]), vertices, slack
            )
        return simplex

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Project points using their distances to the pivots. The last coordinate is altitude."""
        pivot_sq_dists = _pairwise_squared_distances(points, self.pivots)
        edge_sq_lengths = _pairwise_squared_distances(self.pivots[:1], self.pivots[1:])
        dot_products = (
            pivot_sq_dists[:, :1] - pivot_sq_dists[:, 1:] + edge_sq_lengths
        ) / 2
        # The vertex matrix is lower triangular, so solve by forward substitution.
        base_coords = np.empty_like(dot_products)
        for axis, vertex in enumerate(self.vertices):
            base_coords[:, axis] = (
                dot_products[:, axis] - base_coords[:, :axis] @ vertex[:axis]
            ) / vertex[axis]
        altitudes = np.sqrt(
            np.maximum(pivot_sq_dists[:, 0] - _squared_norms(base_coords), 0)
        )
        return np.column_stack([base_coords, altitudes])

    def bounds(
        self, apexes: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise lower and upper bounds on squared distance for two sets of apexes."""
        sq_norm_sums = _squared_norms(apexes)[:, None] + _squared_norms(others)
        midpoint = sq_norm_sums - 2 * apexes[:, :-1] @ others[:, :-1].T
        margin = 2 * np.outer(apexes[:, -1], others[:, -1]) + self.slack * sq_norm_sums
        return midpoint - margin, midpoint + margin


class NearestCentroid:
    """Assigns points to the nearest integer centroid, breaking ties by lowest index."""

    def __init__(self, centroids: np.ndarray, simplex: Simplex):
        self.centroids, self._simplex = centroids, simplex
        self._apexes = simplex.apexes(centroids)

    def __call__(
        self, points: np.ndarray, apexes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each point's centroid, squared distance and number of distances computed.

        The distance to the centroid with the smallest upper bound is computed first. Centroids
        whose lower bound exceeds that distance are pruned, and the rest are evaluated exactly.
        """
        lower, upper = self._simplex.bounds(apexes.astype(np.float64), self._apexes)
        row_idx = np.arange(len(points))
        initial_idx = upper.argmin(axis=1)
        thresholds = _squared_norms(points - self.centroids[initial_idx])
        is_candidate = lower <= thresholds[:, None]
        is_candidate[row_idx, initial_idx] = False

        distances = np.full(lower.shape, np.iinfo(np.int64).max)
        distances[row_idx, initial_idx] = thresholds
        point_idx, centroid_idx = np.nonzero(is_candidate)
        distances[point_idx, centroid_idx] = _squared_norms(
            points[point_idx] - self.centroids[centroid_idx]
        )
        return (
            distances.argmin(axis=1),
            distances.min(axis=1),
            1 + is_candidate.sum(axis=1),
        )


def _pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        _squared_norms(points)[:, None]
        + _squared_norms(others)
        - 2 * (points @ others.T)
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
