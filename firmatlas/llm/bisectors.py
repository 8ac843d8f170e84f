"""Exact nearest-centroid search over integer centroids, using pairwise hyperplane tests.

A point x is closer to b than to a if and only if 2(b - a)·x > |b|² - |a|². Each pair of centroids
therefore has an integer normal and threshold, and a single dot product eliminates one of the two.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def max_int64_safe_component(dimensions: int) -> int:
    """Return the largest component magnitude for which all hyperplane tests and squared distances fit in int64."""
    return math.isqrt((1 << 63) // (4 * dimensions) - 1)


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


@dataclass(frozen=True)
class Bisectors:
    """Bisecting hyperplanes for every pair of centroids.

    A point is closer to ``b`` than to ``a`` if its dot product with ``normals[a, b]`` exceeds ``thresholds[a, b]``.
    """

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: list[list[int]]) -> Bisectors:
        """Build the bisectors, falling back to slower but exact Python ints above ``max_int64_safe_component``."""
        points = np.array(centroids, object)
        if np.abs(points).max() <= max_int64_safe_component(points.shape[1]):
            points = points.astype(np.int64)
        squared_norms = _rowwise_dot(points, points)
        return cls(
            points,
            2 * (points[None, :] - points[:, None]),
            squared_norms[None, :] - squared_norms[:, None],
        )

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid using k - 1 tests. Ties go to the lowest index."""
        best_ids = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            is_closer = (
                _rowwise_dot(points, self.normals[best_ids, candidate])
                > self.thresholds[best_ids, candidate]
            )
            best_ids[is_closer] = candidate
        return best_ids

    def distances(self, points: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the centroid of its cluster."""
        residuals = points - self.centroids[cluster_ids]
        return _rowwise_dot(residuals, residuals)
