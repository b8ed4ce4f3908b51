"""Weighted k-means for fitting initial centroids to one city's grid summary."""

import numpy as np


def weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, max_iterations: int = 100
) -> np.ndarray:
    """Fit up to `k` centroids to points encoded as complex numbers, using k-means++ seeding and Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    seeds = []
    min_sq_distances = np.inf
    sampling_weights = weights.astype(float)
    while len(seeds) < k and sampling_weights.sum() > 0:
        seeds.append(rng.choice(points, p=sampling_weights / sampling_weights.sum()))
        min_sq_distances = np.minimum(min_sq_distances, np.abs(points - seeds[-1]) ** 2)
        sampling_weights = weights * min_sq_distances

    centroids = np.array(seeds)
    for _ in range(max_iterations):
        nearest = np.abs(points[:, None] - centroids).argmin(axis=1)
        cluster_weights = np.bincount(nearest, weights)
        sums = np.bincount(nearest, weights * points.real) + 1j * np.bincount(
            nearest, weights * points.imag
        )
        centroids, previous = (
            sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0],
            centroids,
        )
        if np.array_equal(centroids, previous):
            break
    return centroids
