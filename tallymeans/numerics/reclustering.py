"""In-memory weighted k-means for model-sized inputs, such as seeding candidates or centers."""

import numpy as np

from tallymeans.numerics.kernels import (
    cell_totals,
    pairwise_squared_distances,
    update_centers,
    find_nearest_centers,
    split_totals,
)

DEFAULT_ROUNDS = 20


def _greedy_kmeans_pp(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed with greedy k-means++: sample candidates for each center and keep the lowest-cost one."""
    center_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    min_sq_dists = pairwise_squared_distances(coords, coords.T[center_indices])[0]
    while len(center_indices) < k and (cost := min_sq_dists @ weights) > 0:
        candidates = rng.choice(
            len(weights), 2 + int(np.log(k)), p=min_sq_dists * weights / cost
        )
        trial_sq_dists = np.minimum(
            min_sq_dists, pairwise_squared_distances(coords, coords.T[candidates])
        )
        best = (trial_sq_dists @ weights).argmin()
        center_indices.append(candidates[best])
        min_sq_dists = trial_sq_dists[best]
    return coords.T[center_indices]


def _fit_weighted_kmeans(
    coords: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    max_iter: int,
) -> tuple[float, np.ndarray]:
    centers = _greedy_kmeans_pp(coords, weights, k, rng)
    for _ in range(max_iter):
        cluster_ids, costs = find_nearest_centers(coords, centers)
        totals = cell_totals(coords * weights, cluster_ids, weights, len(centers))
        sums, _, cluster_weights = split_totals(totals)
        prev_centers = centers
        centers = update_centers(centers, sums, cluster_weights)
        if np.array_equal(prev_centers, centers):
            break
    return costs @ weights, centers


def recluster(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    n_init: int = 1,
    max_iter: int = DEFAULT_ROUNDS,
) -> np.ndarray:
    """Run weighted k-means ``n_init`` times and return the centers of the lowest-cost fit.

    Returns fewer than ``k`` centers if there are not enough distinct points.
    """
    coords = np.ascontiguousarray(points.T)
    fits = (
        _fit_weighted_kmeans(coords, weights, k, rng, max_iter) for _ in range(n_init)
    )
    return min(fits, key=lambda fit: fit[0])[1]
