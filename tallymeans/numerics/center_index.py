"""Exact nearest-center search for large ``k``, with pruning to reduce distance computations."""

import math

import numpy as np

from tallymeans.numerics.kernels import (
    pairwise_squared_distances,
    find_nearest_centers,
    squared_norms,
)
from tallymeans.numerics.reclustering import recluster

# Pruning bounds are relaxed by this fraction of the squared norms to absorb rounding error.
ROUNDING_TOLERANCE = 1e-9


class CenterIndex:
    """Index that partitions a model's centers into about ``sqrt(k)`` Voronoi cells around pivots.

    A point is first compared with the pivots, then with the centers in its nearest pivot's cell.
    Every other cell is bounded by a hyperplane normal to the line between the two pivots. A cell is
    pruned only if that hyperplane is farther away than the best center so far, so results are exact.
    """

    def __init__(self, centers: np.ndarray):
        rng = np.random.default_rng(0)
        pivots = recluster(
            centers, np.ones(len(centers)), math.isqrt(len(centers)), rng
        )
        used_pivots, cell_ids = np.unique(
            find_nearest_centers(centers.T, pivots)[0], return_inverse=True
        )
        self._centers = centers
        self._pivots = pivots[used_pivots]
        self._cells = [
            np.flatnonzero(cell_ids == cell_id) for cell_id in range(len(used_pivots))
        ]
        self._spans = np.sqrt(pairwise_squared_distances(self._pivots.T, self._pivots))
        projections = centers @ self._pivots.T
        # Hyperplane offsets, indexed by [candidate cell, query point's cell].
        self._planes = np.stack(
            [
                (projections[members][:, [cell_id]] - projections[members]).min(axis=0)
                for cell_id, members in enumerate(self._cells)
            ]
        )
        self._longest = squared_norms(centers.T).max()

    def search(self, coords: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return nearest-center indices, squared distances and the total number of comparisons."""
        n_points = coords.shape[1]
        query_cells = find_nearest_centers(coords, self._pivots)[0]
        best = np.full(n_points, len(self._centers))
        best_cost = np.full(n_points, np.inf)

        def probe_cell(members: np.ndarray, point_mask: np.ndarray) -> int:
            points = np.flatnonzero(point_mask)
            local_idx, cost = find_nearest_centers(
                coords.take(points, axis=1), self._centers[members]
            )
            candidates = members[local_idx]
            current_cost = best_cost[points]
            improved = (cost < current_cost) | (
                (cost == current_cost) & (candidates < best[points])
            )
            best[points[improved]], best_cost[points[improved]] = (
                candidates[improved],
                cost[improved],
            )
            return len(points) * len(members)

        comparisons = n_points * len(self._pivots)
        for cell_id, members in enumerate(self._cells):
            comparisons += probe_cell(members, query_cells == cell_id)
        projections = self._pivots @ coords
        projections -= projections[query_cells, np.arange(n_points)]
        tolerance = ROUNDING_TOLERANCE * (squared_norms(coords) + self._longest)
        for cell_id, members in enumerate(self._cells):
            margin = (
                self._planes[cell_id, query_cells] - projections[cell_id] - tolerance
            )
            pruned = margin > np.sqrt(best_cost) * self._spans[cell_id, query_cells]
            comparisons += probe_cell(members, ~pruned & (query_cells != cell_id))
        return best, best_cost, comparisons
