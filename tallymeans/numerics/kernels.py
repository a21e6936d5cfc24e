"""Vectorized NumPy kernels that process one batch of points within a task.

A batch is a ``d x n`` matrix with one point per column, so operations run on long, contiguous
rows even for low-dimensional data. Centers are a ``k x d`` matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Scores are computed in tiles of about this many elements so that they fit in the CPU cache.
MAX_TILE_ELEMENTS = 1 << 17
MIN_TILE_WIDTH = 256


def to_coords(features: pa.Array, dimensions: int) -> np.ndarray:
    """Convert an Arrow array of vectors with no missing values to a ``d x n`` matrix."""
    values = features.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(features), dimensions).T, dtype=np.float64
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute each column's squared L2 norm, summing in the same order as the SQL expressions."""
    total = np.zeros(vectors.shape[1:])
    for row in vectors:
        total += row * row
    return total


def pairwise_squared_distances(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute the ``k x n`` squared distances directly from coordinate differences."""
    distances = np.zeros((len(centers), coords.shape[1]))
    for row, center_row in zip(coords, centers.T):
        distances += (row - center_row[:, None]) ** 2
    return distances


def _iter_scored_tiles(coords: np.ndarray, centers: np.ndarray) -> Iterator[tuple]:
    """Yield ``(columns, scores, norms, error_bound)`` for each tile of points.

    Expanding the square turns the search into a matrix product, but introduces rounding error that
    grows with the vector norms. The squared distance is within ``error_bound`` of ``score + norm``.
    """
    dimensions, n_points = coords.shape
    scaled_centers = -2 * centers
    center_norms = squared_norms(centers.T)
    rel_error = 8 * (dimensions + 4) * np.finfo(np.float64).eps
    tile_width = max(MIN_TILE_WIDTH, MAX_TILE_ELEMENTS // len(centers))
    for start in range(0, n_points, tile_width):
        columns = slice(start, start + tile_width)
        tile = coords[:, columns]
        scores = scaled_centers @ tile
        scores += center_norms[:, None]
        norms = np.einsum("ij,ij->j", tile, tile)
        error_bound = (
            rel_error * (norms + center_norms.max()) + np.finfo(np.float64).tiny
        )
        yield columns, scores, norms, error_bound


def find_nearest_centers(
    coords: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's exact nearest center and squared distance. Ties go to the lowest index.

    Uses the matrix-product scores when one center is closest by more than the rounding error.
    Distances for ambiguous points are recomputed from coordinate differences.
    """
    cluster_ids = np.empty(coords.shape[1], dtype=np.intp)
    for columns, scores, _, error_bound in _iter_scored_tiles(coords, centers):
        # Negate ">" instead of using "<=" so that all centers remain candidates if scores overflow.
        is_candidate = ~(scores > scores.min(axis=0) + error_bound)
        nearest = cluster_ids[columns]
        center_idx, point_idx = np.divmod(
            np.flatnonzero(is_candidate).astype(np.uint32), len(nearest)
        )
        nearest[point_idx] = center_idx
        if len(point_idx) > len(nearest):
            ambiguous = np.flatnonzero(np.bincount(point_idx) > 1)
            candidates = np.flatnonzero(is_candidate[:, ambiguous].any(axis=1))
            distances = pairwise_squared_distances(
                coords[:, columns][:, ambiguous], centers[candidates]
            )
            nearest[ambiguous] = candidates[distances.argmin(axis=0)]
    return cluster_ids, squared_norms(
        coords - np.ascontiguousarray(centers.T).take(cluster_ids, axis=1)
    )


def compute_margins(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return a lower bound on each point's second-nearest minus nearest center distance."""
    margins = np.empty(coords.shape[1])
    for columns, scores, norms, error_bound in _iter_scored_tiles(coords, centers):
        best = scores[0]
        second_best = np.full(len(norms), np.inf)
        for row in scores[1:]:
            np.minimum(second_best, np.maximum(best, row), out=second_best)
            np.minimum(best, row, out=best)
        second_lower = (second_best + norms - error_bound).clip(0)
        best_upper = best + norms + error_bound
        margins[columns] = np.sqrt(second_lower) - np.sqrt(best_upper)
    return np.fmax(margins, 0)


def cell_totals(
    coords: np.ndarray, cell_ids: np.ndarray, costs: np.ndarray, n_cells: int
) -> np.ndarray:
    """Aggregate points into one row per cell: ``d`` coordinate sums, point count and total cost."""
    weights = [*coords, None, costs]
    return np.stack(
        [np.bincount(cell_ids, row, n_cells) for row in weights],
        axis=1,
        dtype=np.float64,
    )


def cluster_totals(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Assign a batch to its nearest centers and return the clusters' :func:`cell_totals`."""
    return cell_totals(coords, *find_nearest_centers(coords, centers), len(centers))


def split_totals(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the output of :func:`cell_totals` into sums, sizes and costs."""
    return totals[..., :-2], totals[..., -2].astype(np.int64), totals[..., -1]


def update_centers(
    prev_centers: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each cluster's mean, or its previous center if the cluster is empty."""
    weights = sizes[..., None]
    return np.divide(sums, weights, out=prev_centers.copy(), where=weights > 0)
