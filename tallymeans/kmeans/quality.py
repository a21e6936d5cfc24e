"""Cluster cohesion and separation metrics that do not require ground-truth labels.

Each metric takes one pass to compute the cluster means and one or two more to measure distances
to them. Pairwise distances between points are never computed.
"""

from collections.abc import Iterator, Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from tallymeans.kmeans.blocks import Block, PointBlocks
from tallymeans.kmeans.scans import scan_totals
from tallymeans.numerics.kernels import (
    update_centers,
    find_nearest_centers,
    split_totals,
    squared_norms,
)
from tallymeans.sources.models import as_centers
from tallymeans.sources.tables import create_local_df

SCORES_SCHEMA = (
    "model_name STRING, n_clusters INT, inertia DOUBLE, within_sum DOUBLE, "
    "calinski_harabasz DOUBLE, davies_bouldin DOUBLE"
)

# The computed mean of identical points can differ from them due to rounding error. Scatter below
# this fraction of the mean's norm is treated as zero.
SCATTER_EPSILON = 1e-12


def _calinski_harabasz(
    means: np.ndarray, sizes: np.ndarray, within_sum: float
) -> float | None:
    n_clusters, n_points = len(sizes), sizes.sum()
    if n_clusters < 2 or n_points == n_clusters or within_sum == 0:
        return None
    between_sum = sizes @ squared_norms((means - sizes @ means / n_points).T)
    return (between_sum / (n_clusters - 1)) / (within_sum / (n_points - n_clusters))


def _davies_bouldin(means: np.ndarray, radii: np.ndarray) -> float | None:
    if len(means) < 2:
        return None
    max_ratios = []
    for i, mean in enumerate(means):
        center_distances = np.delete(np.linalg.norm(means - mean, axis=1), i)
        if not center_distances.all():
            return None
        max_ratios.append(((radii[i] + np.delete(radii, i)) / center_distances).max())
    return np.mean(max_ratios)


def compute_quality_scores(
    points: DataFrame, models: Mapping[str, np.ndarray]
) -> DataFrame:
    """Compute quality metrics for several models in shared passes; see ``SCORES_SCHEMA``.

    ``inertia`` is measured against the given centers; the other metrics use the means of the
    non-empty clusters. A higher Calinski-Harabasz and a lower Davies-Bouldin index are better.
    Both are null if there are fewer than two clusters or they would divide by zero.
    """
    centers = dict(enumerate(map(as_centers, models.values())))
    with PointBlocks.pack(points, centers[0].shape[1]) as blocks:
        totals = {
            key: split_totals(t) for key, t in scan_totals(blocks, centers).items()
        }
        means = {key: update_centers(centers[key], *totals[key][:2]) for key in centers}

        def compute_scatter(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            for key, model in centers.items():
                assignments, _ = find_nearest_centers(block.coords, model)
                sq_distances = squared_norms(
                    block.coords - means[key].T[:, assignments]
                )
                terms = sq_distances, np.sqrt(sq_distances)
                yield key, np.stack(
                    [np.bincount(assignments, term, len(model)) for term in terms]
                )

        scatters = blocks.totals(
            compute_scatter, {key: (2, len(model)) for key, model in centers.items()}
        )
    rows = []
    for key, name in enumerate(models):
        _, sizes, costs = totals[key]
        is_non_empty = sizes > 0
        model_means = means[key][is_non_empty]
        sizes = sizes[is_non_empty]
        sq_distance_sums, distance_sums = scatters[key][:, is_non_empty]
        has_scatter = distance_sums / sizes > SCATTER_EPSILON * np.linalg.norm(
            model_means, axis=1
        )
        within_sum = sq_distance_sums[has_scatter].sum()
        calinski_harabasz = _calinski_harabasz(model_means, sizes, within_sum)
        davies_bouldin = _davies_bouldin(
            model_means, has_scatter * distance_sums / sizes
        )
        rows.append(
            (
                name,
                len(sizes),
                costs.sum(),
                within_sum,
                calinski_harabasz,
                davies_bouldin,
            )
        )
    return create_local_df(points.sparkSession, SCORES_SCHEMA, rows)


def compute_silhouette_scores(points: DataFrame, centers: ArrayLike) -> DataFrame:
    """Return each non-empty cluster's exact mean silhouette as ``cluster_no, n, silhouette``.

    Uses squared distances. A point's mean squared distance to a cluster's members equals its
    squared distance to their mean plus their variance, which reduces a sum over all pairs to one
    over points and clusters. A point scores 0 if its cluster is a singleton or all others are empty.
    """
    centers = as_centers(centers)
    with PointBlocks.pack(points, centers.shape[1]) as blocks:
        sums, sizes, _ = split_totals(scan_totals(blocks, {0: centers})[0])
        non_empty_clusters = np.flatnonzero(sizes)
        means = update_centers(centers, sums, sizes)

        def compute_scatter(coords: np.ndarray) -> np.ndarray:
            assignments, _ = find_nearest_centers(coords, centers)
            return np.bincount(
                assignments,
                squared_norms(coords - means.T[:, assignments]),
                len(centers),
            )

        variances = blocks.total(compute_scatter, (len(centers),)) / sizes.clip(1)

        def sum_silhouettes(coords: np.ndarray) -> np.ndarray:
            assignments, _ = find_nearest_centers(coords, centers)
            intra_dist = np.zeros(len(assignments))
            inter_dist = np.full(len(assignments), np.inf)
            for j in non_empty_clusters:
                mean_sq_dist = squared_norms(coords - means[j][:, None]) + variances[j]
                np.copyto(intra_dist, mean_sq_dist, where=assignments == j)
                np.minimum(
                    inter_dist, mean_sq_dist, out=inter_dist, where=assignments != j
                )
            n_members = sizes[assignments]
            intra_dist *= n_members / (n_members - 1).clip(1)
            max_dist = np.maximum(intra_dist, inter_dist)
            is_defined = (n_members > 1) & (max_dist > 0) & np.isfinite(inter_dist)
            scores = (inter_dist - intra_dist)[is_defined] / max_dist[is_defined]
            return np.bincount(assignments[is_defined], scores, len(centers))

        score_sums = blocks.total(sum_silhouettes, (len(centers),))
    rows = [(j, sizes[j], score_sums[j] / sizes[j]) for j in non_empty_clusters]
    return create_local_df(
        points.sparkSession, "cluster_no INT, n BIGINT, silhouette DOUBLE", rows
    )
