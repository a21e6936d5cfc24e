"""Lloyd's algorithm: assign points to the nearest center, then update centers to cluster means."""

import logging
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymeans.functions.vectors import MAX_INLINED_VALUES, vector_sum
from tallymeans.kmeans.blocks import PointBlocks
from tallymeans.kmeans.fits import DEFAULT_MAX_ROUNDS, KMeansFit
from tallymeans.kmeans.rounds import Round
from tallymeans.kmeans.scans import RoundScanner, scan_totals
from tallymeans.kmeans.stopping import StopRule, TotalShift
from tallymeans.numerics.kernels import split_totals
from tallymeans.operators.nearest import assign_nearest

log = logging.getLogger(__name__)


def run_concurrent_fits(
    blocks: PointBlocks, fits: Mapping[int, KMeansFit]
) -> Iterator[dict[int, Round]]:
    """Advance all unfinished fits by one round per pass over the points, yielding the results.

    If the blocks are grouped, each fit uses the group matching its key; otherwise all points.
    """
    with RoundScanner(blocks) as scanner:
        while active_fits := {
            key: fit for key, fit in fits.items() if not fit.finished
        }:
            totals = scanner.totals(
                {key: fit.centers for key, fit in active_fits.items()}
            )
            for key, fit in active_fits.items():
                fit.add_round(totals[key], blocks.points)
            log.info(
                "advanced %d fits; %d full passes so far",
                len(active_fits),
                scanner.full_passes,
            )
            yield {key: fit.rounds[-1] for key, fit in active_fits.items()}


def run_rounds(blocks: PointBlocks, fit: KMeansFit) -> Iterator[Round]:
    """Advance one fit, yielding each round before the next is computed."""
    return (results[0] for results in run_concurrent_fits(blocks, {0: fit}))


def finish(
    blocks: PointBlocks, fits: Sequence[KMeansFit] | Mapping[int, KMeansFit]
) -> None:
    """Run all fits to completion, using one shared pass per round of the longest fit."""
    for _ in run_concurrent_fits(
        blocks, fits if isinstance(fits, Mapping) else dict(enumerate(fits))
    ):
        pass


def run_fit(points: DataFrame, fit: KMeansFit) -> KMeansFit:
    """Run a fit to completion on ``id, features``, caching the points only while it runs."""
    with PointBlocks.pack(points, fit.start.shape[1]) as blocks:
        finish(blocks, [fit])
    return fit


def fit_kmeans(
    points: DataFrame,
    initial_centers: ArrayLike,
    stop_rule: StopRule = TotalShift(),
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    on_empty: str = "keep",
) -> KMeansFit:
    """Fit k-means on ``id, features`` from the given centers, preserving their numbering."""
    return run_fit(points, KMeansFit(initial_centers, stop_rule, max_rounds, on_empty))


def evaluate_models(
    blocks: PointBlocks, models: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each model's cluster sizes and inertias under nearest-center assignment."""
    totals = scan_totals(blocks, dict(enumerate(models)))
    return [split_totals(totals[index])[1:] for index in range(len(models))]


def compute_cluster_totals(points: DataFrame, centers: np.ndarray) -> np.ndarray:
    """Aggregate cluster totals directly from ``id, features``, for points read only once."""
    k, dimensions = centers.shape
    if centers.size > MAX_INLINED_VALUES:
        return scan_totals(PointBlocks.pack(points, dimensions), {0: centers})[0]
    by_cluster = assign_nearest(points, centers).groupBy("cluster_no")
    totals_df = by_cluster.agg(
        vector_sum("features", dimensions), count("*"), F.sum("squared_distance")
    )
    totals = np.zeros((k, dimensions + 2))
    for cluster_no, sums, size, cost in totals_df.collect():
        totals[cluster_no] = [*sums, size, cost]
    return totals


def kmeans_step(points: DataFrame, centers: ArrayLike, on_empty: str = "keep") -> Round:
    """Run a single round in one scan, without caching."""
    fit = KMeansFit(centers, on_empty=on_empty)
    fit.add_round(compute_cluster_totals(points, fit.centers), points)
    return fit.rounds[0]
