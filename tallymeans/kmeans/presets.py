"""Three k-means presets, each defining an initialization, stopping rule and empty-cluster policy.

=============  ===========================  =========================  ==============
variant        initialization               stops when                 empty clusters
=============  ===========================  =========================  ==============
``partition``  means of a random partition  max center shift is small  move to origin
``sample``     random points                centers stop moving        keep center
``auto``       k-means++ and reclustering   inertia plateaus           keep center
=============  ===========================  =========================  ==============

To use a variant with custom initial centers, pass its preset to ``lloyd.run_fit``.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from tallymeans.errors import TooFewPointsError
from tallymeans.functions.randomness import DEFAULT_SEED
from tallymeans.kmeans.blocks import PointBlocks
from tallymeans.kmeans.fits import KMeansFit, RandomPartition
from tallymeans.kmeans.lloyd import finish, run_fit
from tallymeans.kmeans.rounds import Round
from tallymeans.kmeans.seeding import (
    SeedingConfig,
    init_random_partition,
    init_random_sample,
    spread_out_starts,
)
from tallymeans.kmeans.stopping import MaxShift, SmallGain, TotalShift
from tallymeans.operators.clusters import cluster_means
from tallymeans.sources.models import collect_centers

AUTO_MAX_ROUNDS = 300
# An auto fit has not converged if another round would reduce its inertia by this fraction.
REAL_GAIN = 0.005


def build_initial_round(
    members_df: DataFrame, k: int, dimensions: int, number: int = 0
) -> Round:
    """Build a round from the cluster means of assigned points, with empty clusters at the origin.

    Costs are NaN because there are no previous centers to measure against.
    """
    centers = np.zeros((k, dimensions))
    sizes = np.zeros(k, np.int64)
    for row in cluster_means(members_df, dimensions).collect():
        centers[row.cluster_no], sizes[row.cluster_no] = row.center, row.n
    return Round(number, centers, centers, sizes, np.full(k, np.nan))


def partition_preset(start: np.ndarray, **overrides) -> KMeansFit:
    """Create an unstarted ``partition`` fit; ``overrides`` replace :class:`KMeansFit` fields."""
    return replace(
        KMeansFit(start, MaxShift.for_model(*start.shape), on_empty="origin"),
        **overrides,
    )


def sample_preset(start: np.ndarray, **overrides) -> KMeansFit:
    """Create an unstarted ``sample`` fit; ``overrides`` replace :class:`KMeansFit` fields."""
    return replace(KMeansFit(start, TotalShift()), **overrides)


def auto_preset(start: np.ndarray, **overrides) -> KMeansFit:
    """Create an unstarted ``auto`` fit; ``overrides`` replace :class:`KMeansFit` fields."""
    return replace(KMeansFit(start, SmallGain(), AUTO_MAX_ROUNDS), **overrides)


def kmeans_fit_partition(
    points: DataFrame, k: int, dimensions: int, seed: int = DEFAULT_SEED, **overrides
) -> KMeansFit:
    """Fit k-means on ``id, features``, initialized with a random partition's means as round 0."""
    initial_round = build_initial_round(
        init_random_partition(points, k, seed), k, dimensions
    )
    fit = partition_preset(
        initial_round.centers,
        partition=RandomPartition(seed, initial_round),
        **overrides,
    )
    return run_fit(points, fit)


def kmeans_fit_sample(
    points: DataFrame, k: int, dimensions: int, seed: int = DEFAULT_SEED, **overrides
) -> KMeansFit:
    """Fit k-means on ``id, features``, initialized with ``k`` random points."""
    initial_centers = collect_centers(init_random_sample(points, k, seed), dimensions)
    return run_fit(points, sample_preset(initial_centers, **overrides))


@dataclass(frozen=True)
class RestartResults:
    """Completed fits and the inertia of each fit's final centers over all points."""

    fits: list[KMeansFit]
    inertias: list[float]

    @property
    def best_no(self) -> int:
        """The index of the first fit with the lowest inertia."""
        return int(np.argmin(self.inertias))

    @property
    def best(self) -> KMeansFit:
        """The fit at ``best_no``."""
        return self.fits[self.best_no]


def verify_convergence(blocks: PointBlocks, fits: list[KMeansFit]) -> list[float]:
    """Resume any fits that stopped on a temporary plateau, and return each fit's final inertia.

    A poorly initialized fit can barely improve in one round and improve sharply in the next, when
    a center moves from a few outliers into a dense region. Each fit therefore runs two lookahead
    rounds. It keeps them and continues only if they reduce inertia significantly.
    """
    inertias, pending_fits = {}, dict(enumerate(fits))
    while pending_fits:
        lookaheads = {
            key: KMeansFit(
                fit.centers, TotalShift(0), fit.n_iter + 2, start_round=fit.n_iter
            )
            for key, fit in pending_fits.items()
        }
        finish(blocks, lookaheads)
        for key, lookahead in lookaheads.items():
            inertias[key] = math.fsum(lookahead.rounds[0].costs)
            has_improved = (
                lookahead.rounds[-1].costs.sum() < (1 - REAL_GAIN) * inertias[key]
            )
            if has_improved and lookahead.max_rounds <= fits[key].max_rounds:
                fits[key].rounds += lookahead.rounds
            else:
                del pending_fits[key]
        finish(blocks, pending_fits)
    # Round so that fits with the same optimum tie regardless of floating-point summation order.
    return [float(f"{inertias[key]:.13g}") for key in range(len(fits))]


def fit_restarts(
    points: DataFrame,
    k: int,
    dimensions: int,
    n_init: int,
    seed: int = DEFAULT_SEED,
    allow_fewer: bool = False,
    seeding_config: SeedingConfig = SeedingConfig(),
    **overrides,
) -> RestartResults:
    """Run ``n_init`` fits seeded by k-means++ and reclustering, sharing passes over the points."""
    with PointBlocks.pack(points, dimensions) as blocks:
        initial_models = spread_out_starts(blocks, k, n_init, seed, seeding_config)
        if len(initial_models[0]) < k and not allow_fewer:
            raise TooFewPointsError(
                f"cannot fit {k} centers to {len(initial_models[0])} distinct points"
            )
        fits = [auto_preset(centers, **overrides) for centers in initial_models]
        finish(blocks, fits)
        return RestartResults(fits, verify_convergence(blocks, fits))


def kmeans_fit_auto(
    points: DataFrame,
    k: int,
    dimensions: int,
    seed: int = DEFAULT_SEED,
    n_init: int = 1,
    allow_fewer: bool = False,
    seeding_config: SeedingConfig = SeedingConfig(),
    **overrides,
) -> KMeansFit:
    """Return the best of ``n_init`` fits on ``id, features``, using defaults that need no tuning.

    Raises :class:`TooFewPointsError` for fewer than ``k`` distinct points, unless ``allow_fewer``
    permits a model with fewer centers.
    """
    return fit_restarts(
        points, k, dimensions, n_init, seed, allow_fewer, seeding_config, **overrides
    ).best
