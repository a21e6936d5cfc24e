"""Model selection. Candidate fits share their passes over the points."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from tallymeans.functions.randomness import DEFAULT_SEED
from tallymeans.kmeans.blocks import PointBlocks
from tallymeans.kmeans.fits import DEFAULT_MAX_ROUNDS, KMeansFit
from tallymeans.kmeans.lloyd import finish, evaluate_models
from tallymeans.kmeans.presets import (
    auto_preset,
    verify_convergence,
    build_initial_round,
    partition_preset,
    sample_preset,
)
from tallymeans.kmeans.seeding import (
    init_random_partition,
    init_random_sample,
    spread_out_starts,
)
from tallymeans.kmeans.stopping import MaxShift
from tallymeans.sources.models import collect_centers
from tallymeans.sources.tables import create_local_df


def sweep_k(
    points: DataFrame,
    initial_models: Iterable[np.ndarray],
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Fit and compare models with different numbers of initial centers, to help choose ``k``.

    Returns ``k, n_iter, converged``, plus the ``inertia`` and the ``smallest`` and ``largest``
    cluster sizes under the final centers.
    """
    fits = [
        KMeansFit(centers, MaxShift.for_model(*centers.shape), max_rounds)
        for centers in initial_models
    ]
    with PointBlocks.pack(points, fits[0].start.shape[1]) as blocks:
        finish(blocks, fits)
        metrics = evaluate_models(blocks, [fit.centers for fit in fits])
    rows = [
        (
            len(sizes),
            fit.n_iter,
            fit.converged,
            inertias.sum(),
            sizes.min(),
            sizes.max(),
        )
        for fit, (sizes, inertias) in zip(fits, metrics)
    ]
    schema = "k INT, n_iter INT, converged BOOLEAN, inertia DOUBLE, smallest BIGINT, largest BIGINT"
    return create_local_df(points.sparkSession, schema, rows)


def compare_variants(
    points: DataFrame, k: int, dimensions: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit all three presets on the same points.

    Returns ``variant_name, cluster_no, center, n_iter``, plus each cluster's ``n`` and ``inertia``
    under the final centers. The variants may converge to different local optima.
    """
    partition_centers = build_initial_round(
        init_random_partition(points, k, seed), k, dimensions
    ).centers
    sample_centers = collect_centers(init_random_sample(points, k, seed), dimensions)
    with PointBlocks.pack(points, dimensions) as blocks:
        (auto_centers,) = spread_out_starts(blocks, k, seed=seed)
        fits = {
            "partition": partition_preset(partition_centers),
            "sample": sample_preset(sample_centers),
            # With fewer than k distinct points, duplicate centers represent the empty clusters.
            "auto": auto_preset(np.resize(auto_centers, (k, dimensions))),
        }
        finish(blocks, list(fits.values()))
        verify_convergence(blocks, [fits["auto"]])
        metrics = evaluate_models(blocks, [fit.centers for fit in fits.values()])
    rows = [
        (
            name,
            cluster_no,
            fit.centers[cluster_no],
            fit.n_iter,
            sizes[cluster_no],
            inertia,
        )
        for (name, fit), (sizes, inertias) in zip(fits.items(), metrics)
        for cluster_no, inertia in enumerate(inertias)
    ]
    schema = (
        "variant_name STRING, cluster_no INT, center ARRAY<DOUBLE>, n_iter INT, n BIGINT, "
        "inertia DOUBLE"
    )
    return create_local_df(points.sparkSession, schema, rows)
