"""Per-round fit history. Assignments are recomputed from each round's centers, not stored."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_prepend, coalesce, col, get, posexplode

from tallymeans.kmeans.blocks import PointBlocks
from tallymeans.kmeans.fits import DEFAULT_MAX_ROUNDS, KMeansFit, build_rounds_table
from tallymeans.kmeans.lloyd import finish
from tallymeans.kmeans.rounds import Round
from tallymeans.kmeans.seeding import init_random_partition
from tallymeans.kmeans.stopping import MaxShift, TotalShift
from tallymeans.numerics.kernels import find_nearest_centers, squared_norms
from tallymeans.operators.clusters import cluster_label_sets
from tallymeans.operators.nearest import with_assignment_path
from tallymeans.sources import filesystem
from tallymeans.sources.models import max_items_per_pass
from tallymeans.sources.tables import save_table, create_local_df

# Smaller shifts are floating-point noise from summing the same points in a different order.
SHIFT_EPSILON = 1e-9

TRACE_SCHEMA = (
    "round_no INT, n_moved BIGINT, inertia DOUBLE, max_shift DOUBLE, total_shift DOUBLE, "
    "max_rule_met BOOLEAN, total_rule_met BOOLEAN"
)


def with_assignment_paths(points: DataFrame, fit: KMeansFit) -> DataFrame:
    """Replace ``features`` with ``path``, an array of the point's cluster in each round of a fit.

    Each entry is the assignment made before that round's center update.
    """
    paths_df = with_assignment_path(
        points, [result.previous for result in fit.rounds]
    ).drop("features")
    if fit.partition:
        assigned_df = init_random_partition(
            paths_df, len(fit.start), fit.partition.seed
        )
        full_path = array_prepend("path", col("cluster_no"))
        paths_df = assigned_df.withColumn("path", full_path).drop("cluster_no")
    return paths_df


def membership_history(paths_df: DataFrame, first_round: int = 1) -> DataFrame:
    """Explode ``path`` into one row per round with ``round_no``, ``cluster_no`` and ``moved``.

    ``moved`` is true if the cluster changed since the previous round, and null in the first round.
    """
    exploded_df = paths_df.select(
        "*", posexplode("path").alias("_position", "cluster_no")
    )
    return exploded_df.select(
        (col("_position") + first_round).alias("round_no"),
        *paths_df.drop("path").columns,
        "cluster_no",
        (col("cluster_no") != get("path", col("_position") - 1)).alias("moved"),
    )


def describe_rounds(paths_df: DataFrame, rounds: Sequence[Round]) -> DataFrame:
    """Summarize rounds as ``round_no, cluster_no, n, center, labels``, using labeled paths."""
    # Most points share a few paths, so deduplicate before exploding.
    labeled_df = membership_history(
        paths_df.select("label", "path").distinct(), rounds[0].number
    )
    join_keys = ["round_no", "cluster_no"]
    rounds_df = build_rounds_table(paths_df.sparkSession, rounds)
    joined_df = rounds_df.join(
        cluster_label_sets(labeled_df, join_keys), join_keys, "left"
    )
    return joined_df.withColumn("labels", coalesce("labels", array()))


def save_history(
    points: DataFrame, fit: KMeansFit, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write all rounds to ``<path>/centers`` and ``<path>/members`` and return both tables.

    The members table is partitioned by ``round_no`` so rounds can be read individually.
    """
    spark = points.sparkSession
    filesystem.require_path_absent(spark, path)
    centers_df = save_table(
        build_rounds_table(spark, fit.history).coalesce(1), f"{path}/centers"
    )
    paths_df = with_assignment_paths(points.select("id", "features"), fit)
    members_df = membership_history(
        paths_df, 0 if fit.partition else fit.start_round + 1
    )
    return centers_df, save_table(
        members_df, f"{path}/members", partition_by=["round_no"]
    )


def _compute_round_metrics(
    coords: np.ndarray, models: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the reassignment count and inertia of each round that assigns to ``models[1:-1]``."""
    assignments = (find_nearest_centers(coords, centers)[0] for centers in models[:-1])
    return np.array(
        [
            (
                np.count_nonzero(previous != current),
                squared_norms(coords - new_centers.T[:, current]).sum(),
            )
            for (previous, current), new_centers in zip(
                pairwise(assignments), models[2:]
            )
        ]
    )


def convergence_trace(
    points: DataFrame, initial_centers: ArrayLike, max_rounds: int = DEFAULT_MAX_ROUNDS
) -> DataFrame:
    """Fit until the centers stop moving and return convergence metrics for each round.

    Reports the inertia, the number of reassigned points, the center shifts, and whether the
    ``MaxShift`` and ``TotalShift`` stopping rules were met.
    """
    fit = KMeansFit(initial_centers, TotalShift(), max_rounds)
    metrics = []
    with PointBlocks.pack(points, fit.start.shape[1]) as blocks:
        finish(blocks, [fit])
        center_history = [
            fit.start,
            fit.start,
            *(result.centers for result in fit.rounds),
        ]
        batch_size = max_items_per_pass(fit.start.size)
        for offset in range(0, fit.n_iter, batch_size):
            models = center_history[offset : offset + batch_size + 2]
            metrics.extend(
                blocks.total(
                    partial(_compute_round_metrics, models=models), (len(models) - 2, 2)
                )
            )
    max_rule = MaxShift.for_model(*fit.start.shape)
    rows = []
    for result, (n_reassigned, inertia) in zip(fit.rounds, metrics):
        squared_shifts = np.where(
            np.sqrt(result.squared_moves) < SHIFT_EPSILON, 0.0, result.squared_moves
        )
        shift_metrics = np.sqrt(squared_shifts.max()), squared_shifts.sum()
        rules_met = max_rule.met(result), fit.stop.met(result)
        n_moved = int(n_reassigned) if result.number > 1 else None
        rows.append((result.number, n_moved, inertia, *shift_metrics, *rules_met))
    return create_local_df(points.sparkSession, TRACE_SCHEMA, rows)
