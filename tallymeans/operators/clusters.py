"""Cluster summaries, center shifts and convergence checks.

All aggregations use map-side partial aggregation, so a cluster that holds most of the points
does not cause skew.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    when,
)

from tallymeans.functions.vectors import squared_distance, vector_divide, vector_sum
from tallymeans.operators.nearest import assign_nearest
from tallymeans.sources.models import centers_to_df

CLUSTER_KEYS = ("cluster_no",)

# Spark skips whole-stage codegen for 100-column aggregates, so longer vectors are exploded to rows.
MAX_SUM_COLUMNS = 90

# Default tolerances for the two convergence criteria based on center shifts.
MAX_SHIFT_PER_COORDINATE = 0.01
TOTAL_SHIFT_TOLERANCE = 1e-6


def cluster_means(
    members: DataFrame, dimensions: int, by: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Compute each group's size ``n``, element-wise ``total`` and mean ``center``."""
    n = count("*").alias("n")
    if dimensions <= MAX_SUM_COLUMNS:
        sums = members.groupBy(*by).agg(
            n, vector_sum("features", dimensions).alias("total")
        )
    else:
        exploded = members.select(*by, posexplode_outer("features").alias("_dim", "x"))
        dim_sums = exploded.groupBy(*by, "_dim").agg(n, F.sum("x").alias("x"))
        total = sort_array(collect_list(struct("_dim", "x")))["x"]
        sums = dim_sums.groupBy(*by).agg(F.max("n").alias("n"), total.alias("total"))
    return sums.withColumn("center", vector_divide("total", "n"))


def collect_label_set() -> Column:
    """Aggregate distinct labels into a sorted array, excluding null and empty labels."""
    non_empty_label = when(col("label").cast("string") != "", col("label"))
    return sort_array(collect_set(non_empty_label)).alias("labels")


def cluster_label_sets(
    members: DataFrame, by: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Collect each group's ``labels``, deduplicating first so only distinct ones reach its task."""
    return members.select(*by, "label").distinct().groupBy(*by).agg(collect_label_set())


def with_label_sets(centers: np.ndarray, members: DataFrame) -> DataFrame:
    """Return ``cluster_no, center, labels``: each center with its members' distinct labels."""
    labels_df = members.select("cluster_no", "label").distinct()
    centers_df = centers_to_df(members.sparkSession, centers)
    by_cluster = labels_df.unionByName(centers_df, allowMissingColumns=True).groupBy(
        "cluster_no"
    )
    return by_cluster.agg(F.max("center").alias("center"), collect_label_set())


def label_centers(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Assign points to their nearest centers and return ``cluster_no, center, labels``."""
    return with_label_sets(centers, assign_nearest(points, centers))


def summarize_label_totals(
    totals: DataFrame, dimensions: int, by: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Roll up ``label, n, total`` rows into each group's ``n``, mean ``center`` and ``labels``."""
    merged = totals.groupBy(*by).agg(
        F.sum("n").alias("n"),
        vector_sum("total", dimensions).alias("total"),
        collect_label_set(),
    )
    return merged.select(
        *by, "n", vector_divide("total", "n").alias("center"), "labels"
    )


def cluster_summaries(
    members: DataFrame, dimensions: int, by: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Compute each group's size ``n``, mean ``center`` and distinct ``labels`` in a single scan.

    Pre-aggregating by label keeps the scan in whole-stage codegen and avoids updating a set for
    every row.
    """
    label_totals = cluster_means(members, dimensions, [*by, "label"])
    return summarize_label_totals(label_totals, dimensions, by)


def center_shifts(
    old_df: DataFrame, new_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare two ``cluster_no, center`` tables, per model if ``by`` gives the model key columns.

    Returns the number of centers ``matched``, the largest Euclidean shift ``max_shift`` and the sum
    of squared shifts ``total_shift``.
    """
    join_keys = [*by, "cluster_no"]
    joined = new_df.select(*join_keys, "center").join(
        old_df.select(*join_keys, col("center").alias("old")), join_keys
    )
    shifts = joined.select(*by, squared_distance("center", "old").alias("move"))
    return shifts.groupBy(*by).agg(
        count("*").alias("matched"),
        sqrt(F.max("move")).alias("max_shift"),
        F.sum("move").alias("total_shift"),
    )


def max_rule_met(k: Column, dimensions: int, tol: float | None = None) -> Column:
    """Check that ``max_shift`` is at most ``tol``. The default scales with the model size."""
    default_tol = MAX_SHIFT_PER_COORDINATE * sqrt(k * dimensions)
    return col("max_shift") <= (default_tol if tol is None else tol)


def total_rule_met(tol: float = TOTAL_SHIFT_TOLERANCE) -> Column:
    """Check that ``total_shift`` is at most ``tol``. The default requires a near-zero shift."""
    return col("total_shift") <= tol
