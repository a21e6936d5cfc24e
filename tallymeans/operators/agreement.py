"""Evaluate clusters against ground-truth labels: purity, adjusted Rand index and mutual information.

All three metrics are derived from the cluster-label contingency table and its marginals, so pairs
of points are counted without being materialized.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from tallymeans.operators.labels import labeled
from tallymeans.operators.nearest import assign_per_model
from tallymeans.sources.tables import create_local_df


def _build_level_aggregates(level: str, condition: Column) -> list[Column]:
    """Build one grouping level's aggregates: group count, ordered pair count and sum of n log n."""
    n = when(condition, col("n"))
    # Pair counts overflow 64 bits at a few billion points, and their differences must be exact.
    n_decimal = n.cast("decimal(18, 0)")
    return [
        count(n).alias(f"{level}_groups"),
        F.sum(n_decimal * (n_decimal - 1)).alias(f"{level}_pairs"),
        F.sum(n * log(n)).alias(f"{level}_n_log_n"),
    ]


def _entropy(level: str) -> Column:
    entropy = log("n") - col(f"{level}_n_log_n") / col("n")
    return when(col(f"{level}_groups") > 1, entropy).otherwise(0.0)


def _adjusted_rand_index() -> Column:
    """Compute the adjusted Rand index from the pair confusion matrix of clusters and labels."""
    n_decimal = col("n").cast("decimal(18, 0)")
    cell_pairs, cluster_pairs, label_pairs = (
        col(f"{level}_pairs") for level in ("cell", "cluster", "label")
    )
    both, cluster_only, label_only, neither = (
        pairs.cast("double")
        for pairs in (
            cell_pairs,
            cluster_pairs - cell_pairs,
            label_pairs - cell_pairs,
            n_decimal * (n_decimal - 1) - cluster_pairs - label_pairs + cell_pairs,
        )
    )
    return try_divide(
        2 * (both * neither - cluster_only * label_only),
        (both + label_only) * (label_only + neither)
        + (both + cluster_only) * (cluster_only + neither),
    )


def compute_label_agreement(
    points: DataFrame, models: Mapping[str, np.ndarray]
) -> DataFrame:
    """Evaluate multiple models on the labeled points in a single scan.

    Returns ``model_name, n, purity, adjusted_rand, nmi``, where ``nmi`` is the mutual information
    normalized by the mean of the two entropies. A metric is null if its denominator is zero.
    """
    members = assign_per_model(labeled(points).select("features", "label"), models)
    cell_keys = ["model_name", "cluster_no", "label"]
    contingency = members.groupBy(*cell_keys).agg(count("*").alias("members"))
    grouping_sets = [cell_keys, ["model_name", "cluster_no"], ["model_name", "label"]]
    group_counts = contingency.groupingSets(grouping_sets, *cell_keys).agg(
        F.sum("members").alias("n"), F.max("members").alias("largest_cell")
    )
    is_cluster_total = col("label").isNull()
    is_label_total = col("cluster_no").isNull()
    model_stats = group_counts.groupBy("model_name").agg(
        F.sum(when(is_cluster_total, col("n"))).alias("n"),
        F.sum(when(is_cluster_total, col("largest_cell"))).alias("in_majority"),
        *_build_level_aggregates("cell", ~is_cluster_total & ~is_label_total),
        *_build_level_aggregates("cluster", is_cluster_total),
        *_build_level_aggregates("label", is_label_total),
    )
    model_names = create_local_df(
        points.sparkSession, "model_name STRING", [[name] for name in models]
    )
    entropy_sum = _entropy("cluster") + _entropy("label")
    mutual_info = greatest(entropy_sum - _entropy("cell"), lit(0.0))
    return model_names.join(broadcast(model_stats), "model_name", "left").select(
        "model_name",
        coalesce("n", lit(0)).alias("n"),
        try_divide("in_majority", "n").alias("purity"),
        _adjusted_rand_index().alias("adjusted_rand"),
        try_divide(mutual_info, entropy_sum / 2).alias("nmi"),
    )
