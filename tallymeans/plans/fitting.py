"""Fit k-means on standardized or sampled points."""

from collections.abc import Sequence

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymeans.errors import require_at_least
from tallymeans.functions.randomness import DEFAULT_SEED, random_below
from tallymeans.functions.vectors import constant_array
from tallymeans.kmeans.lloyd import fit_kmeans, compute_cluster_totals
from tallymeans.numerics.kernels import split_totals
from tallymeans.operators.points import StandardScale, select_features
from tallymeans.sources.models import as_centers
from tallymeans.sources.tables import create_local_df

SAMPLE_POINTS_PER_CENTER = 10_000


def fit_standardized(
    df: DataFrame, measures: Sequence[str], id_column: str, initial_centers: ArrayLike
) -> DataFrame:
    """Cluster on standardized ``measures`` so that no feature dominates because of its scale.

    ``initial_centers`` and the ``center`` column of the returned summary are in the original units.
    """
    points = select_features(df, measures, id_column)
    scaler = StandardScale.measure(points, len(measures))
    fit = fit_kmeans(
        scaler.standardize(points), scaler.to_standard(as_centers(initial_centers))
    )
    center = constant_array(scaler.to_original(fit.centers))[col("cluster_no")]
    return fit.summary(df.sparkSession).drop("start").withColumn("center", center)


def fit_on_sample(
    points: DataFrame,
    initial_centers: ArrayLike,
    points_per_center: int = SAMPLE_POINTS_PER_CENTER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit on a uniform sample and return ``cluster_no, center, n, inertia`` over all points.

    Estimating a mean from ``m`` sampled points increases its cluster's inertia by a fraction of
    about ``1 / m``, regardless of table size, so the sample need not grow with the table. The
    table is scanned three times in total.
    """
    require_at_least(1, points_per_center=points_per_center)
    initial_centers = as_centers(initial_centers)
    in_sample = random_below(
        max(points.count(), 1), seed, "id"
    ) < points_per_center * len(initial_centers)
    # Repartition the sample: it spans many partitions, each too small to justify its own task.
    centers = fit_kmeans(
        points.filter(in_sample).repartition(len(initial_centers), "id"),
        initial_centers,
    ).centers
    _, sizes, inertias = split_totals(compute_cluster_totals(points, centers))
    rows = list(zip(range(len(centers)), centers, sizes, inertias))
    schema = "cluster_no INT, center ARRAY<DOUBLE>, n BIGINT, inertia DOUBLE"
    return create_local_df(points.sparkSession, schema, rows)
