"""Queries for one k-means iteration: cluster means, label sets, empty clusters and centroid shifts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymeans.kmeans import lloyd, rounds
from tallymeans.kmeans.fits import build_rounds_table
from tallymeans.operators import clusters
from tallymeans.queries import inputs, sql
from tallymeans.queries.inputs import (
    DIMENSIONS,
    WIDE_DIMENSIONS,
    center_columns,
    coordinate_rows,
)
from tallymeans.sources.centroid_files import joined_labels
from tallymeans.sources.models import centers_to_df
from tallymeans.sources.tables import create_local_df


def _cluster_means_sql(points: str, model_name: str, dimensions: int = 4) -> str:
    """Build SQL that returns each cluster's center ``c``, size ``n`` and member ``mean``."""
    return f"""(
        SELECT cluster_no, c, coalesce(n, 0) AS n, mean FROM {sql.supplied_centers(model_name)} LEFT JOIN (
            SELECT cluster_no, count(*) AS n, {sql.mean("f", dimensions)} AS mean
            FROM {sql.members(sql.cross_join_models(points, model_name))} GROUP BY 1) USING (cluster_no))"""


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of the specimens assigned to each of six centers."""
    means = clusters.cluster_means(
        inputs.specimen_members(spark, data_dir, "k6"), DIMENSIONS
    )
    return means.select("cluster_no", "n", *center_columns())


CLUSTER_MEANS_SQL = f"""
SELECT cluster_no, n, {sql.columns("mean", "c")} FROM {_cluster_means_sql(sql.SPECIMENS, "k6")} WHERE n > 0
"""


def cluster_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct labels of the specimens assigned to each of six centers."""
    members = inputs.specimen_members(spark, data_dir, "k6", "label")
    return clusters.cluster_label_sets(members).select("cluster_no", joined_labels())


CLUSTER_LABEL_SETS_SQL = f"""
SELECT cluster_no, {sql.LABEL_SET} AS labels FROM {sql.specimen_members("k6")} GROUP BY 1
"""


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means iteration on the high-dimensional points with 1,000 centers."""
    centers = inputs.model(spark, data_dir, "wide1000", WIDE_DIMENSIONS)
    updated = build_rounds_table(
        spark, [lloyd.kmeans_step(inputs.wide_points(spark, data_dir), centers)]
    )
    return updated.select("cluster_no", coordinate_rows(), "n")


KMEANS_STEP_SQL = f"""
SELECT cluster_no, unnest(range(32))::INT AS dim, unnest(coalesce(mean, c)) AS coordinate, n
FROM {_cluster_means_sql(sql.WIDE_POINTS, "wide1000", 32)}
"""


def fill_empty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from a model with empty clusters and apply each empty-cluster policy."""
    points = inputs.specimens(spark, data_dir)
    step = lloyd.kmeans_step(points, inputs.model(spark, data_dir, "gaps"))
    rows = [
        (policy, cluster_no, step.sizes[cluster_no], center)
        for policy in ("keep", "origin", "reseed")
        for cluster_no, center in enumerate(
            rounds.fill_empty_clusters(step.centers, step.sizes, policy, points)
        )
    ]
    schema = "policy STRING, cluster_no INT, n BIGINT, center ARRAY<DOUBLE>"
    return create_local_df(spark, schema, rows).select(
        "policy", "cluster_no", "n", *center_columns()
    )


FILL_EMPTY_CLUSTERS_SQL = f"""
WITH clusters AS (
    SELECT *, count_if(n = 0) OVER (ORDER BY cluster_no) AS j FROM {_cluster_means_sql(sql.SPECIMENS, "gaps")}),
spare AS (SELECT f, row_number() OVER (ORDER BY id DESC) AS j FROM {sql.SPECIMENS}),
filled AS (
    SELECT cluster_no, n, mean, unnest(['keep', 'origin', 'reseed']) AS policy,
           unnest([c, [0, 0, 0, 0], coalesce(f, c)]) AS fallback
    FROM clusters LEFT JOIN spare USING (j))
SELECT policy, cluster_no, n, {sql.columns("coalesce(mean, fallback)", "c")} FROM filled
"""


def _first_round_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    initial_centers = inputs.model(spark, data_dir, "k5")
    step = lloyd.kmeans_step(inputs.specimens(spark, data_dir), initial_centers)
    return clusters.center_shifts(
        centers_to_df(spark, initial_centers), centers_to_df(spark, step.centers)
    )


def max_centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a model's convergence on the specimens by its maximum centroid shift in one iteration."""
    converged = clusters.max_rule_met(col("matched"), DIMENSIONS).alias("converged")
    return _first_round_shifts(spark, data_dir).select(
        col("max_shift").alias("shift"), converged
    )


MAX_CENTROID_SHIFT_SQL = f"""
SELECT max(list_distance(c, coalesce(mean, c))) AS shift, shift <= 0.01 * sqrt(20) AS converged
FROM {_cluster_means_sql(sql.SPECIMENS, "k5")}
"""


def total_centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a model's convergence on the specimens by its sum of squared shifts in one iteration."""
    converged = clusters.total_rule_met().alias("converged")
    return _first_round_shifts(spark, data_dir).select(
        col("total_shift").alias("shift"), converged
    )


TOTAL_CENTROID_SHIFT_SQL = f"""
SELECT sum(list_distance(c, coalesce(mean, c)) ** 2) AS shift, shift <= 1e-6 AS converged
FROM {_cluster_means_sql(sql.SPECIMENS, "k5")}
"""
