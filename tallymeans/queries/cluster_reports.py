"""Queries that profile and evaluate the clusters of supplied models."""

from pyspark.sql import DataFrame, SparkSession

from tallymeans.kmeans import quality
from tallymeans.operators import agreement, labels, profiles
from tallymeans.operators.nearest import assign_nearest
from tallymeans.queries import inputs, sql
from tallymeans.queries.inputs import MEASURES, MODELS_BY_SIZE, WIDE_DIMENSIONS, id_as

_WIDE_MEMBERS = sql.members(sql.cross_join_models(sql.WIDE_POINTS, "wide16"))


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution and majority label for each of three clusters."""
    return labels.cluster_label_counts(
        inputs.specimen_members(spark, data_dir, "k3", "label")
    )


CLUSTER_LABEL_COUNTS_SQL = f"""
SELECT cluster_no, label, count(*) AS n, n / sum(n) OVER (PARTITION BY cluster_no) AS share,
       row_number() OVER (PARTITION BY cluster_no ORDER BY n DESC, label) = 1 AS is_majority
FROM {sql.specimen_members("k3")} WHERE label <> '' GROUP BY 1, 2
"""


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the models with two to eight clusters against the ground-truth labels."""
    models = inputs.models(spark, data_dir, MODELS_BY_SIZE)
    return agreement.compute_label_agreement(
        inputs.specimens(spark, data_dir, "label"), models
    )


CLUSTER_LABEL_AGREEMENT_SQL = f"""
WITH cells AS (
    SELECT model_name, cluster_no, count(*) AS m, sum(m) OVER (PARTITION BY model_name) AS total,
           sum(m) OVER (PARTITION BY model_name, cluster_no) AS a,
           sum(m) OVER (PARTITION BY model_name, label) AS b,
           row_number() OVER (PARTITION BY model_name, cluster_no ORDER BY m DESC) AS place
    FROM {sql.specimen_members(*MODELS_BY_SIZE)} WHERE label <> ''
    GROUP BY model_name, cluster_no, label),
sums AS (
    SELECT model_name, total, sum(m) FILTER (place = 1) AS in_majority,
           sum(m * (m - 1)) AS in_both, sum(m * (a - 1)) AS in_cluster,
           sum(m * (b - 1)) AS in_label,
           in_cluster * in_label / nullif(total * (total - 1), 0) AS expected,
           sum(m / total * ln(m * total / (a * b))) AS information,
           -sum(m / total * (ln(a / total) + ln(b / total))) / 2 AS entropy
    FROM cells GROUP BY model_name, total)
SELECT model_name, coalesce(total, 0)::BIGINT AS n, in_majority / total AS purity,
       (in_both - expected) / nullif((in_cluster + in_label) / 2 - expected, 0) AS adjusted_rand,
       information / nullif(entropy, 0) AS nmi
FROM (SELECT unnest({list(MODELS_BY_SIZE)}) AS model_name) LEFT JOIN sums USING (model_name)
"""


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature range, mean, exact median and standard deviation for four clusters."""
    return profiles.cluster_profiles(
        inputs.specimen_members(spark, data_dir, "k4"), MEASURES
    )


CLUSTER_PROFILES_SQL = f"""
SELECT cluster_no, feature, count(*) AS n, min(x) AS lowest, max(x) AS highest, avg(x) AS mean,
       median(x) AS median, stddev_pop(x) AS std_dev
FROM (SELECT cluster_no, unnest({list(MEASURES)}) AS feature, unnest(f) AS x
      FROM {sql.specimen_members("k4")})
GROUP BY ALL
"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return specimens more than three standard deviations above their cluster's mean distance."""
    outliers = profiles.cluster_outliers(inputs.specimen_members(spark, data_dir, "k3"))
    return outliers.select(id_as("specimen_id"), "cluster_no", "distance", "threshold")


CLUSTER_OUTLIERS_SQL = f"""
SELECT specimen_id, cluster_no, distance,
       avg(distance) OVER own + 3 * stddev_pop(distance) OVER own AS threshold
FROM {sql.specimen_members("k3")} WINDOW own AS (PARTITION BY cluster_no)
QUALIFY distance > threshold AND distance > min(distance) OVER own
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's p50, p90 and p99 distance to its center, for outlier alerts."""
    return profiles.distance_quantiles(inputs.specimen_members(spark, data_dir, "k4"))


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten high-dimensional points nearest to the center in each of sixteen clusters."""
    centers = inputs.model(spark, data_dir, "wide16", WIDE_DIMENSIONS)
    members = assign_nearest(inputs.wide_points(spark, data_dir), centers)
    exemplars = profiles.cluster_exemplars(members)
    return exemplars.select(
        "cluster_no", "place", id_as("point_id"), "label", "distance"
    )


CLUSTER_EXEMPLARS_SQL = f"""
SELECT cluster_no, row_number() OVER (PARTITION BY cluster_no ORDER BY distance, id)::INT AS place,
       id AS point_id, label, distance
FROM {_WIDE_MEMBERS} QUALIFY place <= 10
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score for each cluster of high-dimensional points."""
    centers = inputs.model(spark, data_dir, "wide16", WIDE_DIMENSIONS)
    return quality.compute_silhouette_scores(
        inputs.wide_points(spark, data_dir), centers
    )


CLUSTER_SILHOUETTE_SQL = f"""
WITH members AS MATERIALIZED {_WIDE_MEMBERS},
clusters AS (
    SELECT model_name, cluster_no AS other_no, count(*) AS size, {sql.mean("f", 32)} AS mean,
           {" + ".join(f"var_pop(f[{i + 1}])" for i in range(32))} AS variance
    FROM members GROUP BY 1, 2),
scores AS (
    SELECT id, cluster_no,
           min(mean_square * size / nullif(size - 1, 0)) FILTER (other_no = cluster_no) AS a,
           min(mean_square) FILTER (other_no <> cluster_no) AS b
    FROM (SELECT *, list_distance(f, mean) ** 2 + variance AS mean_square
          FROM members JOIN clusters USING (model_name))
    GROUP BY ALL)
SELECT cluster_no, count(*) AS n,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM scores GROUP BY 1
"""


def model_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohesion and separation metrics for the models with two to eight clusters."""
    models = inputs.models(spark, data_dir, MODELS_BY_SIZE)
    return quality.compute_quality_scores(inputs.specimens(spark, data_dir), models)


MODEL_QUALITY_SCORES_SQL = f"""
WITH members AS MATERIALIZED {sql.specimen_members(*MODELS_BY_SIZE)},
overall AS (SELECT {sql.mean("f")} AS mean FROM {sql.SPECIMENS} HAVING count(*) > 0),
means AS (SELECT model_name, cluster_no, {sql.mean("f")} AS mean FROM members GROUP BY 1, 2),
clusters AS (
    SELECT model_name, cluster_no, mean, count(*) AS n, sum(squared_distance) AS cost,
           sum(list_distance(f, mean) ** 2) AS scatter, avg(list_distance(f, mean)) AS radius
    FROM members JOIN means USING (model_name, cluster_no) GROUP BY 1, 2, 3),
likeness AS (
    SELECT model_name, a.cluster_no,
           max((a.radius + b.radius) / list_distance(a.mean, b.mean)) AS worst
    FROM clusters AS a JOIN clusters AS b USING (model_name) WHERE a.cluster_no <> b.cluster_no
    GROUP BY ALL)
SELECT model_name, count(n)::INT AS n_clusters, coalesce(sum(cost), 0) AS inertia,
       coalesce(sum(scatter), 0) AS within_sum,
       sum(n * list_distance(mean, (SELECT mean FROM overall)) ** 2)
           / nullif(n_clusters - 1, 0) / nullif(within_sum / nullif(sum(n) - n_clusters, 0), 0)
           AS calinski_harabasz,
       avg(worst) AS davies_bouldin
FROM (SELECT unnest({list(MODELS_BY_SIZE)}) AS model_name)
LEFT JOIN clusters USING (model_name) LEFT JOIN likeness USING (model_name, cluster_no)
GROUP BY model_name
"""
