"""Queries for feature preparation, label encoding and vector arithmetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, posexplode, when

from tallymeans.functions import fields, vectors
from tallymeans.operators import labels
from tallymeans.operators.clusters import cluster_means
from tallymeans.operators.points import StandardScale
from tallymeans.queries import inputs, sql
from tallymeans.queries.inputs import (
    DIMENSIONS,
    WIDE_DIMENSIONS,
    id_as,
    measure_columns,
)
from tallymeans.sources.tables import read_table, save_table
from tallymeans.sources.workspace import results_folder


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the feature vector of each valid specimen into one row per element."""
    points = inputs.specimens(spark, data_dir, "label")
    elements = posexplode("features").alias("dim", "coordinate")
    return points.select(id_as("specimen_id"), "label", elements)


SELECT_FEATURES_SQL = f"""
SELECT specimen_id, label, unnest(range(4))::INT AS dim, unnest(f) AS coordinate
FROM {sql.SPECIMENS}
"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each specimen's label as an integer and save the label dictionary."""
    specimens = read_table(spark, data_dir, "specimens").select("specimen_id", "label")
    path = f"{results_folder(spark, 'encode_labels')}/labels"
    dictionary = save_table(labels.build_label_dictionary(specimens), path)
    return labels.encode_labels(specimens, dictionary, "specimen_id")


ENCODE_LABELS_SQL = """
SELECT specimen_id, label,
       if(label <> '', dense_rank() OVER (ORDER BY nullif(label, '') NULLS LAST) - 1, -1)::INT
           AS label_code
FROM specimens
"""


def label_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum and mean of the high-dimensional points for each label."""
    points = labels.labeled(inputs.wide_points(spark, data_dir))
    means = cluster_means(points, WIDE_DIMENSIONS, by=["label"])
    exploded = means.select("label", "n", posexplode("total").alias("dim", "total"))
    return exploded.selectExpr("label", "dim", "n", "total", "total / n AS mean")


LABEL_MEAN_VECTORS_SQL = f"""
SELECT label, dim, count(*) AS n, sum(x) AS total, avg(x) AS mean
FROM (SELECT label, unnest(range(32))::INT AS dim, unnest(f) AS x FROM {sql.WIDE_POINTS})
WHERE label <> '' GROUP BY ALL
"""


def format_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each high-dimensional point as text that round-trips without loss of precision."""
    points = inputs.wide_points(spark, data_dir, spread=True)
    return points.select(
        id_as("point_id"), fields.format_vector("features").alias("line")
    )


FORMAT_VECTOR_SQL = (
    f"SELECT id AS point_id, {sql.printed('f', ',')} AS line FROM {sql.WIDE_POINTS}"
)


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each specimen's squared distance from the global mean.

    This is the specimen's contribution to the total sum of squares.
    """
    points = inputs.specimens(spark, data_dir)
    mean = vectors.constant_array(StandardScale.measure(points, DIMENSIONS).mean)
    squared_deviation = vectors.squared_distance("features", mean).alias(
        "squared_distance"
    )
    return points.select(id_as("specimen_id"), squared_deviation)


SQUARED_DISTANCE_SQL = f"""
SELECT specimen_id,
       list_distance(f, (SELECT {sql.mean("f")} FROM {sql.SPECIMENS})) ** 2 AS squared_distance
FROM {sql.SPECIMENS}
"""


def _with_norm(points: DataFrame) -> DataFrame:
    origin = array_repeat(lit(0.0), DIMENSIONS)
    return points.withColumn("length", vectors.euclidean_distance("features", origin))


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each specimen's L2 norm, the distance of its feature vector from the origin."""
    return _with_norm(inputs.specimens(spark, data_dir)).select(
        id_as("specimen_id"), "length"
    )


EUCLIDEAN_DISTANCE_SQL = f"""
SELECT specimen_id, sqrt(list_inner_product(f, f)) AS length FROM {sql.SPECIMENS}
"""


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-center the specimens' feature vectors."""
    points = inputs.specimens(spark, data_dir)
    offset = vectors.constant_array(-StandardScale.measure(points, DIMENSIONS).mean)
    centered = points.withColumn("features", vectors.vector_add("features", offset))
    return centered.select(id_as("specimen_id"), *measure_columns())


VECTOR_ADD_SQL = f"""
SELECT specimen_id, {", ".join(f"{x} - avg({x}) OVER () AS {x}" for x in inputs.MEASURES)}
FROM {sql.SPECIMENS}
"""


def vector_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the specimens to cluster them by shape. Zero vectors are left unchanged."""
    divisor = when(col("length") > 0, col("length")).otherwise(1.0)
    points = _with_norm(inputs.specimens(spark, data_dir))
    normalized = points.withColumn(
        "features", vectors.vector_divide("features", divisor)
    )
    return normalized.select(id_as("specimen_id"), *measure_columns())


VECTOR_DIVIDE_SQL = f"""
SELECT specimen_id, {", ".join(f"{x} / if(size > 0, size, 1) AS {x}" for x in inputs.MEASURES)}
FROM (SELECT *, sqrt(list_inner_product(f, f)) AS size FROM {sql.SPECIMENS})
"""
