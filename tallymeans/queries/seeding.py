"""Queries for the k-means initialization methods."""

from pyspark.sql import DataFrame, SparkSession

from tallymeans.kmeans import seeding
from tallymeans.queries import inputs
from tallymeans.queries.inputs import DIMENSIONS, NUM_CLASSES, center_columns, id_as


def init_random_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each specimen to one of three clusters. The result is reproducible."""
    assignments = seeding.init_random_partition(
        inputs.specimens(spark, data_dir), NUM_CLASSES
    )
    return assignments.select(id_as("specimen_id"), "cluster_no")


def init_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 specimens uniformly without replacement."""
    init_centers = seeding.init_random_sample(inputs.specimens(spark, data_dir), k=100)
    return init_centers.select(
        "cluster_no", id_as("specimen_id"), *center_columns(prefix="x")
    )


def init_kmeans_pp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 specimens with k-means++ and report the remaining cost after each selection."""
    init_centers = seeding.init_kmeans_pp(
        inputs.specimens(spark, data_dir), k=20, dimensions=DIMENSIONS
    )
    return init_centers.select("cluster_no", id_as("specimen_id"), "gap", "cost")
