"""Queries that run the three clustering jobs on the point files stored in ``point_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallymeans.plans import clustering_jobs
from tallymeans.queries.inputs import DIMENSIONS, NUM_CLASSES, center_columns
from tallymeans.sources.archives import restore_text
from tallymeans.sources.tables import read_table
from tallymeans.sources.workspace import results_folder, scratch_scope


def _prepare_job_paths(
    spark: SparkSession, data_dir: str, job_name: str
) -> tuple[str, str]:
    source = restore_text(
        read_table(spark, data_dir, "point_lines"), keep_unreadable=True
    )
    return source, f"{results_folder(spark, job_name)}/output"


@scratch_scope()
def kmeans_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster from a random partition and return each saved round's sizes, centroids and labels."""
    source, output = _prepare_job_paths(spark, data_dir, "kmeans_partition_job")
    report = clustering_jobs.run_partition_job(
        spark, source, output, NUM_CLASSES, DIMENSIONS
    )
    return report.select("round_no", "cluster_no", "n", *center_columns(), "labels")


@scratch_scope()
def kmeans_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster from three random points and return the initial and final centers."""
    source, output = _prepare_job_paths(spark, data_dir, "kmeans_sample_job")
    fit = clustering_jobs.run_sample_job(spark, source, output, NUM_CLASSES, DIMENSIONS)
    coordinate_columns = [*center_columns("start", "s"), *center_columns()]
    return fit.summary(spark).select(
        "cluster_no", *coordinate_columns, "n_iter", "converged"
    )


@scratch_scope()
def kmeans_auto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the files as CSV with default settings and return the label counts per cluster."""
    source, output = _prepare_job_paths(spark, data_dir, "kmeans_auto_job")
    report = clustering_jobs.run_auto_job(
        spark, source, output, NUM_CLASSES, DIMENSIONS
    )
    return report.select(
        "cluster_no", "label_code", "label", "n", *center_columns(), "n_iter"
    )
