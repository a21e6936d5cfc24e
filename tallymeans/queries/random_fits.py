"""K-means fits with random initialization. Sampling is seeded, so results are reproducible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tallymeans.functions.vectors import constant_array
from tallymeans.kmeans import presets, seeding, selection
from tallymeans.kmeans.fits import KMeansFit
from tallymeans.kmeans.lloyd import fit_kmeans
from tallymeans.operators.clusters import label_centers
from tallymeans.operators.labels import suggest_labels
from tallymeans.operators.nearest import assign_nearest
from tallymeans.operators.points import select_vectors
from tallymeans.plans.fitting import fit_on_sample
from tallymeans.queries import inputs
from tallymeans.queries.inputs import (
    DIMENSIONS,
    EMBEDDING_DIMENSIONS,
    NUM_CLASSES,
    WIDE_DIMENSIONS,
    center_columns,
    coordinate_rows,
    id_as,
)
from tallymeans.sources.centroid_files import joined_labels
from tallymeans.sources.models import (
    centers_to_df,
    collect_centers,
    load_model,
    save_model,
)
from tallymeans.sources.tables import read_table, save_table, create_local_df
from tallymeans.sources.workspace import materialize, results_folder


def _summarize_fit(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    return fit.summary(spark).select(
        "cluster_no", *center_columns(), "n", "n_iter", "converged"
    )


def kmeans_fit_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on the specimens using random partition initialization."""
    points = inputs.specimens(spark, data_dir)
    return _summarize_fit(
        spark, presets.kmeans_fit_partition(points, NUM_CLASSES, DIMENSIONS)
    )


def kmeans_fit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on the specimens using a random sample as the initial centers."""
    points = inputs.specimens(spark, data_dir)
    return _summarize_fit(
        spark, presets.kmeans_fit_sample(points, NUM_CLASSES, DIMENSIONS)
    )


def kmeans_fit_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters on the specimens using well-separated initial centers."""
    points = inputs.specimens(spark, data_dir)
    return _summarize_fit(
        spark, presets.kmeans_fit_auto(points, NUM_CLASSES, DIMENSIONS)
    )


def compare_kmeans_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three presets, reporting the size and inertia of each cluster."""
    summaries = selection.compare_variants(
        inputs.specimens(spark, data_dir), NUM_CLASSES, DIMENSIONS
    )
    return summaries.select(
        "variant_name", "cluster_no", *center_columns(), "n_iter", "n", "inertia"
    )


def kmeans_fit_on_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine a supplied model on a sample of the specimens and evaluate it on the full dataset."""
    summary = fit_on_sample(
        inputs.specimens(spark, data_dir), inputs.model(spark, data_dir, "k3")
    )
    return summary.select("cluster_no", *center_columns(), "n", "inertia")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings from 10 sampled centers and report size, labels and inertia per cluster."""
    embeddings = read_table(spark, data_dir, "embeddings", spread=True)
    points = select_vectors(
        embeddings, "embedding", EMBEDDING_DIMENSIONS, "vec_id", "label"
    )
    init_centers = seeding.init_random_sample(points, k=10)
    fit = fit_kmeans(points, collect_centers(init_centers, EMBEDDING_DIMENSIONS))
    last_iteration = fit.rounds[-1]
    cluster_no = col("cluster_no")
    return init_centers.join(
        label_centers(points, last_iteration.previous), "cluster_no"
    ).select(
        "cluster_no",
        id_as("start_vec_id"),
        constant_array(last_iteration.sizes)[cluster_no].alias("n"),
        joined_labels(),
        constant_array(last_iteration.inertias)[cluster_no].alias("inertia"),
        lit(fit.n_iter).alias("n_iter"),
        lit(fit.converged).alias("converged"),
    )


def kmeans_best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10 restarts with k=16 on the high-dimensional points and save the lowest-inertia model."""
    points = inputs.wide_points(spark, data_dir, spread=True)
    restarts = presets.fit_restarts(points, k=16, dimensions=WIDE_DIMENSIONS, n_init=10)
    output_dir = results_folder(spark, "kmeans_best_of_restarts")
    save_model(spark, restarts.best.centers, f"{output_dir}/model")
    rows = [
        (
            fit_no,
            cluster_no,
            center,
            restarts.inertias[fit_no],
            fit_no == restarts.best_no,
        )
        for fit_no, fit in enumerate(restarts.fits)
        for cluster_no, center in enumerate(fit.centers)
    ]
    schema = "fit_no INT, cluster_no INT, center ARRAY<DOUBLE>, inertia DOUBLE, is_best BOOLEAN"
    fits_df = create_local_df(spark, schema, rows)
    return fits_df.select(
        "fit_no", "cluster_no", coordinate_rows(), "inertia", "is_best"
    )


def kmeans_many_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model with k=100, then reload it and write each point's cluster assignment."""
    points = inputs.wide_points(spark, data_dir, spread=True)
    output_dir = results_folder(spark, "kmeans_many_centers")
    fit = presets.kmeans_fit_auto(points, k=100, dimensions=WIDE_DIMENSIONS)
    save_model(spark, fit.centers, f"{output_dir}/model")
    centers = load_model(spark, f"{output_dir}/model", WIDE_DIMENSIONS)
    assignments = assign_nearest(points, centers).select(
        id_as("point_id"), "cluster_no"
    )
    cluster_sizes = (
        save_table(assignments, f"{output_dir}/members").groupBy("cluster_no").count()
    )
    summary = centers_to_df(spark, centers).join(
        broadcast(cluster_sizes), "cluster_no", "left"
    )
    return summary.select(
        "cluster_no", coordinate_rows(), coalesce("count", lit(0)).alias("n")
    )


def label_from_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a label for each high-dimensional point by majority vote within its cluster."""
    points = inputs.wide_points(spark, data_dir, spread=True)
    fit = presets.kmeans_fit_auto(
        points, k=24, dimensions=WIDE_DIMENSIONS, allow_fewer=True
    )
    assignments = suggest_labels(
        materialize(fit.predict(points).select("id", "label", "cluster_no"))
    )
    return assignments.select(
        id_as("point_id"), "label", "cluster_no", "suggested_label"
    )
