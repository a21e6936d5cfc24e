"""Queries that assign points to given centers and export or store the assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymeans.operators import nearest
from tallymeans.operators.clusters import label_centers
from tallymeans.plans.stored_assignments import AssignmentTable
from tallymeans.queries import inputs, sql
from tallymeans.queries.inputs import WIDE_DIMENSIONS, id_as
from tallymeans.sources import centroid_files, member_files
from tallymeans.sources.tables import read_table
from tallymeans.sources.workspace import materialize, results_folder

# Specimens received before this timestamp form the initial load in reassign_upsert.
INITIAL_LOAD_CUTOFF = "2025-05-12 00:00:00"


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each specimen to the nearest of eight centers."""
    members = inputs.specimen_members(spark, data_dir, "k8")
    return members.select(
        id_as("specimen_id"), "cluster_no", "squared_distance", "distance"
    )


ASSIGN_NEAREST_SQL = f"""
SELECT specimen_id, cluster_no, squared_distance, distance FROM {sql.specimen_members("k8")}
"""


def assign_nearest_large_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each high-dimensional point to the nearest of 1,000 centers by exact search."""
    centers = read_table(spark, data_dir, "start_centers").filter(
        "model_name = 'wide1000'"
    )
    points = inputs.wide_points(spark, data_dir)
    members = nearest.assign_nearest_from_table(points, centers, WIDE_DIMENSIONS)
    return members.select(id_as("point_id"), "cluster_no", "squared_distance")


ASSIGN_NEAREST_LARGE_MODEL_SQL = f"""
SELECT id AS point_id, cluster_no, squared_distance
FROM {sql.members(sql.cross_join_models(sql.WIDE_POINTS, "wide1000"))}
"""


def approx_assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each high-dimensional point to the nearest of 1,000 centers, pruning with an index."""
    centers = inputs.model(spark, data_dir, "wide1000", WIDE_DIMENSIONS)
    members = nearest.assign_nearest_indexed(
        inputs.wide_points(spark, data_dir), centers
    )
    return members.select(id_as("point_id"), "cluster_no", "squared_distance")


# The index prunes only centers that cannot be the nearest, so the result is exact.
APPROX_ASSIGN_NEAREST_SQL = ASSIGN_NEAREST_LARGE_MODEL_SQL


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's distance to all three centers, to show its assignment margin."""
    points = inputs.specimens(spark, data_dir)
    centers = inputs.model(spark, data_dir, "k3")
    distances = nearest.center_distances(points, centers).drop("features")
    return distances.withColumnRenamed("id", "specimen_id")


CENTER_DISTANCES_SQL = f"""
SELECT specimen_id, cluster_no, squared_distance, distance, place
FROM {sql.distances(sql.cross_join_models(sql.SPECIMENS, "k3"))}
"""


def order_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens sorted by cluster."""
    ordered = member_files.order_by_cluster(
        inputs.specimen_members(spark, data_dir, "k3", "label")
    )
    return ordered.select("cluster_no", id_as("specimen_id"), "label")


ORDER_BY_CLUSTER_SQL = f"""
SELECT cluster_no, specimen_id, label FROM {sql.specimen_members("k3")} ORDER BY ALL
"""


def write_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the specimens as member files, sorted by cluster, and return each specimen's line."""
    members = inputs.specimen_members(spark, data_dir, "k3", "label")
    path = f"{results_folder(spark, 'write_assignments')}/members"
    member_files.write_assignments(members, path)
    line = member_files.format_member_line(member_files.format_point())
    return members.select(id_as("specimen_id"), "cluster_no", line)


WRITE_ASSIGNMENTS_SQL = f"""
SELECT specimen_id, cluster_no,
       concat(cluster_no + 1, ',', chr(9), {sql.printed("f", ",")}, ',', label) AS line
FROM {sql.specimen_members("k3")}
"""


def write_centroid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model, tagged with the labels of its specimens, in both text formats."""
    points = inputs.specimens(spark, data_dir, "label")
    clusters = materialize(label_centers(points, inputs.model(spark, data_dir, "k8")))
    folder = results_folder(spark, "write_centroid_files")
    centroid_files.write_model_files(clusters, f"{folder}/model")
    return clusters.select(
        "cluster_no",
        centroid_files.centroid_line().alias("centroid_line"),
        centroid_files.center_line().alias("center_line"),
    )


WRITE_CENTROID_FILES_SQL = f"""
SELECT cluster_no, concat({sql.printed("c", ",")}, ',', labels) AS centroid_line,
       concat('(', {sql.printed("c", ", ")}, ')') AS center_line
FROM {sql.supplied_centers("k8")} LEFT JOIN (
    SELECT cluster_no, {sql.LABEL_SET} AS labels FROM {sql.specimen_members("k8")} GROUP BY 1
) USING (cluster_no)
"""


def reassign_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the initial load's assignments, then upsert all specimens using a larger model."""
    table = AssignmentTable(spark, results_folder(spark, "reassign_upsert"))
    models = inputs.models(spark, data_dir, ["k3", "k4"])
    points = inputs.specimens(spark, data_dir, "received_at")
    initial_points = points.filter(
        col("received_at") < lit(INITIAL_LOAD_CUTOFF).cast("timestamp_ntz")
    )
    table.merge(nearest.assign_nearest(initial_points, models["k3"]))
    report = table.merge(nearest.assign_nearest(points, models["k4"]))
    return report.withColumnRenamed("id", "specimen_id")


REASSIGN_UPSERT_SQL = f"""
SELECT specimen_id, old.cluster_no AS old_cluster_no, new.cluster_no,
       CASE WHEN old.cluster_no IS NULL THEN 'inserted'
            WHEN old.cluster_no = new.cluster_no THEN 'kept' ELSE 'updated' END AS outcome
FROM {sql.specimen_members("k4")} AS new LEFT JOIN (
    SELECT * FROM {sql.specimen_members("k3")} WHERE received_at < '{INITIAL_LOAD_CUTOFF}'
) AS old USING (specimen_id)
"""
