"""Queries that read, audit, resume and reuse saved clustering runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymeans.functions.vectors import euclidean_distance
from tallymeans.operators.clusters import cluster_summaries
from tallymeans.plans import run_audits, saved_runs
from tallymeans.plans.clustering_jobs import run_predict_job
from tallymeans.queries import inputs, sql
from tallymeans.queries.inputs import (
    DIMENSIONS,
    NUM_CLASSES,
    center_columns,
    measure_columns,
)
from tallymeans.sources import archives, centroid_files, member_files
from tallymeans.sources.centroid_files import joined_labels
from tallymeans.sources.quarantine import RejectPolicy
from tallymeans.sources.tables import read_table
from tallymeans.sources.workspace import results_folder

MAIN_RUN = "main"


def _read_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assignment_lines", spread=True)


def _restore_main_run(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    lines = read_table(spark, data_dir, "centroid_lines").filter(
        col("run_name") == MAIN_RUN
    )
    return f"{archives.restore_centroid_files(lines, output_dir)}/{MAIN_RUN}"


def read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cluster assignments from each iteration's directory, quarantining malformed lines."""
    run_dir = archives.restore_member_folders(_read_member_lines(spark, data_dir))
    reject_policy = RejectPolicy(
        f"{results_folder(spark, 'read_assignments')}/quarantine"
    )
    assignments = member_files.read_assignments(
        spark, run_dir, NUM_CLASSES, DIMENSIONS, reject_policy
    )
    return assignments.select("round_no", "cluster_no", *measure_columns(), "label")


READ_ASSIGNMENTS_SQL = f"""
SELECT round_no, saved_no AS cluster_no, {sql.columns("f", "x")}, label FROM {sql.SAVED_MEMBERS}
"""


def saved_round_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each iteration's cluster sizes, means and label sets from saved assignments."""
    lines = _read_member_lines(spark, data_dir).select(
        col("round_no").cast("int"), "line"
    )
    assignments = member_files.parse_members(lines, NUM_CLASSES, DIMENSIONS)
    summaries = cluster_summaries(assignments, DIMENSIONS, ["round_no", "cluster_no"])
    return summaries.select(
        "round_no", "cluster_no", "n", *center_columns(), joined_labels()
    )


_SAVED_CLUSTERS = f"""(
    SELECT round_no, saved_no AS cluster_no, count(*) AS n, {sql.mean("f")} AS mean,
           {sql.LABEL_SET} AS labels
    FROM {sql.SAVED_MEMBERS} GROUP BY 1, 2)"""
SAVED_ROUND_CENTROIDS_SQL = f"""
SELECT round_no, cluster_no, n, {sql.columns("mean", "c")}, labels FROM {_SAVED_CLUSTERS}
"""


def write_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the interrupted run's missing centroid files and read them back."""
    run_dir = results_folder(spark, "write_centroids")
    assignments = member_files.parse_members(
        _read_member_lines(spark, data_dir), NUM_CLASSES, DIMENSIONS
    )
    saved_runs.rebuild_centroid_files(assignments, run_dir, NUM_CLASSES, DIMENSIONS)
    centroids = centroid_files.read_centroids(spark, run_dir, DIMENSIONS)
    return centroids.select("round_no", "cluster_no", *center_columns(), "labels")


WRITE_CENTROIDS_SQL = f"""
SELECT round_no, cluster_no, {sql.columns("coalesce(mean, [0, 0, 0, 0])", "c")},
       coalesce(labels, '') AS labels
FROM (SELECT DISTINCT round_no, unnest([0, 1, 2]) AS cluster_no FROM {_SAVED_CLUSTERS})
LEFT JOIN {_SAVED_CLUSTERS} USING (round_no, cluster_no)
"""


def audit_saved_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved iteration for completeness and count malformed and misassigned records."""
    return run_audits.audit_rounds(
        _read_member_lines(spark, data_dir), NUM_CLASSES, DIMENSIONS
    )


_ROUND_SIZES = """(
    SELECT *, n_rows >= first(n_rows) OVER (ORDER BY round_no) AS is_whole
    FROM (SELECT round_no::INT AS round_no, count(*) AS n_rows FROM assignment_lines GROUP BY 1))"""
_ALL_CLUSTERS = f"""(
    SELECT round_no, cluster_no, coalesce(n, 0) AS n, coalesce(mean, [0, 0, 0, 0]) AS c,
           coalesce(labels, '') AS labels
    FROM (SELECT round_no, unnest([0, 1, 2]) AS cluster_no FROM {_ROUND_SIZES})
    LEFT JOIN {_SAVED_CLUSTERS} USING (round_no, cluster_no))"""
_REASSIGNED = sql.members(
    f"(SELECT *, round_no - 1 AS model_name FROM {sql.SAVED_MEMBERS})",
    f"(SELECT round_no AS model_name, cluster_no, c FROM {_ALL_CLUSTERS})",
)
AUDIT_SAVED_ROUNDS_SQL = f"""
SELECT round_no, n_rows, n_rows - coalesce(n_members, 0) AS n_damaged, is_whole,
       CASE WHEN round_no - 1 IN (SELECT round_no FROM assignment_lines)
            THEN coalesce(misplaced, 0) END AS n_misplaced
FROM {_ROUND_SIZES}
LEFT JOIN (SELECT round_no, count(*) AS n_members FROM {sql.SAVED_MEMBERS} GROUP BY 1)
    USING (round_no)
LEFT JOIN (SELECT round_no, count(*) AS misplaced FROM {_REASSIGNED} WHERE cluster_no <> saved_no
           GROUP BY 1) USING (round_no)
"""


def kmeans_resume_saved_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted run and return its history from the last complete iteration onward."""
    output_dir = results_folder(spark, "kmeans_resume_saved_run")
    run_dir = archives.restore_member_folders(
        _read_member_lines(spark, data_dir), output_dir
    )
    report = saved_runs.resume_run(spark, run_dir, NUM_CLASSES, DIMENSIONS)
    return report.select("round_no", "cluster_no", "n", *center_columns(), "labels")


_RESUME_ROUND = f"(SELECT max(round_no) FROM {_ROUND_SIZES} WHERE is_whole)"
_RESUMED_CLUSTERS = (
    f"(SELECT *, 0 AS model_name FROM {_ALL_CLUSTERS} WHERE round_no = {_RESUME_ROUND})"
)
_RESUMED_POINTS = f"""(
    SELECT id, f, label, 0 AS model_name FROM {sql.SAVED_MEMBERS} WHERE round_no = {_RESUME_ROUND})"""
KMEANS_RESUME_SAVED_RUN_SQL = f"""
{sql.lloyd(_RESUMED_POINTS, _RESUMED_CLUSTERS, sql.MAX_SHIFT_RULE, empty="[0, 0, 0, 0]")}
SELECT round_no, cluster_no, n, {sql.columns("c", "c")}, labels FROM {_RESUMED_CLUSTERS}
UNION ALL
SELECT round_no + {_RESUME_ROUND}, cluster_no, n, {sql.columns("c", "c")}, coalesce(labels, '')
FROM rounds LEFT JOIN (
    SELECT round_no, cluster_no, {sql.LABEL_SET} AS labels FROM {sql.HISTORY} GROUP BY 1, 2
) USING (round_no, cluster_no)
WHERE round_no BETWEEN 1 AND 100 - {_RESUME_ROUND}
"""


def read_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read centroids for all saved runs and iterations, reporting malformed lines with their file."""
    root_dir = archives.restore_centroid_files(
        read_table(spark, data_dir, "centroid_lines")
    )
    reject_policy = RejectPolicy(f"{results_folder(spark, 'read_centroids')}/damaged")
    centroids = centroid_files.read_centroids(
        spark, root_dir, DIMENSIONS, reject_policy
    )
    return centroids.select(
        "run_name", "round_no", "cluster_no", *center_columns(), "labels"
    )


READ_CENTROIDS_SQL = f"""
SELECT run_name, round_no, cluster_no, {sql.columns("c", "c")}, labels FROM {sql.SAVED_CENTROIDS}
"""


def centroid_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroid shifts for each saved iteration and evaluate both stopping criteria."""
    return run_audits.compute_round_shifts(
        read_table(spark, data_dir, "centroid_lines"), DIMENSIONS
    )


CENTROID_SHIFTS_SQL = f"""
WITH files AS (
    SELECT DISTINCT run_name, round_no::INT AS round_no,
           max(line_no) OVER (PARTITION BY run_name) + 1 AS k
    FROM centroid_lines),
moves AS (
    SELECT new.run_name, new.round_no, list_distance(old.c, new.c) AS move
    FROM {sql.SAVED_CENTROIDS} AS new JOIN {sql.SAVED_CENTROIDS} AS old
    ON (old.run_name, old.round_no + 1, old.cluster_no)
        = (new.run_name, new.round_no, new.cluster_no))
SELECT run_name, round_no, CASE WHEN count(move) = k THEN max(move) END AS max_shift,
       CASE WHEN count(move) = k THEN sum(move * move) END AS total_shift,
       max_shift <= 0.01 * sqrt(4 * k) AS max_rule_met, total_shift <= 1e-6 AS total_rule_met
FROM files JOIN (SELECT run_name, round_no + 1 AS round_no FROM files) USING (run_name, round_no)
LEFT JOIN moves USING (run_name, round_no) GROUP BY run_name, round_no, k
"""


def predict_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and save clusters for raw points using the main run's latest complete centroid file."""
    output_dir = results_folder(spark, "predict_from_saved_model")
    run_dir = _restore_main_run(spark, data_dir, output_dir)
    lines = read_table(spark, data_dir, "point_lines", spread=True)
    assignments = run_predict_job(
        lines, run_dir, f"{output_dir}/output", NUM_CLASSES, DIMENSIONS
    )
    return assignments.select("line_id", "cluster_no", "distance")


PREDICT_FROM_SAVED_MODEL_SQL = f"""
SELECT line_id, cluster_no, distance
FROM {sql.members(sql.cross_join_models(sql.VECTORS, MAIN_RUN), sql.SAVED_MODEL)}
"""


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start a fit on the specimens from the main run's model and report each center's shift."""
    run_dir = _restore_main_run(
        spark, data_dir, results_folder(spark, "kmeans_warm_start")
    )
    fit = saved_runs.refit_run(
        inputs.specimens(spark, data_dir, "label"), run_dir, NUM_CLASSES, DIMENSIONS
    )
    shift = euclidean_distance("center", "start").alias("shift")
    summary_cols = ["n", "n_iter", "converged"]
    return fit.summary(spark).select(
        "cluster_no", *center_columns(), shift, *summary_cols
    )


KMEANS_WARM_START_SQL = f"""
{sql.lloyd(sql.cross_join_models(sql.SPECIMENS, MAIN_RUN), sql.SAVED_MODEL, sql.TOTAL_SHIFT_RULE)}
SELECT cluster_no, {sql.columns("fitted.c", "c")}, list_distance(fitted.c, saved.c) AS shift, n,
       round_no AS n_iter, converged
FROM fitted JOIN {sql.SAVED_MODEL} AS saved USING (cluster_no)
"""
