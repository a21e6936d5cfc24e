"""Deterministic k-means fits from supplied initial centers."""

from pyspark.sql import DataFrame, SparkSession

from tallymeans.kmeans import history, selection
from tallymeans.kmeans.fits import KMeansFit
from tallymeans.kmeans.grouped import fit_per_group
from tallymeans.kmeans.lloyd import fit_kmeans
from tallymeans.kmeans.stopping import MaxShift
from tallymeans.plans.fitting import fit_standardized
from tallymeans.plans.restartable_fit import RestartableFit
from tallymeans.queries import inputs, sql
from tallymeans.queries.inputs import MEASURES, center_columns, coordinate_rows, id_as
from tallymeans.sources import centroid_files
from tallymeans.sources.tables import read_table
from tallymeans.sources.workspace import results_folder


def _fit_specimens(spark: SparkSession, data_dir: str, model_name: str) -> KMeansFit:
    init_centers = inputs.model(spark, data_dir, model_name)
    return fit_kmeans(
        inputs.specimens(spark, data_dir),
        init_centers,
        MaxShift.for_model(*init_centers.shape),
    )


def kmeans_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the specimens and return the final centers and iteration count."""
    summary = _fit_specimens(spark, data_dir, "k3").summary(spark)
    return summary.select("cluster_no", *center_columns(), "n", "n_iter", "converged")


KMEANS_SUMMARY_SQL = f"""{sql.fit_specimens(sql.MAX_SHIFT_RULE, "k3")}
SELECT cluster_no, {sql.columns("c", "c")}, n, round_no AS n_iter, converged FROM fitted
"""


def kmeans_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a fit on the specimens after two iterations, then resume it from its checkpoint."""
    points = inputs.specimens(spark, data_dir)
    init_centers = inputs.model(spark, data_dir, "k3")
    checkpoint_dir = f"{results_folder(spark, 'kmeans_restart_after_stop')}/fit"
    fit = KMeansFit(init_centers, MaxShift.for_model(*init_centers.shape))
    first_attempt = RestartableFit.begin(spark, checkpoint_dir, fit)
    first_attempt.run(points, pause_after=2)
    summary = RestartableFit(spark, checkpoint_dir).run(points).summary(spark)
    return summary.select("cluster_no", *center_columns(), "n", "n_iter", "converged")


# A resumed fit produces the same result as an uninterrupted one.
KMEANS_RESTART_AFTER_STOP_SQL = KMEANS_SUMMARY_SQL


def write_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fitted centers to a center file and read them back."""
    path = f"{results_folder(spark, 'write_centers')}/centers"
    centroid_files.write_centers(
        _fit_specimens(spark, data_dir, "k3").summary(spark), path
    )
    centers = centroid_files.read_centers(spark, path, inputs.DIMENSIONS)
    return centers.select("cluster_no", *center_columns())


WRITE_CENTERS_SQL = f"SELECT cluster_no, c1, c2, c3, c4 FROM ({KMEANS_SUMMARY_SQL})"


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means and assign each specimen to its nearest fitted center."""
    assignments = _fit_specimens(spark, data_dir, "k3").predict(
        inputs.specimens(spark, data_dir)
    )
    return assignments.select(id_as("specimen_id"), "cluster_no", "distance")


KMEANS_PREDICT_SQL = f"""{sql.fit_specimens(sql.MAX_SHIFT_RULE, "k3")}
SELECT specimen_id, cluster_no, distance FROM {sql.members("points", "fitted")}
"""


def kmeans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, center and label set of each specimen cluster after every iteration."""
    fit = _fit_specimens(spark, data_dir, "k3")
    assignment_paths = history.with_assignment_paths(
        inputs.specimens(spark, data_dir, "label"), fit
    )
    summaries = history.describe_rounds(assignment_paths, fit.history)
    labels = centroid_files.joined_labels()
    return summaries.select("round_no", "cluster_no", "n", *center_columns(), labels)


KMEANS_HISTORY_SQL = f"""{sql.fit_specimens(sql.MAX_SHIFT_RULE, "k3")}
SELECT round_no, cluster_no, n, {sql.columns("c", "c")}, coalesce(labels, '') AS labels
FROM rounds LEFT JOIN (
    SELECT round_no, cluster_no, {sql.LABEL_SET} AS labels FROM {sql.HISTORY} GROUP BY 1, 2
) USING (round_no, cluster_no)
WHERE round_no > 0
"""


def kmeans_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each iteration's centers and specimen assignments, and return the assignments."""
    fit = _fit_specimens(spark, data_dir, "k4")
    path = f"{results_folder(spark, 'kmeans_membership_history')}/history"
    _, assignments = history.save_history(inputs.specimens(spark, data_dir), fit, path)
    return assignments.withColumnRenamed("id", "specimen_id")


KMEANS_MEMBERSHIP_HISTORY_SQL = f"""{sql.fit_specimens(sql.MAX_SHIFT_RULE, "k4")}
SELECT round_no, specimen_id, cluster_no, moved FROM {sql.HISTORY}
"""


def kmeans_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report convergence metrics per iteration and whether each stopping criterion is met."""
    init_centers = inputs.model(spark, data_dir, "k3")
    return history.convergence_trace(inputs.specimens(spark, data_dir), init_centers)


KMEANS_CONVERGENCE_TRACE_SQL = f"""{sql.fit_specimens(sql.TOTAL_SHIFT_RULE, "k3")}
SELECT round_no, n_moved, coalesce(cost, 0) AS inertia, max_shift, total_shift,
       max_shift <= 0.01 * sqrt(12) AS max_rule_met, total_shift <= 1e-6 AS total_rule_met
FROM (SELECT round_no, max(if(move < 1e-9, 0, move)) AS max_shift,
             sum(if(move < 1e-9, 0, move * move)) AS total_shift
      FROM rounds WHERE round_no > 0 GROUP BY 1)
LEFT JOIN (SELECT round_no, sum(moved::INT)::BIGINT AS n_moved,
                  sum(list_distance(f, c) ** 2) AS cost
           FROM {sql.HISTORY} GROUP BY 1) USING (round_no)
"""


def kmeans_fit_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the high-dimensional points to convergence from 16 supplied centers and save the result."""
    init_centers = inputs.model(spark, data_dir, "wide16", inputs.WIDE_DIMENSIONS)
    summary = fit_kmeans(inputs.wide_points(spark, data_dir), init_centers).summary(
        spark
    )
    centroid_files.write_centers(
        summary, f"{results_folder(spark, 'kmeans_fit_wide')}/centers"
    )
    return summary.select("cluster_no", coordinate_rows(), "n", "n_iter", "converged")


KMEANS_FIT_WIDE_SQL = f"""
{sql.lloyd(sql.cross_join_models(sql.WIDE_POINTS, "wide16"), sql.supplied_centers("wide16"), sql.TOTAL_SHIFT_RULE, 32)}
SELECT cluster_no, unnest(range(32))::INT AS dim, unnest(c) AS coordinate, n, round_no AS n_iter,
       converged
FROM fitted
"""


def kmeans_sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia for k from 2 to 8 to help choose the number of clusters."""
    init_models = inputs.models(spark, data_dir, inputs.MODELS_BY_SIZE)
    return selection.sweep_k(inputs.specimens(spark, data_dir), init_models.values())


KMEANS_SWEEP_K_SQL = f"""{sql.fit_specimens(sql.MAX_SHIFT_RULE, *inputs.MODELS_BY_SIZE)}
SELECT count(*)::INT AS k, round_no AS n_iter, converged, coalesce(sum(cost), 0) AS inertia,
       min(coalesce(size, 0)) AS smallest, max(coalesce(size, 0)) AS largest
FROM fitted LEFT JOIN (
    SELECT model_name, cluster_no, count(*) AS size, sum(squared_distance) AS cost
    FROM {sql.members("points", "fitted")} GROUP BY ALL) USING (model_name, cluster_no)
GROUP BY model_name, round_no, converged
"""


def kmeans_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each site, from single-specimen sites to the largest."""
    init_centers = inputs.model(spark, data_dir, "k3")
    points = inputs.specimens(spark, data_dir, "site_id")
    models = fit_per_group(
        points, "site_id", init_centers, MaxShift.for_model(*init_centers.shape)
    )
    return models.select(
        "site_id", "cluster_no", *center_columns(), "n", "n_iter", "converged"
    )


_SITE_POINTS = (
    f"(SELECT *, site_id AS model_name FROM {sql.SPECIMENS} WHERE site_id IS NOT NULL)"
)
_SITE_STARTS = f"""(
    SELECT DISTINCT site_id AS model_name, cluster_no, c
    FROM {sql.cross_join_models(sql.SPECIMENS, "k3")} JOIN {sql.SUPPLIED_MODELS} USING (model_name)
    WHERE site_id IS NOT NULL)"""
KMEANS_PER_SITE_SQL = f"""{sql.lloyd(_SITE_POINTS, _SITE_STARTS, sql.MAX_SHIFT_RULE)}
SELECT model_name AS site_id, cluster_no, {sql.columns("c", "c")}, n, round_no AS n_iter, converged
FROM fitted
"""


def kmeans_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on standardized specimen features and return the centers in the original units."""
    df = read_table(spark, data_dir, "specimens")
    init_centers = inputs.model(spark, data_dir, "k3")
    summary = fit_standardized(df, MEASURES, "specimen_id", init_centers)
    return summary.select("cluster_no", *center_columns(), "n", "n_iter", "converged")


_SCALE_STATS = f"""(
    SELECT 'k3' AS model_name, [{", ".join(f"coalesce(avg({x}), 0)" for x in MEASURES)}] AS middle,
           [{", ".join(f"if(min({x}) < max({x}), stddev_pop({x}), 1)" for x in MEASURES)}] AS spread
    FROM {sql.SPECIMENS})"""
_SCALED_POINTS = f"""(
    SELECT model_name, id, list_transform(f, lambda x, i: (x - middle[i]) / spread[i]) AS f
    FROM {sql.cross_join_models(sql.SPECIMENS, "k3")} JOIN {_SCALE_STATS} USING (model_name))"""
_SCALED_START = f"""(
    SELECT model_name, cluster_no, list_transform(c, lambda x, i: (x - middle[i]) / spread[i]) AS c
    FROM {sql.SUPPLIED_MODELS} JOIN {_SCALE_STATS} USING (model_name))"""
KMEANS_STANDARDIZED_SQL = f"""{sql.lloyd(_SCALED_POINTS, _SCALED_START, sql.TOTAL_SHIFT_RULE)}
SELECT cluster_no, {", ".join(f"c[{i}] * spread[{i}] + middle[{i}] AS c{i}" for i in range(1, 5))},
       n, round_no AS n_iter, converged
FROM fitted JOIN {_SCALE_STATS} USING (model_name)
"""
