"""Clustering jobs that read a directory of text files and write to a new output directory.

Invalid lines go to the ``<output>/quarantine`` table; with ``strict``, they fail the job before
anything is written. Random sampling is keyed on each line's position in the files, so it is
reproducible for the same input on any Spark cluster, and duplicate lines are sampled independently.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring_index,
    when,
)

from tallymeans.errors import require_at_least
from tallymeans.functions.randomness import DEFAULT_SEED
from tallymeans.functions.vectors import constant_array
from tallymeans.kmeans.fits import DEFAULT_MAX_ROUNDS, KMeansFit
from tallymeans.kmeans.presets import kmeans_fit_auto, kmeans_fit_sample
from tallymeans.kmeans.seeding import init_random_partition
from tallymeans.operators.labels import encode_labels, build_label_dictionary
from tallymeans.operators.nearest import assign_nearest
from tallymeans.operators.points import select_features
from tallymeans.plans.saved_runs import continue_run
from tallymeans.sources import filesystem
from tallymeans.sources.centroid_files import read_latest_model, write_centers
from tallymeans.sources.csv_files import check_csv_points
from tallymeans.sources.lines import (
    assign_ids_in_file_order,
    read_lines,
    with_file_offsets,
)
from tallymeans.sources.member_files import member_folder_path, write_assignments
from tallymeans.sources.models import save_model
from tallymeans.sources.point_files import (
    check_labeled_points,
    check_points,
    parse_vectors,
)
from tallymeans.sources.quarantine import OK, SKIP_REJECTS, RejectPolicy
from tallymeans.sources.tables import save_table
from tallymeans.sources.workspace import materialize, scratch_scope


def _load_points(
    spark: SparkSession,
    source: str,
    output: str,
    validate: Callable[[DataFrame], DataFrame],
    strict: bool,
) -> DataFrame:
    """Parse input once into a scratch table, handle rejects and return valid points with ids."""
    filesystem.require_path_absent(spark, output)
    columns = {
        "row": monotonically_increasing_id(),
        "line": when(col("verdict") != OK, col("line")),
    }
    df = materialize(
        validate(with_file_offsets(read_lines(spark, source))).withColumns(columns)
    )
    RejectPolicy(f"{output}/quarantine", strict).screen(
        df.select("line", "file", "verdict"), []
    )
    return SKIP_REJECTS.screen(assign_ids_in_file_order(df.drop("line")), [])


@scratch_scope()
def run_partition_job(
    spark: SparkSession,
    source: str,
    output: str,
    k: int,
    dimensions: int,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    *,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Cluster labeled points using random-partition initialization, saving every iteration.

    Returns ``round_no, cluster_no, n, center, labels``; ``round_no`` 0 is the initial assignment.
    """
    require_at_least(1, k=k, dimensions=dimensions)
    require_at_least(0, max_rounds=max_rounds)

    def validate(lines: DataFrame) -> DataFrame:
        points = check_labeled_points(lines, dimensions)
        return points.withColumn("point", substring_index("line", ",", dimensions + 1))

    assigned = init_random_partition(
        _load_points(spark, source, output, validate, strict), k, seed
    )
    write_assignments(assigned, member_folder_path(output, 0), col("point"))
    return continue_run(assigned, output, 0, k, dimensions, max_rounds)


@scratch_scope()
def run_sample_job(
    spark: SparkSession,
    source: str,
    output: str,
    k: int,
    dimensions: int,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    *,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> KMeansFit:
    """Fit k-means from ``k`` sampled vectors and save the final centers to ``<output>/centers``."""
    require_at_least(1, k=k, dimensions=dimensions)
    require_at_least(0, max_rounds=max_rounds)
    validate = partial(check_points, dimensions=dimensions, labeled=False)
    points = _load_points(spark, source, output, validate, strict)
    fit = kmeans_fit_sample(points, k, dimensions, seed, max_rounds=max_rounds)
    write_centers(fit.summary(spark), f"{output}/centers")
    return fit


def _labels_by_cluster(assignments: DataFrame, fit: KMeansFit) -> DataFrame:
    counts = assignments.groupBy("label_code", "label", "cluster_no").count()
    sizes = map_from_entries(collect_list(struct("cluster_no", "count"))).alias("sizes")
    all_clusters = posexplode(constant_array(fit.centers)).alias("cluster_no", "center")
    pairs = counts.groupBy("label_code", "label").agg(sizes).select("*", all_clusters)
    n = coalesce(col("sizes")[col("cluster_no")], lit(0)).alias("n")
    n_iter = lit(fit.n_iter).alias("n_iter")
    return pairs.select("cluster_no", "label_code", "label", n, "center", n_iter)


@scratch_scope()
def run_auto_job(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = 3,
    dimensions: int = 4,
    *,
    n_init: int = 1,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Fit k-means on headerless CSV with default settings and assign each point to a cluster.

    Writes the tables ``labels`` (the label codes), ``model`` and ``members`` under ``output``.
    Returns ``cluster_no, label_code, label, n, center, n_iter`` for every cluster and label.
    """
    require_at_least(1, k=k, dimensions=dimensions, n_init=n_init)
    feature_columns = [f"x{i + 1}" for i in range(dimensions)]
    validate = partial(check_csv_points, measures=feature_columns, label="label")
    df = _load_points(spark, source, output, validate, strict)
    dictionary = save_table(build_label_dictionary(df), f"{output}/labels")
    points = select_features(df, feature_columns, "id", "label")
    fit = kmeans_fit_auto(points, k, dimensions, seed, n_init)
    save_model(spark, fit.centers, f"{output}/model")
    assigned = save_table(
        fit.predict(encode_labels(points, dictionary, "id")), f"{output}/members"
    )
    return _labels_by_cluster(assigned, fit)


def run_predict_job(
    lines: DataFrame,
    run: str,
    output: str,
    k: int,
    dimensions: int,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse raw point lines and assign them to clusters using a run's latest complete model.

    Writes and returns ``<output>/members``: the input columns other than ``line``, plus
    ``features``, ``cluster_no`` and ``distance``.
    """
    require_at_least(1, k=k, dimensions=dimensions)
    filesystem.require_path_absent(lines.sparkSession, output)
    centers = read_latest_model(lines.sparkSession, run, k, dimensions)
    points = parse_vectors(
        lines, dimensions, RejectPolicy(f"{output}/quarantine", strict)
    )
    assigned = assign_nearest(points, centers).drop("line", "squared_distance")
    return save_table(assigned, f"{output}/members")
