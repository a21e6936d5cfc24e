"""Save every round of a clustering run as text, and resume or refit saved runs.

A run is a folder with the members ``iteration<t>/`` and centroids ``centroid<t>`` of each round.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sequence,
    struct,
)

from tallymeans.errors import BadInputError, require_at_least
from tallymeans.kmeans.blocks import PointBlocks
from tallymeans.kmeans.fits import DEFAULT_MAX_ROUNDS, KMeansFit, build_rounds_table
from tallymeans.kmeans.lloyd import fit_kmeans, run_rounds
from tallymeans.kmeans.presets import build_initial_round, partition_preset
from tallymeans.kmeans.rounds import Round
from tallymeans.operators.clusters import (
    cluster_summaries,
    label_centers,
    with_label_sets,
)
from tallymeans.operators.nearest import assign_nearest
from tallymeans.sources import centroid_files, filesystem, member_files
from tallymeans.sources.quarantine import RejectPolicy
from tallymeans.sources.workspace import materialize, scratch_scope


def rebuild_centroid_files(
    members: DataFrame, run: str, k: int, dimensions: int
) -> None:
    """Write the centroid file of each ``round_no`` that has members.

    The centroid of an empty cluster defaults to the origin.
    """
    keys = ["round_no", "cluster_no"]
    entries = collect_list(struct("cluster_no", struct("center", "labels")))
    rounds = cluster_summaries(members, dimensions, keys).groupBy("round_no")
    rounds = rounds.agg(map_from_entries(entries).alias("found"))
    exploded = rounds.withColumn("cluster_no", explode(sequence(lit(0), lit(k - 1))))
    summary = col("found")[col("cluster_no")]
    center = coalesce(summary["center"], array_repeat(lit(0.0), dimensions)).alias(
        "center"
    )
    clusters = exploded.select(*keys, center, summary["labels"].alias("labels"))
    centroid_files.write_round_centroids(clusters, run)


def _save_centroids(members: DataFrame, round_result: Round, run: str) -> str:
    path = centroid_files.centroid_file_path(run, round_result.number)
    centroid_files.write_centroids(with_label_sets(round_result.centers, members), path)
    return path


def continue_run(
    members: DataFrame,
    run: str,
    round_no: int,
    k: int,
    dimensions: int,
    max_rounds: int,
) -> DataFrame:
    """Continue a run to completion from the ``members`` of a round whose folder is already saved.

    The ``point`` column holds each member's text. Each round is saved before the next begins.
    Returns ``round_no, cluster_no, n, center`` from the given round onward, plus ``labels`` as
    read from the saved files.
    """
    spark = members.sparkSession
    initial_round = build_initial_round(members, k, dimensions, round_no)
    paths = [_save_centroids(members, initial_round, run)]
    fit = partition_preset(
        initial_round.centers, start_round=round_no, max_rounds=max_rounds
    )
    with PointBlocks.pack(members, dimensions) as blocks:
        for round_result in run_rounds(blocks, fit):
            assigned = assign_nearest(members, round_result.previous)
            folder = member_files.member_folder_path(run, round_result.number)
            member_files.write_assignments(assigned, folder, col("point"))
            paths.append(_save_centroids(assigned, round_result, run))
    saved_labels = centroid_files.read_centroids(spark, paths, dimensions).drop(
        "run_name", "center"
    )
    keys = ["round_no", "cluster_no"]
    return (
        build_rounds_table(spark, [initial_round, *fit.rounds])
        .join(saved_labels, keys)
        .orderBy(*keys)
    )


def last_complete_round(spark: SparkSession, run: str) -> int:
    """Return the latest round with at least as many lines as the first, counting malformed ones."""
    counts = dict(
        member_files.read_round_lines(spark, run).groupBy("round_no").count().collect()
    )
    if not counts:
        raise BadInputError(f"{run} holds no saved members")
    return max(
        round_no for round_no, count in counts.items() if count >= counts[min(counts)]
    )


def _back_up_stale_files(
    spark: SparkSession, run: str, resume_round: int, backup_dir: str
) -> None:
    """Move the files that a resumed run will rewrite into ``backup_dir``."""
    member_rounds = (
        n for n in member_files.list_rounds(spark, run) if n > resume_round
    )
    centroid_rounds = (
        n for n in centroid_files.list_centroid_files(spark, run) if n >= resume_round
    )
    names = [
        *(
            f"{member_files.MEMBER_FOLDER_PREFIX}{round_no}"
            for round_no in member_rounds
        ),
        *(
            f"{centroid_files.CENTROID_FILE_PREFIX}{round_no}"
            for round_no in centroid_rounds
        ),
    ]
    for name in names:
        filesystem.rename(spark, f"{run}/{name}", f"{backup_dir}/{name}")


@scratch_scope()
def resume_run(
    spark: SparkSession,
    run: str,
    k: int,
    dimensions: int,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Resume an interrupted run from its last complete round of members via :func:`continue_run`.

    Complete member folders are left untouched. Partially written folders and the resumed round's
    malformed lines go to a new folder under ``<run>/resumed``.
    """
    require_at_least(1, k=k, dimensions=dimensions)
    require_at_least(0, max_rounds=max_rounds)
    round_no = last_complete_round(spark, run)
    recovery_dir = f"{run}/resumed/{uuid.uuid4().hex}"
    lines = member_files.read_round_lines(spark, run, [round_no])
    members = member_files.parse_members(
        lines, k, dimensions, RejectPolicy(f"{recovery_dir}/quarantine", strict)
    )
    row_id = monotonically_increasing_id().alias("id")
    point_text = member_files.saved_point_text().alias("point")
    members = materialize(
        members.select(row_id, "cluster_no", "features", "label", point_text)
    )
    # The underscore prefix hides the replaced files from every reader of the run.
    _back_up_stale_files(spark, run, round_no, f"{recovery_dir}/_replaced")
    return continue_run(members, run, round_no, k, dimensions, max_rounds)


def refit_run(points: DataFrame, run: str, k: int, dimensions: int) -> KMeansFit:
    """Warm-start a fit on new points from a run's latest complete model.

    The result is saved as the run's next centroid file. Cluster numbering is preserved, and
    existing files are not modified.
    """
    spark = points.sparkSession
    fit = fit_kmeans(
        points, centroid_files.read_latest_model(spark, run, k, dimensions)
    )
    next_round = max(centroid_files.list_centroid_files(spark, run)) + 1
    path = centroid_files.centroid_file_path(run, next_round)
    centroid_files.write_centroids(label_centers(points, fit.centers), path)
    return fit
