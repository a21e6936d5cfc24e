"""Audit the saved members and centroids of clustering runs."""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr, lag, when

from tallymeans.functions.vectors import squared_distances_to_row_centers
from tallymeans.operators import clusters
from tallymeans.sources.centroid_files import parse_centroid_lines
from tallymeans.sources.member_files import check_members
from tallymeans.sources.models import batch_models
from tallymeans.sources.quarantine import OK
from tallymeans.sources.tables import create_local_df
from tallymeans.sources.workspace import materialize, scratch_scope

AUDIT_SCHEMA = "round_no INT, n_rows BIGINT, n_damaged BIGINT, is_whole BOOLEAN, n_misplaced BIGINT"


def _count_misassigned(
    members: DataFrame, models: dict[int, np.ndarray], k: int, dimensions: int
) -> dict[int, int]:
    """Count members not assigned to their nearest center, for each round that has a model."""
    schema = "round_no INT, centers ARRAY<ARRAY<DOUBLE>>"
    models_df = create_local_df(members.sparkSession, schema, list(models.items()))
    distances = members.join(broadcast(models_df), "round_no").withColumn(
        "costs", squared_distances_to_row_centers("features", "centers", k, dimensions)
    )
    is_misassigned = expr("array_position(costs, array_min(costs)) - 1 != cluster_no")
    counts = distances.groupBy("round_no").agg(count_if(is_misassigned))
    return dict(counts.collect())


@scratch_scope()
def audit_rounds(lines: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Check saved ``round_no, line`` rows for missing, malformed and misassigned members.

    Returns each round's ``n_rows``, ``n_damaged``, ``is_whole`` (at least as many rows as the first
    round) and ``n_misplaced``: the number of members not assigned to the nearest centroid of the
    previous round, or null if that round has no rows.
    """
    is_valid = F.col("verdict") == OK
    members = materialize(
        check_members(lines, k, dimensions).select(
            F.col("round_no").cast("int"),
            when(is_valid, F.col("cluster_no")).alias("cluster_no"),
            when(is_valid, F.col("features")).alias("features"),
        )
    )
    means = clusters.cluster_means(members, dimensions, ["round_no", "cluster_no"])
    row_counts, malformed = Counter(), Counter()
    models: dict[int, np.ndarray] = {}
    for row in means.collect():
        row_counts[row.round_no] += row.n
        centers = models.setdefault(row.round_no + 1, np.zeros((k, dimensions)))
        if row.cluster_no is None:
            malformed[row.round_no] = row.n
        else:
            centers[row.cluster_no] = row.center
    misassigned = {}
    for batch in batch_models(models):
        misassigned |= _count_misassigned(members, batch, k, dimensions)
    report = [
        (
            round_no,
            n,
            malformed[round_no],
            n >= row_counts[min(row_counts)],
            misassigned.get(round_no),
        )
        for round_no, n in sorted(row_counts.items())
    ]
    return create_local_df(lines.sparkSession, AUDIT_SCHEMA, report)


def compute_round_shifts(lines: DataFrame, dimensions: int) -> DataFrame:
    """Compute centroid shifts between consecutive saved rounds and evaluate both stopping rules.

    Takes ``run_name, round_no, line_no, line``. The results are null if either centroid file has
    fewer valid lines than the total line count of the longest file in its run.
    """
    keys = ["run_name", "round_no"]
    lines = lines.withColumn("round_no", F.col("round_no").cast("int"))
    centroids = parse_centroid_lines(lines, dimensions)
    previous_centroids = centroids.withColumn("round_no", F.col("round_no") + 1)
    shifts = clusters.center_shifts(previous_centroids, centroids, keys)

    run_window = Window.partitionBy("run_name")
    line_counts = lines.groupBy(*keys).agg((F.max("line_no") + 1).alias("length"))
    files = line_counts.select(
        *keys,
        F.max("length").over(run_window).alias("k"),
        lag("round_no").over(run_window.orderBy("round_no")).alias("before"),
    )
    joined = files.filter("before = round_no - 1").join(shifts, keys, "left")
    metrics = {
        "max_shift": F.col("max_shift"),
        "total_shift": F.col("total_shift"),
        "max_rule_met": clusters.max_rule_met(F.col("k"), dimensions),
        "total_rule_met": clusters.total_rule_met(),
    }
    both_complete = F.col("matched") == F.col("k")
    return joined.select(
        *keys, *(when(both_complete, col).alias(name) for name, col in metrics.items())
    )
