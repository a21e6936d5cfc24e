"""Cluster profiling: exemplars, outliers, distance quantiles and per-feature statistics.

All functions take the output of ``assign_nearest``. The number of clusters is therefore bounded
by the validated model size, and per-cluster results are safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    when,
)

from tallymeans.operators.medians import exact_medians
from tallymeans.operators.ranking import top_n_per_group
from tallymeans.sources.tables import create_local_df

PROFILE_SCHEMA = (
    "cluster_no INT, feature STRING, n BIGINT, lowest DOUBLE, highest DOUBLE, mean DOUBLE, "
    "median DOUBLE, std_dev DOUBLE"
)


def cluster_exemplars(assignments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the points nearest to each center, ranked in ``place``; ties go to the lowest id."""
    return top_n_per_group(
        assignments.drop("features"), ["cluster_no"], ["distance", "id"], limit
    )


def cluster_outliers(assignments: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return the points whose distance exceeds their cluster's ``threshold``.

    The threshold is the mean distance plus ``num_stddevs`` population standard deviations. The
    input is scanned twice and never shuffled.
    """
    threshold = avg("distance") + num_stddevs * stddev_pop("distance")
    # If all distances are equal, rounding could put the mean just below them and flag every point.
    varies = F.min("distance") < F.max("distance")
    thresholds = assignments.groupBy("cluster_no").agg(
        when(varies, threshold).alias("threshold")
    )
    joined = assignments.join(broadcast(thresholds), "cluster_no")
    return joined.filter(coalesce(col("distance") > col("threshold"), lit(False)))


def distance_quantiles(
    assignments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of the distance to the center for each cluster.

    Returns ``cluster_no, pct, n, distance``. Each distance is an observed value with a rank error
    of at most ``n / accuracy``. Only quantile summaries are shuffled, not the raw distances.
    """
    probs = [percentile / 100 for percentile in percentiles]
    summaries = assignments.groupBy("cluster_no").agg(
        count("*").alias("n"),
        percentile_approx("distance", probs, accuracy).alias("distance"),
    )
    pairs = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "distance"))
    return summaries.select("cluster_no", "n", pairs).select(
        "cluster_no", "pct", "n", "distance"
    )


def cluster_profiles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute count, min, max, mean, exact median and population stddev per cluster and feature."""
    dimensions = len(measures)
    values = df.select(
        "cluster_no", posexplode("features").alias("dim", "value")
    ).select((col("cluster_no") * dimensions + col("dim")).alias("group_no"), "value")
    agg_functions = (count, F.min, F.max, avg, stddev_pop)
    group_stats = (
        values.groupBy("group_no").agg(*(f("value") for f in agg_functions)).collect()
    )
    medians = exact_medians(values, {row.group_no: row[1:4] for row in group_stats})
    rows = []
    for group_no, n, min_value, max_value, mean, stddev in group_stats:
        cluster_no, dim = divmod(group_no, dimensions)
        if min_value == max_value:
            mean, stddev = min_value, 0.0
        count_and_range = n, min_value, max_value
        rows.append(
            (
                cluster_no,
                measures[dim],
                *count_and_range,
                mean,
                medians[group_no],
                stddev,
            )
        )
    return create_local_df(df.sparkSession, PROFILE_SCHEMA, rows)
