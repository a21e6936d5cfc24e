"""Fit one k-means model per group, for high-cardinality and heavily skewed group keys.

Small groups are shuffled once and each is fitted within a single task, alongside thousands of
others. Large groups stay distributed across many tasks and need one Spark job per round, which is
shared by all large groups.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallymeans.errors import require_at_least
from tallymeans.kmeans.blocks import PointBlocks, find_run_starts
from tallymeans.kmeans.fits import DEFAULT_MAX_ROUNDS, SUMMARY_SCHEMA, KMeansFit
from tallymeans.kmeans.lloyd import finish
from tallymeans.kmeans.rounds import Round
from tallymeans.kmeans.stopping import StopRule
from tallymeans.numerics.kernels import (
    cell_totals,
    update_centers,
    split_totals,
    squared_norms,
    to_coords,
)
from tallymeans.operators.joins import lookup_join
from tallymeans.sources.models import as_centers
from tallymeans.sources.tables import create_local_df
from tallymeans.sources.workspace import materialize, scratch_folder

GROUP_SCHEMA = f"`group` BIGINT, {SUMMARY_SCHEMA}"

# Maximum number of coordinates and distances (32 MB) for a group to be fitted in a single task.
MAX_NUMBERS_IN_TASK = 4_000_000
# Maximum total number of center coordinates across the large groups fitted in one batch.
MAX_NUMBERS_AT_ONCE = 100_000
# Skip the shuffle for up to this many large groups, as they still fill their blocks in every partition.
MAX_GROUPS_LEFT_IN_PLACE = 64


def _build_result_batch(
    groups: np.ndarray, result: Round, mask: np.ndarray, converged: np.ndarray
) -> pa.RecordBatch:
    _, k, dimensions = result.centers.shape
    coordinates = result.centers[mask].ravel()
    offsets = np.arange(0, len(coordinates) + 1, dimensions, dtype=np.int32)
    columns = {
        "group": groups[mask].repeat(k),
        "cluster_no": np.tile(np.arange(k, dtype=np.int32), mask.sum()),
        "center": pa.ListArray.from_arrays(offsets, coordinates),
        "n": result.sizes[mask].ravel(),
        "n_iter": np.full(k * mask.sum(), result.number, dtype=np.int32),
        "converged": converged[mask].repeat(k),
    }
    return pa.RecordBatch.from_pydict(columns)


def _fit_groups_vectorized(
    rows: pa.Table, start: np.ndarray, stop: StopRule, max_rounds: int
) -> Iterator[pa.RecordBatch]:
    """Fit all groups in ``rows`` with vectorized operations, yielding each group as it finishes."""
    k, dimensions = start.shape
    coords = to_coords(rows["features"].combine_chunks(), dimensions)
    groups, counts = np.unique(rows["group"].to_numpy(), return_counts=True)
    centers = np.tile(start, (len(groups), 1, 1))
    for round_no in range(1, max_rounds + 1):
        per_point_centers = (centers[:, j].T.repeat(counts, axis=1) for j in range(k))
        distances = np.stack(
            [squared_norms(coords - center) for center in per_point_centers], axis=1
        )
        cell_ids = np.arange(0, len(groups) * k, k).repeat(counts) + distances.argmin(
            axis=1
        )
        totals = cell_totals(coords, cell_ids, distances.min(axis=1), len(groups) * k)
        sums, sizes, costs = split_totals(totals.reshape(len(groups), k, -1))
        result = Round(
            round_no, centers, update_centers(centers, sums, sizes), sizes, costs
        )
        converged = stop.met(result)
        finished = converged | (round_no == max_rounds)
        if finished.any():
            yield _build_result_batch(groups, result, finished, converged)
        if finished.all():
            return
        coords = coords.compress((~finished).repeat(counts), axis=1)
        groups, counts, centers = (
            groups[~finished],
            counts[~finished],
            result.centers[~finished],
        )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by group so that no group spans multiple batches."""
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered_batches, batch])
        last_group_start = find_run_starts(rows["group"].to_numpy())[-1]
        if last_group_start:
            yield rows[:last_group_start]
        buffered_batches = rows[last_group_start:].to_batches()
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _fit_small_groups(
    points: DataFrame, start: np.ndarray, stop: StopRule, max_rounds: int
) -> DataFrame:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_group(batches):
            yield from _fit_groups_vectorized(rows, start, stop, max_rounds)

    partitioned_df = (
        points.select("group", "features")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return partitioned_df.mapInArrow(fit_partition, GROUP_SCHEMA)


def _fit_large_groups(
    points: DataFrame,
    groups: Sequence[int],
    start: np.ndarray,
    stop: StopRule,
    max_rounds: int,
) -> DataFrame:
    fits = {group: KMeansFit(start, stop, max_rounds) for group in groups}
    filtered_df = points.filter(_is_in_groups(groups))
    if len(groups) <= MAX_GROUPS_LEFT_IN_PLACE:
        filtered_df = filtered_df.sortWithinPartitions("group")
    else:
        filtered_df = filtered_df.orderBy("group", "id")
    with PointBlocks.pack(filtered_df, start.shape[1], group="group") as blocks:
        finish(blocks, fits)
    rows = [
        (group, cluster_no, center, n, fit.n_iter, fit.converged)
        for group, fit in fits.items()
        for cluster_no, (center, n) in enumerate(zip(fit.centers, fit.rounds[-1].sizes))
    ]
    return create_local_df(points.sparkSession, GROUP_SCHEMA, rows)


def _is_in_groups(groups: Sequence[int]) -> Column:
    return expr(f"`group` IN ({', '.join(f'{group}L' for group in groups)})")


def _exclude_groups(points: DataFrame, groups: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        points, groups.withColumn("_listed", lit(True)), "group", "id"
    )
    return joined_df.filter(col("_listed").isNull())


def fit_per_group(
    points: DataFrame,
    group: str,
    start: ArrayLike,
    stop: StopRule,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Fit a model on ``id, features`` for each value of the integer column ``group``.

    Returns ``<group>, cluster_no, center, n, n_iter, converged``. All groups use the same initial
    centers and stop independently. Empty clusters keep their centers, and points with a null group
    are excluded.
    """
    require_at_least(1, max_rounds=max_rounds)
    spark = points.sparkSession
    start = as_centers(start)
    fit_args = start, stop, max_rounds
    points = points.select(col(group).cast("bigint").alias("group"), "id", "features")
    points = points.filter(col("group").isNotNull())

    sizes_df = points.groupBy("group").count()
    large_groups_df = sizes_df.filter(
        col("count") > MAX_NUMBERS_IN_TASK // sum(start.shape)
    ).select("group")
    batch_size = max(1, MAX_NUMBERS_AT_ONCE // start.size)
    large_group_ids = [row.group for row in large_groups_df.take(batch_size + 1)]
    if not large_group_ids:
        models_df = _fit_small_groups(points, *fit_args)
    elif len(large_group_ids) <= batch_size:
        small_models_df = _fit_small_groups(
            points.filter(~_is_in_groups(large_group_ids)), *fit_args
        )
        models_df = small_models_df.unionByName(
            _fit_large_groups(points, large_group_ids, *fit_args)
        )
    else:
        # Too many large groups to hold at once: fit them in batches and write each batch to Parquet.
        large_groups_df, temp_dir = materialize(large_groups_df), scratch_folder(spark)
        for batch_no, rows in enumerate(
            batched(large_groups_df.orderBy("group").toLocalIterator(), batch_size)
        ):
            batch_models_df = _fit_large_groups(
                points, [row.group for row in rows], *fit_args
            )
            batch_models_df.write.parquet(f"{temp_dir}/turn{batch_no}")
        small_models_df = _fit_small_groups(
            _exclude_groups(points, large_groups_df), *fit_args
        )
        models_df = small_models_df.unionByName(
            spark.read.schema(GROUP_SCHEMA).parquet(f"{temp_dir}/*")
        )
    return models_df.withColumnRenamed("group", group)
