"""Nearest-center assignment. The model is sent to the executors, so points are never shuffled.

Ties go to the lowest ``cluster_no``. All features must be finite: see ``points.select_features``.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from tallymeans.functions.vectors import MAX_INLINED_VALUES, squared_distances_to
from tallymeans.numerics.center_index import CenterIndex
from tallymeans.numerics.kernels import find_nearest_centers, to_coords
from tallymeans.sources.models import (
    as_centers,
    center_slices,
    fits_in_one_pass,
    batch_models,
    collect_center_slices,
)
from tallymeans.sources.workspace import materialize


def _search_in_numpy(search: Callable[[np.ndarray], tuple], dimensions: int) -> Column:
    @arrow_udf("cluster_no INT, squared_distance DOUBLE")
    def nearest_center(features: pa.Array) -> pa.Array:
        cluster, cost = search(to_coords(features, dimensions))[:2]
        fields = [cluster.astype(np.int32), cost]
        return pa.StructArray.from_arrays(fields, ["cluster_no", "squared_distance"])

    return nearest_center("features")


def _with_assignment(
    points: DataFrame, result: Column, cluster_no: str, cost: str
) -> DataFrame:
    # The -1 fallback is never used. The coalesce makes the column non-nullable, which prevents a
    # downstream join from adding a null filter that would evaluate the search a second time.
    columns = {
        "cluster_no": expr(f"coalesce(int({cluster_no}), -1)"),
        "squared_distance": expr(cost),
        "distance": expr(f"sqrt({cost})"),
    }
    return points.withColumn("_found", result).withColumns(columns).drop("_found")


def _assign_in_one_pass(points: DataFrame, centers: np.ndarray) -> DataFrame:
    if centers.size <= MAX_INLINED_VALUES:
        result = squared_distances_to("features", centers)
        min_cost = "array_min(_found)"
        return _with_assignment(
            points, result, f"array_position(_found, {min_cost}) - 1", min_cost
        )
    result = _search_in_numpy(
        lambda batch: find_nearest_centers(batch, centers), centers.shape[1]
    )
    return _with_assignment(
        points, result, "_found.cluster_no", "_found.squared_distance"
    )


def _assign_in_slices(
    points: DataFrame, slices: Iterable[tuple[int, np.ndarray]]
) -> DataFrame:
    columns = ("cluster_no", "squared_distance", "distance")
    assignments = None
    for offset, centers in slices:
        if assignments is None:
            assignments = _assign_in_one_pass(points, centers)
            continue
        previous = assignments if assignments.isStreaming else materialize(assignments)
        candidates = _assign_in_one_pass(
            previous.withColumn("_best", struct(*columns)), centers
        )
        candidates = candidates.withColumn("cluster_no", col("cluster_no") + offset)
        is_closer = col("squared_distance") < col("_best.squared_distance")
        best = {c: when(is_closer, col(c)).otherwise(col("_best")[c]) for c in columns}
        assignments = candidates.withColumns(best).drop("_best")
    return assignments


def assign_nearest(points: DataFrame, centers: ArrayLike) -> DataFrame:
    """Add each point's nearest ``cluster_no``, and its ``squared_distance`` and ``distance``.

    Small models are inlined as SQL expressions. Larger ones use matrix multiplication on Arrow
    batches. Models too large to send at once are processed in slices, materializing each point's
    best assignment between slices.
    """
    return _assign_in_slices(points, center_slices(as_centers(centers)))


def assign_nearest_from_table(
    points: DataFrame, centers: DataFrame, dimensions: int
) -> DataFrame:
    """Like :func:`assign_nearest`, for a table of ``cluster_no, center`` collected in slices."""
    return _assign_in_slices(points, collect_center_slices(centers, dimensions))


def assign_nearest_indexed(points: DataFrame, centers: ArrayLike) -> DataFrame:
    """Like :func:`assign_nearest`, but prune index cells that cannot contain the nearest center.

    This is faster for models with many hundreds of centers that form tight groups.
    """
    centers = as_centers(centers)
    result = _search_in_numpy(CenterIndex(centers).search, centers.shape[1])
    return _with_assignment(
        points, result, "_found.cluster_no", "_found.squared_distance"
    )


def _nearest_per_model(models: Sequence[np.ndarray]) -> Column:
    @arrow_udf("ARRAY<INT>")
    def nearest_centers(vectors: pa.Array) -> pa.Array:
        coords = to_coords(vectors, models[0].shape[1])
        clusters = np.column_stack(
            [find_nearest_centers(coords, centers)[0] for centers in models]
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(models)
        return pa.ListArray.from_arrays(offsets, clusters.astype(np.int32).ravel())

    return nearest_centers("features")


def with_assignment_path(points: DataFrame, models: Iterable[ArrayLike]) -> DataFrame:
    """Add ``path``, an array of the point's ``cluster_no`` per model, for any number of models."""
    df = points.withColumn("path", array().cast("array<int>"))
    for batch in batch_models(dict(enumerate(map(as_centers, models)))):
        if 0 not in batch:
            df = materialize(df)
        if fits_in_one_pass(batch.values()):
            df = df.withColumn(
                "path", concat("path", _nearest_per_model([*batch.values()]))
            )
        else:
            wrapped = df.selectExpr("struct(*) AS row", "features")
            assignments = assign_nearest(wrapped, *batch.values())
            row = col("row").withField(
                "path", array_append("row.path", col("cluster_no"))
            )
            df = assignments.select(row.alias("row")).select("row.*")
    return df


def assign_per_model(points: DataFrame, models: Mapping[str, np.ndarray]) -> DataFrame:
    """Return a row per point and model with ``model_name`` and ``cluster_no``, sharing scans."""
    clusters = posexplode("path").alias("model_name", "cluster_no")
    exploded = with_assignment_path(points, models.values()).select(
        *points.columns, clusters
    )
    return exploded.withColumn("model_name", lit(list(models))[col("model_name")])


def center_distances(points: DataFrame, centers: ArrayLike) -> DataFrame:
    """Return a row per point and center with ``squared_distance``, ``distance`` and ``place``.

    ``place`` ranks centers nearest first. Sorting within each row avoids a join and a window.
    """
    centers = as_centers(centers)
    costs = squared_distances_to("features", centers)
    cluster_ids = sequence(lit(0), lit(len(centers) - 1))
    ranked = sort_array(
        arrays_zip(costs.alias("cost"), cluster_ids.alias("cluster_no"))
    )
    return points.select("*", posexplode(ranked).alias("_position", "_center")).select(
        *points.columns,
        "_center.cluster_no",
        col("_center.cost").alias("squared_distance"),
        sqrt("_center.cost").alias("distance"),
        (col("_position") + 1).alias("place"),
    )
