"""Convert models between ``cluster_no, center`` tables and the ``k x d`` matrices sent to tasks."""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tallymeans.errors import ModelError
from tallymeans.sources.tables import create_local_df

MODEL_SCHEMA = "cluster_no INT, center ARRAY<DOUBLE>"

# Maximum number of coordinates (32 MB) sent to tasks per pass. Anything larger takes more passes.
MAX_MODEL_NUMBERS = 4_000_000


def as_centers(centers: ArrayLike) -> np.ndarray:
    """Convert centers to a ``k x d`` matrix, validating that it is non-empty and finite."""
    matrix = np.asarray(centers, dtype=np.float64)
    if matrix.ndim != 2 or matrix.size == 0 or not np.isfinite(matrix).all():
        raise ModelError(
            "centers must be one or more equally long rows of finite numbers"
        )
    return matrix


def max_items_per_pass(item_size: int) -> int:
    """Return how many centers or models of ``item_size`` values to send per pass (at least 1)."""
    return max(1, MAX_MODEL_NUMBERS // item_size)


def fits_in_one_pass(models: Iterable[np.ndarray]) -> bool:
    """Return whether the models' combined size is within the per-pass limit."""
    return sum(centers.size for centers in models) <= MAX_MODEL_NUMBERS


def center_slices(centers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Split a model into one slice per pass, returned as ``(start_index, centers)`` pairs."""
    slice_size = max_items_per_pass(centers.shape[1])
    return [
        (start, centers[start : start + slice_size])
        for start in range(0, len(centers), slice_size)
    ]


def batch_models(models: Mapping[int, np.ndarray]) -> Iterator[dict[int, np.ndarray]]:
    """Group models into one batch per pass. A model that exceeds the limit gets its own batch."""
    batch, total_size = {}, 0
    for key, centers in models.items():
        if batch and total_size + centers.size > MAX_MODEL_NUMBERS:
            yield batch
            batch, total_size = {}, 0
        batch[key] = centers
        total_size += centers.size
    if batch:
        yield batch


def _to_matrix(rows: Sequence[Row], dimensions: int, name: str) -> np.ndarray:
    rows = sorted(rows, key=lambda row: row.cluster_no)
    if not rows or [row.cluster_no for row in rows] != list(range(len(rows))):
        raise ModelError(
            f"{name} needs centers numbered from 0, without gaps or repeats"
        )
    if any(row.center is None or len(row.center) != dimensions for row in rows):
        raise ModelError(f"{name} needs centers of {dimensions} numbers")
    return as_centers([row.center for row in rows])


def collect_centers(centers: DataFrame, dimensions: int) -> np.ndarray:
    """Collect a ``cluster_no, center`` DataFrame into a matrix."""
    rows = centers.select("cluster_no", "center").collect()
    return _to_matrix(rows, dimensions, "the model")


def collect_center_slices(
    centers: DataFrame, dimensions: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Collect centers to the driver one slice at a time, as split by :func:`center_slices`."""
    slice_size = max_items_per_pass(dimensions)
    for start in itertools.count(0, slice_size):
        reindexed_df = centers.select(
            (col("cluster_no") - start).alias("cluster_no"), "center"
        )
        in_slice = col("cluster_no").between(0, slice_size - 1)
        rows = reindexed_df.filter(in_slice).collect()
        if rows or not start:
            yield start, _to_matrix(rows, dimensions, "the model")
        if len(rows) < slice_size:
            return


def collect_named_models(
    centers: DataFrame, names: Sequence[str], dimensions: int
) -> dict[str, np.ndarray]:
    """Collect the named models from a ``model_name, cluster_no, center`` table in one scan."""
    rows = centers.filter(col("model_name").isin(*names)).collect()
    return {
        name: _to_matrix(
            [r for r in rows if r.model_name == name], dimensions, f"model {name!r}"
        )
        for name in names
    }


def centers_to_df(spark: SparkSession, centers: np.ndarray) -> DataFrame:
    """Convert a matrix to a ``cluster_no, center`` DataFrame."""
    return create_local_df(spark, MODEL_SCHEMA, list(enumerate(centers)))


def save_model(spark: SparkSession, centers: np.ndarray, path: str) -> None:
    """Write centers to a new Parquet table without loss of precision."""
    centers_to_df(spark, centers).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str, dimensions: int) -> np.ndarray:
    """Read centers written by :func:`save_model`."""
    return collect_centers(spark.read.schema(MODEL_SCHEMA).parquet(path), dimensions)
