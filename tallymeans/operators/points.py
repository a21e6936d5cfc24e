"""Feature vector assembly and standardization."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, posexplode, stddev_pop, when

from tallymeans.functions.vectors import is_finite_vector


def select_features(
    df: DataFrame, measures: Sequence[str], id_column: str | None, *keep: str
) -> DataFrame:
    """Return ``id``, ``features`` and the ``keep`` columns of rows whose ``measures`` are finite.

    Only sampling and fitting require an id; pass ``id_column=None`` to omit it.
    """
    if not measures:
        raise ValueError("at least one measure is needed")
    cast_exprs = [f"double(`{name}`)" for name in measures]
    # Simple comparisons are pushed down to Parquet. NaN sorts above infinity, so it is dropped too.
    is_finite = " AND ".join(
        f"{x} > double('-inf') AND {x} < double('inf')" for x in cast_exprs
    )
    id_columns = [col(id_column).alias("id")] if id_column else []
    features = expr(f"array({', '.join(cast_exprs)})").alias("features")
    return df.filter(is_finite).select(*id_columns, features, *keep)


def select_vectors(
    df: DataFrame, vector_column: str, dimensions: int, id_column: str, *keep: str
) -> DataFrame:
    """Return ``id``, ``features`` and the ``keep`` columns of rows with an all-finite vector.

    Vectors whose length differs from ``dimensions`` are dropped, never padded or truncated.
    """
    features = col(vector_column).cast("array<double>").alias("features")
    points = df.select(col(id_column).alias("id"), features, *keep)
    return points.filter(is_finite_vector("features", dimensions))


@dataclass(frozen=True, eq=False)
class StandardScale:
    """Z-score scaling: subtract each feature's ``mean`` and divide by its ``spread``."""

    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def measure(cls, points: DataFrame, dimensions: int) -> Self:
        """Compute means and population standard deviations; constant features use a spread of 1."""
        elements = points.select(posexplode("features").alias("dim", "x"))
        # Detect constant features by range, since rounding can give them a tiny nonzero deviation.
        stddev = when(F.min("x") < F.max("x"), stddev_pop("x"))
        scale = cls(np.zeros(dimensions), np.ones(dimensions))
        for dim, mean, spread in (
            elements.groupBy("dim").agg(avg("x"), stddev).collect()
        ):
            scale.mean[dim], scale.spread[dim] = mean, spread or 1.0
        return scale

    def standardize(self, points: DataFrame) -> DataFrame:
        """Replace ``features`` with their z-scores."""
        exprs = (
            f"(features[{i}] - ({mean!r}D)) / {spread!r}D"
            for i, (mean, spread) in enumerate(
                zip(self.mean.tolist(), self.spread.tolist())
            )
        )
        return points.withColumn("features", expr(f"array({', '.join(exprs)})"))

    def to_standard(self, centers: np.ndarray) -> np.ndarray:
        """Convert centers to z-scores."""
        return (centers - self.mean) / self.spread

    def to_original(self, centers: np.ndarray) -> np.ndarray:
        """Convert centers back to the original scale; the inverse of :meth:`to_standard`."""
        return centers * self.spread + self.mean
