"""Embedding validation and NumPy helpers for processing vectors within a task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    desc,
    lit,
)

from tallymeans.llm.arrays import from_lists


def is_valid_embedding(dimensions: int | None = None) -> Column:
    """Check that ``embedding`` is a finite, non-zero vector, of length ``dimensions`` if given."""
    vector = col("embedding")
    min_val = array_min(vector)
    max_val = array_max(vector)
    # NaN sorts above infinity, and array_contains returns null for an array with nulls and no match.
    is_valid = (
        (max_val < math.inf)
        & ~array_contains(vector, -math.inf)
        & ((min_val != 0) | (max_val != 0))
    )
    if dimensions is not None:
        is_valid &= array_size(vector) == dimensions
    return coalesce(is_valid, lit(False))


def infer_dimensions(embeddings: DataFrame) -> int:
    """Return the most common length among valid embeddings, or 1 if there are none."""
    by_length = embeddings.filter(is_valid_embedding()).groupBy(
        array_size("embedding").alias("length")
    )
    most_common = by_length.count().orderBy(desc("count"), "length").first()
    return most_common.length if most_common else 1


def to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to an ``n x dimensions`` float64 matrix."""
    return from_lists(column)[0].astype(np.float64).reshape(-1, dimensions)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_rotation(n_rows: int, n_cols: int, rng: np.random.Generator) -> np.ndarray:
    """Sample a uniformly random matrix with orthonormal rows or columns, whichever are fewer."""
    size = max(n_rows, n_cols)
    q, r = np.linalg.qr(rng.standard_normal((size, size)))
    return (q * np.sign(r.diagonal()))[:n_rows, :n_cols]
