"""Vector arithmetic on ``ARRAY<DOUBLE>`` columns.

Functions that inline one term per dimension take column names and build a single SQL string,
because building a tree of Python ``Column`` objects costs one JVM call per node.
"""

import json
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_size,
    coalesce,
    expr,
    from_json,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tallymeans.functions import ColumnOrName, as_column

# Maximum total number of center coordinates for which distances are inlined as scalar arithmetic.
# A much higher limit would make the generated method too large for the JVM to compile.
MAX_INLINED_VALUES = 48


def is_finite_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check whether a vector has exactly ``dimensions`` elements, none null, NaN or infinite."""
    # NaN sorts above infinity, and array_contains returns null if an array with nulls has no match.
    # Unlike higher-order functions, both checks support code generation.
    is_finite = (array_max(vector) < math.inf) & ~array_contains(vector, -math.inf)
    return coalesce((array_size(vector) == dimensions) & is_finite, lit(False))


def squared_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two vectors, or null if their lengths differ."""
    squared_diffs = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two vectors, or null if their lengths differ."""
    return sqrt(squared_distance(a, b))


def _inline_squared_distances(vector: str, centers: list[list[str]]) -> Column:
    def build_distance_sql(center: list[str]) -> str:
        diffs = (f"({vector}[{i}] - {x})" for i, x in enumerate(center))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(build_distance_sql, centers))})")


def squared_distances_to(vector: str, centers: np.ndarray) -> Column:
    """Return an array of squared distances to constant centers."""
    if centers.size > MAX_INLINED_VALUES:
        return transform(
            constant_array(centers), lambda center: squared_distance(vector, center)
        )
    return _inline_squared_distances(
        vector, [[f"{x!r}D" for x in center] for center in centers.tolist()]
    )


def squared_distances_to_row_centers(
    vector: str, centers: str, k: int, dimensions: int
) -> Column:
    """Return an array of squared distances to the ``k`` centers in the row's ``centers`` column."""
    if k * dimensions > MAX_INLINED_VALUES // 2:
        return transform(centers, lambda center: squared_distance(vector, center))
    center_exprs = [
        [f"{centers}[{j}][{i}]" for i in range(dimensions)] for j in range(k)
    ]
    return _inline_squared_distances(vector, center_exprs)


def vector_add(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the element-wise sum of two vectors."""
    return zip_with(a, b, lambda x, y: x + y)


def vector_divide(vector: ColumnOrName, divisor: ColumnOrName | float) -> Column:
    """Divide each element by a scalar."""
    return transform(vector, lambda x: x / as_column(divisor))


def vector_sum(vector: str, dimensions: int) -> Column:
    """Sum a group's vectors element-wise, using scalar sums to allow map-side aggregation."""
    return expr(f"array({', '.join(f'sum({vector}[{i}])' for i in range(dimensions))})")


def vector_to_columns(vector: str, prefix: str, dimensions: int) -> list[Column]:
    """Return one column per element, named ``<prefix>1``, ``<prefix>2`` and so on."""
    return [expr(f"{vector}[{i}] AS {prefix}{i + 1}") for i in range(dimensions)]


def constant_array(values: np.ndarray) -> Column:
    """Convert an n-dimensional numeric array to a single literal, parsed once at planning time."""
    element_type = "bigint" if values.dtype.kind in "iu" else "double"
    return from_json(
        lit(json.dumps(values.tolist())),
        "array<" * values.ndim + element_type + ">" * values.ndim,
    )
