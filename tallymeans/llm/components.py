"""Connected components for distributed edge tables and for in-memory edges within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallymeans.llm.scratch import store_step


def merge_labels(
    labels: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Union the components of each index pair, labeling each component by its smallest index."""
    labels = labels.copy()
    while (unmerged := labels[first] != labels[second]).any():
        first, second = first[unmerged], second[unmerged]
        roots_a, roots_b = labels[first], labels[second]
        np.minimum.at(
            labels, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b)
        )
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
    return labels


def _compute_parents(edges: DataFrame) -> DataFrame:
    # Spark splits a skewed join only if neither side comes straight from an aggregate on its key.
    return store_step(edges.groupBy("high").agg(F.min("low").alias("parent")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    reparented = edges.join(_compute_parents(edges), "high").select(child, "parent")
    return reparented.toDF("high", "low").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    with_parents = edges.join(
        _compute_parents(edges).toDF("low", "parent"), "low", "left"
    )
    return with_parents.select(
        "high", coalesce("parent", "low").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    nodes = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("links")
    )
    return degrees.filter("hangs = 1 AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component_id``, given edges between ids ``a`` and ``b``.

    ``component_id`` is the smallest id in the component; that root node has no output row. Uses the
    large-star/small-star algorithm of Kiveris et al. (2014), which in practice converges in a
    logarithmic number of rounds and never increases the edge count. No step collects a node's
    neighbors, and Spark splits high-degree nodes across tasks.
    ``edges`` is read twice, so it should be materialized.
    """
    edges = edges.filter("a != b").select(greatest("a", "b"), least("a", "b"))
    edges = edges.toDF("high", "low")
    while True:
        edges = store_step(_large_star(store_step(_small_star(edges))))
        if _is_star_forest(edges):
            return edges.toDF("node", "component_id")


def with_component_ids(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add the ``component_id`` for ``node_col``. Isolated nodes use their own id."""
    joined = df.join(components.toDF(node_col, "component_id"), node_col, "left")
    return joined.withColumn("component_id", coalesce("component_id", node_col))
