"""Categorical label encoding and label distributions per cluster."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, row_number, struct

from tallymeans.operators.joins import is_broadcastable, lookup_join
from tallymeans.operators.ranking import add_global_rank
from tallymeans.sources.workspace import materialize

MISSING_CODE = -1


def labeled(df: DataFrame, column: str = "label") -> DataFrame:
    """Filter out rows whose label is null or an empty string."""
    return df.filter(col(column).cast("string") != "")


def build_label_dictionary(df: DataFrame, column: str = "label") -> DataFrame:
    """Map distinct labels to zero-based codes in sorted order, as ``<column>, label_code``."""
    labels = materialize(labeled(df, column).select(column).distinct())
    if is_broadcastable(labels):
        # Small enough to rank in one task. No label is null, so the window has a single partition.
        window = Window.partitionBy(col(column).isNull()).orderBy(column)
        ranked = labels.withColumn("place", row_number().over(window))
    else:
        ranked = add_global_rank(labels, [column], lit(1))
    return ranked.select(column, (col("place") - 1).cast("int").alias("label_code"))


def encode_labels(df: DataFrame, dictionary: DataFrame, salt_column: str) -> DataFrame:
    """Add ``label_code`` from a stored dictionary, using -1 for unknown labels.

    ``salt_column`` is a column, such as the id, used to salt the join for skewed labels.
    """
    (join_key,) = set(dictionary.columns) - {"label_code"}
    joined = lookup_join(df, dictionary, join_key, salt_column).fillna(
        {"label_code": MISSING_CODE}
    )
    return joined.select(*df.columns, "label_code")


def _count_labels(assignments: DataFrame) -> DataFrame:
    return (
        labeled(assignments).groupBy("cluster_no", "label").agg(count("*").alias("n"))
    )


def _get_majority_labels(counts: DataFrame) -> DataFrame:
    """Return the majority label of each cluster. The result has at most one row per center."""
    majority = F.min(struct((-col("n")).alias("rank"), "label"))["label"]
    return counts.groupBy("cluster_no").agg(
        majority.alias("majority"), F.sum("n").alias("total")
    )


def cluster_label_counts(assignments: DataFrame) -> DataFrame:
    """Count labels per cluster, returning ``cluster_no, label, n, share, is_majority``.

    The majority is a cluster's most frequent label; ties go to the label that sorts first.
    """
    counts = _count_labels(assignments)
    return counts.join(broadcast(_get_majority_labels(counts)), "cluster_no").select(
        *counts.columns,
        (col("n") / col("total")).alias("share"),
        (col("label") == col("majority")).alias("is_majority"),
    )


def suggest_labels(assignments: DataFrame) -> DataFrame:
    """Add ``suggested_label``: the cluster's majority label, or null if it has no labels."""
    majorities = _get_majority_labels(_count_labels(assignments))
    suggestions = majorities.select(
        "cluster_no", col("majority").alias("suggested_label")
    )
    return assignments.join(broadcast(suggestions), "cluster_no", "left")
