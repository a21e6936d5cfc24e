"""Helpers that load the queries' input tables as points, models and text."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tallymeans.functions.vectors import vector_to_columns
from tallymeans.operators.nearest import assign_nearest
from tallymeans.operators.points import select_features, select_vectors
from tallymeans.sources.count_files import parse_count_lines
from tallymeans.sources.models import collect_named_models
from tallymeans.sources.tables import read_table

MEASURES = ("x1", "x2", "x3", "x4")
DIMENSIONS = len(MEASURES)
WIDE_DIMENSIONS = 32
EMBEDDING_DIMENSIONS = 64

# Number of common specimen classes, and therefore of clusters in the saved runs.
NUM_CLASSES = 3
MODELS_BY_SIZE = tuple(f"k{k}" for k in range(2, 9))


def specimens(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load specimens as points, keeping only rows where all four features are finite."""
    return select_features(
        read_table(spark, data_dir, "specimens"), MEASURES, "specimen_id", *extra_cols
    )


def wide_points(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Load high-dimensional vectors as labeled points, dropping incomplete vectors."""
    df = read_table(spark, data_dir, "wide_points", spread=spread)
    return select_vectors(df, "features", WIDE_DIMENSIONS, "point_id", "label")


def models(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    dimensions: int = DIMENSIONS,
) -> dict[str, np.ndarray]:
    """Load the supplied centers for the given models, keyed by model name."""
    return collect_named_models(
        read_table(spark, data_dir, "start_centers"), names, dimensions
    )


def model(
    spark: SparkSession, data_dir: str, name: str, dimensions: int = DIMENSIONS
) -> np.ndarray:
    """Load the supplied centers for a single model."""
    return models(spark, data_dir, [name], dimensions)[name]


def specimen_members(
    spark: SparkSession, data_dir: str, model_name: str, *extra_cols: str
) -> DataFrame:
    """Assign each specimen to the nearest center of a supplied model."""
    return assign_nearest(
        specimens(spark, data_dir, *extra_cols), model(spark, data_dir, model_name)
    )


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the word count input. Top-level files get an empty string as their ``folder``."""
    return read_table(spark, data_dir, "text_lines", spread=True).fillna({"folder": ""})


def saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid word count lines from previous runs into ``run_id, word, n``."""
    return parse_count_lines(read_table(spark, data_dir, "count_lines")).drop("line_id")


def center_columns(vector_col: str = "center", prefix: str = "c") -> list[Column]:
    """Expand a four-dimensional vector into columns, named ``c1`` to ``c4`` by default."""
    return vector_to_columns(vector_col, prefix, DIMENSIONS)


def measure_columns() -> list[Column]:
    """Expand ``features`` into the columns ``x1`` to ``x4``."""
    return vector_to_columns("features", "x", DIMENSIONS)


def coordinate_rows() -> Column:
    """Explode ``center`` into one ``dim, coordinate`` row per element."""
    return posexplode("center").alias("dim", "coordinate")


def id_as(name: str) -> Column:
    """Alias a point's ``id`` to its column name in the source table."""
    return col("id").alias(name)
