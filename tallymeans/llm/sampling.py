"""Bounded sampling and holdout splits for fitting small models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from tallymeans.functions.randomness import random_below

RANDOM_KEY_RANGE = 1 << 52


def downsample(df: DataFrame, id_col: str, target_rows: int, seed: int) -> DataFrame:
    """Sample about ``target_rows`` rows by ``seed`` and ``id_col``, or all if there are fewer."""
    return df.filter(
        random_below(RANDOM_KEY_RANGE, seed, id_col) / RANDOM_KEY_RANGE * df.count()
        < target_rows
    )


def bounded_sample(df: DataFrame, id_col: str, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` rows in a random order determined only by ``seed`` and ``id_col``."""
    # Downsample first so that the final task's input does not grow with the number of tasks.
    sampled_df = downsample(df, id_col, 2 * limit + 100, seed)
    return sampled_df.orderBy(
        random_below(RANDOM_KEY_RANGE, seed, id_col), id_col
    ).limit(limit)


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` is 1 modulo ``num_folds``.

    A null ``doc_id`` yields false.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
