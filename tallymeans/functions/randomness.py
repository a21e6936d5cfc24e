"""Deterministic pseudo-random values derived from a seed and a row's key.

``rand(seed)`` depends on the partitioning and on the input order of a retried task. A hash of the
seed and the row's key does not, so results are reproducible even after an executor is lost.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from tallymeans.functions import ColumnOrName

DEFAULT_SEED = 42


def row_hash(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash the seed and key columns to a uniformly distributed 64-bit integer."""
    return xxhash64(lit(seed).cast("bigint"), *key_cols)


def random_below(bound: int | Column, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)`` for each key."""
    return pmod(row_hash(seed, *key_cols), lit(bound))
