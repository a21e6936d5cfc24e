"""Joining a large table to a lookup table whose size is not known in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallymeans.functions.randomness import DEFAULT_SEED, random_below

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 2_000_000
MAX_SALTED_KEYS = 1_000_000


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """A generous estimate of a row's size in a broadcast table."""
    size = lit(32 + 16 * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot size the nested column {field.name}")
    return size


def is_broadcastable(rows: DataFrame) -> bool:
    """Measure whether rows may be broadcast. It runs a job, so they should be stored or cached."""
    return (
        rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """A left join by shuffle in which a frequent key is split over many tasks by ``spread_by``.

    A key gets one salt for every ``ROWS_PER_SALT`` facts, and only its own lookup row is repeated.
    The list of salted keys holds hashes, so its size is bounded. Leaving a key off that list
    affects the balance of the tasks but not the result.
    """
    salts = ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    sizes = facts.groupBy(xxhash64(key).alias("_hash")).agg(salts)
    frequent = (
        sizes.filter("_salts > 1")
        .orderBy(desc("_salts"), "_hash")
        .limit(MAX_SALTED_KEYS)
    )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        hashed = rows.withColumn("_hash", xxhash64(key))
        sized = hashed.join(broadcast(frequent), "_hash", "left")
        return (
            sized.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_hash", "_salts")
        )

    left = with_salt(facts, random_below(col("_salts"), DEFAULT_SEED, spread_by))
    right = with_salt(lookup, explode(sequence(lit(0), col("_salts") - 1)))
    # Null keys match nothing, but would all meet in one task if they were not salted as well.
    return left.join(right.hint("merge"), [key, "_salt"], "left").drop("_salt")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a stored ``lookup`` table: by broadcast if it measures small, else salted."""
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), key, "left")
    return salted_join(facts, lookup, key, spread_by)
