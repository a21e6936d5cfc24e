"""Top-N and global ranking without shuffling an entire table or group to a single task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from tallymeans.errors import require_at_least
from tallymeans.functions.randomness import DEFAULT_SEED, random_below
from tallymeans.functions.vectors import constant_array
from tallymeans.sources.workspace import materialize

BUCKETS_PER_GROUP = 256


def collect_top_n(
    df: DataFrame, order: Sequence[Column | str], limit: int
) -> list[Row]:
    """Collect the top ``limit`` rows by ``order`` without a full sort."""
    # Without the coalesce, every partition's top rows would be collected and merged on the driver.
    return df.orderBy(*order).limit(limit).coalesce(1).collect()


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every task *before* the shuffle (``WindowGroupLimit``), so a skewed
    group shuffles only ``limit`` rows per task. This only applies up to a configured threshold;
    for larger limits, groups are salted and the limit is first applied per salt bucket.
    """
    require_at_least(1, limit=limit)

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("place", rank).filter(col("place") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = random_below(BUCKETS_PER_GROUP, DEFAULT_SEED, *df.columns)
        df = rank_and_limit(df, *keys, salt).drop("place")
    return rank_and_limit(df, *keys)


def add_global_rank(
    df: DataFrame, order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Rank all rows by a total ``order`` and compute a running sum of the integer ``weight``.

    Adds ``place`` (1-based), ``running`` and ``total``. Rows are range-partitioned, ranked within
    each partition and offset by the totals of the preceding partitions. Output partitions are
    ordered, so files written from them are too.
    """
    # Range bounds are sampled. Materialize so that both reads below see the same partitioning.
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_stats = (
        partitioned.groupBy("_range").agg(F.count("*"), F.sum(weight)).collect()
    )
    num_partitions = 1 + max((row._range for row in partition_stats), default=0)
    partition_totals = np.zeros((2, num_partitions + 1), dtype=np.int64)
    for index, count, total in partition_stats:
        partition_totals[:, index + 1] = count, total
    row_offsets, sum_offsets = partition_totals.cumsum(axis=1)

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_id = col("_range")
    return partitioned.repartitionById(num_partitions, partition_id).select(
        *df.columns,
        (constant_array(row_offsets)[partition_id] + row_number().over(window)).alias(
            "place"
        ),
        (constant_array(sum_offsets)[partition_id] + F.sum(weight).over(window)).alias(
            "running"
        ),
        lit(int(sum_offsets[-1])).cast("bigint").alias("total"),
    )
