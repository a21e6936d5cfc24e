"""Exact medians of a few very large groups.

Spark's ``median`` collects all distinct values of a group in one task. This module instead builds
an equal-width histogram on each pass, then narrows the range to the bucket containing the median.
Three passes are enough for a trillion uniformly distributed values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, floor

from tallymeans.sources.tables import create_local_df

BUCKETS = 1 << 16

RANGE_SCHEMA = (
    "group_no INT, low DOUBLE, high DOUBLE, first_rank BIGINT, last_rank BIGINT"
)


def _find_median_buckets(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the one or two buckets of each range that contain its median ranks."""
    in_range = values.join(broadcast(ranges), "group_no").filter(
        "value BETWEEN low AND high"
    )
    # Halve the operands when the range width would overflow a double.
    position = expr(
        "if(high - low < double('inf'), (value - low) / (high - low),"
        " (value / 2 - low / 2) / (high / 2 - low / 2))"
    )
    bucket = floor(position * BUCKETS).alias("bucket")
    histogram = in_range.groupBy("group_no", "first_rank", "last_rank", bucket).agg(
        count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("group_no").orderBy("bucket"))
    with_offsets = histogram.withColumn("before", cumulative_count - col("n"))
    return with_offsets.filter("before < last_rank AND before + n >= first_rank")


def exact_medians(
    values: DataFrame, group_stats: dict[int, tuple[int, float, float]]
) -> dict[int, float]:
    """Compute the median of ``value`` for each ``group_no``. Values must be finite.

    ``group_stats`` maps each group to its count, minimum and maximum. For an even count, the
    median is the mean of the two middle values.
    """
    medians = {
        group: low for group, (_, low, high) in group_stats.items() if low == high
    }
    ranges = [
        (group, low, high, (n + 1) // 2, n // 2 + 1)
        for group, (n, low, high) in group_stats.items()
        if low < high
    ]
    while ranges:
        buckets_by_group: dict[int, list] = {}
        ranges_df = create_local_df(values.sparkSession, RANGE_SCHEMA, ranges)
        for bucket in _find_median_buckets(values, ranges_df).collect():
            buckets_by_group.setdefault(bucket.group_no, []).append(bucket)
        ranges = []
        for group, buckets in buckets_by_group.items():
            lower = min(b.high for b in buckets)
            upper = max(b.low for b in buckets)
            if lower <= upper:
                # The median is in a single-valued bucket or falls between two buckets.
                medians[group] = lower if lower == upper else lower / 2 + upper / 2
            else:
                (b,) = buckets
                ranks = b.first_rank - b.before, b.last_rank - b.before
                ranges.append((group, b.low, b.high, *ranks))
    return medians
