"""File stream sources, and helpers for replaying a table's history as a file stream."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull
from pyspark.sql.types import StructType

from tallymeans.sources import filesystem
from tallymeans.sources.tables import range_upper_bounds, read_table
from tallymeans.sources.workspace import scratch_folder, scratch_scope
from tallymeans.streaming.jobs import StreamJob


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream files from ``input_dir``. Each file must appear atomically, for example by a rename.

    ``options`` are Spark reader options, such as ``maxBytesPerTrigger``.
    """
    # With the default maxFileAge, Spark would skip a file written a week before it is moved in.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d", **options}
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**options)
        .load(input_dir)
    )


def is_late_arrival(event_time: str) -> Column:
    """Return whether ``received_at`` is more than 24 hours after ``event_time``."""
    return col("received_at") > col(event_time) + expr("INTERVAL 24 HOURS")


def _deliver_in_ranges(df: DataFrame, order_by: str, num_batches: int) -> Iterator[str]:
    """Fill a new input directory by ascending ``order_by`` ranges, yielding its path after each."""
    spark = df.sparkSession
    folder = scratch_folder(df.sparkSession)
    upper_bounds = range_upper_bounds(df, order_by, num_batches)
    column_type = df.schema[order_by].dataType
    exceeds_bounds = (
        (col(order_by) > lit(str(bound)).cast(column_type)).cast("int")
        for bound in upper_bounds
    )
    batched_df = df.withColumn("delivery", zeroifnull(sum(exceeds_bounds, lit(0))))
    batched_df.write.partitionBy("delivery").parquet(f"{folder}/pending")
    for batch_no in range(num_batches):
        if filesystem.exists(
            spark, pending_dir := f"{folder}/pending/delivery={batch_no}"
        ):
            filesystem.rename(spark, pending_dir, f"{folder}/inbox/delivery{batch_no}")
            yield f"{folder}/inbox"


@scratch_scope()
def replay(
    job: StreamJob,
    folder: str,
    name: str,
    order_by: str = "received_at",
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    batches: int = 3,
) -> DataFrame:
    """Stream a table through ``prepare`` into a job and return its result, for backfills or tests.

    The rows are written as files in ``batches`` ascending ranges of ``order_by``, and the job is
    restarted from its checkpoint for each. To stream a directory without copying it, pass
    :func:`read_file_stream` to the job instead.
    """
    df = read_table(job.spark, folder, name, spread=True)
    for input_dir in _deliver_in_ranges(df, order_by, batches):
        job.catch_up(prepare(read_file_stream(job.spark, input_dir, df.schema)))
    return job.result()
