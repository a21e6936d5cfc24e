"""Read and write directories of UTF-8 text files as DataFrames with a ``line`` column."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from tallymeans.sources import filesystem
from tallymeans.sources.tables import create_local_df

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
ROWS_PER_PARTITION_ID = 1 << 33


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a text file, directory or glob. Large files are split across tasks."""
    return spark.read.schema("line STRING").text(path)


def _preserve_bom(is_first_line: Column) -> Column:
    """Duplicate a leading byte order mark (BOM) on a file's first line, since readers strip one."""
    line = col("line")
    needs_bom = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return (
        when(needs_bom, concat(lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the ``line`` column to a new directory, preserving BOMs. Nulls become blank lines."""
    if not partition_by:
        is_first_line = monotonically_increasing_id() % ROWS_PER_PARTITION_ID == 0
        lines.select(_preserve_bom(is_first_line)).write.text(path)
        return
    # Identifying the first line of each file requires a shuffle. Only the rare lines with a BOM
    # are shuffled, so they end up in separate files.
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    bom_df = lines.filter(has_bom).withColumn(
        "task", spark_partition_id() % num_partitions
    )
    row_number = F.row_number().over(
        Window.partitionBy("task", *partition_by).orderBy("line")
    )
    repartitioned_df = bom_df.repartitionById(num_partitions, "task")
    ranked_df = repartitioned_df.select(
        *partition_by, "line", row_number.alias("place")
    )
    no_bom_df = lines.filter(~has_bom.eqNullSafe(True)).select(
        *partition_by, "line", lit(0)
    )
    output_df = ranked_df.union(no_bom_df).sortWithinPartitions(*partition_by, "place")
    output_df = output_df.select(*partition_by, _preserve_bom(col("place") == 1))
    output_df.write.partitionBy(*partition_by).text(path)


def write_whole_files(
    lines: DataFrame, folder: str, name_fn: Callable[[str], str] = str
) -> None:
    """Write ``file, line_no, line`` as new files in ``folder``, each named ``name_fn(file)``.

    Intended for small files such as models. Each is written by one task and published atomically.
    """
    spark = lines.sparkSession
    sorted_df = (
        lines.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
    )
    with filesystem.staging_folder(spark, folder) as staging_dir:
        sorted_df.write.partitionBy("file").text(f"{staging_dir}/files")
        for partition in filesystem.list_names(spark, f"{staging_dir}/files"):
            (part_file,) = filesystem.list_names(
                spark, f"{staging_dir}/files/{partition}"
            )
            name = name_fn(unquote(partition.removeprefix("file=")))
            filesystem.rename(
                spark,
                f"{staging_dir}/files/{partition}/{part_file}",
                f"{folder or '.'}/{name}",
            )


def with_file_offsets(lines: DataFrame) -> DataFrame:
    """Add each line's source path as ``file`` and its input split's byte offset as ``split``."""
    metadata_fields = {
        "file": "_metadata.file_path",
        "split": "_metadata.file_block_start",
    }
    return lines.withColumns(
        {name: col(field) for name, field in metadata_fields.items()}
    )


def assign_ids_in_file_order(df: DataFrame) -> DataFrame:
    """Replace ``file``, ``split`` and ``row`` with a sequential ``id`` across files in name order.

    The input must be materialized, with consecutive ``row`` values within each split. Only split
    statistics are collected, so the rows are not shuffled. The ids do not depend on how the scan
    was partitioned.
    """
    split_stats = df.groupBy("file", "split").agg(
        count("*").alias("n"), F.min("row").alias("first")
    )
    join_key = xxhash64("file", "split").alias("split_key")
    splits = sorted(split_stats.select("*", join_key).collect())
    start_ids = accumulate((split.n for split in splits), initial=0)
    offsets = [
        (split.split_key, start - split.first)
        for split, start in zip(splits, start_ids)
    ]
    offsets = create_local_df(
        df.sparkSession, "split_key BIGINT, shift BIGINT", offsets
    )
    joined_df = df.select("*", join_key).join(broadcast(offsets), "split_key")
    id_col = (col("row") + col("shift")).alias("id")
    return joined_df.select(id_col, *df.drop("file", "split", "row").columns)
