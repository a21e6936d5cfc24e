"""Input table schemas and helpers for reading and writing Parquet tables."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymeans.errors import require_at_least
from tallymeans.sources import filesystem

# Timestamps are UTC stored as TIMESTAMP_NTZ, so derived dates ignore the session time zone.
SCHEMAS = {
    "text_lines": (
        "file_id BIGINT, line_no BIGINT, folder STRING, written_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, line STRING"
    ),
    "count_lines": "line_id BIGINT, run_id BIGINT, style STRING, line STRING",
    "point_lines": "line_id BIGINT, file_name STRING, line STRING",
    "assignment_lines": "line_id BIGINT, round_no BIGINT, line STRING",
    "centroid_lines": "run_name STRING, round_no BIGINT, line_no BIGINT, line STRING",
    "specimens": (
        "specimen_id BIGINT, site_id BIGINT, x1 DOUBLE, x2 DOUBLE, x3 DOUBLE, x4 DOUBLE, "
        "label STRING, measured_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "wide_points": "point_id BIGINT, features ARRAY<DOUBLE>, label STRING",
    "start_centers": "model_name STRING, cluster_no BIGINT, center ARRAY<DOUBLE>",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "documents": "doc_id BIGINT, text STRING",
}

# A table that fits in one input split may be read by a single task. For compressed text, even a
# small fraction of a split is enough work to justify a separate task.
MAX_REPARTITION_BYTES = 128 << 20
MIN_BYTES_PER_TASK = 256 << 10


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    num_files = len(df.inputFiles())
    num_cores = spark.sparkContext.defaultParallelism
    if (
        2 * num_files >= num_cores
        or (size := filesystem.size_in_bytes(spark, path)) > MAX_REPARTITION_BYTES
    ):
        return df
    num_partitions = min(num_cores, size // MIN_BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > 2 * num_files else df


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``.

    Set ``spread`` when per-row processing is expensive. It repartitions small tables with so few
    files that most cores would be idle. Other tables are not shuffled.
    """
    path = table_path(folder, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def range_upper_bounds(df: DataFrame, column: str, ranges: int) -> list:
    """Return inclusive upper bounds of equal-width ranges over an integer or timestamp column."""
    require_at_least(1, ranges=ranges)
    low, high = df.agg(F.min(column), F.max(column)).first()
    return (
        []
        if low is None
        else [low + (high - low) * (i + 1) // ranges for i in range(ranges)]
    )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame without running a Spark job. Rows may contain NumPy values."""
    struct = StructType.fromDDL(schema)
    records = [
        {
            name: (
                value.tolist() if isinstance(value, np.ndarray | np.generic) else value
            )
            for name, value in zip(struct.names, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
