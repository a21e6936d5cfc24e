"""Streaming jobs that apply a fixed k-means model to incoming points."""

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from tallymeans.functions.vectors import (
    constant_array,
    euclidean_distance,
    vector_divide,
    vector_sum,
)
from tallymeans.operators.clusters import summarize_label_totals
from tallymeans.operators.nearest import assign_nearest
from tallymeans.sources.models import as_centers
from tallymeans.sources.point_files import check_points
from tallymeans.sources.quarantine import OK
from tallymeans.streaming.arrivals import is_late_arrival
from tallymeans.streaming.jobs import IncrementalMergeJob, StreamJob


class PointLabeler(StreamJob):
    """Parses ``line_id, line`` rows and assigns each valid point to its nearest cluster.

    Valid points and quarantined lines share one table, partitioned by ``verdict``. A single commit
    covers both, so every line is written to exactly one partition.
    """

    SCHEMA = "line_id BIGINT, cluster_no INT, distance DOUBLE, label STRING, line STRING, verdict STRING"

    def __init__(self, spark: SparkSession, folder: str, centers: ArrayLike):
        super().__init__(spark, folder)
        self.centers = as_centers(centers)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_valid = col("verdict") == OK
        # Invalid lines use a placeholder point in the nearest-center search; its match is dropped.
        features = when(is_valid, col("features")).otherwise(
            constant_array(self.centers[0])
        )
        parsed_df = check_points(stream, self.centers.shape[1]).withColumn(
            "features", features
        )
        assignment_cols = ("cluster_no", "distance", "label")
        output_df = assign_nearest(parsed_df, self.centers).select(
            "line_id",
            *(when(is_valid, col(name)).alias(name) for name in assignment_cols),
            when(~is_valid, col("line")).alias("line"),
            "verdict",
        )
        return {"lines": self.append_to(output_df, "lines").partitionBy("verdict")}

    def quarantine(self) -> DataFrame:
        """Return ``line_id, line, verdict`` for lines that failed validation."""
        lines_df = self.read_appended("lines", self.SCHEMA)
        return lines_df.filter(col("verdict") != OK).select(
            "line_id", "line", "verdict"
        )

    def result(self) -> DataFrame:
        lines_df = self.read_appended("lines", self.SCHEMA)
        return lines_df.filter(col("verdict") == OK).drop("line", "verdict")


class _ClusterSums(IncrementalMergeJob):
    """Maintains running sums of the ``total`` vector and scalar ``SUMS``, grouped by ``KEYS``."""

    SCHEMA: str
    KEYS: tuple[str, ...]
    SUMS: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, centers: ArrayLike):
        super().__init__(spark, folder)
        self.centers = as_centers(centers)
        self.dimensions = self.centers.shape[1]

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        assigned_df = assign_nearest(stream, self.centers).withColumn("n", lit(1))
        increments_df = assigned_df.select(
            *self.KEYS, *self.SUMS, col("features").alias("total")
        )
        return super().writers(increments_df)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        grouped = self.store.read(self.SCHEMA).unionByName(batch).groupBy(*self.KEYS)
        sums_df = grouped.agg(
            *(F.sum(name).alias(name) for name in self.SUMS),
            vector_sum("total", self.dimensions).alias("total"),
        )
        self.store.commit({"sums": sums_df}, batch_id=batch_id)


class RunningClusterMeans(_ClusterSums):
    """Incrementally updates each cluster's size, mean and labels from ``features, label`` rows."""

    SCHEMA = "cluster_no INT, label STRING, n BIGINT, total ARRAY<DOUBLE>"
    KEYS = ("cluster_no", "label")
    SUMS = ("n",)

    def result(self) -> DataFrame:
        """Return ``cluster_no, n, center, labels`` for each non-empty cluster."""
        return summarize_label_totals(
            self.snapshot().read(self.SCHEMA), self.dimensions
        )


class DriftMonitor(_ClusterSums):
    """Tracks daily drift from the model over ``features, measured_at, received_at`` rows.

    Points are aggregated by event date (``measured_at``), so late arrivals update earlier days.
    """

    SCHEMA = (
        "event_day DATE, cluster_no INT, n BIGINT, n_late BIGINT, distance DOUBLE, "
        "total ARRAY<DOUBLE>"
    )
    KEYS = ("event_day", "cluster_no")
    SUMS = ("n", "n_late", "distance")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = stream.filter("measured_at IS NOT NULL").select(
            "features",
            to_date("measured_at").alias("event_day"),
            is_late_arrival("measured_at").cast("int").alias("n_late"),
        )
        return super().writers(events_df)

    def result(self) -> DataFrame:
        """Return ``n, n_late, mean_distance`` and the centroid ``shift`` per day and cluster."""
        center = constant_array(self.centers)[col("cluster_no")]
        sums_df = self.snapshot().read(self.SCHEMA)
        return sums_df.select(
            *self.KEYS,
            "n",
            "n_late",
            (col("distance") / col("n")).alias("mean_distance"),
            euclidean_distance(vector_divide("total", "n"), center).alias("shift"),
        )
