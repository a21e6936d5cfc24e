"""A persistent table of cluster assignments, updated as models change and points arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallymeans.sources.snapshots import SnapshotStore


class AssignmentTable:
    """One ``id, cluster_no`` row per point. An interrupted merge leaves existing rows readable."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = SnapshotStore(spark, folder)

    def assignments(self) -> DataFrame:
        """Return the current assignments."""
        return self._store.read("id BIGINT, cluster_no INT")

    def merge(self, members: DataFrame) -> DataFrame:
        """Upsert members by their unique ``id`` and report the outcome for every row of the table.

        Returns ``id, old_cluster_no, cluster_no, outcome``, where ``outcome`` is ``inserted``,
        ``updated`` or ``kept``. Merging the same members again reports every row as ``kept``.
        """
        existing = self.assignments().withColumnRenamed("cluster_no", "old_cluster_no")
        merged = existing.join(members.select("id", "cluster_no"), "id", "full")
        # Store the old cluster alongside the new one so the report needs only a scan.
        self._store.commit(
            {
                "rows": merged.withColumn(
                    "cluster_no", coalesce("cluster_no", "old_cluster_no")
                )
            }
        )
        outcome = (
            when(col("old_cluster_no").isNull(), "inserted")
            .when(col("old_cluster_no") != col("cluster_no"), "updated")
            .otherwise("kept")
        )
        snapshot = self._store.read("id BIGINT, old_cluster_no INT, cluster_no INT")
        return snapshot.withColumn("outcome", outcome)
