"""Base classes that manage checkpoints, output tables and query lifecycle for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymeans.errors import TallymeansError
from tallymeans.sources import filesystem
from tallymeans.sources.snapshots import SnapshotStore
from tallymeans.sources.tables import create_local_df


def is_new_batch(batch_id: int, last_commit: dict | None) -> bool:
    """Return whether ``batch_id`` is newer than the batch recorded in ``last_commit``.

    Spark replays only the most recent batch. An older id means that the checkpoint was lost or
    replaced. This raises an error, since skipping such batches would silently drop new rows.
    """
    last_batch_id = (last_commit or {}).get("batch_id", -1)
    if batch_id < last_batch_id:
        raise TallymeansError(
            f"the checkpoint is at batch {batch_id}, but the results at {last_batch_id}"
        )
    return batch_id > last_batch_id


class StreamJob(ABC):
    """Base class for streaming jobs. All state is persisted in ``folder``, not in this object."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by output name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all batches committed so far."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start from the last checkpoint, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and then stop, as a scheduled job would."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def append_to(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Return a Parquet append writer. The sink's metadata log hides uncommitted files."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{table}")

    def read_appended(self, table: str, schema: str) -> DataFrame:
        """Read a table written by :meth:`append_to`. The result is empty before the first batch."""
        if not filesystem.exists(self.spark, f"{self.folder}/{table}"):
            return create_local_df(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")


class IncrementalMergeJob(StreamJob):
    """A job that merges each micro-batch's aggregates into a stored table.

    The table is the job's only state, so there is no watermark and late data is never dropped. The
    batch id is committed with the table, so a batch replayed after a restart is skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = SnapshotStore(spark, f"{folder}/table")

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch into ``store`` in a single commit, recording ``batch_id`` as metadata."""

    def snapshot(self) -> SnapshotStore:
        """Return the latest snapshot, for reading while this or another process is writing."""
        return SnapshotStore(self.spark, f"{self.folder}/table")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.store.refresh()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_new_batch(batch_id, self.store.notes):
                self.merge(batch_df, batch_id)

        return {"table": stream.writeStream.foreachBatch(process_batch)}
