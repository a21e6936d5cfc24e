"""Persistent word counts, updated by incremental loads.

Each load's counts and progress metadata are committed atomically. An interrupted load has no
effect and can be retried, and loads are idempotent: repeating one adds nothing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tallymeans.operators.joins import lookup_join
from tallymeans.operators.word_counts import words
from tallymeans.sources.count_files import check_count_lines
from tallymeans.sources.growing_tables import IncrementalTable
from tallymeans.sources.quarantine import OK
from tallymeans.sources.snapshots import SnapshotStore


def _merge_run_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_runs").alias("n_runs")
    )


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


class MergedCounts:
    """Word counts aggregated across the saved output of multiple runs."""

    TOTALS = IncrementalTable(
        "totals", "word STRING, n BIGINT, n_runs BIGINT", _merge_run_counts
    )
    RUNS = IncrementalTable("runs", "run_id BIGINT")
    REJECTS = IncrementalTable(
        "quarantine", "run_id BIGINT, style STRING, line STRING, verdict STRING"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._store = SnapshotStore(spark, folder)

    def counts(self) -> DataFrame:
        """Return each ``word``, its total ``n`` and the number of runs it is in, ``n_runs``."""
        return self.TOTALS.read(self._store)

    def runs(self) -> DataFrame:
        """Return the ``run_id`` of every run merged so far."""
        return self.RUNS.read(self._store)

    def quarantine(self) -> DataFrame:
        """Return the invalid lines of the merged runs."""
        return self.REJECTS.read(self._store)

    def merge(self, lines: DataFrame) -> bool:
        """Merge complete runs of ``run_id, style, line`` and return whether any run was new."""
        if self._store.parts:
            merged_runs = self.runs().withColumn("known", lit(True))
            lines = (
                lookup_join(lines, merged_runs, "run_id", "line")
                .filter("known IS NULL")
                .drop("known")
            )
        if lines.isEmpty():
            return False
        validated = check_count_lines(lines)
        is_valid = col("verdict") == OK
        run_counts = (
            validated.filter(is_valid)
            .groupBy("word", "run_id")
            .agg(F.sum("n").alias("n"))
        )
        self._store.commit(
            {
                **self.TOTALS.add(
                    self._store, run_counts.selectExpr("word", "n", "1L AS n_runs")
                ),
                **self.RUNS.add(self._store, lines.select("run_id").distinct()),
                **self.REJECTS.add(
                    self._store, validated.filter(~is_valid).drop("word", "n")
                ),
            }
        )
        return True


class IncrementalCounts:
    """Incremental word counts over an append-only table of ``received_at, line``.

    Arrival times are assumed to increase monotonically, so the latest one loaded serves as a
    watermark. While the table is being written to, set ``until`` to a time up to which all rows
    are known to have arrived.
    """

    TOTALS = IncrementalTable(
        "totals",
        "word STRING, n BIGINT, first_day DATE, last_day DATE",
        _merge_daily_counts,
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._store = SnapshotStore(spark, folder)

    def counts(self) -> DataFrame:
        """Return ``word, n`` and the ``first_day`` and ``last_day`` the word was received."""
        return self.TOTALS.read(self._store)

    @property
    def loaded_until(self) -> datetime | None:
        """The watermark: the latest arrival time loaded, or ``None`` if nothing has been loaded."""
        watermark = self._store.notes.get("loaded_until")
        return datetime.fromisoformat(watermark) if watermark else None

    def load(self, lines: DataFrame, until: datetime | None = None) -> bool:
        """Count the words in rows received since the last load, up to and including ``until``.

        Returns whether any new rows were loaded.
        """
        if self.loaded_until:
            lines = lines.filter(f"received_at > TIMESTAMP_NTZ '{self.loaded_until}'")
        if until:
            lines = lines.filter(f"received_at <= TIMESTAMP_NTZ '{until}'")
        (watermark,) = lines.agg(F.max("received_at")).first()
        if watermark is None:
            return False
        tokens = words(lines.withColumn("day", to_date("received_at")), keep=["day"])
        updates = tokens.selectExpr(
            "word", "1L AS n", "day AS first_day", "day AS last_day"
        )
        self._store.commit(
            self.TOTALS.add(self._store, updates), loaded_until=watermark.isoformat()
        )
        return True
