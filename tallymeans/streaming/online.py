"""Online k-means models trained in a single pass over a stream of ``id, features``.

Spark reduces each batch to ``k x d`` sums. Each model update is stored as one journal entry along
with its batch id, which makes batch replays idempotent.
"""

from abc import abstractmethod
from datetime import date, timedelta

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_from_unix_date,
    element_at,
    max_by,
    posexplode,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from tallymeans.errors import BadInputError
from tallymeans.kmeans.blocks import PointBlocks
from tallymeans.kmeans.scans import scan_totals
from tallymeans.numerics.kernels import (
    cell_totals,
    update_centers,
    find_nearest_centers,
    split_totals,
)
from tallymeans.sources.journal import Journal
from tallymeans.sources.models import as_centers
from tallymeans.streaming.jobs import StreamJob, is_new_batch

EPOCH = date(1970, 1, 1)
MATRIX_TYPE = "ARRAY<ARRAY<DOUBLE>>"


class _OnlineModel(StreamJob):
    def __init__(self, spark: SparkSession, folder: str, start: ArrayLike):
        super().__init__(spark, folder)
        self.first_centers = as_centers(start)
        self.journal = Journal(spark, f"{folder}/models")
        self._latest = self.journal.last()

    def _record(self, batch_id: int, **entry) -> None:
        entry["batch_id"] = batch_id
        self.journal.append(entry)
        self._latest = entry

    @abstractmethod
    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the model from a batch, skipping updates already recorded in the journal."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"models": stream.writeStream.foreachBatch(self.learn)}

    def centers(self) -> np.ndarray:
        """Return the latest centers committed by any process, or the initial centers if none."""
        latest = Journal(self.spark, f"{self.folder}/models").last()
        return np.array(latest["centers"]) if latest else self.first_centers


class DailyKMeans(_OnlineModel):
    """Updates each center once per ``received_at`` day to the cumulative mean of its points.

    A day's points are assigned using the centers from the start of that day, even if the day
    spans several batches. Days must arrive in order.
    """

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        is_replay = not is_new_batch(batch_id, self._latest)
        dated_df = batch_df.withColumn("day", unix_date(to_date("received_at")))
        dimensions = self.first_centers.shape[1]
        with PointBlocks.pack(
            dated_df.sortWithinPartitions("day"), dimensions, "day"
        ) as blocks:
            for day in blocks.groups():
                if not is_replay or day > self._latest["day"]:
                    self._record(
                        batch_id, **self._add(blocks.of_group(day), day, self._latest)
                    )

    def _means(self, totals: np.ndarray) -> np.ndarray:
        return update_centers(self.first_centers, *split_totals(totals)[:2])

    def _add(self, blocks: PointBlocks, day: int, latest: dict | None) -> dict:
        """Build a journal entry with start-of-day totals and the updated totals and centers."""
        k, dimensions = self.first_centers.shape
        if latest is None:
            prior_totals = running_totals = np.zeros((k, dimensions + 2))
        elif day < latest["day"]:
            raise BadInputError(
                f"points of {EPOCH + timedelta(day)} arrived after a later day's"
            )
        else:
            running_totals = np.array(latest["so_far"])
            prior_totals = (
                np.array(latest["before"]) if day == latest["day"] else running_totals
            )
        running_totals = (
            running_totals + scan_totals(blocks, {day: self._means(prior_totals)})[day]
        )
        arrays = {
            "before": prior_totals,
            "so_far": running_totals,
            "centers": self._means(running_totals),
        }
        return {
            "day": day,
            **{name: values.tolist() for name, values in arrays.items()},
        }

    def result(self) -> DataFrame:
        """Return count ``n``, cumulative ``total_n`` and updated ``center`` per day and cluster."""
        entries = self.journal.table(
            f"batch_id BIGINT, day INT, before {MATRIX_TYPE}, so_far {MATRIX_TYPE}, centers {MATRIX_TYPE}"
        )
        latest_state = max_by(arrays_zip("before", "so_far", "centers"), "batch_id")
        daily_df = entries.groupBy("day").agg(latest_state.alias("clusters"))
        clusters = daily_df.select(
            "day", posexplode("clusters").alias("cluster_no", "own")
        )
        prior_count = element_at("own.before", -2).cast("bigint")
        running_count = element_at("own.so_far", -2).cast("bigint")
        return clusters.orderBy("day", "cluster_no").select(
            date_from_unix_date("day").alias("arrival_day"),
            "cluster_no",
            (running_count - prior_count).alias("n"),
            running_count.alias("total_n"),
            col("own.centers").alias("center"),
        )


def _totals_with_squares(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return per-cluster totals of offsets from the center, followed by the squared offsets."""
    assignments, costs = find_nearest_centers(coords, centers)
    offsets = coords - centers.T[:, assignments]
    return cell_totals(
        np.vstack([offsets, offsets**2]), assignments, costs, len(centers)
    )


def reinitialize_dying_clusters(
    centers: np.ndarray,
    weights: np.ndarray,
    variances: np.ndarray,
    is_dying: np.ndarray,
) -> np.ndarray:
    """Reinitialize dying clusters in place by splitting large, high-variance clusters.

    Each source cluster is split along its highest-variance axis, with the new centers at the means
    of the two halves of a normal distribution. Returns a mask of the reinitialized clusters.
    """
    reinitialized = np.zeros(len(centers), dtype=bool)
    scatter = np.where(is_dying, 0.0, weights * variances.max(axis=1))
    split_candidates = np.argsort(-scatter, kind="stable")[: np.count_nonzero(scatter)]
    for target, source in zip(np.flatnonzero(is_dying), split_candidates):
        axis = variances[source].argmax()
        offset = np.sqrt(2 / np.pi * variances[source, axis])
        centers[target] = centers[source]
        centers[[target, source], axis] += offset, -offset
        weights[[target, source]] = (weights[target] + weights[source]) / 2
        reinitialized[target] = True
    return reinitialized


class DecayingKMeans(_OnlineModel):
    """Updates the centers on every batch, using exponential decay to track drift.

    A center is the weighted mean of its points. Weights are multiplied by ``decay`` on each later
    batch: 1 keeps the full history, and 0 keeps only the latest batch. A cluster that falls below
    ``dying_share`` times the mean weight is reinitialized by splitting another cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: ArrayLike,
        decay: float = 0.5,
        dying_share: float = 0.01,
    ):
        if not (0 <= decay <= 1 and 0 <= dying_share < 1):
            raise ValueError("decay and dying_share must lie between 0 and 1")
        super().__init__(spark, folder, start)
        self.decay = decay
        self.dying_share = dying_share

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = self._latest
        if not is_new_batch(batch_id, latest):
            return
        old_centers = np.array(latest["centers"]) if latest else self.first_centers
        k, dimensions = old_centers.shape
        sums, sizes, costs = split_totals(
            PointBlocks.pack(batch_df, dimensions).total(
                lambda coords: _totals_with_squares(coords, old_centers),
                (k, 2 * dimensions + 2),
            )
        )
        if not sizes.any():
            return
        mean_offsets, mean_squares = np.hsplit(sums / sizes.clip(1)[:, None], 2)
        weights = self.decay * np.array(latest["weights"] if latest else 0.0) + sizes
        centers = old_centers + mean_offsets * (sizes / np.maximum(weights, 1))[:, None]
        is_dying = weights < self.dying_share * weights.mean()
        reinitialized = reinitialize_dying_clusters(
            centers, weights, (mean_squares - mean_offsets**2).clip(0), is_dying
        )
        arrays = {
            "sizes": sizes,
            "costs": costs,
            "weights": weights,
            "centers": centers,
            "shifts": np.linalg.norm(centers - old_centers, axis=1),
            "revived": reinitialized,
        }
        self._record(
            batch_id, **{name: values.tolist() for name, values in arrays.items()}
        )

    def result(self) -> DataFrame:
        """Return the model state after each non-empty batch.

        ``n`` and ``inertia`` are computed against the centers from before the update, so they
        measure how well the model fits unseen data.
        """
        entries = self.journal.table(
            "batch_id INT, sizes ARRAY<BIGINT>, costs ARRAY<DOUBLE>, weights ARRAY<DOUBLE>, "
            f"centers {MATRIX_TYPE}, shifts ARRAY<DOUBLE>, revived ARRAY<BOOLEAN>"
        )
        clusters = entries.select(
            "batch_id", posexplode(arrays_zip(*entries.columns[1:]))
        )
        column_names = (
            "batch_no",
            "cluster_no",
            "n",
            "inertia",
            "weight",
            "center",
            "shift",
            "revived",
        )
        return (
            clusters.select("batch_id", "pos", "col.*")
            .orderBy("batch_id", "pos")
            .toDF(*column_names)
        )
