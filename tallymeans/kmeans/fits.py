"""Configuration, round history and summary tables for a k-means fit."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallymeans.errors import require_at_least, require_choice
from tallymeans.kmeans.rounds import EMPTY_CLUSTER_POLICIES, Round, fill_empty_clusters
from tallymeans.kmeans.stopping import StopRule, TotalShift
from tallymeans.numerics.kernels import update_centers, split_totals
from tallymeans.operators.nearest import assign_nearest
from tallymeans.sources.models import as_centers
from tallymeans.sources.tables import create_local_df

DEFAULT_MAX_ROUNDS = 100

SUMMARY_SCHEMA = (
    "cluster_no INT, center ARRAY<DOUBLE>, n BIGINT, n_iter INT, converged BOOLEAN"
)
ROUNDS_SCHEMA = "round_no INT, cluster_no INT, n BIGINT, center ARRAY<DOUBLE>"


class RandomPartition(NamedTuple):
    """The ``seed`` and round 0 result of a random partition initialization."""

    seed: int
    outcome: Round


@dataclass(eq=False)
class KMeansFit:
    """The state of a k-means fit, from initialization to completion.

    ``start`` holds the centers as of round ``start_round``, which is above 0 only for a resumed
    run. The fit ends once ``stop`` is met or round ``max_rounds`` has run.
    """

    start: np.ndarray
    stop: StopRule = TotalShift()
    max_rounds: int = DEFAULT_MAX_ROUNDS
    on_empty: str = "keep"
    start_round: int = 0
    rounds: list[Round] = field(default_factory=list)
    partition: RandomPartition | None = None

    def __post_init__(self) -> None:
        self.start = as_centers(self.start)
        require_at_least(0, max_rounds=self.max_rounds)
        require_choice("on_empty", self.on_empty, EMPTY_CLUSTER_POLICIES)

    @property
    def centers(self) -> np.ndarray:
        """The current cluster centers."""
        return self.rounds[-1].centers if self.rounds else self.start

    @property
    def history(self) -> list[Round]:
        """The completed rounds, preceded by round 0 if initialized from a random ``partition``."""
        return [self.partition.outcome, *self.rounds] if self.partition else self.rounds

    @property
    def n_iter(self) -> int:
        """The number of completed rounds."""
        return len(self.rounds)

    @property
    def converged(self) -> bool:
        """Whether the stopping rule was met; reaching ``max_rounds`` does not count."""
        return bool(self.rounds and self.stop.met(self.rounds[-1]))

    @property
    def finished(self) -> bool:
        """Whether the fit has converged or reached ``max_rounds``."""
        return self.converged or self.start_round + self.n_iter >= self.max_rounds

    def add_round(self, totals: np.ndarray, points: DataFrame) -> None:
        """Record a round from the per-cluster totals computed with the current centers."""
        sums, sizes, costs = split_totals(totals)
        means = update_centers(self.centers, sums, sizes)
        centers = fill_empty_clusters(means, sizes, self.on_empty, points)
        round_no = self.start_round + self.n_iter + 1
        self.rounds.append(Round(round_no, self.centers, centers, sizes, costs))

    def predict(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cluster_no`` and distances using the final centers."""
        return assign_nearest(points, self.centers)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its final ``center``, ``start`` and convergence status.

        ``n`` is the cluster size in the last round, measured before the final center update.
        """
        sizes = self.rounds[-1].sizes if self.rounds else [None] * len(self.start)
        rows = [
            (cluster_no, center, n, self.n_iter, self.converged, start)
            for cluster_no, (center, n, start) in enumerate(
                zip(self.centers, sizes, self.start)
            )
        ]
        return create_local_df(spark, f"{SUMMARY_SCHEMA}, start ARRAY<DOUBLE>", rows)


def build_rounds_table(spark: SparkSession, rounds: Sequence[Round]) -> DataFrame:
    """Return one row per round and cluster with the cluster's size and updated center."""
    rows = [
        (result.number, cluster_no, n, center)
        for result in rounds
        for cluster_no, (n, center) in enumerate(zip(result.sizes, result.centers))
    ]
    return create_local_df(spark, ROUNDS_SCHEMA, rows)
