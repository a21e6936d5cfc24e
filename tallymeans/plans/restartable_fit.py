"""Checkpoint every round of a long-running fit so it can resume without repeating a round."""

from itertools import islice
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallymeans.errors import ModelError
from tallymeans.kmeans.blocks import PointBlocks
from tallymeans.kmeans.fits import KMeansFit
from tallymeans.kmeans.lloyd import run_rounds
from tallymeans.kmeans.rounds import Round
from tallymeans.kmeans.stopping import STOP_RULES
from tallymeans.sources import filesystem
from tallymeans.sources.journal import Journal


class RestartableFit:
    """A fit that journals its settings and rounds, and can be restored from its folder alone."""

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, folder)
        entries = self._journal.entries()
        if not entries:
            raise ModelError(f"no fit was begun in {folder}")
        settings, *rounds = entries
        stop_rule = STOP_RULES[settings.pop("stop_rule")](settings.pop("tolerance"))
        initial_centers = np.array(settings.pop("start"))
        self.fit = KMeansFit(
            initial_centers,
            stop_rule,
            rounds=list(map(Round.from_json, rounds)),
            **settings,
        )

    @classmethod
    def begin(cls, spark: SparkSession, folder: str, fit: KMeansFit) -> Self:
        """Save the initial centers and settings of an unstarted fit to a new folder."""
        filesystem.require_path_absent(spark, folder)
        settings = {
            "start": fit.start.tolist(),
            "stop_rule": type(fit.stop).__name__,
            "tolerance": fit.stop.tolerance,
            "max_rounds": fit.max_rounds,
            "on_empty": fit.on_empty,
            "start_round": fit.start_round,
        }
        Journal(spark, folder).append(settings)
        return cls(spark, folder)

    def run(self, points: DataFrame, pause_after: int | None = None) -> KMeansFit:
        """Run and checkpoint the remaining rounds, at most ``pause_after`` of them if given."""
        with PointBlocks.pack(points, self.fit.start.shape[1]) as blocks:
            for round_result in islice(run_rounds(blocks, self.fit), pause_after):
                self._journal.append(round_result.to_json())
        return self.fit
