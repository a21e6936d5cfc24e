"""The result of one round of Lloyd's algorithm, and policies for handling empty clusters."""

from dataclasses import dataclass, fields
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallymeans.errors import EmptyClusterError, require_choice
from tallymeans.operators.ranking import collect_top_n

EMPTY_CLUSTER_POLICIES = ("keep", "origin", "reseed", "error")


@dataclass(frozen=True, eq=False)
class Round:
    """The result of assigning points to ``previous`` and updating those centers to ``centers``.

    ``sizes`` and ``costs`` hold each cluster's point count and sum of squared distances to its
    previous center. All arrays may have a leading batch axis for fits that run together.
    """

    number: int
    previous: np.ndarray
    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray

    @property
    def squared_moves(self) -> np.ndarray:
        """The squared shift of each center."""
        return ((self.centers - self.previous) ** 2).sum(axis=-1)

    @property
    def gain(self) -> np.ndarray:
        """The reduction in inertia from updating the centers to the cluster means."""
        return (self.sizes * self.squared_moves).sum(axis=-1)

    @property
    def inertias(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its updated center.

        Computed by subtraction, so it is numerically accurate only when center shifts are small.
        """
        return np.maximum(self.costs - self.sizes * self.squared_moves, 0.0) * (
            self.sizes > 1
        )

    def to_json(self) -> dict:
        """Serialize this round losslessly to a JSON-compatible dict."""
        return {
            f.name: np.asarray(getattr(self, f.name)).tolist() for f in fields(self)
        }

    @classmethod
    def from_json(cls, data: dict) -> Self:
        """Deserialize a round from the output of :meth:`to_json`."""
        return cls(**{k: v if k == "number" else np.array(v) for k, v in data.items()})


def fill_empty_clusters(
    centers: np.ndarray, sizes: np.ndarray, policy: str, points: DataFrame
) -> np.ndarray:
    """Return the centers after applying ``policy`` to empty clusters.

    * ``keep`` leaves their centers unchanged.
    * ``origin`` resets their centers to the zero vector.
    * ``reseed`` moves the j-th empty cluster to the point with the j-th highest id, if there is one.
    * ``error`` raises :class:`EmptyClusterError`.
    """
    require_choice("the empty-cluster policy", policy, EMPTY_CLUSTER_POLICIES)
    empty_clusters = np.flatnonzero(sizes == 0)
    if policy == "keep" or not empty_clusters.size:
        return centers
    if policy == "error":
        raise EmptyClusterError(f"clusters without members: {empty_clusters.tolist()}")
    new_centers = centers.copy()
    if policy == "origin":
        new_centers[empty_clusters] = 0.0
    else:
        replacements = collect_top_n(
            points.select("id", "features"), [desc("id")], len(empty_clusters)
        )
        for cluster_no, point in zip(empty_clusters, replacements):
            new_centers[cluster_no] = point.features
    return new_centers
