"""Stopping rules for k-means. All tolerances are inclusive."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallymeans.kmeans.rounds import Round
from tallymeans.operators.clusters import (
    MAX_SHIFT_PER_COORDINATE,
    TOTAL_SHIFT_TOLERANCE,
)


@dataclass(frozen=True)
class MaxShift:
    """Stop when the largest center shift is at most ``tolerance``."""

    tolerance: float

    @classmethod
    def for_model(cls, k: int, dimensions: int) -> Self:
        """Create a rule with the default size-scaled tolerance, ``0.01 * sqrt(k * dimensions)``."""
        return cls(MAX_SHIFT_PER_COORDINATE * math.sqrt(k * dimensions))

    def met(self, result: Round) -> np.ndarray:
        return np.sqrt(result.squared_moves.max(axis=-1)) <= self.tolerance


@dataclass(frozen=True)
class TotalShift:
    """Stop when the sum of squared center shifts is at most ``tolerance``."""

    tolerance: float = TOTAL_SHIFT_TOLERANCE

    def met(self, result: Round) -> np.ndarray:
        return result.squared_moves.sum(axis=-1) <= self.tolerance


@dataclass(frozen=True)
class SmallGain:
    """Stop when a center update reduces inertia by at most the given fraction (scale-invariant)."""

    tolerance: float = 5e-4

    def met(self, result: Round) -> np.ndarray:
        return result.gain <= self.tolerance * result.costs.sum(axis=-1)


StopRule = MaxShift | TotalShift | SmallGain
STOP_RULES = {rule.__name__: rule for rule in (MaxShift, TotalShift, SmallGain)}
