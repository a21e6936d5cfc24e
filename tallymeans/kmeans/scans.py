"""Incremental cluster totals that avoid a full scan in every round.

Near convergence, centers move slowly and only points near a boundary can change cluster. A point's
margin is the distance to its second-nearest center minus the distance to its nearest. If the
margin exceeds a threshold (``reach``), the point is *stable*: by the triangle inequality it keeps
its cluster until the combined drift of two centers reaches that threshold. Its contribution to the
totals is then constant. Boundary points are therefore cached separately, and rounds scan only
those until the centers have drifted too far. The totals remain exact.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallymeans.kmeans.blocks import Block, PointBlocks
from tallymeans.numerics.kernels import (
    cell_totals,
    cluster_totals,
    compute_margins,
    split_totals,
)
from tallymeans.sources.models import fits_in_one_pass, batch_models
from tallymeans.sources.workspace import scratch_scope

Models = Mapping[int, np.ndarray]

# Below this many coordinates, job startup costs more than the scan, so pruning saves nothing.
MIN_NUMBERS_TO_NARROW = 4_000_000
# Maximum fraction of the points to cache as boundary points, across all models.
MAX_UNSETTLED_SHARE = 0.35
# Number of rounds a margin threshold should stay valid at the current center drift rate.
FEWEST_ROUNDS_SERVED, MOST_ROUNDS_SERVED = 3, 16
# To choose a threshold, sample every 32nd point and bucket the margins by multiples of the model's
# spread. The choice affects only performance.
MARGIN_STRIDE = 32
MARGIN_STEPS = 2.0 ** np.arange(-20, 4, 0.5)


def _get_model_keys(block: Block, models: Mapping) -> Iterable[int]:
    """Return all model keys for an ungrouped block, or the key matching its group, if any."""
    if block.group is None:
        return models
    return [block.group] if block.group in models else []


def _aggregate_per_model(
    blocks: PointBlocks, aggregate_fn, model_args: Mapping, shapes: Mapping
) -> dict:
    def aggregate_block(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for key in _get_model_keys(block, model_args):
            yield key, aggregate_fn(block.coords, model_args[key])

    return blocks.totals(aggregate_block, shapes)


def _totals_shape(centers: np.ndarray) -> tuple[int, int]:
    return len(centers), centers.shape[1] + 2


@scratch_scope()
def _compute_sliced_totals(
    blocks: PointBlocks, key: int, centers: np.ndarray
) -> np.ndarray:
    k, dimensions = centers.shape
    model_blocks, search = (
        blocks.of_group(key) if blocks.grouped else blocks
    ).prepare_search(centers)
    return model_blocks.total(
        lambda coords: cell_totals(coords[:dimensions], *search(coords), k),
        _totals_shape(centers),
    )


def scan_totals(blocks: PointBlocks, models: Models) -> dict[int, np.ndarray]:
    """Compute each model's cluster totals, batching as many models as possible into each pass."""
    totals = {}
    for batch in batch_models(models):
        if fits_in_one_pass(batch.values()):
            shapes = {key: _totals_shape(centers) for key, centers in batch.items()}
            totals |= _aggregate_per_model(blocks, cluster_totals, batch, shapes)
        else:
            totals |= {
                key: _compute_sliced_totals(blocks, key, model)
                for key, model in batch.items()
            }
    return totals


def _get_margin_thresholds(centers: np.ndarray) -> np.ndarray:
    return MARGIN_STEPS * np.sqrt(centers.var(axis=0).sum())


def _compute_totals_and_margins(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    sorted_margins = np.sort(
        compute_margins(np.ascontiguousarray(coords[:, ::MARGIN_STRIDE]), centers)
    )
    cumulative_counts = np.searchsorted(
        sorted_margins, _get_margin_thresholds(centers), side="right"
    )
    return np.concatenate(
        [
            cluster_totals(coords, centers).ravel(),
            cumulative_counts,
            [len(sorted_margins)],
        ]
    )


def _compute_totals_per_model(
    coords: np.ndarray, models: list[np.ndarray]
) -> np.ndarray:
    return np.stack([cluster_totals(coords, centers) for centers in models])


def _compute_drift_bound(anchor: np.ndarray, centers: np.ndarray) -> float:
    """Return the sum of the two largest center shifts, an upper bound on any margin's decrease."""
    return np.sort(np.linalg.norm(centers - anchor, axis=1))[-2:].sum()


@dataclass
class _StablePointTotals:
    """Totals of one model's stable points, with costs measured against the ``anchor`` centers."""

    anchor: np.ndarray
    reach: float
    totals: np.ndarray

    def totals_at(self, centers: np.ndarray) -> np.ndarray:
        sums, sizes, costs = split_totals(self.totals)
        shifts = centers - self.anchor
        offsets = sums - sizes[:, None] * self.anchor
        costs = costs + (shifts * (sizes[:, None] * shifts - 2 * offsets)).sum(axis=1)
        return np.column_stack([sums, sizes, costs]) * (sizes[:, None] > 0)


class RoundScanner:
    """Computes :func:`scan_totals` results incrementally over successive rounds of the same fits."""

    def __init__(self, blocks: PointBlocks):
        self._blocks = blocks
        self._cache = ExitStack()
        self._unsettled: PointBlocks | None = None
        self._settled: dict[int, _StablePointTotals] = {}
        self._previous: Models = {}
        self._previous_totals: Models = {}
        self._margin_shares: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.full_passes = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cache.close()

    def totals(self, models: Models) -> dict[int, np.ndarray]:
        """Return cluster totals for ``models``, whose keys must be a subset of the last call's."""
        if not fits_in_one_pass(models.values()):
            self.full_passes += 1
            return scan_totals(self._blocks, models)
        if self._still_settled(models):
            boundary_totals = scan_totals(self._unsettled, models)
            totals = {
                k: boundary_totals[k] + self._settled[k].totals_at(c)
                for k, c in models.items()
            }
        else:
            self._cache.close()
            self._settled = {}
            self.full_passes += 1
            thresholds = self._choose_reaches(models)
            totals = (
                self._narrow(models, thresholds)
                if thresholds
                else self._scan_all(models)
            )
        self._previous, self._previous_totals = models, totals
        return totals

    def _still_settled(self, models: Models) -> bool:
        return bool(self._settled) and all(
            _compute_drift_bound(self._settled[key].anchor, centers)
            < self._settled[key].reach
            for key, centers in models.items()
        )

    def _scan_all(self, models: Models) -> dict[int, np.ndarray]:
        n_margin_stats = len(MARGIN_STEPS) + 1
        shapes = {
            key: (np.prod(_totals_shape(c)) + n_margin_stats,)
            for key, c in models.items()
        }
        totals = {}
        for key, values in _aggregate_per_model(
            self._blocks, _compute_totals_and_margins, models, shapes
        ).items():
            totals[key] = values[:-n_margin_stats].reshape(_totals_shape(models[key]))
            margin_cdf = values[-n_margin_stats:-1] / max(values[-1], 1)
            self._margin_shares[key] = _get_margin_thresholds(models[key]), margin_cdf
        return totals

    def _choose_reaches(self, models: Models) -> dict[int, float] | None:
        """Return a margin threshold for each model, or ``None`` if pruning is not worthwhile."""
        n_points = sum(
            split_totals(totals)[1].sum() for totals in self._previous_totals.values()
        )
        if (
            not self._previous
            or n_points * self._blocks.dimensions < MIN_NUMBERS_TO_NARROW
        ):
            return None
        max_fraction = MAX_UNSETTLED_SHARE / (
            1 if self._blocks.grouped else len(models)
        )
        thresholds = {}
        for key, centers in models.items():
            candidates, margin_cdf = self._margin_shares[key]
            max_threshold = candidates[margin_cdf <= max_fraction].max(initial=0.0)
            drift_rate = _compute_drift_bound(self._previous[key], centers)
            if not 0 < FEWEST_ROUNDS_SERVED * drift_rate <= max_threshold:
                return None
            thresholds[key] = min(max_threshold, MOST_ROUNDS_SERVED * drift_rate)
        return thresholds

    def _narrow(
        self, models: Models, thresholds: Mapping[int, float]
    ) -> dict[int, np.ndarray]:
        """Cache the boundary points under the previous centers and return this round's totals.

        The stable points' contribution is derived by subtraction from the known previous totals.
        """
        anchors = {key: self._previous[key] for key in models}

        def filter_boundary_points(block: Block) -> Iterator[Block]:
            for key in _get_model_keys(block, anchors):
                yield block.take(
                    compute_margins(block.coords, anchors[key]) <= thresholds[key], key
                )

        self._unsettled = self._cache.enter_context(
            self._blocks.transform(filter_boundary_points)
        )
        model_pairs = {key: [anchors[key], centers] for key, centers in models.items()}
        shapes = {key: (2, *_totals_shape(centers)) for key, centers in models.items()}
        totals = {}
        for key, (previous, current) in _aggregate_per_model(
            self._unsettled, _compute_totals_per_model, model_pairs, shapes
        ).items():
            stable_totals = _StablePointTotals(
                anchors[key], thresholds[key], self._previous_totals[key] - previous
            )
            self._settled[key] = stable_totals
            totals[key] = current + stable_totals.totals_at(models[key])
        return totals
