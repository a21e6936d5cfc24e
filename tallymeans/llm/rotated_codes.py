"""One-bit quantization of randomly rotated vectors, with unbiased estimates and error bounds.

Implements RaBitQ (Gao and Long, 2024). A vector is stored as the sign bits of its rotated residual
from its cell's centroid, plus two correction factors: the residual's norm and its cosine
similarity with the sign vector.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallymeans.llm.vectors import random_rotation

# Shorter vectors are zero-padded before the rotation, which tightens the error bounds.
MIN_CODE_BITS = 256
KMEANS_ITERATIONS = 6
MAX_SCORE_ELEMENTS = 1 << 21
# Widens the distance bound so that rounding error never prunes a cell.
BOUNDARY_TOLERANCE = 1e-6


class QuantizedCodes(NamedTuple):
    """Packed sign ``bits`` and the two correction factors for a batch of vectors."""

    bits: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray


class Quantizer(NamedTuple):
    """A RaBitQ quantizer, defined by its cell centroids and rotation matrix."""

    centers: np.ndarray
    rotation: np.ndarray

    def encode(self, unit_vectors: np.ndarray, cell_ids: np.ndarray) -> QuantizedCodes:
        """Quantize unit vectors relative to the centroids of their assigned cells."""
        rotated = (unit_vectors - self.centers[cell_ids]) @ self.rotation
        radius = np.linalg.norm(rotated, axis=1)
        projection = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        alignment = np.divide(
            projection, radius, out=np.ones_like(radius), where=radius > 0
        )
        factors = (
            factor.astype(np.float32) for factor in (radius, np.minimum(alignment, 1))
        )
        return QuantizedCodes(np.packbits(rotated > 0, axis=1), *factors)

    def estimator(
        self, codes: QuantizedCodes, cell: int
    ) -> Callable[[np.ndarray], tuple[np.ndarray, ...]]:
        """Build an unbiased estimator of the cosine similarity between unit vectors and ``codes``.

        The estimator returns the estimates and their standard errors.
        """
        num_bits = self.rotation.shape[1]
        signs = np.unpackbits(codes.bits, axis=1).T * np.float32(2) - 1
        corrected = self.rotation.astype(np.float32) @ signs
        corrected *= codes.radius / codes.alignment / math.sqrt(num_bits)
        error_scale = codes.radius * np.sqrt((codes.alignment**-2 - 1) / (num_bits - 1))

        def estimate(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            residuals = (unit_vectors - self.centers[cell]).astype(np.float32)
            residual_norms = np.linalg.norm(residuals, axis=1, keepdims=True)
            cosines = residuals @ corrected
            cosines += 1 - residual_norms**2 / 2
            cosines -= codes.radius**2 / 2
            return cosines, residual_norms * error_scale

        return estimate


def quantize_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize unit vectors to int8 sketches, which are shuffled for comparison with the codes."""
    return np.rint(
        127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
    ).astype(np.int8)


def dequantize_sketches(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketches as unit vectors, with upper bounds on the cosine error from rounding."""
    norms = np.linalg.norm(sketches, axis=1, keepdims=True)
    sines = np.minimum(math.sqrt(sketches.shape[1]) / 2 / norms, 1)
    return sketches / norms, np.arcsin(sines).astype(np.float32)


def find_nearest_cells(unit_vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    half_sq_norms = (centers**2).sum(axis=1) / 2
    batches = np.array_split(
        unit_vectors, len(unit_vectors) * len(centers) // MAX_SCORE_ELEMENTS + 1
    )
    return np.concatenate(
        [(half_sq_norms - batch @ centers.T).argmin(axis=1) for batch in batches]
    )


def find_cells_to_probe(
    unit_vectors: np.ndarray,
    assigned_cells: np.ndarray,
    centers: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a boolean mask of the cells that each vector must probe.

    A vector probes a cell if the boundary between that cell and its assigned cell is within the
    search radius. The boundary is the hyperplane halfway between the two centroids. Unit vectors
    with cosine similarity >= ``threshold`` are at most ``sqrt(2 - 2 * threshold)`` apart, and the
    search radius is half of that. If they are assigned to different cells, the boundary lies
    between them, so it is within the search radius of at least one.
    """
    half_sq_norms = (centers**2).sum(axis=1) / 2
    # A margin is the distance to the boundary times the distance between the two centroids.
    margins = half_sq_norms - unit_vectors @ centers.T
    margins -= np.take_along_axis(margins, assigned_cells[:, None], axis=1)
    half_sq_dists = (
        half_sq_norms
        + half_sq_norms[assigned_cells, None]
        - centers[assigned_cells] @ centers.T
    )
    return (
        margins
        <= np.sqrt((1 - threshold) * np.maximum(half_sq_dists, 0)) + BOUNDARY_TOLERANCE
    )


def _fit_centers(sample: np.ndarray, max_cells: int, threshold: float) -> np.ndarray:
    """Run k-means, using farthest-first seeds to avoid splitting near-duplicates over many cells."""
    seeds = []
    max_similarity = np.full(len(sample), -2.0)
    while len(seeds) < max_cells and max_similarity.min() < threshold:
        seeds.append(sample[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, sample @ seeds[-1])
    centers = np.array(seeds)
    for _ in range(KMEANS_ITERATIONS):
        assignments = find_nearest_cells(sample, centers)
        sums = np.zeros_like(centers)
        counts = np.bincount(assignments, minlength=len(centers))
        np.add.at(sums, assignments, sample)
        centers = sums[counts > 0] / counts[counts > 0, None]
    return centers


def fit_quantizer(
    sample: np.ndarray, max_cells: int, threshold: float, seed: int
) -> Quantizer:
    """Fit a quantizer with up to ``max_cells`` centroids on a sample of unit vectors."""
    rng = np.random.default_rng(seed)
    dimensions = sample.shape[1]
    rotation = random_rotation(
        dimensions, max(MIN_CODE_BITS, 8 * math.ceil(dimensions / 8)), rng
    )
    if not len(sample):
        return Quantizer(np.zeros((1, dimensions)), rotation)
    return Quantizer(_fit_centers(sample, max_cells, threshold), rotation)
