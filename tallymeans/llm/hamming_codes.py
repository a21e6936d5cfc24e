"""Learned binary codes for inner product search, and multi-index hashing over one shard of codes.

The rotation is learned by iterative quantization (Gong and Lazebnik, 2011). The index follows
Norouzi, Punjani and Fleet (2012).
"""

from typing import NamedTuple

import numpy as np

from tallymeans.llm.arrays import expand_ranges, lengths_to_offsets
from tallymeans.llm.vectors import normalize_rows, random_rotation

SUBSTRING_BITS = 16
ITQ_ITERATIONS = 15
NUM_CALIBRATION_QUERIES = 200


class BinaryEncoder(NamedTuple):
    """Encodes vectors as binary codes so that large inner products give small Hamming distances.

    Rows are scaled by the maximum norm, ``longest``, and lifted onto a sphere with one extra
    dimension. This reduces maximum inner product search to nearest neighbor search
    (Bachrach et al., 2014).
    """

    longest: float
    mean: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray, *, are_queries: bool = False) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        lifted = _lift_to_sphere(
            normalize_rows(vectors) if are_queries else vectors / self.longest
        )
        return np.packbits((lifted - self.mean) @ self.rotation > 0, axis=1).view(
            np.uint64
        )


def _lift_to_sphere(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        (vectors, np.sqrt(np.maximum(1 - np.vecdot(vectors, vectors), 0)))
    )


def fit_binary_encoder(
    sample: np.ndarray, max_norm: float, bits: int, seed: int
) -> BinaryEncoder:
    """Fit an encoder by learning the rotation that minimizes quantization error on a sample."""
    lifted = _lift_to_sphere(sample / max_norm)
    mean = lifted.sum(axis=0) / max(1, len(lifted))
    centered = (lifted - mean).astype(np.float32)
    principal_axes = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -bits:]
    projected = centered @ principal_axes
    rotation = random_rotation(projected.shape[1], bits, np.random.default_rng(seed))
    for _ in range(ITQ_ITERATIONS):
        quantized = np.sign(projected @ rotation.astype(np.float32))
        u, _, vh = np.linalg.svd(projected.T @ quantized, full_matrices=False)
        rotation = u @ vh
    return BinaryEncoder(max_norm, mean, principal_axes @ rotation)


def hamming_distances(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each row of ``codes`` to ``query_code``."""
    differences = (words ^ query_word for words, query_word in zip(codes.T, query_code))
    return sum(np.bitwise_count(bits).astype(np.int16) for bits in differences)


def calibrate_hamming_margin(
    encoder: BinaryEncoder, sample: np.ndarray, k: int, recall: float
) -> int:
    """Estimate the margin, in bits beyond the ``k``-th nearest code, needed to reach ``recall``."""
    if len(sample) <= k + 1:
        return encoder.rotation.shape[1]
    codes = encoder.encode(sample)
    queries = sample[:NUM_CALIBRATION_QUERIES]
    margins = []
    for query, query_code in zip(queries, encoder.encode(queries, are_queries=True)):
        distances = hamming_distances(codes, query_code)
        true_neighbors = np.argpartition(-sample @ query, k)[: k + 1]
        margins.append(distances[true_neighbors] - np.partition(distances, k)[k])
    return max(0, int(np.quantile(margins, recall, method="higher")))


class MultiIndexHash:
    """An index of binary codes with one hash table per 16-bit substring."""

    def __init__(self, codes: np.ndarray):
        substrings = codes.view(np.uint16)
        self._codes = codes
        self._tables = np.arange(substrings.shape[1]) << SUBSTRING_BITS
        buckets = (substrings + self._tables).ravel()
        self._rows = np.argsort(buckets) // len(self._tables)
        self._sizes = np.bincount(
            buckets, minlength=len(self._tables) << SUBSTRING_BITS
        )
        self._starts, self._is_filled = lengths_to_offsets(self._sizes), self._sizes > 0
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._flips = [
            np.flatnonzero(popcounts == bits) for bits in range(SUBSTRING_BITS + 1)
        ]

    def search(self, query_code: np.ndarray, k: int, margin: int) -> np.ndarray:
        """Return the row indices of all codes at most ``margin`` bits beyond the ``k``-th nearest.

        With ``m`` substrings, a code within ``m * d + a`` bits has one of its first ``a + 1``
        substrings within ``d`` bits, or another within ``d - 1``. The tables are therefore probed
        with an increasing number of flipped bits until the search radius is covered. The radius
        shrinks as closer codes are found.
        """
        query_buckets = query_code.view(np.uint16) + self._tables
        radius = SUBSTRING_BITS * len(query_buckets)
        seen = np.zeros(len(self._codes), dtype=bool)
        rows = np.empty(0, np.int64)
        distances = np.empty(0, np.int16)
        for num_flipped, flip_masks in enumerate(self._flips):
            num_tables = radius - num_flipped * len(query_buckets) + 1
            if num_tables <= 0 or seen.all():
                break
            buckets = (query_buckets[:num_tables, None] ^ flip_masks).ravel()
            buckets = buckets.compress(self._is_filled.take(buckets))
            prev_seen = seen.copy()
            seen[
                self._rows[expand_ranges(self._starts[buckets], self._sizes[buckets])]
            ] = True
            new_rows = np.flatnonzero(seen != prev_seen)
            rows = np.append(rows, new_rows)
            distances = np.append(
                distances,
                hamming_distances(self._codes.take(new_rows, axis=0), query_code),
            )
            if len(rows) >= k:
                radius = min(
                    radius, int(np.partition(distances, k - 1)[k - 1]) + margin
                )
                rows = rows[distances <= radius]
                distances = distances[distances <= radius]
        return rows
