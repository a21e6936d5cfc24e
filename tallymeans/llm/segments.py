"""Shingle sets and partition-based signatures for a block of texts.

For sets with Jaccard similarity >= ``t``, the symmetric difference is at most ``(1 - t) / (1 + t)``
of their summed sizes. Shingles are hash-partitioned into segments, and each set allocates 0, 1 or 2
*probes* per segment, for a total of one more than that bound. By the pigeonhole principle, some
segment differs in fewer shingles than it has probes: it is either equal in both sets or equal
after one deletion (Deng, Li, Wen and Feng, 2015).
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallymeans.llm.arrays import (
    get_change_mask,
    expand_ranges,
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
    splitmix64_mix,
)
from tallymeans.llm.texts import TokenizedTexts, split_words

# Maximum set size of each band. All sets in a band use the same partitioning into segments.
BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(54)).astype(np.int64))
# Fraction of segments added beyond the minimum, so that a set can skip its most frequent ones.
EXTRA_SEGMENT_RATIO = 0.25


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle ``width`` in words and the inclusive Jaccard similarity ``threshold``."""

    width: int
    threshold: Fraction

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether sets sharing ``overlap`` shingles meet the threshold, in exact integers."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def partner_sizes(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum size of a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-size * numerator // denominator), size * denominator // numerator

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for similar sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )


def _shingle_columns(
    words: TokenizedTexts, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word ids per shingle position, and each text's shingle offsets.

    A non-empty text with fewer than ``width`` words yields one shingle, padded with an
    out-of-vocabulary id.
    """
    lengths = np.diff(words.offsets)
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    padded = np.insert(
        words.numbers, np.repeat(words.offsets[1:], width), len(words.vocabulary)
    )
    starts = expand_ranges(
        words.offsets[:-1] + width * np.arange(len(lengths)), shingle_counts
    )
    return [padded[pos:][starts] for pos in range(width)], lengths_to_offsets(
        shingle_counts
    )


def _deduplicate_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = get_change_mask(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    return shingles[is_first], lengths_to_offsets(list_sums(is_first, offsets))


def build_hashed_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
    words = split_words(texts)
    word_bytes = [
        *words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        b"",
    ]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    columns, offsets = _shingle_columns(words, width)
    hashes = np.zeros(offsets[-1], np.uint64)
    for pos, column in enumerate(columns):
        hashes += splitmix64_mix(word_hashes + np.uint64(pos))[column]
    return _deduplicate_shingles(splitmix64_mix(hashes), offsets)


def build_exact_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as collision-free integer ids, with per-text offsets."""
    words = split_words(texts)
    columns, offsets = _shingle_columns(words, width)
    shingle_ids = columns[0]
    for column in columns[1:]:
        composite_keys = shingle_ids * np.int64(len(words.vocabulary) + 1) + column
        shingle_ids = pa.array(composite_keys).dictionary_encode().indices.to_numpy()
    return _deduplicate_shingles(shingle_ids.copy(), offsets)


class SetPartition(NamedTuple):
    """The segments of a block's sets, in each band a set probes for equal-sized or smaller matches.

    There is one *entry* per (set, band) pair, and ``visitors`` holds each entry's set index. A set
    is indexed in its own band, which ``at_home`` flags.
    """

    set_sizes: np.ndarray
    visitors: np.ndarray
    at_home: np.ndarray
    units_needed: np.ndarray
    segment_offsets: np.ndarray
    signatures: np.ndarray
    shingle_offsets: np.ndarray
    shingles: np.ndarray

    def one_deletions(self) -> np.ndarray:
        """Return, for each shingle, its segment's signature with that shingle removed."""
        return np.repeat(self.signatures, np.diff(self.shingle_offsets)) - self.shingles


def partition_sets(
    texts: pa.ChunkedArray, similarity: SimilarityConfig
) -> SetPartition:
    """Partition each text's shingle set into segments and compute their signatures.

    A signature is the hash of the band and segment index plus the segment's shingle hashes.
    """
    hashes, offsets = build_hashed_shingle_sets(texts, similarity.width)
    set_sizes = np.diff(offsets)
    index_bands = np.searchsorted(BAND_UPPER_BOUNDS, set_sizes)
    min_bands = np.searchsorted(
        BAND_UPPER_BOUNDS, similarity.partner_sizes(set_sizes)[0]
    )
    band_counts = (index_bands - min_bands + 1) * (set_sizes > 0)
    set_ids = lengths_to_parent_indices(band_counts)
    bands = expand_ranges(min_bands, band_counts)
    sizes = set_sizes[set_ids]
    upper_bounds = BAND_UPPER_BOUNDS[bands]

    min_segments = (
        similarity.most_differences(
            upper_bounds, similarity.partner_sizes(upper_bounds)[1]
        )
        + 1
    )
    segment_counts = np.ceil(min_segments * (1 + EXTRA_SEGMENT_RATIO)).astype(np.int64)
    segment_offsets = lengths_to_offsets(segment_counts)
    shingles = hashes[expand_ranges(offsets[set_ids], sizes)]
    segment_ids = (shingles >> 33).view(np.int64) * np.repeat(
        segment_counts, sizes
    ) >> 31
    segment_ids += np.repeat(segment_offsets[:-1], sizes)
    shingle_offsets = lengths_to_offsets(
        np.bincount(segment_ids, minlength=segment_offsets[-1])
    )
    segment_salts = splitmix64_mix(expand_ranges((bands + 1) << 40, segment_counts))
    return SetPartition(
        set_sizes,
        set_ids,
        bands == index_bands[set_ids],
        similarity.most_differences(sizes, np.minimum(sizes, upper_bounds)) + 1,
        segment_offsets,
        segment_salts + list_sums(shingles, shingle_offsets),
        shingle_offsets,
        shingles,
    )


def allocate_probes(
    partition: SetPartition, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Select the cheapest probes for each (set, band) entry and return the count per segment.

    ``first`` and ``second`` are the costs of each segment's first and second probe.
    """
    entry_ids = np.tile(
        lengths_to_parent_indices(np.diff(partition.segment_offsets)), 2
    )
    # The sort is stable, so a segment's second probe always comes after its first.
    order = np.lexsort((np.concatenate((first, np.maximum(first, second))), entry_ids))
    selected = order[
        expand_ranges(2 * partition.segment_offsets[:-1], partition.units_needed)
    ]
    return np.bincount(selected % max(1, len(first)), minlength=len(first))
