"""A run-length index of one shard's passages, used to compute matching statistics.

Implements the r-index of Gagie, Navarro and Prezza (2018): a run-length encoded Burrows-Wheeler
transform (BWT), with the suffix array sampled only at both ends of each run. Matching statistics
are computed in a streaming pass, as in Boucher et al. (2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymeans.llm.arrays import get_change_mask, lengths_to_offsets, runs

# Alphabet: the end-of-input terminator, the passage separator, then the 256 byte values.
TERMINATOR, SEPARATOR, FIRST_BYTE = 0, 1, 2
SYMBOL_BITS = 9
LANE_BYTES = 400


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a terminated sequence by prefix doubling, re-sorting only ties."""
    size = len(symbols)
    prefix_length = 63 // SYMBOL_BITS
    keys = np.zeros(size, np.int64)
    for column in sliding_window_view(np.pad(symbols, (0, prefix_length - 1)), size):
        keys <<= SYMBOL_BITS
        keys |= column
    order, tied, ranks = (np.arange(size, dtype=np.int32) for _ in range(3))
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        is_group_start = get_change_mask(keys[key_order])
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[order[tied]] * np.int64(size) + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class RunLengthIndex:
    """An r-index of the passages ``data[offsets[i]:offsets[i + 1]]``.

    Supports matches of up to ``depth`` bytes. Apart from the passages themselves, memory usage is
    proportional to the number of BWT runs rather than the number of bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, depth: int):
        symbols = np.insert(data.astype(np.int16) + FIRST_BYTE, offsets[1:], SEPARATOR)
        symbols = np.append(symbols, np.int16(TERMINATOR))
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self.starts, run_lengths = runs(bwt)
        self.symbols = bwt[self.starts]
        self._end_rows = np.stack((self.starts + run_lengths - 1, self.starts)).astype(
            np.int32
        )
        self._end_samples = suffix_array[self._end_rows]

        symbol_order = np.argsort(self.symbols, stable=True)
        self._symbol_runs = (
            self.symbols[symbol_order] * np.int64(len(run_lengths)) + symbol_order
        )
        # LF mapping: a row plus its run's shift is the row of the suffix one symbol longer.
        self._shifts = -self.starts
        self._shifts[symbol_order] += lengths_to_offsets(run_lengths[symbol_order])[:-1]
        self._depth = depth
        self._suffixes = sliding_window_view(np.pad(symbols, (0, depth)), depth)

    def matching_statistics(self, data: np.ndarray) -> np.ndarray:
        """Return the longest match length from each position of ``data``, capped at ``depth``.

        The input is split into overlapping lanes, which are scanned right to left in lockstep.
        """
        depth = self._depth
        lane_starts = np.arange(0, len(data), LANE_BYTES)
        pattern = data.astype(np.int16) + FIRST_BYTE
        pattern = np.pad(pattern, (0, LANE_BYTES + 2 * depth), constant_values=-1)
        lookahead = sliding_window_view(pattern[1:], depth)
        statistics = np.empty((LANE_BYTES, len(lane_starts)), np.min_scalar_type(depth))
        rows = np.zeros_like(lane_starts)
        match_lengths = np.zeros_like(lane_starts)
        for step in reversed(range(min(len(data), LANE_BYTES + depth - 1))):
            target_symbols = pattern[lane_starts + step]
            run_ids = np.searchsorted(self.starts, rows, "right") - 1
            mismatches = np.flatnonzero(self.symbols[run_ids] != target_symbols)
            if len(mismatches):
                run_ids[mismatches], rows[mismatches], lcp = self._jump(
                    run_ids[mismatches],
                    target_symbols[mismatches],
                    lookahead[lane_starts[mismatches] + step],
                )
                match_lengths[mismatches] = np.minimum(match_lengths[mismatches], lcp)
            rows += self._shifts[run_ids]
            match_lengths = np.minimum(match_lengths + 1, depth)
            if step < LANE_BYTES:
                statistics[step] = match_lengths
        return statistics.T.ravel()[: len(data)]

    def _jump(
        self, run_ids: np.ndarray, target_symbols: np.ndarray, lookahead: np.ndarray
    ) -> tuple:
        """Find the best-matching BWT row with the target symbol for each mismatched lane.

        That row ends the symbol's nearest preceding run or starts its nearest following run, so
        its suffix is sampled. Returns the run ids, the rows and the length of the longest common
        prefix (LCP) with ``lookahead``, which is -1 for a symbol that is not in the index.
        """
        num_runs = len(self.starts)
        sides = np.array([[0], [1]])
        insertion_points = np.searchsorted(
            self._symbol_runs, target_symbols * np.int64(num_runs) + run_ids
        )
        nearest = (
            self._symbol_runs.take(insertion_points - 1 + sides, mode="clip") % num_runs
        )
        is_match = self._suffixes[self._end_samples[sides, nearest]] == lookahead
        is_match[..., -1] = False
        lcp = np.where(
            self.symbols[nearest] == target_symbols, is_match.argmin(axis=-1), -1
        )
        side = lcp.argmax(axis=0)
        lane = np.arange(len(run_ids))
        return (
            nearest[side, lane],
            self._end_rows[side, nearest[side, lane]],
            lcp[side, lane],
        )
