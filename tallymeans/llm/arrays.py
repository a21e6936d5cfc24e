"""NumPy helpers for ragged arrays, stored as flat values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_lists(
    values: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    index_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """In lists of ``indices``, replace each index with the elements of that list in ``values``."""
    starts = offsets[indices]
    lengths = offsets[1:][indices] - starts
    return (
        values[expand_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[index_offsets],
    )


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]


def get_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(get_change_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with total weight at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def to_single_chunk(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a record batch or table column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack lists of rows into a binary column to avoid per-element serialization in Spark."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(row_bytes)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, ...]:
    """Return the flat values and offsets of a string or binary column that has no nulls."""
    column = to_single_chunk(column).cast(pa.large_binary())
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an array column from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an array column that has no nulls."""
    column = to_single_chunk(column)
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )
