"""Aggregate fingerprint values across the corpus and join the totals back to each block of texts.

A text has a fingerprint for every few bytes. Storing one row per fingerprint would take several
times the size of the corpus, so each block pre-aggregates by key and shuffles the result as packed
arrays. Even a hot key shared by a third of all texts thus costs only one entry per block.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tallymeans.llm.arrays import (
    from_binary,
    lengths_to_parent_indices,
    runs,
    splitmix64_mix,
    to_binary,
)

MIN_BLOCK_BYTES = 128 << 10


class Fingerprints(Protocol):
    """Unsigned 64-bit ``keys``, which may repeat, and a row of integer ``values`` for each."""

    keys: np.ndarray
    values: np.ndarray


class FingerprintTotals(NamedTuple):
    """Corpus-wide aggregates for each key in a block, and whether the key occurs in other blocks."""

    values: np.ndarray
    elsewhere: np.ndarray


def estimate_num_blocks(df: DataFrame, size_col: Column, block_bytes: int) -> int:
    """Estimate the number of blocks of size ``block_bytes``. Small inputs get smaller blocks."""
    total_bytes = df.agg(F.sum(size_col)).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_bytes / block_bytes),
        min(4 * parallelism, total_bytes // MIN_BLOCK_BYTES),
    )


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reduce_func: np.ufunc
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, their aggregated values, and the inverse indices."""
    order = np.argsort(keys)
    keys = keys[order]
    starts, lengths = runs(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = lengths_to_parent_indices(lengths)
    return (
        keys[starts],
        reduce_func.reduceat(values[order], starts, dtype=np.int64),
        inverse,
    )


def _pack_entries(
    keys: np.ndarray, values: np.ndarray, receivers: np.ndarray, sender: int
) -> pa.Table:
    """Pack entries into one row per receiver, using the narrowest dtype that fits the values."""
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), stable=True
    )
    starts, _ = runs(receivers[order])
    offsets = np.append(starts, len(keys))
    value_dtype = np.min_scalar_type(
        min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    )
    return pa.table(
        {
            "receiver": receivers[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "width": np.full(len(starts), value_dtype.itemsize, np.int8),
            "keys": to_binary(keys[order], offsets),
            "values": to_binary(values.astype(value_dtype)[order], offsets),
        }
    )


def _unpack_entries(packed: pa.Table) -> tuple[np.ndarray, ...]:
    """Unpack rows into arrays of keys, values and senders."""
    parts, widths = [], packed["width"].to_numpy()
    for width in np.unique(widths):
        rows = packed.filter(widths == width)
        keys, offsets = from_binary(rows["keys"], np.uint64)
        values = from_binary(rows["values"], f"i{width}")[0].reshape(len(keys), -1)
        parts.append(
            (keys, values, np.repeat(rows["sender"].to_numpy(), np.diff(offsets)))
        )
    return tuple(map(np.concatenate, zip(*parts)))


def map_with_totals[Found: Fingerprints](
    df: DataFrame,
    num_blocks: int,
    fingerprint_func: Callable[[pa.Table], Found],
    reduce_func: np.ufunc,
    map_func: Callable[[pa.Table, Found, FingerprintTotals], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition rows into blocks and apply ``map_func`` to each with its corpus-wide totals.

    ``fingerprint_func`` is called twice per block, which is cheaper than storing its result.
    ``reduce_func``, such as ``np.add`` or ``np.minimum``, aggregates values with the same key.
    """

    def aggregate_block(block_key: tuple, table: pa.Table) -> pa.Table:
        fingerprints = fingerprint_func(table)
        keys, values, _ = _reduce_by_key(
            fingerprints.keys, fingerprints.values, reduce_func
        )
        return _pack_entries(
            keys,
            values,
            splitmix64_mix(keys) % np.uint64(num_blocks),
            block_key[0].as_py(),
        )

    def merge_partials(bucket_key: tuple, partials: pa.Table) -> pa.Table:
        keys, values, senders = _unpack_entries(partials)
        _, totals, inverse = _reduce_by_key(keys, values, reduce_func)
        is_shared = np.bincount(inverse)[inverse] > 1
        return _pack_entries(
            keys[is_shared],
            totals[inverse[is_shared]],
            senders[is_shared],
            bucket_key[0].as_py(),
        )

    def map_block(table: pa.Table, packed_totals: pa.Table) -> pa.Table:
        fingerprints = fingerprint_func(table)
        keys, totals, inverse = _reduce_by_key(
            fingerprints.keys, fingerprints.values, reduce_func
        )
        is_shared = np.zeros(len(keys), dtype=bool)
        if packed_totals.num_rows:
            shared_keys, shared_totals, _ = _unpack_entries(packed_totals)
            shared_indices = np.searchsorted(keys, shared_keys)
            totals[shared_indices], is_shared[shared_indices] = shared_totals, True
        return map_func(
            table, fingerprints, FingerprintTotals(totals[inverse], is_shared[inverse])
        )

    packed_schema = (
        "receiver BIGINT, sender BIGINT, width TINYINT, keys BINARY, values BINARY"
    )
    blocks_df = df.withColumn("block", pmod(xxhash64(*df.columns), lit(num_blocks)))
    partials_df = blocks_df.groupBy("block").applyInArrow(
        aggregate_block, packed_schema
    )
    totals_df = partials_df.groupBy("receiver").applyInArrow(
        merge_partials, packed_schema
    )
    cogrouped = blocks_df.groupBy("block").cogroup(totals_df.groupBy("receiver"))
    return cogrouped.applyInArrow(map_block, schema)
