"""Exchange clustering of words for a class-based bigram model.

The model follows Brown et al. (1992). The exchange algorithm (Martin, Liermann and Ney, 1998) moves
one word at a time to the class that maximizes the corpus likelihood. As in Uszkoreit and Brants
(2008), vocabulary shards are processed in parallel, and only half of them are updated per round.

Clustering operates on integer ids called *units*. Unit 0 marks a text boundary and is the only
member of class 0.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymeans.llm.arrays import from_binary, runs, to_binary
from tallymeans.llm.scratch import store_step
from tallymeans.llm.texts import rebatch_by_text_size

# Size limit for a shard's dense count array, so that it always fits in a task's memory.
SHARD_COUNTS = 1 << 22
BUFFERED_PAIRS = 1 << 22


class BigramCounts(NamedTuple):
    """Sharded, sparse successor and predecessor counts for a vocabulary of size ``units``.

    Each row of ``table`` holds the non-zero ``counts`` of one shard, keyed by ``unit % shards``.
    ``cells`` holds their flat indices into an array with axes (unit, direction, neighbor).
    """

    table: DataFrame
    units: int
    shards: int


def count_bigrams(
    texts: DataFrame, n_units: int, to_units: Callable[[pa.Array], np.ndarray]
) -> BigramCounts:
    """Count unit bigrams in all texts. ``to_units`` must end each text with the boundary unit."""
    units_per_shard = max(1, min(n_units, SHARD_COUNTS // (2 * n_units)))
    n_shards = -(-n_units // units_per_shard)
    cells_per_shard = units_per_shard * 2 * n_units
    local_idx, shard = np.divmod(np.arange(n_units), n_shards)
    unit_offsets = shard * cells_per_shard + local_idx * 2 * n_units
    unit_offsets = unit_offsets.astype(np.min_scalar_type(n_shards * cells_per_shard))

    def flush_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.concatenate(buffer)
        buffer.clear()
        cells.sort()
        starts, counts = runs(cells)
        offsets = np.searchsorted(
            cells[starts], np.arange(n_shards + 1) * cells_per_shard
        )
        columns = (cells[starts] % cells_per_shard, counts)
        packed = (to_binary(column.astype(np.int32), offsets) for column in columns)
        return pa.record_batch(
            [np.arange(n_shards), *packed], ["shard", "cells", "counts"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_text_size(batches):
            after = to_units(batch["text"]).astype(unit_offsets.dtype)
            before = np.roll(after, 1)
            buffer += [
                unit_offsets[before] + after,
                unit_offsets[after] + n_units + before,
            ]
            if sum(map(len, buffer)) > BUFFERED_PAIRS:
                yield flush_buffer(buffer)
        if buffer:
            yield flush_buffer(buffer)

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(cells_per_shard, np.int64)
        for batch in batches:
            cells, counts = (
                from_binary(batch[name], np.int32)[0] for name in ("cells", "counts")
            )
            np.add.at(totals, cells, counts.astype(np.int64))
        cells = np.flatnonzero(totals).astype(np.int32)
        packed = {"cells": [cells.tobytes()], "counts": [totals[cells].tobytes()]}
        yield pa.record_batch({"shard": [key[0]], **packed})

    schema = "shard BIGINT, cells BINARY, counts BINARY"
    table = (
        texts.mapInArrow(count_partition, schema)
        .groupBy("shard")
        .applyInArrow(merge_counts, schema)
    )
    return BigramCounts(store_step(table), n_units, n_shards)


def _iter_context_counts(
    batches: Iterator[pa.RecordBatch], n_shards: int, classes: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each shard's units, successor and predecessor class counts, and self-bigram counts."""
    for batch in batches:
        for row in range(batch.num_rows):
            units = np.arange(batch["shard"][row].as_py(), len(classes), n_shards)
            cells = np.frombuffer(batch["cells"][row].as_buffer(), np.int32)
            counts = np.frombuffer(batch["counts"][row].as_buffer(), np.int64)
            contexts, neighbors = np.divmod(cells, len(classes))
            class_counts = np.bincount(
                contexts * size + classes[neighbors], counts, len(units) * 2 * size
            )
            self_bigrams = np.flatnonzero(neighbors == units[contexts >> 1])
            repeats = (
                np.bincount(
                    contexts[self_bigrams] >> 1, counts[self_bigrams], len(units)
                )
                / 2
            )
            yield units, *class_counts.reshape(-1, 2, size).swapaxes(0, 1), repeats


def count_transitions(
    bigrams: BigramCounts, classes: np.ndarray, size: int
) -> np.ndarray:
    """Return the ``size x size`` matrix of class-to-class transition counts."""
    n_shards = bigrams.shards

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transitions = np.zeros((size, size))
        for units, after, _, _ in _iter_context_counts(
            batches, n_shards, classes, size
        ):
            np.add.at(transitions, classes[units], after)
        cells = np.flatnonzero(transitions)
        yield pa.record_batch({"cell": cells, "n": transitions.flat[cells]})

    totals = (
        bigrams.table.mapInArrow(count_partition, "cell BIGINT, n DOUBLE")
        .groupBy("cell")
        .sum("n")
    )
    cells, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(cells, counts, size * size).reshape(size, size).astype(float)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def insertion_gains(
    transitions: np.ndarray, after: np.ndarray, before: np.ndarray, repeats: float
) -> np.ndarray:
    """Compute the :func:`log_likelihood` gain from adding an unassigned unit to each class."""

    def n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
        return _n_log_n(counts + increment) - _n_log_n(counts)

    within_class = transitions.diagonal()
    return (
        n_log_n_delta(transitions[:, after > 0], after[after > 0]).sum(axis=1)
        + n_log_n_delta(transitions[before > 0].T, before[before > 0]).sum(axis=1)
        + n_log_n_delta(within_class + after, before + repeats)
        - n_log_n_delta(within_class, before)
        - n_log_n_delta(transitions.sum(axis=1) + before, after.sum() + repeats)
        - n_log_n_delta(transitions.sum(axis=0) + after, before.sum() + repeats)
    )


def _run_exchange_step(
    bigrams: BigramCounts, classes: np.ndarray, transitions: np.ndarray, round_no: int
) -> np.ndarray:
    """Reassign the units in either the even or the odd shards and return the updated classes."""
    n_shards, size = bigrams.shards, len(transitions)

    def reassign_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts in _iter_context_counts(batches, n_shards, classes, size):
            local_transitions = transitions.copy()
            targets = []
            for unit, after, before, repeats in zip(*contexts):
                target = current = classes[unit]
                after[current] -= repeats
                before[current] -= repeats
                local_transitions[current] -= after
                local_transitions[:, current] -= before
                local_transitions[current, current] -= repeats
                gains = insertion_gains(local_transitions, after, before, repeats)
                # To avoid fitting noise, the gain must exceed the cost of encoding a class id.
                if current and gains[1:].max() > gains[current] + np.log(size):
                    target = gains[1:].argmax() + 1
                local_transitions[target] += after
                local_transitions[:, target] += before
                local_transitions[target, target] += repeats
                targets.append(target)
            yield pa.record_batch(
                {"unit": contexts[0], "target": np.array(targets, np.int64)}
            )

    active_shards = bigrams.table.filter(
        col("shard") % 2 == round_no % min(2, n_shards)
    )
    assignments = active_shards.mapInArrow(
        reassign_units, "unit BIGINT, target BIGINT"
    ).toArrow()
    new_classes = classes.copy()
    new_classes[assignments["unit"].to_numpy()] = assignments["target"].to_numpy()
    return new_classes


def cluster_units(
    bigrams: BigramCounts, size: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units into ``size`` classes, running at most ``rounds`` exchange steps.

    Returns the class assignments and transition counts with the highest log likelihood.
    Units should be numbered by descending frequency: the first ones are initialized as singleton
    classes, and the rest share the last class.
    """
    classes = np.minimum(np.arange(bigrams.units), size - 1)
    transitions = count_transitions(bigrams, classes, size)
    history = [(classes, transitions)]
    for round_no in range(rounds):
        classes = _run_exchange_step(bigrams, classes, transitions, round_no)
        if not np.array_equal(classes, history[-1][0]):
            transitions = count_transitions(bigrams, classes, size)
        elif len(history) > 1 and np.array_equal(classes, history[-2][0]):
            break
        history.append((classes, transitions))
    return max(history, key=lambda state: log_likelihood(state[1]))
