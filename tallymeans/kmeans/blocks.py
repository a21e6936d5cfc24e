"""Points cached as packed matrices for iterative jobs.

A fit scans the same points dozens of times. Packing them once into binary blocks avoids per-row
conversion on those passes, and each pass runs the same small plan, so Spark compiles no new code
for it. The cache preserves lineage, so blocks are recomputed if an executor is lost.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, partial
from itertools import pairwise
from math import prod
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tallymeans.numerics.kernels import find_nearest_centers, to_coords
from tallymeans.sources.models import center_slices
from tallymeans.sources.workspace import materialize

BLOCK_SCHEMA = "`group` BIGINT, ids BINARY, coords BINARY"
BLOCK_NUMBERS = 1 << 17

# Per-task partial sums are collected directly up to this many values in total (32 MB). Above that
# they are aggregated with a shuffle first, so the collected size does not grow with the data.
MAX_FETCHED_NUMBERS = 4_000_000
# Overhead of each task result (a few kilobytes of metrics), as an equivalent number of values.
TASK_RESULT_NUMBERS = 400


class Block(NamedTuple):
    """A block of points: an optional ``group``, ``n`` ids and a ``d x n`` coordinate matrix."""

    group: int | None
    ids: np.ndarray
    coords: np.ndarray

    def take(self, indexer: np.ndarray | slice, group: int | None) -> "Block":
        """Return the points selected by ``indexer`` as a block assigned to ``group``."""
        return Block(group, self.ids[indexer], self.coords[:, indexer])


def _to_batch(blocks: list[Block]) -> pa.RecordBatch:
    columns = {
        "group": pa.array([blocks[0].group], pa.int64()),
        "ids": [np.concatenate([block.ids for block in blocks]).tobytes()],
        "coords": [
            np.concatenate([block.coords for block in blocks], axis=1).tobytes()
        ],
    }
    return pa.RecordBatch.from_pydict(columns)


def _encode_blocks(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    """Serialize blocks to rows, merging small blocks of the same group."""
    buffered_blocks: dict[int | None, list[Block]] = {}
    buffered_size = 0
    for block in blocks:
        if block.ids.size:
            buffered_blocks.setdefault(block.group, []).append(block)
            buffered_size += block.coords.size
        if buffered_size >= BLOCK_NUMBERS:
            yield from map(_to_batch, buffered_blocks.values())
            buffered_blocks, buffered_size = {}, 0
    yield from map(_to_batch, buffered_blocks.values())


def _to_block(group: int | None, ids, coords) -> Block:
    ids = np.frombuffer(ids, np.int64)
    return Block(group, ids, np.frombuffer(coords).reshape(-1, len(ids)))


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for group, ids, coords in zip(*batch.columns):
            yield _to_block(group.as_py(), ids.as_buffer(), coords.as_buffer())


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _search_slice(
    coords: np.ndarray, first: int, centers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Update each point's nearest center using the model slice that starts at index ``first``.

    After the first slice, two extra rows of ``coords`` hold the best cluster and cost so far.
    """
    cluster, cost = find_nearest_centers(coords[: centers.shape[1]], centers)
    if first:
        cluster = np.where(
            cost < coords[-1], cluster + first, coords[-2].astype(np.intp)
        )
        cost = np.minimum(cost, coords[-1])
    return cluster, cost


def _append_best_match(block: Block, first: int, centers: np.ndarray) -> list[Block]:
    best_match = _search_slice(block.coords, first, centers)
    return [
        block._replace(
            coords=np.vstack([block.coords[: centers.shape[1]], *best_match])
        )
    ]


class PointBlocks:
    """A distributed collection of blocks. Use as a context manager to persist and unpersist it."""

    def __init__(
        self, rows: DataFrame, points: DataFrame, dimensions: int, grouped: bool
    ):
        self._rows = rows
        self.points = points
        self.dimensions = dimensions
        self.grouped = grouped

    @classmethod
    def pack(cls, points: DataFrame, dimensions: int, group: str | None = None) -> Self:
        """Pack ``id, features`` without a shuffle. Points should be sorted by ``group``, if given."""

        def to_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
            block = Block(
                None, batch["id"].to_numpy(), to_coords(batch["features"], dimensions)
            )
            if group is None:
                yield block
                return
            groups = batch["group"].to_numpy()
            for start, end in pairwise([*find_run_starts(groups), len(groups)]):
                yield block.take(slice(start, end), int(groups[start]))

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _encode_blocks(
                block for batch in batches for block in to_blocks(batch)
            )

        group_cols = [] if group is None else [col(group).cast("bigint").alias("group")]
        projected_df = points.select(col("id").cast("bigint"), "features", *group_cols)
        blocks_df = projected_df.mapInArrow(pack_partition, BLOCK_SCHEMA)
        return cls(blocks_df, points, dimensions, grouped=group is not None)

    def __enter__(self) -> Self:
        self._rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    @cached_property
    def _tasks(self) -> int:
        return self._rows.rdd.getNumPartitions()

    def _may_fetch_from_each_task(self, numbers: int) -> bool:
        return self._tasks * (numbers + TASK_RESULT_NUMBERS) <= MAX_FETCHED_NUMBERS

    def groups(self) -> list[int]:
        """Collect the sorted distinct groups. Intended for low-cardinality keys, such as days."""
        return sorted(
            row.group for row in self._rows.select("group").distinct().collect()
        )

    def of_group(self, group: int) -> "PointBlocks":
        """Filter to one group's blocks. Spark prunes the others using cached batch statistics."""
        blocks_df = self._rows.filter(col("group") == group)
        group_blocks = PointBlocks(
            blocks_df, self.points, self.dimensions, self.grouped
        )
        group_blocks._tasks = self._tasks
        return group_blocks

    def transform(self, func: Callable[[Block], Iterable[Block]]) -> "PointBlocks":
        """Lazily flat-map ``func`` over the blocks."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _encode_blocks(
                result for block in _decode_blocks(batches) for result in func(block)
            )

        blocks_df = self._rows.mapInArrow(transform_partition, self._rows.schema)
        return PointBlocks(blocks_df, self.points, self.dimensions, self.grouped)

    def prepare_search(self, centers: np.ndarray) -> tuple["PointBlocks", Callable]:
        """Return blocks and a function that finds their points' nearest centers and squared distances.

        All but the last slice of a large model are searched here, in one materialized pass each.
        The best match so far is stored after the first ``dimensions`` rows of each block.
        """
        blocks, (*earlier_slices, (last_offset, last_slice)) = self, center_slices(
            centers
        )
        for offset, center_slice in earlier_slices:
            blocks_df = blocks.transform(
                partial(_append_best_match, first=offset, centers=center_slice)
            )._rows
            blocks = PointBlocks(
                materialize(blocks_df), self.points, self.dimensions, self.grouped
            )
        return blocks, partial(_search_slice, first=last_offset, centers=last_slice)

    def fetch(self, predicate: Callable[[Block], np.ndarray]) -> Block:
        """Collect the points matching ``predicate``, deduplicated and sorted by id.

        The result is held on the driver, so only a few points should match.
        """

        def filter_block(block: Block) -> list[Block]:
            indices = np.flatnonzero(predicate(block))
            return [
                block.take(
                    indices[np.unique(block.ids[indices], return_index=True)[1]], None
                )
            ]

        blocks_df = self.transform(filter_block)._rows
        if not self._may_fetch_from_each_task(self.dimensions):
            blocks_df = blocks_df.repartition(1)
        blocks = [_to_block(*row) for row in blocks_df.collect()]
        if not blocks:
            return Block(None, np.empty(0, np.int64), np.empty((self.dimensions, 0)))
        ids = np.concatenate([block.ids for block in blocks])
        coords = np.hstack([block.coords for block in blocks])
        return Block(None, ids, coords).take(np.unique(ids, return_index=True)[1], None)

    def totals(
        self,
        func: Callable[[Block], Iterable[tuple[int, np.ndarray]]],
        shapes: Mapping[int, tuple[int, ...]],
    ) -> dict[int, np.ndarray]:
        """Apply ``func`` to each block and sum the resulting arrays by key, in one pass.

        ``shapes`` maps each key to its array shape. Keys that are never emitted get all zeros.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for block in _decode_blocks(batches):
                for key, values in func(block):
                    sums[key] = sums.get(key, 0.0) + np.ravel(values)
            if sums:
                yield pa.RecordBatch.from_pydict(
                    {"key": list(sums), "sums": list(sums.values())}
                )

        partial_sums_df = self._rows.mapInArrow(
            sum_partition, "key BIGINT, sums ARRAY<DOUBLE>"
        )
        flat_totals = {key: np.zeros(prod(shape)) for key, shape in shapes.items()}
        if self._may_fetch_from_each_task(sum(map(len, flat_totals.values()))):
            for key, sums in partial_sums_df.collect():
                flat_totals[key] += sums
        else:
            totals_df = (
                partial_sums_df.select("key", posexplode("sums"))
                .groupBy("key", "pos")
                .sum("col")
            )
            for key, position, total in totals_df.collect():
                flat_totals[key][position] = total
        return {key: flat_totals[key].reshape(shape) for key, shape in shapes.items()}

    def total(
        self, func: Callable[[np.ndarray], np.ndarray], shape: tuple = ()
    ) -> np.ndarray:
        """Apply ``func`` to each block's coordinates and sum the resulting arrays, in one pass."""
        return self.totals(lambda block: [(0, func(block.coords))], {0: shape})[0]
