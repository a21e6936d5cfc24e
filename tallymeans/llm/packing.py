"""Best-fit packing of tokenized documents into training sequences, using a length histogram.

The packing plan is built from the histogram, so its size depends on the sequence capacity rather
than the corpus size. Chunks are then assigned to slots by their rank among chunks of equal length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymeans.errors import BadInputError, require_at_least
from tallymeans.functions.vectors import constant_array
from tallymeans.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_binary,
)
from tallymeans.llm.scratch import store_step
from tallymeans.llm.texts import select_texts
from tallymeans.llm.tokenizing import BatchTokenizer, read_tokenizer_json
from tallymeans.sources.tables import create_local_df

MAX_ROWS_PER_RANGE = 1_000_000
RANDOM_KEY_RANGE = 1 << 62


class SlotAllocation(NamedTuple):
    """The slots allocated to ``count`` chunks of one ``length``, starting at rank ``first_rank``.

    Each sequence from ``first_sequence`` onward holds ``per_sequence`` of these chunks, starting at
    ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots by best-fit decreasing, filling runs of equally full sequences in bulk."""
    # Each entry describes a run: (free capacity, first sequence id, number of sequences).
    open_runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length in sorted(histogram, reverse=True):
        assigned = 0
        while remaining := histogram[length] - assigned:
            free_space, first_id, available = open_runs.pop(
                bisect_left(open_runs, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    assigned,
                    used * per_sequence,
                    per_sequence,
                    first_id,
                    capacity - free_space,
                )
            )
            assigned += used * per_sequence
            insort(open_runs, (free_space - per_sequence * length, first_id, used))
            if used < available:
                insort(open_runs, (free_space, first_id + used, available - used))
    return plan


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split only those over ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (bytes of little-endian unsigned 32-bit integers). Null or empty text
    gives one chunk with only the end id. Every row is treated as a document, even if its id is null
    or duplicated.
    """
    require_at_least(1, capacity=capacity)
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = map(BatchTokenizer(tokenizer_json).encode, batches)
        for batch, ids, offsets in chain.from_iterable(encoded):
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            num_chunks = -(-doc_lengths // capacity)
            doc_idx = lengths_to_parent_indices(num_chunks)
            chunk_idx = expand_ranges(np.zeros_like(num_chunks), num_chunks)
            chunk_lengths = np.minimum(
                capacity, doc_lengths[doc_idx] - chunk_idx * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": chunk_lengths,
                    "ids": to_binary(
                        ids.astype("<u4"), lengths_to_offsets(chunk_lengths)
                    ),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return select_texts(docs).mapInArrow(chunk_batches, schema)


def _with_ranks(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign 0-based ranks within each ``length``, ordered by the random key ``draw``.

    To avoid skew, frequent lengths are range-partitioned by ``draw``. Each range is ranked
    independently, then offset by the row count of the preceding ranges.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_range = min(
        MAX_ROWS_PER_RANGE, sum(histogram.values()) // (4 * num_partitions) + 1
    )
    range_widths = np.full(max(histogram, default=0) + 1, RANDOM_KEY_RANGE)
    for length, count in histogram.items():
        range_widths[length] //= count // rows_per_range + 1
    df = df.withColumn("width", constant_array(range_widths)[col("length")])
    df = df.withColumn("share", expr("draw DIV width"))

    offset = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - col(
        "count"
    )
    range_offsets = df.groupBy("length", "share").count().withColumn("earlier", offset)
    row_number = F.row_number().over(
        Window.partitionBy("length", "share").orderBy("draw")
    )
    ranked = df.withColumn("place", row_number).join(range_offsets, ["length", "share"])
    return ranked.select(
        "row", "length", (col("earlier") + col("place") - 1).alias("rank")
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int = 2048,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack chunks by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Chunks of
    equal length are ordered deterministically by a hash of ``key_columns``, and duplicate rows each
    get a slot. All input columns are preserved, except that existing ``sequence_id`` and ``offset``
    columns are replaced. A length that is null or outside 1 to ``capacity`` raises
    :class:`BadInputError`. Empty input returns no rows.
    """
    require_at_least(1, capacity=capacity)
    materialized = store_step(chunks.drop("sequence_id", "offset"))
    keyed_chunks = materialized.select(
        struct("*").alias("row"),
        when(col("length").between(1, capacity), col("length"))
        .cast("int")
        .alias("length"),
        pmod(xxhash64(*key_columns), lit(RANDOM_KEY_RANGE)).alias("draw"),
    )
    histogram = dict(keyed_chunks.groupBy("length").count().collect())
    if None in histogram:
        raise BadInputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    schema = ", ".join(f"{name} BIGINT" for name in SlotAllocation._fields)
    plan = create_local_df(chunks.sparkSession, schema, plan_slots(histogram, capacity))
    joined = _with_ranks(keyed_chunks, histogram).join(broadcast(plan), "length")
    return joined.filter("rank >= first_rank AND rank < first_rank + count").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
