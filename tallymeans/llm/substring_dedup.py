"""Exact substring deduplication across documents, using sharded run-length indexes.

A *window* is ``min_bytes`` consecutive bytes, and its *anchor* is its minimizer: the smallest hash
among its byte n-grams. Equal windows have equal anchors. An anchor's *owner* is the first document
that contains it.

1. Windows whose anchor occurs in multiple documents are shuffled to their owner's shard. Adjacent
   windows of a duplicated passage have the same owner, so the passage is shuffled as one row.
2. Each shard builds a run-length index of its owners' passages, streams the later passages through
   it, and marks the windows whose matching statistic reaches ``min_bytes``.
3. A window that is not found in its owner may still be duplicated among later documents. These few
   windows are retried, with the hash of the whole window as the anchor, until none remain.

Hashes are only used for partitioning; every removal is an exact byte match. A passage is indexed
once regardless of how many documents repeat it, and matching is split across tasks by data size.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymeans.errors import require_at_least
from tallymeans.llm.arrays import (
    expand_ranges,
    from_binary,
    lengths_to_offsets,
    runs,
    slice_by_weight,
    to_binary,
)
from tallymeans.llm.fingerprints import (
    FingerprintTotals,
    estimate_num_blocks,
    map_with_totals,
)
from tallymeans.llm.run_index import RunLengthIndex
from tallymeans.llm.scratch import store_step
from tallymeans.llm.texts import select_texts
from tallymeans.llm.tiles import JoinSide, map_tiles
from tallymeans.sources.workspace import keeping_only_result

PIECE_BYTES = 256 << 10
BLOCK_BYTES = 3 << 20
SHARD_BYTES = 384 << 10
MAX_INDEX_BYTES = 1 << 20
STREAM_BYTES = 4 << 20
CACHED_WINDOWS = 1 << 15

# Chunk schema: ``bytes`` at offset ``start`` in a text. ``text_key`` distinguishes texts that
# share a ``doc_id``.
PIECE = "doc_id BIGINT, text_key BIGINT, start BIGINT, bytes BINARY"


class _MinimizerRuns(NamedTuple):
    """Runs of a block's windows that share an anchor: hash, doc id, start offset and window count."""

    keys: np.ndarray
    values: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def _compute_window_minimizers(
    data: np.ndarray, window: int, gram: int, multipliers: np.ndarray
) -> np.ndarray:
    """Return the minimum hash over the ``gram``-byte substrings of each window of ``data``."""
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=1) * multipliers[-1]
    words ^= words >> 32
    hashes = np.zeros(len(data) - gram + 1, np.uint64)
    for offset in {*range(0, gram - 8, 8), gram - 8}:
        hashes += words[offset : offset + len(hashes)] * multipliers[offset]
    covered, grams_per_window = 1, window - gram + 1
    while step := min(covered, grams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _get_window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Flag the positions where a full window starts. Chunks must be at least ``window`` bytes."""
    is_valid = np.ones(offsets[-1], dtype=bool)
    is_valid[offsets[1:, None] - np.arange(1, window)] = False
    return is_valid


def _find_anchors(
    pieces: pa.Table, window: int, gram: int, seed: int
) -> _MinimizerRuns:
    data, offsets = from_binary(pieces["bytes"])
    multipliers = (
        np.random.default_rng(seed).integers(1 << 64, size=gram, dtype=np.uint64) | 1
    )
    anchors = np.zeros(len(data), np.uint64)
    for pos in range(0, len(data) - window + 1, CACHED_WINDOWS):
        minimizers = _compute_window_minimizers(
            data[pos : pos + CACHED_WINDOWS + window - 1], window, gram, multipliers
        )
        anchors[pos : pos + len(minimizers)] = minimizers
    is_valid = _get_window_start_mask(offsets, window)
    anchors *= is_valid
    starts, window_counts = runs(anchors, is_valid)
    starts, window_counts = starts[is_valid[starts]], window_counts[is_valid[starts]]
    doc_ids = pieces["doc_id"].to_numpy()[np.searchsorted(offsets, starts, "right") - 1]
    return _MinimizerRuns(anchors[starts], doc_ids[:, None], starts, window_counts)


def _slice_chunks(
    pieces: pa.Table,
    first: np.ndarray,
    lengths: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.Table:
    """Extract sub-chunks by start offset and length in the concatenated bytes of ``pieces``."""
    data, offsets = from_binary(pieces["bytes"])
    row_indices = np.searchsorted(offsets, first, "right") - 1
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(row_indices),
            "text_key": pieces["text_key"].take(row_indices),
            "start": pieces["start"].to_numpy()[row_indices]
            + first
            - offsets[row_indices],
            "bytes": to_binary(
                data[expand_ranges(first, lengths)], lengths_to_offsets(lengths)
            ),
            **extra_columns,
        }
    )


def _find_shared_passages(
    pieces: pa.Table, anchors: _MinimizerRuns, totals: FingerprintTotals, window: int
) -> pa.Table:
    """Return the maximal runs of windows whose anchors are shared and have the same ``owner``."""
    owners = totals.values[:, 0]
    is_shared = totals.elsewhere | (owners != anchors.values[:, 0])
    is_shared |= np.isin(anchors.keys, anchors.keys[is_shared & ~totals.elsewhere])
    starts = anchors.first[is_shared]
    window_counts = anchors.windows[is_shared]
    owners = owners[is_shared]
    skipped_bytes = starts - lengths_to_offsets(window_counts)[:-1]
    group_starts, _ = runs(owners, skipped_bytes)
    lengths = np.add.reduceat(window_counts, group_starts) + window - 1
    return _slice_chunks(
        pieces, starts[group_starts], lengths, owner=owners[group_starts]
    )


def _match_against_index(owned: pa.Table, later: pa.Table, window: int) -> pa.Table:
    """Match ``later`` passages against ``owned``, returning matched spans and unresolved chunks."""
    stream, offsets = from_binary(later["bytes"])
    is_match = np.zeros(len(stream), dtype=bool)
    if later.num_rows:
        for row_slice in slice_by_weight(
            np.diff(from_binary(owned["bytes"])[1]), MAX_INDEX_BYTES
        ):
            index = RunLengthIndex(
                *from_binary(owned["bytes"][row_slice]), depth=window
            )
            is_match |= index.matching_statistics(stream) == window
    is_valid = _get_window_start_mask(offsets, window)
    starts, window_counts = runs(is_match, is_valid)
    starts, lengths = (
        starts[is_valid[starts]],
        window_counts[is_valid[starts]] + window - 1,
    )
    return _slice_chunks(
        later, starts, lengths * ~is_match[starts], matched=lengths * is_match[starts]
    )


def _run_match_round(pieces: DataFrame, window: int, gram: int, seed: int) -> DataFrame:
    num_bytes = octet_length("bytes")
    passages = store_step(
        map_with_totals(
            pieces,
            estimate_num_blocks(pieces, num_bytes, BLOCK_BYTES),
            partial(_find_anchors, window=window, gram=gram, seed=seed),
            np.minimum,
            partial(_find_shared_passages, window=window),
            f"{PIECE}, owner BIGINT",
        )
    )
    is_owned = col("doc_id") == col("owner")
    num_shards = estimate_num_blocks(passages.filter(is_owned), num_bytes, SHARD_BYTES)
    passages = passages.withColumn("cell", pmod(xxhash64("owner"), lit(num_shards)))
    passage_key = struct("doc_id", "text_key", "start")
    # A later passage must be compared with all its owner's passages, so never split the owner side.
    result_df = map_tiles(
        JoinSide(passages.filter(is_owned), passage_key, lit(0)),
        JoinSide(passages.filter(~is_owned), passage_key, num_bytes / STREAM_BYTES),
        partial(_match_against_index, window=window),
        f"{PIECE}, matched BIGINT",
    )
    return store_step(result_df)


def _chunk_documents(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-size chunks that overlap so each window is in exactly one chunk."""
    content = col("text").cast("binary")
    texts = select_texts(docs).filter(
        col("doc_id").isNotNull() & (length(content) >= window)
    )
    starts = sequence(lit(0), length(content) - window, lit(PIECE_BYTES))
    keyed_df = texts.select("doc_id", xxhash64("text").alias("text_key"), "text")
    return keyed_df.withColumn("start", explode(starts)).select(
        "doc_id",
        "text_key",
        col("start").cast("bigint"),
        substring(content, col("start") + 1, PIECE_BYTES + window - 1).alias("bytes"),
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each text."""
    window_spec = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("end", col("start") + col("matched"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "text_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id", "text_key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


@keeping_only_result
def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    pending_chunks = _chunk_documents(docs, window)
    matches = None
    for round_no in count():
        gram = window if round_no else max(8, window // 2 + 2)
        result_df = _run_match_round(pending_chunks, window, gram, seed=round_no)
        matches = result_df if matches is None else matches.unionByName(result_df)
        pending_chunks = result_df.filter("matched = 0").drop("matched")
        if pending_chunks.isEmpty():
            return _merge_overlapping_spans(matches.filter("matched > 0"))


def mark_duplicate_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct, with the ``spans`` that repeat earlier text.

    A UTF-8 byte is a duplicate if it lies within ``min_bytes`` consecutive bytes that also occur in
    a document with a smaller ``doc_id``. ``spans`` lists the maximal runs of such bytes in order,
    as ``start`` (zero-based) and ``end`` (exclusive). Matches never cross document boundaries.

    Null text is treated as empty. Rows with the same id are not matched against each other. Rows
    with a null id are excluded from matching and have no spans. Empty input gives an empty result.
    """
    require_at_least(8, min_bytes=min_bytes)
    spans_df = _find_duplicate_spans(docs, min_bytes)
    keyed_df = docs.select(
        struct("*").alias("doc"),
        col("doc_id").cast("bigint"),
        xxhash64(coalesce("text", lit(""))).alias("text_key"),
    )
    marked_df = keyed_df.join(spans_df, ["doc_id", "text_key"], "left")
    return marked_df.select("doc", coalesce("spans", array()).alias("spans"))


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove the sorted ``spans`` from binary ``content``."""
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], length(content).cast("bigint"))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(content, start + 1, end - start)
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")


def _trim_to_char_boundaries(content: Column, span: Column) -> Column:
    """Shrink a span so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(position: Column, direction: int) -> Column:
        # A UTF-8 character has up to three continuation bytes, in the range 0x80 to 0xBF.
        candidates = [position + direction * step for step in range(4)]
        is_continuation = (
            substring(content, pos + 1, 1).between(b"\x80", b"\xbf")
            for pos in candidates
        )
        return coalesce(
            *(when(~flag, pos) for flag, pos in zip(is_continuation, candidates)),
            position,
        )

    return struct(
        find_boundary(span.start, 1).alias("start"),
        find_boundary(span.end, -1).alias("end"),
    )


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans found by :func:`mark_duplicate_spans` from ``text``, keeping every row.

    Partially duplicated characters are kept, so the text remains valid UTF-8. Null text stays
    null, and all other columns pass through unchanged regardless of their names.
    """
    content = col("doc.text").cast("binary")
    marked_df = mark_duplicate_spans(docs, min_bytes)
    marked_df = marked_df.withColumn(
        "spans", transform("spans", partial(_trim_to_char_boundaries, content))
    )
    deduplicated_text = remove_spans(content, col("spans")).cast("string")
    text = when(size("spans") > 0, deduplicated_text).otherwise(col("doc.text"))
    return marked_df.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )
