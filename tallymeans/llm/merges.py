"""Ranked merges for byte-level BPE, implemented as folds with Spark's higher-order functions.

Spark interprets these functions, which makes arithmetic far cheaper than slicing arrays. Each
token is therefore packed into one integer and stays in the array slot of its first byte.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    call_function,
    coalesce,
    decode,
    from_json,
    get,
    lit,
    map_from_arrays,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallymeans.functions.vectors import constant_array

# Slot layout, from high to low bits: the rank of the merge with the next token, the token's start
# and end offsets in the word, and its id. The minimum slot is therefore the next merge to apply.
RANK_AT, START_AT, END_AT = 36, 28, 20
ID_LIMIT = 1 << END_AT
NO_MERGE = ID_LIMIT << RANK_AT
START_BITS = 255 << START_AT
END_BITS = 255 << END_AT
ID_BITS = ID_LIMIT - 1

LONG_WORD_BYTES = 200
NUM_RANK_BUCKETS = 32_749


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, by folding an empty array."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _if(condition: Column, then: Column | None, otherwise: Column) -> Column:
    """Build a SQL ``if``, which is cheaper to interpret than ``when`` and ``otherwise``."""
    return call_function("if", condition, lit(then), otherwise)


def _build_rank_map(ids: dict[bytes, int]) -> Column:
    """Build a constant lookup from a pair of token ids to the rank of their merged token.

    Map lookups in Spark are linear scans, so the map is split into buckets.
    """
    buckets = [[] for _ in range(NUM_RANK_BUCKETS)]
    for token, rank in ids.items():
        for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
            if left in ids and right in ids:
                pair_key = ids[left] * ID_LIMIT + ids[right]
                buckets[pair_key % NUM_RANK_BUCKETS].append(pair_key * ID_LIMIT + rank)
    return transform(
        from_json(lit(json.dumps(buckets)), "array<array<bigint>>"),
        lambda bucket: map_from_arrays(
            transform(bucket, lambda entry: shiftright(entry, END_AT)),
            transform(bucket, _get_token_id),
        ),
    )


def _lookup_merge_rank(ranks: Column, left_id: Column, right_id: Column) -> Column:
    """Return the merge rank of two token ids, or ``ID_LIMIT`` if they cannot be merged."""
    pair_key = shiftleft(left_id, END_AT) + right_id
    return coalesce(ranks[pair_key % NUM_RANK_BUCKETS][pair_key], lit(ID_LIMIT))


def _get_token_id(slot: Column) -> Column:
    return slot.bitwiseAND(ID_BITS)


def _apply_best_merge(ranks: Column, slots: Column, _: Column) -> Column:
    """Apply a word's lowest-rank merge. Once no merges remain, unpack the slots to token ids."""

    def get_next_slot(slot: Column) -> Column:
        return get(slots, shiftright(slot.bitwiseAND(END_BITS), END_AT).cast("int"))

    def is_adjacent(left: Column, right: Column) -> Column:
        return (
            shiftright(right, START_AT - END_AT).bitwiseXOR(left).bitwiseAND(END_BITS)
            == 0
        )

    def pack_rank(left_id: Column, right_id: Column) -> Column:
        return shiftleft(_lookup_merge_rank(ranks, left_id, right_id), RANK_AT)

    def apply_merge(min_slot: Column) -> Column:
        merged_id = shiftright(min_slot, RANK_AT)
        right_slot = get_next_slot(min_slot)
        span = min_slot.bitwiseAND(START_BITS) + right_slot.bitwiseAND(END_BITS)

        def update_slot(slot: Column) -> Column:
            unranked = slot.bitwiseAND(START_BITS | END_BITS | ID_BITS)
            merged = (
                pack_rank(merged_id, _get_token_id(get_next_slot(right_slot)))
                + span
                + merged_id
            )
            unmerged = _if(
                is_adjacent(slot, min_slot),
                pack_rank(_get_token_id(slot), merged_id) + unranked,
                slot,
            )
            is_removed = slot.isNull() | is_adjacent(min_slot, slot)
            return _if(is_removed, None, _if(slot == min_slot, merged, unmerged))

        final_ids = transform(array_compact(slots), _get_token_id)
        return _if(min_slot < NO_MERGE, transform(slots, update_slot), final_ids)

    return _if(slots[0] < ID_LIMIT, slots, _let(array_min(slots), apply_merge))


def _apply_min_rank_merges(ranks: Column, state: Column, _: Column) -> Column:
    """Apply all lowest-rank merges at once, so a very long word does not need one step per byte."""

    def apply_merges(pair_ranks: Column, min_rank: Column) -> Column:
        marks = transform(
            pair_ranks, lambda rank: when(rank == min_rank, "x").otherwise(".")
        )
        # From left to right, each marked token merges with the next, even if that is marked too.
        marks = split(regexp_replace(array_join(marks, ""), "x.", "x-"), "")
        merged = zip_with(
            state.ids,
            marks,
            lambda token_id, mark: when(mark == ".", token_id).when(
                mark == "x", min_rank
            ),
        )
        ids = when(min_rank < ID_LIMIT, array_compact(merged)).otherwise(state.ids)
        return struct(ids.alias("ids"), min_rank.alias("least"))

    pair_ranks_expr = transform(
        state.ids,
        lambda token_id, i: _lookup_merge_rank(ranks, token_id, get(state.ids, i + 1)),
    )
    next_state = _let(
        pair_ranks_expr,
        lambda pair_ranks: _let(
            array_min(pair_ranks), partial(apply_merges, pair_ranks)
        ),
    )
    return when(state.least < ID_LIMIT, next_state).otherwise(state)


def _apply_bpe_merges(ranks: Column, vocabulary_size: int, ids: Column) -> Column:
    """Apply all BPE merges to a word's byte-level ids and return the resulting token ids."""

    def init_slot(token_id: Column, i: Column) -> Column:
        rank = shiftleft(_lookup_merge_rank(ranks, token_id, get(ids, i + 1)), RANK_AT)
        return (
            rank
            + shiftleft(i.cast("bigint"), START_AT)
            + shiftleft(i + 1, END_AT)
            + token_id
        )

    short_word_ids = aggregate(
        ids, transform(ids, init_slot), partial(_apply_best_merge, ranks)
    )
    long_word_state = aggregate(
        F.slice(ids, 1, vocabulary_size),
        struct(ids.alias("ids"), lit(0).cast("bigint").alias("least")),
        partial(_apply_min_rank_merges, ranks),
    )
    merged = when(size(ids) <= LONG_WORD_BYTES, short_word_ids).otherwise(
        long_word_state.ids
    )
    return merged.cast("array<int>")


def encode_words(words: Column, vocabulary: Sequence[bytes]) -> Column:
    """Encode a large array of non-empty binary words into one array of token ids per word."""
    ids = {token: rank for rank, token in enumerate(vocabulary)}
    byte_ids = constant_array(np.array([ids[bytes([byte])] for byte in range(256)]))

    def to_byte_ids(word: Column) -> Column:
        chars = split(decode(word, "ISO-8859-1"), "")
        return transform(chars, lambda char: byte_ids[F.ascii(char)])

    def encode_all(ranks: Column) -> Column:
        apply_merges = partial(_apply_bpe_merges, ranks, len(vocabulary))
        return transform(words, lambda word: _let(to_byte_ids(word), apply_merges))

    return _let(_build_rank_map(ids), encode_all)
