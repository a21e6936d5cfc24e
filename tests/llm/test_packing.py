"""Test chunking against the reference tokenizer and packing against naive best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymeans.errors import BadInputError
from tallymeans.llm.packing import pack_sequences, plan_slots, tokenize_and_chunk
from tallymeans.llm.queries import (
    WORD_TOKENIZER_FILE,
    packed_documents,
    build_sequence_layout,
)
from tallymeans.llm.tokenizing import (
    BatchTokenizer,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tallymeans.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)


def split_into_chunks(
    rows: list[tuple], tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def compute_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def validate_and_compute_loads(slots) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=200))
def test_slot_plan_matches_best_fit_decreasing(lengths):
    slots = [
        (
            run.first_sequence + rank // run.per_sequence,
            run.first_offset + rank % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(Counter(lengths), 20)
        for rank in range(run.count)
    ]
    assert validate_and_compute_loads(slots) == compute_best_fit_loads(lengths, 20)


def test_slot_plan_stays_small_for_a_trillion_chunks():
    counts = np.random.default_rng(1).integers(10**9, size=2048).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 2048)) < 20_000


def test_packed_documents_matches_reference_tokenizer_and_best_fit(spark, small_tables):
    rows = packed_documents(spark, small_tables).collect()
    texts = read_table_rows(small_tables, "documents", "doc_id", "text")
    chunks = split_into_chunks(texts, WORD_TOKENIZER_FILE, 2048)
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    loads = validate_and_compute_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == compute_best_fit_loads([row.length for row in rows], 2048)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunking_handles_edge_case_documents(spark, name):
    rows = [*make_edge_case_documents(), (1, "a " * 63), (2, "a " * 64)]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(name), capacity=64
    )
    assert sort_rows(chunks_df) == sort_rows(split_into_chunks(rows, name, 64))


def test_batch_tokenizer_matches_reference_on_random_unicode():
    rng = random.Random(1)
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    alphabet = [*map(chr, range(0x600)), *"  ..,,'sSeEσΣ" * 60]
    texts = ["".join(rng.choices(alphabet, k=300)) for _ in range(300)]
    batch = pa.record_batch({"text": texts})
    ((_, ids, offsets),) = BatchTokenizer(read_tokenizer_json(path)).encode(batch)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


def test_skewed_lengths_and_duplicate_rows_get_unique_slots(
    spark, without_adaptive_plans
):
    rows = [(i, 0, 3 if i % 2 else 1 + i % 10) for i in range(900)] + [
        (None, 0, 4)
    ] * 50
    chunks_df = with_conflicting_columns(
        create_local_df(spark, "doc_id BIGINT, piece INT, length INT", rows)
    )
    packed_df = pack_sequences(chunks_df, capacity=10)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    loads = validate_and_compute_loads(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert loads == compute_best_fit_loads([row[2] for row in rows], 10)


def test_rejects_null_and_out_of_range_lengths(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)]
    with pytest.raises(BadInputError, match="3 pieces"):
        pack_sequences(
            create_local_df(spark, "doc_id BIGINT, piece INT, length INT", rows),
            capacity=10,
        )


def test_empty_input_produces_no_sequences(spark):
    assert build_sequence_layout(documents(spark, [])).collect() == []
