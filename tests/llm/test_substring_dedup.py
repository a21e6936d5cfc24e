"""Test the run-length index and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymeans.llm import substring_dedup
from tallymeans.llm.arrays import lengths_to_offsets
from tallymeans.llm.queries import repeated_passages
from tallymeans.llm.run_index import RunLengthIndex
from tallymeans.llm.substring_dedup import mark_duplicate_spans, remove_duplicate_spans
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_documents,
    generate_random_text,
    read_table_rows,
)


def find_repeated_spans(rows: list[tuple], min_length: int) -> list[list[tuple]]:
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for pos in range(len(content) - min_length + 1):
            first_doc_ids.setdefault(content[pos : pos + min_length], doc_id)
    spans = []
    for doc_id, content in contents:
        duplicate_mask = bytearray(len(content))
        for pos in range(len(content) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[content[pos : pos + min_length]] < doc_id:
                duplicate_mask[pos : pos + min_length] = b"x" * min_length
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans


def assert_spans_match_brute_force(spark, rows: list[tuple], min_length: int) -> None:
    marked_rows = mark_duplicate_spans(documents(spark, rows), min_length).collect()
    actual = [
        (row.doc.doc_id, row.doc.text, list(map(tuple, row.spans)))
        for row in marked_rows
    ]
    expected = (
        (*row, spans) for row, spans in zip(rows, find_repeated_spans(rows, min_length))
    )
    assert sort_rows(actual) == sort_rows(expected)


def build_run_index(passages: list[bytes], depth: int) -> RunLengthIndex:
    data = np.frombuffer(b"".join(passages), np.uint8)
    return RunLengthIndex(
        data, lengths_to_offsets([len(passage) for passage in passages]), depth
    )


SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=40
).map(bytes)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4),
    SMALL_ALPHABET_BYTES,
    st.integers(1, 12),
)
def test_matching_statistics_returns_longest_indexed_prefix_lengths(
    passages, stream, depth
):
    stream = (stream + b"c" + b"".join(passages)) * 5
    expected = [
        sum(
            any(stream[pos : pos + length] in passage for passage in passages)
            for length in range(1, min(depth, len(stream) - pos) + 1)
        )
        for pos in range(len(stream))
    ]
    actual = build_run_index(passages, depth).matching_statistics(
        np.frombuffer(stream, np.uint8)
    )
    assert actual.tolist() == expected


def test_duplicate_passages_add_few_index_runs():
    passage = generate_random_text(300, seed=1).encode()
    assert (
        len(build_run_index([passage] * 50, 50).starts)
        <= len(build_run_index([passage], 50).starts) + 4
    )


def test_repeated_passages_matches_brute_force(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(rows, find_repeated_spans(rows, 50)):
        content = bytearray(text.encode())
        original_size = len(content)
        for start, end in reversed(spans):
            del content[start:end]
        digest = hashlib.sha256(content).hexdigest()
        expected.append(
            (doc_id, original_size, original_size - len(content), len(spans), digest)
        )
    assert sort_rows(repeated_passages(spark, small_tables)) == sort_rows(expected)


def test_handles_edge_cases_and_skew_across_chunks_shards_and_tiles(spark, monkeypatch):
    for name in ("PIECE_BYTES", "SHARD_BYTES", "MAX_INDEX_BYTES", "STREAM_BYTES"):
        monkeypatch.setattr(substring_dedup, name, 3000)
    shared_passage = generate_random_text(40, seed=1)
    long_text = generate_random_text(3000, seed=2)
    texts = [
        f"{generate_random_text(9, seed, 3)} {shared_passage} {generate_random_text(9, -seed - 1, 3)}"
        for seed in range(150)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 20, seed=3),
        "a" * 49,
        "a" * 4000,
        "a" * 50,
        "a" * 49,
        "a" * 500,
    ]
    # Matches must not cross document boundaries.
    texts += ["0123456789" * 4, "ABCDEFGHIJ" * 4, "0123456789" * 4 + "ABCDEFGHIJ" * 4]
    assert_spans_match_brute_force(
        spark, [*enumerate(texts), *make_edge_case_documents()], 50
    )


def test_hash_collisions_do_not_change_spans(spark, monkeypatch):
    original_find_anchors = substring_dedup._find_anchors
    rng = random.Random(1)

    def find_anchors_with_collisions(*args, **kwargs):
        anchors = original_find_anchors(*args, **kwargs)
        return anchors._replace(keys=anchors.keys % 251)

    monkeypatch.setattr(substring_dedup, "_find_anchors", find_anchors_with_collisions)
    texts = ["".join(rng.choices("ab", k=30)) for _ in range(20)]
    assert_spans_match_brute_force(spark, list(enumerate(texts)), 9)


def test_span_removal_preserves_multibyte_characters_and_other_columns(spark):
    passage = generate_random_text(30, seed=1)
    # On each side, the two documents have different characters that share the byte next to the passage.
    docs_df = documents(
        spark, [(1, f"é{passage}é"), (2, f"ĩ{passage}è"), (3, passage), (4, None)]
    )
    deduplicated_df = remove_duplicate_spans(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, f"é{passage}é"), (2, "ĩè"), (3, ""), (4, None)]
    assert sort_rows(deduplicated_df) == sort_rows(documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
