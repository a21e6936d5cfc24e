"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallymeans.llm import byte_bpe
from tallymeans.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    read_vocabulary,
)
from tallymeans.llm.queries import BYTE_BPE_RANKS_FILE, byte_token_round_trips
from tallymeans.llm.tokenizing import resolve_tokenizer_path
from tallymeans.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    read_table_rows,
)


def make_tiktoken_encoder(vocabulary: list[bytes]):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> list[bytes]:
    return read_vocabulary(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))


def test_query_digests_match_tiktoken(spark, small_tables, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        ids = encode(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sort_rows(byte_token_round_trips(spark, small_tables)) == sort_rows(expected)


@pytest.mark.parametrize("name", [BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_round_trips_edge_cases_and_long_words_across_blocks(spark, monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "COMMON_WORDS", 1000)
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 20_000)
    rng = random.Random(1)
    vocabulary = read_vocabulary(resolve_tokenizer_path(name))
    alphabets = (
        "ab",
        "etaoinshr",
        "01",
        "=-.",
        "é日本🙂",
        " \n\t'sa1.\u00a0\x1c\u2028",
    )
    texts = [
        "".join(rng.choices(a, k=k))
        for a in alphabets
        for k in (2, 3, 9, 200, 201, 2000)
    ]
    rows = [
        *enumerate([*texts, "a" * 100_001, " " * 5000, "ha" * 4000]),
        *make_edge_case_documents(),
    ]
    encoded_df = encode_texts(documents(spark, rows), vocabulary)
    encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert sort_rows(
        encoded_df.select("*", decode_ids(col("ids"), vocabulary))
    ) == sort_rows(expected)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s*|\s+"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\xa0\u1680\u2003\u3000'sa1.é€", max_size=12), min_size=1
    )
)
def test_chunked_pretokenization_matches_regex_on_full_text(pattern, texts):
    words, word_ids, offsets = byte_bpe.find_words(pa.array(texts), pattern)
    actual = [
        [words[i].as_py().decode() for i in ids]
        for ids in np.split(word_ids, offsets[1:-1])
    ]
    assert actual == [regex.findall(pattern, text) for text in texts]


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(
    spark, vocabulary
):
    id_lists = [
        [vocabulary.index(b"\xc3")],
        [],
        None,
        [0, None],
        [-1],
        [len(vocabulary)],
    ]
    ids_df = create_local_df(spark, "ids ARRAY<INT>", [[ids] for ids in id_lists])
    decoded = ids_df.select(decode_ids(col("ids"), vocabulary)).collect()
    assert [row[0] for row in decoded] == [b"\xc3", b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).collect() == []
