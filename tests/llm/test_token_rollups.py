"""Test incrementally maintained token rollups against totals computed from scratch."""

from functools import partial

import pytest
from pyspark.sql.functions import lit, octet_length
from tokenizers import Tokenizer

from tallymeans.errors import BadInputError
from tallymeans.llm.queries import WORD_TOKENIZER_FILE
from tallymeans.llm.token_rollups import TokenRollups, count_tokens
from tallymeans.llm.tokenizing import token_count, resolve_tokenizer_path
from tallymeans.sources.journal import Journal
from tallymeans.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    with_conflicting_columns,
)

INITIAL_LOAD_ROWS = [
    ("web", "en", "v1", None, 10),
    ("web", "en", "v1", None, 10),
    ("web", "de", "v1", None, 2**40),
    (None, None, None, None, 0),
    ("web", "en", "v1", None, None),
]
EXPECTED_INITIAL_ROLLUP = [
    (None, None, None, 1, 0),
    ("web", "de", "v1", 1, 2**40),
    ("web", "en", "v1", 2, 20),
]


def make_changes_df(spark, rows):
    key_schema = "source STRING, lang STRING, tokenizer_version STRING"
    schema = f"{key_schema}, old_tokens BIGINT, new_tokens BIGINT"
    return with_conflicting_columns(create_local_df(spark, schema, rows)).withColumn(
        "n_docs", lit(7)
    )


def test_commit_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    rollups = TokenRollups(spark, str(tmp_path))
    assert (
        rollups.commit(make_changes_df(spark, []), "empty")
        and rollups.totals().collect() == []
    )
    assert (
        rollups.commit(make_changes_df(spark, INITIAL_LOAD_ROWS), "load")
        and sort_rows(rollups.totals()) == EXPECTED_INITIAL_ROLLUP
    )
    change_rows = [("web", "de", "v1", 2**40, None), ("web", "en", "v1", 10, 4)]
    change_rows += [("b", "en", "v1", None, 3)]
    assert rollups.commit(make_changes_df(spark, change_rows), 7)

    reopened = TokenRollups(spark, str(tmp_path))
    assert not reopened.commit(make_changes_df(spark, INITIAL_LOAD_ROWS), "load")
    assert not reopened.commit(make_changes_df(spark, change_rows), 7)
    expected = [
        EXPECTED_INITIAL_ROLLUP[0],
        ("b", "en", "v1", 1, 3),
        ("web", "en", "v1", 2, 14),
    ]
    assert sort_rows(reopened.totals()) == expected
    grand_totals_df = reopened.subtotals().filter("all_sources AND all_langs")
    assert sort_rows(
        grand_totals_df.select("tokenizer_version", "n_docs", "n_tokens")
    ) == [
        (None, 1, 0),
        ("v1", 3, 17),
    ]


def test_failed_or_rejected_commit_leaves_state_unchanged(spark, tmp_path, monkeypatch):
    def fail_append(*_):
        raise OSError("stopped before the commit")

    rollups = TokenRollups(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", fail_append)
        rollups.commit(make_changes_df(spark, INITIAL_LOAD_ROWS), "load")
    with pytest.raises(BadInputError):
        rollups.commit(make_changes_df(spark, [("web", "en", "v1", 10, 12)]), "load")
    assert (
        rollups.commit(make_changes_df(spark, INITIAL_LOAD_ROWS), "load")
        and sort_rows(rollups.totals()) == EXPECTED_INITIAL_ROLLUP
    )


def test_token_counts_match_reference_tokenizer_on_edge_cases(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    rows = make_edge_case_documents()
    encode = Tokenizer.from_file(path).encode
    counters = {
        "words": partial(token_count, tokenizer_path=path),
        "bytes": octet_length,
    }
    docs_df = documents(spark, rows).withColumns(
        {"source": lit("web"), "lang": lit("en")}
    )
    expected = [
        (doc_id, "web", "en", version, len(tokens))
        for doc_id, text in rows
        for version, tokens in [
            ("words", encode(text or "", add_special_tokens=False)),
            ("bytes", (text or "").encode()),
        ]
    ]
    assert sort_rows(count_tokens(docs_df, counters)) == sort_rows(expected)
