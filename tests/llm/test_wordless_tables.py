"""Test that every document operator handles a table with only null or empty text."""

import pytest

from tallymeans.llm import queries
from tallymeans.sources.tables import create_local_df, table_path
from tests.llm.corpora import documents, sort_rows


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (queries.packed_documents, "length", 1),
        (queries.language_model_scores, "n_tokens", 1),
        (queries.repeated_passages, "n_removed", 0),
        (queries.similar_documents, "n_shingles", 0),
        (queries.quality_scores, "predicted", 1),
        (queries.byte_token_round_trips, "n_tokens", 0),
    ],
)
def test_returns_one_row_per_null_or_empty_document(
    spark, tmp_path, query, column, expected
):
    docs_df = documents(
        spark, [(doc_id, "" if doc_id % 2 else None) for doc_id in range(6)]
    )
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))
    labels_df = create_local_df(
        spark, "doc_id BIGINT, quality INT", [(i, 1) for i in (*range(6), None)]
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    result_df = query(spark, str(tmp_path)).select("doc_id", column)
    assert sort_rows(result_df) == [(doc_id, expected) for doc_id in range(6)]
