"""Tests for multi-index hashing and nearest neighbor search against brute force."""

import numpy as np
import pytest

from tallymeans.llm import neighbor_search
from tallymeans.llm.hamming_codes import MultiIndexHash, hamming_distances
from tallymeans.llm.neighbor_search import build_neighbor_index
from tallymeans.llm.queries import nearest_embeddings
from tests.llm.corpora import (
    embeddings,
    sort_rows,
    read_table_rows,
    make_invalid_vectors,
)


def validate_and_compute_recall(results, rows: list[tuple]) -> float:
    """Validate ranks and scores, then return recall@20 with every 20th row as a query."""
    vectors, results = np.array(
        [vector for _, vector in sorted(rows)], float
    ), sort_rows(results)
    query_ids = range(0, len(vectors), 20)
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, 21)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in results] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in results], rel=1e-12
    )
    ground_truth = set()
    for query_id in query_ids:
        order = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), stable=True)
        ground_truth |= {
            (query_id, neighbor_id) for neighbor_id in order[order != query_id][:20]
        }
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


@pytest.mark.parametrize("k, margin", [(1, 0), (5, 0), (5, 3), (20, 11), (5000, 0)])
def test_probing_retrieves_all_codes_within_hamming_radius(k, margin):
    codes = np.random.default_rng(1).integers(1 << 64, size=(3010, 2), dtype=np.uint64)
    index = MultiIndexHash(codes[10:])
    for code in codes[:20]:
        distances = hamming_distances(codes[10:], code)
        expected = np.flatnonzero(distances <= np.sort(distances)[:k][-1] + margin)
        assert sorted(index.search(code, k, margin)) == expected.tolist()


def test_query_recall_is_at_least_90_percent(spark, small_tables):
    rows = read_table_rows(small_tables, "embeddings", "vec_id", "embedding")
    assert (
        validate_and_compute_recall(nearest_embeddings(spark, small_tables), rows)
        >= 0.9
    )


def test_recall_holds_across_shards_with_duplicates_and_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbor_search, "SHARD_ROWS", 2000)
    monkeypatch.setattr(neighbor_search, "QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 48)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    df = embeddings(spark, rows + make_invalid_vectors(48))
    index = build_neighbor_index(df, sample_size=2000)
    assert (
        validate_and_compute_recall(index.search(df.filter("vec_id % 20 = 0")), rows)
        >= 0.9
    )


def test_small_index_returns_all_candidates_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (1, [-1, 0]),
        (1, [-1, 0]),
        (None, [9, 0]),
    ]
    df = embeddings(spark, rows)
    result_df = build_neighbor_index(df).search(df.filter("vec_id = 0"))
    assert sort_rows(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_empty_index_returns_no_neighbors(spark):
    index = build_neighbor_index(embeddings(spark, []))
    assert index.search(embeddings(spark, [(0, [1.0])])).collect() == []
