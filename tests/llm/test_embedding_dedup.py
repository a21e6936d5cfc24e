"""Tests for rotated binary quantization and embedding deduplication against brute force."""

import numpy as np
import pytest

from tallymeans.llm import embedding_dedup
from tallymeans.llm.embedding_dedup import near_duplicate_vectors
from tallymeans.llm.queries import embedding_duplicates
from tallymeans.llm.rotated_codes import (
    Quantizer,
    find_cells_to_probe,
    find_nearest_cells,
)
from tallymeans.llm.vectors import normalize_rows, random_rotation
from tests.llm.corpora import (
    embeddings,
    sort_rows,
    find_connected_components,
    read_table_rows,
    make_invalid_vectors,
)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    unit_vectors = normalize_rows(np.array([row[1] for row in rows], float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return [
        (i, int(n) - 1, component_ids[i], i == component_ids[i])
        for i, n in zip(ids, adjacency.sum(axis=1))
    ]


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = normalize_rows(
        noise - unit_vectors * np.vecdot(noise, unit_vectors)[:, None]
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.standard_normal((4, 48)))
    center = np.full((1, 48), 0.05)
    queries = make_vectors_at_cosine(unit_vectors, [0.0, 0.5, 0.9, 0.99], rng)
    residuals, std_errors = [], []
    for _ in range(600):
        quantizer = Quantizer(center, random_rotation(48, 64, rng))
        cosines, std_error = quantizer.estimator(
            quantizer.encode(unit_vectors, [0] * 4), cell=0
        )(queries)
        residuals.append(cosines - queries @ unit_vectors.T)
        std_errors.append(std_error)
    assert np.abs(np.mean(residuals, axis=0)).max() < 0.015
    assert np.mean(np.abs(residuals) <= 3.5 * np.array(std_errors)) > 0.999
    assert np.mean(std_errors) < 0.12


def test_query_matches_brute_force(spark, small_tables):
    expected = brute_force_dedup(
        read_table_rows(small_tables, "embeddings", "vec_id", "embedding")
    )
    assert sort_rows(embedding_duplicates(spark, small_tables)) == sort_rows(expected)


def test_finds_pairs_just_above_threshold_and_none_below(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 50)
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.standard_normal((1500, 64)))
    neighbors = make_vectors_at_cosine(
        unit_vectors, [0.9001, 0.8999] * 750, rng
    ) * rng.uniform(0.1, 9, (1500, 1))
    result_df = near_duplicate_vectors(
        embeddings(spark, list(enumerate(np.vstack((unit_vectors, neighbors)))))
    )
    match_counts = np.array([row[1] for row in sort_rows(result_df)])
    assert match_counts[0::2].mean() > 0.98 and match_counts.max() == 1
    assert not match_counts[1::2].any()


@pytest.mark.parametrize("dimensions", [8, 64])
def test_finds_all_pairs_when_table_is_much_larger_than_sample(
    spark, monkeypatch, dimensions
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 50)
    rng = np.random.default_rng(4)
    unit_vectors = normalize_rows(rng.standard_normal((3000, dimensions)))
    vectors = np.vstack(
        (unit_vectors, make_vectors_at_cosine(unit_vectors, 0.9001, rng))
    )
    rows = list(enumerate(vectors.astype(np.float32)))
    result_df = near_duplicate_vectors(embeddings(spark, rows), sample_size=560)
    assert sort_rows(result_df) == sort_rows(brute_force_dedup(rows))


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_probing_covers_similar_pairs_and_prunes_distant_cells(threshold):
    rng = np.random.default_rng(5)
    row_ids = np.arange(20_000)
    centers = normalize_rows(rng.standard_normal((40, 3))) * rng.uniform(
        0.5, 1, (40, 1)
    )
    left = normalize_rows(rng.standard_normal((len(row_ids), 3)))
    right = make_vectors_at_cosine(left, threshold, rng)
    left_cells = find_nearest_cells(left, centers)
    right_cells = find_nearest_cells(right, centers)
    left_probes = find_cells_to_probe(left, left_cells, centers, threshold)
    right_probes = find_cells_to_probe(right, right_cells, centers, threshold)
    assert (left_probes[row_ids, right_cells] | right_probes[row_ids, left_cells]).all()
    assert left_probes.mean() < 0.5


def test_handles_edge_cases_duplicates_and_dense_clusters_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 200)
    monkeypatch.setattr(embedding_dedup, "TILE_RESIDENT_NUMBERS", 32 * 50)
    monkeypatch.setattr(embedding_dedup, "TILE_VISITOR_NUMBERS", 32 * 200)
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.standard_normal((400, 32)))
    dense_cluster = make_vectors_at_cosine(
        unit_vectors[[0] * 400], rng.uniform(0.93, 0.9999, 400), rng
    )
    vectors = np.vstack(
        (unit_vectors, dense_cluster, unit_vectors[[1] * 300], dense_cluster[:9])
    )
    rows = list(enumerate(vectors.astype(np.float32)))
    rows += [rows[7], (8, -rows[8][1])]
    invalid_rows = [*make_invalid_vectors(32), (None, rows[0][1])]
    expected = brute_force_dedup(rows) + [
        (vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows
    ]
    result_df = near_duplicate_vectors(embeddings(spark, rows + invalid_rows))
    assert sort_rows(result_df) == sort_rows(expected)


def test_empty_input_returns_no_duplicates(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []
