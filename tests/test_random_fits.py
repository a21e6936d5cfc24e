"""Test randomly initialized fits against a single-machine k-means reference implementation."""

from collections import Counter

import numpy as np
import pytest

from tallymeans.errors import TooFewPointsError
from tallymeans.kmeans import presets
from tallymeans.kmeans.stopping import SmallGain
from tallymeans.plans.file_clusters import cluster_files
from tallymeans.plans.fitting import fit_on_sample
from tallymeans.queries import inputs, random_fits, sql, words
from tallymeans.sources.tables import create_local_df
from tests import brute_force
from tests.brute_force import (
    converged_inertias,
    inertia,
    load_points,
    rows_to_matrix,
    collect_sorted,
)
from tests.comparing import run_sql

EMBEDDINGS_SQL = """(
    SELECT vec_id AS id, embedding::DOUBLE[] AS f, label FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"""


@pytest.fixture(params=["small_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_converged(points, centers):
    assert inertia(points, brute_force.lloyd_step(points, centers)) > 0.99 * inertia(
        points, centers
    )


def assert_inertia_matches(points, rows):
    sq_distances = brute_force.squared_distances(points, rows_to_matrix(rows))
    clusters = sq_distances.argmin(axis=1)
    assert [row.n for row in rows] == np.bincount(
        clusters, minlength=len(rows)
    ).tolist()
    expected = np.bincount(clusters, sq_distances.min(axis=1), len(rows))
    np.testing.assert_allclose([row.inertia for row in rows], expected)


def test_variant_comparison_matches_individual_fits(spark, data_dir):
    _, points, _ = load_points(sql.SPECIMENS, data_dir)
    comparison_rows = random_fits.compare_kmeans_variants(spark, data_dir).collect()
    for name, query in [
        ("partition", random_fits.kmeans_fit_partition),
        ("sample", random_fits.kmeans_fit_sample),
        ("auto", random_fits.kmeans_fit_auto),
    ]:
        rows = [row for row in comparison_rows if row.variant_name == name]
        assert_inertia_matches(points, rows)
        assert_converged(points, rows_to_matrix(rows))
        np.testing.assert_allclose(
            rows_to_matrix(query(spark, data_dir).collect()), rows_to_matrix(rows)
        )
    assert inertia(points, rows_to_matrix(rows)) <= 1.05 * min(
        converged_inertias(points, 3)
    )


def test_fit_on_samples_is_evaluated_on_full_dataset(spark, data_dir):
    _, points, _ = load_points(sql.SPECIMENS, data_dir)
    rows = random_fits.kmeans_fit_on_samples(spark, data_dir).collect()
    assert_inertia_matches(points, rows)
    full_fit_centers = brute_force.lloyd(points, inputs.model(spark, data_dir, "k3"))[
        -1
    ]
    assert inertia(points, rows_to_matrix(rows)) <= 1.05 * inertia(
        points, full_fit_centers
    )


def test_fit_on_small_sample_approximates_full_fit(spark):
    points = brute_force.make_blobs(20_000, [[0, 0], [5, 0], [0, 5]])
    initial_centers = [[1, 1], [3, 0], [0, 3]]
    rows = fit_on_sample(
        brute_force.make_points_df(spark, points), initial_centers, 100
    ).collect()
    full_fit_inertia = inertia(points, brute_force.lloyd(points, initial_centers)[-1])
    assert sum(row.n for row in rows) == len(points)
    assert (
        1.0001 * full_fit_inertia
        < sum(row.inertia for row in rows)
        <= 1.05 * full_fit_inertia
    )


def test_embedding_clusters_match_reference_with_same_initial_centers(spark, data_dir):
    ids, points, labels = load_points(EMBEDDINGS_SQL, data_dir)
    rows = sorted(random_fits.cluster_embeddings(spark, data_dir).collect())
    history = brute_force.lloyd(
        points, points[np.searchsorted(ids, [r.start_vec_id for r in rows])]
    )
    clusters = brute_force.nearest(points, history[-2])
    assert len({row.start_vec_id for row in rows}) == 10
    for row in rows:
        in_cluster = clusters == row.cluster_no
        assert (row.n, row.n_iter, row.converged) == (
            in_cluster.sum(),
            len(history) - 1,
            True,
        )
        assert row.labels == "+".join(
            map(str, sorted(set(labels[in_cluster]) - {None}))
        )
        expected = ((points[in_cluster] - history[-1][row.cluster_no]) ** 2).sum()
        assert row.inertia == pytest.approx(expected, abs=1e-9)


def test_best_of_restarts(spark, data_dir):
    _, points, _ = load_points(sql.WIDE_POINTS, data_dir)
    rows = collect_sorted(random_fits.kmeans_best_of_restarts(spark, data_dir))
    _, _, _, coordinates, inertias, is_best = np.array(rows).T.reshape(6, 10, 16, 32)
    expected_inertias = [inertia(points, centers) for centers in coordinates]
    np.testing.assert_allclose(inertias[:, 0, 0], expected_inertias)
    assert np.flatnonzero(is_best[:, 0, 0]).tolist() == [inertias[:, 0, 0].argmin()]
    assert min(expected_inertias) <= 1.05 * np.median(converged_inertias(points, 16))
    for centers in coordinates:
        assert_converged(points, centers)


def test_restarts_continue_to_convergence_after_premature_stop(spark, monkeypatch):
    points = brute_force.make_blobs(400, [[0, 0], [6, 0], [0, 6]])
    poor_initial_centers = np.array([[-3.0, -3], [-2, -2], [-1, -1.5]])
    monkeypatch.setattr(presets, "spread_out_starts", lambda *_: [poor_initial_centers])
    df = brute_force.make_points_df(spark, points)
    restarts = presets.fit_restarts(df, 3, 2, n_init=1, stop=SmallGain(1.0))
    assert [step.number for step in restarts.best.rounds] == list(
        range(1, restarts.best.n_iter + 1)
    )
    assert restarts.best.n_iter > 1
    assert restarts.inertias == [pytest.approx(inertia(points, restarts.best.centers))]
    assert_converged(points, restarts.best.centers)
    assert_converged(
        points, presets.kmeans_fit_auto(df, 3, 2, stop=SmallGain(1.0)).centers
    )


def test_fit_with_many_centers(spark, data_dir):
    _, points, _ = load_points(sql.WIDE_POINTS, data_dir)
    rows = collect_sorted(random_fits.kmeans_many_centers(spark, data_dir))
    _, _, centers, sizes = np.array(rows).T.reshape(4, 100, 32)
    expected = np.bincount(brute_force.nearest(points, centers), minlength=100)
    assert sizes[:, 0].tolist() == expected.tolist()
    assert inertia(points, centers) <= 1.15 * np.median(converged_inertias(points, 100))


def test_suggested_labels_are_majority_labels_of_low_inertia_clusters(spark, data_dir):
    ids, points, labels = load_points(sql.WIDE_POINTS, data_dir)
    rows = sorted(random_fits.label_from_clusters(spark, data_dir).collect())
    assert [(row.point_id, row.label) for row in rows] == list(zip(ids, labels))
    clusters = np.array([row.cluster_no for row in rows])
    assert brute_force.within_cluster_sse(points, clusters) <= 1.15 * np.median(
        converged_inertias(points, 24)
    )
    for row in rows:
        label_counts = Counter(filter(None, labels[clusters == row.cluster_no]))
        majority_label = min(
            label_counts, key=lambda name: (-label_counts[name], name), default=None
        )
        assert row.suggested_label == majority_label


def test_auto_fit_with_fewer_distinct_points_than_centers(spark):
    points_df = brute_force.make_points_df(spark, [[1.0], [1.0], [2.0]]).coalesce(1)
    with pytest.raises(TooFewPointsError):
        presets.kmeans_fit_auto(points_df, 3, 1)
    fit = presets.kmeans_fit_auto(points_df, 3, 1, n_init=2, allow_fewer=True)
    assert sorted(fit.centers.ravel()) == [1, 2]


def test_auto_fit_finds_small_outlying_cluster(spark):
    points = np.vstack(
        [brute_force.make_blobs(20_000, [[0, 0], [6, 0]]), [[900, 900], [905, 900]]]
    )
    fit = presets.kmeans_fit_auto(brute_force.make_points_df(spark, points), 3, 2)
    expected = [[0, 0], [6, 0], [902.5, 900]]
    np.testing.assert_allclose(sorted(fit.centers.tolist()), expected, atol=0.1)


def test_files_are_clustered_by_term_frequency(spark, data_dir):
    counts_by_file: dict[int, Counter] = {}
    for row in run_sql(f"SELECT file_id, word FROM {sql.WORDS}", data_dir).to_pylist():
        counts_by_file.setdefault(row["file_id"], Counter())[row["word"]] += 1

    def rank_words(file_ids):
        counts = sum((counts_by_file[file_id] for file_id in file_ids), Counter())
        return sorted(counts, key=lambda word: (counts[word], word), reverse=True)

    rows = words.cluster_files_by_words(spark, data_dir).collect()
    assert {row.file_id: row.n_words for row in rows} == {
        f: n.total() for f, n in counts_by_file.items()
    }
    vocabulary = rank_words(counts_by_file)[:50]
    points = np.array(
        [
            [counts_by_file[row.file_id][w] / row.n_words for w in vocabulary]
            for row in rows
        ]
    )
    clusters = np.array([row.cluster_no for row in rows])
    assert brute_force.within_cluster_sse(points, clusters) <= 1.1 * np.median(
        converged_inertias(points, 4)
    )
    for cluster_no in set(clusters):
        cluster_rows = [row for row in rows if row.cluster_no == cluster_no]
        assert {row.cluster_word for row in cluster_rows} == {
            rank_words(row.file_id for row in cluster_rows)[0]
        }


def test_cluster_word_can_be_out_of_vocabulary(spark):
    rows = [(1, "a a a a b b b"), (2, "a a a b b b"), (3, "rare rare odd"), (4, " ")]
    clustered_df = cluster_files(
        create_local_df(spark, "file_id BIGINT, line STRING", rows), 2, 2
    )
    assert collect_sorted(clustered_df.drop("cluster_no")) == [
        (1, 7, "a"),
        (2, 6, "a"),
        (3, 3, "rare"),
    ]
