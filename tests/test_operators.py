"""Test ranking, joins, medians and cluster reports, including code paths for large inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tallymeans.kmeans.quality import compute_quality_scores, compute_silhouette_scores
from tallymeans.operators import joins, labels, medians, profiles
from tallymeans.operators.agreement import compute_label_agreement
from tallymeans.operators.clusters import cluster_means
from tallymeans.operators.nearest import assign_nearest
from tallymeans.operators.ranking import top_n_per_group
from tallymeans.queries import cluster_reports, inputs, sql
from tallymeans.sources.tables import create_local_df
from tests import brute_force
from tests.brute_force import make_points_df, collect_sorted


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_encode_labels_with_small_and_large_dictionaries(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    names = [
        "b",
        "a",
        None,
        "b",
        "",
        "\U0001f33f",
        "\N{FULLWIDTH ASTERISK}",
        "b",
        "b",
        "b",
    ]
    df = create_local_df(spark, "id INT, kind STRING", list(enumerate(names)))
    encoded_df = labels.encode_labels(
        df, labels.build_label_dictionary(df, "kind"), "id"
    )
    assert [code for _, _, code in collect_sorted(encoded_df)] == [
        1,
        0,
        -1,
        1,
        -1,
        3,
        2,
        1,
        1,
        1,
    ]


def test_salted_join_spreads_skewed_key_across_partitions(
    spark, monkeypatch, without_adaptive_plans
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    facts_df = spark.range(3000).selectExpr(
        "id", "if(id < 2000, 1, if(id < 2900, NULL, id)) AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = joins.salted_join(facts_df, lookup_df, "key", "id")
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            n
            for _, n in collect_sorted(joined_df.groupBy(spark_partition_id()).count())
        )
        < 900
    )


@pytest.mark.parametrize("dimensions", [2, 300])
def test_cluster_means_in_low_and_high_dimensions(spark, dimensions):
    points = brute_force.make_blobs(30, [range(dimensions)])
    names = np.array(list("aab") * 10)
    means = collect_sorted(
        cluster_means(make_points_df(spark, points, names), dimensions, ["label"])
    )
    assert [row[:2] for row in means] == [("a", 20), ("b", 10)]
    for name, _, total, center in means:
        np.testing.assert_allclose(total, points[names == name].sum(axis=0))
        np.testing.assert_allclose(center, points[names == name].mean(axis=0))


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(spark, limit):
    df = spark.range(4000).selectExpr("id", "int(id > 1) AS key")
    expected = [(1 - i, 0, i + 1) for i in range(2)] + [
        (3999 - i, 1, i + 1) for i in range(limit)
    ]
    assert collect_sorted(top_n_per_group(df, ["key"], [desc("id")], limit)) == sorted(
        expected
    )


@pytest.mark.parametrize("buckets", [4, medians.BUCKETS])
def test_exact_medians(spark, monkeypatch, buckets):
    monkeypatch.setattr(medians, "BUCKETS", buckets)
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=101),
        rng.lognormal(sigma=3, size=100),
        np.array([2.5]),
        np.array([1.0, 2.0]),
        np.array([0.0, 7.0, 7.0, 7.0, 7.0, 9.0]),
        np.array([-1.7e308, 1.0, np.nextafter(1.0, 2), 3.0, 1.7e308]),
        np.array([0.0, 5e-324, 1e-323]),
    ]
    rows = [
        (group_no, value) for group_no, group in enumerate(groups) for value in group
    ]
    group_stats = {
        i: (len(group), group.min(), group.max()) for i, group in enumerate(groups)
    }
    actual = medians.exact_medians(
        create_local_df(spark, "group_no INT, value DOUBLE", rows), group_stats
    )
    assert actual == {
        group_no: np.median(group) for group_no, group in enumerate(groups)
    }


def test_equal_distances_give_no_outliers(spark):
    points_df = make_points_df(spark, [[0.1]] * 10 + [[50.0]] * 20 + [[59.0]]).coalesce(
        1
    )
    outliers_df = profiles.cluster_outliers(assign_nearest(points_df, [[0.0], [50.0]]))
    assert [row.id for row in outliers_df.collect()] == [30]


def test_silhouette_scores_match_pairwise_computation(spark):
    points = np.vstack(
        [brute_force.make_blobs(60, [[0, 0], [3, 1]]), [[0.5, 0.5]] * 3, [[40, 40]]]
    )
    centers = np.array([[0, 0], [3, 1], [-90, 0], [39, 39]])
    clusters = brute_force.nearest(points, centers)
    sq_distances = brute_force.squared_distances(points, points)
    scores = np.zeros(len(points))
    for i, cluster_no in enumerate(clusters[:-1]):
        a = sq_distances[i, clusters == cluster_no].sum() / (
            (clusters == cluster_no).sum() - 1
        )
        b = min(
            sq_distances[i, clusters == j].mean() for j in set(clusters) - {cluster_no}
        )
        scores[i] = (b - a) / max(a, b)
    expected = [
        (j, (clusters == j).sum(), scores[clusters == j].mean()) for j in (0, 1, 3)
    ]
    np.testing.assert_allclose(
        collect_sorted(
            compute_silhouette_scores(make_points_df(spark, points), centers)
        ),
        expected,
    )
    assert collect_sorted(
        compute_silhouette_scores(make_points_df(spark, points), centers[:1])
    ) == [(0, 64, 0.0)]


def test_quality_scores_are_null_on_division_by_zero(spark):
    points_df = make_points_df(spark, [[0.1]] * 3 + [[5.7]] * 7).coalesce(1)
    models = {"one": np.array([[0.0], [99.0]]), "two": np.array([[0.0], [5.0]])}
    one_cluster, two_clusters = compute_quality_scores(points_df, models).collect()
    assert (
        one_cluster.n_clusters,
        one_cluster.calinski_harabasz,
        one_cluster.davies_bouldin,
    ) == (1, None, None)
    assert (
        two_clusters.within_sum,
        two_clusters.calinski_harabasz,
        two_clusters.davies_bouldin,
    ) == (0.0, None, 0.0)


@pytest.mark.parametrize(
    ("names", "split", "lumped"),
    [
        ("aabb", (4, 1.0, 1.0, 1.0), (4, 0.5, 0.0, 0.0)),
        ("abab", (4, 0.5, -0.5, 0.0), (4, 0.5, 0.0, 0.0)),
        ("aaaa", (4, 1.0, 0.0, 0.0), (4, 1.0, None, None)),
        ([None, "", None, ""], (0, None, None, None), (0, None, None, None)),
    ],
)
def test_label_agreement_matches_hand_computed_scores(spark, names, split, lumped):
    points_df = make_points_df(spark, [[0], [1], [8], [9]], list(names))
    scores_df = compute_label_agreement(
        points_df, {"split": np.array([[0], [9]]), "lumped": np.array([[0]])}
    )
    actual = {row.model_name: row[1:] for row in scores_df.collect()}
    assert actual == {"split": pytest.approx(split), "lumped": pytest.approx(lumped)}


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_approx_distance_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, points, _ = brute_force.load_points(sql.SPECIMENS, data_dir)
    distances = np.sqrt(
        brute_force.squared_distances(points, inputs.model(spark, data_dir, "k4"))
    )
    rows = collect_sorted(cluster_reports.approx_distance_quantiles(spark, data_dir))
    assert len(rows) == 3 * len(set(distances.argmin(axis=1)))
    for cluster_no, pct, n, distance in rows:
        cluster_distances = np.sort(
            distances[distances.argmin(axis=1) == cluster_no, cluster_no]
        )
        ranks = np.flatnonzero(cluster_distances == distance) + 1
        assert (
            n == len(cluster_distances)
            and np.abs(ranks - n * pct / 100).min() <= n / 1000 + 1
        )
