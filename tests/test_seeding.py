"""Test the sampling distribution of each initializer and its determinism across partitionings."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tallymeans.errors import TooFewPointsError
from tallymeans.kmeans import seeding
from tallymeans.kmeans.blocks import Block
from tallymeans.numerics.kernels import find_nearest_centers
from tallymeans.queries import sql
from tallymeans.queries import seeding as queries
from tests import brute_force
from tests.brute_force import make_points_df, collect_sorted


class InMemoryPointBlocks:
    """In-memory fake of ``PointBlocks`` for sampling thousands of times without Spark jobs."""

    def __init__(self, points, ids=None):
        coords = np.asarray(points, dtype=float).T
        self.block = Block(
            None, np.arange(coords.shape[1]) if ids is None else ids, coords
        )
        self.dimensions = len(coords)
        self.passes = 0
        self.most_fetched = 0

    def total(self, aggregate_fn):
        self.passes += 1
        return aggregate_fn(self.block.coords)

    def prepare_search(self, centers):
        return self, lambda coords: find_nearest_centers(coords, centers)

    def fetch(self, select_fn):
        selected = self.block.take(select_fn(self.block), None)
        self.passes += 1
        self.most_fetched = max(self.most_fetched, len(selected.ids))
        return selected.take(np.unique(selected.ids, return_index=True)[1], None)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: seeding.init_random_partition(df, 3, seed).drop("features"),
        lambda df, seed: seeding.init_random_sample(df, 5, seed),
        lambda df, seed: seeding.init_kmeans_pp(df, 5, 2, seed).select(
            "cluster_no", "id"
        ),
    ],
    ids=["partition", "sample", "kmeans++"],
)
def test_initialization_depends_on_seed_not_partitioning(spark, draw):
    df = make_points_df(spark, brute_force.make_blobs(200, [[0, 0]]))
    baseline = collect_sorted(draw(df.coalesce(1), 1))
    assert (
        collect_sorted(draw(df.repartition(7).sortWithinPartitions(desc("id")), 1))
        == baseline
    )
    assert collect_sorted(draw(df.coalesce(1), -2)) != baseline


def test_random_partition_is_uniform_and_independent(spark, medium_tables):
    ids, _, labels = brute_force.load_points(sql.SPECIMENS, medium_tables)
    assigned_ids, clusters = np.array(
        collect_sorted(queries.init_random_partition(spark, medium_tables))
    ).T
    assert assigned_ids.tolist() == ids.tolist()
    for subset in [clusters, *(clusters[labels == label] for label in set(labels))]:
        assert (
            np.abs(np.bincount(subset, minlength=3) - len(subset) / 3).max()
            <= 3 * len(subset) ** 0.5
        )
    assert (
        abs((clusters[1:] == clusters[:-1]).sum() - len(ids) / 3) <= 3 * len(ids) ** 0.5
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_random_sample_is_uniform_without_replacement(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids, points, _ = brute_force.load_points(sql.SPECIMENS, data_dir)
    rows = queries.init_random_sample(spark, data_dir).collect()
    indices = np.searchsorted(ids, [row.specimen_id for row in rows])
    assert [row.cluster_no for row in rows] == list(range(100)) and len(
        set(indices)
    ) == 100
    np.testing.assert_array_equal(
        brute_force.rows_to_matrix(rows, "x"), points[indices]
    )
    assert 25 <= (indices < len(ids) / 2).sum() <= 75


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_kmeans_pp_reports_correct_squared_distances_and_costs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids, points, _ = brute_force.load_points(sql.SPECIMENS, data_dir)
    rows = queries.init_kmeans_pp(spark, data_dir).collect()
    indices = np.searchsorted(ids, [row.specimen_id for row in rows])
    min_sq_distances = np.minimum.accumulate(
        brute_force.squared_distances(points, points[indices]), axis=1
    )
    np.testing.assert_allclose([row.cost for row in rows], min_sq_distances.sum(axis=0))
    selected_weights = min_sq_distances[indices[1:], range(19)]
    assert rows[0].gap is None and selected_weights.all()
    np.testing.assert_allclose([row.gap for row in rows[1:]], selected_weights)
    weights = min_sq_distances[:, :19]
    assert (
        0.25
        < np.mean((weights * (weights < selected_weights)).sum(0) / weights.sum(0))
        < 0.75
    )


@pytest.mark.parametrize("shortlist", [2, 2048])
def test_kmeans_pp_matches_theoretical_distribution(monkeypatch, shortlist):
    monkeypatch.setattr(seeding, "SHORTLIST_SIZE", shortlist)
    points = np.array([[0.0], [1], [3], [4], [7]])
    n_trials = 4000
    sq_distances = brute_force.squared_distances(points, points)
    second_center_probs = sq_distances / sq_distances.sum(axis=1, keepdims=True)
    weights = np.minimum(sq_distances[:, None], sq_distances[None, :])
    expected = (
        n_trials
        / 5
        * second_center_probs[..., None]
        * weights
        / weights.sum(axis=2, keepdims=True)
    )
    observed = np.zeros_like(expected)
    for seed in range(n_trials):
        observed[
            tuple(seeding.draw_spread_out(InMemoryPointBlocks(points), 3, seed).ids)
        ] += 1
    in_support = expected > 0
    assert not observed[~in_support].any()
    # 98.4 is the 99.9th percentile of the chi-square distribution with 59 degrees of freedom.
    assert ((observed - expected)[in_support] ** 2 / expected[in_support]).sum() < 98.4


def test_kmeans_pp_bounds_passes_and_collected_points():
    blocks = InMemoryPointBlocks(brute_force.make_blobs(200_000, np.eye(4) * 5))
    assert len(set(seeding.draw_spread_out(blocks, 100).ids)) == 100
    assert blocks.passes <= 6 and blocks.most_fetched < 1.2 * seeding.SHORTLIST_SIZE


def test_kmeans_pp_handles_duplicate_ids():
    points = np.repeat([[0.0], [1.0], [5.0]], 100_000, axis=0)
    blocks = InMemoryPointBlocks(points, ids=points.ravel().astype(np.int64))
    assert sorted(seeding.draw_spread_out(blocks, 9).ids) == [0, 1, 5]
    assert blocks.passes < 20


def test_initialization_raises_on_too_few_points(spark):
    points_df = make_points_df(spark, [[1.0], [1.0], [2.0]])
    assert seeding.init_random_sample(points_df, 3).count() == 3
    with pytest.raises(TooFewPointsError):
        seeding.init_random_sample(points_df, 4)
    with pytest.raises(TooFewPointsError, match="2 distinct"):
        seeding.init_kmeans_pp(points_df, 3, 1)
