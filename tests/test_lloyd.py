"""Test Lloyd's algorithm: assignment, center updates, stopping rules and empty-cluster policies."""

import os

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymeans.errors import EmptyClusterError, ModelError
from tallymeans.kmeans import blocks, grouped, scans
from tallymeans.kmeans.blocks import PointBlocks
from tallymeans.kmeans.fits import KMeansFit
from tallymeans.kmeans.history import (
    convergence_trace,
    save_history,
    with_assignment_paths,
)
from tallymeans.kmeans.lloyd import finish, fit_kmeans, kmeans_step
from tallymeans.kmeans.presets import fit_restarts, kmeans_fit_partition
from tallymeans.kmeans.seeding import init_kmeans_pp, init_random_partition
from tallymeans.kmeans.stopping import MaxShift, SmallGain, TotalShift
from tallymeans.operators.clusters import (
    center_shifts,
    cluster_summaries,
    max_rule_met,
    total_rule_met,
)
from tallymeans.operators.nearest import assign_nearest, assign_nearest_from_table
from tallymeans.plans.fitting import fit_standardized
from tallymeans.plans.restartable_fit import RestartableFit
from tallymeans.sources import models
from tallymeans.sources.models import centers_to_df
from tallymeans.sources.tables import create_local_df
from tests import brute_force
from tests.brute_force import make_points_df, collect_sorted

INITIAL_CENTERS = np.array([[0.0, 1], [4, 1], [100, 100]])


@pytest.fixture
def five_points(spark):
    return make_points_df(
        spark, [[0, 0], [0, 2], [4, 0], [4, 2], [2, 1]], ["a", "a", "ab", "b", "b"]
    )


@pytest.fixture
def slow_points():
    """Return overlapping blobs on which k-means takes dozens of iterations to converge."""
    return (
        brute_force.make_blobs(20_000, [[0, 0, 0], [2, 0, 1], [0, 3, 0]], seed=3) + 50
    )


def test_ties_resolve_to_lowest_cluster_number(five_points):
    summaries = collect_sorted(
        cluster_summaries(assign_nearest(five_points, INITIAL_CENTERS), 2)
    )
    assert summaries == [
        (0, 3, [2 / 3, 1.0], ["a", "b"]),
        (1, 2, [4.0, 1.0], ["ab", "b"]),
    ]


@pytest.mark.parametrize(
    ("policy", "center"), [("keep", [100, 100]), ("origin", [0, 0]), ("reseed", [2, 1])]
)
def test_empty_cluster_policies(five_points, policy, center):
    expected = [[2 / 3, 1], [4, 1], center]
    assert (
        kmeans_step(five_points, INITIAL_CENTERS, policy).centers.tolist() == expected
    )
    fit = fit_kmeans(five_points, INITIAL_CENTERS, max_rounds=1, on_empty=policy)
    assert fit.centers.tolist() == expected


def test_error_policy_raises_only_on_empty_cluster(five_points):
    assert kmeans_step(five_points, INITIAL_CENTERS[:2], "error").sizes.tolist() == [
        3,
        2,
    ]
    with pytest.raises(EmptyClusterError, match=r"\[2\]"):
        kmeans_step(five_points, INITIAL_CENTERS, "error")


def test_reseed_keeps_previous_centers_when_points_are_exhausted(spark):
    step = kmeans_step(
        make_points_df(spark, [[1.0]]), [[0.0], [50.0], [60.0]], "reseed"
    )
    assert step.centers.ravel().tolist() == [1, 1, 60]


@pytest.mark.parametrize("rule", [MaxShift.for_model(3, 2), TotalShift(), SmallGain()])
def test_stopping_rules_are_met_when_centers_are_unchanged(five_points, rule):
    fit = fit_kmeans(five_points, INITIAL_CENTERS, rule)
    assert (fit.n_iter, fit.converged) == (2, True)
    assert fit.rounds[-1].inertias.sum() == pytest.approx(20 / 3)


def test_center_shifts_after_first_iteration(spark, five_points):
    step = kmeans_step(five_points, INITIAL_CENTERS)
    shifts_df = center_shifts(
        centers_to_df(spark, INITIAL_CENTERS), centers_to_df(spark, step.centers)
    )
    assert tuple(shifts_df.first()) == pytest.approx((3, 2 / 3, 4 / 9))
    assert MaxShift(2 / 3).met(step) and not MaxShift(0.66).met(step)
    assert TotalShift(4 / 9).met(step) and not TotalShift(0.44).met(step)
    max_checks = [max_rule_met(col("matched"), 2, tol) for tol in (None, 0.66, 2 / 3)]
    total_checks = [total_rule_met(), total_rule_met(0.44), total_rule_met(4 / 9)]
    assert (
        tuple(shifts_df.select(*max_checks, *total_checks).first())
        == (False, False, True) * 2
    )


def test_max_rounds_limits_iterations(spark, five_points):
    assert not fit_kmeans(five_points, INITIAL_CENTERS, max_rounds=1).converged
    initial_summary = (
        fit_kmeans(five_points, INITIAL_CENTERS, max_rounds=0).summary(spark).first()
    )
    assert tuple(initial_summary) == (0, [0.0, 1.0], None, 0, False, [0.0, 1.0])
    with pytest.raises(ValueError, match="max_rounds"):
        KMeansFit(INITIAL_CENTERS, max_rounds=-1)


def test_empty_input_keeps_initial_centers(spark):
    fit = fit_kmeans(make_points_df(spark, []), INITIAL_CENTERS)
    assert fit.converged and fit.centers.tolist() == INITIAL_CENTERS.tolist()


@pytest.mark.parametrize("centers", [[], [[]], [[1.0, np.nan]], [1.0, 2.0]])
def test_rejects_invalid_centers(five_points, centers):
    with pytest.raises(ModelError):
        assign_nearest(five_points, centers)


def test_pruning_stable_points_preserves_results(spark, slow_points, monkeypatch):
    monkeypatch.setattr(scans, "MIN_NUMBERS_TO_NARROW", 0)
    history = brute_force.lloyd(slow_points, slow_points[:4])
    with (
        PointBlocks.pack(
            make_points_df(spark, slow_points).coalesce(2), 3
        ) as point_blocks,
        scans.RoundScanner(point_blocks) as scanner,
    ):
        for centers, next_centers in zip(history, history[1:]):
            totals = scanner.totals({0: centers})[0]
            sizes = np.bincount(brute_force.nearest(slow_points, centers))
            np.testing.assert_array_equal(totals[:, 3], sizes)
            np.testing.assert_allclose(
                totals[:, :3] / sizes[:, None], next_centers, rtol=1e-12
            )
            assert totals[:, 4].sum() == pytest.approx(
                brute_force.inertia(slow_points, centers)
            )
        assert 2 < scanner.full_passes < len(history) / 2


def test_fits_sharing_scans_match_independent_fits(spark, slow_points, monkeypatch):
    monkeypatch.setattr(scans, "MIN_NUMBERS_TO_NARROW", 0)
    fits = [KMeansFit(slow_points[:k]) for k in (1, 2, 3)]
    with PointBlocks.pack(
        make_points_df(spark, slow_points).coalesce(2), 3
    ) as point_blocks:
        finish(point_blocks, fits)
    for fit in fits:
        history = brute_force.lloyd(slow_points, fit.start)
        assert fit.n_iter == len(history) - 1
        np.testing.assert_allclose(fit.centers, history[-1], rtol=1e-12)


def test_pack_includes_every_batch_in_partition(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_NUMBERS", 1)
    df = spark.range(45_000, numPartitions=1).selectExpr(
        "id", "array(double(id)) AS features"
    )
    assert PointBlocks.pack(df, 1).total(np.sum) == sum(range(45_000))


def test_fit_unpersists_cached_data(spark, five_points):
    spark.catalog.clearCache()
    fit_kmeans(five_points, INITIAL_CENTERS)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_shuffled_task_results_match_direct_collect(five_points, monkeypatch):
    expected_init = collect_sorted(init_kmeans_pp(five_points, 3, 2))
    monkeypatch.setattr(blocks, "MAX_FETCHED_NUMBERS", 0)
    assert fit_kmeans(five_points, INITIAL_CENTERS).centers.tolist() == [
        [2 / 3, 1],
        [4, 1],
        [100, 100],
    ]
    assert collect_sorted(init_kmeans_pp(five_points, 3, 2)) == expected_init


def test_model_too_large_to_broadcast_is_searched_in_chunks(spark, monkeypatch):
    centers = np.tile(brute_force.make_blobs(6, [[0, 0]]), (2, 1))
    points = brute_force.make_blobs(50, [[0, 0]], seed=1)
    centers_df = centers_to_df(spark, centers)
    monkeypatch.setattr(models, "MAX_MODEL_NUMBERS", 8)
    rows = (
        assign_nearest_from_table(make_points_df(spark, points), centers_df, 2)
        .orderBy("id")
        .collect()
    )
    assert [row.cluster_no for row in rows] == brute_force.nearest(
        points, centers
    ).tolist()
    inertia = sum(row.distance**2 for row in rows)
    assert inertia == pytest.approx(brute_force.inertia(points, centers))


@pytest.mark.parametrize(
    "limit", [4, 12], ids=["centers in slices", "rounds in shares"]
)
def test_fit_and_history_are_independent_of_model_size_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(models, "MAX_MODEL_NUMBERS", limit)
    points = brute_force.make_blobs(200, [[0, 0], [3, 1]])
    df = make_points_df(spark, points).coalesce(1)
    history = brute_force.lloyd(points, points[:3])
    np.testing.assert_allclose(kmeans_step(df, points[:3]).centers, history[1])
    fit = fit_kmeans(df, points[:3], max_rounds=3)
    np.testing.assert_allclose(fit.centers, history[3])
    assignments = np.column_stack(
        [brute_force.nearest(points, centers) for centers in history[:3]]
    )
    assert [
        row[-1] for row in collect_sorted(with_assignment_paths(df, fit))
    ] == assignments.tolist()
    trace = collect_sorted(convergence_trace(df, points[:3], max_rounds=3))
    assert [row[1] for row in trace] == [
        None,
        *np.count_nonzero(np.diff(assignments), axis=0),
    ]
    inertias = [
        brute_force.within_cluster_sse(points, clusters) for clusters in assignments.T
    ]
    assert [row[2] for row in trace] == pytest.approx(inertias)


def test_seeding_and_restarts_are_independent_of_model_size_limit(spark, monkeypatch):
    df = make_points_df(
        spark, brute_force.make_blobs(20, [[0, 0], [6, 0], [0, 6]])
    ).coalesce(1)
    expected = fit_restarts(df, 3, 2, n_init=3)
    monkeypatch.setattr(models, "MAX_MODEL_NUMBERS", 14)
    actual = fit_restarts(df, 3, 2, n_init=3)
    assert actual.inertias == expected.inertias
    np.testing.assert_allclose(actual.best.centers, expected.best.centers)


def test_random_partition_history_starts_with_initial_assignments(
    spark, five_points, tmp_path
):
    fit = kmeans_fit_partition(five_points, 2, 2, seed=3)
    centers_df, members_df = save_history(five_points, fit, f"{tmp_path}/history")
    expected = collect_sorted(
        init_random_partition(five_points, 2, seed=3).select("id", "cluster_no")
    )
    assert (
        collect_sorted(members_df.filter("round_no = 0").select("id", "cluster_no"))
        == expected
    )
    sizes = np.bincount([cluster_no for _, cluster_no in expected], minlength=2)
    assert collect_sorted(centers_df)[:2] == [
        (0, j, sizes[j], fit.start[j].tolist()) for j in range(2)
    ]
    assert members_df.filter("moved IS NOT NULL").count() == 5 * fit.n_iter


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MAX_NUMBERS_IN_TASK": 200},
        {"MAX_NUMBERS_IN_TASK": 200, "MAX_GROUPS_LEFT_IN_PLACE": 1},
        {"MAX_NUMBERS_IN_TASK": 200, "MAX_NUMBERS_AT_ONCE": 4},
    ],
    ids=["all small", "few large", "many large", "in turns"],
)
def test_groups_are_fitted_independently_regardless_of_size(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(grouped, name, limit)
    monkeypatch.setattr(scans, "MIN_NUMBERS_TO_NARROW", 0)
    points = brute_force.make_blobs(24_000, [[0, 0], [4, 1]])
    initial_centers = np.array([[0.0, 1], [1, 0]])
    sites = np.concatenate(
        [np.full(22_900, -7), np.full(1000, 2**40), np.arange(100) // 3]
    )
    rows = [*zip(range(len(points)), points, sites), (-1, [9.0, 9.0], None)]
    df = create_local_df(spark, "id BIGINT, features ARRAY<DOUBLE>, site BIGINT", rows)
    results = collect_sorted(
        grouped.fit_per_group(df, "site", initial_centers, TotalShift())
    )
    assert len(results) == 2 * len(set(sites))
    for site, cluster_no, center, n, n_iter, converged in results:
        site_points = points[sites == site]
        history = brute_force.lloyd(site_points, initial_centers)
        assert (n_iter, converged) == (len(history) - 1, True)
        assert n == (brute_force.nearest(site_points, history[-2]) == cluster_no).sum()
        np.testing.assert_allclose(center, history[-1][cluster_no], atol=1e-12)


def test_standardization_gives_small_scale_features_equal_weight(spark):
    rows = [(i, 1000.0 * (i % 7), 0.001 * (i % 2), 0.1) for i in range(70)]
    df = create_local_df(
        spark, "key BIGINT, `large unit` DOUBLE, small DOUBLE, same DOUBLE", rows
    )
    initial_centers = [[2900, 0.0, 0.1], [3100, 0.001, 5]]
    summary_df = fit_standardized(
        df, ["large unit", "small", "same"], "key", initial_centers
    )
    centers = [row.center for row in summary_df.orderBy("cluster_no").collect()]
    np.testing.assert_allclose(centers, [[3000, 0.0005, 0.1], initial_centers[1]])
    summary_df = fit_standardized(
        df, ["large unit", "small"], "key", np.array(initial_centers)[:, :2]
    )
    centers = [row.center for row in summary_df.orderBy("cluster_no").collect()]
    np.testing.assert_allclose(centers, [[3000, 0], [3000, 0.001]], atol=1e-12)


def test_saved_history_is_partitioned_by_iteration(spark, five_points, tmp_path):
    fit = fit_kmeans(five_points, [[0, 1], [1, 1]])
    centers_df, _ = save_history(five_points, fit, f"{tmp_path}/history")
    partition_df = spark.read.parquet(f"{tmp_path}/history/members/round_no=1")
    assert collect_sorted(partition_df) == [
        (i, cluster_no, None) for i, cluster_no in enumerate([0, 0, 1, 1, 1])
    ]
    assert centers_df.filter(col("round_no") == 1).count() == 2


@pytest.mark.parametrize("pause_after", [0, 2])
def test_resumed_fit_matches_uninterrupted_fit(spark, tmp_path, pause_after):
    points = brute_force.make_blobs(300, [[0, 0], [3, 1]])
    df = make_points_df(spark, points).coalesce(1)
    checkpoint_dir = tmp_path / "fit"
    history = brute_force.lloyd(points, points[:2])
    RestartableFit.begin(spark, str(checkpoint_dir), KMeansFit(points[:2])).run(
        df, pause_after
    )
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in checkpoint_dir.glob("*.json")
    }
    assert len(checkpoint_mtimes) == pause_after + 1
    # Simulate a checkpoint truncated by a crash mid-write.
    (checkpoint_dir / f"_{pause_after + 1:010d}.json.draft").write_text('{"number": ')

    fit = RestartableFit(spark, str(checkpoint_dir)).run(df)
    np.testing.assert_allclose(
        [step.centers for step in fit.rounds], history[1:], atol=1e-12
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in checkpoint_mtimes.items()
    )

    files = os.listdir(checkpoint_dir)
    assert (
        RestartableFit(spark, str(checkpoint_dir)).run(df).centers.tolist()
        == fit.centers.tolist()
    )
    assert os.listdir(checkpoint_dir) == files
