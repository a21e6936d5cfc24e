"""Test that the numeric kernels run inside tasks stay exact despite their optimizations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallymeans.numerics import kernels
from tallymeans.numerics.center_index import CenterIndex
from tallymeans.numerics.reclustering import recluster
from tests import brute_force


@st.composite
def points_and_centers(draw):
    """Generate points and centers on a small scaled and offset grid, where ties are common."""
    dimensions = draw(st.integers(1, 5))
    scale = draw(st.sampled_from([1e-170, 1e-3, 0.1, 1.0, 1e120]))
    offset = draw(st.sampled_from([0.0, 7.3, 1e9]))

    def draw_grid_points(max_points):
        shape = draw(st.integers(1, max_points)), dimensions
        return (
            draw(arrays(np.int64, shape, elements=st.integers(-3, 3))) + offset
        ) * scale

    return draw_grid_points(30), draw_grid_points(20)


@given(points_and_centers())
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_nearest_center_search_matches_brute_force(case):
    points, centers = case
    sq_distances = brute_force.squared_distances(points, centers)
    results = kernels.find_nearest_centers(points.T, centers), CenterIndex(
        centers
    ).search(points.T)
    for clusters, costs, *_ in results:
        np.testing.assert_array_equal(clusters, sq_distances.argmin(axis=1))
        np.testing.assert_array_equal(costs, sq_distances.min(axis=1))


@given(points_and_centers())
@settings(deadline=None, database=None, derandomize=True)
def test_margins_are_lower_bounds(case):
    points, centers = case
    distances = np.sort(np.sqrt(brute_force.squared_distances(points, centers)))
    exact_margins = distances[:, 1] - distances[:, 0] if len(centers) > 1 else np.inf
    assert (kernels.compute_margins(points.T, centers) <= exact_margins).all()


@pytest.mark.parametrize("k", [255, 256, 257, 513])
def test_ties_among_many_centers_resolve_to_lowest_index(k):
    assert not kernels.find_nearest_centers(np.ones((2, 700)), np.zeros((k, 2)))[
        0
    ].any()


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_search_is_exact_when_squared_norms_overflow():
    points = np.array([[1e160, 1.0], [1e160, 4.0], [0.0, 0.0], [-1e300, 0.0]])
    centers = np.array([[1e160, 5.0], [1e160, 0.0], [1.0, 1.0]])
    clusters, costs = kernels.find_nearest_centers(points.T, centers)
    assert (clusters.tolist(), costs.tolist()) == ([1, 0, 2, 0], [1, 1, 2, np.inf])


def test_index_prunes_most_comparisons_when_centers_are_clustered():
    blob_means = np.random.default_rng(0).normal(scale=8, size=(16, 32))
    centers = brute_force.make_blobs(1000, blob_means, seed=1)
    points = brute_force.make_blobs(900, blob_means, seed=2)
    clusters, _, comparisons = CenterIndex(centers).search(points.T)
    np.testing.assert_array_equal(clusters, brute_force.nearest(points, centers))
    assert comparisons < 0.2 * len(points) * len(centers)


def test_recluster_respects_weights_and_caps_k_at_distinct_points():
    points = np.array([[0.0], [1.0], [10.0], [10.0]])
    weights = np.array([3, 1, 1, 1])
    rng = np.random.default_rng(0)
    assert sorted(recluster(points, weights, 2, rng).ravel()) == [0.25, 10.0]
    assert sorted(recluster(points, weights, 9, rng).ravel()) == [0.0, 1.0, 10.0]
