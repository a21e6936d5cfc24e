"""Test that multi-step jobs do not depend on executor-local state."""

import pytest

from tallymeans.kmeans import scans
from tallymeans.queries.catalog import all_queries
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name",
    [
        "kmeans_convergence_trace",
        "kmeans_resume_saved_run",
        "cluster_profiles",
        "word_ranking",
    ],
)
def test_losing_all_executors_does_not_change_results(
    spark, medium_tables, monkeypatch, losses, name
):
    monkeypatch.setattr(scans, "MIN_NUMBERS_TO_NARROW", 0)
    query, reference_sql = all_queries()[name]
    assert_same_rows(
        query(spark, medium_tables).toArrow(), run_sql(reference_sql, medium_tables)
    )
    assert len(losses) > 2
