"""Tests of queries against hand-computed or brute-force results. All test data is synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tallymeans.queries import (
    assignments,
    cluster_reports,
    fits,
    saved_counts,
    saved_runs,
    words,
)
from tallymeans.sources.tables import SCHEMAS, create_local_df, table_path
from tests import brute_force
from tests.brute_force import collect_sorted
from tests.odd_tables import CLUSTER_CENTERS

BOM = "\N{BYTE ORDER MARK}"
TEXT_ROWS = [
    (1, 0, "f", None, None, "b a  b"),
    (1, 1, "f", None, None, "a\tc"),
    (1, 2, "f", None, None, ""),
    (2, 0, None, None, None, "c "),
    (3, 0, "g", None, None, None),
]
COLLINEAR_CENTERS = [("k3", j, [x, 0, 0, 0]) for j, x in enumerate((0, 4, 10))]


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a function that writes rows, keyed by table name, and returns the data directory."""

    def write_tables(**rows_by_table) -> str:
        for name, rows in rows_by_table.items():
            table = create_local_df(spark, SCHEMAS[name], rows).toArrow()
            pq.write_table(table, table_path(str(tmp_path), name))
        return str(tmp_path)

    return write_tables


def specimens(points, labels=None) -> list[tuple]:
    labels = labels or [None] * len(points)
    return [(i, 1, *point, labels[i], None, None) for i, point in enumerate(points)]


def test_word_reports(spark, tables):
    count_rows = [(0, 1, "pair", "(a,1)"), (1, 1, "pair", "(,9)")]
    count_rows += [(2, 2, "tab", "a\t1"), (3, 2, "tab", "d\t6")]
    documents = [(0, "a b\na"), (1, "a b\na"), (2, "A"), (3, None)]
    data_dir = tables(text_lines=TEXT_ROWS, count_lines=count_rows, documents=documents)
    expected = {
        words.compare_tokenizers: [
            ("", 2, 0),
            ("a", 1, 2),
            ("a\tc", 1, 0),
            ("c", 1, 2),
        ],
        words.word_count_documents: [("A", 1, 1), ("a", 4, 2), ("b", 2, 2)],
        words.file_word_stats: [
            (1, 3, 1, 5, 3, 1, "b"),
            (2, 1, 0, 1, 1, 1, "c"),
            (3, 1, 1, 0, 0, 0, None),
        ],
        words.top_words_per_folder: [
            ("", 1, "c", 1, 1.0),
            ("f", 1, "b", 2, 0.4),
            ("f", 2, "a", 2, 0.4),
            ("f", 3, "c", 1, 0.2),
        ],
        saved_counts.word_share_change: [
            ("a", 2, 2, approx(4 / 3)),
            ("b", 0, 2, None),
            ("c", 0, 2, None),
            ("d", 6, 0, 0.0),
        ],
    }
    assert {
        query: collect_sorted(query(spark, data_dir)) for query in expected
    } == expected


def test_distances_and_label_counts(spark, tables):
    points = [[x, 0, 0, 0] for x in (2, 1, 0, 5, 5, 5, 9)]
    labeled_rows = specimens(points, ["b", "a", "", "c", "c", "a", None])
    data_dir = tables(specimens=labeled_rows, start_centers=COLLINEAR_CENTERS)
    distances = collect_sorted(assignments.center_distances(spark, data_dir))
    assert distances[:3] == [(0, 0, 4, 2, 1), (0, 1, 4, 2, 2), (0, 2, 64, 8, 3)]
    assert distances[18:] == [(6, 0, 81, 9, 3), (6, 1, 25, 5, 2), (6, 2, 1, 1, 1)]
    assert collect_sorted(cluster_reports.cluster_label_counts(spark, data_dir)) == [
        (0, "a", 1, 0.5, True),
        (0, "b", 1, 0.5, False),
        (1, "a", 1, approx(1 / 3), False),
        (1, "c", 2, approx(2 / 3), True),
    ]


def test_saved_centroid_shifts(spark, tables):
    lines_by_iteration = {
        0: ["0,0,0,0,a", "1,1,1,1,b"],
        1: ["3,4,0,0,a", "1,1,1,2,b"],
        2: ["3,4,0,0.02,a", "1,1,1,2,b"],
        3: ["3,4,0,0.02,a", "1,1,1,2"],
        5: ["3,4,0,0.02,a", "1,1,1,2,b"],
    }
    rows = [
        ("run", iteration, *line)
        for iteration, lines in lines_by_iteration.items()
        for line in enumerate(lines)
    ]
    assert collect_sorted(
        saved_runs.centroid_shifts(spark, tables(centroid_lines=rows))
    ) == [
        ("run", 1, 5, 26, False, False),
        ("run", 2, approx(0.02), approx(0.0004), True, False),
        ("run", 3, None, None, None, None),
    ]


def test_convergence_trace_is_numerically_stable_with_distant_initial_centers(
    spark, tables
):
    points = brute_force.make_blobs(700, CLUSTER_CENTERS) + [1.7e9, 0, 0, 0]
    initial_centers = [("k3", *center) for center in enumerate(CLUSTER_CENTERS)]
    data_dir = tables(specimens=specimens(points), start_centers=initial_centers)
    assignment_history = [
        brute_force.nearest(points, c)
        for c in brute_force.lloyd(points, CLUSTER_CENTERS)[:-1]
    ]
    expected = [
        brute_force.within_cluster_sse(points, cluster_ids)
        for cluster_ids in assignment_history
    ]
    trace = collect_sorted(fits.kmeans_convergence_trace(spark, data_dir))
    assert [row[2] for row in trace] == approx(expected)


def test_k_sweep_matches_separate_fits(spark, tables):
    points = brute_force.make_blobs(200, CLUSTER_CENTERS)
    expected = []
    for k in range(2, 9):
        center_history = brute_force.lloyd(points, points[:k])
        max_shifts = np.linalg.norm(np.diff(center_history, axis=0), axis=2).max(axis=1)
        num_iterations = np.argmax(max_shifts <= 0.01 * np.sqrt(4 * k)) + 1
        cluster_sizes = np.bincount(
            brute_force.nearest(points, center_history[num_iterations]), minlength=k
        )
        inertia = approx(brute_force.inertia(points, center_history[num_iterations]))
        expected.append(
            (k, num_iterations, True, inertia, cluster_sizes.min(), cluster_sizes.max())
        )
    initial_centers = [(f"k{k}", j, points[j]) for k in range(2, 9) for j in range(k)]
    data_dir = tables(specimens=specimens(points), start_centers=initial_centers)
    assert collect_sorted(fits.kmeans_sweep_k(spark, data_dir)) == expected


def test_bom_in_first_row_is_preserved(spark, tables):
    data_dir = tables(
        count_lines=[(0, 1, "tab", f"{BOM}The\t3"), (1, 1, "tab", "The\t2")],
        assignment_lines=[(0, 0, f"{BOM}1,\t9,9,9,9,x"), (1, 0, "1,\t1,2,3,4,a")],
    )
    counts_df = saved_counts.read_word_counts(spark, data_dir)
    assert collect_sorted(counts_df) == [(1, "The", 2), (1, f"{BOM}The", 3)]
    assert collect_sorted(saved_runs.read_assignments(spark, data_dir)) == [
        (0, 0, 1, 2, 3, 4, "a")
    ]
    resumed_df = saved_runs.kmeans_resume_saved_run(spark, data_dir).filter("n > 0")
    assert collect_sorted(resumed_df) == [
        (iteration, 0, 1, 1, 2, 3, 4, "a") for iteration in (0, 1)
    ]
