"""Tests that the output files written by each query match the rows it returns."""

import duckdb
import numpy as np
import pytest

from tallymeans.queries import sql
from tallymeans.queries.catalog import all_queries
from tests.brute_force import rows_to_matrix, read_text
from tests.comparing import run_sql


@pytest.fixture
def run(spark, shared_folder, odd_tables):
    """Provide a function that runs a query and returns its sorted rows and output directory."""

    def run_query(name: str):
        result_df = all_queries()[name].run(spark, odd_tables)
        (output_dir,) = shared_folder.glob(f"{name}-*")
        return result_df.orderBy(*result_df.columns).collect(), output_dir

    return run_query


def read_parquet_rows(directory, columns: str = "*") -> list[tuple]:
    return duckdb.sql(
        f"SELECT {columns} FROM '{directory}/**/*.parquet' ORDER BY ALL"
    ).fetchall()


def read_centers(path) -> list[list[float]]:
    return [list(map(float, line[1:-1].split(", "))) for line in read_text(path)]


def count(relation: str, data_dir: str) -> int:
    return run_sql(f"SELECT 1 FROM {relation}", data_dir).num_rows


def test_wide_fit_saves_final_centers(run):
    rows, output_dir = run("kmeans_fit_wide")
    assert np.ravel(read_centers(output_dir / "centers")).tolist() == [
        row.coordinate for row in rows
    ]


def test_best_of_restarts_saves_best_model(run):
    rows, output_dir = run("kmeans_best_of_restarts")
    saved_coordinates = [
        x for _, center in read_parquet_rows(output_dir / "model") for x in center
    ]
    assert saved_coordinates == [row.coordinate for row in rows if row.is_best]


def test_many_centers_fit_saves_model_and_assignments(run):
    rows, output_dir = run("kmeans_many_centers")
    assert [x for _, c in read_parquet_rows(output_dir / "model") for x in c] == [
        row.coordinate for row in rows
    ]
    cluster_sizes = np.bincount(
        np.ravel(read_parquet_rows(output_dir / "members", "cluster_no")), minlength=100
    )
    assert cluster_sizes.tolist() == [row.n for row in rows if row.dim == 0]


def test_sample_job_saves_centers_and_row_counts_reconcile(run, odd_tables):
    rows, output_dir = run("kmeans_sample_job")
    assert read_centers(output_dir / "output/centers") == rows_to_matrix(rows).tolist()
    num_quarantined = len(read_parquet_rows(output_dir / "output/quarantine"))
    assert count(sql.VECTORS, odd_tables) + num_quarantined == count(
        "point_lines", odd_tables
    )


def test_auto_job_row_counts_reconcile(run, odd_tables):
    rows, output_dir = run("kmeans_auto_job")
    num_assigned, num_quarantined = (
        len(read_parquet_rows(output_dir / "output" / t))
        for t in ("members", "quarantine")
    )
    assert (
        sum(row.n for row in rows)
        == num_assigned
        == count("point_lines", odd_tables) - num_quarantined
    )


def test_assignment_files_match_result_and_are_sorted_by_cluster(run):
    rows, output_dir = run("write_assignments")
    lines = read_text(output_dir / "members")
    assert sorted(lines) == sorted(row.line for row in rows)
    assert lines == sorted(lines, key=lambda line: line[0])


def test_model_files_match_result(run):
    rows, output_dir = run("write_centroid_files")
    assert read_text(output_dir / "model/centroids") == [
        row.centroid_line for row in rows
    ]
    assert read_text(output_dir / "model/centers") == [row.center_line for row in rows]


def test_label_dictionary_matches_returned_codes(run):
    rows, output_dir = run("encode_labels")
    codes = {(row.label, row.label_code) for row in rows if row.label_code >= 0}
    assert read_parquet_rows(output_dir / "labels") == sorted(codes)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("parse_vectors", "point_lines"),
        ("read_word_counts", "count_lines"),
        ("read_assignments", "assignment_lines"),
    ],
)
def test_every_line_is_returned_or_quarantined(run, odd_tables, name, table):
    rows, output_dir = run(name)
    assert len(rows) + len(read_parquet_rows(output_dir / "quarantine")) == count(
        table, odd_tables
    )
