"""End-to-end tests for the file-based clustering jobs. The malformed lines are synthetic."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tallymeans.errors import BadInputError, TooFewPointsError
from tallymeans.kmeans.fits import KMeansFit
from tallymeans.plans import clustering_jobs, saved_runs
from tallymeans.plans.run_audits import audit_rounds
from tallymeans.queries import sql
from tallymeans.queries import clustering_jobs as queries
from tallymeans.queries.point_files import READ_CSV_TABLE_SQL
from tallymeans.sources.lines import read_lines
from tallymeans.sources.member_files import read_round_lines
from tallymeans.sources.models import load_model
from tests import brute_force
from tests.brute_force import (
    load_points,
    rows_to_matrix,
    read_text,
    collect_sorted,
    write_text,
)

POINTS = brute_force.make_blobs(120, [[1, 1], [4, 2], [2, 5]], seed=4).round(2)
LINES = [
    f"{x:.2f},{y:.2f},{['1', '10', 'b'][i % 3]}" for i, (x, y) in enumerate(POINTS)
]
JOBS = [
    clustering_jobs.run_partition_job,
    clustering_jobs.run_sample_job,
    clustering_jobs.run_auto_job,
]


@pytest.fixture(params=["small_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(tmp_path):
    write_text(tmp_path / "in" / "a.data", [*LINES[:50], "1,oops,a"])
    write_text(tmp_path / "in" / "b.data", [*LINES[50:], ""])
    return str(tmp_path / "in")


def read_cluster_members(round_dir):
    fields = [line.split(",") for line in read_text(round_dir)]
    clusters = [int(f[0]) - 1 for f in fields]
    points = [f[1:3] for f in fields]
    return (
        np.array(clusters),
        np.array(points, dtype=float),
        np.array([f[3] for f in fields]),
    )


@pytest.mark.parametrize("k", [3, 10])
def test_partition_job_saves_every_round(spark, source, tmp_path, k):
    run_dir = tmp_path / "run"
    report = clustering_jobs.run_partition_job(
        spark, source, str(run_dir), k, 2
    ).collect()
    assert report[-1].round_no > 3
    last_centers = None
    for round_no in range(report[-1].round_no + 1):
        round_dir = run_dir / f"iteration{round_no}"
        assert Counter(
            line.partition(",\t")[2] for line in read_text(round_dir)
        ) == Counter(LINES)
        clusters, points, labels = read_cluster_members(round_dir)
        assert clusters.tolist() == sorted(clusters)
        if round_no:
            assert (
                clusters.tolist() == brute_force.nearest(points, last_centers).tolist()
            )
        fields = [
            line.split(",") for line in read_text(run_dir / f"centroid{round_no}")
        ]
        last_centers = np.array([f[:2] for f in fields], dtype=float)
        np.testing.assert_allclose(
            last_centers, brute_force.cluster_means(points, clusters, np.zeros((k, 2)))
        )
        label_sets = ["+".join(sorted(set(labels[clusters == j]))) for j in range(k)]
        assert [f[2] for f in fields] == label_sets
    (quarantined_row,) = spark.read.parquet(f"{run_dir}/quarantine").collect()
    assert quarantined_row.line == "1,oops,a" and quarantined_row.file.endswith(
        "a.data"
    )
    audit_df = (
        audit_rounds(read_round_lines(spark, str(run_dir)), k, 2)
        .drop("round_no")
        .distinct()
    )
    assert collect_sorted(audit_df) == [(120, 0, True, 0), (120, 0, True, None)]


def test_resumed_run_matches_uninterrupted_run(spark, source, tmp_path):
    baseline = collect_sorted(
        clustering_jobs.run_partition_job(spark, source, f"{tmp_path}/whole", 3, 2)
    )
    run_dir = tmp_path / "stopped"
    for round_no, n_lines, malformed_lines in [
        (0, 120, []),
        (1, 120, ["2,\t 3.1"]),
        (2, 50, []),
    ]:
        lines = read_text(tmp_path / "whole" / f"iteration{round_no}")[:n_lines]
        write_text(run_dir / f"iteration{round_no}" / "part-0", lines + malformed_lines)
    original_mtime = (run_dir / "iteration1" / "part-0").stat().st_mtime_ns
    with pytest.raises(BadInputError):
        saved_runs.resume_run(spark, str(run_dir), 3, 2, strict=True)

    resumed = collect_sorted(saved_runs.resume_run(spark, str(run_dir), 3, 2))
    assert [(*row[:3], row[4]) for row in resumed] == [
        (*row[:3], row[4]) for row in baseline[3:]
    ]
    np.testing.assert_allclose(
        [row[3] for row in resumed], [row[3] for row in baseline[3:]]
    )
    assert (run_dir / "iteration1" / "part-0").stat().st_mtime_ns == original_mtime
    assert sorted(read_text(run_dir / "iteration2")) == sorted(
        read_text(tmp_path / "whole/iteration2")
    )
    assert len(read_text(run_dir / "centroid1")) == 3
    (resume_dir,) = (run_dir / "resumed").iterdir()
    assert len(read_text(resume_dir / "_replaced" / "iteration2")) == 50
    assert spark.read.parquet(f"{resume_dir}/quarantine").first().line == "2,\t 3.1"


def test_interrupted_run_saves_completed_rounds_and_resumes(
    spark, source, tmp_path, monkeypatch
):
    baseline_df = clustering_jobs.run_partition_job(
        spark, source, f"{tmp_path}/whole", 3, 2, 4
    )
    run_dir = tmp_path / "stopped"
    original_add_round = KMeansFit.add_round

    def interrupt_round_three(fit, *args):
        if fit.n_iter == 2:
            raise InterruptedError
        original_add_round(fit, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KMeansFit, "add_round", interrupt_round_three)
        clustering_jobs.run_partition_job(spark, source, str(run_dir), 3, 2, 4)
    names = [
        f"{prefix}{round_no}"
        for prefix in ("centroid", "iteration")
        for round_no in range(3)
    ]
    assert sorted(path.name for path in run_dir.glob("[!.]*")) == [*names, "quarantine"]
    assert all(
        read_text(run_dir / name) == read_text(tmp_path / "whole" / name)
        for name in names
    )
    resumed = collect_sorted(saved_runs.resume_run(spark, str(run_dir), 3, 2, 4))
    assert resumed == [
        (*row[:3], pytest.approx(row[3]), row[4])
        for row in collect_sorted(baseline_df)[6:]
    ]


def test_scans_text_once_without_shuffling_lines_or_collecting_labels(
    spark, tmp_path, monkeypatch
):
    """Use skewed input: a third of the lines are identical and the rest have unique labels."""
    lines = [f"{i % 7},{i % 5},own{i}" if i % 3 else "1,1,hot" for i in range(3000)]
    dataframe_cls = type(spark.range(0))
    plans = defaultdict(list)
    collected_columns = set()

    def make_spy(name, action):
        def wrapper(target, *args, **kwargs):
            df = target if name == "collect" else target._df
            plans[name].append(df._jdf.queryExecution().executedPlan().toString())
            collected_columns.update(df.columns if name == "collect" else [])
            return action(target, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "parquet", "text"):
            target_cls = dataframe_cls if name == "collect" else DataFrameWriter
            patch.setattr(target_cls, name, make_spy(name, getattr(target_cls, name)))
        source = write_text(tmp_path / "in.data", lines)
        report_df = clustering_jobs.run_partition_job(
            spark, source, f"{tmp_path}/run", 3, 2, 1
        )
    all_plans = "\n".join(
        plan for action_plans in plans.values() for plan in action_plans
    )
    assert all_plans.count("FileScan text") == 1
    assert {plan.count("FileScan") for plan in plans["text"]} == {1}
    assert not re.search(r"Exchange.*(line|point|features)#", all_plans)
    assert not collected_columns & {"label", "labels", "line"}
    assert all(
        abs(row.n - 1000) < 3 * 3000**0.5
        for row in report_df.filter("round_no = 0").collect()
    )
    saved_labels = "+".join(
        line.split(",")[2] for line in read_text(tmp_path / "run" / "centroid1")
    )
    assert set(saved_labels.split("+")) - {""} == {line.split(",")[2] for line in lines}


def test_run_stopped_at_max_rounds_supports_resume_predict_and_refit(
    spark, source, tmp_path
):
    run_dir = tmp_path / "run"
    assert (
        clustering_jobs.run_partition_job(spark, source, str(run_dir), 3, 2, 0).count()
        == 3
    )
    report = saved_runs.resume_run(spark, str(run_dir), 3, 2, max_rounds=1).collect()
    centers = np.array([row.center for row in report if row.round_no == 1])
    assert len(report) == 6

    lines_df = read_lines(spark, source)
    members = clustering_jobs.run_predict_job(
        lines_df, str(run_dir), f"{tmp_path}/out", 3, 2
    ).collect()
    expected = brute_force.nearest(
        np.array([member.features for member in members]), centers
    )
    assert [member.cluster_no for member in members] == expected.tolist()
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2

    original_lines = read_text(run_dir / "centroid1")
    fit = saved_runs.refit_run(
        brute_force.make_points_df(spark, POINTS + 0.5), str(run_dir), 3, 2
    )
    assert (
        fit.start.tolist() == centers.tolist()
        and read_text(run_dir / "centroid1") == original_lines
    )
    saved_centers = [line.split(",")[:2] for line in read_text(run_dir / "centroid2")]
    assert np.array(saved_centers, dtype=float).tolist() == fit.centers.tolist()


def test_sample_job_writes_centers_and_initializes_independently_of_file_layout(
    spark, source, tmp_path
):
    fit = clustering_jobs.run_sample_job(spark, source, f"{tmp_path}/out", 3, 2)
    assert read_text(tmp_path / "out/centers") == [
        f"({x}, {y})" for x, y in fit.centers.tolist()
    ]
    single_file = write_text(
        tmp_path / "joined.data", [*LINES[:50], "1,oops,a", *LINES[50:]]
    )
    single_file_fit = clustering_jobs.run_sample_job(
        spark, single_file, f"{tmp_path}/again", 3, 2, 0
    )
    assert single_file_fit.centers.tolist() == fit.start.tolist()
    with pytest.raises(TooFewPointsError):
        clustering_jobs.run_sample_job(spark, source, f"{tmp_path}/many", 121, 2)


def test_auto_job_saves_labels_model_and_members(spark, source, tmp_path):
    clustering_jobs.run_auto_job(spark, source, f"{tmp_path}/out", dimensions=2)
    label_codes = dict(spark.read.parquet(f"{tmp_path}/out/labels").collect())
    assert label_codes == {"1": 0, "10": 1, "b": 2}
    members = spark.read.parquet(f"{tmp_path}/out/members").collect()
    centers = load_model(spark, f"{tmp_path}/out/model", 2)
    expected = brute_force.nearest(
        np.array([member.features for member in members]), centers
    )
    assert [member.cluster_no for member in members] == expected.tolist() and len(
        members
    ) == 120
    assert all(member.label_code == label_codes[member.label] for member in members)
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").drop("file")
    assert collect_sorted(quarantined_df) == [("", "blank"), ("1,oops,a", "number")]


@pytest.mark.parametrize("job", JOBS)
def test_jobs_validate_before_writing_output(spark, source, tmp_path, job):
    output_dir = tmp_path / "out"
    for k, dimensions in [(0, 2), (3, 0), (2.5, 2)]:
        with pytest.raises(ValueError):
            job(spark, source, str(output_dir), k, dimensions)
    with pytest.raises(BadInputError):
        job(spark, source, str(output_dir), 3, 2, strict=True)
    assert not output_dir.exists()
    with pytest.raises(FileExistsError):
        job(spark, source, source, 3, 2)


def test_partition_query_matches_lloyd_from_random_partition(spark, data_dir):
    _, points, labels = load_points(sql.LABELED_POINTS, data_dir)
    rows = sorted(queries.kmeans_partition_job(spark, data_dir).collect())
    sizes = np.array([row.n for row in rows[:3]])
    centers = rows_to_matrix(rows[:3])
    assert sizes.sum() == len(points)
    assert np.abs(sizes - sizes.mean()).max() < 3 * len(points) ** 0.5
    assert (
        np.abs(centers - points.mean(0)) < 6 * points.std(0) / np.sqrt(sizes)[:, None]
    ).all()
    for offset in range(3, len(rows), 3):
        round_rows, clusters = rows[offset : offset + 3], brute_force.nearest(
            points, centers
        )
        new_centers = brute_force.cluster_means(points, clusters, np.zeros((3, 4)))
        np.testing.assert_allclose(rows_to_matrix(round_rows), new_centers)
        label_sets = ["+".join(sorted(set(labels[clusters == j]))) for j in range(3)]
        assert [row.labels for row in round_rows] == label_sets
        assert [row.n for row in round_rows] == np.bincount(
            clusters, minlength=3
        ).tolist()
        converged = (
            np.linalg.norm(new_centers - centers, axis=1).max() <= 0.01 * 12**0.5
        )
        assert converged == (offset + 3 == len(rows))
        centers = new_centers


def test_sample_query_matches_lloyd_from_initial_centers(spark, data_dir):
    _, points, _ = load_points(sql.VECTORS, data_dir)
    rows = sorted(queries.kmeans_sample_job(spark, data_dir).collect())
    assert all(
        initial_center in points.tolist()
        for initial_center in rows_to_matrix(rows, "s").tolist()
    )
    center_history = brute_force.lloyd(points, rows_to_matrix(rows, "s"))
    np.testing.assert_allclose(rows_to_matrix(rows), center_history[-1])
    assert {(row.n_iter, row.converged) for row in rows} == {
        (len(center_history) - 1, True)
    }


def test_auto_query_has_low_inertia_and_complete_contingency_table(spark, data_dir):
    points_sql = f"""(SELECT 0 AS id, [x1, x2, x3, x4] AS f, label FROM ({READ_CSV_TABLE_SQL})
                   WHERE x1 + x2 + x3 + x4 IS NOT NULL)"""
    _, points, labels = load_points(points_sql, data_dir)
    rows = sorted(queries.kmeans_auto_job(spark, data_dir).collect())
    centers = rows_to_matrix({row.cluster_no: row for row in rows}.values())
    best_inertia = min(brute_force.converged_inertias(points, 3))
    assert brute_force.inertia(points, centers) <= 1.05 * best_inertia
    label_codes = {
        label: code for code, label in enumerate(sorted(set(labels) - {None}))
    }
    counts = Counter(zip(brute_force.nearest(points, centers), labels))
    expected = [
        (j, label_codes.get(label, -1), label, counts[j, label])
        for j in range(3)
        for label in set(labels)
    ]
    assert [row[:4] for row in rows] == sorted(expected)
