"""Tests for reading and writing the jobs' text formats. The malformed lines are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tallymeans.errors import BadInputError, ModelError
from tallymeans.sources import (
    centroid_files,
    count_files,
    member_files,
    models,
    point_files,
)
from tallymeans.sources.csv_files import read_csv_table
from tallymeans.sources.lines import (
    assign_ids_in_file_order,
    read_lines,
    with_file_offsets,
    write_lines,
)
from tallymeans.sources.quarantine import RejectPolicy
from tallymeans.sources.tables import create_local_df
from tallymeans.sources.workspace import materialize
from tests import brute_force
from tests.brute_force import make_lines_df, read_text, collect_sorted, write_text

POINT_LINES = [
    "1,2,a",
    "1,2,a,",
    "1,2",
    "1,2,",
    "1,2,3,a",
    "",
    "1,x,a",
    "1,NaN,a",
    None,
]


def test_parse_labeled_points_drops_wrong_field_counts_and_quarantines_invalid_numbers(
    spark, tmp_path
):
    lines_df = make_lines_df(spark, POINT_LINES)
    points_df = point_files.parse_labeled_points(
        lines_df, 2, RejectPolicy(f"{tmp_path}/bad")
    )
    assert collect_sorted(points_df.drop("line")) == [
        (0, [1, 2], "a"),
        (1, [1, 2], "a"),
    ]
    quarantined = collect_sorted(spark.read.parquet(f"{tmp_path}/bad"))
    assert quarantined == [(6, "1,x,a", "number"), (7, "1,NaN,a", "number")]
    assert [row.line_id for row in point_files.filter_arity(lines_df, 2).collect()] == [
        0,
        1,
        6,
        7,
    ]


def test_parse_vectors_ignores_extra_fields_and_quarantines_invalid_lines(
    spark, tmp_path
):
    lines_df = make_lines_df(spark, POINT_LINES)
    points_df = point_files.parse_vectors(lines_df, 2, RejectPolicy(f"{tmp_path}/bad"))
    assert collect_sorted(points_df.drop("line")) == [
        (line_id, [1, 2]) for line_id in range(5)
    ]
    quarantined = collect_sorted(spark.read.parquet(f"{tmp_path}/bad").drop("line"))
    assert quarantined == [(5, "blank"), (6, "number"), (7, "number"), (8, "blank")]


def test_strict_mode_raises_on_invalid_line(spark):
    strict_policy = RejectPolicy(strict=True)
    wrong_arity_df = make_lines_df(spark, POINT_LINES[:6])
    assert (
        point_files.parse_labeled_points(wrong_arity_df, 2, strict_policy).count() == 2
    )
    with pytest.raises(BadInputError, match="1,x,a"):
        point_files.parse_labeled_points(
            make_lines_df(spark, POINT_LINES[:7]), 2, strict_policy
        )
    with pytest.raises(BadInputError, match="blank"):
        point_files.parse_vectors(wrong_arity_df, 2, strict_policy)


def test_parses_high_dimensional_point(spark):
    line = ",".join(map(str, range(20_000))) + ",label"
    point = point_files.parse_labeled_points(
        make_lines_df(spark, [line]), 20_000
    ).first()
    assert (point.features, point.label) == (list(range(20_000)), "label")


def test_validation_quarantines_every_rejected_line_with_file_name(spark, tmp_path):
    lines_df = make_lines_df(spark, POINT_LINES).withColumn("file_name", lit("f"))
    report_df = point_files.validate_point_lines(lines_df, 2, f"{tmp_path}/bad")
    counts = [("blank", 2, 5), ("number", 2, 6), ("ok", 2, 0), ("width", 3, 2)]
    expected = [("f", *row) for row in counts]
    assert collect_sorted(report_df) == expected
    quarantine_counts_df = (
        spark.read.parquet(f"{tmp_path}/bad").groupBy("file_name", "verdict").count()
    )
    assert collect_sorted(quarantine_counts_df) == [
        row[:3] for row in expected if row[1] != "ok"
    ]


def test_csv_schema_is_inferred_from_valid_records(spark, tmp_path):
    records = ['1,2.5," a,b",', "-3,7,4", " \t", ",,", "x,y,z,w,"]
    path = write_text(tmp_path / "in" / "table.csv", records)
    df = read_csv_table(
        spark, path, ["i", "x", "s", "none"], rejects=RejectPolicy(f"{tmp_path}/bad")
    )
    assert df.dtypes == [
        ("i", "bigint"),
        ("x", "double"),
        ("s", "string"),
        ("none", "string"),
    ]
    assert collect_sorted(df) == [
        (-3, 7.0, "4", None),
        (1, 2.5, " a,b", None),
        (None,) * 4,
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/bad")) == [
        ("x,y,z,w,", "width")
    ]
    with pytest.raises(ValueError, match="types"):
        read_csv_table(spark, path, ["a", "b"], ["double"])


def test_lines_round_trip(spark, tmp_path):
    lines = ["\ufefffirst", "", " a\t", "\ufefflater", "\N{LINE SEPARATOR}"]
    write_lines(make_lines_df(spark, lines).coalesce(1), f"{tmp_path}/out")
    assert [row.line for row in read_lines(spark, f"{tmp_path}/out").collect()] == lines


@pytest.mark.parametrize("tasks", [1, 11])
def test_lines_with_bom_round_trip_through_partitioned_output(spark, tmp_path, tasks):
    lines = ["\ufeffa", "\ufeff", None, "b", "\ufeff\ufeffc"] * 6
    lines_df = make_lines_df(spark, lines).selectExpr(
        "line", "int(line_id % 7) AS part"
    )
    write_lines(lines_df.repartition(tasks), f"{tmp_path}/out", partition_by=["part"])
    assert collect_sorted(read_lines(spark, f"{tmp_path}/out")) == collect_sorted(
        lines_df.fillna("")
    )


def test_line_ids_follow_file_order_regardless_of_split_size(spark, tmp_path):
    lines = ["hot" if i % 3 else f"line {i}" for i in range(300)]
    for file_name, file_lines in (("b", lines[40:]), ("a", lines[:40])):
        write_text(tmp_path / file_name, file_lines)
    for split_bytes in ("300", "1m"):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        offsets_df = with_file_offsets(read_lines(session, str(tmp_path)))
        materialized_df = materialize(
            offsets_df.withColumn("row", monotonically_increasing_id())
        )
        assert collect_sorted(assign_ids_in_file_order(materialized_df)) == list(
            enumerate(lines)
        )


@pytest.mark.parametrize(("style", "example"), [("pair", "(so,,1)"), ("tab", "so,\t1")])
def test_word_counts_round_trip_unescaped(spark, tmp_path, style, example):
    counts = [
        ("", 900),
        ("(x,2)", 2**40),
        ("12", 3),
        ("a\t4", 5),
        ("so,", 1),
        ("\U0001f33fä", 2),
    ]
    counts_df = create_local_df(spark, "word STRING, n BIGINT", counts)
    path = tmp_path / "counts"
    count_files.write_word_counts(counts_df, str(path), style)
    assert example in read_text(path)
    assert (
        collect_sorted(count_files.read_word_counts(spark, str(path), style)) == counts
    )


@pytest.mark.parametrize("k", [3, 12])
def test_assignment_file_name_order_matches_cluster_order(spark, tmp_path, k):
    points_df = brute_force.make_points_df(
        spark, np.arange(600.0).reshape(-1, 2), ["a"] * 299 + [None]
    )
    assignments_df = points_df.repartition(5, "id").withColumn(
        "cluster_no", (col("id") % k).cast("int")
    )
    member_files.write_assignments(assignments_df, f"{tmp_path}/out")
    lines = read_text(tmp_path / "out")
    assert [int(line.split(",")[0]) for line in lines] == sorted(
        i % k + 1 for i in range(300)
    )
    assert {"1,\t0.0,1.0,a", f"{k},\t598.0,599.0,"} <= set(lines)
    with pytest.raises(FileExistsError):
        member_files.write_assignments(assignments_df, f"{tmp_path}/out")


def test_read_assignments_parses_iteration_from_directory_name(spark, tmp_path):
    run_dir = tmp_path / "iteration9 of a run"
    write_text(run_dir / "iteration0" / "part-0", ["1,\t1,2,a", "0,\t1,2,a"])
    write_text(run_dir / "iteration12" / "part-0", ["2,\t 3,4,b", "2,\t 3,"])
    write_text(run_dir / "centroid0", ["1.0,2.0,a"])
    assignments_df = member_files.read_assignments(
        spark, str(run_dir), 2, 2, RejectPolicy(f"{tmp_path}/bad")
    )
    assert collect_sorted(assignments_df) == [(0, 0, [1, 2], "a"), (12, 1, [3, 4], "b")]
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad").drop("line")
    assert collect_sorted(quarantined_df) == [(0, "cluster"), (12, "width")]


def test_model_files_contain_one_line_per_cluster_in_order(spark, tmp_path):
    rows = [(1, [0.0, 2e-4], None), (0, [1.5, 1 / 3], ["a", "b"])]
    clusters_df = create_local_df(
        spark, f"{models.MODEL_SCHEMA}, labels ARRAY<STRING>", rows
    )
    centroid_files.write_model_files(clusters_df, f"{tmp_path}/m")
    assert read_text(tmp_path / "m" / "centroids") == [
        "1.5,0.3333333333333333,a+b",
        "0.0,2.0E-4,",
    ]
    assert read_text(tmp_path / "m" / "centers") == [
        "(1.5, 0.3333333333333333)",
        "(0.0, 2.0E-4)",
    ]
    loaded_df = centroid_files.read_centers(spark, f"{tmp_path}/m/centers", 2)
    assert collect_sorted(loaded_df) == collect_sorted(clusters_df.drop("labels"))
    with pytest.raises(BadInputError):
        centroid_files.read_centers(spark, f"{tmp_path}/m/centers", 1)
    with pytest.raises(FileExistsError):
        centroid_files.write_model_files(clusters_df, f"{tmp_path}/m")


def test_centers_across_part_files_are_numbered_in_file_name_order(spark, tmp_path):
    for suffix, lines in (
        ("00011", ["(5, 6)"]),
        ("00003", ["(1, 2)", "(3, 4)"]),
        ("00000", []),
    ):
        write_text(tmp_path / f"part-{suffix}", lines)
    centers_df = centroid_files.read_centers(spark, str(tmp_path), 2)
    assert collect_sorted(centers_df) == [(0, [1, 2]), (1, [3, 4]), (2, [5, 6])]


def test_read_latest_model_uses_latest_complete_centroid_file(spark, tmp_path):
    run_dir = tmp_path / "run"
    write_text(run_dir / "centroid11", ["5,6,a", "7,8"])
    with pytest.raises(ModelError):
        centroid_files.read_latest_model(spark, str(run_dir), 2, 2)
    write_text(run_dir / "centroid9", ["0,0,a", "0,1,b"])
    write_text(run_dir / "centroid10", ["1,2,a+b", "3,4,"])
    assert centroid_files.read_latest_model(spark, str(run_dir), 2, 2).tolist() == [
        [1, 2],
        [3, 4],
    ]
    centroid_files.read_centroids(
        spark, str(run_dir), 2, RejectPolicy(f"{tmp_path}/bad")
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/bad")) == [
        ("run", 11, 1, "7,8", "damaged")
    ]


def test_read_latest_model_raises_for_missing_run(spark, tmp_path):
    with pytest.raises(ModelError):
        centroid_files.read_latest_model(spark, f"{tmp_path}/none", 2, 2)


def test_model_table_round_trips_exactly(spark, tmp_path):
    centers = brute_force.make_blobs(30, [[0.0] * 7])
    models.save_model(spark, centers, f"{tmp_path}/model")
    np.testing.assert_array_equal(
        models.load_model(spark, f"{tmp_path}/model", 7), centers
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0])], [(0, [1.0]), (0, [2.0])], [(0, [1.0, 2.0])], [(0, [None])]],
)
def test_malformed_model_table_is_rejected(spark, rows):
    with pytest.raises(ModelError):
        models.collect_centers(create_local_df(spark, models.MODEL_SCHEMA, rows), 1)
