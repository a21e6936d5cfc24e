"""Test physical plan properties that matter at scale, such as shuffle counts and pushdown."""

import re

import pytest

from tallymeans.queries import (
    assignments,
    cluster_reports,
    point_files,
    saved_counts,
    seeding,
    words,
)
from tallymeans.sources.tables import read_table, table_path

pytestmark = pytest.mark.usefixtures("without_adaptive_plans")


@pytest.fixture
def plan(spark, small_tables, capsys):
    def explain(query, mode="simple"):
        query(spark, small_tables).explain(mode)
        plan_text = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_text
        )
        return plan_text

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"[+:]- Exchange", plan_text))


@pytest.mark.parametrize(
    "query",
    [
        assignments.assign_nearest,
        assignments.assign_nearest_large_model,
        assignments.approx_assign_nearest,
        assignments.center_distances,
    ],
)
def test_points_are_assigned_without_a_shuffle(plan, query):
    assert count_shuffles(plan(query)) == 0


def test_small_model_uses_codegen_within_jit_method_limit(plan):
    plan_text = plan(assignments.assign_nearest, "codegen")
    assert "Python" not in plan_text
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text))) < 8000


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan(assignments.assign_nearest, "formatted")
    assert "LessThan(x4,Infinity)" in plan_text and "label" not in plan_text
    assert "ReadSchema: struct<line:string>" in plan(
        words.word_count_whitespace, "formatted"
    )


@pytest.mark.parametrize(("files", "expected"), [(1, 1), (40, 0)])
def test_read_table_repartitions_only_with_too_few_splits(
    spark, tmp_path, capsys, files, expected
):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("with so few cores none would be idle")
    df = spark.range(30_000, numPartitions=files).selectExpr(
        "id doc_id", "sha(string(id)) text"
    )
    df.write.parquet(table_path(f"{tmp_path}/my tables", "documents"))
    read_table(spark, f"{tmp_path}/my tables", "documents", spread=True).explain()
    assert capsys.readouterr().out.count("Exchange") == expected


def test_each_line_is_parsed_once(plan):
    assert plan(point_files.parse_labeled_points).count("as array<double>") == 1


@pytest.mark.parametrize(
    "query", [words.word_count_whitespace, words.word_count_documents]
)
def test_word_count_uses_partial_aggregation_before_single_shuffle(plan, query):
    plan_text = plan(query)
    assert (
        count_shuffles(plan_text) == 1
        and "partial_count" in plan_text.partition("Exchange")[2]
    )


def test_random_sample_avoids_global_sort(spark, small_tables, monkeypatch, capsys):
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls, "collect", lambda df: df.explain() or original_collect(df)
    )
    seeding.init_random_sample(spark, small_tables)
    assert re.search(r"Coalesce 1\n.*TakeOrderedAndProject", capsys.readouterr().out)


def test_top_words_avoids_global_sort(plan):
    plan_text = plan(words.top_words)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "query", [saved_counts.top_saved_words, cluster_reports.cluster_exemplars]
)
def test_window_group_limit_is_applied_before_shuffle(plan, query):
    plan_text = plan(query)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)
    assert plan_text.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "query", [words.top_words_per_folder, cluster_reports.cluster_label_counts]
)
def test_reused_counts_scan_source_once(plan, query):
    assert plan(query).count("FileScan") == 1
