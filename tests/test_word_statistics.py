"""Tests for per-file word statistics on short and long files. All test data is synthetic."""

import re
from collections import Counter

import pytest

from tallymeans.operators import word_counts
from tallymeans.operators.word_counts import word_statistics
from tallymeans.sources.tables import save_table, create_local_df
from tests.brute_force import collect_sorted

SCHEMA = "file_id BIGINT, line STRING"
EDGE_CASE_LINES = [
    "b a  b",
    "b a  b",
    "a\tc\fa",
    "",
    " \t",
    None,
    "\xe9 é A",
    "x\vy x\xa0y",
]
EDGE_CASE_ROWS = [
    (file_id, line) for file_id in (None, 0, -1) for line in EDGE_CASE_LINES
]
EDGE_CASE_ROWS += [(1, None), (2, ""), (2, None), (2, " "), (3, "￿ \U0001f600")]
EDGE_CASE_ROWS += [
    (4, ""),
    (4, None),
    (4, "a"),
    (5, "long " * 20_000),
    (5, "tail"),
    (5, None),
]


def compute_expected_profiles(rows) -> Counter:
    profiles = Counter()
    for file_id in {key for key, _ in rows}:
        lines = [
            re.findall("[^ \t\r\n\f]+", line or "")
            for key, line in rows
            if key == file_id
        ]
        counts = Counter(word for line in lines for word in line)
        top_word = max(counts, key=lambda word: (counts[word], word), default=None)
        num_singletons = sum(n == 1 for n in counts.values())
        profiles[
            file_id,
            len(lines),
            lines.count([]),
            counts.total(),
            len(counts),
            num_singletons,
            top_word,
        ] += 1
    return profiles


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


@pytest.mark.parametrize(
    "limits",
    [{}, {"SHORT_GROUP_BYTES": 0}, {"SHORT_GROUP_BYTES": 0, "MAX_LONG_GROUPS": 3}],
    ids=["one long", "all long", "more long than listed"],
)
def test_edge_case_statistics_are_independent_of_size_thresholds(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(word_counts, name, value)
    stats_df = word_statistics(
        create_local_df(spark, SCHEMA, EDGE_CASE_ROWS), "file_id"
    )
    assert Counter(collect_sorted(stats_df)) == compute_expected_profiles(
        EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_statistics(spark):
    assert (
        word_statistics(create_local_df(spark, SCHEMA, []), "file_id").collect() == []
    )


def test_short_files_are_shuffled_as_lines(spark, without_adaptive_plans):
    ten_unique_words_expr = "array_join(sequence(10 * id, 10 * id + 9), ' ') AS line"
    lines_df = spark.range(2000, numPartitions=4).selectExpr(
        "id div 20 AS file_id", ten_unique_words_expr
    )
    assert 2000 <= count_shuffled_rows(word_statistics(lines_df, "file_id")) < 2500


@pytest.mark.parametrize("key", ["1", "NULL"])
@pytest.mark.parametrize("line", ["'a b a'", "NULL"])
def test_long_file_is_aggregated_before_shuffle(
    spark, without_adaptive_plans, key, line
):
    lines_df = spark.range(100_000, numPartitions=4).selectExpr(
        f"if(id = 0, id, {key}) AS file_id", f"if(id = 0, 'c', {line}) AS line"
    )
    assert 0 < count_shuffled_rows(word_statistics(lines_df, "file_id")) < 50


def test_long_file_list_is_bounded_and_broadcast_once(
    spark, tmp_path, capsys, without_adaptive_plans
):
    lines_df = save_table(
        create_local_df(spark, SCHEMA, EDGE_CASE_ROWS), f"{tmp_path}/lines"
    )
    word_statistics(lines_df, "file_id").explain()
    plan = capsys.readouterr().out
    assert plan.count("- BroadcastExchange") == 1 and plan.count("FileScan") == 3
    assert f"TakeOrderedAndProject(limit={word_counts.MAX_LONG_GROUPS}," in plan
