"""Tests for word count jobs, rankings and sketches."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from tallymeans.operators import word_counts, word_sketches
from tallymeans.operators.word_sketches import CountMinSketch
from tallymeans.plans.word_jobs import run_top_words_job, run_word_count_job
from tallymeans.queries import sql
from tallymeans.queries import word_sketches as queries
from tallymeans.sources.tables import create_local_df
from tests.brute_force import read_text, collect_sorted, write_text
from tests.comparing import run_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def long_tail(spark):
    """Return 500,000 words from a long-tailed vocabulary far larger than any sketch's capacity."""
    rank = F.pow(2e6, pmod(xxhash64("id"), 10**9) / 10**9).cast("int")
    return spark.range(500_000, numPartitions=6).select(
        rank.cast("string").alias("word")
    )


def compute_exact_word_counts(data_dir):
    rows = run_sql(f"FROM {sql.WORD_COUNTS}", data_dir).to_pylist()
    return Counter({row["word"]: row["n"] for row in rows})


def assert_frequent_words(rows, exact_counts):
    total = exact_counts.total()
    assert {row.word for row in rows} >= {
        word for word, n in exact_counts.items() if n >= total / 1000
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[word] >= 0.75 * total / 1000
        assert 0 <= estimate - exact_counts[word] <= total / 4000


def test_top_words_breaks_ties_by_word_descending_and_lists_top_word_last(spark):
    counts_df = create_local_df(
        spark, "word STRING, n BIGINT", [("a", 3), ("b", 2), ("c", 2)]
    )
    assert word_counts.top_words(counts_df, 2).collect() == [(2, "c", 2), (1, "a", 3)]
    assert word_counts.top_words(counts_df.limit(0)).isEmpty()


def test_word_jobs_write_expected_formats_and_reject_existing_output_dir(
    spark, tmp_path
):
    write_text(tmp_path / "in" / "a.txt", [" a  b ", ""])
    write_text(tmp_path / "in" / "b.txt", ["a\tb, a", "  "])
    input_dir = str(tmp_path / "in")
    run_word_count_job(spark, input_dir, f"{tmp_path}/pairs")
    assert sorted(read_text(tmp_path / "pairs")) == [
        "(,3)",
        "(a\tb,,1)",
        "(a,2)",
        "(b,1)",
    ]
    top_words_df = run_top_words_job(spark, input_dir, f"{tmp_path}/tabs", limit=2)
    assert sorted(read_text(tmp_path / "tabs")) == ["a\t3", "b\t1", "b,\t1"]
    assert collect_sorted(top_words_df) == [(1, "a", 3), (2, "b,", 1)]
    assert all("/tabs/" in path for path in top_words_df.inputFiles())
    for job in (run_word_count_job, run_top_words_job):
        with pytest.raises(FileExistsError):
            job(spark, input_dir, f"{tmp_path}/tabs")


def test_ranking_is_globally_sorted_across_output_files(
    spark, tmp_path, without_adaptive_plans
):
    counts = [(f"w{i}", max(1, 500 // (i + 1))) for i in range(3000)]
    ranking_df = word_counts.rank_vocabulary(
        create_local_df(spark, "word STRING, n BIGINT", counts)
    )
    ranking_df.write.parquet(f"{tmp_path}/ranking")
    part_tables = [
        pq.read_table(path) for path in sorted((tmp_path / "ranking").glob("part-*"))
    ]
    assert max(map(len, part_tables)) < 1000
    rows = [row for table in part_tables for row in table.to_pylist()]
    expected = sorted(counts, key=lambda pair: pair[::-1], reverse=True)
    assert [(row["word"], row["n"]) for row in rows] == expected
    assert [row["place"] for row in rows] == list(range(1, 3001))
    assert all(
        curr["running_n"] - prev["running_n"] == curr["n"]
        for prev, curr in zip(rows, rows[1:])
    )
    assert rows[-1]["coverage"] == 1


def test_approx_distinct_words_is_within_tolerance(spark, data_dir):
    statement = f"""SELECT if(folder IS NULL, 'all', 'folder'), coalesce(folder, ''), count(*),
                           count(DISTINCT word) FROM {sql.WORDS} GROUP BY ROLLUP (folder)"""
    expected = sorted(
        zip(*(column.to_pylist() for column in run_sql(statement, data_dir).columns))
    )
    actual = collect_sorted(queries.approx_distinct_words(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03
    )


def test_frequent_words_on_sample_tables(spark, data_dir):
    rows = queries.approx_frequent_words(spark, data_dir).collect()
    assert_frequent_words(rows, compute_exact_word_counts(data_dir))


def test_frequent_words_on_long_tail_distribution(long_tail):
    exact_counts = Counter(long_tail.toArrow()["word"].to_pylist())
    assert_frequent_words(
        word_sketches.frequent_words(long_tail).collect(), exact_counts
    )


def test_approx_word_lookup_is_within_error_bounds(spark, data_dir):
    exact_counts = compute_exact_word_counts(data_dir)
    estimates = dict(queries.approx_word_lookup(spark, data_dir).collect())
    saved_words = run_sql(f"SELECT word FROM {sql.SAVED_COUNTS}", data_dir)[
        "word"
    ].to_pylist()
    assert set(estimates) == set(saved_words) - {""}
    errors = [estimate - exact_counts[word] for word, estimate in estimates.items()]
    assert min(errors) >= 0
    assert (
        sum(error > exact_counts.total() / 10_000 for error in errors)
        <= len(errors) / 100
    )


def test_count_min_sketch_round_trip_preserves_dimensions(spark, long_tail, tmp_path):
    CountMinSketch.build(long_tail, depth=2, width=1000).save(f"{tmp_path}/sketch")
    sketch = CountMinSketch.load(spark, f"{tmp_path}/sketch")
    assert (sketch.depth, sketch.width, sketch.counters.count()) == (2, 1000, 2000)
    estimates_df = sketch.estimate(long_tail.groupBy("word").count())
    min_error, mean_error = estimates_df.selectExpr(
        "min(estimate - count)", "avg(estimate - count)"
    ).first()
    assert min_error >= 0 and mean_error < 500_000 / 1000


def test_sketches_handle_empty_input(long_tail):
    empty_df = long_tail.filter("word = 'absent'")
    assert word_sketches.frequent_words(empty_df).collect() == []
    sketches_df = word_sketches.vocabulary_sketches(empty_df, [])
    assert collect_sorted(word_sketches.estimate_vocabulary(sketches_df)) == [(0, 0)]
