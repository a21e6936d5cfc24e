"""Queries that read, merge, incrementally update and compare saved word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymeans.operators import word_counts
from tallymeans.plans.stored_counts import IncrementalCounts, MergedCounts
from tallymeans.queries import sql
from tallymeans.queries.inputs import saved_counts, text_lines
from tallymeans.sources import count_files
from tallymeans.sources.archives import restore_count_runs
from tallymeans.sources.lines import read_lines
from tallymeans.sources.quarantine import RejectPolicy
from tallymeans.sources.tables import range_upper_bounds, read_table
from tallymeans.sources.workspace import results_folder

# Number of incremental loads used to backfill stored counts from a table's history.
NUM_LOADS = 2


def read_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each run's word count files in pair or tab format, quarantining malformed lines."""
    root_dir = restore_count_runs(read_table(spark, data_dir, "count_lines"))
    reject_policy = RejectPolicy(
        f"{results_folder(spark, 'read_word_counts')}/quarantine"
    )
    return count_files.parse_count_lines(
        count_files.read_count_runs(spark, root_dir), reject_policy
    )


READ_WORD_COUNTS_SQL = f"SELECT run_id, word, n FROM {sql.SAVED_COUNTS}"


def write_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum counts across all runs and formats, write them as ``(word,n)`` and return the lines."""
    path = f"{results_folder(spark, 'write_word_counts')}/counts"
    totals = word_counts.add_counts(saved_counts(spark, data_dir))
    count_files.write_word_counts(totals, path, "pair")
    return read_lines(spark, path)


WRITE_WORD_COUNTS_SQL = f"""
SELECT concat('(', word, ',', sum(n), ')') AS line FROM {sql.SAVED_COUNTS} GROUP BY word
"""


def top_saved_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each saved run."""
    counts = word_counts.add_counts(saved_counts(spark, data_dir), ["run_id"])
    return word_counts.top_words_per_group(counts, ["run_id"])


_RUN_COUNTS = (
    f"(SELECT run_id, word, sum(n)::BIGINT AS n FROM {sql.SAVED_COUNTS} GROUP BY ALL)"
)
TOP_SAVED_WORDS_SQL = (
    f"SELECT run_id, place, word, n FROM {sql.top_ten_words(_RUN_COUNTS, 'run_id')}"
)


def merge_saved_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all saved runs into one stored table of totals.

    Each load includes all runs up to its upper bound; runs that are already merged are skipped.
    """
    lines = read_table(spark, data_dir, "count_lines")
    store = MergedCounts(spark, results_folder(spark, "merge_saved_word_counts"))
    for max_run_id in range_upper_bounds(lines, "run_id", NUM_LOADS):
        store.merge(lines.filter(col("run_id") <= max_run_id))
    return store.counts()


MERGE_SAVED_WORD_COUNTS_SQL = f"""
SELECT word, sum(n)::BIGINT AS n, count(DISTINCT run_id) AS n_runs FROM {sql.SAVED_COUNTS}
GROUP BY word
"""


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stored word counts incrementally, processing only new text in each load."""
    lines = text_lines(spark, data_dir)
    store = IncrementalCounts(spark, results_folder(spark, "word_count_incremental"))
    for high_watermark in range_upper_bounds(lines, "received_at", NUM_LOADS):
        store.load(lines, high_watermark)
    return store.counts()


WORD_COUNT_INCREMENTAL_SQL = f"""
SELECT word, count(*) AS n, min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
FROM {sql.WORDS} GROUP BY word
"""


def word_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare relative word frequencies with the saved counts, including new and missing words."""
    baseline_counts = saved_counts(spark, data_dir).filter("word != ''")
    current_counts = word_counts.words(text_lines(spark, data_dir)).withColumn(
        "n", lit(1)
    )
    return word_counts.compare_word_shares(baseline_counts, current_counts)


WORD_SHARE_CHANGE_SQL = f"""
SELECT word, coalesce(saved, 0)::BIGINT AS saved_n, coalesce(n, 0) AS new_n,
       CASE WHEN saved_n = 0 THEN NULL WHEN new_n = 0 THEN 0
            ELSE (n / sum(n) OVER ()) / (saved / sum(saved) OVER ()) END AS ratio
FROM (SELECT word, sum(n) AS saved FROM {sql.SAVED_COUNTS} WHERE word <> '' GROUP BY word)
FULL JOIN {sql.WORD_COUNTS} USING (word)
"""
