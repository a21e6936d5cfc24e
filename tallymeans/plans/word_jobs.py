"""Word count jobs that read a folder of text files and write to a new output folder."""

from pyspark.sql import DataFrame, SparkSession

from tallymeans.errors import require_at_least
from tallymeans.operators.word_counts import top_words, word_count
from tallymeans.sources import filesystem
from tallymeans.sources.count_files import read_word_counts, write_word_counts
from tallymeans.sources.lines import read_lines


def run_word_count_job(
    spark: SparkSession,
    source: str,
    output: str,
    rule: str = "space",
    style: str = "pair",
) -> DataFrame:
    """Write word counts as text and return ``word, n`` read back from the output files."""
    filesystem.require_path_absent(spark, output)
    write_word_counts(word_count(read_lines(spark, source), rule), output, style)
    return read_word_counts(spark, output, style)


def run_top_words_job(
    spark: SparkSession, source: str, output: str, limit: int = 10
) -> DataFrame:
    """Write counts of whitespace-separated words and return the top words from the output files."""
    require_at_least(1, limit=limit)
    return top_words(
        run_word_count_job(spark, source, output, "whitespace", "tab"), limit
    )
