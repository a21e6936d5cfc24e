"""Read and write word counts as unescaped text lines in the style ``(word,12)`` or ``word<TAB>12``."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    struct,
    substring,
    substring_index,
    when,
)

from tallymeans.errors import require_choice
from tallymeans.sources import filesystem
from tallymeans.sources.lines import read_lines, write_lines
from tallymeans.sources.quarantine import OK, SKIP_REJECTS, RejectPolicy, with_parsed
from tallymeans.sources.tables import create_local_df

# The (prefix, separator, suffix) of each line format.
STYLES = {
    "pair": ("(", ",", ")"),
    "tab": ("", "\t", ""),
}
MAX_COUNT_DIGITS = 15


def _entry(style: str) -> Column:
    """Parse ``line`` into a ``word, n`` struct, or null if it is not valid in this style."""
    prefix, separator, suffix = STYLES[style]
    line = col("line")
    count_pattern = rf"\d{{1,{MAX_COUNT_DIGITS}}}"
    line_pattern = (
        rf"(?s)\A{re.escape(prefix)}.*{separator}{count_pattern}{re.escape(suffix)}\z"
    )
    # Words may contain the separator, so split on its last occurrence.
    tail = substring_index(line, separator, -1)
    word_length = length(line) - length(tail) - len(prefix + separator)
    entry = struct(
        substring(line, len(prefix) + 1, word_length).alias("word"),
        left(tail, length(tail) - len(suffix)).try_cast("bigint").alias("n"),
    )
    return when((col("style") == style) & line.rlike(line_pattern), entry)


def check_count_lines(lines: DataFrame) -> DataFrame:
    """Add ``word``, ``n`` and a validation ``verdict`` to rows with ``line`` and ``style`` columns."""
    parsed = with_parsed(lines, _entry=coalesce(*map(_entry, STYLES)))
    verdict = (
        when(col("_entry").isNotNull(), OK)
        .when(col("style").isin(*STYLES), "format")
        .otherwise("style")
    )
    return parsed.select(*lines.columns, "_entry.*", verdict.alias("verdict"))


def parse_count_lines(
    lines: DataFrame, rejects: RejectPolicy = SKIP_REJECTS
) -> DataFrame:
    """Replace ``line`` and ``style`` with the parsed ``word`` and ``n``, keeping only valid lines."""
    return rejects.screen(check_count_lines(lines), ["word", "n"]).drop("line", "style")


def read_word_counts(
    spark: SparkSession, path: str, style: str, rejects: RejectPolicy = SKIP_REJECTS
) -> DataFrame:
    """Read ``word, n`` from the output folder of one run."""
    require_choice("style", style, STYLES)
    return parse_count_lines(
        read_lines(spark, path).withColumn("style", lit(style)), rejects
    )


def read_count_runs(spark: SparkSession, root: str) -> DataFrame:
    """Read ``run_id, style, line`` from the partitions ``<root>/run_id=<id>/style=<style>``."""
    schema = "line STRING, run_id BIGINT, style STRING"
    if filesystem.exists(spark, root) and not filesystem.list_names(spark, root):
        return create_local_df(spark, schema, [])
    return spark.read.schema(schema).text(root)


def format_word_counts(counts: DataFrame, style: str) -> DataFrame:
    """Format each ``word, n`` row as a ``line`` in the given style."""
    require_choice("style", style, STYLES)
    prefix, separator, suffix = map(lit, STYLES[style])
    count = col("n").cast("string")
    return counts.select(concat(prefix, "word", separator, count, suffix).alias("line"))


def write_word_counts(counts: DataFrame, path: str, style: str) -> None:
    """Write ``word, n`` to a new folder. Row order is not guaranteed."""
    write_lines(format_word_counts(counts, style), path)
