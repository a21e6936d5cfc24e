"""Exact word counts and derived reports.

Counts are partially aggregated before the shuffle, so the empty token, which can be half of all
tokens under the ``space`` rule, costs one row per task like any other. Only the small groups in
:func:`word_statistics` are shuffled as raw text, which is smaller than their counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallymeans.errors import require_at_least
from tallymeans.functions.text import to_lowercase, tokenize
from tallymeans.operators.ranking import add_global_rank, top_n_per_group
from tallymeans.sources.workspace import materialize

# Below roughly 10,000 words, prose has too few repeats for pre-aggregation to reduce its size.
SHORT_GROUP_BYTES = 64 << 10
MAX_LONG_GROUPS = 100_000


def frequency_desc_order() -> list[Column]:
    """Return the sort order for all rankings: count, then word by code point, both descending."""
    return [desc("n"), desc("word")]


def words(
    texts: DataFrame,
    rule: str = "whitespace",
    column: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode text into one row per ``word`` occurrence, retaining the ``keep`` columns."""
    return texts.select(*keep, explode(tokenize(column, rule)).alias("word"))


def word_count(
    texts: DataFrame,
    rule: str = "whitespace",
    column: str = "line",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences of each ``word`` as ``n``, grouped by the ``by`` columns."""
    return (
        words(texts, rule, column, by).groupBy(*by, "word").agg(count("*").alias("n"))
    )


def add_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts into one row per group and word."""
    return counts.groupBy(*by, "word").agg(F.sum("n").alias("n"))


def top_words(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent words as ``place, word, n``, in ascending order of frequency."""
    require_at_least(1, limit=limit)
    top_n = counts.orderBy(*frequency_desc_order()).limit(limit)
    ascending = top_n.agg(
        sort_array(collect_list(struct("n", "word"))).alias("leaders")
    )
    exploded = ascending.select(F.size("leaders").alias("size"), posexplode("leaders"))
    return exploded.select(
        (col("size") - col("pos")).alias("place"), "col.word", "col.n"
    )


def top_words_per_group(
    counts: DataFrame, by: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the most frequent words of each group as ``<by>, place, word, n``."""
    top_n = top_n_per_group(counts, by, frequency_desc_order(), limit)
    return top_n.select(*by, "place", "word", "n")


def top_word_shares(counts: DataFrame, by: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the top words per group with their ``share`` of its total. Keys must be non-null."""
    totals = counts.groupBy(*by).agg(F.sum("n").alias("total"))
    top_n = top_words_per_group(counts, by, limit).join(totals, list(by))
    return top_n.withColumn("share", col("n") / col("total")).drop("total")


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Rank all words, adding ``place``, the cumulative count ``running_n`` and its ``coverage``."""
    ranked = add_global_rank(counts, frequency_desc_order(), col("n"))
    coverage = try_divide("running", "total").alias("coverage")
    return ranked.select(
        "word", "n", "place", col("running").alias("running_n"), coverage
    )


def document_frequencies(documents: DataFrame, column: str = "text") -> DataFrame:
    """Compute the total count ``n`` and document frequency ``n_docs`` of each ``word``.

    Each document emits its words followed by its distinct words, so one shuffle of the vocabulary
    yields both counts, and (document, word) pairs are never shuffled.
    """
    exploded = documents.select(tokenize(column).alias("words")).select(
        F.size("words").alias("length"),
        posexplode(concat("words", array_distinct("words"))).alias("position", "word"),
    )
    is_occurrence = col("position") < col("length")
    return exploded.groupBy("word").agg(
        count_if(is_occurrence).alias("n"), count_if(~is_occurrence).alias("n_docs")
    )


def normalized_word_count(texts: DataFrame, column: str = "line") -> DataFrame:
    """Count words ignoring case and punctuation, returning ``word, n, n_spellings``.

    Spellings are counted first, so each is lowercased once rather than at every occurrence.
    """
    spellings = word_count(texts, "letters", column)
    return spellings.groupBy(to_lowercase("word").alias("word")).agg(
        F.sum("n").alias("n"), count("*").alias("n_spellings")
    )


def word_positions(lines: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Explode ``line`` into one row per ``split_rule`` and word, with a zero-based ``word_no``."""
    keys = [name for name in lines.columns if name != "line"]
    token_structs = (
        struct(lit(rule).alias("split_rule"), tokenize("line", rule).alias("words"))
        for rule in rules
    )
    tokenized = lines.select(*keys, inline(array(*token_structs)))
    return tokenized.select(
        *keys, "split_rule", posexplode("words").alias("word_no", "word")
    )


def tokenizer_differences(lines: DataFrame) -> DataFrame:
    """Return ``word, n_space, n_whitespace`` for words whose counts differ between the two rules.

    The ``whitespace`` rule only splits ``space`` tokens further, so the text is scanned once and
    the ``whitespace`` counts are derived from the ``space`` vocabulary.
    """
    tokens = word_count(lines, "space").select(
        "n",
        posexplode(concat(array("word"), tokenize("word"))).alias("position", "word"),
    )
    is_space_token = col("position") == 0
    counts = tokens.groupBy("word").agg(
        F.sum(when(is_space_token, col("n")).otherwise(0)).alias("n_space"),
        F.sum(when(is_space_token, 0).otherwise(col("n"))).alias("n_whitespace"),
    )
    return counts.filter("n_space != n_whitespace")


def _explode_line_words(lines: DataFrame, by: str) -> DataFrame:
    """Emit a row per ``word`` (null for a blank line); ``starts_line`` flags a line's first row."""
    tokens = lines.select(
        by, posexplode_outer(tokenize("line")).alias("position", "word")
    )
    return tokens.select(
        by, "word", (coalesce("position", lit(0)) == 0).alias("starts_line")
    )


def _find_large_groups(lines: DataFrame, by: str) -> DataFrame:
    """Return keys of the largest groups over ``SHORT_GROUP_BYTES``, up to ``MAX_LONG_GROUPS``."""
    size = F.sum(coalesce(octet_length("line"), lit(0)) + 1).alias("_bytes")
    sizes = lines.groupBy(by).agg(size).filter(col("_bytes") > SHORT_GROUP_BYTES)
    return sizes.orderBy(desc("_bytes"), by).limit(MAX_LONG_GROUPS).select(by)


def _small_group_statistics(lines: DataFrame, by: str) -> DataFrame:
    """Repartition lines by group and compute statistics with a single sort of the words."""
    # By default Spark would size partitions by the input lines, not the exploded rows being sorted.
    num_partitions = 2 * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rank = row_number().over(Window.partitionBy(by, "word").orderBy(lit(0)))
    tokens = _explode_line_words(lines.repartition(num_partitions, by), by).withColumn(
        "use", rank
    )
    is_word = col("word").isNotNull()
    n_distinct = count_if(is_word & (col("use") == 1))
    n_repeated = count_if(is_word & (col("use") == 2))
    return tokens.groupBy(by).agg(
        count_if("starts_line").alias("n_lines"),
        count_if(~is_word).alias("n_blank"),
        count("word").alias("n_words"),
        n_distinct.alias("n_distinct"),
        (n_distinct - n_repeated).alias("n_single"),
        F.max(when(is_word, struct("use", "word")))["word"].alias("top_word"),
    )


def _large_group_statistics(lines: DataFrame, by: str) -> DataFrame:
    """Compute statistics from pre-aggregated word counts, spreading each group across all tasks."""
    tokens = _explode_line_words(lines, by)
    counts = tokens.groupBy(by, "word").agg(
        count("*").alias("n"), count_if("starts_line").alias("lines")
    )
    is_word = col("word").isNotNull()
    return counts.groupBy(by).agg(
        F.sum("lines").alias("n_lines"),
        F.sum(when(is_word, 0).otherwise(col("n"))).alias("n_blank"),
        F.sum(when(is_word, col("n")).otherwise(0)).alias("n_words"),
        count("word").alias("n_distinct"),
        count_if(is_word & (col("n") == 1)).alias("n_single"),
        F.max(when(is_word, struct("n", "word")))["word"].alias("top_word"),
    )


def word_statistics(lines: DataFrame, by: str) -> DataFrame:
    """Compute word statistics for each group of lines, such as a file.

    Returns ``n_lines``, ``n_blank`` (lines without a word), ``n_words``, ``n_distinct``,
    ``n_single`` (words that occur once) and the most frequent word, ``top_word``.

    Small groups are shuffled as lines and large ones as word counts, so ``lines`` is scanned three
    times: once for the group sizes and once per strategy. The broadcast list of large groups is
    capped; omitting a group from it affects performance but not the result.
    """
    large_groups = _find_large_groups(lines, by).withColumn("_long", lit(True))
    flagged = lines.join(broadcast(large_groups), by, "left")
    # A null join key never matches, even if its group is large, so always treat it as large.
    is_large = coalesce("_long", col(by).isNull())
    small_group_stats = _small_group_statistics(flagged.filter(~is_large), by)
    return small_group_stats.unionByName(
        _large_group_statistics(flagged.filter(is_large), by)
    )


def compare_word_shares(saved_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Compare two sets of word counts, returning ``word, saved_n, new_n, ratio``.

    ``ratio`` is the word's relative frequency in the new counts divided by that in the saved
    counts: null for a word only in the new counts, and 0 for a word only in the saved counts.
    """
    combined = saved_counts.selectExpr(
        "word", "n AS saved_n", "0L AS new_n"
    ).unionByName(new_counts.selectExpr("word", "0L AS saved_n", "n AS new_n"))
    count_columns = ("saved_n", "new_n")
    merged = materialize(
        combined.groupBy("word").agg(*(F.sum(c).alias(c) for c in count_columns))
    )
    # The grand total can overflow a 64-bit integer even when each word's count fits.
    totals = merged.agg(
        *(F.sum(col(c).cast("decimal(38, 0)")) for c in count_columns)
    ).first()
    saved_total, new_total = (float(total or 1) for total in totals)
    ratio = try_divide(col("new_n") / new_total, col("saved_n") / saved_total)
    return merged.withColumn("ratio", ratio)
