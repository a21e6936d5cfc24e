"""Tokenization, word count and word ranking queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, posexplode

from tallymeans.functions import text
from tallymeans.operators import word_counts
from tallymeans.plans import word_jobs
from tallymeans.plans.file_clusters import cluster_files
from tallymeans.queries import sql
from tallymeans.queries.inputs import text_lines
from tallymeans.sources import lines
from tallymeans.sources.archives import restore_text
from tallymeans.sources.tables import read_table, save_table
from tallymeans.sources.workspace import results_folder, scratch_scope


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the non-null lines to a folder of text files and read them back."""
    return lines.read_lines(
        spark, restore_text(read_table(spark, data_dir, "text_lines"))
    )


READ_LINES_SQL = "SELECT line FROM text_lines WHERE line IS NOT NULL"


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in each line to a single space."""
    collapsed = text.collapse_whitespace("line").alias("collapsed")
    return text_lines(spark, data_dir).select("file_id", "line_no", collapsed)


COLLAPSE_WHITESPACE_SQL = r"""
SELECT file_id, line_no, regexp_replace(line, '[ \t\n\x0B\f\r]+', ' ', 'g') AS collapsed
FROM text_lines
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize deduplicated lines with both tokenizers, returning each word and its position."""
    table = read_table(spark, data_dir, "text_lines")
    distinct_lines = table.select("file_id", "line_no", "line").distinct()
    return word_counts.word_positions(distinct_lines, ["space", "whitespace"])


TOKENIZE_LINES_SQL = f"""
SELECT file_id, line_no, split_rule, unnest(range(len(words)))::INT AS word_no,
       unnest(words) AS word
FROM (SELECT file_id, line_no, unnest(['space', 'whitespace']) AS split_rule,
             unnest([{sql.SPACE_SPLIT}, {sql.WHITESPACE_SPLIT}]) AS words
      FROM (SELECT DISTINCT file_id, line_no, line FROM text_lines))
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document on whitespace, returning each word and its position."""
    tokens = posexplode(text.tokenize("text")).alias("word_no", "word")
    return read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", tokens
    )


TOKENIZE_SQL = f"""
SELECT doc_id, unnest(range(len(words)))::INT AS word_no, unnest(words) AS word
FROM (SELECT doc_id, text AS line, {sql.WHITESPACE_SPLIT} AS words FROM documents)
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across all documents, splitting each line on single spaces."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    document_lines = documents.select(explode(text.split_lines("text")).alias("line"))
    return word_counts.word_count(document_lines, "space")


WORD_COUNT_SQL = rf"""
WITH lines AS (
    SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'))
        AS line
    FROM documents)
SELECT word, count(*) AS n FROM (SELECT unnest({sql.SPACE_SPLIT}) AS word FROM lines) GROUP BY word
"""


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each whitespace-separated word in the text."""
    return word_counts.word_count(text_lines(spark, data_dir))


WORD_COUNT_WHITESPACE_SQL = f"SELECT word, n FROM {sql.WORD_COUNTS}"


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in the documents."""
    return word_counts.top_words(word_count(spark, data_dir))


TOP_WORDS_SQL = f"SELECT place, word, n FROM {sql.top_ten_words(f'({WORD_COUNT_SQL})')}"


@scratch_scope()
def word_count_space_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the text files, splitting on single spaces, and save the counts as ``(word,n)``."""
    output = f"{results_folder(spark, 'word_count_space_job')}/counts"
    return word_jobs.run_word_count_job(
        spark, restore_text(text_lines(spark, data_dir)), output
    )


WORD_COUNT_SPACE_JOB_SQL = f"SELECT word, n FROM {sql.SPACE_COUNTS}"


@scratch_scope()
def word_count_top_ten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the text files' word counts and return the top ten words from the saved output."""
    output = f"{results_folder(spark, 'word_count_top_ten_job')}/counts"
    return word_jobs.run_top_words_job(
        spark, restore_text(text_lines(spark, data_dir)), output
    )


WORD_COUNT_TOP_TEN_JOB_SQL = (
    f"SELECT place, word, n FROM {sql.top_ten_words(sql.WORD_COUNTS)}"
)


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's total count and document frequency."""
    return word_counts.document_frequencies(
        read_table(spark, data_dir, "documents", spread=True)
    )


WORD_COUNT_DOCUMENTS_SQL = f"""
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM (SELECT doc_id, unnest({sql.WHITESPACE_SPLIT}) AS word
      FROM (SELECT doc_id, text AS line FROM documents))
GROUP BY word
"""


def word_count_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words ignoring case and punctuation, and report each word's number of distinct spellings."""
    return word_counts.normalized_word_count(text_lines(spark, data_dir))


# DuckDB lowercases per character, so the dotted capital I and the final sigma need explicit handling.
WORD_COUNT_FOLDED_SQL = r"""
SELECT lower(regexp_replace(replace(spelling, 'İ', 'i' || chr(775)),
                            '([\p{Lu}\p{Ll}]\p{M}*)Σ(\p{M}*(\p{Nd}|$))', '\1ς\2', 'g')) AS word,
       count(*) AS n, count(DISTINCT spelling) AS n_spellings
FROM (SELECT unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+')) AS spelling FROM text_lines)
GROUP BY word
"""


def top_words_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per folder, with their share of the folder's word count."""
    counts = word_counts.word_count(text_lines(spark, data_dir), by=["folder"])
    return word_counts.top_word_shares(counts, ["folder"])


_FOLDER_COUNTS = f"""(
    SELECT folder, word, count(*) AS n, n / sum(n) OVER (PARTITION BY folder) AS share
    FROM {sql.WORDS} GROUP BY folder, word)"""
TOP_WORDS_PER_FOLDER_SQL = f"""
SELECT folder, place, word, n, share FROM {sql.top_ten_words(_FOLDER_COUNTS, "folder")}
"""


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose counts differ between the space and whitespace tokenizers."""
    return word_counts.tokenizer_differences(text_lines(spark, data_dir))


COMPARE_TOKENIZERS_SQL = f"""
SELECT word, coalesce(s.n, 0) AS n_space, coalesce(w.n, 0) AS n_whitespace
FROM {sql.SPACE_COUNTS} AS s FULL JOIN {sql.WORD_COUNTS} AS w USING (word)
WHERE n_space <> n_whitespace
"""


@scratch_scope()
def word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and save the ranking with its cumulative coverage of the text."""
    ranking = word_counts.rank_vocabulary(word_count_whitespace(spark, data_dir))
    return save_table(ranking, f"{results_folder(spark, 'word_ranking')}/ranking")


WORD_RANKING_SQL = f"""
SELECT word, n, row_number() OVER ranked AS place, (sum(n) OVER ranked)::BIGINT AS running_n,
       running_n / sum(n) OVER () AS coverage
FROM {sql.WORD_COUNTS} WINDOW ranked AS (ORDER BY n DESC, word DESC)
"""


def file_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's line count, word count, vocabulary size and most frequent word."""
    return word_counts.word_statistics(text_lines(spark, data_dir), by="file_id")


FILE_WORD_STATS_SQL = f"""
SELECT file_id, n_lines, n_blank, coalesce(sum(n), 0)::BIGINT AS n_words, count(n) AS n_distinct,
       count(*) FILTER (n = 1) AS n_single, first(word ORDER BY n DESC, word DESC) AS top_word
FROM (SELECT file_id, count(*) AS n_lines,
             count(*) FILTER (coalesce(len({sql.WHITESPACE_SPLIT}), 0) = 0) AS n_blank
      FROM text_lines GROUP BY 1)
LEFT JOIN (SELECT file_id, word, count(*) AS n FROM {sql.WORDS} GROUP BY ALL) USING (file_id)
GROUP BY 1, 2, 3
"""


def cluster_files_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into four clusters, using the fifty most frequent words as features."""
    return cluster_files(text_lines(spark, data_dir))
