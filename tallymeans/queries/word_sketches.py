"""Approximate word queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from tallymeans.operators import word_sketches
from tallymeans.operators.word_counts import words
from tallymeans.operators.word_sketches import CountMinSketch
from tallymeans.queries.inputs import saved_counts, text_lines
from tallymeans.sources.tables import save_table
from tallymeans.sources.workspace import results_folder


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per folder and overall from persisted per-folder sketches."""
    occurrences = words(text_lines(spark, data_dir), keep=["folder"])
    path = f"{results_folder(spark, 'approx_distinct_words')}/sketches"
    folder_sketches = save_table(
        word_sketches.vocabulary_sketches(occurrences, ["folder"]), path
    )
    merged = word_sketches.merge_sketches(folder_sketches).selectExpr(
        "'all' AS scope", "'' AS folder", "*"
    )
    scoped_sketches = folder_sketches.selectExpr("'folder' AS scope", "*").unionByName(
        merged
    )
    return word_sketches.estimate_vocabulary(scoped_sketches)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.1% of all word occurrences) without a full word count."""
    return word_sketches.frequent_words(words(text_lines(spark, data_dir)))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequencies for the words in the saved counts from a persisted count-min sketch of the text."""
    path = f"{results_folder(spark, 'approx_word_lookup')}/sketch"
    CountMinSketch.build(words(text_lines(spark, data_dir))).save(path)
    lookup_words = (
        saved_counts(spark, data_dir).select("word").filter("word != ''").distinct()
    )
    return CountMinSketch.load(spark, path).estimate(lookup_words)
