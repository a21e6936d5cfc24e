"""Approximate word statistics from sketches whose size does not grow with the vocabulary.

All functions take one row per ``word`` occurrence, as returned by ``word_counts.words``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
)

from tallymeans.errors import require_at_least
from tallymeans.functions.randomness import random_below
from tallymeans.sources import filesystem
from tallymeans.sources.snapshots import SnapshotStore

# HyperLogLog with 2**15 registers: 32 KB per sketch, with a standard error of 0.6%.
VOCABULARY_SKETCH_BITS = 15

# Number of intermediate tasks that merge partial sketches before the final single-task merge.
NUM_MERGE_TASKS = 256

MAX_COUNT_MIN_CELLS = 1 << 22


def _merge_bucket() -> Column:
    """Return the merge bucket for this partition's sketch. Any partitioning of rows is valid."""
    return (spark_partition_id() % NUM_MERGE_TASKS).alias("_share")


def vocabulary_sketches(occurrences: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``n_words`` and a storable ``sketch`` of its distinct words."""
    sketch = hll_sketch_agg("word", VOCABULARY_SKETCH_BITS)
    buckets = occurrences.select("*", _merge_bucket()).groupBy(*by, "_share")
    return merge_sketches(
        buckets.agg(count("*").alias("n_words"), sketch.alias("sketch")), by
    )


def merge_sketches(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up vocabulary sketches to coarser groups without rescanning the text."""
    return sketches.groupBy(*by).agg(
        coalesce(F.sum("n_words"), lit(0)).alias("n_words"),
        hll_union_agg("sketch").alias("sketch"),
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Replace each ``sketch`` with its cardinality estimate, ``n_distinct``."""
    estimate = least(hll_sketch_estimate("sketch"), "n_words")
    return sketches.withColumn("n_distinct", estimate).drop("sketch")


def frequent_words(occurrences: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find heavy hitters: words that make up at least ``1 / inverse_support`` of the text.

    Returns ``word, estimate, total`` from frequent-items sketches built in one pass. They never
    underestimate, and overestimate by less than a quarter of the threshold. Every heavy hitter is
    therefore reported, and no word below three quarters of the threshold is.
    """
    require_at_least(1, one_in=inverse_support)
    top_k = 2 * inverse_support
    max_tracked = 12 * inverse_support
    agg_exprs = [
        expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("summary"),
        count("*").alias("n"),
    ]
    partial_sketches = (
        occurrences.select("word", _merge_bucket()).groupBy("_share").agg(*agg_exprs)
    )
    # Spark fails when combining zero sketches, so add an empty one to handle empty input.
    sketches = partial_sketches.drop("_share").union(
        occurrences.limit(0).agg(*agg_exprs)
    )
    merged = sketches.agg(
        expr(f"approx_top_k_combine(summary, {max_tracked})").alias("summary"),
        F.sum("n").alias("total"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
    estimates = merged.select(top_items.alias("word", "estimate"), "total")
    return estimates.filter(col("estimate") >= col("total") / inverse_support)


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table of ``cell, n``.

    A word increments one of ``width`` counters in each of ``depth`` rows, and its estimate is their
    minimum. The sketch never underestimates. It overestimates by more than ``c / width`` of the
    total word count with probability at most ``c ** -depth``.
    """

    counters: DataFrame
    depth: int
    width: int

    @staticmethod
    def _cells(depth: int, width: int) -> list[Column]:
        require_at_least(2, depth=depth, width=width)
        if depth * width > MAX_COUNT_MIN_CELLS:
            raise ValueError(
                f"a sketch of over {MAX_COUNT_MIN_CELLS} cells cannot be broadcast"
            )
        return [random_below(width, row, "word") + row * width for row in range(depth)]

    @classmethod
    def build(
        cls, occurrences: DataFrame, depth: int = 3, width: int = 1 << 16
    ) -> Self:
        """Build a sketch of the words. Each task shuffles at most ``depth * width`` counters."""
        cells = occurrences.select(
            explode(array(*cls._cells(depth, width))).alias("cell")
        )
        return cls(cells.groupBy("cell").agg(count("*").alias("n")), depth, width)

    def save(self, path: str) -> None:
        """Write the counters and the sketch's shape to a new directory."""
        spark = self.counters.sparkSession
        filesystem.require_path_absent(spark, path)
        shape = {"depth": self.depth, "width": self.width}
        SnapshotStore(spark, path).commit({"counters": self.counters}, **shape)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a sketch written by :meth:`save`."""
        store = SnapshotStore(spark, path)
        if not store.parts:
            raise FileNotFoundError(f"no sketch is stored at {path}")
        return cls(store.read("cell BIGINT, n BIGINT"), **store.notes)

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add a count ``estimate`` for each row's ``word`` without shuffling the input."""
        columns = [f"_n{row}" for row in range(self.depth)]
        joined = df
        for cell, column in zip(self._cells(self.depth, self.width), columns):
            counters = broadcast(self.counters.toDF("_cell", column))
            joined = joined.withColumn("_cell", cell).join(counters, "_cell", "left")
        return joined.fillna(0, columns).select(
            *df.columns, least(*columns).alias("estimate")
        )
