"""Cluster text files by the relative frequency of the top words, which separates languages.

A count per file and word would be nearly as large as the text, so the text is scanned twice
instead: once to find the top words, and once to count only those words in each file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from tallymeans.functions.randomness import DEFAULT_SEED
from tallymeans.functions.vectors import vector_divide
from tallymeans.kmeans.presets import kmeans_fit_auto
from tallymeans.operators.clusters import cluster_means
from tallymeans.operators.joins import lookup_join
from tallymeans.operators.word_counts import (
    top_words,
    top_words_per_group,
    word_count,
    words,
)
from tallymeans.sources.tables import create_local_df
from tallymeans.sources.workspace import materialize

RESULT_SCHEMA = "file_id BIGINT, n_words BIGINT, cluster_no INT, cluster_word STRING"


def count_selected_words(lines: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return ``n_words`` and a ``counts`` array over a small vocabulary for each ``file_id``."""
    vocab_df = create_local_df(
        lines.sparkSession, "slot INT, word STRING", list(enumerate(vocabulary))
    )
    tokens = words(lines, keep=["file_id"]).join(broadcast(vocab_df), "word", "left")
    entries = collect_list(when(col("slot").isNotNull(), struct("slot", "count")))
    by_file = tokens.groupBy("file_id", "slot").count().groupBy("file_id")
    files = by_file.agg(
        F.sum("count").alias("n_words"), map_from_entries(entries).alias("used")
    )
    indices = sequence(lit(0), lit(len(vocabulary) - 1))
    counts = transform(indices, lambda index: coalesce(col("used")[index], lit(0)))
    return files.select("file_id", "n_words", counts.alias("counts"))


def _top_word_per_cluster(
    lines: DataFrame, files: DataFrame, vocab_rows: Sequence[Row]
) -> dict[int, str]:
    """Return the most frequent word in each cluster.

    The lowest global count in the vocabulary is an upper bound for any out-of-vocabulary word. If
    a cluster's top vocabulary word exceeds that bound, it is the cluster's top word overall. Only
    the remaining clusters need their text recounted.
    """
    min_vocab_count = min(row.n for row in vocab_rows)
    cluster_stats = cluster_means(
        files.withColumn("features", col("counts")), len(vocab_rows)
    )
    totals = cluster_stats.select("cluster_no", "total")
    cluster_words, unresolved = {}, []
    for cluster_no, counts in totals.collect():
        top_count, cluster_words[cluster_no] = max(
            zip(counts, (row.word for row in vocab_rows))
        )
        if top_count <= min_vocab_count:
            unresolved.append(cluster_no)
    if unresolved:
        recount_files = files.filter(col("cluster_no").isin(unresolved)).select(
            "file_id", "cluster_no"
        )
        joined = lookup_join(lines, recount_files, "file_id", "line")
        counts = word_count(joined.filter("cluster_no IS NOT NULL"), by=["cluster_no"])
        top_words_df = top_words_per_group(counts, ["cluster_no"], limit=1)
        cluster_words.update(top_words_df.select("cluster_no", "word").collect())
    return cluster_words


def cluster_files(
    lines: DataFrame, k: int = 4, dimensions: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each ``file_id`` that contains words to one of at most ``k`` clusters.

    A file's features are its relative frequencies of the ``dimensions`` most frequent words.
    Returns ``file_id, n_words, cluster_no`` and ``cluster_word``, the cluster's top word.
    """
    vocab_rows = top_words(word_count(lines), dimensions).collect()
    if not vocab_rows:
        return create_local_df(lines.sparkSession, RESULT_SCHEMA, [])
    file_counts = count_selected_words(lines, [row.word for row in vocab_rows])
    frequencies = vector_divide("counts", "n_words")
    points = materialize(
        file_counts.withColumns({"id": col("file_id"), "features": frequencies})
    )
    fit = kmeans_fit_auto(points, k, len(vocab_rows), seed, allow_fewer=True)
    files = fit.predict(points)
    cluster_words = _top_word_per_cluster(lines, files, vocab_rows)
    top_word = lit([cluster_words.get(cluster_no) for cluster_no in range(k)])[
        col("cluster_no")
    ]
    return files.select(
        "file_id", "n_words", "cluster_no", top_word.alias("cluster_word")
    )
