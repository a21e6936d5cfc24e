"""Incrementally maintained token totals by source, language and tokenizer version."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    grouping,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tallymeans.errors import BadInputError
from tallymeans.sources.snapshots import SnapshotStore
from tallymeans.sources.tables import create_local_df
from tallymeans.sources.workspace import materialize, scratch_scope

GROUP = ("source", "lang", "tokenizer_version")
TOTALS = "source STRING, lang STRING, tokenizer_version STRING, n_docs BIGINT, n_tokens BIGINT"
BATCH_LOG_SCHEMA = "batch_id STRING"


def count_tokens(
    docs: DataFrame, counters: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count the tokens in each document's full text for every tokenizer version.

    ``counters`` maps each version to a function that counts the tokens in a text column.
    Returns ``doc_id``, the ``GROUP`` columns and ``tokens``. Null text counts as zero tokens.
    """
    text = coalesce("text", lit(""))
    counts = (
        struct(
            lit(version).alias("tokenizer_version"),
            counter(text).cast("bigint").alias("tokens"),
        )
        for version, counter in counters.items()
    )
    return docs.select("doc_id", "source", "lang", inline(array(*counts)))


def compute_deltas(changes: DataFrame) -> DataFrame:
    """Convert each change record to ``n_docs`` and ``n_tokens`` deltas for its group."""
    old = col("old_tokens").cast("bigint")
    new = col("new_tokens").cast("bigint")
    return changes.select(
        *(col(name).cast("string") for name in GROUP),
        (new.isNotNull().cast("bigint") - old.isNotNull().cast("bigint")).alias(
            "n_docs"
        ),
        (zeroifnull(new) - zeroifnull(old)).alias("n_tokens"),
    )


class TokenRollups:
    """Persisted token totals, updated from change batches without rescanning the corpus.

    A change record has the ``GROUP`` columns, ``old_tokens`` and ``new_tokens``. Inserts have a
    null old count, deletes have a null new count, and updates have both counts. Moving a document
    to another group takes a delete and an insert. Concurrent writers to a folder are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._store = SnapshotStore(spark, folder)

    @scratch_scope()
    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        The totals and batch id are committed atomically, so retries are idempotent and the method
        can be used as a ``foreachBatch`` callback.

        Null is a valid grouping value. Rows are not deduplicated. Rows with both counts null and
        extra columns are ignored. An empty batch only records its id. A batch that subtracts more
        than a group contains raises :class:`BadInputError` and leaves the store unchanged.
        """
        self._store.refresh()
        batch_log = self._store.read(BATCH_LOG_SCHEMA, ["batches"])
        if not batch_log.filter(col("batch_id") == str(batch_id)).isEmpty():
            return False
        merged = self.totals().unionByName(compute_deltas(changes)).groupBy(*GROUP)
        merged = merged.agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
        totals = materialize(merged.filter("n_docs != 0 OR n_tokens != 0"))
        if invalid_row := totals.filter("n_docs <= 0 OR n_tokens < 0").first():
            raise BadInputError(
                f"batch {batch_id} does not fit the totals: it leaves {invalid_row}"
            )
        batch_log = batch_log.union(
            create_local_df(self._spark, BATCH_LOG_SCHEMA, [[str(batch_id)]])
        )
        self._store.commit({"totals": totals, "batches": batch_log.coalesce(1)})
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for every non-empty group."""
        self._store.refresh()
        return self._store.read(TOTALS, ["totals"])

    def subtotals(self) -> DataFrame:
        """Return the totals plus subtotals over source, language and both, per tokenizer version.

        ``all_sources`` and ``all_langs`` distinguish subtotal rows from groups with a null key.
        """
        cube = (
            self.totals()
            .cube(*GROUP)
            .agg(
                grouping("source").cast("boolean").alias("all_sources"),
                grouping("lang").cast("boolean").alias("all_langs"),
                F.sum("n_docs").alias("n_docs"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        return cube.filter(grouping("tokenizer_version") == 0)
