"""Streaming word counts and line deduplication."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    to_date,
)
from pyspark.sql.streaming import DataStreamWriter

from tallymeans.functions.text import tokenize
from tallymeans.operators.ranking import top_n_per_group
from tallymeans.operators.word_counts import add_counts, top_words_per_group, words
from tallymeans.sources.growing_tables import IncrementalTable
from tallymeans.sources.tables import SCHEMAS
from tallymeans.streaming.arrivals import is_late_arrival
from tallymeans.streaming.jobs import IncrementalMergeJob


class RunningWordCounts(IncrementalMergeJob):
    """Maintains running ``word, n`` counts, splitting each ``line`` on single spaces."""

    TOTALS = IncrementalTable("totals", "word STRING, n BIGINT", add_counts)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        increments_df = words(batch, "space").withColumn("n", lit(1))
        self.store.commit(self.TOTALS.add(self.store, increments_df), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.TOTALS.read(self.snapshot())


class DailyTopWords(IncrementalMergeJob):
    """Counts words by event date (``written_at``) and ranks the most frequent for each day.

    Late rows and rows with a null event time go to a separate table. Lateness is evaluated per row
    rather than with a watermark, which would depend on micro-batch boundaries.
    """

    TOTALS = IncrementalTable(
        "totals",
        "event_day DATE, word STRING, n BIGINT",
        partial(add_counts, by=["event_day"]),
    )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = coalesce(~is_late_arrival("written_at"), lit(False))
        on_time_df = stream.filter(is_on_time).select(
            to_date("written_at").alias("event_day"), "line"
        )
        rejected_writer = self.append_to(stream.filter(~is_on_time), "set_aside")
        return {**super().writers(on_time_df), "set_aside": rejected_writer}

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        increments_df = words(batch, keep=["event_day"]).withColumn("n", lit(1))
        self.store.commit(self.TOTALS.add(self.store, increments_df), batch_id=batch_id)

    def set_aside(self) -> DataFrame:
        """Return rows excluded from the counts for arriving late or having no event time."""
        return self.read_appended("set_aside", SCHEMAS["text_lines"])

    def result(self, limit: int = 10) -> DataFrame:
        return top_words_per_group(
            self.TOTALS.read(self.snapshot()), ["event_day"], limit
        )


def _merge_bitmaps(pages: DataFrame) -> DataFrame:
    return pages.groupBy("file_id", "page").agg(bit_or("bits").alias("bits"))


class LineDeduplicator(IncrementalMergeJob):
    """Appends each line to a table exactly once, no matter how often or late it is redelivered.

    The deduplication key is ``file_id, line_no``. Duplicates can arrive at any time, so state can
    never expire, and Spark's built-in deduplication would keep one state row per line. This job
    instead uses a bitmap index with one bit per line and one row per 64 lines of a file. Each batch
    reads only the index rows in its own ``file_id`` range.
    """

    LINES = IncrementalTable("lines", f"{SCHEMAS['text_lines']}, n_words INT")
    INDEX = IncrementalTable(
        "index", "file_id BIGINT, page BIGINT, bits BIGINT", _merge_bitmaps
    )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        bitmap_cols = {
            "page": shiftright("line_no", 6),
            "bit": expr("shiftleft(1L, int(line_no & 63))"),
        }
        in_file_range = col("file_id").between(
            *batch.agg(F.min("file_id"), F.max("file_id")).first()
        )
        index_df = self.INDEX.read(self.store).filter(in_file_range)
        # Deduplicate the batch to the earliest arrival, pruning in each task before the shuffle.
        deduped_df = top_n_per_group(
            batch, ["file_id", "line_no"], ["received_at"], limit=1
        )
        joined_df = deduped_df.withColumns(bitmap_cols).join(
            index_df, ["file_id", "page"], "left"
        )
        n_words = coalesce(array_size(tokenize("line")), lit(0)).alias("n_words")
        new_df = joined_df.filter("(coalesce(bits, 0) & bit) = 0").select(
            *batch.columns, n_words
        )
        bitmasks_df = batch.withColumns(bitmap_cols).selectExpr(
            "file_id", "page", "bit AS bits"
        )
        updates = self.LINES.add(self.store, new_df) | self.INDEX.add(
            self.store, bitmasks_df
        )
        self.store.commit(updates, batch_id=batch_id)

    def lines(self) -> DataFrame:
        """Return the deduplicated lines with their word counts in ``n_words``."""
        return self.LINES.read(self.snapshot())

    def result(self) -> DataFrame:
        """Return ``n_lines`` and ``n_words`` per ``folder``, grouping null folders under ``''``."""
        by_folder = self.lines().fillna({"folder": ""}).groupBy("folder")
        return by_folder.agg(
            count("*").alias("n_lines"), F.sum("n_words").alias("n_words")
        )
