"""Score texts with a class-based bigram language model trained on the corpus itself.

``P(word | previous) = P(class | previous class) * P(word | class)``. Frequent words are clustered
individually and the rest by suffix, so even an out-of-vocabulary (OOV) word has a class. All
training word counts are exact: common words are shipped to the tasks, and rare words are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    sequence,
    sign,
    xxhash64,
    zeroifnull,
)

from tallymeans.errors import require_at_least
from tallymeans.llm.arrays import (
    from_binary,
    list_sums,
    lengths_to_parent_indices,
    splitmix64_mix,
    to_single_chunk,
)
from tallymeans.llm.scratch import store_step
from tallymeans.llm.texts import rebatch_by_text_size, split_words, select_texts
from tallymeans.llm.word_classes import cluster_units, count_bigrams
from tallymeans.sources.workspace import scratch_scope

# The product of these two caps the common words' size in bytes. They affect speed, not scores.
COMMON_WORDS = 1 << 18
LONGEST_COMMON_WORD = 64
ENDING_BYTES = 3
ADDED_COUNT = 0.5


class Lexicon(NamedTuple):
    """Common ``words`` by descending count. The first ``clustered`` each get a clustering unit.

    Unit ids cover the text boundary, those words, then ``endings`` suffix hash buckets for the rest.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int
    endings: int

    @property
    def units(self) -> int:
        """The number of clustering units."""
        return 1 + self.clustered + self.endings

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and count. The count is 0 for words not in the lexicon."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = from_binary(words)
        suffixes = np.zeros(len(words), np.uint64)
        for i in range(1, ENDING_BYTES + 1):
            suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        suffix_buckets = self.clustered + (
            splitmix64_mix(suffixes) % self.endings
        ).astype(np.int64)
        units = 1 + np.where(indices < self.clustered, indices, suffix_buckets)
        return units, np.append(self.counts, 0)[indices]

    def to_units(self, texts: pa.Array) -> np.ndarray:
        """Convert texts to a flat sequence of unit ids, with a boundary after each text."""
        words = split_words(texts)
        return np.insert(
            self.look_up(words.vocabulary)[0][words.numbers], words.offsets[1:], 0
        )

    def clustered_only(self) -> "Lexicon":
        """Return a lexicon of only the individually clustered words, with the same unit ids."""
        indices = np.arange(self.clustered)
        return self._replace(
            words=self.words.take(indices), counts=self.counts[indices]
        )


class ClassTransitionScores(NamedTuple):
    """Each unit's class, and ``log10(P(class | previous class) / smoothed class count)``."""

    classes: np.ndarray
    logs: np.ndarray

    def along(self, units: np.ndarray) -> np.ndarray:
        """Return the transition score of each unit. Every text must end with a boundary."""
        classes = self.classes[units]
        return self.logs[np.roll(classes, 1), classes]


def _compute_partial_scores(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    steps: ClassTransitionScores,
    ends: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a row of map-side partial scores per text, plus a row per rare ``word`` occurrence."""
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        units, counts = lexicon.look_up(words.vocabulary)
        lengths = np.diff(words.offsets)
        num_rows = batch.num_rows
        row_idx = lengths_to_parent_indices(lengths)
        is_rare = (counts == 0)[words.numbers]
        log_counts = (np.log10(counts + ADDED_COUNT) * (counts > 0))[words.numbers]
        transition_scores = steps.along(
            np.insert(units[words.numbers], words.offsets[1:], 0)
        )
        text_columns = {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            # Words never contain spaces, so these dummy join keys match nothing and avoid skew.
            "word": pc.binary_join_element_wise(
                "", batch["text_key"].cast(pa.string()), " "
            ),
            "texts": np.ones(num_rows, np.int64),
            "tokens": lengths + 1,
            "known": lengths - list_sums(is_rare, words.offsets) + (ends > 0),
            "count_logs": np.bincount(row_idx, log_counts, num_rows)
            + math.log10(ends + ADDED_COUNT),
            "step_logs": np.bincount(
                lengths_to_parent_indices(lengths + 1), transition_scores
            ),
        }
        rare_word_columns = {
            "doc_id": batch["doc_id"].take(row_idx[is_rare]),
            "text_key": batch["text_key"].take(row_idx[is_rare]),
            "word": words.vocabulary.take(words.numbers[is_rare]),
        }
        tables = map(pa.table, (text_columns, rare_word_columns))
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


@dataclass(frozen=True)
class ClassLanguageModel:
    """A trained model. ``tokens`` and ``distinct`` include end-of-text tokens (``ends``)."""

    word_counts: DataFrame
    lexicon: Lexicon
    steps: ClassTransitionScores
    ends: int
    tokens: int
    distinct: int

    def word_classes(self) -> DataFrame:
        """Return every training ``word`` with its count ``n`` and its ``word_class``."""
        return _assign_word_classes(
            self.word_counts, self.lexicon.clustered_only(), self.steps.classes
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each row in ``docs``.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (log10 probability under add-half unigrams), ``score`` (log10 probability under this model)
        and ``perplexity``. Null and empty texts have only the end-of-text token. Rows with null or
        duplicate ids are scored normally. Other columns are ignored; empty input returns no rows.
        """
        keyed = select_texts(docs).withColumn("text_key", xxhash64("doc_id", "text"))
        partial_scores = keyed.mapInArrow(
            partial(
                _compute_partial_scores,
                lexicon=self.lexicon,
                steps=self.steps,
                ends=self.ends,
            ),
            "doc_id BIGINT, text_key BIGINT, word STRING, texts BIGINT, tokens BIGINT, "
            "known BIGINT, count_logs DOUBLE, step_logs DOUBLE",
        )

        def sum_per_text(col_name: str, rare_word_value: Column) -> Column:
            return F.sum(coalesce(col_name, rare_word_value)) / F.sum("texts")

        word_count = zeroifnull("n")
        totals = partial_scores.join(self.word_counts, "word", "left").groupBy(
            "doc_id", "text_key"
        )
        totals = totals.agg(
            F.sum("texts").alias("texts"),
            F.max("tokens").alias("n_tokens"),
            sum_per_text("known", sign(word_count)).cast("bigint").alias("n_known"),
            sum_per_text("count_logs", log10(word_count + ADDED_COUNT)).alias(
                "count_logs"
            ),
            F.max("step_logs").alias("step_logs"),
        )
        log_normalizer = math.log10(self.tokens + ADDED_COUNT * (self.distinct + 1))
        score = col("count_logs") + col("step_logs")
        return totals.withColumn("copy", explode(sequence(lit(1), "texts"))).select(
            "doc_id",
            "n_tokens",
            "n_known",
            (col("count_logs") - col("n_tokens") * log_normalizer).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        yield pa.record_batch(
            {"word": words.vocabulary, "n": np.bincount(words.numbers)}
        )


def _assign_word_classes(
    word_counts: DataFrame, lexicon: Lexicon, classes: np.ndarray
) -> DataFrame:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "word_class", classes[lexicon.look_up(batch["word"])[0]]
            )

    return word_counts.mapInArrow(classify, "word STRING, n BIGINT, word_class BIGINT")


def _build_lexicon(
    word_counts: DataFrame, max_clustered: int, min_count: int, endings: int
) -> Lexicon:
    short_words = word_counts.filter(octet_length("word") <= LONGEST_COMMON_WORD)
    top_words = short_words.filter(col("n") >= min_count).orderBy(desc("n"), "word")
    top_words = top_words.limit(max(COMMON_WORDS, max_clustered)).toArrow()
    words = to_single_chunk(top_words["word"])
    counts = top_words["n"].to_numpy()
    return Lexicon(words, counts, min(max_clustered, len(words)), endings)


def train_class_model(
    docs: DataFrame,
    classes: int = 32,
    *,
    clustered_words: int = 8192,
    min_count: int = 10,
    endings: int = 2048,
    rounds: int = 8,
) -> ClassLanguageModel:
    """Train on every full text in ``docs``, treating nulls as empty and keeping duplicate rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The
    top ``clustered_words`` words with at least ``min_count`` occurrences are clustered individually,
    and the rest as ``endings`` suffix buckets. Exchange clustering runs up to ``rounds`` iterations.

    Each class applies add-half smoothing to its words and to one OOV placeholder. Transitions are
    smoothed toward the class priors. With no training text, the classes are indistinguishable.
    """
    require_at_least(2, classes=classes)
    require_at_least(1, min_count=min_count, endings=endings)
    require_at_least(0, clustered_words=clustered_words, rounds=rounds)
    texts = select_texts(docs).select("text")
    word_counts = texts.mapInArrow(_count_words, "word STRING, n BIGINT").groupBy(
        "word"
    )
    word_counts = store_step(word_counts.agg(F.sum("n").alias("n")))
    lexicon = _build_lexicon(word_counts, clustered_words, min_count, endings)
    pruned_lexicon = lexicon.clustered_only()
    with scratch_scope():
        bigram_counts = count_bigrams(texts, lexicon.units, pruned_lexicon.to_units)
        unit_classes, transitions = cluster_units(bigram_counts, classes, rounds)

    token_counts = transitions.sum(axis=0)
    vocab_sizes = np.zeros(classes)
    class_sizes = (
        _assign_word_classes(word_counts, pruned_lexicon, unit_classes)
        .groupBy("word_class")
        .count()
    )
    for word_class, size in class_sizes.collect():
        vocab_sizes[word_class] = size
    # The boundary class has end-of-text instead of an OOV placeholder. An empty class has neither.
    smoothed_counts = token_counts + ADDED_COUNT * (
        vocab_sizes + np.isin(np.arange(classes), unit_classes)
    )
    weights = (
        transitions / np.maximum(smoothed_counts, ADDED_COUNT)
        + classes / smoothed_counts.sum()
    )
    scores = ClassTransitionScores(
        unit_classes, np.log10(weights / (token_counts[:, None] + classes))
    )
    num_texts = int(token_counts[0])
    num_distinct = int(vocab_sizes.sum()) + (num_texts > 0)
    return ClassLanguageModel(
        word_counts, lexicon, scores, num_texts, int(token_counts.sum()), num_distinct
    )
