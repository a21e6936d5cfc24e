"""Tests for the class-based bigram model: exact counts and likelihood gain on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymeans.llm import class_model, word_classes
from tallymeans.llm.class_model import train_class_model
from tallymeans.llm.queries import language_model_scores
from tallymeans.llm.word_classes import insertion_gains, log_likelihood
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_random_text,
    read_table_rows,
    tokenize,
)

END = b" "


def test_insertion_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(1)
    transitions = rng.integers(30, size=(6, 6)).astype(float)
    outgoing, incoming = rng.integers(3, size=(2, 6)) * 7.0

    def score_insertion(target_class: int) -> float:
        counts = transitions.copy()
        counts[target_class] += outgoing
        counts[:, target_class] += incoming
        counts[target_class, target_class] += 5
        marginals = np.concatenate((counts.sum(axis=0), counts.sum(axis=1)))
        return (counts * np.log(np.maximum(counts, 1))).sum() - marginals @ np.log(
            marginals
        )

    gains = insertion_gains(transitions, outgoing, incoming, repeats=5)
    assert np.diff(gains) == pytest.approx(
        np.diff([score_insertion(i) for i in range(6)])
    )
    assert log_likelihood(np.eye(2) * 8) > log_likelihood(np.full((2, 2), 4))


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, small_tables
):
    rows = sorted(read_table_rows(small_tables, "documents", "doc_id", "text"))
    docs = [
        (i, zlib.crc32(b"%d" % i) % 5 == 1, [*tokenize(text), END]) for i, text in rows
    ]
    counts = Counter(
        word for _, held_out, tokens in docs if not held_out for word in tokens
    )
    total = counts.total()
    scores = language_model_scores(spark, small_tables).orderBy("doc_id").collect()
    for row, (doc_id, held_out, tokens) in zip(scores, docs, strict=True):
        train_counts = np.array([counts[word] for word in tokens])
        assert row[:5] == (
            doc_id,
            held_out,
            len(tokens),
            np.count_nonzero(train_counts),
            total,
        )
        base_score = np.log10(
            (train_counts + 0.5) / (total + 0.5 * (len(counts) + 1))
        ).sum()
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in scores if row.held_out
    ]
    assert np.median(gains) > 0.1


def test_exchange_clustering_recovers_grammar_word_classes(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "SHARD_COUNTS", 400)
    rng = random.Random(1)
    pos_tags = ("article", "noun", "verb")
    texts = [
        " ".join(f"{tag}{rng.randrange(8)}" for tag in pos_tags * 9) for _ in range(200)
    ]
    model = train_class_model(
        documents(spark, list(enumerate(texts))), classes=4, endings=1
    )
    tag_class_pairs = {
        (row.word[:-1], row.word_class) for row in model.word_classes().collect()
    }
    assert (
        len(tag_class_pairs)
        == len({word_class for _, word_class in tag_class_pairs})
        == 3
    )


def test_edge_case_scores_match_reference_and_probabilities_sum_to_one(
    spark, monkeypatch
):
    monkeypatch.setattr(class_model, "COMMON_WORDS", 30)
    train_rows = [
        *make_edge_case_documents(),
        *((i, generate_random_text(80, i, vocabulary=60)) for i in range(30)),
    ]
    train_df = documents(spark, train_rows)
    model = train_class_model(
        train_df, classes=5, clustered_words=20, endings=8, rounds=2
    )

    counts = Counter(word for _, text in train_rows for word in [*tokenize(text), END])
    words = [*counts.keys() - {END}, b"unseen", b"words"]
    unit_ids, _ = model.lexicon.look_up(pa.array(words).cast(pa.string()))
    word_to_class = {END: 0, **dict(zip(words, model.steps.classes[unit_ids].tolist()))}
    smoothed_totals = Counter(
        {word_class: 0.5 for word_class in model.steps.classes[1:].tolist()}
    )
    class_totals, transitions = Counter(), Counter()
    for word, count in counts.items():
        smoothed_totals[word_to_class[word]] += count + 0.5
        class_totals[word_to_class[word]] += count
    for _, text in train_rows:
        class_sequence = [0, *map(word_to_class.get, tokenize(text)), 0]
        transitions.update(zip(class_sequence, class_sequence[1:]))

    def transition_prob(previous: int, current: int) -> float:
        prior = smoothed_totals[current] / smoothed_totals.total()
        return (transitions[previous, current] + 5 * prior) / (
            class_totals[previous] + 5
        )

    def score_document(doc_id: int | None, text: str | None) -> tuple:
        tokens, score = [*tokenize(text), END], 0
        for previous, word in zip([END, *tokens], tokens):
            emission = (counts[word] + 0.5) / smoothed_totals[word_to_class[word]]
            score += math.log10(
                transition_prob(word_to_class[previous], word_to_class[word]) * emission
            )
        return doc_id, len(tokens), sum(word in counts for word in tokens), score

    assert sum(
        transition_prob(1, current) for current in smoothed_totals
    ) == pytest.approx(1)
    rows = [*train_rows, (77, "unseen words one"), (77, "unseen words one")]
    actual = model.score(documents(spark, rows)).select(
        "doc_id", "n_tokens", "n_known", "score"
    )
    actual, expected = sort_rows(actual), sort_rows(
        score_document(*row) for row in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_class_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (model.tokens, row.n_tokens, row.n_known) == (0, 3, 0)
    assert row.base_score == pytest.approx(0) and row.perplexity == pytest.approx(32)
