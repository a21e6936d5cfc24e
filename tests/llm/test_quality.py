"""Test the positive-unlabeled (PU) quality classifier and evaluate it on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tallymeans.llm.quality import fit_quality_model, train_quality_model
from tallymeans.llm.queries import quality_scores
from tallymeans.llm.text_features import FEATURE_NAMES, extract_text_features
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_random_text,
    read_table_rows,
)


def test_text_features_match_hand_computed_values():
    ratios = extract_text_features(pa.array(["", "Go go go 42 | far!"])) ** 2
    assert dict(zip(FEATURE_NAMES, ratios[0])) == dict.fromkeys(FEATURE_NAMES, 0) | {
        "brevity": 1
    }
    byte_counts = {
        "capitals": 1,
        "digits": 2,
        "spaces": 5,
        "exclamations": 1,
        "symbols": 1,
    }
    word_counts = {
        "short_words": 4,
        "words_without_letters": 2,
        "doubled_words": 2,
        "repeated_word_pairs": 1,
        "commonest_word": 2,
        "brevity": 1,
    }
    expected = [
        byte_counts.get(name, 0) / 18 + word_counts.get(name, 0) / 6
        for name in FEATURE_NAMES
    ]
    assert ratios[1] == pytest.approx(expected)


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_learns_class_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    positives, unlabeled = rng.standard_normal((2, 4000, len(FEATURE_NAMES)))
    is_positive = rng.random(4000) < prior
    unlabeled[~is_positive, rng.integers(3, size=(~is_positive).sum())] += 8
    model = fit_quality_model(positives, unlabeled)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert np.mean((model.inputs(unlabeled) @ model.weights >= 0) == is_positive) > 0.97


def test_quality_scores_predicts_held_out_labels(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, medium_tables).collect()
    assert len(rows) == len(read_table_rows(medium_tables, "documents", "doc_id"))
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predicted = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predicted.count(label) / len(predicted) >= min_recall


def test_scores_edge_cases_and_filters_low_quality_documents(spark):
    good_rows = [(i, generate_random_text(100 + i, i)) for i in range(150)]
    spam_rows = [(i, f"BUY{i}!! " * 99) for i in range(200, 250)]
    docs_df = documents(spark, good_rows + spam_rows + make_edge_case_documents())
    trusted_df = documents(
        spark, [*good_rows[::2], good_rows[0], (None, ""), (123_456, "")]
    )
    model = train_quality_model(docs_df, trusted_df, sample_size=120)
    scores = docs_df.select("text", model.score("text")).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    filtered_df = model.keep_good(documents(spark, good_rows + spam_rows))
    assert sort_rows(filtered_df) == sort_rows(documents(spark, good_rows))


def test_model_trained_on_empty_input_keeps_all_documents(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, empty_df)
    assert model.keep_good(empty_df).collect() == []
    assert model.keep_good(documents(spark, [(1, None), (2, "text")])).count() == 2
