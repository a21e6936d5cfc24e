"""A positive-unlabeled (PU) quality classifier, trained on trusted documents and unlabeled text.

Training minimizes the non-negative risk of Kiryo et al. (2017). This requires the class prior (the
fraction of good documents in the unlabeled text), which is estimated following Garg et al. (2021).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit

from tallymeans.errors import require_at_least
from tallymeans.functions.randomness import DEFAULT_SEED
from tallymeans.llm.arrays import to_lists
from tallymeans.llm.sampling import bounded_sample
from tallymeans.llm.text_features import FEATURE_NAMES, extract_text_features
from tallymeans.llm.texts import rebatch_by_text_size, select_texts
from tallymeans.llm.vectors import to_matrix

TRAINING_STEPS = 400
LEARNING_RATE = 0.05
WEIGHT_DECAY = 0.03
TYPICAL_DEVIATION = 1
MAX_DEVIATION = 4


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_feature_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    for batch in rebatch_by_text_size(
        [pa.record_batch({"text": pc.fill_null(texts, "")})]
    ):
        yield extract_text_features(batch["text"])


class QualityModel(NamedTuple):
    """A linear model on each feature's deviation above and below its median in good documents.

    ``typical`` holds those medians, and ``prior`` is the estimated fraction of good documents in
    the unlabeled text.
    """

    typical: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: clipped excess deviations in each direction and an intercept."""
        deviations = (features - self.typical) / self.spread
        excess = (np.hstack((deviations, -deviations)) - TYPICAL_DEVIATION).clip(
            0, MAX_DEVIATION
        )
        return np.column_stack((excess, np.ones(len(features))))

    def score(self, text: Column | str) -> Column:
        """Score the quality of the full text from 0 to 1. Null text is scored as empty text."""

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for features in _extract_feature_batches(texts):
                    yield pa.array(
                        _sigmoid((self.inputs(features) * self.weights).sum(axis=1))
                    )

        return quality(text)

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows whose ``text`` scores at least ``min_score``, with all columns."""
        return docs.filter(self.score("text") >= min_score)


def minimize_pu_risk(
    positives: np.ndarray, unlabeled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights with Adam to minimize the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the risk on all unlabeled rows minus the positives' contribution. An
    estimate below zero indicates overfitting, so a gradient ascent step is taken to raise it.
    """
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]))
    decay = np.append(
        np.full(len(weights) - 1, WEIGHT_DECAY / np.sqrt(len(positives))), 0
    )

    def compute_score_and_grad(inputs: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(inputs @ weights)
        return scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs)

    for step in range(1, TRAINING_STEPS + 1):
        (positive_score, positive_grad), (unlabeled_score, unlabeled_grad) = (
            compute_score_and_grad(positives),
            compute_score_and_grad(unlabeled),
        )
        negative_grad = unlabeled_grad - prior * positive_grad
        if unlabeled_score - prior * positive_score >= 0:
            grad = negative_grad - prior * positive_grad + decay * weights
        else:
            grad = -negative_grad
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights -= LEARNING_RATE * first_moment / (1 - 0.9**step) / grad_rms
    return weights


def estimate_class_prior(positives: np.ndarray, unlabeled: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabeled rows from the scores of both groups.

    Scores must be higher for positives. Above a threshold that no negative reaches, the prior is
    the ratio of the groups' tail fractions. The threshold is chosen to minimize an upper confidence
    bound on that ratio.
    """
    thresholds = np.sort(positives)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(positives)
    unlabeled_tail = 1 - np.searchsorted(np.sort(unlabeled), thresholds) / len(
        unlabeled
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * len(scores))) for scores in (positives, unlabeled)
    )
    best_idx = np.argmin((unlabeled_tail + error_bound) / positive_tail)
    return float(min(1, unlabeled_tail[best_idx] / positive_tail[best_idx]))


def _cross_validate_scores(*groups: np.ndarray) -> list[np.ndarray]:
    """Compute rough out-of-fold scores for the positive and unlabeled rows, using two folds."""
    scores = [np.zeros(len(inputs)) for inputs in groups]
    for fold in range(2 if min(map(len, groups)) > 1 else 0):
        # The group means differ only because of the negatives, so this points away from them.
        mean_diff = np.subtract(
            *(inputs[1 - fold :: 2].mean(axis=0) for inputs in groups)
        )
        for inputs, group_scores in zip(groups, scores):
            group_scores[fold::2] = inputs[fold::2] @ np.minimum(mean_diff, 0)
    return scores


def fit_quality_model(positives: np.ndarray, unlabeled: np.ndarray) -> QualityModel:
    """Fit a model to two feature matrices. If either is empty, the model scores every text 0.5."""
    if not len(positives) or not len(unlabeled):
        num_features = len(FEATURE_NAMES)
        return QualityModel(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros(2 * num_features + 1),
            1.0,
        )
    model = QualityModel(
        np.median(positives, axis=0), unlabeled.std(axis=0) + 0.01, None, None
    )
    positives = model.inputs(positives)
    unlabeled = model.inputs(unlabeled)
    prior = estimate_class_prior(*_cross_validate_scores(positives, unlabeled))
    return model._replace(
        weights=minimize_pu_risk(positives, unlabeled, prior), prior=prior
    )


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    sample_size: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train on ``docs`` as unlabeled data, using those with a ``trusted`` ``doc_id`` as positives.

    At most ``sample_size`` documents are sampled from each group. Documents are deduplicated by id;
    null ids, trusted ids without a matching document and other columns are ignored. With no trusted
    documents, the model scores every text 0.5, which passes the default threshold.
    """
    require_at_least(1, sample_size=sample_size)
    texts = select_texts(docs)
    all_ids = texts.select("doc_id").dropna().distinct()
    positive_ids = all_ids.join(trusted.select("doc_id"), "doc_id", "semi")
    sampled_ids = [
        bounded_sample(ids, "doc_id", sample_size, seed).withColumn(
            "is_good", lit(is_positive)
        )
        for ids, is_positive in ((positive_ids, True), (all_ids, False))
    ]

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for matrix in _extract_feature_batches(batch):
                yield to_lists(
                    matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURE_NAMES)
                )

    sample = texts.join(broadcast(sampled_ids[0].union(sampled_ids[1])), "doc_id")
    sample = sample.select(
        "doc_id", "is_good", extract_features("text").alias("features")
    )
    sample = sample.groupBy("doc_id", "is_good").agg(
        F.min("features").alias("features")
    )
    sample = sample.toArrow().sort_by("doc_id")
    features = to_matrix(sample["features"], len(FEATURE_NAMES))
    is_positive = sample["is_good"].to_numpy()
    return fit_quality_model(features[is_positive], features[~is_positive])
