"""Quality rules: two fixed count thresholds and a calibrated n-gram logistic regression."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.ngrams import NgramHasher
from orderlake.llm.probabilities import fit_platt, sigmoid
from orderlake.llm.rows import expand_struct
from orderlake.llm.samples import collect_texts, sample_labelled
from orderlake.llm.signals import base_counts
from orderlake.llm.texts import map_texts, iter_text_batches

_HASHER = NgramHasher(char_lengths=(2, 4), word_lengths=(1, 2))
_NUM_FOLDS = 3

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, probability double, tier string, kept boolean"
)


@dataclass(frozen=True)
class Thresholds:
    """Limits for the two base rules, and minimum probabilities for the medium and high tiers."""

    min_words: int = 10
    max_repeat_percent: int = 20
    medium: float = 0.5
    high: float = 0.9


@dataclass(frozen=True)
class NgramClassifier:
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = _HASHER.counts(texts).normalised()
        return sigmoid(features.dot(self.weights[:, None])[:, 0] + self.bias)


def fit_ngram_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 5000,
    max_bytes: int = 24 * 1024**2,
) -> NgramClassifier:
    """Fit a classifier for `label_col` on hashed word and character n-grams of labelled documents.

    Training uses a sample of full texts, capped at `max_rows` and `max_bytes`. The models from
    three-fold cross-validation are averaged, then calibrated on the out-of-fold scores.
    Labels other than 0 and 1 are ignored. If either class is missing, the classifier predicts the
    positive rate with add-one smoothing for every text.
    """
    sampled_docs = sample_labelled(docs, labels, label_col, max_rows, F.col("text"))
    sample = collect_texts(sampled_docs.withColumnRenamed("content", "text"), max_bytes)
    targets = sample["label"].to_numpy().astype(np.float64)
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    if not n_positive or not n_negative:
        prior_log_odds = np.log((n_positive + 1) / (n_negative + 1))
        return NgramClassifier(
            np.zeros(_HASHER.width, np.float32), float(prior_log_odds)
        )

    text_batches = iter_text_batches(sample["text"].combine_chunks())
    feature_rows = [
        row for texts in text_batches for row in _HASHER.counts(texts).normalised()
    ]
    fold_ids = np.argsort(np.argsort(targets, kind="stable")) % _NUM_FOLDS
    scores = np.zeros(len(feature_rows))
    mean_weights = np.zeros(_HASHER.width)
    mean_bias = 0.0
    for fold in range(_NUM_FOLDS):
        weights, bias = _fit_logistic_regression(
            feature_rows, targets, np.flatnonzero(fold_ids != fold)
        )
        for row_index in np.flatnonzero(fold_ids == fold):
            columns, values = feature_rows[row_index]
            scores[row_index] = values @ weights[columns] + bias
        mean_weights += weights / _NUM_FOLDS
        mean_bias += bias / _NUM_FOLDS
    slope, intercept = fit_platt(scores, targets)
    return NgramClassifier(
        (slope * mean_weights).astype(np.float32), slope * mean_bias + intercept
    )


def apply_quality_rules(
    docs: DataFrame, classifier: NgramClassifier, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the `signals.base_counts` and quality verdict columns for each full `text`.

    `base_failed` flags texts with too few words or too many repeated words. `probability` is the
    probability of label 1, and `tier` bins it into low, medium or high with inclusive lower bounds.
    `kept` is true unless a base rule failed or the tier is low.

    A null text is treated as empty, so it has too few words. Rows are evaluated independently
    without a shuffle, so duplicates get the same result and empty input produces empty output.
    """

    def evaluate_batch(texts: pa.Array) -> dict:
        counts = base_counts(texts)
        probabilities = classifier.probabilities(texts)
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        base_failed = (n_words < thresholds.min_words) | (
            100 * n_repeated > thresholds.max_repeat_percent * n_words
        )
        tier_indices = np.digitize(probabilities, (thresholds.medium, thresholds.high))
        return counts | {
            "base_failed": base_failed,
            "probability": probabilities,
            "tier": pa.array(["low", "medium", "high"]).take(tier_indices),
            "kept": ~base_failed & (tier_indices > 0),
        }

    return expand_struct(docs, map_texts(evaluate_batch, _VERDICT_SCHEMA))


def _fit_logistic_regression(
    feature_rows: list[tuple],
    targets: np.ndarray,
    train_indices: np.ndarray,
    epochs: int = 3,
    learning_rate: float = 0.3,
    l2: float = 1e-6,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with AdaGrad on the rows at `train_indices`."""
    weights = np.zeros(_HASHER.width, np.float32)
    grad_sq_sums = np.full(_HASHER.width, 1e-2, np.float32)
    bias = 0.0
    bias_grad_sq_sum = 1.0
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row_index in rng.permutation(train_indices):
            columns, values = feature_rows[row_index]
            active_weights = weights.take(columns)
            error = float(sigmoid(values @ active_weights + bias) - targets[row_index])
            gradient = error * values + l2 * active_weights
            grad_sq_sums[columns] = updated_sums = (
                grad_sq_sums.take(columns) + gradient * gradient
            )
            weights[columns] = active_weights - learning_rate * gradient / np.sqrt(
                updated_sums
            )
            bias_grad_sq_sum += error * error
            bias -= learning_rate * error / bias_grad_sq_sum**0.5
    return weights, bias
