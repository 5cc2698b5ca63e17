"""Logistic regression on named feature columns, with ROC AUC evaluation."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.numbers import round_score
from orderlake.schemas import DOUBLE, make_fields
from orderlake.sources.literals import create_literal_df
from orderlake.sources.parquet import create_table

log = logging.getLogger(__name__)

_METRICS_SCHEMA = StructType(make_fields(held_out_auc=DOUBLE))

_REGULARISATION = 0.001

# Label smoothing keeps the weights finite even if the classes are perfectly separable.
_DOUBT = 0.005


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression. Pass feature columns in the same order on every call."""

    model: GeneralizedLinearRegressionModel

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[Column], label_col: str
    ) -> "Classifier":
        """Fit to the boolean `label_col`. Every score will be 0.5 unless both classes are present.

        With few features, reweighted least squares needs far fewer passes than a gradient method.
        """
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_REGULARISATION, tol=0.01
        )
        smoothed_label = F.when(F.col(label_col), 1 - _DOUBT).otherwise(_DOUBT)
        training = df.select(
            _assemble_features(features), smoothed_label.alias("label")
        ).persist()
        try:
            has_both_classes = training.agg(F.min("label") < F.max("label")).first()[0]
            return cls(
                estimator.fit(
                    training if has_both_classes else _prior_examples(df, len(features))
                )
            )
        finally:
            training.unpersist()

    @classmethod
    def load(cls, path: str) -> "Classifier":
        return cls(GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.model.save(path)

    def score(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability as a native expression, so scoring stays in codegen.

        The result is rounded because the last digits of the fit depend on task completion order.
        """
        terms = (
            feature * float(w) for feature, w in zip(features, self.model.coefficients)
        )
        return round_score(1 / (1 + F.exp(-sum(terms, F.lit(self.model.intercept)))), 8)


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and the ROC AUC on the held-out set."""

    rows: DataFrame
    held_out_auc: float | None


def evaluate_and_save_metrics(
    held_out: DataFrame, label_col: str, model_path: str
) -> float | None:
    """Compute the ROC AUC of `score` on the held-out set and save it alongside the model."""
    auc = compute_roc_auc(held_out, "score", label_col)
    log.info("Area under the ROC curve of %s on held-out rows: %s", model_path, auc)
    create_table(
        create_literal_df(held_out.sparkSession, [(auc,)], _METRICS_SCHEMA),
        f"{model_path}/quality",
    )
    return auc


def compute_roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve, or None if either class is missing.

    Uses a log-odds histogram with a bin width of 0.001, which has fewer than 50,000 bins.
    """
    log_odds = F.ln((F.col(score_col) + 1e-9) / (1 - F.col(score_col) + 1e-9))
    bins = df.groupBy(F.floor(log_odds * 1000)).agg(
        F.count_if(F.col(label_col)), F.count_if(~F.col(label_col))
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def _prior_examples(df: DataFrame, num_features: int) -> DataFrame:
    """Return one example per class with an all-zero feature vector."""
    labels = df.sparkSession.range(2, numPartitions=1)
    return labels.select(
        _assemble_features([F.lit(0)] * num_features),
        F.col("id").cast("double").alias("label"),
    )
