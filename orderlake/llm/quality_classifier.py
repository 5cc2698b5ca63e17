"""Interpretable quality scoring with an additive model over text quality signals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from orderlake.llm.probabilities import sigmoid
from orderlake.llm.rows import expand_struct
from orderlake.llm.samples import SAMPLE_KEY, sample_labelled
from orderlake.llm.signals import quality_features
from orderlake.llm.texts import map_texts

FEATURES = tuple(quality_features(pa.array([""])))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts `label_col` from `FEATURES` on up to `max_rows` labelled documents.

    Only the sample's features are collected to the driver, not its texts. Labels other than 0 and 1
    are ignored. If either class is missing, the model predicts the positive rate with add-one
    smoothing for every text.
    """
    features = map_texts(
        quality_features, ", ".join(f"{name} double" for name in FEATURES)
    )
    sample = sample_labelled(docs, labels, label_col, max_rows, features)
    table = sample.select(SAMPLE_KEY, "label", "content.*").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    feature_matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_additive_model(
        feature_matrix, table["label"].to_numpy().astype(np.float64), config
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add the `score`, `predicted` and `weakest_term` columns.

    `score` is the probability of label 1 for the full `text`, and `predicted` is 1 when it is at
    least 0.5. `weakest_term` names the feature or feature pair with the most negative contribution,
    and is null if none is negative.

    A null text is treated as empty. Rows are scored independently without a shuffle, so duplicates
    get the same result and empty input produces empty output.
    """
    term_names = [
        None,
        *(" & ".join(FEATURES[f] for f in term.features) for term in model.terms),
    ]

    def score_batch(texts: pa.Array) -> dict:
        contributions = model.contributions(
            np.column_stack(list(quality_features(texts).values()))
        )
        probabilities = sigmoid(model.intercept + contributions.sum(axis=0))
        weakest_indices = np.vstack((np.zeros(len(texts)), contributions)).argmin(
            axis=0
        )
        return {
            "score": probabilities,
            "predicted": (probabilities >= 0.5).astype(np.int32),
            "weakest_term": pa.array(term_names, pa.string()).take(weakest_indices),
        }

    return expand_struct(
        docs, map_texts(score_batch, "score double, predicted int, weakest_term string")
    )
