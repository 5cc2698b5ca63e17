"""Test the additive and n-gram quality models on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.llm.additive_model import BoostingConfig, fit_additive_model
from orderlake.llm.quality_classifier import fit_quality_model, score_quality
from orderlake.llm.quality_rules import apply_quality_rules, fit_ngram_classifier
from orderlake.llm.signals import base_counts, quality_features
from tests.build import make_df
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_sorted_by_id,
    documents,
    junk,
    prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
QUALITY_LABELS = [int(doc_id % 4 > 0) for doc_id in range(400)]
TEXTS = [
    (prose if label else junk)(n, 20 + n % 50) for n, label in enumerate(QUALITY_LABELS)
]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.fixture(scope="module")
def training(spark):
    """Return all documents with labels for the first half, plus some unusable labels."""
    labels = [
        *enumerate(QUALITY_LABELS[:200]),
        (0, 0),
        (200, None),
        (201, 7),
        (None, 1),
        (999, 1),
    ]
    return documents(spark, TEXTS), make_df(spark, labels, LABEL_SCHEMA).coalesce(1)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab \n") | st.text("a #\r\né") | st.text(), min_size=1, max_size=5)
)
def test_counts_are_exact_and_features_are_finite_for_arbitrary_text(texts):
    texts = [text * 3 for text in texts]
    actual = zip(*base_counts(pa.array(texts)).values())
    assert list(actual) == [brute_force.compute_base_counts(text) for text in texts]
    assert np.isfinite(list(quality_features(pa.array(texts)).values())).all()


def test_pure_interaction_is_learned_only_with_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = 1.0 * (features[:, 1] * features[:, 3] > 0)

    def fit_and_evaluate(num_pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(pairs=num_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert baseline_accuracy < 0.6 and pairwise_accuracy > 0.95
    assert model.terms[-1].features == (1, 3)


def test_additive_model_classifies_held_out_documents(spark, training):
    docs = with_clashing_columns(documents(spark, [*TEXTS[200:], *EDGE_CASE_TEXTS]))
    model = fit_quality_model(*training, max_rows=150)
    result = collect_sorted_by_id(
        score_quality(docs.withColumn("score", F.lit("replaced")), model)
    )

    assert (
        np.mean(
            [
                row["predicted"] == label
                for row, label in zip(result, QUALITY_LABELS[200:])
            ]
        )
        > 0.97
    )
    assert all(row["predicted"] == (0.5 <= row["score"] <= 1) for row in result)
    assert all(row["weakest_term"] for row in result if not row["predicted"])
    assert result[200]["score"] == result[201]["score"]
    assert_clashing_columns_preserved(result)


def test_quality_rules_reject_held_out_junk_and_base_rule_failures(spark, training):
    boundary_text = " ".join(["a b c d e"] * 2 + [f"w{i}" for i in range(40)])
    texts = [
        *TEXTS[200:],
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text.removesuffix(" w39"),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    result = collect_sorted_by_id(
        apply_quality_rules(docs, fit_ngram_classifier(*training))
    )

    assert (
        np.mean(
            [row["kept"] == label for row, label in zip(result, QUALITY_LABELS[200:])]
        )
        > 0.97
    )
    for row, text in zip(result, texts, strict=True):
        assert tuple(
            row[name] for name in COUNT_COLUMNS
        ) == brute_force.compute_base_counts(text)
        assert row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)
    assert [row["base_failed"] for row in result[200:]] == [True] * len(
        EDGE_CASE_TEXTS
    ) + [False, True]
    assert_clashing_columns_preserved(result)


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_models_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs = documents(spark, TEXTS[:3])
    labels_df = make_df(spark, labels, LABEL_SCHEMA)
    additive_model = fit_quality_model(docs, labels_df)
    ngram_model = fit_ngram_classifier(docs, labels_df)
    expected = [(pytest.approx(share),)] * 3
    assert rows(score_quality(docs, additive_model), "score") == expected
    assert rows(apply_quality_rules(docs, ngram_model), "probability") == expected
    empty_df = documents(spark, [])
    assert apply_quality_rules(
        score_quality(empty_df, additive_model), ngram_model
    ).isEmpty()
