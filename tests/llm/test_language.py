"""Tests for language identification, evaluated on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.language import (
    FtrlTrainer,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from orderlake.llm.ngrams import NgramHasher
from orderlake.llm.probabilities import fit_platt, fit_temperature, sigmoid, softmax
from orderlake.llm.samples import collect_texts, sample_per_class
from tests.build import make_df
from tests.helpers import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_clashing_columns_preserved,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def training(spark):
    """Provide an imbalanced training set in which one language has nearly all the rows."""
    langs = ["aa"] * 900 + ["bb"] * 40 + ["cc"] * 20
    records = [(n, prose(n, 2 + n % 30, lang), lang) for n, lang in enumerate(langs)]
    return make_df(
        spark,
        [*records, (-1, None, "aa"), (-2, "12", "dd"), (-3, "x", None)],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training.coalesce(2), max_rows=150)


def test_hashed_counts_match_exact_ngram_counts():
    texts = ["", "a", "Abab abab\nAbab abab", "é\U0001f30d é\U0001f30d"]
    counts = NgramHasher((1, 3), word_lengths=(1, 2), bits=30).counts(pa.array(texts))
    for text, (_, values) in zip(texts, counts, strict=True):
        chars = f" {text} ".replace("\n", " ")
        words = tuple(text.split())
        ngram_specs = [(chars, 1), (chars, 3), (words, 1), (words, 2)]
        ngrams = Counter(
            tokens[n : n + k]
            for tokens, k in ngram_specs
            for n in range(len(tokens) - k + 1)
        )
        assert sorted(values) == sorted(ngrams.values())


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(8000, 3))
    classes = (rng.random((8000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(4 * logits, classes) == pytest.approx(4, rel=0.1)
    labels = rng.random(8000) < sigmoid(3 * logits[:, 0] - 1)
    assert fit_platt(logits[:, 0], labels) == pytest.approx((3, -1), rel=0.1)


def test_l1_penalty_keeps_uninformative_weight_at_zero():
    values = np.array([1, 0.1], np.float32)
    examples = [(np.array([n % 2, 2]), values, n % 2) for n in range(100)]
    weights = FtrlTrainer(l1=0.5).fit(examples, width=3, classes=2)
    assert np.sign(weights).tolist() == [[1, -1], [-1, 1], [0, 0]]


def test_sample_covers_all_languages_and_respects_limits_regardless_of_partitioning(
    training,
):
    labelled_df = training.where("doc_id >= 0").select("doc_id", "lang", "text")
    sample = rows(sample_per_class(labelled_df, "doc_id", "lang", 45))
    assert len(sample) == 45 and min(Counter(row[1] for row in sample).values()) > 7

    repartitioned_sample_df = sample_per_class(
        labelled_df.repartition(3), "doc_id", "lang", 45
    )
    within_budget = rows(collect_texts(repartitioned_sample_df, max_bytes=1000))
    assert set(within_budget) < set(sample)
    assert 900 < sum(len(row[2].encode()) for row in within_budget) <= 1000


def test_classifies_held_out_texts_and_scores_mixed_text_lower(spark, model):
    langs = list(SYLLABLES) * 60
    texts = [prose(-n, 4 + n % 20, lang) for n, lang in enumerate(langs, 1)]
    mixed_text = " ".join(prose(0, 30, lang) for lang in SYLLABLES)
    *predictions, mixed_prediction = collect_sorted_by_id(
        identify_language(documents(spark, [*texts, mixed_text], None), model)
    )

    assert model.languages == tuple(SYLLABLES)
    assert (
        np.mean([row["lang_pred"] == lang for row, lang in zip(predictions, langs)])
        >= 0.99
    )
    assert (
        mixed_prediction["score"]
        < 0.95
        < np.median([row["score"] for row in predictions])
    )


def test_many_languages_are_all_learned_and_pass_filter(spark):
    def make_text(language_index, seed):
        """Generate text in a synthetic language with a unique three-letter alphabet."""
        letters = [chr(0x4E00 + 3 * language_index + offset) for offset in range(3)]
        return "".join(np.random.default_rng(seed).choice([*letters, " "], 60))

    records = [(n, make_text(n % 230, n), f"l{n % 230}") for n in range(230 * 6)]
    docs_df = make_df(spark, records, DOCUMENT_SCHEMA).coalesce(2)
    model = fit_language_model(docs_df.where("doc_id >= 230"))
    assert len(model.languages) == 230
    assert all(
        row["lang_pred"] == row["lang"]
        for row in collect_sorted_by_id(identify_language(docs_df, model))
    )
    assert filter_by_language_score(docs_df, model).count() == len(records)


def test_retains_all_languages_despite_low_limits_non_alphabetic_texts_and_null_ids(
    spark,
):
    records = [(n, prose(n, 9), "aa") for n in range(100)]
    records += [
        (n, "12" if n > 100 else prose(n, 9, "bb"), "bb") for n in range(100, 900)
    ]
    records += [(None, prose(n, 9, "cc"), "cc") for n in range(800)]
    docs_df = make_df(spark, records, DOCUMENT_SCHEMA).coalesce(2)
    assert fit_language_model(docs_df, max_rows=2, max_bytes=10).languages == tuple(
        SYLLABLES
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS))
    result = collect_sorted_by_id(identify_language(docs_df.union(docs_df), model))
    undetermined = [
        (row["doc_id"], row["score"]) for row in result if row["lang_pred"] == "und"
    ]

    assert result[::2] == result[1::2] and all(0 <= row["score"] <= 1 for row in result)
    assert undetermined[::2] == [(0, 0), (1, 0), (2, 0), (5, 0), (7, 0)]
    assert_clashing_columns_preserved(result)
    assert (
        filter_by_language_score(docs_df, model, min_score=0).count()
        == len(EDGE_CASE_TEXTS) - 5
    )
    assert filter_by_language_score(docs_df, model, min_score=0.999999).isEmpty()


def test_empty_training_set_yields_undetermined_predictions(spark):
    model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, ["word", "12"])
    assert (
        rows(identify_language(docs_df, model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert rows(filter_by_language_score(docs_df, model), "text") == [("word",)]
    assert identify_language(documents(spark, []), model).isEmpty()
