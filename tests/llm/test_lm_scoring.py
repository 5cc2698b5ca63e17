"""Test the GRU language model against finite differences and a token-by-token reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.gru import EOS_ID, Architecture, Network
from orderlake.llm.lm_scoring import ScoringConfig, score_documents
from orderlake.llm.probabilities import sigmoid, softmax
from tests.helpers import assert_rows_equal, rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_clashing_columns,
)

BASE_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture(scope="module")
def network():
    architecture = Architecture.for_counts(
        np.array([90, 9, 8, 5, 3, 2, 2, 1]), hidden=4, classes=3
    )
    num_params = len(Network(architecture).flat)
    return Network(architecture, np.random.default_rng(1).normal(0, 0.7, num_params))


def compute_log_likelihood(network, ids):
    """Compute the log-likelihood with the standard GRU equations, token by token in float64."""
    starts = network.architecture.class_starts
    state = np.zeros(4)
    total = 0.0
    for previous, token in zip([EOS_ID, *ids], ids):
        state = state * (previous != EOS_ID)
        input_proj = (
            network.from_input @ network.embed[previous].astype(float)
            + network.bias[:, 0]
        )
        hidden_proj = network.from_state @ state
        update, reset = sigmoid(input_proj[:8] + hidden_proj[:8]).reshape(2, 4)
        state = (1 - update) * state + update * np.tanh(
            input_proj[8:] + reset * hidden_proj[8:]
        )
        class_id = np.searchsorted(starts, token, side="right") - 1
        features = np.append(state, 1)
        word_probs = softmax(
            network.to_word[starts[class_id] : starts[class_id + 1]] @ features
        )
        total += np.log(
            softmax(network.to_class @ features)[class_id]
            * word_probs[token - starts[class_id]]
        )
    return total


def test_hidden_state_is_preserved_across_windows_and_parallel_sequences(network):
    random_ids = np.random.default_rng(2).integers
    sequences = [
        [*random_ids(1, 8, size), EOS_ID] for size in (0, 700, 90, *[3, 30] * 300)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array([len(ids) for ids in sequences])
    )
    for i in (0, 1, 2, 3, 4, -2, -1):
        assert actual[i] == pytest.approx(
            compute_log_likelihood(network, sequences[i]), rel=1e-4
        )


def test_gradients_match_finite_differences(network):
    targets = np.array([[3, 7, EOS_ID, 2, 5, 5], [1, 1, 6, 4, 2, EOS_ID]])
    inputs = np.insert(targets[:, :-1], 0, EOS_ID, axis=1)
    gradient = Network(network.architecture)
    network.backpropagate(
        inputs.T.copy(), targets.T.copy(), np.zeros((4, 2), np.float32), gradient
    )

    def loss(delta):
        perturbed = Network(network.architecture, network.flat + delta)
        return -sum(compute_log_likelihood(perturbed, ids) for ids in targets)

    expected = [
        (loss(step) - loss(-step)) / 2e-3 for step in 1e-3 * np.eye(len(network.flat))
    ]
    assert gradient.flat == pytest.approx(expected, abs=2e-3)


def test_counts_are_exact_and_word_order_is_learned_across_shards(spark):
    def make_sequence(start, step=1):
        return " ".join(f"W{(start + step * i) % 20}" for i in range(25))

    rare_texts = [
        f"rare{n % 70} rare{random.Random(n).randrange(300)}" for n in range(200)
    ]
    texts = [
        make_sequence(3),
        make_sequence(3, -1),
        "rare1 never",
        *EDGE_CASE_TEXTS[:-1],
        "long " * 3000,
        *rare_texts,
    ]
    texts += map(make_sequence, range(600))
    docs = with_clashing_columns(documents(spark, texts))
    config = ScoringConfig(vocabulary=24, classes=4, head_words=60, shard_tokens=8000)
    result = collect_sorted_by_id(score_documents(docs, F.col("doc_id") > 2, config))

    expected = brute_force.compute_unigram_scores(
        texts, [doc_id > 2 for doc_id in range(len(texts))]
    )
    assert np.allclose(
        [[row[name] for name in BASE_COLUMNS] for row in result], expected, rtol=1e-12
    )
    forward_row, reversed_row = result[:2]
    assert reversed_row["score"] < forward_row["base_score"] < 3 * forward_row["score"]
    assert all(-np.inf < row["score"] < 0 for row in result)


def test_held_out_texts_and_partitioning_do_not_change_the_model(spark):
    def compute_scores(held_out_text, num_partitions):
        docs = documents(spark, {1: "a b a c", 2: "b b", None: held_out_text})
        scored_df = score_documents(
            docs.union(docs).repartition(num_partitions), F.col("doc_id") > 0
        )
        return rows(scored_df.where("trains"), "doc_id", "train_tokens", "score")

    baseline = compute_scores("a a a", 1)
    assert [row[:2] for row in baseline] == [(1, 16), (1, 16), (2, 16), (2, 16)]
    assert_rows_equal(compute_scores("z", 3), baseline)


def test_epoch_count_depends_on_config_not_shard_size(spark):
    def compute_scores(**overrides):
        docs = documents(spark, ["a b c d " * 20] * 10)
        return [
            row["score"]
            for row in collect_sorted_by_id(
                score_documents(docs, settings=ScoringConfig(**overrides))
            )
        ]

    single_epoch_scores = compute_scores()
    assert compute_scores(shard_tokens=1000) == pytest.approx(
        single_epoch_scores, rel=1e-3
    )
    assert min(compute_scores(epochs=2)) > max(single_epoch_scores)
    with pytest.raises(ValueError, match="epoch"):
        ScoringConfig(epochs=0)


def test_all_tokens_are_unknown_without_training_rows(spark):
    scored_df = score_documents(documents(spark, ["a b", None]), F.lit(False))
    assert rows(scored_df, *BASE_COLUMNS) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert score_documents(documents(spark, [])).isEmpty()
