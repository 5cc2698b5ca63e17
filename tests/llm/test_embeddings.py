"""Tests for learned binary codes and near-duplicate search against an all-pairs reference."""

import numpy as np
import pytest

from orderlake.llm.binary_codes import fit_index, fit_itq_rotation, l2_normalise_rows
from orderlake.llm.embeddings import find_near_duplicate_vectors
from tests.build import make_df
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def test_itq_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(1)
    points = (
        rng.choice([-1.0, 1.0], (500, 4)) @ np.linalg.qr(rng.normal(size=(4, 4)))[0]
    )

    def compute_quantisation_error(steps):
        rotation = fit_itq_rotation(points, np.random.default_rng(2), steps)
        assert rotation @ rotation.T == pytest.approx(np.eye(4))
        return np.mean((np.abs(points @ rotation) - 1) ** 2)

    assert compute_quantisation_error(steps=20) < 0.75 * compute_quantisation_error(
        steps=0
    )


@pytest.mark.parametrize("offset", [0.0, 1.5])
def test_codes_are_balanced_and_recall_held_out_pairs_just_above_threshold(offset):
    rng = np.random.default_rng(3)
    unit_vectors = l2_normalise_rows(
        rng.normal(size=(4000, 48)) * np.linspace(0.3, 2, 48) + offset
    )
    index = fit_index(unit_vectors[:2000], rows=100_000, threshold=0.98, recall=0.99)
    neighbours = l2_normalise_rows(
        unit_vectors[2000:] + 0.195 * l2_normalise_rows(rng.normal(size=(2000, 48)))
    )
    keys = index.keys(unit_vectors[2000:])

    assert np.mean((keys == index.keys(neighbours)).any(axis=1)) > 0.95
    assert np.mean((keys[1:] == keys[:-1]).any(axis=1)) < 0.01
    assert np.abs((keys & 1).mean(axis=0) - 0.5).max() < 0.06


def test_neighbour_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(120, 32))
    near_duplicates = centres[rng.integers(0, 40, 80)] + 0.06 * rng.normal(
        size=(80, 32)
    )
    dense_cluster = centres[0] + 0.06 * rng.normal(size=(90, 32))
    vectors = np.vstack(
        (centres, near_duplicates, dense_cluster, [centres[1]] * 30)
    ).astype(np.float32)
    labels = rng.integers(0, 2, len(vectors))
    records = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))

    adjacency = brute_force.compute_cosine_adjacency(vectors, labels, 0.98)
    roots = brute_force.find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        make_df(spark, records, EMBEDDING_SCHEMA).coalesce(2), block_rows=8
    )
    assert rows(result_df) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_invalid_rows_stay_isolated_and_chain_forms_one_component(spark):
    def make_unit_vector(angle):
        return [np.cos(angle), np.sin(angle), 0.0]

    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [np.nan, 0, 0],
        [np.inf, 0, 0],
    ] * 2
    isolated = [
        *((vector, 1) for vector in invalid_vectors),
        (make_unit_vector(0), None),
        (make_unit_vector(0), None),
        (make_unit_vector(0), 2),
    ]
    isolated += [([1.0, 0.0], 1), ([1.0, 0, 0, 0], 1), (make_unit_vector(-0.2005), 1)]
    chain = [
        (50, make_unit_vector(0), 1),
        (51, make_unit_vector(0.15), 1),
        (52, make_unit_vector(0.3), 1),
        (52, make_unit_vector(0.3), 1),
    ]
    records = [
        *((n, *row) for n, row in enumerate(isolated)),
        *chain,
        (None, make_unit_vector(0), 1),
    ]

    result_df = find_near_duplicate_vectors(
        with_clashing_columns(make_df(spark, records, EMBEDDING_SCHEMA)), recall=1
    )
    assert rows(result_df) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(isolated))),
        (50, 1, 50, True),
        (51, 3, 50, False),
        *[(52, 2, 50, False)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], EMBEDDING_SCHEMA)).isEmpty()
