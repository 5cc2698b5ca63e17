"""Test that chunked processing of long texts matches whole-text results and uses bounded memory."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.ngrams import NgramHasher
from orderlake.llm.simhash import compute_fingerprints
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

HASHERS = [
    NgramHasher((1, 2, 3, 4), lower=True, bits=12),
    NgramHasher((2,), (1, 3), bits=12),
]


@pytest.fixture
def long_texts(monkeypatch):
    """Return synthetic texts and shrink the chunk size to exercise every kind of chunk boundary."""
    monkeypatch.setattr("orderlake.llm.texts.SLICE_BYTES", 7)
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices("aBÉ日\U0001f30d  \n\x01", k=size))
        for size in range(1, 120)
    ]
    return [
        *random_texts,
        *EDGE_CASE_TEXTS[1:-1],
        prose(1),
        "x" * 99,
        " " * 99,
        f"a b {'c' * 99} d e f g h",
    ]


@pytest.mark.parametrize("hasher", HASHERS, ids=["characters", "words"])
def test_chunked_ngram_counts_match_whole_text(long_texts, hasher):
    for text, expected in zip(
        long_texts, hasher.counts(pa.array(long_texts)), strict=True
    ):
        [chunked_counts] = hasher.counts(pa.array([text]))
        assert np.array_equal(chunked_counts, expected)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_chunked_fingerprint_matches_whole_text(long_texts, width):
    for text in long_texts:
        [actual] = (
            compute_fingerprints(pa.array([text]), width).view(np.uint64).tolist()
        )
        assert actual == brute_force.fingerprint(text, width)


@pytest.mark.parametrize(
    "count",
    [
        *(hasher.counts for hasher in HASHERS),
        lambda texts: compute_fingerprints(texts, 3),
    ],
    ids=["characters", "words", "fingerprint"],
)
def test_peak_memory_does_not_grow_with_text_length(count):
    def measure_peak_memory(repeats: int) -> int:
        text = pa.array([prose(0, words=1000) * repeats])
        tracemalloc.start()
        try:
            count(text)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(400) < 1.2 * measure_peak_memory(100)
