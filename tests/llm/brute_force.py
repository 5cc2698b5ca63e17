"""Brute-force reference implementations of the operators."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable

import numpy as np
import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fingerprint(text: str | None, width: int = 3) -> int:
    tokens = split_lowercase_words(text)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[n : n + width]).encode(), 42)
        for n in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def compute_unigram_scores(
    texts: list, train_mask: list[bool]
) -> list[tuple[int, int, int, float]]:
    """Return (tokens, known tokens, training tokens, add-one log10 probability) for each text."""
    tokenised_texts = [[*split_lowercase_words(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenised_texts, train_mask)
        if is_train
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    train_token_count = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            train_token_count,
            math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        )
        for tokens in tokenised_texts
    ]


def compute_cosine_adjacency(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the adjacency matrix of same-label pairs with cosine >= `threshold`, without loops."""
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency
