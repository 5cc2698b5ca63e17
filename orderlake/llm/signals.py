"""Text quality signals: exact counts and ratios computed for a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.texts import (
    Parts,
    byte_sizes,
    flat_bytes,
    offsets,
    run_indices,
    run_sums,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Each group defines one feature: the fraction of a text's bytes that belong to it.
_BYTE_GROUPS = {
    "upper": string.ascii_uppercase.encode(),
    "lower": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "symbol": SYMBOLS.encode(),
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "punctuation": string.punctuation.encode(),
    "non_ascii": bytes(range(128, 256)),
}


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return word, symbol and repetition counts per text, splitting words on ASCII whitespace.

    `word_chars` counts code points in words, and `n_symbols` counts characters in `SYMBOLS`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words in any five-word window that occurs more than once in the text, first occurrence included.
    """
    return _base_counts(
        Parts.words(texts), Parts.lines(texts), _compute_byte_histograms(texts)
    )


def quality_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return size and ratio features per text. Values are finite, and 0 for an empty text."""
    words = Parts.words(texts)
    lines = Parts.lines(texts)
    histograms = _compute_byte_histograms(texts)
    counts = _base_counts(words, lines, histograms)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    n_bytes = np.maximum(byte_sizes(texts), 1)
    lengths = pc.utf8_length(words.distinct).to_numpy().astype(np.float64)
    mean_length = counts["word_chars"] / n_words
    std_length = np.sqrt(
        np.maximum(words.total(lengths**2) / n_words - mean_length**2, 0)
    )
    n_distinct, frequencies = _distinct_per_text(words)
    max_frequency = np.zeros(len(texts), np.int64)
    max_frequency[n_distinct > 0] = np.maximum.reduceat(
        frequencies, offsets(n_distinct)[:-1][n_distinct > 0]
    )
    return {
        "log_words": np.log1p(words.counts),
        "words_per_line": words.counts / n_lines,
        "mean_word_length": mean_length,
        "word_length_spread": std_length,
        "short_word_share": words.total(1.0 * (lengths <= 3)) / n_words,
        "distinct_word_share": n_distinct / n_words,
        "top_word_share": max_frequency / n_words,
        "word_entropy": np.log(n_words)
        - run_sums(frequencies * np.log(frequencies), n_distinct) / n_words,
        "repeated_word_share": counts["n_repeat_words"] / n_words,
        "repeated_line_share": counts["n_dup_lines"] / n_lines,
        **{
            f"{name}_share": _count_bytes_in_group(histograms, name) / n_bytes
            for name in _BYTE_GROUPS
        },
    }


def _base_counts(
    words: Parts, lines: Parts, histograms: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.distinct).to_numpy().astype(np.int64)
        ),
        "n_symbols": _count_bytes_in_group(histograms, "symbol"),
        "n_dup_lines": lines.counts - _distinct_per_text(lines)[0],
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _compute_byte_histograms(texts: pa.Array) -> np.ndarray:
    bin_indices = run_indices(byte_sizes(texts))
    bin_indices <<= 8
    bin_indices |= flat_bytes(texts)
    return np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)


def _count_bytes_in_group(histograms: np.ndarray, group_name: str) -> np.ndarray:
    return histograms[:, list(_BYTE_GROUPS[group_name])].sum(axis=1)


def _distinct_per_text(parts: Parts) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct values per text, and each value's frequency in that text."""
    vocab_size = max(len(parts.distinct), 1)
    pair_keys, frequencies = np.unique(
        parts.owner * vocab_size + parts.ids, return_counts=True
    )
    return (
        np.diff(
            np.searchsorted(pair_keys, np.arange(len(parts.counts) + 1) * vocab_size)
        ),
        frequencies,
    )


def _count_words_in_repeated_windows(words: Parts) -> np.ndarray:
    """Count the words in each text that are covered by a repeated window.

    Windows are grouped by prefix, one word at a time, and singleton groups are pruned at each step.
    """
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owner[:-last_offset] == words.owner[last_offset:])
    group_ids = words.owner[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_keys = (
            group_ids.astype(np.int64) * len(words.distinct)
            + words.ids[starts + offset]
        )
        group_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
        duplicate_indices = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        starts = starts[duplicate_indices]
        group_ids = group_ids[duplicate_indices]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return np.bincount(words.owner[is_covered], minlength=len(words.counts))
