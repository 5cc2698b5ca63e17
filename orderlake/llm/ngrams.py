"""Hashed character and word n-gram features for a batch of texts, as a sparse matrix."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.texts import (
    flat_bytes,
    is_single_long_text,
    offsets,
    run_sums,
    split_with_overlap,
)

_FNV_PRIME = np.uint32(0x01000193)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix with one row per text.

    Row i holds the next `sizes[i]` entries of `columns` and `values`.
    """

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        split_points = offsets(self.sizes)[1:-1]
        return zip(
            np.split(self.columns, split_points), np.split(self.values, split_points)
        )

    def normalised(self) -> "SparseRows":
        """Return the rows scaled to unit L2 norm."""
        norms = np.sqrt(run_sums(self.values * self.values, self.sizes))
        return replace(
            self, values=self.values / np.repeat(np.maximum(norms, 1e-12), self.sizes)
        )

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Return L2-normalised TF-IDF rows, using 1 + ln(count) as the term frequency."""
        return replace(
            self, values=(1 + np.log(self.values)) * idf.take(self.columns)
        ).normalised()

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense `weights` matrix with one row per column of this matrix."""
        terms = np.multiply(
            weights.take(self.columns, axis=0).T, self.values, order="C"
        )
        return run_sums(terms, self.sizes).T.astype(np.float64)


@dataclass(frozen=True)
class NgramHasher:
    """Counts n-grams of the given lengths by hashing them into 2 ** `bits` columns.

    Control characters are treated as spaces, and each text is padded with a space at both ends.
    """

    char_lengths: tuple[int, ...]
    word_lengths: tuple[int, ...] = ()
    lower: bool = False
    bits: int = 18

    @property
    def width(self) -> int:
        return 1 << self.bits

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return hashed n-gram counts for each full text. A long text is processed in chunks."""
        if not is_single_long_text(texts):
            return self._count_at_once(texts)
        totals = np.zeros(self.width)
        for sign, chunk in split_with_overlap(texts, self._overlap()):
            chunk_counts = self._count_at_once(chunk)
            totals[chunk_counts.columns] += sign * chunk_counts.values
        columns = np.flatnonzero(totals).astype(np.int32)
        return SparseRows(
            np.array([len(columns)]), columns, totals[columns].astype(np.float32)
        )

    def _overlap(self) -> bytes:
        """Return a regex matching enough whole words, or UTF-8 characters, to cover any n-gram."""
        max_length = max(self.char_lengths + self.word_lengths)
        if self.word_lengths:
            return rb"[\x00-\x20](?:[^\x00-\x20]++[\x00-\x20]++){%d}" % max_length
        return rb"(?:[^\x80-\xBF][\x80-\xBF]*+){%d}" % max_length

    def _count_at_once(self, texts: pa.Array) -> SparseRows:
        space = pa.scalar(" ", texts.type)
        separator = pa.scalar("", texts.type)
        normalised_texts = pc.utf8_lower(texts) if self.lower else texts
        padded = pc.binary_join_element_wise(space, normalised_texts, space, separator)
        utf32 = str(flat_bytes(padded).data, "utf-8").encode("utf-32-le")
        chars = np.maximum(np.frombuffer(utf32, "<u4"), _SPACE)

        # Each key packs a row and a column index. Sorting is the fastest way to count the keys.
        key_type = np.uint32 if len(texts) << self.bits < 1 << 32 else np.uint64
        row_keys = np.arange(len(texts) + 1, dtype=key_type) << key_type(self.bits)
        char_row_keys = np.repeat(row_keys[:-1], pc.utf8_length(padded).to_numpy())
        key_arrays = list(self._keys(chars, char_row_keys, self.char_lengths))
        if self.word_lengths:
            word_starts, word_hashes = _hash_words(chars)
            key_arrays += self._keys(
                word_hashes, char_row_keys[word_starts], self.word_lengths
            )
        keys = np.concatenate(key_arrays)
        keys.sort()

        is_first = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
        first_indices = np.flatnonzero(is_first)
        distinct_keys = keys.take(first_indices)
        return SparseRows(
            np.diff(np.searchsorted(distinct_keys, row_keys)),
            (distinct_keys & key_type(self.width - 1)).astype(np.int32),
            np.diff(first_indices, append=len(keys)).astype(np.float32),
        )

    def _keys(
        self, symbols: np.ndarray, row_keys: np.ndarray, lengths: tuple[int, ...]
    ) -> Iterator[np.ndarray]:
        hashes = np.full(len(symbols) + 1, _HASH_MULTIPLIER)
        for length in range(1, max(lengths, default=0) + 1):
            hashes = (hashes[:-1] ^ symbols[length - 1 :]) * _FNV_PRIME
            if length in lengths:
                start_row_keys = row_keys[: len(hashes)]
                keys = start_row_keys | (hashes * _HASH_MULTIPLIER) >> np.uint32(
                    32 - self.bits
                )
                yield (
                    keys[start_row_keys == row_keys[length - 1 :]]
                    if length > 1
                    else keys
                )


def _hash_words(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and a hash of its characters and their positions."""
    in_word = chars != _SPACE
    starts = np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1
    if not len(starts):
        return starts, np.zeros(0, np.uint32)
    boundaries = np.concatenate(([0], starts))
    word_offsets = np.repeat(
        boundaries.astype(np.uint32), np.diff(boundaries, append=len(chars))
    )
    terms = (
        chars + (np.arange(len(chars), dtype=np.uint32) - word_offsets) * _FNV_PRIME
    ) * _HASH_MULTIPLIER
    terms ^= terms >> np.uint32(15)
    terms *= in_word
    return starts, np.add.reduceat(terms, starts, dtype=np.uint32)
