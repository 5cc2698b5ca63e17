"""Encode texts with a `tokenizers` definition, caching ids per word when that is lossless."""

import array
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlake.llm.texts import Parts, byte_sizes, flat_bytes

ID_BYTES = 4

_MAX_CACHED_WORDS = 1_000_000

# A plain word consists of Latin-1 letters, optionally followed by one of these punctuation marks.
_LETTERS = "".join(
    c for c in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]) if c.isalpha()
)
_PUNCTUATION = ".,"

# Covers each letter and punctuation mark above at a word boundary, and all ASCII whitespace.
_PROBE_TEXT = " ".join(
    [
        *(
            f"{letter}a{letter}{suffix}"
            for letter in _LETTERS
            for suffix in ("", *_PUNCTUATION)
        ),
        "It's  2024!\n\nCafé\t(ΟΔΟΣ)\r\n日本語\x0b3.14\x0cend ́x ",
    ]
)


class TokenEncoder:
    """Batch encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A tokenizer that lowercases and drops whitespace encodes words independently of their context,
    so ids can be cached per word. If word-level encoding gives different ids on a probe text, the
    encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        # A Spark task gets one core, but by default the library starts a thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[str, bytes] = {}
        self._spelling = {
            ord(letter): self._as_model_reads(letter) for letter in _LETTERS
        }
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [_PROBE_TEXT, *(f"a{token}b {token}" for token in added_tokens)]
        )
        self.caches_words = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return self._by_word(texts) if self.caches_words else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(
            self._through_tokenizer(texts.to_pylist()), pa.large_binary()
        )
        return flat_bytes(encoded).view(np.uint32), byte_sizes(encoded) // ID_BYTES

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Parts.words(texts)
        distinct_words = words.distinct
        is_plain = pc.match_substring_regex(
            distinct_words, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
        )
        stripped = pc.ascii_rtrim(distinct_words, _PUNCTUATION)
        has_suffix = pc.and_(is_plain, pc.not_equal(stripped, distinct_words))
        encoded = pc.binary_join_element_wise(
            self._cached(pc.if_else(is_plain, pc.utf8_lower(stripped), distinct_words)),
            self._cached(
                pc.if_else(has_suffix, pc.utf8_slice_codeunits(distinct_words, -1), "")
            ),
            pa.scalar(b"", pa.large_binary()),
        )
        ids = flat_bytes(encoded.take(words.ids)).view(np.uint32)
        return ids, words.total(byte_sizes(encoded) // ID_BYTES)

    def _cached(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each word piece as bytes, encoding any cache misses."""
        if len(self._cache) > _MAX_CACHED_WORDS:
            self._cache.clear()
        cache = self._cache
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        tokenize = self._tokenizer.model.tokenize
        fallback_pieces = []
        for piece in distinct:
            if piece in cache:
                continue
            if piece.strip(_LETTERS) or not piece:
                fallback_pieces.append(piece)
            else:
                tokens = tokenize(piece.translate(self._spelling))
                cache[piece] = array.array(
                    "I", [token.id for token in tokens]
                ).tobytes()
        cache.update(zip(fallback_pieces, self._through_tokenizer(fallback_pieces)))
        return pa.array([cache[piece] for piece in distinct], pa.large_binary()).take(
            dict_array.indices
        )

    def _through_tokenizer(self, texts: list[str], batch_size: int = 64) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            array.array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), batch_size)
            for encoding in encode(
                texts[start : start + batch_size], add_special_tokens=False
            )
        ]

    def _as_model_reads(self, letter: str) -> str:
        """Map a letter to the vocabulary's alphabet, which may be byte-level."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        pieces = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(piece for piece, _ in pieces)
