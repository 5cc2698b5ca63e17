"""Test that packed sequences reproduce the tokenizer's token IDs exactly."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm.packing import decompose_lengths, pack_documents
from orderlake.llm.tokens import TokenEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "caches_words"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_tokenizer_on_arbitrary_text(name, caches_words):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.caches_words == caches_words

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.text() | st.text("aBéÉß.,' \ń s1"), min_size=1, max_size=4))
    def assert_encodings_match(texts):
        ids, counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_encodings_match()


def test_lengths_are_decomposed_into_powers_of_two():
    doc_indices, lengths = decompose_lengths(np.array([1, 8, 21, 7]), max_length=8)
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 2, 3, 3, 3]
    assert lengths.tolist() == [1, 8, 8, 8, 4, 1, 4, 2, 1]


def test_packed_sequences_reconstruct_token_ids_and_fill_batches(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, words=3 * n) for n in range(40))]
    docs = documents(spark, texts).union(
        documents(spark, {12: texts[12], None: texts[13]})
    )
    path = tmp_path / "buckets"
    packed_df = pack_documents(
        with_clashing_columns(docs), get_tokenizer_path(), 2, 64, 128, str(path)
    )
    sequences = packed_df.toPandas().fillna({"doc_id": -1}).sort_values("sequence_id")

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in [*enumerate(texts), (-1, texts[13])]:
        doc_sequences = sequences[sequences.doc_id == doc_id].sort_values("start")
        assert set(Counter(doc_sequences.start).values()) == {2 if doc_id == 12 else 1}
        doc_sequences = doc_sequences.drop_duplicates("start")
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(doc_sequences.ids), "<u4").tolist() == ids
        assert (
            doc_sequences.start == doc_sequences.length.cumsum() - doc_sequences.length
        ).all()
        assert set(doc_sequences.doc_tokens) == {len(ids)}

    assert sequences.sequence_id.tolist() == list(range(len(sequences)))
    assert (
        sequences.length.is_monotonic_decreasing
        and sequences.batch_id.is_monotonic_increasing
    )
    assert {folder.name for folder in path.glob("length=*")} == {
        f"length={2**k}" for k in range(7)
    }
    batches = sequences.groupby("batch_id").length.agg(["min", "max", "sum"])
    assert (batches["min"] == batches["max"]).all()
    assert (batches["sum"][batches.duplicated("min", keep="last")] == 128).all()


def test_empty_input_returns_no_sequences_and_invalid_max_length_raises(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 2).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), get_tokenizer_path(), 2, max_length=1000)
