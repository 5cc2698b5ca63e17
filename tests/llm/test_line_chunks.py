"""Tests for chunk deduplication against a single-pass, exact-match reference implementation."""

import random

import pytest

from orderlake.llm.line_chunks import Chunker, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)

PASSAGE = [prose(seed, words=8) for seed in range(40)]


def get_chunk_contents(lines, chunker=Chunker()):
    chunks = chunker.chunks("\n".join(lines).encode())
    return [tuple(lines[first : last + 1]) for first, last, _ in chunks]


def remove_duplicate_chunks(texts, chunker):
    seen = set()
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_indices = [n for n, line in enumerate(lines) if line.encode().strip()]
        spans = []
        for first, last in zip(
            non_blank_indices, non_blank_indices[chunker.min_lines - 1 :]
        ):
            if (content := tuple(lines[first : last + 1])) in seen:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= first else first, last)
                )
            seen.add(content)
        for span_start, span_end in spans:
            for first, last, _ in chunker.chunks(
                "\n".join(lines[span_start : span_end + 1]).encode()
            ):
                removed_indices.update(range(span_start + first, span_start + last + 1))
        yield text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        ), len(removed_indices)


def test_chunks_cover_all_lines_and_have_bounded_size():
    lines = [*PASSAGE, *["the same line"] * 50]
    chunks = get_chunk_contents(lines, Chunker(divisor=4, min_lines=3, max_lines=8))
    assert [line for chunk in chunks for line in chunk] == lines
    assert all(3 <= len(chunk) < 8 + 3 for chunk in chunks)


def test_chunk_boundaries_are_stable_when_lines_are_prepended():
    baseline_chunks = set(get_chunk_contents(PASSAGE))
    for shift in range(1, 12):
        prefix_lines = [prose(1000 * shift + i, words=5) for i in range(shift)]
        assert (
            len(baseline_chunks & set(get_chunk_contents(prefix_lines + PASSAGE)))
            >= len(baseline_chunks) - 3
        )


@pytest.mark.parametrize(
    "chunker", [Chunker(), Chunker(hash_bits=2)], ids=["wide", "colliding"]
)
def test_removes_only_exact_duplicates_after_first_occurrence(spark, chunker):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\n".join(["echo"] * 5000)]
    for i in range(60):
        start = rng.randrange(30)
        unique_lines = [
            prose(100 + 10 * i + line, words=6) for line in range(rng.randrange(6))
        ]
        texts.append(
            "\n".join(
                [*unique_lines, *[""] * (i % 2), *PASSAGE[start : start + i % 15]]
            )
        )
    result = collect_sorted_by_id(
        remove_repeated_chunks(with_clashing_columns(documents(spark, texts)), chunker)
    )

    assert [(row["text"], row["removed_lines"]) for row in result] == list(
        remove_duplicate_chunks(texts, chunker)
    )
    assert sum(row["removed_lines"] > 0 for row in result) > 20
    assert_clashing_columns_preserved(result)


def test_fully_removes_short_duplicate_passage_between_unique_lines(spark):
    texts, expected = [], []
    for i in range(200):
        words, size = prose(i, words=51).split(), 2 + i % 5
        passage = [" ".join(words[line::size]) for line in range(size)]
        for copy in range(3):
            unique_lines = [f"line {line} of copy {copy} of {i}" for line in range(8)]
            insert_at = 1 + (i + copy) % 7
            texts.append(
                "\n".join(
                    [*unique_lines[:insert_at], *passage, *unique_lines[insert_at:]]
                )
            )
            expected.append("\n".join(unique_lines) if copy else texts[-1])
    result = collect_sorted_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert [row["text"] for row in result] == expected


def test_fully_removes_overlapping_excerpts_and_preserves_source(spark):
    excerpts = [
        PASSAGE[start : start + size] for start in range(30) for size in range(2, 7)
    ]
    excerpt_texts = [
        "\n".join([f"above {n}", *lines, f"below {n}"])
        for n, lines in enumerate(excerpts)
    ]
    source_row, *excerpt_rows = collect_sorted_by_id(
        remove_repeated_chunks(documents(spark, ["\n".join(PASSAGE), *excerpt_texts]))
    )
    assert source_row["removed_lines"] == 0
    assert [row["text"] for row in excerpt_rows] == [
        f"above {n}\nbelow {n}" for n in range(len(excerpts))
    ]


def test_duplicate_rows_get_same_result_and_null_id_takes_precedence(spark):
    text = "\n".join(PASSAGE[:5])
    other_text = "\n".join(PASSAGE[5:9])
    docs_df = documents(spark, {1: text, 2: text, 3: other_text, None: other_text})
    result = collect_sorted_by_id(
        remove_repeated_chunks(docs_df.union(documents(spark, {1: text})))
    )
    assert [row["text"] for row in result] == [text, text, "", "", other_text]
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()


def test_fully_removes_duplicate_text_with_many_chunks(spark):
    text = "\n".join(f"line {i}" for i in range(300_000))
    result = collect_sorted_by_id(
        remove_repeated_chunks(documents(spark, [text, text]))
    )
    assert [(row["text"], row["removed_lines"]) for row in result] == [
        (text, 0),
        ("", 300_000),
    ]
    spans = [(span["first"], span["last"]) for span in result[1]["removed_chunks"]]
    assert spans == [chunk[:2] for chunk in Chunker().chunks(text.encode())]
