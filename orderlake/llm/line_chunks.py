"""Corpus-wide passage deduplication using content-defined chunking of lines.

A rolling hash over the last few line hashes determines chunk boundaries. These may not align with
the edges of a duplicate passage, so all shingles (overlapping line pairs by default) are counted
across the corpus, and a text is also split where each run of duplicate shingles starts and ends.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import record
from orderlake.llm.rows import ROW, wrap_rows, unwrap_rows
from orderlake.operators.joins import salted_join
from orderlake.sources.scratch import materialize

_HASH_MODULUS = 1 << 64
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Chunker:
    """A content-defined line chunker.

    The rolling hash covers `window` lines and allows a boundary every `divisor` lines on average.
    A chunk has at least `min_lines` lines, and a boundary is forced at `max_lines` unless too few
    lines would remain. Blank lines are not counted and may fall inside or between chunks.

    A shingle is any `min_lines` consecutive lines, making it the shortest removable passage.
    Shingles are first compared by a hash of `hash_bits` bits; fewer bits only increase the number
    of byte comparisons.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2
    max_lines: int = 16
    hash_bits: int = 63

    def __post_init__(self):
        if (
            min(self.window, self.divisor) < 1
            or not 1 <= self.min_lines <= self.max_lines
        ):
            raise ValueError(f"{self} cannot cut a text")

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return the first line, last line and hash of each chunk."""
        lines, indices = _split_lines(text)
        hashes = [xxhash.xxh3_64_intdigest(lines[i]) for i in indices]
        bounds = pairwise([0, *self._cuts(hashes)])
        return [
            self._hashed(lines, indices[first], indices[stop - 1])
            for first, stop in bounds
        ]

    def shingles(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return the first line, last line and hash of each shingle."""
        lines, indices = _split_lines(text)
        return [
            self._hashed(lines, *span)
            for span in zip(indices, indices[self.min_lines - 1 :])
        ]

    def chunks_within(
        self, text: bytes, shingles: Iterable[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Merge sorted, overlapping `shingles` into runs and return their chunks' line spans."""
        lines, runs = text.split(b"\n"), []
        for first, last in shingles:
            if runs and first <= runs[-1][1]:
                runs[-1][1] = last
            else:
                runs.append([first, last])
        return [
            (run_start + first, run_start + last)
            for run_start, run_end in runs
            for first, last, _ in self.chunks(
                b"\n".join(lines[run_start : run_end + 1])
            )
        ]

    def _hashed(
        self, lines: list[bytes], first: int, last: int
    ) -> tuple[int, int, int]:
        digest = xxhash.xxh3_64_intdigest(b"\n".join(lines[first : last + 1]))
        return first, last, digest >> (64 - self.hash_bits)

    def _cuts(self, hashes: list[int]) -> Iterator[int]:
        """Yield the exclusive end offset of each chunk, counted in non-blank lines."""
        outgoing_factor = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        rolling_hash = first = 0
        for stop in range(1, len(hashes) - self.min_lines + 1):
            outgoing = hashes[stop - 1 - self.window] if stop > self.window else 0
            rolling_hash = (
                rolling_hash * _HASH_BASE
                + hashes[stop - 1]
                - outgoing * outgoing_factor
            ) % _HASH_MODULUS
            size = stop - first
            is_boundary = (rolling_hash >> 32) % self.divisor == 0
            if size >= self.max_lines or (is_boundary and size >= self.min_lines):
                yield (first := stop)
        if len(hashes) >= self.min_lines:
            yield len(hashes)


def remove_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Remove duplicate passages of at least `min_lines` lines from `text`, keeping all rows.

    A line is removed if it belongs to a shingle that occurred earlier, regardless of context. The
    first occurrence, which is kept, is the earliest one in the lowest `doc_id`, nulls first. Hash
    matches only identify candidates; duplicates are confirmed by comparing bytes. Adds the columns
    `removed_lines` (a line count) and `removed_chunks` (zero-based `first` and `last` lines).

    Null text stays null, text with fewer than `min_lines` lines is unchanged, and text with all of
    its chunks removed keeps only the blank lines between them. Rows with the same `doc_id` and
    `text` count as one document and get the same result. Empty input produces empty output.

    Texts are shuffled once. Shingles are shuffled as hashes unless the hash repeats, and duplicates
    of a shingle are aggregated map-side.
    """
    doc_key = record(doc_id=F.col("doc_id").cast("long"), text_hash=F.xxhash64("text"))
    candidates = _find_candidate_shingles(
        docs.select(doc_key.alias("document"), "text"), chunker
    )
    with_candidates = wrap_rows(docs, document=doc_key).join(
        candidates, "document", "left"
    )

    # Pass whole rows so that this branch and the result reuse the same shuffle of the texts.
    contents = with_candidates.where(F.col("suspects").isNotNull()).mapInArrow(
        _extract_shingle_contents,
        "document struct<doc_id long, text_hash long>, first int, last int, content binary",
    )
    first_occurrence = F.min(F.struct("document", "first", "last")).alias("place")
    originals = _collect_spans(
        contents.groupBy("content").agg(first_occurrence).select("place.*"), "originals"
    )

    duplicates = _spans_except("suspects", "originals")
    with_duplicates = with_candidates.join(originals, "document", "left").select(
        ROW, duplicates.alias("copies")
    )
    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF twice.
    chunk_udf = F.arrow_udf(
        _make_chunk_udf(chunker), "array<struct<first int, last int>>"
    ).asNondeterministic()
    removed = chunk_udf(F.when(F.size("copies") > 0, F.col(ROW)["text"]), "copies")
    return _remove_duplicate_lines(
        with_duplicates.select(ROW, removed.alias("removed_chunks"))
    )


def _split_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """Return all lines and the indices of the non-blank ones."""
    lines = text.split(b"\n")
    return lines, [i for i, line in enumerate(lines) if line and not line.isspace()]


def _find_candidate_shingles(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Collect shingles with a repeated hash into `suspects`, for each document that has any."""
    shingle_udf = F.arrow_udf(
        _make_shingle_udf(chunker), "array<struct<first int, last int, hash long>>"
    )
    shingles = materialize(texts.select("document", F.inline(shingle_udf("text"))))
    counts = shingles.groupBy("hash").count()
    duplicate_hashes = counts.where(F.col("count") > 1).select("hash")
    return _collect_spans(salted_join(shingles, duplicate_hashes, "hash"), "suspects")


def _make_shingle_udf(chunker: Chunker):
    return_type = pa.list_(
        pa.struct([("first", pa.int32()), ("last", pa.int32()), ("hash", pa.int64())])
    )

    def extract_shingles(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary())
        return pa.array(
            [chunker.shingles(text.as_py() or b"") for text in contents], return_type
        )

    return extract_shingles


def _make_chunk_udf(chunker: Chunker):
    return_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def find_duplicate_chunks(texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        chunk_spans = []
        for text, shingles in zip(texts.cast(pa.large_binary()), duplicates):
            bounds = [
                (shingle["first"], shingle["last"]) for shingle in shingles.as_py()
            ]
            chunk_spans.append(chunker.chunks_within(text.as_py() or b"", bounds))
        return pa.array(chunk_spans, return_type)

    return find_duplicate_chunks


def _collect_spans(shingles: DataFrame, output_col: str) -> DataFrame:
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    return shingles.groupBy("document").agg(spans.alias(output_col))


def _spans_except(spans_col: str, exclude_col: str) -> Column:
    """Return the set difference of two span arrays, treating null as an empty array.

    Each span is packed into a long because Spark hashes numbers but compares structs pairwise. The
    low 32 bits hold `last - first`, since `last` would nearly cancel out `first` in that hash.
    """

    def pack(span: Column) -> Column:
        return span["first"].cast("long") * 2**32 + (span["last"] - span["first"])

    def unpack(packed: Column) -> Column:
        first = F.shiftright(packed, 32)
        return record(
            first=first.cast("int"), last=(first + packed % 2**32).cast("int")
        )

    packed_spans = (
        F.coalesce(F.transform(name, pack), F.array())
        for name in (spans_col, exclude_col)
    )
    return F.transform(F.array_except(*packed_spans), unpack)


def _extract_shingle_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates, contents = batch["suspects"], []
        texts = batch[ROW].field("text").cast(pa.large_binary())
        for text, spans in zip(texts, candidates.to_pylist()):
            lines = text.as_py().split(b"\n")
            contents += (
                b"\n".join(lines[span["first"] : span["last"] + 1]) for span in spans
            )
        first, last = candidates.flatten().flatten()
        yield pa.record_batch(
            {
                "document": batch["document"].take(candidates.value_parent_indices()),
                "first": first,
                "last": last,
                "content": pa.array(contents, pa.binary()),
            }
        )


def _remove_duplicate_lines(df: DataFrame) -> DataFrame:
    text = F.col(ROW)["text"]
    has_duplicates = F.size("removed_chunks") > 0
    removed_indices = F.transform(
        "removed_chunks", lambda span: F.sequence(span["first"], span["last"])
    )
    with_lines = df.withColumns(
        {
            "gone": F.flatten(removed_indices),
            "lines": F.when(has_duplicates, F.split(text, "\n")),
        }
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    return unwrap_rows(
        with_lines,
        "removed_chunks",
        removed_lines=F.size("gone").cast("long"),
        text=F.when(has_duplicates, deduped_text).otherwise(text),
    )
