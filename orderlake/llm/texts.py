"""Process texts within a task in size-bounded batches, using flat arrays of bytes and words.

Batches contain whole texts. Additive counts for a very long text are computed in overlapping chunks.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a batch's working arrays to fit in the CPU cache.
SLICE_BYTES = 256 * 1024


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, side="right"
        )
        yield slice(start, start := max(int(stop), start + 1))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_run(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the sizes of consecutive runs."""
    starts = offsets(sizes)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each consecutive run along the last axis. Empty runs sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(sizes)), values.dtype)
    non_empty = sizes > 0
    sums[..., non_empty] = np.add.reduceat(
        values, offsets(sizes)[:-1][non_empty], axis=-1
    )
    return sums


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flat_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    start, end = np.frombuffer(offset_buffer, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def iter_text_batches(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, in batches of about `max_bytes`. Nulls become empty strings."""
    texts = texts.fill_null("")
    return (texts[span] for span in batch_by_size(byte_sizes(texts) + 64, max_bytes))


def is_single_long_text(texts: pa.Array) -> bool:
    return len(texts) == 1 and len(flat_bytes(texts)) > SLICE_BYTES


def split_with_overlap(
    texts: pa.Array, overlap: bytes
) -> Iterator[tuple[int, pa.Array]]:
    """Yield `(sign, chunk)` pairs whose signed counts sum to the counts of the whole batch.

    Only a batch with a single long text is split. Adjacent chunks share a match of the `overlap`
    regex, also yielded with sign -1, so n-grams no longer than the overlap are counted exactly once.
    """
    if not is_single_long_text(texts):
        yield 1, texts
        return
    content = flat_bytes(texts).data
    pattern = re.compile(overlap)
    start = 0

    def get_chunk(begin: int, end: int) -> pa.Array:
        return pa.array([bytes(content[begin:end])], texts.type)

    while overlap_match := pattern.search(content, start + SLICE_BYTES):
        yield 1, get_chunk(start, overlap_match.end())
        yield -1, get_chunk(*overlap_match.span())
        start = overlap_match.start()
    yield 1, get_chunk(start, len(content))


@dataclass(frozen=True)
class Parts:
    """The words or lines of a batch of texts, in order, dictionary-encoded against `distinct`."""

    ids: np.ndarray
    distinct: pa.Array
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Parts":
        """Split texts into words on ASCII whitespace."""
        lists = pc.ascii_split_whitespace(texts)
        return cls._of(lists, pc.greater(pc.binary_length(lists.flatten()), 0))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Parts":
        """Split texts into non-blank lines."""
        lists = pc.split_pattern(texts, "\n")
        return cls._of(
            lists, pc.match_substring_regex(lists.flatten(), r"[^\x20\x09-\x0D]")
        )

    @classmethod
    def _of(cls, lists: pa.Array, mask: pa.Array) -> "Parts":
        values = lists.flatten()
        text_indices = pc.list_parent_indices(lists)
        if mask.false_count:
            values = values.filter(mask)
            text_indices = text_indices.filter(mask)
        encoded = values.dictionary_encode()
        text_indices = text_indices.to_numpy()
        counts = np.bincount(text_indices, minlength=len(lists))
        return cls(
            encoded.indices.to_numpy().astype(np.int64),
            encoded.dictionary,
            text_indices,
            counts,
        )

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, one per distinct value, over the words or lines of each text."""
        return run_sums(weights[self.ids], self.counts)


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8("text").alias("text")


def map_texts(batch_fn: Callable[[pa.Array], dict], fields: str) -> Column:
    """Apply `batch_fn` to batches of `text`, returning its named arrays as a struct of `fields`."""

    def process_batches(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(batch_fn(batch)) for batch in iter_text_batches(texts)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return F.arrow_udf(process_batches, f"struct<{fields}>")(valid_utf8_text())
