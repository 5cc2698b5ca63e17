"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document is split by the binary representation of its length: 4,103 tokens become
4096 + 4 + 2 + 1. Each part is a separate training sequence, so no sequence is padded or spans two
documents. Sequences of equal length form a bucket, and each batch comes from a single bucket.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.texts import offsets, valid_utf8_text, iter_text_batches
from orderlake.llm.tokens import ID_BYTES, TokenEncoder
from orderlake.operators.joins import lookup_join
from orderlake.sources.parquet import read_table
from orderlake.sources.scratch import materialize, create_scratch_folder

_SEQUENCE_SCHEMA = "doc_id long, doc_tokens long, start long, length long, ids binary, shard long, in_shard long"

# Use large text batches, because the fraction of distinct words falls as the batch size grows.
_SLICE_BYTES = 6 * 1024**2


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 4096,
    batch_tokens: int = 65536,
    path: str | None = None,
) -> DataFrame:
    """Tokenize and split documents, write them by bucket, and return one row per sequence.

    Buckets are written as `length=N` partitions under the new directory `path`, or in scratch
    space. Token ids are written by the same task that reads their text. Output columns:

    - `doc_id`, `doc_tokens`: the document id and token count, including the trailing `end_id`.
    - `start`, `length`, `ids`: the sequence; `ids` holds little-endian unsigned 32-bit integers.
    - `sequence_id`: a contiguous zero-based index, starting with the longest sequences.
    - `batch_id`: groups sequences of one bucket into batches of `batch_tokens` tokens. Only the
      last batch of a bucket can be smaller.

    A null or empty text produces one sequence containing only `end_id`. Every row is packed:
    duplicates are not removed and a null `doc_id` stays null. Empty input produces empty output.
    Other columns of `docs` are not read.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    if batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError(
            f"batch_tokens must be a multiple of max_length, not {batch_tokens}"
        )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenize_and_split = partial(
        _tokenize_and_split_partition,
        definition=definition,
        end_id=end_id,
        max_length=max_length,
    )
    sequences = docs.select(F.col("doc_id").cast("long"), valid_utf8_text()).mapInArrow(
        tokenize_and_split, _SEQUENCE_SCHEMA
    )
    path = path or f"{create_scratch_folder(docs.sparkSession)}/buckets"
    sequences.write.partitionBy("length").parquet(path)
    return _assign_global_indices(
        read_table(docs.sparkSession, path, sequences.schema), batch_tokens
    )


def decompose_lengths(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and power-of-two length of each sequence, in token order."""
    powers = max_length >> np.arange(max_length.bit_length())
    repeats = (lengths[:, None] & powers > 0).astype(np.int64)
    repeats[:, 0] = lengths // max_length
    doc_indices, power_indices = np.divmod(
        np.repeat(np.arange(repeats.size), repeats.ravel()), len(powers)
    )
    return doc_indices, powers[power_indices]


def _tokenize_and_split_partition(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the token sequences of one partition, indexed within each length bucket."""
    encoder = None
    partition_id = TaskContext.get().partitionId()
    bucket_counts = {}
    for batch in batches:
        encoder = encoder or TokenEncoder(definition)
        row_offset = 0
        for texts in iter_text_batches(batch["text"], _SLICE_BYTES):
            token_ids, token_counts = encoder.encode(texts)
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                "<u4", copy=False
            )
            doc_tokens = token_counts + 1
            doc_indices, lengths = decompose_lengths(doc_tokens, max_length)
            bounds = offsets(lengths)
            local_indices = np.empty_like(lengths)
            for length, count in zip(*np.unique(lengths, return_counts=True)):
                bucket_counts[length] = bucket_counts.get(length, 0) + count
                local_indices[lengths == length] = np.arange(
                    bucket_counts[length] - count, bucket_counts[length]
                )
            buffers = [None, pa.py_buffer(bounds * ID_BYTES), pa.py_buffer(token_ids)]
            sequence_tokens = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                    "doc_tokens": doc_tokens[doc_indices],
                    "start": bounds[:-1] - offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "ids": sequence_tokens.cast(pa.binary()),
                    "shard": np.full_like(lengths, partition_id),
                    "in_shard": local_indices,
                }
            )
            row_offset += len(texts)
    del encoder
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Return unused memory to the OS; Spark reuses workers and allocators retain freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _assign_global_indices(sequences: DataFrame, batch_tokens: int) -> DataFrame:
    """Convert shard-local indices to global ids, using the row count per bucket and shard."""
    counts = sequences.groupBy("length", "shard").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = materialize(counts.withColumn("earlier", preceding_count))
    bucket_counts = sorted(
        shard_offsets.groupBy("length").sum("count").collect(), reverse=True
    )

    first_sequence_id = first_batch_id = F.lit(None).cast("long")
    n_sequences = n_batches = 0
    for length, count in bucket_counts:
        first_sequence_id = F.when(F.col("length") == length, n_sequences).otherwise(
            first_sequence_id
        )
        first_batch_id = F.when(F.col("length") == length, n_batches).otherwise(
            first_batch_id
        )
        n_sequences += count
        n_batches += -(-count * length // batch_tokens)

    index_in_bucket = F.col("earlier") + F.col("in_shard")
    batch_in_bucket = F.call_function(
        "div", index_in_bucket * F.col("length"), F.lit(batch_tokens)
    )
    return lookup_join(sequences, shard_offsets, ["length", "shard"]).select(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
        (first_sequence_id + index_in_bucket).alias("sequence_id"),
        (first_batch_id + batch_in_bucket).alias("batch_id"),
    )
