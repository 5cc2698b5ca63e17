"""Near-duplicate detection using SimHash fingerprints indexed by deletion variants.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs by at most one bit. Those segments are either equal, or become equal when that bit
is replaced by a wildcard. An equi-join on the wildcard variants therefore finds every match.

Tables with a row per document, fingerprint or variant use sort-merge joins. Spark would otherwise
estimate their size from the compressed files and broadcast some that are far larger in memory.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import record
from orderlake.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from orderlake.llm.rows import ROW, wrap_rows, unwrap_rows
from orderlake.llm.texts import (
    byte_sizes,
    flat_bytes,
    offsets,
    run_indices,
    map_texts,
    positions_in_run,
    batch_by_size,
    split_with_overlap,
)
from orderlake.llm.tiles import collect_tiles, assign_tiles, self_pairs
from orderlake.operators.joins import salted_join
from orderlake.sources.scratch import materialize

_SEED = 42
_PAIRS_PER_BATCH = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest `doc_id` in the connected component. A null or blank text has
    fingerprint 0 and is matched like any other. Duplicate rows are preserved. Null ids are ignored
    when choosing `component_id`, so it is null only if every `doc_id` in the component is null.
    Empty input produces empty output, and other columns are not read.

    Fingerprints are deduplicated before the search. A segment shared by more than `block_rows`
    fingerprints is verified across multiple tasks.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance, block_rows)
    )
    representatives = _select_representatives(clusters).hint("merge")
    component_lookup = salted_join(
        clusters.drop("document"), representatives, "parent"
    ).drop("parent")
    return salted_join(
        fingerprints, component_lookup.hint("merge"), "fingerprint"
    ).select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` in each `find_near_duplicate_groups` group.

    Ties, including groups whose ids are all null, are broken by a content hash. Texts are shuffled
    once, after each task has dropped its duplicate rows locally.
    """
    representatives = _select_representatives(
        _cluster_fingerprints(
            _fingerprint_documents(docs, shingle_words), max_distance, block_rows
        )
    )
    keys_to_keep = representatives.select(F.col("first").alias("document"))
    tiebreaker = F.xxhash64(F.col(ROW).dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    deduplicated = (
        wrap_rows(docs, document=_document_key())
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return unwrap_rows(
        deduplicated.join(keys_to_keep.hint("merge"), "document", "semi")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in the XXH64 of more than half of its shingles.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A shorter
    text forms a single shingle.
    """
    chunks = split_with_overlap(texts, overlap=rb"\s(?:\S++\s++){%d}" % shingle_words)
    net_votes = sum(
        sign * _count_bit_votes(chunk, shingle_words) for sign, chunk in chunks
    )
    return np.packbits(net_votes > 0, axis=1, bitorder="little").view("<i8").ravel()


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return spanning edges that connect all distinct fingerprints within `max_distance` bits."""
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must lie between 0 and 63, not {max_distance}")
    n_segments = max_distance // 2 + 1
    boundaries = [64 * i // n_segments for i in range(n_segments + 1)]
    segments = [
        record(
            low=F.lit(low),
            width=F.lit(high - low),
            value=F.shiftrightunsigned(
                F.shiftleft("fingerprint", 64 - high), 64 - high + low
            ),
        )
        for low, high in zip(boundaries, boundaries[1:])
    ]
    members = distinct_fingerprints.select(
        F.explode(F.array(*segments)).alias("bucket"), F.col("fingerprint").alias("id")
    )
    bucket_sizes = materialize(
        members.groupBy("bucket").agg(F.count("*").alias("size"))
    )
    bucket_pairs = self_pairs(bucket_sizes).unionByName(
        _find_one_bit_neighbours(bucket_sizes)
    )
    tiles = collect_tiles(
        assign_tiles(members, bucket_sizes, bucket_pairs, block_rows), F.col("id")
    )
    return tiles.mapInArrow(
        partial(_verify_tiles, max_distance=max_distance), EDGE_SCHEMA
    )


def _count_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the net vote per text and bit: shingle hashes with the bit set minus those without."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    normalised_texts = pc.binary_join(word_lists, pa.scalar(" ", texts.type))
    word_counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    word_sizes = byte_sizes(word_lists.flatten())
    word_ends = np.cumsum(word_sizes + 1) - run_indices(word_counts) - 1

    shingle_counts = np.where(
        byte_sizes(normalised_texts) > 0,
        np.maximum(word_counts - shingle_words + 1, 1),
        0,
    )
    text_indices = run_indices(shingle_counts)
    first_word = offsets(word_counts)[text_indices] + positions_in_run(shingle_counts)
    last_word = first_word + np.minimum(word_counts, shingle_words)[text_indices] - 1
    byte_ranges = map(
        slice,
        (word_ends - word_sizes)[first_word].tolist(),
        word_ends[last_word].tolist(),
    )
    shingles = map(flat_bytes(normalised_texts).tobytes().__getitem__, byte_ranges)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(text_indices)
    )

    # Counting byte values takes an eighth of the work of counting individual bits.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    votes = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(votes) - shingle_counts[:, None]


def _document_key() -> Column:
    """Build a struct key that identifies a document and sorts by id with nulls last."""
    doc_id = F.col("doc_id").cast("long")
    key = F.struct(doc_id.isNull(), doc_id, F.xxhash64("text"))
    # Match the nullable fields of the materialized key, or a join would cast it and shuffle again.
    return key.cast("struct<unnamed boolean, doc_id long, text_hash long>")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and materialize each row's `document` key and `fingerprint`."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    simhash_struct = map_texts(
        lambda texts: {"value": compute_fingerprints(texts, shingle_words)},
        "value long",
    )
    return materialize(
        docs.select(
            _document_key().alias("document"),
            simhash_struct["value"].alias("fingerprint"),
        )
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each distinct `fingerprint`, its smallest `document` and its cluster root `parent`."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    components = connected_components(
        find_fingerprint_edges(distinct_fingerprints, max_distance, block_rows)
    )
    parents = components.withColumnRenamed("node", "fingerprint")
    clusters = distinct_fingerprints.join(parents.hint("merge"), "fingerprint", "left")
    return clusters.withColumn("parent", F.coalesce("parent", "fingerprint"))


def _select_representatives(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("parent").agg(F.min("document").alias("first"))


def _find_one_bit_neighbours(bucket_sizes: DataFrame) -> DataFrame:
    """Return the pairs of segment values that share a wildcard variant.

    Only distinct values are indexed, so each variant matches at most two: one with a 0 at the
    wildcard position and one with a 1. The join therefore has no hot keys, regardless of the input.
    """
    wildcard = F.explode(F.sequence(F.lit(0), F.col("bucket.width") - 1))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("wildcard"))
    masked_bit = F.col("value").bitwiseAND(bit_mask)
    variants = bucket_sizes.select("bucket.*", "size", wildcard.alias("wildcard"))
    join_keys = ["low", "width", "wildcard", "rest"]
    variants = variants.withColumn("rest", F.col("value").bitwiseXOR(masked_bit))
    zero_variants = variants.where(masked_bit == 0).select(
        *join_keys, F.col("size").alias("left_size")
    )
    one_variants = variants.where(masked_bit != 0).select(
        *join_keys, F.col("size").alias("right_size")
    )

    def build_bucket_key(value: Column) -> Column:
        return record(low=F.col("low"), width=F.col("width"), value=value)

    return zero_variants.join(one_variants.hint("merge"), join_keys).select(
        build_bucket_key(F.col("rest")).alias("left_bucket"),
        "left_size",
        build_bucket_key(F.col("rest").bitwiseOR(bit_mask)).alias("right_bucket"),
        "right_size",
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    return spanning_edges(
        edges for batch in batches for edges in _find_close_pairs(batch, max_distance)
    )


def _find_close_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's left-right fingerprint pairs within `max_distance`, batched over tiles."""
    sides = batch["left"], pc.coalesce(batch["right"], batch["left"])
    left, right = (side.flatten().to_numpy() for side in sides)
    left_sizes, right_sizes = (side.value_lengths().to_numpy() for side in sides)
    tile_indices = run_indices(left_sizes)
    pair_counts = right_sizes[tile_indices]
    right_starts = offsets(right_sizes)[tile_indices]
    for span in batch_by_size(pair_counts, _PAIRS_PER_BATCH):
        left_values = np.repeat(left[span], pair_counts[span])
        right_values = right[
            np.repeat(right_starts[span], pair_counts[span])
            + positions_in_run(pair_counts[span])
        ]
        is_match = (
            np.bitwise_count((left_values ^ right_values).view(np.uint64))
            <= max_distance
        )
        yield left_values[is_match], right_values[is_match]
