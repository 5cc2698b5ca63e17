"""Near-duplicate embedding detection: Hamming LSH candidates verified by exact cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import record
from orderlake.llm.binary_codes import HammingIndex, fit_index, l2_normalise_rows
from orderlake.llm.components import connected_components, label_components
from orderlake.llm.samples import SAMPLE_KEY, sample_rows
from orderlake.llm.texts import offsets, run_indices, positions_in_run
from orderlake.llm.tiles import collect_tiles, assign_tiles, self_pairs
from orderlake.operators.joins import salted_join
from orderlake.sources.scratch import materialize


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.99,
    sample_size: int = 8192,
    block_rows: int = 512,
) -> DataFrame:
    """Link rows with the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`; `n_links`, the number of directly linked rows;
    `component_id`, the minimum id in its connected component; and `kept`, which is true when
    `vec_id` equals `component_id`.

    Every link is verified against the threshold in double precision. The binary codes are fitted
    on at most `sample_size` vectors and tuned to reach `recall` for pairs exactly at the threshold.
    All rows are indexed. Identical vectors are always linked and are deduplicated before searching.

    A row has no links if its label or id is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are not compared. Duplicate
    rows are linked to each other. Empty input produces empty output, and other columns are not read.

    Links are counted within each tile rather than emitted as pairs. The cost is quadratic in the
    size of a near-duplicate cluster and is split across tasks in blocks of about `block_rows`.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, not at {threshold}")
    hashed = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding", _content().alias("content")
    )
    valid = hashed.where(F.col("content").isNotNull())
    distinct = _deduplicate_vectors(valid)
    results = distinct.select(
        "content",
        "number",
        (F.col("rows") - 1).alias("n_links"),
        F.col("id").alias("component_id"),
    )
    if (count := distinct.count()) > 1:
        index = _fit_index_on_sample(distinct, count, threshold, recall, sample_size)
        results = _merge_edge_results(
            results, _search_neighbours(distinct, index, threshold, block_rows)
        )

    valid_results = salted_join(valid.select("vec_id", "content"), results, "content")
    invalid = hashed.where(F.col("content").isNull())
    all_results = valid_results.select("vec_id", "n_links", "component_id").union(
        invalid.select("vec_id", F.lit(0).cast("long"), "vec_id")
    )
    return all_results.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _content() -> Column:
    """Return a content hash of the label and vector, or null for an invalid row."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    low, high = (F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2))
    return F.when(has_id_and_label & is_finite & is_nonzero, record(low=low, high=high))


def _deduplicate_vectors(valid: DataFrame) -> DataFrame:
    """Materialize one row per `content`, with a surrogate key `number` because ids may repeat."""
    deduplicated = valid.groupBy("content", "label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("rows")
    )
    return materialize(
        deduplicated.withColumn("number", F.monotonically_increasing_id())
    )


def _fit_index_on_sample(
    distinct: DataFrame, count: int, threshold: float, recall: float, sample_size: int
) -> HammingIndex:
    sample = sample_rows(
        distinct.select("content", "embedding"), "content", sample_size
    )
    vectors = (
        sample.select(SAMPLE_KEY, "embedding")
        .toArrow()
        .sort_by(SAMPLE_KEY)["embedding"]
        .combine_chunks()
    )
    most_common_dim = pc.mode(vectors.value_lengths())[0]["mode"].as_py()
    return fit_index(
        _to_unit_vectors(vectors, most_common_dim), count, threshold, recall
    )


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Resize to `dim` (zero-padding, or summing by index modulo `dim`) and L2-normalise."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if np.any(sizes != dim):
        flat_indices = run_indices(sizes) * dim + positions_in_run(sizes) % dim
        values = np.bincount(flat_indices, values, len(sizes) * dim)
    return l2_normalise_rows(values.astype(np.float64).reshape(-1, dim))


def _search_neighbours(
    distinct: DataFrame, index: HammingIndex, threshold: float, block_rows: int
) -> DataFrame:
    """Return each linked `node` per tile, with its `links` count and local component's `parent`.

    The hash tables store only surrogate keys. Vectors are joined in for multi-member buckets.
    """

    def encode(vectors: pa.Array) -> pa.Array:
        keys = index.keys(_to_unit_vectors(vectors, len(index.mean)))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * index.tables, keys.ravel()
        )

    keys = F.arrow_udf(encode, "array<long>")("embedding").alias("keys")
    width = F.size("embedding").alias("width")
    encoded = materialize(distinct.select("number", "label", width, keys))
    entries = encoded.select("*", F.posexplode("keys").alias("table", "key")).select(
        F.col("number").alias("id"),
        F.struct("label", "width", "table", "key").alias("bucket"),
    )
    counts = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    sizes = materialize(counts.where(F.col("size") > 1))
    tiled = assign_tiles(
        entries, sizes, self_pairs(sizes), block_rows
    ).withColumnRenamed("id", "number")
    member = record(
        id=F.col("number"),
        rows=F.col("rows"),
        vector=F.col("embedding"),
        earlier_keys=F.slice("keys", 1, F.col("bucket.table")),
    )
    members = tiled.join(encoded.select("number", "keys"), "number").join(
        distinct, "number"
    )
    tiles = collect_tiles(members, member)
    rerank = partial(_rerank, threshold=threshold)
    return materialize(tiles.mapInArrow(rerank, "node long, links long, parent long"))


def _rerank(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_results = [
            result
            for left, right in zip(
                _iter_blocks(batch["left"]), _iter_blocks(batch["right"])
            )
            if (result := _find_edges_in_tile(left, right, threshold))
        ]
        if tile_results:
            columns = [np.concatenate(column) for column in zip(*tile_results)]
            yield pa.record_batch(columns, names=["node", "links", "parent"])


def _iter_blocks(blocks: pa.Array) -> Iterator[dict[str, np.ndarray] | None]:
    """Yield each block as a dict of arrays with one row per member, or None for a null block."""
    members = blocks.flatten()
    bounds = offsets(blocks.value_lengths().fill_null(0).to_numpy())
    scalar_fields = {name: members.field(name).to_numpy() for name in ("id", "rows")}
    list_fields = {
        name: (column.flatten().to_numpy(), offsets(column.value_lengths().to_numpy()))
        for name in ("vector", "earlier_keys")
        for column in [members.field(name)]
    }
    for start, stop in zip(bounds, bounds[1:]):
        if start == stop:
            yield None
            continue
        yield {name: values[start:stop] for name, values in scalar_fields.items()} | {
            name: values[value_offsets[start] : value_offsets[stop]].reshape(
                stop - start, -1
            )
            for name, (values, value_offsets) in list_fields.items()
        }


def _find_edges_in_tile(
    left: dict, right: dict | None, threshold: float
) -> tuple | None:
    """Find a tile's links, counting each pair only in the first hash table where it collides."""
    other = right or left
    left_vecs, right_vecs = (
        l2_normalise_rows(block["vector"].astype(np.float64)) for block in (left, other)
    )
    adjacency = left_vecs @ right_vecs.T >= threshold
    if right is None:
        adjacency = np.triu(adjacency, 1)
    for left_keys, right_keys in zip(left["earlier_keys"].T, other["earlier_keys"].T):
        if not adjacency.any():
            return None
        adjacency &= left_keys[:, None] != right_keys
    ids = np.concatenate((left["id"], other["id"]))
    link_counts = np.concatenate((adjacency @ other["rows"], left["rows"] @ adjacency))
    left_indices, right_indices = np.nonzero(adjacency)
    parents = ids[
        label_components(len(ids), left_indices, right_indices + len(left_vecs))
    ]
    return ids[link_counts > 0], link_counts[link_counts > 0], parents[link_counts > 0]


def _merge_edge_results(results: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge near-duplicate link counts and components into the exact-duplicate `results`."""
    counts = edges.groupBy(F.col("node").alias("number")).agg(
        F.sum("links").alias("links")
    )
    roots = connected_components(edges).withColumnRenamed("node", "number")
    joined = results.join(counts, "number", "left").join(roots, "number", "left")
    with_roots = materialize(
        joined.select(
            "content",
            "component_id",
            (F.col("n_links") + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("parent", "number").alias("root"),
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("component_id").alias("component_id")
    )
    return salted_join(with_roots.drop("component_id"), component_ids, "root")
