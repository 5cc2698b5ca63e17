"""Connected components of a graph that fits in no single task.

Each step reduces the links within partitions to stars, and then points every node at its parent's
parent (after Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The links never
grow in number, and the steps grow with the logarithm of a component's size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import salted_join
from orderlake.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Each `node` with the smallest id that it can reach, as `parent`, unless that is its own.

    `links` has the columns of `LINKS`, without nulls. Their direction, loops and repeats do not
    matter. Every step is stored in scratch space, so a lost executor costs one step at most.
    """
    ends = F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias(
        "parent"
    )
    pending = edges = materialize(
        links.where(F.col("node") != F.col("parent")).select(*ends)
    )
    settled = _has_converged(edges)
    while not settled:
        tasks = edges.count() // links_per_task + 1
        # Reducing before the shuffle leaves a node one link per task, however many it has.
        by_node = _contract_within_partitions(pending).repartition(tasks, "node")
        edges = materialize(_contract_within_partitions(by_node))
        if not (settled := _has_converged(edges)):
            pending = _compress_paths(edges)
    return edges


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """`connected_components` for links in memory: the nodes and their parents."""
    ids, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    root = label_components(len(ids), *ends.reshape(2, -1))
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def label_components(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes that are numbered from 0, the smallest number in the component of each."""
    root = np.arange(nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := root[root], root):
            root = above
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return root


def spanning_edges(
    links: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Rows of `LINKS` that connect what `links` connect, made in bounded memory."""

    def reduced() -> pa.RecordBatch:
        ends = (np.concatenate(side) for side in zip(*held))
        return pa.record_batch(
            list(local_connected_components(*ends)), names=["node", "parent"]
        )

    held, count = [], 0
    for left, right in links:
        held.append((left, right))
        count += len(left)
        if count > 4 * _EDGES_PER_TASK:
            yield reduced()
            held, count = [], 0
    if count:
        yield reduced()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return spanning_edges(
            (b["node"].to_numpy(), b["parent"].to_numpy()) for b in batches
        )

    return edges.mapInArrow(reduce, EDGE_SCHEMA)


def _compress_paths(edges: DataFrame) -> DataFrame:
    """The join is salted, as one parent may have a third of all nodes.

    It is never a broadcast: stored links compress so well that millions would pass for few.
    """
    above = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("above")
    )
    joined = salted_join(edges, above.hint("merge"), "parent", "left")
    return joined.select("node", F.coalesce("above", "parent").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Whether every node has one parent, and no parent has any."""
    roles = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    uses = roles.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return uses.where((F.col("is_child") == 1) & (F.col("links") > 1)).count() == 0
