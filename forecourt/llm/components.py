"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import broadcast_if_small
from forecourt.runtime import checkpointed

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the minimum reachable id (the root).

    ``edges`` has two node id columns. Each task contracts about ``edges_per_task`` edges into star graphs.
    The algorithm then alternates pointer jumping with contraction of edges repartitioned by node until
    it converges (based on Kiveris et al., 2014). Edges are never grouped by root, so a component does
    not need to fit in a single task.
    """
    forest = checkpointed(edges.toDF("node", "parent"))
    n_partitions = max(1, math.ceil(forest.count() / edges_per_task))
    forest = _contract_partitions(forest.repartition(n_partitions))
    while n_partitions > 1:
        parents = checkpointed(
            forest.groupBy("node").agg(
                F.min("parent").alias("above"), F.count("*").alias("n")
            )
        )
        with_grandparents = forest.join(
            broadcast_if_small(parents.selectExpr("node as parent", "above")),
            "parent",
            "left",
        )
        if (
            parents.filter("n > 1").isEmpty()
            and with_grandparents.filter("above is not null").isEmpty()
        ):
            break
        forest = _contract_partitions(
            with_grandparents.selectExpr(
                "node", "coalesce(above, parent) as parent"
            ).repartition(n_partitions, "node")
        )
    return forest.toDF("node", "component")


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract one task's edges into star graphs, returning non-root nodes and the minimum id reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    (src, dst), parents = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    is_non_root = nodes[parents] != nodes
    return nodes[is_non_root], nodes[parents[is_non_root]]


def _contract_partitions(forest: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            endpoints = (
                column.to_numpy()
                for column in pa.Table.from_batches(buffered_batches).columns
            )
            yield pa.record_batch(list(contract_edges(*endpoints)), ["node", "parent"])

    return checkpointed(forest.mapInArrow(contract_partition, "node long, parent long"))
