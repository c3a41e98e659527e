"""Connected components of a graph whose edges are partitioned across Spark tasks.

Each iteration contracts the edges of every partition with union-find, then redirects each edge to
its lower endpoint's smallest neighbour. This is the small-star/large-star algorithm of Kiveris
et al. (2014) with a stronger first step, so dense near-duplicate clusters converge in few iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import materialize
from tallyhour.llm.tasks import add_library_to_worker_path
from tallyhour.operators.joins import join_dimension

EDGE_SCHEMA = "high long, low long"
EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Union-find over sorted, distinct 64-bit `nodes`, which are referenced by index."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes
        self._root = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self._root[left], self._root[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def edges(self) -> pa.Table:
        """Return one edge from each non-root node to its root, the smallest node in its tree."""
        non_roots = np.flatnonzero(self._root != np.arange(len(self.nodes)))
        return pa.table(
            {"high": self.nodes[non_roots], "low": self.nodes[self._root[non_roots]]}
        )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges `(high, low)` with `high > low`, return an edge from each node to its component's smallest node.

    The smallest node has no row. Each iteration is materialized, so losing an executor reruns at most one.
    """
    add_library_to_worker_path(edges.sparkSession)
    edges = materialize(edges, "edges")
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    while True:
        edges = materialize(
            edges.repartition(num_partitions, "high").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            ),
            "edges",
        )
        if _is_star_forest(edges):
            return edges
        min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
        edges = join_dimension(edges, min_neighbours, ["low"], "left").select(
            "high", F.coalesce("lower", "low").alias("low")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        forest = UnionFind(nodes)
        forest.link(*node_indices.reshape(2, -1))
        yield from forest.edges().to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return not degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).count()
