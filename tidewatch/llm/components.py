"""Distributed connected components for graphs too large for one machine, based on Kiveris et al. (2014).

Each iteration contracts bounded blocks of edges into stars, then applies pointer jumping to redirect every edge
to its root's root. The number of iterations is logarithmic in the length of the longest chain. A high-degree node
is only used as a join key, where Spark can split skewed partitions, and is never collected as a single group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import map_groups
from tidewatch.llm.staging import stage

EDGE_SCHEMA = "node long, root long"
BLOCK_EDGES = 500_000


class UnionFind:
    """Vectorized union-find over the rows of one block. Rows with equal ``nodes`` start in the same set."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def join(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self._ranks[left_rows]
        right = self._ranks[right_rows]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each node to the smallest node in its set, excluding self-loops."""
        roots = self._nodes[self._roots]
        return pa.record_batch({"node": self._nodes, "root": roots}).filter(
            roots != self._nodes
        )


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must come from ``UnionFind.stars``, so each block contributes at most one outgoing edge per node.
    """
    while True:
        stars = stage(
            map_groups(edges, ["node"], _contract_edges, EDGE_SCHEMA, block_edges)
        )
        overlaps = stage(_overlaps(stars))
        if overlaps.isEmpty():
            return stars
        joined = stars.join(overlaps, F.col("root") == F.col("member"), "left")
        edges = joined.select("node", F.coalesce("above", "root").alias("root"))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    union_find = UnionFind(
        np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    )
    union_find.join(*np.arange(2 * edges.num_rows).reshape(2, -1))
    return union_find.stars()


def _overlaps(stars: DataFrame) -> DataFrame:
    """Return each ``member`` (root or leaf) of more than one star, with its smallest root as ``above``."""
    memberships = stars.union(stars.select("root", F.lit(None)))
    star_count = F.count("root") + F.max(F.isnull("root").cast("int"))
    by_node = memberships.groupBy(F.col("node").alias("member")).agg(
        F.min("root").alias("above"), star_count.alias("stars")
    )
    return by_node.filter("stars > 1")
