"""Connected components of a graph with 64-bit node ids, computed by iterative local contraction."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import join_lookup, materialize

EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def find(self, members: np.ndarray) -> np.ndarray:
        """Return the root of each member's set, applying path compression."""
        roots = self._parents[members]
        while ((parents := self._parents[roots]) != roots).any():
            self._parents[roots] = self._parents[parents]
            roots = self._parents[roots]
        self._parents[members] = roots
        return roots

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of members."""
        while len(left):
            left, right = self.find(left), self.find(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def stars(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return ``(node, other)`` edges from non-root members to their roots, the minimum to keep sets connected."""
        roots = node_ids[self.find(np.arange(len(node_ids)))]
        return pa.record_batch(
            {"node": node_ids[roots != node_ids], "other": roots[roots != node_ids]}
        )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the component ``root`` of each ``node``, given ``(node, other)`` edges. Omitted nodes are their own root.

    Each iteration merges every node into its lowest-priority neighbour, itself included. Priorities are rehashed every
    iteration so that even a long chain shrinks by a constant fraction. Once at most ``links_per_task`` edges remain, a
    single task computes their components, and the roots are propagated back through the merges.
    """
    edges, merge_history = materialize(edges.where("node != other"), "links"), []
    for seed in count():
        if edges.count() <= links_per_task:
            break
        symmetric_edges = edges.union(edges.select("other", "node"))
        priorities = [
            F.struct(
                F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("id")
            )
            for name in edges.columns
        ]
        merges = symmetric_edges.groupBy("node").agg(
            F.min(F.least(*priorities))["id"].alias("root"),
            F.count("*").alias("degree"),
        )
        merge_history.append(merges := materialize(merges, "merges"))
        for _ in range(2):
            relabelled = join_lookup(edges, merges, "node", "root", weight="degree")
            edges = relabelled.selectExpr("other AS node", "root AS other")
        contracted = edges.where("node != other").select(
            F.greatest("node", "other"), F.least("node", "other")
        )
        edges = materialize(contracted.toDF("node", "other").distinct(), "links")

    roots = materialize(
        edges.coalesce(1).mapInArrow(_finish, "node long, root long"), "roots"
    )
    for merges in reversed(merge_history):
        members = merges.select(
            F.col("node").alias("member"), F.col("root").alias("node")
        )
        root_lookup = members.groupBy("node").count().join(roots, "node", "left")
        root_lookup = materialize(
            root_lookup.withColumn("root", F.coalesce("root", "node")), "roots"
        )
        roots = join_lookup(
            members, root_lookup, "node", "root", weight="count"
        ).select(F.col("member").alias("node"), "root")
        roots = materialize(roots, "roots")
    return roots


def _finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        node_ids, endpoints = np.unique(
            np.concatenate(edge_arrays, 1), return_inverse=True
        )
        union_find = UnionFind(len(node_ids))
        union_find.unite(*endpoints.reshape(2, -1))
        yield union_find.stars(node_ids).rename_columns(["node", "root"])
