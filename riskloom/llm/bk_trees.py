"""Vectorized construction and search of BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints.

Children are keyed by their Hamming distance to the parent. By the triangle inequality, a query at distance ``d`` from
a node can only have neighbours in the subtrees with edge labels from ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets, concat_ranges

BITS = 64

_EDGES_PER_NODE = BITS + 1
_VISITS_PER_BATCH = 2**16


class Forest(NamedTuple):
    """BK-trees stored in flat arrays. ``edges`` holds the sorted ``parent * 65 + distance`` key of each child."""

    nodes: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def build_forest(nodes: np.ndarray, tree_sizes: np.ndarray) -> Forest:
    """Build each tree as if its fingerprints were inserted in order, with the first node as the root."""
    parents = np.repeat(lengths_to_offsets(tree_sizes)[:-1], tree_sizes)
    pending = np.flatnonzero(parents != np.arange(len(nodes)))
    parents = parents[pending]
    edge_batches = [np.zeros((2, 0), np.int64)]
    while len(pending):
        edge_keys = parents * _EDGES_PER_NODE + hamming_distances(
            nodes[pending], nodes[parents]
        )
        edges, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edge_batches.append(np.stack([edges, pending[first_idx]]))
        parents = pending[first_idx][inverse]
        pending, parents = pending[parents != pending], parents[parents != pending]
    edges, children = np.concatenate(edge_batches, 1)
    sort_order = np.argsort(edges)
    return Forest(nodes, edges[sort_order], children[sort_order])


def search(
    forest: Forest, queries: np.ndarray, roots: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``(query, node)`` indices within ``radius``, searching from each query's root."""
    stack = [(np.arange(len(queries)), roots)]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > _VISITS_PER_BATCH:
            stack.append((query_idx[_VISITS_PER_BATCH:], node_idx[_VISITS_PER_BATCH:]))
            query_idx = query_idx[:_VISITS_PER_BATCH]
            node_idx = node_idx[:_VISITS_PER_BATCH]
        distances = hamming_distances(queries[query_idx], forest.nodes[node_idx])
        yield query_idx[distances <= radius], node_idx[distances <= radius]
        start = np.searchsorted(
            forest.edges, node_idx * _EDGES_PER_NODE + np.maximum(distances - radius, 0)
        )
        stop = np.searchsorted(
            forest.edges,
            node_idx * _EDGES_PER_NODE + np.minimum(distances + radius, BITS),
            "right",
        )
        if (stop > start).any():
            stack.append(
                (
                    np.repeat(query_idx, stop - start),
                    forest.children[concat_ranges(start, stop - start)],
                )
            )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute element-wise Hamming distances between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
