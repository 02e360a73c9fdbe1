"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all suffix buckets.

Multikey quicksort orders suffixes by their first ``SHALLOW_BYTES`` bytes, which resolves most of them. Groups that
remain tied have long common prefixes, which a blind trie skips with one comparison per suffix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.arrays import flag_run_starts, lengths_to_segment_ids, find_runs

KEY_BYTES = 8
SHALLOW_BYTES = 16


def sliding_uint64_view(text: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the eight bytes at offset ``i``, read as a little-endian integer."""
    return np.ndarray(max(len(text) - KEY_BYTES + 1, 0), "<u8", text, strides=1)


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` within each bucket by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the suffix array as indices into ``starts``, and a mask
    of the entries that differ from their predecessor. The sort is stable.
    """
    order = np.arange(len(starts))
    is_group_start = is_bucket_start.copy()
    shallow_depth = min(SHALLOW_BYTES, (depth - 1) // KEY_BYTES * KEY_BYTES)
    if shallow_depth:
        _multikey_quicksort(
            sliding_uint64_view(text), starts, order, is_group_start, shallow_depth
        )
    if not is_group_start.all():
        _blind_trie_sort(
            sliding_window_view(text[shallow_depth:], depth - shallow_depth),
            starts,
            order,
            is_group_start,
        )
    return order, is_group_start


def flag_non_singletons(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the entries in groups of two or more, given a mask of group starts."""
    is_non_singleton = ~is_group_start
    is_non_singleton[:-1] |= ~is_group_start[1:]
    return is_non_singleton


def _multikey_quicksort(
    words: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    max_depth: int,
):
    """Partition each group three ways around a pivot key. Only entries equal to the pivot advance to the next key."""
    positions = np.flatnonzero(flag_non_singletons(is_group_start))
    depths = np.zeros(len(positions), np.int64)
    while len(positions):
        suffix_ids, (group_starts, sizes) = order[positions], find_runs(
            is_group_start[positions]
        )
        keys = words[starts[suffix_ids] + depths].byteswap()
        low = keys[group_starts]
        middle = keys[group_starts + sizes // 2]
        high = keys[group_starts + sizes - 1]
        pivots = np.repeat(
            np.clip(middle, np.minimum(low, high), np.maximum(low, high)), sizes
        )
        permutation = _refine_groups(
            positions,
            suffix_ids,
            3 * lengths_to_segment_ids(sizes) + (keys >= pivots) + (keys > pivots),
            order,
            is_group_start,
        )
        depths += KEY_BYTES * (keys == pivots)[permutation]
        is_unresolved = flag_non_singletons(is_group_start[positions]) & (
            depths < max_depth
        )
        positions = positions[is_unresolved]
        depths = depths[is_unresolved]


def _blind_trie_sort(
    tails: np.ndarray, starts: np.ndarray, order: np.ndarray, is_group_start: np.ndarray
):
    """Sort each tied group with a blind trie, whose nodes store only a depth and whose edges store only one byte.

    Each iteration builds one root-to-leaf path per trie. A single comparison with that leaf finds the node and edge at
    which each other suffix branches off. Visiting the edges left of the path top-down, and those right of it bottom-up,
    orders the subtries. The next iteration repeats this within each subtrie.
    """
    positions = np.flatnonzero(flag_non_singletons(is_group_start))
    height = tails.shape[1]
    while len(positions):
        suffix_ids, (group_starts, sizes) = order[positions], find_runs(
            is_group_start[positions]
        )
        suffixes = tails[starts[suffix_ids]]
        trie_ids = lengths_to_segment_ids(sizes)
        leaves = suffixes[group_starts]
        branch_depth = (suffixes != np.repeat(leaves, sizes, 0)).argmax(1)
        edge = suffixes[np.arange(len(positions)), branch_depth]
        path_edge = leaves[trie_ids, branch_depth]
        rank = np.where(
            edge == path_edge,
            height,
            np.where(edge < path_edge, branch_depth, 2 * height - branch_depth),
        )
        permutation = _refine_groups(
            positions,
            suffix_ids,
            (trie_ids * (2 * height + 1) + rank) * 256 + edge,
            order,
            is_group_start,
        )
        positions = positions[
            flag_non_singletons(is_group_start[positions])
            & (edge != path_edge)[permutation]
        ]


def _refine_groups(
    positions: np.ndarray,
    suffix_ids: np.ndarray,
    sort_keys: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
):
    """Sort the suffixes at ``positions`` in place by key, start a group at each new key, and return the permutation."""
    permutation = np.argsort(sort_keys, kind="stable")
    order[positions], is_group_start[positions] = suffix_ids[
        permutation
    ], flag_run_starts(sort_keys[permutation])
    return permutation
