"""Duplicate window detection using minimizer bucketing and per-bucket suffix sorting.

A window is ``length`` consecutive bytes of one document. Its anchor is its minimizer (Roberts et al., 2004): the
substring of about half that length with the smallest hash, leftmost on ties. Identical windows have the same anchor at
the same offset, so suffixes only need sorting within those groups. Adjacent windows usually share an anchor and are
processed together as a span (see ``Stretches``).
"""

from functools import reduce
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import (
    lengths_to_offsets,
    flag_run_starts,
    extend_hash,
    find_runs,
)
from riskloom.llm.suffix_sort import (
    KEY_BYTES,
    flag_non_singletons,
    sort_suffixes,
    sliding_uint64_view,
)

MAX_LENGTH = 2**16

_SLICE_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**17 - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Stretches(NamedTuple):
    """Spans of ``n_windows`` consecutive windows, ordered by ``start``. The anchor is at byte ``start + lead``."""

    bucket: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray

    def take(self, indices) -> "Stretches":
        return Stretches(*(field[indices] for field in self))


def anchor_bytes(length: int) -> int:
    """Return the anchor size in bytes for the given window length."""
    return KEY_BYTES * max(length // (2 * KEY_BYTES), 1)


def windows_per_span(length: int) -> int:
    """Estimate how many windows share an anchor in typical text."""
    return (length - anchor_bytes(length)) // 2 + 1


def hash_substrings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start offset."""
    words = sliding_uint64_view(text)
    offsets = [*range(0, length - KEY_BYTES, KEY_BYTES), length - KEY_BYTES]
    return reduce(
        extend_hash,
        (words[offset:][starts] for offset in offsets),
        np.ones(len(starts), np.uint64),
    )


def find_anchor_spans(
    text: np.ndarray, doc_lengths: np.ndarray, length: int
) -> Stretches:
    """Group all windows of the documents concatenated in ``text`` into spans, bucketed by anchor hash."""
    n_windows = np.maximum(doc_lengths - length + 1, 0)
    run_lengths = np.column_stack([n_windows, doc_lengths - n_windows]).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(doc_lengths)), run_lengths)
    span_batches = [np.zeros((3, 0), np.int32)]
    for offset in range(0, len(text) - length + 1, _SLICE_WINDOWS):
        anchors = _minimizers(
            text[offset : offset + _SLICE_WINDOWS + length - 1], length
        )
        anchors[~is_window_start[offset : offset + len(anchors)]] = -1
        starts, sizes = find_runs(flag_run_starts(anchors))
        anchor_offsets = anchors[starts] - starts
        span_batches.append(
            np.stack([offset + starts, sizes, anchor_offsets])[
                :, anchor_offsets >= 0
            ].astype(np.int32)
        )
    starts, sizes, anchor_offsets = np.concatenate(span_batches, 1)
    return Stretches(
        hash_substrings(text, starts + anchor_offsets, anchor_bytes(length)),
        starts,
        sizes,
        anchor_offsets,
    )


def flag_duplicate_windows(
    text: np.ndarray, spans: Stretches, length: int
) -> np.ndarray:
    """Return a boolean mask, in span order, of the windows that duplicate an earlier window."""
    first_window = lengths_to_offsets(spans.n_windows)
    is_duplicate = np.zeros(first_window[-1], bool)
    bucket_order = np.argsort(spans.bucket, kind="stable")
    bucket_order = bucket_order[
        flag_non_singletons(flag_run_starts(spans.bucket[bucket_order]))
    ]
    (bucket, start, n_windows, max_offset), first_window = (
        spans.take(bucket_order),
        first_window[bucket_order],
    )
    min_offset = max_offset - n_windows + 1
    for anchor_offset in range(max_offset.max(initial=-1) + 1):
        span_idx = np.flatnonzero(
            (min_offset <= anchor_offset) & (anchor_offset <= max_offset)
        )
        shift = max_offset[span_idx] - anchor_offset
        suffix_array, is_first = sort_suffixes(
            text, start[span_idx] + shift, flag_run_starts(bucket[span_idx]), length
        )
        is_duplicate[(first_window[span_idx] + shift)[suffix_array[~is_first]]] = True
    return is_duplicate


def _minimizers(text: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor position of each window. Positions are packed into the low hash bits to break ties."""
    words = sliding_uint64_view(text).copy()
    n_anchors = len(text) - anchor_bytes(length) + 1
    hashes = np.zeros(n_anchors, np.uint64)
    for offset in range(0, anchor_bytes(length), KEY_BYTES):
        hashes += words[offset : offset + n_anchors]
        hashes *= _MULTIPLIER
    hashes = hashes & ~_POSITION_MASK | np.arange(n_anchors, dtype=np.uint64)
    n_covered = 1
    n_candidates = length - anchor_bytes(length) + 1
    while shift := min(n_covered, n_candidates - n_covered):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        n_covered = n_covered + shift
    return (hashes & _POSITION_MASK).view(np.int64)
