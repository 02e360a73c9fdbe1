"""Executor-side index for finding near duplicates of benchmark items in texts.

Items of similar length share a window size. Every window of that size that could start a match is embedded and hashed
(see ``cgk``), items with a matching key become candidates, and candidates are verified by exact edit distance. The only
prefilter is the q-gram lemma, which has no false negatives: an edit changes at most two of an item's word bigrams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm import cgk
from riskloom.llm.arrays import (
    lengths_to_offsets,
    flag_run_starts,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from riskloom.llm.texts import Words, numbers, split_words

# CGK hashes of long, heavily edited windows rarely collide. Longer items are hashed as several windows, at least one of
# which has no more than the average number of edits, and are then verified in full.
MAX_WINDOW = 64

_SIZE_RATIO = 1.25
_UNKNOWN_WORD = 0
_BATCH_SIZE = 2**16


class _WindowTable(NamedTuple):
    """Hash table for one window size, mapping each key to an item and the window's offset within that item."""

    window: int
    edits: int
    walks: cgk.RandomWalks
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class BenchmarkIndex:
    """Near-duplicate search index over one block of benchmark items."""

    def __init__(self, texts: pa.Array, max_edit_ratio: float, recall: float):
        words = plain_words(texts)
        self._vocabulary = words.vocabulary.unique()
        self._codes = self._encode(words)
        self._bounds = lengths_to_offsets(words.per_text)
        self._symbols = cgk.codes_to_symbols(np.arange(len(self._vocabulary) + 1))
        self._allowed = (words.per_text * max_edit_ratio + 1e-9).astype(np.int64)
        window_sizes = _window_sizes(words.per_text)
        unique_sizes = np.unique(window_sizes[window_sizes > 0])
        self._classes = [
            self._hash_items(np.flatnonzero(window_sizes == size), size, recall)
            for size in unique_sizes.tolist()
        ]

        item_ids = lengths_to_segment_ids(words.per_text)
        is_same_item = item_ids[:-1] == item_ids[1:]
        bigram_ids, bigrams = pd.factorize(self._pairs_in(self._codes)[is_same_item])
        # Bitmask of the size classes whose items contain each bigram, plus a trailing zero entry for unknown bigrams.
        self._pairs = pd.Index(bigrams)
        self._classes_with_pair = np.zeros(len(bigrams) + 1, np.int64)
        np.bitwise_or.at(
            self._classes_with_pair,
            bigram_ids,
            1
            << np.searchsorted(unique_sizes, window_sizes[item_ids[1:][is_same_item]]),
        )

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the edit distance of each near-duplicate match, keyed by ``(text index, item index)``."""
        words = plain_words(texts)
        text_offsets = lengths_to_offsets(words.per_text + 2 * cgk.SLACK)
        tokens = np.full(text_offsets[-1], _UNKNOWN_WORD)
        tokens[concat_ranges(text_offsets[:-1] + cgk.SLACK, words.per_text)] = (
            self._encode(words)
        )
        text_ids = lengths_to_segment_ids(np.diff(text_offsets))
        class_masks = self._classes_with_pair[
            self._pairs.get_indexer(self._pairs_in(tokens))
        ]
        bigram_hits = np.flatnonzero(class_masks)

        matches: dict[tuple[int, int], int] = {}
        for bit, size_class in enumerate(self._classes):
            starts = _find_candidate_starts(
                bigram_hits[class_masks[bigram_hits] >> bit & 1 > 0],
                text_ids,
                size_class,
            )
            for item_ids, hit_starts, item_starts in self._collisions(
                size_class, tokens, starts, text_offsets[text_ids[starts] + 1]
            ):
                for text_id, item_id, edits in self._verify(
                    tokens, text_offsets, text_ids[hit_starts], item_ids, item_starts
                ):
                    matches[text_id, item_id] = min(
                        edits, matches.get((text_id, item_id), edits)
                    )
        return matches

    def _encode(self, words: Words) -> np.ndarray:
        return (
            numbers(
                pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1)
            ).astype(np.int64)[words.codes]
            + 1
        )

    def _pairs_in(self, codes: np.ndarray) -> np.ndarray:
        return codes[:-1] * len(self._symbols) + codes[1:]

    def _hash_items(
        self, item_ids: np.ndarray, window_size: int, recall: float
    ) -> _WindowTable:
        n_windows = np.diff(self._bounds)[item_ids] // window_size
        max_edits = int((self._allowed[item_ids] // n_windows).max())
        walks = cgk.calibrate(window_size, max_edits, recall)
        item_ids, offsets = (
            np.repeat(item_ids, n_windows),
            concat_ranges(np.zeros_like(n_windows), n_windows) * window_size,
        )
        keys = walks.keys(
            self._symbols[
                self._codes[
                    (self._bounds[item_ids] + offsets)[:, None] + np.arange(window_size)
                ]
            ]
        )
        sort_order = np.argsort(keys, None)
        item_ids, offsets = (
            field.astype(np.int32)[sort_order % len(field)]
            for field in (item_ids, offsets)
        )
        return _WindowTable(
            window_size, max_edits, walks, keys.ravel()[sort_order], item_ids, offsets
        )

    def _collisions(
        self,
        size_class: _WindowTable,
        tokens: np.ndarray,
        starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of ``(item index, window start, implied item start)`` for hash key matches."""
        batch_size = max(_BATCH_SIZE // size_class.walks.multipliers.shape[1], 1)
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            ends = text_ends[offset : offset + batch_size]
            positions = batch_starts[:, None] + np.arange(size_class.window)
            windows = np.where(
                positions < ends[:, None],
                self._symbols[tokens.take(positions, mode="clip")],
                cgk.PADDING,
            )
            keys = size_class.walks.keys(windows).ravel()
            low = np.searchsorted(size_class.keys, keys)
            hits = np.flatnonzero(size_class.keys.take(low, mode="clip") == keys)
            n_entries = (
                np.searchsorted(size_class.keys, keys[hits], "right") - low[hits]
            )
            for chunk in slice_by_size(n_entries, 16 * _BATCH_SIZE):
                entries = concat_ranges(low[hits[chunk]], n_entries[chunk])
                hit_starts = np.repeat(
                    batch_starts[hits[chunk] % len(batch_starts)], n_entries[chunk]
                )
                yield size_class.items[
                    entries
                ], hit_starts, hit_starts - size_class.offsets[entries]

    def _verify(
        self,
        tokens: np.ndarray,
        text_offsets: np.ndarray,
        text_ids: np.ndarray,
        item_ids: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Verify candidates by edit distance between the full item and the surrounding text, merging nearby ones."""
        sort_order = np.lexsort([starts, item_ids, text_ids])
        text_ids = text_ids[sort_order]
        item_ids = item_ids[sort_order]
        starts = starts[sort_order]
        lengths = self._bounds[item_ids + 1] - self._bounds[item_ids]
        run_starts, run_lengths = find_runs(
            flag_run_starts(text_ids)
            | flag_run_starts(item_ids)
            | (starts - np.roll(starts, 1) > lengths)
        )
        for first, last in zip(
            run_starts.tolist(), (run_starts + run_lengths - 1).tolist()
        ):
            text_id = int(text_ids[first])
            item_id = int(item_ids[first])
            margin = 2 * self._allowed[item_id] + cgk.SLACK
            low = max(starts[first] - margin, text_offsets[text_id])
            high = min(
                starts[last] + lengths[first] + margin, text_offsets[text_id + 1]
            )
            pattern = self._codes[self._bounds[item_id] : self._bounds[item_id + 1]]
            if (
                edits := cgk.fewest_edits(pattern.tolist(), tokens[low:high].tolist())
            ) <= self._allowed[item_id]:
                yield text_id, item_id, edits


def plain_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, stripping non-alphanumeric characters and dropping words left empty."""
    words = split_words(texts)
    lowercased = pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss")
    normalized = pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", "").cast(
        pa.string()
    )
    return words._replace(vocabulary=normalized).where(
        numbers(pc.binary_length(normalized)) > 0
    )


def _window_sizes(lengths: np.ndarray) -> np.ndarray:
    sizes = [0, 1]
    while sizes[-1] < MAX_WINDOW:
        sizes.append(min(max(sizes[-1] + 1, int(sizes[-1] * _SIZE_RATIO)), MAX_WINDOW))
    words_per_window = lengths // np.maximum(-(-lengths // MAX_WINDOW), 1)
    return np.array(sizes)[np.searchsorted(sizes, words_per_window, "right") - 1]


def _find_candidate_starts(
    bigram_hits: np.ndarray, text_ids: np.ndarray, size_class: _WindowTable
) -> np.ndarray:
    """Return the window starts that pass the q-gram filter, given the positions of bigrams found in the size class."""
    min_hits = size_class.window - 1 - 2 * size_class.edits
    if min_hits < 1:
        return np.arange(len(text_ids))
    last_hits = bigram_hits[min_hits - 1 :]
    first_hits = bigram_hits[: len(last_hits)]
    first_hits = first_hits[
        (last_hits - first_hits < size_class.window + size_class.edits)
        & (text_ids[first_hits] == text_ids[last_hits])
    ]
    stops = first_hits + cgk.SLACK + 1
    starts = np.maximum(
        first_hits - 2 * size_class.edits - cgk.SLACK, np.append(0, stops)[:-1]
    )
    return concat_ranges(starts, stops - starts)
