"""Simple-8b word-aligned encoding of unsigned 32-bit ids (Anh and Moffat, 2010).

The top 4 bits of each 64-bit word select how many equal-width ids are packed into the other 60. An all-ones field is an
escape: the id is the next entry in a separate list, so a rare large id does not widen neighbouring fields. Words never
span blocks of ``BLOCK_IDS`` ids, so encoding is vectorized across blocks and any block range decodes independently.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets

BLOCK_IDS = 480

# Ids per word and bits per id for each of the 16 selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = np.uint64(60)
_NO_FIT = 255


class EncodedIds(NamedTuple):
    """Encoded ids. Block ``b`` starts at ``word_offsets[b]`` in ``words`` and ``escape_offsets[b]`` in ``escapes``."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray, inline_bits: int = 15) -> EncodedIds:
    """Encode ids greedily, escaping any that need a field wider than ``inline_bits`` bits."""
    ids = ids.astype(np.uint32, copy=False)
    bit_widths = np.frexp(ids + 1.0)[1].astype(np.uint8)
    escape_idx = np.flatnonzero(bit_widths > inline_bits)
    bit_widths[ids == 0] = 0
    bit_widths[escape_idx] = 1
    fields = ids.astype(np.uint64)
    fields[escape_idx] = np.iinfo(np.uint64).max

    block_starts = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    best_selectors = _densest_selectors(bit_widths)
    starts = _word_starts(best_selectors, block_starts)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for word_idx, shifts, mask in _layouts(selectors):
        id_offsets = starts[word_idx]
        packed_words = words[word_idx]
        for slot, shift in enumerate(shifts):
            packed_words |= (fields[slot:][id_offsets] & mask) << shift
        words[word_idx] = packed_words
    escapes = ids[escape_idx]
    return EncodedIds(
        words,
        escapes.astype(np.min_scalar_type(escapes.max(initial=0))),
        np.searchsorted(starts, block_starts).astype(np.uint32),
        np.searchsorted(escape_idx, block_starts).astype(np.uint32),
    )


def decode(
    encoded: EncodedIds, start_block: int = 0, stop_block: int = -1
) -> np.ndarray:
    """Decode the ids in blocks ``[start_block, stop_block)``. Decodes all blocks by default."""
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    ids = np.zeros(starts[-1], np.uint32)
    is_escaped = np.zeros(starts[-1], bool)
    for word_idx, shifts, mask in _layouts(selectors):
        id_offsets = starts[word_idx]
        packed_words = words[word_idx]
        for slot, shift in enumerate(shifts):
            fields = (packed_words >> shift) & mask
            ids[slot:][id_offsets] = fields
            is_escaped[slot:][id_offsets[fields == mask]] = True
    ids[is_escaped] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    return ids


def _layouts(selectors: np.ndarray):
    """Yield the word indices, field shifts and field mask for each selector in use with a non-zero width."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(COUNTS)) * WIDTHS
    ):
        width = int(WIDTHS[selector])
        shifts = np.arange(COUNTS[selector], dtype=np.uint64) * np.uint64(width)
        yield np.flatnonzero(selectors == selector), shifts, np.uint64(2**width - 1)


def _densest_selectors(bit_widths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids from each position without crossing a block boundary."""
    blocks = np.pad(
        bit_widths, (0, -len(bit_widths) % BLOCK_IDS), constant_values=_NO_FIT
    ).reshape(-1, BLOCK_IDS)
    selectors = np.full(blocks.shape, len(COUNTS) - 1, np.uint8)
    max_widths = blocks
    for selector in reversed(range(len(COUNTS) - 1)):
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-n_extra], max_widths[:, n_extra:])
        fits = max_widths <= int(WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(bit_widths)]


def _word_starts(selectors: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    is_word_start = np.zeros(len(selectors), bool)
    positions = block_starts[:-1]
    ends = block_starts[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        in_block = positions < ends
        positions = positions[in_block]
        ends = ends[in_block]
    return np.flatnonzero(is_word_start)
