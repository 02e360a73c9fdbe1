"""Locality-sensitive hashing for edit distance, using the CGK embedding followed by coordinate sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the current
symbol, then advances or stays based on a random bit derived from the step and symbol. When an edit misaligns two
strings, their walks drift until they realign and then stay aligned, so a small edit distance gives a small Hamming
distance. A hash key is a few sampled coordinates of one walk (Zhang and Zhang, 2017), and repetitions are added until
similar strings share a key with high enough probability.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import extend_hash

PADDING = 0
SAMPLED_STEPS = 3
# Windows starting up to this many symbols before or after a match are also embedded, which improves recall.
SLACK = 2

_STEPS_PER_SYMBOL = 1.6
_CALIBRATION_TRIALS = 1000
_REPETITIONS_PER_BATCH = 8
_MAX_REPETITIONS = 4096


class RandomWalks(NamedTuple):
    """Walk parameters by step and repetition: the random-bit multiplier and whether the step is sampled for the key."""

    multipliers: np.ndarray
    is_sampled: np.ndarray

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a hash key per repetition and window. Symbols are random 32-bit integers; walks stop at padding."""
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING)
        n_repetitions = self.multipliers.shape[1]
        symbols = padded.ravel()
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (n_repetitions, 1)
        )
        keys = np.repeat(
            np.arange(n_repetitions, dtype=np.uint64)[:, None], len(padded), 1
        )
        for multipliers, is_sampled in zip(self.multipliers, self.is_sampled):
            emitted = symbols.take(positions)
            if is_sampled.any():
                keys[is_sampled] = extend_hash(keys[is_sampled], emitted[is_sampled])
            positions += emitted * multipliers[:, None] >> np.uint32(31)
        return keys


def codes_to_symbols(codes: np.ndarray) -> np.ndarray:
    """Hash each non-negative code to a pseudorandom symbol that never equals ``PADDING``."""
    return (extend_hash(codes.astype(np.uint64), np.uint64(1)) >> np.uint64(32)).astype(
        np.uint32
    ) | np.uint32(1)


def calibrate(window_size: int, n_edits: int, recall: float) -> RandomWalks:
    """Sample walks until a window with ``n_edits`` random edits shares a key with its original at the target recall.

    Recall is estimated on simulated pairs. An unedited window shares every key, regardless of the target.
    """
    rng = np.random.default_rng([window_size, n_edits])
    n_steps = max(round(_STEPS_PER_SYMBOL * window_size), SAMPLED_STEPS)
    originals = codes_to_symbols(
        rng.integers(2**62, size=(_CALIBRATION_TRIALS, window_size))
    )
    edited = np.stack(
        [_apply_random_edits(rng, original, n_edits) for original in originals]
    )
    shifted = np.lib.stride_tricks.sliding_window_view(edited, window_size, 1)
    walk_batches = []
    unmatched = np.arange(_CALIBRATION_TRIALS)
    while not walk_batches or len(unmatched) > (1 - recall) * _CALIBRATION_TRIALS:
        if len(walk_batches) * _REPETITIONS_PER_BATCH >= _MAX_REPETITIONS:
            raise ValueError(
                f"A recall of {recall} is out of reach for {n_edits} edits in {window_size} words"
            )
        walk_batches.append(
            walks := _sample_walks(rng, n_steps, _REPETITIONS_PER_BATCH)
        )
        keys = walks.keys(shifted[unmatched].reshape(-1, window_size)).reshape(
            _REPETITIONS_PER_BATCH, len(unmatched), -1
        )
        unmatched = unmatched[
            ~(keys == walks.keys(originals[unmatched])[:, :, None]).any((0, 2))
        ]
    return RandomWalks(*(np.concatenate(parts, 1) for parts in zip(*walk_batches)))


def fewest_edits(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text.

    Uses the bit-vector algorithm of Myers (1999).
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _sample_walks(
    rng: np.random.Generator, n_steps: int, n_repetitions: int
) -> RandomWalks:
    # Sample one step from each segment of the walk, since adjacent steps often emit the same symbol.
    is_sampled = np.zeros((n_steps, n_repetitions), bool)
    for steps in np.array_split(np.arange(n_steps), SAMPLED_STEPS):
        is_sampled[rng.choice(steps, n_repetitions), np.arange(n_repetitions)] = True
    return RandomWalks(
        rng.integers(2**32, size=is_sampled.shape, dtype=np.uint32) | np.uint32(1),
        is_sampled,
    )


def _apply_random_edits(
    rng: np.random.Generator, original: np.ndarray, n_edits: int
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then pad each side with ``SLACK`` random symbols."""
    random_symbols = codes_to_symbols(
        rng.integers(2**62, size=2 * (n_edits + SLACK))
    ).tolist()
    symbols = original.tolist()
    for edit_type, relative_position in zip(
        rng.integers(3, size=n_edits).tolist(), rng.random(n_edits).tolist()
    ):
        position = int(relative_position * len(symbols))
        symbols[position : position + (edit_type != 1)] = (
            [random_symbols.pop()] if edit_type != 2 else []
        )
    return np.array(
        (random_symbols[:SLACK] + symbols + random_symbols[SLACK:])[
            : len(original) + 2 * SLACK
        ],
        np.uint32,
    )
