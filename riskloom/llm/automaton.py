"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each n-gram seen in training is an arc, and those below the highest order are also states. Smoothing uses a Dirichlet
prior (MacKay and Peto, 1995) centred on the backoff context ``h'``, which is one token shorter than ``h``:

    P(w | h) = (c(h w) + m(h) * P(w | h')) / (c(h) + m(h))

For an unseen ``h w`` this reduces to ``P(w | h')`` times the failure arc weight ``m(h) / (c(h) + m(h))``. The prior
mass ``m`` grows as a power of ``c(h)``, like the number of distinct continuations under Heaps' law. All weights can
therefore be derived from raw counts, and the part of the automaton reachable from a set of texts is built from their
n-grams alone.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

PRIOR_MASS = 8.0
PRIOR_GROWTH = 0.75

_ROOT = 0
_LANE_TOKENS = 64


class NGrams(NamedTuple):
    """Distinct n-grams of a single order in a token stream.

    ``keys`` holds the sorted n-gram hashes, and ``example`` one representative end position per key. ``ends`` holds the
    end position of every occurrence, and ``which`` maps each occurrence to its index in ``keys``.
    """

    keys: np.ndarray
    example: np.ndarray
    ends: np.ndarray
    which: np.ndarray


class BackoffAutomaton:
    """Backoff automaton restricted to the states and arcs reachable from a token stream.

    ``ngram_counts`` holds the stream's n-grams and their training counts for each order, starting with unigrams. The
    root state assigns probability ``(c + 1) / unigram_mass`` to a token with count ``c``, including unseen tokens.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        ngram_counts: Iterable[tuple[NGrams, np.ndarray]],
        order: int,
        unigram_mass: int,
    ):
        self._order = order
        self._n_labels = int(tokens.max()) + 1
        self._failure_target = np.array([_ROOT])
        self._failure_weight = np.array([-np.log10(unigram_mass)])
        state_counts = np.array([unigram_mass - 1.0])
        prior = np.ones(1)
        state_probs = np.ones(1)
        state_ids = np.full(len(tokens), _ROOT)
        keys, targets, weights = [], [], []
        for length, (ngrams, counts) in enumerate(ngram_counts, 1):
            is_seen = counts > 0
            positions = ngrams.example[is_seen]
            counts = counts[is_seen]
            source = state_ids[positions - 1]
            backoff = state_ids[positions]
            probs = (counts + prior[source] * state_probs[backoff]) / (
                state_counts[source] + prior[source]
            )
            keys.append(source * self._n_labels + tokens[positions])
            weights.append(np.log10(probs))
            if length == order:
                targets.append(backoff)
                break
            states = np.where(
                is_seen, len(state_counts) - 1 + np.cumsum(is_seen), _ROOT
            )
            targets.append(states[is_seen])
            state_ids[ngrams.ends] = states[ngrams.which]
            mass = PRIOR_MASS * counts**PRIOR_GROWTH
            state_counts = np.append(state_counts, counts)
            prior = np.append(prior, mass)
            state_probs = np.append(state_probs, probs)
            self._failure_target = np.append(self._failure_target, backoff)
            self._failure_weight = np.append(
                self._failure_weight, np.log10(mass / (counts + mass))
            )
        self._arcs = pd.Index(np.concatenate(keys))
        self._arc_target = np.concatenate(targets)
        self._arc_weight = np.concatenate(weights)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc matches. Return the next states and log10 weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._n_labels + tokens[pending]
            )
            matched = pending[arcs >= 0]
            unmatched = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_target[arcs]
            unmatched_states = states[unmatched]
            weights[unmatched] += self._failure_weight[unmatched_states]
            states[unmatched] = self._failure_target[unmatched_states]
            pending = unmatched[unmatched_states != _ROOT]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a single left-to-right pass.

        A state depends on at most ``order - 1`` tokens, so the stream is split into chunks that are processed in
        lockstep. Each chunk overlaps the previous one by that many tokens, so its states match a sequential scan.
        """
        overlap = self._order - 1
        padded = np.pad(tokens, (overlap, -len(tokens) % _LANE_TOKENS))
        chunks = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(chunks), _ROOT)
        weights = np.empty(chunks.shape)
        for position in range(chunks.shape[1]):
            states, weights[:, position] = self.step(states, chunks[:, position])
        return weights[:, overlap:].ravel()[: len(tokens)]
