"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models" (2003). Every observed history is a state and every observed n-gram is an arc. A token with no arc follows
the state's failure arc to the history that is one token shorter, incurring the state's backoff weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

_ROOT = 0
# Text is split into lanes of this many tokens that are scored in parallel, so that each step is vectorized.
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation down to unigrams, which use additive smoothing with ``added_count``.

    A history seen c times gets the interpolation weight ``max_trust * c / (c + prior_count)``, and the remainder
    goes to the next shorter history. All out-of-vocabulary tokens are treated as a single unknown token.
    """

    max_trust: float = 0.4
    prior_count: float = 2.0
    added_count: float = 0.5

    def __post_init__(self):
        if not (
            0 <= self.max_trust < 1 and self.prior_count > 0 and self.added_count > 0
        ):
            raise ValueError(
                "max_trust must lie in [0, 1), and both counts must be positive."
            )

    def trust(self, history_counts: np.ndarray) -> np.ndarray:
        return self.max_trust * history_counts / (history_counts + self.prior_count)

    def unigram(
        self, counts: np.ndarray | int, total_tokens: int, vocab_size: int
    ) -> np.ndarray:
        return (counts + self.added_count) / (
            total_tokens + self.added_count * (vocab_size + 1)
        )


class NGrams(NamedTuple):
    """The n-grams of one order: count, last token, and the indices of the (n-1)-gram history and suffix."""

    counts: np.ndarray
    token: np.ndarray
    history: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """States, arcs and failure arcs over zero-based token IDs, with log10 weights."""

    def __init__(
        self,
        counts: np.ndarray,
        higher_orders: Sequence[NGrams],
        eos_id: int,
        totals: tuple[int, int],
        smoothing: Smoothing,
    ):
        """Build the automaton from unigram ``counts`` and the n-grams in ``higher_orders``, from bigrams upward.

        ``totals`` holds the training token count and the vocabulary size. ``eos_id`` is the end-of-text token:
        a history that ends with it backs off at no cost, so the context resets between texts.
        """
        self._tokens = len(counts)
        self._history = len(higher_orders)
        self._unknown = np.log10(smoothing.unigram(0, *totals))
        probability = smoothing.unigram(counts, *totals)
        label, not_eos = np.arange(self._tokens), True
        # The target state of an n-gram that is too long to be a state itself.
        suffix_state = np.full(self._tokens, _ROOT)
        arcs = []
        failure_arcs = [([_ROOT], [0.0])]
        num_states = 1
        for ngrams in higher_orders:
            state, interp_weights = (
                num_states + np.arange(len(counts)),
                smoothing.trust(counts) * not_eos,
            )
            num_states += len(counts)
            arcs.append([column[counts > 0] for column in (label, probability, state)])
            failure_arcs.append((suffix_state, np.log10(1 - interp_weights)))

            weight = interp_weights[ngrams.history]
            frequency = ngrams.counts / np.maximum(counts, 1)[ngrams.history]
            counts, probability = (
                ngrams.counts,
                weight * frequency + (1 - weight) * probability[ngrams.suffix],
            )
            label, suffix_state = (
                state[ngrams.history] * self._tokens + ngrams.token,
                state[ngrams.suffix],
            )
            not_eos = ngrams.token != eos_id
        arcs.append(
            [column[counts > 0] for column in (label, probability, suffix_state)]
        )

        labels, probabilities, self._target = map(
            np.concatenate, zip(*arcs, strict=True)
        )
        self._arcs = pd.Index(labels)
        self._weight = np.log10(probabilities)
        self._failure, self._failure_weight = map(
            np.concatenate, zip(*failure_arcs, strict=True)
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each of ``states`` by one token and return the next states and the log-probabilities."""
        states, log_probs, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_idx = self._arcs.get_indexer(
                states[pending] * self._tokens + tokens[pending]
            )
            matched, arc_idx, pending = (
                pending[arc_idx >= 0],
                arc_idx[arc_idx >= 0],
                pending[arc_idx < 0],
            )
            log_probs[matched] += self._weight[arc_idx]
            states[matched] = self._target[arc_idx]

            log_probs[pending[states[pending] == _ROOT]] += self._unknown
            pending = pending[states[pending] != _ROOT]
            log_probs[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
        return states, log_probs

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log-probability given the preceding tokens. The first token's history wraps around.

        A state depends only on the most recent tokens, so a lane that starts one history length early reaches
        the same state as a sequential pass from the beginning.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        log_probs = []
        for offset in range(-self._history, _LANE_TOKENS):
            states, step_log_probs = self.step(
                states, tokens.take(lane_starts + offset, mode="wrap")
            )
            log_probs.append(step_log_probs)
        return np.column_stack(log_probs[self._history :]).ravel()[: len(tokens)]
