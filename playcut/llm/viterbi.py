"""Viterbi decoding of long sequences with a penalty for each label change."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Distance between the start positions of the chunks that a recurrence evaluates in parallel.
STRIDE = 128


def decode_labels(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the labels that maximize the sum of integer `scores[pos, label]` minus `penalties[pos]` per label change.

    A zero penalty starts a new sequence. Ties prefer a label change, then the lowest label.
    """
    seq_len, n_labels = scores.shape

    def forward_step(prev_scores: np.ndarray, pos: np.ndarray) -> np.ndarray:
        totals = np.maximum(prev_scores, -penalties[pos, None]) + scores.take(
            pos, axis=0
        )
        return totals - np.asfortranarray(totals).max(axis=1, keepdims=True)

    relative_scores = _solve_recurrence(
        forward_step, np.zeros((seq_len + 1, n_labels), scores.dtype)
    )
    best_label = relative_scores.argmax(axis=1)
    next_penalty = np.append(penalties[1:], 0)

    def backtrack_step(next_label: np.ndarray, reverse_pos: np.ndarray) -> np.ndarray:
        pos = (seq_len - 1 - reverse_pos)[:, None]
        return np.where(
            relative_scores[pos, next_label] > -next_penalty[pos],
            next_label,
            best_label[pos],
        )

    return _solve_recurrence(backtrack_step, np.zeros((seq_len + 1, 1), np.int64))[
        ::-1, 0
    ]


def _solve_recurrence(
    step: Callable[[np.ndarray, np.ndarray], np.ndarray], states: np.ndarray
) -> np.ndarray:
    """Fill `states[pos + 1] = step(states[pos], pos)` for every position and return the computed states.

    Chunks are evaluated in parallel from guessed initial states. Each continues into the next chunk and overwrites it
    until their values agree, so the result is exact. Convergence is fast because these recurrences quickly become
    independent of their initial state.
    """
    seq_len = len(states) - 1
    pos, n_steps = np.arange(0, seq_len, STRIDE), 0
    while len(pos):
        next_states = step(states.take(pos, axis=0), pos)
        pos, n_steps = pos + 1, n_steps + 1
        is_active = pos < seq_len
        if n_steps > STRIDE:
            is_active &= (next_states != states[pos]).any(axis=1)
        states[pos] = next_states
        pos = pos[is_active]
    return states[1:]
