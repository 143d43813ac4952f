"""Viterbi segmentation of pre-tokens under a unigram vocabulary, using a trie to share work across common prefixes."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from playcut.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

# Costs are quantized to multiples of this many nats, so sums are exact and ties don't depend on summation order.
COST_UNIT = 2.0**-10
# Extra cost of an out-of-vocabulary byte relative to the rarest piece, in nats.
FALLBACK_PENALTY = 10.0
# Maximum trie depth. Longer pre-tokens gain little from prefix sharing and are segmented individually.
TRIE_DEPTH = 128

WORD_START = "▁"


def read_sentencepiece(path: str | Path) -> dict[str, float]:
    """The log probability of every ordinary piece of a SentencePiece model, with a space for its word marker.

    A BPE model stores the ranks of its merges instead of probabilities; these are turned into shares by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id).replace(WORD_START, " "): model.get_score(piece_id)
        for piece_id in piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(scores, start=1)
    }


class UnigramModel:
    """A byte-level unigram model. Out-of-vocabulary bytes fall back to single-byte tokens."""

    def __init__(self, log_probs: Mapping[str, float]) -> None:
        piece_costs = {
            piece.encode(): -score for piece, score in log_probs.items() if piece
        }
        fallback_cost = max(piece_costs.values(), default=0.0) + FALLBACK_PENALTY
        costs = {
            piece[:end]: math.inf
            for piece in [b"", *piece_costs]
            for end in range(len(piece) + 1)
        }
        costs |= {bytes([byte]): fallback_cost for byte in range(256)} | piece_costs
        prefixes = sorted(costs, key=lambda prefix: (len(prefix), prefix))
        state_ids = {prefix: state for state, prefix in enumerate(prefixes)}
        # Each state is a piece prefix. This ordering also sorts the transition keys, which allows binary search.
        self._steps = np.array(
            [
                -1,
                *(state_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]),
            ]
        )
        self._costs = (
            np.rint(np.array([*map(costs.get, prefixes), math.inf]) / COST_UNIT)
            * COST_UNIT
        )
        self._joined = np.zeros(2**16, bool)
        self._joined[
            [prefix[-2] * 256 + prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize non-null texts, returning a flat binary array of pre-tokens and the count per text.

        Non-empty texts are prefixed with a space, then split between any two adjacent bytes that do not form a bigram
        in any piece. Segmenting the pre-tokens is therefore equivalent to segmenting the whole text.
        """
        encoded = (
            pc.replace_substring(texts, WORD_START, " ")
            .cast(pa.large_binary())
            .to_pylist()
        )
        padded = [text and b" " + text for text in encoded]
        data = np.frombuffer(b"".join(padded), np.uint8)
        offsets = sizes_to_offsets(np.array(list(map(len, padded))))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        result = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        return result, np.diff(np.searchsorted(splits, offsets))

    def divide(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Segment each pre-token and return its token count and cost in nats. Ties prefer the longer final piece."""
        lengths = pc.binary_length(pretokens).to_numpy()
        n_tokens = np.zeros(len(lengths), np.int64)
        costs = np.zeros(len(lengths))
        order = pc.sort_indices(pretokens).to_numpy()
        short_idx = order[lengths[order] <= TRIE_DEPTH]
        data = np.frombuffer(pretokens.take(short_idx).buffers()[2], np.uint8)
        n_tokens[short_idx], costs[short_idx] = self._divide_sorted(
            data, lengths[short_idx]
        )
        for idx in np.flatnonzero(lengths > TRIE_DEPTH):
            n_tokens[idx], costs[idx] = self._divide_one(pretokens[idx].as_py())
        return n_tokens, costs

    def _divide_sorted(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a trie of the sorted pre-tokens breadth-first, computing the forward score once per node.

        Each node tracks the partial piece matches along its path: the state of each match, plus the cost and token
        count before it started. A pre-token's result comes from its terminal node.
        """
        n_tokens = np.zeros(len(lengths), np.int64)
        costs = np.zeros(len(lengths))
        starts = sizes_to_offsets(lengths)
        active = np.flatnonzero(lengths)
        node, depth = np.zeros(len(active), np.int64), 0
        n_open = np.array([1])
        state = np.array([0])
        prev_cost = np.array([0.0])
        prev_count = np.array([0])
        while len(active):
            byte = data[starts[active] + depth]
            node_starts = run_starts(node, byte)
            parent = node[node_starts]
            node = parent_indices(np.diff(node_starts, append=len(active)))
            inherited = concat_ranges(sizes_to_offsets(n_open)[parent], n_open[parent])
            child = parent_indices(n_open[parent])
            state = self._advance(state[inherited], byte[node_starts][child])
            prev_cost = prev_cost[inherited]
            prev_count = prev_count[inherited]

            total_cost = prev_cost + self._costs[state]
            best_cost = np.minimum.reduceat(
                total_cost, sizes_to_offsets(n_open[parent])[:-1]
            )
            best_idx = np.flatnonzero(total_cost == best_cost[child])
            best_count = prev_count[best_idx[run_starts(child[best_idx])]] + 1
            n_tokens[active], costs[active] = best_count[node], best_cost[node]

            is_valid = state >= 0
            n_open = np.bincount(child[is_valid], minlength=len(node_starts)) + 1
            ends = sizes_to_offsets(n_open - 1)[1:]
            state = np.insert(state[is_valid], ends, 0)
            prev_cost = np.insert(prev_cost[is_valid], ends, best_cost)
            prev_count = np.insert(prev_count[is_valid], ends, best_count)
            depth += 1
            has_more = lengths[active] > depth
            active, node = active[has_more], node[has_more]
        return n_tokens, costs

    def _advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the states after consuming one more byte, or -1 where no transition exists."""
        transition_keys = states * 256 + next_bytes
        next_states = np.searchsorted(self._steps, transition_keys, side="right") - 1
        return np.where(self._steps[next_states] == transition_keys, next_states, -1)

    def _divide_one(self, pretoken: bytes) -> tuple[int, float]:
        """Segment a single pre-token using the same recurrence as `_divide_sorted`."""
        n_tokens, best_cost, open_matches = 0, 0.0, []
        for byte in pretoken:
            candidates = [*open_matches, (0, best_cost, n_tokens)]
            open_matches = []
            best_cost = math.inf
            for state, prev_cost, prev_count in candidates:
                if transition := self._transitions.get(state * 256 + byte):
                    open_matches.append((transition[0], prev_cost, prev_count))
                    if prev_cost + transition[1] < best_cost:
                        n_tokens = prev_count + 1
                        best_cost = prev_cost + transition[1]
        return n_tokens, best_cost

    @cached_property
    def _transitions(self) -> dict[int, tuple[int, float]]:
        """Mapping from each transition key to its target state and cost."""
        return dict(
            zip(self._steps.tolist(), enumerate(self._costs[:-1].tolist()), strict=True)
        )
