"""Prefix doubling over Arrow batches, for histories small enough to fit in a single task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = """role string, n_events bigint, longest bigint, first_seq_no bigint, n_occurrences bigint,
    codes array<string>, repeat_share double"""


class _RecurringRuns:
    """Track recurring runs in concatenated histories, with one current run length per history.

    Attributes:
        lengths: Run length for each history, or 0 if no code recurs.
        names: Id of the run starting at each position (the index of its first occurrence), or -1 if it doesn't recur.
    """

    def __init__(self, role_indices: np.ndarray, codes: np.ndarray) -> None:
        self._owners = role_indices
        self._ends = np.cumsum(np.bincount(role_indices))
        self.lengths = np.zeros(len(self._ends), np.int64)
        self.names = np.full(len(role_indices), -1)
        positions = np.flatnonzero(codes >= 0)
        self._adopt(positions, role_indices[positions], codes[positions], 1)

    def lengthen(self, step: int) -> None:
        """Extend runs of at least `step` codes by `step`, in histories where an extended run still recurs."""
        positions = np.flatnonzero(self.names >= 0)
        role_indices = self._owners[positions]
        positions = positions[
            (self.lengths[role_indices] >= step)
            & (positions + step < self._ends[role_indices])
        ]
        positions = positions[self.names[positions + step] >= 0]
        self._adopt(
            positions, self.names[positions], self.names[positions + step], step
        )

    def n_covered(self, length: int) -> np.ndarray:
        """Count the positions covered by runs in each history, or 0 if its run length is not `length`."""
        starts = np.flatnonzero(
            (self.names >= 0) & (self.lengths == length)[self._owners]
        )
        is_covered = np.zeros(len(self.names), bool)
        for offset in range(length):
            is_covered[starts + offset] = True
        return np.bincount(self._owners[is_covered], minlength=len(self.lengths))

    def _adopt(
        self,
        positions: np.ndarray,
        prefix_ids: np.ndarray,
        suffix_ids: np.ndarray,
        step: int,
    ) -> None:
        pair_keys = prefix_ids * len(self.names) + suffix_ids
        _, first_indices, inverse, counts = np.unique(
            pair_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_recurring = counts[inverse] > 1
        is_extended = (
            np.bincount(
                self._owners[positions[is_recurring]], minlength=len(self.lengths)
            )
            > 0
        )
        self.names[is_extended[self._owners]] = -1
        self.names[positions[is_recurring]] = positions[
            first_indices[inverse[is_recurring]]
        ]
        self.lengths[is_extended] += step


def describe_repeats(
    telling_level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-role repeat statistics matching `SCHEMA` from `(role, code)` batches sorted by role and time.

    `repeat_share` only counts recurring runs of at least `2**telling_level` codes.
    """
    for table in _rebatch_by_role(batches):
        roles, codes = (column.combine_chunks() for column in table.columns)
        role_indices = _encode_roles(roles)
        positions = np.arange(len(roles))
        runs = _RecurringRuns(
            role_indices,
            np.where(
                roles.is_valid(), codes.dictionary_encode().indices.fill_null(-1), -1
            ),
        )
        for level in range(telling_level):
            runs.lengthen(2**level)
        step = 2**telling_level
        n_repeated = runs.n_covered(step)
        while runs.lengths.max() >= step:
            runs.lengthen(step)
            step *= 2
        while step := step // 2:
            runs.lengthen(step)

        n_events = np.bincount(role_indices)
        no_repeats = runs.lengths == 0
        role_starts = np.cumsum(n_events) - n_events
        run_starts = np.minimum.reduceat(
            np.where(runs.names >= 0, positions, len(positions)), role_starts
        )
        in_first_run = (positions >= run_starts[role_indices]) & (
            positions < (run_starts + runs.lengths)[role_indices]
        )
        offsets = pa.array(np.concatenate([[0], np.cumsum(runs.lengths)]), pa.int32())
        output_columns = {
            "role": roles.take(role_starts),
            "n_events": n_events,
            "longest": runs.lengths,
            "first_seq_no": pa.array(run_starts - role_starts + 1, mask=no_repeats),
            "n_occurrences": pa.array(
                np.add.reduceat(
                    runs.names == run_starts[role_indices], role_starts, dtype=int
                ),
                mask=no_repeats,
            ),
            "codes": pa.ListArray.from_arrays(
                offsets, codes.filter(in_first_run), mask=pa.array(no_repeats)
            ),
            "repeat_share": n_repeated / n_events,
        }
        yield pa.record_batch(output_columns)


def _rebatch_by_role(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables so that no role is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        role_indices = _encode_roles(batch["role"])
        if last_role_start := int(np.searchsorted(role_indices, role_indices[-1])):
            buffer.append(batch[:last_role_start])
        if buffer and buffer[-1]["role"][-1] != batch["role"][-1]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch[last_role_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_roles(roles: pa.Array) -> np.ndarray:
    return (
        roles.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
