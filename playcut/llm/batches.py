"""Helpers for running vectorized kernels over a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

CHUNK_BYTES = 2**20


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *input_exprs: str,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF to the SQL `input_exprs`, the first of which must evaluate to a string.

    Each call receives about `piece_bytes` of whole texts. They are valid UTF-8, with nulls replaced by empty strings.
    """

    def apply_in_chunks(*arrays):
        results = [
            kernel(*(array[chunk] for array in arrays))
            for chunk in chunk_slices(arrays[0], piece_bytes)
        ]
        return pa.concat_arrays(results)

    text_expr, *other_exprs = input_exprs
    return arrow_udf(apply_in_chunks, return_type)(
        *map(expr, [f"make_valid_utf8(coalesce({text_expr}, ''))", *other_exprs])
    )


def chunk_slices(texts: pa.Array, piece_bytes: int) -> list[slice]:
    """Return slices that split an array of non-null texts into consecutive chunks of about `piece_bytes` each."""
    chunk_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // piece_bytes
    return [
        slice(start, end)
        for start, end in pairwise([*run_starts(chunk_ids), len(texts)])
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no key spans two batches. Each key must have few rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        last_group_start = run_starts(combined[key].to_numpy())[-1]
        if last_group_start:
            yield combined[:last_group_start]
        buffered = [combined[last_group_start:]]
    yield from buffered


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from list sizes and flattened values."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()
