"""SQL expressions for the `seqs` column of stored segments and for arrays of event codes."""

from __future__ import annotations

from playcut.functions.text import matches
from playcut.rules import CODE_LENGTH, CODE_PATTERN

_EVENT_PREFIX_PATTERN = rf"\A[0-9]{{1,18}}@{CODE_PATTERN}@"


def is_event_text(text: str) -> str:
    """Check whether an element of `seqs` has the format `millis@code@params`."""
    return matches(text, _EVENT_PREFIX_PATTERN)


def event_time(text: str) -> str:
    """Extract the timestamp from a well-formed event string."""
    return f"try_cast(substring_index({text}, '@', 1) AS bigint)"


def event_code(text: str) -> str:
    """Extract the code from a well-formed event string."""
    return f"substring({text}, instr({text}, '@') + 1, {CODE_LENGTH})"


def decode_event(text: str) -> str:
    """Parse a well-formed event string into a `(ts_ms, code, params)` struct."""
    params = f"substring({text}, instr({text}, '@') + {CODE_LENGTH + 2})"
    return f"struct({event_time(text)} AS ts_ms, {event_code(text)} AS code, {params} AS params)"


def map_events(seqs: str, element_expr: str) -> str:
    """Apply `element_expr` to each well-formed element in order. The expression refers to the element as `text`."""
    return f"transform(filter({seqs}, text -> {is_event_text('text')}), text -> {element_expr})"


def join_codes(codes: str) -> str:
    """Join an array of codes into a `>`-delimited string."""
    return f"array_join({codes}, '>')"


def count_occurrences(codes: str, code: str) -> str:
    """Count the occurrences of a value in an array."""
    return f"bigint(size({codes}) - size(array_remove({codes}, {code})))"


def ngrams(codes: str, length: int) -> str:
    """Return all n-grams of `length` consecutive codes, each formatted by `join_codes`."""
    starts = f"slice({codes}, 1, greatest(size({codes}) - {length - 1}, 0))"
    ngram = f"slice({codes}, place + 1, {length})"
    return f"transform({starts}, (start, place) -> {join_codes(ngram)})"


def adjacent_pairs(values: str) -> str:
    """Return all pairs of consecutive values as two-field structs."""
    n_pairs = f"greatest(size({values}) - 1, 0)"
    return f"arrays_zip(slice({values}, 1, {n_pairs}), slice({values}, 2, {n_pairs}))"
