"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a span of words is its minimum k-gram hash. Identical spans have identical fingerprints, so there are
no false negatives. Adjacent spans usually share one, so a document has about a quarter as many fingerprints as words.
Documents and benchmark items are joined on fingerprint, and only the matches are expanded to full windows and compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.llm.batches import (
    to_list_array,
    parent_indices,
    apply_text_kernel,
    concat_ranges,
    run_starts,
    to_struct_array,
)
from playcut.llm.documents import PLAIN_WORD, ROW_KEY, with_findings
from playcut.llm.word_hashes import TokenizedTexts
from playcut.operators.joins import SizedTable, join_lookup, checkpoint_and_measure
from playcut.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_WINDOWS_SCHEMA = (
    "array<struct<start: bigint, length: bigint, content: bigint, fingerprint: bigint>>"
)
_CANDIDATES_SCHEMA = f"n_words bigint, windows {_WINDOWS_SCHEMA}"

_WORDS_COVERED = """
    aggregate(spans, named_struct('reach', 0L, 'total', 0L), (seen, span) -> named_struct(
        'reach', greatest(seen.reach, span.end),
        'total', seen.total + greatest(span.end - greatest(span.start, seen.reach), 0))).total"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Find all occurrences of windows from benchmark items `(item_id, text)` in documents `(doc_id, text)`.

    A window is `window` consecutive words of an item, or the entire item if it is shorter. Words are compared by
    64-bit hash, ignoring ASCII case and punctuation. Null text has no words. Each document row produces one result,
    including duplicates and null ids. Items with the same id count as one; items with a null id match but are not listed.
    Texts are never truncated, other columns are ignored, and an empty benchmark produces no matches.

    Returns:
        `doc_id`, `n_words`, `spans` (end-exclusive word offsets of the matched windows), `n_hit` (the number of words
        they cover), `item_ids` (sorted strings), and `contaminated` (true if the document has a match and at
        least `min_hit_percent` percent of its words are covered).
    """
    scanned, hits = _scan(docs, benchmark, window, min_hit_percent)
    return scanned.join(hits, "row_key", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(contaminated, false) AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    _, hits = _scan(docs, benchmark, window, min_hit_percent)
    flagged_docs, flag_column = with_findings(docs, hits.filter("contaminated"), "true")
    return flagged_docs.filter(f"{flag_column} IS NULL").drop(flag_column)


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, min_hit_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return `(row_key, doc_id, n_words)` for all documents, and the aggregated hits for each matching `row_key`."""
    if window < 1:
        raise ValueError("a window holds at least one word")
    windows_column = apply_text_kernel(
        partial(_extract_item_windows, window), _WINDOWS_SCHEMA, "text"
    ).alias("windows")
    benchmark_windows = materialize(
        benchmark.select("item_id", windows_column)
    ).selectExpr("item_id", "inline(windows)")
    lengths = sorted(
        benchmark_windows.selectExpr("collect_set(length)").first()[0]
    ) or [window]
    benchmark_fingerprints = checkpoint_and_measure(
        benchmark_windows.select("fingerprint").distinct()
    )
    candidates = materialize(
        _find_candidate_windows(
            docs.select("doc_id", "text"), benchmark_fingerprints, lengths
        )
    )

    items_by_hash = benchmark_windows.groupBy("content").agg(
        *named_columns(item_ids="sort_array(collect_set(string(item_id)))")
    )
    matched_windows = join_lookup(
        candidates.selectExpr("row_key", "n_words", "inline(windows)"),
        items_by_hash,
        ["content"],
        ["row_key"],
    )
    agg_exprs = named_columns(
        spans="sort_array(collect_set(struct(start, start + length AS end)))",
        item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
    )
    hits = (
        matched_windows.groupBy("row_key", "n_words")
        .agg(*agg_exprs)
        .selectExpr("*", f"{_WORDS_COVERED} AS n_hit")
        .selectExpr(
            "* EXCEPT (n_words)",
            f"100 * n_hit >= {min_hit_percent:d} * n_words AS contaminated",
        )
    )
    return candidates.drop("windows"), hits


def _find_candidate_windows(
    texts: DataFrame, sought: SizedTable, lengths: Sequence[int]
) -> DataFrame:
    """Return each document's windows that match a benchmark fingerprint, as `(row_key, doc_id, n_words, windows)`.

    If the benchmark fingerprints in `sought` are small enough to broadcast, the join runs map-side. The texts are
    then read once and never shuffled, regardless of how many match.
    """
    if sought.is_small:
        sorted_fingerprints = np.sort(sought.rows.toArrow()["fingerprint"].to_numpy())
        candidates = apply_text_kernel(
            partial(_match_and_expand_fingerprints, lengths, sorted_fingerprints),
            _CANDIDATES_SCHEMA,
            "text",
        )
    else:
        texts, shared_column = with_findings(
            texts, _find_shared_fingerprints(texts, sought, lengths), "shared"
        )
        candidates = apply_text_kernel(
            partial(_expand_fingerprints, lengths),
            _CANDIDATES_SCHEMA,
            "text",
            shared_column,
        )
    return texts.select(
        *named_columns(row_key=ROW_KEY), "doc_id", candidates.alias("found")
    ).select("row_key", "doc_id", "found.*")


def _find_shared_fingerprints(
    texts: DataFrame, sought: SizedTable, lengths: Sequence[int]
) -> DataFrame:
    """Return the fingerprints each document shares with any benchmark item, as `(row_key, shared)`."""
    fingerprints_column = apply_text_kernel(
        partial(_winnow, lengths), "array<bigint>", "text"
    ).alias("fingerprints")
    doc_fingerprints = materialize(
        texts.select(*named_columns(row_key=ROW_KEY), fingerprints_column)
    )
    exploded = doc_fingerprints.selectExpr(
        "row_key", "explode_outer(fingerprints) AS fingerprint"
    )
    shared = join_lookup(exploded, sought, ["fingerprint"], ["row_key"], "left_semi")
    return shared.groupBy("row_key").agg(
        *named_columns(shared="collect_set(fingerprint)")
    )


def _stretch(length: int) -> int:
    """Return how many words of a window to fingerprint. Short lengths round down to a power of two to save passes."""
    return WINDOW_WORDS if length >= WINDOW_WORDS else 1 << (length.bit_length() - 1)


def _compute_fingerprints(
    words: TokenizedTexts, span_length: int, starts: np.ndarray
) -> np.ndarray:
    """Return the minimum k-gram hash within the `span_length` words from each start offset."""
    k = span_length // 2 + 1
    kgram_hashes = words.run_hashes(k).view(np.int64)
    n_positions = max(len(kgram_hashes) - (span_length - k), 0)
    return reduce(
        np.minimum,
        (
            kgram_hashes[shift : shift + n_positions]
            for shift in range(span_length - k + 1)
        ),
    )[starts]


def _winnow(lengths: Sequence[int], texts: pa.Array) -> pa.Array:
    """Return each text's fingerprints with consecutive duplicates removed."""
    words = TokenizedTexts(texts, PLAIN_WORD)
    results = []
    for span_length in sorted({_stretch(length) for length in lengths}):
        starts, n_spans = words.runs(span_length)
        text_indices = parent_indices(n_spans)
        fingerprints = _compute_fingerprints(words, span_length, starts)
        change_indices = run_starts(text_indices, fingerprints)
        results.append(
            (text_indices[change_indices], pa.array(fingerprints[change_indices]))
        )
    return _group_by_text(results, len(texts))


def _extract_item_windows(window: int, texts: pa.Array) -> pa.Array:
    """Extract all windows from each benchmark item."""
    words = TokenizedTexts(texts, PLAIN_WORD)
    results = []
    for length in range(1, window + 1):
        n_windows = np.where(
            np.minimum(words.counts, window) == length, words.counts - length + 1, 0
        )
        text_indices = parent_indices(n_windows)
        starts = concat_ranges(words.firsts, n_windows)
        fingerprints = _compute_fingerprints(words, _stretch(length), starts)
        results.append(
            (
                text_indices,
                _build_windows(words, length, text_indices, starts, fingerprints),
            )
        )
    return _group_by_text(results, len(texts))


def _match_and_expand_fingerprints(
    lengths: Sequence[int], sought: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Look up each text's fingerprints in the sorted `sought` array and pass the matches to `_expand_fingerprints`."""
    winnowed = _winnow(lengths, texts)
    text_indices = pc.list_parent_indices(winnowed).to_numpy()
    fingerprints = winnowed.flatten().to_numpy()
    positions = sought.searchsorted(fingerprints)
    in_bounds = np.flatnonzero(positions < len(sought))
    hits = in_bounds[sought[positions[in_bounds]] == fingerprints[in_bounds]]
    return _expand_fingerprints(
        lengths,
        texts,
        to_list_array(
            np.bincount(text_indices[hits], minlength=len(texts)), fingerprints[hits]
        ),
    )


def _expand_fingerprints(
    lengths: Sequence[int], texts: pa.Array, shared: pa.Array
) -> pa.Array:
    """Return each text's word count and the windows whose fingerprint is `shared` with a benchmark item."""
    matched_text_indices = np.flatnonzero(pc.list_value_length(shared).fill_null(0))
    words = TokenizedTexts(texts.take(matched_text_indices), PLAIN_WORD)
    results = []
    for length in lengths:
        starts, n_windows = words.runs(length)
        fingerprints = _compute_fingerprints(words, _stretch(length), starts)
        is_hit = np.isin(fingerprints, shared.flatten().to_numpy())
        text_indices = parent_indices(n_windows)[is_hit]
        results.append(
            (
                matched_text_indices[text_indices],
                _build_windows(
                    words, length, text_indices, starts[is_hit], fingerprints[is_hit]
                ),
            )
        )
    return to_struct_array(
        n_words=TokenizedTexts(texts, PLAIN_WORD).counts,
        windows=_group_by_text(results, len(texts)),
    )


def _build_windows(
    words: TokenizedTexts,
    length: int,
    text_indices: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.Array:
    return to_struct_array(
        start=starts - words.firsts[text_indices],
        length=np.full(len(starts), length),
        content=words.run_hashes(length, starts).view(np.int64),
        fingerprint=fingerprints,
    )


def _group_by_text(
    indexed_values: Sequence[tuple[np.ndarray, pa.Array]], n_texts: int
) -> pa.Array:
    """Group the values from `(text_indices, values)` pairs into one list per text."""
    index_arrays, value_arrays = zip(*indexed_values, strict=True)
    text_indices = np.concatenate(index_arrays)
    sorted_values = pa.concat_arrays(value_arrays).take(
        np.argsort(text_indices, kind="stable")
    )
    return to_list_array(np.bincount(text_indices, minlength=n_texts), sorted_values)
