"""Frequent sequential pattern mining over the event codes of segments, with gaps allowed.

Patterns grow one code at a time, as in PrefixSpan (Pei et al., 2001): in a segment that contains a frequent
prefix, each distinct code after the earliest match is a candidate extension. Unlike Spark ML's implementation,
this one never collects a prefix's projected database into a single task. Segments stay in their partitions,
and only counts are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from playcut.functions.sequences import join_codes
from playcut.functions.sql import named_columns
from playcut.operators.joins import join_lookup, checkpoint_and_measure
from playcut.rules import CODE_LENGTH
from playcut.sources.scratch import checkpoint


def mine_frequent_patterns(
    sequences: DataFrame, one_in: int = 20, max_length: int = 4
) -> DataFrame:
    """Find patterns of 2 to `max_length` codes with support of at least 1 / `one_in` among each kind's segments."""
    if max_length < 2:
        raise ValueError("a pattern has at least two codes")
    projected = _deduplicate_sequences(sequences)
    pattern_cols: list[str] = []
    patterns_by_length: list[DataFrame] = []
    for code_col in (f"code_{i}" for i in range(max_length)):
        pattern_cols.append(code_col)
        candidates = projected.selectExpr(
            "*", f"explode(array_distinct(rest)) AS {code_col}"
        )
        counts = candidates.groupBy("kind", "n_all", *pattern_cols).agg(
            *named_columns(n_segments="sum(copies)")
        )
        frequent_patterns = checkpoint_and_measure(
            counts.filter(f"n_segments * {one_in:d} >= n_all")
        )
        patterns_by_length.append(
            _format_patterns(frequent_patterns.rows, pattern_cols)
        )

        projected = join_lookup(
            candidates,
            frequent_patterns,
            ["kind", *pattern_cols],
            ["segment_id"],
            "left_semi",
        ).selectExpr(
            "* EXCEPT (rest)",
            f"slice(rest, int(array_position(rest, {code_col})) + 1, size(rest)) AS rest",
        )
    return reduce(DataFrame.union, patterns_by_length[1:])


def _deduplicate_sequences(sequences: DataFrame) -> DataFrame:
    """Return distinct sequences as integer arrays (`rest`) with their count (`copies`) and per-kind total (`n_all`)."""
    by_sequence = sequences.selectExpr(
        "segment_id", "kind", "cast(codes AS array<int>) AS rest"
    ).groupBy("kind", "rest")
    deduped = by_sequence.agg(
        *named_columns(segment_id="min(segment_id)", copies="count(*)")
    )
    # Each row explodes into hundreds of patterns, so small partitions must not be coalesced.
    deduped = checkpoint(
        deduped.repartition(
            int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    )
    return join_lookup(
        deduped,
        deduped.groupBy("kind").agg(*named_columns(n_all="sum(copies)")),
        ["kind"],
        ["segment_id"],
    )


def _format_patterns(
    frequent_patterns: DataFrame, pattern_cols: list[str]
) -> DataFrame:
    padded_codes = ", ".join(
        f"lpad(string({code_col}), {CODE_LENGTH}, '0')" for code_col in pattern_cols
    )
    return frequent_patterns.selectExpr(
        *(
            "kind",
            f"{join_codes(f'array({padded_codes})')} AS pattern",
            f"{len(pattern_cols)} AS n_codes",
        ),
        *("n_segments", "n_segments / n_all AS support"),
    )
