"""Detect repeated runs of event codes within each role's history using prefix doubling.

Each run of 1, 2, 4, 8, ... codes gets an id (`name`) derived from the ids of its two halves. A run recurs if its id
appears more than once for the role. Only recurring runs are extended, so the tables shrink as the runs grow. The longest
run is then assembled from these lengths in descending order. A run of a million events takes twenty doublings.

Normal-sized histories are shuffled once and processed within a task. Hot (skewed) roles are never collected into one
task: every step is instead a join on role and position.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playcut.analytics.recurring_runs import SCHEMA, describe_repeats
from playcut.functions.sequences import join_codes
from playcut.functions.sql import named_columns
from playcut.operators.joins import join_lookup
from playcut.operators.scan import row_number, scan
from playcut.operators.slicing import SlicePlan
from playcut.plans.history import ROLE_KEY
from playcut.sources.scratch import materialize

# A run needs at least 2**MIN_SIGNIFICANT_LEVEL codes to count towards `repeat_share`.
MIN_SIGNIFICANT_LEVEL = 3


def find_self_repeats(events: DataFrame, slicing: SlicePlan) -> DataFrame:
    """Find each role's `longest` recurring run of codes and the share of its events that are repeated.

    Ties are broken by earliest start. `first_seq_no`, `n_occurrences` and `codes` describe that run and are null
    if no code recurs. Occurrences may overlap. `repeat_share` is the fraction of the role's events covered by a
    recurring run of at least eight codes.
    """
    non_hot_events = slicing.spread(slicing.whole_rows(events)).sortWithinPartitions(
        "role", *slicing.order
    )
    repeats = non_hot_events.select("role", "code").mapInArrow(
        partial(describe_repeats, MIN_SIGNIFICANT_LEVEL), SCHEMA
    )
    repeats = repeats.withColumn("codes", expr(join_codes("codes")))
    return (
        repeats.unionByName(_find_repeats_with_joins(slicing.hot_rows(events), slicing))
        if slicing.has_hot_keys
        else repeats
    )


def _find_repeats_with_joins(events: DataFrame, slicing: SlicePlan) -> DataFrame:
    """Compute `find_self_repeats` with distributed joins, which scale to histories of any length."""
    history = materialize(
        scan(events, slicing, place=row_number()).select("role", "place", "code")
    )
    levels = [
        _filter_recurring_runs(
            history.selectExpr("role", "place", "1L AS length", "binary(code) AS name")
        )
    ]
    while len(levels) <= MIN_SIGNIFICANT_LEVEL or not levels[-1].isEmpty():
        levels.append(_filter_recurring_runs(_extend_runs(levels[-1], levels[-1])))

    covered_positions = levels[MIN_SIGNIFICANT_LEVEL].selectExpr(
        "role", "explode(sequence(place, place + length - 1)) AS place"
    )
    repeat_counts = (
        covered_positions.distinct()
        .groupBy("role")
        .agg(*named_columns(n_repeated="count(*)"))
    )
    return (
        history.groupBy("role")
        .agg(*named_columns(n_events="count(*)"))
        .join(
            _summarize_longest_runs(_find_longest_runs(levels), history), "role", "left"
        )
        .join(repeat_counts, "role", "left")
        .selectExpr(
            *(
                "role",
                "n_events",
                "coalesce(length, 0) AS longest",
                "first_seq_no",
                "n_occurrences",
                "codes",
            ),
            "coalesce(n_repeated, 0) / n_events AS repeat_share",
        )
    )


def _extend_runs(runs: DataFrame, extensions: DataFrame) -> DataFrame:
    """Concatenate each run `(role, place, length, name)` with the extension directly after it, dropping unmatched runs."""
    next_runs = extensions.selectExpr(
        "role", "place AS next_place", "length AS next_length", "name AS next_name"
    )
    return (
        runs.selectExpr("*", "place + length AS next_place")
        .join(next_runs, ["role", "next_place"])
        .selectExpr(
            "role",
            "place",
            "length + next_length AS length",
            "unhex(md5(concat(name, next_name))) AS name",
        )
    )


def _filter_recurring_runs(runs: DataFrame) -> DataFrame:
    runs = materialize(runs)
    recurring_ids = runs.groupBy("role", "name").count().filter("count > 1")
    return materialize(
        join_lookup(
            runs, recurring_ids, ["role", "name"], ["place"], "left_semi"
        ).select(*runs.columns)
    )


def _find_longest_runs(levels: list[DataFrame]) -> DataFrame:
    """Return all occurrences of each role's longest recurring runs."""
    longest_runs = levels[-1]
    for level in reversed(levels[:-1]):
        candidates = (
            _filter_recurring_runs(_extend_runs(longest_runs, level))
            .union(longest_runs)
            .union(level)
        )
        max_lengths = candidates.groupBy("role").agg(
            *named_columns(length="max(length)")
        )
        longest_runs = materialize(
            join_lookup(candidates, max_lengths, ["role", "length"], ["place"]).select(
                *level.columns
            )
        )
    return longest_runs


def _summarize_longest_runs(longest_runs: DataFrame, history: DataFrame) -> DataFrame:
    """Return the earliest of each role's longest runs, with its occurrence count and codes."""
    earliest_runs = (
        longest_runs.groupBy("role", "name", "length")
        .agg(*named_columns(first_seq_no="min(place)", n_occurrences="count(*)"))
        .groupBy("role")
        .agg(*named_columns(run="min(struct(first_seq_no, n_occurrences, length))"))
        .select("role", "run.*")
    )
    run_events = join_lookup(history, earliest_runs, ROLE_KEY, ["place"]).filter(
        "place - first_seq_no BETWEEN 0 AND length - 1"
    )
    codes_expr = join_codes("sort_array(collect_list(struct(place, code))).code")
    return run_events.groupBy(*earliest_runs.columns).agg(
        *named_columns(codes=codes_expr)
    )
