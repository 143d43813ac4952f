"""Map analytics: enter events, visits, occupancy and team map timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.events import EVENT_ORDER
from playcut.functions.sql import named_columns
from playcut.operators.scan import next_non_null, forward_fill, running_sum, scan
from playcut.operators.slicing import SlicePlan, checkpoint_and_slice
from playcut.operators.team_play import IS_MOVE, is_team_size
from playcut.plans.history import History
from playcut.rules import Rules

# Wrap the value in a struct so that a leave event's null overwrites the previous map during forward fill.
_MAP_AFTER_MOVE = (
    f"if({IS_MOVE}, struct(if(is_enter, map_code, NULL) AS map_code), NULL)"
)


def count_visitors(annotated_events: DataFrame) -> DataFrame:
    """Count enter events and distinct roles for each entered map."""
    enters_by_map = annotated_events.filter("is_enter").groupBy("map_code")
    return enters_by_map.agg(
        *named_columns(n_enters="count(*)", n_roles="count(DISTINCT role)")
    )


def profile_sizes(annotated_events: DataFrame, rules: Rules) -> DataFrame:
    """Group maps by enter count and return the map count, single-role map count and mean time span."""
    map_aggs = named_columns(
        n_enters="count(*)",
        is_solo="min(role) = max(role)",
        span_ms="max(ts_ms) - min(ts_ms)",
    )
    return (
        annotated_events.filter("is_enter")
        .groupBy("map_code")
        .agg(*map_aggs)
        .groupBy("n_enters")
        .agg(
            *named_columns(
                n_maps="count(*)",
                n_solo_maps="count_if(is_solo)",
                mean_span_ms="avg(span_ms)",
            )
        )
        .selectExpr("*", f"{is_team_size('n_enters', rules)} AS is_team_size")
    )


def with_grade_and_map(history: History) -> DataFrame:
    """Forward-fill the role's current `grade` and `map_code` onto every event, where known."""
    filled_events = scan(
        history.events,
        history.slicing,
        relevant=history.landmarks,
        level=forward_fill("if(starts_grade, struct(grade), NULL)"),
        place=forward_fill(_MAP_AFTER_MOVE),
    )
    return filled_events.selectExpr(
        "line_id",
        "pos",
        "role",
        "level.grade",
        "coalesce(map_code, place.map_code) AS map_code",
    )


def match_visits(moves: DataFrame, slicing: SlicePlan) -> DataFrame:
    """Return enter events with `enter_ms`, plus `leave_ms` if the role's next move in that map is a leave."""
    with_next_move = scan(
        moves, slicing, ["map_code"], _next=next_non_null("struct(is_enter, ts_ms)")
    )
    return with_next_move.filter("is_enter").selectExpr(
        "* EXCEPT (_next)",
        "ts_ms AS enter_ms",
        "if(_next.is_enter, NULL, _next.ts_ms) AS leave_ms",
    )


def compute_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Compute the completed visit count, total duration, peak occupancy and peak time per map type."""
    deltas = (
        visits.filter("map_id IS NOT NULL AND leave_ms > enter_ms")
        .selectExpr(
            "map_id",
            "leave_ms - enter_ms AS stay_ms",
            "stack(2, enter_ms, 1, leave_ms, -1) AS (at_ms, step)",
        )
        .groupBy("map_id", "at_ms")
        .agg(
            *named_columns(
                change="sum(step)",
                arrivals="count_if(step = 1)",
                stay_ms="sum(stay_ms) FILTER (WHERE step = 1)",
            )
        )
    )
    occupancy = scan(
        *checkpoint_and_slice(deltas, ["map_id"], ["at_ms"]),
        present=running_sum("change"),
    )
    return occupancy.groupBy("map_id").agg(
        *named_columns(n_visits="sum(arrivals)", total_ms="sum(stay_ms)"),
        *named_columns(
            peak="max(present)", peak_ms="min_by(at_ms, struct(-present, at_ms))"
        ),
    )


def build_team_timelines(history: History) -> DataFrame:
    """Collect all events in each team map into one list of `millis@role@code` entries, in event order.

    Move events carry the team map status into the scan, so town events, which can be a large share of the log,
    are filtered out before any join or aggregation by map.
    """
    columns = ["role", *EVENT_ORDER, "code"]
    moves = history.moves.selectExpr(
        *columns,
        "if(is_team_map, map_code, NULL) AS own_map",
        "struct(if(is_team_map AND is_enter, map_code, NULL) AS map_code) AS after_move",
    )
    events = (
        history.events.filter(f"NOT {IS_MOVE}")
        .select(*columns)
        .unionByName(moves, allowMissingColumns=True)
    )
    entry_expr = (
        f"struct({', '.join(EVENT_ORDER)}, concat_ws('@', ts_ms, role, code) AS text)"
    )
    timeline_aggs = named_columns(
        n_roles="bigint(size(collect_set(role)))",
        start_ms="min(ts_ms)",
        end_ms="max(ts_ms)",
        timeline=f"sort_array(collect_list({entry_expr})).text",
    )
    return (
        scan(events, history.slicing, relevant=moves, place=forward_fill("after_move"))
        .selectExpr(*columns, "coalesce(own_map, place.map_code) AS map_code")
        .filter("map_code IS NOT NULL")
        .groupBy("map_code")
        .agg(*timeline_aggs)
    )
