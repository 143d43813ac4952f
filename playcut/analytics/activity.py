"""Activity volume and pace metrics: exact subtotals, plus sketches where exact counts would be expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.analytics.roles import select_ordered_codes, with_gaps
from playcut.functions.events import EVENT_DATE
from playcut.functions.sequences import join_codes
from playcut.functions.sql import named_columns
from playcut.operators.scan import runs
from playcut.operators.slicing import SlicePlan
from playcut.sources.files import marked_writer

# 2**14 registers: about 8 kB per sketch, for a standard error below 1 percent.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 2_000
DAYS_PER_WEEK = 7
# Per-task frequent-items sketches are first merged into this many groups, so no single task has to merge them all.
SKETCH_GROUPS = 256


def rollup_activity(split_events: DataFrame) -> DataFrame:
    """Count events and distinct roles, overall and in team play, by day and server with all subtotals.

    Grouping sets multiply rows, so events are pre-aggregated by role, day and server.
    """
    by_role_day_server = split_events.groupBy(
        "role", *named_columns(event_date=EVENT_DATE), "server_name"
    )
    levels = [["event_date", "server_name"], ["event_date"], ["server_name"], []]
    sum_aggs = named_columns(
        n_events="sum(n_events)", n_team_events="sum(n_team_events)"
    )
    return (
        by_role_day_server.agg(
            *named_columns(n_events="count(*)", n_team_events="count_if(is_team)")
        )
        .groupingSets([["role", *level] for level in levels], "role", *levels[0])
        .agg(
            *named_columns(
                level="elt(int(grouping_id()) + 1, 'day_server', 'day', 'server', 'all')"
            ),
            *sum_aggs,
        )
        .groupBy("level", *levels[0])
        .agg(
            *sum_aggs,
            *named_columns(
                n_roles="count(*)", n_team_roles="count_if(n_team_events > 0)"
            ),
        )
    )


def write_daily_sketches(events: DataFrame, path: str) -> DataFrame:
    """Write one row per date with the event count and a HyperLogLog sketch of roles, then read the result back."""
    daily_aggs = named_columns(
        n_events="count(*)", roles=f"hll_sketch_agg(role, {SKETCH_PRECISION})"
    )
    daily_sketches = events.groupBy(*named_columns(event_date=EVENT_DATE)).agg(
        *daily_aggs
    )
    marked_writer(daily_sketches).parquet(path)
    return events.sparkSession.read.schema(daily_sketches.schema).parquet(path)


def estimate_active_roles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct role counts from daily sketches."""
    estimate_aggs = named_columns(
        n_events="sum(n_events) FILTER (WHERE days_later = 0)",
        day_roles="hll_sketch_estimate(hll_union_agg(roles) FILTER (WHERE days_later = 0))",
        week_roles="hll_sketch_estimate(hll_union_agg(roles))",
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS days_later"
        )
        .groupBy(*named_columns(event_date="date_add(event_date, days_later)"))
        .agg(*estimate_aggs)
        .filter("n_events IS NOT NULL")
    )


def estimate_gap_quantiles(events: DataFrame, slicing: SlicePlan) -> DataFrame:
    """Estimate the p50, p90 and p99 of the time since the previous event per code, using mergeable summaries."""
    quantiles_expr = (
        f"percentile_approx(gap_ms, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        with_gaps(select_ordered_codes(events, slicing), slicing)
        .filter("gap_ms IS NOT NULL")
        .groupBy("code")
        .agg(*named_columns(n_gaps="count(*)", quantiles=quantiles_expr))
        .selectExpr(
            "code",
            "n_gaps",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p90_ms",
            "quantiles[2] AS p99_ms",
        )
    )


def estimate_frequent_runs(
    events: DataFrame, slicing: SlicePlan, length: int = 4, one_in: int = 1000
) -> DataFrame:
    """Find runs of consecutive codes (n-grams) with a relative frequency of at least 1 / `one_in`.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are merged. Tracking 16 * `one_in`
    items bounds the estimation error at 25% of the threshold, so filtering at 75% of the threshold returns
    every frequent run and none below half the threshold.
    """
    max_items_tracked = 16 * one_in
    return (
        runs(select_ordered_codes(events, slicing), slicing, "code", length)
        .selectExpr(
            f"{join_codes('run')} AS codes",
            f"spark_partition_id() % {SKETCH_GROUPS} AS part",
        )
        .groupBy("part")
        .agg(
            *named_columns(
                sketch=f"approx_top_k_accumulate(codes, {max_items_tracked:d})",
                n="count(*)",
            )
        )
        # Unlike a global aggregate, grouping by a constant key returns no row when there are no sketches to combine.
        .groupBy(*named_columns(whole="true"))
        .agg(
            *named_columns(
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked:d})",
                n_total="sum(n)",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in:d})) AS (codes, n_estimate)",
            "n_total",
        )
        .filter(f"4 * {one_in:d} * n_estimate >= 3 * n_total")
    )
