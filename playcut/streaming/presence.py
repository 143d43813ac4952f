"""Streaming jobs that track each role's map visits and play sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.clock import HOUR_MS, SESSION_GAP_MS, period_start, utc_date
from playcut.functions.events import EVENT_DATE
from playcut.functions.sql import named_columns
from playcut.operators.intervals import merge_intervals
from playcut.operators.joins import join_lookup, checkpoint_and_measure
from playcut.operators.parsing import LogParser
from playcut.operators.scan import forward_fill, scan
from playcut.operators.slicing import checkpoint_and_slice
from playcut.operators.team_play import annotate_events
from playcut.sources.files import child
from playcut.sources.scratch import checkpoint
from playcut.sources.versioned import AppendTable, MergeTable, build_min_date_filter
from playcut.streaming.job import StreamJob

_VISIT_KEY = ["role", "map_code"]


class MapVisits(StreamJob):
    """Matches each enter event to the next leave for the same role and map within `max_stay_ms`, or null if none yet.

    A stream-stream outer join would require a watermark, but a leave event can arrive days after its enter event.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        parser: LogParser,
        max_stay_ms: int = HOUR_MS,
    ) -> None:
        super().__init__(spark, path)
        self.parser = parser
        self.max_stay_ms = max_stay_ms
        base_schema = "line_id bigint, pos int, role string, map_code string"
        moves_schema = f"{base_schema}, ts_ms bigint, is_enter boolean, event_date date"
        self.moves = AppendTable(
            spark, child(path, "moves"), moves_schema, partition_by=["event_date"]
        )
        self.visits = MergeTable(
            spark,
            child(path, "visits"),
            f"{base_schema}, enter_ms bigint, leave_ms bigint",
            key=["line_id", "pos"],
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        rules = self.parser.rules
        moves_df = annotate_events(
            self.parser.events(lines_df, rules.move_codes), rules
        )
        return moves_df.selectExpr("*", f"{EVENT_DATE} AS event_date").select(
            *self.moves.columns
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.moves.append(batch_df, batch_id)
        max_stay_ms = self.max_stay_ms

        # Look back by `max_stay_ms` for enter events the new moves can affect, and ahead by the same for their leaves.
        grouped_moves = self.moves.read(after=batch_id - 1).groupBy(*_VISIT_KEY)
        bounds = checkpoint_and_measure(
            grouped_moves.agg(
                *named_columns(
                    from_ms=f"min(ts_ms) - {max_stay_ms:d}", to_ms="max(ts_ms)"
                )
            )
        )
        recent_df = self.moves.read().filter(
            build_min_date_filter("event_date", bounds.rows, "from_ms")
        )
        matched_df = join_lookup(recent_df, bounds, _VISIT_KEY, ["line_id"])
        candidates_df = matched_df.filter(
            f"ts_ms >= from_ms AND ts_ms <= to_ms + {max_stay_ms:d}"
        ).selectExpr("*", "-ts_ms AS backwards")

        candidates_df, descending_plan = checkpoint_and_slice(
            candidates_df, _VISIT_KEY, ["backwards", "is_enter", "line_id", "pos"]
        )
        paired_df = scan(
            candidates_df,
            descending_plan,
            next_leave=forward_fill("if(is_enter, NULL, ts_ms)"),
        )
        visits_df = paired_df.filter("is_enter AND ts_ms <= to_ms").selectExpr(
            "*",
            "ts_ms AS enter_ms",
            f"if(next_leave <= ts_ms + {max_stay_ms:d}, next_leave, NULL) AS leave_ms",
        )
        self.visits.upsert(visits_df, batch_id)

    def result(self) -> DataFrame:
        return self.visits.read()


class PlaySessions(StreamJob):
    """Sessionizes each role's events, splitting on gaps over `max_gap_ms`. Late events can extend or merge sessions.

    Only sessions are stored, not their events. Events in the same `max_gap_ms` time bucket always share a
    session, so each batch is pre-aggregated into partial sessions, which are merged with nearby stored sessions.
    The table is partitioned by end date, so partitions too old for the batch to affect are pruned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        parser: LogParser,
        max_gap_ms: int = SESSION_GAP_MS,
    ) -> None:
        super().__init__(spark, path)
        self.parser = parser
        self.max_gap_ms = max_gap_ms
        schema = "role string, start_ms bigint, end_ms bigint, n_events bigint, n_upgrades bigint, n_enters bigint"
        key = ["role", "start_ms", "end_date"]
        self.sessions = MergeTable(
            spark,
            child(path, "sessions"),
            f"{schema}, end_date date",
            key,
            ["end_date"],
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return self.parser.events(lines_df).select("role", "ts_ms", "code")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        rules, gap_ms = self.parser.rules, self.max_gap_ms
        count_exprs = {
            "n_events": "count(*)",
            "n_upgrades": f"count_if(code = '{rules.upgrade_code}')",
            "n_enters": f"count_if(code = '{rules.enter_code}')",
        }
        buckets = batch_df.groupBy(
            "role", *named_columns(period=period_start("ts_ms", gap_ms))
        )
        partials_df = checkpoint(
            buckets.agg(
                *named_columns(
                    start_ms="min(ts_ms)", end_ms="max(ts_ms)", **count_exprs
                )
            ).drop("period")
        )

        bounds = checkpoint_and_measure(
            partials_df.groupBy("role").agg(
                *named_columns(from_ms=f"min(start_ms) - {gap_ms:d}")
            )
        )
        partition_filter = build_min_date_filter("end_date", bounds.rows, "from_ms")
        matched_df = self.sessions.read(
            folders=partition_filter,
            pick=lambda df: join_lookup(df, bounds, ["role"], ["start_ms"]),
        )
        candidates_df = matched_df.filter("end_ms >= from_ms").drop("from_ms")
        merged_df = merge_intervals(
            candidates_df.drop("end_date").unionByName(partials_df),
            ["role"],
            list(count_exprs),
            gap_ms,
        )
        self.sessions.replace(
            candidates_df,
            merged_df.selectExpr("*", f"{utc_date('end_ms')} AS end_date"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_date")
