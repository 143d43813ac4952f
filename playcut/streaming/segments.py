"""Streaming jobs that update segments incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.events import EVENT_DATE, EVENT_SCHEMA
from playcut.functions.sql import named_columns
from playcut.operators.joins import checkpoint_and_measure
from playcut.operators.parsing import LogParser
from playcut.operators.slicing import SlicePlan
from playcut.plans.segment_store import SegmentStore
from playcut.plans.segment_table import SegmentTable
from playcut.sources.files import child
from playcut.sources.versioned import AppendTable
from playcut.streaming.job import StreamJob


class ContinuousSegmentation(StreamJob):
    """Runs the full pipeline as a stream: quarantine, code counts, and personal and team segments. See `SegmentStore`."""

    def __init__(self, spark: SparkSession, path: str, parser: LogParser) -> None:
        super().__init__(spark, path)
        self.store = SegmentStore(spark, path, parser)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.load(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.store.read()


class GradeSegments(StreamJob):
    """Stores each grade's segment, including team play, as soon as the role's next grade arrives.

    Late events backfill or split the stored segments; see `SegmentTable`.
    """

    def __init__(self, spark: SparkSession, path: str, parser: LogParser) -> None:
        super().__init__(spark, path)
        self.parser = parser
        self.events = AppendTable(
            spark,
            child(path, "events"),
            f"{EVENT_SCHEMA}, event_date date",
            ["event_date"],
        )
        self.segments = SegmentTable(spark, child(path, "segments"), parser.rules)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return self.parser.events(lines_df).selectExpr(
            "*", f"{EVENT_DATE} AS event_date"
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append(batch_df, batch_id)
        affected_roles_df = (
            self.events.read(after=batch_id - 1)
            .groupBy("role")
            .agg(*named_columns(since_ms="min(ts_ms)"))
        )
        self.segments.update(
            checkpoint_and_measure(affected_roles_df),
            self.events.read(),
            _classify_by_grade,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.segments.read().select(
            "opens_at.line_id", "opens_at.pos", "role", "mark", "end_ms", "seqs"
        )


def _classify_by_grade(events: DataFrame, slicing: SlicePlan) -> DataFrame:
    return slicing.spread(events).selectExpr(
        "*", "'grade' AS kind", "starts_grade AS is_marker", "grade AS mark"
    )
