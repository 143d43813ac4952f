"""A table of valid events, partitioned by event date, that handles late and duplicate deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from playcut.functions.events import EVENT_DATE, EVENT_SCHEMA
from playcut.functions.sql import named_columns
from playcut.operators.joins import checkpoint_and_measure
from playcut.operators.parsing import LogParser
from playcut.sources.scratch import checkpoint_with_totals
from playcut.sources.versioned import MergeTable

SCHEMA = f"{EVENT_SCHEMA}, delivered_on date, load_no int, event_date date"

_KEY = ["event_date", "line_id", "pos"]
_PAYLOAD_STRUCT = "struct(role, ts_ms, code, params)"
# The dates and line id range of a batch, used to prune reads. The date set is bounded by the number of calendar days.
_BOUNDS_AGGREGATES = {
    "dates": f"collect_set(string({EVENT_DATE}))",
    "first_id": "min(line_id)",
    "last_id": "max(line_id)",
}


class EventTable:
    """Events keyed by `line_id` and `pos`. A line's text determines its date, so a key never changes partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, SCHEMA, _KEY, partition_by=["event_date"])

    def read(self) -> DataFrame:
        """Return all events, including `delivered_on`, `load_no` and `event_date`."""
        return self.table.read()

    def load(self, lines: DataFrame, parser: LogParser, load_no: int) -> None:
        """Parse one delivery of log lines, which must include `delivered_on`, and upsert its events."""
        self.upsert(
            parser.events(lines, keep=["delivered_on"]).selectExpr(
                "*", f"{load_no:d} AS load_no"
            )
        )

    def upsert(self, events: DataFrame) -> None:
        """Insert new events and update changed ones, reading and writing only the affected date partitions."""
        incoming_df, bounds = checkpoint_with_totals(
            events.selectExpr("*", f"{EVENT_DATE} AS event_date"), **_BOUNDS_AGGREGATES
        )
        existing_events = checkpoint_and_measure(
            self._within(bounds).selectExpr(*_KEY, f"{_PAYLOAD_STRUCT} AS _stored")
        )
        changes = (
            incoming_df.join(existing_events.join_side(), _KEY, "left")
            .filter(f"_stored IS NULL OR _stored != {_PAYLOAD_STRUCT}")
            .selectExpr("*", "if(_stored IS NULL, 'inserted', 'updated') AS change")
        )
        self.table.apply(changes)

    def replace_lines(self, lines: DataFrame, events: DataFrame) -> None:
        """Replace all events of `lines` (a materialized DataFrame of `line_id` and `ts_ms`) with `events`."""
        existing_events = self._within(
            lines.agg(*named_columns(**_BOUNDS_AGGREGATES)).first()
        )
        events_to_replace = existing_events.join(
            checkpoint_and_measure(lines.select("line_id")).join_side(),
            "line_id",
            "left_semi",
        )
        self.table.replace(
            events_to_replace, events.selectExpr("*", f"{EVENT_DATE} AS event_date")
        )

    def daily_summary(self) -> DataFrame:
        """Count events, distinct roles, late-arriving events and distinct loads per event date."""
        daily_aggs = named_columns(
            n_events="sum(events)",
            n_roles="count(DISTINCT role)",
            n_late="sum(late)",
            n_loads="int(count(DISTINCT load_no))",
        )
        return (
            self.read()
            .groupBy("event_date", "role", "load_no")
            .agg(
                *named_columns(
                    events="count(*)", late="count_if(delivered_on > event_date)"
                )
            )
            .groupBy("event_date")
            .agg(*daily_aggs)
        )

    def _within(self, bounds: Row) -> DataFrame:
        """Read the events within `bounds`. Dates prune partitions, and the id range skips other deliveries' files."""
        is_in_id_range = col("line_id").between(
            lit(bounds.first_id), lit(bounds.last_id)
        )
        return self.read().filter(
            col("event_date").isin([*map(date.fromisoformat, bounds.dates)])
            & is_in_id_range
        )
