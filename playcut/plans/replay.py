"""Reprocess lines quarantined for unknown codes after the lookup table has been corrected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import named_columns
from playcut.operators.parsing import IS_VALID, LogParser, select_valid_events
from playcut.operators.rejects import IS_UNEXPECTED
from playcut.plans.event_table import EventTable
from playcut.session import run_concurrently
from playcut.sources.files import child
from playcut.sources.scratch import checkpoint
from playcut.sources.versioned import MergeTable

_LINEAGE_COLUMNS = ["delivered_on", "load_no"]
_RECORD_COLUMNS = ["line_id", "pos", "code", "role", "ts_ms", "errs"]


class ReplayableEvents:
    """An event table that quarantines lines with unknown codes, so they can be replayed without rereading the log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.events = EventTable(spark, child(path, "events"))
        schema = "line_id bigint, line string, delivered_on date, load_no int"
        self.quarantine = MergeTable(
            spark, child(path, "quarantine"), schema, key=["line_id"]
        )

    def load(self, lines: DataFrame, parser: LogParser, load_no: int = 1) -> None:
        """Store a batch's valid events and quarantine its lines with unknown codes."""
        unexpected = parser.records(lines).filter(IS_UNEXPECTED)
        rejected_lines = unexpected.selectExpr(
            "line_id", "line", "delivered_on", f"{load_no:d} AS load_no"
        ).distinct()
        store_events = partial(self.events.load, lines, parser, load_no)
        run_concurrently(
            self.spark, store_events, partial(self.quarantine.upsert, rejected_lines)
        )

    def replay(self, parser: LogParser) -> DataFrame:
        """Reparse the quarantined lines and return their records; those without `errs` are recovered.

        Recovered records first replace the existing events for their lines. Only then are error-free lines
        deleted from the quarantine, so an interrupted replay is safe to retry.
        """
        records = checkpoint(
            parser.records(self.quarantine.read()).select(
                *_RECORD_COLUMNS, "params", *_LINEAGE_COLUMNS
            )
        )
        self.events.replace_lines(
            records.select("line_id", "ts_ms"),
            select_valid_events(records, _LINEAGE_COLUMNS),
        )
        line_validity = records.groupBy("line_id").agg(
            *named_columns(is_sound=f"bool_and({IS_VALID})")
        )
        self.quarantine.delete(line_validity.filter("is_sound"))
        return records.select(*_RECORD_COLUMNS)
