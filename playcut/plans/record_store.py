"""Append-only storage for batches of parsed records: valid events and quarantined rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playcut.functions.events import EVENT_COLUMNS, EVENT_DATE, EVENT_SCHEMA, EVENT_TEXT
from playcut.operators.joins import checkpoint_and_measure
from playcut.operators.parsing import IS_VALID, LogParser
from playcut.operators.rejects import REJECT_CLASS, REJECT_TEXT
from playcut.sources.versioned import NO_VERSION, AppendTable

EVENTS_SINK = "events"
SCHEMA = f"{EVENT_SCHEMA}, record_text string, sink string, event_date date"

_IS_EVENT = f"sink = '{EVENTS_SINK}'"


class RecordStore:
    """Parses batches of log lines and stores every record exactly once.

    The table is partitioned by sink (one for valid events and one per reject class). A single commit covers
    all sinks, which keeps them consistent. Events are further partitioned by date.
    """

    def __init__(self, spark: SparkSession, path: str, parser: LogParser) -> None:
        self.parser = parser
        self.table = AppendTable(
            spark, path, SCHEMA, partition_by=["sink", "event_date"]
        )

    def add(self, lines: DataFrame, version: int | None = None) -> int:
        """Append a batch's records and return the table version that includes them.

        Callers with their own batch IDs, such as streaming queries, pass the ID as `version`, so a repeated
        batch is skipped at no cost. Otherwise, the lines are deduplicated against those already stored.
        """
        new_lines = self._not_stored(lines) if version is None else lines
        records = self.parser.records(new_lines).selectExpr(
            "* EXCEPT (params)",
            f"if({IS_VALID}, params, NULL) AS params",
            f"if({IS_VALID}, NULL, {REJECT_TEXT}) AS record_text",
            f"coalesce({REJECT_CLASS}, '{EVENTS_SINK}') AS sink",
            f"if({IS_VALID}, {EVENT_DATE}, NULL) AS event_date",
        )
        self.table.append(records, version)
        return self.table.version() if version is None else version

    def events(self, after: int = NO_VERSION) -> DataFrame:
        """Return valid events with their `event_date`, optionally only those added after a given version."""
        return (
            self.table.read(after)
            .filter(_IS_EVENT)
            .select(*EVENT_COLUMNS, "event_date")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records, with the same schema as `read`."""
        return self.read().filter(f"NOT {_IS_EVENT}")

    def read(self) -> DataFrame:
        """Return `(line_id, pos, sink, role, record_text)` for every stored record."""
        text_expr = f"coalesce(record_text, {EVENT_TEXT})"
        return self.table.read().selectExpr(
            "line_id", "pos", "sink", "role", f"{text_expr} AS record_text"
        )

    def _not_stored(self, lines: DataFrame) -> DataFrame:
        """Return lines with no stored record. The `line_id` range filter lets Parquet skip files from other batches."""
        min_id, max_id = lines.selectExpr("min(line_id)", "max(line_id)").first()
        existing = self.table.read().filter(
            col("line_id").between(lit(min_id), lit(max_id))
        )
        return lines.join(
            checkpoint_and_measure(existing.select("line_id")).join_side(),
            "line_id",
            "left_anti",
        )
