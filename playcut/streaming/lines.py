"""Streaming jobs that parse and route log lines or deduplicate them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playcut.functions.events import EVENT_DATE
from playcut.operators.joins import join_lookup
from playcut.operators.parsing import LogParser, extract_fields
from playcut.plans.record_store import RecordStore
from playcut.rules import DEFAULT_RULES, Rules
from playcut.sources.files import child
from playcut.sources.scratch import checkpoint_with_totals
from playcut.sources.versioned import AppendTable
from playcut.streaming.job import StreamJob


class RecordRouter(StreamJob):
    """Appends valid events to a table and rejected records to a quarantine partitioned by category."""

    def __init__(self, spark: SparkSession, path: str, parser: LogParser) -> None:
        super().__init__(spark, path)
        self.store = RecordStore(spark, child(path, "records"), parser)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.store.read()


class DistinctLines(StreamJob):
    """Deduplicates timestamped lines per server, regardless of how late a duplicate arrives.

    Without a watermark the state store would have to hold the entire log. Duplicates have the same timestamp
    as the original, so each batch is instead compared only against stored lines with matching timestamps.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path)
        self.rules = rules
        schema = "server_name string, line string, ts_ms bigint, log_date date"
        self.lines = AppendTable(
            spark, child(path, "lines"), schema, partition_by=["log_date"]
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        timestamped_df = extract_fields(lines_df, self.rules).filter(
            "ts_text IS NOT NULL"
        )
        return timestamped_df.selectExpr(
            "server_name", "line", "ts_ms", f"{EVENT_DATE} AS log_date"
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = ["server_name", "line"]
        join_keys = ["server_name", "ts_ms"]
        incoming_df, stats = checkpoint_with_totals(
            batch_df, dates="collect_set(log_date)"
        )
        existing_df = self.lines.read().filter(
            col("log_date").isin([*map(date.fromisoformat, stats.dates)])
        )
        hashed_df = existing_df.selectExpr("*", "xxhash64(line) AS line_hash")
        candidates_df = join_lookup(
            hashed_df,
            incoming_df.select(join_keys).distinct(),
            join_keys,
            ["line_hash"],
            "left_semi",
        )
        new_lines_df = incoming_df.dropDuplicates(dedup_keys).join(
            candidates_df, dedup_keys, "left_anti"
        )
        self.lines.append(new_lines_df.hint("rebalance", "log_date"), batch_id)

    def result(self) -> DataFrame:
        return self.lines.read().drop("log_date")
