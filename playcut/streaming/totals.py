"""Streaming aggregations that keep running totals in Spark's state store and upsert the changed rows each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis, window

from playcut.functions.clock import HOUR_MS, period_start
from playcut.functions.sql import named_columns
from playcut.operators.parsing import IS_VALID, LogParser
from playcut.operators.rejects import IS_UNEXPECTED
from playcut.operators.team_play import annotate_events
from playcut.sources.files import child
from playcut.sources.versioned import MergeTable
from playcut.streaming.job import StreamJob


class _TotalsJob(StreamJob):
    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str, parser: LogParser) -> None:
        super().__init__(spark, path)
        self.parser = parser
        self.totals = MergeTable(spark, child(path, "totals"), self.schema, self.key)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.totals.version():
            self.totals.upsert(batch_df, batch_id, delete_where=self.is_withdrawn())
        else:
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.totals.read()

    def is_withdrawn(self) -> str:
        """Return the SQL predicate for updated totals that should be deleted from the table."""
        return "false"


class HourlyCodeCounts(_TotalsJob):
    """Counts valid events per UTC hour and code. Late events update the hour in which they occurred."""

    schema = "hour_ms bigint, code string, n_events bigint"
    key = ("hour_ms", "code")

    def transform(self, lines_df: DataFrame) -> DataFrame:
        grouped_events = self.parser.events(lines_df).groupBy(
            *named_columns(hour_ms=period_start("ts_ms", HOUR_MS)), "code"
        )
        return grouped_events.agg(*named_columns(n_events="count(*)"))


class ErrorRates(_TotalsJob):
    """Tracks each server's invalid record rate over sliding windows. A spike indicates a log format change."""

    schema = "server_name string, window_ms bigint, n_records bigint, n_invalid bigint, n_unexpected bigint"
    key = ("server_name", "window_ms")
    window_length = "1 hour"
    window_step = "15 minutes"

    def transform(self, lines_df: DataFrame) -> DataFrame:
        count_exprs = named_columns(
            n_records="count(*)",
            n_invalid=f"count_if(NOT {IS_VALID})",
            n_unexpected=f"count_if({IS_UNEXPECTED})",
        )
        return (
            self.parser.records(lines_df)
            .groupBy(
                "server_name",
                window(timestamp_millis("ts_ms"), self.window_length, self.window_step),
            )
            .agg(*count_exprs)
            .selectExpr("*", "unix_millis(window.start) AS window_ms")
        )

    def result(self) -> DataFrame:
        return (
            super().result().selectExpr("*", "n_invalid / n_records AS invalid_share")
        )


class CurrentTeamMaps(_TotalsJob):
    """Tracks team maps, adding a map when its enter count reaches the minimum and deleting it above the maximum."""

    schema = "map_code string, n_enters bigint, first_ms bigint, last_ms bigint"
    key = ("map_code",)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        rules = self.parser.rules
        return (
            annotate_events(self.parser.events(lines_df, [rules.enter_code]), rules)
            .groupBy("map_code")
            .agg(
                *named_columns(
                    n_enters="count(*)", first_ms="min(ts_ms)", last_ms="max(ts_ms)"
                )
            )
            .filter(f"n_enters >= {rules.min_team_enters:d}")
        )

    def is_withdrawn(self) -> str:
        return f"n_enters > {self.parser.rules.max_team_enters:d}"
