"""Shared streaming infrastructure: the log source, checkpointing and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playcut.sources.files import child
from playcut.sources.scratch import scratch_scope
from playcut.sources.tables import GAME_LOG_SCHEMA


def read_log_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream log lines from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(GAME_LOG_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint under `path` and resume from there on restart.

    Spark retries an interrupted batch with the same id. The tables use that id as their version and skip
    versions that are already committed, so no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return lines_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of `transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all lines processed so far."""

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as `"5 minutes"`, or with `availableNow` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(lines_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", child(self.path, "checkpoint"))
            .foreachBatch(self._commit_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, lines_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(lines_df).awaitTermination()

    def _commit_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.commit(batch_df, batch_id)
