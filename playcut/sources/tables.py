"""The Parquet tables of a log warehouse, each stored as `<warehouse_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.sources.files import child

GAME_LOG_SCHEMA = "line_id bigint, file_name string, server_name string, delivered_on date, line string"

SCHEMAS = {
    "game_log": GAME_LOG_SCHEMA,
    "operation_lookup": "entry_no bigint, entry string",
    "stored_segments": "segment_id bigint, kind string, json_line string",
}


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema when available to skip schema inference."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(child(warehouse_dir, f"{name}.parquet"))
