"""Test helpers for creating small DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playcut.operators.joins import BROADCAST_BYTES_SETTING
from playcut.operators.slicing import SLICE_ROWS_SETTING

# Treat keys with more than 12 rows as hot keys and disable broadcast joins.
LARGE_DATA_SETTINGS = {SLICE_ROWS_SETTING: "3", BROADCAST_BYTES_SETTING: "-1"}


@contextmanager
def settings(spark, values):
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def traffic(spark):
    """Yield a Counter, populated on exit with shuffle, output and peak memory metrics summed over the block's stages."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["written_bytes"] += stage.outputBytes()
        metrics["held_bytes"] += stage.peakExecutionMemory()


def create_df(spark, rows, schema):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_multiset(rows):
    """Return rows as a multiset, converting lists to tuples and rounding floats to six decimal places."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(query, tables_dir):
    """Run a DuckDB query over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, query, tables_dir):
    columns, expected = run_sql(query, tables_dir)
    assert df.columns == columns
    assert to_multiset(df) == to_multiset(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory):
    """Map each data file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def read_text_lines(directory):
    return [
        line
        for path in sorted(list_data_files(directory))
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 6)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )
