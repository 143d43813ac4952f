"""Writers for human-readable text reports. Existing directories are never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from playcut.functions.sql import literal
from playcut.sources.files import write_text

CODE_COUNTER = "code-counter"
MAP_COUNTER = "map-counter"
QUARANTINE_FILES = 10


def counter_line_sql(name_col: str, count_col: str) -> str:
    """Build a SQL expression that formats a counter entry as `(name,count)`."""
    return f"concat('(', {name_col}, ',', string({count_col}), ')')"


def write_code_counter(counts_df: DataFrame, path: str) -> None:
    """Write `(code, n_events)` to a single file, most frequent first. Seven-digit codes bound the file size."""
    sorted_df = counts_df.repartition(1).sortWithinPartitions(desc("n_events"), "code")
    write_text(sorted_df.selectExpr(counter_line_sql("code", "n_events")), path)


def write_map_counter(counts_df: DataFrame, path: str) -> None:
    """Write `(map_code, n_enters)` with one file per task, since map cardinality grows with the log."""
    write_text(counts_df.selectExpr(counter_line_sql("map_code", "n_enters")), path)


def write_quarantine(
    rejects: DataFrame, folder: str, path: str, max_files: int = QUARANTINE_FILES
) -> None:
    """Write the `record_text` of one quarantine category.

    Repartitioning after the filter limits the number of output files while keeping the scan parallel across executors.
    """
    text_df = rejects.filter(f"folder = {literal(folder)}").select("record_text")
    write_text(text_df.repartition(max_files), path)
