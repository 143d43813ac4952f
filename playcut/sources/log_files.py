"""Read a directory of raw text logs and assign line numbers that are independent of Spark's input splits.

Lines are not shuffled, and large files are read in parallel. Each line first gets an id that is
consecutive within its split. A cumulative sum of the split sizes then gives each split's starting
offset. Re-reading the files could produce different splits, for example after the cluster scales
down, so the rows are materialized between the two steps.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import literal, named_columns
from playcut.functions.text import trim_blanks
from playcut.operators.joins import join_lookup, checkpoint_and_measure
from playcut.operators.scan import running_sum, scan
from playcut.operators.slicing import checkpoint_and_slice
from playcut.sources.files import DENSE_CODEC, hidden_files
from playcut.sources.scratch import materialize

# Delivered file names start with the collection date and the server name.
FILE_NAME_PATTERN = r"\A([0-9]{8})-([^-.]+)"
LINE_IDS_PER_DELIVERY = 10**13

# Columns that identify a row's input split.
SPLIT_COLUMNS = ("_path", "_start", "_task", "_split")

# A hash distinguishes the few splits within a task and keeps long paths out of the join key.
_SPLIT_KEY = ("_task", "_split")
# Percent-decode the path, preserving literal plus signs.
_DECODED_PATH = "url_decode(replace(_path, '+', '%2B'))"

log = logging.getLogger(__name__)


def read_log_folder(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read a directory of plain or compressed text files into a materialized `(line_id, file_name, line_no, line)` table.

    `line` is trimmed. `line_no` starts at 1 in each file, and `line_id` runs from 1 across all files in
    path order. Spark skips files whose names start with `_` or `.`; a warning is logged for each.

    Args:
        spark: The Spark session.
        path: The input directory.
        transform: Applied to the lines before materialization, which avoids an extra copy of the log. It must
            return at least one row per line and preserve `line_id` and `SPLIT_COLUMNS`.
    """
    for name in hidden_files(spark, path):
        log.warning(
            "%s in %s is not read, because its name hides it from Spark", name, path
        )
    lines_df = spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        f"{trim_blanks('value')} AS line",
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _start",
        "spark_partition_id() AS _task",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS _split",
    )
    materialized_df = materialize(
        transform(lines_df) if transform else lines_df, DENSE_CODEC
    )
    offsets = checkpoint_and_measure(_compute_split_offsets(materialized_df))
    numbered_df = join_lookup(
        materialized_df, offsets, _SPLIT_KEY, ["line_id"]
    ).selectExpr(
        "line_id + _to_line_id AS line_id",
        f"substring_index({_DECODED_PATH}, '/', -1) AS file_name",
        "line_id + _to_line_no AS line_no",
        *(
            name
            for name in materialized_df.columns
            if name not in ("line_id", *SPLIT_COLUMNS)
        ),
    )
    # Above a million splits the offset join needs a shuffle, so materialize it to avoid repeating it for each consumer.
    return numbered_df if offsets.is_small else materialize(numbered_df, DENSE_CODEC)


def read_delivery(spark: SparkSession, path: str, delivery_no: int) -> DataFrame:
    """Read a directory of text logs into the `game_log` schema.

    `delivery_no` must be unique per delivery. It offsets the line ids to follow those of lower-numbered deliveries.
    """

    def extract_file_name_part(group: int) -> str:
        error_expr = (
            "raise_error(concat(file_name, ' is not named like 20160301-gs03-00.log'))"
        )
        return f"coalesce(nullif(regexp_extract(file_name, {literal(FILE_NAME_PATTERN)}, {group}), ''), {error_expr})"

    return read_log_folder(spark, path).selectExpr(
        f"line_id + {delivery_no * LINE_IDS_PER_DELIVERY:d} AS line_id",
        "file_name",
        f"{extract_file_name_part(2)} AS server_name",
        f"to_date({extract_file_name_part(1)}, 'yyyyMMdd') AS delivered_on",
        "line",
    )


def _compute_split_offsets(df: DataFrame) -> DataFrame:
    """Compute the per-split offsets that convert raw line ids to global and per-file line numbers."""
    sizes_df = df.groupBy(*SPLIT_COLUMNS).agg(
        *named_columns(_lines="max(line_id) - min(line_id) + 1", _last="max(line_id)")
    )
    keyed_df = sizes_df.selectExpr("*", "0 AS _folder", f"{_DECODED_PATH} AS _file")
    splits_df, slice_plan = checkpoint_and_slice(
        keyed_df, ["_folder"], ["_file", "_start"]
    )
    folder_totals_df = scan(splits_df, slice_plan, _in_folder=running_sum("_lines"))
    file_totals_df = scan(
        folder_totals_df, slice_plan, ["_file"], _in_file=running_sum("_lines")
    )
    return file_totals_df.selectExpr(
        *_SPLIT_KEY,
        "_in_folder - _last AS _to_line_id",
        "_in_file - _last AS _to_line_no",
    )
