"""Read and write segments as JSON Lines: `{"role": "...", "mark": "...", "seqs": ["millis@code@params", ...]}`."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import literal
from playcut.functions.text import matches_fully, matches
from playcut.rules import KINDS
from playcut.sources.files import child, exists, marked_writer
from playcut.sources.log_files import read_log_folder
from playcut.sources.scratch import checkpoint

SEGMENT_SCHEMA = "role string, mark string, seqs array<string>"
SEGMENT_FIELDS = ("role", "mark", "seqs")

_JSON_WHITESPACE = r"[ \t\r\n]*+"
_OBJECT_START = rf"\A{_JSON_WHITESPACE}\{{"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}
_IS_MALFORMED = "status IN ('corrupt', 'incomplete')"

log = logging.getLogger(__name__)


def write_segments(segments: DataFrame, path: str) -> bool:
    """Write the segments and return True, or skip the write and return False if `path` already exists."""
    if exists(segments.sparkSession, path):
        log.warning("%s exists and is left untouched", path)
        return False
    marked_writer(segments.select(*SEGMENT_FIELDS)).mode("ignore").json(
        path, ignoreNullFields=False
    )
    return True


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read a segment directory, failing on malformed records. See `decode_segments` for legacy archives."""
    return spark.read.schema(SEGMENT_SCHEMA).json(path, mode="FAILFAST")


def read_all_segments(
    spark: SparkSession, out_dir: str, path_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Read personal and team segments as `(kind, role, mark, seqs)` from `out_dir` or the per-kind `path_overrides`."""
    paths = {kind: child(out_dir, kind) for kind in KINDS} | dict(path_overrides or {})
    personal_df, team_df = (
        read_segments(spark, paths[kind]).selectExpr(f"'{kind}' AS kind", "*")
        for kind in KINDS
    )
    return personal_df.union(team_df)


def read_segment_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the raw personal and team lines under `out_dir` as `(segment_id, kind, json_line)`, with stable ids."""
    personal_df, team_df = (
        read_log_folder(spark, child(out_dir, kind)).selectExpr(
            f"line_id * {len(KINDS)} + {kind_index} AS segment_id",
            f"'{kind}' AS kind",
            "line AS json_line",
        )
        for kind_index, kind in enumerate(KINDS)
    )
    return personal_df.union(team_df)


def decode_segments(lines_df: DataFrame) -> DataFrame:
    """Parse `json_line` without failing on malformed input, adding `status`, `role`, `mark` and `seqs`.

    `status` is `blank`, `corrupt` (not a well-formed JSON object), `incomplete` (a field is missing or
    null) or `ok`. The three segment fields are populated only for `ok` rows.
    """
    options_sql = ", ".join(
        literal(text) for option in _STRICT_JSON_OPTIONS.items() for text in option
    )
    parse_expr = f"from_json(json_line, '{SEGMENT_SCHEMA}, _unreadable string', map({options_sql}))"
    status_expr = f"""
        CASE WHEN json_line IS NULL OR {matches_fully("json_line", _JSON_WHITESPACE)} THEN 'blank'
             WHEN _unreadable IS NOT NULL OR NOT {matches("json_line", _OBJECT_START)} THEN 'corrupt'
             WHEN role IS NULL OR mark IS NULL OR seqs IS NULL THEN 'incomplete'
             ELSE 'ok' END"""
    # A generator function ensures the JSON is parsed once, regardless of how many filters reference its fields.
    return (
        lines_df.selectExpr("*", f"inline_outer(array({parse_expr}))")
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            *lines_df.columns,
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in SEGMENT_FIELDS),
        )
    )


def select_valid_segments(decoded_df: DataFrame) -> DataFrame:
    """Return the `ok` rows from `decode_segments`, dropping the status and raw JSON columns."""
    return decoded_df.filter("status = 'ok'").drop("status", "json_line")


def load_with_quarantine(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Decode once, quarantine malformed rows with their raw text as Parquet, and return all rows without `json_line`."""
    malformed_line_expr = f"if({_IS_MALFORMED}, json_line, NULL) AS json_line"
    decoded_df = checkpoint(
        decode_segments(lines_df).selectExpr(
            "* EXCEPT (json_line)", malformed_line_expr
        )
    )
    marked_writer(decoded_df.filter(_IS_MALFORMED).drop(*SEGMENT_FIELDS)).parquet(
        quarantine_path
    )
    return decoded_df.drop("json_line")
