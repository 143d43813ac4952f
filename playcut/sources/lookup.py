"""The operation lookup: hand-kept `code,position` lines that say which fields of a code name roles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import named_columns
from playcut.functions.text import first_match
from playcut.sources.files import write_text

# Parse the second field strictly as a 32-bit integer; a cast alone would accept surrounding whitespace.
_POSITION_PATTERN = r"\A[^,]*+,([+-]?[0-9]++)(?:,|\z)"
_POSITION = f"try_cast({first_match('entry', _POSITION_PATTERN)} AS int)"

log = logging.getLogger(__name__)


class MalformedLookupError(ValueError):
    """A strict read met an entry that is not `code,position`."""


def read_lookup_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a lookup file into an `entry` column."""
    return spark.read.text(path).toDF("entry")


def group_positions_by_code(entries_df: DataFrame) -> DataFrame:
    """`(code, positions)` from the well-formed entries. Positions ascend, and repeats are kept."""
    return (
        entries_df.filter(f"{_POSITION} IS NOT NULL")
        .groupBy(*named_columns(code="substring_index(entry, ',', 1)"))
        .agg(*named_columns(positions=f"sort_array(collect_list({_POSITION}))"))
    )


def malformed_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entries without a valid position, which `group_positions_by_code` skips."""
    return entries_df.filter(f"{_POSITION} IS NULL")


def validate_entries(entries_df: DataFrame, strict: bool = False) -> int:
    """Return the number of malformed entries. If there are any, log a warning, or raise in strict mode."""
    count, example = (
        malformed_entries(entries_df).selectExpr("count(*)", "max(entry)").first()
    )
    if count:
        message = f"the lookup has {count} malformed entries, such as {example!r}"
        if strict:
            raise MalformedLookupError(message)
        log.warning(message)
    return count


def write_lookup(lookup_df: DataFrame, path: str) -> None:
    """Write `(code, positions)` as one sorted text file that `read_lookup_entries` reads back."""
    entries_df = lookup_df.selectExpr("code", "explode(positions) AS position")
    sorted_df = entries_df.repartition(1).sortWithinPartitions("code", "position")
    write_text(sorted_df.selectExpr("concat_ws(',', code, position)"), path)
