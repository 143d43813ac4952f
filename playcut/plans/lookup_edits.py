"""Apply pending `set` and `drop` edits to the operation lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.functions.text import matches_fully
from playcut.rules import CODE_PATTERN
from playcut.sources.files import child, marked_writer, require_absent
from playcut.sources.lookup import write_lookup
from playcut.sources.scratch import checkpoint

_IS_VALID_EDIT = f"""
    coalesce(
        {matches_fully("code", CODE_PATTERN)} AND (
            change_kind = 'drop'
            OR change_kind = 'set' AND size(positions) > 0 AND forall(positions, position -> position IS NOT NULL)
        ),
        false
    )"""


def apply_edits(lookup: DataFrame, edits: DataFrame) -> DataFrame:
    """The next lookup as `(code, positions, status)`; `status` is `inserted`, `updated` or `unchanged`.

    Per code only the latest usable edit counts: by `changed_at`, null being oldest, then `change_id`.
    """
    new_positions = "if(change_kind = 'set', sort_array(positions), array())"
    latest_positions = f"max_by({new_positions}, struct(changed_at, change_id))"
    latest_edits = (
        edits.filter(_IS_VALID_EDIT)
        .groupBy("code")
        .agg(*named_columns(edited=latest_positions))
    )
    status = "CASE WHEN listed IS NULL THEN 'inserted' WHEN edited != listed THEN 'updated' ELSE 'unchanged' END"
    return (
        lookup.selectExpr("code", "positions AS listed")
        .join(latest_edits, "code", "full")
        .selectExpr(
            "code", "coalesce(edited, listed) AS positions", f"{status} AS status"
        )
        .filter("size(positions) > 0")
    )


def find_invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct invalid edits, which `apply_edits` ignores."""
    return edits.filter(f"NOT {_IS_VALID_EDIT}").distinct()


def publish_lookup_version(
    lookup: DataFrame, edits: DataFrame, out_dir: str
) -> DataFrame:
    """Write the edited lookup to `lookup` and the unusable edits to `unusable-edits`; return the former."""
    lookup_path = child(out_dir, "lookup")
    quarantine_path = child(out_dir, "unusable-edits")
    require_absent(lookup.sparkSession, lookup_path, quarantine_path)
    updated_lookup = checkpoint(apply_edits(lookup, edits))
    marked_writer(find_invalid_edits(edits)).json(quarantine_path)
    write_lookup(updated_lookup, lookup_path)
    return updated_lookup
