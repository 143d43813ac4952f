"""Classify, count and sample invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playcut.operators.parsing import IS_VALID
from playcut.rules import ErrorCode

# Reject classes, also used as output folder names.
UNPARSABLE = "role-dep"
UNEXPECTED = "role-unexp"
OTHER_INVALID = "other-invalid"
QUARANTINED = (UNPARSABLE, UNEXPECTED)

IS_UNPARSABLE = f"(role_err = {ErrorCode.UNPARSABLE_LINE:d})"
IS_UNEXPECTED = f"(role_err = {ErrorCode.UNEXPECTED_CODE:d})"
IS_QUARANTINED = f"({IS_UNPARSABLE} OR {IS_UNEXPECTED})"

# SQL expressions for a record's reject class (null if valid) and its quarantine output text.
REJECT_CLASS = f"""
    CASE WHEN {IS_UNPARSABLE} THEN '{UNPARSABLE}'
         WHEN {IS_UNEXPECTED} THEN '{UNEXPECTED}'
         WHEN NOT {IS_VALID} THEN '{OTHER_INVALID}' END"""
REJECT_TEXT = "concat_ws('@', errs, line)"

# Aggregates that count records without a role, in total and per quarantined class.
ROLE_ERROR_COUNTS = {
    "role_invalid": "count(role_err)",
    "role_dependent": f"count_if({IS_UNPARSABLE})",
    "role_unexpected": f"count_if({IS_UNEXPECTED})",
}

SAMPLE_SIZE = 100
SAMPLE_SEED = 11


def select_quarantined(records: DataFrame) -> DataFrame:
    """Return `(folder, record_text)` for records with an unparsable line or an unexpected code."""
    return records.filter(IS_QUARANTINED).selectExpr(
        f"{REJECT_CLASS} AS folder", f"{REJECT_TEXT} AS record_text"
    )


def sample_unexpected(
    records: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a uniform sample of the records with unexpected codes.

    Taking the smallest record id hashes gives a deterministic, exact-size sample regardless of input
    partitioning, and each task emits at most `size` rows.
    """
    return (
        records.filter(IS_UNEXPECTED)
        .selectExpr("line_id", "pos", "code", f"{REJECT_TEXT} AS record_text")
        .orderBy(expr(f"md5(concat_ws('-', {seed:d}, line_id, pos))"))
        .limit(size)
    )
