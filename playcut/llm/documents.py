"""SQL expressions for text and URLs, and a helper for joining per-document results back to the documents."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame

from playcut.functions.sql import literal
from playcut.operators.joins import checkpoint_and_measure

SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Digits, lowercase ASCII letters and all non-ASCII characters. Several times faster in Java than the negated class.
PLAIN_WORD = "[a-z0-9\x80-\U0010ffff]+"

# Join key that distinguishes documents with null or duplicate ids, as well as identical texts with different ids.
ROW_KEY = "concat_ws(':', doc_id, xxhash64(text))"

_URL_PARTS = literal(
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def extract_words(text: str, pattern: str) -> str:
    """Extract all matches of a word pattern. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def url_host(url: str) -> str:
    """Extract the lowercase URL host without user info, port or trailing dot, or an empty string if there is none."""
    return f"trim(TRAILING '.' FROM lower(regexp_extract(coalesce({url}, ''), {_URL_PARTS}, 1)))"


def url_path(url: str) -> str:
    """Extract the URL path without the query string or fragment, or an empty string if there is none."""
    return f"regexp_extract(coalesce({url}, ''), {_URL_PARTS}, 2)"


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def with_findings(
    docs: DataFrame, findings: DataFrame, value_expr: str
) -> tuple[DataFrame, str]:
    """Left join `value_expr` from `findings` onto `docs`, returning the joined DataFrame and the new column's name.

    `findings` must have one row per `row_key`. The documents are shuffled only if it is too large to broadcast.
    """
    join_key = temp_column_name()
    value_column = temp_column_name()
    lookup = checkpoint_and_measure(
        findings.selectExpr(f"row_key AS {join_key}", f"{value_expr} AS {value_column}")
    ).join_side()
    return (
        docs.selectExpr("*", f"{ROW_KEY} AS {join_key}")
        .join(lookup, join_key, "left")
        .drop(join_key),
        value_column,
    )
