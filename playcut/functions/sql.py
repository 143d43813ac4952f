"""Helpers for building SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Dollar signs are escaped to prevent Spark SQL variable substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024", "\n": "\\n"})


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Build an `IN` predicate over the strings in `choices`, which must not be empty."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select`, `groupBy` and `agg`."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression so downstream filters and lambdas don't recompute it; at most one per `select`.

    Spark inlines a regular column's expression everywhere it is used, but does not inline a generator's.
    """
    return f"explode(array({expression}))"
