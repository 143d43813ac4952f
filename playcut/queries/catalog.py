"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playcut.queries import (
    audits,
    maps,
    parsing,
    players,
    quality,
    segments,
    social,
    stored,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (parsing, segments, quality, audits, maps, players, social, stored)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
