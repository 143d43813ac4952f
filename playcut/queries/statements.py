"""DuckDB SQL reference implementations of the queries, for validating results on data that fits on one machine.

Statements read the tables as views. A statement may declare dependencies on other statements with `-- uses: a, b`
on its first line, and then reference their results by those names.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str, search_dirs: Sequence[Path] = ()) -> str:
    """Build a standalone query from `<name>.sql` and its dependencies, searching `search_dirs` and then `SQL_DIR`."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _read_sql_file(cte_name, [*search_dirs, SQL_DIR])
            header = sql.partition("\n")[0]
            if header.startswith(_USES_DIRECTIVE):
                for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                    collect_ctes(dependency.strip())
            ctes[cte_name] = sql

    collect_ctes(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _read_sql_file(name: str, search_dirs: Sequence[Path]) -> str:
    for directory in search_dirs:
        if (path := directory / f"{name}.sql").exists():
            return path.read_text(encoding="utf-8")
    raise FileNotFoundError(f"no statement is named {name}")
