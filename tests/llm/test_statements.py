"""Run the corpus queries that have an exact result through the CLI and compare them with their DuckDB SQL equivalents."""

import pytest

from playcut.llm import queries
from playcut.llm.__main__ import main
from playcut.queries.statements import build_statement
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in queries.SQL_DIR.glob("*.sql"))
)
def test_query_matches_duckdb_on_sample_tables(spark, data_dir, tmp_path, name):
    tables_dir = str(data_dir / "sf0.01")
    output_dir = str(tmp_path / "out")
    main([name, "--tables", tables_dir, "--out", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir),
        build_statement(name, [queries.SQL_DIR]),
        tables_dir,
    )
