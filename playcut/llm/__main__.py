"""`python -m playcut.llm`: run one of the corpus queries on a directory of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playcut.llm import queries
from playcut.session import build_session
from playcut.sources.files import marked_writer, require_absent
from playcut.sources.scratch import scratch_scope

COMMANDS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.license_labels,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.personal_data_spans,
    queries.document_tokens,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m playcut.llm", description="Examine a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--tables", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument("--out", required=True, help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    require_absent(spark, args.out)
    with scratch_scope(spark):
        marked_writer(args.query(spark, args.tables)).parquet(args.out)


if __name__ == "__main__":
    main()
