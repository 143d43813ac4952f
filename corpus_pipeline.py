"""From raw documents to a training mix: identify languages, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the table directory. Stages require `doc_id`,
`text`, `lang` and `source`, and pass all other columns through. Nulls, duplicate rows and ties are handled as
documented by each operator, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playcut.llm.contamination import drop_contaminated
from playcut.llm.language import fit_languages, filter_by_language_score
from playcut.llm.mixing import assign_cyclic_weights, plan_mix
from playcut.llm.near_duplicates import JaccardJoin
from playcut.llm.personal_data import find_personal_data
from playcut.session import build_session
from playcut.sources.files import marked_writer, require_absent
from playcut.sources.scratch import materialize_step, scratch_scope
from playcut.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one of the labelled languages.

    This includes null and empty texts. Rows with a null `lang` are scored normally, and duplicates get the same result.
    """
    return filter_by_language_score(docs, fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are reduced to one, and null ids sort last. Texts with no words are not clustered and are kept.
    """
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and update `n_chars` for modified texts. No rows are dropped."""
    return find_personal_data(docs).redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match cyclic source weights (1, 2, 3, 1, ...), adding `copy_no`.

    A null source sorts last, and documents with no words are dropped.
    """
    return plan_mix(docs, assign_cyclic_weights(docs)).apply(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the mix as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    require_absent(spark, args.out)
    with scratch_scope(spark):
        marked_writer(run(spark, args.tables)).parquet(args.out)


if __name__ == "__main__":
    main()
