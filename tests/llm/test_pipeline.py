"""End-to-end tests of the pipeline on a synthetic corpus with a test case injected for each stage."""

import pytest

import corpus_pipeline
from playcut.sources.scratch import materialize
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(n, generate_text(n, 80), "north", "ab"[n % 2]) for n in range(30)]
DIRTY_DOCS = [
    (100, "αβγ δε " * 40, None, "a"),
    (101, CLEAN_DOCS[0][1], "north", "b"),
    (102, f"{CLEAN_DOCS[1][1]} kalo", "north", None),
    (103, f"{generate_text(103, 100)} {BENCHMARK_ITEM}", "north", "a"),
    (104, f"{generate_text(104, 80)} ann@example.org", "north", "b"),
]


def write_tables(spark, tables_dir, rows):
    create_documents_df(spark, rows).write.parquet(
        str(tables_dir / "documents.parquet")
    )
    create_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(tables_dir / "benchmark.parquet"))
    return str(tables_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *DIRTY_DOCS, *make_edge_case_rows()],
    )


@pytest.fixture(scope="module")
def stages(spark, tables):
    """Map each stage name to its input and output DataFrames."""
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    stage_dfs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = docs_df, (
            docs_df := materialize(stage(spark, docs_df, tables))
        )
    return stage_dfs


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [100, -1, -2, -3, -5, None]),
        ("near_duplicates", [101, 102, -6]),
        ("decontamination", [103]),
    ],
)
def test_filter_stage_drops_only_expected_documents(stages, name, gone):
    input_df, output_df = stages[name]
    assert output_df.dtypes == input_df.dtypes
    assert to_multiset(output_df) <= to_multiset(input_df)
    assert to_multiset(
        row[:1] for row in (to_multiset(input_df) - to_multiset(output_df)).elements()
    ) == to_multiset((doc_id,) for doc_id in gone)


def test_redaction_changes_only_documents_with_pii(spark, stages):
    input_df, output_df = stages["personal_data"]
    assert (output_df.dtypes, output_df.count()) == (input_df.dtypes, input_df.count())
    assert to_multiset(output_df) - to_multiset(input_df) == to_multiset(
        create_documents_df(
            spark, [(104, f"{generate_text(104, 80)} [EMAIL]", "north", "b")]
        )
    )


def test_cli_output_matches_chained_stages(spark, tables, stages, tmp_path):
    input_df, mixed_df = stages["source_mix"]
    assert set(to_multiset(mixed_df.drop("copy_no"))) <= set(to_multiset(input_df))
    assert mixed_df.filter("copy_no = 3").count() > 0
    corpus_pipeline.main(["--tables", tables, "--out", str(tmp_path / "mix")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "mix"))) == to_multiset(
        mixed_df
    )


@pytest.mark.parametrize(
    ("name", "n_dropped"),
    [("near_duplicates", 1), ("decontamination", 0), ("personal_data", 0)],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tables, name, n_dropped
):
    docs_df = create_documents_df(spark, make_edge_case_rows(long_words=100))
    output_rows = to_multiset(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, tables)
    )
    assert set(output_rows) == set(to_multiset(docs_df))
    assert output_rows.total() == docs_df.count() - n_dropped


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
