"""Extract the main text of web pages using per-host consensus on the content container.

Scoring a page in isolation picks the wrong container when a short article has a long comment thread. Instead, each
page votes for the path of its top-scoring container, Spark aggregates the votes per host, and a second pass extracts
text from the consensus paths. The same aggregation detects site template paths, whose text repeats across pages.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.llm.batches import apply_text_kernel
from playcut.llm.documents import url_host, url_path
from playcut.llm.html_layout import ROOT_PATH, Layout
from playcut.operators.joins import join_lookup, checkpoint_and_measure
from playcut.sources.scratch import materialize

# A consensus path must score highest on at least this many pages, and on a majority of the pages that contain it.
MIN_VOTES = 2
# A path is part of the template if, on nearly all its pages, its text is shared by several distinct pages.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.8

# Join key that distinguishes pages with null or duplicate ids, and keeps copies of one page from sharing a key.
_PAGE_KEY = "concat_ws(':', page_id, xxhash64(coalesce(url, ''), html))"
_VOTE_FIELDS = {
    "path": pa.string(),
    "is_best": pa.bool_(),
    "content": pa.int64(),
    "page": pa.int64(),
}
_VOTES_SCHEMA = (
    "array<struct<path: string, is_best: boolean, content: bigint, page: bigint>>"
)


def learn_host_paths(pages: DataFrame) -> DataFrame:
    """Learn consensus and template paths from `(url, html)` rows as `(host, path, is_template, n_pages, n_votes)`.

    Pages are deduplicated by text within each host, so duplicates cannot dominate the vote. Text that repeats at only
    one URL path is treated as a recrawled article, not as part of the template.
    """
    return materialize(_aggregate_votes(_with_path_votes(pages)))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the article of each `(page_id, url, html)` row, removing menus, ads, forms, comments, scripts and markup.

    Character references are decoded, and blocks are joined by single spaces in document order. Null HTML yields empty
    text. A page with no host or no consensus path falls back to its own top-scoring container. If a page has several
    consensus paths, the one with the most votes is used, with ties broken by name. Returns one row per input row,
    including duplicates and null ids. Pages are never truncated, other columns are ignored, and empty input produces
    no rows.

    Args:
        pages: Pages to extract text from.
        paths: Output of `learn_host_paths`, for example from an earlier crawl. Learned from `pages` by default.

    Returns:
        `page_id`, `url`, `text`, the `path` it was extracted from, and whether that path was chosen `by_consensus`.
    """
    keyed_df = pages.select(
        "page_id", "url", "html", *named_columns(page_key=_PAGE_KEY)
    )
    votes_df = materialize(_with_path_votes(keyed_df, "page_key"))
    page_paths_df = votes_df.selectExpr(
        "page_key", "host", "explode(ballots.path) AS path"
    )
    matched_df = join_lookup(
        page_paths_df,
        _aggregate_votes(votes_df) if paths is None else paths,
        ["host", "path"],
        ["page_key"],
    )
    # Aggregate per page, since the number of paths per host is unbounded.
    aggregations = named_columns(
        winner="min(struct(-n_votes, path)) FILTER (WHERE NOT is_template).path",
        templates="collect_set(path) FILTER (WHERE is_template)",
    )
    joined_df = keyed_df.join(
        checkpoint_and_measure(
            matched_df.groupBy("page_key").agg(*aggregations)
        ).join_side(),
        "page_key",
        "left",
    )
    article_col = apply_text_kernel(
        _extract_articles,
        "text string, path string, by_consensus boolean",
        "html",
        "winner",
        "templates",
    )
    return joined_df.select("page_id", "url", article_col.alias("found")).select(
        "page_id", "url", "found.*"
    )


def _with_path_votes(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute path votes for pages that have a host, returning `extra_cols` and `(host, address, ballots)`."""
    url_cols = named_columns(
        host=url_host("url"), address=f"xxhash64({url_path('url')})"
    )
    with_host_df = pages.select(*extra_cols, "html", *url_cols).filter("host != ''")
    return with_host_df.select(
        *extra_cols,
        "host",
        "address",
        apply_text_kernel(_compute_batch_votes, _VOTES_SCHEMA, "html").alias("ballots"),
    )


def _aggregate_votes(votes_df: DataFrame) -> DataFrame:
    is_repeated = f"n_pages >= {TEMPLATE_PAGES} AND content > 0 AND is_spread"
    repeat_ratio = f"sum(if({is_repeated}, n_pages, 0)) / sum(n_pages)"
    totals = named_columns(
        is_template=f"{repeat_ratio} >= {TEMPLATE_SHARE}",
        n_pages="sum(n_pages)",
        n_votes="sum(n_votes)",
    )
    return (
        votes_df.selectExpr("host", "address", "inline_outer(ballots)")
        .groupBy("host", *_VOTE_FIELDS)
        .agg(*named_columns(low="min(address)", high="max(address)"))
        .groupBy("host", "path", "content")
        .agg(
            *named_columns(
                n_pages="count(*)",
                n_votes="count_if(is_best)",
                is_spread="min(low) < max(high)",
            )
        )
        .groupBy("host", "path")
        .agg(*totals)
        .filter(f"is_template OR n_votes >= {MIN_VOTES} AND 2 * n_votes > n_pages")
    )


def _compute_batch_votes(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_page_votes(Layout(html)) for html in htmls.to_pylist()],
        pa.list_(pa.struct(_VOTE_FIELDS)),
    )


def _compute_page_votes(layout: Layout) -> list[tuple[str, bool, int, int]]:
    """Return `(path, is_best, content checksum, page checksum)` for each path, excluding boilerplate."""
    checksums = [0] * len(layout.containers)
    for index, text in layout.blocks:
        checksums[index] += crc32(text.encode()) + 1
    by_path: Counter[str] = Counter()
    for index, container in layout.innermost_first():
        if not container.is_furniture:
            by_path[container.path] += checksums[index]
            checksums[container.parent] += checksums[index]
    by_path[layout.containers[0].path] = checksums[0]
    best_path = layout.best_path()
    page_checksum = by_path.total()
    return [
        (path, path == best_path and checksum > 0, checksum, page_checksum)
        for path, checksum in by_path.items()
    ]


def _extract_articles(
    htmls: pa.Array, winners: pa.Array, templates: pa.Array
) -> pa.Array:
    pages = zip(
        htmls.to_pylist(), winners.to_pylist(), templates.to_pylist(), strict=True
    )
    return pa.array(
        [
            _extract_article(Layout(html), path, set(template_paths or []))
            for html, path, template_paths in pages
        ]
    )


def _extract_article(
    layout: Layout, consensus_path: str | None, templates: set[str]
) -> dict[str, str | bool]:
    path = consensus_path or layout.best_path(templates)
    return {
        "text": layout.text_under(path, templates),
        "path": path,
        "by_consensus": consensus_path is not None,
    }
