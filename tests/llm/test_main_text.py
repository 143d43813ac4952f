"""Test main text extraction on synthetic pages, both per page and by host-level consensus."""

import html
import random
import re

import pytest

from playcut.llm.html_layout import Layout
from playcut.llm.main_text import extract_main_text, learn_host_paths
from playcut.llm.queries import page_texts
from playcut.sources.tables import read_table
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import generate_text, with_conflicting_columns

LINKS_HTML = "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(8))

SINGLE_PAGE_CASES = {
    "plain &amp;lt; 1 < 2&#33;&#x21;": "plain &lt; 1 < 2!!",
    "<title>t</title><P>a\n b&nbsp; c<br>d<P><b>e</b>f<!-- <p>no --><img alt='>'>": "a b c d ef",
    '<script>var t="</p><p>no";</script><style>p{}</style><p>yes<script>cut': "yes",
    "<header>site name</header><article><header><h1>head</h1></header><p>text</article><footer>x": "head text",
    "<article><p class=ad>buy<p>one <span hidden>x<span>y</span>z</span>two<aside>no</aside></article>": "one two",
    f"<main><p>text</p><ul>{LINKS_HTML}</ul><form><p>sign up</form><ul><li>a<li><a href=b>b</a></ul></main>": "text a b",
    f"<article>text<section id=comments><article>{generate_text(1, 3)}</article></section></article>": "text",
    '<form><div class="post has-sidebar"><p>wrapped</div><div class=cookieNotice>we use them</div></form>': "wrapped",
    f"<article><h1>head</h1><p>lead<div><div><div class=content>{generate_text(2, 50)}": f"head lead {generate_text(2, 50)}",
    "<table><tr><td class=menu>a b c d e f<td>cell</table>": "cell",
    '<div class="post ad-supported">paid<div class="post comment-body">no</div></div>': "paid",
    "<nav>only</nav><footer>furniture</footer>": "",
    "</div></b><div><b><p>a</b>b</div>": "ab",
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )


def build_article_page(seed, n_article_words, n_reply_words=10):
    """Return the article text and page HTML, with opaque class names, a disclaimer in the article and replies after it."""
    article = generate_text(seed, n_article_words)
    inner_html = f"<p>{article}</p><div class=q>Nothing here is advice.</div>"
    return (
        article,
        f"<div class='k{seed} x'>{inner_html}</div><div class=z>{generate_text(-seed - 0.5, n_reply_words)}</div>",
    )


@pytest.mark.parametrize(
    ("page", "expected"), SINGLE_PAGE_CASES.items(), ids=range(len(SINGLE_PAGE_CASES))
)
def test_extracts_main_text_from_single_page(page, expected):
    layout = Layout(page)
    assert layout.text_under(layout.best_path()) == expected


def test_host_consensus_overrides_outlier_and_ignores_duplicates(spark, either_size):
    typical_pages = [build_article_page(n, 60) for n in range(5)]
    outlier = build_article_page(9, 5, 200)
    other_layout_pages = [
        (generate_text(n, 30), f"<section>{generate_text(n, 30)}</section>")
        for n in range(20, 23)
    ]
    site_pages = [*typical_pages, *[outlier] * 20, *other_layout_pages]
    host_variants = ["example.org", "EXAMPLE.org:80"]
    rows = [
        (n, f"https://{host_variants[n % 2]}/{n}", page)
        for n, (_, page) in enumerate(site_pages)
    ]
    result_df = extract_main_text(
        create_pages_df(spark, [*rows, (99, "https://example.net/", outlier[1])])
    )
    expected = [(n, article, True) for n, (article, _) in enumerate(site_pages)] + [
        (99, generate_text(-9.5, 200), False)
    ]
    assert to_multiset(
        result_df.select("page_id", "text", "by_consensus")
    ) == to_multiset(expected)


def test_consensus_applies_to_rare_layout_on_large_host(spark):
    rare_pages = [
        *(build_article_page(n, 60) for n in range(4)),
        build_article_page(9, 5, 200),
    ]
    common_pages = [
        (generate_text(n, 12), f"<section>{generate_text(n, 12)}</section>")
        for n in range(100, 3100)
    ]
    site_pages = list(enumerate([*rare_pages, *common_pages]))
    result_df = extract_main_text(
        create_pages_df(
            spark, [(n, f"http://example.org/{n}", page) for n, (_, page) in site_pages]
        )
    )
    assert to_multiset(
        result_df.select("page_id", "text", "by_consensus")
    ) == to_multiset((n, text, True) for n, (text, _) in site_pages)


def test_selects_best_path_independently_for_pages_with_duplicate_ids(
    spark, either_size
):
    votes = {"a": 2, "b": 3, "c": 3}
    path_rows = [
        ("example.org", f"body div.{name}", False, n_votes)
        for name, n_votes in votes.items()
    ]
    paths_df = create_df(
        spark,
        path_rows,
        "host string, path string, is_template boolean, n_votes bigint",
    )
    cases = [
        ("example.org", "acb", "b"),
        ("example.org", "ac", "c"),
        ("example.net", "acb", "a c b"),
    ] * 2
    rows = [
        (
            page_id,
            f"http://{host}/",
            "".join(f"<div class={name}>{name}</div>" for name in class_names),
        )
        for page_id in (1, None)
        for host, class_names, _ in cases
    ]
    expected = [
        (page_id, f"http://{host}/", text)
        for page_id in (1, None)
        for host, _, text in cases
    ]
    assert to_multiset(
        extract_main_text(create_pages_df(spark, rows), paths_df).select(
            "page_id", "url", "text"
        )
    ) == to_multiset(expected)


def test_reuses_paths_from_previous_crawl(spark):
    paths_df = learn_host_paths(
        create_pages_df(
            spark,
            [
                (n, f"http://example.org/{n}", build_article_page(n, 60)[1])
                for n in range(4)
            ],
        )
    )
    assert dict(paths_df.select("path", "is_template").collect()) == {
        "body div.k": False,
        "body div.k div.q": True,
    }
    article, page = build_article_page(9, 5, 200)
    assert (
        extract_main_text(
            create_pages_df(spark, [(9, "http://example.org/9", page)]), paths_df
        )
        .first()
        .text
        == article
    )


def test_refetched_articles_are_not_treated_as_boilerplate(spark):
    fetches = [
        (n, f"<div class=k>{generate_text(n, 60)}</div><div>visit {fetch_index}</div>")
        for n in (1, 2)
        for fetch_index in range(5)
    ]
    result_df = extract_main_text(
        create_pages_df(
            spark, [(n, f"http://example.org/{n}", page) for n, page in fetches]
        )
    )
    assert to_multiset(result_df.select("text")) == to_multiset(
        (generate_text(n, 60),) for n, _ in fetches
    )


def test_parser_handles_fuzzed_markup():
    rng = random.Random(5)
    tags = (
        "p div li td tr table a b span article main header nav script svg br hr".split()
    )
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad>", "<{}/>", "<{} a='")
    ]
    fragments += [
        "text",
        " ",
        "<",
        ">",
        "<!--",
        "-->",
        "&",
        "&#xD800;",
        "&#0;",
        "'",
        "\x00",
    ] * 5
    for _ in range(3000):
        layout = Layout("".join(rng.choices(fragments, k=30)))
        text = layout.text_under(layout.best_path())
        assert text.encode().decode() == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 60_000)
    edge_cases = {
        (1, None, None): "",
        (2, "", ""): "",
        (None, "::", "<p>no id"): "no id",
        (3, "http://example.org", "<div>" * 20_000 + "deep" + "</p>" * 20_000): "deep",
        (
            4,
            "http://example.org",
            f"<article><p>{long_text.replace(' ', '<p>')}",
        ): long_text,
        (
            5,
            None,
            f"&#{'9' * 5000}; <a href='{'<' * 50_000}",
        ): "\N{REPLACEMENT CHARACTER}",
        (
            6,
            None,
            "<article class=a>tie</article><article class=b>two</article>",
        ): "tie",
    }
    result_df = extract_main_text(
        create_pages_df(spark, [*edge_cases, *edge_cases])
    ).select("page_id", "url", "text")
    assert to_multiset(result_df) == to_multiset(
        [(page_id, url, text) for (page_id, url, _), text in edge_cases.items()] * 2
    )
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_page_texts_query_extracts_articles_from_sample_data(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    expected = []
    for page_id, url, page in read_table(spark, tables_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(
        page_texts(spark, tables_dir).drop("path", "by_consensus")
    ) == to_multiset(expected)
