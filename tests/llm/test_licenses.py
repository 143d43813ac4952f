"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from playcut.llm.licenses import BLOCK_BREAK, PHRASES, scan_licenses
from playcut.llm.queries import license_labels
from playcut.sources.tables import read_table
from tests.helpers import to_multiset
from tests.llm.corpus import (
    WORD_PATTERN,
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)


def reference_word_positions(text):
    words = WORD_PATTERN.findall(lower_ascii(text))
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (start, label)
        for start in range(len(words))
        for tokens, label in phrases
        if words[start : start + len(tokens)] == tokens
    ]
    return len(words), matches


def reference_license_matches(text, templates, min_percent):
    for block_index, block in enumerate(re.split(BLOCK_BREAK, lower_ascii(text))):
        for label, template in templates:
            template_words = set(template.split())
            overlap = len(template_words & set(WORD_PATTERN.findall(block)))
            if 100 * overlap >= min_percent * len(template_words):
                yield block_index, label, overlap / len(template_words)


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_candidate_filters_preserve_all_matches(spark, min_percent):
    rng = random.Random(min_percent)

    def sample_words(max_words):
        return " ".join(
            rng.choices("abcdefghijklmnop", range(1, 17), k=rng.randint(1, max_words))
        )

    templates = [(f"label{n}", sample_words(14)) for n in range(12)]
    rows = [
        (n, "\n\n".join(sample_words(25) for _ in range(4))) for n in range(80)
    ] + make_edge_case_rows()
    result_df = scan_licenses(
        create_documents_df(spark, rows), templates, min_percent
    ).select("doc_id", "matches")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, sorted(reference_license_matches(text, templates, min_percent)))
        for doc_id, text in rows
    )


def test_matches_phrases_at_any_position(spark):
    texts = [
        "CC-BY cc by",
        "the MIT.\n\nLicense",
        "mit",
        "émit license",
        "MİT license",
        "apache_license, cc",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9, f"{generate_text(1, 50_000)} GNU General\tPublic License"),
    ]
    result_df = scan_licenses(create_documents_df(spark, rows)).select(
        "doc_id", "n_words", "places"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *reference_word_positions(text)) for doc_id, text in rows
    )


def test_detects_line_wrapped_and_reworded_notices(spark):
    labels_by_notice = {
        " * Redistribution and use in source or binary form, with or\n * without modification, are permitted.": [
            "bsd"
        ],
        "See the GNU Lesser General Public License.": ["lgpl"],
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.": [
            "all-rights-reserved",
            "cc-by",
            "cc-by-nc",
        ],
        "All were there.\nTheir rights were reserved.": [],
    }
    result_rows = sorted(
        scan_licenses(create_documents_df(spark, enumerate(labels_by_notice))).collect()
    )
    assert [row.labels for row in result_rows] == list(labels_by_notice.values())
    assert [row.score for row in result_rows] == [12 / 13, 1, 1, 0]


def test_accepts_empty_table_and_rejects_empty_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="templates with words"):
        scan_licenses(create_documents_df(spark, []), [("none", "...")])


def test_license_labels_query_matches_reference_on_sample_data(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    expected = []
    for row in read_table(spark, tables_dir, "documents").collect():
        n_words, matches = reference_word_positions(row.text)
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        expected.append(
            (row.doc_id, n_words, len(matches), first_start, last_start, labels)
        )
    assert to_multiset(
        license_labels(spark, tables_dir).drop("labels", "score")
    ) == to_multiset(expected)
