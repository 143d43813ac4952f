"""Test PII seed detection against reference regexes, and bootstrapping on synthetic contexts. All PII is fictitious."""

import hashlib
import random
import re

from playcut.llm import phrase_search
from playcut.llm.identifiers import (
    find_base_spans,
    find_candidate_spans,
    find_remaining_spans,
    patterns_around,
)
from playcut.llm.personal_data import find_personal_data
from playcut.llm.phrase_search import (
    SEPARATOR,
    outline,
    find_spans_by_outline,
    pattern_key,
    find_slot_fillers,
)
from playcut.llm.queries import personal_data_spans
from playcut.sources.tables import read_table
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

CARD_NUMBER = "4111 1111 1111 1111"


def passes_luhn(digits):
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def reference_pii_spans(text):
    rules_by_kind = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules_by_kind.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def detect_pii_values(spark, texts, **options):
    spans_df = find_personal_data(
        create_documents_df(spark, enumerate(texts)), **options
    ).spans()
    identifier_spans = (
        spans_df.selectExpr("doc_id", "inline(spans)")
        .filter("kind = 'identifier'")
        .collect()
    )
    return sorted(texts[row.doc_id][row.start : row.end] for row in identifier_spans)


def test_seed_spans_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"@@...  -+()é😀٣a_",
        "b.c",
        "0",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3",
        "+1",
        "555 0100",
        CARD_NUMBER,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    assert {kind for text in texts for kind, *_ in reference_pii_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert [find_base_spans(text) for text in texts] == [
        reference_pii_spans(text) for text in texts
    ]


def test_bootstrapping_discovers_new_formats_and_patterns_from_seeds(
    spark, either_size
):
    seed_texts = [
        f"{generate_text(n, 4)} please call +1 202 555 {n:04}" for n in range(60)
    ]
    local_phone_texts = [
        f"{generate_text(n, 4)} please call 555-01{n:02}" for n in range(16)
    ]
    pager_texts = [f"pager: 555-01{n:02}" for n in range(16)] + [
        f"pager: +1 202 555 {n:04}" for n in range(12)
    ]
    invoice_texts = [
        f"{generate_text(n, 4)} invoice no. 2024-{n:04}" for n in range(30)
    ]
    common_value_texts = [
        "please call 1000000",
        *(f"{generate_text(n, 2)} 1000000" for n in range(5)),
    ]
    texts = [
        *seed_texts,
        *local_phone_texts,
        *pager_texts,
        "pager: PX-77041",
        "ask px-77041",
        *invoice_texts,
        *common_value_texts,
    ]
    expected = [f"555-01{n:02}" for n in range(16)] * 2 + ["PX-77041", "px-77041"]
    assert detect_pii_values(spark, texts) == sorted(expected)


def test_pattern_support_ignores_duplicates_and_counts_provided_seeds(spark):
    texts = (
        ["write to ann@example.org"] * 50
        + ["write to K-99120"]
        + [f"customer C-{n:05}" for n in range(12)]
    )
    assert detect_pii_values(spark, texts) == []
    seeds_df = create_df(
        spark, [(None,), *((f"c-{n:05}",) for n in range(11))], "value string"
    )
    assert detect_pii_values(spark, texts, seeds=seeds_df) == [
        f"C-{n:05}" for n in range(12)
    ]


def test_reliable_patterns_detect_tokens_in_any_format(spark):
    phone_texts = [f"please call +1 202 555 {n:04}" for n in range(200)]
    usernames = [f"user{letter}" for letter in "abcdefghijklmnopqrst"]
    username_texts = [
        f"{prefix} {username}"
        for username in usernames
        for prefix in ("please call", "login:")
    ]
    common_word_texts = [
        "please call me",
        *(f"{generate_text(n, 2)} me" for n in range(5)),
    ]
    new_identifier_texts = [
        "please call jsmith82",
        "please call AB-123-CD",
        "ask (JSmith82)",
        "login: annlee",
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            [*new_identifier_texts, *common_word_texts, *username_texts, *phone_texts]
        ),
    )
    redacted_texts = [
        row.text
        for row in find_personal_data(docs_df)
        .redact(docs_df)
        .orderBy("doc_id")
        .collect()
    ]
    assert redacted_texts[:10] == [
        *["please call [IDENTIFIER]"] * 2,
        "ask ([IDENTIFIER])",
        "login: [IDENTIFIER]",
        *common_word_texts,
    ]


def test_generic_pattern_does_not_flag_ordinary_words_as_pii(spark):
    texts = [f"the +1 202 555 {n:04}" for n in range(30)] + [
        f"the {generate_text(n, 1)}" for n in range(60)
    ]
    assert detect_pii_values(spark, [*texts, "the 555-0100"]) == ["555-0100"]


def test_detects_provided_seeds_in_any_format(spark):
    seeds_df = create_df(
        spark,
        [(value,) for value in ("jsmith82", "ab-123-cd", "Ann Lee", "#7", "***", "")],
        "value string",
    )
    texts = [
        "see users/JSmith82, not jsmith821",
        "(AB-123-CD)",
        "by ann lee, not ann leeds",
        "#7 is not #8",
        "a *** b",
    ]
    assert detect_pii_values(spark, texts, seeds=seeds_df) == sorted(
        ["JSmith82", "AB-123-CD", "ann lee", "#7", "***"]
    )


def test_slot_prefilter_has_no_false_negatives():
    rng = random.Random(2)
    fragments = [
        *"   _-.(İΣß7",
        "call ",
        "Ab ",
        "x" * 30,
        " " * 30,
        "a@b.cd ",
        "K-99120 ",
        generate_text(1, 12),
    ]
    for _ in range(150):
        text = "".join(rng.choices(fragments, k=15))
        seed_spans = find_base_spans(text)
        for span in find_remaining_spans(
            text, [*seed_spans, *find_candidate_spans(text, seed_spans)]
        ):
            for pattern in patterns_around(text, span):
                assert (pattern, text[span.start : span.end]) in find_slot_fillers(
                    text, {pattern_key(pattern)}
                )


def test_inspects_only_tokens_in_requested_slots(monkeypatch):
    inspected_tokens = []

    def patterns_around_spy(text, span):
        inspected_tokens.append(text[span.start : span.end])
        return patterns_around(text, span)

    monkeypatch.setattr(phrase_search, "patterns_around", patterns_around_spy)
    text = "the user said ------ sure: the user left " * 500 + "User: annlee was here"
    assert find_slot_fillers(text, {pattern_key("user: _")}) == {("user: _", "annlee")}
    assert inspected_tokens == ["annlee"]


def test_batched_slot_search_matches_per_text_results():
    rng = random.Random(3)
    fragments = [
        *"    \n\u00a0\u0307_+@-.()İiΣßẞ😀07",
        " _ ",
        "Ab",
        "x" * 30,
        " " * 30,
        "a@b.cd",
        "192.0.2.1",
        CARD_NUMBER,
    ]
    for _ in range(100):
        texts, expected = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3)
        ], set()
        for text in texts:
            seed_spans = find_base_spans(text)
            for span in find_remaining_spans(
                text, [*seed_spans, *find_candidate_spans(text, seed_spans)]
            ):
                expected |= {
                    (pattern, text[span.start : span.end])
                    for pattern in patterns_around(text, span)
                }
        for key in {pattern_key(pattern) for pattern, _ in expected}:
            assert find_slot_fillers(SEPARATOR.join(texts), {key}) == {
                e for e in expected if pattern_key(e[0]) == key
            }


def test_matches_only_whole_values_within_a_single_text():
    outlines = [outline(value) for value in ("ann lee", "ann\nlee", "k7", "(ann)")]
    keys = {key for value_outline in outlines for key in value_outline[:2]}
    shapes = {value_outline[2:] for value_outline in outlines}
    spans_per_text = find_spans_by_outline(
        ["", "Ann Lee, ann lea, k8 and ann", "lee K7"], keys, shapes
    )
    assert spans_per_text == [[], [("identifier", 0, 7)], [("identifier", 4, 6)]]


def test_redaction_preserves_rows_and_schema(spark):
    redaction_cases = {
        f"😀 ann@example.org, {CARD_NUMBER}": "😀 [EMAIL], [CARD]",
        "bob@192.0.2.1 192.0.2.256": "[EMAIL] 192.0.2.256",
        f"{'7' * 200_000} {'x' * 200_000} +1 (202) 555-0100": f"{'7' * 200_000} {'x' * 200_000} [PHONE]",
    }
    docs_df = create_documents_df(
        spark,
        [(doc_id, text) for text in redaction_cases for doc_id in (1, 1, None)]
        + make_edge_case_rows(),
    )
    pii_result = find_personal_data(docs_df)
    expected_df = create_documents_df(
        spark,
        [(doc_id, text) for text in redaction_cases.values() for doc_id in (1, 1, None)]
        + make_edge_case_rows(),
    )
    assert pii_result.redact(docs_df, "n_chars").dtypes == docs_df.dtypes
    assert to_multiset(pii_result.redact(docs_df, "n_chars")) == to_multiset(
        expected_df
    )
    assert to_multiset(pii_result.spans().select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_empty_table(spark):
    pii_result = find_personal_data(create_documents_df(spark, []))
    assert (
        pii_result.spans().collect()
        == pii_result.patterns.collect()
        == pii_result.redact(create_documents_df(spark, [])).collect()
        == []
    )


def test_personal_data_spans_query_matches_reference_on_sample_data(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    for row in (
        personal_data_spans(spark, tables_dir)
        .join(read_table(spark, tables_dir, "documents"), "doc_id")
        .collect()
    ):
        expected_base_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_pii_spans(row.text)
        )
        assert (
            row.base_sha256 == hashlib.sha256(expected_base_spans.encode()).hexdigest()
        )
        assert row.spans.startswith(expected_base_spans)
        assert all(
            row[f"n_{kind}"] == expected_base_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
