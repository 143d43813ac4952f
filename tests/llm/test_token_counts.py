"""Test token counts against a reference Viterbi pass over full texts and an independent unigram tokenizer."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer, models

from playcut.llm.queries import VOCABULARY_FILE, document_tokens
from playcut.llm.token_counts import count_tokens, build_pretoken_table
from playcut.llm.unigram import (
    COST_UNIT,
    FALLBACK_PENALTY,
    UnigramModel,
    read_sentencepiece,
)
from playcut.sources.tables import read_table
from tests.helpers import to_multiset
from tests.llm.corpus import create_documents_df, make_edge_case_rows

# Use integer scores so that many segmentations tie.
VOCAB_SCORES = {
    "a": -2,
    "b": -2,
    " ": -3,
    "aa": -4,
    "ab": -3,
    "bab": -5,
    " a": -2,
    "abba": -4,
    "bc": -9,
    "é": -5,
    "aéa": -6,
}


def reference_tokenization(text):
    text_bytes = f" {text}".replace("▁", " ").encode() if text else b""
    fallback_cost = FALLBACK_PENALTY - min(VOCAB_SCORES.values())
    costs = {bytes([byte]): fallback_cost for byte in range(256)} | {
        piece.encode(): -score for piece, score in VOCAB_SCORES.items()
    }
    best = [(0, 0)]
    for end in range(1, len(text_bytes) + 1):
        starts = (
            start
            for start in range(max(end - 4, 0), end)
            if text_bytes[start:end] in costs
        )
        candidates = (
            (best[start][0] + 1, best[start][1] - costs[text_bytes[start:end]])
            for start in starts
        )
        best.append(max(candidates, key=lambda candidate: candidate[1]))
    return best[-1]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    texts = [
        "".join(rng.choices("aaaabbb cé▁界", k=rng.randrange(40))) for _ in range(400)
    ]
    return [
        *enumerate(
            [*texts, *("".join(rng.choices("ab", k=n)) for n in range(120, 140))]
        ),
        *make_edge_case_rows(5000),
    ]


def test_counts_match_full_text_tokenization(spark, rows):
    actual_df = count_tokens(
        create_documents_df(spark, rows), UnigramModel(VOCAB_SCORES)
    ).drop("n_pretokens")
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *reference_tokenization(text)) for doc_id, text in rows
    )


def test_pretokens_are_unique_and_sum_to_total_token_count(spark, rows):
    pretoken_rows = build_pretoken_table(
        create_documents_df(spark, rows), UnigramModel(VOCAB_SCORES)
    ).collect()
    assert len({bytes(row.pretoken) for row in pretoken_rows}) == len(pretoken_rows)
    assert sum(row.n_occurrences * row.n_tokens for row in pretoken_rows) == sum(
        reference_tokenization(text)[0] for _, text in rows
    )


def test_handles_empty_input_and_null_text(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), UnigramModel(VOCAB_SCORES)
        ).collect()
        == []
    )
    assert (
        build_pretoken_table(
            create_documents_df(spark, [(1, None)]), UnigramModel(VOCAB_SCORES)
        ).collect()
        == []
    )
    assert to_multiset(
        count_tokens(create_documents_df(spark, [(1, None)]), UnigramModel({}))
    ) == to_multiset([(1, 0, 0, 0.0)])


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model"
)
def test_query_matches_huggingface_unigram_tokenizer(spark, data_dir):
    log_probs = read_sentencepiece(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = [
        (piece, round(score / COST_UNIT) * COST_UNIT)
        for piece, score in log_probs.items()
    ]
    special_tokens = [
        (name, pieces[-1][1])
        for name in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    reference_tokenizer = Tokenizer(
        models.Unigram(special_tokens + pieces, unk_id=0, byte_fallback=True)
    )
    tables_dir = str(data_dir / "sf0.001")
    docs = read_table(spark, tables_dir, "documents").collect()
    expected = {
        row.doc_id: len(reference_tokenizer.encode(f" {row.text}")) for row in docs
    }
    assert (
        dict(document_tokens(spark, tables_dir).select("doc_id", "n_tokens").collect())
        == expected
    )
