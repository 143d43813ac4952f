"""Synthetic test documents. All words and personal data in them are fictitious."""

import random
import re

from pyspark.sql.functions import lit

from tests.helpers import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names of the operators' output and intermediate columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = """words lines score spans size node label labels digest row_key count found block blocks lot doc key
    language copies kept path host pattern action shared rates a.b""".split()

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^ \t-\r]+")
WORD_PATTERN = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ten", "sur", "va", "dor", "pe", "nul", "ish"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_edge_case_rows(long_words=60_000):
    """Return `(doc_id, text)` edge cases: null and duplicate IDs, duplicate rows, no words, a huge word and a long text."""
    duplicate_text = generate_text("repeated", 60)
    return [
        *[
            (-1, None),
            (-2, ""),
            (-3, " \t\r\n\x0b\x0c"),
            (-4, "   İ K ß 😀 界\x00"),
            (-5, "12 34 .."),
        ],
        *[
            (None, None),
            (None, generate_text("no id", 70)),
            (-6, duplicate_text),
            (-6, duplicate_text),
            (-6, generate_text("same id", 55)),
        ],
        *[(-7, "a" * 100_000), (-8, generate_text("long", long_words))],
    ]


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit(f"own {name}").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text[, lang[, source]])` rows and add all `CONFLICTING_COLUMNS`."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(create_df(spark, padded_rows, SCHEMA))
