"""Token counting with a unigram model, without materializing the tokens.

The distinct pre-tokens of many documents share one trie. Each prefix's forward score is computed once for all
pre-tokens that start with it, and the token count at a pre-token's terminal node is reused for every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from playcut.functions.sql import named_columns
from playcut.llm.batches import (
    parent_indices,
    apply_text_kernel,
    chunk_slices,
    to_struct_array,
)
from playcut.llm.unigram import UnigramModel

# More text per trie means more shared prefixes and fewer nodes per word.
TEXT_BYTES_PER_TRIE = 2**23


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return `doc_id`, `n_pretokens`, `n_tokens` and `log_prob` for the most likely segmentation of each full text.

    Each task builds tries over its own documents, so there is no shuffle and frequent words cannot become hot keys.
    Texts are not normalized. Null or empty text has no tokens. Duplicate rows and null ids each get their own result.
    Ties are broken in favor of the segmentation with the longer last piece. Other columns are ignored, and empty
    input returns no rows.
    """
    result_schema = "n_pretokens bigint, n_tokens bigint, log_prob double"
    counts = apply_text_kernel(
        partial(_count_text_tokens, model),
        result_schema,
        "text",
        piece_bytes=TEXT_BYTES_PER_TRIE,
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def build_pretoken_table(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Break down a corpus's token usage by distinct `pretoken` (as bytes), with `n_occurrences` and `n_tokens`.

    Pre-tokens are range-partitioned and sorted so that those with a common prefix share a trie.
    """
    texts = docs.selectExpr("make_valid_utf8(coalesce(text, '')) AS text")
    grouped_counts = texts.mapInArrow(
        partial(_count_pretokens, model), "pretoken binary, n bigint"
    ).groupBy("pretoken")
    token_count_udf = arrow_udf(
        lambda pretokens: pa.array(model.divide(pretokens)[0]), "bigint"
    )
    return (
        grouped_counts.agg(*named_columns(n_occurrences="sum(n)"))
        .orderBy("pretoken")
        .withColumn("n_tokens", token_count_udf("pretoken"))
    )


def _count_text_tokens(model: UnigramModel, texts: pa.Array) -> pa.Array:
    pretokens, n_pretokens = model.pretokens(texts)
    encoded = pretokens.dictionary_encode()
    n_tokens, costs = model.divide(encoded.dictionary)
    text_idx = parent_indices(n_pretokens)
    dictionary_idx = encoded.indices.to_numpy()
    return to_struct_array(
        n_pretokens=n_pretokens,
        n_tokens=np.bincount(text_idx, n_tokens[dictionary_idx], len(texts)).astype(
            np.int64
        ),
        log_prob=0.0 - np.bincount(text_idx, costs[dictionary_idx], len(texts)),
    )


def _count_pretokens(
    model: UnigramModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], TEXT_BYTES_PER_TRIE):
            pretokens, counts = (
                model.pretokens(batch["text"][chunk])[0].value_counts().flatten()
            )
            yield pa.record_batch(
                {"pretoken": pretokens.cast(pa.binary()), "n": counts}
            )
