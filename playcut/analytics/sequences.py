"""Statistics on event sequences within segments. All take the output of `stored.code_sequences`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.sequences import (
    join_codes,
    adjacent_pairs,
    ngrams,
    count_occurrences,
)
from playcut.functions.sql import evaluate_once, named_columns
from playcut.operators.joins import join_lookup
from playcut.operators.scan import previous_non_null, scan
from playcut.operators.slicing import checkpoint_and_slice
from playcut.sources.scratch import checkpoint

_TRANSITION_KEYS = ["kind", "from_code", "to_code"]
# Each window partition holds one code's successors, so its size is bounded by the number of distinct codes.
_FROM_CODE_WINDOW = "PARTITION BY kind, from_code"
_FIRST_SURROGATE, _N_SURROGATES = 0xD800, 0x800


def compute_code_shares(sequences: DataFrame) -> DataFrame:
    """Return one row per segment and distinct `code`, with its `n_events` and `share`. Requires no shuffle."""
    segment_codes = sequences.selectExpr("*", "explode(array_distinct(codes)) AS code")
    code_counts = segment_codes.selectExpr(
        "*", f"{count_occurrences('codes', 'code')} AS n_events"
    )
    return code_counts.selectExpr("* EXCEPT (codes)", "n_events / size(codes) AS share")


def compute_code_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Measure code distribution drift between baseline and current segments, per kind and mark.

    `divergence` is the Jensen-Shannon divergence, from 0 to 1 bit. `top_code` is the code whose share changed
    most, by `top_change`; ties go to the smallest code. All three are null unless both inputs have segments.
    """
    baseline_codes, current_codes = (
        df.select("kind", "mark", "codes") for df in (baseline, current)
    )
    combined = baseline_codes.selectExpr("*", "false AS is_current").union(
        current_codes.selectExpr("*", "true")
    )
    count_aggs = named_columns(
        before="count_if(NOT is_current)",
        after="count_if(is_current)",
        n_earlier="count_if(place = 0 AND NOT is_current)",
        n_current="count_if(place = 0 AND is_current)",
    )
    # Window partition size is bounded by the number of distinct codes.
    totals = (
        f"sum({side}) OVER (PARTITION BY kind, mark) AS all_{side}"
        for side in ("before", "after")
    )
    divergence_terms = " + ".join(
        f"if({share} = 0, 0, {share} * log2(2 * {share} / (p + q)))" for share in "pq"
    )
    exact_diff = "abs(cast(after AS decimal(19)) * all_before - cast(before AS decimal(19)) * all_after)"
    drift_aggs = named_columns(
        n_earlier="sum(n_earlier)",
        n_current="sum(n_current)",
        divergence=f"sum({divergence_terms}) / 2",
        top=f"min(struct(-{exact_diff}, code, q - p AS change)) FILTER (WHERE p + q IS NOT NULL)",
    )
    return (
        combined.selectExpr("*", "posexplode(codes) AS (place, code)")
        .groupBy("kind", "mark", "code")
        .agg(*count_aggs)
        .selectExpr("*", *totals)
        .selectExpr(
            "*",
            "try_divide(before, all_before) AS p",
            "try_divide(after, all_after) AS q",
        )
        .groupBy("kind", "mark")
        .agg(*drift_aggs)
        .selectExpr(
            "* EXCEPT (top)", "top.code AS top_code", "top.change AS top_change"
        )
    )


def compute_code_tfidf(sequences: DataFrame) -> DataFrame:
    """Compute count, share and TF-IDF weight per segment and code, using segments of the same kind as the corpus."""
    sequences = checkpoint(sequences.select("segment_id", "kind", "codes"))
    term_freqs = compute_code_shares(sequences)
    doc_freqs = term_freqs.groupBy("kind", "code").agg(
        *named_columns(n_holding="count(*)")
    )
    idf_counts = doc_freqs.join(
        sequences.groupBy("kind").agg(*named_columns(n_all="count(*)")), "kind"
    )
    joined = join_lookup(term_freqs, idf_counts, ["kind", "code"], ["segment_id"])
    return joined.selectExpr(
        "segment_id",
        "code",
        "n_events",
        "share",
        "share * ln(n_all / n_holding) AS weight",
    )


def compute_transition_probabilities(sequences: DataFrame) -> DataFrame:
    """Compute the count, distinct role count and probability of each code-to-code transition, per kind."""
    return (
        _transitions(sequences)
        .groupBy(*_TRANSITION_KEYS)
        .agg(*named_columns(n_transitions="count(*)", n_roles="count(DISTINCT role)"))
        .selectExpr(
            "*",
            f"n_transitions / sum(n_transitions) OVER ({_FROM_CODE_WINDOW}) AS probability",
        )
    )


def compute_surprisal(sequences: DataFrame) -> DataFrame:
    """Compute each segment's mean and maximum transition surprisal in bits, with add-one smoothing."""
    sequences = checkpoint(sequences.select("segment_id", "kind", "codes"))
    transitions = _transitions(sequences)
    vocab_sizes = (
        compute_code_shares(sequences)
        .groupBy("kind")
        .agg(*named_columns(n_codes="count(DISTINCT code)"))
    )
    model = (
        transitions.groupBy(*_TRANSITION_KEYS)
        .agg(*named_columns(n="count(*)"))
        .join(vocab_sizes, "kind")
        .selectExpr(
            *_TRANSITION_KEYS,
            f"log2((sum(n) OVER ({_FROM_CODE_WINDOW}) + n_codes) / (n + 1)) AS bits",
        )
    )
    scored = join_lookup(transitions, model, _TRANSITION_KEYS, ["segment_id"]).groupBy(
        "segment_id"
    )
    return scored.agg(
        *named_columns(
            n_transitions="int(count(*))", mean_bits="avg(bits)", max_bits="max(bits)"
        )
    )


def find_top_trigrams(sequences: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` code trigrams per kind and mark, ranked by the number of segments containing them."""
    rank_window = (
        "PARTITION BY kind, mark ORDER BY n_segments DESC, n_occurrences DESC, trigram"
    )
    # Sorting makes duplicate trigrams adjacent, so counting first occurrences counts each segment once.
    is_first = "trigram IS DISTINCT FROM get(trigrams, place - 1)"
    return (
        sequences.selectExpr(
            "kind",
            "mark",
            f"{evaluate_once('sort_array(' + ngrams('codes', 3) + ')')} AS trigrams",
        )
        .selectExpr("*", "posexplode(trigrams) AS (place, trigram)")
        .groupBy("kind", "mark", "trigram")
        .agg(
            *named_columns(n_segments=f"count_if({is_first})", n_occurrences="count(*)")
        )
        .selectExpr(
            "kind",
            "mark",
            f"row_number() OVER ({rank_window}) AS place",
            "trigram",
            "n_segments",
            "n_occurrences",
        )
        .filter(f"place <= {top_n:d}")
    )


def find_identical_sequences(sequences: DataFrame, min_length: int = 8) -> DataFrame:
    """Find complete code sequences shared by multiple roles, which suggests they ran the same script."""
    aggs = named_columns(
        n_segments="count(*)",
        n_roles="count(DISTINCT role)",
        n_marks="count(DISTINCT mark)",
        first_segment_id="min(segment_id)",
    )
    eligible = sequences.filter(f"size(codes) >= {min_length:d}")
    return (
        eligible.groupBy("kind", *named_columns(codes=join_codes("codes")))
        .agg(*aggs)
        .filter("n_roles > 1")
    )


def edit_distance(left: str, right: str, alphabet: str) -> str:
    """Return SQL for the Levenshtein distance between two arrays. `alphabet` holds all their distinct values.

    Each value is encoded as one character so that the built-in string `levenshtein` can be used.
    """

    def encode_as_string(values: str) -> str:
        positions = f"transform({values}, value -> array_position({alphabet}, value))"
        code_point_hex = f"lpad(hex(if(place < {_FIRST_SURROGATE}, place, place + {_N_SURROGATES})), 8, '0')"
        return f"decode(unhex(array_join(transform({positions}, place -> {code_point_hex}), '')), 'UTF-32')"

    return f"levenshtein({encode_as_string(left)}, {encode_as_string(right)})"


def compute_successive_distances(sequences: DataFrame) -> DataFrame:
    """Compute each segment's edit distance to the previous segment with the same role and kind."""
    sequences, slicing = checkpoint_and_slice(
        sequences.drop("mark"), ["kind", "role"], ["start_ms", "segment_id"]
    )
    return (
        scan(sequences, slicing, earlier=previous_non_null("struct(segment_id, codes)"))
        .filter("earlier IS NOT NULL")
        .selectExpr(
            "*", f"{evaluate_once('array_union(codes, earlier.codes)')} AS alphabet"
        )
        .selectExpr(
            "*", f"{edit_distance('codes', 'earlier.codes', 'alphabet')} AS distance"
        )
        .selectExpr(
            *("segment_id", "earlier.segment_id AS previous_id", "distance"),
            "distance / greatest(size(codes), size(earlier.codes)) AS relative_distance",
        )
    )


def _transitions(sequences: DataFrame) -> DataFrame:
    return sequences.selectExpr(
        "* EXCEPT (codes)", f"inline({adjacent_pairs('codes')}) AS (from_code, to_code)"
    )
