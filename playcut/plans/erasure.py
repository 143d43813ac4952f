"""Erase roles from the batch job's outputs, including references in other roles' events and in rejected lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import literal, named_columns
from playcut.functions.text import matches_fully
from playcut.operators.joins import SizedTable, join_lookup, checkpoint_and_measure
from playcut.operators.rejects import QUARANTINED
from playcut.rules import KINDS
from playcut.session import run_concurrently
from playcut.sources import files
from playcut.sources.scratch import scratch_scope
from playcut.sources.segment_json import read_segments, write_segments

ERASABLE_OUTPUTS = (*KINDS, *QUARANTINED)
REDACTION_PLACEHOLDER = "ERASED"

_NO_DIGIT_BEFORE = "(?<![0-9])"
_NO_DIGIT_AFTER = "(?![0-9])"
_MENTION_PATTERN = literal(f"{_NO_DIGIT_BEFORE}[0-9]{{7,12}}{_NO_DIGIT_AFTER}")
# The two parts of an `event` in a segment. Its timestamp and code are never treated as role mentions.
_TIME_AND_CODE = "substring_index(event, '@', 2)"
_PARAMS = f"substring(event, length({_TIME_AND_CODE}) + 1)"


def erase_roles(
    roles: DataFrame, sources: Mapping[str, str], targets: Mapping[str, str]
) -> None:
    """Rewrite each of the `ERASABLE_OUTPUTS` in its original format with the given `role` ids erased.

    Segments belonging to these roles are dropped. All other occurrences of their ids, with or without leading
    zeros, are replaced with `ERASED`. Segments and counts are not recomputed, so erasure is idempotent.

    Sources are never modified, so an interrupted run loses no data; their owner deletes them once the targets are
    complete. A rerun skips complete targets and writes the rest, so each list of roles needs its own targets.
    """
    spark = roles.sparkSession
    if overlapping_paths := set(map(files.child, sources.values())) & set(
        map(files.child, targets.values())
    ):
        raise FileExistsError(
            f"refusing to overwrite {', '.join(sorted(overlapping_paths))}"
        )
    pending_outputs = [
        output
        for output in ERASABLE_OUTPUTS
        if not files.keep_if_complete(spark, targets[output])
    ]
    with scratch_scope(spark):
        valid_roles = roles.filter(matches_fully("trim(role)", "[0-9]{1,12}"))
        listed = checkpoint_and_measure(
            valid_roles.selectExpr("string(bigint(role)) AS role").distinct()
        )
        erase_funcs = {
            output: _erase_segments if output in KINDS else _erase_records
            for output in pending_outputs
        }
        run_concurrently(
            spark,
            *(
                partial(erase, listed, sources[name], targets[name])
                for name, erase in erase_funcs.items()
            ),
        )


def read_erasable_outputs(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read all segments and quarantined records as `(folder, role, mark, seqs, record_text)`."""
    output_dfs = {kind: read_segments(spark, paths[kind]) for kind in KINDS}
    output_dfs |= {
        output: spark.read.text(paths[output]).toDF("record_text")
        for output in QUARANTINED
    }
    labelled_dfs = (
        df.selectExpr(f"{literal(output)} AS folder", "*")
        for output, df in output_dfs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def _erase_segments(listed: SizedTable, source: str, target: str) -> None:
    segments = read_segments(listed.rows.sparkSession, source).selectExpr(
        "*", "xxhash64(seqs) AS spread"
    )
    retained_df = join_lookup(segments, listed, ["role"], ["spread"], "left_anti")
    with_mentions_df = _with_mentions(
        retained_df,
        f"concat_ws(' ', mark, transform(seqs, event -> {_PARAMS}))",
        listed,
    )
    redacted_seqs_sql = (
        f"transform(seqs, event -> concat({_TIME_AND_CODE}, {_redact_sql(_PARAMS)}))"
    )
    write_segments(
        with_mentions_df.select(
            "role", *named_columns(mark=_redact_sql("mark"), seqs=redacted_seqs_sql)
        ),
        target,
    )


def _erase_records(listed: SizedTable, source: str, target: str) -> None:
    records = listed.rows.sparkSession.read.text(source)
    redacted_df = _with_mentions(records, "value", listed).selectExpr(
        _redact_sql("value")
    )
    files.write_text(redacted_df.repartition(max(len(records.inputFiles()), 1)), target)


def _with_mentions(df: DataFrame, text_sql: str, listed: SizedTable) -> DataFrame:
    """Add `mentions`, a regex matching the listed role ids in each row's text, or null if there are none.

    The input is read twice rather than materialized, with a hash of the text as the join key. Hash collisions
    are harmless: colliding texts share a pattern, but it only matches listed roles.
    """
    keyed_df = df.selectExpr("*", f"xxhash64({text_sql}) AS text_key")
    numbers_sql = f"explode(array_distinct(regexp_extract_all({text_sql}, {_MENTION_PATTERN}, 0))) AS number"
    candidates = keyed_df.selectExpr("text_key", numbers_sql).selectExpr(
        "*", "string(bigint(number)) AS role"
    )
    pattern_sql = f"concat('{_NO_DIGIT_BEFORE}(?:', array_join(collect_set(number), '|'), '){_NO_DIGIT_AFTER}')"
    matches_by_text = join_lookup(
        candidates, listed, ["role"], ["text_key"], "left_semi"
    ).groupBy("text_key")
    return keyed_df.join(
        checkpoint_and_measure(
            matches_by_text.agg(*named_columns(mentions=pattern_sql))
        ).join_side(),
        "text_key",
        "left",
    )


def _redact_sql(text_sql: str) -> str:
    return f"coalesce(regexp_replace({text_sql}, mentions, {literal(REDACTION_PLACEHOLDER)}), {text_sql})"
