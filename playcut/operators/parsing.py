"""Parse raw log lines into records and events in a single pass without a shuffle. Also supports streaming."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from playcut.functions import roles
from playcut.functions.clock import epoch_millis
from playcut.functions.events import EVENT_COLUMNS, field_at
from playcut.functions.sql import evaluate_once, is_one_of
from playcut.functions.text import (
    first_match,
    matches_fully,
    last_token,
    matches,
    trim_blanks,
)
from playcut.rules import (
    CODE_LENGTH,
    CODE_PATTERN,
    DEFAULT_RULES,
    ErrorCode,
    Rules,
    validate_code,
)
from playcut.sources.scratch import materialize

# The line format: `2016-03-01 20:15:07 [tags]INFO|FAMILY|[5300125] parameters`.
TIME_AFTER_YEAR_PATTERN = r"-\d\d-\d\d \d\d:\d\d:\d\d"
TIMESTAMP_LENGTH = 19
CODE_PREFIX_PATTERN = r"INFO\|[A-Z]{1,10}\|\["

# A record without errors is a valid event.
IS_VALID = "(errs IS NULL)"

MAX_BROADCAST_POSITIONS = 200_000


def extract_fields(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trim `line` and add `ts_text`, `code`, `params` and `ts_ms`, using null for missing fields.

    `params` is the text after the last closing bracket, ignoring trailing brackets.
    """
    ts_prefix = f"left(line, {TIMESTAMP_LENGTH})"
    ts_text = f"if({matches_fully(ts_prefix, str(rules.year) + TIME_AFTER_YEAR_PATTERN)}, {ts_prefix}, NULL)"
    from_code = first_match("line", f"{CODE_PREFIX_PATTERN}({CODE_PATTERN}.*)")
    # The second regex only runs if the first code has no closing bracket or the line ends in a bracket.
    is_fast_path = f"substring(_from_code, {CODE_LENGTH + 1}, 1) = ']' AND NOT endswith(_from_code, ']')"
    from_closed_code = first_match(
        "line", rf"({CODE_PREFIX_PATTERN}{CODE_PATTERN}\].*)"
    )
    fields = f"struct({ts_text} AS ts_text, left(_from_code, {CODE_LENGTH}) AS code, {trim_blanks('_params')} AS params)"
    # Emit the fields from a generator so they are evaluated once, however many filters reference them.
    return (
        lines.withColumn("line", expr(trim_blanks("coalesce(line, '')")))
        .selectExpr("*", f"{from_code} AS _from_code")
        .selectExpr("*", f"if({is_fast_path}, _from_code, {from_closed_code}) AS _body")
        .selectExpr("*", f"trim({last_token('_body', ']')}) AS _params")
        .selectExpr("*", f"inline(array({fields}))")
        .selectExpr(
            "* EXCEPT (_from_code, _body, _params)",
            f"{epoch_millis('ts_text', rules.time_zone)} AS ts_ms",
        )
    )


def mentions(codes: Sequence[str]) -> str:
    """Build a cheap pre-filter that matches every raw line with one of `codes`, so rejected lines skip parsing."""
    for code in codes:
        validate_code(code)
    # A longer literal prefix lets the regex search skip further ahead.
    prefix = os.path.commonprefix(list(codes))
    return matches(
        "line",
        rf"\|\[{prefix}(?:{'|'.join(code.removeprefix(prefix) for code in codes)})",
    )


def select_valid_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid records as events, including any extra columns listed in `keep`."""
    return records.filter(IS_VALID).select(*EVENT_COLUMNS, *keep)


class LogParser:
    """Parses DataFrames with `line_id` and `line` columns, passing other columns through.

    Args:
        lookup: `(code, positions)`, the positions of the role ID fields for each event code.
        rules: The year and time zone of the log, and whether to extract roles from sale lines.
    """

    def __init__(self, lookup: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
        self.rules = rules
        self._positions = _snapshot_lookup(lookup)

    def candidates(self, lines: DataFrame) -> DataFrame:
        """Return one row per expected role ID in each line, and at least one row per line.

        Extends `extract_fields` with `family` (sale lines only), `pos` (zero-based row index within the line),
        `field_no` (the lookup position used, if any) and `candidate` (the extracted text or an error code).
        """
        family = f"if({is_one_of('code', roles.SALE_CODES)}, {first_match('line', roles.FAMILY_PATTERN)}, NULL)"
        candidate = f"""
            CASE WHEN params IS NULL THEN {roles.error_text(ErrorCode.UNPARSABLE_LINE)}
                 WHEN field_no IS NULL THEN {roles.extract_fallback_candidate(self.rules)}
                 ELSE coalesce({field_at("field_no")}, {roles.error_text(ErrorCode.MISSING_FIELD)}) END"""
        candidates = (
            extract_fields(lines, self.rules)
            .selectExpr(
                "*",
                f"{family} AS family",
                "if(params IS NULL, NULL, code) AS _listed_code",
            )
            .join(self._positions, "_listed_code", "left")
            .selectExpr(
                "* EXCEPT (_listed_code, pos)",
                "coalesce(pos, 0) AS pos",
                f"{candidate} AS candidate",
            )
        )
        return (
            _add_buyer_candidates(candidates) if self.rules.sale_roles else candidates
        )

    def listed_candidates(self, lines: DataFrame) -> DataFrame:
        """Return the `candidates` extracted using a position from the lookup."""
        return self.candidates(lines).filter("field_no IS NOT NULL")

    def unlisted_candidates(self, lines: DataFrame) -> DataFrame:
        """Return the `candidates` from parsable lines whose code is not in the lookup."""
        return self.candidates(lines).filter("field_no IS NULL AND params IS NOT NULL")

    def records(self, lines: DataFrame) -> DataFrame:
        """Validate the `candidates`, adding `role` or `role_err`, plus `errs`, which lists all errors."""
        null_errors = {
            "ts_text": ErrorCode.NO_TIME,
            "code": ErrorCode.NO_CODE,
            "params": ErrorCode.NO_PARAMS,
        }
        line_errors = ", ".join(
            f"if({col} IS NULL, {roles.error_text(err)}, NULL)"
            for col, err in null_errors.items()
        )
        errs = f"if(role IS NULL OR ts_text IS NULL, concat_ws('@', role_err, {line_errors}), NULL)"
        return (
            self.candidates(lines)
            .selectExpr(
                "*", f"{evaluate_once(roles.parse_role_id('candidate'))} AS role"
            )
            .selectExpr(
                "*",
                f"if(role IS NULL, {roles.role_error('candidate')}, NULL) AS role_err",
            )
            .selectExpr("*", f"{errs} AS errs")
        )

    def events(
        self, lines: DataFrame, codes: Sequence[str] = (), keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid records as events, optionally filtered to `codes`."""
        if not codes:
            return select_valid_events(self.records(lines), keep)
        return select_valid_events(
            self.records(lines.filter(mentions(codes))), keep
        ).filter(is_one_of("code", codes))


def _add_buyer_candidates(candidates: DataFrame) -> DataFrame:
    """Add the buyer as a second candidate for each two-party sale that is not covered by the lookup."""
    has_buyer = f"field_no IS NULL AND {roles.has_seller_and_buyer()}"
    parties = candidates.selectExpr(
        "*", f"explode(if({has_buyer}, array(false, true), array(false))) AS _is_buyer"
    )
    return parties.selectExpr(
        "* EXCEPT (pos, candidate, _is_buyer)",
        "if(_is_buyer, 1, pos) AS pos",
        f"if(_is_buyer, {roles.extract_tagged_role('BuyerId')}, candidate) AS candidate",
    )


def _snapshot_lookup(lookup: DataFrame) -> DataFrame:
    """Snapshot the lookup so that later changes to its source file have no effect.

    Small lookups are broadcast. Larger ones are materialized and shuffled, which lets adaptive query execution split
    skewed codes in the join.
    """
    valid_lookup = lookup.filter(matches_fully("code", CODE_PATTERN))
    positions = valid_lookup.selectExpr(
        "code AS _listed_code", "posexplode(positions) AS (pos, field_no)"
    )
    head = positions.limit(MAX_BROADCAST_POSITIONS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_POSITIONS:
        return materialize(positions).hint("rebalance")
    return broadcast(lookup.sparkSession.createDataFrame(head, positions.schema))
