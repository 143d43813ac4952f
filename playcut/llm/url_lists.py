"""Versioned URL blocklists and allowlists, applied to each capture as of its fetch time.

A list entry is `(list_name, pattern, action, listed_on, expires_on)`. The pattern is a host, which also matches its
subdomains, with an optional path, which also matches its subpaths. Scheme, port, query and fragment are ignored. The
action is `block`, `allow` or `remove`. An entry is valid from midnight UTC on `listed_on` until the same list's next
entry for that pattern, or until the start of `expires_on`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.sql import evaluate_once, named_columns
from playcut.llm.documents import url_host, url_path
from playcut.operators.joins import join_lookup, checkpoint_and_measure

_ACTION_PRIORITY = "array_position(array('remove', 'allow', 'block'), action)"
_MAX_DATE = "DATE '9999-12-31'"
_CAPTURE_KEY = "concat_ws(':', page_id, xxhash64(url, fetched_at))"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return `(list_name, pattern, action, valid_from, valid_to)`, where `valid_to` is exclusive, or null if open.

    Intervals never overlap within a list and pattern. Same-day entries are deduplicated by action priority (`block`,
    then `allow`, then `remove`) and then by latest expiry. Entries missing a host, date or known action are ignored.
    A null list name is treated as a separate list.
    """
    pattern = f"concat_ws('/', {url_host('pattern')}, {_path_segments_sql('pattern')})"
    valid_entries = entries.filter(
        f"{url_host('pattern')} != '' AND listed_on IS NOT NULL AND {_ACTION_PRIORITY} > 0"
    )
    top_entry = f"max(struct({_ACTION_PRIORITY}, coalesce(date(expires_on), {_MAX_DATE}) AS expires_on, action))"
    by_day = valid_entries.groupBy(
        "list_name", *named_columns(pattern=pattern, valid_from="date(listed_on)")
    )
    next_valid_from = (
        "lead(valid_from) OVER (PARTITION BY list_name, pattern ORDER BY valid_from)"
    )
    valid_to = f"nullif(least(superseded, entry.expires_on), {_MAX_DATE})"
    return (
        by_day.agg(*named_columns(entry=top_entry))
        .selectExpr("*", f"{next_valid_from} AS superseded")
        .selectExpr(
            "list_name",
            "pattern",
            "entry.action",
            "valid_from",
            f"{valid_to} AS valid_to",
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag whether each `(page_id, url, fetched_at)` capture was blocked at its fetch time.

    The most specific active pattern takes precedence: most host labels first, then most path segments. Ties prefer
    `block`, then the latest start, then the greatest list name. Captures with no URL, timestamp or active entry are
    not blocked. Each input row produces one output row, including duplicates and null IDs. URLs can be any length,
    other columns are ignored, and empty lists block nothing.

    Returns:
        The three input columns, `blocked`, `n_active` (the number of matching active entries), and the `list_name`,
        `pattern`, `action`, `valid_from` and `valid_to` of the highest-precedence entry, or nulls if there is none.
    """
    keyed_captures = captures.selectExpr(
        "page_id", "url", "fetched_at", f"{_CAPTURE_KEY} AS capture"
    )
    precedence = f"struct(n_labels, n_segments, {_ACTION_PRIORITY}, valid_from, list_name, pattern, action, valid_to)"
    by_capture = _join_active_entries(
        keyed_captures, build_validity_intervals(entries)
    ).groupBy("capture")
    best_matches = by_capture.agg(
        *named_columns(entries=f"collect_set({precedence})")
    ).selectExpr("capture", "size(entries) AS n_active", "array_max(entries) AS entry")
    return keyed_captures.join(best_matches, "capture", "left").selectExpr(
        "page_id",
        "url",
        "fetched_at",
        "entry.action <=> 'block' AS blocked",
        "coalesce(n_active, 0L) AS n_active",
        *(
            f"entry.{name}"
            for name in ("list_name", "pattern", "action", "valid_from", "valid_to")
        ),
    )


def _join_active_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each capture to the latest interval per list and matching pattern, dropping expired intervals.

    A pattern has at most one interval per day, so its history is joined as a single sorted array and binary-searched
    for each capture. This avoids sorting a hot host's captures or collecting them in one partition.
    """
    depth_columns = named_columns(
        n_labels="size(split(substring_index(pattern, '/', 1), '[.]'))",
        n_segments="size(split(pattern, '/')) - 1",
    )
    history = named_columns(
        history="sort_array(collect_list(struct(valid_from, valid_to, action)))"
    )
    histories = checkpoint_and_measure(
        intervals.groupBy("list_name", "pattern")
        .agg(*history)
        .select("*", *depth_columns)
    )
    max_sizes = histories.rows.selectExpr(
        "max(n_labels)", "max(n_segments)", "max(size(history))"
    ).first()
    max_labels, max_segments, max_intervals = (value or 1 for value in max_sizes)

    strides = ", ".join(
        str(2**bit) for bit in reversed(range(max_intervals.bit_length()))
    )
    search_step = "(n, stride) -> if(get(history, n + stride - 1).valid_from <= day, n + stride, n)"
    latest_interval = f"get(history, aggregate(array({strides}), 0, {search_step}) - 1)"
    return (
        join_lookup(
            _generate_url_patterns(captures, max_labels, max_segments),
            histories,
            ["pattern"],
            ["capture"],
        )
        .selectExpr("* EXCEPT (history)", f"{evaluate_once(latest_interval)} AS begun")
        .selectExpr("* EXCEPT (begun)", "begun.*")
        .filter("valid_from IS NOT NULL AND (valid_to IS NULL OR day < valid_to)")
    )


def _generate_url_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return `(capture, day, pattern)` for every pattern matching a URL, up to the given host and path depths."""
    day = "date_from_unix_date(int(floor(unix_seconds(timestamp(fetched_at)) / 86400)))"
    pattern = (
        "concat_ws('/', substring_index(host, '.', -labels), slice(segments, 1, depth))"
    )
    return (
        captures.select(
            "capture",
            *named_columns(
                day=day, host=url_host("url"), segments=_path_segments_sql("url")
            ),
        )
        .filter("host != '' AND day IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(size(split(host, '[.]')), {max_labels}))) AS labels",
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(size(segments), {max_segments}))) AS depth"
        )
        .selectExpr("capture", "day", f"{pattern} AS pattern")
    )


def _path_segments_sql(url: str) -> str:
    return f"array_remove(split({url_path(url)}, '/'), '')"
