"""Test the as-of join with URL lists against a replay of all entries for each capture. All sites are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from playcut.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import with_conflicting_columns

ACTIONS = ["remove", "allow", "block"]
HOSTS = ["test", "a.test", "b.a.test", "ba.test"]
PATHS = ["", "/x", "/x/y", "/xy"]


def date_from_offset(days):
    return None if days is None else date(2024, 1, 1) + timedelta(days)


def timestamp_from_offset(hours):
    return (
        None
        if hours is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)
    )


def create_url_list_df(spark, rows):
    schema = "list_name string, pattern string, action string, listed_on date, expires_on date"
    return with_conflicting_columns(
        create_df(
            spark,
            [
                (*row[:3], date_from_offset(row[3]), date_from_offset(row[4]))
                for row in rows
            ],
            schema,
        )
    )


def create_captures_df(spark, rows):
    timestamped_rows = [
        (page_id, url, timestamp_from_offset(hours)) for page_id, url, hours in rows
    ]
    return with_conflicting_columns(
        create_df(
            spark, timestamped_rows, "page_id bigint, url string, fetched_at timestamp"
        )
    )


def reference_block_decision(entries, host, path, as_of_day):
    latest_entries = {}
    for entry in sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or 999)
    ):
        if entry[3] <= as_of_day:
            latest_entries[entry[:2]] = entry
    active_matches = []
    for list_name, pattern, action, listed_day, expiry_day in latest_entries.values():
        domain, *segments = pattern.split("/")
        is_match = (
            f".{host}".endswith(f".{domain}")
            and path.split("/")[1 : len(segments) + 1] == segments
        )
        if is_match and action != "remove" and as_of_day < (expiry_day or 999):
            active_matches.append(
                (
                    domain.count("."),
                    len(segments),
                    action == "block",
                    listed_day,
                    list_name,
                    pattern,
                )
            )
    *_, blocked, _, list_name, pattern = max(
        active_matches, default=(False, None, None, None)
    )
    return blocked, len(active_matches), list_name, pattern


def test_block_decisions_match_reference(spark, either_size):
    rng = random.Random(6)
    patterns = [host + path for host in HOSTS for path in PATHS] + ["a.test"] * 8
    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            listed_day,
            rng.choice([None, listed_day + 3]),
        )
        for listed_day in rng.choices(range(40), k=150)
    ]
    captures = [
        (rng.choice(HOSTS), rng.choice(PATHS), rng.randrange(-48, 1100))
        for _ in range(300)
    ]
    rows = [
        (page_id, f"https://{host}{path}", hours)
        for page_id, (host, path, hours) in enumerate(captures)
    ]
    actual_df = flag_blocked_captures(
        create_captures_df(spark, rows), create_url_list_df(spark, entries)
    )
    expected = [
        (page_id, *reference_block_decision(entries, host, path, hours // 24))
        for page_id, (host, path, hours) in enumerate(captures)
    ]
    assert to_multiset(
        actual_df.select("page_id", "blocked", "n_active", "list_name", "pattern")
    ) == to_multiset(expected)


def test_builds_non_overlapping_validity_intervals(spark):
    entries = [
        *[
            ("p", "HTTP://A.test./x/?q", "block", 0, 9),
            ("p", "a.test/x", "allow", 0, None),
        ],
        *[
            ("p", "a.test/x", "remove", 4, None),
            ("p", "a.test/x", "allow", 6, None),
            (None, "a.test/x", "block", 1, 2),
        ],
        *[
            ("p", None, "block", 0, None),
            ("p", "/x", "block", 0, None),
            ("p", "b.test", "block", None, None),
        ],
        *[
            ("p", "b.test", None, 0, None),
            ("p", "b.test", "ban", 0, None),
            ("p", "b.test", "block", 5, 5),
        ],
    ]
    expected = [("p", "block", 0, 4), ("p", "allow", 6, None), (None, "block", 1, 2)]
    assert to_multiset(
        build_validity_intervals(create_url_list_df(spark, entries * 2))
    ) == to_multiset(
        (list_name, "a.test/x", action, date_from_offset(start), date_from_offset(end))
        for list_name, action, start, end in expected
    )


def test_handles_edge_case_captures(spark):
    blocked_urls = [
        "https://me:pw@B.A.TEST.:8080//x/y?z#f",
        " a.test/x",
        f"ftp://{'b.' * 20_000}a.test{'/x' * 20_000}",
    ]
    unblocked_urls = [
        None,
        "",
        "://",
        "https://a.test@c.test/x",
        "https://a.test?/x",
        "https://a.test/X",
        "http://[::1]/x",
    ]
    rows = [
        (page_id, url, 0)
        for url in blocked_urls + unblocked_urls
        for page_id in (1, 1, None)
    ] + [(2, "a.test/x", None)]
    actual_df = flag_blocked_captures(
        create_captures_df(spark, rows),
        create_url_list_df(spark, [("p", "a.test/x", "block", 0, None)]),
    )
    expected = [
        (page_id, url, url in blocked_urls, int(url in blocked_urls))
        for page_id, url, _ in rows
    ]
    assert to_multiset(
        actual_df.select("page_id", "url", "blocked", "n_active")
    ) == to_multiset(expected)


def test_handles_empty_inputs(spark):
    assert (
        flag_blocked_captures(
            create_captures_df(spark, []),
            create_url_list_df(spark, [("p", "a.test", "block", 0, None)]),
        ).collect()
        == []
    )
    assert (
        not flag_blocked_captures(
            create_captures_df(spark, [(1, "a.test", 0)]), create_url_list_df(spark, [])
        )
        .first()
        .blocked
    )
