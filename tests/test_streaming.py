"""Tests for streaming jobs with out-of-order input and a restart before a processed batch is committed."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from playcut import LogParser, Rules
from playcut.functions.clock import HOUR_MS, SESSION_GAP_MS
from playcut.operators.slicing import TASK_ROWS_SETTING, checkpoint_and_slice
from playcut.streaming import lines, presence, segments, totals
from playcut.streaming.job import read_log_stream
from tests import made_up, plain_model
from tests.helpers import to_multiset, settings

# The first line is timestamped months ahead; a watermark would drop all the other lines as late data.
LINES = [
    made_up.make_chat_line(200 * 86_400, "3000001"),
    *made_up.generate_game_log(seed=10, n_lines=399, pace=300),
]
RECORDS = list(plain_model.records(LINES))
EVENTS = plain_model.events(LINES)
ENTERS = [event for event in EVENTS if event.code == made_up.ENTER]


def get_server_name(line_id):
    return f"gs{line_id // 100 % 2}"


@pytest.fixture
def streamed(spark, tmp_path):
    def run_job(job_type, *job_args):
        store_path = tmp_path / "store"
        input_path = str(tmp_path / "arrivals")
        for start, end in pairwise([0, 250, len(LINES)]):
            for commit_file in store_path.glob("checkpoint/commits/*0*"):
                commit_file.unlink()
            made_up.create_log_df(spark, LINES[start:end], start).write.mode(
                "append"
            ).parquet(input_path)
            job_type(spark, str(store_path), *job_args).catch_up(
                read_log_stream(spark, input_path)
            )
        return job_type(spark, str(store_path), *job_args)

    return run_job


def test_each_record_is_routed_to_exactly_one_sink(streamed, parser):
    def route_record(record):
        if not record.errs:
            return (
                "events",
                record.role,
                f"{plain_model.parse_timestamp_ms(record.ts_text)}@{record.code}@{record.params}",
            )
        sink = {106: "role-dep", 113: "role-unexp"}.get(
            record.role_err, "other-invalid"
        )
        return sink, record.role, f"{record.errs}@{LINES[record.line_id] or ''}"

    assert to_multiset(streamed(lines.RecordRouter, parser).result()) == to_multiset(
        (r.line_id, r.pos, *route_record(r)) for r in RECORDS
    )


def test_lines_are_deduplicated_per_server(streamed):
    expected = {
        (
            get_server_name(r.line_id),
            LINES[r.line_id],
            plain_model.parse_timestamp_ms(r.ts_text),
        )
        for r in RECORDS
        if r.ts_text
    }
    assert to_multiset(streamed(lines.DistinctLines).result()) == to_multiset(expected)


def test_late_events_update_hourly_counts(streamed, parser):
    counts = Counter((event.ts_ms // HOUR_MS * HOUR_MS, event.code) for event in EVENTS)
    assert to_multiset(
        streamed(totals.HourlyCodeCounts, parser).result()
    ) == to_multiset((*key, n) for key, n in counts.items())


def test_each_timestamped_record_is_in_four_sliding_windows(streamed, parser):
    slide_ms = HOUR_MS // 4
    windows = defaultdict(list)
    for record in RECORDS:
        for offset in range(4 if record.ts_text else 0):
            start_ms = (
                plain_model.parse_timestamp_ms(record.ts_text) // slide_ms - offset
            ) * slide_ms
            windows[get_server_name(record.line_id), start_ms].append(record)
    expected = []
    for key, records in windows.items():
        n_invalid = sum(bool(record.errs) for record in records)
        expected.append(
            (
                *key,
                len(records),
                n_invalid,
                sum(r.role_err == 113 for r in records),
                n_invalid / len(records),
            )
        )
    assert to_multiset(streamed(totals.ErrorRates, parser).result()) == to_multiset(
        expected
    )


def test_team_maps_are_added_and_removed_as_entry_counts_grow(streamed, parser):
    enter_times = defaultdict(list)
    for event in ENTERS:
        enter_times[plain_model.map_code(event)].append(event.ts_ms)
    first_batch_counts = Counter(
        plain_model.map_code(event) for event in ENTERS if event.line_id < 250
    )
    assert any(
        2 <= n <= 6 < len(enter_times[code]) for code, n in first_batch_counts.items()
    )
    expected = [
        (code, len(times), min(times), max(times))
        for code, times in enter_times.items()
        if 2 <= len(times) <= 6
    ]
    assert to_multiset(
        streamed(totals.CurrentTeamMaps, parser).result()
    ) == to_multiset(expected)


def test_enter_and_leave_events_are_paired_regardless_of_arrival_order(
    streamed, parser, either_size
):
    def build_expected_visit(enter):
        join_key = (enter.role, plain_model.map_code(enter))
        leave_times = (
            e.ts_ms
            for e in EVENTS
            if e.code == made_up.LEAVE and (e.role, plain_model.map_code(e)) == join_key
        )
        leave_ms = min(
            (ms for ms in leave_times if enter.ts_ms <= ms <= enter.ts_ms + HOUR_MS),
            default=None,
        )
        return enter.line_id, enter.pos, *join_key, enter.ts_ms, leave_ms

    assert to_multiset(streamed(presence.MapVisits, parser).result()) == to_multiset(
        map(build_expected_visit, ENTERS)
    )


def test_late_events_are_merged_into_sessions(streamed, parser, either_size):
    expected = []
    for role, history in plain_model.group_events_by_role(LINES).items():
        session_starts = {
            history[0],
            *(b for a, b in pairwise(history) if b.ts_ms - a.ts_ms > SESSION_GAP_MS),
        }
        for session in plain_model.split_at_markers(
            history, session_starts.__contains__, keep_open=True
        ):
            code_counts = Counter(event.code for event in session)
            counts = (
                len(session),
                code_counts[made_up.UPGRADE],
                code_counts[made_up.ENTER],
            )
            expected.append((role, session[0].ts_ms, session[-1].ts_ms, *counts))
    assert to_multiset(streamed(presence.PlaySessions, parser).result()) == to_multiset(
        expected
    )


def test_late_markers_split_grade_segments(streamed, parser, either_size):
    expected = []
    for role, history in plain_model.group_events_by_role(LINES).items():
        for segment, next_segment in pairwise(
            plain_model.split_at_markers(
                history, plain_model.starts_grade, keep_open=True
            )
        ):
            start_event = segment[0]
            mark = plain_model.get_or_default(
                plain_model.split(start_event.params, ","), 2
            )
            expected.append(
                (
                    start_event.line_id,
                    start_event.pos,
                    role,
                    mark,
                    next_segment[0].ts_ms,
                    plain_model.serialize_segment(segment),
                )
            )
    assert to_multiset(
        streamed(segments.GradeSegments, parser).result()
    ) == to_multiset(expected)


def test_continuous_segmentation_matches_batch_reference(streamed, parser):
    job = streamed(segments.ContinuousSegmentation, parser)
    assert to_multiset(job.result()) == to_multiset(plain_model.segments(LINES))
    assert dict(job.store.code_counter().collect()) == Counter(
        event.code for event in EVENTS
    )
    assert job.store.records.quarantine().count() == len(RECORDS) - len(EVENTS)


def generate_daily_log(day, role="3000001"):
    start = day * 86_400 + 40_000
    map_code = f"run{day}"
    visit_lines = [
        make_line(start + n, role, map_code)
        for n, make_line in enumerate([made_up.enter, made_up.leave] * 2, 1)
    ]
    # The second role never upgrades again, so its only segment stays open from the first day onward.
    open_segment_line = (
        made_up.make_chat_line(start, "3000002")
        if day
        else made_up.make_upgrade_line(start, "3000002", 60)
    )
    return [
        made_up.make_upgrade_line(start, role, day + 2),
        *visit_lines,
        open_segment_line,
    ]


@pytest.mark.parametrize(
    "job_type",
    [
        segments.ContinuousSegmentation,
        segments.GradeSegments,
        presence.MapVisits,
        presence.PlaySessions,
    ],
)
def test_loading_new_day_does_not_read_unaffected_date_partitions(
    spark, lookup, tmp_path, job_type
):
    def ingest_delivery(name, delivery, first_id=0):
        made_up.create_log_df(spark, delivery, first_id).write.mode("append").parquet(
            str(tmp_path / f"{name}-arrivals")
        )
        job = job_type(
            spark,
            str(tmp_path / name),
            LogParser(lookup, Rules(corrected_pairing=True)),
        )
        job.catch_up(read_log_stream(spark, str(tmp_path / f"{name}-arrivals")))
        return job

    initial_lines = generate_daily_log(0) + generate_daily_log(1)
    new_lines = generate_daily_log(2) + generate_daily_log(2, role="3000003")
    ingest_delivery("stepwise", initial_lines)
    first_day_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("stepwise/**/*_date=2016-03-01/part-*")
    }
    assert first_day_files
    # Deliberately corrupt these files so that any attempt to read them fails.
    for path in first_day_files:
        path.write_bytes(b"not Parquet")
    job = ingest_delivery("stepwise", new_lines, len(initial_lines))
    for path, content in first_day_files.items():
        path.write_bytes(content)
    assert to_multiset(job.result()) == to_multiset(
        ingest_delivery("at-once", initial_lines + new_lines).result()
    )


def test_grade_classification_partition_count_scales_with_batch_size(spark):
    events_df = spark.range(900).selectExpr(
        "string(id % 90) AS role", "id", "true AS starts_grade", "'2' AS grade"
    )
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        assert (
            segments._classify_by_grade(
                *checkpoint_and_slice(events_df, ["role"], ["id"])
            ).rdd.getNumPartitions()
            == 9
        )
