"""Check slicing, scans, joins, intervals and segmentation against brute-force results, with and without hot keys."""

import random
from collections import namedtuple
from itertools import accumulate, groupby

import pytest

from playcut import cut_table
from playcut.operators import intervals, joins, scan, segmentation, slicing
from tests import plain_model
from tests.helpers import to_multiset, create_df, get_physical_plan, settings

Row = namedtuple("Row", "key time id side value")
SCHEMA = "key string, time bigint, id int, side int, value int"
ORDER = ["time", "id"]


def generate_skewed_rows():
    """Generate a key with half the rows, an all-null hot key, a single-timestamp hot key, and many small keys."""
    rng = random.Random(3)
    keys = (
        ["hot"] * 200
        + ["blank"] * 60
        + ["burst"] * 60
        + [f"k{n % 25}" for n in range(80)]
    )
    rows = []
    for row_id, key in enumerate(keys):
        value = rng.randrange(9) if key != "blank" and rng.random() < 0.25 else None
        rows.append(
            Row(
                key,
                7 if key == "burst" else rng.randrange(40),
                row_id,
                rng.randrange(2),
                value,
            )
        )
    return rows


def generate_intervals():
    rng = random.Random(4)
    starts = [
        (key, rng.randrange(45))
        for key in ["hot"] * 20 + ["burst", "blank", "k1", "k2", "absent"] * 2
    ]
    interval_rows = {
        (key, start, start + rng.choice([-3, -1, 0, 0, 1, 2])) for key, start in starts
    }
    return sorted(interval_rows | {("burst", 7, 7), ("blank", 5, 35)})


ROWS = generate_skewed_rows()
INTERVALS = generate_intervals()


def group_and_sort_rows(*columns):
    def get_group_key(row):
        return tuple(getattr(row, column) for column in columns)

    return [
        sorted(rows)
        for _, rows in groupby(sorted(ROWS, key=get_group_key), get_group_key)
    ]


def get_non_null_values(rows):
    return [row.value for row in rows if row.value is not None]


@pytest.fixture
def spilling_sorts(spark):
    """Force sorts to spill every few rows, so merging the spills reorders rows with equal sort keys."""
    config_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    spark_conf.set(config_key, "7")
    yield
    spark_conf.remove(config_key)


@pytest.fixture
def table(spark, either_size, spilling_sorts):
    return slicing.checkpoint_and_slice(create_df(spark, ROWS, SCHEMA), ["key"], ORDER)


@pytest.fixture
def spans(spark):
    return create_df(spark, INTERVALS, "key string, start_ms bigint, end_ms bigint")


def test_hot_keys_are_split_evenly_with_identical_timestamps(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS time", "id"
    )
    with settings(spark, {slicing.SLICE_ROWS_SETTING: "500"}):
        slice_plan = slicing.plan_slices(df, ["key"], ORDER)
    slice_sizes = slice_plan.assign(df).groupBy(*slice_plan.slice_key).count().collect()
    assert {key for key, slice_no, _ in slice_sizes if slice_no} == {-1}
    assert max(size for *_, size in slice_sizes) < 1000
    assert sum(size for *_, size in slice_sizes) == 30_000


def test_slice_boundary_count_is_capped(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 20)
    assert (
        0
        < slicing.plan_slices(
            spark.range(50_000).selectExpr("0 AS key", "id"), ["key"], ["id"]
        ).most_cuts
        <= 25
    )


@pytest.mark.parametrize("within", [[], ["side"]], ids=["whole", "divided"])
def test_scan_measures_match_brute_force(table, within):
    measures = {
        "place": scan.row_number(),
        "running": scan.running_sum("coalesce(value, 0)"),
        "lowest": scan.sequence_aggregate("min", "value"),
        "record": scan.max_preceding("value"),
        "newest": scan.forward_fill("value"),
        "earlier": scan.previous_non_null("value"),
        "later": scan.next_non_null("value"),
    }
    expected = []
    for rows in group_and_sort_rows("key", *within):
        for row_no, row in enumerate(rows, 1):
            preceding, cumulative, following = (
                get_non_null_values(rows[: row_no - 1]),
                get_non_null_values(rows[:row_no]),
                get_non_null_values(rows[row_no:]),
            )
            extremes = min(get_non_null_values(rows), default=None), max(
                preceding, default=None
            )
            nearest_values = (
                plain_model.get_or_default(values, 0)
                for values in (cumulative[::-1], preceding[::-1], following)
            )
            expected.append(
                (row.id, row_no, sum(cumulative), *extremes, *nearest_values)
            )
    assert to_multiset(
        scan.scan(*table, within, **measures).select("id", *measures)
    ) == to_multiset(expected)


def test_running_sum_propagates_across_slices_without_relevant_rows(table):
    df, slice_plan = table
    result_df = scan.scan(
        df,
        slice_plan,
        relevant=df.filter("value = 0"),
        n=scan.running_sum("value <=> 0"),
    )
    running_counts = (
        zip(rows, accumulate(int(row.value == 0) for row in rows), strict=True)
        for rows in group_and_sort_rows("key")
    )
    assert to_multiset(result_df.select("id", "n")) == to_multiset(
        (row.id, n) for pairs in running_counts for row, n in pairs
    )


def test_finds_positions_of_matching_rows(table):
    result_df = scan.find_row_positions(*table, "value > 5", ["side"])
    expected = [
        (row.id, row_no, len(rows))
        for rows in group_and_sort_rows("key", "side")
        for row_no, row in enumerate(rows, 1)
        if (row.value or 0) > 5
    ]
    assert to_multiset(
        result_df.filter("value > 5").select("id", "row_no", "n_rows")
    ) == to_multiset(expected)
    assert result_df.select("key", "side").distinct().count() == len(
        group_and_sort_rows("key", "side")
    )


def test_sliding_windows_span_slices_shorter_than_window(table):
    id_groups = ([row.id for row in rows] for rows in group_and_sort_rows("key"))
    expected = [
        (ids[start : start + 5],) for ids in id_groups for start in range(len(ids) - 4)
    ]
    assert to_multiset(scan.runs(*table, "id", 5).select("run")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_builtin_join(spark, either_size, how):
    df = create_df(spark, ROWS, SCHEMA)
    lookup_df = create_df(
        spark,
        [("hot", 1), ("burst", None), ("k3", 3), ("absent", 4)],
        "key string, extra int",
    )
    assert to_multiset(
        joins.join_lookup(df, lookup_df, ["key"], ["id"], how)
    ) == to_multiset(df.join(lookup_df, "key", how))


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: "5000"}):
        assert joins.checkpoint_and_measure(spark.range(100)).is_small
        assert not joins.checkpoint_and_measure(
            spark.range(1).selectExpr("repeat('x', 5000) AS text")
        ).is_small


def test_diff_tables_uses_null_safe_equality(spark):
    old_df = create_df(spark, [(1, None), (2, None), (3, "a")], "id int, mark string")
    new_df = create_df(spark, [(1, None), (2, ""), (4, None)], "id int, mark string")
    expected = [
        (1, "unchanged", None),
        (2, "updated", ""),
        (3, "deleted", None),
        (4, "inserted", None),
    ]
    assert to_multiset(joins.diff_tables(old_df, new_df, ["id"])) == to_multiset(
        expected
    )


def test_rows_inside_any_interval_are_flagged(table, spans):
    def is_covered(row, interval_rows):
        return any(
            key == row.key and start <= row.time <= end
            for key, start, end in interval_rows
        )

    late_intervals = [interval for interval in INTERVALS if interval[1] > 20]
    result_df = intervals.flag_covered(
        *table, anywhere=spans, late=spans.filter("start_ms > 20")
    )
    expected = [
        (row.id, is_covered(row, INTERVALS), is_covered(row, late_intervals))
        for row in ROWS
    ]
    assert to_multiset(result_df.select("id", "anywhere", "late")) == to_multiset(
        expected
    )


def test_counts_rows_per_interval(table, spans):
    df, slice_plan = table
    expected = [
        (
            key,
            start,
            end,
            sum(row.key == key and start <= row.time <= end for row in ROWS),
        )
        for key, start, end in INTERVALS
    ]
    assert to_multiset(
        intervals.count_covered(df, spans, slice_plan, "n")
    ) == to_multiset(expected)


def test_interval_counts_with_shared_endpoints_are_correct_when_sorts_spill(
    spark, spilling_sorts
):
    interval_rows = [
        ("hot", start, end) for start in range(0, 40, 3) for end in range(start, 40, 3)
    ]
    expected = [
        (
            *interval,
            sum(
                row.key == "hot" and interval[1] <= row.time <= interval[2]
                for row in ROWS
            ),
        )
        for interval in interval_rows
    ]
    with settings(spark, {slicing.SLICE_ROWS_SETTING: "30"}):
        df, slice_plan = slicing.checkpoint_and_slice(
            create_df(spark, ROWS, SCHEMA), ["key"], ORDER
        )
    assert slice_plan.has_hot_keys
    intervals_df = create_df(
        spark, interval_rows, "key string, start_ms bigint, end_ms bigint"
    )
    assert to_multiset(
        intervals.count_covered(df, intervals_df, slice_plan, "n")
    ) == to_multiset(expected)


@pytest.mark.parametrize("gap", [0, 2])
def test_merges_intervals_within_gap(spark, either_size, gap):
    rng = random.Random(5)
    starts = [(key, rng.randrange(300)) for key in ["hot"] * 70 + ["small"] * 5]
    interval_rows = sorted(
        (key, start, start + rng.choice([0, 1, 3, 3, 30]), 1) for key, start in starts
    )
    expected = []
    for key, start, end, n in interval_rows:
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, prev_end, prev_n = expected.pop()
            end, n = max(end, prev_end), n + prev_n
        expected.append((key, start, end, n))
    intervals_df = create_df(
        spark, interval_rows, "key string, start_ms bigint, end_ms bigint, n int"
    )
    assert to_multiset(
        intervals.merge_intervals(intervals_df, ["key"], ["n"], gap)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("within", "keep_open"),
    [([], False), (["side"], True)],
    ids=["closed", "divided-open"],
)
def test_splits_segments_at_markers(table, within, keep_open, monkeypatch):
    monkeypatch.setattr(segmentation, "LOOSE_PIECE_ROWS", 2)
    expected = []
    for rows in group_and_sort_rows("key", *within):
        segments = plain_model.split_at_markers(
            rows, lambda row: (row.value or 0) > 1, keep_open
        )
        for seg_no, segment in enumerate(segments, 1):
            first_row = segment[0]
            is_closed = not keep_open or seg_no < len(segments)
            mark = None if first_row.value == 8 else first_row.value
            expected.append(
                (
                    first_row.key,
                    seg_no,
                    is_closed,
                    mark,
                    (first_row.time, first_row.id),
                    [row.id for row in segment],
                )
            )
    result_df = segmentation.segment_by_markers(
        *table,
        is_marker="value > 1",
        mark="nullif(value, 8)",
        item="id",
        within=within,
        keep_open=keep_open,
    )
    assert to_multiset(result_df.drop("side")) == to_multiset(expected)


def test_segmentation_shuffles_once(spark):
    sliced_table = slicing.checkpoint_and_slice(
        create_df(spark, ROWS, SCHEMA), ["key"], ORDER
    )
    plan = get_physical_plan(
        segmentation.segment_by_markers(
            *sliced_table, is_marker="value > 1", mark="value", item="id"
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_segmentation_preserves_duplicate_rows(spark, either_size):
    df = create_df(
        spark,
        [(1, 1, True)] * 2 + [(1, 2, False)] * 100 + [(1, 3, True)],
        "key int, time int, opens boolean",
    )
    result_df = cut_table(
        df, ["key"], ["time"], is_marker="opens", mark="time", item="time"
    )
    assert to_multiset(result_df.select("seg_no", "items")) == to_multiset(
        [(1, [1]), (2, [1] + [2] * 100)]
    )


def test_scan_over_hot_key_subgroups_shuffles_once(spark):
    with settings(
        spark,
        {slicing.SLICE_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        df, slice_plan = slicing.checkpoint_and_slice(
            create_df(spark, ROWS, SCHEMA), ["key"], ORDER
        )
        plan = get_physical_plan(
            scan.scan(df, slice_plan, ["side"], place=scan.row_number())
        )
    assert slice_plan.has_hot_keys
    assert plan.count("Exchange hashpartitioning") == 1
