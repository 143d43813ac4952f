"""Tests for the partition counts and per-task row counts of query plans."""

from playcut.operators.intervals import flag_covered
from playcut.operators.scan import find_row_positions
from playcut.operators.slicing import (
    SLICE_ROWS_SETTING,
    TASK_ROWS_SETTING,
    checkpoint_and_slice,
)
from playcut.sources.scratch import materialize
from tests.helpers import to_multiset, create_df, settings


def test_flag_covered_partition_count_scales_with_row_count(spark):
    scopes_df = create_df(
        spark, [(0, 0, 199)], "key bigint, start_ms bigint, end_ms bigint"
    )
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        for n_rows in (600, 1200):
            df = spark.range(n_rows).selectExpr("id % 100 AS key", "id AS time", "id")
            flagged_df = flag_covered(
                *checkpoint_and_slice(df, ["key"], ["time", "id"]), inside=scopes_df
            )
            assert flagged_df.rdd.getNumPartitions() == n_rows // 100
            assert sorted(row.id for row in flagged_df.filter("inside").collect()) == [
                0,
                100,
            ]


def test_key_exceeding_task_row_limit_is_split_across_partitions(spark):
    df = spark.range(6000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    with settings(spark, {TASK_ROWS_SETTING: "400"}):
        df, slice_plan = checkpoint_and_slice(df, ["key"], ["id"])
        partition_sizes = to_multiset(
            slice_plan.spread(df).selectExpr("spark_partition_id()")
        )
    assert partition_sizes.total() == 6000
    assert max(partition_sizes.values()) < 1000


def test_find_row_positions_uses_enough_partitions_for_hot_keys(spark):
    df = spark.range(1200).selectExpr("0 AS key", "id")
    with settings(spark, {TASK_ROWS_SETTING: "100", SLICE_ROWS_SETTING: "25"}):
        positions_df = find_row_positions(
            *checkpoint_and_slice(df, ["key"], ["id"]), "true"
        )
        assert positions_df.rdd.getNumPartitions() == 12
        assert to_multiset(positions_df.select("id", "row_no")) == to_multiset(
            (n, n + 1) for n in range(1200)
        )
