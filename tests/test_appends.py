"""Test appends to partitioned tables. All log lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from playcut.plans.record_store import RecordStore
from playcut.sources.versioned import AppendTable
from playcut.streaming.job import read_log_stream
from playcut.streaming.lines import RecordRouter
from tests import made_up
from tests.helpers import list_data_files, traffic


@pytest.mark.parametrize("is_streamed", [False, True])
def test_task_memory_does_not_grow_with_batch_size(
    spark, parser, tmp_path, is_streamed
):
    def measure_memory_bytes(n_lines):
        input_dir = str(tmp_path / f"arrivals-{n_lines}")
        store_dir = str(tmp_path / f"store-{n_lines}")
        lines = [
            made_up.make_chat_line(n % 3 * 86_400, "3000001") for n in range(n_lines)
        ]
        made_up.create_log_df(spark, lines).coalesce(1).write.parquet(input_dir)
        with traffic(spark) as metrics:
            if is_streamed:
                RecordRouter(spark, store_dir, parser).catch_up(
                    read_log_stream(spark, input_dir)
                )
            else:
                RecordStore(spark, store_dir, parser).add(
                    spark.read.parquet(input_dir), 0
                )
        assert [
            spark.read.parquet(str(path)).count() for path in list_data_files(store_dir)
        ] == [n_lines // 3] * 3
        return metrics["held_bytes"]

    assert measure_memory_bytes(15_000) == measure_memory_bytes(30)


def test_failed_append_leaves_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    table = AppendTable(
        session, str(tmp_path), "id bigint, day int", partition_by=["day"]
    )
    original_conf = session.conf.getAll
    with pytest.raises(SparkRuntimeException, match="no day"):
        table.append(
            session.range(1).selectExpr("id", "int(raise_error('no day')) AS day")
        )
    assert session.conf.getAll == original_conf
