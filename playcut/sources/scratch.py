"""Store intermediate results in the shared directory configured by `spark.checkpoint.dir`.

Unlike cached data, they survive executor loss. `checkpoint` is faster to write and suits narrow rows that
are read in full; `materialize` writes Parquet, so downstream steps benefit from column pruning.
Both are retained until the enclosing `scratch_scope` exits or, without one, until the application ends.
Cleanup only deletes directories newly created by this module.
"""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession

from playcut.functions.sql import named_columns
from playcut.sources.files import DENSE_CODEC, DENSE_OPTIONS, child, locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)
_scope_dirs: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir is None or urlsplit(shared_dir).path not in checkpoint_dir:
        spark.sparkContext.setCheckpointDir(shared_dir)
    checkpointed_df = rows.checkpoint()
    _register_cleanup(
        spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def checkpoint_with_totals(
    rows: DataFrame, **aggregations: str
) -> tuple[DataFrame, Row]:
    """Checkpoint the DataFrame and compute aggregates in the same pass. Date aggregates are returned as strings."""
    name = f"totals_{uuid.uuid4().hex}"
    observed_df = rows.observe(name, *named_columns(**aggregations))
    checkpointed_df = checkpoint(observed_df)
    # In Spark 4.1 an `Observation` leaves its session unserializable, which breaks Spark ML models used later.
    return checkpointed_df, Row(
        **json.loads(
            observed_df._jdf.queryExecution().observedMetrics().apply(name).json()
        )
    )


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, giving Spark accurate size statistics."""
    spark = rows.sparkSession
    path = _generate_unique_path(spark, "scratch")
    rows.write.options(**DENSE_OPTIONS if codec == DENSE_CODEC else {}).parquet(
        path, compression=codec
    )
    _register_cleanup(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and immediately clean up its intermediate results."""
    path = _generate_unique_path(spark, "scratch")
    with scratch_scope(spark):
        result_df = step()
        result_df.write.parquet(path)
    _register_cleanup(spark, path)
    return spark.read.schema(result_df.schema).parquet(path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory for intermediate files and register it for cleanup."""
    path = _generate_unique_path(spark, "scratch")
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)
    _register_cleanup(spark, path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so that they don't accumulate in long-running jobs."""
    scratch_dirs: list[str] = []
    token = _scope_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scope_dirs.reset(token)
        for path in scratch_dirs:
            fs, hadoop_path = locate(spark, path)
            fs.delete(hadoop_path, True)


def generate_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique default output path in the shared directory. It is not registered for cleanup."""
    path = _generate_unique_path(spark, label)
    log.info("writing %s to %s", label, path)
    return path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playcut-"))
    return sc.getCheckpointDir()


def _generate_unique_path(spark: SparkSession, label: str) -> str:
    return child(get_shared_dir(spark), f"playcut-{label}-{uuid.uuid4().hex}")


def _register_cleanup(spark: SparkSession, new_dir: str) -> None:
    if (scratch_dirs := _scope_dirs.get()) is not None:
        scratch_dirs.append(new_dir)
    else:
        fs, hadoop_path = locate(spark, new_dir)
        fs.deleteOnExit(hadoop_path)
