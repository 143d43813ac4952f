"""Versioned Parquet tables with atomic commits, so that interrupted or retried writes are safe.

Each commit is a new `commit=<version>-<id>` directory that becomes visible once Spark marks it complete.
Nothing is overwritten, renamed or deleted, which also makes the tables safe on object stores. Writing a
version at or below the current one is a no-op; streams use their batch id as the version for idempotency.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from playcut.functions.clock import utc_date
from playcut.operators.joins import diff_tables, checkpoint_and_measure
from playcut.sources.files import (
    DENSE_CODEC,
    child,
    is_complete,
    marked_writer,
    names_in,
    unsorted_writes,
)

NO_VERSION = -1
# Sentinel partition value for open-ended rows in tables partitioned by end date.
OPEN_END_DATE = "DATE '9999-12-31'"
# Commit count that triggers compaction of a merge-on-read table. Later compactions wait until the version
# count has doubled, which keeps the total compaction cost proportional to the data written.
COMPACT_AT_COMMITS = 32

_COMMIT_NAME = re.compile(r"commit=(?P<version>\d+)-[0-9a-f]+(?P<snapshot>-all)?")


def build_min_date_filter(date_column: str, rows: DataFrame, ts_ms_column: str) -> str:
    """Build a SQL predicate for dates on or after the UTC date of the earliest timestamp in `rows`.

    The date is inlined as a literal to enable partition pruning on `date_column`.
    """
    min_date = rows.selectExpr(utc_date(f"min({ts_ms_column})")).first()[0]
    return f"{date_column} >= DATE '{min_date}'" if min_date else "false"


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = schema
        self._partition_by = list(partition_by)
        self._complete: set[_Commit] = set()

    def version(self) -> int:
        """Return the latest committed version, or `NO_VERSION` if there are no commits."""
        return next((commit.version for commit in self._newest_first()), NO_VERSION)

    def _commit(self, rows: DataFrame, version: int | None) -> None:
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version > current_version:
            self._write(rows, version)

    def _write(self, rows: DataFrame, version: int, suffix: str = "") -> None:
        commit_dir = child(
            self.path, f"commit={version:010d}-{uuid.uuid4().hex}{suffix}"
        )
        marked_writer(rows).partitionBy(*self._partition_by).parquet(
            commit_dir, compression=DENSE_CODEC
        )

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType.fromDDL(f"{self._stored_schema}, commit string")
        if not commits:
            return (
                self.spark.range(0).limit(0).selectExpr("NULL AS _nothing").to(schema)
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(commit.path for commit in commits))

    def _newest_first(
        self, after: int = NO_VERSION, up_to: int | None = None
    ) -> Iterator[_Commit]:
        """Yield completed commits in the version range `(after, up_to]`, newest first, ending at the latest snapshot.

        Snapshots record neither when a row was written nor what was deleted, so they are skipped when `after` is set.
        """
        matches = filter(
            None, map(_COMMIT_NAME.fullmatch, names_in(self.spark, self.path))
        )
        commits = [
            _Commit(int(m["version"]), bool(m["snapshot"]), child(self.path, m[0]))
            for m in matches
        ]
        for commit in sorted(
            (c for c in commits if after == NO_VERSION or not c.is_snapshot),
            reverse=True,
        ):
            is_in_range = commit.version > after and (
                up_to is None or commit.version <= up_to
            )
            if is_in_range and (
                commit in self._complete or is_complete(self.spark, commit.path)
            ):
                self._complete.add(commit)
                yield commit
                if commit.is_snapshot:
                    return


class AppendTable(_VersionedTable):
    """An append-only versioned table."""

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append the rows at `version`, which defaults to the next version."""
        with (
            unsorted_writes(rows.sparkSession) if self._partition_by else nullcontext()
        ):
            self._commit(rows.select(*self.columns), version)

    def read(self, after: int = NO_VERSION, up_to: int | None = None) -> DataFrame:
        """Read all rows, or those in the version range `(after, up_to]`. Later commits don't affect the result."""
        return self._scan(list(self._newest_first(after, up_to))).select(*self.columns)


class MergeTable(_VersionedTable):
    """A merge-on-read table with a unique, non-null key. Each commit stores only inserted, updated or deleted rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)
        self._stored_schema = f"{schema}, change string"

    def read(
        self,
        as_of: int | None = None,
        folders: str = "true",
        pick: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table at its latest version or at version `as_of`. Later commits don't affect the result.

        Stale rows are removed by an anti join against keys that were later updated or deleted. `pick` can filter
        rows or add columns before that join, which keeps it cheap when only a small subset is needed.
        `folders` is a partition pruning predicate and may only use partition columns that are part of the key.
        """
        commits = list(self._newest_first(up_to=as_of))
        df = (
            self._scan(commits)
            .filter(f"({folders}) AND change != 'deleted'")
            .select(*self.columns, "commit")
        )
        df = pick(df) if pick else df
        if len(commits) > 1:
            changes_df = self._scan(commits[:-1]).filter(folders)
            changed_keys_df = changes_df.filter("change != 'inserted'").select(
                *self.key, "commit"
            )
            is_stale = " AND ".join(
                [*(f"r.{name} = s.{name}" for name in self.key), "r.commit < s.commit"]
            )
            df = df.alias("r").join(
                checkpoint_and_measure(changed_keys_df).join_side().alias("s"),
                expr(is_stale),
                "left_anti",
            )
        return df.drop("commit")

    def changes(self, after: int) -> DataFrame:
        """Return the keys written after the given version, a superset of those whose rows changed."""
        return self._scan(list(self._newest_first(after))).select(*self.key)

    def apply(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Commit rows whose `change` column is `deleted`, `updated` or `inserted` (only for keys known to be new)."""
        self._commit(changes_df.select(*self.columns, "change"), version)

    def upsert(
        self, rows: DataFrame, version: int | None = None, delete_where: str = "false"
    ) -> None:
        """Upsert rows by key, treating input rows that match `delete_where` as deletes."""
        self.apply(
            rows.selectExpr(
                *self.columns, f"if({delete_where}, 'deleted', 'updated') AS change"
            ),
            version,
        )

    def delete(self, keys: DataFrame, version: int | None = None) -> None:
        """Delete rows by key. Partition columns must be part of the key."""
        self._commit(keys.selectExpr(*self.key, "'deleted' AS change"), version)

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Replace `old_df`, a subset of this table, with `new_df`, writing only the differences.

        `old_df` must contain every stored row whose key is in `new_df`.
        """
        changes_df = diff_tables(
            old_df.select(*self.columns), new_df.select(*self.columns), self.key
        )
        self.apply(changes_df.filter("change != 'unchanged'"), version)

    def compact(self) -> None:
        """Write the current rows as a snapshot commit, so that reads can skip earlier commits."""
        if (version := self.version()) != NO_VERSION:
            self._write(
                self.read().selectExpr("*", "'inserted' AS change"), version, "-all"
            )

    def _write(self, rows: DataFrame, version: int, suffix: str = "") -> None:
        # Changes are distributed by join key, so without a rebalance every task would write to every table partition.
        super()._write(
            rows.hint("rebalance", *self._partition_by) if self._partition_by else rows,
            version,
            suffix,
        )

    def _commit(self, rows: DataFrame, version: int | None) -> None:
        super()._commit(rows, version)
        commits = list(self._newest_first())
        if commits and len(commits) >= max(COMPACT_AT_COMMITS, commits[-1].version):
            self.compact()
