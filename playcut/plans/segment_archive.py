"""A deduplicated archive table of the segments from all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import literal, named_columns
from playcut.functions.text import fingerprint
from playcut.sources.segment_json import SEGMENT_FIELDS, SEGMENT_SCHEMA
from playcut.sources.versioned import AppendTable


class SegmentArchive:
    """Segments partitioned by `kind` and deduplicated on `(kind, role, mark, seqs)`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SEGMENT_SCHEMA}, n_events int, content binary, source string, kind string"
        self.table = AppendTable(spark, path, schema, partition_by=["kind"])

    def merge(self, segments: DataFrame, source: str) -> None:
        """Insert segments not yet archived, tagged with `source`. Only content hashes are read from the table."""
        hashed = segments.selectExpr(
            "kind",
            *SEGMENT_FIELDS,
            f"{fingerprint('kind', *SEGMENT_FIELDS)} AS content",
        )
        new_segments = hashed.dropDuplicates(["content"]).join(
            self.table.read().select("content"), "content", "left_anti"
        )
        self.table.append(
            new_segments.selectExpr(
                "*", "size(seqs) AS n_events", f"{literal(source)} AS source"
            )
        )

    def read(self) -> DataFrame:
        """Return the archived segments as `(kind, role, mark, seqs, source)`."""
        return self._rows().select("kind", *SEGMENT_FIELDS, "source")

    def summary(self, new_source: str) -> DataFrame:
        """Count existing segments, segments added by `new_source`, and total events for each kind and role."""
        is_new = f"source = {literal(new_source)}"
        counts = named_columns(
            n_earlier=f"count_if(NOT {is_new})",
            n_new=f"count_if({is_new})",
            n_events="sum(n_events)",
        )
        return self._rows().groupBy("kind", "role").agg(*counts)

    def _rows(self) -> DataFrame:
        """Read the table, restoring empty `kind` partition values, which Spark reads back as null."""
        return self.table.read().fillna("", ["kind"])
