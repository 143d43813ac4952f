"""Export individual segmentation outputs without running the full job.

Each function writes under `out_dir` and returns the rows it wrote, along with any metrics it collected.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from playcut.operators.rejects import (
    IS_QUARANTINED,
    QUARANTINED,
    ROLE_ERROR_COUNTS,
    select_quarantined,
)
from playcut.operators.team_play import annotate_events, find_team_maps
from playcut.plans.history import History
from playcut.plans.parsed_log import count_codes
from playcut.rules import KINDS, Rules
from playcut.session import run_concurrently
from playcut.sources import text_reports
from playcut.sources.files import child, require_absent
from playcut.sources.scratch import checkpoint, checkpoint_with_totals
from playcut.sources.segment_json import write_segments

log = logging.getLogger(__name__)


class ExportResult(NamedTuple):
    """The exported rows and the metrics collected during the export."""

    rows: DataFrame
    findings: dict[str, int]

    def reported(self) -> DataFrame:
        """Log the metrics at WARNING level so that they are visible by default, and return the rows."""
        log.warning(
            "found %s",
            ", ".join(f"{name}={count}" for name, count in self.findings.items()),
        )
        return self.rows


def export_quarantine(records: DataFrame, out_dir: str) -> ExportResult:
    """Write unparsable and unexpected-code records to separate text folders, and count records without a role."""
    spark = records.sparkSession
    paths = {folder: child(out_dir, folder) for folder in QUARANTINED}
    require_absent(spark, *paths.values())
    null_role_df = records.filter("role IS NULL").selectExpr(
        "role_err", "errs", f"if({IS_QUARANTINED}, line, NULL) AS line"
    )
    null_role_df, counts = checkpoint_with_totals(null_role_df, **ROLE_ERROR_COUNTS)
    quarantined_df = select_quarantined(null_role_df)
    run_concurrently(
        spark,
        *(
            partial(text_reports.write_quarantine, quarantined_df, *target)
            for target in paths.items()
        ),
    )
    return ExportResult(quarantined_df, counts.asDict())


def export_code_counter(events: DataFrame, out_dir: str) -> DataFrame:
    """Write event codes, ranked by frequency, to a single text file."""
    path = child(out_dir, text_reports.CODE_COUNTER)
    require_absent(events.sparkSession, path)
    counts = checkpoint(count_codes(events))
    text_reports.write_code_counter(counts, path)
    return counts.selectExpr(
        "*", f"{text_reports.counter_line_sql('code', 'n_events')} AS text_line"
    )


def export_team_maps(events: DataFrame, rules: Rules, out_dir: str) -> DataFrame:
    """Write the team maps and their enter counts as text."""
    path = child(out_dir, text_reports.MAP_COUNTER)
    require_absent(events.sparkSession, path)
    team_maps = checkpoint(find_team_maps(annotate_events(events, rules), rules))
    text_reports.write_map_counter(team_maps, path)
    return team_maps


def export_segments(
    history: History, out_dir: str, kinds: Sequence[str] = KINDS
) -> ExportResult:
    """Write one JSON folder per play kind, leaving existing folders untouched, and count segments with a null mark."""
    segments = history.segments(kinds, store=True)
    write_tasks = [
        partial(
            write_segments, segments.filter(f"kind = '{kind}'"), child(out_dir, kind)
        )
        for kind in kinds
    ]
    n_null_marks, *_ = run_concurrently(
        segments.sparkSession, segments.filter("mark IS NULL").count, *write_tasks
    )
    return ExportResult(segments, {"null_marks": n_null_marks})
