"""Batch job that reads a log directory and a lookup file and writes quarantined records, code counts and segments."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession

from playcut.operators.parsing import LogParser
from playcut.operators.rejects import QUARANTINED, select_quarantined, sample_unexpected
from playcut.plans.parsed_log import (
    ParsedLog,
    count_codes,
    count_stages,
    get_first_events,
)
from playcut.rules import DEFAULT_RULES, KINDS, Rules
from playcut.session import run_concurrently
from playcut.sources import files
from playcut.sources.lookup import (
    validate_entries,
    group_positions_by_code,
    read_lookup_entries,
)
from playcut.sources.scratch import scratch_scope
from playcut.sources.segment_json import (
    read_all_segments,
    read_segments,
    write_segments,
)
from playcut.sources.text_reports import (
    CODE_COUNTER,
    QUARANTINE_FILES,
    write_code_counter,
    write_quarantine,
)

TEXT_OUTPUTS = (*QUARANTINED, CODE_COUNTER)
OUTPUTS = (*TEXT_OUTPUTS, *KINDS)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """Summary of a job run.

    Attributes:
        stage_counts: Record, role, map and segment counts per stage.
        first_event: The first valid event in input order, if any.
        unexpected_sample: Up to 100 records whose code is missing from the lookup.
        malformed_entries: The number of lookup lines that were ignored.
        written: The outputs written by this run; the others already existed.
        hidden_files: Files in the log directory that were skipped because their names begin with `_` or `.`.
    """

    stage_counts: dict[str, int]
    first_event: Row | None
    unexpected_sample: list[Row]
    malformed_entries: int
    written: tuple[str, ...]
    hidden_files: list[str]

    def as_json(self) -> str:
        """Serialize the report as human-readable JSON."""
        serialized_rows = {
            "first_event": self.first_event and self.first_event.asDict(),
            "unexpected_sample": [row.record_text for row in self.unexpected_sample],
        }
        return json.dumps(
            {**vars(self), **serialized_rows}, indent=2, ensure_ascii=False
        )


@dataclass(frozen=True)
class SegmentJob:
    """End-to-end segmentation job. Each of `OUTPUTS` is written to its own directory, by default under `out_dir`.

    Attributes:
        log_dir: The directory of raw text logs.
        lookup_file: The text file of `code,position` lines.
        out_dir: The base output directory.
        rules: Event codes, mark positions, team sizes and corrections.
        strict_lookup: Fail on a malformed lookup entry instead of reporting it.
        quarantine_files: The maximum number of files, and therefore write tasks, per quarantine directory.
        paths: Directory overrides, keyed by output name.
    """

    spark: SparkSession
    log_dir: str
    lookup_file: str
    out_dir: str
    rules: Rules = DEFAULT_RULES
    strict_lookup: bool = False
    quarantine_files: int = QUARANTINE_FILES
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted(self.paths.keys() - set(OUTPUTS)):
            raise ValueError(
                f"there is no output {', '.join(unknown)}; choose among {', '.join(OUTPUTS)}"
            )
        if len(set(map(self.path, OUTPUTS))) < len(OUTPUTS):
            raise ValueError("every output needs a folder of its own")

    def path(self, output: str) -> str:
        """Return the directory for one of `OUTPUTS`."""
        return (
            files.child(self.paths[output])
            if output in self.paths
            else files.child(self.out_dir, output)
        )

    def run(self, restart: bool = False) -> JobReport:
        """Write the outputs and return a report. The log is read and parsed only once.

        A normal run fails fast if a text output directory exists, and skips existing JSON output directories.
        A restart keeps complete outputs and writes the rest. A partial output is first renamed to
        `_partial-<output>-<id>`, because the job never deletes existing data.
        """
        entries = read_lookup_entries(self.spark, self.lookup_file)
        n_malformed = validate_entries(entries, self.strict_lookup)
        pending = self._unfinished_outputs() if restart else self._absent_outputs()
        with scratch_scope(self.spark):
            parsed = ParsedLog.of_folder(
                self.spark,
                self.log_dir,
                LogParser(group_positions_by_code(entries), self.rules),
            )
            counts, first_event, sample, *_ = run_concurrently(
                self.spark,
                lambda: count_stages(parsed.records, parsed.history).collect(),
                get_first_events(parsed.events, 1).first,
                sample_unexpected(parsed.records).collect,
                partial(
                    self._write_segments,
                    parsed,
                    [kind for kind in KINDS if kind in pending],
                ),
                *(
                    partial(self._write_text, parsed, output)
                    for output in TEXT_OUTPUTS
                    if output in pending
                ),
            )
        log.info(
            "wrote %s to %s: %s",
            ", ".join(pending) or "nothing",
            self.out_dir,
            dict(counts),
        )
        hidden_files = files.hidden_files(self.spark, self.log_dir)
        return JobReport(
            dict(counts), first_event, sample, n_malformed, pending, hidden_files
        )

    def write_kind(self, kind: str, segments: DataFrame) -> None:
        """Write the segments of one kind of play."""
        write_segments(segments, self.path(kind))

    def read_segments(self) -> DataFrame:
        """Read `(kind, role, mark, seqs)` from both JSON output directories."""
        return read_all_segments(self.spark, self.out_dir, self.paths)

    def measure_outputs(self) -> DataFrame:
        """Read back each output and return `(output, n_lines, n_events)`; `n_events` is null for text outputs."""

        def count_output(output: str) -> DataFrame:
            if output in KINDS:
                df = read_segments(self.spark, self.path(output))
                n_events_expr = "coalesce(sum(size(seqs)), 0)"
            else:
                df = self.spark.read.text(self.path(output))
                n_events_expr = "bigint(NULL)"
            return df.selectExpr(
                f"'{output}' AS output",
                "count(*) AS n_lines",
                f"{n_events_expr} AS n_events",
            )

        return reduce(DataFrame.union, map(count_output, OUTPUTS))

    def _write_text(self, parsed: ParsedLog, output: str) -> None:
        if output == CODE_COUNTER:
            write_code_counter(count_codes(parsed.events), self.path(output))
        else:
            write_quarantine(
                select_quarantined(parsed.records),
                output,
                self.path(output),
                self.quarantine_files,
            )

    def _write_segments(self, parsed: ParsedLog, kinds: list[str]) -> None:
        if kinds:
            segments = parsed.history.segments(kinds, store=len(kinds) > 1)
            for kind in kinds:
                self.write_kind(kind, segments.filter(f"kind = '{kind}'"))

    def _absent_outputs(self) -> tuple[str, ...]:
        files.require_absent(self.spark, *map(self.path, TEXT_OUTPUTS))
        return (
            *TEXT_OUTPUTS,
            *(kind for kind in KINDS if not files.exists(self.spark, self.path(kind))),
        )

    def _unfinished_outputs(self) -> tuple[str, ...]:
        return tuple(
            output
            for output in OUTPUTS
            if not files.keep_if_complete(self.spark, self.path(output))
        )
