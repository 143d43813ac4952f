"""Command-line interface for the batch job, the streaming jobs and the built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from playcut.operators.parsing import LogParser
from playcut.plans.erasure import ERASABLE_OUTPUTS, erase_roles
from playcut.plans.segment_job import SegmentJob
from playcut.queries.catalog import QUERIES
from playcut.rules import Rules
from playcut.session import build_session
from playcut.sources.files import child, marked_writer
from playcut.sources.log_files import read_delivery
from playcut.sources.lookup import (
    MalformedLookupError,
    validate_entries,
    group_positions_by_code,
    read_lookup_entries,
)
from playcut.sources.text_reports import QUARANTINE_FILES
from playcut.streaming import lines, presence, segments, totals
from playcut.streaming.job import read_log_stream

STREAM_JOBS = {
    "segments": segments.ContinuousSegmentation,
    "grade-segments": segments.GradeSegments,
    "records": lines.RecordRouter,
    "distinct-lines": lambda spark, path, parser: lines.DistinctLines(
        spark, path, parser.rules
    ),
    "map-visits": presence.MapVisits,
    "play-sessions": presence.PlaySessions,
    "code-counts": totals.HourlyCodeCounts,
    "error-rates": totals.ErrorRates,
    "team-maps": totals.CurrentTeamMaps,
}

_USER_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS", "INVALID_TIMEZONE")
_PARSERS_BY_TYPE = {
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    int: int,
    float: float,
    str: str,
    type(None): str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On user errors, exit with a message instead of a stack trace."""
    options = _build_arg_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playcut").setLevel(logging.INFO)
    try:
        options.run(options)
    except (FileExistsError, MalformedLookupError) as error:
        raise SystemExit(f"playcut: {error}") from error
    except PySparkException as error:
        if error.getCondition() not in _USER_ERROR_CLASSES:
            raise
        raise SystemExit(f"playcut: {error}") from error


def _segment(options: argparse.Namespace) -> None:
    paths = (options.logs, options.lookup, options.out)
    settings = (
        _build_rules(options),
        options.strict_lookup,
        options.quarantine_files,
        dict(options.path),
    )
    try:
        job = SegmentJob(_get_spark_session(), *paths, *settings)
    except ValueError as error:
        raise SystemExit(f"playcut: {error}") from error
    print(job.run(options.restart).as_json())


def _erase(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    sources = {
        output: child(options.outputs, output) for output in ERASABLE_OUTPUTS
    } | dict(options.path)
    if len(sources) > len(ERASABLE_OUTPUTS):
        raise SystemExit(
            f"playcut: roles can be erased from {', '.join(ERASABLE_OUTPUTS)}"
        )
    targets = {output: child(options.out, output) for output in ERASABLE_OUTPUTS}
    erase_roles(spark.read.text(options.roles).toDF("role"), sources, targets)


def _ingest(options: argparse.Namespace) -> None:
    marked_writer(
        read_delivery(_get_spark_session(), options.logs, options.delivery_no)
    ).parquet(options.out)


def _stream(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    entries = read_lookup_entries(spark, options.lookup)
    validate_entries(entries, options.strict_lookup)
    job = STREAM_JOBS[options.job](
        spark,
        options.out,
        LogParser(group_positions_by_code(entries), _build_rules(options)),
    )
    job.start(
        read_log_stream(spark, options.arrivals), options.interval
    ).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    result_df = query(
        _get_spark_session(),
        options.tables,
        **_parse_query_parameters(query, dict(options.set)),
    )
    if options.out:
        marked_writer(result_df).parquet(options.out)
    else:
        result_df.show(truncate=60)


def _parse_query_parameters(
    query: Callable[..., object], raw_values: Mapping[str, str]
) -> dict[str, object]:
    """Parse a query's optional parameters, converting each value to the type of its default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    parsers = {
        name: _PARSERS_BY_TYPE[type(value)]
        for name, value in defaults.items()
        if type(value) in _PARSERS_BY_TYPE
    }
    try:
        return {name: parsers[name](text) for name, text in raw_values.items()}
    except (KeyError, ValueError) as error:
        supported = (
            ", ".join(f"{name}={defaults[name]}" for name in parsers) or "no parameters"
        )
        raise SystemExit(
            f"playcut: cannot use {error}; {query.__name__} takes {supported}"
        ) from error


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def _list(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_rules(options: argparse.Namespace) -> Rules:
    try:
        return Rules(
            **{rule.name: getattr(options, rule.name) for rule in fields(Rules)}
        )
    except ValueError as error:
        raise SystemExit(f"playcut: {error}") from error


def _build_parsing_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--lookup", required=True, help="text file of code,position lines"
    )
    options.add_argument(
        "--strict-lookup", action="store_true", help="stop at a malformed lookup entry"
    )
    rules_group = options.add_argument_group("rules", "see playcut.Rules")
    for rule in fields(Rules):
        flag = f"--{rule.name.replace('_', '-')}"
        if isinstance(rule.default, bool):
            rules_group.add_argument(flag, action="store_true")
        else:
            rules_group.add_argument(
                flag,
                type=type(rule.default),
                default=rule.default,
                help="default: %(default)s",
            )
    return options


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playcut", description="Cut game-server logs into player segments."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    segment = commands.add_parser(
        "segment", parents=[_build_parsing_options()], help="run the whole batch job"
    )
    segment.add_argument("--logs", required=True, help="folder of raw text logs")
    segment.add_argument("--out", required=True, help="folder for the five outputs")
    segment.add_argument(
        "--restart",
        action="store_true",
        help="keep complete outputs and write the others",
    )
    segment.add_argument(
        "--quarantine-files",
        type=int,
        default=QUARANTINE_FILES,
        help="most files per quarantine",
    )
    segment.add_argument(
        "--path",
        **assignment_kwargs,
        help="another folder for one output, such as team=hdfs:///team",
    )
    segment.set_defaults(run=_segment)

    erase = commands.add_parser(
        "erase", help="copy the batch job's outputs without any trace of some roles"
    )
    erase.add_argument(
        "--roles", required=True, help="text file with one role id per line"
    )
    erase.add_argument("--outputs", required=True, help="folder of the job's outputs")
    erase.add_argument(
        "--path",
        **assignment_kwargs,
        help="the folder of an output that lies elsewhere",
    )
    erase.add_argument("--out", required=True, help="folder for the cleaned outputs")
    erase.set_defaults(run=_erase)

    ingest = commands.add_parser(
        "ingest", help="turn a delivery of raw text logs into Parquet lines"
    )
    ingest.add_argument(
        "--logs", required=True, help="folder of files named like 20160301-gs03-00.log"
    )
    ingest.add_argument("--out", required=True, help="new folder for the lines")
    ingest.add_argument(
        "--delivery-no",
        type=int,
        required=True,
        help="a number that no other delivery has",
    )
    ingest.set_defaults(run=_ingest)

    stream = commands.add_parser(
        "stream",
        parents=[_build_parsing_options()],
        help="run or resume a streaming job",
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--arrivals", required=True, help="folder or glob in which Parquet lines appear"
    )
    stream.add_argument(
        "--out", required=True, help="folder for the job's tables and checkpoint"
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; by default the job stops once it has caught up",
    )
    stream.set_defaults(run=_stream)

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--tables", required=True, help="folder of the Parquet tables")
    query.add_argument(
        "--out",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    query.add_argument(
        "--set",
        **assignment_kwargs,
        help="a parameter of the query, such as role=3123456789",
    )
    query.set_defaults(run=_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser
