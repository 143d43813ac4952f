"""End-to-end tests for the batch job and CLI, using text file inputs."""

import json
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from playcut import SegmentJob
from playcut.cli import main
from playcut.plans.segment_job import OUTPUTS
from playcut.queries.catalog import QUERIES
from playcut.streaming.presence import MapVisits
from playcut.streaming.totals import HourlyCodeCounts
from tests import made_up, plain_model
from tests.helpers import to_multiset, list_data_files, read_text_lines
from tests.tables import write_tables

LINES = [line or "" for line in made_up.generate_game_log(seed=8)]
RECORDS = list(plain_model.records(LINES))
SEGMENTS = [
    (kind, role, mark, seqs)
    for kind, role, _, mark, seqs in plain_model.segments(LINES)
]


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    job_dir = tmp_path_factory.mktemp("job")
    (job_dir / "logs").mkdir()
    for start in range(0, len(LINES), 100):
        (job_dir / "logs" / f"20160301-gs{start:03}.log").write_text(
            "\n".join(LINES[start : start + 100]) + "\n"
        )
    (job_dir / "logs" / "_hidden.log").write_text("unread\n")
    (job_dir / "lookup").write_text(
        "\n".join(["code,position", *made_up.format_lookup_entries()])
    )
    return SegmentJob(
        spark, *(str(job_dir / name) for name in ("logs", "lookup", "out"))
    )


@pytest.fixture(scope="module")
def report(job):
    return job.run()


def test_all_outputs_are_written(job, report):
    assert report.written == OUTPUTS
    assert to_multiset(job.read_segments()) == to_multiset(SEGMENTS)
    for output, error_code in (("role-dep", 106), ("role-unexp", 113)):
        expected = [
            f"{record.errs}@{LINES[record.line_id]}"
            for record in RECORDS
            if record.role_err == error_code
        ]
        assert sorted(read_text_lines(job.path(output))) == sorted(expected)
        assert 0 < len(list_data_files(job.path(output))) <= 10

    counts = Counter(sorted(record.code for record in RECORDS if not record.errs))
    assert read_text_lines(job.path("code-counter")) == [
        f"({code},{n})" for code, n in counts.most_common()
    ]
    assert len(list_data_files(job.path("code-counter"))) == 1


def test_report_contains_stage_counts_and_diagnostics(report):
    valid_records = [record for record in RECORDS if not record.errs]
    expected = {
        "records": len(RECORDS),
        "valid_events": len(valid_records),
        "roles": len({record.role for record in valid_records}),
        "team_segments": sum(kind == "team" for kind, *_ in SEGMENTS),
        "null_marks": sum(mark is None for _, _, mark, _ in SEGMENTS),
    }
    assert {stage: report.stage_counts[stage] for stage in expected} == expected
    assert (report.first_event.line_id, report.first_event.params) == (
        valid_records[0].line_id + 1,
        valid_records[0].params,
    )
    assert len(report.unexpected_sample) == report.stage_counts["role_unexpected"]
    assert report.malformed_entries == 1
    assert report.hidden_files == ["_hidden.log"]


def test_restart_rewrites_only_incomplete_outputs(job, report, tmp_path):
    interrupted_job = replace(
        job, out_dir=str(shutil.copytree(job.out_dir, tmp_path / "out"))
    )
    Path(interrupted_job.path("team"), "_SUCCESS").unlink()
    Path(interrupted_job.path("team"), "part-cut.json").write_text('{"role": "1", "ma')
    completed_outputs = {
        output: list_data_files(interrupted_job.path(output))
        for output in OUTPUTS
        if output != "team"
    }

    assert interrupted_job.run(restart=True).written == ("team",)
    assert {
        output: list_data_files(interrupted_job.path(output))
        for output in completed_outputs
    } == completed_outputs
    assert to_multiset(interrupted_job.read_segments()) == to_multiset(SEGMENTS)
    assert list(tmp_path.glob("out/_partial-team-*/part-cut.json"))

    files_after_restart = list_data_files(tmp_path)
    assert interrupted_job.run(restart=True).written == ()
    assert list_data_files(tmp_path) == files_after_restart


def test_cli_skips_existing_json_output_directory(job, tmp_path, capsys):
    (tmp_path / "personal").mkdir()
    main(
        [
            "segment",
            "--logs",
            job.log_dir,
            "--lookup",
            job.lookup_file,
            "--out",
            str(tmp_path),
            "--map-position",
            "0",
        ]
    )
    assert json.loads(capsys.readouterr().out)["written"] == [
        "role-dep",
        "role-unexp",
        "code-counter",
        "team",
    ]
    assert not list((tmp_path / "personal").iterdir())
    assert {
        json.loads(line)["mark"] for line in read_text_lines(tmp_path / "team")
    } == {"0@acct", "1@acct"}


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ([], "refusing to overwrite"),
        (["--strict-lookup"], "1 malformed"),
        (["--enter-code", "55"], "seven digits"),
        (["--lookup", "absent.txt"], "does not exist"),
        (["--path", "solo=elsewhere"], "no output solo"),
        (["--path", "team=same", "--path", "personal=same/"], "folder of its own"),
    ],
)
def test_cli_exits_on_validation_error_before_writing(job, tmp_path, options, message):
    (tmp_path / "code-counter").mkdir()
    with pytest.raises(SystemExit, match=message):
        main(
            [
                "segment",
                "--logs",
                job.log_dir,
                "--lookup",
                job.lookup_file,
                "--out",
                str(tmp_path),
                *options,
            ]
        )
    assert not list_data_files(tmp_path)


def test_ingested_logs_feed_queries_and_streams(spark, parser, job, tmp_path):
    log_path, fields_path, counts_path = (
        str(tmp_path / name) for name in ("game_log.parquet", "fields", "counts")
    )
    main(["ingest", "--logs", job.log_dir, "--delivery-no", "0", "--out", log_path])
    main(["query", "extract_fields", "--tables", str(tmp_path), "--out", fields_path])
    main(
        [
            "stream",
            "code-counts",
            "--arrivals",
            log_path,
            "--lookup",
            job.lookup_file,
            "--out",
            counts_path,
        ]
    )
    assert spark.read.parquet(fields_path).count() == len(LINES)
    counts_df = (
        HourlyCodeCounts(spark, counts_path, parser).result().select("code", "n_events")
    )
    assert dict(counts_df.collect()) == Counter(
        record.code for record in RECORDS if not record.errs
    )


def test_cli_supports_per_output_path_overrides(job, tmp_path):
    path_options = [
        option
        for output in ("team", "role-dep")
        for option in ("--path", f"{output}={tmp_path / output}-x")
    ]
    main(
        [
            "segment",
            "--logs",
            job.log_dir,
            "--lookup",
            job.lookup_file,
            "--out",
            str(tmp_path / "out"),
            *path_options,
        ]
    )
    output_dirs = {
        str(path.parent.relative_to(tmp_path)) for path in list_data_files(tmp_path)
    }
    assert output_dirs == {
        "team-x",
        "role-dep-x",
        "out/personal",
        "out/role-unexp",
        "out/code-counter",
    }


def test_line_ids_do_not_collide_across_deliveries(spark, parser, job, tmp_path):
    for delivery_no in "01":
        (tmp_path / delivery_no).mkdir()
        (tmp_path / delivery_no / "20160301-gs01.log").write_text(
            made_up.enter(0, "1111111", f"map{delivery_no}")
        )
        ingest_args = [
            "ingest",
            "--logs",
            str(tmp_path / delivery_no),
            "--out",
            str(tmp_path / "arrivals" / delivery_no),
        ]
        with pytest.raises(SystemExit):
            main(ingest_args)
        main([*ingest_args, "--delivery-no", delivery_no])
    arrivals_glob = str(tmp_path / "arrivals" / "*")
    store_path = str(tmp_path / "store")
    main(
        [
            "stream",
            "map-visits",
            "--arrivals",
            arrivals_glob,
            "--lookup",
            job.lookup_file,
            "--out",
            store_path,
        ]
    )
    assert to_multiset(
        MapVisits(spark, store_path, parser).result().select("map_code")
    ) == to_multiset([("map0",), ("map1",)])


def test_query_command_accepts_parameters(spark, tmp_path):
    write_tables(spark, tmp_path, LINES)
    trace_args = [
        "query",
        "role_trace",
        "--tables",
        str(tmp_path),
        "--out",
        str(tmp_path / "trace"),
    ]
    with pytest.raises(SystemExit, match="role_trace takes role=None"):
        main([*trace_args, "--set", "player=3000001"])
    main([*trace_args, "--set", "role=3000001"])
    assert to_multiset(
        spark.read.parquet(trace_args[-1]).select("role").distinct()
    ) == to_multiset([("3000001",)])

    segment_options = [
        "--set",
        f"marker_code={made_up.UPGRADE}",
        "--set",
        "mark_position=4",
        "--set",
        "keep_open=false",
    ]
    main(
        [
            "query",
            "segments_by_marker",
            "--tables",
            str(tmp_path),
            "--out",
            str(tmp_path / "cut"),
            *segment_options,
        ]
    )
    assert ("3", True) in (
        actual := to_multiset(
            spark.read.parquet(str(tmp_path / "cut")).select("mark", "closed")
        )
    )
    assert all(is_closed for _, is_closed in actual)


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(QUERIES)
