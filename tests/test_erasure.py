"""Test role erasure from exported outputs. All roles and log lines are synthetic."""

import json
from pathlib import Path

import pytest

from playcut.cli import main
from playcut.plans.erasure import ERASABLE_OUTPUTS, erase_roles, read_erasable_outputs
from tests.helpers import to_multiset, list_data_files, create_df

ROLES_TO_ERASE = ["1234567", "0000042", "5300170", "9999999", "junk"]
SEGMENTS = [
    ("1234567", "2", ["1@5300125@1234567,,2"]),
    ("42", "2", ["1@5300125@0000042,,2"]),
    *[
        (
            "7654321",
            "1234567",
            [
                "1234567@5300170@7654321,,to=001234567@1234567,,42,,0000042",
                "2@5300170@5300170",
            ],
        )
    ]
    * 2,
    ("7654321", None, ["3@5300170@12345678,,0000001234567,,x1234567٣"]),
]
ERASED_SEGMENTS = [
    *[
        (
            "7654321",
            "ERASED",
            [
                "1234567@5300170@7654321,,to=ERASED@ERASED,,42,,ERASED",
                "2@5300170@ERASED",
            ],
        )
    ]
    * 2,
    ("7654321", None, ["3@5300170@12345678,,0000001234567,,xERASED٣"]),
]
RECORDS = {
    "113@[5300170] 1234567,,11234567": "113@[ERASED] ERASED,,11234567",
    "106@": "106@",
}
EXPECTED = [
    *(("personal", *segment, None) for segment in ERASED_SEGMENTS),
    *(("role-unexp", None, None, None, text) for text in RECORDS.values()),
]


def get_output_paths(base_dir):
    return {output: str(base_dir / output) for output in ERASABLE_OUTPUTS}


@pytest.fixture
def outputs(tmp_path):
    segments = [
        json.dumps(dict(zip(("role", "mark", "seqs"), segment, strict=True)))
        for segment in SEGMENTS
    ]
    for output, output_dir in get_output_paths(tmp_path / "old").items():
        Path(output_dir).mkdir(parents=True)
        Path(output_dir, "part-0").write_text(
            "\n".join({"personal": segments, "role-unexp": RECORDS}.get(output, []))
        )
    return get_output_paths(tmp_path / "old")


@pytest.fixture
def listed(spark):
    return create_df(
        spark, zip([*ROLES_TO_ERASE, *ROLES_TO_ERASE, None]), "role string"
    )


def test_erasure_removes_only_listed_roles_and_is_idempotent(
    spark, outputs, listed, tmp_path, either_size
):
    first_run_paths = get_output_paths(tmp_path / "once")
    second_run_paths = get_output_paths(tmp_path / "twice")
    erase_roles(listed, outputs, first_run_paths)
    erase_roles(listed, first_run_paths, second_run_paths)
    assert (
        to_multiset(read_erasable_outputs(spark, first_run_paths))
        == to_multiset(read_erasable_outputs(spark, second_run_paths))
        == to_multiset(EXPECTED)
    )


def test_cli_recovers_from_partial_write_without_modifying_input(
    spark, outputs, tmp_path
):
    (tmp_path / "roles").write_text("\n".join(ROLES_TO_ERASE))
    custom_team_dir = Path(outputs["team"]).rename(tmp_path / "elsewhere")
    argv = [
        "erase",
        "--roles",
        str(tmp_path / "roles"),
        "--outputs",
        str(tmp_path / "old"),
    ]
    argv += ["--path", f"team={custom_team_dir}", "--out", str(tmp_path / "new")]
    original_files = list_data_files(tmp_path / "old")
    main(argv)
    (tmp_path / "new" / "personal" / "_SUCCESS").unlink()
    (tmp_path / "new" / "personal" / "part-cut.json").write_text('{"role": "1", "ma')
    main(argv)
    assert to_multiset(
        read_erasable_outputs(spark, get_output_paths(tmp_path / "new"))
    ) == to_multiset(EXPECTED)
    assert list_data_files(tmp_path / "old") == original_files


def test_rejects_same_source_and_target(outputs, listed):
    with pytest.raises(FileExistsError):
        erase_roles(listed, outputs, outputs)


def test_erasure_does_not_materialize_intermediate_copies(
    spark, outputs, listed, tmp_path, monkeypatch
):
    parquet_writes = []
    monkeypatch.setattr(
        type(listed.write),
        "parquet",
        lambda writer, path, **options: parquet_writes.append(path),
    )
    target_paths = get_output_paths(tmp_path / "erased")
    erase_roles(listed, outputs, target_paths)
    assert parquet_writes == []
    assert to_multiset(read_erasable_outputs(spark, target_paths)) == to_multiset(
        EXPECTED
    )
