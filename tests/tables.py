"""Write a directory of input tables for testing the built-in queries."""

import json

from tests import plain_model
from tests.helpers import create_df
from tests.made_up import create_log_df, format_lookup_entries


def write_tables(spark, tables_dir, lines):
    """Write test tables from a log, including its segments with the first few heavily duplicated and some corrupted."""
    segment_rows = [
        (
            kind,
            json.dumps(
                {
                    "role": role,
                    "mark": mark,
                    "seqs": seqs if seg_no % 5 else [None, "junk", *seqs[::-1]],
                }
            ),
        )
        for kind, role, seg_no, mark, seqs in plain_model.segments(lines)
    ]
    segment_rows = [
        (segment_id, *row)
        for segment_id, row in enumerate(segment_rows + segment_rows[:3] * 20)
    ]
    tables = {
        "game_log": create_log_df(spark, lines),
        "operation_lookup": create_df(
            spark, enumerate(format_lookup_entries()), "entry_no bigint, entry string"
        ),
        "stored_segments": create_df(
            spark, segment_rows, "segment_id bigint, kind string, json_line string"
        ),
        "role_labels": create_df(
            spark, [], "role_id string, is_bot boolean, reviewed_at timestamp_ntz"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)
