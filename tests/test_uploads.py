"""Upload ingestion tests, using Python's CSV and JSON parsers as the reference implementation."""

from __future__ import annotations

import csv
import json
import re
from functools import partial

import pyarrow.parquet as pq
import pytest

from tallydesk.audits.queries import validate_inbox_files
from tallydesk.duckdb_sql import with_ctes
from tallydesk.operators.replay import filter_valid_changes
from tallydesk.plans import queries, uploads
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import INTERACTIONS, TEXT
from tallydesk.sources.inbox import (
    UPLOAD_COLUMNS,
    extract_json_rows,
    parse_json_uploads,
    read_inbox,
)
from tallydesk.streaming.feed import replay_log_in_batches, hash_batch_number
from tallydesk.streaming.queries import stream_inbox_files
from tallydesk.streaming.uploads import UploadedInteractions
from tests.comparison import assert_same_rows, to_tuples, run_sql
from tests.folders import make_interaction, write_parquet_layout
from tests.plain_cells import parse_cell

HEADER = "interaction_id,action,interaction_end"

# Synthetic uploads, most of them deliberately malformed.
EDGE_CASE_UPLOADS = {
    "a_quoted.csv": f'{HEADER},notes\r\n1,add,,"say ""hi"", twice"\r\n\r\n"2", Add ,NA,""\r\n',
    "b_uneven.csv": f"\n\n{HEADER}\n3\n \n4,add,2025-03-01 00:00:00,too many\n,update,\n1,update",
    "c_reordered.csv": 'action,"queue_name",interaction_id\ndelete,,kept\nadd," a ",5\nvoid,b,6\n',
    "d_no_action.csv": "interaction_id,Action\n7,add\n",
    "e_no_key.csv": "action\nadd\n",
    "f_header_only.csv": f"{HEADER},unused\n",
    "g_empty.csv": "",
    "h_blank.csv": "\r\n\n",
    "i_upper.CSV": f"{HEADER}\n8,add,\n",
    "j_other.txt": "anything",
    "k_typed.json": '[{"interaction_id": " 9", "action": "ADD", "interaction_end": null,\n'
    ' "call_duration_minutes": 1e2, "satisfaction_rating": "1e2", "Channel": "x"}, {}, {"z": 1}]',
    "l_text.json": '[{"interaction_id": "NA", "satisfaction_rating": " 4", "channel": "\\u00e9"}]',
    "m_no_records.json": " [ ] ",
    "n_cut_off.json": '[{"interaction_id": "10"}, {"interac',
    "o_trailing.json": '[{"interaction_id": "11"}] []',
    "p_two_arrays.json": '[{"interaction_id": "11"}], [{"interaction_id": "12"}]',
    "q_object.json": '{"interaction_id": "13"}',
    "r_mixed.json": '[{"interaction_id": "14"}, 5]',
    "s_null.json": '[{"interaction_id": "15"}, null]',
    "t_quotes.json": "[{'interaction_id': '16'}]",
    "u_empty.json": "",
    "v_repeated.json": '[{"interaction_id": "0", "action": "add", "interaction_id": "5",'
    ' "x": 1, "x": [{"y": "]}"}]}, {"interaction_id": "untouched"}]',
    "w_text_inside.json": '[{"interaction_id": "17"}, "{}"]',
    "x_closed_early.json": '[{"interaction_id": "18"}]]}',
}


def write_inbox(base_dir, files):
    inbox_rows = [
        {"file_name": name, "content": content} for name, content in files.items()
    ]
    snapshot = [make_interaction(key) for key in ("1", "kept", "untouched", None)]
    return write_parquet_layout(base_dir, inbox_files=inbox_rows, interactions=snapshot)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_inbox(tmp_path_factory.mktemp("uploads"), EDGE_CASE_UPLOADS)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_upload(file_name, content):
    """Return (columns, records), or None if unreadable. CSV rows with too many fields become None."""
    if file_name.endswith(".csv"):
        lines = list(csv.reader(filter(None, re.split(r"\r?\n", content))))
        if not lines:
            return None
        header, *data = lines
        return header, [
            dict(zip(header, row)) if len(row) <= len(header) else None for row in data
        ]
    try:
        records = json.loads(content)
    except ValueError:
        return None
    if isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    ):
        return {field for record in records for field in record}, records
    return None


def inbox_of(data_dir):
    return dict(to_tuples(pq.read_table(f"{data_dir}/inbox_files.parquet")))


def read_uploaded_rows(data_dir, extension, column_types=UPLOAD_COLUMNS, required=()):
    """Yield the file name and typed values of each record in uploads with the given extension."""
    for name, content in inbox_of(data_dir).items():
        columns, records = (
            name.endswith(extension) and parse_upload(name, content) or ((), [])
        )
        for record in records:
            if record is not None and set(required) <= set(columns):
                yield name, *(
                    parse_cell(record.get(column), dtype)
                    for column, dtype in column_types.items()
                )


def test_csv_upload_columns_are_mapped_by_per_file_header(spark, data_dir):
    assert_same_rows(
        queries.scan_csv_by_header(spark, data_dir),
        read_uploaded_rows(data_dir, ".csv"),
    )


def test_json_upload_parsing_is_all_or_nothing(spark, data_dir):
    assert_same_rows(
        queries.scan_json_records(spark, data_dir),
        read_uploaded_rows(data_dir, ".json"),
    )


def test_validation_reports_first_matching_status_per_upload(spark, data_dir):
    required_columns = {
        "interaction_id": "key",
        "action": "action",
        "interaction_end": "end",
    }

    def validate_upload(name, content):
        if not name.endswith((".csv", ".json")):
            return "unsupported_format", None, None
        if not (parsed := parse_upload(name, content)):
            return "unreadable", None, None
        columns, records = parsed
        errors = (
            f"missing_{label}"
            for column, label in required_columns.items()
            if column not in columns
        )
        return (
            next(errors, "ok"),
            len(records),
            ",".join(sorted({*columns} - {*UPLOAD_COLUMNS})),
        )

    expected = [
        (name, *validate_upload(name, content))
        for name, content in inbox_of(data_dir).items()
    ]
    assert_same_rows(validate_inbox_files(spark, data_dir), expected)


def merge_uploads(data_dir, extensions, extra_columns=()):
    """Return the current interactions after applying each upload's deletes, updates and adds in order."""
    current = run_sql(data_dir, with_ctes("SELECT * FROM interactions_current"))
    rows = [(*row, *(None for _ in extra_columns), None) for row in to_tuples(current)]
    column_types = {
        "action": TEXT,
        **INTERACTIONS.columns,
        **dict.fromkeys(extra_columns, TEXT),
    }
    action_order = ["delete", "update", "add"]
    changes_by_step = {}
    mergeable_rows = read_uploaded_rows(
        data_dir, extensions, column_types, required=["interaction_id", "action"]
    )
    for name, action, *values in mergeable_rows:
        if (action := (action or "").strip().lower()) in action_order:
            changes_by_step.setdefault(
                (name, action_order.index(action), action), []
            ).append((*values, name))
    for (*_, action), changed_rows in sorted(changes_by_step.items()):
        keys = {row[0] for row in changed_rows}
        rows = [row for row in rows if row[0] not in keys] + (
            changed_rows if action != "delete" else []
        )
    return rows


def test_uploads_are_merged_into_current_rows(spark, data_dir):
    expected = merge_uploads(data_dir, ".csv", ["queue_name", "notes"])
    assert_same_rows(queries.merge_inbox_files(spark, data_dir), expected)


def test_upload_stream_matches_sequential_merge(spark, data_dir):
    assert_same_rows(
        stream_inbox_files(spark, data_dir), merge_uploads(data_dir, (".csv", ".json"))
    )


def test_upload_stream_quarantines_invalid_files_and_rows(spark, odd_dir):
    job = replay_log_in_batches(
        read_inbox(spark, odd_dir),
        partial(UploadedInteractions, spark),
        hash_batch_number(2),
    )
    rejected = {
        row.file_name[0]: row.status for row in job.set_aside("refused_files").collect()
    }
    assert "".join(sorted(rejected)) == "deghijlmnopqrstuwx"
    assert (rejected["d"], rejected["g"]) == ("missing_action", "unreadable")
    assert_same_rows(
        job.set_aside("overlong_lines").select("file_name"), [("b_uneven.csv",)]
    )
    invalid_df = job.set_aside("invalid_changes").selectExpr(
        "left(file_name, 1)", "action"
    )
    assert_same_rows(
        invalid_df, [*((prefix, None) for prefix in "bbkkv"), ("c", "void")]
    )


def test_reads_140_mb_json_upload(spark):
    record_expr = """'{"action": "add", "notes": "' || repeat('x', 7000) || '"}'"""
    content_expr = (
        f"'[' || repeat({record_expr} || ',', int(20000 + id)) || '{{}}]' AS content"
    )
    inbox_df = spark.range(1, numPartitions=1).selectExpr(
        "'large.json' AS file_name", content_expr
    )
    assert (
        extract_json_rows(parse_json_uploads(inbox_df)).filter("action = 'add'").count()
        == 20_000
    )


def test_schema_evolution_supports_over_1000_new_columns(spark, tmp_path):
    extra_header = ",".join(f"extra{i}" for i in range(1001))
    data_dir = write_inbox(
        tmp_path,
        {"a.csv": f"interaction_id,action,{extra_header}\nnew,add,{extra_header}"},
    )
    current_df = open_star_schema(spark, data_dir).current(INTERACTIONS)
    path = uploads.merge_uploads(
        current_df, read_inbox(spark, data_dir), str(tmp_path / "out")
    )
    (row,) = pq.read_table(path, filters=[("interaction_id", "=", "new")]).to_pylist()
    assert all(row[name] == name for name in extra_header.split(","))


def test_invalid_input_is_quarantined_with_file_name(spark, odd_dir, tmp_path):
    inbox_df = read_inbox(spark, odd_dir)
    out_dir = str(tmp_path)
    path = uploads.merge_uploads(
        open_star_schema(spark, odd_dir).current(INTERACTIONS), inbox_df, out_dir
    )
    uploads.load_json_uploads(inbox_df, out_dir)

    def read_rejects(category):
        return spark.read.parquet(uploads.rejects_path(out_dir, category))

    def get_file_prefixes(category):
        return "".join(
            sorted(row.file_name[0] for row in read_rejects(category).collect())
        )

    overlong_row = ("b_uneven.csv", "4,add,2025-03-01 00:00:00,too many")
    assert_same_rows(read_rejects("overlong_lines"), [overlong_row])
    assert_same_rows(
        read_rejects("invalid_changes").select("action"), [("void",), (None,), (None,)]
    )
    assert get_file_prefixes("files") == "degh"
    assert get_file_prefixes("unreadable_files") == "nopqrstuwx"
    added_columns = set(spark.read.parquet(path).columns) - set(INTERACTIONS.columns)
    assert added_columns == {"notes", "queue_name", "unused", "source_file"}


def test_colliding_headers_get_unique_column_names(spark, tmp_path):
    header = "interaction_id,action,Channel,file_name,a.b,_position,"
    data_dir = write_inbox(
        tmp_path / "data", {"wide.csv": f"{header}\nnew,add,1,2,3,4,5\n"}
    )
    current_df = open_star_schema(spark, data_dir).current(INTERACTIONS)
    path = uploads.merge_uploads(
        current_df, read_inbox(spark, data_dir), str(tmp_path / "out")
    )
    row = spark.read.parquet(path).filter("interaction_id = 'new'").first()
    assert {name: value for name, value in row.asDict().items() if value} == {
        "interaction_id": "new",
        "Channel_2": "1",
        "file_name_2": "2",
        "a.b": "3",
        "column_position": "4",
        "column": "5",
        "source_file": "wide.csv",
    }


def test_extra_column_selection_is_case_sensitive(spark, tmp_path):
    data_dir = write_inbox(
        tmp_path, {"a.csv": "interaction_id,action,Notes\nnew,add,text\n"}
    )
    row = (
        queries.merge_inbox_files(spark, data_dir)
        .filter("interaction_id = 'new'")
        .first()
    )
    assert row.notes is None


def test_reads_uploads_from_inbox_directory(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "late shift 100%.csv").write_text(f"{HEADER}\n1,add,\n")
    valid_df = filter_valid_changes(queries.scan_csv_by_header(spark, str(tmp_path)))
    assert_same_rows(
        valid_df.select("file_name", "interaction_id"), [("late shift 100%.csv", "1")]
    )


def test_validates_every_file_in_inbox_directory(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, content in {
        "a.csv": HEADER,
        "empty.csv": "",
        "_b.csv": f"{HEADER}\n1",
    }.items():
        (tmp_path / "inbox" / name).write_text(content)
    assert_same_rows(
        validate_inbox_files(spark, str(tmp_path)).select(
            "file_name", "status", "records"
        ),
        [("a.csv", "ok", 0), ("empty.csv", "unreadable", None), ("_b.csv", "ok", 1)],
    )


def test_hidden_files_are_read_on_executors(spark, tmp_path, monkeypatch):
    names = [
        "a.csv",
        ".b.csv",
        "_Odd é +%20#[1]${x}.csv",
        *(f"_{n}.json" for n in range(40)),
    ]
    (tmp_path / "inbox").mkdir()
    for name in names:
        (tmp_path / "inbox" / name).write_bytes(f"content of {name}".encode())
    monkeypatch.delattr("tallydesk.sources.files.Files.chunks")
    inbox_df = read_inbox(spark, str(tmp_path))
    assert_same_rows(inbox_df, [(name, f"content of {name}") for name in names])
