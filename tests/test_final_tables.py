"""Tests for stage one: building the final tables from directories of CSV files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallydesk.plans import final_tables, queries
from tallydesk.plans.final_tables import (
    HalfPublishedError,
    build_final_tables,
    final_path,
    quarantine_path,
    read_final_table,
    update_snapshot,
)
from tallydesk.plans.gate import MAX_ACTIONS_IN_MESSAGE, InvalidActionsError
from tallydesk.plans.net_changes import write_net_change_file
from tallydesk.plans.report import build_report
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import AGENTS, INTERACTIONS, TABLES, MissingColumnError
from tallydesk.sources.csv_files import read_csv
from tallydesk.sources.files import Files
from tallydesk.sources.formats import UnsupportedFormatError, read_table, write_table
from tests.comparison import assert_same_rows
from tests.folders import (
    DIMENSION_ROWS,
    make_change,
    read_folder_contents,
    make_dataframe,
    make_interaction,
    make_text_table,
    write_csv,
    write_csv_layout,
    write_parquet_layout,
)
from tests.messy import generate_messy_tables


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes the given tables and default dimensions to the test data directory."""
    return lambda **tables: write_csv_layout(
        tmp_path / "data", **DIMENSION_ROWS | tables
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "output")


def read_published_table(spark, out_dir, *columns, table=INTERACTIONS):
    return read_final_table(spark, out_dir, table, "csv").select(*columns)


def test_initial_load_preserves_nulls_but_repairs_foreign_keys(spark, deliver, out_dir):
    rows = [
        make_interaction("1", channel=None, agent_id=None),
        make_interaction("2", agent_id="a1"),
    ]
    summary = build_final_tables(spark, deliver(interactions=rows), out_dir)
    assert {name: table.rows for name, table in summary.items()} == {
        t.name: 2 for t in TABLES
    }
    assert_same_rows(
        read_published_table(spark, out_dir, "interaction_id", "channel", "agent_id"),
        [("1", None, "Unknown"), ("2", "phone", "Unknown")],
    )


@pytest.mark.parametrize("action, shown", [("delete", None), ("update", "Unknown")])
def test_any_upsert_fills_null_strings_in_all_rows(
    spark, deliver, out_dir, action, shown
):
    data_dir = deliver(
        interactions=[make_interaction("1", channel="N/A")],
        interactions_delta=[
            make_change(action, "202502", "2"),
            make_change("delete", "202503", "2"),
        ],
    )
    build_final_tables(spark, data_dir, out_dir)
    assert_same_rows(
        read_published_table(spark, out_dir, "channel", "satisfaction_rating"),
        [(shown, None)],
    )


def test_foreign_keys_are_repaired_after_all_changes_and_only_in_interactions(
    spark, deliver, out_dir
):
    march_metadata = {"file_name": "contact_centers_delta_202503.csv"}
    data_dir = deliver(
        interactions=[make_interaction("at a closed center")],
        interactions_delta=[
            make_change("add", "202502", "at a future center", contact_center_id="C3")
        ],
        contact_centers_delta=[
            {"contact_center_id": "C1", "action": "delete", **march_metadata},
            {"contact_center_id": "C3", "action": "Add ", **march_metadata},
        ],
    )
    build_final_tables(spark, data_dir, out_dir)
    assert_same_rows(
        read_published_table(spark, out_dir, "interaction_id", "contact_center_id"),
        [("at a closed center", "Unknown"), ("at a future center", "C3")],
    )
    agent_centers_df = read_published_table(
        spark, out_dir, "contact_center_id", table=AGENTS
    )
    assert_same_rows(agent_centers_df, [("C1",), ("C2",)])


def test_reads_only_selected_months_and_overwrites_on_rerun(
    spark, deliver, out_dir, tmp_path
):
    data_dir = deliver(
        interactions_delta=[
            make_change("add", "202502", "february"),
            make_change("add", "202503", "march"),
            make_change("add", "202503_resend", "no code"),
            make_change("upsert", "202504", "invalid"),
        ]
    )
    (tmp_path / "data/delta/agents_delta_202505.csv").write_text("no,usable,header\n")
    original_input = read_folder_contents(data_dir)
    for months, expected_ids in {
        "202503, 202502": ["february", "march"],
        " 202503,": ["march"],
    }.items():
        build_final_tables(spark, data_dir, out_dir, months=months)
        assert_same_rows(
            read_published_table(spark, out_dir, "interaction_id"), zip(expected_ids)
        )
    assert read_folder_contents(data_dir) == original_input


def test_invalid_action_fails_run_before_any_write(spark, deliver, out_dir):
    changes = [
        make_change("add", "202502", "1"),
        make_change(" Upsert", "202504", "2"),
        make_change(None, "202503", "3"),
        make_change(None, "202503", "3"),
    ]
    data_dir = deliver(interactions_delta=changes)
    build_final_tables(spark, data_dir, out_dir, months="202502")
    previous_output = read_folder_contents(out_dir)
    with pytest.raises(InvalidActionsError, match=r"\(missing\), 'upsert'") as exc_info:
        build_final_tables(spark, data_dir, out_dir)
    assert exc_info.value.invalid_rows == 3
    assert exc_info.value.first_file == "interactions_delta_202503.csv"
    assert read_folder_contents(out_dir) == previous_output


def test_invalid_actions_error_counts_all_rows_when_message_is_truncated(
    spark, deliver, out_dir
):
    changes = [
        make_change(f"shifted {n}", "202502", "1")
        for n in range(MAX_ACTIONS_IN_MESSAGE + 50)
    ]
    with pytest.raises(
        InvalidActionsError, match="250 distinct .* and 50 more"
    ) as exc_info:
        build_final_tables(spark, deliver(interactions_delta=changes), out_dir)
    assert (
        exc_info.value.invalid_rows == exc_info.value.findings.count() == len(changes)
    )


def test_invalid_actions_error_lists_distinct_actions_across_many_files(
    spark, tmp_path, out_dir
):
    changes = [make_change("upsert", f"{n:06d}", "1") for n in range(300)] + [
        make_change("purge", "999999", "1")
    ]
    with pytest.raises(InvalidActionsError, match="2 distinct .*: 'upsert', 'purge'$"):
        build_final_tables(
            spark, write_parquet_layout(tmp_path, interactions_delta=changes), out_dir
        )


def test_report_rejects_partially_published_tables(
    spark, deliver, out_dir, tmp_path, monkeypatch
):
    def fail_on_agents(df, path, *options, original_write=final_tables.write_table):
        if "agents_final" in path:
            raise OSError("made-up outage")
        original_write(df, path, *options)

    data_dir = deliver(interactions=[make_interaction("1")])
    report_dir = str(tmp_path / "report")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(final_tables, "write_table", fail_on_agents)
        build_final_tables(spark, data_dir, out_dir)
    with pytest.raises(HalfPublishedError):
        build_report(spark, out_dir, report_dir)
    build_final_tables(spark, data_dir, out_dir)
    assert build_report(spark, out_dir, report_dir).count() == 1


def test_csv_export_tolerates_invalid_file_names(spark, tmp_path):
    bad_name_changes = [
        {**make_change("add", "", "2"), "file_name": name}
        for name in ("../up.txt", "_x", "a:b")
    ]
    changes = [make_change("add", "202502", "1"), *bad_name_changes]
    data_dir = write_parquet_layout(tmp_path, interactions_delta=changes)
    result_df = queries.build_final_tables_for_months(spark, data_dir)
    assert_same_rows(result_df.select("interaction_id"), [("1",)])


def test_undeclared_columns_in_parquet_input_are_published(spark, tmp_path, out_dir):
    data_dir = write_parquet_layout(tmp_path / "data")
    extended_row = make_interaction("1", queue="night")
    pq.write_table(
        make_text_table([extended_row], extended_row),
        tmp_path / "data/interactions.parquet",
    )
    build_final_tables(spark, data_dir, out_dir, tables=[INTERACTIONS])
    assert_same_rows(read_published_table(spark, out_dir, "queue"), [("night",)])


def test_quarantine_preserves_raw_values_of_invalid_changes(spark, deliver, out_dir):
    changes = [
        make_change("add", "202502", "1"),
        make_change(" Upsert", "202503", "1", channel="NA"),
    ]
    build_final_tables(
        spark, deliver(interactions_delta=changes), out_dir, quarantine=True
    )
    assert_same_rows(read_published_table(spark, out_dir, "channel"), [("phone",)])
    quarantine_df = read_csv(spark, quarantine_path(out_dir, INTERACTIONS, "csv"))
    assert [row.asDict() for row in quarantine_df.collect()] == changes[1:]


@pytest.mark.parametrize(
    "name, columns, absent",
    [
        ("initial/agents.csv", ["full_name"], "agent_id"),
        ("delta/interactions_202502.csv", ["interaction_id", "Action"], "action"),
    ],
)
def test_rejects_input_missing_required_column(
    spark, deliver, out_dir, tmp_path, name, columns, absent
):
    data_dir = deliver()
    write_csv(tmp_path / "data" / name, [], columns)
    with pytest.raises(MissingColumnError, match=f"{name} has no column {absent}"):
        build_final_tables(spark, data_dir, out_dir, quarantine=True)
    assert not read_folder_contents(out_dir)


def test_rejects_unsupported_output_format(spark, deliver, out_dir):
    with pytest.raises(UnsupportedFormatError):
        build_final_tables(spark, deliver(), out_dir, "xlsx")


def test_timestamp_columns_are_optional_and_parse_failures_are_counted(
    spark, deliver, out_dir, tmp_path
):
    data_dir = deliver()
    rows = [
        make_interaction(
            "1", interaction_end="2025-03-01T04:30:00Z", **{"queue.name": "07"}
        ),
        make_interaction("2", interaction_end="soon"),
        make_interaction("3", interaction_end="NULL"),
    ]
    columns = ["interaction_id", "interaction_end", "queue.name"]
    write_csv(tmp_path / "data/initial/interactions.csv", rows, columns)
    summary = build_final_tables(spark, data_dir, out_dir)
    assert summary["interactions"].unreadable_times == {"interaction_end": 1}
    assert_same_rows(
        read_csv(spark, final_path(out_dir, INTERACTIONS, "csv")),
        [
            ("1", "2025-02-28 23:30:00-05:00", "07"),
            ("2", None, None),
            ("3", None, None),
        ],
    )


def test_csv_and_parquet_layouts_produce_same_final_tables(
    spark, messy_dir, tmp_path, out_dir
):
    csv_dir = write_csv_layout(tmp_path / "data", **generate_messy_tables())
    build_final_tables(spark, csv_dir, out_dir, "json", quarantine=True)
    star_schema = open_star_schema(spark, messy_dir)
    for table in TABLES:
        assert_same_rows(
            read_final_table(spark, out_dir, table, "json"), star_schema.final(table)
        )


def test_net_change_file_is_equivalent_to_full_change_log(spark, messy_dir, tmp_path):
    csv_dir = write_csv_layout(
        tmp_path, interactions=generate_messy_tables()["interactions"]
    )
    star_schema = open_star_schema(spark, messy_dir)
    write_net_change_file(star_schema, INTERACTIONS, csv_dir)
    assert_same_rows(
        open_star_schema(spark, csv_dir).current(INTERACTIONS),
        star_schema.current(INTERACTIONS),
    )


def test_updated_json_snapshot_is_compressed_and_preserves_values(spark, tmp_path):
    column_exprs = [
        "string(id) AS interaction_id",
        "IF(id = 7, ' Rare é ', NULL) AS notes",
    ]
    snapshot_df = spark.range(5_000).selectExpr(*column_exprs)
    snapshot_path = str(tmp_path / "snapshot.json")
    write_table(snapshot_df, snapshot_path)
    changes_schema = "interaction_id string, action string, file_name string"
    changes_df = make_dataframe(
        spark, [("0", "delete", "interactions_202502.csv")], changes_schema
    )
    output_path = update_snapshot(snapshot_path, changes_df, INTERACTIONS, tmp_path)
    files = Files(spark, snapshot_path)
    assert files.size(output_path) < files.size(snapshot_path) / 2
    published_df = read_table(
        spark, output_path, INTERACTIONS.columns, [INTERACTIONS.key]
    )
    assert_same_rows(
        published_df.select(*snapshot_df.columns),
        snapshot_df.filter("interaction_id != '0'"),
    )
