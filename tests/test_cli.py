"""End-to-end CLI tests, from input files to query results."""

from __future__ import annotations

import pytest

from tallydesk.cli import get_all_queries, main
from tallydesk.schema import CONTACT_LOG, INTERACTIONS
from tests.comparison import assert_same_rows
from tests.folders import (
    DIMENSION_ROWS,
    make_change,
    make_interaction,
    write_csv,
    write_csv_layout,
)
from tests.stated_queries import QUERY_SPECS

EXPECTED_MERGE_MESSAGES = [
    "merged interactions_delta_202502.csv: 0 invalid changes quarantined",
    "merged interactions_delta_202503.csv: 1 invalid changes quarantined",
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the exit code and output lines."""
    write_csv_layout(
        tmp_path / "data",
        **DIMENSION_ROWS,
        interactions=[
            make_interaction("1"),
            make_interaction("2", contact_center_id="C2"),
        ],
        interactions_delta=[
            make_change(
                "update",
                "202502",
                "2",
                contact_center_id="C2",
                call_duration_minutes="12.5",
            ),
            make_change("void", "202503", "1"),
        ],
    )

    def run_command(command):
        exit_code = main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        captured = capsys.readouterr()
        return exit_code, (captured.err if exit_code else captured.out).splitlines()

    return run_command


def test_pipeline_stages_read_previous_stage_output(run):
    exit_code, lines = run(
        "final-tables --data-dir @/data --final-dir @/final --months 202502"
    )
    assert exit_code == 0 and "interactions: 2 rows" in lines
    assert run("report --final-dir @/final --report-dir @/report")[0] == 0
    assert run("answers --report-dir @/report")[1] == [
        "busiest_month\t2025-02\t2.0",
        "interactions_by_center\tNorth\t1.0",
        "interactions_by_center\tSouth\t1.0",
        "longest_avg_call\tSouth\t12.5",
    ]


def test_failed_run_exits_with_error_message(run):
    exit_code, lines = run("final-tables --data-dir @/data --final-dir @/final")
    assert exit_code == 1 and "interactions_delta_202503.csv: 'void'" in lines[-1]
    exit_code, lines = run("final-tables --data-dir @/nowhere --final-dir @/final")
    assert exit_code == 1 and "nowhere" in lines[-1]
    exit_code, lines = run("answers --report-dir @/report --format parquet")
    assert exit_code == 1 and "support_report.parquet" in lines[-1]


def test_merge_processes_each_file_once_and_reports_invalid_changes(
    spark, run, tmp_path
):
    command = "merge --data-dir @/data --state-dir @/state --final-dir @/final --format parquet"
    assert run(f"{command} --months 202502") == (0, EXPECTED_MERGE_MESSAGES[:1])
    assert run(command) == (0, EXPECTED_MERGE_MESSAGES[1:])
    quarantine_df = spark.read.parquet(
        str(tmp_path / "final/quarantine/interactions.parquet")
    )
    assert_same_rows(quarantine_df.select("action"), [("void",)])


def test_refresh_reports_merged_files_and_rewritten_months(run):
    command = "refresh-report --data-dir @/data --report-dir @/report"
    assert run(command) == (0, [*EXPECTED_MERGE_MESSAGES, "rewrote 2025-02"])
    assert run(command) == (0, [])


def test_purge_interprets_cutoff_as_local_time(spark, run, tmp_path):
    write_csv(
        tmp_path / "data/contact_log.csv",
        [{"interaction_id": "1"}],
        CONTACT_LOG.columns,
    )
    command = "purge --data-dir @/data --purged-dir @/purged --cutoff 2025-02-10T10:11"
    assert run(f"{command} --output @/counts.parquet") == (0, [])
    counts_df = spark.read.parquet(str(tmp_path / "counts.parquet"))
    assert_same_rows(
        counts_df.selectExpr("sum(rows_before)", "sum(rows_after)"), [(5, 0)]
    )


def test_streaming_job_ingests_new_csv_files(spark, run, tmp_path):
    command = "stream current-interactions --data-dir @/data --state-dir @/live"
    assert run(command)[0] == 0
    part_file = tmp_path / "data/delta/interactions_a b.csv/part-1.csv"
    write_csv(
        part_file,
        [make_change("add", "", key) for key in "23"],
        [*INTERACTIONS.columns, "action"],
    )
    assert run(f"{command} --output @/rows.parquet") == (0, [])
    result_df = spark.read.parquet(str(tmp_path / "rows.parquet"))
    assert_same_rows(
        result_df.select("interaction_id", "source_file"),
        [
            ("1", None),
            ("2", "interactions_delta_202502.csv"),
            ("3", "interactions_a b.csv"),
        ],
    )


def test_any_query_can_be_run_by_name(spark, run, tmp_path):
    assert set(QUERY_SPECS) < set(get_all_queries().values())
    assert run("query invalid_actions --data-dir @/data --output @/found.json") == (
        0,
        [],
    )
    result_df = spark.read.json(str(tmp_path / "found.json"))
    assert_same_rows(result_df.select("action", "row_count"), [("void", 1)])
