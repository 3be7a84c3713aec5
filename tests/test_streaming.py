"""Streaming job tests covering late data, restarts and replayed micro-batches."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallydesk.functions.cells import parse_columns
from tallydesk.schema import CATEGORIES, CENTERS, INTERACTIONS
from tallydesk.sources.store import MAX_LAYERS, TableStore
from tallydesk.streaming.activity import AgentSessions, HourlyVolume
from tallydesk.streaming.logs import (
    ChangeIngest,
    DistinctChanges,
    LabeledChanges,
    read_quarantine,
)
from tallydesk.streaming.open_calls import CallCompletion, OverdueCallAlerts
from tallydesk.streaming.sources import CsvChangeLoader, read_change_stream
from tallydesk.streaming.tables import CurrentReport, CurrentTable
from tests.comparison import assert_same_rows
from tests.folders import (
    DIMENSION_ROWS,
    make_change,
    make_interaction,
    make_text_table,
    write_csv,
)


def drop(job, *changes):
    """Write any changes to a new file in the job's inbox and return the inbox stream."""
    inbox = Path(job.folder, "inbox")
    inbox.mkdir(parents=True, exist_ok=True)
    if changes:
        staging_path = Path(job.folder, "draft")
        pq.write_table(make_text_table(changes, INTERACTIONS.log_columns), staging_path)
        staging_path.rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")
    return read_change_stream(job.spark, str(inbox), INTERACTIONS)


def run_batch(job, *changes):
    """Run the job on a new batch of changes and return its output."""
    job.catch_up(drop(job, *changes))
    return job.read()


def run_batch_with_retry(job, *changes):
    """Like `run_batch`, but retry as if the job crashed between the write and the checkpoint commit."""
    run_batch(job, *changes)
    delete_last_commit(job)
    return run_batch(job)


def delete_last_commit(job):
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()


def make_typed_df(spark, table, records):
    return parse_columns(
        spark.createDataFrame(make_text_table(records, table.columns)), table.columns
    )


def on_day(day, hour=0, minute=0):
    return datetime(2025, 2, day, hour, minute)


def make_open_event(key, day):
    return make_change(
        "add", "202502", key, timestamp=str(on_day(day)), interaction_end=None
    )


def make_close_event(key, day):
    return make_change(
        "update", "202502", key, timestamp=str(on_day(day)), channel="web"
    )


@pytest.fixture
def lookups(spark):
    return [
        make_typed_df(spark, table, DIMENSION_ROWS[table.name])
        for table in (CENTERS, CATEGORIES)
    ]


def test_late_changes_do_not_override_newer_updates_or_deletes(spark, tmp_path):
    job = CurrentTable(spark, str(tmp_path))
    for _ in range(2):
        job.load_snapshot(
            make_typed_df(
                spark,
                INTERACTIONS,
                [make_interaction("kept"), make_interaction("gone")],
            )
        )
    first_batch = [
        make_change("update", "202504", "newer"),
        make_change("delete", "202504", "gone"),
    ]
    assert_same_rows(
        run_batch(job, *first_batch).select("interaction_id"), [("kept",), ("newer",)]
    )

    late_changes = [make_change("add", "202503", key) for key in ("newer", "gone")]
    result_df = run_batch_with_retry(
        job, *late_changes, first_batch[0], make_change("void", "202505", "kept")
    )
    assert_same_rows(
        result_df.select("interaction_id", "source_file"),
        [("kept", None), *[("newer", "interactions_delta_202504.csv")] * 2],
    )
    assert_same_rows(read_quarantine(job, INTERACTIONS).select("action"), [("void",)])


def test_report_retracts_updated_and_deleted_rows(spark, tmp_path, lookups):
    job = CurrentReport(spark, str(tmp_path), *lookups)
    job.load_snapshot(
        make_typed_df(
            spark, INTERACTIONS, [make_interaction("1", call_duration_minutes="0.1")]
        )
    )
    report_df = run_batch(
        job, make_change("add", "202502", "2", call_duration_minutes="0.2")
    )
    assert_same_rows(report_df, [("2025-02", "North", "Billing", 2, 2, 0.3)])
    center_update = make_change(
        "update", "202503", "2", contact_center_id="C2", interaction_end=None
    )
    report_df = run_batch_with_retry(
        job, make_change("delete", "202503", "1"), center_update
    )
    assert_same_rows(report_df, [(None, "South", "Billing", 1, 1, 10.0)])


def test_each_change_is_accepted_or_quarantined_exactly_once(spark, tmp_path):
    job = ChangeIngest(spark, str(tmp_path), INTERACTIONS)
    valid = make_change("\tADD", "202502", "1")
    invalid = make_change(" Void", "202502", "2", channel="NA")
    accepted_df = run_batch_with_retry(job, valid, valid, invalid)
    result_df = accepted_df.select("action", "month_code", "call_duration_minutes")
    assert_same_rows(result_df, [("add", "202502", 10.0)] * 2)
    assert [row.asDict() for row in read_quarantine(job, INTERACTIONS).collect()] == [
        invalid
    ]


def test_changes_are_deduplicated_on_normalized_values(spark, tmp_path):
    job = DistinctChanges(spark, str(tmp_path))
    original = make_change("add", "202502", None)
    assert run_batch_with_retry(job, original, original).count() == 1
    reformatted = make_change(" Add", "202509", "NA", call_duration_minutes="10.0")
    result_df = run_batch_with_retry(
        job, reformatted, make_change("update", "202509", None)
    )
    assert_same_rows(result_df.select("action"), [("add",), ("update",)])


def test_labeled_changes_are_appended_once(spark, tmp_path, lookups):
    job = LabeledChanges(spark, str(tmp_path), *lookups)
    run_batch(
        job, make_change("add", "202502", "1"), make_change("delete", "202502", "2")
    )
    result_df = run_batch_with_retry(
        job, make_change("update", "202503", "1", category_id=None)
    )
    assert_same_rows(
        result_df.select("action", "contact_center_name", "department"),
        [("add", "North", "Billing"), ("update", "North", None)],
    )


def test_batch_that_fails_before_commit_is_counted_once(spark, tmp_path, monkeypatch):
    def fail_commit(store):
        raise OSError("made-up outage")

    job = HourlyVolume(spark, str(tmp_path))
    run_batch(job, make_change("add", "202509", "1"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", fail_commit)
        run_batch(job, make_open_event("2", 10))
    assert_same_rows(job.read(), [("C1", on_day(10, 15), 1, 1, 0)])
    assert_same_rows(run_batch_with_retry(job), [("C1", on_day(10, 15), 2, 2, 1)])
    assert_same_rows(
        run_batch(job, make_change("add", "202502", "3")),
        [("C1", on_day(10, 15), 3, 3, 1)],
    )


def test_long_running_query_processes_multiple_batches(spark, tmp_path):
    job = DistinctChanges(spark, str(tmp_path))
    (query,) = job.start(drop(job), every="50 milliseconds")
    try:
        for keys, expected_count in (("12", 2), ("23", 3)):
            drop(job, *(make_change("add", "202502", key) for key in keys))
            query.processAllAvailable()
            assert job.read().count() == expected_count
    finally:
        query.stop()


def test_stream_maps_csv_columns_by_per_file_header(spark, tmp_path):
    headers = {
        "202502": ["action", "x", *INTERACTIONS.columns],
        "202503": ["action", "channel"],
    }
    loader = CsvChangeLoader(spark, str(tmp_path / "intake"), INTERACTIONS)
    for month_code, columns in headers.items():
        row = make_change("add", month_code, month_code, channel="two\nlines")
        header = [*columns, "interaction_id"]
        write_csv(tmp_path / "delta" / row["file_name"], [row], dict.fromkeys(header))
        loader.catch_up(loader.arriving_files(str(tmp_path)))
    delete_last_commit(loader)
    loader.catch_up(loader.arriving_files(str(tmp_path)))
    job = CurrentTable(spark, str(tmp_path / "job"))
    job.catch_up(loader.changes())
    assert_same_rows(
        job.read().select("interaction_id", "channel", "agent_id", "source_file"),
        [
            ("202502", "two\nlines", "A1", "interactions_delta_202502.csv"),
            ("202503", "two\nlines", None, "interactions_delta_202503.csv"),
        ],
    )


def test_compaction_preserves_table_state(spark, tmp_path):
    job = CurrentTable(spark, str(tmp_path))
    job.load_snapshot(
        make_typed_df(
            spark, INTERACTIONS, [make_interaction("kept"), make_interaction("gone")]
        )
    )
    job.catch_up(drop(job, make_change("delete", "202599", "gone")))
    month_codes = [f"20250{month}" for month in reversed(range(MAX_LAYERS))]
    for month_code in month_codes:
        job.catch_up(
            drop(
                job,
                *(
                    make_change("add", month_code, key)
                    for key in ("gone", "shared", month_code)
                ),
            )
        )
    assert job._open().store.unused_layers()
    assert_same_rows(
        job.read().selectExpr("interaction_id", "substr(source_file, -10, 6)"),
        [("kept", None), ("shared", month_codes[0]), *zip(month_codes, month_codes)],
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    def make_change_starting_at(hour, minute):
        return make_change(
            "add", "202502", "1", interaction_start=str(on_day(10, hour, minute))
        )

    job = AgentSessions(spark, str(tmp_path))
    assert (
        run_batch(
            job,
            make_change_starting_at(9, 0),
            make_change_starting_at(10, 0),
            make_change_starting_at(10, 31),
        ).count()
        == 3
    )
    assert_same_rows(
        run_batch_with_retry(
            job, make_change_starting_at(9, 30), make_change_starting_at(10, 31)
        ),
        [
            ("A1", on_day(10, 9), on_day(10, 10), 3, 3),
            ("A1", on_day(10, 10, 31), on_day(10, 10, 31), 2, 2),
        ],
    )


def test_late_open_event_matches_previously_received_close_event(spark, tmp_path):
    job = CallCompletion(spark, str(tmp_path))
    matches_df = run_batch(
        job,
        make_close_event("1", 3),
        make_close_event("1", 9),
        make_open_event("1", 5),
        make_open_event("2", 5),
    )
    assert_same_rows(matches_df.select("closed_at"), [(on_day(9),), (None,)])
    assert_same_rows(
        run_batch_with_retry(job, make_open_event("1", 2), make_close_event("2", 5)),
        [("1", on_day(2), on_day(3), 86400), ("2", on_day(5), on_day(5), 0)],
    )


OPEN_EVENTS = [
    make_open_event(key, 1)
    for key in ("just in time", "late", "never", "deleted", "soon over")
]
CLOSE_EVENTS = [
    make_close_event("just in time", 2),
    {**make_open_event("deleted", 2), "action": "delete"},
    make_close_event("soon over", 3),
]
EXPECTED_ALERTS = [
    ("soon over", "withdrawn", on_day(1), on_day(2), on_day(3), 2 * 86400),
    ("late", "withdrawn", on_day(1), on_day(2), on_day(6), 5 * 86400),
    ("never", "active", on_day(1), on_day(2), None, 5 * 86400),
]


def test_alert_is_raised_when_overdue_and_withdrawn_when_closed(spark, tmp_path):
    job = OverdueCallAlerts(spark, str(tmp_path))
    assert_same_rows(run_batch(job, *OPEN_EVENTS), [])
    assert_same_rows(
        run_batch(job, *CLOSE_EVENTS).select("interaction_id", "status"),
        [("soon over", "withdrawn"), ("late", "active"), ("never", "active")],
    )
    assert_same_rows(
        run_batch_with_retry(job, make_close_event("late", 6)), EXPECTED_ALERTS
    )


@pytest.mark.parametrize(
    "batches",
    [
        [[*OPEN_EVENTS, *CLOSE_EVENTS, make_close_event("late", 6)]],
        [[make_close_event("late", 6)], OPEN_EVENTS, CLOSE_EVENTS],
    ],
    ids=["at once", "out of order"],
)
def test_alerts_do_not_depend_on_batching(spark, tmp_path, batches):
    job = OverdueCallAlerts(spark, str(tmp_path))
    for batch in batches:
        run_batch(job, *batch)
    assert_same_rows(job.read(), EXPECTED_ALERTS)
