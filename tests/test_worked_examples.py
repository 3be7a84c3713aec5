"""Analytics and audit query tests on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tallydesk.analytics import queries as analytics
from tallydesk.audits import queries as audits
from tests.brute_force import min_required_agents
from tests.comparison import assert_same_rows
from tests.folders import (
    DIMENSION_ROWS,
    make_change,
    make_interaction,
    write_parquet_layout,
)

START = datetime(2025, 2, 10, 15)
FEBRUARY, MARCH, APRIL = (f"interactions_delta_20250{month}.csv" for month in "234")
SOUTH = {"contact_center_id": "C2"}
NOWHERE = {"contact_center_id": "C9"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables plus the default dimensions."""

    def run_query(query, **tables):
        return query(spark, write_parquet_layout(tmp_path, **DIMENSION_ROWS | tables))

    return run_query


def after_start(**offset):
    return START + timedelta(**offset)


def make_call(resolved, ended, logged="10", **cells):
    """Build a call record, with `resolved` and `ended` given in minutes after its start."""
    timestamps = {
        "agent_resolution_timestamp": (
            None if resolved is None else str(after_start(minutes=resolved))
        ),
        "interaction_end": str(after_start(minutes=ended)),
    }
    return make_interaction("1", **timestamps, call_duration_minutes=logged, **cells)


def make_queue_record(outcome, wait_seconds, center_id="C1", hour=0):
    queued_at = str(after_start(hours=hour))
    left_queue_at = str(after_start(hours=hour, seconds=wait_seconds))
    return dict(
        outcome=outcome,
        contact_center_id=center_id,
        queued_at=queued_at,
        left_queue_at=left_queue_at,
    )


def test_call_exactly_at_upper_quartile_is_not_long(run):
    rows = [make_call(1, 1, minutes) for minutes in ("1", "2", "8", None)]
    rows += [
        make_call(1, 1, "3", **NOWHERE),
        make_call(1, 1, "9", **SOUTH),
        make_call(1, 1, "99", channel="web"),
    ]
    assert_same_rows(
        run(analytics.long_calls, interactions=rows),
        [("North", 4, 0, 8.0), ("South", 1, 1, 8.0), (None, 1, 0, 8.0)],
    )


def test_wrap_up_delay_averages_over_delayed_calls_only(run):
    rows = [
        make_call(5, 7),
        make_call(5, 10),
        make_call(5, 5),
        make_call(5, 4),
        make_call(None, 9),
        make_call(5, 5, **SOUTH),
    ]
    assert_same_rows(
        run(analytics.wrap_up_delay, interactions=rows),
        [("North", 5, 4, 2, 3.5), ("South", 1, 1, 0, None)],
    )


def test_centers_with_equal_work_time_share_a_rank(run):
    rows = [
        make_call(4, 9, "9"),
        make_call(8, 9, None),
        make_call(6, 20, "20", **SOUTH),
    ]
    assert_same_rows(
        run(
            analytics.agent_work_time,
            interactions=[*rows, make_call(None, 1, "1", **NOWHERE)],
        ),
        [
            ("North", 2, 6.0, 9.0, 1, 2),
            ("South", 1, 6.0, 20.0, 1, 1),
            (None, 1, None, 1.0, None, 3),
        ],
    )


def test_quarters_end_at_local_midnight_and_ties_break_by_subject(run):
    rows = [
        make_interaction("1"),
        make_interaction("2", interaction_end="2025-04-01T03:59:59Z", **SOUTH),
        make_interaction("3", interaction_end="2025-04-01T04:00:00Z", **NOWHERE),
        make_interaction("4", interaction_end=None),
    ]
    assert_same_rows(
        run(analytics.answers_by_quarter, interactions=rows),
        [
            ("2025-Q1", "interactions_by_center", "North", 1.0),
            ("2025-Q1", "interactions_by_center", "South", 1.0),
            ("2025-Q1", "busiest_month", "2025-02", 1.0),
            ("2025-Q1", "longest_avg_call", "North", 10.0),
            ("2025-Q2", "busiest_month", "2025-04", 1.0),
        ],
    )


def test_arrival_lag_counts_calendar_months_across_year_boundary(run):
    changes = [make_change("add", "202502", key) for key in "123"]
    changes += [
        make_change("add", "202502", "4", interaction_end="2025-01-01T04:00:00Z")
    ]
    changes += [
        make_change("update", "202501", "5"),
        make_change("delete", "202503", "6"),
    ]
    changes += [
        make_change("add", "resend", "7"),
        make_change("add", "202502", "8", interaction_end=None),
    ]
    assert_same_rows(
        run(audits.change_arrival_lag, interactions_delta=changes),
        [("add", 0, 3, 0.75), ("add", 2, 1, 1.0), ("update", -1, 1, 1.0)],
    )


def test_resent_changes_are_matched_on_normalized_values(run):
    changes = [make_change("add", "202502", "1"), make_change("update", "202503", "1")]
    changes += [make_change(" ADD", "202504", "1", call_duration_minutes="10.0")] * 2
    changes += [make_change("add", "202504", "2")]
    result_df = run(audits.resent_changes, interactions_delta=changes)
    assert_same_rows(result_df, [(APRIL, FEBRUARY, 1, 0.5)])


def test_stale_overwrites_include_reinserted_and_wrongly_deleted_rows(run):
    old_ts = after_start(days=0)
    new_ts = after_start(days=1)
    events_by_key = {
        "revived": [("delete", new_ts), ("add", old_ts)],
        "overwritten": [("update", new_ts), ("update", old_ts)],
        "lost": [("add", new_ts), ("delete", old_ts)],
        "deleted twice": [("delete", new_ts), ("delete", old_ts)],
        "same time": [("add", old_ts), ("update", old_ts)],
        "in order": [("add", old_ts), ("delete", new_ts)],
    }
    changes = [
        make_change(action, month_code, key, timestamp=str(event_ts))
        for key, events in events_by_key.items()
        for month_code, (action, event_ts) in zip(("202502", "202503"), events)
    ]
    assert_same_rows(
        run(audits.stale_overwrites, interactions_delta=changes),
        [
            ("revived", MARCH, "add", old_ts, FEBRUARY, "delete", new_ts),
            ("overwritten", MARCH, "update", old_ts, FEBRUARY, "update", new_ts),
            ("lost", MARCH, "delete", old_ts, FEBRUARY, "add", new_ts),
        ],
    )


def test_reconciliation_accounts_for_every_reported_interaction(run):
    centers = [*DIMENSION_ROWS["contact_centers"], {"contact_center_id": "C1"}]
    rows = [
        make_interaction("1"),
        make_interaction(None),
        make_interaction("2", **NOWHERE),
    ]
    rows += [make_interaction("3", interaction_end=None, **SOUTH)]
    assert_same_rows(
        run(audits.report_reconciliation, interactions=rows, contact_centers=centers),
        [("2025-02", 3, 1, 1, 3, 2), (None, 1, 0, 0, 1, 0)],
    )


def test_orphan_keys_are_classified_as_missing_deleted_or_never_defined(run):
    agent_delete = {
        "agent_id": "A2",
        "action": "delete",
        "file_name": "agents_delta_202502.csv",
    }
    rows = [
        make_interaction("1", agent_id=agent)
        for agent in ("A1", "A2", "A2", "a1", "NA")
    ]
    assert_same_rows(
        run(audits.orphan_keys, interactions=rows, agents_delta=[agent_delete]),
        [
            ("agent_id", "A2", "deleted", 2),
            ("agent_id", "a1", "never_defined", 1),
            ("agent_id", None, "missing", 1),
        ],
    )


def test_only_keys_with_multiple_current_rows_are_duplicates(run):
    rows = [make_interaction(key) for key in (None, "NA", "mended", "mended")]
    changes = [make_change("update", "202502", "mended")]
    changes += [
        make_change("add", "202503", "new", channel=channel)
        for channel in ("web", "web", "email")
    ]
    assert_same_rows(
        run(audits.duplicate_keys, interactions=rows, interactions_delta=changes),
        [("interactions", None, 2, 1, None), ("interactions", "new", 3, 2, MARCH)],
    )


def test_consistency_rules_allow_boundary_values(run):
    rows = [
        make_call(0, 0, "1", satisfaction_rating="5"),
        make_call(-1, -2, None),
        make_call(5, 10, "11.1"),
    ]
    result_df = run(audits.inconsistent_interactions, interactions=rows).select("rule")
    expected_rules = [
        "resolved_before_start",
        "ended_before_resolved",
        "duration_mismatch",
    ]
    assert_same_rows(result_df, zip(expected_rules))


def test_change_effects_reflect_row_state_not_declared_action(run):
    changes = [
        make_change(action, "202502", key)
        for action, key in [("add", "1"), ("update", "2")]
    ]
    changes += [make_change("delete", "202503", key) for key in "23"] + [
        make_change("void", "202504", "1")
    ]
    result_df = run(
        audits.change_effects,
        interactions=[make_interaction("1")] * 2,
        interactions_delta=changes,
    )
    columns = "file_name inserted replaced deleted ignored_deletes rows_before rows_after".split()
    assert_same_rows(
        result_df.select(*columns),
        [
            (FEBRUARY, 1, 1, 0, 0, 2, 2),
            (MARCH, 0, 0, 1, 1, 2, 1),
            (APRIL, 0, 0, 0, 0, 1, 1),
        ],
    )


def test_survival_curve_counts_answered_calls_at_risk_through_answer_time(run):
    contact_log = [
        make_queue_record("abandoned", 0),
        make_queue_record("ANSWERED", 5),
        make_queue_record("answered", 10),
    ]
    contact_log += [
        make_queue_record("abandoned", 10),
        make_queue_record("abandoned", 30),
        make_queue_record("abandoned", 7, None),
    ]
    contact_log += [
        make_queue_record("abandoned", -1),
        make_queue_record(" abandoned", 3),
        make_queue_record("answered", 9, "C2"),
    ]
    assert_same_rows(
        run(analytics.caller_patience, contact_log=contact_log),
        [
            ("C1", 0, 5, 1, 4 / 5),
            ("C1", 10, 3, 1, 8 / 15),
            ("C1", 30, 1, 1, 0.0),
            (None, 7, 1, 1, 0.0),
        ],
    )


def test_service_level_includes_hours_with_only_queue_data_or_staffing_plan(run):
    contact_log = [
        make_queue_record("answered", 20),
        make_queue_record("answered", 21),
        make_queue_record("abandoned", 2),
    ]
    contact_log += [
        make_queue_record("answered", 0),
        make_queue_record("answered", 1, None, hour=1),
    ]
    rows = [make_interaction("1", agent_id=agent) for agent in ("A1", "A1", None)]
    result_df = run(
        analytics.actual_service_level,
        interactions=[*rows, make_interaction("2", **SOUTH)],
        contact_log=contact_log,
    )
    assert_same_rows(
        result_df,
        [
            ("C1", START, 4, 1, 2, 0.5, *min_required_agents(1 / 2, 600), 1),
            ("C2", START, 0, 0, 0, None, *min_required_agents(1 / 6, 600), 1),
            (None, after_start(hours=1), 1, 0, 1, 1.0, None, None, 0),
        ],
    )


def test_repeat_contact_starts_within_one_week_after_interaction_end(run):
    # (interaction ID, customer ID, start hour, end hour), with hours relative to START.
    cases = [
        *[("on the last hour", 1, 0, 1), ("a", 1, 169, 999)],
        *[("too late", 2, 0, 1), ("b", 2, 170, 999)],
        *[("at its end", 3, 0, 1), ("c", 3, 1, 999)],
        *[("only itself", 4, 0, 1), ("only itself", 4, 2, 999)],
        *[("behind itself", 5, 0, 1), ("behind itself", 5, 3, 999), ("d", 5, 2, 999)],
        *[("just judged", 6, 0, 2), ("too recent", 7, 0, 3), ("nobody's", None, 0, 1)],
    ]
    rows = [
        make_interaction(
            key,
            interaction_start=str(after_start(hours=start)),
            interaction_end=str(after_start(hours=end)),
        )
        for key, _, start, end in cases
    ]
    contact_log = [
        {"interaction_id": key, "customer_id": customer} for key, customer, *_ in cases
    ]
    contact_log.append({"interaction_id": "a", "customer_id": 9})
    assert_same_rows(
        run(analytics.repeat_contacts, interactions=rows, contact_log=contact_log),
        [("2025-02", "C1", 8, 6, 2, 4 / 6), ("2025-03", "C1", 6, 0, 0, None)],
    )
