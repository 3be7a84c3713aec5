"""Test change log replay against a sequential reference implementation."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tallydesk.functions.changes import month_code_of
from tallydesk.operators.replay import (
    compact_history,
    merge_histories,
    replay_changes,
    compute_row_deltas,
    drop_deletes,
)
from tallydesk.operators.versions import (
    explode_intervals,
    lifetimes_by_file,
    lifetimes_by_month,
    build_row_versions,
)
from tallydesk.plans.net_changes import compute_net_changes
from tests.comparison import assert_same_rows, to_tuples
from tests.folders import make_dataframe

HISTORY_SCHEMA = "key string, value int, action string, file_name string"

# Sorted by file name, which differs from month code order. One name is a prefix of another.
FILES = (
    "B_202504.csv",
    "a_202502.csv",
    "a_202502.csv.csv",
    "a_202503.csv",
    "é_202502.csv",
)


def random_rows(seed, count, *extra_choices):
    """Generate random rows over 400 keys, each key acting as an independent test case."""
    rng = Random(seed)
    choices = (
        [None, "", "a", "A", *map(str, range(396))],
        [None, 1, 2],
        *extra_choices,
    )
    return [tuple(map(rng.choice, choices)) for _ in range(count)]


SNAPSHOT = random_rows(1, 400)
EARLY, LATE = (
    random_rows(seed, 700, ["add", "update", "delete"], FILES) for seed in (2, 3)
)
CHANGE_LOG = EARLY + LATE


@pytest.fixture(params=["no hot keys", "hot keys"])
def skew(request, monkeypatch):
    if request.param == "hot keys":
        monkeypatch.setattr("tallydesk.operators.joins.HOT_KEY_ROWS", 5)


def run_replay(spark, snapshot, change_log):
    snapshot_df = make_dataframe(spark, snapshot, "key string, value int")
    return replay_changes(
        snapshot_df, make_dataframe(spark, change_log, HISTORY_SCHEMA), "key"
    )


def replay_sequentially(snapshot, change_log):
    """Return the rows after applying each file in name order: deletes, then updates, then adds."""
    rows = list(snapshot)
    for file_name in sorted({change[3] for change in change_log}):
        for action in ("delete", "update", "add"):
            batch = [
                change[:2] for change in change_log if change[2:] == (action, file_name)
            ]
            affected_keys = {key for key, _ in batch}
            rows = [row for row in rows if row[0] not in affected_keys]
            if action != "delete":
                rows += batch
    return rows


def make_history_df(spark, snapshot, change_log):
    return make_dataframe(spark, [*snapshot, *change_log], HISTORY_SCHEMA)


def test_replay_resolves_conflicts_by_last_file_then_action(spark, skew):
    first_file, second_file = FILES[:2]
    snapshot = [
        ("kept", 0),
        ("kept", 0),
        ("blanked", 0),
        ("gone", 0),
        (None, 0),
        ("back", 0),
    ]
    change_log = [
        ("add wins", 1, "add", first_file),
        ("add wins", 2, "update", first_file),
        ("add wins", 3, "delete", first_file),
        ("twice", 1, "update", first_file),
        ("twice", 1, "update", first_file),
        ("blanked", None, "update", first_file),
        ("gone", 1, "add", first_file),
        ("gone", None, "delete", second_file),
        ("back", 1, "delete", first_file),
        ("back", 2, "update", second_file),
        ("never there", 1, "delete", first_file),
        (None, 5, "update", second_file),
    ]
    assert_same_rows(
        run_replay(spark, snapshot, change_log),
        [
            ("kept", 0, None, None),
            ("kept", 0, None, None),
            ("add wins", 1, "add", first_file),
            ("twice", 1, "update", first_file),
            ("twice", 1, "update", first_file),
            ("blanked", None, "update", first_file),
            ("back", 2, "update", second_file),
            (None, 5, "update", second_file),
        ],
    )


def test_replay_aligns_columns_by_name_and_evolves_schema(spark):
    snapshot_df = make_dataframe(spark, [("a", 1), ("b", 2)], "key string, old int")
    schema = "new int, key string, action string, file_name string"
    changes_df = make_dataframe(spark, [(3, "b", "update", FILES[0])], schema)
    result = replay_changes(snapshot_df, changes_df, "key").select("key", "old", "new")
    assert_same_rows(result, [("a", 1, None), ("b", None, 3)])


def test_replay_matches_sequential_reference(spark, skew):
    result = run_replay(spark, SNAPSHOT, CHANGE_LOG)
    assert_same_rows(
        result.select("key", "value"), replay_sequentially(SNAPSHOT, CHANGE_LOG)
    )


def test_compacted_history_merges_out_of_order_changes(spark, skew):
    compacted_df = compact_history(make_history_df(spark, SNAPSHOT, EARLY), "key")
    result = drop_deletes(
        merge_histories(compacted_df, make_history_df(spark, [], LATE), "key")
    )
    assert_same_rows(
        result.select("key", "value"), replay_sequentially(SNAPSHOT, CHANGE_LOG)
    )


def test_row_deltas_transform_old_state_into_new_state(spark, skew):
    stored_df = make_history_df(spark, SNAPSHOT, EARLY)
    incoming_df = make_history_df(spark, [], LATE)
    row_counts = Counter(replay_sequentially(SNAPSHOT, EARLY))
    for row in compute_row_deltas(stored_df, incoming_df, "key").collect():
        row_counts[row.key, row.value] += row.weight
    assert row_counts == Counter(replay_sequentially(SNAPSHOT, CHANGE_LOG))


def test_net_changes_match_full_replay_and_omit_unchanged_keys(spark, skew):
    net_changes = to_tuples(
        compute_net_changes(make_history_df(spark, SNAPSHOT, CHANGE_LOG), "key")
    )
    before = Counter(SNAPSHOT)
    after = Counter(replay_sequentially(SNAPSHOT, CHANGE_LOG))
    assert (
        Counter(
            replay_sequentially(
                SNAPSHOT, [(*change, "net.csv") for change in net_changes]
            )
        )
        == after
    )
    assert {key for key, *_ in net_changes} == {
        key for key, _ in (before - after) + (after - before)
    }


def test_row_versions_reconstruct_table_after_each_file(spark):
    versions_df = build_row_versions(
        make_history_df(spark, SNAPSHOT, CHANGE_LOG), "key", lifetimes_by_file
    )
    states_df = explode_intervals(
        versions_df, "valid_from_file", "valid_to_file", FILES, "after"
    )
    expected = [
        (file_name, *row)
        for file_name in FILES
        for row in replay_sequentially(
            SNAPSHOT, [change for change in CHANGE_LOG if change[3] <= file_name]
        )
    ]
    assert_same_rows(states_df.select("after", "key", "value"), expected)


def test_row_versions_reconstruct_table_as_of_each_month(spark):
    month_codes = ("202501", "202502", "202503", "202504")
    versions_df = build_row_versions(
        make_history_df(spark, SNAPSHOT, CHANGE_LOG), "key", lifetimes_by_month
    )
    states_df = explode_intervals(
        versions_df, "valid_from_month", "valid_to_month", month_codes, "as_of"
    )
    dated_changes = [
        (code, change) for change in CHANGE_LOG if (code := month_code_of(change[3]))
    ]
    expected = [
        (as_of, *row)
        for as_of in month_codes
        for row in replay_sequentially(
            SNAPSHOT, [change for code, change in dated_changes if code <= as_of]
        )
    ]
    assert_same_rows(states_df.select("as_of", "key", "value"), expected)
