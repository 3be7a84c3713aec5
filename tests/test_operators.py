"""Test quantiles, connected components, intervals and staffing against brute-force results."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from random import Random
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from tallydesk.functions.erlang import erlang_staffing
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.operators.components import connected_components
from tallydesk.operators.differences import diff_rows
from tallydesk.operators.intervals import (
    compute_interval_coverage,
    compute_daily_peak_concurrency,
    with_session_id,
)
from tallydesk.operators.joins import join_key_summary, null_safe_join, join_dimension
from tallydesk.operators.quantiles import exact_quantiles
from tests.brute_force import min_required_agents
from tests.comparison import assert_same_rows
from tests.folders import make_dataframe

INTERVAL_SCHEMA = "key string, start timestamp, end timestamp"
DAY_BEFORE_DST_END = datetime(2024, 11, 2, 12)


def timestamp_at(hours):
    return DAY_BEFORE_DST_END + timedelta(hours=hours)


@pytest.fixture(scope="module")
def hours():
    """Return whole-hour intervals, so that many are duplicated, nested, adjacent or multi-day."""
    rng = Random(5)
    starts = [(rng.choice([None, "a", "b"]), rng.randrange(200)) for _ in range(90)]
    return [(key, start, start + rng.choice([1, 1, 2, 3, 60])) for key, start in starts]


@pytest.fixture(scope="module")
def spans(spark, hours):
    return make_dataframe(
        spark,
        [(key, timestamp_at(start), timestamp_at(end)) for key, start, end in hours],
        INTERVAL_SCHEMA,
    )


def test_null_keys_match_in_null_safe_join_but_not_dimension_join(spark):
    df = make_dataframe(spark, [("a",), ("",), (None,)], "key string")
    labels_df = make_dataframe(
        spark, [("a", 1), ("a", 2), (None, 3)], "key string, label int"
    )
    assert_same_rows(
        null_safe_join(df, labels_df, ["key"]), [("a", 1), ("a", 2), (None, 3)]
    )
    assert_same_rows(
        join_dimension(df, labels_df, ["key"]),
        [("a", 1), ("a", 2), ("", None), (None, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_key_summary_is_correct_when_hot_keys_exceed_salting_limit(
    spark, monkeypatch, how
):
    monkeypatch.setattr("tallydesk.operators.joins.HOT_KEY_ROWS", 2)
    monkeypatch.setattr("tallydesk.operators.joins.MAX_SALTED_KEYS", 2)
    df = make_dataframe(spark, zip([None] * 5 + list("aaabbbcccdde")), "key string")
    summary_df = (
        df.groupBy("key").count().selectExpr("*", "count AS _rows").filter("count > 1")
    )
    expected = null_safe_join(df, summary_df.drop("_rows"), ["key"], how)
    assert_same_rows(join_key_summary(df, summary_df, ["key"], how), expected)


def test_quantiles_are_exact(spark):
    rng = Random(3)
    groups = {
        None: [rng.gauss(0, 1) * 10 ** rng.randrange(-9, 9) for _ in range(301)],
        "crowded": [1 + rng.random() / 5000 for _ in range(200)],
        "repeats": [float(rng.choice([-2, 0, 0, 0, 7])) for _ in range(50)],
        "pair": [-1.0, 1e12],
        "single": [4.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = make_dataframe(
        spark, [*rows, ("no values", None)], "group string, value double"
    )
    probabilities = {
        "least": 0.0,
        "lower": 0.25,
        "median": 0.5,
        "high": 0.999,
        "most": 1.0,
    }
    result = exact_quantiles(
        df.groupBy("group", "value").count(), ["group"], "value", **probabilities
    )
    expected = [
        (group, *np.quantile(groups[group], list(probabilities.values())))
        for group in groups
    ]
    assert_same_rows(result, expected)


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path = Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    result = connected_components(
        make_dataframe(spark, edges * 2, "one int, other int")
    )
    expected = {node: 0 for node in range(1, 60)} | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert_same_rows(result, expected.items())


def test_session_gap_threshold_is_inclusive(spark):
    rows = [
        ("a", timestamp_at(start), timestamp_at(end))
        for start, end in [(0, 9), (1, 2), (10, 10), (12, 13)]
    ]
    sessions_df = with_session_id(
        make_dataframe(spark, rows, INTERVAL_SCHEMA),
        ["key"],
        "start",
        "end",
        gap_seconds=3600,
    )
    assert_same_rows(sessions_df.groupBy("chain").count().select("count"), [(3,), (1,)])


def test_interval_coverage_does_not_double_count_overlaps(spans, hours):
    expected = []
    for key in (None, "a", "b"):
        ranges = [
            range(start, end) for other_key, start, end in hours if other_key == key
        ]
        expected.append(
            (
                key,
                len(ranges),
                3600 * sum(map(len, ranges)),
                3600 * len(set().union(*ranges)),
            )
        )
    assert_same_rows(
        compute_interval_coverage(spans, ["key"], "start", "end"), expected
    )


def test_daily_peak_concurrency_includes_intervals_from_earlier_days(spans, hours):
    points_by_key_day = {}
    for key, start, _ in hours:
        day = (
            timestamp_at(start)
            .replace(tzinfo=timezone.utc)
            .astimezone(ZoneInfo(LOCAL_ZONE))
            .date()
        )
        concurrency = sum(
            other_key == key and begin <= start < end for other_key, begin, end in hours
        )
        points_by_key_day.setdefault((key, day), []).append(
            (-concurrency, timestamp_at(start))
        )
    expected = [
        (*key_day, len(points), -min(points)[0], min(points)[1])
        for key_day, points in points_by_key_day.items()
    ]
    assert_same_rows(
        compute_daily_peak_concurrency(spans, ["key"], "start", "end"), expected
    )


def test_erlang_staffing_matches_brute_force_across_loads(spark):
    loads = [1e-6, 0.2, 1.0, 9.99, 10.0, 100.0, 101.5, 2999.9, 40_000.0]
    cases = [(load, seconds) for load in loads for seconds in (0.5, 180.0, 1e6)]
    staffing_df = make_dataframe(
        spark, cases, "load double, seconds double"
    ).withColumn(
        "staffing", erlang_staffing("load", "seconds", target=0.8, answer_seconds=20.0)
    )
    for load, seconds, (agents, service_level) in staffing_df.collect():
        expected_agents, expected_level = min_required_agents(load, seconds)
        assert agents == expected_agents and math.isclose(
            service_level, expected_level, rel_tol=1e-9
        )


def test_erlang_staffing_converges_to_square_root_rule_for_large_loads(spark):
    # Halfin-Whitt: staffing load + beta * sqrt(load) agents gives a 20% wait probability here.
    beta, load = 1.0615162, 4e12
    staffing_df = make_dataframe(
        spark, [(load, 1e30), (1e300, 60.0)], "load double, seconds double"
    ).select(erlang_staffing("load", "seconds", target=0.8, answer_seconds=20.0))
    ((agents, service_level),), ((overflow_agents, _),) = staffing_df.collect()
    assert (agents - load) / math.sqrt(load) == pytest.approx(beta, abs=1e-5)
    assert 0.8 <= service_level < 0.80001 and overflow_agents is None


def test_diff_rows_returns_multiset_difference_in_both_directions(spark):
    unchanged = [(None, None), ("kept", math.nan), ("kept", 1.0)]
    before = [*unchanged, (None, None), ("changed", 1.0), *[("copied", None)] * 2]
    after = [*unchanged, ("changed", None), *[("copied", None)] * 2_003]
    result = diff_rows(
        *(make_dataframe(spark, rows, "k string, x double") for rows in (before, after))
    )
    changed = [
        (None, None, "removed"),
        ("changed", 1.0, "removed"),
        ("changed", None, "added"),
    ]
    assert_same_rows(result, [*changed, *[("copied", None, "added")] * 2_001])
