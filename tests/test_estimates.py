"""Tests that validate sketches, sampling and staffing estimates against exact results."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tallydesk.analytics import agents, calls, queries
from tallydesk.audits.deliveries import heavy_keys
from tests.brute_force import current_interactions, min_required_agents, group_rows
from tests.comparison import assert_same_rows, to_tuples
from tests.folders import make_interaction, make_analysis_input

STRATUM_COLUMNS = ("month", "contact_center_id")


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_duration_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    calls_pdf = current_interactions(
        data_dir, "is_call AND call_duration_minutes IS NOT NULL"
    )
    groups = group_rows(calls_pdf, *STRATUM_COLUMNS)
    actual = to_tuples(queries.approx_duration_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(groups[key])) for key in groups]
    )
    for month, center, size, *estimates in actual:
        sorted_durations = sorted(groups[month, center].call_duration_minutes)
        for quantile, estimate in zip((0.5, 0.75, 0.95), estimates):
            min_rank = math.floor((quantile - 0.01) * size)
            max_rank = math.ceil((quantile + 0.01) * size)
            assert (
                sorted_durations[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_durations[min(max_rank, size) - 1]
            )


def test_active_agent_estimates_are_within_five_percent_at_every_grouping_level(
    spark, data_dir
):
    interactions_pdf = current_interactions(data_dir, "agent_id IS NOT NULL")
    rolled_up = {
        "center_month": (),
        "center": STRATUM_COLUMNS[:1],
        "month": STRATUM_COLUMNS[1:],
        "total": STRATUM_COLUMNS,
    }
    expected_groups = {
        (level, *key): group
        for level, null_columns in rolled_up.items()
        for key, group in group_rows(
            interactions_pdf.assign(**dict.fromkeys(null_columns)), *STRATUM_COLUMNS
        ).items()
    }
    actual = to_tuples(queries.approx_active_agents(spark, data_dir))
    assert len(actual) == len(expected_groups)
    for level, center, month, interaction_count, estimate in actual:
        group = expected_groups[level, month, center]
        assert interaction_count == len(group)
        assert estimate == pytest.approx(group.agent_id.nunique(), rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_deduplicate_agents_across_centers(spark):
    activity_df = spark.range(600_000).selectExpr(
        "'A' || (id % 200000) AS agent_id",
        "'C' || (id % 3) AS contact_center_id",
        "'m' AS month",
    )
    sketches_df = agents.build_activity_sketches(activity_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    total = agents.active_agents(sketches_df).where("level = 'total'").first()
    assert total.active_agents == pytest.approx(200_000, rel=0.03)


def test_detects_hot_key_in_high_cardinality_column(spark):
    agent_id_expr = "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 101 = 1 THEN 'light' ELSE 'A' || id END"
    changes_df = spark.range(100_000).selectExpr(
        f"{agent_id_expr} AS agent_id",
        "'NA' AS contact_center_id",
        "string(NULL) AS category_id",
    )
    assert_same_rows(heavy_keys(changes_df), [("agent_id", "heavy", 2000, 100_000)])


def test_review_sample_has_up_to_five_distinct_calls_per_stratum(spark, data_dir):
    eligible_pdf = current_interactions(
        data_dir, "is_call AND interaction_id IS NOT NULL"
    )
    strata = {
        key: set(group.interaction_id)
        for key, group in group_rows(eligible_pdf, *STRATUM_COLUMNS).items()
    }
    samples = group_rows(
        queries.call_review_sample(spark, data_dir).toArrow().to_pandas(),
        *STRATUM_COLUMNS,
    )
    assert samples.keys() == strata.keys()
    for key, sample in samples.items():
        sample_size = min(5, len(strata[key]))
        assert sorted(sample.sample_no) == list(range(1, sample_size + 1))
        assert len(strata[key].intersection(sample.interaction_id)) == sample_size
        assert set(sample.stratum_size) == {len(strata[key])}


def test_review_sample_is_deterministic_and_unbiased(spark):
    rows = [
        make_interaction(f"{center:03d}-{suffix}", contact_center_id=f"C{center}")
        for center in range(400)
        for suffix in (*range(10), *[0] * 10)
    ]
    sample = to_tuples(calls.sample_calls_for_review(make_analysis_input(spark, rows)))
    assert_same_rows(
        calls.sample_calls_for_review(
            make_analysis_input(spark, rows[::-1]).repartition(3)
        ),
        sample,
    )
    assert set(
        to_tuples(
            calls.sample_calls_for_review(make_analysis_input(spark, rows), seed=43)
        )
    ) != set(sample)
    suffix_counts = Counter(row[3][-1] for row in sample)
    assert all(160 <= suffix_counts[suffix] <= 240 for suffix in "0123456789")


def test_staffing_need_matches_brute_force_search(spark, data_dir):
    valid_call_filter = (
        "is_call AND interaction_start IS NOT NULL AND call_duration_minutes > 0"
    )
    calls_pdf = current_interactions(data_dir, valid_call_filter)
    calls_pdf["hour"] = calls_pdf.interaction_start.dt.floor("h")
    expected = []
    for (center, hour), group in group_rows(
        calls_pdf, "contact_center_id", "hour"
    ).items():
        minutes = group.call_duration_minutes
        staffing = min_required_agents(minutes.sum() / 60, minutes.mean() * 60)
        expected.append(
            (center, hour.to_pydatetime(), len(group), minutes.sum() / 60, *staffing)
        )
    assert_same_rows(queries.staffing_need(spark, data_dir), expected)
