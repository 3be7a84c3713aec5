"""Fitted models against brute force, and predictions against rows that were held out."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallydesk.models import duration, queries
from tallydesk.models.additive import AdditiveModel, backfit
from tallydesk.models.forecast import forecast_daily_volume
from tallydesk.models.segments import AGENT_FEATURES, cluster_agents
from tests.brute_force import current_interactions, group_rows
from tests.comparison import assert_same_rows
from tests.folders import (
    DIMENSION_ROWS,
    make_dataframe,
    make_interaction,
    make_analysis_input,
    write_parquet_layout,
)

BEFORE_CUTOFF = f"local_start < DATE '{queries.PREDICT_FROM}'"
PREDICTION_QUERIES = (
    queries.predict_call_duration,
    queries.predict_satisfaction,
    queries.infer_missing_category,
)


def run_query(query, spark, data_dir) -> pd.DataFrame:
    return query(spark, str(data_dir)).toArrow().to_pandas()


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def training_dir(samples):
    return str(samples / "sf0.01")


def test_agent_and_category_effects_equal_ten_passes_over_the_calls(spark, data_dir):
    usable = "is_call AND agent_id IS NOT NULL AND category_id IS NOT NULL AND work_seconds > 0"
    calls = current_interactions(data_dir, usable).assign(agent=0.0)
    calls["work"] = calls.work_seconds / 60
    mean = calls.work.mean()
    for kind, other in [("category", "agent"), ("agent", "category")] * 10:
        residuals = calls.work - mean - calls[other]
        calls[kind] = residuals.groupby(calls[f"{kind}_id"]).transform("mean")
    expected = [
        (kind, key, len(group), group.work.mean(), mean + group[kind].iloc[0])
        for kind in ("agent", "category")
        for (key,), group in group_rows(calls, f"{kind}_id").items()
    ]
    assert_same_rows(queries.agent_category_effects(spark, data_dir), expected)


def test_raked_weights_equal_ten_passes_over_the_respondents(spark, data_dir):
    rows = current_interactions(data_dir)
    rows["weight"] = rows.rating.notna().astype(float)
    for margin in [
        rows.channel.str.lower(),
        rows.contact_center_id,
        rows.category_id,
    ] * 10:
        weights = rows.weight.groupby(margin.fillna(""))
        factors = weights.transform("size") / weights.transform("sum")
        rows["weight"] = (rows.weight * factors).fillna(0)
    expected = []
    for (month,), its in group_rows(rows.dropna(subset="rating"), "month").items():
        weighted = np.average(its.rating, weights=its.weight)
        expected.append(
            (month, len(its), its.weight.sum(), its.rating.mean(), weighted)
        )
    assert_same_rows(queries.raked_satisfaction(spark, data_dir), expected)


def test_a_shrunken_fit_of_three_factors_equals_passes_over_the_rows(spark):
    rows = spark.range(500).selectExpr(
        "string(nullif(id % 7, 0)) AS a",
        "string(id * id % 11) AS b",
        "string(id < 90) AS c",
        "sqrt(id) AS target",
    )
    plain = rows.toArrow().to_pandas().fillna("")
    effects = pd.DataFrame(0.0, plain.index, list("abc"))
    for factor in "abc" * 2:
        residuals = (
            plain.target
            - plain.target.mean()
            - effects.drop(columns=factor).sum(axis=1)
        )
        levels = residuals.groupby(plain[factor])
        effects[factor] = levels.transform("sum") / (levels.transform("size") + 3)
    expected = {
        (factor, level or None, effect)
        for factor in "abc"
        for level, effect in zip(plain[factor], effects[factor])
    }
    fit = backfit(rows, "target", ["a", "b", "c"], passes=2, shrinkage=3)
    assert_same_rows(fit.effects().select("factor", "level", "effect"), expected)


def test_call_duration_is_predicted_better_than_by_the_median(spark, training_dir):
    training = f"is_call AND call_duration_minutes > 0 AND {BEFORE_CUTOFF}"
    median = current_interactions(training_dir, training).call_duration_minutes.median()
    found = run_query(queries.predict_call_duration, spark, training_dir)
    assert len(found) == len(
        current_interactions(training_dir, f"is_call AND NOT {BEFORE_CUTOFF}")
    )
    assert (found.predicted_minutes > 0).all()
    error = (found.actual_minutes - found.predicted_minutes).abs().mean()
    assert error <= 0.92 * (found.actual_minutes - median).abs().mean()


def test_satisfaction_is_predicted_better_than_by_the_mean(spark, training_dir):
    mean = current_interactions(training_dir, BEFORE_CUTOFF).rating.mean()
    found = run_query(queries.predict_satisfaction, spark, training_dir)
    assert len(found) == len(current_interactions(training_dir, f"NOT {BEFORE_CUTOFF}"))
    assert found.predicted_rating.between(1, 5).all()
    error = ((found.actual_rating - found.predicted_rating) ** 2).mean() ** 0.5
    assert error <= 0.95 * ((found.actual_rating - mean) ** 2).mean() ** 0.5


def test_categories_are_suggested_twice_as_well_as_by_any_fixed_guess(
    spark, training_dir
):
    found = run_query(queries.infer_missing_category, spark, training_dir)
    assert found.predicted_category.notna().all()
    known = found.dropna(subset="known_category")
    accuracy = (known.known_category == known.predicted_category).mean()
    assert accuracy >= 2 * known.known_category.value_counts(normalize=True).max()


def test_volume_is_forecast_better_than_by_the_recent_mean(spark, samples):
    recent = f"date_diff('day', local_start::DATE, DATE '{queries.FORECAST_FROM}') BETWEEN 1 AND 28"
    recent_rows = current_interactions(
        samples / "sf0.1", recent
    ).contact_center_id.count()
    found = run_query(queries.forecast_daily_volume, spark, samples / "sf0.1")
    totals = found.groupby("forecast_date")[["actual", "forecast"]].sum()
    assert (
        len(found) == 28 * found.contact_center_id.nunique()
        and (found.forecast >= 0).all()
    )
    error = (totals.actual - totals.forecast).abs().mean()
    assert error <= 0.85 * (totals.actual - recent_rows / 28).abs().mean()


def test_a_steady_weekly_pattern_is_forecast_exactly(spark):
    first_day = date(2025, 3, 3)
    days = [first_day + timedelta(days=step) for step in range(-21, 7)]
    rows = [
        make_interaction("1", interaction_start=f"{day}T17:00:00Z")
        for day in days
        for _ in range(day.weekday() * (1 if day < first_day else 10))
    ]
    found = forecast_daily_volume(make_analysis_input(spark, rows), first_day, days=7)
    expected = [
        ("C1", day, 10 * day.weekday(), float(day.weekday())) for day in days[21:]
    ]
    assert_same_rows(found, expected)


def test_segments_are_tight_and_all_in_use(spark, training_dir):
    found = run_query(queries.agent_segments, spark, training_dir)
    in_order = current_interactions(
        training_dir, "work_seconds >= 0 AND delay_seconds >= 0"
    )
    habits = [
        (
            agent,
            its.is_call.mean(),
            its.work_seconds.mean() / 60,
            (its.delay_seconds > 0).mean(),
        )
        for (agent,), its in group_rows(in_order, "agent_id").items()
        if agent is not None and len(its) >= 10
    ]
    assert_same_rows(found.drop(columns="segment").itertuples(index=False), habits)

    scaled = found[list(AGENT_FEATURES)] / found[list(AGENT_FEATURES)].std(ddof=0)
    means = scaled.groupby(found.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    assert list(means.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == found.segment).mean() >= 0.95
    assert distances[found.index, found.segment].mean() <= 0.6 * len(AGENT_FEATURES)


@pytest.mark.parametrize(
    "channels, segments", [(["web", "web"], 1), (["web", "phone"], 2)]
)
def test_there_are_no_more_segments_than_working_styles(spark, channels, segments):
    rows = [
        make_interaction("1", agent_id=f"A{n}", channel=used)
        for n, used in enumerate(channels)
    ]
    found = cluster_agents(make_analysis_input(spark, rows * 10))
    assert {row.segment for row in found.collect()} == set(range(segments))


@pytest.mark.parametrize("query", PREDICTION_QUERIES, ids=lambda query: query.__name__)
def test_what_is_to_be_predicted_does_not_influence_the_prediction(
    spark, tmp_path, query
):
    def predictions(name, **outcome):
        earlier = [
            make_interaction("1", satisfaction_rating="2"),
            make_interaction(
                "2", satisfaction_rating="5", agent_id="A2", call_duration_minutes="3"
            ),
        ]
        recent = [
            make_interaction("3", interaction_start="2025-08-01T04:00:00Z", **outcome)
        ] * 9
        rows = earlier + recent
        data_dir = write_parquet_layout(
            tmp_path / name, **DIMENSION_ROWS, interactions=rows
        )
        return [row[-1:] for row in query(spark, data_dir).collect()]

    altered = {
        queries.predict_call_duration: {
            "call_duration_minutes": "99",
            "interaction_end": None,
        },
        queries.predict_satisfaction: {"satisfaction_rating": "1"},
        queries.infer_missing_category: {"category_id": "K2"},
    }
    original = predictions("original")
    assert len(original) == 9 and (None,) not in original
    assert_same_rows(predictions("altered", **altered[query]), original)


@pytest.mark.parametrize("query", PREDICTION_QUERIES, ids=lambda query: query.__name__)
def test_without_training_rows_predictions_are_null(spark, tmp_path, query):
    rows = [make_interaction("1", interaction_start="2025-08-05T12:00:00Z")]
    (row,) = (
        query(spark, write_parquet_layout(tmp_path, interactions=rows))
        .toArrow()
        .to_pylist()
    )
    assert list(row.values())[::2] == ["1", None]


@pytest.mark.parametrize(
    "query",
    [
        queries.agent_segments,
        queries.forecast_daily_volume,
        queries.explain_call_duration,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_give_no_rows(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), [])


def test_a_stored_model_scores_unseen_ids_in_a_later_session(spark, tmp_path):
    rows = [
        make_interaction("1", call_duration_minutes=minutes)
        for minutes in ("2", "8", "0", None)
    ]
    duration.train_duration_model(
        make_analysis_input(spark, rows), AdditiveModel(spark, str(tmp_path))
    )
    later = spark.newSession()
    call = make_analysis_input(
        later, [make_interaction("2", agent_id="new", category_id=None)]
    )
    scored = duration.predict_duration(call, AdditiveModel(later, str(tmp_path)))
    assert_same_rows(scored.select("predicted_minutes"), [(4.0,)])


def test_excess_minutes_are_put_down_to_their_true_causes(spark):
    def call(center, category, slower=0, wrap_up=0):
        talk = {"easy": 5, "hard": 15}[category] + slower
        return make_interaction(
            "1",
            contact_center_id=center,
            category_id=category,
            agent_resolution_timestamp=f"2025-02-10T15:{talk:02d}:00Z",
            interaction_end=f"2025-02-10T15:{talk + wrap_up:02d}:00Z",
            call_duration_minutes=str(talk + wrap_up),
        )

    even = ["easy", "easy", "hard", "hard"]
    uneven = ["easy", "hard", "hard", "hard"]
    rows = [
        *(call("plain", category) for category in even),
        *(call("hard topics", category) for category in uneven),
        *(call("slow", category, slower=4) for category in even),
        *(call("long wrap-up", category, wrap_up=6) for category in even),
    ]
    nobody = make_dataframe(spark, [], "agent_id string, hire_date date")
    explained = duration.explain_call_duration(make_analysis_input(spark, rows), nobody)
    found = (
        explained.toArrow()
        .to_pandas()
        .set_index("contact_center_id")
        .loc[:, "excess_minutes":]
    )
    assert np.allclose(found.iloc[:, 1:].sum(axis=1), found.excess_minutes)
    causes = (
        (found - found.loc["plain"]).round(2).drop(columns="excess_minutes").stack()
    )
    assert causes[causes != 0].to_dict() == {
        ("hard topics", "category_mix_minutes"): 2.5,
        ("slow", "unexplained_minutes"): 4.0,
        ("long wrap-up", "wrap_up_minutes"): 6.0,
    }
