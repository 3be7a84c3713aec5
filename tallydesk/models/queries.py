"""Model query entry points: each takes a session and a data directory and returns a DataFrame.

Predictive models are trained on rows before a cutoff date and score rows on or after it.
Predictions are returned alongside the actual values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.models import categories, duration, forecast, satisfaction, segments
from tallydesk.models.additive import AdditiveModel
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import AGENTS, CATEGORIES
from tallydesk.sources.workspace import materialize, new_scratch_path

PREDICT_FROM = date(2025, 8, 1)
FORECAST_FROM = date(2025, 9, 1)

_CONTEXT_COLUMNS = ("interaction_id", "agent_id", "contact_center_id", "start_date")


def agent_category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate agent and category effects on work time, each adjusted for the other."""
    return duration.agent_category_effects(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def explain_call_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each center's excess call minutes to category mix, tenure, time of day and wrap-up."""
    star = open_star_schema(spark, data_dir)
    return duration.explain_call_duration(
        star.measured_interactions(), star.current(AGENTS)
    )


def predict_call_duration(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICT_FROM
) -> DataFrame:
    """Train on calls before ``cutoff`` and return predicted and actual durations from then on."""
    calls = open_star_schema(spark, data_dir).measured_interactions().filter("is_call")
    train_df, test_df = _split(calls, cutoff, "start_hour", "call_duration_minutes")
    model = AdditiveModel(spark, new_scratch_path(spark, "duration-model"))
    duration.train_duration_model(train_df, model)
    return duration.predict_duration(test_df, model).selectExpr(
        "interaction_id",
        "IF(call_duration_minutes > 0, call_duration_minutes, NULL) AS actual_minutes",
        "predicted_minutes",
    )


def raked_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly satisfaction, adjusted for nonresponse bias."""
    return satisfaction.raked_satisfaction(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def predict_satisfaction(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICT_FROM
) -> DataFrame:
    """Train on interactions before ``cutoff`` and return predicted and actual ratings from then on."""
    interactions = open_star_schema(spark, data_dir).measured_interactions()
    train_df, test_df = _split(interactions, cutoff, "work_seconds", "rating")
    model = AdditiveModel(spark, new_scratch_path(spark, "satisfaction-model"))
    satisfaction.train_satisfaction_model(train_df, model)
    predictions = satisfaction.predict_satisfaction(test_df, model)
    return predictions.selectExpr(
        "interaction_id", "rating AS actual_rating", "predicted_rating"
    )


def infer_missing_category(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICT_FROM
) -> DataFrame:
    """Predict categories for unlabeled interactions, and for those from ``cutoff`` on as a test set."""
    star = open_star_schema(spark, data_dir)
    interactions = categories.with_known_category(
        star.measured_interactions(), star.current(CATEGORIES)
    )
    df = materialize(interactions.selectExpr(*_CONTEXT_COLUMNS, "known_category"))
    is_training = (
        (F.col("start_date") < cutoff) & F.isnotnull("known_category")
    ).eqNullSafe(True)
    predictions = categories.predict_categories(
        df.filter(is_training), df.filter(~is_training)
    )
    return predictions.select("interaction_id", "known_category", "predicted_category")


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_FROM
) -> DataFrame:
    """Return each center's forecast and actual daily volume for the four weeks from ``cutoff``."""
    interactions = open_star_schema(spark, data_dir).measured_interactions()
    return forecast.forecast_daily_volume(interactions, cutoff)


def agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into four segments by channel mix, work time and wrap-up frequency."""
    return segments.cluster_agents(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def _split(
    interactions: DataFrame, cutoff: date, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows from it on, materializing to replay changes once."""
    df = materialize(
        interactions.selectExpr(
            *_CONTEXT_COLUMNS, "category_id", "is_call", *extra_cols
        )
    )
    return df.filter(F.col("start_date") < cutoff), df.filter(
        F.col("start_date") >= cutoff
    )
