"""Satisfaction estimates for all interactions, based on the small rated sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.models.additive import AdditiveModel, backfit
from tallydesk.operators.alternation import Ratio, fit_alternating, parameter_of
from tallydesk.operators.joins import null_safe_join
from tallydesk.sources.workspace import materialize

_RAKING_MARGINS = ("channel", "contact_center_id", "category_id")
_RATING_FACTORS = ("work_band", "category_id", "agent_id", "is_call")


def raked_satisfaction(interactions: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return monthly mean ratings, both unweighted and raked to represent all interactions.

    Each iteration scales the weights to match the row counts by channel, then center, then
    category, so a respondent's weight is the product of three factors. Levels without respondents
    have a null factor.
    """
    monthly_totals = materialize(
        interactions.withColumn("channel", F.lower("channel"))
        .groupBy(*_RAKING_MARGINS, "month")
        .agg(
            *aliased_exprs(size="count(*)", rated="count(rating)", points="sum(rating)")
        )
    )
    cells = materialize(
        monthly_totals.groupBy(*_RAKING_MARGINS).agg(
            *aliased_exprs(population="sum(size)", sample="sum(rated)")
        )
    )

    def scale_to_margin(other_param_cols: list[str]) -> Ratio:
        return Ratio("population", " * ".join(["sample", *other_param_cols]))

    weight_expr = " * ".join(map(parameter_of, _RAKING_MARGINS))
    raked = fit_alternating(cells, _RAKING_MARGINS * num_iterations, scale_to_margin)
    weights = raked.selectExpr(*_RAKING_MARGINS, f"{weight_expr} AS weight")
    return (
        null_safe_join(monthly_totals.filter("rated > 0"), weights, _RAKING_MARGINS)
        .groupBy("month")
        .agg(
            *aliased_exprs(
                respondents="sum(rated)",
                weight_sum="sum(rated * weight)",
                avg_rating="sum(points) / sum(rated)",
                weighted_rating="sum(points * weight) / sum(rated * weight)",
            )
        )
    )


def _with_work_time_bucket(interactions: DataFrame) -> DataFrame:
    """Bucket time to resolution on a log scale, with bucket widths growing by about 1.4x."""
    return interactions.withColumn("work_band", F.expr("floor(2 * log2(work_seconds))"))


def train_satisfaction_model(interactions: DataFrame, model: AdditiveModel) -> None:
    """Train the rating model on work time, category, agent and channel, and save it."""
    rated = _with_work_time_bucket(interactions.filter("rating IS NOT NULL"))
    model.save(backfit(rated, "rating", _RATING_FACTORS, passes=2, shrinkage=5))


def predict_satisfaction(interactions: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``predicted_rating``, clipped to 1-5, using a model saved by `train_satisfaction_model`."""
    clipped_score = F.expr(
        "CASE WHEN score < 1 THEN 1D WHEN score > 5 THEN 5D ELSE score END"
    )
    scored = model.score(_with_work_time_bucket(interactions))
    return scored.withColumn("predicted_rating", clipped_score).drop(
        "score", "work_band"
    )
