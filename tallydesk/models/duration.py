"""Call duration models based on agent, category and call context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.analytics.agents import with_tenure_band
from tallydesk.functions.expressions import aliased_exprs, select_with_pushdown_barrier
from tallydesk.models.additive import AdditiveModel, backfit
from tallydesk.operators.alternation import parameter_of
from tallydesk.sources.workspace import materialize

# Only features known when a call starts are used, to avoid target leakage.
_DURATION_FACTORS = ("category_id", "contact_center_id", "agent_id", "part_of_day")
_HOURS_PER_PART_OF_DAY = 6


def _with_part_of_day(calls: DataFrame) -> DataFrame:
    return calls.withColumn(
        "part_of_day", F.expr(f"start_hour DIV {_HOURS_PER_PART_OF_DAY}")
    )


def agent_category_effects(
    interactions: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Return mean work minutes per call by agent and by category, raw and adjusted for each other.

    An agent who handles difficult categories looks slow in the raw mean but not in the adjusted one.
    """
    calls = interactions.filter(
        "is_call AND agent_id IS NOT NULL AND category_id IS NOT NULL"
    )
    projected = select_with_pushdown_barrier(
        calls, *aliased_exprs(category="category_id", agent="agent_id"), "work_seconds"
    )
    valid_calls = projected.filter("work_seconds > 0")
    fit = backfit(
        valid_calls, "work_seconds / 60", ["category", "agent"], num_iterations
    )
    return fit.effects().select(
        *aliased_exprs(kind="factor", id="level", calls="size", raw_minutes="raw_mean"),
        (F.col("effect") + F.lit(fit.mean)).alias("adjusted_minutes"),
    )


def train_duration_model(interactions: DataFrame, model: AdditiveModel) -> None:
    """Train the duration model on calls with a positive duration and save it.

    The target is log duration, so effects are multiplicative and predictions estimate the median.
    """
    calls = _with_part_of_day(
        interactions.filter("is_call AND call_duration_minutes > 0")
    )
    model.save(
        backfit(
            calls, "ln(call_duration_minutes)", _DURATION_FACTORS, passes=2, shrinkage=5
        )
    )


def predict_duration(calls: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``predicted_minutes`` using a model saved by `train_duration_model`."""
    scored = model.score(_with_part_of_day(calls))
    return scored.withColumn("predicted_minutes", F.exp("score")).drop(
        "score", "part_of_day"
    )


def explain_call_duration(
    interactions: DataFrame, agents: DataFrame, num_iterations: int = 4
) -> DataFrame:
    """Decompose the difference between each center's mean call duration and the overall mean.

    Wrap-up is the part of the logged duration between the agent's resolution and the end of the
    call. The remaining talk time is fitted on category, agent tenure, part of day and the center
    itself, so that a slow center does not inflate its categories' effects. Each component is the
    center's mean effect minus the overall mean effect. ``unexplained_minutes`` is the
    center-specific residual, which makes the components sum to ``excess_minutes``. Only calls with
    a positive duration are included.
    """
    post_resolution_expr = (
        "least(delay_seconds / 60, call_duration_minutes - work_seconds / 60)"
    )
    wrap_up_expr = f"IF(delay_seconds > 0 AND work_seconds >= 0, greatest({post_resolution_expr}, 0), 0)"
    calls = _with_part_of_day(
        interactions.filter("is_call AND call_duration_minutes > 0")
    )
    calls = with_tenure_band(calls.withColumn("wrap_up", F.expr(wrap_up_expr)), agents)

    component_factors = {
        "category_mix": "category_id",
        "tenure": "tenure_band",
        "time_of_day": "part_of_day",
    }
    factors = [*component_factors.values(), "contact_center_id"]
    fit = backfit(
        calls,
        "call_duration_minutes - wrap_up",
        factors,
        num_iterations,
        wrap_up="sum(wrap_up)",
    )

    components = {
        name: f"sum(size * {parameter_of(factor)})"
        for name, factor in component_factors.items()
    }
    components["wrap_up"] = "sum(wrap_up)"
    sum_exprs = {"minutes": "sum(total + wrap_up)", **components}
    by_center = fit.cells.groupBy("contact_center_id").agg(
        *aliased_exprs(calls="sum(size)", **sum_exprs)
    )
    center_totals = materialize(by_center)
    overall_means = center_totals.agg(
        *aliased_exprs(**{name: f"sum({name}) / sum(calls)" for name in sum_exprs})
    ).first()
    excess = {
        name: F.col(name) / F.col("calls") - F.lit(overall_means[name])
        for name in sum_exprs
    }
    return center_totals.select(
        "contact_center_id",
        "calls",
        (F.col("minutes") / F.col("calls")).alias("avg_minutes"),
        excess["minutes"].alias("excess_minutes"),
        *(excess[name].alias(f"{name}_minutes") for name in components),
        (excess["minutes"] - sum(excess[name] for name in components)).alias(
            "unexplained_minutes"
        ),
    )
