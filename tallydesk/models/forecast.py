"""Daily volume forecasting per contact center."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import null_safe_join
from tallydesk.sources.workspace import materialize


def forecast_daily_volume(
    interactions: DataFrame, cutoff: date, days: int = 28, decay: float = 0.8
) -> DataFrame:
    """Return forecast and actual volume for ``days`` days from ``cutoff``, per center seen before it.

    A forecast is the center's weekly volume times the weekday's share of a week. Weekly volume is
    an exponentially weighted mean over the center's weeks, including empty ones, with each week
    weighted ``decay`` times the following one. Weekday shares are pooled over all centers and
    weeks, because a single center's daily counts are too noisy. Only data before ``cutoff`` is
    used for training.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    cutoff_expr = f"DATE '{cutoff.isoformat()}'"
    daily_counts = materialize(
        interactions.groupBy("contact_center_id", "start_date").count()
    ).dropna()
    train_df = daily_counts.filter(f"start_date < {cutoff_expr}").withColumns(
        {
            "weeks_ago": F.expr(f"(datediff({cutoff_expr}, start_date) - 1) DIV 7"),
            "weekday": F.weekday("start_date"),
        }
    )

    weight_sum_expr = f"(1 - pow({decay!r}D, max(weeks_ago) + 1)) / (1 - {decay!r}D)"
    weekly_volume_expr = (
        f"sum(count * pow({decay!r}D, weeks_ago)) / ({weight_sum_expr})"
    )
    weekly_volumes = train_df.groupBy("contact_center_id").agg(
        *aliased_exprs(weekly=weekly_volume_expr)
    )
    weekday_shares = train_df.groupBy("weekday").agg(
        *aliased_exprs(share="sum(count) / sum(sum(count)) OVER ()")
    )

    dates_expr = f"explode(sequence({cutoff_expr}, date_add({cutoff_expr}, {days - 1}))) AS start_date"
    horizon = weekly_volumes.selectExpr("*", dates_expr).withColumn(
        "weekday", F.weekday("start_date")
    )
    with_shares = null_safe_join(horizon, weekday_shares, ["weekday"], "left")
    return null_safe_join(
        with_shares, daily_counts, ["contact_center_id", "start_date"], "left"
    ).select(
        "contact_center_id",
        *aliased_exprs(
            forecast_date="start_date",
            actual="coalesce(count, 0)",
            forecast="weekly * coalesce(share, 0)",
        ),
    )
