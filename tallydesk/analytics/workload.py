"""Workload analytics for shift planning: arrival patterns and staffing requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.erlang import erlang_staffing
from tallydesk.functions.expressions import aliased_exprs, select_with_pushdown_barrier
from tallydesk.functions.times import LOCAL_ZONE, hour_start
from tallydesk.operators.intervals import compute_daily_peak_concurrency


def hourly_load_profile(interactions: DataFrame) -> DataFrame:
    """Compute each center's load and share of its total by local weekday (1 is Monday) and hour."""
    call_minutes_sql = (
        "sum(IF(is_call AND call_duration_minutes > 0, call_duration_minutes, 0))"
    )
    share_sql = "interactions / sum(interactions) OVER (PARTITION BY contact_center_id)"
    return (
        interactions.groupBy(
            "contact_center_id",
            *aliased_exprs(weekday="weekday(start_date) + 1", hour="start_hour"),
        )
        .agg(
            *aliased_exprs(
                interactions="count(*)",
                calls="count_if(is_call)",
                call_minutes=call_minutes_sql,
            )
        )
        .withColumn("share", F.expr(share_sql))
    )


def peak_concurrent_calls(
    interactions: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute peak call concurrency and the time of the peak per center and local day."""
    keys = ["contact_center_id"]
    interval_cols = ["interaction_start", "interaction_end"]
    calls_df = select_with_pushdown_barrier(
        interactions.filter("is_call"), *keys, *interval_cols
    )
    intervals_df = calls_df.filter("interaction_end > interaction_start")
    peaks_df = compute_daily_peak_concurrency(
        intervals_df, keys, *interval_cols, time_zone
    )
    return peaks_df.withColumnsRenamed(
        {"day": "call_date", "started": "calls_started", "peak": "peak_calls"}
    )


def daily_volume_spikes(
    interactions: DataFrame,
    lookback_weeks: int = 4,
    spike_factor: float = 2.0,
    min_interactions: int = 10,
) -> DataFrame:
    """Find days when a center's volume exceeded ``spike_factor`` times its baseline.

    The baseline is the mean for the same weekday over the previous ``lookback_weeks``, including
    zero-volume days. A day is only reported if it has at least ``min_interactions`` and the center
    has a full lookback period of history.
    """
    lookback_days = 7 * lookback_weeks
    weekday_window_sql = f"""
        PARTITION BY contact_center_id, weekday(start_date) ORDER BY unix_date(start_date)
        RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"""
    history_exprs = aliased_exprs(
        age="datediff(start_date, min(start_date) OVER (PARTITION BY contact_center_id))",
        baseline=f"coalesce(sum(interactions) OVER ({weekday_window_sql}), 0) / {lookback_weeks:d}",
    )
    return (
        interactions.groupBy("contact_center_id", "start_date")
        .agg(*aliased_exprs(interactions="count(*)"))
        .select("*", *history_exprs)
        .filter(f"age >= {lookback_days} AND interactions >= {min_interactions:d}")
        .filter(f"interactions > {spike_factor!r}D * baseline")
        .drop("age")
    )


def staffing_need(
    interactions: DataFrame,
    target_level: float = 0.8,
    answer_seconds: float = 20.0,
    **aggregates: str,
) -> DataFrame:
    """Estimate the agents needed per center and hour to answer ``target_level`` of calls in time.

    ``aggregates`` are additional SQL aggregates over each hour's calls and may use ``agent_id``.
    """
    required_cols = ["contact_center_id", "interaction_start", "call_duration_minutes"]
    hourly_load_df = (
        select_with_pushdown_barrier(
            interactions.filter("is_call"),
            *required_cols,
            *(["agent_id"] if aggregates else []),
        )
        .filter("interaction_start IS NOT NULL AND call_duration_minutes > 0")
        .withColumn("hour_start", hour_start("interaction_start"))
        .groupBy("contact_center_id", "hour_start")
        .agg(
            *aliased_exprs(
                calls="count(*)",
                load="sum(call_duration_minutes) / 60",
                handle_seconds="60 * avg(call_duration_minutes)",
                **aggregates,
            )
        )
    )
    staffing = erlang_staffing("load", "handle_seconds", target_level, answer_seconds)
    return (
        hourly_load_df.withColumn("staffing", staffing)
        .selectExpr("*", "staffing.agents AS agents_needed", "staffing.service_level")
        .drop("handle_seconds", "staffing")
    )
