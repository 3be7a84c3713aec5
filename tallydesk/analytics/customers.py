"""Customer analytics from the contact log: wait times, abandonment and repeat contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.analytics.workload import staffing_need
from tallydesk.functions.expressions import aliased_exprs, select_with_pushdown_barrier
from tallydesk.functions.times import elapsed_seconds, hour_start
from tallydesk.operators.joins import join_dimension, union_all
from tallydesk.sources.workspace import materialize


def get_queued_calls(contacts: DataFrame) -> DataFrame:
    """Return answered and ``abandoned`` calls from the typed contact log, with ``wait_seconds``."""
    calls_df = contacts.filter("lower(outcome) IN ('answered', 'abandoned')")
    wait_seconds = elapsed_seconds("queued_at", "left_queue_at").alias("wait_seconds")
    abandoned_exprs = aliased_exprs(abandoned="lower(outcome) = 'abandoned'")
    wait_times_df = select_with_pushdown_barrier(
        calls_df, "contact_center_id", "queued_at", wait_seconds, *abandoned_exprs
    )
    return wait_times_df.filter("wait_seconds >= 0")


def caller_patience(contacts: DataFrame) -> DataFrame:
    """Estimate the share of callers willing to wait longer than ``wait_seconds`` per center.

    Uses the Kaplan-Meier estimator, treating answered calls as right-censored. Calls are
    pre-aggregated per second, so the windows hold one row per distinct wait time.
    """
    center_window = Window.partitionBy("contact_center_id")
    conditional_survival = 1 - F.col("abandoned") / F.col("waiting")
    return (
        get_queued_calls(contacts)
        .groupBy("contact_center_id", "wait_seconds")
        .agg(*aliased_exprs(calls="count(*)", abandoned="count_if(abandoned)"))
        .withColumn(
            "waiting",
            F.sum("calls").over(center_window.orderBy(F.desc("wait_seconds"))),
        )
        .filter("abandoned > 0")
        .withColumn(
            "patient_share",
            F.product(conditional_survival).over(center_window.orderBy("wait_seconds")),
        )
        .select(
            "contact_center_id", "wait_seconds", "waiting", "abandoned", "patient_share"
        )
    )


def actual_service_level(
    interactions: DataFrame,
    contacts: DataFrame,
    target_level: float = 0.8,
    answer_seconds: float = 20.0,
) -> DataFrame:
    """Compare the share of calls answered in time with `staffing_need` per center and hour."""
    staffing_df = staffing_need(
        interactions,
        target_level,
        answer_seconds,
        agents_active="count(DISTINCT agent_id)",
    )
    calls_df = get_queued_calls(contacts).withColumn(
        "hour_start", hour_start("queued_at")
    )
    answered_in_time_sql = (
        f"count_if(NOT abandoned AND wait_seconds <= {answer_seconds!r}D)"
    )
    return (
        union_all([calls_df, staffing_df])
        .groupBy("contact_center_id", "hour_start")
        .agg(
            *aliased_exprs(
                offered="count(wait_seconds)",
                abandoned="count_if(abandoned)",
                answered_in_time=answered_in_time_sql,
                actual_level=f"try_divide({answered_in_time_sql}, count(wait_seconds))",
                agents_needed="max(agents_needed)",
                planned_level="max(service_level)",
                agents_active="coalesce(max(agents_active), 0)",
            )
        )
    )


def repeat_contacts(
    interactions: DataFrame, contacts: DataFrame, window_hours: int = 168
) -> DataFrame:
    """Compute the share of interactions with no repeat contact per month and center.

    An interaction counts as ``judged`` if it has a customer and ended at least ``window_hours``
    before the latest start in the data. It also counts as ``returned`` if another interaction for
    the same customer starts within ``window_hours`` after its end.
    """
    window_seconds = 3600 * window_hours
    customer_ids_df = contacts.groupBy("interaction_id").agg(
        *aliased_exprs(customer_id="min(customer_id)")
    )
    intervals_df = interactions.select(
        "interaction_id",
        "month",
        "contact_center_id",
        *aliased_exprs(
            started="unix_seconds(interaction_start)",
            ended="unix_seconds(interaction_end)",
        ),
    )
    enriched_df = materialize(
        join_dimension(intervals_df, customer_ids_df, ["interaction_id"])
    )
    (latest_start,) = enriched_df.agg(F.max("started")).first()

    bucketed_df = enriched_df.withColumn(
        "slot", F.expr(f"floor(ended / {window_seconds})")
    )
    is_eligible = F.isnotnull("customer_id") & (
        F.col("ended") + window_seconds <= F.lit(latest_start)
    )
    has_repeat_contact = F.expr(f"""
        exists(candidates, other -> other.id != interaction_id
            AND other.started > ended AND other.started <= ended + {window_seconds})""")
    return (
        join_dimension(
            bucketed_df,
            _get_repeat_contact_candidates(enriched_df, window_seconds),
            ["customer_id", "slot"],
        )
        .groupBy("month", "contact_center_id")
        .agg(
            F.count("*").alias("interactions"),
            F.count_if(is_eligible).alias("judged"),
            F.count_if(is_eligible & has_repeat_contact).alias("returned"),
        )
        .withColumn("resolution_rate", F.expr("try_divide(judged - returned, judged)"))
    )


def _get_repeat_contact_candidates(df: DataFrame, window_seconds: int) -> DataFrame:
    """Collect up to four candidate start times per customer and ``window_seconds`` time bucket.

    The window after an interaction ends covers the rest of its bucket and the beginning of the
    next. Only the latest start in that bucket and the earliest in the next are needed, plus a
    runner-up with a different id for each, in case the first is the interaction itself. This
    avoids a quadratic self-join for high-volume customers.
    """
    bucket_sql = f"floor(started / {window_seconds})"
    stack_sql = f"stack(2, {bucket_sql}, false, -started, {bucket_sql} - 1, true, started) AS (slot, next, gap)"
    rank_window = Window.partitionBy("customer_id", "slot", "next").orderBy("gap")
    return (
        df.filter("customer_id IS NOT NULL AND started IS NOT NULL")
        .selectExpr("customer_id", "interaction_id AS id", stack_sql)
        .groupBy("customer_id", "slot", "next", "id")
        .agg(*aliased_exprs(gap="min(gap)"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy("customer_id", "slot")
        .agg(
            *aliased_exprs(
                candidates="collect_list(struct(id, IF(next, 1, -1) * gap AS started))"
            )
        )
    )
