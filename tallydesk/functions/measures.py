"""Derived interaction columns shared by all reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.times import (
    LOCAL_ZONE,
    elapsed_seconds,
    local_date,
    local_hour,
    local_month,
)


def is_call() -> Column:
    """Return whether ``channel`` is ``phone`` (case-insensitive, not trimmed); never null."""
    return F.expr("lower(channel) <=> 'phone'")


def with_month_and_call_flag(
    interactions_df: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add ``month``, the local month in which an interaction ended, and ``is_call``."""
    return interactions_df.withColumns(
        {"month": local_month("interaction_end", zone), "is_call": is_call()}
    )


def with_measures(interactions_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``month``, ``is_call`` and the columns below. Spark prunes any that a query does not use.

    - ``start_date``, ``start_hour``: when the interaction began, in local time
    - ``work_seconds``: from the start to the agent's resolution, possibly negative
    - ``delay_seconds``: from the resolution to the end, possibly negative
    - ``rating``: the satisfaction rating if it is from 1 to 5, else null
    """
    raw_rating = F.col("satisfaction_rating")
    return with_month_and_call_flag(interactions_df, zone).withColumns(
        {
            "start_date": local_date("interaction_start", zone),
            "start_hour": local_hour("interaction_start", zone),
            "work_seconds": elapsed_seconds(
                "interaction_start", "agent_resolution_timestamp"
            ),
            "delay_seconds": elapsed_seconds(
                "agent_resolution_timestamp", "interaction_end"
            ),
            "rating": F.when(raw_rating.between(1, 5), raw_rating),
        }
    )
